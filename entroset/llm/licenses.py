"""Licences of files, from their headers, licence files and folders.

Lines, pairs of lines and stretches as long as a statement are compared with
known licence statements by the cosine of sparse TF-IDF vectors, and whole files
with full licence texts.  A file that is named like a licence file and consists
mostly of what was recognised speaks for its folder; a file without a statement of
its own takes the licence of the nearest folder above it that has one.  Everything is
DataFrame expressions.
"""

from __future__ import annotations

from collections import Counter
from importlib.resources import files as resources
from math import log, sqrt
from re import findall

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Usual statements of common licences.
STATEMENTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
]

#: Statements of so many words are found inside lines too; shorter ones there are mostly talk about a licence.
LONG_STATEMENT = 15

#: Names of files that give the licence of their folder, such as LICENSE, COPYING.LESSER and MIT-LICENSE.txt.
LICENSE_FILE_NAMES = r"(.*[-_.])?(un)?(licen[cs]es?|copying|copyright)([-_.].*)?"

#: Endings of program files, which only speak for themselves even where their names are like those above.
PROGRAM_FILE_NAMES = r".*\.(py|js|ts|java|c|h|cc|cpp|hpp|cs|go|rs|rb|php|pl|sh|sql|scala|kt|swift|css)"


def full_texts() -> list[tuple[str, str]]:
    """Names and full texts of common licences."""
    folder = resources(__package__) / "license_texts"
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))


def _tokens(text: Column) -> Column:
    """Lower-cased runs of ASCII letters and digits."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: t != "")


def file_licenses(files: DataFrame, statements: list[tuple[str, str]] = STATEMENTS, similarity: float = 0.8,
                  license_file_share: float = 0.5) -> DataFrame:
    """The licence of every file of ``files`` (path, text).

    Returns path, license, similarity and stated_in: the file itself, or the
    licence file of the nearest folder above.  A file is a licence file if it has
    such a name and is like a full licence text, or if a statement makes up at least
    ``license_file_share`` of its words.  Without any statement, all three are
    null.  Among equally good statements the first licence by name counts, and
    among licence files of one folder the best, then the first by path.  Null and
    empty texts state nothing; rows that repeat a path count as one file; a null
    path gets a row of nulls."""
    texts = files.select(F.col("path").cast("string"), F.col("text").cast("string"))
    words = texts.select("path", _tokens(F.col("text")).alias("words"))
    spoken = [(name, findall("[a-z0-9]+", text.lower()), False) for name, text in statements]
    spoken += [(name, findall("[a-z0-9]+", text.lower()), True) for name, text in full_texts()]
    vocabulary = sorted({term for _, terms, _ in spoken for term in terms})
    n_files = texts.count()
    holders = {r.term: r["count"] for r in words.select(F.explode(F.array_distinct(
        F.filter("words", lambda t: t.isin(vocabulary)))).alias("term")).groupBy("term").count().collect()}
    idf = {term: log((n_files + 1) / (holders.get(term, 0) + 1)) + 1 for term in vocabulary}

    # What shares only the commonest terms of a statement cannot be similar enough.
    weights, places, telling = [], [], {"short": set(), "long": set(), "full": set()}
    for number, (name, terms, full) in enumerate(spoken):
        vector = {t: n * idf[t] for t, n in Counter(terms).items()}
        norm, common, rare = sqrt(sum(w * w for w in vector.values())), 0.0, set()
        for term in sorted(vector, key=lambda t: (idf[t], t)):
            weights.append((number, name, full, term, vector[term] / norm, idf[term]))
            common += (vector[term] / norm) ** 2
            if common >= similarity ** 2:
                rare.add(term)
        telling["full" if full else "short"] |= rare
        if not full and len(terms) >= LONG_STATEMENT:
            telling["long"] |= rare
            shares = [((vector[t] / norm) ** 2, t) for t in vector]
            places += [(t, at, len(terms), shares) for at, t in enumerate(terms) if t in rare]
    spark = files.sparkSession
    table = F.broadcast(spark.createDataFrame(  # some thousand rows
        weights, "statement int, license string, full boolean, term string, weight double, idf double"))

    def enough(shares: Column) -> Column:
        return F.coalesce(shares, F.lit(0.0)) >= similarity ** 2 - 1e-9

    # Single lines, and each with the next.
    unit = ["path", "full", "start", "length", "file_words"]
    rows = texts.select("path", F.split("text", "\n").alias("rows"), F.size(_tokens(F.col("text"))).alias("file_words"))
    lines = rows.select("path", "file_words", F.posexplode(F.transform("rows", lambda row, i: F.array(
        row, F.concat_ws(" ", row, F.get("rows", i + 1))))).alias("start", "both"))
    lines = (lines.select("path", "file_words", "start", F.posexplode("both").alias("length", "content"))
             .select("path", F.lit(False).alias("full"), "start", (-F.col("length")).alias("length"), "file_words",
                     _tokens(F.col("content")).alias("terms"))
             .where(F.exists("terms", lambda t: t.isin(sorted(telling["short"])))))

    # Stretches that lie around a telling term as a long statement does.
    units = lines
    if places:
        reach = max(n for _, _, n, _ in places)
        hits = words.select("path", F.size("words").alias("file_words"), F.explode(F.transform(
            F.filter(F.transform("words", lambda t, i: F.struct(t.alias("term"), i.alias("at"))),
                     lambda hit: hit.term.isin(sorted(telling["long"]))),
            lambda hit: F.struct(hit.term.alias("term"), hit["at"].alias("at"), F.slice(
                "words", F.greatest(hit["at"] - reach, F.lit(0)) + 1, F.lit(2 * reach)).alias("around")))).alias("hit"))
        known = F.broadcast(spark.createDataFrame(
            places, "term string, offset int, length int, shares array<struct<share: double, term: string>>"))
        start = F.greatest(F.col("hit.at") - F.col("offset"), F.lit(0))
        stretches = (hits.select("path", "file_words", "hit", "hit.term").join(known, "term")
                     .select("path", F.lit(False).alias("full"), start.alias("start"), "length", "file_words", "shares",
                             F.slice("hit.around", start - F.greatest(F.col("hit.at") - reach, F.lit(0)) + 1,
                                     F.col("length")).alias("terms"))
                     .where(enough(F.aggregate("shares", F.lit(0.0), lambda total, x: total + F.when(
                         F.array_contains(F.col("terms"), x.term), x.share).otherwise(0.0))))
                     .drop("shares").dropDuplicates(["path", "start", "length"]))
        units = units.unionByName(stretches)

    # Whole files that hold enough of a full text's terms.
    likely = (words.where(F.exists("words", lambda t: t.isin(sorted(telling["full"]))))
              .select("path", F.explode(F.array_distinct(F.filter("words", lambda t: t.isin(vocabulary)))).alias("term"))
              .join(table.where("full"), "term").groupBy("path", "statement")
              .agg(F.sum(F.col("weight") * F.col("weight")).alias("shares")).where(enough(F.col("shares")))
              .select("path").distinct())
    likely = stored(likely, "likely")  # of known size, so that a few paths do not make all texts move
    units = units.unionByName(words.join(likely, "path", "left_semi").dropDuplicates(["path"]).select(
        "path", F.lit(True).alias("full"), F.lit(0).alias("start"), F.lit(0).alias("length"),
        F.size("words").alias("file_words"), F.col("words").alias("terms")))

    units = stored(units, "statements")  # few, and read several times
    terms = units.select(*unit, F.explode("terms").alias("term")).groupBy(*unit, "term").agg(
        F.count(F.lit(1)).alias("n"))
    rarity = F.broadcast(table.select("term", "idf").distinct())
    rarest = log(n_files + 1) + 1
    norms = (terms.join(rarity, "term", "left").withColumn("w", F.col("n") * F.coalesce("idf", F.lit(rarest)))
             .groupBy(*unit).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"), F.sum("n").alias("words")))
    likeness = (terms.join(table.drop("idf"), ["term", "full"]).join(rarity, "term").groupBy(*unit, "statement", "license")
                .agg(F.sum(F.col("n") * F.col("idf") * F.col("weight")).alias("dot")).join(norms, unit)
                .withColumn("similarity", F.round(F.col("dot") / F.col("norm"), 6)).where(F.col("similarity") >= similarity))
    own = likeness.groupBy("path").agg(
        F.min(F.struct((-F.col("similarity")).alias("minus"), "license")).alias("best"),
        F.max(F.col("words") / F.col("file_words")).alias("share"))
    own = own.select("path", "best.license", (-F.col("best.minus")).alias("similarity"), "share")

    folder = F.regexp_replace("path", "/?[^/]*$", "")
    name = F.lower(F.element_at(F.split("path", "/"), -1))
    speaks = name.rlike(f"^({LICENSE_FILE_NAMES})$") & ~name.rlike(f"^({PROGRAM_FILE_NAMES})$")
    folders = (own.where(speaks & (F.col("share") >= license_file_share)).groupBy(folder.alias("folder"))
               .agg(F.min(F.struct((-F.col("similarity")).alias("minus"), "path", "license")).alias("best"))
               .select("folder", F.struct("best.license", (-F.col("best.minus")).alias("similarity"),
                                          F.col("best.path").alias("stated_in")).alias("given")))
    paths = texts.select("path").distinct()
    parts = F.split("path", "/")
    above = (paths.join(own, "path", "left_anti").where("path is not null")
             .select("path", F.explode(F.sequence(F.lit(0), F.size(parts) - 1)).alias("depth"))
             .withColumn("folder", F.array_join(F.slice(parts, 1, F.col("depth")), "/")))
    inherited = above.join(folders, "folder").groupBy("path").agg(F.max_by("given", "depth").alias("given"))
    return (paths.join(own, "path", "left").join(inherited, "path", "left").select(
        "path", F.coalesce("license", "given.license").alias("license"),
        F.coalesce("similarity", "given.similarity").alias("similarity"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("given.stated_in")).alias("stated_in")))
