import random
from collections import Counter
from math import log, sqrt
from re import findall

from entroset.llm.licenses import LONG_STATEMENT, STATEMENTS, file_licenses, full_texts


def test_headers_licence_files_and_folders(spark):
    filler = "some ordinary prose that says nothing about the terms of use " * 20
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/x.py", filler), ("a/b/c/y.py", None),
        ("a/b/z.py", f"{filler}\nLicensed under the Apache License, Version 2.0.\n{filler}"),
        ("a/d/COPYING", "licensed under CC BY-NC 4.0"), ("a/d/e/w.py", ""), ("a/d/COPYING", "licensed under CC BY-NC 4.0"),
        ("q/v.py", filler + " under the version"), ("top.py", "x"), (None, "Released under the MIT License."),
        ("long.txt", filler * 500),
    ]
    found = {r.path: (r.license, r.stated_in) for r in file_licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/x.py": ("MIT", "a/LICENSE"), "a/b/c/y.py": ("MIT", "a/LICENSE"),
        "a/b/z.py": ("Apache-2.0", "a/b/z.py"), "a/d/COPYING": ("CC-BY-NC-4.0", "a/d/COPYING"),
        "a/d/e/w.py": ("CC-BY-NC-4.0", "a/d/COPYING"), "q/v.py": (None, None), "top.py": (None, None),
        "long.txt": (None, None), None: (None, None)}


def test_empty_table(spark):
    assert file_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_wrapped_headers(spark):
    code = "\nimport os\nprint(os.getcwd())\n" * 30
    headers = {
        "MIT": """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights
# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell""",
        "BSD-3-Clause": """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:""",
        "GPL-3.0": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
        "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */""",
        "Apache-2.0": "# Licensed under the Apache License,\n# Version 2.0.",
    }
    files = [(f"{name}/x.py", f"# Copyright 2020 A. Writer\n{header}\n{code}") for name, header in headers.items()]
    found = file_licenses(spark.createDataFrame(files + [("y.py", code)], "path string, text string")).collect()
    assert {r.path: r.license for r in found} == {f"{name}/x.py": name for name in headers} | {"y.py": None}


def test_full_licence_files_speak_for_their_folders(spark):
    files = [(f"{name}/LICENSE", f"Copyright 2020 A. Writer\n\n{text}") for name, text in full_texts()]
    files += [(f"{name}/src/x.py", "import os") for name, _ in full_texts()]
    found = file_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.license, r.stated_in) for r in found} == {
        path: (path.split("/")[0], path.split("/")[0] + "/LICENSE") for path, _ in files}


def test_only_files_named_as_licences_speak_for_folders(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [("a/__init__.py", apache), ("a/x.py", "x"), ("b/license.py", mit), ("b/x.py", "x"),
             ("c/MIT-LICENSE.txt", mit), ("c/x.py", "x"), ("d/COPYING.LESSER", apache), ("d/e/x.py", "x"),
             ("f/LICENCE", mit), ("f/LICENSE-APACHE", apache), ("f/x.py", "x"), ("g/licensed", mit), ("g/x.py", "x")]
    found = {r.path: r.stated_in for r in file_licenses(
        spark.createDataFrame(files, "path string, text string")).collect() if r.path.endswith("/x.py")}
    # Both files of folder f match fully, so the first by path counts.
    assert found == {"a/x.py": None, "b/x.py": None, "c/x.py": "c/MIT-LICENSE.txt", "d/e/x.py": "d/COPYING.LESSER",
                     "f/x.py": "f/LICENCE", "g/x.py": None}


def best_statement(texts, text):
    """The most similar statement of ``text``, from the cosines of all its lines and stretches.

    Stretches are laid where a telling word stands as in the statement: one without which no text is similar enough."""
    spoken = [(name, findall("[a-z0-9]+", s.lower())) for name, s in STATEMENTS]
    known = {t for _, s in spoken for t in s} | {t for _, s in full_texts() for t in findall("[a-z0-9]+", s.lower())}
    held = Counter(t for x in texts for t in set(findall("[a-z0-9]+", x.lower())))

    def rarity(term):
        return log((len(texts) + 1) / ((held[term] if term in known else 0) + 1)) + 1

    def vector(terms):
        weights = {t: n * rarity(t) for t, n in Counter(terms).items()}
        norm = sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()}

    statements = [(name, vector(terms)) for name, terms in spoken]
    lines, words = text.split("\n"), findall("[a-z0-9]+", text.lower())
    units = {tuple(findall("[a-z0-9]+", u.lower())) for u in [*lines, *map(" ".join, zip(lines, lines[1:]))]}
    for (_, terms), (_, weights) in zip(spoken, statements):
        order = sorted(weights, key=lambda t: (rarity(t), t))
        telling = {t for i, t in enumerate(order) if sum(weights[x] ** 2 for x in order[:i + 1]) >= 0.64}
        if len(terms) >= LONG_STATEMENT:
            starts = {max(i - j, 0) for i, w in enumerate(words) for j, t in enumerate(terms) if w == t and t in telling}
            units |= {tuple(words[i:i + len(terms)]) for i in starts}
    found = [(-round(sum(w * unit.get(t, 0) for t, w in weights.items()), 6), name)
             for unit in map(vector, filter(None, units)) for name, weights in statements]
    return min((x for x in found if x[0] <= -0.8), default=(None, None))


def test_matches_all_cosines(spark):
    rng, texts = random.Random(5), []
    for i in range(40):
        words = rng.choice(STATEMENTS)[1].split()
        for _ in range(rng.randrange(6)):  # made-up damage, so that some statements fall below the threshold
            words[rng.randrange(len(words))] = rng.choice(["the", "license", "x", "software"])
        cut = rng.randrange(len(words))
        texts.append("\n".join(["some code of the file", " ".join(words[:cut]), " ".join(words[cut:]), "more code"]))
    frame = spark.createDataFrame([(f"{i}", t) for i, t in enumerate(texts)], "path string, text string")
    found = {int(r.path): (r.license, r.similarity) for r in file_licenses(frame).collect()}
    for i, text in enumerate(texts):
        minus, name = best_statement(texts, text)
        assert found[i][0] == name, (text, found[i], minus, name)
        assert name is None or abs(found[i][1] + minus) < 2e-6
    assert {None} < {name for name, _ in found.values()}
