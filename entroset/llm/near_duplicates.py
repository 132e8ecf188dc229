"""Near-duplicate documents by b-bit MinHash.

Every text becomes a set of word shingles, and every set a row of minima under
many hash functions.  Groups of whole minima (bands) propose candidates.  Of
each minimum only the lowest bits are kept, packed into integers, and the share
of equal bits, corrected for chance, estimates how alike two sets are.  Pairs
that can reach the threshold are then confirmed on their full sets.

Texts with equal sets are one class from the start.  Within a band's bucket the
classes are first compared with a pivot.  What the pivots leave unconnected is
then compared within every bucket again, packed bits against packed bits, as the
pivot of a bucket can be unlike two texts that are alike.  A text with few
candidates is confirmed pair by pair; where many texts have many, their sets are
compared block against block, so that crowds never become rows of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta
from .components import between, connected_components, joined
from .storage import stored, texts_of

#: Sets compared with others at once.
BLOCK_BYTES = 1 << 20

#: Packed signatures compared with others at once.
BLOCK_ROWS = 4096

#: Candidates in a block up to which a text is confirmed pair by pair.
FEW = 4

#: Bits of a filter for each id in it, so that one in as many others passes, and the most in all.
FILTER_BITS = 32
MOST_FILTER_BITS = 1 << 28

SIGNATURE_SCHEMA = ("doc_id long, n_shingles long, set_low long, set_high long, "
                    "bits array<long>, bands array<long>")


def _shingle_sets(part: pa.RecordBatch, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every row, and their offsets."""
    data, offsets = ta.utf8_buffer(part.column("text"))
    data = ta.LOWER[data]
    starts, ends, words = ta.word_spans(data, offsets, ta.WHITE_SPACE)
    first, last, at = ta.windows(words, shingle_words, short=True)
    shingles = ta.span_hashes(ta.word_hashes(data, starts, ends), first, last)
    sets = [np.unique(shingles[at[i]:at[i + 1]]) for i in range(part.num_rows)]
    return (np.concatenate(sets) if sets else shingles,
            np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]))


def _longs(rows: np.ndarray) -> pa.Array:
    """A two-dimensional array as an Arrow column of lists of longs."""
    flat = pa.array(np.ascontiguousarray(rows).view(np.int64).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), flat)


def _signatures(batches: Iterator[pa.RecordBatch], shingle_words: int, n_bands: int,
                band_rows: int, n_bits: int) -> Iterator[pa.RecordBatch]:
    n_hashes = n_bands * band_rows
    factors = ta.mix(np.arange(n_hashes, dtype=np.uint64), 1) | np.uint64(1)
    words = ceil(n_hashes / 64)
    for part in ta.slices(batches):
        shingles, at = _shingle_sets(part, shingle_words)
        full = np.flatnonzero(np.diff(at))
        minima = np.zeros((n_hashes, part.num_rows), np.uint64)
        prints = np.zeros((2, part.num_rows), np.uint64)
        if len(full):
            for row, factor in zip(minima, factors):
                row[full] = np.minimum.reduceat((shingles * factor) >> np.uint64(20), at[full])
            for row, seed in zip(prints, (3, 4)):
                row[full] = np.add.reduceat(ta.mix(shingles, seed), at[full])
        minima = ta.mix(minima)
        bands = np.zeros((n_bands, part.num_rows), np.uint64)
        for i, row in enumerate(minima):
            band = i // band_rows
            bands[band] = ta.mix(bands[band] ^ row, band)
        planes = []
        for bit in range(n_bits):
            plane = np.zeros((part.num_rows, words * 64), np.uint8)
            plane[:, :n_hashes] = (minima.T >> np.uint64(bit)) & np.uint64(1)
            planes.append(np.packbits(plane, axis=1).view(np.int64))
        yield pa.record_batch([
            part.column("doc_id"), pa.array(np.diff(at)), *(pa.array(p.view(np.int64)) for p in prints),
            _longs(np.concatenate(planes, axis=1)), _longs(bands.T)],
            names=["doc_id", "n_shingles", "set_low", "set_high", "bits", "bands"])


def signatures(documents: DataFrame, shingle_words: int, n_bands: int, band_rows: int,
               n_bits: int) -> DataFrame:
    """One row per text: set size, set fingerprint, packed low bits, band keys."""
    return texts_of(documents).mapInArrow(
        lambda batches: _signatures(batches, shingle_words, n_bands, band_rows, n_bits),
        SIGNATURE_SCHEMA)


def estimated_similarity(left: Column, right: Column, n_hashes: int, n_bits: int) -> Column:
    """Jaccard similarity from packed low bits, corrected for chance matches."""
    words = ceil(n_hashes / 64)
    differing = F.lit(0)
    for word in range(words):
        either = F.lit(0).cast("long")
        for plane in range(n_bits):
            at = plane * words + word
            either = either.bitwiseOR(left[at].bitwiseXOR(right[at]))
        differing = differing + F.bit_count(either)
    chance = 0.5 ** n_bits
    return ((1 - differing / F.lit(float(n_hashes))) - chance) / (1 - chance)


def _signature_block(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Offsets of the lists, and ids, groups, set sizes and packed bits of all their members."""
    offsets = lists.offsets.to_numpy()
    ids, groups, sizes, bits = lists.flatten().flatten()
    return (offsets - offsets[0], ids.to_numpy(), groups.to_numpy(), sizes.to_numpy(),
            bits.flatten().to_numpy().view(np.uint64).reshape(len(ids), -1))


def _spanning(alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of a matrix that connect the same rows and columns as all its true ones."""
    rows, columns, tree = [], [], np.arange(alike.shape[1])
    for i in np.flatnonzero(alike.any(axis=1)):
        held = np.flatnonzero(alike[i])
        trees, first = np.unique(tree[held], return_index=True)
        rows.append(np.full(len(first), i))
        columns.append(held[first])
        if len(trees) > 1:
            tree[np.isin(tree, trees)] = trees[0]
    return np.concatenate(rows), np.concatenate(columns)


def _candidates_between(batches: Iterator[pa.RecordBatch], percent: int, most_differing: float,
                        n_bits: int) -> Iterator[pa.RecordBatch]:
    """Candidates of different groups in two blocks of one bucket.

    A pair is named itself if one of the two has few candidates.  The others are
    only connected, by pairs marked as crowded."""
    for batch in batches:
        found = []
        at_x, ids_x, groups_x, sizes_x, bits_x = _signature_block(batch.column("outside"))
        at_y, ids_y, groups_y, sizes_y, bits_y = _signature_block(batch.column("block"))
        words = bits_x.shape[1] // n_bits
        for i in range(batch.num_rows):
            y = slice(at_y[i], at_y[i + 1])
            planes, strips = bits_y[y].T, []
            step = max(1, (1 << 17) // planes.shape[1])
            for start in range(at_x[i], at_x[i + 1], step):
                x = slice(start, min(start + step, at_x[i + 1]))
                differing = np.zeros((x.stop - x.start, planes.shape[1]), np.uint16)
                for word in range(words):
                    either = bits_x[x, word, None] ^ planes[word]
                    for at in range(word + words, n_bits * words, words):
                        either |= bits_x[x, at, None] ^ planes[at]
                    differing += np.bitwise_count(either)
                size = sizes_x[x, None]
                strips.append((differing <= most_differing) & (groups_x[x, None] != groups_y[y])
                              & (100 * size >= percent * sizes_y[y]) & (100 * sizes_y[y] >= percent * size))
            alike = np.concatenate(strips)
            if not alike.any():
                continue
            single = alike & ((alike.sum(axis=1) <= FEW)[:, None] | (alike.sum(axis=0) <= FEW))
            crowded = alike & ~single
            for pairs, many in ((single, False), (crowded, True)):
                if pairs.any():
                    a, b = _spanning(pairs) if many else np.nonzero(pairs)
                    found.append((ids_x[at_x[i] + a], ids_y[at_y[i] + b], np.full(len(a), many)))
        if found:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], names=["a", "b", "crowded"])


def _candidates_across(shared: DataFrame, groups: DataFrame, classes: DataFrame, percent: int,
                       most_differing: float, n_bits: int) -> DataFrame:
    """Candidates (a < b, crowded) of different groups that share a bucket.

    ``shared`` holds (id, band).  In each bucket all that is outside the largest
    group is compared with the whole bucket, inside tasks."""
    placed = (shared.select("id", "band").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    buckets = (placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("band").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"),
                                    F.count(F.lit(1)).alias("groups")).where("groups > 1")
               .select("band", F.col("largest.component").alias("largest"),
                       F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")))
    several = (placed.join(buckets, "band").join(classes.select("id", "n_shingles", "bits"), "id")
               .withColumn("slot", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    held = F.struct("id", "component", "n_shingles", "bits")
    blocks = several.groupBy("band", "slot", "blocks").agg(
        F.collect_list(held).alias("block"),
        F.collect_list(F.when(F.col("component") != F.col("largest"), held)).alias("outside"))
    blocks = stored(blocks, "buckets")
    alone = blocks.where("blocks = 1").select("outside", "block")
    crossed = (blocks.where("blocks > 1 and size(outside) > 0").select("band", "outside", F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("slot"))
        .join(blocks.where("blocks > 1").select("band", "slot", "block"), ["band", "slot"]).select("outside", "block"))
    return (alone.unionByName(crossed).mapInArrow(
        lambda batches: _candidates_between(batches, percent, most_differing, n_bits), "a long, b long, crowded boolean")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "crowded").distinct())


def _shared_enough(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch.column(n).to_pylist() for n in ("left", "right"))
        keep = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _likely(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose doc_id is among ``ids``, and a few others.

    Every task gets one bit for each id, at a place that its hash gives.  So texts are
    picked where they are read, and none is shuffled to meet its id."""
    n_bits = min(FILTER_BITS * max(ids.count(), 1), MOST_FILTER_BITS)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(n_bits))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    # One task fills a bucket, as every partial bitmap would be as large as the whole one.
    bitmaps = (ids.select(bucket.alias("bucket"), bit.alias("bit")).repartition("bucket")
               .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bitmap")))
    octet = F.conv(F.hex(F.substr("bitmap", (F.floor(F.col("bit") / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (texts.withColumns({"bucket": bucket, "bit": bit}).join(F.broadcast(bitmaps), "bucket")
            .where(F.getbit(octet, (F.col("bit") % 8).cast("int")) == 1).select("doc_id", "text"))


def _sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for part in ta.slices(batches):
        shingles, at = _shingle_sets(part, shingle_words)
        yield pa.record_batch([part.column("doc_id"), pa.array(
            [shingles[at[i]:at[i + 1]].tobytes() for i in range(part.num_rows)], pa.binary())],
            names=["id", "shingles"])


def _links_between(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between two blocks of sets whose groups differ."""
    for batch in batches:
        for outside, block in zip(batch.column("outside").to_pylist(), batch.column("block").to_pylist()):
            sets = [np.frombuffer(x["shingles"], np.uint64) for x in outside + block]
            sizes = np.array([len(x) for x in sets])
            _, codes = np.unique(np.concatenate(sets), return_inverse=True)
            at = np.concatenate([[0], np.cumsum(sizes)])
            first = len(outside)
            held, sizes_held = codes[at[first]:], sizes[first:]
            groups = np.array([x["component"] for x in block])
            found, present = [], np.zeros(codes.max() + 1, bool)
            for i, x in enumerate(outside):
                own = codes[at[i]:at[i + 1]]
                present[own] = True
                shared = np.add.reduceat(present[held].astype(np.int64), at[first:-1] - at[first])
                present[own] = False
                alike = 100 * shared >= percent * (sizes_held + len(own) - shared)
                found += [(x["id"], block[j]["id"]) for j in np.flatnonzero(alike & (groups != x["component"]))]
            if found:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])


def _links_across(near: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join different groups of one family.

    A family is what the candidates ``near`` connect, confirmed or not.  Where it holds several
    groups, all that is outside its largest is compared with the whole family,
    block against block, so that no pair of documents becomes a row."""
    families = connected_components(between(near, groups).select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    placed = (sets.dropDuplicates(["id"]).withColumn("size", F.octet_length("shingles"))
              .join(groups.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id"))
              .join(families.select(F.col("node").alias("component"), F.col("component").alias("family")), "component"))
    sizes = stored(placed.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
                   .groupBy("family").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("size").alias("size"))
                   .select("family", F.col("largest.component").alias("largest"),
                           F.ceil(F.col("size") / BLOCK_BYTES).cast("int").alias("blocks")), "families")
    several = placed.join(sizes, "family").withColumn("slot", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    held = F.collect_list(F.struct("id", "component", "shingles"))
    blocks = several.groupBy("family", "slot").agg(held.alias("block"))
    outside = (several.where("component != largest").groupBy("family", "blocks", F.col("slot").alias("from"))
               .agg(held.alias("outside"))
               .withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return stored(outside.join(blocks, ["family", "slot"]).select("outside", "block").mapInArrow(
        lambda batches: _links_between(batches, percent), "a long, b long"), "links")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80,
                    n_bands: int = 40, band_rows: int = 5, n_bits: int = 2) -> DataFrame:
    """Groups of documents whose shingle sets are alike.

    Two documents are linked when their sets of lower-cased word shingles share
    at least ``percent`` of their union.  Returns a row for each input row:
    doc_id, n_shingles (set size), component_id (smallest doc_id reachable over
    links, itself included) and kept (whether that is the row's own id).

    A text of fewer words than a shingle is one shingle; null, empty and blank
    texts have none and link with nothing.  Rows that repeat a doc_id count as
    one document; a row without an id can follow a group but never lead one.
    With the default bands a pair at the threshold is missed as a candidate
    once in ten million."""
    n_hashes = n_bands * band_rows
    signed = stored(signatures(documents, shingle_words, n_bands, band_rows, n_bits), "signatures")
    leaders = signed.where("n_shingles > 0").groupBy("set_low", "set_high").agg(F.min("doc_id").alias("id"))
    classes = stored(signed.join(
        leaders.where("id is not null"), (signed.doc_id == leaders.id) & (signed.set_low == leaders.set_low)
        & (signed.set_high == leaders.set_high), "left_semi")
        .select(F.col("doc_id").alias("id"), "n_shingles", "bits", "bands"), "classes")
    members = classes.select("id", F.explode("bands").alias("band"))

    spread = sqrt(percent / 100 * (1 - percent / 100) / n_hashes) / (1 - 0.5 ** n_bits)
    least = percent / 100 - 6 * spread
    likeness = estimated_similarity(F.col("x.bits"), F.col("y.bits"), n_hashes, n_bits)

    def estimated(pairs: DataFrame) -> DataFrame:
        """Candidates (a < b) that sizes and estimates let reach the threshold."""
        return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                .join(classes.alias("x"), F.col("a") == F.col("x.id"))
                .join(classes.alias("y"), F.col("b") == F.col("y.id"))
                .where(100 * F.least("x.n_shingles", "y.n_shingles")
                       >= percent * F.greatest("x.n_shingles", "y.n_shingles"))
                .select("a", "b", likeness.alias("estimate"))
                .where(F.col("estimate") >= least))

    pivots = (members.groupBy("band").agg(F.min(F.struct(F.xxhash64("id", "band"), "id")).alias("first"),
                                          F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("band", F.col("first.id").alias("pivot")))
    shared = stored(members.join(pivots, "band"), "shared")
    near = stored(estimated(shared.where("id != pivot")
                            .select(F.col("id").alias("a"), F.col("pivot").alias("b"))), "candidates")

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def sets_of(ids: DataFrame) -> DataFrame:
        return stored(_likely(texts_of(documents), ids).mapInArrow(
            lambda batches: _sets(batches, shingle_words), "id long, shingles binary"), "sets")

    sets = sets_of(ends(near))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are alike enough."""
        return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
                .select("a", "b", "left", "right")
                .mapInArrow(lambda batches: _shared_enough(batches, percent), "a long, b long"))

    # Each class first tries the partner that it resembles most, then what is still apart.
    best = near.groupBy("b").agg(F.max(F.struct("estimate", "a")).alias("top")).select(F.col("top.a"), "b")
    groups = stored(connected_components(confirmed(best)), "groups")
    groups = stored(joined(groups, stored(confirmed(between(near, groups)), "links")), "groups")

    # A bucket's pivot can be unlike two texts that are alike: compare what is apart with each other.
    most_differing = n_hashes * (1 - 0.5 ** n_bits) * (1 - least)
    apart = stored(_candidates_across(shared, groups, classes, percent, most_differing, n_bits), "apart")
    if not apart.isEmpty():
        sets = sets.unionByName(sets_of(ends(apart).join(ends(near), "doc_id", "left_anti")))
        groups = stored(joined(groups, stored(confirmed(apart.where("not crowded")), "links")), "groups")
        crowded = apart.where("crowded").select("a", "b")
        if not crowded.isEmpty():
            groups = joined(groups, _links_across(crowded, groups, sets, percent))

    named = leaders.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "set_low", "set_high", F.coalesce("component", "id").alias("component"))
    return (signed.join(named, ["set_low", "set_high"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
