"""Toxicity of documents from their nearest labelled examples.

Documents are TF-IDF vectors over the terms that tell toxic from clean examples
apart.  An inverted index over the examples keeps, for every term and every
block of examples, the largest weight; a search visits blocks from the highest
possible similarity down and stops once no block can hold a nearer example, so
the neighbours are exact.  They vote in proportion to their similarity, and
serve as the evidence for the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta
from .storage import stored

#: Labelled documents that serve as examples, at most.
EXAMPLES = 20_000
#: Terms that documents are compared by, at most.
TERMS = 2_000
#: Chi-square value from which a term counts as telling the classes apart; chance alone exceeds it once in a million terms.
SIGNIFICANT = 24.0
NEIGHBOURS = 30
BLOCK_EXAMPLES = 64


def _terms(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lower-cased words, and the row of each."""
    data, offsets = ta.utf8_buffer(part.column("text"))
    data = ta.LOWER[data]
    starts, ends, at = ta.word_spans(data, offsets, ta.PUNCTUATION)
    return ta.word_hashes(data, starts, ends), np.repeat(np.arange(part.num_rows), np.diff(at))


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in ta.slices(batches):
        terms, rows = _terms(part)
        order = np.lexsort((rows, terms))
        terms, rows = terms[order], rows[order]
        once = np.ones(len(terms), bool)
        once[1:] = (np.diff(terms) != 0) | (np.diff(rows) != 0)
        terms, rows = terms[once], rows[once]
        toxic = part.column("toxic").to_numpy().astype(np.int64)[rows]
        found, at = np.unique(terms, return_index=True)
        total = np.diff(np.append(at, len(terms)))
        bad = np.add.reduceat(toxic, at) if len(at) else total
        yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(total), pa.array(bad)],
                              names=["term", "n", "n_toxic"])


def _vectors(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in ta.slices(batches):
        terms, rows = _terms(part)
        at = np.minimum(np.searchsorted(vocabulary, terms), max(len(vocabulary) - 1, 0))
        known = vocabulary[at] == terms if len(vocabulary) else np.zeros(len(terms), bool)
        keys, counts = np.unique(rows[known] * len(vocabulary) + at[known], return_counts=True)
        rows, terms = np.divmod(keys, max(len(vocabulary), 1))
        offsets = pa.array(np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32))
        yield pa.record_batch([
            part.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(terms.astype(np.int32))),
            pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32)))],
            names=["doc_id", "terms", "counts"])


def _holders(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """How many documents hold each term."""
    counts = np.zeros(size, np.int64)
    for batch in batches:
        counts += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
    yield pa.record_batch([pa.array(np.arange(size, dtype=np.int32)), pa.array(counts)], names=["term", "n"])


class ExampleIndex:
    """Labelled examples, searched by exact TF-IDF cosine."""

    def __init__(self, examples: list[tuple[int, list[int], list[int], int]], idf: np.ndarray):
        """``examples`` holds (doc_id, terms, counts, toxic)."""
        self._idf = idf
        bare = [toxic for _, terms, _, toxic in examples if not terms]
        held = [e for e in examples if e[1]]
        # Examples with the same leading terms share blocks, which keeps the bounds tight.
        places = sorted(range(len(held)), key=lambda row: self._leading(*held[row][1:3]))
        self._rows = np.array(places, np.int64)
        self.ids = [e[0] for e in held]
        self.toxic = np.array([e[3] for e in held], np.float64)
        everyone = [e[3] for e in examples]
        self.base = (sum(everyone) + 1) / (len(everyone) + 2)
        self.without = (sum(bare) + self.base) / (len(bare) + 1)
        blocks = -(-len(held) // BLOCK_EXAMPLES)
        self._weights = np.zeros((len(idf), blocks * BLOCK_EXAMPLES), np.float32)
        for place, row in enumerate(places):
            _, terms, counts, _ = held[row]
            self._weights[terms, place] = self._vector(terms, counts)
        self._weights = self._weights.reshape(len(idf), blocks, BLOCK_EXAMPLES)
        self._largest = self._weights.max(axis=2)

    def _leading(self, terms, counts) -> list[int]:
        """Terms by falling weight."""
        return np.asarray(terms)[np.argsort(-self._vector(terms, counts), kind="stable")].tolist()

    def _vector(self, terms, counts) -> np.ndarray:
        weights = (1 + np.log(counts)) * self._idf[terms]
        return weights / np.sqrt((weights ** 2).sum())

    def nearest(self, terms, counts, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Rows and similarities of the ``k`` nearest examples that share a term."""
        vector = self._vector(terms, counts)
        bounds = vector @ self._largest[terms]
        order = np.argsort(-bounds, kind="stable")
        rows, likeness, start, step = np.zeros(0, np.int64), np.zeros(0), 0, 1
        while True:
            least = likeness[-1] if len(rows) == k else 0.0
            # A block that can only tie holds no nearer example; weights are exact to six places.
            blocks = order[start:start + step]
            blocks = blocks[bounds[blocks] > (least + 1e-6 if least else 0)]
            if not len(blocks):
                return rows, likeness
            near = np.tensordot(vector, self._weights[terms[:, None], blocks], 1)
            at, within = np.nonzero(near > max(least - 1e-6, 0))
            rows = np.concatenate([rows, self._rows[blocks[at] * BLOCK_EXAMPLES + within]])
            likeness = np.concatenate([likeness, near[at, within]])
            best = np.lexsort((rows, -likeness.round(6)))[:k]
            rows, likeness = rows[best], likeness[best]
            start, step = start + step, 2 * step

    def score(self, rows: np.ndarray, likeness: np.ndarray, own: int | None = None) -> tuple[float, list[dict]]:
        """Chance that a document is toxic, and its nearest examples, from one neighbour more
        than needed; the document itself (``own``) is none of them."""
        others = np.array([self.ids[r] != own for r in rows.tolist()], bool)
        rows, likeness = rows[others][:NEIGHBOURS], likeness[others][:NEIGHBOURS]
        votes = likeness @ self.toxic[rows]
        evidence = [{"doc_id": self.ids[r], "similarity": float(s), "toxic": int(self.toxic[r])}
                    for r, s in zip(rows[:3].tolist(), likeness[:3])]
        return float((votes + self.base) / (likeness.sum() + 1)), evidence


def _scores(batches: Iterator[pa.RecordBatch], index: ExampleIndex) -> Iterator[pa.RecordBatch]:
    near: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}
    evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
    for batch in batches:
        found = []
        for doc_id, *key in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "terms", "counts"))):
            if not key[0]:
                found.append((index.without, []))
                continue
            key = tuple(map(tuple, key))
            if key not in near:
                if len(near) >= 100_000:
                    near.clear()
                near[key] = index.nearest(*map(np.array, key), NEIGHBOURS + 1)
            found.append(index.score(*near[key], doc_id))
        yield pa.record_batch([batch.column("doc_id"), pa.array([s for s, _ in found], pa.float64()),
                               pa.array([e for _, e in found], evidence)], names=["doc_id", "score", "evidence"])


def toxicity(documents: DataFrame, labels: DataFrame, held_out: Column | None = None,
             examples: int = EXAMPLES) -> DataFrame:
    """Score the whole text of every document from labelled examples.

    ``labels`` holds doc_id and toxic (0 or 1); rows where ``held_out`` (a
    condition on doc_id) is true are never learnt from.  At most ``examples``
    labelled documents are used, chosen by a hash of their ids; term statistics
    cover all documents.  Returns a row for each document row: doc_id, score (0
    to 1, the chance of label 1) and evidence (the three nearest examples).  An
    example is no neighbour of its own, so its label has no part in its score.

    A document without any telling term, such as a null or empty text, gets the
    rate of toxic ones among such examples; without any labels all get 0.5."""
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    learnt = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where(
        "doc_id is not null and toxic in (0, 1)")
    if held_out is not None:
        learnt = learnt.where(~held_out)
    chosen = stored(learnt.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples), "examples")
    chosen = F.broadcast(chosen)  # at most ``examples`` rows of two numbers
    n_toxic, n_examples = chosen.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    toxic_share = F.lit(n_toxic / max(n_examples, 1))
    expected = F.col("n") * toxic_share
    telling = (texts.join(chosen, "doc_id").select("text", "toxic")
               .mapInArrow(_class_counts, "term long, n long, n_toxic long")
               .groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
               .where(F.lit(0 < n_toxic < n_examples) & (F.col("n") >= 5))
               .withColumn("chi", F.pow(F.col("n_toxic") - expected, F.lit(2.0)) / (
                   expected * (1 - toxic_share) * (1 - F.col("n") / F.lit(float(n_examples + 1)))))
               .where(F.col("chi") >= SIGNIFICANT).orderBy(F.desc("chi"), "term").limit(TERMS))
    vocabulary = np.array(sorted(r.term % 2**64 for r in telling.collect()), np.uint64)
    vectors = stored(texts.mapInArrow(lambda batches: _vectors(batches, vocabulary),
                                      "doc_id long, terms array<int>, counts array<int>"), "vectors")
    holders = np.zeros(len(vocabulary))
    for term, n in (vectors.select("terms").mapInArrow(lambda batches: _holders(batches, len(vocabulary)), "term int, n long")
                    .groupBy("term").agg(F.sum("n")).collect()):
        holders[term] = n
    idf = np.log((vectors.count() + 1) / (holders + 1)) + 1
    known = sorted(map(tuple, vectors.join(chosen, "doc_id").select("doc_id", "terms", "counts", "toxic").collect()))
    index = spark.sparkContext.broadcast(ExampleIndex(known, idf))
    return vectors.mapInArrow(
        lambda batches: _scores(batches, index.value),
        "doc_id long, score double, evidence array<struct<doc_id: long, similarity: double, toxic: int>>")
