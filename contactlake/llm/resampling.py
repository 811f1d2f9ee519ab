"""Draws the documents that most resemble a target set, by hashed importance weights.

Words and pairs of neighbouring words are hashed into buckets. A bucket gains
by how much commoner it is in the target texts than in the corpus, a document
weighs the mean gain of its features, and random noise turns the highest sums
into a weighted sample without replacement.
"""

from __future__ import annotations

import hashlib
import math
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactlake.llm.tables import read_table, slices_by_bytes, stored

BLOCK_BYTES = 1 << 20
PIVOTS = 15
# Lower-cases A-Z; every other ASCII character that is no digit or letter becomes a blank.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
SCORED = ("doc_id", "n_words", "n_features", "weight", "score")


def _feature_hashes(text: bytes):
    """For each block of a text: its number of words, and the crc32 of its words and neighbouring pairs."""
    text, start, before = text.translate(WORD_BYTES), 0, []
    while start < len(text):
        blank = text.find(b" ", start + BLOCK_BYTES)
        end = blank if blank > 0 else len(text)
        words = text[start:end].split()
        start = end
        if not words:
            continue
        single = list(map(crc32, words))
        # A pair's hash continues the hash of its first word and a blank.
        first = before + list(map(crc32, repeat(b" "), single))
        pairs = map(crc32, words if before else words[1:], first)
        before = first[-1:]
        yield len(words), np.array([*single, *pairs], np.int64)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (a column ``text``) fall into each bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for part in slices_by_bytes(batches):
            hashes = [h for text in part.column("text").to_pylist() for _, h in _feature_hashes(text or b"")]
            if hashes:
                total += np.bincount(np.concatenate(hashes) % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    parts = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    s, t, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array(
        [math.floor(1000 * math.log((b + 1.0) * (s + buckets) / ((a + 1.0) * (t + buckets))))
         for a, b in zip(corpus.tolist(), target.tolist())],
        np.int64,
    )


def _noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise of a document, in thousandths; the same in every run."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def _scored(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    def score(batches):
        for part in slices_by_bytes(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                words = features = total = 0
                for n, hashes in _feature_hashes(text or b""):
                    words, features = words + n, features + len(hashes)
                    total += int(gains[hashes % len(gains)].sum())
                weight = total // features if features else 0
                rows.append((doc_id, words, features, weight, weight + _noise(doc_id, seed)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], SCORED)

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    scores = texts.mapInArrow(score, ", ".join(f"{c} long" for c in SCORED))
    return stored(scores.withColumn("row", F.monotonically_increasing_id()), "scores")


def _key(score: Column, doc_id: Column, row: Column) -> Column:
    """Orders by falling score, then id, then stored row, so no two rows are equal."""
    return F.struct((-score).alias("score"), doc_id.alias("doc_id"), row.alias("row"))


def _key_at(keys: DataFrame, place: int) -> Column:
    """The ``place``-th smallest (from 1) of the unique values in the column ``key``.

    Each turn draws random keys among those still possible, counts the rows
    below, at and above each, and keeps the stretch that holds the place.
    """
    turn = 0
    while True:
        drawn = keys.orderBy(F.xxhash64("key.row", F.lit(turn))).limit(PIVOTS).collect()
        pivots = [_key(*(F.lit(v).cast("long") for v in (-r.key.score, r.key.doc_id, r.key.row))) for r in drawn]
        counts = keys.agg(*[F.struct(F.count_if(F.col("key") < p), F.count_if(F.col("key") == p)) for p in pivots])
        low = high = None
        for pivot, (below, equal) in sorted(zip(pivots, counts.first()), key=lambda c: c[1]):
            if below < place <= below + equal:
                return pivot
            if below >= place:
                high = pivot
                break
            low, passed = pivot, below + equal
        if high is not None:
            keys = keys.where(F.col("key") < high)
        if low is not None:
            keys, place = keys.where(F.col("key") > low), place - passed
        turn += 1


def _ranked(rows: DataFrame) -> DataFrame:
    """``rank`` from 1 in key order: the place within a sorted partition after all rows of those before it."""
    placed = stored(rows.orderBy("key").withColumn("place", F.monotonically_increasing_id()), "drawn")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"))  # one row for each partition
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(before, "part").withColumn("rank", rank)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """Ranks the ``percent`` of ``docs`` drawn for their likeness to the texts of ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other
    columns are ignored. Returns ``doc_id, n_features, weight, score, rank``
    for each row of ``docs``; ``rank`` counts from 1 and is NULL for rows not
    drawn. Only texts with at least ``min_words`` words can be drawn. NULL and
    empty texts have no features and weigh 0. Equal scores go to the smaller
    id (NULL first); repeated rows are each ranked. An empty ``docs`` gives no
    rows, and an empty ``target`` favours rare words.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = _scored(docs, gains, seed).withColumn("key", _key(F.col("score"), F.col("doc_id"), F.col("row")))
    able = scored.where(F.col("n_words") >= min_words)
    wanted = percent * able.count() // 100
    columns = ("doc_id", "n_features", "weight", "score", "rank")
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(*columns)
    drawn = (F.col("n_words") >= min_words) & (F.col("key") <= _key_at(able.select("key"), wanted))
    others = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return _ranked(scored.where(drawn)).select(*columns).union(others.select(*columns))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark texts."""
    return resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
