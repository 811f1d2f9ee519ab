"""Scores text quality from document statistics by regularised quadratic discriminant analysis.

Each class gets a mean and a covariance of the transformed statistics. The
covariances are shrunk towards the pooled one and factored once; a document's
score compares its two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.llm.tables import map_texts, read_table, stored, texts_of

# Groups of bytes whose shares of the text are statistics.
BYTE_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?'\"()-",
    "shout": b"!",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
    "line": b"\n",
}
SIZE = len(BYTE_GROUPS) + 4
_GROUP_OF = np.zeros((256, len(BYTE_GROUPS)))
for _i, _group in enumerate(BYTE_GROUPS.values()):
    _GROUP_OF[list(_group), _i] = 1
_FLOOR = 1e-3


def text_statistics(text: str) -> np.ndarray:
    """Transformed statistics of one text; an empty text gives the values of a text without words.

    Logarithms of the share of each byte group, of words per line, of the mean
    word length and of the number of words, and the shares of distinct words
    and of distinct lines.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(data, minlength=256) @ _GROUP_OF
    words, lines = text.split(), text.split("\n")
    sample = [
        np.log(len(words) + 1.0),
        np.log((len(data) + 1.0) / (len(words) + 1.0)),
        len(set(words)) / np.sqrt(len(words) + 1.0),
        len(set(lines)) / len(lines),
    ]
    return np.concatenate([np.log(counts / max(len(data), 1) + _FLOOR), sample])


@dataclass
class Discriminant:
    """Two Gaussian classes with cached Cholesky factors of their precisions."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sums: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float) -> Discriminant:
        """From each class's row count, sum and sum of outer products."""
        total = sum(n for n, _, _ in sums.values())
        means = {c: s / n for c, (n, s, _) in sums.items()}
        scatter = {c: ss - np.outer(s, s) / n for c, (n, s, ss) in sums.items()}
        pooled = sum(scatter.values()) / total
        ridge = np.eye(len(pooled)) * (1e-3 + 0.01 * np.trace(pooled) / len(pooled))
        whiteners, offsets = [], []
        for c in (0, 1):
            n = sums[c][0]
            covariance = (1 - shrinkage) * scatter[c] / n + shrinkage * pooled + ridge
            factor = np.linalg.cholesky(covariance)
            whiteners.append(np.linalg.inv(factor).T)
            offsets.append(np.log(n / total) - np.log(np.diag(factor)).sum())
        return cls(np.array([means[0], means[1]]), np.array(whiteners), np.array(offsets))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        density = [
            o - 0.5 * (((rows - m) @ w) ** 2).sum(axis=1) for m, w, o in zip(self.means, self.whiteners, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def _statistics(docs: DataFrame) -> DataFrame:
    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = [text_statistics(t) for t in texts_of(batch)]
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                              ["doc_id", "statistics"])

        return step

    return map_texts(docs, make, "doc_id long, statistics array<double>")


def _class_sums(rows: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Per label the count, sum and sum of outer products, added up on the executors."""

    def run(batches):
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            values = np.array(batch.column("statistics").to_pylist()).reshape(-1, SIZE)
            for label in np.unique(labels):
                own = values[labels == label]
                sums = np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sums), label), pa.int32()), pa.array(np.arange(len(sums)), pa.int32()),
                     pa.array(sums)], ["label", "place", "value"])

    added = (
        rows.mapInArrow(run, "label int, place int, value double").groupBy("label", "place")
        .agg(F.sum("value").alias("value")).collect()
    )
    found = {label: np.zeros(1 + SIZE + SIZE * SIZE) for label in (0, 1)}
    for row in added:
        found[row["label"]][row["place"]] = row["value"]
    return {c: (v[0], v[1 : 1 + SIZE], v[1 + SIZE :].reshape(SIZE, SIZE)) for c, v in found.items()}


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, shrinkage: float = 0.1) -> DataFrame:
    """A quality score from 0 to 1 for each text, learned from ``labels`` (doc_id, label 0 or 1).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. NULL texts
    count as empty, and empty texts are scored like others. Repeated rows each
    get a row. Labels that are NULL or neither 0 nor 1 are ignored. If a class
    has no labelled document, every score is the share of the other: 0 or 1,
    or 0.5 without any label. ``predicted`` is 1 from ``threshold`` on.
    """
    rows = stored(_statistics(docs), "quality")
    known = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label"))
    sums = _class_sums(rows.join(known, "doc_id").select("label", "statistics"))
    counts = [sums[0][0], sums[1][0]]
    model = Discriminant.fit(sums, shrinkage) if min(counts) > 0 else None
    fixed = 0.5 if not sum(counts) else float(counts[1] > 0)

    def run(batches):
        for batch in batches:
            values = np.array(batch.column("statistics").to_pylist()).reshape(-1, SIZE)
            scores = model.score(values) if model else np.full(len(values), fixed)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return rows.mapInArrow(run, "doc_id long, score double, predicted int")


def fold(parts: int):
    """The fold of a document: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out of learning."""
    labels = read_table(spark, tables, "labels").where(fold(4) != 2).selectExpr("doc_id", "quality AS label")
    scored = score_quality(read_table(spark, tables, "documents"), labels)
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")
