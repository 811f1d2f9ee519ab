"""Scores toxicity with a factorisation machine over hashed terms.

Besides a weight, every term has a short vector; the products of these
vectors add a weight to each pair of terms, so that words which are harmless
alone can count together.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.llm.quality import fold
from contactlake.llm.tables import map_texts, read_table, texts_of

BUCKETS = 1 << 20
_WORDS = re.compile(r"\w+").findall
STRETCH = 1 << 18  # terms summed at once


class TermHasher:
    """The distinct hashed terms of a text, each a bucket number.

    Terms are the lower-case words, and their stems (first letters) that two
    or three different words of the text share, which finds word families
    whose single members are too rare to learn.
    """

    STEMS = (5, 7)

    def __init__(self, remembered: int = 500_000):
        self._known: dict[str, int] = {}
        self._remembered = remembered

    def __call__(self, text: str) -> np.ndarray:
        words = set(_WORDS(text.lower()))
        if len(self._known) > self._remembered:
            self._known.clear()
        for w in words.difference(self._known):
            self._known[w] = zlib.crc32(w.encode()) % BUCKETS
        terms = set(map(self._known.__getitem__, words))
        for length in self.STEMS:
            shared = Counter([w[:length] for w in words if len(w) > length])
            terms.update(zlib.crc32(f"{stem}*{min(n, 3)}".encode()) % BUCKETS for stem, n in shared.items() if n > 1)
        return np.sort(np.fromiter(terms, np.int32, len(terms)))


def _sums(keys: np.ndarray, values: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
    """The sum of ``values[places]`` for each key, a stretch at a time to keep temporary arrays small."""
    total = np.zeros(count)
    for i in range(0, len(keys), STRETCH):
        total += np.bincount(keys[i : i + STRETCH], values[places[i : i + STRETCH]], count)
    return total


@dataclass
class TermRows:
    """Sets of terms in two arrays, which take a few bytes a term: the ``row`` and the ``term`` of each."""

    count: int
    row: np.ndarray
    term: np.ndarray

    @classmethod
    def of(cls, sets: list[np.ndarray]) -> TermRows:
        row = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
        return cls(len(sets), row, np.concatenate([np.zeros(0, np.int32), *sets]))

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """The sum of the terms' values in each row."""
        return _sums(self.row, values, self.term, self.count)

    def per_term(self, values: np.ndarray, terms: int) -> np.ndarray:
        """The sum of the rows' values for each term."""
        return _sums(self.term, values, self.row, terms)


@dataclass
class FactorizationMachine:
    """Scores sets of terms: a bias, a weight per term and the inner products of the terms' factors."""

    terms: np.ndarray  # sorted bucket numbers with a weight; others have none
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # a row for each component

    def sums(self, rows: TermRows) -> np.ndarray:
        """The summed factors of each row's terms."""
        return np.array([rows.per_row(f) for f in self.factors])

    def margin(self, rows: TermRows, sums: np.ndarray) -> np.ndarray:
        own = rows.per_row(self.weights - 0.5 * (self.factors**2).sum(axis=0))
        return self.bias + own + 0.5 * (sums**2).sum(axis=0)

    def score(self, rows: TermRows, sums: np.ndarray | None = None) -> np.ndarray:
        margin = self.margin(rows, self.sums(rows) if sums is None else sums)
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))

    def rows(self, texts: TermRows) -> TermRows:
        """The terms of ``texts`` as places in the model, without those that it lacks."""
        place = np.searchsorted(self.terms, texts.term).astype(np.int32)
        known = np.append(self.terms, -1)[place] == texts.term
        return TermRows(texts.count, texts.row[known], place[known])


def fit(texts: TermRows, labels: np.ndarray, least_docs: int = 3, rank: int = 4, steps: int = 400,
        penalty: float = 5e-4, pair_penalty: float = 0.05, seed: int = 7) -> FactorizationMachine:
    """Logistic loss with penalties on the size of weights and the square of factors, minimised by Adam over all rows.

    All terms of ``least_docs`` texts take part, as a term that tells nothing
    alone may do so beside another. The penalties keep the many others near
    zero; that on factors is the larger one: pairs explain only what single
    terms don't.
    """
    chosen = np.flatnonzero(np.bincount(texts.term, minlength=1) >= least_docs).astype(np.int32)
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(chosen, 0.0, np.zeros(len(chosen)), rng.normal(0, 0.05, (rank, len(chosen))))
    x = model.rows(TermRows(texts.count + 1, texts.row, texts.term))  # a text without known terms is not toxic
    y = np.append(labels, 0).astype(np.float64)
    share = y.mean()
    weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)) / len(y)
    first = [np.zeros(1), np.zeros_like(model.weights), np.zeros_like(model.factors)]
    second = [m.copy() for m in first]
    for step in range(1, steps + 1):
        sums = model.sums(x)
        error = (model.score(x, sums) - y) * weight
        pulled = x.per_term(error, len(chosen))
        crossed = np.array([x.per_term(error * s, len(chosen)) for s in sums]) - pulled * model.factors
        gradients = [np.array([error.sum()]), pulled + penalty * model.weights / np.sqrt(model.weights**2 + 1e-4), crossed + pair_penalty * model.factors]
        moves = []
        for i, g in enumerate(gradients):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g**2
            moves.append(0.05 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8))
        model.bias -= float(moves[0][0])
        model.weights, model.factors = model.weights - moves[1], model.factors - moves[2]
    return model


def _labelled_terms(docs: DataFrame, labels: DataFrame, most: int) -> tuple[TermRows, np.ndarray]:
    """Terms and labels of at most ``most`` labelled documents, chosen by a hash of their ids."""
    known = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def run(batches):
        hasher = TermHasher()
        for batch in batches:
            terms = [hasher(t).tobytes() for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(terms, pa.binary())], ["label", "terms"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = texts.join(F.broadcast(sample), "doc_id").select("label", "text")
    found = rows.mapInArrow(run, "label int, terms binary").collect()
    return TermRows.of([np.frombuffer(r["terms"], np.int32) for r in found]), np.array([r["label"] for r in found], int)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample: int = 10_000) -> DataFrame:
    """A toxicity score from 0 to 1 for each text, learned from ``labels`` (doc_id, label 0 or 1).

    At most ``sample`` labelled documents train the model. ``docs`` has
    ``doc_id`` and ``text``; other columns are ignored. NULL texts count as
    empty; texts without any term of the model get the same low score. Repeated
    rows each get a row. Labels that are NULL or neither 0 nor 1 are ignored.
    Unless both classes are labelled, scores are 0 (only 0 seen, or none) or 1.
    ``predicted`` is 1 from ``threshold`` on.
    """
    texts, seen = _labelled_terms(docs, labels, sample)
    fixed = float(len(seen) > 0 and seen.min() == 1)
    model = fit(texts, seen) if len(set(seen.tolist())) == 2 else None

    def make():
        hasher = TermHasher()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            if model:
                scores = model.score(model.rows(TermRows.of([hasher(t) for t in texts_of(batch)])))
            else:
                scores = np.full(batch.num_rows, fixed)
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()),
                 pa.array((scores >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

        return step

    return map_texts(docs, make, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out of learning."""
    labels = read_table(spark, tables, "labels").where(fold(3) != 1).selectExpr("doc_id", "toxic AS label")
    scored = score_toxicity(read_table(spark, tables, "documents"), labels)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")
