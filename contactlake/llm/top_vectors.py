"""Exact nearest vectors by inner product, from sorted lists without random access.

Each component is a list with an entry for every vector. The entries are sorted
by the length of their vectors, so that reading ends once no later vector is
long enough to qualify. A query reads its lists in order of what they can add
to a score. What it has read, and the length of what it has not, give every
vector a lower and an upper bound; vectors that cannot qualify are not read
further, and the others end up with their exact scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactlake.llm.tables import read_table

SHARD = 16_384  # vectors that one task holds
QUERY_BLOCK = 8_192  # queries that one task answers
STRETCH = 4_096  # entries read of a list before the next list
ROUNDS = 4  # times that a query's bounds are compared while it reads its lists


class SortedLists:
    """The components of a set of vectors of whole numbers, longest vectors first."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.lengths = ids[order], lengths[order]
        self.lists = np.ascontiguousarray(vectors[order].T)
        self.reach = np.abs(self.lists).max(axis=1, initial=0)
        self.entries_read = 0

    def _scores(self, query: np.ndarray, own: int, start: int, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of one stretch of vectors, without those that cannot be among the ``k`` best."""
        held = self.lists[:, start : start + STRETCH]
        places = np.arange(start, start + held.shape[1])
        seen, unread = np.where(self.ids[places] == own, -np.inf, 0), self.lengths[places] ** 2
        order = np.argsort(-np.abs(query) * self.reach, kind="stable")
        for lists in np.array_split(order, min(ROUNDS, len(order))):
            order = order[len(lists) :]
            part = held[lists] if len(places) == held.shape[1] else held[lists[:, None], places - start]
            self.entries_read += part.size
            seen += query[lists] @ part
            if len(order):
                unread -= np.einsum("ij,ij->j", part, part)
                # Rounding of large numbers may not turn a vector away.
                slack = np.sqrt(np.maximum(unread, 0) * (query[order] @ query[order])) * (1 + 1e-9)
                slack += 1e-9 * self.lengths[places] * np.sqrt(query @ query)
                bar = least
                if len(places) > k:
                    bar = max(bar, np.partition(seen - slack, len(places) - k)[len(places) - k])
                can = seen + slack >= bar
                places, seen, unread = places[can], seen[can], unread[can]
        places, seen = places[seen > -np.inf], seen[seen > -np.inf]
        return places, seen

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but those with the query's ``own`` id, ties to smaller ids."""
        places, scores, least = np.zeros(0, np.int64), np.zeros(0), -np.inf
        length = np.sqrt(query @ query) * (1 + 1e-9)
        for start in range(0, len(self.ids), STRETCH):
            if length * self.lengths[start] < least:
                break
            more = self._scores(query, own, start, k, least)
            places, scores = np.append(places, more[0]), np.append(scores, more[1])
            first = np.lexsort((self.ids[places], -scores))[:k]
            places, scores = places[first], scores[first]
            if len(scores) == k:
                least = scores[-1]
        return self.ids[places], scores


def _matrix(table: pa.Table, scale: float) -> tuple[np.ndarray, np.ndarray]:
    values = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    ids = table.column("vec_id").to_numpy()
    return np.floor(values.astype(np.float64).reshape(len(ids), -1) * scale), ids


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. A
    component x counts as floor(scale * x). Vectors that are NULL, empty or
    hold NULL or non-finite components take no part. Only vectors as long as
    the query are compared, and never those with its own id. Ties go to the
    smaller id; a repeated row is a candidate twice, and of queries with the same
    id the smallest vector counts. Scores are exact up to 2**53. Returns query_id, rank (from 1), vec_id and score; queries without
    candidates have no rows.
    """
    whole = F.expr("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
    rows = vectors.select("vec_id", "embedding").where(whole)
    asked = queries.where(whole).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    shards = max(1, -(-rows.count() // SHARD))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.select(
            "vec_id", "embedding", F.size("embedding").alias("width"),
            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other),
        )

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[list] = [[], [], []]
        if len(held) and len(wanted):
            lists, (points, ids) = SortedLists(*_matrix(held, scale)), _matrix(wanted, scale)
            for own, point in zip(ids, points):
                near, scores = lists.best(point, own, k)
                for column, values in zip(found, (np.full(len(near), own), near, scores)):
                    column.append(values.astype(np.int64))
        return pa.table({n: np.concatenate([*c, np.zeros(0, np.int64)]) for n, c in
                         zip(("query_id", "vec_id", "score"), found)})

    keys = ("width", "shard", "block")
    partial = (
        dealt(rows, "shard", shards, "block", blocks).groupBy(*keys)
        .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
