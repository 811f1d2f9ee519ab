"""Groups of linked rows: connected components, and Arrow groups within sorted partitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactlake.plans.workspace import cut_lineage


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for links (a, b) between numbers.

    Nodes without links are left out. Rounds of large and small stars: every
    node hands its smallest neighbour to the others, which are aggregated and
    joined, never collected per node.
    """
    stars = cut_lineage(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    before = None
    while True:
        both = stars.union(stars.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = cut_lineage(small.union(least).toDF("a", "b").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select(F.col("b"), F.col("b")).distinct()
            )
        before = now


def runs(batches: Iterable[pa.RecordBatch], key: str = "group") -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by an integer ``key``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)] if len(keys) else []
        for start, end in zip(starts, starts[1:]):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def whole_keys(batches: Iterable[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of ``rows`` rows or a few more, but for the last, from batches sorted by ``key``; none splits a key."""
    held = None
    for batch in batches:
        part = pa.Table.from_batches([batch])
        held = part if held is None else pa.concat_tables([held, part])
        keys = held.column(key).to_numpy()
        changes, start = np.flatnonzero(keys[1:] != keys[:-1]) + 1, 0
        while len(held) - start >= rows and (at := np.searchsorted(changes, start + rows)) < len(changes):
            yield held.slice(start, int(changes[at]) - start)
            start = int(changes[at])
        held = held.slice(start)
    if held is not None and len(held):
        yield held


def in_blocks(members: DataFrame, key: str, node: str, size: str, most: int) -> DataFrame:
    """Deals large groups into blocks, and each pair of blocks into a ``group`` of its own.

    Groups have about ``most`` summed ``size`` per block, so no task holds an
    unbounded one. Every two members of ``key`` meet in exactly one group, in
    which ``side`` is 0 or 1 for two different blocks and 2 within one block.
    """
    totals = members.groupBy(key).agg(F.ceil(F.sum(size) / most).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(node), F.col("blocks")).cast("int")
    dealt = members.join(totals, key).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    side = F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int"))
    group = F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))
    return dealt.withColumn("side", side).withColumn("group", group).drop("blocks", "own", "other")
