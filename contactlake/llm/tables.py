"""Reading the corpus tables and applying Arrow functions to them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.plans.workspace import run_folder


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once to the shared folder and reads it back.

    Results that later steps use more than once are kept this way, so a lost
    executor costs a re-read and not the work behind them.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The batch's texts; NULL counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def slices_by_bytes(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator:
    """Cuts Arrow batches so that each holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def map_texts(docs: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | None]], schema: str):
    """Applies ``make()``'s function to ``docs`` in byte-balanced batches of (doc_id, text)."""

    def run(batches):
        step = make()
        for part in slices_by_bytes(batches):
            out = step(part)
            if out is not None:
                yield out

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)
