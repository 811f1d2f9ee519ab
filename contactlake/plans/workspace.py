"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that need scratch zones or lineage cuts use the folder the session
names in ``spark.checkpoint.dir`` (shared by every executor). A session
without one is refused rather than falling back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if none is set."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/contactlake/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the checkpoint folder, so later plans start from it.

    Used between iterations of iterative jobs; a reliable checkpoint survives
    the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to a fresh shared folder and reads it back, so that later plans know its size."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
