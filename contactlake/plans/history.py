"""The stored history of contacts' values in the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contactlake.operators.history import TRACKED, contact_history
from contactlake.operators.repairs import move_slid_lines_back
from contactlake.plans import zones
from contactlake.plans.lake import bronze_rows

HISTORY_SCHEMA = T.StructType(
    [T.StructField("id_contacto", T.StringType())]
    + [T.StructField(c, T.TimestampNTZType()) for c in ("valid_from", "valid_to")]
    + [T.StructField(c, T.StringType()) for c in TRACKED])


def store_contact_history(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rebuilds the ``contact_history`` table from all of Bronze and returns it.

    A late or redelivered file can change any earlier version, so the table is
    replaced as a whole.
    """
    path = zones.zone_path(lake_root, "contact_history")
    contact_history(move_slid_lines_back(bronze_rows(spark, lake_root))).write.mode("overwrite").parquet(path)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)
