"""The repaired copy of the lake: Gold from repaired calls, with a log of every change.

Bronze is only read. The copy lies under ``repaired`` in the lake and is
replaced as a whole by each run: ``spellings`` (the vote on label spellings),
``changes`` (old and new value of each changed cell) and ``gold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contactlake.operators import repairs as R
from contactlake.operators.enrich import silver
from contactlake.operators.summarize import gold_summary
from contactlake.plans import zones
from contactlake.plans.lake import bronze_rows
from contactlake.rules import DEFAULT_RULES, CallRules

SPELLINGS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("column_name", "value", "spelling")])
CHANGES_SCHEMA = T.StructType([T.StructField("delivery_id", T.LongType())] + [
    T.StructField(c, T.StringType()) for c in ("id_llamada", "column_name", "old_value", "new_value")])


def repaired_root(lake_root: str) -> str:
    return zones.zone_path(lake_root, "repaired")


def read_changes(spark: SparkSession, lake_root: str) -> DataFrame:
    """The stored repair log; empty before the first repair."""
    path = zones.zone_path(repaired_root(lake_root), "changes")
    return zones.read_partitioned(spark, path, CHANGES_SCHEMA, (), CHANGES_SCHEMA.names)


def repair_lake(spark: SparkSession, lake_root: str, rules: CallRules = DEFAULT_RULES) -> DataFrame:
    """Rebuilds the repaired copy from all of Bronze and returns its Gold.

    The vote is stored first: its size is then known, so Spark sends it to the
    tasks while it is small and shuffles it otherwise.
    """
    root = repaired_root(lake_root)
    calls = R.recover_start(R.move_slid_lines_back(R.keep_original(bronze_rows(spark, lake_root))))
    path = zones.zone_path(root, "spellings")
    R.common_spellings(calls).write.mode("overwrite").parquet(path)
    repaired = R.unify_labels(calls, spark.read.schema(SPELLINGS_SCHEMA).parquet(path))
    R.changes(repaired).write.mode("overwrite").parquet(zones.zone_path(root, "changes"))
    zones.write_gold(gold_summary(silver(repaired, rules)), root, replace_all=True)
    return zones.read_gold(spark, root)
