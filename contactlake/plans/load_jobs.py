"""Jobs that write the lake and the reporting table, each in a fresh folder.

Each takes ``(spark, tables_dir)``, runs its part of the load against a new
lake under the session's shared checkpoint folder and returns what it
stored, read back. The landing tables are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.operators import reports
from contactlake.plans import history, lake, repair, retention, serving, star, zones
from contactlake.plans.tables import CallTables
from contactlake.plans.workspace import run_folder

# Arrival time from which deliveries count as new for the touched-months rebuild.
DEFAULT_NEW_SINCE = "2024-03-01 00:00:00"
# Arrival time before which deliveries lose their callers' personal values.
DEFAULT_RETENTION = "2024-01-01 00:00:00"


def _setup(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[CallTables, str]:
    return CallTables(spark, tables_dir), run_folder(spark, purpose)


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, root = _setup(spark, tables_dir, "bronze")
    lake.ingest_bronze(spark, t.deliveries, t.call_records, root)
    return lake.bronze_rows(spark, root)


def raw_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, root = _setup(spark, tables_dir, "quarantine")
    lake.ingest_bronze(spark, t.deliveries, t.call_records, root)
    return lake.read_quarantine(spark, root)


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, root = _setup(spark, tables_dir, "silver")
    lake.ingest_bronze(spark, t.deliveries, t.call_records, root)
    lake.build_silver(spark, root, t.rules)
    return zones.read_silver(spark, root)


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, root = _setup(spark, tables_dir, "gold")
    lake.ingest_bronze(spark, t.deliveries, t.call_records, root)
    lake.build_silver(spark, root, t.rules)
    lake.build_gold(spark, root)
    return zones.read_gold(spark, root)


def silver_gold_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of each measure and month in stored Silver and in stored Gold."""
    t, root = _setup(spark, tables_dir, "reconcile")
    lake.ingest_bronze(spark, t.deliveries, t.call_records, root)
    lake.build_silver(spark, root, t.rules)
    lake.build_gold(spark, root)
    return reports.silver_gold_reconcile(zones.read_silver(spark, root), zones.read_gold(spark, root))


def gold_full_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, root = _setup(spark, tables_dir, "rebuild")
    return lake.full_rebuild(spark, t.deliveries, t.call_records, root, t.rules)


def touched_months_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, root = _setup(spark, tables_dir, "touched")
    return lake.rebuild_touched_months(spark, t.deliveries, t.call_records, root, DEFAULT_NEW_SINCE, t.rules)


def gold_repaired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold from repaired calls; the lake also keeps the log of repairs."""
    t, root = _setup(spark, tables_dir, "repaired")
    lake.ingest_bronze(spark, t.deliveries, t.call_records, root)
    return repair.repair_lake(spark, root, t.rules)


def personal_data_retention(spark: SparkSession, tables_dir: str, before: str = DEFAULT_RETENTION) -> DataFrame:
    """Bronze after removing the personal values of calls delivered before ``before``."""
    t, root = _setup(spark, tables_dir, "retention")
    table = serving.ParquetTable(f"{root}/reporting_table")
    lake.run_daily_load(spark, t.deliveries, t.call_records, root, table, t.rules)
    retention.clear_personal_data(spark, root, table, before, t.rules)
    return lake.bronze_rows(spark, root)


def repartition_output(spark: SparkSession, tables_dir: str, silver_parts: int = 3, gold_parts: int = 2) -> DataFrame:
    """Files and rows per month of Silver and Gold, each month stored in a fixed number of files."""
    t, root = _setup(spark, tables_dir, "parts")
    lake.ingest_bronze(spark, t.deliveries, t.call_records, root)
    lake.build_silver(spark, root, t.rules, replace_all=True, parts=silver_parts)
    lake.build_gold(spark, root, replace_all=True, parts=gold_parts)
    stored = lake.zone_counts(spark, root).where("zone <> 'bronze'")
    return stored.select("zone", F.col("period").alias("idmes"), "files", "rows")


def daily_load_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, root = _setup(spark, tables_dir, "daily")
    table = serving.ParquetTable(f"{root}/reporting_table")
    lake.run_daily_load(spark, t.deliveries, t.call_records, root, table, t.rules)
    return table.read(spark)


def load_rerun_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops the daily job after each of its writes in turn, then lets it finish."""
    t, root = _setup(spark, tables_dir, "restart")
    table = serving.ParquetTable(f"{root}/reporting_table")
    for step in lake.STEPS:
        try:
            lake.run_daily_load(spark, t.deliveries, t.call_records, root, table, t.rules, stop_after=step)
        except lake.LoadStopped:
            pass
    return lake.run_daily_load(spark, t.deliveries, t.call_records, root, table, t.rules).gold


def _table_before(spark: SparkSession, t: CallTables, root: str) -> serving.ParquetTable:
    table = serving.ParquetTable(f"{root}/reporting_table")
    table.overwrite(t.served_calls)
    return table


def serving_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, root = _setup(spark, tables_dir, "publish")
    table = _table_before(spark, t, root)
    serving.publish(t.gold(), table)
    return table.read(spark)


def serving_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, root = _setup(spark, tables_dir, "append")
    table = _table_before(spark, t, root)
    serving.append_gold(t.gold(), table)
    return table.read(spark)


def serving_upsert_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, root = _setup(spark, tables_dir, "upsert")
    table = _table_before(spark, t, root)
    serving.upsert_by_month(t.gold(), table)
    return table.read(spark)


def serving_readback_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, root = _setup(spark, tables_dir, "readback")
    table = _table_before(spark, t, root)
    gold = t.gold()
    serving.publish(gold, table)
    return serving.readback_check(table.read(spark), gold)


def serving_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CallTables(spark, tables_dir)
    return serving.reconcile(t.served_calls, t.gold())


def contact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, root = _setup(spark, tables_dir, "contacts")
    lake.ingest_bronze(spark, t.deliveries, t.call_records, root)
    return history.store_contact_history(spark, root)


def reporting_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, root = _setup(spark, tables_dir, "star")
    star.store_star(gold_build(spark, tables_dir), root)
    return star.dimension_calls(spark, root)
