"""Removes callers' personal values from a lake once they are older than a retention date.

The folders of Bronze that hold such values are rewritten beside it first and
then replaced, so a run that stops while replacing them loses no call: the next
one finishes it from that copy, which is emptied at the end. Silver, Gold and
the reporting table follow, because a line that slid by one column can carry a
phone number into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.operators.privacy import without_personal_values
from contactlake.plans import lake, zones
from contactlake.plans.repair import read_changes, repair_lake
from contactlake.plans.serving import upsert_by_month
from contactlake.plans.workspace import cut_lineage, stored_table
from contactlake.rules import DEFAULT_RULES, CallRules

_DELIVERY = ["delivery_id", "file_name"]


def _log(spark: SparkSession, lake_root: str, name: str) -> DataFrame:
    return lake._read_log(spark, lake_root, name, lake.CLEARED_SCHEMA)


def _replace_prepared(spark: SparkSession, lake_root: str, table, rules: CallRules) -> None:
    """Puts prepared files in Bronze's place and rebuilds what came from them, unless that is done already."""
    open_ = cut_lineage(lake._not_in(_log(spark, lake_root, "prepared"), _log(spark, lake_root, "cleared")).distinct())
    if open_.isEmpty():
        return
    prepared = zones.read_bronze(spark, lake_root, "clearing")
    zones.write_bronze(prepared, lake_root)
    fed = lake.current_feeds(spark, lake_root).join(open_, _DELIVERY, "left_semi")
    months = F.broadcast(cut_lineage(fed.select("idmes").distinct()))  # bounded by the calendar
    if not months.isEmpty():
        lake.build_silver(spark, lake_root, rules, months=months)
        lake.build_gold(spark, lake_root, months=months)
        upsert_by_month(lake._of_months(zones.read_gold(spark, lake_root), months), table)
    if not read_changes(spark, lake_root).isEmpty():
        repair_lake(spark, lake_root, rules)  # its log holds old values
    lake._append_log(open_, lake_root, "cleared", lake.CLEARED_SCHEMA)
    nothing = spark.createDataFrame([], prepared.schema)
    zones.write_by_period(nothing, zones.zone_path(lake_root, "clearing"), replace_all=True)


def clear_personal_data(spark: SparkSession, lake_root: str, table, before, rules: CallRules = DEFAULT_RULES) -> None:
    """Removes personal values from every stored call whose delivery arrived before ``before``.

    Later loads keep them out: deliveries from before that date, and files
    delivered again after their values were removed, are stored without them.
    Totals stay as they are, and a second run changes nothing. ``table`` is
    the reporting table. No load may run at the same time.
    """
    date = spark.range(1).select(F.lit(before).cast("timestamp_ntz").alias("before"))
    lake._append_log(date, lake_root, "retention", lake.RETENTION_SCHEMA)
    _replace_prepared(spark, lake_root, table, rules)
    old = lake.delivered(spark, lake_root).where(F.col("arrived_at") < F.lit(before).cast("timestamp_ntz"))
    stored = zones.read_bronze(spark, lake_root)
    held = stored.select(*_DELIVERY, lake._folder().alias("_folder")).distinct()
    held = held.join(old.select(*_DELIVERY).distinct(), _DELIVERY, "left_semi")
    held = cut_lineage(lake._not_in(held, _log(spark, lake_root, "cleared")))
    if held.isEmpty():
        return
    folders = [r[0] for r in held.select("_folder").distinct().collect()]  # bounded by the calendar and the loads
    # Once stored, its size is known, and Spark sends it to the lines instead of shuffling these.
    due = stored_table(held.select(*_DELIVERY).distinct(), "due")
    beside = stored.where(lake._folder().isin(folders))
    marked = beside.join(due.withColumn("_due", F.lit(True)), _DELIVERY, "left")
    rows = without_personal_values(marked, F.col("_due").isNotNull())
    zones.write_by_period(rows.select(*stored.columns), zones.zone_path(lake_root, "clearing"), replace_all=True)
    lake._append_log(due, lake_root, "prepared", lake.CLEARED_SCHEMA)
    _replace_prepared(spark, lake_root, table, rules)
