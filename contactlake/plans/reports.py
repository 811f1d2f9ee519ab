"""Report jobs: each reads the load's tables and returns one report.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
Parquet tables describing the landing folder, and builds the report from
the loaded rows it derives from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactlake.operators import enrich as E
from contactlake.operators import reports as R
from contactlake.operators import summarize as S
from contactlake.operators import versions as V
from contactlake.plans.tables import CallTables


def loaded_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CallTables(spark, tables_dir).loaded()


def call_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.call_dimensions(CallTables(spark, tables_dir).loaded())


def call_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.call_measures(CallTables(spark, tables_dir).loaded())


def duration_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.duration_seconds(CallTables(spark, tables_dir).loaded())


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CallTables(spark, tables_dir).silver()


def gold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CallTables(spark, tables_dir).gold()


def kpi_daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.kpi_daily_rates(CallTables(spark, tables_dir).silver())


def kpi_rollup_month_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.kpi_rollup_month_campaign(CallTables(spark, tables_dir).silver())


def campaign_direction_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.campaign_direction_cube(CallTables(spark, tables_dir).silver())


def half_hour_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.half_hour_traffic_profile(CallTables(spark, tables_dir).silver())


def agent_monthly_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.agent_monthly_scorecard(CallTables(spark, tables_dir).silver())


def agent_top10_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.agent_top_per_month(CallTables(spark, tables_dir).silver(), top=10)


def reason_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reason_mix_monthly(CallTables(spark, tables_dir).silver())


def carrier_customer_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.carrier_customer_mix(CallTables(spark, tables_dir).silver())


def service_level_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.service_level_moving_average(CallTables(spark, tables_dir).silver())


def sla_breach_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sla_breach_slots(CallTables(spark, tables_dir).silver())


def abandon_by_wait_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.abandon_by_wait_bucket(CallTables(spark, tables_dir).silver())


def out_of_hours_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.out_of_hours_calls(CallTables(spark, tables_dir).silver())


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.month_over_month_change(CallTables(spark, tables_dir).silver())


def peak_slot_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.peak_slot_per_day(CallTables(spark, tables_dir).silver())


def state_by_slot_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.state_by_slot_pivot(CallTables(spark, tables_dir).silver())


def daily_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_volume_anomalies(CallTables(spark, tables_dir).silver())


def measure_invariants_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.measure_invariants_check(CallTables(spark, tables_dir).silver())


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dashboard_measures(CallTables(spark, tables_dir).served_calls)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.row_count(CallTables(spark, tables_dir).served_calls)


def preview_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.preview(CallTables(spark, tables_dir).served_calls, 100)


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CallTables(spark, tables_dir)
    return V.month_close_restatement(t.deliveries, t.call_records, t.rules)


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CallTables(spark, tables_dir)
    return V.redelivery_changes(t.deliveries, t.call_records)
