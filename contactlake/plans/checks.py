"""Jobs for data-quality checks, activity reports and the raw readers.

Each takes ``(spark, tables_dir)`` and reads the load's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactlake.operators import activity as A
from contactlake.operators import enrich as E
from contactlake.operators import followup
from contactlake.operators import quality as Q
from contactlake.operators import staffing as S
from contactlake.operators.summarize import gold_summary
from contactlake.plans.tables import CallTables
from contactlake.sources import exports


def file_suffix_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.file_suffix_filter(CallTables(spark, tables_dir).deliveries)


def file_name_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.file_name_period(CallTables(spark, tables_dir).deliveries)


def zone_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    from contactlake.plans.zones import zone_inventory as inventory

    return inventory(CallTables(spark, tables_dir).loaded())


def header_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.header_drift(CallTables(spark, tables_dir).deliveries)


def manifest_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CallTables(spark, tables_dir)
    return Q.manifest_reconcile(t.deliveries, t.call_records)


def delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.delivery_gaps(CallTables(spark, tables_dir).deliveries)


def duplicate_call_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_call_ids(CallTables(spark, tables_dir).loaded())


def call_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CallTables(spark, tables_dir)
    return Q.call_latest_version(t.deliveries, t.call_records)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_arrivals(CallTables(spark, tables_dir).enriched(keep=("anio", "mes")))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.null_profile(CallTables(spark, tables_dir).loaded())


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.label_variants(CallTables(spark, tables_dir).loaded())


def shifted_row_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.shifted_rows(CallTables(spark, tables_dir).loaded())


def clock_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.clock_parse_audit(CallTables(spark, tables_dir).loaded())


def hangup_cause_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.hangup_cause_mix(CallTables(spark, tables_dir).loaded())


def handle_time_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.handle_time_outliers(E.call_measures(CallTables(spark, tables_dir).loaded()))


def agent_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    keep = ("ts_llamada", "ts_colgado", "duracion_conversacion")
    return A.agent_daily_activity(CallTables(spark, tables_dir).enriched(keep=keep))


def ticket_call_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.ticket_call_counts(CallTables(spark, tables_dir).loaded())


def approx_distinct_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_contacts(CallTables(spark, tables_dir).enriched(keep=("id_contacto",)))


def approx_wait_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_wait_percentiles(CallTables(spark, tables_dir).enriched())


def qa_sample_per_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.qa_sample_per_agent(CallTables(spark, tables_dir).enriched(keep=("delivery_id", "id_llamada")))


def csv_scan_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.type_call_columns(CallTables(spark, tables_dir).loaded())


def csv_scan_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.infer_text_types(CallTables(spark, tables_dir).db_settings)


def settings_first_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.first_row(CallTables(spark, tables_dir).db_settings)


def serving_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    from contactlake.plans.serving import conform_violations

    return conform_violations(gold_summary(CallTables(spark, tables_dir).silver()))


def contact_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from contactlake.operators.contacts import contact_sessions as sessions

    return sessions(CallTables(spark, tables_dir).loaded())


def callback_after_abandon(spark: SparkSession, tables_dir: str) -> DataFrame:
    from contactlake.operators.contacts import callback_after_abandon as callbacks

    return callbacks(CallTables(spark, tables_dir).enriched(keep=("id_contacto", "ts_llamada")))


def repeat_contact_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    from contactlake.operators.contacts import repeat_contact

    return repeat_contact(CallTables(spark, tables_dir).enriched(keep=("id_contacto", "ts_llamada")))


def concurrent_calls_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    from contactlake.operators.contacts import concurrent_calls_peak as peak

    return peak(CallTables(spark, tables_dir).loaded())


def contact_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from contactlake.operators.contacts import contact_identity_clusters as clusters

    return clusters(CallTables(spark, tables_dir).loaded())


def abandon_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    from contactlake.operators.models import abandon_propensity as propensity

    return propensity(CallTables(spark, tables_dir).enriched(keep=("delivery_id", "id_llamada")))


def reason_from_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from contactlake.operators.models import reason_from_notes as reasons

    return reasons(CallTables(spark, tables_dir).loaded())


def volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from contactlake.operators.models import volume_forecast as forecast

    return forecast(CallTables(spark, tables_dir).silver())


def staffing_erlang_c(spark: SparkSession, tables_dir: str) -> DataFrame:
    from contactlake.operators.models import staffing_erlang_c as staffing
    from contactlake.operators.reports import half_hour_traffic_profile

    return staffing(half_hour_traffic_profile(CallTables(spark, tables_dir).silver()))


def agent_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CallTables(spark, tables_dir)
    return S.agent_occupancy(t.agent_sessions, t.loaded())


def staffing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CallTables(spark, tables_dir)
    return S.staffing_coverage(t.agent_sessions, t.silver(), staffing_erlang_c(spark, tables_dir), t.rules)


def caller_patience(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CallTables(spark, tables_dir)
    return S.caller_patience(t.enriched(keep=("tiempo_cola",)), t.rules)


def first_contact_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    from contactlake.operators.contacts import first_contact_resolution as fcr

    return fcr(CallTables(spark, tables_dir).enriched(keep=("id_contacto", "ts_llamada", "resultado")))


def open_callbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followup.open_callbacks(CallTables(spark, tables_dir).enriched(keep=("id_contacto", "ts_llamada", "callerid2")))


def notes_word_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followup.notes_word_trends(CallTables(spark, tables_dir).enriched(keep=("observaciones", "hora_cola")))
