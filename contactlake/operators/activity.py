"""Agent, ticket and contact activity, sampling and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactlake.functions.parsing import clock_seconds, export_timestamp
from contactlake.rules import DEFAULT_RULES, CallRules


def agent_daily_activity(enriched: DataFrame) -> DataFrame:
    """Each named agent's day: calls, answered, first start, last hang-up, talk seconds.

    Expects enriched rows carrying ``ts_llamada``, ``ts_colgado`` and
    ``duracion_conversacion``. A plain aggregate: the shared login that
    takes a large share of calls is combined map-side.
    """
    agent = F.col("agente")
    rows = enriched.where(agent.isNotNull() & (agent != "") & F.col("fecha").isNotNull())
    return rows.groupBy("agente", "fecha").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("Aten").cast("long").alias("answered"),
        F.min(export_timestamp("ts_llamada")).alias("first_start"),
        F.max(export_timestamp("ts_colgado")).alias("last_end"),
        F.sum(F.coalesce(clock_seconds("duracion_conversacion"), F.lit(0))).cast("long").alias("talk_s"),
    )


def ticket_call_counts(loaded: DataFrame) -> DataFrame:
    """Per ticket: calls, distinct contacts, first and last call start."""
    ts = export_timestamp("ts_llamada")
    return (
        loaded.where(F.col("tickets_id").isNotNull())
        .groupBy("tickets_id")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_distinct("id_contacto").cast("long").alias("contacts"),
            F.min(ts).alias("first_call"),
            F.max(ts).alias("last_call"),
        )
    )


def approx_distinct_contacts(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct contacts per call month (HyperLogLog++, relative std error ``rsd``)."""
    rows = enriched.where(F.col("id_contacto").isNotNull())
    return rows.groupBy("idmes").agg(F.approx_count_distinct("id_contacto", rsd).cast("double").alias("contacts"))


def approx_wait_percentiles(enriched: DataFrame, accuracy: int = 10000, rules: CallRules = DEFAULT_RULES) -> DataFrame:
    """Estimated median, 90th and 95th percentile wait of handled calls per month and campaign.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group's size), merged across tasks.
    """
    handled = enriched.where(F.col("nivel_servicio").isin(rules.in_level, rules.out_of_level))
    pct = F.percentile_approx("TME", [0.5, 0.9, 0.95], accuracy)
    per = handled.groupBy("idmes", "campania").agg(F.count(F.lit(1)).alias("n"), pct.alias("p"))
    return per.select(
        "idmes",
        "campania",
        "n",
        F.col("p")[0].cast("int").alias("p50"),
        F.col("p")[1].cast("int").alias("p90"),
        F.col("p")[2].cast("int").alias("p95"),
    )


def qa_sample_per_agent(enriched: DataFrame, per_group: int = 5, seed: int | None = None) -> DataFrame:
    """A uniform random sample of up to ``per_group`` answered calls per month and agent.

    Each row draws a random key and the smallest keys of each group win,
    which is sampling without replacement. Spark applies the rank limit
    inside each task before the shuffle, so a busy agent sends only
    ``per_group`` candidates per task to the final ranking.
    """
    agent = F.col("agente")
    rows = enriched.where((F.col("Aten") == 1) & agent.isNotNull() & (agent != ""))
    keyed = rows.withColumn("_r", F.rand(seed) if seed is not None else F.rand())
    order = Window.partitionBy("idmes", "agente").orderBy("_r", "delivery_id", "id_llamada")
    ranked = keyed.withColumn("_k", F.row_number().over(order))
    return ranked.where(F.col("_k") <= per_group).select("idmes", "agente", "delivery_id", "id_llamada")


def _reference_sql() -> dict[str, str]:
    from contactlake.functions.reference_sql import clock_seconds_sql, export_timestamp_sql
    from contactlake.operators.enrich import SILVER_SQL_CTE
    from contactlake.sources.landing import LOADED_ROWS_SQL_CTE

    return {
        "agent_daily_activity": "WITH " + SILVER_SQL_CTE + f"""SELECT agente, fecha, CAST(count(*) AS BIGINT) AS calls,
            CAST(sum(Aten) AS BIGINT) AS answered, min({export_timestamp_sql('ts_llamada')}) AS first_start,
            max({export_timestamp_sql('ts_colgado')}) AS last_end,
            CAST(sum(coalesce({clock_seconds_sql('duracion_conversacion')}, 0)) AS BIGINT) AS talk_s
            FROM enriched WHERE agente IS NOT NULL AND agente <> '' AND fecha IS NOT NULL GROUP BY agente, fecha""",
        "ticket_call_counts": "WITH " + LOADED_ROWS_SQL_CTE + f"""SELECT tickets_id, CAST(count(*) AS BIGINT) AS calls,
            CAST(count(DISTINCT id_contacto) AS BIGINT) AS contacts,
            min({export_timestamp_sql('ts_llamada')}) AS first_call, max({export_timestamp_sql('ts_llamada')}) AS last_call
            FROM loaded WHERE tickets_id IS NOT NULL GROUP BY tickets_id""",
    }


# Reference SQL (DuckDB) of the exact activity reports.
ACTIVITY_SQL = _reference_sql()

# Each query's reference SQL under its own name.
AGENT_DAILY_ACTIVITY_SQL = ACTIVITY_SQL["agent_daily_activity"]
TICKET_CALL_COUNTS_SQL = ACTIVITY_SQL["ticket_call_counts"]
