"""KPI reports over Silver: rates, mixes, rankings, profiles and checks.

Every report aggregates first and only then applies windows, joins or
ratios, so the large side is reduced by map-side partial aggregation and
whatever follows works on rows bounded by calendar days, slots, months or
label values rather than by call volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactlake.rules import DEFAULT_RULES, CallRules
from contactlake.schema import MEASURES


def _handled_row(rules: CallRules = DEFAULT_RULES) -> Column:
    """A handled call whose wait is known: labelled in or out of service level."""
    return F.col("nivel_servicio").isin(rules.in_level, rules.out_of_level)


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def _sum(c: str) -> Column:
    return F.sum(c).cast("long")


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def iso_weekday(day: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(day) + 1).cast("int")


def kpi_daily_rates(silver: DataFrame, rules: CallRules = DEFAULT_RULES) -> DataFrame:
    """Per date and campaign: volumes, answer/abandon/service-level rates, mean handle and wait."""
    daily = (
        silver.where(F.col("fecha").isNotNull())
        .groupBy("fecha", "campania")
        .agg(
            _sum("Ent").alias("offered"),
            _sum("Aten").alias("answered"),
            _sum("Aban").alias("abandoned"),
            _count_if(_handled_row(rules)).alias("handled"),
            _sum("NS").alias("in_target"),
            _sum("TMO").alias("_tmo"),
            _sum("TME").alias("_tme"),
        )
    )
    return daily.select(
        "fecha",
        "campania",
        "offered",
        "answered",
        "abandoned",
        "handled",
        "in_target",
        _ratio(F.col("answered"), F.col("offered")).alias("answer_rate"),
        _ratio(F.col("abandoned"), F.col("offered")).alias("abandon_rate"),
        _ratio(F.col("in_target"), F.col("handled")).alias("service_level"),
        _ratio(F.col("_tmo"), F.col("offered")).alias("mean_handle_s"),
        _ratio(F.col("_tme"), F.col("offered")).alias("mean_wait_s"),
    )


KPI_DAILY_RATES_SQL_BODY = """
SELECT fecha, campania, offered, answered, abandoned, handled, in_target,
       answered / offered AS answer_rate, abandoned / offered AS abandon_rate,
       CASE WHEN handled > 0 THEN in_target / handled END AS service_level,
       tmo / offered AS mean_handle_s, tme / offered AS mean_wait_s
FROM (
  SELECT fecha, campania, CAST(sum(Ent) AS BIGINT) offered, CAST(sum(Aten) AS BIGINT) answered,
         CAST(sum(Aban) AS BIGINT) abandoned,
         CAST(count(*) FILTER (WHERE nivel_servicio IN ('NS-Dentro', 'NS-Fuera')) AS BIGINT) handled,
         CAST(sum(NS) AS BIGINT) in_target, CAST(sum(TMO) AS DOUBLE) tmo, CAST(sum(TME) AS DOUBLE) tme
  FROM silver WHERE fecha IS NOT NULL GROUP BY fecha, campania
)
"""


def kpi_rollup_month_campaign(silver: DataFrame) -> DataFrame:
    """Totals per month, campaign and direction with campaign, month and grand subtotals.

    ``level`` counts the columns rolled up (0 = finest, 3 = grand total);
    rolled-up columns are NULL, while a NULL month at levels 0-2 is a real
    month value. Spark expands each row once per level before the partial
    aggregate, so the shuffle carries partial sums only.
    """
    level = (F.grouping("idmes") + F.grouping("campania") + F.grouping("direccion")).cast("int")
    return silver.rollup("idmes", "campania", "direccion").agg(
        level.alias("level"),
        _sum("Ent").alias("offered"),
        _sum("Aten").alias("answered"),
        _sum("Aban").alias("abandoned"),
        _sum("NS").alias("in_target"),
    ).select("level", "idmes", "campania", "direccion", "offered", "answered", "abandoned", "in_target")


KPI_ROLLUP_MONTH_CAMPAIGN_SQL_BODY = """
SELECT CAST(grouping(idmes) + grouping(campania) + grouping(direccion) AS INTEGER) AS level,
       idmes, campania, direccion,
       CAST(sum(Ent) AS BIGINT) offered, CAST(sum(Aten) AS BIGINT) answered,
       CAST(sum(Aban) AS BIGINT) abandoned, CAST(sum(NS) AS BIGINT) in_target
FROM silver GROUP BY ROLLUP (idmes, campania, direccion)
"""


def campaign_direction_cube(silver: DataFrame) -> DataFrame:
    """Offered, answered and abandoned over every combination of campaign and direction."""
    return silver.cube("campania", "direccion").agg(
        (F.grouping("campania") == 0).alias("by_campaign"),
        (F.grouping("direccion") == 0).alias("by_direction"),
        _sum("Ent").alias("offered"),
        _sum("Aten").alias("answered"),
        _sum("Aban").alias("abandoned"),
    ).select("by_campaign", "by_direction", "campania", "direccion", "offered", "answered", "abandoned")


CAMPAIGN_DIRECTION_CUBE_SQL_BODY = """
SELECT grouping(campania) = 0 AS by_campaign, grouping(direccion) = 0 AS by_direction, campania, direccion,
       CAST(sum(Ent) AS BIGINT) offered, CAST(sum(Aten) AS BIGINT) answered, CAST(sum(Aban) AS BIGINT) abandoned
FROM silver GROUP BY CUBE (campania, direccion)
"""


def _slot_days(silver: DataFrame) -> DataFrame:
    """Per date and slot: offered, answered and handle seconds of answered calls."""
    return (
        silver.where(F.col("fecha").isNotNull() & F.col("rango_hora").isNotNull())
        .groupBy("fecha", "rango_hora")
        .agg(
            _sum("Ent").alias("offered"),
            _sum("Aten").alias("answered"),
            F.sum(F.when(F.col("Aten") == 1, F.col("TMO")).otherwise(0)).cast("long").alias("handle_s"),
        )
    )


def half_hour_traffic_profile(silver: DataFrame) -> DataFrame:
    """Typical offered and answered calls per weekday and half-hour slot.

    Means divide by the number of dates of that weekday present in the data.
    Everything after the first aggregate works on one row per date and slot.
    """
    slots = _slot_days(silver).withColumn("weekday", iso_weekday(F.col("fecha")))
    days = slots.groupBy("weekday").agg(F.count_distinct("fecha").cast("long").alias("days"))
    profile = slots.groupBy("weekday", "rango_hora").agg(
        _sum("offered").alias("offered"), _sum("answered").alias("answered"), _sum("handle_s").alias("_handle")
    )
    return profile.join(days, "weekday").select(
        "weekday",
        "rango_hora",
        "days",
        "offered",
        "answered",
        _ratio(F.col("offered"), F.col("days")).alias("mean_offered"),
        _ratio(F.col("answered"), F.col("days")).alias("mean_answered"),
        _ratio(F.col("_handle"), F.col("answered")).alias("mean_handle_s"),
    )


HALF_HOUR_TRAFFIC_PROFILE_SQL_BODY = """
SELECT p.weekday, p.rango_hora, d.n_days AS "days", p.offered, p.answered,
       p.offered / d.n_days AS mean_offered, p.answered / d.n_days AS mean_answered,
       CASE WHEN p.answered > 0 THEN p.handle / p.answered END AS mean_handle_s
FROM (
  SELECT isodow(fecha) AS weekday, rango_hora, CAST(sum(Ent) AS BIGINT) offered, CAST(sum(Aten) AS BIGINT) answered,
         CAST(sum(CASE WHEN Aten = 1 THEN TMO ELSE 0 END) AS DOUBLE) handle
  FROM silver WHERE fecha IS NOT NULL AND rango_hora IS NOT NULL GROUP BY 1, 2
) p JOIN (
  SELECT isodow(fecha) AS weekday, CAST(count(DISTINCT fecha) AS BIGINT) n_days
  FROM silver WHERE fecha IS NOT NULL AND rango_hora IS NOT NULL GROUP BY 1
) d ON p.weekday = d.weekday
"""


def agent_monthly_scorecard(silver: DataFrame, rules: CallRules = DEFAULT_RULES) -> DataFrame:
    """Per month and agent: calls, answered, handled, in target, handle seconds of answered calls."""
    card = (
        silver.where(F.col("agente").isNotNull())
        .groupBy("idmes", "agente")
        .agg(
            _sum("Ent").alias("calls"),
            _sum("Aten").alias("answered"),
            _count_if(_handled_row(rules)).alias("handled"),
            _sum("NS").alias("in_target"),
            F.sum(F.when(F.col("Aten") == 1, F.col("TMO")).otherwise(0)).cast("long").alias("handle_s"),
        )
    )
    return card.withColumn("mean_handle_s", _ratio(F.col("handle_s"), F.col("answered")))


AGENT_MONTHLY_SCORECARD_SQL_BODY = """
SELECT idmes, agente, CAST(sum(Ent) AS BIGINT) calls, CAST(sum(Aten) AS BIGINT) answered,
       CAST(count(*) FILTER (WHERE nivel_servicio IN ('NS-Dentro', 'NS-Fuera')) AS BIGINT) handled,
       CAST(sum(NS) AS BIGINT) in_target,
       CAST(sum(CASE WHEN Aten = 1 THEN TMO ELSE 0 END) AS BIGINT) handle_s,
       CASE WHEN sum(Aten) > 0 THEN sum(CASE WHEN Aten = 1 THEN TMO ELSE 0 END) / sum(Aten) END AS mean_handle_s
FROM silver WHERE agente IS NOT NULL GROUP BY idmes, agente
"""


def agent_top_per_month(silver: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` agents by answered calls in each month (ties by agent code)."""
    from pyspark.sql import Window

    per_agent = (
        silver.where(F.col("idmes").isNotNull() & F.col("agente").isNotNull())
        .groupBy("idmes", "agente")
        .agg(_sum("Aten").alias("answered"))
    )
    order = Window.partitionBy("idmes").orderBy(F.col("answered").desc(), F.col("agente").asc())
    ranked = per_agent.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top).select("idmes", "rank", "agente", "answered")


AGENT_TOP10_PER_MONTH_SQL_BODY = """
SELECT idmes, rank, agente, answered FROM (
  SELECT idmes, agente, answered,
         CAST(row_number() OVER (PARTITION BY idmes ORDER BY answered DESC, agente ASC) AS INTEGER) AS rank
  FROM (SELECT idmes, agente, CAST(sum(Aten) AS BIGINT) answered FROM silver
        WHERE idmes IS NOT NULL AND agente IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 10
"""


def reason_mix_monthly(silver: DataFrame) -> DataFrame:
    """Calls per month, reason and sub-reason, and their share of the month."""
    from pyspark.sql import Window

    mix = silver.groupBy("idmes", "motivo", "submotivo").agg(_sum("Ent").alias("calls"))
    month_total = F.sum("calls").over(Window.partitionBy("idmes"))
    return mix.withColumn("share", _ratio(F.col("calls"), month_total))


REASON_MIX_MONTHLY_SQL_BODY = """
SELECT idmes, motivo, submotivo, calls, calls / sum(calls) OVER (PARTITION BY idmes) AS share
FROM (SELECT idmes, motivo, submotivo, CAST(sum(Ent) AS BIGINT) calls FROM silver GROUP BY ALL)
"""


def carrier_customer_mix(silver: DataFrame) -> DataFrame:
    """Calls, answered and abandoned per month, carrier and customer type."""
    return silver.groupBy("idmes", "operador", "tipo_cliente").agg(
        _sum("Ent").alias("calls"), _sum("Aten").alias("answered"), _sum("Aban").alias("abandoned")
    )


CARRIER_CUSTOMER_MIX_SQL_BODY = """
SELECT idmes, operador, tipo_cliente, CAST(sum(Ent) AS BIGINT) calls, CAST(sum(Aten) AS BIGINT) answered,
       CAST(sum(Aban) AS BIGINT) abandoned
FROM silver GROUP BY ALL
"""


def service_level_moving_average(silver: DataFrame, days: int = 7, rules: CallRules = DEFAULT_RULES) -> DataFrame:
    """Daily service level and its moving value over the last ``days`` calendar days.

    Each day's counts are spread to the ``days`` dates whose window contains
    it and summed there: a parallel aggregate over one row per date and
    offset, with no single-partition window.
    """
    daily = (
        silver.where(F.col("fecha").isNotNull())
        .groupBy("fecha")
        .agg(_count_if(_handled_row(rules)).alias("handled"), _sum("NS").alias("in_target"))
    )
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"), "fecha", "handled", "in_target"
    ).select(F.date_add("fecha", F.col("k")).alias("fecha"), "handled", "in_target")
    window = spread.groupBy("fecha").agg(_sum("handled").alias("_wh"), _sum("in_target").alias("_wt"))
    return daily.join(window, "fecha", "left").select(
        "fecha",
        "handled",
        "in_target",
        _ratio(F.col("in_target"), F.col("handled")).alias("daily"),
        _ratio(F.col("_wt"), F.col("_wh")).alias("ma7"),
    )


SERVICE_LEVEL_MOVING_AVERAGE_SQL_BODY = """
SELECT d.fecha, d.handled, d.in_target,
       CASE WHEN d.handled > 0 THEN d.in_target / d.handled END AS daily,
       (SELECT CASE WHEN sum(w.handled) > 0 THEN sum(w.in_target) / sum(w.handled) END
        FROM daily w WHERE w.fecha BETWEEN d.fecha - INTERVAL 6 DAY AND d.fecha) AS ma7
FROM daily d
"""
SERVICE_LEVEL_DAILY_CTE = """daily AS (
  SELECT fecha, CAST(count(*) FILTER (WHERE nivel_servicio IN ('NS-Dentro', 'NS-Fuera')) AS BIGINT) handled,
         CAST(sum(NS) AS BIGINT) in_target
  FROM silver WHERE fecha IS NOT NULL GROUP BY fecha
)"""


def sla_breach_slots(
    silver: DataFrame, target: float = 0.8, min_handled: int = 10, rules: CallRules = DEFAULT_RULES
) -> DataFrame:
    """Date and slot pairs whose service level fell below ``target`` with enough handled calls."""
    slots = (
        silver.where(F.col("fecha").isNotNull() & F.col("rango_hora").isNotNull())
        .groupBy("fecha", "rango_hora")
        .agg(_count_if(_handled_row(rules)).alias("handled"), _sum("NS").alias("in_target"))
        .withColumn("rate", _ratio(F.col("in_target"), F.col("handled")))
    )
    return slots.where((F.col("handled") >= min_handled) & (F.col("rate") < target))


SLA_BREACH_SLOTS_SQL_BODY = """
SELECT * FROM (
  SELECT fecha, rango_hora, handled, in_target, in_target / handled AS rate FROM (
    SELECT fecha, rango_hora,
           CAST(count(*) FILTER (WHERE nivel_servicio IN ('NS-Dentro', 'NS-Fuera')) AS BIGINT) handled,
           CAST(sum(NS) AS BIGINT) in_target
    FROM silver WHERE fecha IS NOT NULL AND rango_hora IS NOT NULL GROUP BY 1, 2)
  WHERE handled >= 10
) WHERE rate < 0.8
"""


def abandon_by_wait_bucket(silver: DataFrame, bucket_s: int = 15, cap_s: int = 300) -> DataFrame:
    """Calls and abandonment per campaign and wait bucket (waits from ``cap_s`` on share one bucket)."""
    bucket = F.least(F.floor(F.col("TME") / bucket_s) * bucket_s, F.lit(cap_s)).cast("int")
    per = silver.groupBy("campania", bucket.alias("bucket_s")).agg(
        _sum("Ent").alias("calls"), _sum("Aban").alias("abandoned")
    )
    return per.withColumn("abandon_rate", _ratio(F.col("abandoned"), F.col("calls")))


ABANDON_BY_WAIT_BUCKET_SQL_BODY = """
SELECT campania, bucket_s, calls, abandoned, abandoned / calls AS abandon_rate FROM (
  SELECT campania, CAST(least(15 * floor(TME / 15), 300) AS INTEGER) AS bucket_s,
         CAST(sum(Ent) AS BIGINT) calls, CAST(sum(Aban) AS BIGINT) abandoned
  FROM silver GROUP BY 1, 2)
"""


def out_of_hours_calls(silver: DataFrame, rules: CallRules = DEFAULT_RULES) -> DataFrame:
    """Per date, calls placed at a known time outside opening hours, answered and abandoned."""
    closed = silver.where(
        F.col("fecha").isNotNull() & F.col("rango_hora").isNotNull() & (F.col("hora_valida") == rules.closed_label)
    )
    return closed.groupBy("fecha").agg(
        _sum("Ent").alias("calls"), _sum("Aten").alias("answered"), _sum("Aban").alias("abandoned")
    )


OUT_OF_HOURS_CALLS_SQL_BODY = """
SELECT fecha, CAST(sum(Ent) AS BIGINT) calls, CAST(sum(Aten) AS BIGINT) answered, CAST(sum(Aban) AS BIGINT) abandoned
FROM silver WHERE fecha IS NOT NULL AND rango_hora IS NOT NULL AND hora_valida = 'NO_OK' GROUP BY fecha
"""


def month_over_month_change(silver: DataFrame) -> DataFrame:
    """Offered and answered per month next to the calendar month before."""
    monthly = (
        silver.where(F.col("idmes").isNotNull())
        .groupBy("idmes")
        .agg(_sum("Ent").alias("offered"), _sum("Aten").alias("answered"))
    )
    prev_key = F.date_format(F.add_months(F.to_date(F.concat("idmes", F.lit("01")), "yyyyMMdd"), -1), "yyyyMM")
    prev = monthly.select(
        F.col("idmes").alias("_prev"), F.col("offered").alias("prev_offered"), F.col("answered").alias("prev_answered")
    )
    joined = monthly.withColumn("_prev", prev_key).join(prev, "_prev", "left")
    return joined.select(
        "idmes",
        "offered",
        "answered",
        "prev_offered",
        "prev_answered",
        (_ratio(F.col("offered"), F.col("prev_offered")) - 1).alias("offered_change"),
    )


MONTH_OVER_MONTH_CHANGE_SQL_BODY = """
SELECT m.idmes, m.offered, m.answered, p.offered AS prev_offered, p.answered AS prev_answered,
       m.offered / p.offered - 1 AS offered_change
FROM monthly m LEFT JOIN monthly p
  ON p.idmes = strftime(strptime(m.idmes || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%Y%m')
"""
MONTHLY_CTE = """monthly AS (
  SELECT idmes, CAST(sum(Ent) AS BIGINT) offered, CAST(sum(Aten) AS BIGINT) answered
  FROM silver WHERE idmes IS NOT NULL GROUP BY idmes
)"""


def peak_slot_per_day(silver: DataFrame) -> DataFrame:
    """The slot with most offered calls on each date; ties go to the earliest slot."""
    slots = (
        silver.where(F.col("fecha").isNotNull() & F.col("rango_hora").isNotNull())
        .groupBy("fecha", "rango_hora")
        .agg(_sum("Ent").alias("offered"))
    )
    best = F.min_by(F.struct("rango_hora", "offered"), F.struct((-F.col("offered")).alias("o"), F.col("rango_hora")))
    return slots.groupBy("fecha").agg(best.alias("b")).select("fecha", "b.rango_hora", "b.offered")


PEAK_SLOT_PER_DAY_SQL_BODY = """
SELECT fecha, rango_hora, offered FROM (
  SELECT fecha, rango_hora, offered,
         row_number() OVER (PARTITION BY fecha ORDER BY offered DESC, rango_hora ASC) rn
  FROM (SELECT fecha, rango_hora, CAST(sum(Ent) AS BIGINT) offered FROM silver
        WHERE fecha IS NOT NULL AND rango_hora IS NOT NULL GROUP BY 1, 2)
) WHERE rn = 1
"""


def state_by_slot_pivot(silver: DataFrame, rules: CallRules = DEFAULT_RULES) -> DataFrame:
    """Calls per slot split into columns by call state (exact spelling), plus the rest."""
    state = F.col("estado_llamada")
    named = {"atendida": "Atendida", "completada": "Completada", "abandonada": "Abandonada"}
    per = silver.groupBy("rango_hora").agg(
        *[_count_if(state == v).alias(k) for k, v in named.items()],
        F.count(F.lit(1)).alias("total"),
    )
    other = F.col("total") - F.col("atendida") - F.col("completada") - F.col("abandonada")
    return per.select("rango_hora", *named, other.alias("other"), "total")


STATE_BY_SLOT_PIVOT_SQL_BODY = """
SELECT rango_hora,
       CAST(count(*) FILTER (WHERE estado_llamada = 'Atendida') AS BIGINT) atendida,
       CAST(count(*) FILTER (WHERE estado_llamada = 'Completada') AS BIGINT) completada,
       CAST(count(*) FILTER (WHERE estado_llamada = 'Abandonada') AS BIGINT) abandonada,
       CAST(count(*) FILTER (WHERE estado_llamada IS NULL
            OR estado_llamada NOT IN ('Atendida', 'Completada', 'Abandonada')) AS BIGINT) other,
       CAST(count(*) AS BIGINT) total
FROM silver GROUP BY rango_hora
"""


def daily_volume_anomalies(silver: DataFrame, z: float = 3.0) -> DataFrame:
    """Dates whose offered volume lies more than ``z`` standard deviations from its weekday's mean."""
    daily = (
        silver.where(F.col("fecha").isNotNull())
        .groupBy("fecha")
        .agg(_sum("Ent").alias("offered"))
        .withColumn("weekday", iso_weekday(F.col("fecha")))
    )
    stats = daily.groupBy("weekday").agg(
        F.avg("offered").alias("weekday_mean"), F.stddev_pop("offered").alias("weekday_std")
    )
    flagged = daily.join(stats, "weekday").withColumn(
        "is_anomaly",
        (F.col("weekday_std") > 0) & (F.abs(F.col("offered") - F.col("weekday_mean")) > z * F.col("weekday_std")),
    )
    return flagged.select("fecha", "offered", "weekday_mean", "weekday_std", "is_anomaly")


DAILY_VOLUME_ANOMALIES_SQL_BODY = """
SELECT d.fecha, d.offered, s.m AS weekday_mean, s.sd AS weekday_std,
       s.sd > 0 AND abs(d.offered - s.m) > 3 * s.sd AS is_anomaly
FROM (SELECT fecha, isodow(fecha) wd, CAST(sum(Ent) AS BIGINT) offered FROM silver WHERE fecha IS NOT NULL GROUP BY 1, 2) d
JOIN (SELECT wd, avg(offered) m, stddev_pop(offered) sd FROM
        (SELECT fecha, isodow(fecha) wd, sum(Ent) offered FROM silver WHERE fecha IS NOT NULL GROUP BY 1, 2) GROUP BY wd) s
  ON d.wd = s.wd
"""


INVARIANT_CHECKS = ("answered_plus_abandoned", "time_split", "service_flag", "negative_handle")


def measure_invariants_check(silver: DataFrame, rules: CallRules = DEFAULT_RULES) -> DataFrame:
    """Per month and law, the Silver rows that break it (0 when none)."""
    laws = {
        "answered_plus_abandoned": (F.col("Aten") + F.col("Aban")) > F.col("Ent"),
        "time_split": (F.col("TMO") + F.col("TME")) != F.coalesce(F.col("Wra_Aten"), F.lit(0)),
        "service_flag": (F.col("NS") == 1) != (F.col("nivel_servicio") == rules.in_level),
        "negative_handle": F.col("TMO") < 0,
    }
    per_month = silver.groupBy("idmes").agg(*[_count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in laws.items()])
    return per_month.unpivot("idmes", list(laws), "check_name", "violations")


MEASURE_INVARIANTS_CHECK_SQL_BODY = """
SELECT idmes, check_name, violations FROM (
  SELECT idmes,
    CAST(count(*) FILTER (WHERE Aten + Aban > Ent) AS BIGINT) answered_plus_abandoned,
    CAST(count(*) FILTER (WHERE TMO + TME <> coalesce(Wra_Aten, 0)) AS BIGINT) time_split,
    CAST(count(*) FILTER (WHERE (NS = 1) <> (nivel_servicio = 'NS-Dentro')) AS BIGINT) service_flag,
    CAST(count(*) FILTER (WHERE TMO < 0) AS BIGINT) negative_handle
  FROM silver GROUP BY idmes
) UNPIVOT (violations FOR check_name IN (answered_plus_abandoned, time_split, service_flag, negative_handle))
"""


def silver_gold_reconcile(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per month and measure, the Silver and Gold totals (NULL as 0) and whether they agree."""

    def totals(df: DataFrame, tag: str) -> DataFrame:
        sums = [F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in MEASURES]
        per = df.groupBy("idmes").agg(*sums)
        return per.unpivot("idmes", list(MEASURES), "measure", f"{tag}_total")

    s = totals(silver, "silver").withColumnRenamed("idmes", "s_idmes").withColumnRenamed("measure", "s_measure")
    g = totals(gold, "gold").withColumnRenamed("idmes", "g_idmes").withColumnRenamed("measure", "g_measure")
    cond = F.col("s_idmes").eqNullSafe(F.col("g_idmes")) & (F.col("s_measure") == F.col("g_measure"))
    joined = s.join(g, cond, "full")
    silver_total = F.coalesce(F.col("silver_total"), F.lit(0))
    gold_total = F.coalesce(F.col("gold_total"), F.lit(0))
    return joined.select(
        F.when(F.col("s_measure").isNotNull(), F.col("s_idmes")).otherwise(F.col("g_idmes")).alias("idmes"),
        F.coalesce(F.col("s_measure"), F.col("g_measure")).alias("measure"),
        silver_total.alias("silver_total"),
        gold_total.alias("gold_total"),
        (silver_total == gold_total).alias("equal"),
    )


def _reconcile_sql_body() -> str:
    cols = ", ".join(f"CAST(coalesce(sum({m}), 0) AS BIGINT) AS {m}" for m in MEASURES)
    names = ", ".join(MEASURES)
    return f"""
SELECT s.idmes, s.measure, s.total AS silver_total, g.total AS gold_total, s.total = g.total AS equal
FROM (SELECT * FROM (SELECT idmes, {cols} FROM silver GROUP BY idmes) UNPIVOT (total FOR measure IN ({names}))) s
JOIN (SELECT * FROM (SELECT idmes, {cols} FROM gold GROUP BY idmes) UNPIVOT (total FOR measure IN ({names}))) g
  ON s.idmes IS NOT DISTINCT FROM g.idmes AND s.measure = g.measure
"""


SILVER_GOLD_RECONCILE_SQL_BODY = _reconcile_sql_body()


def dashboard_measures(table: DataFrame, rules: CallRules = DEFAULT_RULES, drop_doubled_rows: bool = True) -> DataFrame:
    """The dashboard's measures over the reporting table, per month, campaign and direction.

    Gold keys are unique, so a row repeated in all 21 columns can only come
    from a load appended twice; such copies are counted once unless
    ``drop_doubled_rows`` is false. Rates divide summed counts; means divide
    summed seconds by offered or answered calls.
    """
    rows = table.distinct() if drop_doubled_rows else table
    handled = F.when(_handled_row(rules), F.col("Ent")).otherwise(0)
    per = rows.groupBy(
        F.date_format("fecha", "yyyyMM").alias("idmes"), "campania", "direccion"
    ).agg(
        _sum("Ent").alias("offered"),
        _sum("Aten").alias("answered"),
        _sum("Aban").alias("abandoned"),
        F.sum(handled).cast("long").alias("handled"),
        _sum("NS").alias("in_target"),
        _sum("Aten_TMO").alias("in_handle_target"),
        _sum("TMO").alias("handle_s"),
        _sum("TME").alias("wait_s"),
    )
    return per.select(
        "*",
        _ratio(F.col("answered"), F.col("offered")).alias("answer_rate"),
        _ratio(F.col("abandoned"), F.col("offered")).alias("abandon_rate"),
        _ratio(F.col("in_target"), F.col("handled")).alias("service_level"),
        _ratio(F.col("handle_s"), F.col("answered")).alias("mean_handle_s"),
        _ratio(F.col("wait_s"), F.col("offered")).alias("mean_wait_s"),
    )


def _with_silver(body: str, *ctes: str) -> str:
    from contactlake.operators.enrich import SILVER_SQL_CTE

    extra = "".join(", " + c for c in ctes)
    return "WITH " + SILVER_SQL_CTE + extra + "\n" + body


def _with_gold(body: str) -> str:
    from contactlake.operators.summarize import GOLD_SQL_CTE

    return "WITH " + GOLD_SQL_CTE + "\n" + body


# Reference SQL (DuckDB) of each report, over the views deliveries and call_records.
KPI_DAILY_RATES_SQL = _with_silver(KPI_DAILY_RATES_SQL_BODY)
KPI_ROLLUP_MONTH_CAMPAIGN_SQL = _with_silver(KPI_ROLLUP_MONTH_CAMPAIGN_SQL_BODY)
CAMPAIGN_DIRECTION_CUBE_SQL = _with_silver(CAMPAIGN_DIRECTION_CUBE_SQL_BODY)
HALF_HOUR_TRAFFIC_PROFILE_SQL = _with_silver(HALF_HOUR_TRAFFIC_PROFILE_SQL_BODY)
AGENT_MONTHLY_SCORECARD_SQL = _with_silver(AGENT_MONTHLY_SCORECARD_SQL_BODY)
AGENT_TOP10_PER_MONTH_SQL = _with_silver(AGENT_TOP10_PER_MONTH_SQL_BODY)
REASON_MIX_MONTHLY_SQL = _with_silver(REASON_MIX_MONTHLY_SQL_BODY)
CARRIER_CUSTOMER_MIX_SQL = _with_silver(CARRIER_CUSTOMER_MIX_SQL_BODY)
SERVICE_LEVEL_MOVING_AVERAGE_SQL = _with_silver(SERVICE_LEVEL_MOVING_AVERAGE_SQL_BODY, SERVICE_LEVEL_DAILY_CTE)
SLA_BREACH_SLOTS_SQL = _with_silver(SLA_BREACH_SLOTS_SQL_BODY)
ABANDON_BY_WAIT_BUCKET_SQL = _with_silver(ABANDON_BY_WAIT_BUCKET_SQL_BODY)
OUT_OF_HOURS_CALLS_SQL = _with_silver(OUT_OF_HOURS_CALLS_SQL_BODY)
MONTH_OVER_MONTH_CHANGE_SQL = _with_silver(MONTH_OVER_MONTH_CHANGE_SQL_BODY, MONTHLY_CTE)
PEAK_SLOT_PER_DAY_SQL = _with_silver(PEAK_SLOT_PER_DAY_SQL_BODY)
STATE_BY_SLOT_PIVOT_SQL = _with_silver(STATE_BY_SLOT_PIVOT_SQL_BODY)
DAILY_VOLUME_ANOMALIES_SQL = _with_silver(DAILY_VOLUME_ANOMALIES_SQL_BODY)
MEASURE_INVARIANTS_CHECK_SQL = _with_silver(MEASURE_INVARIANTS_CHECK_SQL_BODY)
SILVER_GOLD_RECONCILE_SQL = _with_gold(SILVER_GOLD_RECONCILE_SQL_BODY)
