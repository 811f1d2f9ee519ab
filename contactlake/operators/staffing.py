"""Figures for planning staff: time logged in and on calls, agents present and needed, callers' patience.

Overlapping intervals are never compared with each other. Their starts and
ends become changes at a second of a day, which are summed first; a day has
86,400 seconds, so even a login shared by a whole site stays a small group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactlake.functions.calls import half_hour_slot
from contactlake.functions.parsing import clock_seconds, lenient_date
from contactlake.operators.reports import iso_weekday
from contactlake.rules import DEFAULT_RULES, CallRules

DAY_S = 86_400


def _seconds(day: Column, clock: Column) -> Column:
    """Seconds since 1970-01-01 of a date and a second of that day, without time zones."""
    return F.unix_date(day).cast("long") * DAY_S + clock


def _timestamp_seconds(moment: str) -> Column:
    moment = F.col(moment).cast("timestamp_ntz")
    return _seconds(moment.cast("date"), F.hour(moment) * 3600 + F.minute(moment) * 60 + F.second(moment))


def session_intervals(sessions: DataFrame) -> DataFrame:
    """``agente, start, end`` of the login sessions that name an agent and end after they begin."""
    spans = sessions.select("agente", _timestamp_seconds("login").alias("start"), _timestamp_seconds("logout").alias("end"))
    return spans.where("agente <> '' and end > start")


def call_intervals(loaded: DataFrame) -> DataFrame:
    """``agente, start, end`` of the calls with a readable answer and a later hang-up."""
    def moment(name: str) -> Column:
        return _seconds(lenient_date(f"fecha_{name}"), clock_seconds(f"hora_{name}"))

    spans = loaded.select("agente", moment("respuesta").alias("start"), moment("colgado").alias("end"))
    return spans.where("agente <> '' and end > start")


def _changes(intervals: DataFrame, name: str) -> DataFrame:
    """By agent, day and second of the day: how many more intervals are open from then on."""
    day = F.explode(F.sequence(F.floor(F.col("start") / DAY_S), F.floor((F.col("end") - 1) / DAY_S))).alias("day")
    cut = intervals.select("agente", "start", "end", day)
    second = {1: F.greatest(F.col("start") - F.col("day") * DAY_S, F.lit(0)),
              -1: F.least(F.col("end") - F.col("day") * DAY_S, F.lit(DAY_S))}
    edges = F.explode(F.array(*[F.struct(s.cast("int").alias("second"), F.lit(n).alias(name)) for n, s in second.items()]))
    return cut.select("agente", "day", edges.alias("edge")).select("agente", "day", "edge.*")


def agent_occupancy(sessions: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per agent and day: seconds logged in, seconds of these in calls, and their share.

    A second counts once however many sessions or calls cover it. Time past
    midnight belongs to the next day, and calls outside all sessions to none.
    """
    changes = _changes(session_intervals(sessions), "sessions").unionByName(
        _changes(call_intervals(loaded), "calls"), allowMissingColumns=True)
    changes = changes.groupBy("agente", "day", "second").agg(F.sum("sessions").alias("sessions"), F.sum("calls").alias("calls"))
    seconds = Window.partitionBy("agente", "day").orderBy("second")
    spans = changes.select(
        "agente", "day", (F.lead("second").over(seconds) - F.col("second")).alias("length"),
        (F.sum("sessions").over(seconds) > 0).alias("logged_in"), (F.sum("calls").over(seconds) > 0).alias("in_call"),
    )
    days = spans.where("logged_in").groupBy("agente", "day").agg(
        F.sum("length").alias("logged_in_s"), F.coalesce(F.sum(F.when(F.col("in_call"), F.col("length"))), F.lit(0)).alias("in_call_s"))
    return days.select("agente", F.date_from_unix_date(F.col("day").cast("int")).alias("fecha"), "logged_in_s", "in_call_s",
                       (F.col("in_call_s") / F.col("logged_in_s")).alias("occupancy"))


def staffing_coverage(sessions: DataFrame, silver: DataFrame, needed: DataFrame, rules: CallRules = DEFAULT_RULES) -> DataFrame:
    """Agents logged in against agents needed, for each date with calls and half-hour slot of its weekday.

    ``needed`` holds ``weekday, rango_hora, agents``. A session counts in each
    slot by the share of the slot it covers. Repeated session rows count once;
    different sessions under one login each count.
    """
    first, last = F.floor(F.col("start") / rules.slot_s), F.floor((F.col("end") - 1) / rules.slot_s)
    parts = session_intervals(sessions.select("agente", "login", "logout").distinct()).select(
        "start", "end", F.explode(F.sequence(first, last)).alias("slot"))
    covered = F.least("end", (F.col("slot") + 1) * rules.slot_s) - F.greatest("start", F.col("slot") * rules.slot_s)
    staffed = parts.groupBy("slot").agg((F.sum(covered) / rules.slot_s).alias("staffed"))
    start = F.col("slot") * rules.slot_s
    staffed = staffed.select(F.date_from_unix_date(F.floor(start / DAY_S).cast("int")).alias("fecha"),
                             half_hour_slot(F.pmod(start, F.lit(DAY_S)), rules).alias("rango_hora"), "staffed")
    dates = silver.select("fecha").where("fecha is not null").distinct().withColumn("weekday", iso_weekday(F.col("fecha")))
    slots = dates.join(needed, "weekday").join(staffed, ["fecha", "rango_hora"], "left")
    present = F.coalesce("staffed", F.lit(0.0))
    return slots.select("fecha", "rango_hora", present.alias("staffed"), F.col("agents").alias("needed"),
                        (present - F.col("agents")).alias("gap"))


def caller_patience(calls: DataFrame, rules: CallRules = DEFAULT_RULES) -> DataFrame:
    """Share of callers still waiting after each wait at which someone gave up, per campaign.

    ``calls`` holds enriched calls with ``tiempo_cola``. An answered caller
    would have waited at least that long (the product-limit estimate). Calls
    are counted by campaign and second before any running sum.
    """
    waits = calls.where((F.col("direccion") == rules.inbound) & ((F.col("Aban") == 1) | (F.col("Aten") == 1))).select(
        "campania", clock_seconds("tiempo_cola").alias("wait_s"), "Aban").where("wait_s is not null")
    counts = waits.groupBy("campania", "wait_s").agg(F.count("*").alias("calls"), F.sum("Aban").alias("abandoned"))
    longest_first = Window.partitionBy("campania").orderBy(F.desc("wait_s"))
    at_risk = counts.withColumn("at_risk", F.sum("calls").over(longest_first)).where("abandoned > 0")
    stay = F.product(1 - F.col("abandoned") / F.col("at_risk")).over(Window.partitionBy("campania").orderBy("wait_s"))
    return at_risk.select("campania", "wait_s", "at_risk", "abandoned", stay.alias("still_waiting"))


def _occupancy_sql() -> str:
    from contactlake.functions.reference_sql import clock_seconds_sql, lenient_date_sql
    from contactlake.sources.landing import LOADED_ROWS_SQL_CTE

    def moment(name: str) -> str:
        return f"({lenient_date_sql(f'fecha_{name}')} + to_seconds({clock_seconds_sql(f'hora_{name}')}))"

    def merged(source: str) -> str:
        return f"""SELECT agente, min(a) AS a, max(b) AS b FROM (
          SELECT *, sum(fresh) OVER (PARTITION BY agente ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS island FROM (
            SELECT *, CASE WHEN a <= max(b) OVER (PARTITION BY agente ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      THEN 0 ELSE 1 END AS fresh FROM {source} WHERE agente <> '' AND b > a)) GROUP BY agente, island"""

    def by_day(source: str) -> str:
        return f"""SELECT agente, CAST(d AS DATE) AS fecha, CAST(sum(epoch(least(b, d + INTERVAL 1 DAY) - greatest(a, d))) AS BIGINT) AS s
          FROM (SELECT *, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS d FROM {source})
          GROUP BY agente, fecha"""

    return f"""WITH {LOADED_ROWS_SQL_CTE},
    raw_sessions AS (SELECT agente, date_trunc('second', login) AS a, date_trunc('second', logout) AS b FROM agent_sessions),
    raw_calls AS (SELECT agente, {moment('respuesta')} AS a, {moment('colgado')} AS b FROM loaded),
    present AS ({merged('raw_sessions')}), busy AS ({merged('raw_calls')}),
    both_ AS (SELECT p.agente, greatest(p.a, c.a) AS a, least(p.b, c.b) AS b
              FROM present p JOIN busy c ON p.agente = c.agente AND p.a < c.b AND c.a < p.b),
    p AS ({by_day('present')}), c AS ({by_day('both_')})
    SELECT p.agente, p.fecha, p.s AS logged_in_s, CAST(coalesce(c.s, 0) AS BIGINT) AS in_call_s, coalesce(c.s, 0) / p.s AS occupancy
    FROM p LEFT JOIN c ON c.agente = p.agente AND c.fecha = p.fecha"""


def _coverage_sql() -> str:
    from contactlake.operators.models import STAFFING_ERLANG_C_SQL

    head, tail = STAFFING_ERLANG_C_SQL.rsplit("SELECT weekday, rango_hora, a AS erlangs,", 1)
    return f"""{head.rstrip()}, needs AS (SELECT weekday, rango_hora, a AS erlangs, {tail}),
    slots AS (SELECT DISTINCT s.fecha, n.rango_hora, n.agents, s.fecha + CAST(n.rango_hora || ':00' AS TIME) AS a
              FROM silver s JOIN needs n ON n.weekday = isodow(s.fecha)),
    logins AS (SELECT DISTINCT agente, login, logout FROM agent_sessions WHERE agente <> ''),
    spans AS (SELECT date_trunc('second', login) AS x, date_trunc('second', logout) AS y FROM logins WHERE logout > login),
    cover AS (SELECT fecha, rango_hora, agents, coalesce(sum(epoch(least(y, a + INTERVAL 30 MINUTE) - greatest(x, a)))
                     FILTER (WHERE x IS NOT NULL), 0) / 1800 AS staffed
              FROM slots LEFT JOIN spans ON x < a + INTERVAL 30 MINUTE AND y > a GROUP BY fecha, rango_hora, agents)
    SELECT fecha, rango_hora, staffed, agents AS needed, staffed - agents AS gap FROM cover"""


def _patience_sql() -> str:
    from contactlake.operators.enrich import SILVER_SQL_CTE

    return f"""WITH {SILVER_SQL_CTE},
    waits AS (SELECT campania, q, Aban FROM enriched WHERE direccion = 'Entrante' AND (Aban = 1 OR Aten = 1) AND q IS NOT NULL),
    times AS (SELECT DISTINCT campania, q FROM waits WHERE Aban = 1),
    risks AS (SELECT t.campania, t.q, count(*) AS at_risk, count(*) FILTER (WHERE w.Aban = 1 AND w.q = t.q) AS abandoned
              FROM times t JOIN waits w ON w.campania = t.campania AND w.q >= t.q GROUP BY ALL)
    SELECT r.campania, r.q AS wait_s, r.at_risk, r.abandoned,
           (SELECT product(1 - e.abandoned / e.at_risk) FROM risks e WHERE e.campania = r.campania AND e.q <= r.q) AS still_waiting
    FROM risks r"""


# Reference SQL (DuckDB): sessions and calls merged into disjoint stretches, then intersected and cut at midnight.
AGENT_OCCUPANCY_SQL = _occupancy_sql()

# Reference SQL (DuckDB): every session compared with every slot of a date.
STAFFING_COVERAGE_SQL = _coverage_sql()

# Reference SQL (DuckDB): the product-limit formula over all waits.
CALLER_PATIENCE_SQL = _patience_sql()
