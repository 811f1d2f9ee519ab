"""Contact analytics: sessions, call-backs, repeat contacts, identity clusters, concurrency.

All of them order calls in time per contact. A window over a contact's raw
calls would put every call of a busy contact (or a shared placeholder id)
into one task, so each operator first collapses calls onto time buckets
whose number per contact is bounded by the calendar (30-minute slots,
days, distinct seconds), then orders only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactlake.functions.parsing import export_timestamp
from contactlake.plans.workspace import cut_lineage


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a timestamp without time zone (no zone applied)."""
    day = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return day * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def contact_sessions(loaded: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Sessions of each contact's calls: a gap of more than ``gap_s`` between starts opens a new one.

    Calls starting in the same ``gap_s`` bucket are never more than
    ``gap_s`` apart, so they always share a session. Buckets are summarised
    first (first and last start, calls); only bucket summaries are ordered per
    contact, a new session starting where the previous bucket's last call is
    more than ``gap_s`` before this bucket's first.
    """
    ts = export_timestamp("ts_llamada")
    calls = loaded.select("id_contacto", ts.alias("ts")).where(F.col("id_contacto").isNotNull() & F.col("ts").isNotNull())
    calls = calls.withColumn("s", epoch_seconds(F.col("ts")))
    buckets = calls.groupBy("id_contacto", F.floor(F.col("s") / gap_s).alias("b")).agg(
        F.min("s").alias("first_s"),
        F.max("s").alias("last_s"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n"),
    )
    order = Window.partitionBy("id_contacto").orderBy("b")
    gap = F.col("first_s") - F.lag("last_s").over(order)
    opens = F.when(gap.isNull() | (gap > gap_s), 1).otherwise(0)
    numbered = buckets.withColumn("_open", opens).withColumn(
        "session", F.sum("_open").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("id_contacto", "session").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("n").cast("long").alias("calls"),
    ).drop("session")


def _next_after_within_day(keys: DataFrame, targets: DataFrame) -> DataFrame:
    """For each key second, the first target second strictly after it on the same day.

    ``keys`` and ``targets`` hold (id_contacto, day, s) with distinct rows;
    both are bounded per contact and day by the seconds of a day.
    """
    rows = keys.select("id_contacto", "day", "s", F.lit(1).alias("kind")).unionByName(
        targets.select("id_contacto", "day", "s", F.lit(0).alias("kind"))
    )
    # From the last second back, the minimum over the rows so far grows by one row at a time.
    after = Window.partitionBy("id_contacto", "day").orderBy(F.desc("s"), F.desc("kind")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    nxt = F.min(F.when(F.col("kind") == 0, F.col("s"))).over(after)
    return rows.withColumn("next_s", nxt).where(F.col("kind") == 1).select("id_contacto", "day", "s", "next_s")


def callback_after_abandon(enriched: DataFrame, within_s: int = 86400) -> DataFrame:
    """Per day: abandoned calls, and those whose contact was called back within ``within_s``.

    Expects enriched rows with ``id_contacto`` and ``ts_llamada``. A call-back
    is an outbound call of the same contact starting in (t, t + within_s].
    Since the window is at most a day, the next outbound call after t is
    either later the same day or the first one of the next day.
    """
    if within_s > 86400:
        raise ValueError("the day-bucket search covers call-backs within one day")
    ts = export_timestamp("ts_llamada")
    base = enriched.select("id_contacto", "Aban", "direccion", ts.alias("ts")).where(
        F.col("id_contacto").isNotNull() & F.col("ts").isNotNull()
    )
    base = base.withColumn("s", epoch_seconds(F.col("ts"))).withColumn("day", F.to_date("ts"))
    abandoned = base.where(F.col("Aban") == 1).groupBy("id_contacto", "day", "s").agg(F.count(F.lit(1)).alias("n"))
    outbound = base.where(F.col("direccion") == "Saliente").select("id_contacto", "day", "s").distinct()
    same_day = _next_after_within_day(abandoned.select("id_contacto", "day", "s"), outbound)
    next_day_first = outbound.groupBy("id_contacto", "day").agg(F.min("s").alias("first_s")).select(
        "id_contacto", F.date_sub("day", 1).alias("day"), "first_s"
    )
    found = (
        abandoned.join(same_day, ["id_contacto", "day", "s"], "left")
        .join(next_day_first, ["id_contacto", "day"], "left")
        .withColumn("next_s", F.coalesce("next_s", "first_s"))
    )
    called = F.col("next_s").isNotNull() & (F.col("next_s") - F.col("s") <= within_s)
    return found.groupBy(F.col("day")).agg(
        F.sum("n").cast("long").alias("abandoned"),
        F.sum(F.when(called, F.col("n")).otherwise(0)).cast("long").alias("called_back"),
    )


def _with_next_call(enriched: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Answered inbound calls (grouped per contact and start second, with ``n`` copies) and the next call start.

    The next call after t is the next distinct start second of the contact:
    later the same day (ordered within contact and day, at most the seconds
    of a day), else the first call of the contact's next day with calls
    (ordered over the contact's days, bounded by the calendar).
    """
    ts = export_timestamp("ts_llamada")
    base = enriched.select("idmes", "id_contacto", "Aten", "direccion", *extra, ts.alias("ts")).where(
        F.col("id_contacto").isNotNull() & F.col("ts").isNotNull()
    )
    base = base.withColumn("s", epoch_seconds(F.col("ts"))).withColumn("day", F.to_date("ts"))
    starts = base.select("id_contacto", "day", "s").distinct()
    in_day = Window.partitionBy("id_contacto", "day").orderBy("s")
    starts = starts.withColumn("next_in_day", F.lead("s").over(in_day))
    days = starts.groupBy("id_contacto", "day").agg(F.min("s").alias("first_s"))
    over_days = Window.partitionBy("id_contacto").orderBy("day")
    days = days.withColumn("next_day_first", F.lead("first_s").over(over_days)).select(
        "id_contacto", "day", "next_day_first"
    )
    counted = (
        base.where((F.col("Aten") == 1) & (F.col("direccion") == "Entrante"))
        .groupBy("idmes", "id_contacto", "day", "s", *extra)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    found = counted.join(starts, ["id_contacto", "day", "s"], "left").join(days, ["id_contacto", "day"], "left")
    return found.withColumn("next_s", F.coalesce("next_in_day", "next_day_first"))


def repeat_contact(enriched: DataFrame, within_s: int = 7 * 86400) -> DataFrame:
    """Per call month: answered inbound calls, and those followed by another call of the same contact.

    Expects enriched rows with ``id_contacto`` and ``ts_llamada``; a repeat is
    any call of the contact starting in (t, t + within_s].
    """
    found = _with_next_call(enriched)
    repeats = F.col("next_s").isNotNull() & (F.col("next_s") - F.col("s") <= within_s)
    per = found.groupBy("idmes").agg(
        F.sum("n").cast("long").alias("calls"),
        F.sum(F.when(repeats, F.col("n")).otherwise(0)).cast("long").alias("repeats"),
    )
    return per.withColumn("repeat_rate", F.try_divide(F.col("repeats").cast("double"), F.col("calls").cast("double")))


def first_contact_resolution(enriched: DataFrame, resolved: str = "Resuelto", within_s: int = 7 * 86400) -> DataFrame:
    """Per call month: answered inbound calls, and those resolved at first contact.

    Resolved at first contact: the call's result is exactly ``resolved`` and
    the contact does not call again within ``within_s`` after it. Expects
    enriched rows with ``id_contacto``, ``ts_llamada`` and ``resultado``.
    """
    found = _with_next_call(enriched, extra=("resultado",))
    repeats = F.col("next_s").isNotNull() & (F.col("next_s") - F.col("s") <= within_s)
    first_time = (F.col("resultado") == resolved) & ~repeats
    per = found.groupBy("idmes").agg(
        F.sum("n").cast("long").alias("calls"),
        F.sum(F.when(first_time, F.col("n")).otherwise(0)).cast("long").alias("resolved_first"),
    )
    return per.withColumn(
        "fcr_rate", F.try_divide(F.col("resolved_first").cast("double"), F.col("calls").cast("double"))
    )


def concurrent_calls_peak(loaded: DataFrame) -> DataFrame:
    """Per date, the most calls in progress at once and the first instant it is reached.

    A call is in progress over [start, hang-up). Starts add one and hang-ups
    remove one; the changes are summed per second (bounded by the seconds of
    the span), each day's opening count is carried from the net change of all
    earlier days (one row per day), and the running count is ordered only
    within a day. Days covered by a call with no start or end on them still
    appear through their midnight instant.
    """
    start = export_timestamp("ts_llamada")
    end = export_timestamp("ts_colgado")
    calls = loaded.select(start.alias("a"), end.alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("b") > F.col("a"))
    )
    events = calls.select(F.col("a").alias("t"), F.lit(1).alias("d")).unionByName(
        calls.select(F.col("b").alias("t"), F.lit(-1).alias("d"))
    )
    per_instant = events.groupBy("t").agg(F.sum("d").cast("long").alias("d"))
    span = calls.agg(F.min(F.to_date("a")).alias("lo"), F.max(F.to_date("b")).alias("hi"))
    midnights = span.select(F.explode(F.sequence("lo", "hi")).alias("day")).select(
        F.col("day").cast("timestamp_ntz").alias("t"), F.lit(0).cast("long").alias("d")
    )
    instants = per_instant.unionByName(midnights).groupBy("t").agg(F.sum("d").alias("d"))
    instants = instants.withColumn("day", F.to_date("t"))
    day_net = instants.groupBy("day").agg(F.sum("d").alias("net"))
    carried = day_net.withColumn(
        "carry", F.coalesce(F.sum("net").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("day", "carry")
    in_day = Window.partitionBy("day").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = instants.withColumn("open", F.sum("d").over(in_day)).join(carried, "day")
    running = running.withColumn("open", F.col("open") + F.col("carry"))
    best = F.min_by(F.struct(F.col("open").alias("peak"), F.col("t").alias("first_at")), F.struct(-F.col("open"), F.col("t")))
    peaks = running.groupBy("day").agg(best.alias("p")).select("day", "p.peak", "p.first_at")
    return peaks.where(F.col("peak") > 0)


def identity_links(loaded: DataFrame, columns=("nro_documento", "celular_afiliado", "correo_electronico")) -> DataFrame:
    """Edges (hi, lo) between contact ids that share a value of one of ``columns``.

    Each shared value links its contacts to the smallest of them (a star),
    so a value shared by many contacts gives one edge per contact, never
    all pairs.
    """
    cells = loaded.select(
        "id_contacto",
        F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in columns])).alias("x"),
    ).where(F.col("id_contacto").isNotNull() & F.col("x.v").isNotNull() & (F.col("x.v") != ""))
    owners = cells.select(F.col("x.k").alias("k"), F.col("x.v").alias("v"), "id_contacto").distinct()
    hub = owners.groupBy("k", "v").agg(F.min("id_contacto").alias("lo"))
    edges = owners.join(hub, ["k", "v"]).where(F.col("id_contacto") != F.col("lo"))
    return edges.select(F.col("id_contacto").alias("hi"), "lo").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    m = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    out = both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    m = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = edges.join(m, "hi")
    moved = joined.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    kept = m.select("hi", F.col("m").alias("lo"))
    return moved.unionByName(kept).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Smallest member of each node's component, for an undirected edge list (hi, lo), hi > lo.

    Alternates large-star and small-star contractions (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) until the edge set
    stops changing, which takes O(log^2 n) rounds; each round is a few
    aggregates and joins, and its result is checkpointed so plans stay
    short. At the fixed point every node points at its component's minimum.
    """
    current = cut_lineage(edges)
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(_large_star(current)))
        changed = nxt.join(current, ["hi", "lo"], "left_anti").limit(1).count() + current.join(
            nxt, ["hi", "lo"], "left_anti"
        ).limit(1).count()
        current = nxt
        if changed == 0:
            return current.groupBy("hi").agg(F.min("lo").alias("root"))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def contact_identity_clusters(loaded: DataFrame) -> DataFrame:
    """Each contact id with the smallest contact id of its identity cluster."""
    contacts = loaded.where(F.col("id_contacto").isNotNull()).select("id_contacto").distinct()
    roots = connected_components(identity_links(loaded))
    labelled = contacts.join(roots, contacts["id_contacto"] == roots["hi"], "left")
    return labelled.select("id_contacto", F.coalesce("root", "id_contacto").alias("cluster_id"))


def _reference_sql() -> dict[str, str]:
    from contactlake.functions.reference_sql import export_timestamp_sql
    from contactlake.operators.enrich import SILVER_SQL_CTE
    from contactlake.sources.landing import LOADED_ROWS_SQL_CTE

    ts = export_timestamp_sql("ts_llamada")
    te = export_timestamp_sql("ts_colgado")
    calls = f"calls AS (SELECT *, {ts} AS ts FROM enriched WHERE id_contacto IS NOT NULL AND {ts} IS NOT NULL)"
    return {
        "contact_sessions": "WITH " + LOADED_ROWS_SQL_CTE + f""", c AS (
              SELECT id_contacto, {ts} AS ts FROM loaded WHERE id_contacto IS NOT NULL AND {ts} IS NOT NULL),
            g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE
                                 THEN 1 ELSE 0 END AS o
                  FROM c WINDOW w AS (PARTITION BY id_contacto ORDER BY ts)),
            n AS (SELECT *, sum(o) OVER (PARTITION BY id_contacto ORDER BY ts, o DESC
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
            SELECT id_contacto, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS calls
            FROM n GROUP BY id_contacto, sid""",
        "callback_after_abandon": "WITH " + SILVER_SQL_CTE + f", {calls}" + """
            SELECT CAST(a.ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS abandoned,
                   CAST(count(*) FILTER (WHERE EXISTS (
                     SELECT 1 FROM calls o WHERE o.id_contacto = a.id_contacto AND o.direccion = 'Saliente'
                       AND o.ts > a.ts AND o.ts <= a.ts + INTERVAL 24 HOUR)) AS BIGINT) AS called_back
            FROM calls a WHERE a.Aban = 1 GROUP BY 1""",
        "repeat_contact_7d": "WITH " + SILVER_SQL_CTE + f", {calls}" + """
            SELECT a.idmes, CAST(count(*) AS BIGINT) AS calls,
                   CAST(count(*) FILTER (WHERE EXISTS (
                     SELECT 1 FROM calls o WHERE o.id_contacto = a.id_contacto
                       AND o.ts > a.ts AND o.ts <= a.ts + INTERVAL 7 DAY)) AS BIGINT) AS repeats,
                   count(*) FILTER (WHERE EXISTS (
                     SELECT 1 FROM calls o WHERE o.id_contacto = a.id_contacto
                       AND o.ts > a.ts AND o.ts <= a.ts + INTERVAL 7 DAY)) / count(*) AS repeat_rate
            FROM calls a WHERE a.Aten = 1 AND a.direccion = 'Entrante' GROUP BY 1""",
        "first_contact_resolution": "WITH " + SILVER_SQL_CTE + f", {calls}" + """
            SELECT a.idmes, CAST(count(*) AS BIGINT) AS calls,
                   CAST(count(*) FILTER (WHERE a.resultado = 'Resuelto' AND NOT EXISTS (
                     SELECT 1 FROM calls o WHERE o.id_contacto = a.id_contacto
                       AND o.ts > a.ts AND o.ts <= a.ts + INTERVAL 7 DAY)) AS BIGINT) AS resolved_first,
                   count(*) FILTER (WHERE a.resultado = 'Resuelto' AND NOT EXISTS (
                     SELECT 1 FROM calls o WHERE o.id_contacto = a.id_contacto
                       AND o.ts > a.ts AND o.ts <= a.ts + INTERVAL 7 DAY)) / count(*) AS fcr_rate
            FROM calls a WHERE a.Aten = 1 AND a.direccion = 'Entrante' GROUP BY 1""",
        "contact_identity_clusters": "WITH RECURSIVE " + LOADED_ROWS_SQL_CTE + """, owners AS (
              SELECT DISTINCT k, v, id_contacto FROM (
                SELECT 'd' AS k, nro_documento AS v, id_contacto FROM loaded UNION ALL
                SELECT 'c', celular_afiliado, id_contacto FROM loaded UNION ALL
                SELECT 'e', correo_electronico, id_contacto FROM loaded)
              WHERE id_contacto IS NOT NULL AND v IS NOT NULL AND v <> ''),
            links AS (SELECT DISTINCT a.id_contacto AS x, b.id_contacto AS y FROM owners a JOIN owners b
                      ON a.k = b.k AND a.v = b.v AND a.id_contacto <> b.id_contacto),
            walk(node, reach) AS (
              SELECT DISTINCT id_contacto, id_contacto FROM loaded WHERE id_contacto IS NOT NULL
              UNION
              SELECT w.node, l.y FROM walk w JOIN links l ON l.x = w.reach)
            SELECT node AS id_contacto, min(reach) AS cluster_id FROM walk GROUP BY node""",
        "concurrent_calls_peak": "WITH " + LOADED_ROWS_SQL_CTE + f""", c AS (
              SELECT {ts} AS a, {te} AS b FROM loaded),
            v AS (SELECT * FROM c WHERE a IS NOT NULL AND b IS NOT NULL AND b > a),
            ev AS (SELECT a AS t, 1 AS d FROM v UNION ALL SELECT b, -1 FROM v
                   UNION ALL SELECT CAST(x AS TIMESTAMP), 0 FROM
                     (SELECT unnest(generate_series(CAST(min(a) AS DATE), CAST(max(b) AS DATE), INTERVAL 1 DAY)) AS x
                      FROM v)),
            inst AS (SELECT t, sum(d) AS d FROM ev GROUP BY t),
            run AS (SELECT t, sum(d) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open FROM inst),
            per AS (SELECT CAST(t AS DATE) AS day, t, open,
                           row_number() OVER (PARTITION BY CAST(t AS DATE) ORDER BY open DESC, t) AS rn FROM run)
            SELECT day, CAST(open AS BIGINT) AS peak, t AS first_at FROM per WHERE rn = 1 AND open > 0""",
    }


# Reference SQL (DuckDB, brute force) of the contact analytics that SQL can state.
CONTACTS_SQL = _reference_sql()

# Each query's reference SQL under its own name.
CONTACT_SESSIONS_SQL = CONTACTS_SQL["contact_sessions"]
CALLBACK_AFTER_ABANDON_SQL = CONTACTS_SQL["callback_after_abandon"]
REPEAT_CONTACT_7D_SQL = CONTACTS_SQL["repeat_contact_7d"]
FIRST_CONTACT_RESOLUTION_SQL = CONTACTS_SQL["first_contact_resolution"]
CONTACT_IDENTITY_CLUSTERS_SQL = CONTACTS_SQL["contact_identity_clusters"]
CONCURRENT_CALLS_PEAK_SQL = CONTACTS_SQL["concurrent_calls_peak"]
