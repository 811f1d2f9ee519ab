"""What to act on next: callers who still wait for a call back, and words that suddenly fill the notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactlake.functions.parsing import export_timestamp
from contactlake.operators.repairs import is_slid


def open_callbacks(enriched: DataFrame) -> DataFrame:
    """One row per contact who gave up waiting and has not been spoken to since.

    Expects enriched rows with ``id_contacto``, ``ts_llamada`` and
    ``callerid2``; calls without contact or readable start are left out. An
    abandoned inbound call is open if no call of the contact, in either
    direction, was answered at the same time or later. Returns
    ``waiting_since`` and ``last_abandoned``, the first and last open call;
    ``abandons``, the different times of open calls; ``attempts``, the
    different times since ``waiting_since`` at which the contact was rung; and
    ``phone``, the number of the latest open call that has one. A contact's
    calls are first reduced to one row per second, so repeated rows change
    nothing and a placeholder id shared by many calls stays small.
    """
    ts = export_timestamp("ts_llamada")
    known = F.col("ts").isNotNull() & (F.col("id_contacto") != "")
    waiting = (F.col("direccion") == "Entrante") & (F.col("Aban") == 1)
    moments = enriched.select("id_contacto", ts.alias("ts"), "direccion", "Aban", "Aten", "callerid2").where(known).groupBy(
        "id_contacto", "ts").agg(
        F.max(waiting).alias("waiting"), F.max(F.col("Aten") == 1).alias("spoken"),
        F.max(F.col("direccion") == "Saliente").alias("rung"),
        F.max(F.when(waiting & (F.col("callerid2") != ""), F.col("callerid2"))).alias("phone"))
    spoken = moments.where("spoken").groupBy("id_contacto").agg(F.max("ts").alias("last_spoken"))
    still = moments.where("waiting").join(spoken, "id_contacto", "left").where("last_spoken IS NULL OR ts > last_spoken")
    contacts = still.groupBy("id_contacto").agg(
        F.min("ts").alias("waiting_since"), F.max("ts").alias("last_abandoned"), F.count("*").alias("abandons"),
        F.max(F.when(F.col("phone").isNotNull(), F.struct("ts", "phone")))["phone"].alias("phone"))
    attempts = (
        moments.where("rung").join(contacts.select("id_contacto", "waiting_since"), "id_contacto")
        .where("ts > waiting_since").groupBy("id_contacto").agg(F.count("*").alias("attempts"))
    )
    return contacts.join(attempts, "id_contacto", "left").select(
        "id_contacto", "waiting_since", "last_abandoned", "abandons",
        F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"), "phone")


def notes_word_trends(calls: DataFrame, days: int = 28) -> DataFrame:
    """How much more often than usual each word turns up in a day's notes.

    Expects loaded rows with their ``fecha``. A word is a run of letters in
    the lower-cased note and counts once per note. ``share`` is the part of
    the day's notes that have the word, ``usual_share`` the same over the
    ``days`` calendar days before, taken together: 0 if none of their notes
    has the word, NULL if they have no notes. ``lift`` is the ratio of both,
    NULL without a usual share. Slid lines, whose notes are lost, are left
    out, and so are calls without a date.
    """
    notes = calls.where(F.col("fecha").isNotNull() & F.col("observaciones").isNotNull() & ~is_slid())
    words = F.array_distinct(F.regexp_extract_all(F.lower("observaciones"), F.lit(r"(\p{L}+)"), 1))
    found = notes.select("fecha", F.explode(words).alias("word")).groupBy("fecha", "word").agg(F.count("*").alias("notes"))
    before = Window.partitionBy("word").orderBy(F.unix_date("fecha")).rangeBetween(-days, -1)
    counted = found.withColumn("usual", F.coalesce(F.sum("notes").over(before), F.lit(0)))

    totals = notes.groupBy("fecha").agg(F.count("*").alias("total"))
    later = F.explode(F.sequence(F.date_add("fecha", 1), F.date_add("fecha", days)))
    usual = totals.select("total", later.alias("fecha")).groupBy("fecha").agg(F.sum("total").alias("usual_total"))
    share, usual_share = F.col("notes") / F.col("total"), F.col("usual") / F.col("usual_total")
    return counted.join(totals, "fecha").join(usual, "fecha", "left").select(
        "fecha", "word", "notes", share.alias("share"), usual_share.alias("usual_share"),
        F.when(usual_share > 0, share / usual_share).alias("lift"))


def _reference_sql() -> tuple[str, str]:
    from contactlake.functions.reference_sql import export_timestamp_sql, lenient_date_sql
    from contactlake.operators.enrich import SILVER_SQL_CTE

    ts = export_timestamp_sql("ts_llamada")
    callbacks = "WITH " + SILVER_SQL_CTE + f""",
      calls AS (SELECT *, {ts} AS ts FROM enriched WHERE id_contacto <> '' AND {ts} IS NOT NULL),
      waiting AS (SELECT * FROM calls a WHERE direccion = 'Entrante' AND Aban = 1 AND NOT EXISTS (
        SELECT 1 FROM calls s WHERE s.id_contacto = a.id_contacto AND s.Aten = 1 AND s.ts >= a.ts)),
      since AS (SELECT id_contacto, min(ts) AS waiting_since, max(ts) AS last_abandoned, count(DISTINCT ts) AS abandons
                FROM waiting GROUP BY id_contacto)
      SELECT id_contacto, waiting_since, last_abandoned, abandons,
             (SELECT count(DISTINCT o.ts) FROM calls o WHERE o.id_contacto = w.id_contacto AND o.direccion = 'Saliente'
                AND o.ts > w.waiting_since) AS attempts,
             (SELECT first(callerid2 ORDER BY ts DESC, callerid2 DESC) FROM waiting p
              WHERE p.id_contacto = w.id_contacto AND callerid2 <> '') AS phone
      FROM since w"""
    words = "WITH " + SILVER_SQL_CTE + rf""",
      notes AS (SELECT fecha, list_distinct(regexp_extract_all(lower(observaciones), '\pL+')) AS words FROM enriched
                WHERE fecha IS NOT NULL AND observaciones IS NOT NULL AND {lenient_date_sql('hora_cola')} IS NULL),
      found AS (SELECT fecha, word, count(*) AS notes FROM (SELECT fecha, unnest(words) AS word FROM notes) GROUP BY ALL),
      totals AS (SELECT fecha, count(*) AS total FROM notes GROUP BY fecha),
      usual AS (SELECT d.fecha, sum(b.total) AS total FROM totals d JOIN totals b
                ON b.fecha BETWEEN d.fecha - 28 AND d.fecha - 1 GROUP BY d.fecha),
      shares AS (SELECT f.fecha, f.word, f.notes, f.notes / t.total AS share,
                   coalesce((SELECT sum(b.notes) FROM found b WHERE b.word = f.word
                             AND b.fecha BETWEEN f.fecha - 28 AND f.fecha - 1), 0) / u.total AS usual_share
                 FROM found f JOIN totals t USING (fecha) LEFT JOIN usual u USING (fecha))
      SELECT *, CASE WHEN usual_share > 0 THEN share / usual_share END AS lift FROM shares"""
    return callbacks, words


# Reference SQL (DuckDB), compared call by call and day by day.
OPEN_CALLBACKS_SQL, NOTES_WORD_TRENDS_SQL = _reference_sql()
