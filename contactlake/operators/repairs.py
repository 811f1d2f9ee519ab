"""Repairs of delivered calls: slid lines, unreadable dates and times, label spellings.

The repairs run in a fixed order, each on the result of the one before, and
leave alone what they can't mend. Every changed cell can be listed with its
old and new value, so a repaired figure can be traced back to the export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactlake.functions.parsing import clock_seconds, export_timestamp, lenient_date
from contactlake.operators.quality import normal_label
from contactlake.schema import EXPORT_COLUMNS

# Columns from the field that can hold a stray separator to the end of the line.
SLIDING_COLUMNS = EXPORT_COLUMNS[EXPORT_COLUMNS.index("submotivo") :]
# Coded labels that are brought to one spelling.
UNIFIED_LABELS = ("modo_llamada", "tipo_llamada", "estado_llamada", "operador")
REPAIRED_COLUMNS = ("dia", "hora") + UNIFIED_LABELS[:3] + SLIDING_COLUMNS

_ORIGINAL = "_original"


def is_slid() -> Column:
    """True for a line whose queue time holds a date: its fields slid one column right."""
    return lenient_date("hora_cola").isNotNull()


def move_slid_lines_back(calls: DataFrame) -> DataFrame:
    """Slid lines with each value back in its own column; the lost last one becomes NULL."""
    following = [F.col(c) for c in SLIDING_COLUMNS[1:]] + [F.lit(None).cast("string")]
    moved = {c: F.when(F.col("_slid"), after).otherwise(F.col(c)) for c, after in zip(SLIDING_COLUMNS, following)}
    return calls.withColumn("_slid", is_slid()).withColumns(moved).drop("_slid")


def _other_date(text: Column) -> Column:
    """A ``dd/MM/yyyy`` or ``yyyyMMdd`` text as a date, else NULL."""
    return F.coalesce(
        F.when(text.rlike(r"^\d{2}/\d{2}/\d{4}\z"), F.try_to_date(text, "dd/MM/yyyy")),
        F.when(text.rlike(r"^\d{8}\z"), F.try_to_date(text, "yyyyMMdd")),
    )


def recover_start(calls: DataFrame) -> DataFrame:
    """Unreadable call dates and times, read in the export's other formats or from the full timestamp."""
    day, clock, start = F.col("dia"), F.col("hora"), export_timestamp("ts_llamada")
    recovered = F.coalesce(_other_date(day), start.cast("date"))
    return calls.withColumns({
        "dia": F.when(lenient_date(day).isNotNull(), day).otherwise(F.coalesce(F.date_format(recovered, "yyyy-MM-dd"), day)),
        "hora": F.when(clock_seconds(clock).isNotNull(), clock).otherwise(
            F.coalesce(F.when(start.isNotNull(), F.substring("ts_llamada", 12, 8)), clock)),
    })


def common_spellings(calls: DataFrame, columns: tuple[str, ...] = UNIFIED_LABELS) -> DataFrame:
    """``column_name, value, spelling``: for each rarer spelling of a label, the commonest one.

    Spellings belong together if they differ in case and white space only;
    equally common ones go by code point. Labels are counted before they are
    compared, so the vote handles one row for each spelling.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counts = calls.select(cells.alias("cell")).select("cell.*").where("value is not null").groupBy(
        "column_name", "value").agg(F.count("*").alias("n"))
    spelled = counts.withColumn("normal", normal_label(F.col("value")))
    winners = spelled.groupBy("column_name", "normal").agg(F.min(F.struct(-F.col("n"), "value")).alias("most"))
    return spelled.join(winners, ["column_name", "normal"]).select(
        "column_name", "value", F.col("most.value").alias("spelling")).where("value <> spelling")


def unify_labels(calls: DataFrame, spellings: DataFrame, columns: tuple[str, ...] = UNIFIED_LABELS) -> DataFrame:
    """Labels in their commonest spelling, by the result of :func:`common_spellings`."""
    for c in columns:
        of_column = spellings.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("spelling").alias("_spelling"))
        calls = calls.join(of_column, c, "left").withColumn(c, F.coalesce("_spelling", c)).drop("_spelling")
    return calls


def keep_original(calls: DataFrame) -> DataFrame:
    """Remembers the delivered values of the columns that repairs can change, for :func:`changes`."""
    return calls.withColumn(_ORIGINAL, F.struct(*REPAIRED_COLUMNS))


def changes(repaired: DataFrame) -> DataFrame:
    """One row for each changed cell: delivery_id, id_llamada, column_name, old_value, new_value."""
    cells = [
        F.when(~F.col(c).eqNullSafe(F.col(f"{_ORIGINAL}.{c}")), F.struct(
            F.lit(c).alias("column_name"), F.col(f"{_ORIGINAL}.{c}").alias("old_value"), F.col(c).alias("new_value")))
        for c in REPAIRED_COLUMNS
    ]
    changed = F.explode(F.filter(F.array(*cells), lambda cell: cell.isNotNull()))
    return repaired.select("delivery_id", "id_llamada", changed.alias("cell")).select("delivery_id", "id_llamada", "cell.*")


def moved_back_sql(source: str) -> str:
    """Reference SQL (DuckDB) of :func:`move_slid_lines_back` over the relation ``source``."""
    from contactlake.functions.reference_sql import lenient_date_sql

    slid = f"{lenient_date_sql('hora_cola')} IS NOT NULL"
    moved = ", ".join(f"CASE WHEN {slid} THEN {after} ELSE {c} END AS {c}"
                      for c, after in zip(SLIDING_COLUMNS, SLIDING_COLUMNS[1:] + ("NULL",)))
    return f"SELECT * REPLACE ({moved}) FROM {source}"


def _repaired_gold_sql() -> str:
    from contactlake.functions.reference_sql import clock_seconds_sql, export_timestamp_sql, lenient_date_sql
    from contactlake.operators.summarize import GOLD_SQL_CTE
    from contactlake.sources.landing import LOADED_ROWS_SQL_CTE

    start = export_timestamp_sql("ts_llamada")
    labels = ", ".join(UNIFIED_LABELS)
    voted = ", ".join(f"coalesce((SELECT w.value FROM votes w WHERE w.column_name = '{c}' AND w.place = 1 AND w.normal = "
                      f"(SELECT v.normal FROM votes v WHERE v.column_name = '{c}' AND v.value = t.{c})), {c}) AS {c}"
                      for c in UNIFIED_LABELS)
    repaired = LOADED_ROWS_SQL_CTE.replace("loaded AS (", "arrived AS (") + rf""",
moved AS ({moved_back_sql('arrived')}),
timed AS (SELECT * REPLACE (
    CASE WHEN {lenient_date_sql('dia')} IS NOT NULL THEN dia ELSE coalesce(
      CASE WHEN regexp_full_match(dia, '\d{{2}}/\d{{2}}/\d{{4}}') THEN strftime(try_strptime(dia, '%d/%m/%Y'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(dia, '\d{{8}}') THEN strftime(try_strptime(dia, '%Y%m%d'), '%Y-%m-%d') END,
      strftime({start}, '%Y-%m-%d'), dia) END AS dia,
    CASE WHEN {clock_seconds_sql('hora')} IS NULL AND {start} IS NOT NULL THEN strftime({start}, '%H:%M:%S')
         ELSE hora END AS hora) FROM moved),
votes AS (
  SELECT *, row_number() OVER (PARTITION BY column_name, normal ORDER BY n DESC, value) AS place FROM (
    SELECT column_name, value, count(*) AS n,
           lower(regexp_replace(regexp_replace(value, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS normal
    FROM (SELECT {labels} FROM timed) UNPIVOT (value FOR column_name IN ({labels})) GROUP BY column_name, value)),
loaded AS (SELECT * REPLACE ({voted}) FROM timed t)
"""
    return "WITH " + GOLD_SQL_CTE.replace(LOADED_ROWS_SQL_CTE, repaired) + " SELECT * FROM gold"


# Reference SQL (DuckDB): Gold of the repaired calls.
REPAIRED_GOLD_SQL = _repaired_gold_sql()
