"""The history of each contact's values, so that any call can be read with those valid then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactlake.functions.calls import customer_type
from contactlake.functions.parsing import export_timestamp

TRACKED = ("tipo_cliente", "operador", "celular_afiliado", "correo_electronico")


def contact_history(calls: DataFrame) -> DataFrame:
    """One row per contact and version of its customer type, carrier, mobile number and e-mail.

    Expects loaded rows with slid lines moved back. A version starts at the
    contact's first call and at each later one that changes a value; it ends
    where the next one starts, and the last has no end. NULL and ``''`` state
    nothing and leave the earlier value standing. If calls of the same second
    state different values, the largest counts. Calls without contact or
    readable start are left out.

    Calls are ordered within a contact's day, and days within a contact, so a
    placeholder id that many calls share never fills one task.
    """
    stated = {c: F.nullif(customer_type(F.col(c)) if c == "tipo_cliente" else F.col(c), F.lit("")) for c in TRACKED}
    moments = calls.select("id_contacto", export_timestamp("ts_llamada").alias("ts"), *[v.alias(c) for c, v in stated.items()])
    moments = moments.where(F.col("ts").isNotNull() & (F.col("id_contacto") != "")).groupBy("id_contacto", "ts").agg(
        *[F.max(c).alias(c) for c in TRACKED]).withColumn("day", F.to_date("ts"))

    day, days = ["id_contacto", "day"], Window.partitionBy("id_contacto").orderBy("day")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    ends = moments.groupBy(*day).agg(*[F.max(F.when(F.col(c).isNotNull(), F.struct("ts", c)))[c].alias(c) for c in TRACKED])
    carried = ends.select(
        *day, (F.row_number().over(days) == 1).alias("first_day"),
        F.struct(*[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in TRACKED]).alias("carried"))

    order = Window.partitionBy(*day).orderBy("ts")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = F.struct(*[F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col("carried")[c]).alias(c) for c in TRACKED])
    now = moments.join(carried, day).select(*day, "ts", "first_day", "carried", valid.alias("now")).withColumns(
        {"place": F.row_number().over(order), "before": F.lag("now").over(order)})
    before = F.when(F.col("place") == 1, F.col("carried")).otherwise(F.col("before"))
    versions = now.where((F.col("first_day") & (F.col("place") == 1)) | ~F.col("now").eqNullSafe(before))

    next_days = versions.groupBy(*day).agg(F.min("ts").alias("start")).select(*day, F.lead("start").over(days).alias("next_day"))
    return versions.withColumn("next", F.lead("ts").over(order)).join(next_days, day).select(
        "id_contacto", F.col("ts").alias("valid_from"), F.coalesce("next", "next_day").alias("valid_to"), "now.*")


def _contact_history_sql() -> str:
    from contactlake.functions.reference_sql import export_timestamp_sql
    from contactlake.operators.repairs import moved_back_sql
    from contactlake.sources.landing import LOADED_ROWS_SQL_CTE

    ts, values = export_timestamp_sql("ts_llamada"), ", ".join(TRACKED)
    stated = ", ".join(f"max(nullif({'substr(tipo_cliente, 7, 15)' if c == 'tipo_cliente' else c}, '')) AS {c}" for c in TRACKED)
    known = ", ".join(f"last_value({c} IGNORE NULLS) OVER (PARTITION BY id_contacto ORDER BY ts) AS {c}" for c in TRACKED)
    return "WITH " + LOADED_ROWS_SQL_CTE + f""",
      moved AS ({moved_back_sql('loaded')}),
      moments AS (SELECT id_contacto, {ts} AS ts, {stated} FROM moved
                  WHERE id_contacto <> '' AND {ts} IS NOT NULL GROUP BY id_contacto, {ts}),
      known AS (SELECT id_contacto, ts, {known} FROM moments),
      steps AS (SELECT *, lag(row({values})) OVER (PARTITION BY id_contacto ORDER BY ts) AS before,
                       row_number() OVER (PARTITION BY id_contacto ORDER BY ts) AS place FROM known)
      SELECT id_contacto, ts AS valid_from, lead(ts) OVER (PARTITION BY id_contacto ORDER BY ts) AS valid_to, {values}
      FROM steps WHERE place = 1 OR before IS DISTINCT FROM row({values})"""


# Reference SQL (DuckDB): versions from all calls of a contact in order.
CONTACT_HISTORY_SQL = _contact_history_sql()
