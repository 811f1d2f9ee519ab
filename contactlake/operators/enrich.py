"""Silver: reporting dimensions and measures of every loaded call.

One projection over the loaded rows; nothing is filtered or de-duplicated,
so Silver has exactly one row per loaded line. The clock texts are parsed
once in an inner projection and reused by every rule that needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactlake.functions import calls as R
from contactlake.functions.parsing import lenient_date, with_clock_seconds
from contactlake.rules import DEFAULT_RULES, CallRules
from contactlake.schema import CLOCK_COLUMNS, DIMENSION_COLUMNS, MEASURES, SILVER_COLUMNS

# Internal names of the parsed values.
_DAY, _H, _Q, _T = "_day", "_h_s", "_q_s", "_t_s"


def with_parsed_clocks(loaded: DataFrame) -> DataFrame:
    """Adds the call date and the seconds of start, wait and total time."""
    with_day = loaded.withColumn(_DAY, lenient_date(F.col("dia")))
    return with_clock_seconds(with_day, {_H: "hora", _Q: "tiempo_cola", _T: "tiempo_total"})


def dimension_exprs(rules: CallRules = DEFAULT_RULES) -> list:
    day, h = F.col(_DAY), F.col(_H)
    return [
        R.month_key(day).alias("idmes"),
        day.alias("fecha"),
        R.half_hour_slot(h, rules).alias("rango_hora"),
        R.opening_hours_flag(h, rules).alias("hora_valida"),
        R.campaign(F.col("modo_llamada"), rules).alias("campania"),
        R.direction(F.col("modo_llamada"), F.col("tipo_llamada"), rules).alias("direccion"),
        F.col("agente"),
        F.col("estado_llamada"),
        R.reason(F.col("motivo"), rules).alias("motivo"),
        R.subreason(F.col("submotivo"), rules).alias("submotivo"),
        F.col("tipo_emisor"),
        R.customer_type(F.col("tipo_cliente"), rules).alias("tipo_cliente"),
        F.col("operador"),
    ]


def measure_exprs(rules: CallRules = DEFAULT_RULES) -> list:
    state, agent, q, t = F.col("estado_llamada"), F.col("agente"), F.col(_Q), F.col(_T)
    return [
        R.service_level_label(state, q, rules).alias("nivel_servicio"),
        R.service_level_flag(state, q, rules).alias("NS"),
        t.alias("Wra_Aten"),
        R.handle_target_flag(state, t, rules).alias("Aten_TMO"),
        F.lit(1).alias("Ent"),
        R.answered_flag(state, agent, rules).alias("Aten"),
        R.abandoned_flag(state, agent, rules).alias("Aban"),
        R.handle_seconds(t, q).alias("TMO"),
        R.wait_seconds(q).alias("TME"),
    ]


def enrich(loaded: DataFrame, keep: tuple[str, ...] = (), rules: CallRules = DEFAULT_RULES) -> DataFrame:
    """Loaded rows with the 13 dimensions, the service-level label and the 8 measures.

    ``keep`` names loaded columns carried along in front (ids, timestamps)
    for reports that need them; they must not clash with Silver's names.
    """
    parsed = with_parsed_clocks(loaded)
    return parsed.select(*[F.col(k) for k in keep], *dimension_exprs(rules), *measure_exprs(rules))


def call_dimensions(loaded: DataFrame, rules: CallRules = DEFAULT_RULES) -> DataFrame:
    """delivery_id, id_llamada and the 13 reporting dimensions of each loaded call."""
    parsed = with_parsed_clocks(loaded)
    return parsed.select("delivery_id", "id_llamada", *dimension_exprs(rules))


def call_measures(loaded: DataFrame, rules: CallRules = DEFAULT_RULES) -> DataFrame:
    """delivery_id, id_llamada, the service-level label and the 8 measures."""
    parsed = with_parsed_clocks(loaded)
    return parsed.select("delivery_id", "id_llamada", *measure_exprs(rules))


def silver(loaded: DataFrame, rules: CallRules = DEFAULT_RULES) -> DataFrame:
    """Silver rows: the 14 reporting keys and 8 measures, one per loaded call.

    No caller-identifying column is carried.
    """
    return enrich(loaded, rules=rules).select(*SILVER_COLUMNS)


def duration_seconds(loaded: DataFrame) -> DataFrame:
    """Seconds of the day of every clock and duration text of each loaded call."""
    base = loaded.select("delivery_id", "id_llamada", *CLOCK_COLUMNS)
    return with_clock_seconds(base, {f"{c}_s": c for c in CLOCK_COLUMNS}).select(
        "delivery_id", "id_llamada", *[f"{c}_s" for c in CLOCK_COLUMNS]
    )


__all__ = [
    "DIMENSION_COLUMNS",
    "MEASURES",
    "call_dimensions",
    "call_measures",
    "duration_seconds",
    "enrich",
    "silver",
]


def _silver_sql_cte() -> str:
    from contactlake.functions.reference_sql import clock_seconds_sql, lenient_date_sql
    from contactlake.sources.landing import LOADED_ROWS_SQL_CTE

    handled = "estado_llamada IN ('Atendida', 'Completada')"
    return (
        LOADED_ROWS_SQL_CTE
        + f""",
parsed AS (
  SELECT *, {lenient_date_sql('dia')} AS d, {clock_seconds_sql('hora')} AS h,
         {clock_seconds_sql('tiempo_cola')} AS q, {clock_seconds_sql('tiempo_total')} AS t
  FROM loaded
),
enriched AS (
  SELECT *,
    strftime(d, '%Y%m') AS idmes,
    d AS fecha,
    CASE WHEN h IS NOT NULL THEN lpad(CAST(h // 3600 AS VARCHAR), 2, '0') || ':' ||
         CASE WHEN h % 3600 < 1800 THEN '00' ELSE '30' END END AS rango_hora,
    CASE WHEN h // 3600 BETWEEN 6 AND 23 THEN 'OK' ELSE 'NO_OK' END AS hora_valida,
    CASE WHEN contains(modo_llamada, 'VIP') THEN 'VIP' WHEN contains(modo_llamada, 'ATC') THEN 'ATC'
         ELSE 'Otro' END AS campania,
    CASE WHEN contains(modo_llamada, 'Entrante') AND tipo_llamada = 'Entrante' THEN 'Entrante'
         ELSE 'Saliente' END AS direccion,
    CASE WHEN motivo = '-' THEN 'Consulta' ELSE motivo END AS motivo_r,
    CASE WHEN submotivo = '-' THEN 'Otras Consultas' ELSE submotivo END AS submotivo_r,
    substr(tipo_cliente, 7, 15) AS tipo_cliente_r,
    CASE WHEN {handled} AND q < 45 THEN 'NS-Dentro' WHEN {handled} AND q >= 45 THEN 'NS-Fuera'
         ELSE 'No-aplica' END AS nivel_servicio,
    CAST(CASE WHEN {handled} AND q < 45 THEN 1 ELSE 0 END AS INTEGER) AS NS,
    CAST(t AS INTEGER) AS Wra_Aten,
    CAST(CASE WHEN {handled} AND t < 251 THEN 1 ELSE 0 END AS INTEGER) AS Aten_TMO,
    CAST(1 AS INTEGER) AS Ent,
    CAST(CASE WHEN estado_llamada = 'Atendida' AND agente IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS Aten,
    CAST(CASE WHEN estado_llamada = 'Abandonada' AND coalesce(agente, '') = '' THEN 1 ELSE 0 END AS INTEGER) AS Aban,
    CAST(coalesce(t, 0) - coalesce(q, 0) AS INTEGER) AS TMO,
    CAST(coalesce(q, 0) AS INTEGER) AS TME
  FROM parsed
),
silver AS (
  SELECT idmes, fecha, rango_hora, hora_valida, campania, direccion, agente, estado_llamada,
         motivo_r AS motivo, submotivo_r AS submotivo, tipo_emisor, tipo_cliente_r AS tipo_cliente, operador,
         nivel_servicio, NS, Wra_Aten, Aten_TMO, Ent, Aten, Aban, TMO, TME
  FROM enriched
)
"""
    )


# Reference SQL (DuckDB) as a WITH-list defining ``loaded``, ``enriched``
# (loaded columns plus every derived value) and ``silver``.
SILVER_SQL_CTE = _silver_sql_cte()

# Reference SQL for Silver.
SILVER_SQL = "WITH " + SILVER_SQL_CTE + "SELECT * FROM silver"

# Reference SQL for the per-call dimensions.
CALL_DIMENSIONS_SQL = (
    "WITH "
    + SILVER_SQL_CTE
    + """SELECT delivery_id, id_llamada, idmes, fecha, rango_hora, hora_valida, campania, direccion, agente,
       estado_llamada, motivo_r AS motivo, submotivo_r AS submotivo, tipo_emisor, tipo_cliente_r AS tipo_cliente,
       operador FROM enriched"""
)

# Reference SQL for the per-call measures.
CALL_MEASURES_SQL = (
    "WITH "
    + SILVER_SQL_CTE
    + """SELECT delivery_id, id_llamada, nivel_servicio, NS, Wra_Aten, Aten_TMO, Ent, Aten, Aban, TMO, TME
    FROM enriched"""
)


def _duration_seconds_sql() -> str:
    from contactlake.functions.reference_sql import clock_seconds_sql
    from contactlake.sources.landing import LOADED_ROWS_SQL_CTE

    cols = ", ".join(f"{clock_seconds_sql(c)} AS {c}_s" for c in CLOCK_COLUMNS)
    return "WITH " + LOADED_ROWS_SQL_CTE + f"SELECT delivery_id, id_llamada, {cols} FROM loaded"


# Reference SQL for the seconds of every clock text.
DURATION_SECONDS_SQL = _duration_seconds_sql()
