"""What later deliveries changed: figures restated after a month closed, and calls corrected by a redelivery.

Deliveries of one file name are versions of that file. Each stands from its
arrival until the next one, so what was known at any time can be told from the
lines that stood then, without keeping a copy of the lake for each date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactlake.operators.enrich import enrich
from contactlake.operators.quality import row_fingerprint
from contactlake.rules import DEFAULT_RULES, CallRules
from contactlake.schema import EXPORT_COLUMNS
from contactlake.sources.landing import counted_deliveries


def file_versions(deliveries: DataFrame) -> DataFrame:
    """Counted deliveries with ``replaced_at``, the next version's arrival, and ``replaced_delivery_id``, the version before.

    Versions of a file follow each other by arrival, then delivery id. A file
    has few versions, so the windows stay small.
    """
    order = Window.partitionBy("file_name").orderBy("arrived_at", "delivery_id")
    return counted_deliveries(deliveries).select(
        "delivery_id", "file_name", "arrived_at",
        F.lead("arrived_at").over(order).alias("replaced_at"),
        F.lag("delivery_id").over(order).alias("replaced_delivery_id"),
        F.lead("delivery_id").over(order).isNull().alias("stands"),
    )


def _figures(suffix: str, counted: Column) -> list[Column]:
    """Calls offered, answered and abandoned, and the service level, of the rows that ``counted`` keeps."""
    def total(measure: str) -> Column:
        return F.coalesce(F.sum(F.when(counted, F.col(measure))), F.lit(0))

    handled = F.count_if(counted & F.col("nivel_servicio").isin(DEFAULT_RULES.in_level, DEFAULT_RULES.out_of_level))
    level = F.when(handled > 0, total("NS") / handled)
    return [total("Ent").alias(f"offered_{suffix}"), total("Aten").alias(f"answered_{suffix}"),
            total("Aban").alias(f"abandoned_{suffix}"), level.alias(f"service_level_{suffix}")]


def month_close_restatement(deliveries: DataFrame, call_records: DataFrame, rules: CallRules = DEFAULT_RULES) -> DataFrame:
    """Each month's figures as they stood when the month closed, and as they stand now.

    A month closes when the next one begins. Of a file delivered again later,
    the version that stood at the close counts there. All versions' lines are
    read once and summed with map-side combining, two sets of figures at a time.
    """
    versions = file_versions(deliveries).select("delivery_id", "arrived_at", "replaced_at", "stands")
    lines = call_records.select("delivery_id", *EXPORT_COLUMNS).join(versions, "delivery_id")
    calls = enrich(lines, keep=("arrived_at", "replaced_at", "stands"), rules=rules).where("idmes is not null")
    close = F.add_months(F.trunc("fecha", "month"), 1).cast("timestamp_ntz")
    stood = (F.col("arrived_at") < close) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= close))
    months = calls.withColumn("stood", stood).where("stood or stands").groupBy("idmes").agg(
        *_figures("at_close", F.col("stood")), *_figures("now", F.col("stands")))
    names = [f"{figure}_{time}" for figure in ("offered", "answered", "abandoned", "service_level") for time in ("at_close", "now")]
    return months.select("idmes", *names)


def redelivery_changes(deliveries: DataFrame, call_records: DataFrame) -> DataFrame:
    """For each redelivered file, the calls it added, removed, corrected and left unchanged.

    A call is the set of its distinct lines, so repeated lines and their order
    don't matter. Lines shrink to fingerprints before the shuffle; a call is
    unchanged if every line of it is in both versions.
    """
    pairs = file_versions(deliveries).where("replaced_delivery_id is not null").select(
        "file_name", "delivery_id", "replaced_delivery_id")
    sides = F.explode(F.array(F.struct(F.col("delivery_id").alias("id"), F.lit(True).alias("newer")),
                              F.struct(F.col("replaced_delivery_id").alias("id"), F.lit(False).alias("newer"))))
    sides = pairs.select(F.col("delivery_id").alias("pair"), sides.alias("side")).select(
        "pair", F.col("side.id").alias("delivery_id"), "side.newer")
    lines = call_records.where("id_llamada is not null").join(sides, "delivery_id").select(
        "pair", "id_llamada", "newer", row_fingerprint(EXPORT_COLUMNS).alias("line"))
    newer, older = F.bool_or("newer").alias("newer"), F.bool_or(~F.col("newer")).alias("older")
    distinct = lines.groupBy("pair", "id_llamada", "line").agg(newer, older)
    calls = distinct.groupBy("pair", "id_llamada").agg(
        F.bool_and(F.col("newer") & F.col("older")).alias("same"), F.bool_or("newer").alias("newer"), F.bool_or("older").alias("older"))
    counts = calls.groupBy(F.col("pair").alias("delivery_id")).agg(
        F.count_if(F.expr("newer and not older")).alias("added"), F.count_if(F.expr("older and not newer")).alias("removed"),
        F.count_if(F.expr("newer and older and not same")).alias("corrected"), F.count_if("same").alias("unchanged"))
    return pairs.join(counts, "delivery_id", "left").select(
        "file_name", "delivery_id", "replaced_delivery_id",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("added", "removed", "corrected", "unchanged")])


def _restatement_sql() -> str:
    from contactlake.operators.enrich import SILVER_SQL_CTE
    from contactlake.sources.landing import LOADED_ROWS_SQL_CTE

    every = """
loaded AS (SELECT * EXCLUDE (source_file) FROM call_records)
"""
    def figures(time: str, stood: str) -> str:
        rows = f"FILTER (WHERE {stood})"
        return f"""CAST(coalesce(sum(Ent) {rows}, 0) AS BIGINT) AS offered_{time},
          CAST(coalesce(sum(Aten) {rows}, 0) AS BIGINT) AS answered_{time},
          CAST(coalesce(sum(Aban) {rows}, 0) AS BIGINT) AS abandoned_{time},
          sum(NS) {rows} / nullif(count(*) FILTER (WHERE {stood} AND nivel_servicio <> 'No-aplica'), 0) AS service_level_{time}"""

    return "WITH " + SILVER_SQL_CTE.replace(LOADED_ROWS_SQL_CTE, every) + f""",
    closes AS (SELECT DISTINCT idmes, date_trunc('month', fecha) + INTERVAL 1 MONTH AS close FROM enriched WHERE idmes IS NOT NULL
               UNION ALL SELECT NULL, TIMESTAMP '9999-01-01'),
    standing AS (
      SELECT c.idmes, d.delivery_id FROM closes c JOIN deliveries d
        ON d.arrived_at < c.close AND d.folder = 'landing' AND ends_with(d.file_name, '.csv')
      QUALIFY row_number() OVER (PARTITION BY c.idmes, d.file_name ORDER BY d.arrived_at DESC, d.delivery_id DESC) = 1),
    calls AS (
      SELECT e.*, EXISTS (SELECT 1 FROM standing s WHERE s.idmes = e.idmes AND s.delivery_id = e.delivery_id) AS stood,
             e.delivery_id IN (SELECT delivery_id FROM standing WHERE idmes IS NULL) AS stands
      FROM enriched e WHERE idmes IS NOT NULL),
    months AS (SELECT idmes, {figures('at_close', 'stood')}, {figures('now', 'stands')}
               FROM calls WHERE stood OR stands GROUP BY idmes)
    SELECT idmes, offered_at_close, offered_now, answered_at_close, answered_now, abandoned_at_close, abandoned_now,
           service_level_at_close, service_level_now FROM months"""


def _redelivery_sql() -> str:
    columns = ", ".join(f"{c} := {c}" for c in EXPORT_COLUMNS)
    return f"""WITH versions AS (
      SELECT file_name, delivery_id,
             lag(delivery_id) OVER (PARTITION BY file_name ORDER BY arrived_at, delivery_id) AS replaced_delivery_id
      FROM deliveries WHERE folder = 'landing' AND ends_with(file_name, '.csv')),
    calls AS (
      SELECT delivery_id, id_llamada, list_sort(list(DISTINCT CAST(struct_pack({columns}) AS VARCHAR))) AS content
      FROM call_records WHERE id_llamada IS NOT NULL GROUP BY ALL)
    SELECT v.file_name, v.delivery_id, v.replaced_delivery_id,
      (SELECT count(*) FROM calls n WHERE n.delivery_id = v.delivery_id AND NOT EXISTS (
        SELECT 1 FROM calls o WHERE o.delivery_id = v.replaced_delivery_id AND o.id_llamada = n.id_llamada)) AS added,
      (SELECT count(*) FROM calls o WHERE o.delivery_id = v.replaced_delivery_id AND NOT EXISTS (
        SELECT 1 FROM calls n WHERE n.delivery_id = v.delivery_id AND o.id_llamada = n.id_llamada)) AS removed,
      (SELECT count(*) FROM calls n JOIN calls o ON o.id_llamada = n.id_llamada AND o.content <> n.content
        WHERE n.delivery_id = v.delivery_id AND o.delivery_id = v.replaced_delivery_id) AS corrected,
      (SELECT count(*) FROM calls n JOIN calls o ON o.id_llamada = n.id_llamada AND o.content = n.content
        WHERE n.delivery_id = v.delivery_id AND o.delivery_id = v.replaced_delivery_id) AS unchanged
    FROM versions v WHERE v.replaced_delivery_id IS NOT NULL"""


# Reference SQL (DuckDB): figures at each month's close and now.
MONTH_CLOSE_RESTATEMENT_SQL = _restatement_sql()

# Reference SQL (DuckDB): calls changed by each redelivered file.
REDELIVERY_CHANGES_SQL = _redelivery_sql()
