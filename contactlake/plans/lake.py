"""The daily load: landing → Bronze → Silver → Gold → reporting table.

Each step reads what the previous one stored, so a run can stop during any
write and the next run produces the same zones and table as one clean run:

* Bronze gets the lines of deliveries it does not hold yet, in folders by
  delivery period and load, sorted by file. A redelivery removes its file's
  earlier lines; other files of the same folders keep theirs.
* The ``delivered`` log records each delivery once its lines and their
  quarantine are stored, with the load that holds them and the call months it
  feeds. What a stopped load left is not in the log, so it is never read, and
  the next load takes the same number and replaces it. The landing folder
  may be emptied after a load: which delivery of a file name counts is
  decided by this log, never by what landing lists today.
* Silver months fed by deliveries the reporting table does not show yet (or
  by the deliveries they replace) are rebuilt from all Bronze rows dated in
  them, reading only the files that feed those months. Gold sums Silver for
  the same months, and the reporting table gets them replaced.
* The ``published`` log then records these deliveries. A run stopped earlier
  leaves them unrecorded, so the next run redoes the same months.
* A rewrite of all months is announced in the ``rebuilds`` log before it
  starts and stays open until the table is published.

The three logs are only appended to, so a stop never loses what they hold.
One load runs at a time per lake.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactlake.functions.calls import month_key
from contactlake.functions.parsing import lenient_date
from contactlake.operators.enrich import silver as silver_rows
from contactlake.operators.privacy import without_personal_values
from contactlake.operators.quality import quarantine
from contactlake.operators.reports import dashboard_measures
from contactlake.operators.summarize import gold_summary
from contactlake.plans import zones
from contactlake.plans.serving import conform_violations, publish, upsert_by_month
from contactlake.plans.workspace import cut_lineage
from contactlake.rules import DEFAULT_RULES, CallRules
from contactlake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from contactlake.sources.landing import counted_deliveries, loaded_rows, staying_delivery_ids, with_file_period

log = logging.getLogger(__name__)

STEPS = ("bronze", "silver", "gold", "table")

QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in ("id_llamada", "check_name", "value", "anio", "mes", "file_name")]
    + [zones.LOAD]
)

# One row per delivery and call month it feeds; a delivery without rows has one row with rows = 0.
# Deliveries whose lines moved have their rows again, with the later load.
DELIVERED_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("folder", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampNTZType(), True),
        T.StructField("idmes", T.StringType(), True),
        T.StructField("rows", T.LongType(), True),
        zones.LOAD,
    ]
)
PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("rebuild", T.StringType(), True),
    ]
)
# Retention dates set so far, and the deliveries whose callers' personal values are removed.
RETENTION_SCHEMA = T.StructType([T.StructField("before", T.TimestampNTZType(), True)])
CLEARED_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType(), True), T.StructField("file_name", T.StringType(), True)]
)
REBUILDS_SCHEMA = T.StructType([T.StructField("rebuild", T.StringType(), True)])

_DELIVERY = ["delivery_id", "file_name"]
_STORED = [*_DELIVERY, "load"]


class LoadStopped(RuntimeError):
    """Raised when a load is told to stop after a step (to exercise restarts)."""


def _read_log(spark: SparkSession, lake_root: str, name: str, schema: T.StructType) -> DataFrame:
    return zones.read_partitioned(spark, zones.zone_path(lake_root, name), schema, (), schema.fieldNames())


def _append_log(rows: DataFrame, lake_root: str, name: str, schema: T.StructType) -> None:
    rows.select(*schema.fieldNames()).write.mode("append").parquet(zones.zone_path(lake_root, name))


def delivered(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every delivery Bronze has taken in, with the call months it feeds (:data:`DELIVERED_SCHEMA`)."""
    return _read_log(spark, lake_root, "delivered", DELIVERED_SCHEMA)


def _not_in(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Deliveries of ``rows`` that ``known`` lacks; missing ids equal each other."""
    k = known.select(F.col("delivery_id").alias("_id"), F.col("file_name").alias("_name"))
    same = (F.col("file_name") == F.col("_name")) & F.col("delivery_id").eqNullSafe(F.col("_id"))
    return rows.join(k, same, "left_anti")


def _stored_places(known: DataFrame) -> DataFrame:
    """The load that holds each delivery's lines now."""
    return known.groupBy(*_DELIVERY).agg(F.max("load").alias("load"))


def bronze_rows(spark: SparkSession, lake_root: str, deliveries: DataFrame | None = None,
                files: DataFrame | None = None) -> DataFrame:
    """Stored Bronze rows of the staying deliveries (of ``deliveries``, or of all delivered so far).

    A semi join with the staying deliveries (one row per file name) drops
    rows of any delivery a later one replaced, even by a file without lines.
    ``files`` limits the rows to those file names; the join then prunes the
    loads that hold none of them.
    """
    known = delivered(spark, lake_root)
    current = staying_delivery_ids(known if deliveries is None else deliveries)
    if files is not None:
        current = current.join(files, "file_name", "left_semi")
    places = _stored_places(known).join(current, _DELIVERY, "left_semi")
    return zones.read_bronze(spark, lake_root).join(places, _STORED, "left_semi").select(*BRONZE_COLUMNS)


def _kept_private(spark: SparkSession, lake_root: str, staying: DataFrame, rows: DataFrame) -> DataFrame:
    """Removes personal values from ``rows`` of deliveries that retention covers already.

    These arrived before the retention date, or deliver a file again whose
    values were removed: what is gone does not come back.
    """
    before = _read_log(spark, lake_root, "retention", RETENTION_SCHEMA).agg(F.max("before")).first()[0]
    if before is None:
        return rows
    cleared = _read_log(spark, lake_root, "cleared", CLEARED_SCHEMA)
    again = staying.join(cleared.select("file_name").distinct(), "file_name", "left_semi").select(*_DELIVERY)
    late = staying.where(F.col("arrived_at") < F.lit(before)).select(*_DELIVERY)
    covered = cut_lineage(again.union(late).distinct())
    _append_log(covered, lake_root, "cleared", CLEARED_SCHEMA)
    marked = rows.join(covered.withColumn("_covered", F.lit(True)), _DELIVERY, "left")
    return without_personal_values(marked, F.col("_covered").isNotNull()).select(*BRONZE_COLUMNS)


def ingest_bronze(spark: SparkSession, deliveries: DataFrame, call_records: DataFrame, lake_root: str) -> None:
    """Files the lines of deliveries not taken in yet, writes their quarantine beside them, then records them.

    The landing lines are read once; the quarantine and the months each
    delivery feeds come from the Bronze files just written.
    """
    entered = delivered(spark, lake_root)
    known = entered.select(*DELIVERED_SCHEMA.fieldNames()[:4])
    listed = counted_deliveries(deliveries).select(
        *_DELIVERY, "folder", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at")
    )
    new = cut_lineage(_not_in(listed, known).distinct())
    if new.isEmpty():
        return
    load = (entered.agg(F.max("load")).first()[0] or 0) + 1
    staying = new.join(staying_delivery_ids(known.unionByName(new)), _DELIVERY, "left_semi")
    rows = _kept_private(spark, lake_root, staying, loaded_rows(staying, call_records))
    zones.write_bronze(rows.withColumn("load", F.lit(load).cast("long")), lake_root)
    stored = zones.read_bronze(spark, lake_root).where(F.col("load") == load)
    months = stored.groupBy(*_DELIVERY, month_key(lenient_date(F.col("dia"))).alias("idmes")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    entries = cut_lineage(new.join(months, _DELIVERY, "left").withColumn("rows", F.coalesce("rows", F.lit(0).cast("long")))
                          .withColumn("load", F.lit(load).cast("long")))
    names = entries.where(F.col("rows") > 0).select("file_name").distinct()
    replaced = cut_lineage(_stored_places(entered.where(F.col("rows") > 0)).join(names, "file_name", "left_semi"))
    emptied = None
    if not replaced.isEmpty():
        emptied, moved = _move_beside_replaced(spark, lake_root, entered, replaced, load + 1)
        entries = entries.unionByName(moved)
    stored = zones.read_bronze(spark, lake_root).where(F.col("load").between(load, load + 1))
    write_quarantine(quarantine(stored, keep=("file_name", *zones.BRONZE_PARTITIONS)), lake_root)
    # All months of a delivery go into one file, so a stopped append never records half of them.
    _append_log(entries.repartition("delivery_id"), lake_root, "delivered", DELIVERED_SCHEMA)
    if emptied is not None:
        # A folder cannot be overwritten with nothing, so one row without values takes the old lines' place.
        gone = [F.lit(None).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMA.fields if f.name not in ("anio", "mes")]
        zones.write_bronze(emptied.select("anio", "mes", "load", *gone), lake_root)


def _folder():
    """Names a Bronze folder in one value, so that missing periods equal each other."""
    return F.concat_ws("/", F.coalesce("anio", F.lit("-")), F.coalesce("mes", F.lit("-")), F.col("load"))


def _move_beside_replaced(spark: SparkSession, lake_root: str, known: DataFrame, replaced: DataFrame,
                          load: int) -> tuple[DataFrame, DataFrame]:
    """Copies the files that share Bronze folders with ``replaced`` deliveries to ``load``.

    Returns the folders left behind (``anio, mes, load``), to be emptied once
    the copies are in the log, and the copies' entries for it.
    """
    left = cut_lineage(with_file_period(replaced).select("anio", "mes", "load").distinct())
    folders = left.select(_folder().alias("_folder"), "load")
    beside = with_file_period(_stored_places(known)).withColumn("_folder", _folder()).join(folders, ["_folder", "load"], "left_semi")
    moved = cut_lineage(beside.join(replaced, _STORED, "left_anti").select(*_STORED))
    rows = zones.read_bronze(spark, lake_root).join(moved, _STORED, "left_semi")
    number = F.lit(load).cast("long")
    zones.write_bronze(rows.withColumn("load", number), lake_root)
    return left, known.drop("load").distinct().join(moved, _DELIVERY, "left_semi").withColumn("load", number)


def write_quarantine(bad: DataFrame, lake_root: str) -> None:
    few = bad.select(*QUARANTINE_SCHEMA.names).hint("rebalance", "anio", "mes")
    zones.write_by_period(few, zones.zone_path(lake_root, "quarantine"))


def read_quarantine(spark: SparkSession, lake_root: str) -> DataFrame:
    """Failed checks of the staying deliveries' lines."""
    stored = zones.read_partitioned(
        spark,
        zones.zone_path(lake_root, "quarantine"),
        QUARANTINE_SCHEMA,
        zones.BRONZE_PARTITIONS,
        QUARANTINE_SCHEMA.names,
    )
    known = delivered(spark, lake_root)
    current = _stored_places(known).join(staying_delivery_ids(known), _DELIVERY, "left_semi")
    return stored.join(current, _STORED, "left_semi").select("delivery_id", "id_llamada", "check_name", "value")


def _of_months(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Rows whose ``idmes`` is in ``months`` (NULL equal to NULL)."""
    return rows.join(months, rows["idmes"].eqNullSafe(months["idmes"]), "left_semi")


def current_feeds(spark: SparkSession, lake_root: str) -> DataFrame:
    """Staying deliveries with rows, one row per call month each feeds."""
    known = delivered(spark, lake_root)
    return known.where(F.col("rows") > 0).join(staying_delivery_ids(known), _DELIVERY, "left_semi")


def build_silver(spark: SparkSession, lake_root: str, rules: CallRules = DEFAULT_RULES, replace_all: bool = False,
                 months: DataFrame | None = None, parts: int | None = None) -> None:
    """Rebuilds Silver months from all Bronze rows dated in them.

    ``months`` (one column ``idmes``, bounded by the calendar) limits the
    rebuild to those months; other months are not rewritten, and only the
    loads whose files feed the months are read. ``parts`` fixes the number of
    files written for each month.
    """
    if months is None:
        rows = silver_rows(bronze_rows(spark, lake_root), rules)
    else:
        files = _of_months(current_feeds(spark, lake_root), months).select("file_name").distinct()
        rows = _of_months(silver_rows(bronze_rows(spark, lake_root, files=files), rules), months)
    zones.write_silver(rows, lake_root, replace_all=replace_all, parts=parts)


def build_gold(spark: SparkSession, lake_root: str, replace_all: bool = False, months: DataFrame | None = None,
               parts: int | None = None) -> None:
    """Sums stored Silver into Gold per month (only ``months`` when given)."""
    silver = zones.read_silver(spark, lake_root)
    if months is not None:
        silver = _of_months(silver, months)
    zones.write_gold(gold_summary(silver), lake_root, replace_all=replace_all, parts=parts)


@dataclass
class LoadResult:
    gold: DataFrame
    inventory: DataFrame
    violations: DataFrame
    dashboard: DataFrame


def zone_counts(spark: SparkSession, lake_root: str) -> DataFrame:
    """Files and rows per stored partition of each zone: (zone, period, files, rows)."""
    specs = (
        ("bronze", T.StructType(BRONZE_SCHEMA.fields + [zones.LOAD]), zones.BRONZE_PARTITIONS, F.concat_ws("", "anio", "mes"),
         F.col("file_name").isNotNull()),  # leaves out the rows that stand for emptied folders
        ("silver", SILVER_SCHEMA, ("idmes",), F.col("idmes"), F.lit(True)),
        ("gold", GOLD_SCHEMA, ("idmes",), F.col("idmes"), F.lit(True)),
    )
    out = None
    for zone, schema, partitions, period, counted in specs:
        per = zones.stored_file_counts(spark, zones.zone_path(lake_root, zone), schema, partitions, period, counted)
        per = per.select(F.lit(zone).alias("zone"), "period", "files", "rows")
        out = per if out is None else out.unionByName(per)
    return out


def _open_rebuilds(spark: SparkSession, lake_root: str, published: DataFrame) -> list[str]:
    """Full rewrites announced but not published yet."""
    announced = _read_log(spark, lake_root, "rebuilds", REBUILDS_SCHEMA)
    return [r.rebuild for r in announced.join(published, "rebuild", "left_anti").distinct().collect()]


def _announce_rebuild(spark: SparkSession, lake_root: str) -> str:
    name = uuid.uuid4().hex
    _append_log(spark.createDataFrame([(name,)], REBUILDS_SCHEMA), lake_root, "rebuilds", REBUILDS_SCHEMA)
    return name


def run_daily_load(
    spark: SparkSession,
    deliveries: DataFrame,
    call_records: DataFrame,
    lake_root: str,
    table,
    rules: CallRules = DEFAULT_RULES,
    stop_after: str | None = None,
    incremental: bool = True,
) -> LoadResult:
    """The whole daily job; safe to rerun after a stop at any point.

    ``deliveries`` and ``call_records`` describe the landing folder, which is
    only read and may list just the files that are new since the last load.
    ``table`` is the reporting table (:class:`JdbcTable` or
    :class:`ParquetTable`). With ``incremental`` (the default) only the
    months touched by new or replaced deliveries are rebuilt and published;
    the first run, a month left without rows, or ``incremental=False``
    rewrite every month. Returns stored Gold, the per-zone file and row
    counts, the values that do not fit the reporting table (also logged
    before the table is written) and the dashboard's measures over the table.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"stop_after must be one of {STEPS}")

    def checkpoint(step: str) -> None:
        if stop_after == step:
            raise LoadStopped(step)

    ingest_bronze(spark, deliveries, call_records, lake_root)
    checkpoint("bronze")
    known = delivered(spark, lake_root)
    published = _read_log(spark, lake_root, "published", PUBLISHED_SCHEMA)
    pending = cut_lineage(_not_in(known.select(*_DELIVERY), published).distinct())
    # Every month that any delivery of a pending file name ever fed: a replaced delivery's months change too.
    fed = known.where(F.col("rows") > 0).join(pending.select("file_name"), "file_name", "left_semi")
    touched = [r.idmes for r in fed.select("idmes").distinct().collect()]
    with_rows = {r.idmes for r in current_feeds(spark, lake_root).select("idmes").distinct().collect()}
    rebuilds = _open_rebuilds(spark, lake_root, published)
    # Only a full rewrite removes a month that lost all its rows.
    full = not incremental or bool(rebuilds) or published.isEmpty() or any(m not in with_rows for m in touched)
    months = None
    if full:
        rebuilds.append(_announce_rebuild(spark, lake_root))
    else:
        months = F.broadcast(spark.createDataFrame([(m,) for m in touched], "idmes string"))
    if full or touched:
        build_silver(spark, lake_root, rules, replace_all=full, months=months)
    checkpoint("silver")
    if full or touched:
        build_gold(spark, lake_root, replace_all=full, months=months)
    checkpoint("gold")
    gold = zones.read_gold(spark, lake_root)
    changed = gold if full else _of_months(gold, months)
    violations = cut_lineage(conform_violations(changed))
    for v in violations.collect():  # at most one row per column and check
        log.warning("%d rows of %s do not fit the reporting table (%s)", v["rows"], v["column_name"], v["violation"])
    if full:
        publish(changed, table)
    elif touched:
        upsert_by_month(changed, table)
    done = pending.withColumn("rebuild", F.lit(None).cast("string"))
    if rebuilds:
        names = spark.createDataFrame([(None, None, name) for name in rebuilds], PUBLISHED_SCHEMA)
        done = done.unionByName(names)
    _append_log(done, lake_root, "published", PUBLISHED_SCHEMA)
    checkpoint("table")
    return LoadResult(gold, zone_counts(spark, lake_root), violations, dashboard_measures(table.read(spark)))


def full_rebuild(spark: SparkSession, deliveries: DataFrame, call_records: DataFrame, lake_root: str,
                 rules: CallRules = DEFAULT_RULES) -> DataFrame:
    """Bronze-to-Gold over all history; Silver and Gold replaced whole, empty months removed.

    The reporting table is left to the next daily load, which then replaces
    all of it.
    """
    ingest_bronze(spark, deliveries, call_records, lake_root)
    _announce_rebuild(spark, lake_root)
    build_silver(spark, lake_root, rules, replace_all=True)
    build_gold(spark, lake_root, replace_all=True)
    return zones.read_gold(spark, lake_root)


def rebuild_touched_months(spark: SparkSession, deliveries: DataFrame, call_records: DataFrame, lake_root: str,
                           since, rules: CallRules = DEFAULT_RULES) -> DataFrame:
    """Rebuilds only the Silver and Gold months that deliveries since ``since`` touch.

    Returns stored Gold of those months, computed from all loaded rows of
    each month, old files included. The months come from the ``delivered``
    log (no line is parsed to find them) and are bounded by the calendar.
    """
    ingest_bronze(spark, deliveries, call_records, lake_root)
    recent = F.col("arrived_at") >= F.lit(since).cast("timestamp_ntz")
    months = F.broadcast(cut_lineage(current_feeds(spark, lake_root).where(recent).select("idmes").distinct()))
    build_silver(spark, lake_root, rules, months=months)
    build_gold(spark, lake_root, months=months)
    return _of_months(zones.read_gold(spark, lake_root), months)


def _touched_months_rebuild_sql(since: str = "2024-03-01 00:00:00") -> str:
    from contactlake.operators.summarize import GOLD_SQL_CTE

    return (
        "WITH "
        + GOLD_SQL_CTE
        + f""", touched AS (
      SELECT DISTINCT e.idmes FROM enriched e JOIN deliveries d ON e.delivery_id = d.delivery_id
      WHERE d.arrived_at >= TIMESTAMP '{since}')
    SELECT * FROM gold WHERE EXISTS (SELECT 1 FROM touched t WHERE t.idmes IS NOT DISTINCT FROM gold.idmes)"""
    )


# Reference SQL (DuckDB): Gold of the months touched by deliveries since 2024-03-01.
TOUCHED_MONTHS_REBUILD_SQL = _touched_months_rebuild_sql()
