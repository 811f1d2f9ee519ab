"""The lake's zones on storage: Bronze, Silver and Gold as partitioned Parquet.

* Bronze is partitioned by the delivery's period (``anio``/``mes``) and the
  number of the load that stored it, and sorted by file within. Files of one
  load share Parquet files, so a zone of many small exports stays quick to
  write, list and read.
* Silver and Gold are partitioned by the call month ``idmes``; a NULL month
  is its own partition, so no call disappears from the totals.

Every write uses dynamic partition overwrite through Spark's commit
protocol, so a rerun replaces exactly the partitions it produces and a
stopped run leaves nothing half-published that the next run would not
replace. Reads always pass an explicit schema: partition values stay text
(``202401`` is not turned into an integer) and an empty zone still has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactlake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, GOLD_COLUMNS, GOLD_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA

BRONZE_PARTITIONS = ("anio", "mes", "load")
LOAD = T.StructField("load", T.LongType(), True)
MONTH_PARTITION = "idmes"


def zone_path(lake_root: str, zone: str) -> str:
    return f"{lake_root.rstrip('/')}/{zone}"


def _stored_schema(schema: T.StructType, partitions: tuple[str, ...]) -> T.StructType:
    """The schema as Spark reads a partitioned folder: data columns, then partitions."""
    data = [f for f in schema.fields if f.name not in partitions]
    parts = [next(f for f in schema.fields if f.name == p) for p in partitions]
    return T.StructType(data + parts)


def _dealt(df: DataFrame, month: str, parts: int) -> DataFrame:
    """Each month's rows dealt to ``parts`` tasks of its own, so every month gets at most as many files.

    Rows are dealt by a hash of their values, which a repeated task deals the
    same way. The months, bounded by the calendar, are the only data collected.
    """
    months = [r[0] for r in df.select(month).distinct().collect()]
    place = F.array_position(F.array(*[F.lit(m or "") for m in months]), F.coalesce(month, F.lit(""))) - 1
    part = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return df.repartitionById(max(1, len(months) * parts), (place * parts + part).cast("int"))


def _write(df: DataFrame, path: str, partitions: tuple[str, ...], replace_all: bool, parts: int | None = None) -> None:
    # Rebalance on the partition keys: few files per partition, while adaptive
    # execution still splits a partition that holds a large share of rows.
    balanced = _dealt(df, *partitions, parts) if parts else df.hint("rebalance", *partitions)
    writer = balanced.write.mode("overwrite").partitionBy(*partitions)
    writer.option("partitionOverwriteMode", "static" if replace_all else "dynamic").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, partitions: tuple[str, ...], columns) -> DataFrame:
    stored = _stored_schema(schema, partitions)
    try:
        df = spark.read.schema(stored).parquet(path)
    except Exception as err:  # an absent zone reads as empty
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        df = spark.createDataFrame([], stored)
    return df.select(*columns)


def write_bronze(loaded: DataFrame, lake_root: str) -> None:
    """Files loaded rows under their delivery's period and their ``load``, replacing what that load stored there."""
    write_by_period(loaded.select(*BRONZE_COLUMNS, "load"), zone_path(lake_root, "bronze"))


def write_by_period(rows: DataFrame, path: str, replace_all: bool = False) -> None:
    """Stores rows of delivered files under period and load, sorted by file.

    Each task stores the rows it reads: moving whole lines between tasks first
    would cost more than the few files it saves, one per task and period at most.
    """
    by_file = rows.sortWithinPartitions(*BRONZE_PARTITIONS, "file_name")
    by_file.write.mode("overwrite").option("partitionOverwriteMode", "static" if replace_all else "dynamic").partitionBy(
        *BRONZE_PARTITIONS).parquet(path)


def read_bronze(spark: SparkSession, lake_root: str, zone: str = "bronze") -> DataFrame:
    """Everything stored in Bronze, with the ``load`` that stored it."""
    schema = T.StructType(BRONZE_SCHEMA.fields + [LOAD])
    return read_partitioned(spark, zone_path(lake_root, zone), schema, BRONZE_PARTITIONS, schema.names)


def write_silver(silver: DataFrame, lake_root: str, replace_all: bool = False, parts: int | None = None) -> None:
    """Stores Silver by call month; months present are replaced, others kept
    (all months replaced and empty ones removed when ``replace_all``).
    ``parts`` fixes the number of files written for each month."""
    _write(silver.select(*SILVER_COLUMNS), zone_path(lake_root, "silver"), (MONTH_PARTITION,), replace_all, parts)


def read_silver(spark: SparkSession, lake_root: str) -> DataFrame:
    return read_partitioned(spark, zone_path(lake_root, "silver"), SILVER_SCHEMA, (MONTH_PARTITION,), SILVER_COLUMNS)


def write_gold(gold: DataFrame, lake_root: str, replace_all: bool = False, parts: int | None = None) -> None:
    """Stores Gold by call month, like :func:`write_silver`."""
    _write(gold.select(*GOLD_COLUMNS), zone_path(lake_root, "gold"), (MONTH_PARTITION,), replace_all, parts)


def read_gold(spark: SparkSession, lake_root: str) -> DataFrame:
    return read_partitioned(spark, zone_path(lake_root, "gold"), GOLD_SCHEMA, (MONTH_PARTITION,), GOLD_COLUMNS)


def zone_inventory(bronze: DataFrame) -> DataFrame:
    """Per Bronze period: deliveries with rows, and rows (NULL period is one row).

    Counting distinct deliveries per period is a two-level aggregate
    (period and delivery, then period), so a large period never gathers its
    rows in one task.
    """
    per_file = bronze.groupBy("anio", "mes", "delivery_id").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("anio", "mes").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").cast("long").alias("rows")
    )


def stored_file_counts(
    spark: SparkSession, path: str, schema: T.StructType, partitions: tuple[str, ...], period, counted
) -> DataFrame:
    """Files and rows (those that ``counted`` picks) per period of a stored zone, from the files' metadata column."""
    stored_schema = _stored_schema(schema, partitions)
    try:
        stored = spark.read.schema(stored_schema).parquet(path)
    except Exception as err:  # an absent zone has no partitions
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], "period string, files bigint, rows bigint")
    per = stored.where(counted).select(period.alias("period"), F.col("_metadata.file_path").alias("_f"))
    return per.groupBy("period").agg(
        F.count_distinct("_f").cast("long").alias("files"), F.count(F.lit(1)).cast("long").alias("rows")
    )
