"""Gold as a star for the dashboard: one narrow fact table and one table for each dimension.

Under ``star`` in the lake, ``dimensions`` has a folder per dimension with the
number of every value ever seen, and ``facts`` has Gold with numbers in place
of texts. Dimension tables only grow: a value keeps its number from load to
load, and a number is never given twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactlake.plans import zones
from contactlake.schema import GOLD_COLUMNS, GOLD_KEYS, GOLD_SCHEMA, MEASURES

DIMENSIONS = tuple(k for k in GOLD_KEYS if k not in ("idmes", "fecha"))
VALUES_SCHEMA = T.StructType([
    T.StructField("dimension", T.StringType()), T.StructField("value", T.StringType()), T.StructField("id", T.LongType())])
FACTS_SCHEMA = T.StructType(
    [GOLD_SCHEMA["idmes"], GOLD_SCHEMA["fecha"]] + [T.StructField(f"{d}_id", T.LongType()) for d in DIMENSIONS]
    + [GOLD_SCHEMA[m] for m in MEASURES])


def _path(lake_root: str, table: str) -> str:
    return zones.zone_path(lake_root, f"star/{table}")


def read_dimensions(spark: SparkSession, lake_root: str) -> DataFrame:
    """``dimension, value, id`` of every value seen so far."""
    return zones.read_partitioned(spark, _path(lake_root, "dimensions"), VALUES_SCHEMA, ("dimension",), VALUES_SCHEMA.names)


def read_facts(spark: SparkSession, lake_root: str) -> DataFrame:
    return zones.read_partitioned(spark, _path(lake_root, "facts"), FACTS_SCHEMA, ("idmes",), FACTS_SCHEMA.names)


def _add_new_values(gold: DataFrame, lake_root: str) -> None:
    """Numbers the values that no load had before, after the highest number of their dimension."""
    seen = read_dimensions(gold.sparkSession, lake_root)
    cells = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS]))
    held = gold.select(cells.alias("cell")).select("cell.*").distinct()
    same = (F.col("h.dimension") == F.col("s.dimension")) & F.col("h.value").eqNullSafe(F.col("s.value"))
    new = held.alias("h").join(seen.alias("s"), same, "left_anti")
    highest = seen.groupBy("dimension").agg(F.max("id").alias("highest"))
    place = F.row_number().over(Window.partitionBy("dimension").orderBy("value"))
    numbered = new.withColumn("place", place).join(highest, "dimension", "left").select(
        "dimension", "value", (F.coalesce("highest", F.lit(0)) + F.col("place")).cast("long").alias("id"))
    numbered.write.mode("append").partitionBy("dimension").parquet(_path(lake_root, "dimensions"))


def store_star(gold: DataFrame, lake_root: str) -> None:
    """Stores Gold as facts and dimensions, replacing the facts.

    Dimensions are stored first. A run that stops in between leaves the old
    facts readable, and the next run finds the new values numbered.
    """
    _add_new_values(gold, lake_root)
    values = read_dimensions(gold.sparkSession, lake_root)
    facts = gold
    for d in DIMENSIONS:  # the stored size of a dimension decides if it is sent to all tasks
        numbers = values.where(F.col("dimension") == d).select(F.col("value").alias("_value"), F.col("id").alias(f"{d}_id"))
        facts = facts.join(numbers, F.col(d).eqNullSafe(F.col("_value")), "left").drop("_value", d)
    facts.select(*FACTS_SCHEMA.names).hint("rebalance", "idmes").write.mode("overwrite").partitionBy("idmes").option(
        "partitionOverwriteMode", "static").parquet(_path(lake_root, "facts"))


def dimension_calls(spark: SparkSession, lake_root: str) -> DataFrame:
    """The values that the stored facts use: dimension, value, id and their calls."""
    used = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_id").alias("id")) for d in DIMENSIONS]))
    calls = read_facts(spark, lake_root).select("Ent", used.alias("used")).groupBy("used.dimension", "used.id").agg(
        F.sum("Ent").cast("long").alias("calls"))
    return read_dimensions(spark, lake_root).join(calls, ["dimension", "id"]).select("dimension", "value", "id", "calls")


def star_rows(spark: SparkSession, lake_root: str) -> DataFrame:
    """Gold, read back from the facts and their dimensions."""
    rows, values = read_facts(spark, lake_root), read_dimensions(spark, lake_root)
    for d in DIMENSIONS:
        rows = rows.join(values.where(F.col("dimension") == d).select(F.col("id").alias(f"{d}_id"), F.col("value").alias(d)), f"{d}_id")
    return rows.select(*GOLD_COLUMNS)
