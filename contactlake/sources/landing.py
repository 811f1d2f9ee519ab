"""The landing folder as tables: which deliveries the load takes, and their rows.

A landing folder is described by two tables: ``deliveries`` (one row per file
arrival: name, folder, arrival time, header line, declared row count) and
``call_records`` (one row per line of a delivered file, the 44 export columns
as text plus ``delivery_id``). The functions here choose the deliveries the
load takes and attach each kept line to its Bronze period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.schema import BRONZE_COLUMNS, EXPORT_COLUMNS

LANDING_FOLDER = "landing"
CSV_SUFFIX = ".csv"

# Third `_`-separated part of a file name starting with six digits: yyyyMM.
_PERIOD_PATTERN = r"^[^_]*_[^_]*_(\d{4})(\d{2})"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def file_period(file_name: Column) -> tuple[Column, Column]:
    """Bronze ``anio`` and ``mes`` from a delivered file's name.

    The name splits at ``_``; when its third part starts with six digits,
    they are the year (1-4) and month (5-6). Otherwise both are NULL, so
    the file's rows are kept under a NULL period instead of stopping the load.
    """
    has_period = file_name.rlike(_PERIOD_PATTERN)
    anio = F.when(has_period, F.regexp_extract(file_name, _PERIOD_PATTERN, 1))
    mes = F.when(has_period, F.regexp_extract(file_name, _PERIOD_PATTERN, 2))
    return anio, mes


def with_file_period(deliveries: DataFrame) -> DataFrame:
    anio, mes = file_period(F.col("file_name"))
    return deliveries.withColumn("anio", anio).withColumn("mes", mes)


def is_counted(folder: Column, file_name: Column) -> Column:
    """A delivery the load takes: a ``.csv`` file (exact suffix) directly in landing."""
    return (folder == LANDING_FOLDER) & file_name.endswith(CSV_SUFFIX)


def counted_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries the load takes; each redelivery of a name is its own row."""
    return deliveries.where(is_counted(F.col("folder"), F.col("file_name")))


def staying_delivery_ids(deliveries: DataFrame) -> DataFrame:
    """(file_name, delivery_id) of the latest counted arrival of each file name.

    Ties in arrival time go to the larger delivery_id. An aggregate (max of
    the narrow struct arrival time, id) that combines map-side.
    """
    latest = counted_deliveries(deliveries).groupBy("file_name").agg(
        F.max(F.struct("arrived_at", "delivery_id")).alias("w")
    )
    return latest.select("file_name", F.col("w.delivery_id").alias("delivery_id"))


def staying_deliveries(deliveries: DataFrame) -> DataFrame:
    """The full listing rows of the latest counted arrival of each file name.

    A redelivered file replaces the earlier delivery of the same name.
    """
    ids = staying_delivery_ids(deliveries)
    return counted_deliveries(deliveries).join(ids, ["file_name", "delivery_id"], "left_semi")


def loaded_rows(deliveries: DataFrame, call_records: DataFrame) -> DataFrame:
    """Every line of a staying delivery, with its Bronze period and file name.

    Values are unchanged: repeated lines, ``''`` and NULL are kept as given,
    and header-only files add nothing. The deliveries side is a file listing,
    far smaller than the lines; Spark broadcasts it when its estimated size is
    under ``spark.sql.autoBroadcastJoinThreshold`` (re-checked at run time by
    adaptive execution) and otherwise falls back to a shuffled join on
    ``delivery_id``, whose groups are bounded by one file's lines.
    """
    staying = with_file_period(staying_delivery_ids(deliveries)).select("delivery_id", "file_name", "anio", "mes")
    lines = call_records.select("delivery_id", *EXPORT_COLUMNS)
    return lines.join(staying, "delivery_id", "inner").select(*BRONZE_COLUMNS)


def load_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows of the landing folder described under ``tables_dir``."""
    return loaded_rows(read_table(spark, tables_dir, "deliveries"), read_table(spark, tables_dir, "call_records"))


# Reference SQL (DuckDB dialect) for the loaded rows, as a WITH-list that
# later reference queries extend. It reads the views ``deliveries`` and
# ``call_records`` and defines ``staying`` and ``loaded``.
LOADED_ROWS_SQL_CTE = r"""
staying AS (
  SELECT delivery_id, file_name FROM (
    SELECT delivery_id, file_name,
           row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, delivery_id DESC) AS rn
    FROM deliveries
    WHERE folder = 'landing' AND ends_with(file_name, '.csv')
  ) WHERE rn = 1
),
loaded AS (
  SELECT
    CASE WHEN regexp_matches(s.file_name, '^[^_]*_[^_]*_\d{6}') THEN substr(split_part(s.file_name, '_', 3), 1, 4) END AS anio,
    CASE WHEN regexp_matches(s.file_name, '^[^_]*_[^_]*_\d{6}') THEN substr(split_part(s.file_name, '_', 3), 5, 2) END AS mes,
    s.file_name,
    c.* EXCLUDE (source_file)
  FROM call_records c JOIN staying s ON c.delivery_id = s.delivery_id
)
"""

# Reference SQL for the loaded rows themselves.
LOADED_ROWS_SQL = "WITH " + LOADED_ROWS_SQL_CTE + "SELECT anio, mes, file_name, * EXCLUDE (anio, mes, file_name) FROM loaded"
