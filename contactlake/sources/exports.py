"""Reading delivered call exports and settings files.

Call exports are ``;``-separated CSV files with a header line, one row per
call attempt, notes spanning several lines. They are read as text and typed
with the parsing rules, so files and already-landed tables give the same
typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.functions.parsing import empty_as_null, export_timestamp, int32, lenient_date
from contactlake.schema import (
    CALL_SCHEMA,
    DATE_COLUMNS,
    EXPORT_COLUMNS,
    INT_COLUMNS,
    RAW_TEXT_SCHEMA,
    TIMESTAMP_COLUMNS,
)


def type_call_columns(rows: DataFrame) -> DataFrame:
    """The 44 export texts typed by the fixed call schema.

    Dates (``yyyy-M-d``, real calendar dates), timestamps
    (``yyyy-MM-dd HH:mm:ss``) and the caller number (32-bit integer) are
    typed, anything unreadable becomes NULL and the row stays; clock texts
    stay text; ``''`` is an empty field, NULL.
    """

    def typed(c: str):
        if c in DATE_COLUMNS:
            return lenient_date(c)
        if c in TIMESTAMP_COLUMNS:
            return export_timestamp(c)
        if c in INT_COLUMNS:
            return int32(c)
        return empty_as_null(c)

    return rows.select(*[typed(c).cast(CALL_SCHEMA[c].dataType).alias(c) for c in EXPORT_COLUMNS])


def read_export_texts(spark: SparkSession, landing: str, suffix: str = "*.csv", encoding: str = "UTF-8") -> DataFrame:
    """Lines of the call exports directly in ``landing`` as 44 texts.

    The file of each line is available as ``_metadata.file_path``.

    Only files matching ``suffix`` (case-sensitive) in the folder itself are
    read; subfolders are not searched. Columns bind by position. Notes may
    span lines, so each file is parsed whole; a day's file is bounded, and
    files are read in parallel.
    """
    reader = (
        spark.read.schema(RAW_TEXT_SCHEMA)
        .option("sep", ";")
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", suffix)
        .option("recursiveFileLookup", False)
    )
    return reader.csv(landing)


def read_call_exports(spark: SparkSession, landing: str, suffix: str = "*.csv", encoding: str = "UTF-8") -> DataFrame:
    """Typed call rows of the exports in ``landing`` (fixed 44-column call schema)."""
    return type_call_columns(read_export_texts(spark, landing, suffix, encoding))


def read_settings_csv(spark: SparkSession, path: str) -> DataFrame:
    """A ``;``-separated settings file: names from its header, types inferred."""
    return (
        spark.read.option("sep", ";")
        .option("header", True)
        .option("inferSchema", True)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(path)
    )


def infer_text_types(table: DataFrame) -> DataFrame:
    """Types a table of texts the way a CSV schema inference would.

    A column becomes int when every non-empty value is, trimmed, a 32-bit
    integer; bigint and double likewise; otherwise it stays text, unchanged.
    ``''`` is an empty field, NULL. One aggregate pass decides all columns
    and returns a single row of flags.
    """
    checks = []
    for c in table.columns:
        v = F.trim(F.col(c).cast("string"))
        present = v.isNotNull() & (v != "")
        checks.append(F.count_if(present).alias(f"{c}\u0001n"))
        for kind in ("int", "bigint", "double"):
            fits = v.try_cast(kind).isNotNull()
            if kind != "double":
                fits = fits & v.rlike(r"^[+-]?\d+$")
            checks.append(F.bool_and(~present | fits).alias(f"{c}\u0001{kind}"))
    flags = table.agg(*checks).first().asDict()
    cols = []
    for c in table.columns:
        kinds = ("int", "bigint", "double") if flags[f"{c}\u0001n"] > 0 else ()
        kind = next((k for k in kinds if flags[f"{c}\u0001{k}"]), None)
        if kind:
            cols.append(F.trim(F.col(c).cast("string")).try_cast(kind).alias(c))
        else:
            cols.append(empty_as_null(c).alias(c))
    return table.select(*cols)


def first_row(table: DataFrame) -> DataFrame:
    """One row of the table, values unchanged (which row is not defined)."""
    return table.limit(1)


def _csv_scan_schema_sql() -> str:
    from contactlake.functions.reference_sql import export_timestamp_sql, lenient_date_sql
    from contactlake.sources.landing import LOADED_ROWS_SQL_CTE

    def typed(c: str) -> str:
        if c in DATE_COLUMNS:
            return f"{lenient_date_sql(c)} AS {c}"
        if c in TIMESTAMP_COLUMNS:
            return f"{export_timestamp_sql(c)} AS {c}"
        if c in INT_COLUMNS:
            return rf"CASE WHEN regexp_full_match({c}, '[+-]?\d+') THEN TRY_CAST({c} AS INTEGER) END AS {c}"
        return f"nullif({c}, '') AS {c}"

    return "WITH " + LOADED_ROWS_SQL_CTE + "SELECT " + ", ".join(typed(c) for c in EXPORT_COLUMNS) + " FROM loaded"


# Reference SQL (DuckDB): the loaded rows typed by the call schema.
CSV_SCAN_SCHEMA_SQL = _csv_scan_schema_sql()

# Reference SQL (DuckDB): the settings table typed as inferred (only the port is numeric).
CSV_SCAN_INFER_SQL = """SELECT nullif(host, '') AS host, TRY_CAST(trim(port) AS INTEGER) AS port,
  nullif(database_name, '') AS database_name, nullif("user", '') AS "user", nullif(password, '') AS password
FROM db_settings"""


def landing_from_folder(
    spark: SparkSession, landing: str, folder_name: str = "landing", encoding: str = "UTF-8"
) -> tuple[DataFrame, DataFrame]:
    """The ``deliveries`` listing and the call lines of a landing folder of CSV exports.

    The listing covers every file directly in the folder (header-only files
    and non-CSV files included, so the load's own suffix rule decides), read
    from file metadata without opening the files. A delivery is a file as it
    stands: its id hashes path and modification time, so a file overwritten
    by a redelivery is a new, later delivery. Lines are read as the 44 texts.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", False)
        .load(landing)
    )
    # One spelling of the path for listing and lines: names may hold blanks, accents or percent signs.
    delivery_id = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.file_modification_time"))
    deliveries = listing.select(
        delivery_id.alias("delivery_id"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.lit(folder_name).alias("folder"),
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        F.lit(None).cast("string").alias("header_line"),
        F.lit(None).cast("int").alias("declared_rows"),
    )
    texts = read_export_texts(spark, landing, "*.csv", encoding)
    lines = texts.select(
        delivery_id.alias("delivery_id"),
        *EXPORT_COLUMNS,
    )
    return deliveries, lines
