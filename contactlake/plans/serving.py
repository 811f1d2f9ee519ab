"""The reporting table: shaping Gold for it, publishing, merging and checking.

The reporting table has Gold's 21 columns without the month key, measures
as 32-bit integers. It lives behind JDBC in production (:class:`JdbcTable`);
:class:`ParquetTable` keeps the same table as Parquet in a shared folder,
for staging and for environments without a database. Both offer replace,
append and replace-by-month.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactlake.schema import INT32_MAX, INT32_MIN, MEASURES, SERVING_COLUMNS, SERVING_SCHEMA, SERVING_WIDTHS

_MONTH = "_month"


def serving_month(day) -> F.Column:
    """Month of a reporting row: ``yyyyMM`` of fecha; NULL dates form their own month."""
    return F.date_format(day, "yyyyMM")


def conform_violations(gold: DataFrame) -> DataFrame:
    """Per column and kind, Gold rows that do not fit the reporting table.

    ``width``: a text longer (in characters) than the column's declared
    width; ``int32``: a measure sum outside the 32-bit range. One aggregate
    pass counts every check; only checks with violations are returned.
    """
    checks = {}
    for c, width in SERVING_WIDTHS.items():
        checks[(c, "width")] = F.char_length(F.col(c)) > width
    for m in MEASURES:
        checks[(m, "int32")] = (F.col(m) < INT32_MIN) | (F.col(m) > INT32_MAX)
    counts = gold.agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{c}|{kind}") for (c, kind), cond in checks.items()]
    )
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("violation"), F.col(f"`{c}|{kind}`").alias("rows"))
                for (c, kind) in checks
            ]
        )
    )
    return counts.select(cells.alias("v")).select("v.*").where(F.col("rows") > 0)


def to_serving_rows(gold: DataFrame) -> DataFrame:
    """Gold shaped as the reporting table: month key dropped, columns in order, measures as int.

    Texts pass unchanged. A sum outside the 32-bit range stops the job with
    an error naming the column (whatever the session's ANSI setting), so a
    write either commits correct rows or nothing.
    """

    def measure(m: str):
        c = F.col(m)
        fits = c.isNull() | c.between(INT32_MIN, INT32_MAX)
        return F.when(fits, c).otherwise(F.raise_error(F.lit(f"{m} sum outside the 32-bit range"))).cast("int")

    return gold.select(*[measure(c).alias(c) if c in MEASURES else F.col(c) for c in SERVING_COLUMNS])


class ParquetTable:
    """The reporting table kept as Parquet, partitioned by its rows' month."""

    def __init__(self, path: str):
        self.path = path

    def read(self, spark: SparkSession) -> DataFrame:
        from contactlake.plans.zones import read_partitioned

        stored = T.StructType(list(SERVING_SCHEMA.fields) + [T.StructField(_MONTH, T.StringType(), True)])
        return read_partitioned(spark, self.path, stored, (_MONTH,), SERVING_COLUMNS)

    def _prepared(self, rows: DataFrame) -> DataFrame:
        return rows.select(*SERVING_COLUMNS).withColumn(_MONTH, serving_month(F.col("fecha"))).hint(
            "rebalance", _MONTH
        )

    def overwrite(self, rows: DataFrame) -> None:
        writer = self._prepared(rows).write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(_MONTH).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        self._prepared(rows).write.mode("append").partitionBy(_MONTH).parquet(self.path)

    def replace_months(self, rows: DataFrame) -> None:
        """Months present in ``rows`` are replaced; other months stay untouched."""
        writer = self._prepared(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(_MONTH).parquet(self.path)


def month_range(month: str) -> tuple[str, str]:
    """First day of a ``yyyyMM`` month and first day of the next, as ``yyyy-MM-dd``."""
    y, m = int(month[:4]), int(month[4:])
    ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
    return f"{y:04d}-{m:02d}-01", f"{ny:04d}-{nm:02d}-01"


@dataclass
class JdbcTable:
    """The reporting table behind JDBC. Options pass to the driver unchanged.

    Reads split by ``fecha`` into ``num_partitions`` date ranges; rows with a
    NULL date go to the first range. Writes use ``batchsize`` rows per batch
    and one transaction per task, so a write is not atomic across tasks;
    :meth:`overwrite` truncates and reloads, keeping the table definition.
    """

    url: str
    table: str
    options: dict = field(default_factory=dict)
    num_partitions: int = 8
    batchsize: int = 10000

    def _opts(self) -> dict:
        return {"url": self.url, "dbtable": self.table, **self.options}

    def read(self, spark: SparkSession) -> DataFrame:
        bounds = (
            spark.read.format("jdbc")
            .options(**{k: v for k, v in self._opts().items() if k != "dbtable"})
            .option("query", f"SELECT MIN(fecha) AS lo, MAX(fecha) AS hi FROM {self.table}")
            .load()
            .first()
        )
        reader = spark.read.format("jdbc").options(**self._opts())
        if bounds and bounds["lo"] is not None and bounds["hi"] is not None and bounds["lo"] != bounds["hi"]:
            reader = (
                reader.option("partitionColumn", "fecha")
                .option("lowerBound", str(bounds["lo"]))
                .option("upperBound", str(bounds["hi"]))
                .option("numPartitions", self.num_partitions)
            )
        return reader.load().select(*[F.col(c).cast(SERVING_SCHEMA[c].dataType).alias(c) for c in SERVING_COLUMNS])

    def _write(self, rows: DataFrame, mode: str, truncate: bool = False) -> None:
        writer = rows.select(*SERVING_COLUMNS).write.format("jdbc").options(**self._opts())
        writer = writer.option("batchsize", self.batchsize)
        if truncate:
            writer = writer.option("truncate", "true")
        writer.mode(mode).save()

    def overwrite(self, rows: DataFrame) -> None:
        self._write(rows, "overwrite", truncate=True)

    def append(self, rows: DataFrame) -> None:
        self._write(rows, "append")

    def replace_months(self, rows: DataFrame) -> None:
        """Deletes the months present in ``rows`` with one statement per month, then appends.

        The month list is an aggregate of the rows (bounded by the calendar),
        the only data brought to the driver.
        """
        months = [r[0] for r in rows.select(serving_month(F.col("fecha"))).distinct().collect()]
        spark = rows.sparkSession
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.options.items():
            props.setProperty(k, str(v))
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            for m in months:
                if m is None:
                    stmt = conn.prepareStatement(f"DELETE FROM {self.table} WHERE fecha IS NULL")
                else:
                    stmt = conn.prepareStatement(f"DELETE FROM {self.table} WHERE fecha >= ? AND fecha < ?")
                    first, after = month_range(m)
                    stmt.setDate(1, jvm.java.sql.Date.valueOf(first))
                    stmt.setDate(2, jvm.java.sql.Date.valueOf(after))
                stmt.executeUpdate()
                stmt.close()
            conn.commit()
        finally:
            conn.close()
        self.append(rows)


def publish(gold: DataFrame, table) -> DataFrame:
    """Replaces the reporting table's content with Gold; returns the conform violations.

    One pass over Gold writes the table. Texts longer than a declared width
    pass unchanged, never cut; the returned (lazy) violations list them. A
    measure outside the 32-bit range cannot be stored and fails the write.
    """
    table.overwrite(to_serving_rows(gold))
    return conform_violations(gold)


def append_gold(gold: DataFrame, table) -> None:
    """Adds all of Gold to the table, keeping the rows already there (no matching)."""
    table.append(to_serving_rows(gold))


def upsert_by_month(gold: DataFrame, table) -> None:
    """Months Gold holds are replaced in the table; all other months stay."""
    table.replace_months(to_serving_rows(gold))


def readback_check(table_rows: DataFrame, gold: DataFrame) -> DataFrame:
    """Row count and measure totals of the table against Gold, in one pass over both."""
    names = {"Ent": "ent_total", "Aten": "aten_total", "Aban": "aban_total", "NS": "ns_total", "TMO": "tmo_total", "TME": "tme_total"}
    both = to_serving_rows(gold).withColumn("_g", F.lit(True)).unionByName(table_rows.withColumn("_g", F.lit(False)))
    g = F.col("_g")
    aggs = [
        F.count_if(~g).cast("long").alias("table_rows"),
        F.count_if(g).cast("long").alias("gold_rows"),
    ]
    for m, name in names.items():
        aggs.append(F.coalesce(F.sum(F.when(~g, F.col(m))), F.lit(0)).cast("long").alias(name))
        aggs.append(F.coalesce(F.sum(F.when(g, F.col(m))), F.lit(0)).cast("long").alias(f"_g_{name}"))
    totals = both.agg(*aggs)
    match = F.col("table_rows") == F.col("gold_rows")
    for name in names.values():
        match = match & (F.col(name) == F.col(f"_g_{name}"))
    return totals.select("table_rows", "gold_rows", *names.values(), match.alias("totals_match"))


def reconcile(table_rows: DataFrame, gold: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs between the table and Gold.

    A union and one aggregate over all 21 columns (NULL equal to NULL), so
    no join is needed however the rows repeat.
    """
    tagged = table_rows.select(*SERVING_COLUMNS, F.lit(1).alias("_t"), F.lit(0).alias("_g")).unionByName(
        to_serving_rows(gold).select(*SERVING_COLUMNS, F.lit(0).alias("_t"), F.lit(1).alias("_g"))
    )
    counts = tagged.groupBy(*SERVING_COLUMNS).agg(
        F.sum("_t").cast("long").alias("in_table"), F.sum("_g").cast("long").alias("in_gold")
    )
    return counts.where(F.col("in_table") != F.col("in_gold"))


def _reference_sql() -> dict[str, str]:
    from contactlake.operators.summarize import GOLD_SQL_CTE

    shaped = ", ".join(
        [c for c in SERVING_COLUMNS if c not in MEASURES] + [f"CAST({m} AS INTEGER) AS {m}" for m in MEASURES]
    )
    cols = ", ".join(SERVING_COLUMNS)
    w = "WITH " + GOLD_SQL_CTE + f", shaped AS (SELECT {shaped} FROM gold)\n"
    widths = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, 'width' AS violation, CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS rows FROM gold"
        for c, n in SERVING_WIDTHS.items()
    )
    ints = " UNION ALL ".join(
        f"SELECT '{m}', 'int32', CAST(count(*) FILTER (WHERE {m} < {INT32_MIN} OR {m} > {INT32_MAX}) AS BIGINT) FROM gold"
        for m in MEASURES
    )
    return {
        "serving_publish": w + "SELECT * FROM shaped",
        "serving_append": w + f"SELECT {cols} FROM served_calls UNION ALL SELECT * FROM shaped",
        "serving_upsert_by_month": w
        + f"""SELECT {cols} FROM served_calls s WHERE NOT EXISTS (
              SELECT 1 FROM (SELECT DISTINCT strftime(fecha, '%Y%m') AS m FROM gold) g
              WHERE g.m IS NOT DISTINCT FROM strftime(s.fecha, '%Y%m'))
            UNION ALL SELECT * FROM shaped""",
        "serving_readback_check": w
        + """SELECT CAST(count(*) AS BIGINT) AS table_rows, CAST(count(*) AS BIGINT) AS gold_rows,
              CAST(coalesce(sum(Ent), 0) AS BIGINT) AS ent_total, CAST(coalesce(sum(Aten), 0) AS BIGINT) AS aten_total,
              CAST(coalesce(sum(Aban), 0) AS BIGINT) AS aban_total, CAST(coalesce(sum(NS), 0) AS BIGINT) AS ns_total,
              CAST(coalesce(sum(TMO), 0) AS BIGINT) AS tmo_total, CAST(coalesce(sum(TME), 0) AS BIGINT) AS tme_total,
              true AS totals_match FROM shaped""",
        "serving_reconcile": w
        + f"""SELECT * FROM (
              SELECT {cols}, CAST(sum(t) AS BIGINT) AS in_table, CAST(sum(g) AS BIGINT) AS in_gold FROM (
                SELECT {cols}, 1 AS t, 0 AS g FROM served_calls UNION ALL SELECT {cols}, 0, 1 FROM shaped)
              GROUP BY ALL) WHERE in_table <> in_gold""",
        "serving_conform": "WITH " + GOLD_SQL_CTE + f"\nSELECT * FROM ({widths} UNION ALL {ints}) WHERE rows > 0",
    }


# Reference SQL (DuckDB) of the reporting-table jobs, by job name.
SERVING_SQL = _reference_sql()

# Each query's reference SQL under its own name.
SERVING_PUBLISH_SQL = SERVING_SQL["serving_publish"]
SERVING_APPEND_SQL = SERVING_SQL["serving_append"]
SERVING_UPSERT_BY_MONTH_SQL = SERVING_SQL["serving_upsert_by_month"]
SERVING_READBACK_CHECK_SQL = SERVING_SQL["serving_readback_check"]
SERVING_RECONCILE_SQL = SERVING_SQL["serving_reconcile"]
SERVING_CONFORM_SQL = SERVING_SQL["serving_conform"]
