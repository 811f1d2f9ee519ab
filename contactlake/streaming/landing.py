"""Streaming load of landed call files, with reports kept current per batch.

The stream is the landing folder's listing: one small file per arrival
(the ``deliveries`` row), read in arrival order by Spark's file source. The
lines of the delivered files sit in a lines folder with their
``delivery_id``. If it is partitioned by day of arrival (``arrived_on``) or by
``delivery_id``, a micro-batch reads only the folders of its own arrivals; days
suit many small files better.

A later delivery of a file name replaces the earlier one's lines. Spark's
built-in streaming aggregates only add, and cannot take back what an
earlier delivery contributed. So every output keeps its partial results
per delivery, in a table partitioned by micro-batch, and the final results
aggregate over the deliveries that no later one replaced.
The source offsets live in the stream's checkpoint folder, and a batch only
overwrites what it stored itself (or rewrites whole months from that), so a
restart that replays a batch gives the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactlake.functions.parsing import clock_seconds
from contactlake.operators.enrich import enrich
from contactlake.operators.summarize import gold_summary
from contactlake.plans import zones
from contactlake.rules import DEFAULT_RULES, CallRules
from contactlake.schema import BRONZE_COLUMNS, RAW_TEXT_SCHEMA
from contactlake.sources.landing import counted_deliveries, loaded_rows, staying_delivery_ids

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("folder", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampNTZType(), True),
        T.StructField("header_line", T.StringType(), True),
        T.StructField("declared_rows", T.IntegerType(), True),
    ]
)

# Lines of the delivered files: the 44 texts and their delivery.
LINES_SCHEMA = T.StructType(list(RAW_TEXT_SCHEMA.fields) + [T.StructField("delivery_id", T.LongType(), True)])

DAY_MINUTES = 24 * 60

OUTPUTS = ("gold", "half_hour", "sliding", "first_seen")

DELIVERY = [T.StructField("file_name", T.StringType(), True), T.StructField("delivery_id", T.LongType(), True)]

# Call months each delivery feeds, so a month refresh reads only those deliveries.
MONTHS = T.StructType([T.StructField("idmes", T.StringType(), True)] + DELIVERY)

# Call months each batch touches.
TOUCHED = T.StructType([T.StructField("idmes", T.StringType(), True), T.StructField("batch", T.LongType(), True)])


def arrivals_stream(spark: SparkSession, arrivals_dir: str, files_per_batch: int = 50) -> DataFrame:
    """The landing listing as a stream, oldest arrival first."""
    return (
        spark.readStream.schema(ARRIVAL_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .option("maxFileAge", "36500d")  # a late file keeps its old modification time
        .parquet(arrivals_dir)
    )


def event_time(day_col: str = "fecha", seconds_col: str = "_h_s"):
    """Call start as a timestamp without time zone: the call date plus the seconds of its time."""
    return F.col(day_col).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col(seconds_col))


@dataclass
class LandingStream:
    """Ingests landed files into Bronze and keeps the chosen outputs current.

    ``lake_root`` holds Bronze, Silver, Gold and the partial results;
    ``lines_dir`` the lines of delivered files with their ``delivery_id``.
    """

    spark: SparkSession
    lake_root: str
    lines_dir: str
    outputs: tuple[str, ...] = OUTPUTS
    rules: CallRules = DEFAULT_RULES

    def path(self, name: str) -> str:
        return zones.zone_path(self.lake_root, name)

    # -- state ---------------------------------------------------------------

    def _batches(self) -> DataFrame:
        schema = T.StructType(list(ARRIVAL_SCHEMA.fields) + [T.StructField("batch", T.LongType(), True)])
        return zones.read_partitioned(self.spark, self.path("arrivals"), schema, ("batch",), schema.names)

    def arrivals(self, batch: int | None = None) -> DataFrame:
        """Every counted arrival processed so far, or those of one batch."""
        stored = self._batches()
        return (stored if batch is None else stored.where(F.col("batch") == batch)).select(*ARRIVAL_SCHEMA.names)

    def _current(self) -> DataFrame:
        """The deliveries that no later one replaced, with the batch that stored them last."""
        seen = self._batches()
        stored = seen.groupBy("file_name", "delivery_id").agg(F.max("batch").alias("batch"))
        return stored.join(staying_delivery_ids(seen), ["file_name", "delivery_id"], "left_semi")

    def bronze(self, files: DataFrame | None = None) -> DataFrame:
        """Bronze as of the arrivals processed so far, replaced deliveries excluded (only of ``files`` when given)."""
        current = self._current().withColumnRenamed("batch", "load")
        if files is not None:
            current = current.join(files, "file_name", "left_semi")
        stored = zones.read_bronze(self.spark, self.lake_root)
        return stored.join(current, ["file_name", "delivery_id", "load"], "left_semi").select(*BRONZE_COLUMNS)

    def _write_partial(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Stores a batch's partial results; a batch that runs again replaces its own."""
        rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.path(name))

    def _read_partial(self, name: str, schema: T.StructType) -> DataFrame:
        stored = T.StructType(schema.fields + [T.StructField("batch", T.LongType(), True)])
        return zones.read_partitioned(self.spark, self.path(name), stored, ("batch",), stored.names)

    def partial_results(self, name: str, schema: T.StructType) -> DataFrame:
        """What the deliveries that count now contributed to the output ``name``."""
        return self._read_partial(name, schema).join(
            self._current(), ["file_name", "delivery_id", "batch"], "left_semi").select(*schema.names)

    # -- one micro-batch -----------------------------------------------------

    def _lines(self, arrivals: DataFrame) -> DataFrame:
        """The landed lines, only of the days on which ``arrivals`` came if they are stored by day."""
        lines = self.spark.read.schema(LINES_SCHEMA).parquet(self.lines_dir)
        if "arrived_on" not in lines.columns:
            return lines
        days = [r[0] for r in arrivals.select(F.to_date("arrived_at")).distinct().collect()]  # bounded by the calendar
        return lines.where(F.col("arrived_on").isin(days))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._write_partial("arrivals", counted_deliveries(batch), batch_id)
        # Of a file's versions the latest arrival counts, whichever batch brings it.
        newest = staying_delivery_ids(self.arrivals())
        arrivals = self.arrivals(batch_id).join(newest, ["file_name", "delivery_id"], "left_semi")
        if arrivals.isEmpty():
            return
        landed = loaded_rows(arrivals, self._lines(arrivals))
        zones.write_bronze(landed.withColumn("load", F.lit(batch_id).cast("long")), self.lake_root)
        fresh = zones.read_bronze(self.spark, self.lake_root).where(F.col("load") == batch_id)
        enriched = enrich(fresh, keep=("file_name", "delivery_id", "id_llamada", "dia", "hora"), rules=self.rules)
        if "half_hour" in self.outputs:
            self._write_partial("half_hour", window_counts(enriched, 30), batch_id)
        if "sliding" in self.outputs:
            self._write_partial("sliding", window_counts(enriched, 60, 15), batch_id)
        if "first_seen" in self.outputs:
            self._write_partial("first_seen", first_seen_candidates(enriched, arrivals), batch_id)
        if "gold" in self.outputs:
            self._write_partial("months", enriched.select(*MONTHS.names).distinct(), batch_id)
            self.refresh_months(self._touched_months(batch_id, arrivals.select("file_name")))

    def _touched_months(self, batch_id: int, file_names: DataFrame) -> list:
        """Months that any version of the batch's files ever fed, noted in the ``touched`` table."""
        months = self._read_partial("months", MONTHS).join(file_names, "file_name", "left_semi").select("idmes").distinct()
        months.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(self.path("touched"))
        kept = zones.read_partitioned(self.spark, self.path("touched"), TOUCHED, (), TOUCHED.names)
        return [r.idmes for r in kept.where(F.col("batch") == batch_id).select("idmes").distinct().collect()]

    def refresh_months(self, months: list) -> None:
        """Recomputes Silver and Gold of ``months`` from all Bronze rows so far.

        Only the files that feed those months are taken from Bronze. A month
        left without rows cannot be replaced partition by partition, so then
        Silver and Gold are rewritten whole.
        """
        if not months:
            return
        wanted = F.broadcast(self.spark.createDataFrame([(m,) for m in months], "idmes string"))

        def of_months(rows: DataFrame) -> DataFrame:
            return rows.join(wanted, rows["idmes"].eqNullSafe(wanted["idmes"]), "left_semi")

        fed = of_months(self.partial_results("months", MONTHS))
        present = {r.idmes for r in fed.select("idmes").distinct().collect()}
        whole = any(m not in present for m in months)
        if whole:
            silver = enrich(self.bronze(), rules=self.rules)
        else:
            silver = of_months(enrich(self.bronze(fed.select("file_name").distinct()), rules=self.rules))
        zones.write_silver(silver, self.lake_root, replace_all=whole)
        stored = zones.read_silver(self.spark, self.lake_root)
        zones.write_gold(gold_summary(stored if whole else of_months(stored)), self.lake_root, replace_all=whole)

    # -- running ---------------------------------------------------------------

    def run(self, arrivals_dir: str, checkpoint_dir: str, files_per_batch: int = 50):
        """Processes every arrival available now, resuming from ``checkpoint_dir``."""
        query = (
            arrivals_stream(self.spark, arrivals_dir, files_per_batch)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query

    def start(self, arrivals_dir: str, checkpoint_dir: str, every: str = "5 minutes", files_per_batch: int = 50):
        """Keeps processing new arrivals every ``every``; returns the running query."""
        return (
            arrivals_stream(self.spark, arrivals_dir, files_per_batch)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(processingTime=every)
            .start()
        )

    # -- results ---------------------------------------------------------------

    def gold(self) -> DataFrame:
        return zones.read_gold(self.spark, self.lake_root)

    def window_totals(self, name: str) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("window_start", T.TimestampNTZType(), True),
                T.StructField("window_end", T.TimestampNTZType(), True),
                T.StructField("offered", T.LongType(), True),
                T.StructField("answered", T.LongType(), True),
                T.StructField("abandoned", T.LongType(), True),
            ]
            + DELIVERY
        )
        return self.partial_results(name, schema).groupBy("window_start", "window_end").agg(
            F.sum("offered").cast("long").alias("offered"),
            F.sum("answered").cast("long").alias("answered"),
            F.sum("abandoned").cast("long").alias("abandoned"),
        )

    def first_seen(self) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("id_llamada", T.StringType(), True),
                T.StructField("arrived_at", T.TimestampNTZType(), True),
                T.StructField("estado_llamada", T.StringType(), True),
                T.StructField("dia", T.StringType(), True),
                T.StructField("hora", T.StringType(), True),
            ]
            + DELIVERY
        )
        cands = self.partial_results("first_seen", schema)
        row = F.struct("delivery_id", "id_llamada", "estado_llamada", "dia", "hora")
        first = cands.groupBy("id_llamada").agg(F.min_by(row, F.struct("arrived_at", "delivery_id")).alias("r"))
        return first.select("r.*")


def window_counts(enriched: DataFrame, minutes: int, slide: int | None = None) -> DataFrame:
    """Per delivery and event-time window of ``minutes``: offered, answered and abandoned calls.

    Windows start every ``slide`` minutes (by default where the last one
    ends). Event time is the call date plus its start time; rows lacking
    either are left out. Calls are summed over the steps that all windows
    consist of before these are put into windows, so an overlap repeats sums
    instead of calls.
    """
    step = gcd(minutes, slide or minutes, DAY_MINUTES)
    measures = {"offered": "Ent", "answered": "Aten", "abandoned": "Aban"}
    steps = enriched.withColumn("_h_s", clock_seconds("hora")).groupBy(
        "file_name", "delivery_id", "fecha", F.floor(F.col("_h_s") / (step * 60)).alias("_step")
    ).agg(F.min(event_time()).alias("_at"), *[F.sum(m).alias(n) for n, m in measures.items()])
    window = F.window("_at", f"{minutes} minutes", f"{slide or minutes} minutes")
    per = steps.groupBy("file_name", "delivery_id", window.alias("w")).agg(
        *[F.sum(n).cast("long").alias(n) for n in measures]
    )
    return per.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "offered",
        "answered",
        "abandoned",
        "file_name",
        "delivery_id",
    )


def first_seen_candidates(enriched: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One line per (file, call id) of a delivery, with the delivery's arrival time."""
    rows = enriched.where(F.col("id_llamada").isNotNull()).join(
        arrivals.select("delivery_id", "arrived_at"), "delivery_id"
    )
    line = F.struct("arrived_at", "delivery_id", "estado_llamada", "dia", "hora")
    per = rows.groupBy("file_name", "id_llamada").agg(F.min(line).alias("r"))
    return per.select("id_llamada", "r.arrived_at", "r.delivery_id", "r.estado_llamada", "r.dia", "r.hora", "file_name")


def window_rates(totals: DataFrame) -> DataFrame:
    """Sliding-window abandon rate from window totals."""
    return totals.select(
        "window_start",
        "window_end",
        "offered",
        "abandoned",
        F.try_divide(F.col("abandoned").cast("double"), F.col("offered").cast("double")).alias("abandon_rate"),
    )

