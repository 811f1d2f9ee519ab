"""The landing stream on a small made-up landing folder, redeliveries and a restart included."""

import os
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from builders import call, landing
from compare import rows_of
from contactlake.operators.enrich import enrich, silver
from contactlake.operators.summarize import gold_summary
from contactlake.schema import EXPORT_COLUMNS
from contactlake.sources.landing import loaded_rows
from contactlake.streaming.landing import LandingStream, window_counts


def _stage(spark, deliveries, lines, root, order):
    """Writes all lines, and the given arrivals one file each with modification times in ``order``."""
    lines.select(*EXPORT_COLUMNS, "delivery_id").write.mode("overwrite").partitionBy("delivery_id").parquet(f"{root}/lines")
    _stage_arrivals(deliveries, root, order, time.time() - 600)


def _stage_arrivals(deliveries, root, order, base):
    for i, d in enumerate(order):
        deliveries.where(F.col("delivery_id") == d).coalesce(1).write.mode("append").partitionBy("delivery_id").parquet(
            f"{root}/arrivals"
        )
        folder = f"{root}/arrivals/delivery_id={d}"
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (base + i, base + i))


def test_stream_handles_redeliveries_and_restarts(spark, scratch):
    deliveries, lines = landing(
        spark,
        [
            (1, "s01_calls_20231231.csv", "landing", "2023-12-31 23:00"),
            (2, "s01_calls_20240115.csv", "landing", "2024-01-15 23:00"),
            (3, "s01_calls_20240116.csv", "landing", "2024-01-16 23:00"),
            (4, "s01_calls_20231231.csv", "landing", "2024-01-17 08:00"),
            (5, "s01_calls_20240116.csv", "landing/old", "2024-01-17 09:00"),
        ],
        [
            (1, call("a1", dia="2023-12-31", hora="23:50:00")),
            (2, call("b1", hora="10:10:00")),
            (2, call("a1", dia="2024-01-15", hora="10:20:00", estado_llamada="Abandonada", agente=None)),
            (3, call("c1", dia="2024-01-16", hora="09:00:00")),
            (5, call("x1", dia="2024-01-16")),
        ],
    )
    # Delivery 4 redelivers the December file with no lines: December must disappear.
    _stage(spark, deliveries, lines, scratch, [1, 2])
    stream = LandingStream(spark, f"{scratch}/lake", f"{scratch}/lines")
    stream.run(f"{scratch}/arrivals", f"{scratch}/ckpt", files_per_batch=1)
    assert {r.idmes for r in stream.gold().select("idmes").distinct().collect()} == {"202312", "202401"}
    _stage_arrivals(deliveries, scratch, [3, 4, 5], time.time())
    stream.run(f"{scratch}/arrivals", f"{scratch}/ckpt", files_per_batch=2)

    want_loaded = loaded_rows(deliveries, lines)
    assert Counter(r.id_llamada for r in stream.bronze().collect()) == Counter({"b1": 1, "a1": 1, "c1": 1})
    assert Counter(rows_of(stream.gold())) == Counter(rows_of(gold_summary(silver(want_loaded))))
    totals = {r.window_start.strftime("%H:%M"): (r.offered, r.abandoned) for r in stream.window_totals("half_hour").collect()}
    assert totals == {"10:00": (2, 1), "09:00": (1, 0)}
    first = {r.id_llamada: r.delivery_id for r in stream.first_seen().collect()}
    assert first == {"a1": 2, "b1": 2, "c1": 3}


def test_batch_run_again_after_a_stop_forgets_no_month(spark, scratch, monkeypatch):
    deliveries, lines = landing(
        spark,
        [(1, "s01_calls_20231231.csv", "landing", "2023-12-31 23:00"), (2, "s01_calls_20231231.csv", "landing", "2024-01-17 08:00"),
         (3, "s01_calls_20240116.csv", "landing", "2024-01-16 23:00"), (4, "s01_calls_20231230.csv", "landing", "2023-12-30 23:00")],
        [(1, call("a1", dia="2023-12-31")), (2, call("a1", dia="2024-01-02")), (3, call("c1")), (4, call("d1", dia="2023-12-30"))],
    )
    lines.select(*EXPORT_COLUMNS, "delivery_id").write.partitionBy("delivery_id").parquet(f"{scratch}/lines")
    stream = LandingStream(spark, f"{scratch}/lake", f"{scratch}/lines", outputs=("gold",))
    stream.process(deliveries.where("delivery_id in (1, 4)"), 0)
    write = DataFrameWriter.parquet
    for name in ("arrivals", "touched", "bronze", "months", "silver", "gold"):

        def parquet(self, path, **kwargs):
            if path.endswith(f"/{name}"):
                raise InterruptedError
            return write(self, path, **kwargs)

        with monkeypatch.context() as m:
            m.setattr(DataFrameWriter, "parquet", parquet)
            with pytest.raises(InterruptedError):
                stream.process(deliveries.where("delivery_id in (2, 3)"), 1)
    stream.process(deliveries.where("delivery_id in (2, 3)"), 1)
    want = Counter(rows_of(gold_summary(silver(loaded_rows(deliveries, lines)))))
    assert Counter(rows_of(stream.gold())) == want


def test_older_version_in_a_later_batch_changes_nothing(spark, scratch):
    deliveries, lines = landing(
        spark, [(1, "s01_calls_20240115.csv", "landing", "2024-01-15 23:00"), (2, "s01_calls_20240115.csv", "landing", "2024-01-16 08:00")],
        [(1, call("old")), (2, call("new"))])
    lines.select(*EXPORT_COLUMNS, "delivery_id").write.partitionBy("delivery_id").parquet(f"{scratch}/lines")
    stream = LandingStream(spark, f"{scratch}/lake", f"{scratch}/lines")
    stream.process(deliveries.where("delivery_id = 2"), 0)
    stream.process(deliveries.where("delivery_id = 1"), 1)
    assert [r.id_llamada for r in stream.bronze().collect()] == ["new"]
    assert [r.id_llamada for r in stream.first_seen().collect()] == ["new"]


def test_many_small_files_share_stored_files(spark, scratch):
    deliveries, lines = landing(
        spark, [(i, f"s{i:03}_calls_20240115.csv", "landing", "2024-01-15 23:00") for i in range(40)],
        [(i, call(f"c{i}")) for i in range(40)])
    by_day = lines.withColumn("arrived_on", F.lit("2024-01-15").cast("date"))
    by_day.write.partitionBy("arrived_on").parquet(f"{scratch}/lines")
    stream = LandingStream(spark, f"{scratch}/lake", f"{scratch}/lines", outputs=("half_hour", "first_seen"))
    stream.process(deliveries, 0)
    assert stream.window_totals("half_hour").first().offered == stream.first_seen().count() == 40
    for table in ("bronze", "half_hour", "first_seen"):
        assert spark.read.parquet(f"{scratch}/lake/{table}").select(F.input_file_name()).distinct().count() < 10


def test_window_counts_run_as_compiled_code(spark, scratch):
    """Java leaves methods of 8,000 bytes or more uncompiled, which makes them many times slower."""
    deliveries, lines = landing(
        spark, [(1, "s01_calls_20240115.csv", "landing", "2024-01-15 23:00")],
        [(1, call("a", hora="10:10:00")), (1, call("b", hora="10:20:00")), (1, call("c", hora="23:50:00")), (1, call("d", hora="-"))])
    loaded_rows(deliveries, lines).write.parquet(f"{scratch}/loaded")
    rows = enrich(spark.read.parquet(f"{scratch}/loaded"), keep=("file_name", "delivery_id", "id_llamada", "dia", "hora"))
    sliding = window_counts(rows, 60, 15)
    assert {r.window_start.strftime("%d %H:%M"): r.offered for r in sliding.collect()} == {
        "15 09:15": 1, "15 09:30": 2, "15 09:45": 2, "15 10:00": 2, "15 10:15": 1,
        "15 23:00": 1, "15 23:15": 1, "15 23:30": 1, "15 23:45": 1}
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = window_counts(rows, 60, 15)._jdf.queryExecution()
        code = spark._jvm.PythonSQLUtils.explainString(plan, "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000
