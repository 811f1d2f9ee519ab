"""Zones on storage: redeliveries, reruns, month publishing, rebuilds and restarts."""

import logging
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from builders import call, landing
from compare import rows_of
from contactlake.plans import lake, zones
from contactlake.plans.serving import ParquetTable, to_serving_rows


def _first_run(spark):
    return landing(
        spark,
        [
            (1, "calls_export_20231231.csv", "landing", "2023-12-31 23:00"),
            (2, "calls_export_20240115.csv", "landing", "2024-01-15 23:00"),
            (3, "calls_export_20240201_v2.csv", "landing", "2024-02-01 23:00"),
            (4, "calls_export_20240117.csv", "landing", "2024-01-17 23:00"),
            (5, "notes.txt", "landing", "2024-01-18 23:00"),
            (6, "calls_export_20240118.CSV", "landing", "2024-01-18 23:00"),
            (7, "calls_export_20240119.csv", "landing/old", "2024-01-19 23:00"),
            (8, "calls_export_latest.csv", "landing", "2024-01-20 23:00"),
        ],
        [
            (1, call("a1", dia="2023-12-31")),
            (2, call("b1")),
            (2, call("b2", estado_llamada="Abandonada", agente=None)),
            (3, call("c1", dia="2024-01-31")),
            (5, call("x1")),
            (6, call("x2")),
            (7, call("x3")),
            (8, call("d1", dia=None)),
        ],
    )


def test_bronze_periods_and_ignored_files(spark, scratch):
    deliveries, lines = _first_run(spark)
    lake.ingest_bronze(spark, deliveries, lines, scratch)
    got = Counter((r.anio, r.mes, r.id_llamada) for r in lake.bronze_rows(spark, scratch).collect())
    assert got == Counter({("2023", "12", "a1"): 1, ("2024", "01", "b1"): 1, ("2024", "01", "b2"): 1,
                           ("2024", "02", "c1"): 1, (None, None, "d1"): 1})


def test_redelivery_replaces_only_its_rows_and_rerun_changes_nothing(spark, scratch):
    deliveries, lines = _first_run(spark)
    table = ParquetTable(f"{scratch}/table")
    lake.run_daily_load(spark, deliveries, lines, scratch, table)
    first = Counter(rows_of(table.read(spark)))
    lake.run_daily_load(spark, deliveries, lines, scratch, table)
    assert Counter(rows_of(table.read(spark))) == first

    later_d, later_l = landing(
        spark,
        [(9, "calls_export_20240115.csv", "landing", "2024-01-16 08:00"),
         (10, "calls_export_20240116.csv", "landing", "2024-01-16 23:00")],
        [(9, call("b1", estado_llamada="Completada")), (10, call("e1", dia="2024-01-16"))],
    )
    deliveries2, lines2 = deliveries.unionByName(later_d), lines.unionByName(later_l)
    result = lake.run_daily_load(spark, deliveries2, lines2, scratch, table)
    ids = Counter(r.id_llamada for r in lake.bronze_rows(spark, scratch).collect())
    assert ids == Counter({"a1": 1, "b1": 1, "c1": 1, "d1": 1, "e1": 1})
    gold = result.gold
    assert gold.agg(F.sum("Ent")).first()[0] == 5
    assert gold.where(F.col("idmes").isNull()).count() == 1
    jan = {r.estado_llamada for r in gold.where(F.col("idmes") == "202401").collect()}
    assert jan == {"Completada", "Atendida"}


def test_restart_after_any_stop_equals_clean_run(spark, scratch):
    deliveries, lines = _first_run(spark)
    clean = f"{scratch}/clean"
    lake.run_daily_load(spark, deliveries, lines, clean, ParquetTable(f"{clean}/t"))
    want = Counter(rows_of(zones.read_gold(spark, clean)))
    for step in lake.STEPS:
        root = f"{scratch}/{step}"
        table = ParquetTable(f"{root}/t")
        try:
            lake.run_daily_load(spark, deliveries, lines, root, table, stop_after=step)
        except lake.LoadStopped:
            pass
        lake.run_daily_load(spark, deliveries, lines, root, table)
        assert Counter(rows_of(zones.read_gold(spark, root))) == want, step
        assert table.read(spark).count() == len(list(want.elements()))


def test_month_publish_keeps_other_months_and_full_rebuild_removes_empty_ones(spark, scratch):
    deliveries, lines = _first_run(spark)
    lake.full_rebuild(spark, deliveries, lines, scratch)
    months = {r.idmes for r in zones.read_gold(spark, scratch).select("idmes").distinct().collect()}
    assert months == {"202312", "202401", None}
    # January's and the undated calls' files are delivered again without lines.
    empty, _ = landing(
        spark,
        [(20 + i, name, "landing", "2024-03-01 08:00") for i, name in enumerate(
            ["calls_export_20240115.csv", "calls_export_20240201_v2.csv", "calls_export_latest.csv"])],
        [(20, call("unused"))],
    )
    lake.ingest_bronze(spark, empty, lines, scratch)
    lake.build_silver(spark, scratch)
    lake.build_gold(spark, scratch)
    assert {r.idmes for r in zones.read_gold(spark, scratch).select("idmes").distinct().collect()} == months
    lake.full_rebuild(spark, empty, lines, scratch)
    assert {r.idmes for r in zones.read_gold(spark, scratch).select("idmes").distinct().collect()} == {"202312"}


def test_touched_months_rebuild_leaves_other_months(spark, scratch):
    deliveries, lines = _first_run(spark)
    lake.full_rebuild(spark, deliveries, lines, scratch)
    before = {r.idmes: r.Ent for r in zones.read_gold(spark, scratch).groupBy("idmes").agg(F.sum("Ent").alias("Ent")).collect()}
    new_d, new_l = landing(spark, [(11, "calls_export_20240120.csv", "landing", "2024-03-02 10:00")],
                           [(11, call("f1", dia="2024-01-20")), (11, call("f2", dia="2024-01-21"))])
    out = lake.rebuild_touched_months(spark, deliveries.unionByName(new_d), lines.unionByName(new_l), scratch,
                                      "2024-03-01 00:00:00")
    assert {r.idmes for r in out.select("idmes").distinct().collect()} == {"202401"}
    after = {r.idmes: r.Ent for r in zones.read_gold(spark, scratch).groupBy("idmes").agg(F.sum("Ent").alias("Ent")).collect()}
    assert after["202401"] == before["202401"] + 2
    assert after["202312"] == before["202312"] and after[None] == before[None]


def test_incremental_load_matches_full_rebuild_and_drops_emptied_months(spark, scratch):
    deliveries, lines = _first_run(spark)
    table = ParquetTable(f"{scratch}/t")
    lake.run_daily_load(spark, deliveries, lines, f"{scratch}/inc", table)
    # The December file is delivered again with its call moved to January.
    again_d, again_l = landing(spark, [(12, "calls_export_20231231.csv", "landing", "2024-01-02 09:00")],
                               [(12, call("a1", dia="2024-01-02"))])
    d2, l2 = deliveries.unionByName(again_d), lines.unionByName(again_l)
    inc = lake.run_daily_load(spark, d2, l2, f"{scratch}/inc", table).gold
    full = lake.full_rebuild(spark, d2, l2, f"{scratch}/full")
    assert Counter(rows_of(inc)) == Counter(rows_of(full))
    assert "202312" not in {r.idmes for r in inc.select("idmes").distinct().collect()}
    # A new day touches only its month: December's stored files are left as they are.
    new_d, new_l = landing(spark, [(13, "calls_export_20240125.csv", "landing", "2024-01-25 23:00")],
                           [(13, call("g1", dia="2024-01-25"))])
    d3, l3 = d2.unionByName(new_d), l2.unionByName(new_l)
    before = {r[0] for r in spark.read.parquet(f"{scratch}/inc/gold").select(F.input_file_name()).distinct().collect()}
    inc = lake.run_daily_load(spark, d3, l3, f"{scratch}/inc", table).gold
    after = {r[0] for r in spark.read.parquet(f"{scratch}/inc/gold").select(F.input_file_name()).distinct().collect()}
    untouched = {f for f in before if "idmes=202401" not in f}
    assert untouched <= after
    assert Counter(rows_of(inc)) == Counter(rows_of(lake.full_rebuild(spark, d3, l3, f"{scratch}/full3")))


def test_incremental_publish_replaces_only_pending_months_and_survives_stops(spark, scratch):
    deliveries, lines = _first_run(spark)
    table = ParquetTable(f"{scratch}/t")
    lake.run_daily_load(spark, deliveries, lines, f"{scratch}/lake", table)
    new_d, new_l = landing(spark, [(14, "calls_export_20240126.csv", "landing", "2024-01-26 23:00")],
                           [(14, call("h1", dia="2024-01-26"))])
    d2, l2 = deliveries.unionByName(new_d), lines.unionByName(new_l)
    before = {r[0] for r in spark.read.parquet(f"{scratch}/t").select(F.input_file_name()).distinct().collect()}
    try:
        lake.run_daily_load(spark, d2, l2, f"{scratch}/lake", table, stop_after="gold")
    except lake.LoadStopped:
        pass
    lake.run_daily_load(spark, d2, l2, f"{scratch}/lake", table)
    after = {r[0] for r in spark.read.parquet(f"{scratch}/t").select(F.input_file_name()).distinct().collect()}
    assert {f for f in before if "_month=202401" not in f} <= after
    full = lake.full_rebuild(spark, d2, l2, f"{scratch}/full")
    assert Counter(rows_of(table.read(spark))) == Counter(rows_of(to_serving_rows(full)))


def test_reports_on_stored_zones_match_reports_on_tables(spark, sf_small, scratch):
    from contactlake.operators import reports
    from contactlake.plans.tables import CallTables, StoredLake

    t = CallTables(spark, sf_small)
    lake.run_daily_load(spark, t.deliveries, t.call_records, scratch, ParquetTable(f"{scratch}/t"))
    stored = StoredLake(spark, scratch)
    assert Counter(rows_of(reports.kpi_daily_rates(stored.silver()))) == Counter(rows_of(reports.kpi_daily_rates(t.silver())))
    assert Counter(rows_of(stored.gold())) == Counter(rows_of(t.gold()))
    assert stored.bronze().count() == t.loaded().count()


def _next_day(spark):
    """A landing folder that lists only new files: a redelivery that moves calls to February, and a new day."""
    return landing(
        spark,
        [(30, "calls_export_20240115.csv", "landing", "2024-02-03 08:00"),
         (31, "calls_export_20240203.csv", "landing", "2024-02-03 23:00")],
        [(30, call("b1", dia="2024-02-02")), (31, call("n1", dia="2024-02-03")), (31, call("n2", dia="not a date"))],
    )


def test_landing_with_only_new_files_keeps_history(spark, scratch):
    (d1, l1), (d2, l2) = _first_run(spark), _next_day(spark)
    table = ParquetTable(f"{scratch}/inc/t")
    lake.run_daily_load(spark, d1, l1, f"{scratch}/inc", table)
    gold = lake.run_daily_load(spark, d2, l2, f"{scratch}/inc", table).gold
    want = Counter(rows_of(lake.full_rebuild(spark, d1.unionByName(d2), l1.unionByName(l2), f"{scratch}/all")))
    assert Counter(rows_of(gold)) == want
    ids = Counter(r.id_llamada for r in lake.bronze_rows(spark, f"{scratch}/inc").collect())
    assert ids == Counter(["a1", "b1", "c1", "d1", "n1", "n2"])
    assert table.read(spark).count() == sum(want.values())


class _Stop(RuntimeError):
    pass


def test_load_stopped_before_each_write_in_turn_ends_as_a_clean_run(spark, scratch, monkeypatch):
    (d1, l1), (d2, l2) = _first_run(spark), _next_day(spark)
    root, table = f"{scratch}/lake", ParquetTable(f"{scratch}/table")
    lake.run_daily_load(spark, d1, l1, root, table)
    write = DataFrameWriter.parquet
    for name in ("bronze", "quarantine", "delivered", "silver", "gold", "table", "published"):

        def parquet(self, path, **kwargs):
            if path.endswith(f"/{name}"):
                raise _Stop
            return write(self, path, **kwargs)

        with monkeypatch.context() as m:
            m.setattr(DataFrameWriter, "parquet", parquet)
            with pytest.raises(_Stop):
                lake.run_daily_load(spark, d2, l2, root, table)
    gold = Counter(rows_of(lake.run_daily_load(spark, d2, l2, root, table).gold))
    whole = lake.full_rebuild(spark, d1.unionByName(d2), l1.unionByName(l2), f"{scratch}/all")
    assert gold == Counter(rows_of(whole))
    assert Counter(rows_of(table.read(spark))) == Counter(rows_of(to_serving_rows(whole)))
    assert {r.id_llamada for r in lake.read_quarantine(spark, root).where(F.col("value") == "not a date").collect()} == {"n2"}


def test_full_rewrite_stopped_while_replacing_silver_is_finished_by_the_next_load(spark, scratch, monkeypatch):
    deliveries, lines = _first_run(spark)
    table = ParquetTable(f"{scratch}/t")
    want = Counter(rows_of(lake.run_daily_load(spark, deliveries, lines, scratch, table).gold))

    def emptied(silver, lake_root, **kwargs):
        write_silver(silver.limit(0), lake_root, **kwargs)
        raise _Stop

    write_silver = zones.write_silver
    with monkeypatch.context() as m:
        m.setattr(zones, "write_silver", emptied)
        with pytest.raises(_Stop):
            lake.run_daily_load(spark, deliveries, lines, scratch, table, incremental=False)
    assert zones.read_silver(spark, scratch).count() == 0
    assert Counter(rows_of(lake.run_daily_load(spark, deliveries, lines, scratch, table).gold)) == want


def test_values_that_do_not_fit_are_logged_before_the_table_is_written(spark, scratch, caplog):
    class Refusing(ParquetTable):
        def overwrite(self, rows):
            raise _Stop

    # A made-up agent login longer than the table's 50 characters.
    deliveries, lines = landing(spark, [(1, "calls_export_20240115.csv", "landing", "2024-01-15 23:00")],
                                [(1, call("w1", agente="x" * 60))])
    with caplog.at_level(logging.WARNING, logger="contactlake.plans.lake"), pytest.raises(_Stop):
        lake.run_daily_load(spark, deliveries, lines, scratch, Refusing(f"{scratch}/t"))
    assert [r.getMessage() for r in caplog.records] == ["1 rows of agente do not fit the reporting table (width)"]


@pytest.mark.parametrize("parts", [1, 4])
def test_fixed_number_of_files_for_each_month(spark, scratch, parts):
    calls = [(1, call(f"c{i}", dia=day, tiempo_total=f"00:{i % 60:02}:{i % 59:02}"))
             for i in range(1200) for day in ("2024-01-15", "2023-12-31", None)]
    deliveries, lines = landing(spark, [(1, "calls_export_20240115.csv", "landing", "2024-01-15 23:00")],
                                calls + [(1, call("only", dia="2024-02-01"))])
    lake.ingest_bronze(spark, deliveries, lines, scratch)
    lake.build_silver(spark, scratch, replace_all=True, parts=parts)
    counts = {r.period: (r.files, r.rows) for r in lake.zone_counts(spark, scratch).where("zone = 'silver'").collect()}
    assert counts == {"202401": (parts, 1200), "202312": (parts, 1200), None: (parts, 1200), "202402": (1, 1)}
    sizes = zones.read_silver(spark, scratch).groupBy(F.input_file_name()).count().where("count > 1").collect()
    assert all(r["count"] > 1200 / parts * 0.7 for r in sizes)


def test_stored_files_of_the_tables(spark, data_root):
    from contactlake.plans import load_jobs

    folder = f"{data_root}/sf0.01"
    rows = load_jobs.repartition_output(spark, folder).collect()
    want = load_jobs.silver_build(spark, folder).groupBy("idmes").count().collect()
    assert {r.idmes: r.rows for r in rows if r.zone == "silver"} == {r.idmes: r["count"] for r in want}
    most = {"silver": 3, "gold": 2}
    assert all(r.files == most[r.zone] if r.rows >= 1000 else 1 <= r.files <= most[r.zone] for r in rows)


def test_many_small_files_share_stored_files(spark, scratch):
    deliveries, lines = landing(
        spark, [(i, f"s{i:03}_calls_20240115.csv", "landing", "2024-01-15 23:00") for i in range(40)],
        [(i, call(f"c{i}", hora="no time")) for i in range(40)])
    lake.ingest_bronze(spark, deliveries, lines, scratch)
    assert lake.bronze_rows(spark, scratch).count() == lake.read_quarantine(spark, scratch).count() == 40
    for zone in ("bronze", "quarantine"):
        assert spark.read.parquet(f"{scratch}/{zone}").select(F.input_file_name()).distinct().count() < 10


def test_lines_are_stored_by_the_tasks_that_read_them(spark, scratch):
    _, lines = landing(spark, [], [(1, call("c"))])
    rows = lines.crossJoin(spark.range(0, 4, 1, 4)).select(
        "*", F.lit("2024").alias("anio"), F.lit("01").alias("mes"), F.lit("s_calls_20240115.csv").alias("file_name"),
        F.lit(1).cast("long").alias("load"))
    zones.write_bronze(rows.repartition(4, "id"), scratch)
    tasks = rows.repartition(4, "id").select(F.spark_partition_id()).distinct().count()
    assert zones.read_bronze(spark, scratch).select(F.input_file_name()).distinct().count() == tasks > 1
