"""Removal of callers' personal values from every zone, and loads after it. All persons are made up."""

import glob
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameWriter

from builders import call, landing
from compare import assert_same, rows_of
from contactlake.operators.privacy import PERSONAL_DATA_RETENTION_SQL
from contactlake.plans import lake, load_jobs, repair, retention, zones
from contactlake.plans.serving import ParquetTable

T = "2024-01-16 00:00:00"
OLD, NEW = "calls_export_20240115.csv", "calls_export_20240117.csv"


def person(name, **values):
    return call(name, callerid2=f"{name}-caller", nro_documento=f"{name}-document", celular_afiliado=f"{name}-mobile",
                correo_electronico=f"{name}-mail", observaciones=f"{name}-notes", **values)


def slid(name):
    """A line whose fields slid one column right, so that the mobile number stands for the carrier."""
    return person(name, hora_cola="2024-01-15", operador=f"{name}-mobile", sam_id=f"{name}-mail")


def first_load(spark, root):
    deliveries, lines = landing(
        spark,
        [(1, OLD, "landing", "2024-01-15 23:00"), (2, NEW, "landing", "2024-01-17 23:00"),
         (3, "gone_calls_20240114.csv", "landing", "2024-01-14 23:00")],
        [(1, person("old")), (1, person("old")), (1, slid("slid")), (2, person("new")), (2, slid("later")), (3, person("gone"))])
    table = ParquetTable(f"{root}/table")
    lake.run_daily_load(spark, deliveries, lines, root, table)
    # A version without lines replaces the third file; its earlier lines stay in storage.
    empty, _ = landing(spark, [(4, "gone_calls_20240114.csv", "landing", "2024-01-18 08:00")], [(4, call("unused"))])
    lake.run_daily_load(spark, empty, lines, root, table)
    return deliveries, lines, table


def stored_persons(root):
    """Names of the persons of whom any stored file still holds a personal value."""
    found = set()
    for file in glob.glob(f"{root}/**/*.parquet", recursive=True):
        for column in pq.ParquetFile(file).read().itercolumns():
            texts = [str(v) for v in column.unique().to_pylist()]
            found |= {t.split("-")[0] for t in texts if t.endswith(("-caller", "-document", "-mobile", "-mail", "-notes"))}
    return found


def totals(spark, root):
    gold = zones.read_gold(spark, root)
    return Counter(rows_of(gold.groupBy("idmes").sum("NS", "Wra_Aten", "Aten_TMO", "Ent", "Aten", "Aban", "TMO", "TME")))


def test_no_zone_keeps_removed_values_and_totals_stay(spark, scratch):
    _, _, table = first_load(spark, scratch)
    repair.repair_lake(spark, scratch)
    before, bronze = totals(spark, scratch), lake.bronze_rows(spark, scratch).count()
    assert stored_persons(scratch) == {"old", "slid", "new", "later", "gone"}
    retention.clear_personal_data(spark, scratch, table, T)
    assert stored_persons(scratch) == {"new", "later"}
    assert totals(spark, scratch) == before and lake.bronze_rows(spark, scratch).count() == bronze
    rows = Counter(rows_of(lake.bronze_rows(spark, scratch)))
    files = set(glob.glob(f"{scratch}/bronze/**/*.parquet", recursive=True))
    retention.clear_personal_data(spark, scratch, table, T)
    assert Counter(rows_of(lake.bronze_rows(spark, scratch))) == rows
    assert set(glob.glob(f"{scratch}/bronze/**/*.parquet", recursive=True)) == files


def test_later_loads_do_not_bring_values_back(spark, scratch):
    deliveries, lines, table = first_load(spark, scratch)
    retention.clear_personal_data(spark, scratch, table, T)
    later, more = landing(
        spark,
        [(5, OLD, "landing", "2024-01-20 08:00"), (6, "late_calls_20240113.csv", "landing", "2024-01-13 08:00"),
         (7, NEW, "landing", "2024-01-20 08:00")],
        [(5, person("old")), (5, person("added")), (6, person("late")), (7, person("new"))])
    lake.run_daily_load(spark, deliveries.union(later), lines.union(more), scratch, table)
    assert stored_persons(scratch) == {"new"}
    again, _ = landing(spark, [(8, OLD, "landing", "2024-01-21 08:00")], [(8, call("unused"))])
    lake.run_daily_load(spark, again, landing(spark, [], [(8, person("old"))])[1], scratch, table)
    lake.full_rebuild(spark, deliveries.union(later), lines.union(more), scratch)
    assert stored_persons(scratch) == {"new"}
    assert {r.id_llamada for r in lake.bronze_rows(spark, scratch).collect()} == {"old", "late", "new"}


def test_stopped_run_is_finished_by_the_next(spark, scratch, monkeypatch):
    _, _, table = first_load(spark, scratch)
    calls, before = lake.bronze_rows(spark, scratch).count(), totals(spark, scratch)
    write = DataFrameWriter.parquet
    for name in ("clearing", "prepared", "bronze", "silver", "gold", "table", "cleared"):

        def parquet(self, path, **kwargs):
            if path.endswith(f"/{name}"):
                if name == "bronze":  # stopped after old files went and before new ones came
                    write(self, f"{scratch}/discarded", **kwargs)
                    for file in glob.glob(f"{scratch}/bronze/anio=2024/mes=01/*/*.parquet"):
                        os.remove(file)
                raise InterruptedError
            return write(self, path, **kwargs)

        with monkeypatch.context() as m:
            m.setattr(DataFrameWriter, "parquet", parquet)
            with pytest.raises(InterruptedError):
                retention.clear_personal_data(spark, scratch, table, T)
    retention.clear_personal_data(spark, scratch, table, T)
    assert lake.bronze_rows(spark, scratch).count() == calls and totals(spark, scratch) == before
    assert stored_persons(scratch) == {"new", "later"}


def test_only_folders_with_due_calls_are_read(spark, scratch, monkeypatch):
    _, _, table = first_load(spark, scratch)
    write, plans = DataFrameWriter.parquet, []

    def parquet(self, path, **kwargs):
        if path.endswith("/clearing"):
            plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, path, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    retention.clear_personal_data(spark, scratch, table, T)
    assert "PartitionFilters: [concat_ws" in plans[0].replace("[(", "[") and "hashpartitioning" not in plans[0]


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(load_jobs.personal_data_retention(spark, folder), folder, PERSONAL_DATA_RETENTION_SQL)
