"""Restated months and redelivered files, worked by hand. All calls are made up."""

import pytest

from builders import call, landing
from compare import assert_same
from contactlake.operators import versions
from contactlake.plans import reports

JANUARY = "calls_export_20240115.csv"


def test_file_replaced_after_the_close_counts_with_its_earlier_rows(spark):
    deliveries, lines = landing(
        spark,
        [(1, JANUARY, "landing", "2024-01-15 23:00"), (2, JANUARY, "landing", "2024-01-20 08:00"),
         (3, JANUARY, "landing", "2024-02-01 00:00"), (4, "calls_export_20240131.csv", "landing", "2024-02-01 01:00"),
         (5, "calls_export_20240116.csv", "landing/old", "2024-01-16 23:00"),
         (6, "calls_export_20240201.csv", "landing", "2024-02-01 23:00")],
        [(1, call("a")), (1, call("b")), (1, call("c")), (2, call("a", tiempo_cola="00:02:00")), (2, call("b")),
         (3, call("a", estado_llamada="Abandonada", agente=None)), (4, call("d", dia="2024-01-31")), (5, call("x")),
         (6, call("e", dia="2024-02-01")), (6, call("e", dia="2024-02-01")), (6, call("f", dia=None))],
    )
    rows = versions.month_close_restatement(deliveries, lines).collect()
    assert sorted(map(tuple, rows)) == [
        ("202401", 2, 2, 2, 1, 0, 1, 0.5, 1.0),  # at the close: delivery 2; now: deliveries 3 and 4
        ("202402", 2, 2, 2, 2, 0, 0, 1.0, 1.0),
    ]


def test_month_known_only_through_replaced_or_late_files(spark):
    deliveries, lines = landing(
        spark,
        [(1, JANUARY, "landing", "2024-01-15 23:00"), (2, JANUARY, "landing", "2024-03-01 08:00"),
         (3, "late_calls_20240229.csv", "landing", "2024-03-02 08:00")],
        [(1, call("a", estado_llamada="Ocupado")), (3, call("b", dia="2024-02-29"))],
    )
    rows = versions.month_close_restatement(deliveries, lines).collect()
    assert sorted(map(tuple, rows)) == [("202401", 1, 0, 0, 0, 0, 0, None, None), ("202402", 0, 1, 0, 1, 0, 0, None, 1.0)]


def test_changes_of_redelivered_files(spark):
    other = "calls_export_20240116.csv"
    deliveries, lines = landing(
        spark,
        [(3, JANUARY, "landing", "2024-01-15 23:00"), (1, JANUARY, "landing", "2024-01-16 23:00"),
         (2, JANUARY, "landing", "2024-01-16 23:00"), (4, other, "landing", "2024-01-16 23:00"),
         (5, other, "landing", "2024-01-17 23:00"), (6, other, "landing", "2024-01-18 23:00")],
        [(3, call("same")), (3, call("same")), (3, call("gone")), (3, call("fixed")), (3, call("two")), (3, call("two", hora=None)),
         (3, call(None)), (1, call("same")), (1, call("fixed", operador="")), (1, call("two", hora=None)), (1, call("new")),
         (2, call("new")), (4, call("a")), (6, call("a"))],
    )
    rows = versions.redelivery_changes(deliveries, lines).collect()
    assert {r.delivery_id: tuple(r)[2:] for r in rows} == {
        1: (3, 1, 1, 2, 1), 2: (1, 0, 3, 0, 1), 5: (4, 0, 1, 0, 0), 6: (5, 1, 0, 0, 0)}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(reports.month_close_restatement(spark, folder), folder, versions.MONTH_CLOSE_RESTATEMENT_SQL)
    assert_same(reports.redelivery_changes(spark, folder), folder, versions.REDELIVERY_CHANGES_SQL)
