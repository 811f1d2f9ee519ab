"""Queries whose output is not fixed row for row, checked by brute force."""

from collections import Counter, defaultdict

import pytest

from compare import rows_of
from contactlake.plans import checks, reports
from contactlake.plans.tables import CallTables
from contactlake.schema import EXPORT_COLUMNS


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_latest_version_comes_from_the_latest_delivery(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    t = CallTables(spark, folder)
    got = checks.call_latest_version(spark, folder).collect()
    arrivals = {r.delivery_id: r.arrived_at for r in t.deliveries.collect()
                if r.folder == "landing" and r.file_name.endswith(".csv")}
    lines = defaultdict(list)
    for r in t.call_records.collect():
        if r.delivery_id in arrivals and r.id_llamada is not None:
            lines[r.id_llamada].append(r)
    assert len(got) == len(lines)
    for r in got:
        best = max((arrivals[x.delivery_id], x.delivery_id) for x in lines[r.id_llamada])[1]
        candidates = [tuple(x[c] for c in EXPORT_COLUMNS) for x in lines[r.id_llamada] if x.delivery_id == best]
        assert r.delivery_id == best and tuple(r[c] for c in EXPORT_COLUMNS) in candidates


def test_preview_and_first_settings_row_come_from_the_tables(spark, sf_medium):
    t = CallTables(spark, sf_medium)
    served = Counter(rows_of(t.served_calls))
    preview = Counter(rows_of(reports.preview_limit(spark, sf_medium)))
    assert sum(preview.values()) == min(100, sum(served.values()))
    assert all(served[k] >= n for k, n in preview.items())
    first = rows_of(checks.settings_first_row(spark, sf_medium))
    assert len(first) == 1 and first[0] in rows_of(t.db_settings)


def test_dashboard_counts_doubled_rows_once(spark, sf_small):
    t = CallTables(spark, sf_small)
    rows = set(rows_of(t.served_calls))
    cols = t.served_calls.columns
    want = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        d = dict(zip(cols, r))
        key = (d["fecha"].strftime("%Y%m") if d["fecha"] else None, d["campania"], d["direccion"])
        for i, m in enumerate(("Ent", "Aten", "Aban")):
            want[key][i] += d[m] or 0
    got = {(r.idmes, r.campania, r.direccion): [r.offered or 0, r.answered or 0, r.abandoned or 0]
           for r in reports.dashboard_refresh(spark, sf_small).collect()}
    assert got == dict(want)
