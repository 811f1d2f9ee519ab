"""Repairs of delivered calls, worked by hand. All calls are made up."""

from collections import Counter

import pytest

from builders import call, landing
from compare import assert_same, rows_of
from contactlake.operators.repairs import REPAIRED_GOLD_SQL, SLIDING_COLUMNS
from contactlake.plans import lake, load_jobs, repair


def repaired(spark, root, calls):
    deliveries, lines = landing(spark, [(1, "calls_export_20240115.csv", "landing", "2024-01-15 23:00")],
                                [(1, c) for c in calls])
    lake.ingest_bronze(spark, deliveries, lines, root)
    before = Counter(rows_of(lake.bronze_rows(spark, root)))
    gold = repair.repair_lake(spark, root).collect()
    assert Counter(rows_of(lake.bronze_rows(spark, root))) == before
    assert sum(r.Ent for r in gold) == len(calls)
    log = {(r.id_llamada, r.column_name): (r.old_value, r.new_value) for r in repair.read_changes(spark, root).collect()}
    return gold, log


def test_slid_line_moves_back(spark, scratch):
    values = {c: f"value of {c}" for c in SLIDING_COLUMNS} | {
        "fecha_cola": "2024-01-15", "hora_cola": "10:15:00", "operador": "OpA", "tipo_cliente": "001 - Persona"}
    slid = dict(zip(SLIDING_COLUMNS, ["", *list(values.values())[:-1]]))
    gold, log = repaired(spark, scratch, [call("a", **slid), call("b", **values)])
    assert {(r.submotivo, r.operador, r.tipo_cliente) for r in gold} == {("value of submotivo", "OpA", "Persona")}
    assert {k for k, _ in log} == {"a"} and len(log) == len(SLIDING_COLUMNS)
    assert log["a", "submotivo"] == ("", "value of submotivo")
    assert log["a", "observaciones"] == ("value of sam_id", None)


def test_dates_and_times_are_recovered(spark, scratch):
    start = "2024-02-03 04:05:06"
    cases = {  # id: (dia, hora, timestamp, repaired date, repaired slot)
        "kept": ("2024-1-5", "9:45", start, "2024-01-05", "09:30"),
        "slashes": ("05/01/2024", "24:00:00", start, "2024-01-05", "04:00"),
        "digits": ("20240105", None, start, "2024-01-05", "04:00"),
        "impossible": ("31/02/2024", "-", start, "2024-02-03", "04:00"),
        "missing": (None, "10:00:00", start, "2024-02-03", "10:00"),
        "hopeless": ("soon", "", "2024-02-30 04:05:06", None, None),
        "loose": ("5/1/2024", "x", "2024-02-03 4:05:06", None, None),
    }
    calls = [call(k, dia=d, hora=h, ts_llamada=t, motivo=k) for k, (d, h, t, _, _) in cases.items()]
    gold, log = repaired(spark, scratch, calls)
    assert {r.motivo: (r.fecha and str(r.fecha), r.rango_hora) for r in gold} == {k: c[3:] for k, c in cases.items()}
    assert log["slashes", "dia"] == ("05/01/2024", "2024-01-05") and log["digits", "hora"] == (None, "04:05:06")
    assert not {k for k in log if k[0] in ("kept", "hopeless", "loose")}


def test_labels_take_their_commonest_spelling(spark, scratch):
    states = ["Atendida", "Atendida", "atendida ", "ATENDIDA", " x  Y", "X y", None, ""]
    gold, log = repaired(spark, scratch, [call(str(i), estado_llamada=s) for i, s in enumerate(states)])
    found = Counter()
    for r in gold:
        found[r.estado_llamada] += r.Ent
    assert found == {"Atendida": 4, " x  Y": 2, None: 1, "": 1}
    assert log == {("2", "estado_llamada"): ("atendida ", "Atendida"), ("3", "estado_llamada"): ("ATENDIDA", "Atendida"),
                   ("5", "estado_llamada"): ("X y", " x  Y")}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference(spark, data_root, tables):
    assert_same(load_jobs.gold_repaired(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", REPAIRED_GOLD_SQL)
