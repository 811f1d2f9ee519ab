"""Hand-worked per-call cases: each changes one base call and lists every Silver value that changes."""

import datetime as dt

from pyspark.sql import functions as F

from contactlake.operators.enrich import silver
from contactlake.operators.summarize import gold_summary
from contactlake.schema import BRONZE_COLUMNS, EXPORT_COLUMNS, SILVER_COLUMNS

BASE = {
    "dia": "2024-01-15", "hora": "10:15:00", "modo_llamada": "Entrante ATC", "tipo_llamada": "Entrante",
    "agente": "ag1", "estado_llamada": "Atendida", "tiempo_cola": "00:00:10", "tiempo_total": "00:02:00",
    "motivo": "Reclamo", "submotivo": "Cobro", "tipo_emisor": "Titular", "operador": "OpA",
    "tipo_cliente": "001 - Persona",
}
BASE_SILVER = {
    "idmes": "202401", "fecha": dt.date(2024, 1, 15), "rango_hora": "10:00", "hora_valida": "OK", "campania": "ATC",
    "direccion": "Entrante", "agente": "ag1", "estado_llamada": "Atendida", "motivo": "Reclamo", "submotivo": "Cobro",
    "tipo_emisor": "Titular", "tipo_cliente": "Persona", "operador": "OpA", "nivel_servicio": "NS-Dentro",
    "NS": 1, "Wra_Aten": 120, "Aten_TMO": 1, "Ent": 1, "Aten": 1, "Aban": 0, "TMO": 110, "TME": 10,
}
A = "Abandonada"
CASES = [
    ({}, {}),
    ({"hora": "10:29:59"}, {}),
    ({"hora": "10:30:00"}, {"rango_hora": "10:30"}),
    ({"hora": "05:59:59"}, {"rango_hora": "05:30", "hora_valida": "NO_OK"}),
    ({"hora": "06:00:00"}, {"rango_hora": "06:00"}),
    ({"hora": "23:59:59"}, {"rango_hora": "23:30"}),
    ({"hora": None}, {"rango_hora": None, "hora_valida": "NO_OK"}),
    ({"dia": "2023-12-31"}, {"idmes": "202312", "fecha": dt.date(2023, 12, 31)}),
    ({"dia": None}, {"idmes": None, "fecha": None}),
    ({"modo_llamada": "Entrante ATC VIP"}, {"campania": "VIP"}),
    ({"modo_llamada": "entrante vip"}, {"campania": "Otro", "direccion": "Saliente"}),
    ({"modo_llamada": None}, {"campania": "Otro", "direccion": "Saliente"}),
    ({"tipo_llamada": None}, {"direccion": "Saliente"}),
    ({"motivo": "-", "submotivo": None}, {"motivo": "Consulta", "submotivo": None}),
    ({"motivo": None, "submotivo": "-"}, {"motivo": None, "submotivo": "Otras Consultas"}),
    ({"tipo_cliente": "002 - Pequeña y mediana empresa"}, {"tipo_cliente": "Pequeña y media"}),
    ({"tipo_cliente": "-"}, {"tipo_cliente": ""}),
    ({"tiempo_cola": "00:00:44"}, {"TMO": 76, "TME": 44}),
    ({"tiempo_cola": "00:00:45"}, {"nivel_servicio": "NS-Fuera", "NS": 0, "TMO": 75, "TME": 45}),
    ({"tiempo_cola": None}, {"nivel_servicio": "No-aplica", "NS": 0, "TMO": 120, "TME": 0}),
    ({"tiempo_total": "00:04:10"}, {"Wra_Aten": 250, "TMO": 240}),
    ({"tiempo_total": "00:04:11"}, {"Wra_Aten": 251, "Aten_TMO": 0, "TMO": 241}),
    ({"tiempo_total": None}, {"Wra_Aten": None, "Aten_TMO": 0, "TMO": -10}),
    ({"tiempo_total": "24:00:00"}, {"Wra_Aten": None, "Aten_TMO": 0, "TMO": -10}),
    ({"estado_llamada": "Completada"}, {"estado_llamada": "Completada", "Aten": 0}),
    ({"agente": None}, {"agente": None, "Aten": 0}),
    ({"agente": ""}, {"agente": ""}),
    ({"estado_llamada": A}, {"estado_llamada": A, "nivel_servicio": "No-aplica", "NS": 0, "Aten_TMO": 0, "Aten": 0}),
    ({"estado_llamada": A, "agente": None},
     {"estado_llamada": A, "agente": None, "nivel_servicio": "No-aplica", "NS": 0, "Aten_TMO": 0, "Aten": 0, "Aban": 1}),
    ({"estado_llamada": A, "agente": ""},
     {"estado_llamada": A, "agente": "", "nivel_servicio": "No-aplica", "NS": 0, "Aten_TMO": 0, "Aten": 0, "Aban": 1}),
    ({"estado_llamada": None},
     {"estado_llamada": None, "nivel_servicio": "No-aplica", "NS": 0, "Aten_TMO": 0, "Aten": 0}),
]


def _loaded(spark, changes):
    rows = []
    for i, change in enumerate(changes):
        call = {c: None for c in EXPORT_COLUMNS}
        call.update(BASE)
        call.update(change)
        call["id_llamada"] = f"c{i + 1}"
        rows.append(tuple(["2024", "01", "calls_export_20240115.csv", i] + [call[c] for c in EXPORT_COLUMNS]))
    schema = "anio string, mes string, file_name string, delivery_id long, " + ", ".join(
        f"{c} string" for c in EXPORT_COLUMNS
    )
    return spark.createDataFrame(rows, schema).select(*BRONZE_COLUMNS)


def test_each_case_changes_only_the_listed_values(spark):
    got = silver(_loaded(spark, [c for c, _ in CASES])).collect()
    assert len(got) == len(CASES)
    for i, (_, change) in enumerate(CASES):
        want = dict(BASE_SILVER)
        want.update(change)
        row = got[i].asDict()
        assert row == {c: want[c] for c in SILVER_COLUMNS}, f"case C{i + 1}"


def test_gold_merges_the_cases(spark):
    gold = gold_summary(silver(_loaded(spark, [c for c, _ in CASES]))).collect()
    assert len(gold) == 24
    base_key = {k: BASE_SILVER[k] for k in ("idmes", "rango_hora", "tipo_cliente", "nivel_servicio", "estado_llamada")}
    merged = [
        r for r in gold
        if all(r[k] == v for k, v in base_key.items()) and r["agente"] == "ag1" and r["campania"] == "ATC"
        and r["direccion"] == "Entrante" and r["motivo"] == "Reclamo"
    ]
    assert len(merged) == 1
    m = merged[0]
    assert (m.NS, m.Wra_Aten, m.Aten_TMO, m.Ent, m.Aten, m.Aban, m.TMO, m.TME) == (7, 861, 4, 7, 7, 0, 757, 104)


def test_measure_laws_hold_on_the_odd_tables(spark, data_root):
    from contactlake.plans.tables import CallTables

    s = CallTables(spark, f"{data_root}/odd").silver()
    bad = s.where(
        (F.col("Aten") + F.col("Aban") > F.col("Ent"))
        | (F.col("TMO") + F.col("TME") != F.coalesce("Wra_Aten", F.lit(0)))
        | ((F.col("NS") == 1) != (F.col("nivel_servicio") == "NS-Dentro"))
    )
    assert bad.count() == 0
