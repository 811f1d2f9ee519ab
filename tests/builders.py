"""Small made-up landing folders for tests. All names, ids and values are invented."""

from __future__ import annotations

import datetime as dt

from contactlake.schema import EXPORT_COLUMNS

DELIVERY_SCHEMA = (
    "delivery_id long, file_name string, folder string, arrived_at timestamp_ntz, header_line string, declared_rows int"
)
LINE_SCHEMA = "delivery_id long, " + ", ".join(f"{c} string" for c in EXPORT_COLUMNS)


def call(id_llamada: str, dia: str = "2024-01-15", **values) -> dict:
    row = {c: None for c in EXPORT_COLUMNS}
    row.update(
        id_llamada=id_llamada, dia=dia, hora="10:15:00", modo_llamada="Entrante ATC", tipo_llamada="Entrante",
        agente="ag1", estado_llamada="Atendida", tiempo_cola="00:00:10", tiempo_total="00:02:00", motivo="Reclamo",
        submotivo="Cobro", tipo_emisor="Titular", operador="OpA", tipo_cliente="001 - Persona",
    )
    row.update(values)
    return row


def landing(spark, deliveries: list[tuple], lines: list[tuple[int, dict]]):
    """deliveries: (delivery_id, file_name, folder, arrived 'yyyy-mm-dd hh:mm'); lines: (delivery_id, call)."""
    d = spark.createDataFrame(
        [(i, n, f, dt.datetime.fromisoformat(a), None, None) for i, n, f, a in deliveries], DELIVERY_SCHEMA
    )
    rows = [tuple([i] + [c[k] for k in EXPORT_COLUMNS]) for i, c in lines]
    return d, spark.createDataFrame(rows, LINE_SCHEMA)
