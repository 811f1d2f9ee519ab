"""Column names and schemas of every zone of the call-centre lake.

The export has 44 columns. Files carry Spanish headers; the lake uses the
snake_case names below, bound to the file columns by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 44 header names of the contact-centre call export, in file order
# (exact text, accents and case included). A delivered file whose first line
# differs from these joined by ';' has a drifted header.
EXPORT_HEADERS = (
    "Nombre servicio",
    "ID de llamada",
    "Modo de llamada",
    "Id Contacto",
    "Base de datos",
    "Callerid2",
    "Día",
    "Hora",
    "Agente",
    "Descripción del agente",
    "Número de intentos",
    "Tipo de llamada",
    "Causa de colgado",
    "Estado llamada",
    "Fecha completa llamada",
    "Fecha respuesta llamada",
    "Hora respuesta llamada",
    "Fecha completa respuesta última llamada",
    "Fecha colgado llamada",
    "Hora colgado llamada",
    "Fecha completa colgado llamada",
    "Tiempo en cola llamada",
    "Tiempo total llamada",
    "Argumentario",
    "Resultado",
    "MOTIVO",
    "SUBMOTIVO",
    "Fecha cola",
    "Hora cola",
    "Fecha de tono",
    "Hora de tono",
    "Duración de tono",
    "Duración de conversación",
    "ticketsid",
    "Tipo de Emisor",
    "Medio de Consulta",
    "Tipo de Documento",
    "Nro de Documento",
    "Celular Afiliado",
    "Operador",
    "Tipo de Cliente",
    "Correo electrónico",
    "SamId",
    "Observaciones",
)

# Lake names of the same 44 columns, in the same order.
EXPORT_COLUMNS = (
    "nombre_servicio",
    "id_llamada",
    "modo_llamada",
    "id_contacto",
    "base_datos",
    "callerid2",
    "dia",
    "hora",
    "agente",
    "descripcion_agente",
    "numero_intentos",
    "tipo_llamada",
    "causa_colgado",
    "estado_llamada",
    "ts_llamada",
    "fecha_respuesta",
    "hora_respuesta",
    "ts_ultima_respuesta",
    "fecha_colgado",
    "hora_colgado",
    "ts_colgado",
    "tiempo_cola",
    "tiempo_total",
    "argumentario",
    "resultado",
    "motivo",
    "submotivo",
    "fecha_cola",
    "hora_cola",
    "fecha_tono",
    "hora_tono",
    "duracion_tono",
    "duracion_conversacion",
    "tickets_id",
    "tipo_emisor",
    "medio_consulta",
    "tipo_documento",
    "nro_documento",
    "celular_afiliado",
    "operador",
    "tipo_cliente",
    "correo_electronico",
    "sam_id",
    "observaciones",
)

EXPECTED_HEADER_LINE = ";".join(EXPORT_HEADERS)

# Typed columns of the call export; every other column is text.
DATE_COLUMNS = ("dia", "fecha_respuesta", "fecha_colgado", "fecha_cola", "fecha_tono")
TIMESTAMP_COLUMNS = ("ts_llamada", "ts_ultima_respuesta", "ts_colgado")
INT_COLUMNS = ("callerid2",)

# Clock and duration texts, turned into seconds of the day by duration_seconds.
CLOCK_COLUMNS = (
    "hora",
    "hora_respuesta",
    "hora_colgado",
    "tiempo_cola",
    "tiempo_total",
    "hora_cola",
    "hora_tono",
    "duracion_tono",
    "duracion_conversacion",
)

# Columns that identify the caller; they never reach Silver.
CALLER_IDENTITY_COLUMNS = ("callerid2", "nro_documento", "celular_afiliado", "correo_electronico")


def _type_of(name: str) -> T.DataType:
    if name in DATE_COLUMNS:
        return T.DateType()
    if name in TIMESTAMP_COLUMNS:
        return T.TimestampNTZType()
    if name in INT_COLUMNS:
        return T.IntegerType()
    return T.StringType()


# All 44 columns as text: how Bronze stores a delivered line, untouched.
RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS])

# The fixed call schema: dates, timestamps and the caller number typed,
# clock texts kept as text.
CALL_SCHEMA = T.StructType([T.StructField(c, _type_of(c), True) for c in EXPORT_COLUMNS])

# The same typed schema under the export's own header names, for reading files
# with header validation.
CALL_SCHEMA_WITH_HEADERS = T.StructType(
    [T.StructField(h, _type_of(c), True) for h, c in zip(EXPORT_HEADERS, EXPORT_COLUMNS)]
)

# Bronze: period of the delivery, the delivery itself, then the 44 texts.
BRONZE_PERIOD_COLUMNS = ("anio", "mes")
BRONZE_COLUMNS = ("anio", "mes", "file_name", "delivery_id") + EXPORT_COLUMNS
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("anio", T.StringType(), True),
        T.StructField("mes", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("delivery_id", T.LongType(), True),
    ]
    + list(RAW_TEXT_SCHEMA.fields)
)

# The fourteen reporting keys of Gold, in order.
GOLD_KEYS = (
    "idmes",
    "fecha",
    "rango_hora",
    "hora_valida",
    "campania",
    "direccion",
    "agente",
    "estado_llamada",
    "motivo",
    "submotivo",
    "tipo_emisor",
    "tipo_cliente",
    "operador",
    "nivel_servicio",
)

# The eight per-call measures, in order.
MEASURES = ("NS", "Wra_Aten", "Aten_TMO", "Ent", "Aten", "Aban", "TMO", "TME")

DIMENSION_COLUMNS = GOLD_KEYS[:13]
SILVER_COLUMNS = GOLD_KEYS + MEASURES
GOLD_COLUMNS = GOLD_KEYS + MEASURES

# The reporting table: Gold without the month key.
SERVING_COLUMNS = GOLD_COLUMNS[1:]

_STRING_KEYS = [k for k in GOLD_KEYS if k != "fecha"]

SILVER_SCHEMA = T.StructType(
    [T.StructField(k, T.DateType() if k == "fecha" else T.StringType(), True) for k in GOLD_KEYS]
    + [T.StructField(m, T.IntegerType(), True) for m in MEASURES]
)

GOLD_SCHEMA = T.StructType(
    [T.StructField(k, T.DateType() if k == "fecha" else T.StringType(), True) for k in GOLD_KEYS]
    + [T.StructField(m, T.LongType(), True) for m in MEASURES]
)

SERVING_SCHEMA = T.StructType(
    [T.StructField(k, T.DateType() if k == "fecha" else T.StringType(), True) for k in GOLD_KEYS[1:]]
    + [T.StructField(m, T.IntegerType(), True) for m in MEASURES]
)

# Declared widths (characters) of the reporting table's text columns.
SERVING_WIDTHS = {
    "rango_hora": 5,
    "hora_valida": 5,
    "campania": 5,
    "direccion": 20,
    "agente": 50,
    "estado_llamada": 30,
    "motivo": 100,
    "submotivo": 100,
    "tipo_emisor": 50,
    "tipo_cliente": 50,
    "operador": 50,
    "nivel_servicio": 50,
}

INT32_MIN = -2147483648
INT32_MAX = 2147483647
