"""Reading delivered CSV exports and settings files from disk."""

import os

from compare import rows_of
from contactlake.schema import EXPORT_COLUMNS, EXPORT_HEADERS
from contactlake.sources import exports
from contactlake.sources.landing import read_table


def _csv_field(v):
    if v is None:
        return ""
    if any(ch in v for ch in ';"\n') or v == "":
        return '"' + v.replace('"', '""') + '"'
    return v


def test_call_exports_read_like_the_landed_rows(spark, sf_small, scratch):
    lines = read_table(spark, sf_small, "call_records").where("observaciones IS NOT NULL").limit(50).collect()
    os.makedirs(f"{scratch}/landing/old")
    # Made-up notes with separators, quotes and line breaks, as exports carry them.
    extra = {c: None for c in EXPORT_COLUMNS}
    extra.update(id_llamada="zz1", observaciones='línea 1; "cita"\nlínea 2', agente=" ", callerid2="51987654321",
                 dia="05/01/2024", hora="24:00:00")
    rows = [r.asDict() for r in lines] + [extra]
    with open(f"{scratch}/landing/calls_export_20240115.csv", "w", encoding="utf-8") as f:
        f.write(";".join(EXPORT_HEADERS) + "\n")
        for r in rows:
            f.write(";".join(_csv_field(r[c]) for c in EXPORT_COLUMNS) + "\n")
    for ignored in ("landing/notes.txt", "landing/calls_export_20240118.CSV", "landing/old/calls_export_20240119.csv"):
        with open(f"{scratch}/{ignored}", "w", encoding="utf-8") as f:
            f.write(";".join(EXPORT_HEADERS) + "\n" + ";".join(["q"] * 44) + "\n")
    got = exports.read_call_exports(spark, f"{scratch}/landing")
    want = exports.type_call_columns(spark.createDataFrame([tuple(r[c] for c in EXPORT_COLUMNS) for r in rows],
                                                           ", ".join(f"{c} string" for c in EXPORT_COLUMNS)))
    assert sorted(rows_of(got), key=str) == sorted(rows_of(want), key=str)
    odd = got.where("id_llamada = 'zz1'").first()
    assert odd.callerid2 is None and odd.dia is None and odd.agente == " " and "\n" in odd.observaciones


def test_settings_file_types_are_inferred(spark, scratch):
    path = f"{scratch}/settings.csv"
    # Made-up connection settings; not real hosts or secrets.
    with open(path, "w", encoding="utf-8") as f:
        f.write("host;port;database_name;user;password\n")
        f.write("db.example.invalid; 3306 ;rep;etl;p@ss/w%rd#1\n")
        f.write("db2.example.invalid;3307;rep_qa;;x\n")
    df = exports.read_settings_csv(spark, path)
    assert dict(df.dtypes)["port"] == "int"
    assert [r.port for r in df.collect()] == [3306, 3307]
    assert df.first().password == "p@ss/w%rd#1"


def test_text_table_inference(spark):
    # Made-up settings rows with padded ports and reserved characters in passwords.
    table = spark.createDataFrame(
        [("h1", " 3306", "db", "u", "a;b/c%d#e@f"), ("h2", "3307 ", "db", None, ""), ("h3", "", "db", "w", "z")],
        "host string, port string, database_name string, user string, password string",
    )
    out = exports.infer_text_types(table)
    assert dict(out.dtypes) == {"host": "string", "port": "int", "database_name": "string", "user": "string",
                                "password": "string"}
    assert [tuple(r) for r in out.collect()] == [
        ("h1", 3306, "db", "u", "a;b/c%d#e@f"), ("h2", 3307, "db", None, None), ("h3", None, "db", "w", "z")]


def test_daily_load_from_a_folder_of_csv_files(spark, sf_small, scratch):
    from collections import Counter

    from pyspark.sql import functions as F

    from contactlake.plans import lake
    from contactlake.plans.serving import ParquetTable

    lines = read_table(spark, sf_small, "call_records").limit(120).collect()
    os.makedirs(f"{scratch}/landing")
    # Made-up file names in the export's naming scheme, one header-only file and one note.
    for name, part in (("s0001_calls_20240115.csv", lines[:60]), ("s0001_calls_20240116.csv", lines[60:]),
                       ("s0001_calls_20240117.csv", []), ("s0001_notes_20240117.txt", lines[:3])):
        with open(f"{scratch}/landing/{name}", "w", encoding="utf-8") as f:
            f.write(";".join(EXPORT_HEADERS) + "\n")
            for r in part:
                f.write(";".join(_csv_field(r[c]) for c in EXPORT_COLUMNS) + "\n")
    deliveries, calls = exports.landing_from_folder(spark, f"{scratch}/landing")
    assert deliveries.count() == 4
    result = lake.run_daily_load(spark, deliveries, calls, f"{scratch}/lake", ParquetTable(f"{scratch}/t"))
    assert result.gold.agg(F.sum("Ent")).first()[0] == 120
    files = Counter(r.file_name for r in lake.bronze_rows(spark, f"{scratch}/lake", deliveries).collect())
    assert files == Counter({"s0001_calls_20240115.csv": 60, "s0001_calls_20240116.csv": 60})
