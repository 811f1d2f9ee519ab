"""Which deliveries count, and the Bronze period of a file name."""

from pyspark.sql import functions as F

from contactlake.sources.landing import file_period, is_counted

NAMES = [
    ("calls_export_20231231.csv", "2023", "12"),
    ("s0301_calls_20240201_v2.csv", "2024", "02"),
    ("s0301_calls_20240201_sin_datos.csv", "2024", "02"),
    ("calls.csv", None, None),
    ("calls_export_latest.csv", None, None),
    ("s0301_latest.csv", None, None),
    ("a_b_202413.csv", "2024", "13"),
    ("a_b_2024.csv", None, None),
    ("a_b_20240115.CSV", "2024", "01"),
]


def test_file_period(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in NAMES], "file_name string")
    anio, mes = file_period(F.col("file_name"))
    got = [(r[0], r[1]) for r in df.select(anio, mes).collect()]
    assert got == [(a, m) for _, a, m in NAMES]


def test_counted_deliveries(spark):
    rows = [("landing", "a_b_20240115.csv"), ("landing", "a_b_20240115.CSV"), ("landing/old", "a_b_20240115.csv"),
            ("landing", "notes.txt"), ("landing", "x.csv.bak")]
    df = spark.createDataFrame(rows, "folder string, file_name string")
    assert [r[0] for r in df.select(is_counted(F.col("folder"), F.col("file_name"))).collect()] == [
        True, False, False, False, False]


def test_header_drift_kinds(spark):
    import datetime as dt

    from contactlake.operators.quality import header_drift
    from contactlake.schema import EXPORT_HEADERS

    good = ";".join(EXPORT_HEADERS)
    swapped = ";".join([EXPORT_HEADERS[1], EXPORT_HEADERS[0], *EXPORT_HEADERS[2:]])
    unaccented = good.replace("Día", "Dia")
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "a_b_20240101.csv", "landing", t, good, 1), (2, "a_b_20240102.csv", "landing", t, swapped, 1),
            (3, "a_b_20240103.csv", "landing", t, None, 1), (4, "a_b_20240104.csv", "landing", t, unaccented, 1),
            (5, "a_b_20240105.csv", "landing", t, good.upper(), 1), (6, "a_b_20240106.txt", "landing", t, swapped, 1)]
    df = spark.createDataFrame(rows, "delivery_id long, file_name string, folder string, arrived_at timestamp_ntz, "
                                     "header_line string, declared_rows int")
    got = {r.delivery_id: r.issue for r in header_drift(df).collect()}
    assert got == {2: "order", 3: "missing", 4: "names", 5: "names"}


def test_delivery_gaps(spark):
    import datetime as dt

    from contactlake.operators.quality import delivery_gaps

    t = dt.datetime(2024, 1, 1)
    names = ["s1_calls_20240101.csv", "s1_calls_20240103.csv", "s1_calls_20240105_v2.csv", "s1_calls_20240230.csv",
             "s1_latest.csv", "s2_calls_20240101.csv", "s2_calls_20240102.csv", "s2_calls_20240104.CSV"]
    rows = [(i, n, "landing", t, None, None) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "delivery_id long, file_name string, folder string, arrived_at timestamp_ntz, "
                                     "header_line string, declared_rows int")
    got = sorted((r.service, r.missing_date) for r in delivery_gaps(df).collect())
    assert got == [("s1", dt.date(2024, 1, 2)), ("s1", dt.date(2024, 1, 4))]


def test_label_variants_normalise_case_and_spaces(spark):
    from contactlake.operators.quality import label_variants

    values = ["Entrante ATC", " entrante  atc ", "ENTRANTE ATC", "Entrante ATC", "Información", "INFORMACIÓN", None]
    df = spark.createDataFrame([(v,) for v in values], "modo_llamada string")
    got = {(r.value, r.normal, r.rows, r.variants) for r in label_variants(df, columns=("modo_llamada",)).collect()}
    assert got == {
        ("Entrante ATC", "entrante atc", 2, 3), (" entrante  atc ", "entrante atc", 1, 3),
        ("ENTRANTE ATC", "entrante atc", 1, 3), ("Información", "información", 1, 2),
        ("INFORMACIÓN", "información", 1, 2),
    }


def test_manifest_reconcile(spark):
    import datetime as dt

    from builders import LINE_SCHEMA
    from contactlake.operators.quality import manifest_reconcile
    from contactlake.schema import EXPORT_COLUMNS

    t = dt.datetime(2024, 1, 1)
    listing = spark.createDataFrame(
        [(1, "a_b_20240101.csv", "landing", t, None, 2), (2, "a_b_20240102.csv", "landing", t, None, 0),
         (3, "a_b_20240103.csv", "landing", t, None, None), (4, "a_b_20240104.txt", "landing", t, None, 5)],
        "delivery_id long, file_name string, folder string, arrived_at timestamp_ntz, header_line string, declared_rows int",
    )
    blank = [None] * len(EXPORT_COLUMNS)
    lines = spark.createDataFrame([(1, *blank), (1, *blank), (1, *blank), (3, *blank), (4, *blank)], LINE_SCHEMA)
    got = {r.delivery_id: (r.declared_rows, r.actual_rows, r.difference, r.matches)
           for r in manifest_reconcile(listing, lines).collect()}
    assert got == {1: (2, 3, 1, False), 2: (0, 0, 0, True), 4: (5, 1, -4, False)}
