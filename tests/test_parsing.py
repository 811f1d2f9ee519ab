import datetime as dt

import pytest
from pyspark.sql import functions as F

from contactlake.functions.parsing import clock_seconds, export_timestamp, int32, lenient_date, with_clock_seconds

CLOCKS = [
    ("00:00:44", 44), ("0:01:05", 65), ("1:2:3", 3723), ("04:11", 15060), ("00:00:44.9", 44),
    ("23:59:59", 86399), ("2024-01-05 00:02:03", 123), ("24:00:00", None), ("00:61:00", None), ("7", None),
    ("-", None), ("", None), (None, None), ("  10:00:00 ", 36000), ("10:00:60", None), ("1:2:3.", None),
    ("10:00:00\n", 36000), ("123:00", None),
]


def test_clock_seconds(spark):
    df = spark.createDataFrame([(t,) for t, _ in CLOCKS], "t string")
    got = [r[0] for r in df.select(clock_seconds("t")).collect()]
    assert got == [s for _, s in CLOCKS]


DATES = [
    ("2024-01-05", dt.date(2024, 1, 5)), ("2024-1-5", dt.date(2024, 1, 5)), ("05/01/2024", None),
    ("20240105", None), ("2024-02-30", None), ("2024-02-29", dt.date(2024, 2, 29)), ("2023-2-29", None),
    (" 2024-01-05", None), ("", None), (None, None), ("2024-01-05 10:00:00", None),
]


def test_lenient_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    assert [r[0] for r in df.select(lenient_date("t")).collect()] == [d for _, d in DATES]


def test_export_timestamp_and_int32(spark):
    df = spark.createDataFrame(
        [("2024-01-05 10:00:00", "51987654321"), ("2024-02-30 10:00:00", "926985742"), ("2024-01-05T10:00:00", "-"),
         (None, None)],
        "t string, n string",
    )
    rows = df.select(export_timestamp("t").alias("t"), int32("n").alias("n")).collect()
    assert [r.t for r in rows] == [dt.datetime(2024, 1, 5, 10), None, None, None]
    assert [r.n for r in rows] == [None, 926985742, None, None]
    assert df.select(export_timestamp("t")).schema[0].dataType.simpleString() == "timestamp_ntz"


@pytest.mark.parametrize("text", ["10:00:00", "9:5"])
def test_clock_seconds_stays_in_codegen(spark, text):
    plan = spark.createDataFrame([(text,)], "t string").select(clock_seconds(F.col("t")))._jdf.queryExecution()
    assert "PythonUDF" not in plan.toString()


def test_each_clock_text_is_matched_once(spark, scratch):
    spark.createDataFrame([(t, t) for t, _ in CLOCKS], "a string, b string").write.parquet(f"{scratch}/clocks")
    read = with_clock_seconds(spark.read.parquet(f"{scratch}/clocks"), {"a_s": "a", "b_s": "b"})
    assert {(r.a, r.a_s) for r in read.collect()} == {(r.b, r.b_s) for r in read.collect()} == set(CLOCKS)
    plan = read._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2 and "regexp_replace" not in plan and "split(" not in plan
