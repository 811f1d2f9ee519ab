"""The command line runs the daily load and writes reports."""

from collections import Counter

from compare import rows_of
from contactlake.__main__ import main, report_jobs
from contactlake.plans import reports
from contactlake.plans.serving import ParquetTable, to_serving_rows
from contactlake.plans.tables import CallTables


def test_report_command_writes_the_report(spark, sf_small, scratch):
    assert {"kpi_daily_rates", "duplicate_call_ids", "gold_build"} <= set(report_jobs())
    assert main(["report", "kpi_daily_rates", "--tables", sf_small, "--out", f"{scratch}/out"]) == 0
    got = spark.read.parquet(f"{scratch}/out")
    assert Counter(rows_of(got)) == Counter(rows_of(reports.kpi_daily_rates(spark, sf_small)))
    assert main(["report", "no_such_report", "--tables", sf_small, "--out", f"{scratch}/x"]) == 2


def test_daily_command_publishes_gold(spark, sf_small, scratch):
    assert main(["daily", "--tables", sf_small, "--lake", f"{scratch}/lake", "--table-path", f"{scratch}/t"]) == 0
    table = ParquetTable(f"{scratch}/t").read(spark)
    assert Counter(rows_of(table)) == Counter(rows_of(to_serving_rows(CallTables(spark, sf_small).gold())))
