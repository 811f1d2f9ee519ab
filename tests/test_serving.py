"""Reporting table: replace, append, month merge, width checks, read-back and reconcile."""

from collections import Counter

from pyspark.sql import functions as F

from compare import rows_of
from contactlake.plans import serving
from contactlake.plans.tables import CallTables


def test_publish_twice_gives_the_same_rows(spark, sf_small, scratch):
    t = CallTables(spark, sf_small)
    table = serving.ParquetTable(f"{scratch}/t")
    table.overwrite(t.served_calls)
    gold = t.gold()
    serving.publish(gold, table)
    once = Counter(rows_of(table.read(spark)))
    serving.publish(gold, table)
    assert Counter(rows_of(table.read(spark))) == once
    assert sum(once.values()) == gold.count()
    assert table.read(spark).columns == list(serving.SERVING_COLUMNS)


def test_append_keeps_rows_and_month_merge_is_idempotent(spark, sf_small, scratch):
    t = CallTables(spark, sf_small)
    gold, before = t.gold(), t.served_calls
    appended = serving.ParquetTable(f"{scratch}/a")
    appended.overwrite(before)
    serving.append_gold(gold, appended)
    assert appended.read(spark).count() == before.count() + gold.count()

    merged = serving.ParquetTable(f"{scratch}/m")
    merged.overwrite(before)
    serving.upsert_by_month(gold, merged)
    once = Counter(rows_of(merged.read(spark)))
    serving.upsert_by_month(gold, merged)
    assert Counter(rows_of(merged.read(spark))) == once
    gold_months = {r[0] for r in gold.select(F.date_format("fecha", "yyyyMM")).distinct().collect()}
    kept = before.where(~F.coalesce(F.date_format("fecha", "yyyyMM"), F.lit("null")).isin(
        *[m if m is not None else "null" for m in gold_months]))
    assert sum(once.values()) == kept.count() + gold.count()


def test_conform_reports_too_wide_texts_and_int_overflow(spark, sf_small):
    gold = CallTables(spark, sf_small).gold()
    # Made-up agent login longer than the table's 50 characters, and a sum beyond 32 bits.
    bad = gold.limit(3).withColumn("agente", F.lit("x" * 51)).withColumn("TMO", F.lit(3_000_000_000).cast("long"))
    got = {(r.column_name, r.violation): r.rows for r in serving.conform_violations(gold.unionByName(bad)).collect()}
    assert got == {("agente", "width"): 3, ("TMO", "int32"): 3}


def test_readback_and_reconcile(spark, sf_small, scratch):
    t = CallTables(spark, sf_small)
    gold = t.gold()
    table = serving.ParquetTable(f"{scratch}/t")
    serving.publish(gold, table)
    check = serving.readback_check(table.read(spark), gold).first()
    assert check.totals_match and check.table_rows == check.gold_rows == gold.count()
    assert serving.reconcile(table.read(spark), gold).count() == 0
    doubled = serving.reconcile(table.read(spark).unionByName(table.read(spark).limit(2)), gold).collect()
    assert len(doubled) == 2 and all(r.in_table == 2 and r.in_gold == 1 for r in doubled)


def test_publish_refuses_sums_beyond_32_bits(spark, sf_small, scratch):
    import pytest

    gold = CallTables(spark, sf_small).gold()
    table = serving.ParquetTable(f"{scratch}/t")
    serving.publish(gold, table)
    before = Counter(rows_of(table.read(spark)))
    too_big = gold.limit(1).withColumn("TMO", F.lit(3_000_000_000).cast("long"))
    with pytest.raises(Exception, match="32-bit"):
        serving.publish(gold.unionByName(too_big), table)
    assert Counter(rows_of(table.read(spark))) == before


def test_month_range_for_deletes_by_month():
    assert serving.month_range("202312") == ("2023-12-01", "2024-01-01")
    assert serving.month_range("202402") == ("2024-02-01", "2024-03-01")
