"""Gold: the eight measures summed over the fourteen reporting keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactlake.schema import GOLD_COLUMNS, GOLD_KEYS, MEASURES


def gold_summary(silver: DataFrame) -> DataFrame:
    """Sums per reporting key; NULL keys form groups of their own.

    A hash aggregate with map-side partial sums: a hot key (a shared agent
    login) is combined inside each task before the shuffle, so no task sees
    more than its partitions' partial rows. Sums of 32-bit measures widen to
    bigint; ``Wra_Aten`` is NULL only when the whole group's totals are.
    """
    return silver.groupBy(*GOLD_KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES]).select(*GOLD_COLUMNS)


def row_count(table: DataFrame) -> DataFrame:
    """One row, ``rows``: the number of rows, repeats counted."""
    return table.agg(F.count(F.lit(1)).alias("rows"))


def preview(table: DataFrame, n: int = 100) -> DataFrame:
    """Up to ``n`` whole rows, in no set order."""
    return table.limit(n)


def _gold_sql() -> str:
    from contactlake.operators.enrich import SILVER_SQL_CTE

    keys = ", ".join(GOLD_KEYS)
    sums = ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in MEASURES)
    return f"WITH {SILVER_SQL_CTE}, gold AS (SELECT {keys}, {sums} FROM silver GROUP BY ALL) SELECT * FROM gold"


# Reference SQL (DuckDB) for Gold; also a WITH-list ending in ``gold`` via GOLD_SQL_CTE.
GOLD_SQL = _gold_sql()
GOLD_SQL_CTE = GOLD_SQL[len("WITH ") : GOLD_SQL.rindex(" SELECT * FROM gold")]
