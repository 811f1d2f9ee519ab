"""Removes the values that tell who called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactlake.operators.repairs import is_slid
from contactlake.schema import CALLER_IDENTITY_COLUMNS

# The agent's notes may name the caller, too.
PERSONAL_COLUMNS = CALLER_IDENTITY_COLUMNS + ("observaciones",)
# In a line that slid one column right, these hold the mobile number and the e-mail.
PERSONAL_IF_SLID = ("operador", "sam_id")


def without_personal_values(calls: DataFrame, covered: Column) -> DataFrame:
    """``calls`` with personal values NULL in the rows that ``covered`` picks; all others stay as they are."""
    removed = {c: covered for c in PERSONAL_COLUMNS} | {c: covered & is_slid() for c in PERSONAL_IF_SLID}
    return calls.withColumns({c: F.when(~gone, F.col(c)) for c, gone in removed.items()})


def _retention_sql(before: str = "2024-01-01 00:00:00") -> str:
    from contactlake.functions.reference_sql import lenient_date_sql
    from contactlake.schema import BRONZE_COLUMNS
    from contactlake.sources.landing import LOADED_ROWS_SQL_CTE

    old = f"delivery_id IN (SELECT delivery_id FROM deliveries WHERE arrived_at < TIMESTAMP '{before}')"
    slid = f"{lenient_date_sql('hora_cola')} IS NOT NULL"
    gone = {c: old for c in PERSONAL_COLUMNS} | {c: f"{old} AND {slid}" for c in PERSONAL_IF_SLID}
    columns = ", ".join(f"CASE WHEN {gone[c]} THEN NULL ELSE {c} END AS {c}" if c in gone else c for c in BRONZE_COLUMNS)
    return f"WITH {LOADED_ROWS_SQL_CTE} SELECT {columns} FROM loaded"


# Reference SQL (DuckDB): Bronze without personal values of deliveries before 2024.
PERSONAL_DATA_RETENTION_SQL = _retention_sql()
