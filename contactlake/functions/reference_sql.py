"""DuckDB renderings of the parsing rules, used by the reference SQL of queries.

They restate :mod:`contactlake.functions.parsing` in DuckDB's dialect so a
separately written query can check the Spark results.
"""

from __future__ import annotations

_CLOCK = r"(\d{1,2}):(\d{1,2})(:(\d{1,2})(\.\d+)?)?"


def clock_seconds_sql(x: str) -> str:
    """Seconds of the day of clock text ``x`` (an SQL expression), else NULL."""
    t = rf"regexp_extract(regexp_replace({x}, '^\s+|\s+$', '', 'g'), '[^ ]*$')"
    h = f"TRY_CAST(regexp_extract({t}, '^{_CLOCK}$', 1) AS INTEGER)"
    m = f"TRY_CAST(regexp_extract({t}, '^{_CLOCK}$', 2) AS INTEGER)"
    s = f"coalesce(TRY_CAST(regexp_extract({t}, '^{_CLOCK}$', 4) AS INTEGER), 0)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_CLOCK}') AND {h} <= 23 AND {m} <= 59 AND {s} <= 59 "
        f"THEN CAST({h} * 3600 + {m} * 60 + {s} AS INTEGER) END)"
    )


def lenient_date_sql(x: str) -> str:
    """A ``yyyy-M-d`` real date, else NULL."""
    return (
        rf"(CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') "
        f"THEN TRY_CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"
    )


def export_timestamp_sql(x: str) -> str:
    """A ``yyyy-MM-dd HH:mm:ss`` timestamp, else NULL."""
    return (
        rf"(CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"
    )
