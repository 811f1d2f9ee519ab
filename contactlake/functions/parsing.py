"""Column expressions that read the export's dirty text into typed values.

Every function here is a plain Catalyst expression (regex tests and
``try_cast``), so parsing stays inside whole-stage code generation and a bad
value gives NULL instead of failing the task under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# H:m or H:m:s, 1-2 digits each, seconds optionally followed by a fraction.
CLOCK_PATTERN = r"^(\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?\z"
# What ``\s`` matches.
WHITE_SPACE = " \t\n\x0b\f\r"
# yyyy-M-d with a 1-2 digit month and day.
DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}\z"
# yyyy-MM-dd HH:mm:ss exactly.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
INTEGER_PATTERN = r"^[+-]?\d+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_text(c: Column | str) -> Column:
    """The time part of a clock text: trimmed, and after the last space."""
    return F.substring_index(F.btrim(_col(c), F.lit(WHITE_SPACE)), " ", -1)


def _seconds_from(t: Column) -> Column:
    """Seconds of an already trimmed clock text ``t`` (see :func:`clock_seconds`)."""
    moment = F.concat(F.lit("1970-01-01 "), t).try_cast("timestamp_ntz")
    return F.when(t.rlike(CLOCK_PATTERN), F.unix_timestamp(moment)).cast("int")


def clock_seconds(c: Column | str) -> Column:
    """Whole seconds of the day (0-86399) of a clock or duration text.

    ``H:m`` or ``H:m:s``, each part one or two digits, an optional fraction
    of a second dropped, a leading date ignored. Out-of-range parts
    (``24:00:00``, ``00:61:00``), bare numbers, ``-`` and ``''`` give NULL,
    as does NULL. A text ``mm:ss`` reads as hours and minutes.
    """
    return _seconds_from(clock_text(c))


def with_clock_seconds(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Adds ``{name: seconds of column}`` for several clock columns at once.

    The trimmed texts are computed in a projection of their own, which the
    optimiser keeps because each is read twice. Few and short expressions also
    keep the generated code of a whole Silver row small enough to be compiled.
    """
    trimmed = df.select("*", *[clock_text(c).alias(f"_clock_{n}") for n, c in columns.items()])
    return trimmed.select(*df.columns, *[_seconds_from(F.col(f"_clock_{n}")).alias(n) for n in columns])


def lenient_date(c: Column | str) -> Column:
    """A ``yyyy-M-d`` text that is a real calendar date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN) & (c >= "0001"), c.try_cast("date"))


def export_timestamp(c: Column | str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text as a timestamp without time zone, else NULL."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def int32(c: Column | str) -> Column:
    """An integer text within the 32-bit range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def empty_as_null(c: Column | str) -> Column:
    """``''`` read as a missing value, as an empty CSV field is."""
    c = _col(c)
    return F.when(c != "", c)
