"""Clock and date parsing against a plain-Python statement of the same rules, on generated texts."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contactlake.functions.parsing import clock_seconds, lenient_date

_CLOCK = re.compile(r"(\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?")


def clock_reference(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v").split(" ")[-1]
    m = _CLOCK.fullmatch(t)
    if not m or not t.isascii():
        return None
    h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0)
    if h > 23 or mi > 59 or s > 59:
        return None
    return h * 3600 + mi * 60 + s


def date_reference(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", text) or not text.isascii():
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


part = st.integers(min_value=0, max_value=99).map(str) | st.integers(min_value=0, max_value=9).map(lambda i: f"0{i}")
clock_texts = st.one_of(
    st.none(),
    st.builds(lambda h, m, s: f"{h}:{m}:{s}", part, part, part),
    st.builds(lambda h, m: f"{h}:{m}", part, part),
    st.builds(lambda h, m, s, f: f"{h}:{m}:{s}.{f}", part, part, part, st.integers(0, 999)),
    st.builds(lambda d, h, m, s: f"{d} {h}:{m}:{s}", st.sampled_from(["2024-01-05", "x", ""]), part, part, part),
    st.builds(lambda pad, c: f"{pad}{c}{pad}", st.sampled_from([" ", "  ", "\t"]), st.sampled_from(["10:00:00", "7:5"])),
    st.text(alphabet="0123456789:.- ", max_size=10),
)
date_texts = st.one_of(
    st.none(),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1990, 2030), st.integers(1, 12), st.integers(1, 31)),
    st.text(alphabet="0123456789-/ ", max_size=12),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(clock_texts, min_size=50, max_size=200), st.lists(date_texts, min_size=50, max_size=200))
def test_parsing_matches_reference(spark, clocks, dates):
    got = [r[0] for r in spark.createDataFrame([(c,) for c in clocks], "t string").select(clock_seconds("t")).collect()]
    assert got == [clock_reference(c) for c in clocks]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in dates], "t string").select(lenient_date("t")).collect()]
    assert got == [date_reference(d) for d in dates]
