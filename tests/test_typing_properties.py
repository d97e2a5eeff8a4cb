"""Typing of landed claim text agrees with a plain-Python reading of the rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carecycle.functions import columns as C

_MONEY = re.compile(r"-?[0-9]+(\.[0-9]+)?")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def expected_money(s):
    if s is None or not _MONEY.fullmatch(s):
        return None
    return Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def expected_date(s):
    if s is None or not _DATE.fullmatch(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


money_text = st.one_of(
    st.none(),
    st.decimals(min_value=-10**9, max_value=10**9, allow_nan=False, allow_infinity=False,
                places=3).map(str),
    st.integers(-10**6, 10**6).map(str),
    st.sampled_from(["$12.50", "n/a", "", " 1.00", "1.", ".5", "1,000.00", "--1", "1e3"]),
    st.text(alphabet="0123456789.-$ ", max_size=8),
)
date_text = st.one_of(
    st.none(),
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(str),
    st.tuples(st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"),
    st.sampled_from(["02/09/2023", "2024-2-3", "2024-02-30", "20240101", "2024-01-01 "]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(money_text, min_size=1, max_size=200))
def test_money_text_matches_plain_decimal_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(C.money_text("s")).collect()]
    assert got == [expected_money(v) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(date_text, min_size=1, max_size=200))
def test_date_text_matches_iso_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(C.date_text("s")).collect()]
    assert got == [expected_date(v) for v in values]
