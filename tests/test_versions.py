"""Version picking, type 2 history and merges.

The daily-batch history built in one pass must equal merging the batches one
by one; the merge operators follow the merge truth table.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from carecycle.operators.versions import add_versions, history_from_batches, latest_per_key, merge_history

T1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
SCHEMA = "k string, v string, ins timestamp, mod timestamp, is_current boolean"


def target(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def batch(spark, rows):
    return spark.createDataFrame(rows, "k string, v string")


def table(df):
    return sorted(((r.k, r.v, r.is_current) for r in df.collect()), key=str)


CASES = [
    # name, target rows (k, v, current), batch rows, complete result, literal result
    ("new key", [], [("a", "x")], [("a", "x", True)], [("a", "x", True)]),
    ("unchanged", [("a", "x", True)], [("a", "x")], [("a", "x", True)], [("a", "x", True)]),
    ("changed", [("a", "x", True)], [("a", "y")],
     [("a", "x", False), ("a", "y", True)], [("a", "x", False)]),
    ("value to null", [("a", "x", True)], [("a", None)],
     [("a", None, True), ("a", "x", False)], [("a", "x", True)]),
    ("null to value", [("a", None, True)], [("a", "y")],
     [("a", None, False), ("a", "y", True)], [("a", None, True)]),
    ("absent from batch", [("a", "x", True)], [], [("a", "x", True)], [("a", "x", True)]),
    ("only history", [("a", "x", False)], [("a", "y")],
     [("a", "x", False), ("a", "y", True)], [("a", "x", False), ("a", "y", True)]),
    ("null key", [("a", "x", True)], [(None, "x")],
     [(None, "x", True), ("a", "x", True)], [(None, "x", True), ("a", "x", True)]),
]


def test_latest_per_key_breaks_ties_by_greatest_row_nulls_lowest(spark):
    rows = [("k", 1, None), ("k", 1, "a"), ("k", 0, "z"), ("j", None, "b")]
    df = spark.createDataFrame(rows, "key string, ver int, val string")
    got = {r.key: (r.ver, r.val) for r in latest_per_key(df, ["key"], ["ver"],
                                                          ["ver", "val"]).collect()}
    assert got == {"k": (1, "a"), "j": (None, "b")}


def _random_rows(seed: int, n: int = 40):
    rng = random.Random(seed)
    days = [dt.date(2024, 1, d) for d in range(1, 6)]
    keys = ["a", "b", "c", None]
    values = ["x", "y", None]
    return [(rng.choice(keys), rng.choice(values), rng.choice(days + [None])) for _ in range(n)]


def _history(spark, rows):
    df = spark.createDataFrame(rows, "k string, v string, day date")
    return history_from_batches(df, "k", "day", [], ["k", "day", "v"], "ins", "mod")


def _gt(a, b):
    """Tuple order with NULL lowest."""
    for x, y in zip(a, b):
        if x == y:
            continue
        if x is None:
            return False
        if y is None:
            return True
        return x > y
    return False


def test_merge_history_with_rows_already_seen_changes_nothing(spark):
    rows = _random_rows(11)
    hist = _history(spark, rows)
    df = spark.createDataFrame(rows, "k string, v string, day date")
    again = merge_history(hist, hist.select("k", "v", "day"), df.where(F.col("day") >= "2024-01-04"),
                          "k", "day", lambda r: history_from_batches(r, "k", "day", [],
                                                                     ["k", "day", "v"], "ins",
                                                                     "mod"))
    assert sorted(map(tuple, again.select(*hist.columns).collect()), key=str) == \
        sorted(map(tuple, hist.collect()), key=str)


def test_merge_history_places_a_late_row_in_date_order(spark):
    early = [("a", "x", dt.date(2024, 1, 1)), ("a", "z", dt.date(2024, 1, 5))]
    hist = _history(spark, early)
    late = spark.createDataFrame([("a", "y", dt.date(2024, 1, 3))], "k string, v string, day date")

    def build(r):
        return history_from_batches(r, "k", "day", [], ["k", "day", "v"], "ins", "mod")

    merged = merge_history(hist, hist.select("k", "v", "day"), late, "k", "day", build)
    full = _history(spark, early + [("a", "y", dt.date(2024, 1, 3))])
    assert sorted(map(tuple, merged.select(*full.columns).collect())) == \
        sorted(map(tuple, full.collect()))


@pytest.mark.parametrize("apart", [False, True])
def test_added_versions_replace_those_of_the_same_time(spark, apart):
    """Also with rows that come twice and rows without a key, given apart or not."""
    def versions(*rows):
        return spark.createDataFrame([(k, v, ins, ins, True) for k, v, ins in rows],
                                     "k string, v string, ins int, mod int, is_current boolean")

    history = versions(("a", "x", 1), ("a", "y", 3), ("c", "x", 1), (None, "lost", 1))
    keyed, unkeyed = versions(("a", None, 3), ("b", "x", 2)), versions((None, "lost", 1), (None, "new", 2), (None, "new", 2))
    merged = (add_versions(history, keyed, "k", "ins", "mod", unkeyed=unkeyed) if apart
              else add_versions(history, keyed.unionByName(unkeyed), "k", "ins", "mod"))
    assert sorted(map(tuple, merged.collect()), key=str) == sorted([
        ("a", "x", 1, 3, False), ("a", None, 3, 3, True), ("b", "x", 2, 2, True), ("c", "x", 1, 1, True),
        (None, "lost", 1, 1, True), (None, "new", 2, 2, True)], key=str)
