"""Later runs on tables that hold history, and runs that stop and start again."""

from __future__ import annotations

import pytest

from carecycle.plans import incremental, refresh
from tables import day, txn, write_tables


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_report_of_a_later_run(spark, tmp_path):
    """Made-up lines: one stays, one gets a second version, one is new, two without ID or date."""
    early, late = day("2024-03-01"), day("2024-06-01")
    root = write_tables(spark, tmp_path, {
        "billing_transactions": [txn("T1", 10.0, early), txn("T2", 20.0, early), txn("T2", 25.0, early, modified=late),
                                 txn("T3", 30.0, late), txn(None, 40.0, late), txn("T4", 50.0, late, modified=None)],
        "patients_hosa": [], "patients_hosb": [], "encounters": [], "claims": [], "npi_responses": []})
    got = {r[0]: tuple(r)[1:] for r in incremental.incremental_refresh(spark, root).collect()}
    assert got.pop("transactions") == (2, 3, 1, 1, 4)
    assert got == {name: (0, 0, 0, 0, 0) for name in ("patients", "encounters", "claims", "npi")}


class Stopped(Exception):
    pass
