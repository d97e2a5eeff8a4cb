"""Month-end close and claim check with expected rows written by hand (made-up lines)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from carecycle.plans import closing
from carecycle.sources.storage import TableStore
from tables import day, txn, write_tables


def test_balances_roll_forward(spark, tmp_path):
    lines = [txn("T1", 100.0, day("2023-11-30"), 30.0, day("2024-02-29")), txn("T2", 50.0, day("2024-01-31")),
             txn("T3", -20.0, day("2024-03-01"), AmountType="Adjustment"), txn("T4", 7.0, None, 5.0, day("2024-01-05"), modified=day("2024-01-05")),
             txn("T5", 9.0, day("2024-04-01")), txn("T6", None, day("2024-03-02"), DeptID="DEPT002"),
             txn("T7", 9.0, day("2024-04-01"), DeptID="DEPT003")]
    names = [("DEPT001", "Surgery"), ("DEPT001", "surgery"), ("DEPT001", "surgery"), ("DEPT003", "Eyes")]
    root = write_tables(spark, tmp_path / "in", {"billing_transactions": lines, "departments": [
        {"DeptID": d, "Name": n, "datasource": "hos-a"} for d, n in names]})
    store = TableStore(spark, str(tmp_path / "out"))
    rows = closing.month_end_receivables(spark, root, day("2024-03-31"), 3, store).collect()
    got = {(r.FK_DeptID, r.month.month): (r.department, *(int(v) for v in tuple(r)[4:])) for r in rows}
    assert got == {
        ("DEPT001-hos-a", 1): ("surgery", 100, 50, 0, 5, 145), ("DEPT001-hos-a", 2): ("surgery", 145, 0, 0, 30, 115),
        ("DEPT001-hos-a", 3): ("surgery", 115, 0, -20, 0, 95), ("DEPT002-hos-a", 1): (None, 0, 0, 0, 0, 0),
        ("DEPT002-hos-a", 2): (None, 0, 0, 0, 0, 0), ("DEPT002-hos-a", 3): (None, 0, 0, 0, 0, 0)}
    assert store.read("gold", "fact_transactions").count() == 7
