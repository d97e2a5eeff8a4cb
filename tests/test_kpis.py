"""Receivables and coverage KPIs on hand-built lines with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carecycle.plans import kpis
from tables import day, txn, write_tables

AS_OF = dt.date(2024, 12, 31)


def test_age_buckets_at_their_boundaries(spark, tmp_path):
    ages = [30, 31, 60, 61, 90, 91]
    rows = [txn(f"T{a}", 100.0, AS_OF - dt.timedelta(days=a)) for a in ages]
    root = write_tables(spark, tmp_path, {"billing_transactions": rows})
    got = {r.age_bucket: r.lines for r in kpis.ar_aging(spark, root).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 1}


def test_expected_collection_uses_the_bucket_rate_and_none_over_90(spark, tmp_path):
    rows = [txn("A", 1000.0, day("2024-12-20")), txn("B", 1000.0, day("2024-08-01"))]
    root = write_tables(spark, tmp_path, {"billing_transactions": rows})
    got = {r.age_bucket: r.expected_collection for r in kpis.ar_aging(spark, root).collect()}
    assert got == {1: Decimal("930.00"), 4: None}


def test_share_over_90_worked_case(spark, tmp_path):
    # 1,000,000 open, of which 200,000 is more than 90 days old.
    rows = [txn("A", 800000.0, day("2024-12-01")), txn("B", 200000.0, day("2024-06-01"))]
    root = write_tables(spark, tmp_path, {"billing_transactions": rows})
    r = kpis.ar_over_90(spark, root).first()
    assert r.share_over_90 == 0.2 and r.over_90_balance == Decimal("200000.00")


def test_payment_after_as_of_leaves_the_balance_open(spark, tmp_path):
    rows = [txn("A", 100.0, day("2024-12-01"), paid=100.0, paid_date=day("2025-01-05")),
            txn("B", 100.0, day("2024-12-01"), paid=60.0, paid_date=day("2024-12-10"))]
    root = write_tables(spark, tmp_path, {"billing_transactions": rows})
    assert kpis.ar_over_90(spark, root).first().total_balance == Decimal("140.00")


def test_days_in_ar_worked_case(spark, tmp_path):
    # 1,000,000 charged in the last 100 days, 400,000 of it still open: 40 days.
    rows = [txn("A", 600000.0, day("2024-12-01"), paid=600000.0, paid_date=day("2024-12-15")),
            txn("B", 400000.0, day("2024-11-01"))]
    root = write_tables(spark, tmp_path, {"billing_transactions": rows})
    r = kpis.days_in_ar(spark, root).first()
    assert r.days_in_ar == 40.0 and r.above_target is False


def test_coverage_worked_case(spark, tmp_path):
    # Billed 20,000 and the insurer paid 15,000: co-pay, patient share 5,000.
    claim = {"ClaimID": "C1", "TransactionID": "T1", "PatientID": "P1",
             "ServiceDate": "2024-03-01", "ClaimDate": "2024-03-05", "ClaimAmount": "20000",
             "PaidAmount": "15000", "ClaimStatus": "Partially Paid", "PayorType": "Commercial",
             "InsertDate": "2024-03-05", "ModifiedDate": "2024-03-05",
             "source_file": "landing/claims/hospital1_claims_2024_03.csv"}
    root = write_tables(spark, tmp_path, {"claims": [claim]})
    r = kpis.patient_coverage(spark, root).first()
    assert r.coverage_class == "co-pay" and r.patient_share == Decimal("5000.00")


def test_a_later_version_replaces_the_line(spark, tmp_path):
    rows = [txn("A", 100.0, day("2024-12-01"), modified=day("2024-12-01")),
            txn("A", 100.0, day("2024-12-01"), paid=100.0, paid_date=day("2024-12-20"),
                modified=day("2024-12-21"))]
    root = write_tables(spark, tmp_path, {"billing_transactions": rows})
    assert kpis.ar_over_90(spark, root).first().total_balance == Decimal("0.00")
