"""Posting, denial reasons, filing times and the appeal model with expected rows written by hand (made-up claims)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carecycle.plans import remittances
from carecycle.sources.storage import TableStore
from tables import day, write_tables


def remit(claim, when, decision, billed, paid, adjustments=None, payer="P", source="hos-a", notice="R"):
    return {"RemitID": notice, "ClaimID": claim, "PayorID": payer, "RemitDate": day(when), "Decision": decision,
            "BilledAmount": billed, "PaidAmount": paid, "Adjustments": adjustments, "datasource": source}


def claim(number, paid="0", **fields):
    return {"ClaimID": number, "TransactionID": "T", "PatientID": "P1", "ServiceDate": "2024-01-01", "PaidAmount": paid,
            "ModifiedDate": "2024-01-02", "source_file": "/in/hospital1.csv"} | fields


def test_posting(spark, tmp_path):
    first = remit("C1", "2024-02-01", "Paid", 100.0, 80.0, [("K10", 5.0), (" p20", 15.0), None, ("P30", None)])
    rows = [first, first, remit("C1", "2024-03-01", "Reversed", -80.0, -80.0, []), remit("C1", "2024-03-02", "Paid", 70.004, 70.0),
            remit("C2", "2024-02-01", "Paid", 10.0, 9.0), remit("C3", "2024-02-01", "Paid", 9.0, 9.0),
            remit("C4", "2024-02-01", "Paid", 9.0, 9.0), remit("C1", "2024-02-01", "Paid", 9.0, 9.0, source="hos-b"),
            remit(None, "2024-02-01", "Paid", 7.0, 7.0), remit(None, "2024-02-01", "Paid", 7.0, 7.0)]
    root = write_tables(spark, tmp_path / "in", {"remittances": rows, "claims": [
        claim("C1", "70.00"), claim("C2", "9.00"), claim("C3", "8.99"), claim("C4", None)]})
    store = TableStore(spark, str(tmp_path / "out"))
    got = sorted(tuple(r) for r in remittances.remittance_posting(spark, root, store).collect())
    money = Decimal
    assert got == [
        ("C1", "hos-a", 3, money("70.00"), money("15.00"), money("70.00"), "posted"),
        ("C1", "hos-b", 1, money("9.00"), money("0.00"), None, "unknown_claim"),
        ("C2", "hos-a", 1, money("9.00"), money("0.00"), money("9.00"), "unbalanced"),
        ("C3", "hos-a", 1, money("9.00"), money("0.00"), money("8.99"), "amount_differs"),
        ("C4", "hos-a", 1, money("9.00"), money("0.00"), None, "amount_differs")]
    again = remittances.remittance_posting(spark, root, store)
    assert sorted(tuple(r) for r in again.collect()) == got
    assert [r.PaidAmount for r in store.read("silver", "unassigned_remittances").collect()] == [7.0]


def test_denial_reasons_and_what_was_won_back(spark, tmp_path):
    rows = [remit("C1", "2024-02-01", " DENIED", 100.0, 0.0, [("K10", 10.0), ("d20 ", 90.0)]),
            remit("C1", "2024-01-01", "Paid", 5.0, 5.0), remit("C1", "2024-02-01", "Paid", 5.0, 5.0),  # not later
            remit("C1", "2024-03-01", "Denied", 100.0, 0.0, [("D10", 100.0)]), remit("C1", "2024-04-01", "Paid", 60.0, 60.0),
            remit("C2", "2024-02-01", "Denied", 50.0, 0.0, [("D10", 50.0), ("D20", 50.0)]),              # the greater reason
            remit("C2", "2024-03-01", "Paid", 20.0, 20.0), remit("C2", "2024-04-01", "Reversed", -20.0, -20.0),
            remit("C3", "2024-02-01", "Denied", 0.0, 0.0), remit("C4", "2024-02-01", "Paid", 9.0, 9.0),
            remit(None, "2024-02-01", "Denied", 9.0, 0.0)]
    root = write_tables(spark, tmp_path, {"remittances": rows})
    got = sorted((tuple(r) for r in remittances.denial_root_causes(spark, root).collect()), key=str)
    assert got == [("hos-a", "P", "D20", 2, Decimal("150.00"), 1, Decimal("60.00"), 0.4),
                   ("hos-a", "P", None, 1, Decimal("0.00"), 0, Decimal("0.00"), None)]


def test_filing_time_starts_when_care_ends(spark, tmp_path):
    def message(number, encounter, kind, when):
        return {"MessageID": number, "EncounterID": encounter, "EventType": kind, "EventTime": dt.datetime.fromisoformat(when),
                "ReceivedTime": dt.datetime(2024, 1, 1), "datasource": "hos-a"}

    filed = {"PayorID": "P", "ClaimAmount": "10.00", "ClaimStatus": " Denied "}
    claims = [claim("C1", EncounterID="E1", ClaimDate="2024-04-10", **filed),     # 90 days after discharge
              claim("C2", EncounterID="E2", ClaimDate="2024-04-10", **filed),     # 100 days after service
              claim("C3", EncounterID="E3", ClaimDate="2024-04-01", **filed),     # not discharged: 91 days after service
              claim("C4", ClaimDate="2023-12-31", **filed), claim("C5", ClaimDate=None, **filed)]
    root = write_tables(spark, tmp_path, {"claims": claims, "adt_messages": [
        message("1", "E1", "Admit", "2024-01-01T08:00"), message("2", "E1", "Discharge", "2024-01-11T08:00"),
        message("3", "E3", "Admit", "2024-01-01T08:00")]})
    got = [tuple(r) for r in remittances.timely_filing_by_payer(spark, root).collect()]
    assert got == [("hos-a", "P", 4, 70.0, 2, Decimal("20.00"), 2)]
