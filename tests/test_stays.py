"""Inpatient stays and ward census with expected rows written by hand (made-up messages)."""

from __future__ import annotations

import datetime as dt
from datetime import date, timezone

from carecycle.plans import stays
from tables import write_tables


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def message(number, encounter, kind, when, ward=None, patient="P1", received=None, source="hos-a"):
    return {"MessageID": f"M{number}", "EncounterID": encounter, "PatientID": patient, "EventType": kind,
            "EventTime": when and at(when), "DepartmentID": ward, "ReceivedTime": at(received or "2025-01-01"),
            "datasource": source}


def found(rows) -> dict:
    return {r.EncounterID: r for r in rows.collect()}


def test_corrections_and_order_of_arrival(spark, tmp_path):
    rows = [message(2, "E1", " DISCHARGE ", "2024-03-03T01:00"), message(1, "E1", "Admit", "2024-03-01T23:00"),
            message(2, "E1", "Discharge", "2024-03-04T01:00", received="2025-01-02"),   # corrected: a day later
            message(3, "E2", "Admit", "2024-03-10T08:00"), message(4, "E2", "Discharge", "2024-03-11T08:00"),
            message(4, "E2", "Cancelled", "2024-03-11T08:00", received="2025-01-02"),   # still there
            message(5, "E3", "Admit", "2024-05-01T08:00", patient=None), message(6, "E3", "Discharge", "2024-04-30T08:00"),
            message(7, "E4", "Transfer", "2024-05-01T08:00"), message(8, None, "Admit", "2024-05-01T08:00"),
            message(9, "E5", "Admit", None), message(1, "E1", "Admit", "2024-03-01T23:00")]
    got = found(stays.inpatient_stays(spark, write_tables(spark, tmp_path, {"adt_messages": rows})))
    assert set(got) == {"E1-hos-a", "E2-hos-a", "E3-hos-a"}
    assert [(got[f"{e}-hos-a"].length_of_stay, got[f"{e}-hos-a"].readmitted) for e in ("E1", "E2", "E3")] == [
        (3, False), (None, True), (None, False)]


def test_readmission_window(spark, tmp_path):
    def stay(n, begin, end, **who):
        return [message(f"{n}a", f"E{n}", "Admit", begin, **who), message(f"{n}d", f"E{n}", "Discharge", end, **who)]

    rows = [*stay(1, "2024-01-01T10:00", "2024-01-02T10:00"),
            *stay(2, "2024-02-01T10:00", "2024-02-01T10:00"),    # exactly 30 days later, left at once
            *stay(3, "2024-03-02T10:00:01", "2024-03-05T10:00"),  # a second too late
            *stay(4, "2024-03-04T10:00", "2024-03-06T10:00"),    # the other stay had not ended
            *stay(5, "2024-01-03T10:00", "2024-01-04T10:00", source="hos-b"),
            *stay(6, "2024-01-03T10:00", "2024-01-04T10:00", patient=None),
            *stay(7, "2024-01-05T10:00", "2024-01-06T10:00", patient=None)]
    got = found(stays.inpatient_stays(spark, write_tables(spark, tmp_path, {"adt_messages": rows})))
    assert {k for k, r in got.items() if r.readmitted} == {"E2-hos-a"}


def test_census_counts_midnights(spark, tmp_path):
    rows = [message(1, "E1", "Admit", "2023-12-20T10:00", "A"), message(2, "E1", "Transfer", "2024-01-03T00:00", "B"),
            message(3, "E1", "Discharge", "2024-01-05T00:00"),               # gone at that midnight
            message(4, "E2", "Admit", "2024-01-02T09:00", "A", "P2"), message(5, "E2", "Transfer", "2024-01-02T09:00", None, "P2"),
            message(6, "E2", "Transfer", "2024-01-04T12:00", "A", "P2"),     # never discharged: seen last here
            message(7, "E3", "Admit", "2024-01-02T09:00", "A", "P3"), message(8, "E3", "Discharge", "2024-01-02T20:00", None, "P3"),
            message(9, "E4", "Admit", "2024-01-02T12:00", "B", "P4"), message(10, "E4", "Discharge", "2024-02-09T20:00", None, "P4")]
    root = write_tables(spark, tmp_path, {"adt_messages": rows})
    got = {(r.DepartmentID, r.day.day): r.patients
           for r in stays.daily_ward_census(spark, root, date(2024, 1, 1), date(2024, 1, 5)).collect()}
    assert got == {("A", 1): 1, ("B", 2): 2, (None, 2): 1, ("B", 3): 2, (None, 3): 1, ("B", 4): 1, ("B", 5): 1}


def test_no_messages(spark, tmp_path):
    root = write_tables(spark, tmp_path, {"adt_messages": []})
    assert stays.inpatient_stays(spark, root).count() == stays.daily_ward_census(spark, root).count() == 0
