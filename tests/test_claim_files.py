"""Claim files with their own headers, and later editions of the procedure-code list."""

from __future__ import annotations

import csv
from carecycle.plans.entities import CLAIM_COLUMNS
from carecycle.sources import landing
from carecycle.sources.storage import TableStore


def write_csv(path, columns, rows):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(columns)
        writer.writerows([[row.get(c, "") for c in columns] for row in rows])


def test_files_are_bound_by_name_or_rejected_alone(spark, tmp_path):
    odd = {"ClaimID": "C1", "PayorID": ' a,"b"\nc ', "ModifiedDate": "2024-01-02", "Copay": "5"}
    write_csv(tmp_path / "in" / "hospital1 %41.csv", CLAIM_COLUMNS, [odd, odd])
    write_csv(tmp_path / "in" / "hospital2.csv", [*CLAIM_COLUMNS[::-1], "Remark"],
              [odd | {"ClaimID": "C2", "ModifiedDate": "2024-03-01"}, {"ClaimID": "C3", "ModifiedDate": "2024-02-01"}])
    write_csv(tmp_path / "in" / "other.csv", [c for c in CLAIM_COLUMNS if c != "Copay"], [odd])
    write_csv(tmp_path / "in" / "hospital1_empty.csv", CLAIM_COLUMNS, [])
    store = TableStore(spark, str(tmp_path / "store"))
    report = {r.source_file.rsplit("/", 1)[-1]: tuple(r)[1:]
              for r in landing.take_in_claim_files(spark, str(tmp_path / "in"), store).collect()}
    assert report == {"hospital1%20%2541.csv": ("hosa", True, 2, 1, "2024-01-02"),
                      "hospital2.csv": ("hosb", True, 2, 2, "2024-03-01"),
                      "hospital1_empty.csv": ("hosa", True, 0, 0, None), "other.csv": (None, False, 0, 0, None)}
    claims = sorted(store.read("bronze", "claims").collect(), key=lambda r: r.ClaimID)
    assert [r.ClaimID for r in claims] == ["C1", "C1", "C2", "C3"]
    assert [r.PayorID for r in claims] == [odd["PayorID"]] * 3 + [None]
    assert [r.Copay for r in claims] == ["5", "5", "5", None]
    assert [r.missing for r in store.read("bronze", "rejected_claim_files").collect()] == [["Copay"]]
