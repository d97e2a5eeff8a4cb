"""Billing work lists, research extract, master index and forecast with expected rows written by hand (made-up records)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from carecycle.plans import forecast, identity, research
from carecycle.sources.storage import TableStore
from conftest import data_dir
from tables import day, txn, write_tables

JAN, JUNE = day("2024-01-01"), day("2024-06-30")


def person(key, **fields):
    row = {"PatientID": key, "FirstName": "Ana", "LastName": "Ng", "DOB": day("1980-05-02"), "Gender": " Female ",
           "ModifiedDate": dt.datetime(2024, 1, 1)}
    return row | fields


def test_master_record_takes_each_field_from_the_newest_that_has_it(spark, tmp_path):
    later, latest = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    b_names = {"PatientID": "ID", "FirstName": "F_Name", "LastName": "L_Name", "MiddleName": "M_Name",
               "ModifiedDate": "Updated_Date"}
    second = person("9", SSN="111", FirstName="ANA", MiddleName="  ", Address="", ModifiedDate=latest, DOB=day("1980-02-05"))
    root = write_tables(spark, tmp_path, {
        "patients_hosa": [person("1", SSN="111", MiddleName="Q", Address="old"),
                          person("2", SSN="111", Address="new ", ModifiedDate=later), person("3", SSN="222")],
        "patients_hosb": [{b_names.get(k, k): v for k, v in second.items()}]})
    store = TableStore(spark, str(tmp_path / "store"))
    got = {r.person_id: r for r in identity.patient_master_index(spark, root, store).collect()}
    assert {k: r.patient_keys for k, r in got.items()} == {"1-hos-a": ["1-hos-a", "2-hos-a", "9-hos-b"], "3-hos-a": ["3-hos-a"]}
    one = got["1-hos-a"]
    assert (one.FirstName, one.MiddleName, one.Address, one.DOB, one.needs_review) == (
        "ANA", "Q", "new ", day("1980-02-05"), True)
    assert not got["3-hos-a"].needs_review
    assert store.read("gold", "patient_persons").count() == 4


def test_research_extract_names_nobody(spark, tmp_path):
    root = write_tables(spark, tmp_path, {
        "billing_transactions": [txn("T1", 10.0, day("2024-05-01")), txn("T2", 10.0, day("2024-05-02")),
                                 txn("T3", 10.0, day("2075-01-01")), txn("T4", 10.0, day("1970-01-01")),
                                 txn("T5", 10.0, JAN, PatientID="P2")],
        "patients_hosa": [person("P1")], "patients_hosb": []})

    def extract(secret):
        rows = research.deidentified_research_extract(spark, root, secret).collect()
        return sorted((r.patient_pseudonym, r.service_year, r.age or -1, r.gender or "") for r in rows)

    one, again, other = extract(b"made up"), extract(b"made up"), extract(b"another")
    assert one == again and not {r[0] for r in one} & {r[0] for r in other}
    assert sorted(r[1:] for r in one) == [(1970, -1, "F"), (2024, -1, ""), (2024, 43, "F"), (2024, 44, "F"), (2075, 90, "F")]
    assert len({r[0] for r in one}) == 2


def test_forecast_follows_earlier_payments(spark, tmp_path):
    """Every month a line of 100 is paid 80 in the month after next; a hundredth is never paid."""
    lines = []
    for i in range(24):
        month, paid = (dt.date(2022 + m // 12, m % 12 + 1, 15) for m in (i + 6, i + 8))
        lines += [txn(f"T{i}", 99.0, month, 80.0, paid), txn(f"U{i}", 1.0, month)]
    root = write_tables(spark, tmp_path, {"billing_transactions": lines})
    got = {r.month: r.expected_amount for r in forecast.cash_receipts_forecast(spark, root).collect()}
    assert sorted(got) == [dt.date(2024, m, 1) for m in range(7, 13)]
    assert got[dt.date(2024, 7, 1)] == pytest.approx(80, rel=0.05) and got[dt.date(2024, 8, 1)] == pytest.approx(80, rel=0.05)
    assert got[dt.date(2024, 9, 1)] == pytest.approx(0, abs=1)


def test_every_published_patient_is_one_person(spark):
    root = data_dir("odd")
    keys = [k for r in identity.patient_master_index(spark, root).collect() for k in r.patient_keys]
    assert sorted(keys) == sorted(r.PatientKey for r in identity.published_patients(spark, root).collect())
