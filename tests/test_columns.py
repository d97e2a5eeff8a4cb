"""Column helpers: typing of landed text, keys, hospital tags and UTC dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carecycle.functions import columns as C
from carecycle.plans import entities as E


def test_date_text_accepts_only_valid_iso_dates(spark):
    rows = [("2024-02-29",), ("2024-02-30",), ("02/09/2023",), ("2024-2-3",), (None,),
            ("",), (" 2024-01-01",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(C.date_text("s")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_money_text_accepts_plain_decimals_rounding_half_up(spark):
    rows = [("12.345",), ("-0.005",), ("$136.74",), ("n/a",), ("7",), (None,), ("1.2.3",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(C.money_text("s")).collect()]
    assert got == [Decimal("12.35"), Decimal("-0.01"), None, None, Decimal("7.00"), None, None]


def test_source_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("P1", "hos-a"), (None, "hos-a"), ("P2", None)],
                               "id string, datasource string")
    assert [r[0] for r in df.select(C.source_key("id")).collect()] == ["P1-hos-a", None, None]


def test_provider_key_prefixes_by_hospital_and_unknown_is_null(spark):
    df = spark.createDataFrame([("PROV0001", "hos-a"), ("PROV0001", "hos-b"),
                                ("PROV0001", "hos-c")], "id string, datasource string")
    got = [r[0] for r in df.select(C.provider_key("id")).collect()]
    assert got == ["H1-PROV0001", "H2-PROV0001", None]


def test_claim_path_tag_first_match_wins_and_is_case_sensitive(spark):
    paths = [("landing/hospital1_claims.csv",), ("landing/hospital2_claims.csv",),
             ("landing/hospital1/hospital2.csv",), ("landing/HOSPITAL1.csv",),
             ("landing/hospital_x.csv",)]
    df = spark.createDataFrame(paths, "p string")
    got = [r[0] for r in df.select(E.path_tag(F.col("p"))).collect()]
    assert got == ["hosa", "hosb", "hosa", None, None]


def test_batch_times_do_not_depend_on_the_session_time_zone(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        day = df.select(C.utc_date("t").alias("d")).first()["d"]
        run = df.select(C.next_midnight(C.utc_date("t")).cast("long").alias("r")).first()["r"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert day == dt.date(2024, 3, 1)
    assert run == int(dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc).timestamp())


def test_patient_quarantine_rules(spark):
    # Made-up patient rows covering each rule.
    rows = [("P1", "Ann", dt.date(1990, 1, 1)), ("P2", None, dt.date(1990, 1, 1)),
            ("P3", "null", dt.date(1990, 1, 1)), ("P4", "NULL", dt.date(1990, 1, 1)),
            ("P5", "", dt.date(1990, 1, 1)), ("P6", "Bo", None), (None, "Cy", dt.date(1990, 1, 1))]
    df = spark.createDataFrame(rows, "PatientID string, FirstName string, DOB date")
    got = [r[0] for r in df.select(E.patient_quarantine()).collect()]
    assert got == [False, True, True, True, False, True, True]


def test_amounts_too_large_for_money_are_null_and_stop_nothing(spark):
    row = spark.sql("SELECT '99999999999999999999' AS t, 1e30D AS d, '0.00499999999995' AS small, '1.5\n' AS line"
                    ).select(C.money_text("t"), C.money("d"), C.money_text("small"), C.money_text("line")).first()
    assert (row[0], row[1], row[3]) == (None, None, None) and str(row[2]) == "0.00"
