"""Extraction runs: watermarks, audit log order, archive and full reloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carecycle.plans import ingestion
from carecycle.sources import ingest, landing
from carecycle.sources.storage import TableStore
from conftest import data_dir
from tables import day, txn, write_tables

CONFIG = [{"database": "db", "datasource": "hos-a", "tablename": "dbo.transactions",
           "loadtype": "Incremental", "watermark": "ModifiedDate", "is_active": 1,
           "targetpath": "hospital_a"},
          {"database": "db", "datasource": "hos-a", "tablename": "dbo.departments",
           "loadtype": "Full", "watermark": None, "is_active": 1, "targetpath": "hospital_a"},
          {"database": "db", "datasource": "hos-b", "tablename": "dbo.departments",
           "loadtype": "Full", "watermark": None, "is_active": 0, "targetpath": "hospital_b"}]


def _folder(spark, tmp_path, logs):
    rows = [txn("T1", 1.0, day("2024-11-20"), modified=day("2024-11-20")),
            txn("T2", 1.0, day("2024-11-21"), modified=day("2024-11-21")),
            txn("T3", 1.0, day("2024-11-22"), modified=day("2024-11-22")),
            txn("T4", 1.0, day("2024-11-22"), modified=None),
            txn("T5", 1.0, day("2024-11-22"), source="hos-b")]
    depts = [{"DeptID": "DEPT001", "Name": "Cardiology", "datasource": "hos-a"},
             {"DeptID": "DEPT001", "Name": "Cardiology", "datasource": "hos-b"}]
    return write_tables(spark, tmp_path / "src", {"billing_transactions": rows,
                                                  "departments": depts,
                                                  "load_config": CONFIG, "load_logs": logs})


def test_watermark_is_the_date_of_the_last_load_inclusive(spark, tmp_path):
    # Last load 2024-11-21 20:54: rows from 2024-11-21 00:00 on are copied again.
    logs = [{"data_source": "hos-a", "tablename": "dbo.transactions", "numberofrowscopied": 1,
             "watermarkcolumnname": "ModifiedDate",
             "loaddate": dt.datetime(2024, 11, 21, 20, 54, tzinfo=dt.timezone.utc)}]
    root = _folder(spark, tmp_path, logs)
    store = TableStore(spark, str(tmp_path / "store"))
    audit = {(r.data_source, r.tablename): r
             for r in ingestion.emr_ingest_run(spark, root, store=store).collect()}
    assert set(audit) == {("hos-a", "dbo.transactions"), ("hos-a", "dbo.departments")}
    assert audit[("hos-a", "dbo.transactions")].numberofrowscopied == 2
    assert audit[("hos-a", "dbo.departments")].numberofrowscopied == 1
    assert audit[("hos-a", "dbo.departments")].watermarkcolumnname == ""
    bronze = store.read("bronze", "hospital_a/transactions")
    assert sorted(r.TransactionID for r in bronze.collect()) == ["T2", "T3"]
    assert {r.datasource for r in bronze.collect()} == {"hos-a"}


def test_second_run_archives_and_copies_from_the_new_watermark(spark, tmp_path):
    root = _folder(spark, tmp_path, [])
    store = TableStore(spark, str(tmp_path / "store"))
    first = ingestion.emr_ingest_run(spark, root, run_ts="2024-11-22T10:00:00+00:00",
                                     store=store)
    assert {r.tablename: r.numberofrowscopied for r in first.collect()}["dbo.transactions"] == 3
    second = ingestion.emr_ingest_run(spark, root, run_ts="2024-11-23T10:00:00+00:00",
                                      store=store)
    assert {r.tablename: r.numberofrowscopied for r in second.collect()}["dbo.transactions"] == 1
    archived = store.read("bronze", "hospital_a/archive/2024/11/23/transactions")
    assert archived.count() == 3
    log = store.read("audit", "load_logs")
    assert log.where(F.col("tablename") == "dbo.transactions").count() == 2


def test_two_runs_on_one_day_leave_two_readable_archives(spark, tmp_path):
    root = _folder(spark, tmp_path, [])
    store = TableStore(spark, str(tmp_path / "store"))
    for hour in (8, 10, 12):
        ingestion.emr_ingest_run(spark, root, run_ts=f"2024-11-22T{hour:02}:00:00+00:00", store=store)
    # The first extract had three lines, the second the one modified on the day of the first load.
    assert store.read("bronze", "hospital_a/archive/2024/11/22/transactions").count() == 3 + 1


def test_full_reload_empties_the_log_and_loads_everything(spark, tmp_path):
    logs = [{"data_source": "hos-a", "tablename": "dbo.transactions", "numberofrowscopied": 1,
             "watermarkcolumnname": "ModifiedDate",
             "loaddate": dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)}]
    root = _folder(spark, tmp_path, logs)
    got = {r.tablename: r.numberofrowscopied
           for r in ingestion.emr_full_reload(spark, root).collect()}
    assert got == {"dbo.transactions": 3, "dbo.departments": 1}


def test_a_failed_write_appends_no_audit_row(spark, tmp_path):
    root = _folder(spark, tmp_path, [])
    store = TableStore(spark, str(tmp_path / "store"))
    config = spark.read.parquet(f"{root}/load_config.parquet")

    def broken_source(entry):
        raise RuntimeError("source unavailable")

    try:
        ingest.run_ingest(spark, config, broken_source, store, "2024-11-22")
    except RuntimeError:
        pass
    assert store.read("audit", "load_logs") is None


def test_csv_landing_reads_strings_by_header_and_keeps_the_path(spark, tmp_path):
    folder = tmp_path / "landing" / "hospital2"
    folder.mkdir(parents=True)
    cols = ["cpt_codes", "procedure_code_descriptions", "procedure_code_category",
            "code_status"]
    (folder / "a.csv").write_text(",".join(cols) + "\n10001,Panel,Medicine,Active\n")
    (folder / "b.csv").write_text(",".join(cols) + "\n0010002,Imaging,,active \n")
    got = landing.scan_landing_csv(spark, str(folder / "*.csv"), cols)
    rows = sorted((r.cpt_codes, r.procedure_code_category, r.code_status) for r in got.collect())
    assert rows == [("0010002", None, "active "), ("10001", "Medicine", "Active")]
    assert all("hospital2" in r.source_file for r in got.collect())


def test_csv_landing_never_binds_a_reordered_header_by_position(spark, tmp_path):
    import pytest
    folder = tmp_path / "reordered"
    folder.mkdir()
    cols = ["cpt_codes", "procedure_code_descriptions", "procedure_code_category",
            "code_status"]
    reordered = [cols[1], cols[0], cols[3], cols[2]]
    (folder / "b.csv").write_text(",".join(reordered) + "\nImaging,10002,Active,Radiology\n")
    with pytest.raises(Exception):
        landing.scan_landing_csv(spark, str(folder / "*.csv"), cols).collect()


def test_csv_landing_fails_on_a_mismatched_header(spark, tmp_path):
    import pytest
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "x.csv").write_text("code,description,category,status\n1,a,b,c\n")
    cols = ["cpt_codes", "procedure_code_descriptions", "procedure_code_category",
            "code_status"]
    with pytest.raises(Exception):
        landing.scan_landing_csv(spark, str(folder / "*.csv"), cols).collect()


def test_claim_landing_keeps_every_row_and_tags_by_path(spark, tmp_path):
    root = data_dir("odd")
    store = TableStore(spark, str(tmp_path / "store"))
    out = ingestion.claims_landing_to_bronze(spark, root, store=store)
    assert out.count() == spark.read.parquet(f"{root}/claims.parquet").count()
    assert "source_file" not in out.columns
