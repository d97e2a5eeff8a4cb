"""Streaming jobs: restarting over newly landed files loses and repeats nothing."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carecycle.sources.storage import TableStore
from carecycle.streaming import jobs
from conftest import data_dir
from tables import day, write_tables


def _land_in_parts(src: str, folder, parts: int) -> list[str]:
    """Split a table into ``parts`` landed files; returns their paths in landing order."""
    table = pq.read_table(src)
    paths = []
    for i in range(parts):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.take(list(range(i, table.num_rows, parts))), path)
        paths.append(path)
    return paths


def test_claims_stream_restarts_without_losing_or_repeating_rows(spark, tmp_path):
    root = data_dir("odd")
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = _land_in_parts(f"{root}/claims.parquet", staged, 3)
    store = TableStore(spark, str(tmp_path / "store"))
    ck = str(tmp_path / "ck")
    schema = spark.read.parquet(f"{root}/claims.parquet").schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(
            str(landing))
        jobs.claims_to_bronze(stream, store, ck).awaitTermination()

    paths[0].rename(landing / paths[0].name)
    run()
    for p in paths[1:]:
        p.rename(landing / p.name)
    run()
    run()
    got = jobs.read_sink(store, "claims_stream").count()
    assert got == spark.read.parquet(f"{root}/claims.parquet").count()


def test_a_write_with_a_label_is_made_once_and_compaction_keeps_the_latest_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    claims = jobs.keyed_claims(spark.read.parquet(f"{data_dir('sf0.001')}/claims.parquet"))
    expected = jobs.latest_claims(claims).count()
    for label in ["stream-0", "stream-0", "stream-10", "other-0"]:
        store.append(claims, "state", "claims_current", label)
    assert store.read("state", "claims_current").count() == 3 * claims.count()
    jobs.compact_current(store)
    assert store.read("state", "claims_current").count() == expected
    store.append(claims, "state", "claims_current", "stream-10")
    assert store.read("state", "claims_current").count() == expected


def test_streams_with_new_checkpoints_and_refreshes_see_each_others_patients(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    schema_b = spark.read.parquet(f"{data_dir('sf0.001')}/patients_hosb.parquet").schema
    (tmp_path / "b").mkdir()

    def land_and_stream(number: int) -> None:
        # Made-up patients, each landed in a folder and read with a checkpoint of its own.
        rows = write_tables(spark, tmp_path / f"landed{number}", {"patients_hosa": [
            {"PatientID": f"P{number}", "FirstName": "Ann", "DOB": day("1980-01-01"),
             "ModifiedDate": dt.datetime(2024, 1, number, tzinfo=dt.timezone.utc)}]})
        a = jobs.read_stream(spark, f"{rows}/patients_hosa.parquet")
        b = spark.readStream.schema(schema_b).parquet(str(tmp_path / "b"))
        jobs.patient_history(a, b, store, str(tmp_path / f"ck{number}")).awaitTermination()

    def keys() -> list[str]:
        return sorted(r.SRC_PatientID for r in store.read("silver", "patients").collect())

    land_and_stream(1)
    assert keys() == ["P1"]
    history = store.read("silver", "patients")
    store.publish(history.unionByName(history.withColumns(
        {"SRC_PatientID": F.lit("P2"), "PatientKey": F.lit("P2-hos-a")})), "silver", "patients")
    land_and_stream(3)
    assert keys() == ["P1", "P2", "P3"]


def test_encounter_dedup_restarts_without_repeating_rows(spark, tmp_path):
    root = data_dir("odd")
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = _land_in_parts(f"{root}/encounters.parquet", staged, 3)
    store = TableStore(spark, str(tmp_path / "store"))
    ck = str(tmp_path / "ck")
    schema = spark.read.parquet(f"{root}/encounters.parquet").schema

    def run():
        stream = spark.readStream.schema(schema).parquet(str(landing))
        jobs.encounters_dedup(stream, store, ck).awaitTermination()

    paths[0].rename(landing / paths[0].name)
    run()
    for p in paths[1:]:
        p.rename(landing / p.name)
    run()
    got = jobs.read_sink(store, "encounters_stream")
    expected = spark.read.parquet(f"{root}/encounters.parquet").distinct()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
