"""The whole run: a second run with no new source rows changes no silver history."""

from __future__ import annotations

from carecycle.plans import refresh, streams
from carecycle.sources.storage import TableStore
from conftest import data_dir
from tables import day, write_tables


def test_second_run_leaves_silver_histories_unchanged(spark, tmp_path):
    root = data_dir("sf0.001")
    store = TableStore(spark, str(tmp_path / "store"))
    first = sorted(map(tuple, refresh.refresh(spark, root, store).collect()), key=str)
    before = {t: sorted(map(tuple, store.read("silver", t).collect()), key=str)
              for t in ("patients", "encounters", "transactions", "claims")}
    second = sorted(map(tuple, refresh.refresh(spark, root, store,
                                               run_ts="2025-01-02T00:00:00+00:00").collect()),
                    key=str)
    after = {t: sorted(map(tuple, store.read("silver", t).collect()), key=str) for t in before}
    assert after == before
    assert first == second
    assert len(store.versions("silver", "patients")) == 2


def test_streamed_claims_and_encounters_reach_silver(spark, tmp_path):
    # A made-up claim and encounter that only the streams have seen.
    new = write_tables(spark, tmp_path / "new", {
        "claims": [{"ClaimID": "C-new", "ModifiedDate": "2024-05-01", "source_file": "/hospital1/new.csv"}],
        "encounters": [{"EncounterID": "E-new", "ModifiedDate": day("2024-05-01"), "datasource": "hos-a"}]})
    store = TableStore(spark, str(tmp_path / "store"))
    streams.claims_stream_to_bronze(spark, new, store)
    streams.encounter_stream_dedup(spark, new, store)
    refresh.refresh(spark, data_dir("sf0.001"), store)
    assert store.read("silver", "claims").where("SRC_ClaimID = 'C-new' AND is_current").count() == 1
    assert store.read("silver", "encounters").where("SRC_EncounterID = 'E-new' AND is_current").count() == 1
