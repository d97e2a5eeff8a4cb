"""Later loads are merged into the silver tables that earlier ones left."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carecycle.plans import codesets
from carecycle.plans import entities as E
from carecycle.sources.tables import HISTORY_SCHEMAS
from conftest import data_dir


def _rows(df) -> list[str]:
    return sorted(str(tuple(r)) for r in df.collect())


def test_claims_landed_in_two_months_have_the_history_of_one_load(spark):
    claims = spark.read.parquet(f"{data_dir('odd')}/claims.parquet")
    early = F.coalesce(E.date_text("ModifiedDate") < dt.date(2023, 6, 1), F.lit(True))
    first, second = E.raw_claims(claims.where(early)), E.raw_claims(claims.where(~early))
    merged = E.merge_claim_history(E.merge_claim_history(None, first), second)
    expected = _rows(E.claim_history_of(E.raw_claims(claims)))
    assert _rows(merged) == expected
    assert _rows(E.merge_claim_history(merged, second)) == expected


@pytest.mark.parametrize("name, merge, source", [
    ("claims", E.merge_claim_history, E.claims), ("encounters", E.merge_encounter_history, E.encounters),
    ("transactions", E.merge_transaction_history, E.transactions)])
def test_a_merge_reads_its_source_for_keys_keyed_rows_and_others_only(spark, capsys, name, merge, source):
    columns = HISTORY_SCHEMAS[name]
    history = spark.createDataFrame([(None,) * len(spark.createDataFrame([], columns).columns)], columns)
    merge(history, source(spark, data_dir("sf0.001"))).explain()
    # The list of keys takes part in two joins; when the plan runs, the second takes it from the first.
    assert capsys.readouterr().out.count("FileScan parquet") == 4


def test_registry_responses_landed_in_parts_have_the_history_of_one_load(spark):
    responses = spark.read.parquet(f"{data_dir('sf0.001')}/npi_responses.parquet")
    lists = F.col("url").contains("city=")
    days = responses.select(E.utc_date("fetched_at").alias("day")).where("day IS NOT NULL")
    old = E.utc_date("fetched_at") < days.agg(F.median(F.unix_date("day")).cast("int").alias("d")).select(
        F.date_from_unix_date("d")).first()[0]
    first, second = responses.where(lists | old), responses.where(lists | ~old)
    merged = codesets.merge_npi_history(codesets.merge_npi_history(None, first), second)
    assert _rows(merged) == _rows(codesets.build_npi_history(responses))
