"""Approximate queries within their error bounds of the exact answers; sampling bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from carecycle.functions.columns import yyyymm
from carecycle.plans import approx
from carecycle.plans import entities as E
from conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_patients_within_two_percent(spark, folder):
    root = data_dir(folder)
    exact = {(r.datasource, r.yyyymm): r.n for r in
             E.clean_current_encounters(spark, root)
             .groupBy("datasource", yyyymm("EncounterDate").alias("yyyymm"))
             .agg(F.count_distinct("PatientID").alias("n")).collect()}
    got = {(r.datasource, r.yyyymm): r.patients_estimate
           for r in approx.approx_distinct_patients_by_month(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


def _nearest_rank(values, q):
    values = sorted(values)
    return values[math.ceil(q * len(values)) - 1]


def test_charge_quantiles_within_one_percent(spark):
    root = data_dir("sf0.01")
    lines = (E.fact_rows(spark, root).where(F.col("ProcedureCode").isNotNull())
             .groupBy("ProcedureCode").agg(F.collect_list(F.col("Amount").cast("double"))
                                           .alias("v")).collect())
    got = {r.ProcedureCode: r for r in approx.approx_charge_quantiles_by_procedure(
        spark, root).collect()}
    for r in lines:
        g = got[r.ProcedureCode]
        assert g.lines == len(r.v)
        for q, est in ((0.5, g.p50), (0.9, g.p90)):
            exact = _nearest_rank(r.v, q)
            assert abs(est - exact) <= (0.01 if exact == 0 else 0.01 * abs(exact))


def test_top_providers_bounds(spark):
    root = data_dir("sf0.01")
    fact = E.with_fact_keys(E.fact_rows(spark, root))
    n = fact.count()
    counts = {r.FK_ProviderID: r["count"] for r in fact.groupBy("FK_ProviderID").count().collect()}
    got = {r.FK_ProviderID: r.estimated_lines
           for r in approx.approx_top_providers(spark, root).collect()}
    must = {k for k, c in counts.items() if k is not None and c >= 0.02 * n}
    assert must <= set(got)
    assert all(counts[k] >= 0.01 * n for k in got)
    assert all(abs(got[k] - counts[k]) <= 0.01 * counts[k] for k in got)


def test_stratified_sample_bounds_and_repeatability(spark):
    root = data_dir("sf0.01")
    pop = {(r.datasource, r.PayorType): r["count"] for r in
           E.clean_current_claims(spark, root).groupBy("datasource", "PayorType").count()
           .collect()}
    sample = approx.sampled_claim_audit(spark, root).collect()
    k = {}
    for r in sample:
        k[(r.datasource, r.PayorType)] = k.get((r.datasource, r.PayorType), 0) + 1
    for stratum, n in pop.items():
        got = k.get(stratum, 0)
        assert got >= 1
        assert abs(got - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    again = approx.sampled_claim_audit(spark, root).collect()
    assert sorted(r.ClaimID for r in again) == sorted(r.ClaimID for r in sample)
    assert len({r.ClaimID for r in sample}) == len(sample)
