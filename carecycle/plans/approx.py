"""Approximate dashboards and sampling over large fact and encounter volumes.

Sketches are Spark built-ins that merge partial states across tasks
(HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles), so a hot group costs one sketch per task, never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.functions.columns import yyyymm
from carecycle.plans import entities as E

# Relative standard deviation of the distinct-patient sketch (about 0.5%).
DISTINCT_RSD = 0.005
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 100_000


def approx_distinct_patients_by_month(spark: SparkSession, root: str,
                                      rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct patients per hospital and encounter month."""
    enc = E.clean_current_encounters(spark, root)
    return (enc.groupBy("datasource", yyyymm("EncounterDate").alias("yyyymm"))
            .agg(F.approx_count_distinct("PatientID", rsd).cast("double")
                 .alias("patients_estimate")))


def approx_charge_quantiles_by_procedure(spark: SparkSession, root: str,
                                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact line counts with approximate median and 90th-percentile charge per code."""
    fact = E.fact_rows(spark, root, "ProcedureCode").where(F.col("ProcedureCode").isNotNull())
    q = F.percentile_approx(F.col("Amount").cast("double"), [0.5, 0.9], accuracy)
    return (fact.groupBy("ProcedureCode")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("ProcedureCode", "lines", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def approx_top_providers(spark: SparkSession, root: str, share: float = 0.015) -> DataFrame:
    """Providers carrying at least ``share`` of all fact lines (heavy hitters).

    Counting per provider is an ordinary partially aggregated group-by, whose
    output has one row per provider, so the counts are exact. The total comes
    from a scalar subquery over those counts (partial sums, one value), so no
    step gathers the provider rows into one task.
    """
    fact = E.with_fact_keys(E.fact_rows(spark, root, "DeptID")).select("FK_ProviderID")
    counts = fact.groupBy("FK_ProviderID").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return (counts.where(F.col("FK_ProviderID").isNotNull() & (F.col("n") >= total * share))
            .select("FK_ProviderID", F.col("n").cast("double").alias("estimated_lines")))


def sampled_claim_audit(spark: SparkSession, root: str, fraction: float = 0.01,
                        seed: int = 20240101) -> DataFrame:
    """A stratified random sample of current claims per hospital and payer type.

    Each claim is kept when a seeded hash of its key falls under ``fraction``,
    so the draw is independent per claim and repeatable for a seed whatever
    the partitioning. A stratum that drew nothing contributes its claim with
    the smallest hash, so every non-empty stratum is represented.
    """
    claims = E.clean_current_claims(spark, root).select(
        "ClaimID", "datasource", "PayorType", "ClaimAmount")
    bits = F.xxhash64(F.lit(seed), F.col("ClaimID")).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits / F.lit(float(1 << 53))
    scored = claims.withColumn("_u", u)
    chosen = scored.where(F.col("_u") < fraction)
    first = (scored.groupBy("datasource", "PayorType")
             .agg(F.min(F.struct("_u", "ClaimID", "ClaimAmount")).alias("_m"))
             .where(F.col("_m._u") >= fraction)
             .select(F.col("_m.ClaimID").alias("ClaimID"), "datasource", "PayorType",
                     F.col("_m.ClaimAmount").alias("ClaimAmount")))
    return chosen.select("ClaimID", "datasource", "PayorType", "ClaimAmount").unionByName(first)
