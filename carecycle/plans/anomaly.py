"""Charge anomaly detection for billing review.

A charge line is compared with its peers: lines of the same procedure billed
by the same provider to the same payer, or, when that group is too small,
the same procedure and payer, or the procedure alone. Its robust z-score is
``(amount - median) / (1.4826 * MAD)`` of the chosen peer group (median
absolute deviation; the mean absolute deviation stands in when the MAD is
zero), and lines beyond ``threshold`` are flagged. A claim billed for a
different amount than its charge line is flagged as well, and so is a line of a
procedure too rare to be judged.

Medians and deviations come from mergeable quantile sketches per group, so a
procedure that carries a large share of the lines costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.plans import entities as E
from carecycle.session import checkpoint_root

# Peer groups from most to least specific.
PEER_LEVELS = [
    ("procedure_provider_payer", ["ProcedureCode", "FK_ProviderID", "PayorID"]),
    ("procedure_payer", ["ProcedureCode", "PayorID"]),
    ("procedure", ["ProcedureCode"]),
]
MIN_PEERS = 20
THRESHOLD = 3.5
QUANTILE_ACCURACY = 10_000


def _group_stats(lines: DataFrame, group: str, level: str) -> DataFrame:
    """Median, MAD and mean absolute deviation of ``charge_value`` per peer group."""
    med = (lines.groupBy(group)
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("charge_value", 0.5, QUANTILE_ACCURACY).alias("median")))
    dev = (lines.join(med, group)
           .withColumn("_abs", F.abs(F.col("charge_value") - F.col("median")))
           .groupBy(group)
           .agg(F.percentile_approx("_abs", 0.5, QUANTILE_ACCURACY).alias("mad"),
                F.avg("_abs").alias("meanad")))
    return (med.join(dev, group)
            .select(group, *[F.col(c).alias(f"{level}_{c}")
                             for c in ("n", "median", "mad", "meanad")]))


def score_charges(lines: DataFrame, min_peers: int = MIN_PEERS,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Robust z-score of each line against its most specific peer group with enough lines.

    ``lines`` needs ``charge_value`` and the peer columns; NULL peer columns form
    their own groups. A line without enough peers has no ``peer_level``.
    """
    # A group is named by its columns as JSON, which leaves out the NULL ones, so groups join by equality.
    lines = lines.withColumns({f"{level}_group": F.to_json(F.struct(*cols)) for level, cols in PEER_LEVELS})
    scored = lines
    for level, _ in PEER_LEVELS:
        scored = scored.join(_group_stats(lines, f"{level}_group", level), f"{level}_group", "left")
    chosen = None
    for level, _ in PEER_LEVELS:
        ok = F.col(f"{level}_n") >= min_peers
        chosen = (F.when(ok, F.lit(level)) if chosen is None
                  else chosen.when(ok, F.lit(level)))
    scored = scored.withColumn("peer_level", chosen)

    def pick(stat: str):
        expr = None
        for level, _ in PEER_LEVELS:
            cond = F.col("peer_level") == level
            val = F.col(f"{level}_{stat}")
            expr = F.when(cond, val) if expr is None else expr.when(cond, val)
        return expr

    scale = F.when(pick("mad") > 0, pick("mad") * 1.4826).when(pick("meanad") > 0,
                                                               pick("meanad") * 1.2533)
    diff = F.col("charge_value") - pick("median")
    z = (F.when(scale.isNotNull(), diff / scale)
         .when(pick("median").isNotNull() & (diff == 0), F.lit(0.0)))
    out = (scored.withColumn("peer_lines", pick("n"))
           .withColumn("peer_median", pick("median"))
           .withColumn("robust_z", z)
           .withColumn("amount_outlier",
                       F.coalesce(F.abs(F.col("robust_z")) > threshold,
                                  pick("median").isNotNull() & (diff != 0)
                                  & scale.isNull() & F.col("peer_level").isNotNull())))
    drop = [f"{level}_{s}" for level, _ in PEER_LEVELS for s in ("group", "n", "median", "mad", "meanad")]
    return out.drop(*drop)


def charge_anomaly_detection(spark: SparkSession, root: str, min_peers: int = MIN_PEERS,
                             threshold: float = THRESHOLD) -> DataFrame:
    """Charge lines flagged for review, with their peer statistics and reason."""
    fact = E.with_fact_keys(E.fact_rows(spark, root, "ProcedureCode"))
    charges = (fact.where(F.lower(F.trim(F.col("AmountType"))) == "charge")
               .where(F.col("Amount").isNotNull() & F.col("ProcedureCode").isNotNull())
               .select("TransactionID", "SRC_TransactionID", "datasource", "ProcedureCode",
                       "FK_ProviderID", "PayorID", "Amount",
                       F.col("Amount").cast("double").alias("charge_value")))
    # The lines feed six group statistics and the scoring pass: materialise
    # them once in the shared checkpoint folder instead of re-picking versions.
    checkpoint_root(spark)
    charges = charges.checkpoint(eager=True)
    scored = score_charges(charges, min_peers, threshold)
    claims = (E.clean_current_claims(spark, root)
              .select(F.col("TransactionID").alias("_txn"), F.col("datasource").alias("_src"),
                      F.col("ClaimAmount").alias("claim_amount")))
    joined = scored.join(claims, (scored["SRC_TransactionID"] == claims["_txn"])
                         & (scored["datasource"] == claims["_src"]), "left")
    mismatch = F.coalesce(F.col("claim_amount") != F.col("Amount"), F.lit(False))
    reason = F.concat_ws(";", F.when(F.col("amount_outlier"), "amount_outlier"),
                         F.when(mismatch, "claim_mismatch"),
                         F.when(F.col("peer_level").isNull(), "too_few_peers"))
    return (joined.withColumn("reason", reason).where(F.col("reason") != "")
            .select("TransactionID", "datasource", "ProcedureCode", "FK_ProviderID", "PayorID",
                    "Amount", "claim_amount", "peer_level", "peer_lines", "peer_median",
                    "robust_z", "reason"))
