"""The payers' decisions on claims: posting them, and what denials and late filing cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.functions.columns import MONEY, money, utc_date
from carecycle.operators.versions import latest_per_key
from carecycle.plans import entities as E
from carecycle.plans import stays
from carecycle.session import new_run_dir
from carecycle.sources.storage import TableStore
from carecycle.sources.tables import read_table

REMITTANCE_ROW = ["RemitID", "ClaimID", "PayorID", "RemitDate", "Decision", "BilledAmount", "PaidAmount", "Adjustments",
                  "datasource"]
CLAIM = ["ClaimID", "datasource"]
FILING_LIMIT_DAYS = 90


def cents(amount: Column | str) -> Column:
    """An amount rounded to cents; a missing one adds nothing."""
    return F.coalesce(money(amount), F.lit(0).cast(MONEY))


def adjusted(patient_only: bool = False) -> Column:
    """The sum of a decision's adjustments: all of them, or those that the patient owes."""
    def add(total: Column, entry: Column) -> Column:
        counts = F.upper(F.trim(entry["ReasonCode"])).startswith("P") if patient_only else F.lit(True)
        return (total + F.when(counts, cents(entry["Amount"])).otherwise(0)).cast("decimal(38,2)")

    return F.aggregate(F.coalesce("Adjustments", F.array()), F.lit(0).cast("decimal(38,2)"), add)


def decisions(spark: SparkSession, root: str) -> DataFrame:
    """Every decision once, however often it was sent."""
    return read_table(spark, root, "remittances").select(*REMITTANCE_ROW).distinct()


def posted(decided: DataFrame, claims: DataFrame) -> DataFrame:
    """What each claim brought in, set against the claim itself (clean, current ``claims``)."""
    balanced = cents("BilledAmount") == cents("PaidAmount") + adjusted()
    sums = decided.groupBy(*CLAIM).agg(
        F.count(F.lit(1)).alias("decisions"), F.sum(cents("PaidAmount")).cast(MONEY).alias("received"),
        F.sum(adjusted(patient_only=True)).cast(MONEY).alias("patient_share"), F.bool_and(balanced).alias("balanced"))
    known = claims.select(F.col("SRC_ClaimID").alias("ClaimID"), "datasource", F.col("PaidAmount").alias("reported_paid"),
                          F.lit(True).alias("known"))
    status = (F.when(F.col("known").isNull(), "unknown_claim").when(~F.col("balanced"), "unbalanced")
              .when(F.col("reported_paid").eqNullSafe(F.col("received")), "posted").otherwise("amount_differs"))
    return sums.join(known, CLAIM, "left").select(
        *CLAIM, "decisions", "received", "patient_share", "reported_paid", status.alias("status"))


def remittance_posting(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Post all remittances to their claims and publish the result.

    Decisions without a claim number go to ``silver.unassigned_remittances`` for follow-up. Both
    tables are made anew from all decisions, so posting the same remittances again changes nothing.
    """
    store = store or TableStore(spark, new_run_dir(spark, "remittance_posting"))
    decided = decisions(spark, root)
    store.publish(decided.where(F.col("ClaimID").isNull()), "silver", "unassigned_remittances")
    return store.publish(posted(decided.where(F.col("ClaimID").isNotNull()), E.clean_current_claims(spark, root)),
                         "gold", "posted_remittances")


def first_denials(decided: DataFrame) -> DataFrame:
    """The first denial of every claim that was ever denied, with the reason that held back most."""
    denied = decided.where(F.col("ClaimID").isNotNull() & (F.lower(F.trim("Decision")) == "denied"))
    entries = F.transform("Adjustments", lambda a: F.struct(
        a["Amount"].alias("amount"), F.upper(F.trim(a["ReasonCode"])).alias("reason")))
    return (latest_per_key(denied, CLAIM, [-F.unix_date("RemitDate")], REMITTANCE_ROW)
            .select(*CLAIM, "PayorID", F.col("RemitDate").alias("denied_on"), cents("BilledAmount").alias("denied_amount"),
                    F.array_max(entries)["reason"].alias("reason")))


def denial_root_causes(spark: SparkSession, root: str) -> DataFrame:
    """Denials per payer and reason: the money held back and what was won back later."""
    decided = decisions(spark, root)
    denials = first_denials(decided)
    later = (decided.join(denials.select(*CLAIM, "denied_on"), CLAIM).where(F.col("RemitDate") > F.col("denied_on"))
             .groupBy(*CLAIM).agg(F.sum(cents("PaidAmount")).alias("recovered")))
    causes = denials.join(later, CLAIM, "left").groupBy("datasource", "PayorID", "reason").agg(
        F.count(F.lit(1)).alias("denials"), F.sum("denied_amount").cast(MONEY).alias("denied_amount"),
        F.count_if(F.col("recovered") > 0).alias("won_back"),
        F.coalesce(F.sum("recovered"), F.lit(0)).cast(MONEY).alias("recovered_amount"))
    rate = F.col("recovered_amount").cast("double") / F.nullif(F.col("denied_amount").cast("double"), F.lit(0.0))
    return causes.withColumn("recovery_rate", rate)


def timely_filing_by_payer(spark: SparkSession, root: str, limit_days: int = FILING_LIMIT_DAYS) -> DataFrame:
    """Days from the end of care to the claim per payer, and what claims filed too late were worth.

    Care ends with the discharge of an inpatient, else on the day of service.
    """
    discharged = stays.stays_of(stays.movements(read_table(spark, root, "adt_messages"))).select(
        "EncounterID", "datasource", utc_date("discharged_at").alias("discharged_on"))
    claims = (E.clean_current_claims(spark, root).where(F.col("ClaimDate").isNotNull())
              .join(discharged, ["EncounterID", "datasource"], "left")
              .withColumn("days", F.datediff("ClaimDate", F.coalesce("discharged_on", "ServiceDate"))))
    late = F.col("days") > limit_days
    return claims.groupBy("datasource", "PayorID").agg(
        F.count(F.lit(1)).alias("claims"), F.avg("days").alias("avg_days"), F.count_if(late).alias("late_claims"),
        F.coalesce(F.sum(F.when(late, F.col("ClaimAmount"))), F.lit(0)).cast(MONEY).alias("late_amount"),
        F.count_if(late & (F.lower(F.trim("ClaimStatus")) == "denied")).alias("late_denied"))


# ------------------------------------------------ reference SQL (DuckDB)

_DECISIONS_SQL = """
decided AS (SELECT DISTINCT * FROM remittances WHERE ClaimID IS NOT NULL),
entry AS (
  SELECT d.*, coalesce(CAST(a.x.Amount AS DECIMAL(18,2)), 0) AS adjustment, upper(trim(a.x.ReasonCode, ' ')) AS reason
  FROM decided d, unnest(d.Adjustments) a(x)
)"""

REMITTANCE_POSTING_SQL = f"""
WITH {E.CURRENT_CLAIMS_SQL}, {_DECISIONS_SQL},
line AS (
  SELECT ClaimID, datasource, CAST(BilledAmount AS DECIMAL(18,2)) AS billed, CAST(PaidAmount AS DECIMAL(18,2)) AS paid,
    coalesce(list_sum([CAST(round(coalesce(a.Amount, 0) * 100) AS BIGINT) FOR a IN Adjustments]), 0) AS adjusted
  FROM decided
),
total AS (
  SELECT ClaimID, datasource, count(*) AS decisions, sum(paid) AS received,
    bool_or(CAST(billed * 100 AS BIGINT) <> CAST(paid * 100 AS BIGINT) + adjusted) AS unbalanced
  FROM line GROUP BY ALL
),
owed AS (SELECT ClaimID, datasource, sum(adjustment) AS share FROM entry WHERE reason LIKE 'P%' GROUP BY ALL)
SELECT t.ClaimID, t.datasource, decisions, received, coalesce(share, 0) AS patient_share, c.PaidAmount AS reported_paid,
  CASE WHEN c.SRC_ClaimID IS NULL THEN 'unknown_claim' WHEN unbalanced THEN 'unbalanced'
       WHEN c.PaidAmount IS NULL OR c.PaidAmount <> received THEN 'amount_differs' ELSE 'posted' END AS status
FROM total t
LEFT JOIN owed o ON o.ClaimID = t.ClaimID AND o.datasource = t.datasource
LEFT JOIN claim_clean c ON c.SRC_ClaimID = t.ClaimID AND c.datasource = t.datasource
"""

DENIAL_ROOT_CAUSES_SQL = f"""
WITH {_DECISIONS_SQL},
denial AS (
  SELECT *, (SELECT upper(trim(a.x.ReasonCode, ' ')) FROM unnest(Adjustments) a(x)
             ORDER BY a.x.Amount DESC NULLS LAST, 1 DESC NULLS LAST LIMIT 1) AS reason
  FROM decided WHERE lower(trim(Decision, ' ')) = 'denied'
  QUALIFY row_number() OVER (PARTITION BY ClaimID, datasource ORDER BY RemitDate, RemitID DESC NULLS LAST,
    PayorID DESC NULLS LAST, Decision DESC, BilledAmount DESC, PaidAmount DESC, Adjustments DESC NULLS LAST) = 1
),
outcome AS (
  SELECT d.datasource, d.PayorID, d.reason, CAST(d.BilledAmount AS DECIMAL(18,2)) AS denied,
    (SELECT sum(CAST(l.PaidAmount AS DECIMAL(18,2))) FROM decided l WHERE l.ClaimID = d.ClaimID
       AND l.datasource = d.datasource AND l.RemitDate > d.RemitDate) AS recovered
  FROM denial d
)
SELECT datasource, PayorID, reason, count(*) AS denials, sum(denied) AS denied_amount,
  count(*) FILTER (recovered > 0) AS won_back, coalesce(sum(recovered), 0) AS recovered_amount,
  CAST(coalesce(sum(recovered), 0) AS DOUBLE) / nullif(CAST(sum(denied) AS DOUBLE), 0) AS recovery_rate
FROM outcome GROUP BY ALL
"""

TIMELY_FILING_BY_PAYER_SQL = f"""
WITH {E.CURRENT_CLAIMS_SQL}, {stays.STAYS_SQL},
filed AS (
  SELECT c.*, c.ClaimDate - coalesce(CAST(s.discharged_at AT TIME ZONE 'UTC' AS DATE), c.ServiceDate) AS days
  FROM claim_clean c LEFT JOIN stay s ON s.EncounterID = c.EncounterID AND s.datasource = c.datasource
  WHERE c.ClaimDate IS NOT NULL
)
SELECT datasource, PayorID, count(*) AS claims, avg(days) AS avg_days, count(*) FILTER (days > 90) AS late_claims,
  coalesce(sum(ClaimAmount) FILTER (days > 90), 0) AS late_amount,
  count(*) FILTER (days > 90 AND lower(trim(ClaimStatus, ' ')) = 'denied') AS late_denied
FROM filed GROUP BY ALL
"""
