"""Revenue-cycle KPIs: receivables, collections, claims, coverage and payers.

All are grouped aggregates over the current, clean fact rows or the current,
clean claims, computed with partial (map-side) aggregation, so a hot hospital,
payer or provider only costs one pre-aggregated row per task before the
shuffle. Money is summed as decimal and converted to double only for ratios.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecycle.functions.columns import MONEY, as_date, provider_key, yyyymm
from carecycle.plans import entities as E

DEFAULT_AS_OF = "2024-12-31"
# Expected collection rate of each receivables age bucket (1: 0-30 days,
# 2: 31-60, 3: 61-90); bucket 4 (over 90 days) has no published rate.
AGING_RATES = {1: "0.93", 2: "0.85", 3: "0.73"}
DAYS_IN_AR_TARGET = 45
SLOW_PAYER_DAYS = 90


def _zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(MONEY))


def _sum_money(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def open_receivables(fact: DataFrame, as_of) -> DataFrame:
    """Fact rows serviced by ``as_of`` with their open balance and age in days."""
    day = F.lit(as_date(as_of))
    paid = F.when(F.col("PaidDate") <= day, F.coalesce(F.col("PaidAmount"), F.lit(0)))
    paid = F.coalesce(paid, F.lit(0))
    return (fact.where(F.col("ServiceDate") <= day)
            .withColumn("balance", F.greatest(F.col("Amount") - paid, F.lit(0)))
            .withColumn("age", F.datediff(day, F.col("ServiceDate"))))


def age_bucket(age: Column) -> Column:
    return (F.when(age <= 30, 1).when(age <= 60, 2).when(age <= 90, 3).otherwise(4)
            .cast("int"))


def ar_aging(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
             rates: dict[int, str] | None = None) -> DataFrame:
    """Open balance and expected collection per hospital and age bucket."""
    rates = rates or AGING_RATES
    rate = None
    for bucket, value in rates.items():
        cond = F.col("age_bucket") == bucket
        lit = F.lit(value).cast("decimal(5,4)")
        rate = F.when(cond, lit) if rate is None else rate.when(cond, lit)
    rows = open_receivables(E.fact_rows(spark, root, "PaidAmount"), as_of).withColumn(
        "age_bucket", age_bucket(F.col("age")))
    return (rows.groupBy("datasource", "age_bucket")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("balance").cast(MONEY).alias("balance"),
                 F.round(F.sum(F.col("balance") * rate), 2).cast(MONEY)
                 .alias("expected_collection")))


def ar_over_90(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each hospital's open balance that is more than 90 days old."""
    rows = open_receivables(E.fact_rows(spark, root, "PaidAmount"), as_of)
    agg = (rows.groupBy("datasource")
           .agg(F.sum("balance").cast(MONEY).alias("total_balance"),
                _sum_money(F.when(F.col("age") > 90, F.col("balance")))
                .alias("over_90_balance")))
    share = F.when(F.col("total_balance") != 0,
                   F.col("over_90_balance").cast("double") / F.col("total_balance").cast("double"))
    return agg.withColumn("share_over_90", share)


def days_in_ar(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
               period_days: int = 100, target: int = DAYS_IN_AR_TARGET) -> DataFrame:
    """Open balance over average daily charges of the trailing period."""
    start = as_date(as_of) - timedelta(days=period_days)
    rows = open_receivables(E.fact_rows(spark, root, "PaidAmount"), as_of)
    agg = (rows.groupBy("datasource")
           .agg(F.sum("balance").cast(MONEY).alias("total_balance"),
                _sum_money(F.when(F.col("ServiceDate") > F.lit(start), F.col("Amount")))
                .alias("period_charges")))
    avg_daily = F.col("period_charges").cast("double") / F.lit(float(period_days))
    days = F.when(F.col("avg_daily_charges") != 0,
                  F.col("total_balance").cast("double") / F.col("avg_daily_charges"))
    return (agg.withColumn("avg_daily_charges", avg_daily)
            .withColumn("days_in_ar", days)
            .withColumn("above_target", F.col("days_in_ar") > F.lit(target)))


def collections_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Charges and payments per hospital, department name and service year."""
    fact = E.fact_rows(spark, root, "PaidAmount").where(F.col("ServiceDate").isNotNull())
    depts = (E.clean_departments(spark, root).select("DeptID", "Name", "datasource").distinct()
             .withColumnRenamed("DeptID", "_dept").withColumnRenamed("datasource", "_src"))
    joined = fact.join(depts, (fact["DeptID"] == depts["_dept"])
                       & (fact["datasource"] == depts["_src"]), "left")
    return (joined.groupBy("datasource", "Name", F.year("ServiceDate").alias("year"))
            .agg(_sum_money("Amount").alias("charges"),
                 _sum_money(_zero_if_null("PaidAmount")).alias("payments")))


def collection_rate_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Charges, payments and collection rate per hospital, department and service year."""
    agg = collections_by_department(spark, root)
    rate = F.when(F.col("charges") != 0,
                  F.col("payments").cast("double") / F.col("charges").cast("double"))
    return agg.withColumn("collection_rate", rate)


def department_revenue_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Yearly charges with the previous calendar year's and the growth rate.

    The prior year is looked up with a one-year range frame over the small
    aggregated table, so a missing year gives NULL rather than an older year.
    """
    agg = collections_by_department(spark, root).drop("payments")
    prior = F.max("charges").over(Window.partitionBy("datasource", "Name").orderBy("year")
                                  .rangeBetween(-1, -1))
    growth = F.when(F.col("prior_year_charges") != 0,
                    (F.col("charges") - F.col("prior_year_charges")).cast("double")
                    / F.col("prior_year_charges").cast("double"))
    return (agg.withColumn("prior_year_charges", prior.cast(MONEY))
            .withColumn("growth", growth)
            .select("datasource", "Name", "year", "charges", "prior_year_charges", "growth"))


def payer_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Charges, payments and lines per hospital, service month and line of business."""
    fact = E.fact_rows(spark, root, "LineOfBusiness").where(F.col("ServiceDate").isNotNull())
    return (fact.groupBy("datasource", yyyymm("ServiceDate").alias("yyyymm"), "LineOfBusiness")
            .agg(F.count(F.lit(1)).alias("lines"),
                 _sum_money("Amount").alias("charges"),
                 _sum_money(_zero_if_null("PaidAmount")).alias("payments")))


def payment_timeline(spark: SparkSession, root: str,
                     threshold: int = SLOW_PAYER_DAYS) -> DataFrame:
    """Amount received and mean days from service to payment per hospital and payer."""
    paid = (E.fact_rows(spark, root, "PayorID")
            .where(F.col("PaidDate").isNotNull() & F.col("ServiceDate").isNotNull()
                   & (F.col("PaidAmount") > 0)))
    agg = (paid.groupBy("datasource", "PayorID")
           .agg(F.count(F.lit(1)).alias("paid_lines"),
                _sum_money("PaidAmount").alias("amount_received"),
                F.avg(F.datediff("PaidDate", "ServiceDate").cast("double"))
                .alias("avg_days_to_pay")))
    return agg.withColumn("slow", F.col("avg_days_to_pay") > F.lit(threshold))


# ------------------------------------------------------------------ claims

def claim_outcome() -> Column:
    paid, billed = F.col("PaidAmount"), F.col("ClaimAmount")
    return (F.when(paid.isNull() | (paid <= 0), "unpaid")
            .when(billed.isNull() | (paid >= billed), "paid_full")
            .otherwise("paid_partial"))


def claim_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Counts and amounts of claims paid in full, in part or not at all."""
    claims = E.clean_current_claims(spark, root).withColumn("outcome", claim_outcome())
    return (claims.groupBy("datasource", "PayorType", "outcome")
            .agg(F.count(F.lit(1)).alias("claims"),
                 _sum_money(_zero_if_null("ClaimAmount")).alias("claim_amount"),
                 _sum_money(_zero_if_null("PaidAmount")).alias("paid_amount")))


def patient_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Insurer and patient shares of each patient's billed claims, and the class."""
    claims = E.clean_current_claims(spark, root)
    agg = (claims.groupBy("datasource", "PatientID")
           .agg(_sum_money(_zero_if_null("ClaimAmount")).alias("billed"),
                _sum_money(_zero_if_null("PaidAmount")).alias("insurer_share"),
                _sum_money(_zero_if_null("Deductible")).alias("deductible"),
                _sum_money(_zero_if_null("Coinsurance")).alias("coinsurance"),
                _sum_money(_zero_if_null("Copay")).alias("copay")))
    insurer, billed = F.col("insurer_share"), F.col("billed")
    cls = (F.when((insurer > 0) & (insurer >= billed), "fully covered")
           .when(insurer > 0, "co-pay").otherwise("patient-only"))
    return (agg.withColumn("patient_share", (billed - insurer).cast(MONEY))
            .withColumn("coverage_class", cls)
            .select("datasource", "PatientID", "billed", "insurer_share", "patient_share",
                    "deductible", "coinsurance", "copay", "coverage_class"))


def denial_rate_by_payer(spark: SparkSession, root: str) -> DataFrame:
    """Denied claims and denial rate per hospital and payer."""
    claims = E.clean_current_claims(spark, root)
    denied = F.coalesce(F.lower(F.trim(F.col("ClaimStatus"))) == "denied", F.lit(False))
    agg = (claims.groupBy("datasource", "PayorID")
           .agg(F.count(F.lit(1)).alias("claims"),
                F.count(F.when(denied, 1)).alias("denied")))
    return agg.withColumn("denial_rate", F.col("denied") / F.col("claims"))


def claim_transaction_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each current claim against its transaction: missing, mismatched or matched.

    Both sides grow with the data: at scale this is a sort-merge join on
    (raw TransactionID, hospital), and the transaction side already arrives
    partitioned by that key from its version pick. Spark broadcasts a side
    only while its size is under the broadcast threshold.
    """
    claims = E.clean_current_claims(spark, root)
    txns = (E.current_transactions(spark, root, "Amount")
            .select(F.col("SRC_TransactionID").alias("_txn"), F.col("datasource").alias("_src"),
                    F.col("Amount").alias("transaction_amount"),
                    F.col("PatientID").alias("_txn_patient"), F.lit(True).alias("_found")))
    joined = claims.join(txns, (claims["TransactionID"] == txns["_txn"])
                         & (claims["datasource"] == txns["_src"]), "left")
    status = (F.when(F.col("_found").isNull(), "no_transaction")
              .when(F.col("ClaimAmount").isNull()
                    | (F.col("ClaimAmount") != F.col("transaction_amount")), "amount_mismatch")
              .when(~F.col("PatientID").eqNullSafe(F.col("_txn_patient")), "patient_mismatch")
              .otherwise("match"))
    return joined.select("ClaimID", "datasource", F.col("ClaimAmount").alias("claim_amount"),
                         "transaction_amount", status.alias("status"))


# ------------------------------------------------- procedures and encounters

def top_procedures_by_charge(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` procedure codes with the highest charges in each hospital.

    Ranking runs on the aggregated (hospital, code) table, one row per code.
    """
    fact = E.fact_rows(spark, root, "ProcedureCode").where(F.col("ProcedureCode").isNotNull())
    agg = (fact.groupBy("datasource", "ProcedureCode")
           .agg(_sum_money("Amount").alias("charges"), F.count(F.lit(1)).alias("lines")))
    rank = F.row_number().over(Window.partitionBy("datasource")
                               .orderBy(F.desc("charges"), F.asc("ProcedureCode")))
    top = agg.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
    desc = E.cpt_descriptions(spark, root)
    joined = top.join(desc, top["ProcedureCode"].cast("string") == desc["cpt_codes"], "left")
    return joined.select("datasource", "rank", "ProcedureCode", "description", "charges", "lines")


def unknown_procedure_codes(spark: SparkSession, root: str) -> DataFrame:
    """Current clean encounters whose procedure code is not on the clean code list."""
    enc = E.clean_current_encounters(spark, root).where(F.col("ProcedureCode").isNotNull())
    known = E.cpt_descriptions(spark, root).select("cpt_codes")
    unknown = enc.join(known, enc["ProcedureCode"].cast("string") == known["cpt_codes"],
                       "left_anti")
    return (unknown.groupBy("datasource", "ProcedureCode")
            .agg(F.count(F.lit(1)).alias("encounters")))


def encounter_financial_summary(spark: SparkSession, root: str) -> DataFrame:
    """Charge lines, charges, payments and open balance per current encounter.

    Lines are aggregated per encounter before the join, so the join sees at
    most one row per encounter on each side.
    """
    enc = E.clean_current_encounters(spark, root)
    lines = (E.fact_rows(spark, root, "PaidAmount")
             .groupBy(F.col("EncounterID").alias("_enc"), F.col("datasource").alias("_src"))
             .agg(F.count(F.lit(1)).alias("_lines"),
                  F.sum("Amount").alias("_charges"),
                  F.sum(_zero_if_null("PaidAmount")).alias("_payments")))
    joined = enc.join(lines, (enc["SRC_EncounterID"] == lines["_enc"])
                      & (enc["datasource"] == lines["_src"]), "left")
    charges = F.coalesce(F.col("_charges"), F.lit(0)).cast(MONEY)
    payments = F.coalesce(F.col("_payments"), F.lit(0)).cast(MONEY)
    return joined.select("EncounterID", "EncounterDate", "EncounterType",
                         F.coalesce(F.col("_lines"), F.lit(0)).alias("lines"),
                         charges.alias("charges"), payments.alias("payments"),
                         (charges - payments).cast(MONEY).alias("balance"))


def provider_productivity(spark: SparkSession, root: str) -> DataFrame:
    """Encounters and distinct patients per provider and encounter month."""
    enc = E.clean_current_encounters(spark, root)
    return (enc.groupBy(provider_key("ProviderID").alias("provider_id"),
                        yyyymm("EncounterDate").alias("yyyymm"))
            .agg(F.count(F.lit(1)).alias("encounters"),
                 F.count_distinct("PatientID", "datasource").alias("patients")))


# ------------------------------------------------ reference SQL (DuckDB)

_AGING_BASE = f"""
WITH {E.CURRENT_TRANSACTIONS_SQL},
r AS (
  SELECT datasource, ServiceDate, Amount,
    greatest(Amount - CASE WHEN PaidDate <= DATE '2024-12-31' THEN coalesce(PaidAmount, 0)
                           ELSE 0 END, 0) AS balance,
    DATE '2024-12-31' - ServiceDate AS age
  FROM fact WHERE ServiceDate <= DATE '2024-12-31'
)"""

AR_AGING_SQL = _AGING_BASE + """
SELECT datasource,
  CAST(CASE WHEN age <= 30 THEN 1 WHEN age <= 60 THEN 2 WHEN age <= 90 THEN 3 ELSE 4 END AS INT)
    AS age_bucket,
  count(*) AS lines, CAST(sum(balance) AS DECIMAL(18,2)) AS balance,
  CAST(round(sum(balance * CASE WHEN age <= 30 THEN 0.93 WHEN age <= 60 THEN 0.85
                                WHEN age <= 90 THEN 0.73 END), 2) AS DECIMAL(18,2))
    AS expected_collection
FROM r GROUP BY ALL
"""

AR_OVER_90_SQL = _AGING_BASE + """
SELECT datasource, CAST(sum(balance) AS DECIMAL(18,2)) AS total_balance,
  CAST(sum(CASE WHEN age > 90 THEN balance ELSE 0 END) AS DECIMAL(18,2)) AS over_90_balance,
  CAST(sum(CASE WHEN age > 90 THEN balance ELSE 0 END) AS DOUBLE)
    / nullif(CAST(sum(balance) AS DOUBLE), 0) AS share_over_90
FROM r GROUP BY ALL
"""

DAYS_IN_AR_SQL = _AGING_BASE + """,
a AS (
  SELECT datasource, CAST(sum(balance) AS DECIMAL(18,2)) AS total_balance,
    CAST(sum(CASE WHEN ServiceDate > DATE '2024-12-31' - 100 THEN Amount ELSE 0 END)
         AS DECIMAL(18,2)) AS period_charges
  FROM r GROUP BY ALL
)
SELECT *, CAST(period_charges AS DOUBLE) / 100 AS avg_daily_charges,
  CAST(total_balance AS DOUBLE) / nullif(CAST(period_charges AS DOUBLE) / 100, 0) AS days_in_ar,
  CAST(total_balance AS DOUBLE) / nullif(CAST(period_charges AS DOUBLE) / 100, 0) > 45
    AS above_target
FROM a
"""

_DEPT_YEAR = f"""
WITH {E.CURRENT_TRANSACTIONS_SQL},
dept AS (SELECT DISTINCT DeptID, Name, datasource FROM departments
         WHERE DeptID IS NOT NULL AND Name IS NOT NULL),
y AS (
  SELECT f.datasource, d.Name, CAST(year(f.ServiceDate) AS INT) AS year,
    CAST(sum(f.Amount) AS DECIMAL(18,2)) AS charges,
    CAST(sum(coalesce(f.PaidAmount, 0)) AS DECIMAL(18,2)) AS payments
  FROM fact f LEFT JOIN dept d ON d.DeptID = f.DeptID AND d.datasource = f.datasource
  WHERE f.ServiceDate IS NOT NULL
  GROUP BY ALL
)"""

COLLECTION_RATE_BY_DEPARTMENT_SQL = _DEPT_YEAR + """
SELECT *, CAST(payments AS DOUBLE) / nullif(CAST(charges AS DOUBLE), 0) AS collection_rate FROM y
"""

DEPARTMENT_REVENUE_YOY_SQL = _DEPT_YEAR + """
SELECT c.datasource, c.Name, c.year, c.charges, p.charges AS prior_year_charges,
  CAST(c.charges - p.charges AS DOUBLE) / nullif(CAST(p.charges AS DOUBLE), 0) AS growth
FROM y c LEFT JOIN y p ON p.datasource = c.datasource AND p.Name IS NOT DISTINCT FROM c.Name
  AND p.year = c.year - 1
"""

PAYER_MIX_MONTHLY_SQL = f"""
WITH {E.CURRENT_TRANSACTIONS_SQL}
SELECT datasource, strftime(ServiceDate, '%Y%m') AS yyyymm, LineOfBusiness, count(*) AS lines,
  CAST(sum(Amount) AS DECIMAL(18,2)) AS charges,
  CAST(sum(coalesce(PaidAmount, 0)) AS DECIMAL(18,2)) AS payments
FROM fact WHERE ServiceDate IS NOT NULL GROUP BY ALL
"""

PAYMENT_TIMELINE_SQL = f"""
WITH {E.CURRENT_TRANSACTIONS_SQL}
SELECT datasource, PayorID, count(*) AS paid_lines,
  CAST(sum(PaidAmount) AS DECIMAL(18,2)) AS amount_received,
  avg(PaidDate - ServiceDate) AS avg_days_to_pay, avg(PaidDate - ServiceDate) > 90 AS slow
FROM fact WHERE PaidDate IS NOT NULL AND ServiceDate IS NOT NULL AND PaidAmount > 0
GROUP BY ALL
"""

CLAIM_OUTCOMES_SQL = f"""
WITH {E.CURRENT_CLAIMS_SQL}
SELECT datasource, PayorType,
  CASE WHEN PaidAmount IS NULL OR PaidAmount <= 0 THEN 'unpaid'
       WHEN ClaimAmount IS NULL OR PaidAmount >= ClaimAmount THEN 'paid_full'
       ELSE 'paid_partial' END AS outcome,
  count(*) AS claims, CAST(sum(coalesce(ClaimAmount, 0)) AS DECIMAL(18,2)) AS claim_amount,
  CAST(sum(coalesce(PaidAmount, 0)) AS DECIMAL(18,2)) AS paid_amount
FROM claim_clean GROUP BY ALL
"""

PATIENT_COVERAGE_SQL = f"""
WITH {E.CURRENT_CLAIMS_SQL},
a AS (
  SELECT datasource, PatientID,
    CAST(sum(coalesce(ClaimAmount, 0)) AS DECIMAL(18,2)) AS billed,
    CAST(sum(coalesce(PaidAmount, 0)) AS DECIMAL(18,2)) AS insurer_share,
    CAST(sum(coalesce(Deductible, 0)) AS DECIMAL(18,2)) AS deductible,
    CAST(sum(coalesce(Coinsurance, 0)) AS DECIMAL(18,2)) AS coinsurance,
    CAST(sum(coalesce(Copay, 0)) AS DECIMAL(18,2)) AS copay
  FROM claim_clean GROUP BY ALL
)
SELECT datasource, PatientID, billed, insurer_share,
  CAST(billed - insurer_share AS DECIMAL(18,2)) AS patient_share, deductible, coinsurance, copay,
  CASE WHEN insurer_share > 0 AND insurer_share >= billed THEN 'fully covered'
       WHEN insurer_share > 0 THEN 'co-pay' ELSE 'patient-only' END AS coverage_class
FROM a
"""

DENIAL_RATE_BY_PAYER_SQL = f"""
WITH {E.CURRENT_CLAIMS_SQL}
SELECT datasource, PayorID, count(*) AS claims,
  count(*) FILTER (WHERE lower(trim(ClaimStatus)) = 'denied') AS denied,
  count(*) FILTER (WHERE lower(trim(ClaimStatus)) = 'denied') / count(*) AS denial_rate
FROM claim_clean GROUP BY ALL
"""

CLAIM_TRANSACTION_RECONCILIATION_SQL = f"""
WITH {E.CURRENT_TRANSACTIONS_SQL}, {E.CURRENT_CLAIMS_SQL}
SELECT c.ClaimKey AS ClaimID, c.datasource, c.ClaimAmount AS claim_amount,
  t.Amount AS transaction_amount,
  CASE WHEN t.TransactionID IS NULL THEN 'no_transaction'
       WHEN c.ClaimAmount IS NULL OR c.ClaimAmount <> t.Amount THEN 'amount_mismatch'
       WHEN c.PatientID IS DISTINCT FROM t.PatientID THEN 'patient_mismatch'
       ELSE 'match' END AS status
FROM claim_clean c
LEFT JOIN txn_current t ON t.TransactionID = c.TransactionID AND t.datasource = c.datasource
"""

TOP_PROCEDURES_BY_CHARGE_SQL = f"""
WITH {E.CURRENT_TRANSACTIONS_SQL},
a AS (
  SELECT datasource, ProcedureCode, CAST(sum(Amount) AS DECIMAL(18,2)) AS charges,
    count(*) AS lines
  FROM fact WHERE ProcedureCode IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY datasource
    ORDER BY charges DESC, ProcedureCode ASC) AS INT) AS rank FROM a
),
d AS (
  SELECT cpt_codes, max(procedure_code_descriptions) AS description FROM cpt_codes
  WHERE cpt_codes IS NOT NULL AND procedure_code_descriptions IS NOT NULL GROUP BY ALL
)
SELECT r.datasource, r.rank, r.ProcedureCode, d.description, r.charges, r.lines
FROM r LEFT JOIN d ON d.cpt_codes = CAST(r.ProcedureCode AS VARCHAR)
WHERE r.rank <= 10
"""

UNKNOWN_PROCEDURE_CODES_SQL = f"""
WITH {E.CURRENT_ENCOUNTERS_SQL}
SELECT datasource, ProcedureCode, count(*) AS encounters
FROM encounter_clean e
WHERE ProcedureCode IS NOT NULL AND CAST(ProcedureCode AS VARCHAR) NOT IN (
  SELECT cpt_codes FROM cpt_codes
  WHERE cpt_codes IS NOT NULL AND procedure_code_descriptions IS NOT NULL)
GROUP BY ALL
"""

ENCOUNTER_FINANCIAL_SUMMARY_SQL = f"""
WITH {E.CURRENT_TRANSACTIONS_SQL}, {E.CURRENT_ENCOUNTERS_SQL},
l AS (
  SELECT EncounterID, datasource, count(*) AS lines, sum(Amount) AS charges,
    sum(coalesce(PaidAmount, 0)) AS payments
  FROM fact GROUP BY ALL
)
SELECT e.EncounterID || '-' || e.datasource AS EncounterID, e.EncounterDate, e.EncounterType,
  coalesce(l.lines, 0) AS lines, CAST(coalesce(l.charges, 0) AS DECIMAL(18,2)) AS charges,
  CAST(coalesce(l.payments, 0) AS DECIMAL(18,2)) AS payments,
  CAST(coalesce(l.charges, 0) - coalesce(l.payments, 0) AS DECIMAL(18,2)) AS balance
FROM encounter_clean e
LEFT JOIN l ON l.EncounterID = e.EncounterID AND l.datasource = e.datasource
"""

PROVIDER_PRODUCTIVITY_SQL = f"""
WITH {E.CURRENT_ENCOUNTERS_SQL}
SELECT CASE datasource WHEN 'hos-a' THEN 'H1-' WHEN 'hos-b' THEN 'H2-' END || ProviderID
    AS provider_id,
  strftime(EncounterDate, '%Y%m') AS yyyymm, count(*) AS encounters,
  count(DISTINCT (PatientID, datasource)) AS patients
FROM encounter_clean GROUP BY ALL
"""


# ------------------------------------------------------ further claim views

def _denied(status: Column) -> Column:
    return F.coalesce(F.lower(F.trim(status)) == "denied", F.lit(False))


def _paid_status(status: Column) -> Column:
    return F.coalesce(F.lower(F.trim(status)).isin("paid", "partially paid"), F.lit(False))


def claim_resubmission_chains(spark: SparkSession, root: str) -> DataFrame:
    """Claims submitted more than once: first and current status, paid amounts, days between.

    ``overturned_denial`` marks claims first denied and now paid in full or in
    part. Built from the claim history: the first and the current version of
    each key come from one aggregate over its versions.
    """
    hist = E.claim_history_of(E.claims(spark, root)).where(F.col("ClaimID").isNotNull())
    version = F.struct("audit_insertdate", "ClaimStatus", "PaidAmount", "SRC_ModifiedDate")
    chains = (hist.groupBy("ClaimID", "datasource")
              .agg(F.count(F.lit(1)).alias("versions"), F.min(version).alias("_first"),
                   F.max(version).alias("_last"))
              .where(F.col("versions") > 1))
    return chains.select(
        "ClaimID", "datasource", "versions",
        F.col("_first.ClaimStatus").alias("first_status"),
        F.col("_last.ClaimStatus").alias("current_status"),
        F.col("_first.PaidAmount").alias("first_paid_amount"),
        F.col("_last.PaidAmount").alias("current_paid_amount"),
        F.datediff("_last.SRC_ModifiedDate", "_first.SRC_ModifiedDate").alias("days_between"),
        (_denied(F.col("_first.ClaimStatus")) & _paid_status(F.col("_last.ClaimStatus")))
        .alias("overturned_denial"))


def denial_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly denial rate of current claims per hospital and payer type, by claim month."""
    claims = E.clean_current_claims(spark, root).where(F.col("ClaimDate").isNotNull())
    agg = (claims.groupBy("datasource", "PayorType", yyyymm("ClaimDate").alias("yyyymm"))
           .agg(F.count(F.lit(1)).alias("claims"),
                F.count(F.when(_denied(F.col("ClaimStatus")), 1)).alias("denied")))
    return agg.withColumn("denial_rate", F.col("denied") / F.col("claims"))


def ar_aging_by_payer(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open balance per hospital, payer and age bucket (self-pay is the NULL payer)."""
    rows = open_receivables(E.fact_rows(spark, root, "PayorID"), as_of).withColumn(
        "age_bucket", age_bucket(F.col("age")))
    return (rows.groupBy("datasource", "PayorID", "age_bucket")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("balance").cast(MONEY).alias("balance")))


def _history_claims_sql() -> str:
    from carecycle.plans.silver import SILVER_CLAIMS_SQL
    return SILVER_CLAIMS_SQL


CLAIM_RESUBMISSION_CHAINS_SQL = f"""
WITH h AS ({_history_claims_sql()}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ClaimID ORDER BY audit_insertdate) AS first_rn,
    row_number() OVER (PARTITION BY ClaimID ORDER BY audit_insertdate DESC) AS last_rn,
    count(*) OVER (PARTITION BY ClaimID) AS versions
  FROM h WHERE ClaimID IS NOT NULL
),
f AS (SELECT * FROM r WHERE first_rn = 1),
l AS (SELECT * FROM r WHERE last_rn = 1)
SELECT f.ClaimID, f.datasource, f.versions, f.ClaimStatus AS first_status,
  l.ClaimStatus AS current_status, f.PaidAmount AS first_paid_amount,
  l.PaidAmount AS current_paid_amount, l.SRC_ModifiedDate - f.SRC_ModifiedDate AS days_between,
  coalesce(lower(trim(f.ClaimStatus)) = 'denied', false)
    AND coalesce(lower(trim(l.ClaimStatus)) IN ('paid', 'partially paid'), false)
    AS overturned_denial
FROM f JOIN l ON l.ClaimID = f.ClaimID
WHERE f.versions > 1
"""

DENIAL_RATE_TREND_SQL = f"""
WITH {E.CURRENT_CLAIMS_SQL}
SELECT datasource, PayorType, strftime(ClaimDate, '%Y%m') AS yyyymm, count(*) AS claims,
  count(*) FILTER (WHERE lower(trim(ClaimStatus)) = 'denied') AS denied,
  count(*) FILTER (WHERE lower(trim(ClaimStatus)) = 'denied') / count(*) AS denial_rate
FROM claim_clean WHERE ClaimDate IS NOT NULL GROUP BY ALL
"""

AR_AGING_BY_PAYER_SQL = f"""
WITH {E.CURRENT_TRANSACTIONS_SQL}
SELECT datasource, PayorID,
  CAST(CASE WHEN age <= 30 THEN 1 WHEN age <= 60 THEN 2 WHEN age <= 90 THEN 3 ELSE 4 END AS INT)
    AS age_bucket,
  count(*) AS lines, CAST(sum(balance) AS DECIMAL(18,2)) AS balance
FROM (
  SELECT datasource, PayorID, DATE '2024-12-31' - ServiceDate AS age,
    greatest(Amount - CASE WHEN PaidDate <= DATE '2024-12-31' THEN coalesce(PaidAmount, 0)
                           ELSE 0 END, 0) AS balance
  FROM fact WHERE ServiceDate <= DATE '2024-12-31')
GROUP BY ALL
"""
