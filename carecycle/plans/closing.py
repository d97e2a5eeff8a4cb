"""The month-end close: receivables of every department, read from the published star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecycle.functions.columns import MONEY
from carecycle.plans import entities as E
from carecycle.plans import gold
from carecycle.session import new_run_dir
from carecycle.sources.storage import TableStore

LEDGER = ["datasource", "FK_DeptID"]


def receivables_by_month(fact: DataFrame, departments: DataFrame, as_of: date, months: int) -> DataFrame:
    """Opening balance, charges, adjustments, payments and closing balance of each of the last ``months`` months.

    Charges and adjustments count on the day of service, payments on the day they
    came in. Lines are summed per department and month first, and all that lies
    before the first month shown becomes one opening sum, so what is
    put in order does not grow with the number of lines.
    """
    last = F.trunc(F.lit(as_of), "month")
    before = F.add_months(last, -months)

    def posting(day: str, charge: Column, adjustment: Column, payment: Column) -> Column:
        return F.struct(F.col(day).alias("day"), *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(n) for n, c in (
            ("charges", charge), ("adjustments", adjustment), ("payments", payment))])

    amount, none = F.col("Amount"), F.lit(0)
    entries = F.array(posting("ServiceDate", F.when(amount > 0, amount), F.when(amount < 0, amount), none),
                      posting("PaidDate", none, none, F.col("PaidAmount")))
    sums = ["charges", "adjustments", "payments"]
    posted = (fact.select(*LEDGER, F.explode(entries).alias("e")).where(F.col("e.day") <= F.lit(as_of))
              .groupBy(*LEDGER, F.greatest(F.trunc("e.day", "month"), before).alias("month"))
              .agg(*[F.sum(f"e.{c}").alias(c) for c in sums]))
    # One row of zeros per department and month keeps months without postings in the report.
    empty = posted.select(*LEDGER).distinct().select(
        *LEDGER, F.explode(F.sequence(before, last, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        *[F.lit(0).cast(MONEY).alias(c) for c in sums])
    monthly = posted.unionByName(empty).groupBy(*LEDGER, "month").agg(*[F.sum(c).cast(MONEY).alias(c) for c in sums])
    net = F.col("charges") + F.col("adjustments") - F.col("payments")
    closing = F.sum(net).over(Window.partitionBy(*LEDGER).orderBy("month"))
    names = departments.groupBy(F.col("Dept_id").alias("FK_DeptID")).agg(F.max("Name").alias("department"))
    return (monthly.withColumn("closing_balance", closing.cast(MONEY))
            .withColumn("opening_balance", (F.col("closing_balance") - net).cast(MONEY))
            .where(F.col("month") > before).join(names, "FK_DeptID", "left")
            .select(*LEDGER, "month", "department", "opening_balance", *sums, "closing_balance"))


def month_end_receivables(spark: SparkSession, root: str, as_of: date = date(2024, 12, 31), months: int = 24,
                          store: TableStore | None = None) -> DataFrame:
    """Publish the fact and department tables, then close the month ``as_of`` from them alone."""
    store = store or TableStore(spark, new_run_dir(spark, "month_end_receivables"))
    return receivables_by_month(gold.fact_transactions(spark, root, store=store),
                                gold.dim_departments(spark, root, store=store), as_of, months)


# ------------------------------------------------ reference SQL (DuckDB)

MONTH_END_RECEIVABLES_SQL = f"""
WITH {E.CURRENT_TRANSACTIONS_SQL},
posting AS (
  SELECT datasource, FK_DeptID, ServiceDate AS day, coalesce(Amount, 0) AS amount, 0 AS paid FROM fact
  WHERE ServiceDate <= DATE '2024-12-31'
  UNION ALL
  SELECT datasource, FK_DeptID, PaidDate, 0, coalesce(PaidAmount, 0) FROM fact WHERE PaidDate <= DATE '2024-12-31'
),
calendar AS (SELECT CAST(m AS DATE) AS month
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) g(m)),
ledger AS (SELECT DISTINCT datasource, FK_DeptID FROM posting),
name AS (SELECT DeptID || '-' || datasource AS Dept_id, max(Name) AS department FROM departments
         WHERE DeptID IS NOT NULL AND Name IS NOT NULL GROUP BY 1)
SELECT l.datasource, l.FK_DeptID, c.month, any_value(n.department) AS department,
  coalesce(sum(amount - paid) FILTER (day < c.month), 0) AS opening_balance,
  coalesce(sum(amount) FILTER (day >= c.month AND amount > 0), 0) AS charges,
  coalesce(sum(amount) FILTER (day >= c.month AND amount < 0), 0) AS adjustments,
  coalesce(sum(paid) FILTER (day >= c.month), 0) AS payments,
  coalesce(sum(amount - paid), 0) AS closing_balance
FROM ledger l CROSS JOIN calendar c
LEFT JOIN posting p ON p.datasource = l.datasource AND p.FK_DeptID = l.FK_DeptID AND p.day < c.month + INTERVAL 1 MONTH
LEFT JOIN name n ON n.Dept_id = l.FK_DeptID
GROUP BY l.datasource, l.FK_DeptID, c.month
"""
