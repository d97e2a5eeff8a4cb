"""Star-schema reports: charges and payments by provider, department and month.

Facts join the provider and department dimensions with left joins, so a line
with an unknown provider or department is still counted, under NULL names.
Both dimensions are reference tables of fixed size; Spark broadcasts them when
its size estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a sort-merge join otherwise, and adaptive execution re-plans on the
real sizes. The fact is always the streamed side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.functions.columns import MONEY, year_range, yyyymm
from carecycle.plans import entities as E


def provider_names(providers: DataFrame) -> DataFrame:
    """Distinct clean provider rows with ``FirstName || ' ' || LastName``."""
    return (providers.where(F.col("ProviderID").isNotNull() & F.col("FirstName").isNotNull())
            .select("ProviderID", "FirstName", "LastName").distinct()
            .select(F.col("ProviderID").alias("_prov_id"),
                    F.concat(F.col("FirstName"), F.lit(" "), F.col("LastName"))
                    .alias("ProviderName")))


def department_names(departments: DataFrame) -> DataFrame:
    return (departments.where(F.col("DeptID").isNotNull() & F.col("Name").isNotNull())
            .select("DeptID", "Name", "datasource").distinct()
            .select(F.col("DeptID").alias("_dept_id"), F.col("datasource").alias("_dept_src"),
                    "Name"))


def join_provider(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Every matching clean provider row; unmatched facts keep NULL names."""
    names = provider_names(providers)
    return fact.join(names, fact["FK_ProviderID"] == names["_prov_id"], "left").drop("_prov_id")


def join_department(fact: DataFrame, departments: DataFrame) -> DataFrame:
    """Every clean department row with the same raw ID and hospital."""
    depts = department_names(departments)
    cond = (fact["DeptID"] == depts["_dept_id"]) & (fact["datasource"] == depts["_dept_src"])
    return (fact.join(depts, cond, "left")
            .withColumn("SRC_Dept_ID", F.col("_dept_id"))
            .drop("_dept_id", "_dept_src"))


def monthly_charges(fact: DataFrame, providers: DataFrame, departments: DataFrame,
                    year: int) -> DataFrame:
    """Charges and payments per provider name, department name and service month."""
    lines = fact.where(year_range("ServiceDate", year))
    joined = join_department(join_provider(lines, providers), departments)
    return (
        joined.groupBy("ProviderName", "Name", yyyymm("ServiceDate").alias("yyyymm"))
        .agg(F.sum("Amount").cast(MONEY).alias("Total_Charge_Amount"),
             F.sum("PaidAmount").cast(MONEY).alias("Total_Paid_Amount"))
        .orderBy("ProviderName", "yyyymm", "Name")
    )


def report_fact(spark: SparkSession, root: str) -> DataFrame:
    return E.with_fact_keys(E.fact_rows(spark, root, "PaidAmount"))


def monthly_charges_report(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Flagship report: monthly charges and payments for one service year."""
    return monthly_charges(report_fact(spark, root), E.read_table(spark, root, "providers"),
                           E.read_table(spark, root, "departments"), year)


def charges_by_provider_department(spark: SparkSession, root: str,
                                   measure: str = "Amount") -> DataFrame:
    """Total charges per provider name and raw department ID, all service dates.

    ``measure="PaidAmount"`` gives the variant of the report that sums
    payments under the charge heading.
    """
    joined = join_department(join_provider(report_fact(spark, root),
                                           E.read_table(spark, root, "providers")),
                             E.read_table(spark, root, "departments"))
    return (joined.groupBy("ProviderName", "SRC_Dept_ID")
            .agg(F.sum(measure).cast(MONEY).alias("TotalChargeAmount")))


# Reference SQL (DuckDB) of the flagship report over the raw tables.
MONTHLY_CHARGES_REPORT_SQL = f"""
WITH {E.CURRENT_TRANSACTIONS_SQL},
prov AS (SELECT DISTINCT ProviderID, FirstName, LastName FROM providers
         WHERE ProviderID IS NOT NULL AND FirstName IS NOT NULL),
dept AS (SELECT DISTINCT DeptID, Name, datasource FROM departments
         WHERE DeptID IS NOT NULL AND Name IS NOT NULL)
SELECT p.FirstName || ' ' || p.LastName AS ProviderName, d.Name,
       strftime(f.ServiceDate, '%Y%m') AS yyyymm,
       CAST(SUM(f.Amount) AS DECIMAL(18,2)) AS Total_Charge_Amount,
       CAST(SUM(f.PaidAmount) AS DECIMAL(18,2)) AS Total_Paid_Amount
FROM fact f
LEFT JOIN prov p ON p.ProviderID = f.FK_ProviderID
LEFT JOIN dept d ON d.DeptID = f.DeptID AND d.datasource = f.datasource
WHERE f.ServiceDate >= DATE '2024-01-01' AND f.ServiceDate < DATE '2025-01-01'
GROUP BY ALL
"""

CHARGES_BY_PROVIDER_DEPARTMENT_SQL = f"""
WITH {E.CURRENT_TRANSACTIONS_SQL},
prov AS (SELECT DISTINCT ProviderID, FirstName, LastName FROM providers
         WHERE ProviderID IS NOT NULL AND FirstName IS NOT NULL),
dept AS (SELECT DISTINCT DeptID, Name, datasource FROM departments
         WHERE DeptID IS NOT NULL AND Name IS NOT NULL)
SELECT p.FirstName || ' ' || p.LastName AS ProviderName, d.DeptID AS SRC_Dept_ID,
       CAST(SUM(f.Amount) AS DECIMAL(18,2)) AS TotalChargeAmount
FROM fact f
LEFT JOIN prov p ON p.ProviderID = f.FK_ProviderID
LEFT JOIN dept d ON d.DeptID = f.DeptID AND d.datasource = f.datasource
GROUP BY ALL
"""
