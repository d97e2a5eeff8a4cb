"""Gold star schema: one transaction fact and its dimensions.

Each job is a full refresh from clean, current rows, published as a new
committed table version so readers never see an empty or partial table.
The ``build_*`` functions return the DataFrame; the job functions of
``(spark, root)`` also publish it when given a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.functions.columns import source_key, ts_lit
from carecycle.plans import entities as E
from carecycle.session import new_run_dir
from carecycle.sources.storage import TableStore
from carecycle.sources.tables import read_table

DEFAULT_RUN_TS = "2025-01-01T00:00:00+00:00"

FACT_COLUMNS = ["TransactionID", "SRC_TransactionID", "EncounterID", "FK_PatientID",
                "FK_ProviderID", "FK_DeptID", "ICDCode", "ProcedureCode", "VisitType",
                "ServiceDate", "PaidDate", "Amount", "AmountType", "PaidAmount", "ClaimID",
                "datasource", "refreshed_at"]
DIM_PATIENT_COLUMNS = ["PatientKey", "SRC_PatientID", "FirstName", "LastName", "MiddleName",
                       "SSN", "PhoneNumber", "DOB", "Gender", "Address", "datasource"]


def _publish(df: DataFrame, store: TableStore | None, name: str) -> DataFrame:
    return store.publish(df, "gold", name) if store is not None else df


def _store(spark: SparkSession, store: TableStore | None, label: str) -> TableStore:
    return store or TableStore(spark, new_run_dir(spark, label))


def build_fact_transactions(current_clean: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The fact from current, clean silver transactions."""
    return (E.with_fact_keys(current_clean)
            .withColumn("refreshed_at", ts_lit(run_ts))
            .select(*FACT_COLUMNS))


def fact_transactions(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS,
                      store: TableStore | None = None) -> DataFrame:
    """Publish the transaction fact: current, clean charge lines with derived keys."""
    return _publish(build_fact_transactions(E.fact_rows(spark, root), run_ts),
                    _store(spark, store, "gold_fact_transactions"), "fact_transactions")


def build_dim_patients(current: DataFrame) -> DataFrame:
    """Patients whose current version is clean; a later quarantined version removes one."""
    return current.where(~F.col("is_quarantined")).select(*DIM_PATIENT_COLUMNS)


def dim_patients(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Publish the patient dimension: current, clean version of every patient key."""
    return _publish(build_dim_patients(E.current_patients(spark, root)),
                    _store(spark, store, "gold_dim_patients"), "dim_patients")


def build_dim_providers(providers: DataFrame) -> DataFrame:
    return (providers.where(F.col("ProviderID").isNotNull() & F.col("FirstName").isNotNull())
            .select(F.col("ProviderID").alias("provider_id"), "FirstName", "LastName",
                    F.col("DeptID").alias("dept_id"), F.col("NPI").alias("npi"), "datasource")
            .distinct())


def dim_providers(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Publish the provider dimension from clean provider master rows."""
    return _publish(build_dim_providers(read_table(spark, root, "providers")),
                    _store(spark, store, "gold_dim_providers"), "provider")


def build_dim_departments(departments: DataFrame) -> DataFrame:
    return (departments.where(F.col("DeptID").isNotNull() & F.col("Name").isNotNull())
            .select(F.col("DeptID").alias("SRC_Dept_id"),
                    source_key("DeptID").alias("Dept_id"), "Name", "datasource")
            .distinct())


def dim_departments(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Publish the department dimension with raw and source-qualified keys."""
    return _publish(build_dim_departments(read_table(spark, root, "departments")),
                    _store(spark, store, "gold_dim_departments"), "dim_dept")


# ------------------------------------------------ reference SQL (DuckDB)

GOLD_FACT_TRANSACTIONS_SQL = f"""
WITH {E.CURRENT_TRANSACTIONS_SQL}
SELECT TxnKey AS TransactionID, TransactionID AS SRC_TransactionID, EncounterID, FK_PatientID,
  FK_ProviderID, FK_DeptID, ICDCode, ProcedureCode, VisitType, ServiceDate, PaidDate, Amount,
  AmountType, PaidAmount, ClaimID, datasource, TIMESTAMP '2025-01-01 00:00:00' AS refreshed_at
FROM fact
"""

GOLD_DIM_PATIENTS_SQL = """
WITH p AS (
  SELECT PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address,
    ModifiedDate, 'hos-a' AS datasource FROM patients_hosa
  UNION ALL
  SELECT ID, F_Name, L_Name, M_Name, SSN, PhoneNumber, Gender, DOB, Address, Updated_Date,
    'hos-b' FROM patients_hosb
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY PatientID, datasource ORDER BY ModifiedDate DESC,
    PatientID DESC NULLS LAST, FirstName DESC NULLS LAST, LastName DESC NULLS LAST,
    MiddleName DESC NULLS LAST, SSN DESC NULLS LAST, PhoneNumber DESC NULLS LAST,
    Gender DESC NULLS LAST, DOB DESC NULLS LAST, Address DESC NULLS LAST) AS rn
  FROM p WHERE PatientID IS NOT NULL AND ModifiedDate IS NOT NULL
)
SELECT PatientID || '-' || datasource AS PatientKey, PatientID AS SRC_PatientID, FirstName,
  LastName, MiddleName, SSN, PhoneNumber, DOB, Gender, Address, datasource
FROM r
WHERE rn = 1 AND DOB IS NOT NULL AND FirstName IS NOT NULL AND lower(FirstName) <> 'null'
"""

GOLD_DIM_PROVIDERS_SQL = """
SELECT DISTINCT ProviderID AS provider_id, FirstName, LastName, DeptID AS dept_id, NPI AS npi,
  datasource
FROM providers WHERE ProviderID IS NOT NULL AND FirstName IS NOT NULL
"""

GOLD_DIM_DEPARTMENTS_SQL = """
SELECT DISTINCT DeptID AS SRC_Dept_id, DeptID || '-' || datasource AS Dept_id, Name, datasource
FROM departments WHERE DeptID IS NOT NULL AND Name IS NOT NULL
"""
