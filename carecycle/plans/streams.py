"""Streaming jobs run over a data folder until every landed row is processed.

Each job starts its streaming query with an ``availableNow`` trigger (process
what has landed, then stop), keeps its checkpoint under the session's
checkpoint folder, and returns the resulting table. Run on a schedule, the
same call picks up only newly landed files; run with a processing-time
trigger, the query keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecycle.plans import entities as E
from carecycle.plans.ingestion import CLAIMS_LANDING_TO_BRONZE_SQL
from carecycle.plans.silver import SILVER_PATIENTS_SQL
from carecycle.session import new_run_dir
from carecycle.sources.storage import TableStore
from carecycle.sources.tables import RAW_SCHEMAS, table_path
from carecycle.streaming import jobs


def _source(spark: SparkSession, root: str, name: str, max_files: int | None) -> DataFrame:
    return jobs.read_stream(spark, table_path(root, name), max_files, RAW_SCHEMAS[name])


def _setup(spark: SparkSession, label: str, store: TableStore | None) -> tuple[TableStore, str]:
    store = store or TableStore(spark, new_run_dir(spark, label))
    return store, f"{store.root}/_checkpoints/{label}"


def claims_stream_to_bronze(spark: SparkSession, root: str, store: TableStore | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Landed claim rows appended to bronze exactly once, tagged by path."""
    store, ck = _setup(spark, "claims_stream", store)
    q = jobs.claims_to_bronze(_source(spark, root, "claims", max_files),
                              store, ck)
    q.awaitTermination()
    return jobs.read_sink(store, "claims_stream")


def encounter_stream_dedup(spark: SparkSession, root: str, store: TableStore | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Each distinct encounter row appended to bronze once."""
    store, ck = _setup(spark, "encounter_stream", store)
    q = jobs.encounters_dedup(_source(spark, root, "encounters", max_files),
                              store, ck)
    q.awaitTermination()
    return jobs.read_sink(store, "encounters_stream")


def claim_status_stream(spark: SparkSession, root: str, store: TableStore | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Latest status and paid amount of every claim, maintained per micro-batch."""
    store, ck = _setup(spark, "claim_status", store)
    q = jobs.claim_status(_source(spark, root, "claims", max_files),
                          store, ck)
    q.awaitTermination()
    return jobs.claim_status_table(store)


def transaction_daily_totals_stream(spark: SparkSession, root: str,
                                    store: TableStore | None = None,
                                    max_files: int | None = None) -> DataFrame:
    """Per-hospital daily charge totals over the current version of each line."""
    store, ck = _setup(spark, "txn_daily_totals", store)
    q = jobs.transaction_daily_totals(
        _source(spark, root, "billing_transactions", max_files), store, ck)
    q.awaitTermination()
    return jobs.daily_totals_table(store)


def patient_history_stream(spark: SparkSession, root: str, store: TableStore | None = None,
                           max_files: int | None = None) -> DataFrame:
    """The type 2 patient history maintained from both hospitals' patient streams."""
    store, ck = _setup(spark, "patient_history", store)
    q = jobs.patient_history(
        _source(spark, root, "patients_hosa", max_files),
        _source(spark, root, "patients_hosb", max_files), store, ck)
    q.awaitTermination()
    return jobs.patient_history_table(store)


# ------------------------------------------------ reference SQL (DuckDB)

# The streams end where the batch jobs do: bronze claims as landed, and the
# silver patient history.
CLAIMS_STREAM_TO_BRONZE_SQL = CLAIMS_LANDING_TO_BRONZE_SQL
PATIENT_HISTORY_STREAM_SQL = SILVER_PATIENTS_SQL

ENCOUNTER_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM encounters"

CLAIM_STATUS_STREAM_SQL = f"""
WITH {E.CURRENT_CLAIMS_SQL}
SELECT ClaimKey AS ClaimID, datasource, ClaimStatus, ClaimAmount, PaidAmount,
  ModifiedDate AS SRC_ModifiedDate
FROM claim_clean
"""

TRANSACTION_DAILY_TOTALS_STREAM_SQL = f"""
WITH {E.CURRENT_TRANSACTIONS_SQL}
SELECT datasource, ServiceDate, count(*) AS lines, CAST(sum(Amount) AS DECIMAL(18,2)) AS charges,
  CAST(sum(coalesce(PaidAmount, 0)) AS DECIMAL(18,2)) AS payments
FROM fact WHERE ServiceDate IS NOT NULL GROUP BY ALL
"""
