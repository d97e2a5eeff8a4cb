"""Ingestion jobs over a data folder: EMR extraction runs and file landing.

Each job runs against its own table store under the session's checkpoint
folder, seeded from the folder's audit log where one is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecycle.session import new_run_dir
from carecycle.sources import ingest, landing
from carecycle.sources.storage import TableStore
from carecycle.sources.tables import read_table

DEFAULT_RUN_TS = "2025-01-01T00:00:00+00:00"


def _store(spark: SparkSession, store: TableStore | None, label: str) -> TableStore:
    return store or TableStore(spark, new_run_dir(spark, label))


def emr_ingest_run(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS,
                   store: TableStore | None = None) -> DataFrame:
    """One config-driven extraction run; returns the audit rows it appended."""
    store = _store(spark, store, "emr_ingest_run")
    ingest.seed_audit_log(store, read_table(spark, root, "load_logs"))
    source_for = ingest.emr_source(lambda name: read_table(spark, root, name))
    return ingest.run_ingest(spark, read_table(spark, root, "load_config"), source_for, store,
                             run_ts)


def emr_full_reload(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS,
                    store: TableStore | None = None) -> DataFrame:
    """Empty the audit log and reload every active table from the beginning.

    Returns the audit log afterwards: exactly the rows of this run.
    """
    store = _store(spark, store, "emr_full_reload")
    ingest.seed_audit_log(store, read_table(spark, root, "load_logs"))
    source_for = ingest.emr_source(lambda name: read_table(spark, root, name))
    ingest.run_ingest(spark, read_table(spark, root, "load_config"), source_for, store, run_ts,
                      full_reload=True)
    return store.read("audit", "load_logs", ingest.AUDIT_SCHEMA)


def claims_landing_to_bronze(spark: SparkSession, root: str,
                             store: TableStore | None = None) -> DataFrame:
    """Landed claim rows, tagged with their hospital by path, replace bronze claims."""
    store = _store(spark, store, "claims_landing")
    return landing.land_claims(read_table(spark, root, "claims"), store)


def cpt_landing_to_bronze(spark: SparkSession, root: str,
                          store: TableStore | None = None) -> DataFrame:
    """The landed procedure-code list replaces bronze procedure codes."""
    store = _store(spark, store, "cpt_landing")
    return landing.land_cpt_codes(read_table(spark, root, "cpt_codes"), store)


# ------------------------------------------------ reference SQL (DuckDB)

_SOURCE_ROWS_SQL = """
src AS (
  SELECT 'hos-a' AS ds, 'patients' AS tbl, CAST(ModifiedDate AS DATE) AS m,
    CAST(NULL AS DATE) AS u FROM patients_hosa
  UNION ALL SELECT 'hos-b', 'patients', NULL, CAST(Updated_Date AS DATE) FROM patients_hosb
  UNION ALL SELECT datasource, 'encounters', ModifiedDate, NULL FROM encounters
  UNION ALL SELECT datasource, 'transactions', ModifiedDate, NULL FROM billing_transactions
  UNION ALL SELECT datasource, 'providers', NULL, NULL FROM providers
  UNION ALL SELECT datasource, 'departments', NULL, NULL FROM departments
)"""

_RUN_SQL = """
SELECT e.datasource AS data_source, e.tablename, count(s.tbl) AS numberofrowscopied,
  CASE WHEN lower(e.loadtype) = 'incremental' THEN e.watermark ELSE '' END
    AS watermarkcolumnname,
  TIMESTAMP '2025-01-01 00:00:00' AS loaddate
FROM e LEFT JOIN src s ON s.ds = e.datasource AND s.tbl = split_part(e.tablename, '.', 2)
  AND (lower(e.loadtype) <> 'incremental'
       OR (CASE e.watermark WHEN 'ModifiedDate' THEN s.m WHEN 'Updated_Date' THEN s.u END)
          >= e.since)
GROUP BY ALL
"""

EMR_INGEST_RUN_SQL = f"""
WITH {_SOURCE_ROWS_SQL},
wm AS (SELECT data_source, tablename, CAST(max(loaddate) AS DATE) AS d FROM load_logs
       WHERE loaddate IS NOT NULL GROUP BY ALL),
e AS (SELECT c.*, coalesce(w.d, DATE '1900-01-01') AS since
      FROM (SELECT DISTINCT * FROM load_config) c
      LEFT JOIN wm w ON w.data_source = c.datasource AND w.tablename = c.tablename
      WHERE c.is_active = 1)
{_RUN_SQL}"""

EMR_FULL_RELOAD_SQL = f"""
WITH {_SOURCE_ROWS_SQL},
e AS (SELECT *, DATE '1900-01-01' AS since FROM (SELECT DISTINCT * FROM load_config)
      WHERE is_active = 1)
{_RUN_SQL}"""

CLAIMS_LANDING_TO_BRONZE_SQL = """
SELECT * EXCLUDE (source_file),
  CASE WHEN contains(source_file, 'hospital1') THEN 'hosa'
       WHEN contains(source_file, 'hospital2') THEN 'hosb' END AS datasource
FROM claims
"""

CPT_LANDING_TO_BRONZE_SQL = "SELECT * FROM cpt_codes"
