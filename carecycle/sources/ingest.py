"""Config-driven extraction of the hospitals' EMR tables to bronze.

The load configuration lists one entry per (hospital database, table): full
or incremental, the watermark column, whether it is active and the bronze
target folder. A run, all at one run time:

1. reads the active entries (the only data collected to the driver, with the
   per-entry watermarks and row counts);
2. per entry, in parallel Spark jobs: archives the previous bronze extract
   under ``archive/<year>/<month>/<day>`` of the run time, copies the source
   rows (all of them, or those with a watermark on or after the calendar date
   of the entry's last logged load) stamped with the hospital, and replaces
   the bronze extract with them;
3. appends one audit row per entry only after all writes succeeded.

Because the audit row is written last, a run that stops midway leaves the
old watermark in place and the next run extracts the same rows again: rows
may be copied twice but never skipped.

Sources are given as a mapping from the source table name to a DataFrame, so
a JDBC read (``spark.read.jdbc`` with partitioning), a Parquet landing zone
or a test frame all work; the watermark filter is pushed into the source scan.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType, StringType, StructField, StructType, TimestampType,
)

from carecycle.functions.columns import as_timestamp, utc_date
from carecycle.sources.storage import TableStore

EPOCH = date(1900, 1, 1)
AUDIT_SCHEMA = StructType([
    StructField("data_source", StringType()),
    StructField("tablename", StringType()),
    StructField("numberofrowscopied", LongType()),
    StructField("watermarkcolumnname", StringType()),
    StructField("loaddate", TimestampType()),
])


@dataclass(frozen=True)
class LoadEntry:
    database: str
    datasource: str
    tablename: str
    loadtype: str
    watermark: str | None
    targetpath: str

    @property
    def table(self) -> str:
        """The table part of ``schema.table``."""
        return self.tablename.split(".", 1)[-1]

    @property
    def incremental(self) -> bool:
        return self.loadtype.strip().lower() == "incremental"


def active_loads(config: DataFrame) -> list[LoadEntry]:
    """Active entries of the load configuration (a small table, collected).

    An entry listed twice is loaded once.
    """
    rows = (config.where(F.col("is_active") == 1)
            .select("database", "datasource", "tablename", "loadtype", "watermark",
                    "targetpath").distinct().collect())
    return sorted({LoadEntry(**r.asDict()) for r in rows},
                  key=lambda e: (e.datasource, e.tablename))


def last_watermarks(audit: DataFrame) -> dict[tuple[str, str], date]:
    """Per (hospital, table) the calendar date (UTC) of its latest logged load."""
    rows = (audit.where(F.col("loaddate").isNotNull())
            .groupBy("data_source", "tablename")
            .agg(utc_date(F.max("loaddate")).alias("last")).collect())
    return {(r["data_source"], r["tablename"]): r["last"] for r in rows}


def extract(source: DataFrame, entry: LoadEntry, since: date | None) -> DataFrame:
    """Rows to copy for an entry, stamped with its hospital.

    Incremental entries keep rows whose watermark is on or after midnight of
    ``since``; a NULL watermark is never copied.
    """
    rows = source
    if entry.incremental:
        wm = F.col(entry.watermark)
        start = F.lit(since)
        if isinstance(source.schema[entry.watermark].dataType, TimestampType):
            start = F.lit(as_timestamp(since))
        rows = rows.where(wm.isNotNull() & (wm >= start))
    return rows.withColumn("datasource", F.lit(entry.datasource))


def bronze_name(entry: LoadEntry) -> str:
    return f"{entry.targetpath}/{entry.table}"


def archive_previous(store: TableStore, entry: LoadEntry, run_ts: datetime) -> bool:
    """Add the current bronze extract of an entry to the archive of the run's day."""
    previous = store.read("bronze", bronze_name(entry))
    if previous is None:
        return False
    stamp = f"{run_ts:%Y}/{run_ts:%m}/{run_ts:%d}"
    store.append(previous, "bronze", f"{entry.targetpath}/archive/{stamp}/{entry.table}")
    return True


def run_ingest(spark: SparkSession, config: DataFrame,
               source_for: Callable[[LoadEntry], DataFrame], store: TableStore,
               run_ts, audit: DataFrame | None = None, full_reload: bool = False,
               parallelism: int = 4, log_at_once: bool = True) -> DataFrame:
    """Extract every active entry to bronze and return the new audit rows.

    ``audit`` defaults to the store's audit log. With ``full_reload`` the
    audit log is emptied first, so every entry loads from 1900-01-01.

    The next run extracts only what is newer than the log. A caller that passes the
    extracts on sets ``log_at_once`` to false and appends the returned rows itself once
    they have arrived (:func:`log_loads`); after a stop before that, the same rows come again.
    """
    run_ts = as_timestamp(run_ts)
    entries = active_loads(config)
    if full_reload:
        store.publish(spark.createDataFrame([], AUDIT_SCHEMA), "audit", "load_logs")
        marks: dict[tuple[str, str], date] = {}
    else:
        log = audit if audit is not None else store.read("audit", "load_logs", AUDIT_SCHEMA)
        marks = last_watermarks(log)

    def load(entry: LoadEntry) -> tuple:
        since = marks.get((entry.datasource, entry.tablename), EPOCH)
        rows = extract(source_for(entry), entry, since)
        archive_previous(store, entry, run_ts)
        counter = Observation(f"copied_{entry.datasource}_{entry.table}")
        store.publish(rows.observe(counter, F.count(F.lit(1)).alias("n")), "bronze",
                      bronze_name(entry))
        copied = int(counter.get["n"])
        wm = entry.watermark if entry.incremental else ""
        return (entry.datasource, entry.tablename, copied, wm or "", run_ts)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(entries)))) as pool:
        results = list(pool.map(load, entries))
    new_rows = spark.createDataFrame(results, AUDIT_SCHEMA)
    if log_at_once:
        log_loads(store, new_rows)
    return new_rows


def log_loads(store: TableStore, loads: DataFrame) -> None:
    store.append(loads, "audit", "load_logs")


# ------------------------------------------------------ EMR source tables

# Source table of each configured EMR table name; patients are kept per
# hospital in their own schemas, the other tables hold both hospitals.
PATIENT_TABLES = {"hos-a": "patients_hosa", "hos-b": "patients_hosb"}
SHARED_TABLES = {"transactions": "billing_transactions", "encounters": "encounters",
                 "providers": "providers", "departments": "departments"}


def emr_source(read: Callable[[str], DataFrame]) -> Callable[[LoadEntry], DataFrame]:
    """Map an entry to its source rows, given a reader of source tables by name."""
    def source_for(entry: LoadEntry) -> DataFrame:
        if entry.table == "patients":
            return read(PATIENT_TABLES[entry.datasource])
        df = read(SHARED_TABLES.get(entry.table, entry.table))
        return df.where(F.col("datasource") == entry.datasource).drop("datasource")
    return source_for


def seed_audit_log(store: TableStore, audit: DataFrame) -> None:
    """Start a store's audit log from an existing log table."""
    if store.read("audit", "load_logs") is None:
        store.append(audit.select(*[f.name for f in AUDIT_SCHEMA.fields]), "audit", "load_logs")
