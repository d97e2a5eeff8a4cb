"""The whole pipeline in one run: sources to bronze, silver, gold and the report.

All steps share one run time and one table store. Each published table is a
new committed version, so readers never see a table empty or half-written,
and a rerun after a stop at any step rewrites the same tables from the same
inputs: extracts count as loaded only once silver has taken them in. Silver
histories are merged rather than rebuilt: a run whose bronze extract holds rows
already seen leaves every history unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.functions.columns import as_date, as_timestamp
from carecycle.plans import codesets, gold, reports, silver
from carecycle.plans import entities as E
from carecycle.session import new_run_dir, written
from carecycle.sources import ingest, landing
from carecycle.sources.storage import TableStore
from carecycle.sources.tables import RAW_SCHEMAS, read_table
from carecycle.streaming.jobs import read_sink

DEFAULT_RUN_TS = "2025-01-01T00:00:00+00:00"


def _bronze_union(store: TableStore, config_entries: list[ingest.LoadEntry],
                  table: str) -> DataFrame | None:
    """The bronze extracts of one EMR table across hospitals."""
    frames = [store.read("bronze", ingest.bronze_name(e)) for e in config_entries
              if e.table == table]
    frames = [f for f in frames if f is not None]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _in_parallel(*steps: Callable[[], object], workers: int = 6) -> list:
    """Run independent steps of one layer as concurrent Spark jobs; errors propagate."""
    with ThreadPoolExecutor(max_workers=min(workers, len(steps))) as pool:
        return [f.result() for f in [pool.submit(step) for step in steps]]


def refresh(spark: SparkSession, root: str, store: TableStore, run_ts=DEFAULT_RUN_TS,
            year: int = 2024) -> DataFrame:
    """Run every layer once at ``run_ts`` and return the monthly charge report.

    Steps within a layer do not depend on each other and run as concurrent
    Spark jobs; each layer starts when the one below has been published.
    """
    run_ts = as_timestamp(run_ts)

    def read(name: str) -> DataFrame:
        return read_table(spark, root, name)

    # Sources to bronze: EMR extraction, landed files,
    # code-set extracts.
    config = read("load_config")

    def land_icd() -> None:
        icd_rows, skipped = codesets.build_icd_extract(spark, read("icd_responses"),
                                                       as_date(run_ts))
        store.publish(icd_rows, "bronze", "icd_codes_extract")
        store.publish(skipped, "bronze", "icd_skipped_urls")

    def land_npi() -> None:
        npi_rows = written(codesets.build_npi_extract(read("npi_responses"), as_date(run_ts)), "npi-extract")
        if not npi_rows.isEmpty():
            store.publish(npi_rows, "bronze", "npi_extract")

    loads, *_ = _in_parallel(
        lambda: ingest.run_ingest(spark, config, ingest.emr_source(read), store, run_ts, log_at_once=False),
        lambda: landing.land_claims(read("claims"), store),
        lambda: landing.land_cpt_codes(read("cpt_codes"), store),
        land_icd, land_npi)

    # Bronze to silver.
    entries = ingest.active_loads(config)
    providers = _bronze_union(store, entries, "providers")
    departments = _bronze_union(store, entries, "departments")

    def silver_patients() -> None:
        def extracted(hospital: str, table: str) -> DataFrame:
            """All active extracts of a hospital's patients; no rows if it has none."""
            found = read(table).limit(0)
            for e in entries:
                if e.table == "patients" and e.datasource == hospital:
                    found = found.unionByName(store.read("bronze", ingest.bronze_name(e)).select(*found.columns))
            return found

        if any(e.table == "patients" for e in entries):
            raw = E.raw_patients(extracted("hos-a", "patients_hosa"), extracted("hos-b", "patients_hosb"))
            store.publish(E.merge_patient_history(store.read("silver", "patients"), raw),
                          "silver", "patients")

    def silver_encounters() -> None:
        enc = _bronze_union(store, entries, "encounters")
        if store.exists(store.path("bronze", "encounters_stream")):
            streamed = read_sink(store, "encounters_stream", RAW_SCHEMAS["encounters"])
            enc = streamed if enc is None else enc.unionByName(streamed)
        if enc is not None:
            store.publish(E.merge_encounter_history(store.read("silver", "encounters"), enc),
                          "silver", "encounters")

    def silver_transactions() -> None:
        txn = _bronze_union(store, entries, "transactions")
        if txn is not None:
            raw_txn = txn.select(*E.TRANSACTION_RAW).withColumnRenamed("TransactionID",
                                                                       "SRC_TransactionID")
            store.publish(E.merge_transaction_history(store.read("silver", "transactions"),
                                                      raw_txn), "silver", "transactions")

    def silver_claims() -> None:
        claims = store.read("bronze", "claims")
        claims = claims.unionByName(read_sink(store, "claims_stream", claims.schema))
        store.publish(E.merge_claim_history(store.read("silver", "claims"), E.raw_claims_from_bronze(claims)),
                      "silver", "claims")

    def silver_icd() -> None:
        icd_batch = codesets.build_silver_icd_codes(store.read("bronze", "icd_codes_extract"))
        icd_target = store.read("silver", "icd_codes")
        store.publish(icd_batch if icd_target is None else
                      codesets.upsert_codes(icd_target, icd_batch), "silver", "icd_codes")

    _in_parallel(
        silver_patients, silver_encounters, silver_transactions, silver_claims, silver_icd,
        lambda: store.publish(silver.build_providers(providers), "silver", "providers"),
        lambda: store.publish(silver.build_departments(departments), "silver", "departments"),
        lambda: store.publish(silver.merge_cpt_codes(store.read("silver", "cptcodes"),
                                                     store.read("bronze", "cpt_codes"), run_ts),
                              "silver", "cptcodes"),
        lambda: store.publish(codesets.merge_npi_history(store.read("silver", "npi_extract"),
                                                         read("npi_responses")), "silver", "npi_extract"))

    ingest.log_loads(store, loads)

    # Silver to gold.
    def gold_fact() -> DataFrame:
        txn_hist = store.read("silver", "transactions")
        fact = gold.build_fact_transactions(
            txn_hist.where(F.col("is_current") & ~F.col("is_quarantined")), run_ts)
        return store.publish(fact, "gold", "fact_transactions")

    def gold_patients() -> DataFrame:
        pat_hist = store.read("silver", "patients")
        dim = gold.build_dim_patients(pat_hist.where(F.col("is_current")
                                                     & F.col("PatientKey").isNotNull()))
        return store.publish(dim, "gold", "dim_patients")

    fact, _, dim_prov, dim_dept, _, _ = _in_parallel(
        gold_fact, gold_patients,
        lambda: store.publish(gold.build_dim_providers(providers), "gold", "provider"),
        lambda: store.publish(gold.build_dim_departments(departments), "gold", "dim_dept"),
        lambda: store.publish(codesets.build_dim_diagnosis(store.read("silver", "icd_codes"),
                                                           run_ts), "gold", "icd_codes"),
        lambda: store.publish(codesets.build_dim_npi(store.read("silver", "npi_extract"),
                                                     run_ts), "gold", "dim_npi"))

    # Gold to the report.
    report = reports.monthly_charges(
        fact.withColumn("DeptID", F.col("FK_DeptID")),
        dim_prov.select(F.col("provider_id").alias("ProviderID"), "FirstName", "LastName"),
        dim_dept.select(F.col("Dept_id").alias("DeptID"), "Name", "datasource"), year)
    return store.publish(report, "gold", "monthly_charges_report")


def end_to_end_refresh(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS,
                       store: TableStore | None = None) -> DataFrame:
    """One run on empty storage with an empty audit log; returns the 2024 report."""
    store = store or TableStore(spark, new_run_dir(spark, "end_to_end_refresh"))
    return refresh(spark, root, store, run_ts)


# Reference SQL (DuckDB): the run's report equals the flagship report over the
# raw tables.
END_TO_END_REFRESH_SQL = reports.MONTHLY_CHARGES_REPORT_SQL
