"""The regular later run: newly arrived source rows are merged into silver tables that hold history.

Tables are created with declared columns and types before their first rows
arrive, and every later write keeps them. A merge renews only the keys that
arrived; the history of all others stays as it is, also where their source rows are long gone.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.functions.columns import as_date, date_text, utc_date
from carecycle.plans import codesets, gold
from carecycle.plans import entities as E
from carecycle.session import new_run_dir
from carecycle.sources.storage import TableStore
from carecycle.sources.tables import GOLD_SCHEMAS, HISTORY_SCHEMAS, read_table

DEFAULT_SINCE = "2024-05-01"
DEFAULT_RUN_TS = "2025-01-01T00:00:00+00:00"
#: Silver histories and the keys of their records.
KEYS = {"patients": "PatientKey", "encounters": "EncounterID", "transactions": "TransactionID",
        "claims": "ClaimID", "npi_extract": "npi_id"}


def create_tables(store: TableStore) -> None:
    """Create the silver histories and gold tables that do not exist yet, without rows."""
    for layer, schemas in (("silver", HISTORY_SCHEMAS), ("gold", GOLD_SCHEMAS)):
        for name, schema in schemas.items():
            if store.read(layer, name) is None:
                store.publish(store.spark.createDataFrame([], schema), layer, name)


def replace_table(store: TableStore, rows: DataFrame, layer: str, name: str) -> DataFrame:
    """Publish ``rows`` with the columns and types that the table was created with.

    Silver histories are clustered by key, so the next merge shuffles only what arrived.
    """
    kept = store.read(layer, name).schema
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in kept.fields])
    return (store.publish_clustered(rows, layer, name, KEYS[name]) if layer == "silver"
            else store.publish(rows, layer, name))


def merge_arrivals(spark: SparkSession, root: str, store: TableStore, since: date | None = None,
                   before: date | None = None) -> None:
    """Merge the source rows dated from ``since`` until before ``before`` into the silver histories.

    Rows are dated by their modification date, registry pages by their fetch; undated rows
    are never loaded. Registry search pages have no date of their own and always take part.
    """
    def dated(rows: DataFrame, day: Column) -> DataFrame:
        rows = rows.where(day.isNotNull())
        rows = rows if since is None else rows.where(day >= F.lit(since))
        return rows if before is None else rows.where(day < F.lit(before))

    pages = read_table(spark, root, "npi_responses")
    is_detail = F.coalesce(F.col("url").contains("number="), F.lit(False))
    arrivals: dict[str, tuple[Callable[[DataFrame, DataFrame], DataFrame], DataFrame]] = {
        "patients": (E.merge_patient_history, dated(E.patients(spark, root), F.col("_batch"))),
        "encounters": (E.merge_encounter_history, dated(E.encounters(spark, root), F.col("ModifiedDate"))),
        "transactions": (E.merge_transaction_history, dated(E.transactions(spark, root), F.col("ModifiedDate"))),
        "claims": (E.merge_claim_history, dated(E.claims(spark, root), date_text("ModifiedDate"))),
        "npi_extract": (codesets.merge_npi_history, dated(pages.where(is_detail), utc_date("fetched_at"))
                        .unionByName(pages.where(~is_detail))),
    }
    for name, (merge, rows) in arrivals.items():
        replace_table(store, merge(store.read("silver", name), rows), "silver", name)


def republish_gold(store: TableStore, run_ts=DEFAULT_RUN_TS) -> None:
    """Publish the patient, registry and transaction tables from the silver histories."""
    current = store.read("silver", "transactions").where(F.col("is_current") & ~F.col("is_quarantined"))
    patients = store.read("silver", "patients").where(F.col("is_current") & F.col("PatientKey").isNotNull())
    replace_table(store, gold.build_fact_transactions(current, run_ts), "gold", "fact_transactions")
    replace_table(store, gold.build_dim_patients(patients), "gold", "dim_patients")
    replace_table(store, codesets.build_dim_npi(store.read("silver", "npi_extract"), run_ts), "gold", "dim_npi")


def changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row that says what happened to a history: versions, new and changed keys, current rows."""
    old = before.groupBy(F.col(key).alias("_old")).agg(F.count(F.lit(1)).alias("_before"))
    new = after.groupBy(F.col(key).alias("_new")).agg(F.count(F.lit(1)).alias("_after"),
                                                      F.count_if("is_current").alias("_current"))

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0).cast("long"))

    return old.join(new, F.col("_old") == F.col("_new"), "full_outer").agg(
        total("_before").alias("versions_before"), (total("_after") - total("_before")).alias("versions_added"),
        F.count_if(F.col("_new").isNotNull() & F.col("_old").isNull()).alias("new_keys"),
        F.count_if(F.col("_old").isNotNull() & (F.col("_after") > F.col("_before"))).alias("changed_keys"),
        total("_current").alias("current_rows"))


def incremental_refresh(spark: SparkSession, root: str, since=DEFAULT_SINCE, run_ts=DEFAULT_RUN_TS,
                        store: TableStore | None = None) -> DataFrame:
    """What the run for rows dated on or after ``since`` changed in the tables that the run before it left.

    On a store without tables, a first run loads everything dated earlier.
    """
    store, since = store or TableStore(spark, new_run_dir(spark, "incremental_refresh")), as_date(since)
    if store.read("silver", "patients") is None:
        create_tables(store)
        merge_arrivals(spark, root, store, before=since)
    before = {name: store.read("silver", name) for name in KEYS}
    merge_arrivals(spark, root, store, since=since)
    republish_gold(store, run_ts)
    report = None
    for name, key in KEYS.items():
        row = changes(before[name], store.read("silver", name), key).select(
            F.lit("npi" if name == "npi_extract" else name).alias("table_name"), "*")
        report = row if report is None else report.unionByName(row)
    return report
