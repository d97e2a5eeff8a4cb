"""Continuous versions of the landing and silver jobs, on Structured Streaming.

Sources are file streams over a landing folder (new files are picked up as
they land). Every query keeps its progress in a checkpoint folder, so a
restart resumes where it stopped:

* ``claims_to_bronze`` and ``encounters_dedup`` append to bronze through
  Spark's file sink, whose commit log makes the output exactly-once.
* ``claim_status`` and ``transaction_daily_totals`` add each micro-batch's own
  latest rows to a table, and its readers pick the latest of every key.
  ``compact_current`` merges the additions from time to time.
* ``patient_history`` merges each micro-batch into the silver table that the
  batch jobs read and write.

Writes carry the stream's id and the batch number. A replayed batch that was
committed is skipped, and a stream started anew with another checkpoint counts
as another stream, so no update is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carecycle.functions.columns import MONEY
from carecycle.operators.versions import latest_per_key
from carecycle.plans import entities as E
from carecycle.sources.landing import tag_claims
from carecycle.sources.storage import TableStore


def stream_glob(path: str) -> str:
    """A glob naming exactly ``path``: file streams need a folder or a pattern."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, max_files: int | None = None,
                schema: str | None = None) -> DataFrame:
    """A file stream of the Parquet dataset at ``path`` (a file or a folder).

    File streams need a schema up front: the declared one, else the dataset's.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_glob(path))


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ------------------------------------------------------ append-only bronze

def claims_to_bronze(stream: DataFrame, store: TableStore, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Tag each landed claim row with its hospital and append it to bronze claims."""
    out = store.path("bronze", "claims_stream")
    writer = (tag_claims(stream).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out)
              .outputMode("append"))
    return _run(writer, available_now)


def encounters_dedup(stream: DataFrame, store: TableStore, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append each distinct encounter row once; exact repeats (NULLs equal) are dropped.

    The de-duplication state holds one entry per distinct row seen, kept in
    the checkpoint's state store.
    """
    out = store.path("bronze", "encounters_stream")
    writer = (stream.dropDuplicates().writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out)
              .outputMode("append"))
    return _run(writer, available_now)


def read_sink(store: TableStore, name: str, schema: str | None = None) -> DataFrame:
    """A file-sink folder read through its commit log (committed batches only).

    With a schema, a folder that no stream has written yet has no rows.
    """
    path = store.path("bronze", name)
    if schema is None:
        return store.spark.read.parquet(path)
    if not store.exists(path):
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(path)


# ------------------------------------------------------- merged state tables

_CLAIM_STATE = ["ClaimID", "_batch", *E._CLAIM_ROW, "datasource"]


def _write_label(batch: DataFrame, batch_id: int) -> str:
    """The stream, which keeps its id as long as its checkpoint, and the batch."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def keyed_claims(landed: DataFrame) -> DataFrame:
    rows = E.raw_claims(landed).where(F.col("ClaimID").isNotNull() & F.col("_batch").isNotNull())
    return rows.select(*_CLAIM_STATE)


def latest_claims(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["ClaimID"], ["_batch"], _CLAIM_STATE[1:])


def claim_status(stream: DataFrame, store: TableStore, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep the current version of every claim as claim files stream in."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        store.append(latest_claims(keyed_claims(batch)), "state", "claims_current",
                     _write_label(batch, batch_id))

    writer = (stream.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def claim_status_table(store: TableStore) -> DataFrame:
    """Latest status and amounts of every current, unquarantined claim."""
    state = latest_claims(store.read("state", "claims_current"))
    cur = E.conform_claims(state).where(~F.col("is_quarantined"))
    return cur.select("ClaimID", "datasource", "ClaimStatus", "ClaimAmount", "PaidAmount",
                      "SRC_ModifiedDate")


_TXN_STATE = ["SRC_TransactionID", "datasource", *[c for c in E._TRANSACTION_ROW
                                                   if c not in ("SRC_TransactionID",
                                                                "datasource")]]


def latest_transactions(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["SRC_TransactionID", "datasource"], ["ModifiedDate"], _TXN_STATE)


def transaction_daily_totals(stream: DataFrame, store: TableStore, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keep the current version of every charge line, from which daily totals are summed."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.select(*E.TRANSACTION_RAW)
                .withColumnRenamed("TransactionID", "SRC_TransactionID")
                .where(F.col("SRC_TransactionID").isNotNull() & F.col("datasource").isNotNull()
                       & F.col("ModifiedDate").isNotNull()).select(*_TXN_STATE))
        store.append(latest_transactions(rows), "state", "transactions_current",
                     _write_label(batch, batch_id))

    writer = (stream.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def compact_current(store: TableStore) -> None:
    """Merge the additions to the current claims and charge lines; run it between two batches."""
    store.compact("state", "claims_current", latest_claims)
    store.compact("state", "transactions_current", latest_transactions)


def daily_totals_table(store: TableStore) -> DataFrame:
    state = latest_transactions(store.read("state", "transactions_current"))
    lines = (E.conform_transactions(state).where(~F.col("is_quarantined")
                                                 & F.col("ServiceDate").isNotNull()))
    return (lines.groupBy("datasource", "ServiceDate")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("Amount"), F.lit(0)).cast(MONEY).alias("charges"),
                 F.coalesce(F.sum(F.coalesce("PaidAmount", F.lit(0))), F.lit(0)).cast(MONEY)
                 .alias("payments")))


def merge_patient_history(history: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    """A patient history with a micro-batch of source rows merged in, late rows included.

    ``batch_rows`` are patient rows under the common names with ``datasource``;
    only keys present in the batch are rebuilt (see ``merge_history``).
    """
    return E.merge_patient_history(history, E.raw_patients_common(batch_rows))


def patient_history(stream_a: DataFrame, stream_b: DataFrame, store: TableStore,
                    checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the type 2 patient history from both hospitals' patient streams."""
    a = stream_a.select(*E.PATIENT_RAW).withColumn("datasource", F.lit("hos-a"))
    b = stream_b.select(*[F.col(c).alias(E.HOSB_PATIENT_RENAMES.get(c, c))
                          for c in stream_b.columns])
    b = b.select(*E.PATIENT_RAW).withColumn("datasource", F.lit("hos-b"))
    both = a.unionByName(b)

    def apply(batch: DataFrame, batch_id: int) -> None:
        history = store.read("silver", "patients")
        store.publish(merge_patient_history(history, batch), "silver", "patients",
                      _write_label(batch, batch_id))

    writer = (both.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def patient_history_table(store: TableStore) -> DataFrame:
    return store.read("silver", "patients")

