"""Landing zone to bronze: monthly claim files and the procedure-code list.

Landed files are CSV with a header. They are read as all-string rows whose
header is checked against the expected column names (``enforceSchema=False``):
a file whose header differs, reordered columns included, fails the load
instead of silently shifting values into the wrong columns. Each row keeps
the path it came from, which names its hospital.

The intake of claim files checks each file on its own instead: columns are bound
by name in any order, and a file that lacks one is left out and listed.
"""

from __future__ import annotations

import csv
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carecycle.plans.entities import CLAIM_COLUMNS, path_tag
from carecycle.sources.storage import TableStore

CPT_COLUMNS = ["cpt_codes", "procedure_code_descriptions", "procedure_code_category",
               "code_status"]


def scan_landing_csv(spark: SparkSession, paths: str | list[str], columns: list[str],
                     path_col: str = "source_file") -> DataFrame:
    """Every matching CSV file as string columns bound by header name, plus its path.

    Empty fields read as NULL. A file whose header differs from ``columns``
    (names or order) fails the read.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = (spark.read.option("header", True).option("enforceSchema", False)
          .option("mode", "FAILFAST").schema(schema).csv(paths))
    return df.withColumn(path_col, F.col("_metadata.file_path"))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Column names with spaces replaced by ``_`` and lower-cased (no trimming)."""
    return df.toDF(*[c.replace(" ", "_").lower() for c in df.columns])


def tag_claims(landed: DataFrame, path_col: str = "source_file") -> DataFrame:
    """The 18 claim columns unchanged plus the hospital tag of the file path."""
    return landed.select(*CLAIM_COLUMNS, path_tag(F.col(path_col)).alias("datasource"))


def land_claims(landed: DataFrame, store: TableStore, path_col: str = "source_file") -> DataFrame:
    """Replace bronze claims with the landed rows, tagged; returns bronze read back."""
    return store.publish(tag_claims(landed, path_col), "bronze", "claims")


def land_cpt_codes(landed: DataFrame, store: TableStore) -> DataFrame:
    """Replace bronze procedure codes with the landed list; returns bronze read back."""
    return store.publish(normalize_columns(landed).select(*CPT_COLUMNS), "bronze", "cpt_codes")


REJECTED_FILES = "source_file STRING, missing ARRAY<STRING>"


def csv_headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The column names of every CSV file below ``folder``; only first lines are read."""
    jvm = spark.sparkContext._jvm
    top = jvm.org.apache.hadoop.fs.Path(folder)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(top, True), {}
    while files.hasNext():
        path = files.next().getPath()
        if path.getName().endswith(".csv"):
            lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
            try:
                first = lines.readLine() or ""
            finally:
                lines.close()
            found[path.toString()] = next(csv.reader([first.removeprefix("\ufeff")]), [])
    return found


def read_claim_files(spark: SparkSession, paths: list[str], header: list[str]) -> DataFrame:
    """The claim columns of CSV files that share a header, with the file of each row; empty fields are NULL."""
    places = [f"_{i}" for i in range(len(header))]
    rows = (spark.read.options(header=True, multiLine=True, escape='"', mode="FAILFAST")
            .schema(StructType([StructField(c, StringType()) for c in places])).csv(paths))
    values = [F.nullif(F.col(places[header.index(c)]), F.lit("")).alias(c) for c in CLAIM_COLUMNS]
    return rows.select(*values, F.col("_metadata.file_path").alias("source_file"))


def take_in_claim_files(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Replace bronze claims with the claim files below ``folder`` and list what each file gave.

    A file must have every claim column exactly once, in any order; further columns are ignored. Other
    files are left where they are for correction, and ``bronze/rejected_claim_files`` names their
    missing or repeated columns. Files with equal headers are read together.
    """
    by_header, rejected = defaultdict(list), {}
    for path, header in csv_headers(spark, folder).items():
        wrong = [c for c in CLAIM_COLUMNS if header.count(c) != 1]
        if wrong:
            rejected[path] = wrong
        else:
            by_header[tuple(header)].append(path)
    rows = spark.createDataFrame([], ", ".join(f"{c} STRING" for c in [*CLAIM_COLUMNS, "source_file"]))
    for header, paths in by_header.items():
        rows = rows.unionByName(read_claim_files(spark, paths, list(header)))
    tag = path_tag(F.col("source_file"))
    bronze = store.publish(rows.withColumn("datasource", tag), "bronze", "claims")
    store.publish(spark.createDataFrame(list(rejected.items()), REJECTED_FILES), "bronze", "rejected_claim_files")

    def as_in_rows(path: str) -> str:
        """A path in the form in which Spark names the file of a row."""
        return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().toString()

    files = spark.createDataFrame(
        [(as_in_rows(p), True) for paths in by_header.values() for p in paths] + [(as_in_rows(p), False) for p in rejected],
        "source_file STRING, accepted BOOLEAN")
    loaded = bronze.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_loaded"), F.count_distinct("ClaimID").alias("claims"),
        F.max("ModifiedDate").alias("last_modified"))
    return files.join(loaded, "source_file", "left").select(
        "source_file", tag.alias("datasource"), "accepted",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("rows_loaded", "claims")], "last_modified")
