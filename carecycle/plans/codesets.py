"""Code sets from landed API responses: the diagnosis hierarchy and the provider registry.

Responses are landed as ``(url, status, fetched_at, body)`` rows; only
status-200 bodies count, and a URL's document is its latest response (ties:
greatest body). JSON is parsed with ``from_json`` against declared schemas,
on executors; nothing is fetched or parsed on the driver.

The diagnosis hierarchy is a tree of documents linked by ``child`` URL lists.
It is walked with a recursive common table expression, so Spark iterates the
levels itself; its recursion limit (100 levels) stops a cyclic hierarchy with
an error instead of looping.
"""

from __future__ import annotations

import logging

import uuid
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from carecycle.functions.columns import MONEY, as_date, ts_lit
from carecycle.operators.merge import upsert_codes
from carecycle.operators.rows import preview
from carecycle.operators.versions import add_versions, latest_per_key
from carecycle.plans import entities as E
from carecycle.plans.gold import build_dim_providers
from carecycle.session import new_run_dir, written
from carecycle.sources.storage import TableStore
from carecycle.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_RUN_DATE = "2025-01-01"
DEFAULT_RUN_TS = "2025-01-01T00:00:00+00:00"
ICD_CODE_TYPE = "ICD-10"

ICD_NODE_SCHEMA = StructType([
    StructField("@id", StringType()),
    StructField("code", StringType()),
    StructField("title", StructType([StructField("@language", StringType()),
                                     StructField("@value", StringType())])),
    StructField("child", ArrayType(StringType())),
])
# A registry result keeps ``basic`` as a map so that a missing key (not in the
# map) and an explicit JSON null (in the map, NULL value) stay distinguishable.
ICD_EXTRACT_SCHEMA = ("icd_code STRING, icd_code_type STRING, code_description STRING, "
                      "inserted_date DATE, updated_date DATE, is_current_flag BOOLEAN")
NPI_PAGE_SCHEMA = StructType([
    StructField("results", ArrayType(StructType([
        StructField("number", StringType()),
        StructField("enumeration_type", StringType()),
        StructField("basic", MapType(StringType(), StringType())),
    ]))),
])


def latest_documents(responses: DataFrame) -> DataFrame:
    """Latest status-200 response per URL (ties: greatest body): ``url, body, fetched_at``."""
    ok = responses.where(F.col("status") == 200)
    return latest_per_key(ok, ["url"], [], ["fetched_at", "body"])


# ------------------------------------------------------- diagnosis hierarchy

def icd_nodes(responses: DataFrame) -> DataFrame:
    """One parsed node per URL: code, title text, and the child list as given."""
    docs = latest_documents(responses).select("url", "body")
    parsed = docs.withColumn("doc", F.from_json("body", ICD_NODE_SCHEMA))
    return parsed.select(
        "url", F.col("doc.code").alias("code"),
        F.col("doc.title").isNotNull().alias("has_title"),
        F.col("doc.title").getField("@value").alias("title"),
        F.col("doc.child").alias("child"),
        F.array_contains(F.json_object_keys("body"), "child").alias("has_child_key"))


def _view(df: DataFrame, label: str) -> str:
    name = f"_{label}_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    return name


ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
_row_limit_lifted = Lock()


def icd_paths(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """Every root-to-node path: ``root_url, node_url, parent_url, depth``.

    Roots are nodes listed in no node's child list; a child URL without a node
    is skipped; a node reached along two paths gives two rows.
    """
    edges = (nodes.select(F.col("url").alias("parent_url"),
                          F.explode("child").alias("node_url"))
             .join(nodes.select(F.col("url").alias("node_url")), "node_url"))
    listed = nodes.select(F.explode("child").alias("url")).distinct()
    roots = nodes.select("url").join(listed, "url", "left_anti")
    e, r = _view(edges, "icd_edges"), _view(roots, "icd_roots")
    walk = f"""
        WITH RECURSIVE walk(root_url, node_url, parent_url, depth) AS (
          SELECT url, url, CAST(NULL AS STRING), 0 FROM {r}
          UNION ALL
          SELECT w.root_url, e.node_url, e.parent_url, w.depth + 1
          FROM walk w JOIN {e} e ON e.parent_url = w.node_url
        )
        SELECT root_url, node_url, parent_url, CAST(depth AS INT) AS depth FROM walk"""
    # A hierarchy may have any number of paths; the walk runs here, once, while no row limit holds.
    with _row_limit_lifted:
        limit = spark.conf.get(ROW_LIMIT)
        spark.conf.set(ROW_LIMIT, "-1")
        try:
            return written(spark.sql(walk), "icd-paths")
        finally:
            spark.conf.set(ROW_LIMIT, limit)
            spark.catalog.dropTempView(e)
            spark.catalog.dropTempView(r)


def icd_hierarchy_paths(spark: SparkSession, root: str) -> DataFrame:
    """Root-to-node paths of the diagnosis hierarchy with each node's code."""
    nodes = icd_nodes(read_table(spark, root, "icd_responses"))
    paths = icd_paths(spark, nodes)
    return (paths.join(nodes.select(F.col("url").alias("node_url"), "code"), "node_url")
            .select("root_url", "node_url", "parent_url", "depth", "code"))


def unreachable_children(spark: SparkSession, responses: DataFrame, nodes: DataFrame,
                         paths: DataFrame) -> DataFrame:
    """Child URLs listed by reached nodes, with their fetch status.

    ``fetched`` is false for a URL that has no response at all (skipped);
    ``failed`` is true for one whose responses are all errors.
    """
    listed = (paths.select("node_url").distinct()
              .join(nodes.select(F.col("url").alias("node_url"), "child"), "node_url")
              .select(F.explode("child").alias("url")).distinct())
    status = responses.groupBy("url").agg(F.max(F.col("status") == 200).alias("_ok"))
    joined = listed.join(status, "url", "left")
    return joined.select("url", F.col("_ok").isNotNull().alias("fetched"),
                         (F.col("_ok").isNotNull() & ~F.col("_ok")).alias("failed"))


def build_icd_extract(spark: SparkSession, responses: DataFrame,
                      run_date=DEFAULT_RUN_DATE) -> tuple[DataFrame, DataFrame]:
    """Leaf-code rows reached from the roots, and the listed child URLs never fetched.

    Leaves are nodes with no ``child`` key, a code and a title. If a reached child
    URL has only failed responses, the hierarchy is incomplete: the load fails,
    which is logged, and gives no rows, so jobs that use it go on without it.
    Several steps use the parsed documents and the child URLs, so each is written once.
    """
    nodes = written(icd_nodes(responses), "icd-nodes")
    paths = icd_paths(spark, nodes)
    children = written(unreachable_children(spark, responses, nodes, paths), "icd-children")
    if not children.where("failed").isEmpty():
        log.warning("diagnosis codes not loaded: all fetches of a reachable URL failed")
        return spark.createDataFrame([], ICD_EXTRACT_SCHEMA), spark.createDataFrame([], "url STRING")
    day = F.lit(as_date(run_date))
    leaves = (paths.join(nodes.withColumnRenamed("url", "node_url"), "node_url")
              .where(~F.col("has_child_key") & F.col("code").isNotNull() & F.col("has_title")))
    rows = leaves.select(F.col("code").alias("icd_code"), F.lit(ICD_CODE_TYPE).alias("icd_code_type"),
                         F.col("title").alias("code_description"),
                         day.alias("inserted_date"), day.alias("updated_date"),
                         F.lit(True).alias("is_current_flag"))
    skipped = children.where(~F.col("fetched")).select("url")
    return rows, skipped


def icd_code_extract(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE,
                     store: TableStore | None = None) -> DataFrame:
    """Walk the landed hierarchy and append one bronze row per reached leaf code.

    Child URLs that were listed but never fetched are written beside it
    (``bronze/icd_skipped_urls``) for the next fetch. An incomplete hierarchy
    (a reached URL whose fetches all failed) fails the load: nothing is
    appended and the result has no rows.
    """
    store = store or TableStore(spark, new_run_dir(spark, "icd_code_extract"))
    rows, skipped = build_icd_extract(spark, read_table(spark, root, "icd_responses"), run_date)
    store.append(rows, "bronze", "icd_codes")
    store.publish(skipped, "bronze", "icd_skipped_urls")
    return store.read("bronze", "icd_codes")


def build_silver_icd_codes(extract: DataFrame) -> DataFrame:
    """One row per code of a batch loaded into an empty target (greatest description)."""
    cols = ["icd_code", "icd_code_type", "code_description", "inserted_date", "updated_date",
            "is_current_flag"]
    keyed = latest_per_key(extract.where(F.col("icd_code").isNotNull()), ["icd_code"],
                           ["code_description"], cols)
    nulls = extract.where(F.col("icd_code").isNull()).select(*cols).dropDuplicates()
    return keyed.select(*cols).unionByName(nulls)


def silver_icd_codes(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE,
                     store: TableStore | None = None) -> DataFrame:
    """Upsert the extracted diagnosis codes into silver (here: an empty target)."""
    store = store or TableStore(spark, new_run_dir(spark, "silver_icd_codes"))
    rows, _ = build_icd_extract(spark, read_table(spark, root, "icd_responses"), run_date)
    target = store.read("silver", "icd_codes")
    batch = build_silver_icd_codes(rows)
    result = batch if target is None else upsert_codes(target, batch)
    return store.publish(result, "silver", "icd_codes")


def build_dim_diagnosis(silver: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return (silver.where(F.col("is_current_flag"))
            .select("icd_code", "code_description", "icd_code_type",
                    ts_lit(run_ts).alias("refreshed_at")))


def dim_diagnosis(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Diagnosis dimension built from one silver load, unpublished."""
    rows, _ = build_icd_extract(spark, read_table(spark, root, "icd_responses"),
                                as_date(run_ts))
    return build_dim_diagnosis(build_silver_icd_codes(rows), run_ts)


def gold_dim_diagnosis(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS,
                       store: TableStore | None = None) -> DataFrame:
    """Publish the diagnosis dimension from current silver codes with a refresh time."""
    store = store or TableStore(spark, new_run_dir(spark, "gold_dim_diagnosis"))
    return store.publish(dim_diagnosis(spark, root, run_ts), "gold", "icd_codes")


def diagnosis_charge_summary(spark: SparkSession, root: str) -> DataFrame:
    """Charges, lines and patients per diagnosis code, with the code's description."""
    fact = E.fact_rows(spark, root, "ICDCode")
    agg = (fact.groupBy("ICDCode")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.coalesce(F.sum("Amount"), F.lit(0)).cast(MONEY).alias("charges"),
                F.count_distinct("PatientID", "datasource").alias("patients")))
    desc = (dim_diagnosis(spark, root).groupBy("icd_code")
            .agg(F.max("code_description").alias("code_description")))
    joined = agg.join(desc, agg["ICDCode"] == desc["icd_code"], "left")
    return joined.select("ICDCode", "code_description", "lines", "charges", "patients")


def icd_rollup_by_chapter(spark: SparkSession, root: str) -> DataFrame:
    """Fact charges rolled up to each top-level chapter of the diagnosis hierarchy.

    Lines are pre-aggregated per diagnosis code, then joined to the distinct
    (root, code) pairs of the hierarchy, so a line counts once per root.
    """
    nodes = icd_nodes(read_table(spark, root, "icd_responses"))
    paths = icd_paths(spark, nodes)
    codes = (paths.join(nodes.select(F.col("url").alias("node_url"), "code"), "node_url")
             .where(F.col("code").isNotNull()).select("root_url", "code").distinct())
    per_code = (E.fact_rows(spark, root, "ICDCode").groupBy("ICDCode")
                .agg(F.count(F.lit(1)).alias("_lines"), F.sum("Amount").alias("_charges")))
    rolled = (codes.join(per_code, codes["code"] == per_code["ICDCode"])
              .groupBy("root_url").agg(F.sum("_lines").alias("_lines"),
                                       F.sum("_charges").alias("_charges")))
    roots = (paths.where(F.col("depth") == 0).select("root_url").distinct()
             .join(nodes.select(F.col("url").alias("root_url"),
                                F.col("title").alias("root_title")), "root_url"))
    return (roots.join(rolled, "root_url", "left")
            .select("root_url", "root_title",
                    F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("lines"),
                    F.coalesce(F.col("_charges"), F.lit(0)).cast(MONEY).alias("charges")))


# ------------------------------------------------------- provider registry

def _basic_field(key: str) -> Column:
    """A registry field: '' when the key is missing, NULL when it is JSON null."""
    basic = F.col("basic")
    return F.when(F.map_contains_key(basic, key), F.element_at(basic, key)).otherwise(F.lit(""))


def registry_observations(responses: DataFrame) -> DataFrame:
    """Flattened registry detail pages of numbers listed by some search page.

    One row per non-empty status-200 detail page: ``npi_id``, the flattened
    fields, and the page's ``fetched_at`` and ``body`` for ordering.
    """
    ok = responses.where(F.col("status") == 200)
    pages = ok.withColumn("page", F.from_json("body", NPI_PAGE_SCHEMA))
    listed = (pages.where(F.col("url").contains("city="))
              .select(F.explode("page.results").alias("r"))
              .select(F.col("r.number").alias("npi_id")).where(F.col("npi_id").isNotNull())
              .distinct())
    details = (pages.where(F.col("url").contains("number="))
               .withColumn("npi_id", F.regexp_extract("url", r"number=([^&]*)$", 1))
               .where(F.size("page.results") > 0)
               .withColumn("r", F.element_at("page.results", 1)))
    flat = details.select(
        "npi_id", "fetched_at", "body", F.col("r.basic").alias("basic"),
        F.col("r.enumeration_type").alias("_type"))
    flat = flat.select(
        "npi_id", "fetched_at", "body",
        F.when(F.col("_type") == "NPI-1", _basic_field("first_name"))
        .otherwise(_basic_field("authorized_official_first_name")).alias("first_name"),
        F.when(F.col("_type") == "NPI-1", _basic_field("last_name"))
        .otherwise(_basic_field("authorized_official_last_name")).alias("last_name"),
        _basic_field("authorized_official_title_or_position").alias("position"),
        _basic_field("organization_name").alias("organisation_name"),
        _basic_field("last_updated").alias("last_updated"))
    return flat.join(listed, "npi_id", "left_semi")


REGISTRY_FIELDS = ["first_name", "last_name", "position", "organisation_name", "last_updated"]


def build_npi_extract(responses: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One row per listed number from its latest detail page; empty pages give none."""
    ok = responses.where((F.col("status") == 200) & F.col("url").contains("number="))
    latest = latest_per_key(
        ok.withColumn("npi_id", F.regexp_extract("url", r"number=([^&]*)$", 1)),
        ["npi_id"], ["fetched_at"], ["body"])
    obs = registry_observations(responses)
    picked = obs.join(latest, ["npi_id", "body"], "left_semi")
    picked = latest_per_key(picked, ["npi_id"], ["fetched_at"], ["body", *REGISTRY_FIELDS])
    return picked.select("npi_id", *REGISTRY_FIELDS,
                         F.lit(as_date(run_date)).alias("refreshed_at"))


def npi_extract(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE,
                store: TableStore | None = None) -> DataFrame:
    """Resolve and flatten registry pages; overwrite bronze unless the result is empty."""
    store = store or TableStore(spark, new_run_dir(spark, "npi_extract"))
    rows = build_npi_extract(read_table(spark, root, "npi_responses"), run_date)
    if rows.limit(1).count() == 0:
        previous = store.read("bronze", "npi_extract")
        return previous if previous is not None else rows
    return store.publish(rows, "bronze", "npi_extract")


def build_npi_history(responses: DataFrame) -> DataFrame:
    """Type 2 registry history: a new version when an observation's fields change.

    Observations are dated by fetch day (latest page per number and day). An
    unchanged observation leaves the current version alone, so a version
    starts exactly where an observation differs from the previous one.
    """
    obs = registry_observations(responses).withColumn("day", E.utc_date("fetched_at"))
    daily = latest_per_key(obs, ["npi_id", "day"], ["fetched_at"], ["body", *REGISTRY_FIELDS])
    nxt = F.lead("day").over(Window.partitionBy("npi_id").orderBy("day"))
    return changed_observations(daily, "day").select(
        "npi_id", *REGISTRY_FIELDS, F.col("day").alias("refreshed_at"),
        F.col("day").alias("inserted_date"), F.coalesce(nxt, F.col("day")).alias("modified_date"),
        nxt.isNull().alias("is_current"))


def changed_observations(observations: DataFrame, day: str) -> DataFrame:
    """Observations whose fields differ from those of the day before, and the first of each number."""
    w = Window.partitionBy("npi_id").orderBy(day)
    fields = F.struct(*REGISTRY_FIELDS)
    return (observations.withColumn("_starts", ~fields.eqNullSafe(F.lag(fields).over(w)))
            .where("_starts").drop("_starts"))


def merge_npi_history(history: DataFrame | None, responses: DataFrame) -> DataFrame:
    """Merge newly landed registry responses into a registry history."""
    new = build_npi_history(responses)
    if history is None:
        return new
    # Observations always have a number.
    return add_versions(history, new, "npi_id", "inserted_date", "modified_date",
                        starts=lambda versions: changed_observations(versions, "inserted_date"), unkeyed=new.limit(0))


def silver_npi(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Write the registry history to silver."""
    store = store or TableStore(spark, new_run_dir(spark, "silver_npi"))
    return store.publish(build_npi_history(read_table(spark, root, "npi_responses")),
                         "silver", "npi_extract")


def build_dim_npi(history: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return (history.where(F.col("is_current"))
            .select("npi_id", F.col("first_name").alias("FirstName"),
                    F.col("last_name").alias("LastName"),
                    F.col("organisation_name").alias("organisationName"), "position",
                    "last_updated", ts_lit(run_ts).alias("refreshed_at")))


def dim_npi(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return build_dim_npi(build_npi_history(read_table(spark, root, "npi_responses")), run_ts)


def gold_dim_npi(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS,
                 store: TableStore | None = None) -> DataFrame:
    """Publish the registry dimension: the current record of every NPI number."""
    store = store or TableStore(spark, new_run_dir(spark, "gold_dim_npi"))
    return store.publish(dim_npi(spark, root, run_ts), "gold", "dim_npi")


def registry_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` registry rows with the smallest NPI, a top-k on the executors."""
    return preview(dim_npi(spark, root), n, ["npi_id"])


def npi_provider_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each published provider's NPI, padded to ten digits, checked against the registry."""
    providers = build_dim_providers(read_table(spark, root, "providers"))
    text = F.col("npi").cast("string")
    padded = F.when(F.length(text) >= 10, text).otherwise(F.lpad(text, 10, "0"))
    registry = dim_npi(spark, root).select(F.col("npi_id").alias("_npi"),
                                           F.col("LastName").alias("_last"))
    rows = providers.withColumn("npi_text", padded)
    joined = rows.join(registry, rows["npi_text"] == registry["_npi"], "left")
    status = (F.when(F.col("npi").isNull(), "missing")
              .when(F.col("_npi").isNotNull(), "matched").otherwise("not_found"))
    return joined.select("provider_id", "datasource", "npi", "npi_text", status.alias("status"),
                         F.when(F.col("_npi").isNotNull(), F.col("_last"))
                         .alias("registry_last_name"))



def provider_registry_changes(spark: SparkSession, root: str) -> DataFrame:
    """Registry fields that changed between consecutive versions of each NPI number.

    One row per version after a number's first: its date, the previous
    version's date, and the changed fields in a fixed order (names joined by
    commas), compared NULL-safely. A window over each number's few versions.
    """
    history = build_npi_history(read_table(spark, root, "npi_responses"))
    w = Window.partitionBy("npi_id").orderBy("inserted_date")
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c))
                                 for c in REGISTRY_FIELDS])
    return (history.withColumn("previous_date", F.lag("inserted_date").over(w))
            .withColumn("changed_fields", changed)
            .where(F.col("previous_date").isNotNull())
            .select("npi_id", F.col("inserted_date").alias("version_date"), "previous_date",
                    "changed_fields"))
