"""Data-quality and load checks over the raw tables and the silver layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carecycle.functions.columns import source_key
from carecycle.plans import entities as E
from carecycle.plans import gold as G
from carecycle.plans import silver as S
from carecycle.sources.tables import RAW_SCHEMAS, RAW_TABLES, read_table, table_path

# Blank text: empty or only white space (space, tab, newline, carriage return,
# form feed, vertical tab).
_BLANK = r"^[ \t\n\r\f\x0B]*$"


def versions_per_key(spark: SparkSession, root: str) -> DataFrame:
    """History rows per patient key: its number of distinct modification days.

    One version exists per key and batch day, so this counts distinct batch
    dates per key straight from the source rows, without building the history.
    """
    rows = E.patients(spark, root).where(F.col("PatientKey").isNotNull()
                                         & F.col("_batch").isNotNull())
    return (rows.groupBy("PatientKey")
            .agg(F.count_distinct("_batch").alias("versions"))
            .orderBy(F.desc("versions"), "PatientKey"))


def encounters_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Encounter history rows that carry a patient, per hospital (a load check).

    A history row is the greatest source row of its (key, day); rows compare
    the raw ID first and the patient second with NULL lowest, so the version
    carries a patient exactly when some row of its (key, day) does. That makes
    the count two hash aggregates, without building the history.
    """
    rows = E.encounters(spark, root).where(F.col("ModifiedDate").isNotNull())
    keyed = (rows.where(F.col("EncounterID").isNotNull() & F.col("datasource").isNotNull())
             .groupBy("datasource", "EncounterID", "ModifiedDate")
             .agg(F.max(F.col("PatientID").isNotNull()).alias("_has"))
             .groupBy("datasource").agg(F.count(F.when(F.col("_has"), 1)).alias("n")))
    unkeyed = (rows.where(F.col("EncounterID").isNull() | F.col("datasource").isNull())
               .dropDuplicates()
               .groupBy("datasource").agg(F.count("PatientID").alias("n")))
    return (keyed.unionByName(unkeyed).groupBy("datasource")
            .agg(F.sum("n").cast("long").alias("patient_rows"))
            .orderBy(F.desc("patient_rows")))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current and quarantined rows per silver entity and hospital."""
    parts = [
        ("patients", E.current_patient_versions(spark, root)),
        ("encounters", E.current_encounter_versions(spark, root)),
        ("transactions", E.current_transaction_versions(spark, root)),
        ("claims", E.current_claim_versions(spark, root)),
    ]
    frames = [df.select(F.lit(name).alias("entity"), "datasource", "is_quarantined")
              for name, df in parts]
    allrows = frames[0]
    for f in frames[1:]:
        allrows = allrows.unionByName(f)
    return (allrows.groupBy("entity", "datasource")
            .agg(F.count(F.lit(1)).alias("current_rows"),
                 F.count(F.when(F.col("is_quarantined"), 1)).alias("quarantined_rows")))


def quarantined_patients_review(spark: SparkSession, root: str) -> DataFrame:
    """Current quarantined patient versions with the first rule each one fails."""
    cur = E.current_patient_versions(spark, root).where(F.col("is_quarantined"))
    reason = (F.when(F.col("SRC_PatientID").isNull(), "missing_id")
              .when(F.col("DOB").isNull(), "missing_dob")
              .when(F.col("FirstName").isNull(), "missing_first_name")
              .when(F.lower("FirstName") == "null", "null_text_first_name"))
    return cur.select("PatientKey", "datasource", "SRC_PatientID", "FirstName", "DOB",
                      reason.alias("reason"))


def data_quality_scorecard(spark: SparkSession, root: str,
                           tables: list[str] | None = None) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every column of every raw table, as stored.

    Every cell becomes a (column number, value) row, counted per distinct value
    with partial aggregation, then rolled up per column: one scan per table and
    two shuffles in all, however many columns; a hot value only costs one row
    per task before the shuffle. Tasks hold a row per distinct value, so it is kept
    narrow: names are joined to the totals, blanks are told from the value, and
    a digest stands for a long value that is not blank.
    """
    columns, cells = [], None
    for name in tables or RAW_TABLES:
        df = spark.read.parquet(table_path(root, name))
        entries = []
        for field in df.schema.fields:
            is_text = isinstance(field.dataType, StringType)
            value = F.col(f"`{field.name}`").cast("string")
            digested = (F.length(value) > 64) & ~value.rlike(_BLANK)
            entries.append(F.struct(F.lit(len(columns)).alias("number"),
                                    F.when(digested, F.sha2(value, 256)).otherwise(value).alias("value")))
            columns.append((len(columns), name, field.name, is_text))
        exploded = df.select(F.explode(F.array(*entries)).alias("c")).select("c.*")
        cells = exploded if cells is None else cells.unionByName(exploded)
    per_value = cells.groupBy("number", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = (per_value.groupBy("number")
              .agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                   F.sum(F.when(F.col("value").rlike(_BLANK), F.col("n"))).alias("blanks"),
                   F.count("value").alias("distinct_values")))

    def or_zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    listed = spark.createDataFrame(columns, "number int, table_name string, column_name string, is_text boolean")
    return (listed.join(counts, "number", "left")
            .select("table_name", "column_name", or_zero("rows").alias("rows"), or_zero("nulls").alias("nulls"),
                    F.when(F.col("is_text"), or_zero("blanks")).alias("blanks"),
                    or_zero("distinct_values").alias("distinct_values")))


def late_arriving_rows(spark: SparkSession, root: str, late_days: int = 30) -> DataFrame:
    """Source rows that watermark-based incremental loads miss or receive late.

    ``no_watermark``: no modification date (never picked up); ``back_dated``:
    modified before inserted (may fall behind a watermark); ``late_insert``:
    inserted more than ``late_days`` after the service or encounter date.
    """
    def kinds(df: DataFrame, table: str, inserted: str, service: str) -> DataFrame:
        flags = F.array(
            F.when(F.col("ModifiedDate").isNull(), F.lit("no_watermark")),
            F.when(F.col("ModifiedDate") < F.col(inserted), F.lit("back_dated")),
            F.when(F.datediff(F.col(inserted), F.col(service)) > late_days, F.lit("late_insert")))
        return (df.select(F.lit(table).alias("table_name"), "datasource",
                          F.explode(F.array_compact(flags)).alias("kind")))

    enc = kinds(read_table(spark, root, "encounters"), "encounters", "InsertedDate",
                "EncounterDate")
    txn = kinds(read_table(spark, root, "billing_transactions"), "billing_transactions",
                "InsertDate", "ServiceDate")
    return (enc.unionByName(txn).groupBy("table_name", "datasource", "kind")
            .agg(F.count(F.lit(1)).alias("rows")))


def orphan_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines whose patient, encounter, provider or department is unpublished.

    Each reference is a left join against the distinct keys of its published
    table (patients and encounters shuffle on the key; the fixed-size provider
    and department dimensions broadcast), then one pass counts the failures.
    """
    fact = E.with_fact_keys(E.fact_rows(spark, root, "DeptID")).select(
        "datasource", "FK_PatientID", "FK_ProviderID", "FK_DeptID",
        source_key("EncounterID").alias("_enc_key"))
    patients = G.build_dim_patients(E.current_patients(spark, root)).select(
        F.col("PatientKey").alias("_p"), F.lit(True).alias("_p_ok")).distinct()
    encounters = E.clean_current_encounters(spark, root).select(
        F.col("EncounterID").alias("_e"), F.lit(True).alias("_e_ok")).distinct()
    providers = G.build_dim_providers(read_table(spark, root, "providers")).select(
        F.col("provider_id").alias("_v"), F.lit(True).alias("_v_ok")).distinct()
    depts = G.build_dim_departments(read_table(spark, root, "departments")).select(
        F.col("Dept_id").alias("_d"), F.lit(True).alias("_d_ok")).distinct()
    joined = (fact.join(patients, fact["FK_PatientID"] == patients["_p"], "left")
              .join(encounters, F.col("_enc_key") == encounters["_e"], "left")
              .join(providers, F.col("FK_ProviderID") == providers["_v"], "left")
              .join(depts, F.col("FK_DeptID") == depts["_d"], "left"))
    checks = F.array(*[F.struct(F.lit(name).alias("reference"), F.col(ok).isNull().alias("orphan"))
                       for name, ok in [("patient", "_p_ok"), ("encounter", "_e_ok"),
                                        ("provider", "_v_ok"), ("department", "_d_ok")]])
    return (joined.select("datasource", F.explode(checks).alias("c"))
            .groupBy("datasource", F.col("c.reference").alias("reference"))
            .agg(F.count(F.lit(1)).alias("checked_lines"),
                 F.count(F.when(F.col("c.orphan"), 1)).alias("orphan_lines")))


# ------------------------------------------------ reference SQL (DuckDB)

_PATIENT_ROWS_SQL = """
p AS (
  SELECT PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address,
    ModifiedDate, 'hos-a' AS datasource FROM patients_hosa
  UNION ALL
  SELECT ID, F_Name, L_Name, M_Name, SSN, PhoneNumber, Gender, DOB, Address, Updated_Date,
    'hos-b' FROM patients_hosb
)"""

VERSIONS_PER_KEY_SQL = f"""
WITH {_PATIENT_ROWS_SQL}
SELECT PatientID || '-' || datasource AS PatientKey,
  count(DISTINCT CAST(ModifiedDate AS DATE)) AS versions
FROM p WHERE PatientID IS NOT NULL AND ModifiedDate IS NOT NULL GROUP BY ALL
"""

ENCOUNTERS_PER_SOURCE_SQL = """
WITH l AS (SELECT *, EncounterID || '-' || datasource AS k FROM encounters
           WHERE ModifiedDate IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY k, ModifiedDate ORDER BY EncounterID DESC NULLS
        LAST, PatientID DESC NULLS LAST, EncounterDate DESC NULLS LAST,
        EncounterType DESC NULLS LAST, ProviderID DESC NULLS LAST,
        DepartmentID DESC NULLS LAST, ProcedureCode DESC NULLS LAST,
        InsertedDate DESC NULLS LAST) AS rn
      FROM l WHERE k IS NOT NULL),
h AS (SELECT datasource, PatientID FROM r WHERE rn = 1
      UNION ALL
      SELECT datasource, PatientID FROM (SELECT DISTINCT * FROM l WHERE k IS NULL))
SELECT datasource, count(PatientID) AS patient_rows FROM h GROUP BY ALL
"""

_PATIENT_CURRENT_SQL = f"""
{_PATIENT_ROWS_SQL},
l AS (SELECT *, PatientID || '-' || datasource AS k FROM p WHERE ModifiedDate IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY ModifiedDate DESC,
        PatientID DESC NULLS LAST, FirstName DESC NULLS LAST, LastName DESC NULLS LAST,
        MiddleName DESC NULLS LAST, SSN DESC NULLS LAST, PhoneNumber DESC NULLS LAST,
        Gender DESC NULLS LAST, DOB DESC NULLS LAST, Address DESC NULLS LAST) AS rn
      FROM l WHERE k IS NOT NULL),
cur AS (SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
        UNION ALL SELECT * FROM (SELECT DISTINCT * FROM l WHERE k IS NULL)),
patient_cur AS (
  SELECT *, (PatientID IS NULL OR DOB IS NULL OR FirstName IS NULL
             OR lower(FirstName) = 'null') AS q FROM cur)"""

QUARANTINED_PATIENTS_REVIEW_SQL = f"""
WITH {_PATIENT_CURRENT_SQL}
SELECT k AS PatientKey, datasource, PatientID AS SRC_PatientID, FirstName, DOB,
  CASE WHEN PatientID IS NULL THEN 'missing_id' WHEN DOB IS NULL THEN 'missing_dob'
       WHEN FirstName IS NULL THEN 'missing_first_name' ELSE 'null_text_first_name' END AS reason
FROM patient_cur WHERE q
"""

LATE_ARRIVING_ROWS_SQL = """
WITH k AS (
  SELECT 'encounters' AS table_name, datasource, 'no_watermark' AS kind FROM encounters
    WHERE ModifiedDate IS NULL
  UNION ALL SELECT 'encounters', datasource, 'back_dated' FROM encounters
    WHERE ModifiedDate < InsertedDate
  UNION ALL SELECT 'encounters', datasource, 'late_insert' FROM encounters
    WHERE InsertedDate - EncounterDate > 30
  UNION ALL SELECT 'billing_transactions', datasource, 'no_watermark' FROM billing_transactions
    WHERE ModifiedDate IS NULL
  UNION ALL SELECT 'billing_transactions', datasource, 'back_dated' FROM billing_transactions
    WHERE ModifiedDate < InsertDate
  UNION ALL SELECT 'billing_transactions', datasource, 'late_insert' FROM billing_transactions
    WHERE InsertDate - ServiceDate > 30
)
SELECT table_name, datasource, kind, count(*) AS rows FROM k GROUP BY ALL
"""

ORPHAN_REFERENCE_CHECK_SQL = f"""
WITH {E.CURRENT_TRANSACTIONS_SQL}, {E.CURRENT_ENCOUNTERS_SQL}, {_PATIENT_CURRENT_SQL},
dp AS (SELECT DISTINCT k FROM patient_cur WHERE k IS NOT NULL AND NOT q),
de AS (SELECT DISTINCT EncounterID || '-' || datasource AS k FROM encounter_clean),
dv AS (SELECT DISTINCT ProviderID AS k FROM providers
       WHERE ProviderID IS NOT NULL AND FirstName IS NOT NULL),
dd AS (SELECT DISTINCT DeptID || '-' || datasource AS k FROM departments
       WHERE DeptID IS NOT NULL AND Name IS NOT NULL),
c AS (
  SELECT f.datasource, 'patient' AS reference, f.FK_PatientID NOT IN (SELECT k FROM dp)
    OR f.FK_PatientID IS NULL AS orphan FROM fact f
  UNION ALL SELECT f.datasource, 'encounter', (f.EncounterID || '-' || f.datasource) NOT IN
    (SELECT k FROM de) OR f.EncounterID IS NULL FROM fact f
  UNION ALL SELECT f.datasource, 'provider', f.FK_ProviderID NOT IN (SELECT k FROM dv)
    OR f.FK_ProviderID IS NULL FROM fact f
  UNION ALL SELECT f.datasource, 'department', f.FK_DeptID NOT IN (SELECT k FROM dd)
    OR f.FK_DeptID IS NULL FROM fact f
)
SELECT datasource, reference, count(*) AS checked_lines,
  count(*) FILTER (WHERE coalesce(orphan, true)) AS orphan_lines
FROM c GROUP BY ALL
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH p AS ({S.SILVER_PATIENTS_SQL}),
e AS ({S.SILVER_ENCOUNTERS_SQL}),
t AS ({S.SILVER_TRANSACTIONS_SQL}),
c AS ({S.SILVER_CLAIMS_SQL}),
u AS (
  SELECT 'patients' AS entity, datasource, is_quarantined FROM p WHERE is_current
  UNION ALL SELECT 'encounters', datasource, is_quarantined FROM e WHERE is_current
  UNION ALL SELECT 'transactions', datasource, is_quarantined FROM t WHERE is_current
  UNION ALL SELECT 'claims', datasource, is_quarantined FROM c WHERE is_current
)
SELECT entity, datasource, count(*) AS current_rows,
  count(*) FILTER (WHERE is_quarantined) AS quarantined_rows
FROM u GROUP BY ALL
"""


def _scorecard_sql() -> str:
    parts = []
    for table in RAW_TABLES:
        for column in RAW_SCHEMAS[table].split(", "):
            name, kind = column.split(" ")
            blank = (f"count(*) FILTER (WHERE regexp_full_match({name}, "
                     f"'[ \\t\\n\\r\\f\\x0B]*'))" if kind == "STRING"
                     else "CAST(NULL AS BIGINT)")
            parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
                         f"count(*) AS rows, count(*) - count({name}) AS nulls, {blank} AS blanks, "
                         f"count(DISTINCT {name}) AS distinct_values FROM {table}")
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_SCORECARD_SQL = _scorecard_sql()


def quarantine_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Every current quarantined row of the silver entities with the first rule it fails.

    Rules are tested in each entity's rule order; a claim that fails none of
    the missing-value rules was quarantined for text that did not type.
    """
    def first(*rules: tuple[str, object]):
        expr = None
        for name, cond in rules:
            expr = F.when(cond, name) if expr is None else expr.when(cond, name)
        return expr

    def isnull(c: str):
        return F.col(c).isNull()

    parts = [
        ("patients", E.current_patient_versions(spark, root), "PatientKey",
         first(("missing_id", isnull("SRC_PatientID")), ("missing_dob", isnull("DOB")),
               ("missing_first_name", isnull("FirstName")),
               ("null_text_first_name", F.lower("FirstName") == "null"))),
        ("encounters", E.current_encounter_versions(spark, root), "EncounterID",
         first(("missing_id", isnull("SRC_EncounterID")),
               ("missing_encounter_date", isnull("EncounterDate")),
               ("missing_patient", isnull("PatientID")))),
        ("transactions", E.current_transaction_versions(spark, root), "TransactionID",
         first(("missing_encounter", isnull("EncounterID")),
               ("missing_patient", isnull("PatientID")),
               ("missing_provider", isnull("ProviderID")),
               ("missing_id", isnull("SRC_TransactionID")))),
        ("claims", E.current_claim_versions(spark, root), "ClaimID",
         first(("missing_id", isnull("SRC_ClaimID")), ("unknown_source", isnull("datasource")),
               ("missing_transaction", isnull("TransactionID")),
               ("missing_patient", isnull("PatientID")),
               ("missing_service_date", isnull("ServiceDate"))).otherwise("untyped_value")),
    ]
    out = None
    for entity, df, key, reason in parts:
        rows = df.where(F.col("is_quarantined")).select(
            F.lit(entity).alias("entity"), F.col(key).alias("record_key"), "datasource",
            reason.alias("reason"))
        out = rows if out is None else out.unionByName(rows)
    return out


def _reasons_sql() -> str:
    return f"""
WITH p AS ({S.SILVER_PATIENTS_SQL}),
e AS ({S.SILVER_ENCOUNTERS_SQL}),
t AS ({S.SILVER_TRANSACTIONS_SQL}),
c AS ({S.SILVER_CLAIMS_SQL})
SELECT 'patients' AS entity, PatientKey AS record_key, datasource,
  CASE WHEN SRC_PatientID IS NULL THEN 'missing_id' WHEN DOB IS NULL THEN 'missing_dob'
       WHEN FirstName IS NULL THEN 'missing_first_name' ELSE 'null_text_first_name' END AS reason
FROM p WHERE is_current AND is_quarantined
UNION ALL
SELECT 'encounters', EncounterID, datasource,
  CASE WHEN SRC_EncounterID IS NULL THEN 'missing_id'
       WHEN EncounterDate IS NULL THEN 'missing_encounter_date' ELSE 'missing_patient' END
FROM e WHERE is_current AND is_quarantined
UNION ALL
SELECT 'transactions', TransactionID, datasource,
  CASE WHEN EncounterID IS NULL THEN 'missing_encounter' WHEN PatientID IS NULL THEN
       'missing_patient' WHEN ProviderID IS NULL THEN 'missing_provider' ELSE 'missing_id' END
FROM t WHERE is_current AND is_quarantined
UNION ALL
SELECT 'claims', ClaimID, datasource,
  CASE WHEN SRC_ClaimID IS NULL THEN 'missing_id' WHEN datasource IS NULL THEN 'unknown_source'
       WHEN TransactionID IS NULL THEN 'missing_transaction'
       WHEN PatientID IS NULL THEN 'missing_patient'
       WHEN ServiceDate IS NULL THEN 'missing_service_date' ELSE 'untyped_value' END
FROM c WHERE is_current AND is_quarantined
"""


QUARANTINE_REASONS_SQL = _reasons_sql()
