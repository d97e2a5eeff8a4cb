"""Entity declarations: how each source table is conformed to the common model.

Each entity says how its raw rows become conformed rows (renames, the
source-qualified key, typing), which rule quarantines a row, and in which order
versions of a key compete. The silver, gold and report jobs all start here, so
"the current version of a transaction" means one thing everywhere.

Versions are picked on raw rows (latest modification time, then the greatest
row in table order, NULL lowest); conformed columns are derived afterwards.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.functions.columns import (
    CLAIM_PATH_TAGS, CLAIM_TAG_TO_SOURCE, date_text, failed_to_type, money, money_text,
    provider_key, source_key, utc_date,
)
from carecycle.operators.rows import rename_columns
from carecycle.operators.versions import (
    add_versions, current_and_unkeyed, history_from_batches, latest_per_key, merge_history,
)
from carecycle.sources.tables import read_table

# ---------------------------------------------------------------- patients

# Hospital B's own column names and the common names they map to.
HOSB_PATIENT_RENAMES = {
    "ID": "PatientID", "F_Name": "FirstName", "L_Name": "LastName",
    "M_Name": "MiddleName", "Updated_Date": "ModifiedDate",
}
PATIENT_RAW = ["PatientID", "FirstName", "LastName", "MiddleName", "SSN", "PhoneNumber",
               "Gender", "DOB", "Address", "ModifiedDate"]
PATIENT_SILVER = ["PatientKey", "SRC_PatientID", "FirstName", "LastName", "MiddleName", "SSN",
                  "PhoneNumber", "Gender", "DOB", "Address", "SRC_ModifiedDate", "datasource",
                  "is_quarantined"]
PATIENT_HISTORY = [*PATIENT_SILVER, "insertedDate", "modifiedDate", "is_current"]


def patient_quarantine() -> Column:
    fn = F.col("FirstName")
    rule = (F.col("PatientID").isNull() | F.col("DOB").isNull() | fn.isNull()
            | (F.lower(fn) == F.lit("null")))
    return F.coalesce(rule, F.lit(False))


def raw_patients(hosa: DataFrame, hosb: DataFrame) -> DataFrame:
    """Both hospitals' patient rows under the common names, with the key and batch."""
    a = hosa.select(*PATIENT_RAW, F.lit("hos-a").alias("datasource"))
    b = rename_columns(hosb, HOSB_PATIENT_RENAMES).select(*PATIENT_RAW, F.lit("hos-b")
                                                          .alias("datasource"))
    return raw_patients_common(a.unionByName(b))


def raw_patients_common(rows: DataFrame) -> DataFrame:
    """Patient rows already under the common names, with the key and batch day."""
    return rows.select(*PATIENT_RAW, "datasource", source_key("PatientID").alias("PatientKey"),
                       utc_date("ModifiedDate").alias("_batch"))


def conform_patients(df: DataFrame) -> DataFrame:
    return df.withColumns({"SRC_PatientID": F.col("PatientID"),
                           "SRC_ModifiedDate": F.col("ModifiedDate"),
                           "is_quarantined": patient_quarantine()})


def patients(spark: SparkSession, root: str) -> DataFrame:
    return raw_patients(read_table(spark, root, "patients_hosa"),
                        read_table(spark, root, "patients_hosb"))


def current_patients_of(raw: DataFrame) -> DataFrame:
    rows = raw.where(F.col("PatientKey").isNotNull() & F.col("ModifiedDate").isNotNull())
    picked = latest_per_key(rows, ["PatientKey"], ["ModifiedDate"], [*PATIENT_RAW, "datasource"])
    return conform_patients(picked).select(*PATIENT_SILVER)


def current_patients(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every keyed patient (latest modification time)."""
    return current_patients_of(patients(spark, root))


def patient_history_of(raw: DataFrame, keyed: bool | None = None) -> DataFrame:
    hist = history_from_batches(raw, "PatientKey", "_batch", ["ModifiedDate"],
                                [*PATIENT_RAW, "datasource"], "_ins", "_mod", "_cur", keyed)
    # The audit column modifiedDate differs from the source ModifiedDate only
    # in case, so it is named once the source column is gone.
    return conform_patients(hist).select(
        *PATIENT_SILVER, F.col("_ins").alias("insertedDate"), F.col("_mod").alias("modifiedDate"),
        F.col("_cur").alias("is_current"))


def current_patient_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current versions of the patient history, NULL-key rows included."""
    cur = current_and_unkeyed(patients(spark, root), "PatientKey", "_batch", ["ModifiedDate"],
                              [*PATIENT_RAW, "datasource"])
    return conform_patients(cur).select(*PATIENT_SILVER)


def patient_rows_of_history(history: DataFrame) -> DataFrame:
    """The source rows a patient history's versions were picked from."""
    rows = (history.withColumn("PatientID", F.col("SRC_PatientID"))
            .withColumn("ModifiedDate", F.col("SRC_ModifiedDate")))
    # The key as stored, not derived again: a history clustered by it is joined without a shuffle.
    return rows.select(*PATIENT_RAW, "datasource", "PatientKey", utc_date("ModifiedDate").alias("_batch"))


def merge_patient_history(history: DataFrame | None, raw: DataFrame) -> DataFrame:
    """Merge keyed patient source rows (``raw_patients`` form) into a history."""
    if history is None:
        return patient_history_of(raw)
    return merge_history(history, patient_rows_of_history(history), raw, "PatientKey",
                         "_batch", partial(patient_history_of, keyed=True),
                         partial(patient_history_of, keyed=False)).select(*PATIENT_HISTORY)


# -------------------------------------------------------------- encounters

ENCOUNTER_RAW = ["EncounterID", "PatientID", "EncounterDate", "EncounterType", "ProviderID",
                 "DepartmentID", "ProcedureCode", "InsertedDate", "ModifiedDate", "datasource"]
ENCOUNTER_SILVER = ["EncounterID", "SRC_EncounterID", "PatientID", "EncounterDate",
                    "EncounterType", "ProviderID", "DepartmentID", "ProcedureCode",
                    "SRC_InsertedDate", "SRC_ModifiedDate", "datasource", "is_quarantined"]
ENCOUNTER_HISTORY = [*ENCOUNTER_SILVER, "audit_insertdate", "audit_modifieddate", "is_current"]


def conform_encounters(df: DataFrame) -> DataFrame:
    """Keyed encounters; expects the raw ID in ``SRC_EncounterID``."""
    rule = (F.col("SRC_EncounterID").isNull() | F.col("EncounterDate").isNull()
            | F.col("PatientID").isNull())
    return df.withColumns({"EncounterID": source_key("SRC_EncounterID"),
                           "SRC_InsertedDate": F.col("InsertedDate"),
                           "SRC_ModifiedDate": F.col("ModifiedDate"),
                           "is_quarantined": F.coalesce(rule, F.lit(False))})


def encounters(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "encounters").select(*ENCOUNTER_RAW)


def current_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every keyed encounter, quarantined ones included."""
    rows = (encounters(spark, root)
            .where(F.col("EncounterID").isNotNull() & F.col("datasource").isNotNull()
                   & F.col("ModifiedDate").isNotNull()))
    picked = latest_per_key(rows, ["EncounterID", "datasource"], ["ModifiedDate"], ENCOUNTER_RAW)
    return conform_encounters(picked.withColumnRenamed("EncounterID", "SRC_EncounterID")
                              ).select(*ENCOUNTER_SILVER)


def clean_current_encounters(spark: SparkSession, root: str) -> DataFrame:
    return current_encounters(spark, root).where(~F.col("is_quarantined"))


def encounter_history_of(raw: DataFrame, keyed: bool | None = None) -> DataFrame:
    rows = (raw.withColumnRenamed("EncounterID", "SRC_EncounterID")
            .withColumn("_key", source_key("SRC_EncounterID"))
            .withColumn("_batch", F.col("ModifiedDate")))
    row = ["SRC_EncounterID" if c == "EncounterID" else c for c in ENCOUNTER_RAW]
    hist = history_from_batches(rows, "_key", "_batch", [], row,
                                "audit_insertdate", "audit_modifieddate", keyed=keyed)
    return conform_encounters(hist).select(*ENCOUNTER_HISTORY)


def current_encounter_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current versions of the encounter history, NULL-key rows included."""
    keyed = (encounters(spark, root).withColumnRenamed("EncounterID", "SRC_EncounterID")
             .withColumn("_key", source_key("SRC_EncounterID"))
             .withColumn("_batch", F.col("ModifiedDate")))
    row = ["SRC_EncounterID" if c == "EncounterID" else c for c in ENCOUNTER_RAW]
    cur = current_and_unkeyed(keyed, "_key", "_batch", [], row)
    return conform_encounters(cur).select(*ENCOUNTER_SILVER)


def merge_encounter_history(history: DataFrame | None, raw: DataFrame) -> DataFrame:
    """Merge raw encounter rows into an encounter history."""
    if history is None:
        return encounter_history_of(raw)
    back = (history.withColumn("_key", F.col("EncounterID")).withColumn("EncounterID", F.col("SRC_EncounterID"))
            .withColumn("InsertedDate", F.col("SRC_InsertedDate"))
            .withColumn("ModifiedDate", F.col("SRC_ModifiedDate"))
            .select(*ENCOUNTER_RAW, "_key", F.col("SRC_ModifiedDate").alias("_batch")))
    keyed = history.withColumnRenamed("EncounterID", "_key")

    def with_key(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_key", source_key("EncounterID")).withColumn(
            "_batch", F.col("ModifiedDate"))

    def build(rows: DataFrame, with_keys: bool) -> DataFrame:
        return encounter_history_of(rows.select(*ENCOUNTER_RAW), with_keys).withColumnRenamed("EncounterID", "_key")

    merged = merge_history(keyed, back, with_key(raw.select(*ENCOUNTER_RAW)), "_key", "_batch",
                           partial(build, with_keys=True), partial(build, with_keys=False))
    return merged.withColumnRenamed("_key", "EncounterID").select(*ENCOUNTER_HISTORY)


# ------------------------------------------------------------ transactions

TRANSACTION_RAW = ["TransactionID", "EncounterID", "PatientID", "ProviderID", "DeptID",
                   "VisitDate", "ServiceDate", "PaidDate", "VisitType", "Amount", "AmountType",
                   "PaidAmount", "ClaimID", "PayorID", "ProcedureCode", "ICDCode",
                   "LineOfBusiness", "MedicaidID", "MedicareID", "InsertDate", "ModifiedDate",
                   "datasource"]
TRANSACTION_SILVER = ["TransactionID", "SRC_TransactionID", "EncounterID", "PatientID",
                      "ProviderID", "DeptID", "VisitDate", "ServiceDate", "PaidDate",
                      "VisitType", "Amount", "AmountType", "PaidAmount", "ClaimID", "PayorID",
                      "ProcedureCode", "ICDCode", "LineOfBusiness", "MedicaidID", "MedicareID",
                      "SRC_InsertDate", "SRC_ModifiedDate", "datasource", "is_quarantined"]
TRANSACTION_HISTORY = [*TRANSACTION_SILVER, "audit_insertdate", "audit_modifieddate",
                       "is_current"]
_TRANSACTION_ROW = ["SRC_TransactionID" if c == "TransactionID" else c for c in TRANSACTION_RAW]


def transaction_quarantine() -> Column:
    rule = (F.col("EncounterID").isNull() | F.col("PatientID").isNull()
            | F.col("ProviderID").isNull() | F.col("SRC_TransactionID").isNull())
    return F.coalesce(rule, F.lit(False))


def conform_transactions(df: DataFrame) -> DataFrame:
    """Keyed charge lines, money as decimal(18,2); expects ``SRC_TransactionID``.

    Columns after the provider may be absent.
    """
    present = df.columns
    return df.withColumns({"TransactionID": source_key("SRC_TransactionID"),
                           **{c: money(c) for c in ("Amount", "PaidAmount") if c in present},
                           **{f"SRC_{c}": F.col(c) for c in ("InsertDate", "ModifiedDate") if c in present},
                           "is_quarantined": transaction_quarantine()})


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """Raw charge lines with the raw ID renamed to ``SRC_TransactionID``."""
    return (read_table(spark, root, "billing_transactions").select(*TRANSACTION_RAW)
            .withColumnRenamed("TransactionID", "SRC_TransactionID"))


def current_transactions_of(raw: DataFrame, up_to: str = "datasource") -> DataFrame:
    """Current versions among raw charge lines, with the columns up to ``up_to`` in table order.

    Versions compare column by column in that order, so the columns after the last
    one that a job uses cannot change its values and need not be read. The
    quarantine rule needs those up to the provider.
    """
    row = _TRANSACTION_ROW[:_TRANSACTION_ROW.index(up_to) + 1]
    rows = raw.where(F.col("SRC_TransactionID").isNotNull() & F.col("datasource").isNotNull()
                     & F.col("ModifiedDate").isNotNull())
    lines = conform_transactions(latest_per_key(rows, ["SRC_TransactionID", "datasource"], ["ModifiedDate"], row))
    present = lines.columns
    return lines.select(*[c for c in TRANSACTION_SILVER if c in present])


def current_transactions(spark: SparkSession, root: str, up_to: str = "datasource") -> DataFrame:
    """Current version of every keyed charge line, quarantined ones included."""
    return current_transactions_of(transactions(spark, root), up_to)


def fact_rows(spark: SparkSession, root: str, up_to: str = "datasource") -> DataFrame:
    """Current, clean charge lines: the rows behind the transaction fact.

    The current version of each (raw TransactionID, hospital) with non-NULL
    TransactionID, EncounterID, PatientID and ProviderID. Filters on other
    columns must come after this pick, never before it. ``up_to`` names the last
    column in table order that the caller uses.
    """
    return current_transactions(spark, root, up_to).where(~F.col("is_quarantined"))


def with_fact_keys(df: DataFrame) -> DataFrame:
    """Derived foreign keys of the fact: patient, provider and department."""
    return df.withColumns({"FK_PatientID": source_key("PatientID"),
                           "FK_ProviderID": provider_key("ProviderID"),
                           "FK_DeptID": source_key("DeptID")})


def transaction_history_of(raw: DataFrame, keyed: bool | None = None) -> DataFrame:
    rows = (raw.withColumn("_key", source_key("SRC_TransactionID"))
            .withColumn("_batch", F.col("ModifiedDate")))
    hist = history_from_batches(rows, "_key", "_batch", [], _TRANSACTION_ROW,
                                "audit_insertdate", "audit_modifieddate", keyed=keyed)
    return conform_transactions(hist).select(*TRANSACTION_HISTORY)


def current_transaction_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current versions of the transaction history, NULL-key rows included."""
    keyed = (transactions(spark, root).withColumn("_key", source_key("SRC_TransactionID"))
             .withColumn("_batch", F.col("ModifiedDate")))
    cur = current_and_unkeyed(keyed, "_key", "_batch", [], _TRANSACTION_ROW)
    return conform_transactions(cur).select(*TRANSACTION_SILVER)


def merge_transaction_history(history: DataFrame | None, raw: DataFrame) -> DataFrame:
    """Merge raw charge lines (``transactions`` form) into a transaction history."""
    if history is None:
        return transaction_history_of(raw)
    back = (history.withColumn("Amount", F.col("Amount").cast("double"))
            .withColumn("PaidAmount", F.col("PaidAmount").cast("double"))
            .withColumn("InsertDate", F.col("SRC_InsertDate"))
            .withColumn("ModifiedDate", F.col("SRC_ModifiedDate"))
            .select(*_TRANSACTION_ROW, F.col("TransactionID").alias("_key"), F.col("SRC_ModifiedDate").alias("_batch")))
    keyed = history.withColumnRenamed("TransactionID", "_key")

    def with_key(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_key", source_key("SRC_TransactionID")).withColumn(
            "_batch", F.col("ModifiedDate"))

    def build(rows: DataFrame, with_keys: bool) -> DataFrame:
        return transaction_history_of(rows.select(*_TRANSACTION_ROW), with_keys).withColumnRenamed("TransactionID", "_key")

    merged = merge_history(keyed, back, with_key(raw.select(*_TRANSACTION_ROW)), "_key", "_batch",
                           partial(build, with_keys=True), partial(build, with_keys=False))
    return merged.withColumnRenamed("_key", "TransactionID").select(*TRANSACTION_HISTORY)


# ------------------------------------------------------------------ claims

CLAIM_COLUMNS = ["ClaimID", "TransactionID", "PatientID", "EncounterID", "ProviderID", "DeptID",
                 "ServiceDate", "ClaimDate", "PayorID", "ClaimAmount", "PaidAmount",
                 "ClaimStatus", "PayorType", "Deductible", "Coinsurance", "Copay", "InsertDate",
                 "ModifiedDate"]
CLAIM_DATES = ["ServiceDate", "ClaimDate", "InsertDate", "ModifiedDate"]
CLAIM_MONEY = ["ClaimAmount", "PaidAmount", "Deductible", "Coinsurance", "Copay"]
CLAIM_SILVER = ["ClaimID", "SRC_ClaimID", "TransactionID", "PatientID", "EncounterID",
                "ProviderID", "DeptID", "ServiceDate", "ClaimDate", "PayorID", "ClaimAmount",
                "PaidAmount", "ClaimStatus", "PayorType", "Deductible", "Coinsurance", "Copay",
                "SRC_InsertDate", "SRC_ModifiedDate", "datasource", "is_quarantined"]
CLAIM_HISTORY = [*CLAIM_SILVER, "audit_insertdate", "audit_modifieddate", "is_current"]
_CLAIM_ROW = ["SRC_ClaimID" if c == "ClaimID" else c for c in CLAIM_COLUMNS] + ["source_file"]


def path_tag(path: Column, tags=None) -> Column:
    """The hospital tag of a landing path: the first marker it contains, else NULL."""
    expr = None
    for marker, tag in (tags or CLAIM_PATH_TAGS):
        cond = path.contains(marker)
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    return expr


def claim_source(tag: Column) -> Column:
    """Bronze claim tag (``hosa``) to EMR hospital code (``hos-a``)."""
    expr = None
    for t, source in CLAIM_TAG_TO_SOURCE.items():
        expr = F.when(tag == t, F.lit(source)) if expr is None else expr.when(tag == t, F.lit(source))
    return expr


def raw_claims(landed: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Landed claim strings with hospital, key and batch (the typed modification date)."""
    source = claim_source(path_tag(F.col(path_col)))
    return landed.select(
        F.col("ClaimID").alias("SRC_ClaimID"), *CLAIM_COLUMNS[1:],
        F.col(path_col).alias("source_file"), source.alias("datasource"),
        source_key(F.col("ClaimID"), source).alias("ClaimID"),
        date_text("ModifiedDate").alias("_batch"))


def raw_claims_from_bronze(bronze: DataFrame, tag_col: str = "datasource") -> DataFrame:
    """Bronze claim rows (tagged ``hosa``/``hosb``) in the keyed ``raw_claims`` form.

    Bronze keeps the tag, not the landing path; the tag stands in for the path
    where rows are ordered.
    """
    source = claim_source(F.col(tag_col))
    return bronze.select(
        F.col("ClaimID").alias("SRC_ClaimID"), *CLAIM_COLUMNS[1:],
        F.col(tag_col).alias("source_file"), source.alias("datasource"),
        source_key(F.col("ClaimID"), source).alias("ClaimID"),
        date_text("ModifiedDate").alias("_batch"))


def conform_claims(df: DataFrame) -> DataFrame:
    """Claim strings typed: ``YYYY-MM-DD`` dates and plain decimal money.

    Other text types to NULL and quarantines the row, as do a missing key,
    transaction, patient or service date.
    """
    typed = {c: date_text(c) for c in CLAIM_DATES}
    typed.update({c: money_text(c) for c in CLAIM_MONEY})
    failed = None
    for c, expr in typed.items():
        f = failed_to_type(F.col(c), expr)
        failed = f if failed is None else failed | f
    rule = (F.col("ClaimID").isNull() | F.col("TransactionID").isNull()
            | F.col("PatientID").isNull() | typed["ServiceDate"].isNull() | failed)
    return df.withColumns({"is_quarantined": F.coalesce(rule, F.lit(False)), **typed,
                           "SRC_InsertDate": typed["InsertDate"],
                           "SRC_ModifiedDate": typed["ModifiedDate"]})


def claims(spark: SparkSession, root: str) -> DataFrame:
    return raw_claims(read_table(spark, root, "claims"))


def current_claims_of(raw: DataFrame) -> DataFrame:
    rows = raw.where(F.col("ClaimID").isNotNull() & F.col("_batch").isNotNull())
    picked = latest_per_key(rows, ["ClaimID"], ["_batch"], [*_CLAIM_ROW, "datasource"])
    return conform_claims(picked).select(*CLAIM_SILVER)


def current_claims(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every keyed claim, by typed modification date."""
    return current_claims_of(claims(spark, root))


def clean_current_claims(spark: SparkSession, root: str) -> DataFrame:
    return current_claims(spark, root).where(~F.col("is_quarantined"))


def claim_history_of(raw: DataFrame, keyed: bool | None = None) -> DataFrame:
    hist = history_from_batches(raw, "ClaimID", "_batch", [], [*_CLAIM_ROW, "datasource"],
                                "audit_insertdate", "audit_modifieddate", keyed=keyed)
    return conform_claims(hist).select(*CLAIM_HISTORY)


def merge_claim_history(history: DataFrame | None, raw: DataFrame) -> DataFrame:
    """Merge landed claims (``raw_claims`` form) into a claim history.

    The history keeps typed values, not the landed text, so of two loads that
    hold a claim with the same modification date the later load counts.
    """
    if history is None:
        return claim_history_of(raw)
    return add_versions(history, claim_history_of(raw, keyed=True), "ClaimID", "audit_insertdate",
                        "audit_modifieddate", unkeyed=claim_history_of(raw, keyed=False))


def current_claim_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current versions of the claim history, NULL-key rows included."""
    cur = current_and_unkeyed(claims(spark, root), "ClaimID", "_batch", [],
                              [*_CLAIM_ROW, "datasource"])
    return conform_claims(cur).select(*CLAIM_SILVER)


# ------------------------------------------------------ reference tables

def clean_providers(spark: SparkSession, root: str) -> DataFrame:
    """Provider master rows with an ID and a first name."""
    return (read_table(spark, root, "providers")
            .where(F.col("ProviderID").isNotNull() & F.col("FirstName").isNotNull()))


def clean_departments(spark: SparkSession, root: str) -> DataFrame:
    """Department master rows with an ID and a name."""
    return (read_table(spark, root, "departments")
            .where(F.col("DeptID").isNotNull() & F.col("Name").isNotNull()))


def cpt_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """One description per procedure code text: the greatest among clean rows."""
    return (read_table(spark, root, "cpt_codes")
            .where(F.col("cpt_codes").isNotNull()
                   & F.col("procedure_code_descriptions").isNotNull())
            .groupBy("cpt_codes")
            .agg(F.max("procedure_code_descriptions").alias("description")))


# ------------------------------------------------ reference SQL (DuckDB)

def _desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


# Current version of each (raw TransactionID, hospital): latest ModifiedDate,
# ties to the greatest row in column order. ``fact`` keeps the clean ones.
CURRENT_TRANSACTIONS_SQL = f"""
txn_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY TransactionID, datasource
    ORDER BY ModifiedDate DESC, {_desc(TRANSACTION_RAW)}) AS rn
  FROM billing_transactions
  WHERE TransactionID IS NOT NULL AND datasource IS NOT NULL AND ModifiedDate IS NOT NULL
),
txn_current AS (
  SELECT * EXCLUDE (rn, Amount, PaidAmount),
    CAST(Amount AS DECIMAL(18,2)) AS Amount, CAST(PaidAmount AS DECIMAL(18,2)) AS PaidAmount
  FROM txn_ranked WHERE rn = 1
),
fact AS (
  SELECT *, TransactionID || '-' || datasource AS TxnKey,
    PatientID || '-' || datasource AS FK_PatientID,
    CASE datasource WHEN 'hos-a' THEN 'H1-' WHEN 'hos-b' THEN 'H2-' END || ProviderID
      AS FK_ProviderID,
    DeptID || '-' || datasource AS FK_DeptID
  FROM txn_current
  WHERE EncounterID IS NOT NULL AND PatientID IS NOT NULL AND ProviderID IS NOT NULL
)"""

# Current version of each (raw EncounterID, hospital); ``encounter_clean``
# keeps those with an ID, a date and a patient.
CURRENT_ENCOUNTERS_SQL = f"""
enc_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY EncounterID, datasource
    ORDER BY ModifiedDate DESC, {_desc(ENCOUNTER_RAW)}) AS rn
  FROM encounters
  WHERE EncounterID IS NOT NULL AND datasource IS NOT NULL AND ModifiedDate IS NOT NULL
),
encounter_current AS (SELECT * EXCLUDE (rn) FROM enc_ranked WHERE rn = 1),
encounter_clean AS (
  SELECT * FROM encounter_current WHERE EncounterDate IS NOT NULL AND PatientID IS NOT NULL
)"""

_SQL_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
             "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")
_SQL_MONEY = ("CASE WHEN regexp_full_match({c}, '-?[0-9]+([.][0-9]+)?') "
              "THEN CAST(CAST({c} AS DECIMAL(38,10)) AS DECIMAL(18,2)) END")


def _typed_claim_sql() -> str:
    parts = []
    for c in CLAIM_COLUMNS:
        if c in CLAIM_DATES:
            parts.append(_SQL_DATE.format(c=c) + f" AS {c}")
        elif c in CLAIM_MONEY:
            parts.append(_SQL_MONEY.format(c=c) + f" AS {c}")
        else:
            parts.append(c)
    return ",\n    ".join(parts)


def _claim_failed_sql() -> str:
    checks = [f"({c} IS NOT NULL AND {_SQL_DATE.format(c=c)} IS NULL)" for c in CLAIM_DATES]
    checks += [f"({c} IS NOT NULL AND {_SQL_MONEY.format(c=c)} IS NULL)" for c in CLAIM_MONEY]
    return " OR ".join(checks)


# Claims typed and keyed by the hospital of their path; ``claim_current`` is
# the latest typed ModifiedDate per key (ties: greatest raw row), and
# ``claim_clean`` its unquarantined rows.
CURRENT_CLAIMS_SQL = f"""
claim_src AS (
  SELECT *, CASE WHEN contains(source_file, 'hospital1') THEN 'hos-a'
                 WHEN contains(source_file, 'hospital2') THEN 'hos-b' END AS datasource,
         {_SQL_DATE.format(c='ModifiedDate')} AS _mod,
         ({_claim_failed_sql()}) AS _failed
  FROM claims
),
claim_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ClaimID, datasource
    ORDER BY _mod DESC, {_desc([*CLAIM_COLUMNS, 'source_file'])}) AS rn
  FROM claim_src
  WHERE ClaimID IS NOT NULL AND datasource IS NOT NULL AND _mod IS NOT NULL
),
claim_current AS (
  SELECT ClaimID || '-' || datasource AS ClaimKey, ClaimID AS SRC_ClaimID,
    {_typed_claim_sql()},
    datasource,
    (TransactionID IS NULL OR PatientID IS NULL
     OR ({_SQL_DATE.format(c='ServiceDate')}) IS NULL OR _failed) AS is_quarantined
  FROM claim_ranked WHERE rn = 1
),
claim_clean AS (SELECT * FROM claim_current WHERE NOT is_quarantined)"""
