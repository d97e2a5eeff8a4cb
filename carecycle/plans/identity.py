"""Patient identity and point-in-time views over the patient history.

* Point-in-time: the version of each patient valid at an instant, and the
  version in force on each charge line's service date (an as-of join).
* Identity: exact cross-hospital matches, transitive identity clusters, and a
  scored probabilistic linkage for records that differ by typos or case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecycle.functions.columns import as_timestamp, next_midnight
from carecycle.operators.graph import connected_components
from carecycle.operators.versions import latest_per_key
from carecycle.plans import entities as E
from carecycle.plans import gold as G
from carecycle.session import new_run_dir
from carecycle.sources.storage import TableStore

DEFAULT_AT = "2023-06-30T00:00:00+00:00"


# ------------------------------------------------------------ point in time

def patient_as_of_snapshot(spark: SparkSession, root: str, at=DEFAULT_AT) -> DataFrame:
    """Every patient as the history recorded it at instant ``at``.

    A version is inserted at the midnight after its batch day, so the version
    valid at ``at`` is the latest source row among batches run by then; the
    pick is one aggregate per key over those rows, no history needed.
    """
    rows = (E.patients(spark, root)
            .where(F.col("PatientKey").isNotNull() & F.col("_batch").isNotNull())
            .where(next_midnight("_batch") <= F.lit(as_timestamp(at))))
    picked = latest_per_key(rows, ["PatientKey"], ["ModifiedDate"],
                            [*E.PATIENT_RAW, "datasource", "_batch"])
    cur = E.conform_patients(picked)
    return cur.select("PatientKey", "datasource", "FirstName", "LastName", "Address",
                      "PhoneNumber", "DOB", "is_quarantined",
                      next_midnight("_batch").alias("valid_from"))


def patient_version_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Each patient history version with the day range it is in force.

    ``valid_from_day`` is the version's source modification day and
    ``valid_to_day`` the next version's (exclusive; NULL for the current one).
    """
    hist = E.patient_history_of(E.patients(spark, root)).where(F.col("PatientKey").isNotNull())
    w = Window.partitionBy("PatientKey").orderBy("insertedDate")
    return (hist.withColumn("valid_from_day", E.utc_date("SRC_ModifiedDate"))
            .withColumn("valid_to_day", F.lead("valid_from_day").over(w)))


def transactions_with_patient_version(spark: SparkSession, root: str) -> DataFrame:
    """Each fact line with the patient version in force on its service date.

    An as-of join expressed as an equi-join on the patient key with a day-range
    condition: version ranges of a key are disjoint, so each line matches at
    most one version and no pairs are emitted. The join shuffles on the key;
    adaptive execution splits a hot patient's lines across tasks while the
    (few) versions of that patient are replicated.
    """
    fact = (E.with_fact_keys(E.fact_rows(spark, root, "ServiceDate"))
            .where(F.col("ServiceDate").isNotNull())
            .select("TransactionID", "FK_PatientID", "ServiceDate"))
    versions = patient_version_ranges(spark, root).select(
        F.col("PatientKey").alias("_pk"), "valid_from_day", "valid_to_day",
        F.col("SRC_ModifiedDate").alias("patient_version_modified"),
        F.col("Address").alias("patient_address"),
        F.col("is_quarantined").alias("patient_quarantined"))
    cond = ((fact["FK_PatientID"] == versions["_pk"])
            & (versions["valid_from_day"] <= fact["ServiceDate"])
            & (versions["valid_to_day"].isNull()
               | (fact["ServiceDate"] < versions["valid_to_day"])))
    return fact.join(versions, cond, "left").select(
        "TransactionID", "FK_PatientID", "ServiceDate", "patient_version_modified",
        "patient_address", "patient_quarantined")


# ---------------------------------------------------------------- identity

def published_patients(spark: SparkSession, root: str) -> DataFrame:
    return G.build_dim_patients(E.current_patients(spark, root))


def cross_hospital_patient_match(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a hospital A and a hospital B patient with the same SSN and birth date.

    An equi-join on (SSN, DOB); only genuine matches are emitted.
    """
    pats = published_patients(spark, root).where(F.col("SSN").isNotNull()
                                                 & F.col("DOB").isNotNull())
    a = pats.where(F.col("datasource") == "hos-a").select(
        F.col("PatientKey").alias("hosa_patient_key"), "SSN", "DOB",
        F.col("LastName").alias("_a_last"))
    b = pats.where(F.col("datasource") == "hos-b").select(
        F.col("PatientKey").alias("hosb_patient_key"), F.col("SSN").alias("_b_ssn"),
        F.col("DOB").alias("_b_dob"), F.col("LastName").alias("_b_last"))
    joined = a.join(b, (a["SSN"] == b["_b_ssn"]) & (a["DOB"] == b["_b_dob"]), "inner")
    same = _fold(F.col("_a_last")) == _fold(F.col("_b_last"))
    return joined.select("hosa_patient_key", "hosb_patient_key", "SSN", "DOB",
                         same.alias("same_last_name"))


def _fold(c: Column) -> Column:
    """Trimmed of white space and without case, for name comparison; ``ß`` equals ``SS``.

    The dotless ``ı`` is a letter of its own, but its capital is that of ``i``, so it is set apart first.
    """
    return F.upper(F.translate(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), "ı", "\ue000"))


def patient_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Patient keys grouped into identities linked by SSN, or by phone and birth date.

    Links go through shared attribute values, never through pairs of patients,
    so a value shared by many patients costs one row per patient. Connected
    components are found by iterated min-label propagation.
    """
    pats = published_patients(spark, root).select("PatientKey", "SSN", "PhoneNumber", "DOB")
    ssn = (pats.where(F.col("SSN").isNotNull())
           .select("PatientKey", F.concat(F.lit("ssn:"), F.col("SSN")).alias("attr")))
    phone = (pats.where(F.col("PhoneNumber").isNotNull() & F.col("DOB").isNotNull())
             .select("PatientKey", F.concat(F.lit("phone:"), F.col("PhoneNumber"), F.lit("|"),
                                            F.col("DOB").cast("string")).alias("attr")))
    edges = ssn.unionByName(phone)
    labels = connected_components(pats.select(F.col("PatientKey").alias("node")),
                                  edges.select(F.col("PatientKey").alias("node"), "attr"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("PatientKey"), F.col("label").alias("cluster_id"),
                    "cluster_size"))


# ------------------------------------------------ reference SQL (DuckDB)

MASTER_FIELDS = ["FirstName", "LastName", "MiddleName", "SSN", "PhoneNumber", "Gender", "DOB", "Address"]


def patient_master_index(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """One record per person of both hospitals, with the patient keys it stands for.

    Each field has the value of the member record that was modified last among those
    that have one (of equal times, the smallest key); blank text is no value. Members with different
    SSNs or birth dates call for a review. ``gold/patient_persons`` maps every key to its person.
    """
    store = store or TableStore(spark, new_run_dir(spark, "patient_master_index"))
    person = F.col("person_id")
    groups = patient_identity_clusters(spark, root)
    persons = store.publish(
        groups.join(groups.groupBy("cluster_id").agg(F.min("PatientKey").alias("person_id")), "cluster_id")
        .select("PatientKey", "person_id"), "gold", "patient_persons")
    members = E.current_patients(spark, root).join(persons, "PatientKey")

    def newest(c: str) -> Column:
        filled = F.trim(F.col(c).cast("string")) != ""
        newest_first = F.struct((-F.unix_micros("SRC_ModifiedDate")).alias("age"), "PatientKey", c)
        return F.min(F.when(filled, newest_first))[c].alias(c)

    differ = [F.coalesce(F.min(c) != F.max(c), F.lit(False)) for c in ("SSN", "DOB")]
    return (members.groupBy(person).agg(F.array_sort(F.collect_list("PatientKey")).alias("patient_keys"),
                                        *[newest(c) for c in MASTER_FIELDS],
                                        (differ[0] | differ[1]).alias("needs_review")))


_PATIENT_ROWS_SQL = """
p AS (
  SELECT PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address,
    ModifiedDate, 'hos-a' AS datasource FROM patients_hosa
  UNION ALL
  SELECT ID, F_Name, L_Name, M_Name, SSN, PhoneNumber, Gender, DOB, Address, Updated_Date,
    'hos-b' FROM patients_hosb
)"""

_PATIENT_ORDER_SQL = """ModifiedDate DESC, PatientID DESC NULLS LAST, FirstName DESC NULLS LAST,
  LastName DESC NULLS LAST, MiddleName DESC NULLS LAST, SSN DESC NULLS LAST,
  PhoneNumber DESC NULLS LAST, Gender DESC NULLS LAST, DOB DESC NULLS LAST,
  Address DESC NULLS LAST"""

PATIENT_AS_OF_SNAPSHOT_SQL = f"""
WITH {_PATIENT_ROWS_SQL},
r AS (
  SELECT *, CAST(CAST(ModifiedDate AS DATE) + 1 AS TIMESTAMP) AS ins,
    row_number() OVER (PARTITION BY PatientID, datasource ORDER BY {_PATIENT_ORDER_SQL}) AS rn
  FROM p WHERE PatientID IS NOT NULL AND ModifiedDate IS NOT NULL
    AND CAST(CAST(ModifiedDate AS DATE) + 1 AS TIMESTAMP) <= TIMESTAMP '2023-06-30 00:00:00'
)
SELECT PatientID || '-' || datasource AS PatientKey, datasource, FirstName, LastName, Address,
  PhoneNumber, DOB,
  (DOB IS NULL OR FirstName IS NULL OR lower(FirstName) = 'null') AS is_quarantined,
  ins AS valid_from
FROM r WHERE rn = 1
"""

TRANSACTIONS_WITH_PATIENT_VERSION_SQL = f"""
WITH {E.CURRENT_TRANSACTIONS_SQL}, {_PATIENT_ROWS_SQL},
v AS (
  SELECT *, PatientID || '-' || datasource AS k, CAST(ModifiedDate AS DATE) AS d,
    row_number() OVER (PARTITION BY PatientID, datasource, CAST(ModifiedDate AS DATE)
                       ORDER BY {_PATIENT_ORDER_SQL}) AS rn
  FROM p WHERE PatientID IS NOT NULL AND ModifiedDate IS NOT NULL
),
m AS (
  SELECT f.TxnKey, f.FK_PatientID, f.ServiceDate, v.ModifiedDate, v.Address,
    (v.DOB IS NULL OR v.FirstName IS NULL OR lower(v.FirstName) = 'null') AS q,
    row_number() OVER (PARTITION BY f.TxnKey ORDER BY v.d DESC) AS rk
  FROM fact f LEFT JOIN v ON v.k = f.FK_PatientID AND v.rn = 1 AND v.d <= f.ServiceDate
  WHERE f.ServiceDate IS NOT NULL
)
SELECT TxnKey AS TransactionID, FK_PatientID, ServiceDate,
  ModifiedDate AS patient_version_modified, Address AS patient_address,
  CASE WHEN ModifiedDate IS NOT NULL THEN q END AS patient_quarantined
FROM m WHERE rk = 1
"""

CROSS_HOSPITAL_PATIENT_MATCH_SQL = f"""
WITH {_PATIENT_ROWS_SQL},
r AS (
  SELECT *, row_number() OVER (PARTITION BY PatientID, datasource ORDER BY {_PATIENT_ORDER_SQL})
    AS rn
  FROM p WHERE PatientID IS NOT NULL AND ModifiedDate IS NOT NULL
),
g AS (
  SELECT PatientID || '-' || datasource AS k, * FROM r
  WHERE rn = 1 AND DOB IS NOT NULL AND FirstName IS NOT NULL AND lower(FirstName) <> 'null'
)
SELECT a.k AS hosa_patient_key, b.k AS hosb_patient_key, a.SSN, a.DOB,
  lower(trim(a.LastName)) = lower(trim(b.LastName)) AS same_last_name
FROM g a JOIN g b ON a.SSN = b.SSN AND a.DOB = b.DOB
WHERE a.datasource = 'hos-a' AND b.datasource = 'hos-b'
"""


# ------------------------------------------------------ probabilistic linkage

# Agreement and disagreement weights (log-likelihood ratios, base 2) of each
# compared field, and the prior log-odds of a match among candidate pairs.
LINK_WEIGHTS = {
    "ssn": (8.0, -6.0),
    "dob": (4.0, -6.0),
    "last_name": (4.0, -3.0),
    "first_name": (3.0, -2.0),
    "phone": (4.0, -1.0),
    "gender": (0.5, -0.5),
}
LINK_PRIOR = -6.0
NAME_SIMILARITY = 0.8


def _link_fields(pats: DataFrame) -> DataFrame:
    """Normalised comparison fields: folded names, digits of SSN and phone, gender initial."""
    def digits(c: str) -> Column:
        return F.nullif(F.regexp_replace(F.col(c), r"[^0-9]", ""), F.lit(""))

    return pats.select(
        "PatientKey", "datasource", "DOB",
        F.nullif(_fold(F.col("FirstName")), F.lit("")).alias("first"),
        F.nullif(_fold(F.col("LastName")), F.lit("")).alias("last"),
        digits("SSN").alias("ssn"), digits("PhoneNumber").alias("phone"),
        F.upper(F.substring(_fold(F.col("Gender")), 1, 1)).alias("gender"))


def _similarity(a: Column, b: Column) -> Column:
    """1 - edit distance / longer length, in [0, 1]; NULL if either is NULL."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest > 0, 1 - F.levenshtein(a, b) / longest)


def candidate_pairs(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cross-hospital pairs sharing a blocking key; each pair once.

    Blocks: birth date with the sound of the last name; SSN; phone with birth
    year. Pairs are formed only inside blocks, by equi-joins.
    """
    def keys(df: DataFrame) -> DataFrame:
        blocks = F.array(
            F.when(F.col("DOB").isNotNull() & F.col("last").isNotNull(),
                   F.concat_ws("|", F.lit("d"), F.col("DOB").cast("string"),
                               F.soundex("last"))),
            F.when(F.col("ssn").isNotNull(), F.concat(F.lit("s|"), F.col("ssn"))),
            F.when(F.col("phone").isNotNull() & F.col("DOB").isNotNull(),
                   F.concat_ws("|", F.lit("p"), F.col("phone"), F.year("DOB").cast("string"))))
        return df.select("PatientKey", F.explode(F.array_compact(blocks)).alias("block"))

    ka = keys(a).withColumnRenamed("PatientKey", "hosa_patient_key")
    kb = keys(b).withColumnRenamed("PatientKey", "hosb_patient_key")
    return ka.join(kb, "block").select("hosa_patient_key", "hosb_patient_key").distinct()


def probabilistic_patient_linkage(spark: SparkSession, root: str,
                                  threshold: float = 0.5) -> DataFrame:
    """Scored links between hospital A and hospital B patient records.

    Each candidate pair gets the sum of per-field agreement weights (SSN, birth
    date, fuzzy last and first name, phone, gender; a missing field adds
    nothing) on top of a prior, turned into a match probability. Pairs at or
    above ``threshold`` are links; all scored candidates are returned.
    """
    return score_links(_link_fields(published_patients(spark, root)), threshold)


def score_links(fields: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Candidate pairs of normalised patient fields with their weights and probabilities."""
    a = fields.where(F.col("datasource") == "hos-a")
    b = fields.where(F.col("datasource") == "hos-b")
    pairs = candidate_pairs(a, b)
    pa = a.select(*[F.col(c).alias(f"a_{c}") for c in a.columns])
    pb = b.select(*[F.col(c).alias(f"b_{c}") for c in b.columns])
    joined = (pairs.join(pa, pairs["hosa_patient_key"] == pa["a_PatientKey"])
              .join(pb, pairs["hosb_patient_key"] == pb["b_PatientKey"]))

    def weight(field: str, agree: Column) -> Column:
        yes, no = LINK_WEIGHTS[field]
        return F.when(agree, F.lit(yes)).when(~agree, F.lit(no)).otherwise(F.lit(0.0))

    last_sim = _similarity(F.col("a_last"), F.col("b_last"))
    first_sim = _similarity(F.col("a_first"), F.col("b_first"))
    score = (weight("ssn", F.col("a_ssn") == F.col("b_ssn"))
             + weight("dob", F.col("a_DOB") == F.col("b_DOB"))
             + weight("last_name", last_sim >= NAME_SIMILARITY)
             + weight("first_name", first_sim >= NAME_SIMILARITY)
             + weight("phone", F.col("a_phone") == F.col("b_phone"))
             + weight("gender", F.col("a_gender") == F.col("b_gender"))
             + F.lit(LINK_PRIOR))
    prob = 1 / (1 + F.pow(F.lit(2.0), -score))
    return joined.select(
        "hosa_patient_key", "hosb_patient_key",
        score.alias("match_weight"), prob.alias("match_probability"),
        (prob >= threshold).alias("is_match"),
        (F.col("a_ssn") == F.col("b_ssn")).alias("ssn_agrees"),
        (F.col("a_DOB") == F.col("b_DOB")).alias("dob_agrees"),
        last_sim.alias("last_name_similarity"), first_sim.alias("first_name_similarity"))
