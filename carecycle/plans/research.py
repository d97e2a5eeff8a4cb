"""Charge lines for research, without anything that names a patient."""

from __future__ import annotations

import hmac
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.plans import entities as E
from carecycle.plans import gold
from carecycle.session import new_run_dir
from carecycle.sources.storage import TableStore

#: Ages from here on are given as this one.
OLDEST = 90


def pseudonym(key: Column | str, secret: bytes) -> Column:
    """A keyed digest (HMAC with SHA-256) of a key; the secret appears in no plan, as only the function holds it."""
    @F.arrow_udf("string")
    def digest(keys: pa.Array) -> pa.Array:
        return pa.array([None if k is None else hmac.digest(secret, k.encode(), "sha256").hex()
                         for k in keys.to_pylist()], pa.string())

    return digest(key)


def deidentified_research_extract(spark: SparkSession, root: str, secret: bytes | None = None,
                                  store: TableStore | None = None) -> DataFrame:
    """Charge lines with the patient's pseudonym, gender and age, and the year of service.

    Extracts made with one secret have the same pseudonyms. Without one, a run
    takes a new secret that nobody keeps, so that its patients can't be linked with those of other extracts.
    """
    patients = gold.build_dim_patients(E.current_patients(spark, root)).select(
        F.col("PatientKey").alias("FK_PatientID"), F.lower(F.trim("Gender")).alias("_gender"), "DOB")
    lines = gold.build_fact_transactions(E.fact_rows(spark, root)).join(patients, "FK_PatientID", "left")

    def month_and_day(c: str) -> Column:
        return F.month(c) * 100 + F.dayofmonth(c)

    age = (F.year("ServiceDate") - F.year("DOB")
           - (month_and_day("ServiceDate") < month_and_day("DOB")).cast("int"))
    extract = lines.select(
        pseudonym("FK_PatientID", secret or secrets.token_bytes(32)).alias("patient_pseudonym"),
        F.when(F.col("_gender").isin("m", "male"), "M").when(F.col("_gender").isin("f", "female"), "F").alias("gender"),
        F.when(age >= 0, F.least(age, F.lit(OLDEST))).alias("age"), F.year("ServiceDate").alias("service_year"),
        "datasource", "VisitType", "ICDCode", "ProcedureCode", "AmountType", "Amount", "PaidAmount")
    store = store or TableStore(spark, new_run_dir(spark, "deidentified_research_extract"))
    return store.publish(extract, "gold", "research_extract")
