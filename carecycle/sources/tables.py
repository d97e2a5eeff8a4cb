"""Readers for the raw input tables of a data folder.

A data folder holds one Parquet dataset per source table, named
``<table>.parquet``. Reads are lazy; the jobs select the columns they need and
Catalyst prunes the scan to them and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw input tables of the revenue-cycle pipeline, in the order their
# extraction jobs run: EMR reference and activity tables, landed claim and
# procedure-code files, landed code-set API responses, ingestion control.
RAW_TABLES = [
    "departments", "providers", "patients_hosa", "patients_hosb", "encounters",
    "billing_transactions", "claims", "cpt_codes", "icd_responses", "npi_responses",
    "load_config", "load_logs",
]


# Declared schemas of the raw tables. Reads use them instead of inferring the
# schema from file footers on the driver, and a file whose columns do not fit
# fails the read instead of silently changing types downstream.
RAW_SCHEMAS = {
    "departments": "DeptID STRING, Name STRING, datasource STRING",
    "providers": "ProviderID STRING, FirstName STRING, LastName STRING, Specialization STRING, "
                 "DeptID STRING, NPI BIGINT, datasource STRING",
    "patients_hosa": "PatientID STRING, FirstName STRING, LastName STRING, MiddleName STRING, "
                     "SSN STRING, PhoneNumber STRING, Gender STRING, DOB DATE, Address STRING, "
                     "ModifiedDate TIMESTAMP",
    "patients_hosb": "ID STRING, F_Name STRING, L_Name STRING, M_Name STRING, SSN STRING, "
                     "PhoneNumber STRING, Gender STRING, DOB DATE, Address STRING, "
                     "Updated_Date TIMESTAMP",
    "encounters": "EncounterID STRING, PatientID STRING, EncounterDate DATE, "
                  "EncounterType STRING, ProviderID STRING, DepartmentID STRING, "
                  "ProcedureCode INT, InsertedDate DATE, ModifiedDate DATE, datasource STRING",
    "billing_transactions": "TransactionID STRING, EncounterID STRING, PatientID STRING, "
                            "ProviderID STRING, DeptID STRING, VisitDate DATE, "
                            "ServiceDate DATE, PaidDate DATE, VisitType STRING, Amount DOUBLE, "
                            "AmountType STRING, PaidAmount DOUBLE, ClaimID STRING, "
                            "PayorID STRING, ProcedureCode INT, ICDCode STRING, "
                            "LineOfBusiness STRING, MedicaidID STRING, MedicareID STRING, "
                            "InsertDate DATE, ModifiedDate DATE, datasource STRING",
    "claims": "ClaimID STRING, TransactionID STRING, PatientID STRING, EncounterID STRING, "
              "ProviderID STRING, DeptID STRING, ServiceDate STRING, ClaimDate STRING, "
              "PayorID STRING, ClaimAmount STRING, PaidAmount STRING, ClaimStatus STRING, "
              "PayorType STRING, Deductible STRING, Coinsurance STRING, Copay STRING, "
              "InsertDate STRING, ModifiedDate STRING, source_file STRING",
    "cpt_codes": "cpt_codes STRING, procedure_code_descriptions STRING, "
                 "procedure_code_category STRING, code_status STRING",
    "icd_responses": "url STRING, status INT, fetched_at TIMESTAMP, body STRING",
    "npi_responses": "url STRING, status INT, fetched_at TIMESTAMP, body STRING",
    "load_config": "database STRING, datasource STRING, tablename STRING, loadtype STRING, "
                   "watermark STRING, is_active INT, targetpath STRING",
    "load_logs": "data_source STRING, tablename STRING, numberofrowscopied BIGINT, "
                 "watermarkcolumnname STRING, loaddate TIMESTAMP",
    "remittances": "RemitID STRING, ClaimID STRING, PayorID STRING, RemitDate DATE, Decision STRING, "
                   "BilledAmount DOUBLE, PaidAmount DOUBLE, "
                   "Adjustments ARRAY<STRUCT<ReasonCode: STRING, Amount: DOUBLE>>, datasource STRING",
    "adt_messages": "MessageID STRING, EncounterID STRING, PatientID STRING, EventType STRING, EventTime TIMESTAMP, "
                    "DepartmentID STRING, ReceivedTime TIMESTAMP, datasource STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table of the data folder ``root``, read with its declared schema."""
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(root, name))


#: Columns and types of the silver histories and of the gold tables made from them.
HISTORY_SCHEMAS = {
    "patients":
        "PatientKey STRING, SRC_PatientID STRING, FirstName STRING, LastName STRING, MiddleName STRING, SSN STRING, "
        "PhoneNumber STRING, Gender STRING, DOB DATE, Address STRING, SRC_ModifiedDate TIMESTAMP, datasource STRING, "
        "is_quarantined BOOLEAN, insertedDate TIMESTAMP, modifiedDate TIMESTAMP, is_current BOOLEAN",
    "encounters":
        "EncounterID STRING, SRC_EncounterID STRING, PatientID STRING, EncounterDate DATE, EncounterType STRING, "
        "ProviderID STRING, DepartmentID STRING, ProcedureCode INT, SRC_InsertedDate DATE, SRC_ModifiedDate DATE, "
        "datasource STRING, is_quarantined BOOLEAN, audit_insertdate TIMESTAMP, audit_modifieddate TIMESTAMP, "
        "is_current BOOLEAN",
    "transactions":
        "TransactionID STRING, SRC_TransactionID STRING, EncounterID STRING, PatientID STRING, ProviderID STRING, "
        "DeptID STRING, VisitDate DATE, ServiceDate DATE, PaidDate DATE, VisitType STRING, Amount DECIMAL(18,2), "
        "AmountType STRING, PaidAmount DECIMAL(18,2), ClaimID STRING, PayorID STRING, ProcedureCode INT, "
        "ICDCode STRING, LineOfBusiness STRING, MedicaidID STRING, MedicareID STRING, SRC_InsertDate DATE, "
        "SRC_ModifiedDate DATE, datasource STRING, is_quarantined BOOLEAN, audit_insertdate TIMESTAMP, "
        "audit_modifieddate TIMESTAMP, is_current BOOLEAN",
    "claims":
        "ClaimID STRING, SRC_ClaimID STRING, TransactionID STRING, PatientID STRING, EncounterID STRING, "
        "ProviderID STRING, DeptID STRING, ServiceDate DATE, ClaimDate DATE, PayorID STRING, "
        "ClaimAmount DECIMAL(18,2), PaidAmount DECIMAL(18,2), ClaimStatus STRING, PayorType STRING, "
        "Deductible DECIMAL(18,2), Coinsurance DECIMAL(18,2), Copay DECIMAL(18,2), SRC_InsertDate DATE, "
        "SRC_ModifiedDate DATE, datasource STRING, is_quarantined BOOLEAN, audit_insertdate TIMESTAMP, "
        "audit_modifieddate TIMESTAMP, is_current BOOLEAN",
    "npi_extract":
        "npi_id STRING, first_name STRING, last_name STRING, position STRING, organisation_name STRING, "
        "last_updated STRING, refreshed_at DATE, inserted_date DATE, modified_date DATE, is_current BOOLEAN",
}
GOLD_SCHEMAS = {
    "fact_transactions":
        "TransactionID STRING, SRC_TransactionID STRING, EncounterID STRING, FK_PatientID STRING, FK_ProviderID STRING, "
        "FK_DeptID STRING, ICDCode STRING, ProcedureCode INT, VisitType STRING, ServiceDate DATE, PaidDate DATE, "
        "Amount DECIMAL(18,2), AmountType STRING, PaidAmount DECIMAL(18,2), ClaimID STRING, datasource STRING, "
        "refreshed_at TIMESTAMP",
    "dim_patients":
        "PatientKey STRING, SRC_PatientID STRING, FirstName STRING, LastName STRING, MiddleName STRING, SSN STRING, "
        "PhoneNumber STRING, DOB DATE, Gender STRING, Address STRING, datasource STRING",
    "dim_npi":
        "npi_id STRING, FirstName STRING, LastName STRING, organisationName STRING, position STRING, "
        "last_updated STRING, refreshed_at TIMESTAMP",
}
