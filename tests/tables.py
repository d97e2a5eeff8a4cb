"""Small hand-built input folders with the schemas of the real raw tables."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir


def write_tables(spark, folder, tables: dict[str, list[dict]]) -> str:
    """Write each table's rows (dicts; missing columns NULL) as ``<name>.parquet``."""
    schemas = data_dir("sf0.001")
    for name, rows in tables.items():
        schema = spark.read.parquet(f"{schemas}/{name}.parquet").schema
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


_SAME = object()


def txn(tid, amount, service, paid=None, paid_date=None, source="hos-a", modified=_SAME,
        **extra) -> dict:
    """A clean charge line (made-up IDs)."""
    row = {"TransactionID": tid, "EncounterID": f"E{tid}", "PatientID": "P1",
           "ProviderID": "PROV0001", "DeptID": "DEPT001", "ServiceDate": service,
           "VisitDate": service, "PaidDate": paid_date, "Amount": amount, "PaidAmount": paid,
           "AmountType": "Charge", "LineOfBusiness": "Commercial",
           "InsertDate": service, "ModifiedDate": service if modified is _SAME else modified,
           "datasource": source}
    row.update(extra)
    return row


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
