"""Structural properties of the histories and reports, on clean and odd data."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carecycle.plans import entities as E
from carecycle.plans import reports
from carecycle.functions.columns import year_range
from conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_totals_equal_fact_totals(spark, folder):
    root = data_dir(folder)
    fact = E.with_fact_keys(E.fact_rows(spark, root)).where(year_range("ServiceDate", 2024))
    # A line joins every distinct clean provider and department row of its key,
    # so it counts once per matching pair (once when nothing matches).
    prov = (E.clean_providers(spark, root).select("ProviderID", "FirstName", "LastName")
            .distinct().groupBy("ProviderID").agg(F.count(F.lit(1)).alias("np")))
    dept = (E.clean_departments(spark, root).select("DeptID", "Name", "datasource").distinct()
            .groupBy("DeptID", "datasource").agg(F.count(F.lit(1)).alias("nd")))
    weighted = (fact.join(prov, fact["FK_ProviderID"] == prov["ProviderID"], "left")
                .join(dept, ["DeptID", "datasource"], "left")
                .withColumn("w", F.coalesce("np", F.lit(1)) * F.coalesce("nd", F.lit(1))))
    expected = weighted.agg(F.sum(F.col("Amount") * F.col("w")).alias("c"),
                            F.sum(F.col("PaidAmount") * F.col("w")).alias("p")).first()
    report = reports.monthly_charges_report(spark, root)
    got = report.agg(F.sum("Total_Charge_Amount").alias("c"),
                     F.sum("Total_Paid_Amount").alias("p")).first()
    assert Decimal(got.c) == Decimal(expected.c)
    assert Decimal(got.p or 0) == Decimal(expected.p or 0)
