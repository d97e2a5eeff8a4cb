"""Plan shape: filters reach the scan, no Python evaluation in the hot path."""

from __future__ import annotations

import re

from carecycle.plans import kpis, reports
from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_pushes_version_filter_into_the_scan_and_stays_in_the_jvm(spark):
    root = data_dir("sf0.001")
    plan = _plan(reports.monthly_charges_report(spark, root))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("IsNotNull(ModifiedDate)" in p and "IsNotNull(TransactionID)" in p for p in pushed)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_dimension_scans_read_only_the_needed_columns(spark):
    root = data_dir("sf0.001")
    plan = _plan(kpis.collection_rate_by_department(spark, root))
    assert "ReadSchema: struct<DeptID:string,Name:string,datasource:string>" in plan


def test_receivables_read_no_column_after_the_last_one_used(spark):
    plan = _plan(kpis.ar_aging(spark, data_dir("sf0.001")))
    assert "PaidAmount#" in plan
    assert "LineOfBusiness" not in plan and "ICDCode" not in plan


def test_reports_sort_with_nulls_first(spark):
    root = data_dir("sf0.001")
    rows = reports.monthly_charges_report(spark, root).collect()
    names = [r.ProviderName for r in rows]
    nulls = [n is None for n in names]
    assert nulls == sorted(nulls, reverse=True)
    present = [n for n in names if n is not None]
    assert present == sorted(present)
