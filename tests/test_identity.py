"""Identity clusters against a plain union-find; linkage finds every exact match."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from carecycle.plans import identity
from conftest import data_dir


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        parent.setdefault(r.PatientKey, r.PatientKey)
    by_attr = {}
    for r in rows:
        attrs = []
        if r.SSN is not None:
            attrs.append(("ssn", r.SSN))
        if r.PhoneNumber is not None and r.DOB is not None:
            attrs.append(("phone", r.PhoneNumber, r.DOB))
        for a in attrs:
            if a in by_attr:
                ra, rb = find(by_attr[a]), find(r.PatientKey)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
            else:
                by_attr[a] = r.PatientKey
    groups = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    out = {}
    for members in groups.values():
        label = min(m.encode() for m in members).decode()
        for m in members:
            out[m] = (label, len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_match_union_find(spark, folder):
    root = data_dir(folder)
    pats = identity.published_patients(spark, root).collect()
    expected = _union_find(pats)
    got = {r.PatientKey: (r.cluster_id, r.cluster_size)
           for r in identity.patient_identity_clusters(spark, root).collect()}
    assert got == expected


def test_linkage_links_every_exact_cross_hospital_match(spark):
    root = data_dir("sf0.01")
    exact = {(r.hosa_patient_key, r.hosb_patient_key)
             for r in identity.cross_hospital_patient_match(spark, root).collect()}
    links = {(r.hosa_patient_key, r.hosb_patient_key)
             for r in identity.probabilistic_patient_linkage(spark, root).collect() if r.is_match}
    assert exact and exact <= links


def test_names_compare_without_case_but_keep_their_letters(spark):
    names = spark.createDataFrame([("Groß ", "GROSS"), ("Yılmaz", "YILMAZ"), ("yilmaz", "YILMAZ"), ("Éva", " éVA")], "a STRING, b STRING")
    same = names.select((identity._fold(F.col("a")) == identity._fold(F.col("b"))).alias("same"))
    assert [r.same for r in same.collect()] == [True, False, True, True]
