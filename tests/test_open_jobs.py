"""Anomaly scoring and probabilistic linkage on small made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
import math

from carecycle.plans import anomaly, identity, quality


def _nearest_rank_median(values):
    v = sorted(values)
    return v[math.ceil(0.5 * len(v)) - 1]


def test_robust_scores_match_plain_python_and_fall_back_to_wider_peers(spark):
    # Made-up charge lines: procedure P1 billed by two providers to one payer.
    lines = []
    for i in range(30):
        lines.append((f"A{i}", "P1", "H1-PROV1", "PAY1", 100.0 + (i % 5)))
    lines.append(("A-out", "P1", "H1-PROV1", "PAY1", 900.0))
    for i in range(5):  # too few peers: falls back to procedure and payer
        lines.append((f"B{i}", "P1", "H1-PROV2", "PAY1", 101.0 + i))
    lines.append(("C0", "P2", None, None, 50.0))  # a lone line with NULL peers
    df = spark.createDataFrame(lines, "TransactionID string, ProcedureCode string, "
                                      "FK_ProviderID string, PayorID string, charge_value double")
    got = {r.TransactionID: r for r in anomaly.score_charges(df).collect()}

    def expect(ids):
        vals = [v for t, *_, v in lines if t in ids]
        med = _nearest_rank_median(vals)
        mad = _nearest_rank_median([abs(v - med) for v in vals])
        return med, mad

    own = {t for t, _, p, *_ in lines if p == "H1-PROV1"}
    med, mad = expect(own)
    assert got["A0"].peer_level == "procedure_provider_payer"
    assert got["A-out"].peer_median == med
    assert math.isclose(got["A-out"].robust_z, (900.0 - med) / (1.4826 * mad))
    assert got["A-out"].amount_outlier and not got["A3"].amount_outlier
    assert got["B0"].peer_level == "procedure_payer" and got["B0"].peer_lines == 36
    assert got["C0"].peer_level is None and got["C0"].robust_z is None
    assert not got["C0"].amount_outlier


def test_lines_without_a_payer_are_peers_of_each_other(spark):
    # Made-up self-pay lines near 100 among insured ones near 900.
    lines = [(f"S{i}", "P1", "H1-PROV1", None, 100.0 + i % 3) for i in range(40)]
    lines += [(f"I{i}", "P1", "H1-PROV1", "PAY1", 900.0 + i % 3) for i in range(60)]
    df = spark.createDataFrame(lines, "TransactionID string, ProcedureCode string, FK_ProviderID string, "
                                      "PayorID string, charge_value double")
    got = {r.TransactionID: r for r in anomaly.score_charges(df).collect()}
    assert got["S0"].peer_lines == 40 and got["S0"].peer_median == 101.0
    assert not any(r.amount_outlier for r in got.values())


def test_names_compare_without_case_and_white_space(spark):
    names = spark.createDataFrame([("Stra\u00dfe", "\u00a0STRASSE "), ("Lopez", "Lopes")], "a string, b string")
    assert [r[0] for r in names.select(identity._fold(names.a) == identity._fold(names.b)).collect()] == [True, False]


def test_scorecard_counts_long_and_blank_texts_and_groups_no_names(spark, tmp_path, capsys):
    """Long texts are told apart, also blank ones; rows may come twice or lack values."""
    blank, long = " " * 70, "x" * 70
    rows = [("D1", blank, "a"), ("D1", blank, None), ("D2", blank + " ", "a"), (None, long + "1", ""), (None, long + "2", "\t"),
            ("D2", None, " A")]
    spark.createDataFrame(rows, "DeptID string, Name string, datasource string").write.parquet(f"{tmp_path}/departments.parquet")
    card = quality.data_quality_scorecard(spark, str(tmp_path), ["departments"])
    assert {tuple(r) for r in card.collect()} == {
        ("departments", "DeptID", 6, 2, 0, 2), ("departments", "Name", 6, 1, 3, 4), ("departments", "datasource", 6, 1, 2, 4)}
    capsys.readouterr()
    card.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("_name" in line for line in shuffles)


def test_scorecard_lists_the_columns_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "DeptID string, Floor int").write.parquet(f"{tmp_path}/departments.parquet")
    got = {tuple(r) for r in quality.data_quality_scorecard(spark, str(tmp_path), ["departments"]).collect()}
    assert got == {("departments", "DeptID", 0, 0, 0, 0), ("departments", "Floor", 0, 0, None, 0)}


def test_linkage_tolerates_case_typos_and_missing_ssn(spark):
    # Made-up patient records of the two hospitals.
    dob = dt.date(1980, 5, 17)
    cols = ("PatientKey string, datasource string, FirstName string, LastName string, "
            "SSN string, PhoneNumber string, Gender string, DOB date")
    a = [("A1-hos-a", "hos-a", "Maria", "Lopez", None, "(555) 123-4567", "F", dob),
         ("A2-hos-a", "hos-a", "John", "Smith", "900-11-2222", "(555) 000-1111", "M", dob)]
    b = [("B1-hos-b", "hos-b", "MARIA ", "Lopes", None, "555.123.4567", "Female", dob),
         ("B2-hos-b", "hos-b", "Jon", "Smyth", "900-99-8888", "(555) 777-1111", "M",
          dt.date(1990, 1, 1))]
    fields = identity._link_fields(spark.createDataFrame(a + b, cols))
    pairs = identity.candidate_pairs(fields.where("datasource = 'hos-a'"),
                                     fields.where("datasource = 'hos-b'"))
    got = {(r.hosa_patient_key, r.hosb_patient_key) for r in pairs.collect()}
    assert ("A1-hos-a", "B1-hos-b") in got
    assert ("A2-hos-a", "B2-hos-b") not in got
    links = {(r.hosa_patient_key, r.hosb_patient_key): r
             for r in identity.score_links(fields).collect()}
    assert links[("A1-hos-a", "B1-hos-b")].is_match
