"""Code-set extraction checked against a plain-Python walk of the landed responses."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest

from carecycle.plans import codesets
from conftest import data_dir
from tables import day, txn, write_tables


def _parse(body) -> dict:
    """A response body as a node; a missing or unparseable body is an empty node."""
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return {}
    return doc if isinstance(doc, dict) else {}


def _latest_ok(df: pd.DataFrame) -> dict[str, dict]:
    ok = df[df.status == 200].sort_values(["fetched_at", "body"], na_position="first")
    return {u: _parse(b) for u, b in zip(ok.url, ok.body)}


def _walk(nodes: dict[str, dict]):
    children = {c for n in nodes.values() for c in (n.get("child") or [])}
    roots = [u for u in nodes if u not in children]
    paths = []
    stack = [(r, r, None, 0) for r in roots]
    while stack:
        root, url, parent, depth = stack.pop()
        if depth > 100:
            raise RuntimeError("cycle")
        paths.append((root, url, parent, depth))
        for c in nodes[url].get("child") or []:
            if c in nodes:
                stack.append((root, c, url, depth + 1))
    return paths


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hierarchy_paths_match_a_plain_walk(spark, folder):
    root = data_dir(folder)
    nodes = _latest_ok(pd.read_parquet(f"{root}/icd_responses.parquet"))
    expected = sorted((r, u, p or "", d, nodes[u].get("code") or "")
                      for r, u, p, d in _walk(nodes))
    got = sorted((r.root_url, r.node_url, r.parent_url or "", r.depth, r.code or "")
                 for r in codesets.icd_hierarchy_paths(spark, root).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_leaf_extract_matches_a_plain_walk(spark, folder):
    root = data_dir(folder)
    raw = pd.read_parquet(f"{root}/icd_responses.parquet")
    nodes = _latest_ok(raw)
    expected = sorted(
        (nodes[u]["code"], nodes[u]["title"].get("@value"))
        for _, u, _, _ in _walk(nodes)
        if "child" not in nodes[u] and nodes[u].get("code") is not None
        and nodes[u].get("title") is not None)
    got = sorted((r.icd_code, r.code_description)
                 for r in codesets.icd_code_extract(spark, root).collect())
    assert got == expected


def test_cyclic_hierarchy_fails(spark):
    # Made-up responses whose child links form a cycle below a root.
    t = dt.datetime(2024, 1, 1)
    docs = {"u0": ["u1"], "u1": ["u2"], "u2": ["u1"]}
    rows = [(u, 200, t, json.dumps({"@id": u, "code": u, "child": c})) for u, c in docs.items()]
    df = spark.createDataFrame(rows, "url string, status int, fetched_at timestamp, body string")
    with pytest.raises(Exception):
        codesets.icd_paths(spark, codesets.icd_nodes(df)).collect()


def test_leaf_rules_child_list_and_title(spark):
    t = dt.datetime(2024, 1, 1)
    docs = {
        "r": {"child": ["a", "b", "c", "d", "missing"]},
        "a": {"code": "A1", "title": {"@value": "leaf"}},
        "b": {"code": "B1", "title": {"@value": "empty list"}, "child": []},
        "c": {"code": "C1"},
        "d": {"code": "D1", "title": {"@value": "has children"}, "child": ["a"]},
    }
    rows = [(u, 200, t, json.dumps(d)) for u, d in docs.items()]
    df = spark.createDataFrame(rows, "url string, status int, fetched_at timestamp, body string")
    extract, skipped = codesets.build_icd_extract(spark, df)
    assert sorted(r.icd_code for r in extract.collect()) == ["A1", "A1"]
    assert [r.url for r in skipped.collect()] == ["missing"]


def test_registry_missing_key_is_empty_and_json_null_is_null(spark):
    # Made-up registry responses: one search page and two detail pages.
    t = dt.datetime(2024, 3, 1)
    search = {"results": [{"number": "1"}, {"number": "2"}, {"number": "3"}]}
    one = {"results": [{"number": "1", "enumeration_type": "NPI-1",
                        "basic": {"first_name": "ANA", "last_name": None}}]}
    two = {"results": [{"number": "2", "enumeration_type": "NPI-2",
                        "basic": {"authorized_official_first_name": "Bo",
                                  "organization_name": "CLINIC", "last_updated": "2024-01-01"}}]}
    three = {"results": []}
    rows = [("https://r/?city=X", 200, t, json.dumps(search)),
            ("https://r/?number=1", 200, t, json.dumps(one)),
            ("https://r/?number=2", 200, t, json.dumps(two)),
            ("https://r/?number=3", 200, t, json.dumps(three)),
            ("https://r/?number=2", 500, t + dt.timedelta(days=1), "error")]
    df = spark.createDataFrame(rows, "url string, status int, fetched_at timestamp, body string")
    got = {r.npi_id: r for r in codesets.build_npi_extract(df).collect()}
    assert set(got) == {"1", "2"}
    assert (got["1"].first_name, got["1"].last_name, got["1"].position) == ("ANA", None, "")
    assert (got["2"].first_name, got["2"].last_name, got["2"].organisation_name) == \
        ("Bo", "", "CLINIC")


def _registry_rows(df: pd.DataFrame):
    """Flattened registry pages of listed numbers, following the extraction rules."""
    ok = df[df.status == 200]
    listed = set()
    for url, body in zip(ok.url, ok.body):
        if "city=" in url:
            for r in (_parse(body).get("results") or []):
                if isinstance(r, dict) and r.get("number") is not None:
                    listed.add(str(r["number"]))
    rows = []
    for url, body, fetched in zip(ok.url, ok.body, ok.fetched_at):
        if "number=" not in url:
            continue
        number = url.rsplit("number=", 1)[1]
        if "&" in number or number not in listed:
            continue
        results = _parse(body).get("results")
        rows.append((number, fetched, body, results[0] if results else None))
    return rows


def _flatten(result: dict) -> tuple:
    basic = result.get("basic") or {}

    def get(key):
        return basic[key] if key in basic else ""

    person = result.get("enumeration_type") == "NPI-1"
    first = get("first_name") if person else get("authorized_official_first_name")
    last = get("last_name") if person else get("authorized_official_last_name")
    return (first, last, get("authorized_official_title_or_position"), get("organization_name"),
            get("last_updated"))


def _text(v):
    return None if v is None else str(v)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registry_extract_matches_plain_python(spark, folder):
    root = data_dir(folder)
    rows = _registry_rows(pd.read_parquet(f"{root}/npi_responses.parquet"))
    latest = {}
    for number, fetched, body, result in rows:
        key = (fetched, body or "")
        if number not in latest or key > latest[number][0]:
            latest[number] = (key, result)
    expected = sorted((n, *map(_text, _flatten(r))) for n, (_, r) in latest.items() if r)
    got = sorted((r.npi_id, r.first_name, r.last_name, r.position, r.organisation_name,
                  r.last_updated) for r in codesets.npi_extract(spark, root).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registry_history_matches_plain_python(spark, folder):
    root = data_dir(folder)
    rows = [r for r in _registry_rows(pd.read_parquet(f"{root}/npi_responses.parquet")) if r[3]]
    daily = {}
    for number, fetched, body, result in rows:
        d = pd.Timestamp(fetched).tz_convert("UTC").date() if pd.Timestamp(fetched).tzinfo \
            else pd.Timestamp(fetched).date()
        key = (fetched, body or "")
        if (number, d) not in daily or key > daily[(number, d)][0]:
            daily[(number, d)] = (key, tuple(map(_text, _flatten(result))))
    expected = []
    by_number = {}
    for (number, d), (_, fields) in daily.items():
        by_number.setdefault(number, []).append((d, fields))
    for number, obs in by_number.items():
        obs.sort()
        starts = [(d, f) for i, (d, f) in enumerate(obs) if i == 0 or f != obs[i - 1][1]]
        for i, (d, f) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            expected.append((number, *f, d, d, nxt or d, nxt is None))
    got = [(r.npi_id, r.first_name, r.last_name, r.position, r.organisation_name,
            r.last_updated, r.refreshed_at, r.inserted_date, r.modified_date, r.is_current)
           for r in codesets.build_npi_history(spark.read.parquet(
               f"{root}/npi_responses.parquet")).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def _fact(root: str) -> pd.DataFrame:
    from carecycle.plans.entities import CURRENT_TRANSACTIONS_SQL
    from carecycle.testing import duckdb_result
    return duckdb_result(root, f"WITH {CURRENT_TRANSACTIONS_SQL} SELECT * FROM fact")


def _leaf_descriptions(nodes: dict[str, dict]) -> dict[str, str]:
    out = {}
    for _, u, _, _ in _walk(nodes):
        n = nodes[u]
        if "child" not in n and n.get("code") is not None and n.get("title") is not None:
            d = n["title"].get("@value")
            if n["code"] not in out or (d is not None and (out[n["code"]] is None
                                                          or d > out[n["code"]])):
                out[n["code"]] = d
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_diagnosis_summary_matches_plain_python(spark, folder):
    root = data_dir(folder)
    nodes = _latest_ok(pd.read_parquet(f"{root}/icd_responses.parquet"))
    desc = _leaf_descriptions(nodes)
    fact = _fact(root)
    expected = []
    for code, g in fact.groupby("ICDCode", dropna=False):
        code = None if pd.isna(code) else code
        patients = len({(p, d) for p, d in zip(g.PatientID, g.datasource)})
        expected.append((code or "", desc.get(code) or "", len(g),
                         round(float(g.Amount.astype(float).sum()), 2), patients))
    got = [(r.ICDCode or "", r.code_description or "", r.lines, round(float(r.charges), 2),
            r.patients) for r in codesets.diagnosis_charge_summary(spark, root).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chapter_rollup_matches_plain_python(spark, folder):
    root = data_dir(folder)
    nodes = _latest_ok(pd.read_parquet(f"{root}/icd_responses.parquet"))
    codes = {}
    for r, u, _, _ in _walk(nodes):
        codes.setdefault(r, set())
        if nodes[u].get("code") is not None:
            codes[r].add(nodes[u]["code"])
    fact = _fact(root)
    expected = []
    for r, cs in codes.items():
        rows = fact[fact.ICDCode.isin(cs)]
        title = (nodes[r].get("title") or {}).get("@value")
        expected.append((r, title or "", len(rows), round(float(rows.Amount.astype(float).sum()), 2)))
    got = [(r.root_url, r.root_title or "", r.lines, round(float(r.charges), 2))
           for r in codesets.icd_rollup_by_chapter(spark, root).collect()]
    assert sorted(got) == sorted(expected)


def test_npi_validation_pads_to_ten_digits(spark):
    root = data_dir("sf0.001")
    registry = {r.npi_id: r.LastName for r in codesets.dim_npi(spark, root).collect()}
    providers = pd.read_parquet(f"{root}/providers.parquet")
    providers = providers[providers.ProviderID.notna() & providers.FirstName.notna()]
    expected = set()
    for p in providers.drop_duplicates(["ProviderID", "FirstName", "LastName", "DeptID", "NPI",
                                        "datasource"]).itertuples():
        npi = None if pd.isna(p.NPI) else int(p.NPI)
        text = None if npi is None else str(npi).rjust(10, "0")
        status = "missing" if npi is None else ("matched" if text in registry else "not_found")
        expected.add((p.ProviderID, p.datasource, npi, text, status,
                      registry.get(text) if status == "matched" else None))
    got = {(r.provider_id, r.datasource, r.npi, r.npi_text, r.status, r.registry_last_name)
           for r in codesets.npi_provider_validation(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registry_changes_list_the_fields_that_differ(spark, folder):
    root = data_dir(folder)
    history = {}
    for r in codesets.build_npi_history(spark.read.parquet(
            f"{root}/npi_responses.parquet")).collect():
        history.setdefault(r.npi_id, []).append(r)
    expected = set()
    for number, versions in history.items():
        versions.sort(key=lambda v: v.inserted_date)
        for prev, cur in zip(versions, versions[1:]):
            fields = [f for f in codesets.REGISTRY_FIELDS if getattr(prev, f) != getattr(cur, f)]
            expected.add((number, cur.inserted_date, prev.inserted_date, ",".join(fields)))
    got = {(r.npi_id, r.version_date, r.previous_date, r.changed_fields)
           for r in codesets.provider_registry_changes(spark, root).collect()}
    assert got == expected
    assert all(r[3] for r in got)


def test_a_failed_diagnosis_fetch_stops_no_other_job(spark, tmp_path):
    """One listed child answers 500 only (made up): no codes are loaded, charges are still reported."""
    url, at = "https://icd.test/", dt.datetime(2024, 1, 1)
    root = write_tables(spark, tmp_path, {
        "icd_responses": [
            {"url": url + "root", "status": 200, "fetched_at": at, "body": json.dumps(
                {"@id": url + "root", "child": [url + "a", url + "b"]})},
            {"url": url + "a", "status": 200, "fetched_at": at, "body": json.dumps(
                {"@id": url + "a", "code": "A1", "title": {"@language": "en", "@value": "Cholera"}})},
            {"url": url + "b", "status": 500, "fetched_at": at, "body": "{}"}],
        "billing_transactions": [txn("T1", 10.0, day("2024-01-02"), ICDCode="A1")]})
    for job in (codesets.icd_code_extract, codesets.silver_icd_codes, codesets.gold_dim_diagnosis):
        assert job(spark, root).count() == 0
    summary = codesets.diagnosis_charge_summary(spark, root).first()
    assert (summary.ICDCode, summary.code_description, summary.lines) == ("A1", None, 1)


def test_diagnosis_codes_are_parsed_once(spark):
    """What the load returns is read from the parsed documents, not from the responses again."""
    responses = spark.read.parquet(f"{data_dir('sf0.001')}/icd_responses.parquet")
    for result in codesets.build_icd_extract(spark, responses):
        assert not [f for f in result.inputFiles() if "icd_responses" in f]
