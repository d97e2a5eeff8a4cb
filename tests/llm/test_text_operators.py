"""The text operators against plain Python, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash

import corpus_pipeline
from carecycle.llm import language_id, mixing, quality_rules, repeated_text, secrets, simhash, site_quality, toxicity
from carecycle.session import written
from rows import odd_documents, prose, write_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    dice = random.Random(1)
    passage = prose(dice, 60)
    rows = []
    for i in range(100, 300):
        lang = dice.choice(["en", "de"])
        text = prose(dice, dice.randrange(5, 120), lang)
        if i % 9 == 0:
            text = f"{text}\n{passage}\n{passage[7:]}"
        if i % 10 == 1 and rows:
            text = rows[-1][1] + " end" * (i % 3)
        rows.append((i, text, lang, f"s{i % 5}"))
    return rows + odd_documents()


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("documents")
    spark.createDataFrame([(r[0], int(r[0] % 7 == 0), 0) for r in documents if r[0]],
                          "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return write_documents(spark, path, documents)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("empty")
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string"
                          ).write.parquet(f"{path}/documents.parquet")
    return str(path)


JOBS = [language_id.document_languages, mixing.document_mix, quality_rules.document_quality,
        repeated_text.document_repeats, secrets.document_secrets, simhash.document_groups,
        site_quality.document_scores, toxicity.document_toxicity]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_row_per_document_and_none_from_an_empty_table(spark, folder, empty, documents, job):
    got = Counter(r.doc_id for r in job(spark, folder).select("doc_id").collect())
    assert got == Counter(r[0] for r in documents)
    assert job(spark, empty).count() == 0


def test_fingerprints_and_groups(spark, folder, documents):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    known = [(r[0], fingerprint(r[1])) for r in documents if len(r[1] or "") < 50_000]
    got = {r.doc_id: r for r in simhash.document_groups(spark, folder).collect()}
    prints = {int(r.fingerprint, 16) for r in got.values()}
    group = {p: p for p in prints}
    for _ in prints:  # labels spread over links until nothing changes
        new = {p: min(group[q] for q in prints if (p ^ q).bit_count() <= 4) for p in prints}
        if new == group:
            break
        group = new
    smallest = {}
    for r in got.values():
        if r.doc_id is not None:
            g = group[int(r.fingerprint, 16)]
            smallest[g] = min(smallest.get(g, r.doc_id), r.doc_id)
    for doc_id, bits in known:
        assert int(got[doc_id].fingerprint, 16) == bits
        assert got[doc_id].component_id == smallest.get(group[bits])


def test_cells_of_fingerprints_are_never_broadcast(spark):
    pairs = simhash.near_fingerprints(spark.range(100), max_bits=4)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert pairs.count() == sum((a ^ b).bit_count() <= 4 for a in range(100) for b in range(a + 1, 100))


def test_fingerprints_of_documents_are_never_broadcast(spark, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(simhash, "written", lambda df, label: written(noted(df), label))
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "A b c d e"), (3, "v w x y z"), (4, None)],
                                 "doc_id long, text string")
    got = noted(simhash.group_documents(docs)).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == [1, 1, 3, 4]
    assert "SortMergeJoin" in plans[-1] and not any("Broadcast" in p for p in plans)


def test_one_document_of_each_group_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = simhash.keep_one_of_each_group(docs)
    groups = {r.component_id for r in simhash.group_documents(docs).collect()}
    assert kept.columns == docs.columns
    assert kept.count() == len(groups)


def test_repeated_bytes(spark, folder, documents):
    seen, expected = set(), {}
    for doc_id, text in sorted({(r[0], r[1]) for r in documents if r[0] is not None}, key=lambda r: r[0]):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                covered[s:s + 100] = b"\1" * 100
            seen.add(data[s:s + 100])
        kept = bytes(b for b, c in zip(data, covered) if not c)
        runs = len(re.findall(b"\1+", bytes(covered)))
        expected[doc_id] = (len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest())
    for row in repeated_text.document_repeats(spark, folder).where("doc_id is not null").collect():
        assert tuple(row)[1:] == expected[row.doc_id]


def test_repeats_of_period_text(spark):
    docs = spark.createDataFrame([(1, "ab" * 90), (2, "x" + "ab" * 60 + "y")], "doc_id long, text string")
    rows = {r.doc_id: r for r in repeated_text.without_repeats(docs).collect()}
    assert bytes(rows[1].kept) == b"ab" and bytes(rows[2].kept) == b"xy"


def test_one_of_several_equal_rows_keeps_its_text(spark):
    dice = random.Random(8)
    one, other = prose(dice, 60), prose(dice, 60)
    rows = [(1, one, "b"), (1, one, "a"), (1, one, "a"), (None, other, "a"), (None, other, "b"), (2, "x" + one, "a"),
            (3, "short", "a"), (3, "short", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = sorted((r.doc_id or 0, r.source, bytes(r.kept).decode(), r.n_spans)
                 for r in repeated_text.without_repeats(docs).collect())
    assert got == sorted([(1, "a", one, 0), (1, "a", "", 1), (1, "b", "", 1), (0, "a", other, 0), (0, "b", "", 1),
                          (2, "a", "x", 1), (3, "a", "short", 0), (3, "a", "short", 0)])


def test_statistics_of_quality_rules(spark, folder, documents):
    got = {r.doc_id: r for r in quality_rules.document_quality(spark, folder).collect()}
    for doc_id, text, *_ in documents:
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if counts[w] > 1:
                covered.update(range(i, i + 8))
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        row = got[doc_id]
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                                   len(lines) - len(set(lines)), len(covered), failed)
        assert not (failed and row.kept)


def test_outliers_go_and_the_ordinary_stay(spark):
    dice = random.Random(5)
    rows = [(i, prose(dice, 80), "en", "a") for i in range(300)]
    rows += [(1000 + i, "$$$ ".join(WORD.findall(prose(dice, 80))), "en", "a") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.judged(docs).where("kept").collect()}
    assert len(kept & set(range(300))) >= 297
    assert not kept & set(range(1000, 1030))


def test_outliers_go_where_they_are_two_fifths_of_a_group(spark):
    dice = random.Random(6)
    rows = [(i, prose(dice, 80), "en", "a") for i in range(300)]
    # Made-up junk: signs behind every word.
    rows += [(1000 + i, "$$$ ".join(WORD.findall(prose(dice, 80))), "en", "a") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.judged(docs).where("kept").collect()}
    assert len(kept & set(range(300))) >= 297
    assert not kept & set(range(1000, 1200))


def test_texts_of_few_words_and_lists_of_links_are_outliers(spark):
    dice = random.Random(7)
    rows = [(i, prose(dice, 80), "en", "a") for i in range(300)]
    # Made-up junk: every word seven times over, and menus with a bar after every third word.
    rows += [(1000 + i, " ".join(w for w in prose(dice, 12).split() for _ in range(7)), "en", "a") for i in range(10)]
    rows += [(2000 + i, " | ".join(prose(dice, 3) for _ in range(27)), "en", "a") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.judged(docs).where("kept").collect()}
    assert len(kept & set(range(300))) >= 297
    assert not {i for i in kept if i >= 1000}


def test_mix_comes_near_its_targets(spark, folder, documents):
    rows = mixing.document_mix(spark, folder).collect()
    source = {r[0]: r[3] for r in documents}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r.taken <= 3 * r["size"]
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    open_, left, expected = set(sizes), sum(sizes.values()), {}
    while True:  # share by weight; cap; share the rest again
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 3 * sizes[s]}
        if not full:
            break
        expected.update({s: 3 * sizes[s] for s in full})
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    expected.update({s: weights[s] * level for s in open_})
    assert targets == pytest.approx(expected)
    for s in targets:
        largest = max(r["size"] for r in rows if source[r.doc_id] == s)
        assert abs(taken[s] - targets[s]) <= largest
    assert sorted(map(str, rows)) == sorted(map(str, mixing.document_mix(spark, folder).collect()))


def test_secrets_by_pattern_and_by_their_company():
    # All credentials here are made up for the test.
    key = "Qm7xTz2LpW9vRb4KsD8nYc3H"
    alone, together = f"see {key} here", f"client_id=shop7 then {key} at https://api.test/v1"
    assert secrets.secret_spans(alone) == []
    assert [kind for *_, kind in secrets.secret_spans(together)] == ["identifier", "random", "endpoint"]
    text = f'é PassWord: "hunter22" AKIA{"A1" * 8} {"0af" * 9} token = abc secret: token: abcdefgh'
    found = [(kind, text[a:b]) for a, b, kind in secrets.secret_spans(text)]
    assert found == [("assign", 'PassWord: "hunter22'), ("access", "AKIA" + "A1" * 8), ("hex", "0af" * 9)]
    assert "hunter22" not in secrets.masked(text, secrets.REACH, "<secret>")


def test_secrets_beside_an_address_or_in_it():
    # All credentials and addresses here are made up for the test.
    def found(text):
        return [(kind, text[a:b]) for a, b, kind in secrets.secret_spans(text)]

    key = "Qm7xTz2LpW9vRb4KsD8nYc3H"
    assert found(f"key {key} for https://api.test/v1") == [("random", key), ("endpoint", "https://api.test/v1")]
    login = "postgres://app:hunter2pw@db.test/x"
    assert found(f"see {login} there") == [("endpoint", login), ("identifier", "app"), ("password", "hunter2pw")]
    assert secrets.masked(f"see {login} there", secrets.REACH, "<secret>") == "see <secret> there"
    assert [kind for kind, _ in found("redis://:p@ss:w@db.test")] == ["endpoint", "password"]
    assert [kind for kind, _ in found(f"https://{key}@git.test/x")] == ["endpoint", "random"]
    assert [kind for kind, _ in found(f"https://api.test/v1?sig={key}")] == ["endpoint", "random"]
    assert found(f"read https://a.test/{key} and ssh://git@b.test/x/{key}, http://c.test:80/@me") == []


def test_languages_of_texts_never_seen(spark):
    dice = random.Random(2)
    rows = [(i, prose(dice, 40, lang), lang) for i in range(200) for lang in ("en", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn(docs.where("doc_id < 150"))
    found = docs.where("doc_id >= 150").select("lang", language_id.identified(docs["text"], model).alias("f")).collect()
    assert sum(r.lang == r.f.language for r in found) >= 0.98 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 ##",)], "text string")
    assert {tuple(r.f) for r in odd.select(language_id.identified(odd["text"], model).alias("f")).collect()} == {("und", 0.0)}


def test_documents_stay_where_none_has_a_language(spark):
    rows = [(1, "one two", None), (2, "drei", None), (3, "12 ##", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == rows[:2]


def test_toxic_words_are_found_in_new_documents(spark):
    dice = random.Random(4)
    # "grumbleface" stands for an insult.
    rows = [(i, prose(dice, 20) + (" grumbleface. " if i % 4 == 0 else ". ") + prose(dice, 20), int(i % 4 == 0))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.where("doc_id < 300"), docs.where("doc_id < 300"))
    found = docs.where("doc_id >= 300").select("text", "toxic", toxicity.toxic_spans(docs["text"], model).alias("f"))
    for r in found.collect():
        assert (r.f.score >= 0.5) == (r.toxic == 1)
        assert [r.text[s.start:s.end] for s in r.f.spans] == ["grumbleface."] * r.toxic


def test_sparse_sites_stay_near_the_average(spark):
    rows = [("big", "a", 0.8), ("big", "a", 1.0), ("big", "b", 0.1), ("big", "b", 0.3)] * 250
    rows += [("tiny", "a", 0.0), ("other", "a", 0.6)] * 2
    scored = spark.createDataFrame(rows, "site string, section string, own double")
    prior = {(r.site, r.section): r.prior for r in site_quality.with_priors(scored).collect()}
    assert prior["big", "a"] > 0.85 and prior["big", "b"] < 0.25
    assert 0.0 < prior["tiny", "a"] < prior["other", "a"]


def test_own_evidence_is_no_part_of_the_prior(spark):
    rows = [("big", "a", 0.8), ("big", "a", 0.6), ("big", "b", 0.1), ("big", "b", 0.2), (None, None, 0.9), ("lone", "a", 0.0)]
    got = site_quality.with_priors(spark.createDataFrame(rows, "site string, section string, own double")).collect()
    overall = sum(own for *_, own in rows) / len(rows)
    assert [r.prior for r in got if r.site != "big"] == pytest.approx([overall] * 2)
    # Of two in a section, each is judged by the other.
    prior = {r.own: r.prior for r in got}
    assert prior[0.6] > prior[0.8] and prior[0.1] > prior[0.2]


def test_columns_named_like_results_or_helpers(spark):
    dice = random.Random(8)
    names = ["n_words", "Distance", "group", "count", "spans", "n_spans", "passes", "last_draw", "l", "s", "row", "size"]
    rows = [(i, prose(dice, 60), "en", "a", *["x"] * len(names)) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    judged = quality_rules.judged(docs)
    assert {r.group + r.spans + r.l for r in judged.collect()} == {"xxx"} and dict(judged.dtypes)["n_words"] == "bigint"
    assert len(repeated_text.without_repeats(docs).where("spans = 'x' and n_spans = 0").collect()) == 20
    assert len(mixing.mixed_documents(docs, mixing.repeating_weights(1)).where("passes = 'x'").collect()) == 20


def test_weak_signs_in_long_unbroken_texts():
    # Made-up credentials beside strings of many parts, which must not be searched from every part anew.
    start = "user=bob key aB3dE5gH7jK9mN1pQ3sT5 token=aB3dE5gH7jK9mN1pQ3sT5 x://"
    found = secrets.secret_spans(start + "a." * 500_000)
    assert [kind for _, _, kind in found] == ["identifier", "random", "assign", "endpoint"]
