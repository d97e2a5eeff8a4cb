"""All stages of the corpus pipeline, one after the other, on made-up documents with odd ones among them."""

from __future__ import annotations

import random

import corpus_pipeline
from rows import odd_documents, prose, write_documents


def test_all_stages(spark, tmp_path):
    dice = random.Random(6)
    rows = [(i, prose(dice, 60, lang), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de"] * 60, 100)]
    rows.append((300, rows[0][1], "en", "s0"))  # an exact copy of the first
    rows.append((301, prose(dice, 60) + "\npassword = Zx81kQpL0 and more", "en", "s1"))  # made up for the test
    docs = spark.read.parquet(f"{write_documents(spark, tmp_path, rows + odd_documents())}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        kept[name] = docs.collect()
    languages = {r.doc_id for r in kept["language identification"]}
    assert not languages & {1, 2, 3, 5} and len(languages & set(range(100, 302))) == 122
    assert 300 not in {r.doc_id for r in kept["near duplicates"]}
    assert not any("Zx81kQpL0" in r.text for r in kept["secrets"])
    assert {r.source for r in kept["source mix"]} >= {"s0", "s1", "s2"}
    assert all(r.token_ids for r in kept["token ids"])


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).count() == 0
