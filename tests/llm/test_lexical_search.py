"""Ranked search against scores of all documents, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from carecycle.llm import lexical_search
from rows import odd_documents, prose, write_documents

TERM = re.compile(lexical_search.TERM)


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, k=50):
    counted = [(i, Counter(terms(text))) for i, text, *_ in docs if i is not None]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n, length = len(counted), sum(size for *_, size in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    for item, text in items:
        weights = {t: floor(1000 * log((2 * n + 2) / (2 * df[t] + 1))) for t in set(terms(text)) if df[t]}
        scores = []
        for i, c, size in counted:
            m = 100 - 50 + 50 * size * n // length
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items())
            scores += [(-score, i)] if score > 0 else []
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("shard, block", [(8 << 20, 128), (4000, 4)])
def test_equals_brute_force(spark, tmp_path, monkeypatch, shard, block):
    monkeypatch.setattr(lexical_search, "SHARD", shard)
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    dice = random.Random(5)
    docs = [(i, prose(dice, int(dice.paretovariate(0.8)) % 900, dice.choice(["en", "de"])), "en", "a") for i in range(100, 700)]
    docs += [(i, docs[40][1].upper() + " Öl", "en", "a") for i in range(700, 790)] + odd_documents()
    items = [(i, dice.choice(docs)[1]) for i in range(30)] + [(90, None), (91, ""), (92, "nowhere-to-be-found"), (93, "THE und Öl ÖL")]
    items = [(i, None if text is None else text[:400]) for i, text in items]
    folder = write_documents(spark, tmp_path, docs)
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = [tuple(r) for r in lexical_search.benchmark_sources(spark, folder).collect()]
    assert sorted(got) == sorted(expected(docs, items))


def test_empty_tables(spark, tmp_path):
    folder = write_documents(spark, tmp_path, [])
    spark.createDataFrame([(1, "a")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert lexical_search.benchmark_sources(spark, folder).count() == 0


def test_numbers_survive_packing():
    numbers = np.array([0, 1, 127, 128, 16_383, 16_384, 2_097_151, 2_097_152, 2**31 - 1, 5])
    data, at = lexical_search.packed(numbers)
    assert lexical_search.unpacked(data).tolist() == numbers.tolist()
    assert lexical_search.unpacked(data[at[3]:at[6]]).tolist() == numbers[3:6].tolist()
