"""Rearranged texts against a plain Python version, and the set of line ends against lists."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from carecycle.llm import middle_filling
from rows import odd_documents, prose, write_documents


def expected(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        form, output, sizes = "plain", text, (None, None)
    elif h[3] % 100 < 50:
        form, output, sizes = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", (len(prefix), len(middle))
    else:
        form, output, sizes = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", (len(prefix), len(middle))
    return (doc_id, len(lines), form, *sizes, *(hashlib.sha256(x.encode()).hexdigest() for x in (output, text)))


def test_equals_plain_python(spark, tmp_path):
    dice = random.Random(4)
    rows = [(i, "".join(prose(dice, dice.randrange(4)) + dice.choice(["\n", "\r\n", "\n\n", " "])
                        for _ in range(dice.randrange(30))), "en", "a") for i in range(100, 250)]
    rows += odd_documents() + [(10, "has <S> in it\nand more", "en", "a"), (11, "ends in <\nS><", "en", "a"),
                               (12, "\n" * 70_000, "en", "a"), (13, "ab\n" * 50_000, "en", "a"), (14, "🙂\né" * 9, "en", "a")]
    got = middle_filling.document_forms(spark, write_documents(spark, tmp_path, rows)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted((expected(*r[:2]) for r in rows), key=repr)


def test_empty_table(spark, tmp_path):
    assert middle_filling.document_forms(spark, write_documents(spark, tmp_path, [])).count() == 0


@pytest.mark.parametrize("positions, kind", [
    (np.arange(7, 60_000), middle_filling.RunContainer),
    (np.arange(0, 60_000, 3), middle_filling.BitmapContainer),
    (np.array([5, 900, 65_535]), middle_filling.ArrayContainer),
])
def test_every_container_selects_every_position(positions, kind):
    shifted = np.concatenate([positions, positions + (3 << 16)])
    found = middle_filling.BoundarySet.of(shifted)
    assert [type(c) for c in found.containers] == [kind, kind]
    assert len(found) == len(shifted)
    assert [found.select(i) for i in range(0, len(found), 97)] == shifted[::97].tolist()
    assert found.select(len(found) - 1) == shifted[-1]
