"""Byte-level BPE against the tiktoken library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from carecycle.llm import byte_bpe

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts() -> list[str]:
    """Made-up texts: plain, odd, very long and random ones."""
    dice = random.Random(7)
    odd = ["", " ", "  a", "it's we'll I'd 'S", "a\n\n b\t \x0b\x0c\r", "\x1c\x1d a\x85 b　",
           "Straße élan ½ ²³ ٣٤ 漢字かな 🙂🙃", "a" * 5000, " " * 3000 + "x", "=" * 999 + "-" * 77,
           "<|endoftext|>", "don't" * 50, "퟿\U0010ffff", "\x00\x01"]
    letters = "etaoin shrdlu,.'\n \t09éß漢🙂"
    odd += ["".join(dice.choice(letters) for _ in range(dice.randrange(400))) for _ in range(200)]
    odd += ["".join(dice.choice("abcdeinorst") for _ in range(dice.randrange(300))) for _ in range(200)]
    odd += ["".join(chr(dice.choice([dice.randrange(0x250), dice.randrange(0xD800)]))
                    for _ in range(60)) for _ in range(200)]
    return odd


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids int")
    rows = (byte_bpe.encode_documents(docs, ranks)
            .withColumn("back", byte_bpe.decoded("token_ids", ranks)).collect())
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.back) == texts[row.doc_id].encode()


def test_digests_of_nulls_repeats_and_an_empty_table(spark, ranks, library, tmp_path):
    schema = "doc_id long, text string, n_tokens string"
    rows = [(1, None, "x"), (2, "", "x"), (3, "two words", None), (3, "two words", None), (None, "a", "")]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/some/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    got = byte_bpe.token_digests(spark, f"{tmp_path}/some").collect()
    sha = lambda b: hashlib.sha256(b).hexdigest()
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), sha(" ".join(map(str, ids)).encode()),
                         sha((text or "").encode())))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert byte_bpe.token_digests(spark, f"{tmp_path}/none").count() == 0
