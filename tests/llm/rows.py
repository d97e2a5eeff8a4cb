"""Small tables that the tests make up, odd rows included."""

from __future__ import annotations

import random

SYLLABLES = {"en": "the and ing er on th re ou ent".split(), "de": "der und sch ein ung keit ver zu ö".split()}


def prose(dice: random.Random, words: int, lang: str = "en") -> str:
    return " ".join("".join(dice.choice(SYLLABLES[lang]) for _ in range(dice.randrange(1, 4)))
                    for _ in range(words))


def write_documents(spark, folder, rows, name: str = "documents") -> str:
    """Rows of (doc_id, text, lang, source) with further columns whose names the operators use themselves."""
    spark.createDataFrame([(*r, 1, "x") for r in rows],
                          "doc_id long, text string, lang string, source string, size int, score string"
                          ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def odd_documents() -> list[tuple]:
    """Null, empty, blank, repeated and very long texts, null keys and null sources."""
    long = prose(random.Random(3), 30_000)
    return [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", "a"), (4, "one two", "en", None),
            (4, "one two", "en", None), (5, "123 ### $$$", None, "b"), (None, "a text without key", "en", "b"),
            (6, long, "en", "b"), (7, long, "en", None), (8, "🙂 é\x00 ß" * 50, "de", "a")]
