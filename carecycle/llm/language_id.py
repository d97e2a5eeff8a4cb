"""Language identification, word first.

A known word counts with its log frequency in each language. An unseen word is
scored by its characters: each by the longest known n-gram that ends there,
three characters, else two, else one. The sums over a text give the probability
of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.llm.arrow_text import by_slices, code_points, flat_bytes, split_words, starts_of
from carecycle.llm.common import WORD, fold_of, read_table

UNDETERMINED = "und"
#: Signs and digits taken off both ends of a word.
AROUND_WORDS = "0123456789.,;:!?\"'()[]{}<>|#*$%&@/\\+-=_~`^"
SMOOTHING = 0.1
#: Bytes of text scored at once; the arrays of a slice take about twenty times as much.
SLICE = 1 << 20


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams (rows) in each language (columns)."""

    languages: list[str]
    words: pa.Array
    word_scores: np.ndarray
    grams: np.ndarray
    gram_scores: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """For each text the probability of each language."""
        words, at = split_words(*flat_bytes(texts))
        coded = words.dictionary_encode()
        scores = self._score(normalized(coded.dictionary))[coded.indices.to_numpy()]
        totals = np.vstack([np.zeros(len(self.languages)), np.cumsum(scores, axis=0)])
        totals = totals[at[1:]] - totals[at[:-1]]
        likely = np.exp(totals - totals.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True)

    def _score(self, words: pa.Array) -> np.ndarray:
        known = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy()
        scores = self.word_scores[known] if len(self.words) else np.zeros((len(words), len(self.languages)))
        unseen = np.flatnonzero(known < 0)
        scores[unseen] = self._score_unseen(words.take(pa.array(unseen)))
        return scores

    def _score_unseen(self, words: pa.Array) -> np.ndarray:
        keys, of = gram_keys(words)
        row = np.full(len(of), -1)
        for by_length in keys:  # the longest n-gram comes last and wins
            at = np.minimum(np.searchsorted(self.grams, by_length), len(self.grams) - 1)
            row = np.where(self.grams[at] == by_length, at, row)
        by_char = np.where((row >= 0)[:, None], self.gram_scores[row], 0.0)
        sums = [np.bincount(of, by_char[:, k], minlength=len(words)) for k in range(len(self.languages))]
        return np.stack(sums, axis=1)


def normalized(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), AROUND_WORDS)


def gram_keys(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the 1-, 2- and 3-grams that end at each character, and the word it is in.

    A space stands before and after each word. Where a word has too few
    characters for an n-gram, its key is 0.
    """
    end, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    data, offsets = flat_bytes(pc.binary_join_element_wise(end, words, end, space))
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    one = code_points(data, chars).astype(np.int64)
    first = starts_of(len(data), offsets)[chars]
    of = np.cumsum(first) - 1
    two = np.where(first, 0, np.concatenate(([0], one[:-1])) << 21 | one)
    three = np.where((two == 0) | np.concatenate(([True], first[:-1])), 0,
                     np.concatenate(([0], two[:-1])) << 21 | one)
    return [one[~first], two[~first], three[~first]], of[~first]


def learn(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
          docs_per_language: int = 3000, known_words: int = 100_000) -> LanguageModel:
    """A model from labelled texts; rows without text or language are left out.

    Learns from a fixed sample of about ``docs_per_language`` documents of each
    language (all, if there are fewer), and keeps the ``known_words`` most
    frequent pairs of word and language, so that the model stays small.
    """
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                           F.col(language).alias("language")).dropna(subset=["text", "language"])
    counts = {r["language"]: r["count"] for r in labelled.groupBy("language").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], pa.array([], pa.large_string()), np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for name in languages
                           for x in (name, min(1.0, docs_per_language / counts[name]))])
    chance = F.pmod(F.xxhash64("key"), F.lit(1_000_003)) / 1_000_003
    words = (labelled.filter(chance < F.element_at(share, F.col("language")))
             .select("language", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("word"))
             .select("language", F.btrim("word", F.lit(AROUND_WORDS)).alias("word")).filter("word != ''")
             .groupBy("language", "word").count()
             .orderBy(F.desc("count"), "word", "language").limit(known_words).toArrow())
    column = np.searchsorted(languages, words["language"].to_numpy())
    coded = words["word"].combine_chunks().cast(pa.large_string()).dictionary_encode()

    def log_share(rows: np.ndarray, size: int, columns: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        table = np.full((size, len(languages)), SMOOTHING)
        np.add.at(table, (rows, columns), amounts)
        return np.log(table / table.sum(axis=0))

    word_scores = log_share(coded.indices.to_numpy(), len(coded.dictionary), column,
                            words["count"].to_numpy())
    keys, of = gram_keys(coded.dictionary.take(coded.indices))
    grams, gram_scores = [], []
    for by_length in keys:
        there = by_length != 0
        of_length, row = np.unique(by_length[there], return_inverse=True)
        grams.append(of_length)
        gram_scores.append(log_share(row, len(of_length), column[of[there]], np.ones(len(row))))
    return LanguageModel(languages, coded.dictionary, word_scores,
                         np.concatenate(grams), np.concatenate(gram_scores))


def identified(text: Column, model: LanguageModel) -> Column:
    """``struct<language, score>``: the likeliest language and its probability (0 to 1).

    A null text, a text without a letter, and any text when the model knows no
    language, is :data:`UNDETERMINED` with score 0.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing

    def classify(texts: pa.Array) -> pa.Array:
        likely = model.probabilities(texts)
        names = pa.array(model.languages, pa.string()).take(pa.array(likely.argmax(axis=1)))
        return pa.StructArray.from_arrays([names, pa.array(likely.max(axis=1))], ["language", "score"])

    @F.arrow_udf("struct<language string, score double>")
    def classify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield by_slices(texts, classify, SLICE)

    lettered = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    # Spark would copy a deterministic function into each filter on its result and run it again there.
    once = classify_batches.asNondeterministic()
    return F.when(lettered, once(F.coalesce(text, F.lit("")))).otherwise(nothing)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter (by CRC-32 of the ID) that the model never
    saw, on which its accuracy can be measured.
    """
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(fold_of("doc_id", 4) == 2, F.lit(False)))
    model = learn(docs.filter(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", identified(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))
