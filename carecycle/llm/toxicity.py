"""Toxic spans in texts, tagged by a linear-chain conditional random field.

Only whole documents are labelled. A word or word beginning that is far more common
in toxic than in clean documents marks the tokens of toxic documents, and the
field learns from these marks: how much each feature says about its token, and how
tags follow each other within a sentence. Forward and backward passes give each
token's probability of being toxic; a document scores as high as its worst token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.llm.arrow_text import by_slices, flat_bytes, split_words, word_starts
from carecycle.llm.common import WORD, fold_of, read_table
from carecycle.session import written

#: Signs and digits taken off both ends of a word.
AROUND_WORDS = "0123456789.,;:!?\"'()[]{}<>|#*$%&@/\\+-=_~`^"
#: Lengths of the word beginnings that are features, besides the word itself.
BEGINNINGS = (4, 5, 6)
SENTENCE_ENDS = ".!?"
FOUND = "struct<score double, spans array<struct<start int, end int>>>"
LARGEST_ODDS = 30.0


@dataclass
class ToxicityModel:
    """Features with their weights, the weight of any token, and log weights of tag successions."""

    features: pa.Array
    weights: np.ndarray
    bias: float
    follows: np.ndarray

    def odds(self, coded: pa.DictionaryArray) -> np.ndarray:
        """Each token's own log odds of being toxic."""
        scores = np.full(len(coded.dictionary), self.bias)
        for found in self.feature_rows(coded.dictionary):
            scores += np.where(found >= 0, self.weights[found], 0.0)
        return scores[coded.indices.to_numpy()]

    def feature_rows(self, words: pa.Array) -> list[np.ndarray]:
        return [pc.fill_null(pc.index_in(names, value_set=self.features), -1).to_numpy()
                for names in feature_names(words)]


def feature_names(words: pa.Array) -> list[pa.Array]:
    """For each word itself and its beginnings (marked with ``*``), in lower case without outer signs."""
    plain = pc.utf8_trim(pc.utf8_lower(words), AROUND_WORDS).cast(pa.large_string())
    end, star = pa.scalar("", pa.large_string()), pa.scalar("*", pa.large_string())
    return [plain] + [pc.binary_join_element_wise(pc.utf8_slice_codeunits(plain, 0, n), star, end)
                      for n in BEGINNINGS]


def sentences(words: pa.Array, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token and length of each sentence; one ends with its text or with a full stop."""
    ends = pc.is_in(pc.utf8_slice_codeunits(words, -1), value_set=pa.array(list(SENTENCE_ENDS), words.type))
    begins = np.zeros(len(words) + 1, bool)
    begins[1:] = ends.to_numpy(zero_copy_only=False)
    begins[at] = True
    starts = np.flatnonzero(begins[:-1])
    return starts, np.diff(starts, append=len(words))


def forward_backward(odds: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                     follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds that each token is toxic, given its part of the sentence up to it, and after it.

    All sentences advance together, longest first, one token at a time.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    step = np.exp(follows)
    before, after = odds.copy(), np.zeros(len(odds))
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths, -np.arange(longest + 1), "left")  # sentences longer than the position
    for k in range(1, longest):
        here = starts[:active[k]] + k
        ratio = np.exp(np.clip(before[here - 1], -LARGEST_ODDS, LARGEST_ODDS))
        before[here] += np.log((step[0, 1] + step[1, 1] * ratio) / (step[0, 0] + step[1, 0] * ratio))
    for k in range(longest - 2, -1, -1):
        here = starts[:active[k + 1]] + k
        ratio = np.exp(np.clip(odds[here + 1] + after[here + 1], -LARGEST_ODDS, LARGEST_ODDS))
        after[here] = np.log((step[1, 0] + step[1, 1] * ratio) / (step[0, 0] + step[0, 1] * ratio))
    return before, after


def probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -LARGEST_ODDS, LARGEST_ODDS)))


def fit(words: pa.Array, at: np.ndarray, toxic: np.ndarray, features: pa.Array, steps: int = 120,
        rate: float = 0.3, decay: float = 1e-3) -> ToxicityModel:
    """The field that makes the marks ``toxic`` of the tokens likeliest, by gradient steps (Adam)."""
    coded = words.dictionary_encode()
    starts, lengths = sentences(words, at)
    model = ToxicityModel(features, np.zeros(len(features)), 0.0, np.zeros((2, 2)))
    rows = [r[coded.indices.to_numpy()] for r in model.feature_rows(coded.dictionary)]
    joined = np.ones(len(words), bool)  # tokens with a predecessor in their sentence
    joined[starts] = False
    second = np.flatnonzero(joined)
    tag = toxic.astype(int)
    seen = np.bincount(2 * tag[second - 1] + tag[second], minlength=4).reshape(2, 2)
    values = np.zeros(len(features) + 5)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        model.weights, model.bias, model.follows = values[:-5], values[-5], values[-4:].reshape(2, 2)
        odds = model.odds(coded)
        before, after = forward_backward(odds, starts, lengths, model.follows)
        missing = toxic - probability(before + after)
        slope = np.zeros_like(values)
        for r in rows:
            slope[:-5] += np.bincount(r[r >= 0], missing[r >= 0], minlength=len(features))
        slope[-5] = missing.sum()
        left, right = before[second - 1], (odds + after)[second]
        pair = np.stack([np.zeros(len(second)), right, left, left + right]) + model.follows.reshape(4, 1)
        pair = np.exp(pair - pair.max(axis=0))
        slope[-4:] = seen.ravel() - (pair / pair.sum(axis=0)).sum(axis=1)
        slope = slope / max(1, toxic.sum()) - decay * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values = values + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(features, values[:-5].copy(), float(values[-5]), values[-4:].reshape(2, 2).copy())


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          docs_per_class: int = 4000, known_features: int = 2000, tagged_docs: int = 500,
          longest_tagged: int = 4000) -> ToxicityModel | None:
    """A model from documents labelled 0 or 1; None if no document, or no feature, tells the classes apart.

    Telling features are sought in a fixed sample of ``docs_per_class`` labelled
    documents of each class. The field is fitted on ``tagged_docs`` of them with at
    most ``longest_tagged`` characters. A key labelled more than once counts as
    toxic if any label says so.
    """
    marks = labels.dropna(subset=[key, label]).groupBy(F.col(key).alias("key")).agg(F.max(label).alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    if not counts.get(1) or not counts.get(0):
        return None
    share = F.when(F.col("toxic") == 1, docs_per_class / counts[1]).otherwise(docs_per_class / counts[0])
    chosen = written(marks.where(F.pmod(F.xxhash64("key"), F.lit(1_000_003)) / 1_000_003 < share), "toxicity")
    sample = written(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).dropna()
                     .join(chosen, "key").dropDuplicates(["key"]), "toxicity")
    of_class = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic_docs, clean_docs = of_class.get(1, 0), of_class.get(0, 0)
    if not toxic_docs or not clean_docs:
        return None

    words = F.transform(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)),
                        lambda w: F.btrim(w, F.lit(AROUND_WORDS)))
    names = F.flatten(F.transform(F.array_distinct(words), lambda w: F.array(
        w, *[F.concat(F.substring(w, 1, n), F.lit("*")) for n in BEGINNINGS])))
    in_toxic, in_clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    both = F.col("in_toxic") + F.col("in_clean")

    def surprise(n: Column, docs_of_class: int) -> Column:
        return F.when(n > 0, n * F.log(n * (toxic_docs + clean_docs) / (both * docs_of_class))).otherwise(0.0)

    telling = (sample.select("toxic", F.explode(F.array_distinct(names)).alias("name"))
               .groupBy("name").agg(in_toxic.alias("in_toxic"), in_clean.alias("in_clean"))
               .where((F.col("in_toxic") * clean_docs > 20 * F.col("in_clean") * toxic_docs) & (F.col("in_toxic") > 2))
               .withColumn("surprise", surprise(F.col("in_toxic"), toxic_docs) + surprise(F.col("in_clean"), clean_docs))
               .where("surprise > 15").orderBy(F.desc("surprise"), "name").limit(known_features).toArrow())
    features = telling["name"].combine_chunks().cast(pa.large_string())
    if not len(features):
        return None

    tagged = (sample.where(F.length("text") <= longest_tagged)
              .orderBy(F.xxhash64(F.lit("tagged"), "key"), "key").limit(tagged_docs).toArrow())
    tokens, at = split_words(*flat_bytes(tagged["text"].combine_chunks()))
    marked = np.zeros(len(tokens), bool)
    for names_of in feature_names(tokens):
        marked |= pc.is_in(names_of, value_set=features).to_numpy(zero_copy_only=False)
    marked &= np.repeat(tagged["toxic"].to_numpy() == 1, np.diff(at))
    return fit(tokens, at, marked.astype(float), features)


def tagged_texts(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    """Score and toxic spans (in characters) of each text."""
    data, offsets = flat_bytes(texts)
    words, at = split_words(data, offsets)
    odds = model.odds(words.dictionary_encode())
    toxic = probability(sum(forward_backward(odds, *sentences(words, at), model.follows)))
    scores = np.zeros(len(texts))
    full = np.flatnonzero(np.diff(at))
    if len(full):
        scores[full] = np.maximum.reduceat(toxic, at[full])

    flagged = np.flatnonzero(toxic >= 0.5)
    of = np.searchsorted(at, flagged, "right") - 1
    opens = np.ones(len(flagged), bool)
    opens[1:] = (np.diff(flagged) > 1) | (np.diff(of) > 0)
    closes = np.append(opens[1:], True)[:len(flagged)]
    begins = np.flatnonzero(word_starts(data, offsets)[1]) if len(data) else np.zeros(0, np.int64)
    lead = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))  # characters before each byte
    sizes = pc.binary_length(words).to_numpy()
    text_start = lead[offsets[of]]
    start = (lead[begins[flagged]] - text_start)[opens]
    end = (lead[begins[flagged] + sizes[flagged]] - text_start)[closes]
    spans = pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["start", "end"])
    ends = np.concatenate(([0], np.cumsum(np.bincount(of[opens], minlength=len(texts)))))
    return pa.StructArray.from_arrays(
        [pa.array(scores), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)], ["score", "spans"])


def toxic_spans(text: Column, model: ToxicityModel | None) -> Column:
    """``struct<score, spans>``: the probability of the worst token, and the runs of toxic tokens.

    A null text, one without words, and any text without a model scores 0.
    """
    if model is None:
        return F.from_json(F.lit('{"score": 0.0, "spans": []}'), FOUND)

    @F.arrow_udf(FOUND)
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield by_slices(texts, lambda some: tagged_texts(some, model))

    return tag(F.coalesce(text, F.lit("")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth (by CRC-32 of the ID) whose labels are never
    used. ``spans`` holds the offending runs of characters.
    """
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False)))
    known = read_table(spark, folder, "labels").where(fold_of("doc_id", 5) != 0)
    model = learn(docs, known)
    return (docs.select("doc_id", "held_out", toxic_spans(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.score",
                    F.when(F.col("found.score") >= 0.5, 1).otherwise(0).alias("predicted"), "found.spans"))
