"""Removal of passages that repeat, byte by byte, across and within documents.

Every stretch of ``length`` bytes that also starts earlier in the corpus is
removed. That takes the suffixes of all texts in the order of their first
``length`` bytes only, found by radix passes that carry on with equal groups alone:

1. The first digit is a short string inside the window, its *anchor*: the one with
   the smallest hash. Neighbouring windows share an anchor, so one row stands for a
   run of some thirty windows. Runs with an anchor of their own are unique.
2. The second digit is the hash of all bytes of a run. Of equal runs, all but the
   first are repeats as a whole.
3. Runs that share an anchor but not all bytes are compared window by window. Equal
   windows have their anchor at the same place, so few neighbours at a time are
   dealt by anchor and place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecycle.llm.arrow_text import as_strings, by_slices, flat_bytes
from carecycle.llm.common import read_table
from carecycle.session import written

ANCHOR = 32
#: Bytes that a task works on at once; its arrays take about a hundred times as much.
SLICE = 1 << 20
#: Windows that travel as one row; they are told apart after the shuffle.
BLOCK = 8
RUNS = "array<struct<anchor long, bytes long, start long, more int, lead int>>"
BLOCKS = "array<struct<anchor long, block int, start long, hashes array<long>>>"


@lru_cache(maxsize=4)
def _powers(size: int, which: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, and the powers of an odd base and of its inverse, modulo 2^64."""
    dice = np.random.default_rng(1000 + which)
    base = int(dice.integers(1 << 62, 1 << 63)) | 1
    inverse = pow(base, -1, 1 << 64)
    powers = np.array([[base], [inverse]], np.uint64).repeat(size + 1, axis=1)
    powers[:, 0] = 1
    return dice.integers(1, 1 << 63, 256).astype(np.uint64), *np.multiply.accumulate(powers, axis=1)


class Hashes:
    """Hashes of any stretch of some bytes, from running sums of a polynomial."""

    def __init__(self, data: np.ndarray, which: int):
        values, powers, self.inverse = _powers(1 << max(20, (len(data) + 1).bit_length()), which)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(values[data] * powers[:len(data)], dtype=np.uint64)))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64)
        x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ x >> np.uint64(32)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def runs_of(texts: pa.Array, length: int) -> pa.Array:
    """The runs of windows that share an anchor, for each text."""
    data, offsets = flat_bytes(texts)
    long = np.flatnonzero(np.diff(offsets) >= length)
    if not len(long):
        starts, anchor, whole, more, lead = (np.zeros(0, np.int64),) * 5
    else:
        grams = np.arange(len(data) - ANCHOR + 1)
        hashes = Hashes(data, 0).of(grams, grams + ANCHOR)
        bits = np.uint64(len(data).bit_length())
        least = sliding_minimum(hashes >> bits << bits | grams.astype(np.uint64), length - ANCHOR + 1)
        place = (least & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
        inside = np.zeros(len(data) + 1, np.int64)
        inside[offsets[long]] += 1
        np.subtract.at(inside, offsets[long + 1] - length + 1, 1)
        windows = np.flatnonzero(np.cumsum(inside)[:len(place)])
        place = place[windows]
        begins = np.flatnonzero(np.diff(place, prepend=-1))
        starts, lasts = windows[begins], windows[np.append(begins[1:], len(windows)) - 1]
        anchor, whole = hashes[place[begins]], Hashes(data, 1).of(starts, lasts + length)
        more, lead = lasts - starts, place[begins] - starts
    of = np.searchsorted(offsets, starts, "right") - 1
    runs = pa.StructArray.from_arrays(
        [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(starts - offsets[of]),
         pa.array(more, pa.int32()), pa.array(lead, pa.int32())], ["anchor", "bytes", "start", "more", "lead"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets), pa.int32()), runs)


def windows_of(texts: pa.Array, runs: pa.Array, length: int) -> pa.Array:
    """The hashes of all windows of the given runs (``anchor``, ``start``, ``more``, ``lead``) of each text.

    They come in blocks of neighbours whose anchor lies equally far in, to within ``BLOCK`` bytes.
    """
    data, offsets = flat_bytes(texts)
    anchor, start, more, lead = (column.to_numpy() for column in runs.flatten().flatten())
    text = np.repeat(np.arange(len(texts)), np.diff(runs.offsets.to_numpy()))
    count = more + 1
    run = np.repeat(np.arange(len(text)), count)
    place = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    at = offsets[text[run]] + start[run] + place
    hashes = Hashes(data, 1).of(at, at + length)
    block = (lead[run] - place) // BLOCK
    begins = np.flatnonzero((np.diff(run, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
    of = run[begins]
    blocks = pa.StructArray.from_arrays(
        [pa.array(anchor[of]), pa.array(block[begins], pa.int32()), pa.array(start[of] + place[begins]),
         pa.ListArray.from_arrays(pa.array(np.append(begins, len(run)), pa.int32()), pa.array(hashes.view(np.int64)))],
        ["anchor", "block", "start", "hashes"])
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text[of], np.arange(len(texts) + 1)), pa.int32()), blocks)


def without_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The bytes outside all spans (sorted by start), and how many separate runs the spans make."""
    kept, after, count = [], 0, 0
    for span in spans:
        if span["start"] > after or not count:
            count += 1
            kept.append(text[after:span["start"]])
        after = max(after, span["end"])
    return b"".join(kept) + text[after:], count


def _identity(key: str, text: str) -> Column:
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("row"))


def repeated_spans(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the spans (``start``, ``end`` in bytes) whose bytes all repeat earlier ones.

    Earlier is a smaller key, or an earlier place in the same document. Spans may
    overlap. Of rows with the same key, the order of their texts decides. Rows with
    the same key and text count as one: they share their spans, and none repeats another.
    """
    texts = docs.select(_identity(key, text).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))

    @F.arrow_udf(RUNS)
    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield by_slices(batch, lambda some: runs_of(some, length), SLICE)

    in_order = Window.partitionBy("anchor", "bytes").orderBy("doc", "start")
    ordered = (texts.select("doc", F.inline(runs("text"))).repartition("anchor")
               .withColumn("first", F.rank().over(in_order) == 1))
    same_anchor = Window.partitionBy("anchor")
    repeated = written(ordered.withColumn("differ", F.min("bytes").over(same_anchor) != F.max("bytes").over(same_anchor))
                       .where(~F.col("first") | F.col("differ")).drop("bytes", "differ"), "repeats")

    @F.arrow_udf(BLOCKS)
    def windows(texts_of: pa.Array, runs_of_text: pa.Array) -> pa.Array:
        return by_slices(texts_of, lambda *some: windows_of(*some, length), SLICE, beside=runs_of_text)

    open_runs = (repeated.where("first").groupBy("doc")
                 .agg(F.collect_set(F.struct("anchor", "start", "more", "lead")).alias("runs")))
    single = (texts.join(open_runs, "doc").select("doc", F.inline(windows("text", "runs")))
              .repartition("anchor", "block")
              .select("doc", "anchor", "block", "start", F.posexplode("hashes").alias("i", "hash"))
              .select("doc", "anchor", "block", "hash", (F.col("start") + F.col("i")).alias("start")))
    earlier = Window.partitionBy("anchor", "block", "hash").orderBy("doc", "start")
    single = single.withColumn("nth", F.rank().over(earlier)).where("nth > 1")
    whole = repeated.where(~F.col("first")).select("doc", "start", (F.col("start") + F.col("more") + length).alias("end"))
    return whole.union(single.select("doc", "start", F.col("start") + length))


def document_repeats(spark: SparkSession, folder: str, length: int = 100) -> DataFrame:
    """What is left of every document without bytes that repeat earlier stretches of 100 bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs, length).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the bytes ``kept``, their former number ``n_bytes``, and the number of removed runs ``n_spans``.

    A null text counts as empty. ``kept`` is binary, as a cut may fall within a character.
    Of rows with the same key and text, the one whose other columns come first as JSON
    keeps what is left of the text; the others repeat it as a whole. Columns of ``docs``
    that have the name of a result give way to it.
    """
    spans = written(repeated_spans(docs, length, key, text).groupBy("doc")
                    .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans")), "repeats")
    whole = F.coalesce(text, F.lit(""))
    size = F.octet_length(whole)
    copied = written(docs.where(size >= length).groupBy(_identity(key, text).alias("_doc")).count()
                     .where("count > 1").select("_doc"), "repeats")

    @F.arrow_udf("struct<kept binary, n_spans long>")
    def cut(texts: pa.Array, spans_of: pa.Array) -> pa.Array:
        rows = [without_spans(t.as_py().encode(), s.as_py() or []) for t, s in zip(texts, spans_of)]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                           pa.array([r[1] for r in rows], pa.int64())], ["kept", "n_spans"])

    named = docs.withColumn("_doc", _identity(key, text))
    others = F.to_json(F.struct(*[F.col(c) for c in docs.columns if c != text]))
    copies = (named.join(copied, "_doc", "left_semi")
              .withColumn("_copy", F.row_number().over(Window.partitionBy("_doc").orderBy(others)) > 1))
    rows = named.join(copied, "_doc", "left_anti").withColumn("_copy", F.lit(False)).unionByName(copies)
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), size.cast("long").alias("end")))
    return (rows.join(spans.withColumnRenamed("doc", "_doc"), "_doc", "left")
            .withColumn("_cut", cut(whole, F.when(F.col("_copy"), everything).otherwise(F.col("_spans"))))
            .withColumns({"kept": F.col("_cut.kept"), "n_spans": F.col("_cut.n_spans"),
                          "n_bytes": size.cast("long")})
            .drop("_doc", "_copy", "_cut", "_spans"))
