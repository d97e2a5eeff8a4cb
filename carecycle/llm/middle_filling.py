"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two line ends into prefix, middle and suffix, and the middle is
moved to the end. The line ends of a text are held as a compressed set of
positions, which finds the position after any number of lines without a scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.llm.common import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Positions that share all bits above the lowest 16 are kept in one container.
LOW_BITS = 16
#: Above this many positions a bitmap of 65,536 bits is smaller than two bytes for each.
LARGEST_ARRAY = 4096


class ArrayContainer:
    """Few positions: one number of 16 bits for each."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.low[rank])


class BitmapContainer:
    """Many scattered positions: one bit for every position there could be."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << LOW_BITS, bool)
        bits[low] = True
        self.words = np.packbits(bits).reshape(-1, 128)
        self.before = np.concatenate(([0], np.cumsum(bits.reshape(len(self.words), -1).sum(axis=1))))

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, "right")) - 1
        there = np.flatnonzero(np.unpackbits(self.words[word]))
        return word * self.words.shape[1] * 8 + int(there[rank - self.before[word]])


class RunContainer:
    """Neighbouring positions: the first of each run, and how many positions come before it."""

    def __init__(self, low: np.ndarray):
        begins = np.flatnonzero(np.diff(low, prepend=-2) != 1)
        self.first, self.before = low[begins].astype(np.uint16), begins.astype(np.uint32)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.first[run]) + rank - int(self.before[run])


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted positions below 65,536."""
    runs = int((np.diff(low, prepend=-2) != 1).sum())
    if 6 * runs < min(2 * len(low), (1 << LOW_BITS) // 8):
        return RunContainer(low)
    return ArrayContainer(low) if len(low) <= LARGEST_ARRAY else BitmapContainer(low)


@dataclass
class BoundarySet:
    """A set of positions in containers, with the number of positions before each container."""

    high: np.ndarray
    before: np.ndarray
    containers: list[ArrayContainer | BitmapContainer | RunContainer]

    @classmethod
    def of(cls, positions: np.ndarray) -> BoundarySet:
        """The set of ``positions``, which must ascend."""
        high, starts = np.unique(positions >> LOW_BITS, return_index=True)
        parts = np.split(positions & (1 << LOW_BITS) - 1, starts[1:]) if len(high) else []
        return cls(high, np.append(starts, len(positions)), [container(low) for low in parts])

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, rank: int) -> int:
        """The position that ``rank`` others precede."""
        at = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.high[at]) << LOW_BITS | self.containers[at].select(rank - int(self.before[at]))


def line_ends(text: str) -> BoundarySet:
    """The positions, in code points, at which the lines of a text end; a last line may lack its line break."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.flatnonzero(points == ord("\n")) + 1
    return BoundarySet.of(ends if not text or text[-1] == "\n" else np.append(ends, len(text)))


def cuts(text: Column, first: Column, second: Column) -> Column:
    """``struct<lines, from, to>``: the number of lines and the two positions at which to cut.

    ``first`` and ``second`` are draws, not null; each modulo the number of lines
    plus one is the number of lines before a cut.
    """
    kind = pa.struct([("lines", pa.int64()), ("from", pa.int64()), ("to", pa.int64())])

    def of(text: str, draws: tuple[int, int]) -> dict:
        ends = line_ends(text)
        low, high = sorted(draw % (len(ends) + 1) for draw in draws)
        return {"lines": len(ends), "from": ends.select(low - 1) if low else 0,
                "to": ends.select(high - 1) if high else 0}

    @F.arrow_udf("struct<lines long, from long, to long>")
    def cut(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            pairs = zip(*(d.to_pylist() for d in draws))
            yield pa.array((of(text.as_py(), pair) for text, pair in zip(texts, pairs)), kind, size=len(texts))

    return cut(text, first, second)


def draws(key: Column, seed: int, count: int) -> list[Column]:
    """Numbers of 32 bits drawn for a row by the SHA-256 of the seed and its key; a null key draws as an empty one."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def rearranged(docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """The key of every document with its text in a form that teaches to fill in the middle.

    Columns: ``key``, ``lines``, ``form``, ``prefix_chars``, ``middle_chars`` (NULL in
    plain form) and ``output``. ``share`` percent of the texts are rearranged, and
    ``suffix_first`` percent of those put the suffix first (``spm``), the others the
    prefix (``psm``). A text that is null, empty or holds a marker stays as it is
    (``plain``; null becomes empty). Every row is treated on its own: equal rows have equal
    results, and further columns are ignored.
    """
    first, second, third, fourth = draws(F.col(key), seed, 4)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       (third % 100).alias("third"), (fourth % 100).alias("fourth"), first.alias("one"),
                       second.alias("two"))
    rows = rows.select("key", "text", "third", "fourth", cuts(F.col("text"), F.col("one"), F.col("two")).alias("cut"))
    plain = ((F.col("text") == "") | (F.col("third") >= share)
             | F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE)))
    form = F.when(plain, "plain").when(F.col("fourth") < suffix_first, "spm").otherwise("psm")
    start, end = F.col("cut.from").cast("int"), F.col("cut.to").cast("int")
    prefix, middle = F.substring("text", F.lit(1), start), F.substring("text", start + 1, end - start)
    suffix = F.substring("text", end + 1, F.length("text"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return (rows.withColumn("form", form)
            .select(F.col("key").alias(key), F.col("cut.lines").alias("lines"), "form",
                    F.when(moved, F.col("cut.from")).alias("prefix_chars"),
                    F.when(moved, F.col("cut.to") - F.col("cut.from")).alias("middle_chars"), output.alias("output")))


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that :func:`rearranged` turned into ``output``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)  # the first part is empty: a marker comes first
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def document_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, form, cuts and digests of every document, half of them with the suffix first.

    The second digest is that of the text rebuilt from the output.
    """
    texts = rearranged(read_table(spark, folder, "documents"))
    return texts.select("doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(restored("output", "form").cast("binary"), 256).alias("restored_sha256"))
