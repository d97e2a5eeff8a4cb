"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the
hashes of the document's word shingles. Documents whose fingerprints differ in
few bits are linked, and linked documents form groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.llm.arrow_text import by_slices
from carecycle.llm.common import read_table
from carecycle.operators.graph import link_components
from carecycle.session import written

SEED = 42
_LOW_BITS = np.uint64(0x0101010101010101)


def shingle_hashes(text: str, length: int) -> list[int]:
    """XXH64 of every run of ``length`` words (A-Z in lower case); of all words if there are fewer."""
    words = text.encode().lower().split()
    if len(words) > length:
        return [xxhash.xxh64_intdigest(s, SEED)
                for s in map(b" ".join, zip(*(words[i:] for i in range(length))))]
    return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The majority of each of 64 bits over runs of hashes; run ``i`` has ``counts[i]`` of them.

    Adds the bits of eight hash bytes at once, one per byte of a sum, so a sum
    takes at most 255 hashes before it is widened.
    """
    fingerprints = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return fingerprints
    begins = np.cumsum(counts[full]) - counts[full]
    blocks = -(-counts[full] // 255)
    first = np.cumsum(blocks) - blocks
    starts = np.repeat(begins, blocks) + 255 * (np.arange(blocks.sum()) - np.repeat(first, blocks))
    for shift in range(8):
        lanes = np.add.reduceat(hashes >> np.uint64(shift) & _LOW_BITS, starts).astype("<u8")
        totals = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        major = 2 * totals > counts[full][:, None]
        for byte in range(8):
            fingerprints[full] |= major[:, byte].astype(np.uint64) << np.uint64(8 * byte + shift)
    return fingerprints


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text as a long; 0 for a null text or one without words."""

    def of_slice(texts: pa.Array) -> pa.Array:
        hashes = [np.array(shingle_hashes(t, shingle_words), np.uint64) for t in texts.to_pylist()]
        bits = majority_bits(np.concatenate(hashes), np.array([len(h) for h in hashes]))
        return pa.array(bits.view(np.int64))

    @F.arrow_udf("long")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield by_slices(texts, of_slice) if len(texts) else pa.array([], pa.int64())

    return of_batches(F.coalesce(text, F.lit("")))


def cells(fingerprint: Column, max_bits: int, segment_groups: int) -> Column:
    """The grid cells in which a fingerprint meets all that differ in at most ``max_bits`` bits.

    The 64 bits form 32 segments of two. A fingerprint is mapped to the number of
    set bits in each segment; the Manhattan distance of two such vectors is never
    above the number of differing bits. The segments are dealt to
    ``segment_groups`` groups, of which at most ``max_bits`` can differ, so near
    vectors agree in all the others. A cell is one choice of such groups and
    their counts.
    """
    return F.array(*[
        F.struct(F.lit(chosen).alias("groups"),
                 F.lit((2 << chosen.bit_length() - 1) - 1).alias("up_to"),
                 segment_counts(fingerprint).bitwiseAND(F.lit(mask)).alias("counts"))
        for chosen, mask in _choices(max_bits, segment_groups)])


def segment_counts(fingerprint: Column) -> Column:
    """Set bits in each two-bit segment, packed into the same two bits."""
    upper, every_second = F.shiftrightunsigned(fingerprint, 1), F.lit(0x5555555555555555)
    one, both = fingerprint.bitwiseXOR(upper), fingerprint.bitwiseAND(upper)
    return one.bitwiseAND(every_second).bitwiseOR(F.shiftleft(both.bitwiseAND(every_second), 1))


def _group_masks(segment_groups: int) -> list[int]:
    return [_signed(sum(3 << 2 * s for s in range(g, 32, segment_groups))) for g in range(segment_groups)]


def _choices(max_bits: int, segment_groups: int) -> list[tuple[int, int]]:
    masks = _group_masks(segment_groups)
    return [(sum(1 << g for g in some), _signed(sum(masks[g] % (1 << 64) for g in some)))
            for some in combinations(range(segment_groups), segment_groups - max_bits)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_fingerprints(fingerprints: DataFrame, max_bits: int, segment_groups: int | None = None) -> DataFrame:
    """All pairs ``a < b`` of different values that differ in at most ``max_bits`` bits, each once.

    ``fingerprints`` has one column of distinct longs. Values are compared only
    within a cell (see :func:`cells`). A pair that shares several cells is taken
    in the first one. More groups make cells smaller and more numerous.

    The planner takes the cells for no larger than the values they come from, of
    which each has dozens; a sort-merge join keeps them from being broadcast.
    """
    groups = segment_groups or max_bits + 3
    value = fingerprints.columns[0]
    spread = fingerprints.select(F.col(value).alias("a"), F.inline(cells(F.col(value), max_bits, groups)))
    other = spread.select(F.col("a").alias("b"), "groups", "counts")
    differing = segment_counts(F.col("a")).bitwiseXOR(segment_counts(F.col("b")))
    agreeing = F.lit(0)
    for g, mask in enumerate(_group_masks(groups)):
        agreeing = agreeing + F.when(differing.bitwiseAND(F.lit(mask)) == 0, F.lit(1 << g)).otherwise(0)
    return (spread.join(other.hint("merge"), ["groups", "counts"])
            .where((F.col("a") < F.col("b"))
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
                   & (agreeing.bitwiseAND(F.col("up_to")) == F.col("groups")))
            .select("a", "b"))


def group_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest key reachable over links. Documents
    without words share fingerprint 0. Copies have one fingerprint and are
    compared as one. A row without key has its group's component, and NULL if no
    row of the group has a key.

    Tables with a row per fingerprint are joined by sort and merge, so the memory
    of Spark's driver does not depend on the number of documents.
    """
    marked = written(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("a")),
                     "fingerprints")
    values = written(marked.groupBy("a").agg(F.min("key").alias("smallest")), "fingerprints")
    linked = link_components(near_fingerprints(values.select("a"), max_bits))
    group = F.coalesce("component", "a")
    grouped = (values.join(linked.hint("merge"), values["a"] == linked["node"], "left")
               .select("a", group.alias("group"), "smallest"))
    smallest = grouped.groupBy("group").agg(F.min("smallest").alias("component_id"))
    components = written(grouped.join(smallest.hint("merge"), "group").select("a", "component_id"), "fingerprints")
    return (marked.join(components.hint("merge"), "a")
            .select(F.col("key").alias(key), F.col("a").alias("fingerprint"), "component_id"))


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           **parameters) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest key.

    Rows are told apart by key and text, so a key that stands for several texts
    does no harm; of rows alike in both, one stays. A row without key stays only
    if no row of its group has one.
    """
    row = F.xxhash64(key, text)
    place = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), row.alias("row"))
    groups = written(group_documents(docs.select(place.alias("place"), text), "place", text, **parameters)
                     .select("place.row", (F.col("place") == F.col("component_id")).alias("stays")), "groups")
    dropped = written(groups.where(~F.col("stays")).select("row").distinct(), "groups")
    repeated = written(groups.where("stays").groupBy("row").count().where("count > 1").select("row"), "groups")
    kept = docs.withColumn("_row", row).join(dropped.toDF("_row"), "_row", "left_anti")
    if not repeated.isEmpty():
        again = repeated.toDF("_row")
        kept = kept.join(again, "_row", "left_anti").unionByName(
            kept.join(again, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.drop("_row")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents: four-word shingles, at most four differing bits."""
    groups = group_documents(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
