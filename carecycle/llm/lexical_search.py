"""Ranked full-text search over an index in shards, with Block-Max MaxScore.

The index holds, for every shard of documents and every term, the documents with
that term in compressed blocks, each with the highest frequency and the shortest
document in it. These bound the score that any document of a block can get from
the term. A query takes its candidates only from terms without which no document
can reach the best scores so far. The blocks of its other terms are
decompressed only where a candidate can still reach them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecycle.llm.arrow_text import as_strings, flat_bytes, split_words
from carecycle.llm.common import read_table
from carecycle.session import written

#: A term is a run of ASCII letters and digits and of any other signs beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_APART = np.ones(256, bool)
_APART[[ord(c) for c in CAPITALS + SMALL + "0123456789"]] = False
_APART[0x80:] = False

#: Bytes of text in a shard (a longer text is a shard of its own), and postings in a block.
SHARD, BLOCK = 8 << 20, 128
#: Shards that one task searches one after the other, and queries that it searches for.
SHARDS_AT_ONCE, QUERIES_AT_ONCE = 8, 256

INDEX = ("shard long, term string, n_docs long, blocks array<struct<last int, most int, shortest int, postings binary>>, "
         "keys array<long>, sizes array<int>")


def packed(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers (not negative) in as few bytes as each needs, seven bits a byte, and where each begins."""
    length = np.ones(len(numbers), np.int64)
    for bits in (7, 14, 21, 28):
        length += numbers >> bits > 0
    at = np.concatenate(([0], np.cumsum(length)))
    data = np.zeros(at[-1], np.uint8)
    for i in range(int(length.max(initial=0))):
        there = length > i
        more = (length[there] > i + 1) * 0x80
        data[at[:-1][there] + i] = numbers[there] >> 7 * i & 0x7F | more
    return data, at


def unpacked(data: np.ndarray) -> np.ndarray:
    """The inverse of :func:`packed`."""
    last = np.flatnonzero(data < 0x80)
    begins = np.concatenate(([0], last[:-1] + 1))
    place = np.arange(len(data)) - np.repeat(begins, last - begins + 1)
    return np.add.reduceat((data & 0x7F).astype(np.int64) << 7 * place, begins)


def shard_rows(keys: pa.Array, texts: pa.Array, shard: int) -> pa.RecordBatch:
    """The index rows of some documents: one without a term that describes them, and one for each term."""
    data, offsets = flat_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    terms, at = split_words(data, offsets, _APART)
    sizes = np.diff(at)
    coded = terms.dictionary_encode()
    postings = np.sort(coded.indices.to_numpy().astype(np.int64) * len(texts) + np.repeat(np.arange(len(texts)), sizes))
    begins = np.flatnonzero(np.diff(postings, prepend=-1))
    frequency = np.diff(begins, append=len(postings))
    term, doc = np.divmod(postings[begins], len(texts))

    lists = np.flatnonzero(np.diff(term, prepend=-1))
    n_docs = np.diff(lists, append=len(term))
    place = np.arange(len(term)) - np.repeat(lists, n_docs)
    blocks = np.flatnonzero(place % BLOCK == 0)
    step = doc - np.where(place % BLOCK == 0, 0, np.concatenate(([0], doc[:-1])))
    data, starts = packed(np.stack([step, frequency], axis=1).ravel())
    most, shortest = (f.reduceat(x, blocks) if len(blocks) else blocks
                      for f, x in ((np.maximum, frequency), (np.minimum, sizes[doc])))
    block_rows = pa.StructArray.from_arrays([
        pa.array(doc[np.append(blocks[1:], len(doc))[:len(blocks)] - 1], pa.int32()), pa.array(most, pa.int32()),
        pa.array(shortest, pa.int32()),
        as_strings(data, np.append(starts[2 * blocks], len(data)), pa.large_binary()).cast(pa.binary())],
        ["last", "most", "shortest", "postings"])

    count = len(lists) + 1
    list_at = np.concatenate(([0, 0], np.searchsorted(blocks, lists[1:]), [len(blocks)]))[:count + 1]
    described = pa.array([0] + [len(texts)] * count, pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(count, shard)), pa.concat_arrays([pa.array([None], pa.string()), coded.dictionary.cast(pa.string())]),
        pa.array(np.append((sizes > 0).sum(), n_docs), pa.int64()),
        pa.ListArray.from_arrays(pa.array(list_at, pa.int32()), block_rows),
        pa.ListArray.from_arrays(described, keys.cast(pa.int64())),
        pa.ListArray.from_arrays(described, pa.array(sizes, pa.int32()))],
        ["shard", "term", "n_docs", "blocks", "keys", "sizes"])


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """An index of whole texts, in shards; write it once to search it often.

    Documents without a key are left out; those without a term are never found. Each row counts as a
    document, also a repeated one.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for keys, texts in batches:
            _, offsets = flat_bytes(texts)
            start = 0
            while start < len(texts):
                end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SHARD, "right")) - 1)
                yield shard_rows(keys[start:end], texts[start:end], shard)
                start, shard = end, shard + 1

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), F.coalesce(text, F.lit("")))
    return rows.mapInArrow(lambda batches: index((b.column(0), b.column(1)) for b in batches), INDEX)


class TermList:
    """The documents of a shard that have a term, read block by block, with what it adds to their scores."""

    def __init__(self, blocks: list[dict], weight: int, sizes: np.ndarray,
                 length_part: Callable[[np.ndarray], np.ndarray]):
        self.blocks, self.weight, self.sizes, self.length_part = blocks, weight, sizes, length_part
        self.last, most, shortest = np.array([(b["last"], b["most"], b["shortest"]) for b in blocks], np.int64).T
        self.most = self._points(most, shortest)
        self.bound = int(self.most.max())
        self._read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _points(self, frequency: np.ndarray, size: np.ndarray) -> np.ndarray:
        return self.weight * (1_000_000_000 * frequency // (1000 * frequency + 20 * self.length_part(size)))

    def block(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block, ascending, and their points."""
        if at not in self._read:
            step, frequency = unpacked(np.frombuffer(self.blocks[at]["postings"], np.uint8)).reshape(-1, 2).T
            docs = np.cumsum(step)
            self._read[at] = docs, self._points(frequency, self.sizes[docs])
        return self._read[at]

    @cached_property
    def all(self) -> tuple[np.ndarray, np.ndarray]:
        docs, points = zip(*(self.block(at) for at in range(len(self.blocks))))
        return np.concatenate(docs), np.concatenate(points)

    def most_for(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block in which each document would be, and the most points that it could get there."""
        at = np.searchsorted(self.last, docs)
        return at, np.append(self.most, 0)[at]


def search_shard(lists: list[TermList], count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Every document of a shard with at least ``least`` points (1 or more), and its points."""
    lists = sorted(lists, key=lambda x: x.bound)
    needed = int(np.searchsorted(np.cumsum([x.bound for x in lists]), least))
    points = np.zeros(count, np.int64)
    for found in lists[needed:]:
        docs, more = found.all
        points[docs] += more
    docs = np.flatnonzero(points)
    points, others = points[docs], lists[:needed][::-1]
    hopes = [x.most_for(docs) for x in others]
    blocks = np.array([at for at, _ in hopes]).reshape(len(others), len(docs))
    most = np.array([m for _, m in hopes], np.int64).reshape(len(others), len(docs))
    rest = most.sum(axis=0)
    for i, found in enumerate(others):
        alive = np.flatnonzero(points + rest >= least)
        rest -= most[i]
        for at in np.unique(blocks[i, alive[most[i, alive] > 0]]):
            there, more = found.block(at)
            here = alive[blocks[i, alive] == at]
            place = np.minimum(np.searchsorted(there, docs[here]), len(there) - 1)
            points[here] += np.where(there[place] == docs[here], more[place], 0)
        docs, points, rest = docs[alive], points[alive], rest[alive]
        blocks, most = blocks[:, alive], most[:, alive]
    good = points >= least
    return docs[good], points[good]


def best(keys: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    top = np.lexsort((keys, -points))[:k]
    return keys[top], points[top]


def search(index: DataFrame, queries: DataFrame, k: int = 50, key: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of a written index for each query: ``query``, ``rank``, ``key``, ``score``.

    A term scores by its rarity (in the whole index), its frequency in the document and the document's
    length, in whole numbers; each term of a query counts once. Of equal scores the smaller
    key comes first, and scores of 0 are left out. Queries with one key are one
    query with the terms of all; a query without a key or a term finds nothing.
    """
    spark = index.sparkSession
    docs = index.where(F.col("term").isNull())
    count, length, shards = docs.agg(
        F.sum("n_docs"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)), F.count("*")).first()
    if not length:
        return spark.createDataFrame([], "query long, rank int, key long, score long")
    groups = ceil(shards / SHARDS_AT_ONCE)
    shard_group = F.pmod(F.xxhash64("shard"), F.lit(groups))

    lower = F.translate(F.col(text), CAPITALS, SMALL)
    asked = (queries.where(F.col(key).isNotNull())
             .select(F.col(key).cast("long").alias("query"),
                     F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term")).distinct())
    blocks = max(1, ceil(queries.count() / QUERIES_AT_ONCE))
    asked = written(asked.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")), "terms")
    lists = written(index.join(asked.select("term").distinct(), "term").select("shard", "term", "n_docs", "blocks"), "lists")
    held = F.sum("n_docs")
    weights = lists.groupBy("term").agg(
        F.floor(1000 * F.log((2.0 * count + 2) / (2 * held + 1))).cast("long").alias("weight"))
    by_term = asked.groupBy("block", "term").agg(F.collect_list("query").alias("queries")).join(weights, "term")
    nothing = {c: F.lit(None).cast(t) for c, t in (("keys", "array<long>"), ("sizes", "array<int>"))}
    described = docs.select("shard", "term", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                            "keys", "sizes")
    parts = lists.join(by_term, "term").withColumns(nothing).unionByName(described, allowMissingColumns=True)

    def length_part(sizes: np.ndarray) -> np.ndarray:
        return 100 - 50 + 50 * sizes * count // length

    def search_group(some: pa.Table) -> pa.Table:
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        shard_of = some["shard"].to_numpy()
        for shard in np.unique(shard_of):
            rows = some.take(np.flatnonzero(shard_of == shard)).to_pylist()
            about = next(r for r in rows if r["term"] is None)
            sizes, keys = np.array(about["sizes"], np.int64), np.array(about["keys"], np.int64)
            by_query: dict[int, list[TermList]] = {}
            for row in rows:
                if row["weight"]:
                    term = TermList(row["blocks"], row["weight"], sizes, length_part)
                    for query in row["queries"]:
                        by_query.setdefault(query, []).append(term)
            for query, terms in by_query.items():
                known_keys, known = found.get(query, (keys[:0], np.zeros(0, np.int64)))
                docs, points = search_shard(terms, len(keys), int(known[-1]) if len(known) == k else 1)
                found[query] = best(np.append(known_keys, keys[docs]), np.append(known, points), k)
        of = np.repeat(np.array(list(found), np.int64), [len(x) for x, _ in found.values()])
        columns = map(np.concatenate, zip(*found.values())) if found else (of, of)
        return pa.table(dict(zip(("query", "key", "score"), (of, *columns))))

    heaps = parts.groupBy("block", shard_group).applyInArrow(search_group, "query long, key long, score long")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return (heaps.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query", "rank", "key", "score"))


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find where a benchmark leaked into the corpus."""
    index = written(build_index(read_table(spark, folder, "documents")), "index")
    found = search(index, read_table(spark, folder, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")
