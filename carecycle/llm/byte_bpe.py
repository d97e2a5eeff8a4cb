"""Byte-level BPE: texts to token ids and back.

A rank file maps byte strings to token ids; the lower an id, the earlier its
merge. A text is split into pieces (words with their leading space, numbers,
punctuation, white space), and each piece is encoded on its own: its bytes are
merged pair by pair, lowest rank first. A piece always has the same ids, so each
Arrow batch folds the merges over its distinct pieces only and looks up the rest.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.llm.arrow_text import as_strings, by_slices, code_points, flat_bytes, starts_of
from carecycle.llm.common import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
LETTER, NUMBER, SPACE = 1, 2, 3
NO_RANK = 1 << 40
#: Slots of the table of pairs, as a power of two: about ten times the pairs of a 50,000-token vocabulary.
SLOT_BITS = 20
#: Bytes of text encoded at once; the arrays of a slice take about fifty times as much.
SLICE = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank file at ``path`` (a line is a base64 byte string, a space, its rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank)
                for piece, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """For each code point: letter, number, white space or none of them (0).

    Unicode versions differ between libraries; asking the tokenizer's own
    regular expression engine keeps the pieces equal to those of the tokenizer.
    """
    import tiktoken

    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    classes = np.zeros(0x110000, np.uint8)
    for value, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        single = tiktoken.Encoding("classes", pat_str=pattern, special_tokens={},
                                   mergeable_ranks={bytes([b]): b for b in range(256)})
        found = bytes(single.encode_ordinary(every)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), "<u4")] = value
    return classes


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the pieces of the texts begin.

    A piece is a run of letters, of numbers or of other signs with at most one
    space before it, an English contraction (``'s``, ``'ll``), or white space.
    """
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    points = code_points(data, chars)
    kind = character_classes()[points]
    first = starts_of(len(data), offsets)[chars]
    begins = first.copy()
    begins[1:] |= kind[1:] != kind[:-1]

    after_space = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~first[1:]) + 1
    begins[after_space - 1] = True
    begins[after_space] = points[after_space - 1] != ord(" ")

    quotes = np.flatnonzero(begins & (points == ord("'")))
    room = np.concatenate((points * ~first, (0, 0, 0)))  # a text's end stops a contraction
    one, two = room[quotes + 1], np.where(np.append(first, (True,) * 3)[quotes + 1], 0, room[quotes + 2])
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    begins = np.append(begins, (True,) * 3)
    begins[quotes[short | long] + 1] = False
    begins[quotes[long] + 2] = False
    begins[quotes[short] + 2] = True
    begins[quotes[long] + 3] = True
    return chars[begins[:len(chars)]]


class Merges:
    """The rank of every pair of tokens that can merge, for whole arrays of pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {ranks[piece[:i]] << 32 | ranks[piece[i:]]: rank for piece, rank in ranks.items()
                 for i in range(1, len(piece)) if piece[:i] in ranks and piece[i:] in ranks}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.keys, self.ranks = np.full(1 << SLOT_BITS, -1), np.full(1 << SLOT_BITS, NO_RANK)
        keys, ranks = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64)
        slots = self._slot(keys)
        while len(keys):  # a pair whose slot is taken tries the next one
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = ranks[placed]
            keys, ranks, slots = keys[~placed], ranks[~placed], self._next(slots[~placed])

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).view(np.int64)

    @staticmethod
    def _next(slots: np.ndarray) -> np.ndarray:
        return slots + 1 & (1 << SLOT_BITS) - 1

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        slots = self._slot(keys)
        there = self.keys[slots]
        ranks = np.where(there == keys, self.ranks[slots], NO_RANK)
        open_ = np.flatnonzero((there != keys) & (there != -1))
        while len(open_):
            slots[open_] = self._next(slots[open_])
            there = self.keys[slots[open_]]
            same = there == keys[open_]
            ranks[open_[same]] = self.ranks[slots[open_[same]]]
            open_ = open_[~same & (there != -1)]
        return ranks

    def fold(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of byte strings, end to end, and where each string's ids begin.

        Every round merges, in each string that still has a ranked pair, all
        pairs of its lowest rank from left to right.
        """
        count = len(offsets) - 1
        token, of = self.bytes[data], np.repeat(np.arange(count), np.diff(offsets))
        done = []
        while len(token):
            rank = np.full(len(token), NO_RANK)
            rank[:-1] = np.where(of[1:] == of[:-1], self.rank(token[:-1], token[1:]), NO_RANK)
            begins = np.flatnonzero(np.diff(of, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), np.diff(begins, append=len(of)))
            over = lowest == NO_RANK
            done.append((of[over], token[over]))
            merge = (rank == lowest) & ~over
            # "aaa" has two equal pairs that overlap: of such a run, every other pair merges.
            place = np.arange(len(merge))
            run = np.maximum.accumulate(np.where(merge, -1, place))
            merge &= (place - run) % 2 == 1
            token = np.where(merge, rank, token)
            stays = ~over
            stays[1:] &= ~merge[:-1]
            token, of = token[stays], of[stays]
        of = np.concatenate([o for o, _ in done]) if done else np.zeros(0, np.int64)
        token = np.concatenate([t for _, t in done]) if done else of
        order = np.argsort(of, kind="stable")
        return token[order], np.concatenate(([0], np.cumsum(np.bincount(of, minlength=count))))


def encode_batch(texts: pa.Array, merges: Merges) -> pa.Array:
    """Token ids of each text: merges are folded over the distinct pieces, then looked up."""
    data, offsets = flat_bytes(texts)
    starts = piece_starts(data, offsets) if len(data) else np.zeros(0, np.int64)
    pieces = as_strings(data, np.append(starts, len(data)), pa.large_binary()).dictionary_encode()
    words = pieces.dictionary.cast(pa.large_binary())
    ids, at = merges.fold(*flat_bytes(words))
    by_word = pa.LargeListArray.from_arrays(pa.array(at, pa.int64()), pa.array(ids, pa.int32()))
    found = by_word.take(pieces.indices)
    text_at = found.offsets.to_numpy()[np.searchsorted(starts, offsets)]
    return pa.ListArray.from_arrays(pa.array(text_at - text_at[0], pa.int32()), found.flatten())


def encoded(text: Column | str, ranks: dict[bytes, int]) -> Column:
    """The token ids of a text column as ``array<int>``; a null text has no ids (an empty array)."""
    merges = Merges(ranks)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield by_slices(texts, lambda some: encode_batch(some, merges), SLICE)

    return encode(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")))


def decoded(ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for: the binary pieces, concatenated.

    The pieces are a literal array in hexadecimal, indexed by id. An unknown id
    gives nothing.
    """
    by_id = {r: p.hex() for p, r in ranks.items()}
    pieces = F.split(F.lit(",".join(by_id.get(i, "") for i in range(max(by_id, default=0) + 1))), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), ""))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: str = "text",
                     into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text in the column ``into``.

    A null or empty text has an empty array. A column that has the name already
    is replaced. No row is moved, so skewed sources and repeated rows cost nothing.
    """
    return docs.withColumn(into, encoded(F.col(text), ranks))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document.

    The ids are digested as decimal numbers joined by single spaces. The decoded
    bytes come from the ids, so their digest equals that of the text itself.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return docs.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2(decoded("token_ids", ranks), 256).alias("decoded_sha256"))
