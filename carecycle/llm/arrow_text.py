"""Texts of an Arrow batch as flat NumPy arrays, split without a Python loop per word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def limit_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Limits Arrow batches to about ``size`` bytes for the rest of the session, unless it has a limit of its own.

    Batches are limited by rows otherwise, and ten thousand long texts at once fill a worker's memory.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if setting not in spark.conf.getAll:
        spark.conf.set(setting, size)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and where each begins (and the last ends)."""
    wide = texts.cast(pa.large_string()) if pa.types.is_string(texts.type) else texts
    _, offsets, data = wide.buffers()
    if not len(wide) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(wide) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[wide.offset:wide.offset + len(wide) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def as_strings(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.large_string()) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    return pa.Array.from_buffers(kind, len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def starts_of(size: int, offsets: np.ndarray) -> np.ndarray:
    """Marks the first position of every text that is not empty."""
    first = np.zeros(size + 1, bool)
    first[offsets[:-1]] = True
    return first[:size]


def word_starts(data: np.ndarray, offsets: np.ndarray,
                apart: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Marks the bytes of words, and the first byte of each word; ``apart`` marks the bytes between words."""
    solid = ~apart[data]
    return solid, solid & (starts_of(len(data), offsets) | ~np.concatenate(([False], solid[:-1])))


def split_words(data: np.ndarray, offsets: np.ndarray,
                apart: np.ndarray = _IS_SPACE) -> tuple[pa.Array, np.ndarray]:
    """The words (runs of bytes not in ``apart``: ASCII white space) of all texts, and each text's first word.

    The second array has one more entry than there are texts: words
    ``at[i]`` to ``at[i + 1]`` belong to text ``i``.
    """
    if not len(data):
        return pa.array([], pa.large_string()), np.zeros(len(offsets), np.int64)
    solid, begins = word_starts(data, offsets, apart)
    kept = np.concatenate(([0], np.cumsum(solid)))
    starts = np.flatnonzero(begins)
    return as_strings(data[solid], np.append(kept[starts], kept[-1])), np.searchsorted(starts, offsets)


def code_points(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The code points of UTF-8 bytes whose characters begin at ``starts``."""
    points = data[starts].astype(np.int32)
    long = np.flatnonzero(points >= 0x80)
    lead, at = points[long], starts[long]
    padded = np.append(data, np.zeros(3, np.uint8))
    tail = [padded[at + i].astype(np.int32) & 0x3F for i in (1, 2, 3)]
    points[long] = np.where(
        lead < 0xE0, (lead & 0x1F) << 6 | tail[0],
        np.where(lead < 0xF0, (lead & 0x0F) << 12 | tail[0] << 6 | tail[1],
                 (lead & 0x07) << 18 | tail[0] << 12 | tail[1] << 6 | tail[2]))
    return points


def by_slices(texts: pa.Array, work: Callable[..., pa.Array], size: int = 4 << 20,
              beside: pa.Array | None = None) -> pa.Array:
    """``work`` on slices of about ``size`` bytes, so that its arrays stay small however long texts are.

    A longer text is a slice of its own. ``work`` also gets the same rows of ``beside``, if given.
    """
    _, offsets = flat_bytes(texts)
    columns = [texts] if beside is None else [texts, beside]
    results, start = [], 0
    while start < len(texts) or not results:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        end = min(end, len(texts))
        results.append(work(*[column.slice(start, end - start) for column in columns]))
        start = end
    pa.default_memory_pool().release_unused()  # a worker lives on between tasks, with all that it holds
    return results[0] if len(results) == 1 else pa.concat_arrays(results)
