"""Secrets in texts: plain patterns, and credentials whose parts stand near each other.

Assigned passwords and keys, access key IDs and long hexadecimal strings count
by themselves, and so does a password in an address. A user or client name, a bare
random-looking string and an address are weak signs. They are reported only where
the parts complement each other within one scope: an interval join of the parts' spans, each widened by ``reach``
characters, within a document.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.llm.common import read_table

#: Characters within which parts of one credential stand.
REACH = 120

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")

IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|access_?key(?:_?id)?)["']?"""
                        r"""\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@-]{3,})""", re.ASCII | re.IGNORECASE)
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{0,30}://[^\s"'<>]+""", re.ASCII | re.IGNORECASE)
#: What follows the scheme of an address: user and password, then host and path.
PLACE = re.compile(r"(?:([^/?#]*)@)?([^?]*)")
#: Digits, small and capital letters in one string; no look ahead leaves it, so long texts take linear time.
RANDOM = re.compile(r"(?<![\w+/-])(?=[\w+/-]*[0-9])(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])[\w+/-]{20,}", re.ASCII)

#: All kinds, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "random", "password", "endpoint")
SPANS = "array<struct<kind string, start int, end int>>"

Span = tuple[int, int, str]


def plain_secrets(text: str, lower: str) -> Iterator[Span]:
    """Secrets that count by themselves. The tests of ``lower`` spare most texts the slow searches."""
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        for found in ASSIGNED.finditer(text):
            if len(found[2]) >= 6:
                yield *found.span(), "assign"
    if "AKIA" in text:
        for found in ACCESS_KEY.finditer(text):
            if len(found[0]) >= 20:
                yield *found.span(), "access"
    for found in HEXADECIMAL.finditer(text):
        yield *found.span(), "hex"


def near(spans: list[Span], others: list[Span], reach: int) -> list[Span]:
    """Those of ``spans`` that lie within ``reach`` characters of one of ``others``."""
    others = sorted(others)
    starts = [start for start, _, _ in others]
    farthest = list(accumulate((end for _, end, _ in others), max))
    found = []
    for span in spans:
        before = bisect_right(starts, span[1] + reach)
        if before and farthest[before - 1] >= span[0] - reach:
            found.append(span)
    return found


def address_parts(text: str, start: int, end: int) -> tuple[list[Span], Span]:
    """User and password of an address, where it has a password, and the span of its host and path."""
    place = PLACE.match(text, text.index("://", start) + 3, end)
    user, _, password = (place[1] or "").partition(":")
    login = []
    if password:
        middle = place.start(1) + len(user)
        login = [(middle + 1, place.end(1), "password")]
        if user:
            login.append((place.start(1), middle, "identifier"))
    return login, (*place.span(2), "endpoint")


def secret_spans(text: str, reach: int = REACH) -> list[Span]:
    """All secrets of a text as (start, end, kind), by start and then by kind."""
    lower = text.lower()
    found = list(plain_secrets(text, lower))
    names = ([(*m.span(), "identifier") for m in IDENTIFIER.finditer(text)]
             if any(word in lower for word in ("user", "login", "account", "client", "access")) else [])
    endpoints = [(*m.span(), "endpoint") for m in ENDPOINT.finditer(text)] if "://" in text else []
    parts = [address_parts(text, start, end) for start, end, _ in endpoints]
    logins = [span for login, _ in parts for span in login]
    names += [span for span in logins if span[2] == "identifier"]
    identifiers = names + [span for span in found if span[2] == "access"]
    found += [span for span in logins if span[2] == "password"]
    keys = [span for span in found if span[2] != "access"]
    if identifiers or endpoints:  # a bare string is a key only beside a name or an address
        bare = [(*m.span(), "random") for m in RANDOM.finditer(text)]
        known = set(near(bare, found + logins, -1))  # those that overlap a plain secret or a login
        bare = [span for span in bare if span not in known]
        placed = set(near(bare, [place for _, place in parts], -1))  # host and path of an address are no key to it
        beside = set(near(bare, identifiers, reach)) | set(near(bare, endpoints, reach)) - placed
        bare = [span for span in bare if span in beside]
        keys += bare
        found += bare
    if keys:
        found += near(names, keys, reach) + near(endpoints, keys, reach)
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def found_secrets(text: Column, reach: int = REACH) -> Column:
    """The spans of all secrets in a text: kind, first character and the one after the last, from 0."""

    @F.arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(t.as_py(), reach)]
                            for t in texts], kind)

    return find(F.coalesce(text, F.lit("")))


def without_secrets(text: Column, reach: int = REACH, mask: str = "<secret>") -> Column:
    """The text with every secret replaced by ``mask``; overlapping secrets become one."""

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([masked(t.as_py(), reach, mask) if t.is_valid else None for t in texts], pa.string())

    return clean(text)


def masked(text: str, reach: int, mask: str) -> str:
    parts, after = [], 0
    for start, end, _ in secret_spans(text, reach):
        if start >= after:
            parts += [text[after:start], mask]
        after = max(after, end)
    return "".join(parts) + text[after:]


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and place of the secrets in every document; a null text has none.

    Places are written ``kind:start:end``, joined by commas.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", found_secrets(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return docs.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                       count("hex").alias("n_hex"),
                       F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
                       listed("found").alias("spans"))
