"""Finding secrets in texts, also those whose parts give nothing away by themselves.

Some strings are reported wherever they stand: values assigned to names such as
password or token, cloud access keys, and long hexadecimal strings.  Account names,
random-looking tokens and addresses of services are everywhere in clean text; they are
weak candidates.  An interval join within each text pairs every weak candidate with the
parts that would complete a credential, and only those with company are reported:

* an identifier needs a secret (an assigned value or a token) in its scope,
* a token needs an identifier,
* an endpoint needs both.

The scope of a candidate reaches a fixed number of characters to either side, but not
beyond an empty line.  Spans count characters from 0 and exclude their end.  A null or
empty text has no spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.storage import documents

SCOPE_CHARS = 300
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "identifier", "secret", "endpoint")

_SECRET_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_IDENTIFIER = re.compile(r"""(?<![A-Za-z0-9])(?:user(?:_?name)?|login|account(?:_?id)?|client_?id|(?:access_)?key_?id)"""
                         r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]{3,}""", re.I | re.A)
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
_MIXED = [re.compile(kind) for kind in ("[a-z]", "[A-Z]", "[0-9]")]
_ENDPOINT = re.compile(r"""(?<![A-Za-z])(?:https?|ftp|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+"""
                       r"""|(?<![A-Za-z0-9])(?:host(?:name)?|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:-]{4,}""", re.I | re.A)
_EMPTY_LINE = re.compile(r"\n[ \t\r]*\n")


class Span(NamedTuple):
    start: int
    kind: int  # place in KINDS
    end: int


class Intervals:
    """Spans that don't overlap each other, for asking whether any meets an interval."""

    def __init__(self, spans: Iterable[Span]):
        spans = sorted(spans)
        self._starts, self._ends = [s.start for s in spans], [s.end for s in spans]

    def meet(self, start: int, end: int) -> bool:
        at = bisect_right(self._ends, start)
        return at < len(self._starts) and self._starts[at] < end


def base_spans(text: str) -> list[Span]:
    """What is reported without company: of each kind, leftmost matches that don't overlap."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _SECRET_NAMES):
        found += [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def linked_spans(text: str, base: list[Span], reach: int = SCOPE_CHARS) -> list[Span]:
    """The weak candidates whose complementary parts stand in their scope."""
    reported = sorted(base)
    # Kinds of base spans may overlap (a hexadecimal password), so each is asked by itself.
    taken = [Intervals(s for s in reported if s.kind == kind) for kind in range(len(BASE_KINDS))]

    def find(pattern: re.Pattern, kind: int) -> list[Span]:
        spans = [Span(m.start(), kind, m.end()) for m in pattern.finditer(text)]
        return [s for s in spans if not any(t.meet(s.start, s.end) for t in taken)]

    names = find(_IDENTIFIER, 3)
    identifiers = Intervals(names + [s for s in base if s.kind == 1])
    if not names and not any(s.kind == 1 for s in base):
        return []  # every credential has an identifier
    endpoints = find(_ENDPOINT, 5)
    taken += [Intervals(names), Intervals(endpoints)]
    tokens = [s for s in find(_TOKEN, 4) if all(kind.search(text, s.start, s.end) for kind in _MIXED)]
    secrets = Intervals(tokens + [s for s in base if s.kind == 0])
    gaps = [m.span() for m in _EMPTY_LINE.finditer(text)]
    gap_starts, gap_ends = [g[0] for g in gaps], [g[1] for g in gaps]

    def linked(span: Span) -> bool:
        before, after = bisect_right(gap_ends, span.start), bisect_left(gap_starts, span.end)
        scope = (max(span.start - reach, gap_ends[before - 1] if before else 0),
                 min(span.end + reach, gap_starts[after] if after < len(gaps) else len(text)))
        needed = {3: [secrets], 4: [identifiers], 5: [identifiers, secrets]}[span.kind]
        return all(parts.meet(*scope) for parts in needed)

    return list(filter(linked, names + tokens + endpoints))


def credential_spans(text: Column, reach: int = SCOPE_CHARS) -> Column:
    """All spans of a text column: array<struct<kind, start, end>>, by start, then in the order of KINDS."""
    @F.pandas_udf("kind array<string>, start array<int>, end array<int>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts.fillna(""):
            base = base_spans(text)
            spans = sorted(base + linked_spans(text, base, reach))
            rows.append(([KINDS[s.kind] for s in spans], [s.start for s in spans], [s.end for s in spans]))
        return pd.DataFrame(rows, columns=["kind", "start", "end"])

    found = scan(text)
    return F.arrays_zip(found["kind"], found["start"], found["end"]).cast("array<struct<kind: string, start: int, end: int>>")


def document_credentials(docs: DataFrame, reach: int = SCOPE_CHARS) -> DataFrame:
    """One row per document: doc_id and its spans."""
    return docs.select("doc_id", credential_spans(docs["text"], reach).alias("spans"))


def credential_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many base spans of each kind, their digest, and all spans as text."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return document_credentials(docs).select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    return credential_report(documents(spark, folder))
