"""Finding credentials in texts by patterns and by the entropy of character runs.

Patterns catch secrets that announce themselves (``password = ...``, ``AKIA...``, long hex runs).
Other keys only show as runs of characters that are far more varied than words. Each candidate
run is read once with a sliding window; the window's Shannon entropy is kept up to date from the
counts of the one character that enters and the one that leaves. Runs that are known to be
harmless are suppressed by an allow-list.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: Kinds that patterns find, in the order that breaks ties between spans with one start.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy_hex", "entropy_base64")

WINDOW = 20
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
_HEX_ONLY = re.compile(r"[0-9A-Fa-f]+")
#: Least bits per character of a window, by the character class of the run it lies in.
LEAST_BITS = {"entropy_hex": 3.0, "entropy_base64": 3.9}

#: Public formats that look random. They are cut out of a run wherever they stand in it.
FORMATS = (
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUID
    r"sha(?:256|384|512)-[A-Za-z0-9+/]+=*",                    # integrity digest of a web resource
)
#: What is left of a run is harmless if one of these fits the whole of it.
ALLOWED = (
    # Words and numbers, joined as in paths, names and dates; a short word may end in digits.
    r"[_/=+-]*(?:(?:[A-Za-z]+|[0-9]+|[A-Za-z]{1,12}[0-9]{1,4})(?:[_/=+-]+|$))+",
    r"(?i:.*(example|sample|dummy|placeholder).*)",          # documented stand-ins
)

_TERM = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def varied_parts(run: str, least_bits: float) -> list[tuple[int, int]]:
    """The parts of ``run`` covered by windows of at least ``least_bits`` bits a character."""
    counts: dict[str, int] = {}
    total, parts = 0.0, []  # total: the sum of c * log2(c) over the window's character counts
    limit = WINDOW * (math.log2(WINDOW) - least_bits) + 1e-9
    for i, char in enumerate(run):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += _TERM[c + 1] - _TERM[c] if c < WINDOW else 0.0
        if i >= WINDOW:
            gone = run[i - WINDOW]
            c = counts[gone]
            counts[gone] = c - 1
            total += _TERM[c - 1] - _TERM[min(c, WINDOW)]
        if i >= WINDOW - 1 and total <= limit:
            start = i - WINDOW + 1
            if parts and start <= parts[-1][1]:
                parts[-1] = (parts[-1][0], i + 1)
            else:
                parts.append((start, i + 1))
    return parts


def uncovered(start: int, end: int, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """What is left of ``start`` to ``end`` outside ``spans``, which are sorted."""
    for a, _, b in spans:
        if a >= end:
            break
        if start < a:
            yield start, a
        start = max(start, b)
    if start < end:
        yield start, end


def find_in(text: str, formats: re.Pattern, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind, end)`` of one text in code points, ``kind`` indexing ``KINDS``."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGNMENT.finditer(text)
             if m.end(2) - m.start(2) >= 12]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = sorted(spans)
    for m in _CANDIDATE.finditer(text):
        public = [(f.start(), 0, f.end()) for f in formats.finditer(text, *m.span())]
        for start, end in uncovered(*m.span(), public):
            run = text[start:end]
            if len(run) < WINDOW or allowed.fullmatch(run):
                continue
            kind = "entropy_hex" if _HEX_ONLY.fullmatch(run) else "entropy_base64"
            for a, b in varied_parts(run, LEAST_BITS[kind]):
                spans += [(s, KINDS.index(kind), e)
                          for s, e in uncovered(a + start, b + start, known)]
    return sorted(spans)


def secret_spans(text: Column | str, allowed: tuple[str, ...] = ALLOWED,
                 formats: tuple[str, ...] = FORMATS) -> Column:
    """The secrets of a text column: ``array<struct<kind, start, end>>``, ordered by start.

    Offsets count code points, the end is exclusive. Spans of one pattern kind never overlap;
    entropy spans hold only what no pattern matched. A null or empty text has none. Whatever has
    one of the ``formats`` is cut out of a candidate run, and each part left is suppressed when an
    ``allowed`` pattern fits the whole of it.
    """
    suppressed = "|".join(f"(?:{p})" for p in allowed) or r"(?!)"
    public = rf"(?<![A-Za-z0-9])(?:{'|'.join(formats) or '(?!)'})(?![A-Za-z0-9])"

    def scan(texts: pa.Array) -> pa.Array:
        patterns = re.compile(public), re.compile(suppressed)
        out = [[{"kind": KINDS[k], "start": a, "end": b}
                for a, k, b in find_in(t.as_py() or "", *patterns)] for t in texts]
        return pa.array(out, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(scan, "array<struct<kind: string, start: int, end: int>>")(text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and its ``spans``. Repeated rows stay repeated."""
    return docs.select("doc_id", secret_spans("text").alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping spans become one.

    All rows and columns stay. A text without secrets, null included, is unchanged.
    """
    found = docs.select(F.struct("*").alias("doc"), secret_spans("text").alias("spans"))

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        return F.struct(
            F.when(fresh, F.concat(state["text"], F.substring(
                F.col("doc.text"), state["at"] + 1, span["start"] - state["at"]), F.lit(mask)))
            .otherwise(state["text"]).alias("text"),
            F.greatest(state["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    masked = F.aggregate("spans", start, cut, lambda s: F.concat(
        s["text"], F.substring(F.col("doc.text"), s["at"] + 1, F.lit(2**31 - 1))))
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("doc.text"))
    return found.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`")
                          for c in docs.columns])
