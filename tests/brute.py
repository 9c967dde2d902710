"""Plain-Python statements of the text rules, used as brute-force checks of the Spark jobs."""

from __future__ import annotations

import csv
import io
import re

NA = {"", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
      "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}


def records(text: str, sep: str) -> list[list[str]]:
    return [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=sep) if r]


def detect(content: bytes):
    for enc in ("utf-8", "utf-16", "utf-8-sig", "latin-1"):
        try:
            text = content.decode(enc)
        except UnicodeDecodeError:
            continue
        if text.startswith("\ufeff"):
            text = text[1:]
        for sep in (",", "\t"):
            recs = records(text, sep)
            if recs and len(recs[0]) > 1:
                return enc, sep, recs
    return None, None, None


def kept_rows(recs):
    header = recs[0]
    out = []
    for r in recs[1:]:
        if len(r) > len(header):
            continue
        padded = r + [None] * (len(header) - len(r))
        out.append([None if f in NA else f for f in padded])
    return header, out


def outcome(status, body, after_cutoff):
    if after_cutoff:
        return "not_run"
    if status is None or status != 200:
        return "failed"
    if body is not None and "<html" in body[:20].lower():
        return "login"
    if body is None or re.fullmatch(r"[\r\n]*", body):
        return "skipped"
    recs = records(body, ",")
    if recs and any(len(r) > len(recs[0]) for r in recs[1:]):
        return "failed"
    return "success"


NAME_ANCHOR = re.compile(r'<a class="FIText" title="(.*?)">')


def names_of_page(html: str) -> list[str]:
    return [m.replace("&amp;", "&").strip() for m in NAME_ANCHOR.findall(html)]
