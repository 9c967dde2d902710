"""Quality rules whose thresholds follow each language and source.

Fixed cut-offs misjudge corpora: a share of symbols that is junk in prose is ordinary in tables.
Here the documents of each (language, source) say themselves what is ordinary. Quantile sketches
summarise every measure per group: counts of its values in steps of one percent, which merge by
addition and come out alike however the rows are spread. The fewer documents a group has, the more
its language counts for it, and so on up to the whole corpus. A document is rejected when a measure
lies far outside its group's middle half.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewise.llm.texts import blocks_of, hash_block, owners, stored, windows

SYMBOLS = b"#*$%&|<>"
_WINDOW = 5
_STEP = math.log(1.01)  # a sketch tells values apart that differ by more than one percent
_LEAST_VALUE = 1e-3     # and by more than one percent of this

#: Measure: (numerator, denominator, least distance from the middle half that counts as far).
#: The least distance keeps groups in which nearly every document has the same value from
#: rejecting the slightest difference.
RATES = {
    "symbol_rate": ("n_symbols", "n_words", 0.15),
    "repeat_rate": ("n_repeat_words", "n_words", 0.15),
    "dup_line_rate": ("n_dup_lines", "n_lines", 0.25),
    "word_length": ("word_chars", "n_words", 3.0),
}

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _measure_block(block: list[bytes]) -> np.ndarray:
    hashes, bounds = hash_block(block)
    owner = owners(bounds)
    repeated = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) >= _WINDOW:
        n = len(hashes) - _WINDOW + 1
        inside = owner[:n] == owner[_WINDOW - 1:]
        at = np.flatnonzero(inside)
        # The same window in another text is no repeat: the text is part of the key.
        key = windows(hashes, _WINDOW)[at] + owner[at].astype(np.uint64) * np.uint64(2**40 + 15)
        _, which, times = np.unique(key, return_inverse=True, return_counts=True)
        at = at[times[which] > 1]
        np.add.at(repeated, at, 1)
        np.add.at(repeated, at + _WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(repeated)[:-1] > 0)])
    rows = []
    for i, text in enumerate(block):
        lines = [x for x in text.split(b"\n") if x.strip()]
        solid = text.translate(None, b"\t\n\v\f\r ")
        rows.append((bounds[i + 1] - bounds[i], len(solid.decode("utf-8", "replace")),
                     len(text) - len(text.translate(None, SYMBOLS)), len(lines),
                     len(lines) - len(set(lines)), covered[bounds[i + 1]] - covered[bounds[i]]))
    return np.array(rows, np.int64)


def measures(texts: pa.Array) -> pa.Array:
    """Counts of one text: words, code points in words, symbols, lines with a word, such lines
    equal to an earlier one, and words inside five-word windows that occur twice or more."""
    table = np.concatenate([np.zeros((0, len(_COUNTS)), np.int64),
                            *(_measure_block(b) for b in blocks_of(texts))])
    return pa.StructArray.from_arrays([pa.array(c) for c in table.T], list(_COUNTS))


def _quartiles(sketches: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per group of ``keys``: its number of documents and the quartiles of every rate, in columns
    that start with ``name``."""
    group = Window.partitionBy(*keys, "rate")
    placed = (sketches.groupBy(*keys, "rate", "step").agg(F.sum("n").alias("n"))
              .withColumns({"upto": F.sum("n").over(group.orderBy("step")),
                            "total": F.sum("n").over(group)}))

    def quartile(i: int, part: int) -> Column:
        reached = (F.col("rate") == i) & (4 * F.col("upto") >= part * F.col("total"))
        return F.expm1(F.min(F.when(reached, F.col("step"))) * _STEP) * _LEAST_VALUE

    return (placed.groupBy(*keys).agg(
        F.max("total").alias(f"{name}_n"),
        *[quartile(i, part).alias(f"{name}_{rate}_{part}")
          for i, rate in enumerate(RATES) for part in (1, 3)]).where(f"{name}_n > 0"))


def _thresholds(passed: DataFrame, reach: float, half_weight: int) -> DataFrame:
    """The least and the most ordinary value of every rate, per ``lang`` and ``source``."""
    steps = F.array(*[F.round(F.log1p(F.col(r) / _LEAST_VALUE) / _STEP).cast("int")
                      for r in RATES])
    sketches = stored(passed.select("lang", "source", F.posexplode(steps).alias("rate", "step"))
                      .groupBy("lang", "source", "rate", "step").agg(F.count("*").alias("n")),
                      "quality-sketches")
    by_lang = _quartiles(sketches, ["lang"], "lang").withColumnRenamed("lang", "of_lang")
    groups = (_quartiles(sketches, ["lang", "source"], "own")
              .join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
              .join(F.broadcast(_quartiles(sketches, [], "all")), F.lit(True)))  # one row at most

    def blended(rate: str, part: int) -> Column:
        value = F.col(f"all_{rate}_{part}")
        for level in ("lang", "own"):
            n = F.col(f"{level}_n")
            value = (n * F.col(f"{level}_{rate}_{part}") + half_weight * value) / (n + half_weight)
        return value

    fences = []
    for rate, (_, _, least) in RATES.items():
        low, high = blended(rate, 1), blended(rate, 3)
        width = F.greatest(reach * (high - low), F.lit(least))
        fences += [(low - width).alias(f"{rate}_least"), (high + width).alias(f"{rate}_most")]
    return groups.select("of_lang", F.col("source").alias("of_source"), *fences)


def judge_quality(docs: DataFrame, reach: float = 3.0, half_weight: int = 200) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored.
    ``base_failed`` marks texts under ten words or with more than a fifth of their words in
    repeated windows. Of the others, ``kept`` is true when every rate lies within ``reach``
    widths of the middle half of its group, the documents of its (lang, source) that pass the base
    rules. The quartiles of a group with ``half_weight`` documents are halfway between its own and
    those of its language, which lean on the whole corpus in the same way. Null is a value like any
    other. A null or empty text has no words and fails. Repeated rows are judged each on its own.
    The thresholds are null where no document of a group passes the base rules.
    """
    measure = F.arrow_udf(measures, "struct<" + ", ".join(f"{c}: bigint" for c in _COUNTS) + ">")
    measured = stored(
        docs.select("doc_id", "lang", "source", measure("text").alias("m"))
        .select("doc_id", "lang", "source", "m.*"), "quality-measures")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = measured.withColumns(
        {"base_failed": failed} | {rate: F.col(a) / F.greatest(F.col(b), F.lit(1))
                                   for rate, (a, b, _) in RATES.items()})
    thresholds = _thresholds(measured.where(~F.col("base_failed")), reach, half_weight)
    joined = measured.join(thresholds, F.col("lang").eqNullSafe(F.col("of_lang"))
                           & F.col("source").eqNullSafe(F.col("of_source")), "left")
    ordinary = F.lit(True)
    for rate in RATES:
        ordinary &= F.col(rate).between(F.col(f"{rate}_least"), F.col(f"{rate}_most"))
    return (joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(ordinary, F.lit(True)))
            .select("doc_id", *_COUNTS, "base_failed", "kept", *RATES,
                    *[f"{rate}_{side}" for rate in RATES for side in ("least", "most")]))
