"""Removing passages that already occur in an earlier document.

A passage is removed when each of its words lies in a window of consecutive words that also
starts in a document with a smaller id. Comparing every window of a corpus would move far more
data than the corpus itself, so the search narrows down in three steps:

1. Every window names one short phrase inside it (the least in a fixed order), so equal windows
   name equal phrases. Phrases named by a single text cannot belong to a repeated window.
2. Every text learns which of the phrases it names recur, and keeps the windows that name them.
3. Only those windows are compared across documents.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.texts import blocks_of, distinct, hash_block, lists, owners, windows

_PHRASE = 4
_ORDER = 0x9E3779B97F4A7C15


def _phrases(codes: np.ndarray) -> np.ndarray:
    """Every four neighbouring word codes packed in one number, spread so that its order is
    unrelated to the words."""
    n = max(len(codes) - _PHRASE + 1, 0)
    packed = np.zeros(n, np.uint64)
    for j in range(_PHRASE):
        packed = packed << np.uint64(16) | codes[j:j + n]
    return packed * np.uint64(_ORDER)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:len(values) - step], values[step:])
        done += step
    return values


class _Block:
    """A run of texts with its words, phrases and windows that lie within one text."""

    def __init__(self, texts: list[bytes], window: int):
        self.hashes, self.bounds = hash_block(texts)
        self.codes = self.hashes >> np.uint64(48)
        owner = owners(self.bounds)
        n = max(len(owner) - window + 1, 0)
        self.at = np.flatnonzero(owner[:n] == owner[len(owner) - n:])
        self.owner = owner[self.at]
        self.phrases = _phrases(self.codes)
        self.width = window - _PHRASE + 1
        named = _least(self.phrases, self.width)[self.at] if n else np.zeros(0, np.uint64)
        # Only candidates are looked for by phrase: 48 bits tell enough apart and move less.
        self.named = named >> np.uint64(16)

    def rows(self, values: np.ndarray, owner: np.ndarray) -> list[np.ndarray]:
        """Distinct values of each text."""
        values, cuts = distinct(values, np.searchsorted(owner, np.arange(len(self.bounds))))
        return [values[a:b] for a, b in zip(cuts, cuts[1:])]


def _as_lists(rows: list[np.ndarray]) -> pa.Array:
    bounds = np.cumsum([0] + [len(r) for r in rows])
    values = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return lists(values.view(np.int64), bounds)


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the
    SHA-256 of the words left, joined by single spaces.

    Windows of ``window`` words (five at least) are judged on the texts as given. The first copy
    of a passage, by ``doc_id``, stays. A null text has no words. Of rows with equal text all but
    the one with the smallest id lose every window; a null id counts as later than any other, and
    rows that repeat an id keep what its first row keeps. Windows are compared by 64-bit hashes.
    """

    def name(texts: pa.Array) -> pa.Array:
        found = []
        for block in blocks_of(texts):
            b = _Block(block, window)
            found += b.rows(b.named, b.owner)
        return _as_lists(found)

    def candidates(texts: pa.Array, phrases: pa.Array) -> pa.Array:
        found, done = [], 0
        for block in blocks_of(texts):
            wanted = phrases.slice(done, len(block)).flatten().to_numpy().view(np.uint64)
            done += len(block)
            b = _Block(block, window)
            hit = np.isin(b.named, wanted)
            found += b.rows(windows(b.hashes, window)[b.at[hit]], b.owner[hit])
        return _as_lists(found)

    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        counts, removed, digests, done = [], [], [], 0
        for block in blocks_of(texts):
            hashes, bounds = hash_block(block)
            for i, text in enumerate(block):
                own = hashes[bounds[i]:bounds[i + 1]]
                gone = np.zeros(len(own) + 1, np.int64)
                known = repeated[done + i]
                if known.is_valid and len(known):
                    at = np.flatnonzero(np.isin(windows(own, window),
                                                known.values.to_numpy().view(np.uint64)))
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + window, -1)
                stays = np.cumsum(gone)[:-1] == 0
                words = text.split()
                kept = words if stays.all() else [w for w, s in zip(words, stays.tolist()) if s]
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            done += len(block)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(digests, pa.string())], ["n_words", "n_removed", "kept_sha256"])

    hashes = "array<bigint>"
    keyed = docs.select("doc_id", F.xxhash64("text").alias("same"), "text")
    # One row per distinct text. Its columns stay one struct, so that every use below needs the
    # same shuffle, which then runs once.
    texts = keyed.groupBy("same").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text")).alias("t"))
    named = texts.select("same", F.explode(F.arrow_udf(name, hashes)("t.text")).alias("phrase"))
    recurring = (named.groupBy("phrase").agg(F.min("same").alias("a"), F.max("same").alias("b"))
                 .where("a != b").select("phrase"))
    known = (named.join(recurring, "phrase", "left_semi")
             .groupBy("same").agg(F.collect_list("phrase").alias("phrases")))
    found = (texts.join(known, "same")
             .select("same", "t.doc_id", F.explode(F.arrow_udf(candidates, hashes)(
                 "t.text", "phrases")).alias("window")))
    firsts = (found.groupBy("window")
              .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    repeated = (found.join(firsts, "window")
                .where(F.coalesce(F.col("doc_id") > F.col("first"), F.col("first").isNotNull()))
                .groupBy("same").agg(F.collect_list("window").alias("repeated")))
    done = (texts.join(repeated, "same", "left")
            .select("same", F.col("t.doc_id").alias("leader"), F.arrow_udf(
                cut, "struct<n_words: bigint, n_removed: bigint, kept_sha256: string>")(
                    "t.text", "repeated").alias("r")))
    copy = ~F.col("doc_id").eqNullSafe(F.col("leader")) & (F.col("r.n_words") >= window)
    return keyed.select("doc_id", "same").join(done, "same").select(
        "doc_id", "r.n_words",
        F.when(copy, F.col("r.n_words")).otherwise(F.col("r.n_removed")).alias("n_removed"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.col("r.kept_sha256"))
        .alias("kept_sha256"))
