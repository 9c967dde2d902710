"""Shared handling of document texts: loading, storing intermediate tables, hashing words.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. In UTF-8 none of those bytes occurs inside another character, so words are
found on the encoded bytes and every other white-space character belongs to a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gradewise.session import fresh_dir
from gradewise.sources.tables import table_path

_BLOCK_BYTES = 1 << 20
_SEPARATOR = re.compile(rb"[\t-\r ]")
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(b"\t\n\v\f\r ")] = False
_BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared work root and read back.

    Cuts the lineage: what follows rereads files that survive the loss of an executor.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(kind: str, factor: int, n: int) -> np.ndarray:
    have = _powers.get(kind)
    if have is None or len(have) < n:
        have = np.full(max(n, _BLOCK_BYTES + 4096), factor, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 2 * _BLOCK_BYTES:
            _powers[kind] = have
    return have[:n]


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash and the byte offset of every word in ``data``.

    A word's hash is a polynomial in its bytes, read off one running sum over the block. Blocks
    end at separators, so memory does not grow with the length of a text.
    """
    hashes, starts, at = [], [], 0
    while at < len(data):
        stop = at + _BLOCK_BYTES
        if stop < len(data):
            found = _SEPARATOR.search(data, stop)
            stop = found.start() if found else len(data)
        part = np.frombuffer(data, np.uint8, min(stop, len(data)) - at, at)
        edges = np.flatnonzero(np.diff(_IN_WORD[part], prepend=False, append=False))
        start, end = edges[::2], edges[1::2]
        running = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _power("up", _STEP, len(part)), out=running[1:])
        down = _power("down", pow(_STEP, -1, 2**64), len(part) + 1)
        hashes.append(mix((running[end] - running[start]) * down[start]))
        starts.append(start + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def blocks_of(texts: pa.Array, block_bytes: int = 4 * _BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The UTF-8 bytes of the texts in runs of a few megabytes; a null text is empty."""
    block, size = [], 0
    for text in texts.cast(pa.large_binary()):
        value = text.as_py() or b""
        if block and size + len(value) > block_bytes:
            yield block
            block, size = [], 0
        block.append(value)
        size += len(value)
    if block:
        yield block


def hash_block(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a run of texts, and each text's first word: text ``i`` has the words
    ``bounds[i]`` to ``bounds[i + 1]``."""
    hashes, starts = hash_words(b"\n".join(block))
    offsets = np.cumsum([0] + [len(b) + 1 for b in block])
    return hashes, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every ``k`` consecutive words, the first starting at word 0."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, k):
        out *= np.uint64(_STEP)
        out += hashes[j:j + n]
    return mix(out)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each word of a block, the index of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text in ascending order, and their bounds. Text ``i`` has the
    values from ``bounds[i]`` to ``bounds[i + 1]``; they are sorted in place."""
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    before = np.concatenate([[0], np.cumsum(new)])
    return values[new], before[bounds]


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """A list array: row ``i`` holds ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))
