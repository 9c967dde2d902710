"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut the bytes of a text. Where a token of each ends at the same byte, a group
closes, and all tokens of a group are linked with each other. A stretch of bytes gives a fragment:
its tokens in order, each with a mark if it closes a group. The tokens up to the first mark are
the fragment's open prefix, those after the last one its open suffix. Joining two fragments end to
end completes the group between them, whatever the order of joining, so a very long text is cut
into chunks that different tasks tokenize, and its fragments are joined level by level.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.texts import lists, stored

# How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
CHUNK_CHARS = 1 << 16
_BLOCK_SIZE = 1 << 21
_FAN_IN = 16
_CUT = re.compile(r"(?<=\S) (?=\S)")
FRAGMENT = ("a array<int>, a_closes array<boolean>, b array<int>, b_closes array<boolean>")
MEASURES = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
            "pairs array<bigint>, times array<bigint>, block bigint")


class TokenizerPair:
    """A byte-level BPE vocabulary (A) and a SentencePiece model (B) with the bytes of each token.

    A text is read with a space in front: A gets it written out, B adds it by itself.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as file:
            vocabulary = json.load(file)
        special = {t["id"] for t in vocabulary["added_tokens"]}
        # Byte-level files write printable bytes as themselves and the others from U+0100 on.
        shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        names = sorted(vocabulary["model"]["vocab"].items(), key=lambda item: item[1])
        self.a_bytes = [b"" if i in special else bytes(byte_of[c] for c in name)
                        for name, i in names]
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            token: i for i, token in enumerate(self.a_bytes) if i not in special})
        self.b = sentencepiece.SentencePieceProcessor(
            model_file=os.path.join(folder, PIECE_FILE))
        pieces = range(len(self.b))
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else b"" if self.b.is_control(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        self.a_length, self.b_length = (np.fromiter(map(len, t), np.int64)
                                        for t in (self.a_bytes, self.b_bytes))
        self.a_table, self.b_table = (pa.array(t, pa.large_binary())
                                      for t in (self.a_bytes, self.b_bytes))
        # Every id as written in a list of groups, with the mark that follows it.
        self.written = pa.array([f"{i}{mark}" for size, marks in
                                 ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;"))
                                 for mark in marks for i in range(size)], pa.large_string())


@cache
def tokenizers(folder: str) -> TokenizerPair:
    return TokenizerPair(folder)


def closing(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of A and of B close a group, from the bytes at which the tokens end."""
    length = max([0, *a_ends[-1:], *b_ends[-1:]])
    in_a, in_b = np.zeros(length + 1, bool), np.zeros(length + 1, bool)
    in_a[a_ends] = in_b[b_ends] = True
    return in_b[a_ends], in_a[b_ends]


def _tokenize(texts: list[str], pair: TokenizerPair) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Token ids of A and B per text; none where a text is empty or the tokens lose bytes."""
    spaced = [" " + t for t in texts]
    a = [pair.a.encode_to_numpy(t) for t in spaced]
    b = [np.array(ids, np.int32) for ids in pair.b.encode(texts, num_threads=1)]
    whole = "".join(spaced).encode()
    for ids, table in ((a, pair.a_table), (b, pair.b_table)):
        if _joined(np.concatenate(ids), table) != whole:
            for i, text in enumerate(spaced):
                if _joined(ids[i], table) != text.encode():
                    a[i], b[i] = a[i][:0], b[i][:0]
    for i, text in enumerate(texts):
        if not text:
            a[i], b[i] = a[i][:0], b[i][:0]
    return a, b


def _joined(ids: np.ndarray, table: pa.Array) -> bytes:
    data = table.take(pa.array(ids.astype(np.int64))).buffers()[2]
    return data.to_pybytes() if data else b""


def _blocks(batches: Iterator[pa.RecordBatch], column: str, length) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches of about two million bytes or tokens. A longer row has its own."""
    for batch in batches:
        sizes = pc.fill_null(length(batch[column]), 0).to_numpy(zero_copy_only=False)
        first, size = 0, 0
        for i, n in enumerate(sizes.tolist()):
            if i > first and size + n > _BLOCK_SIZE:
                yield batch.slice(first, i - first)
                first, size = i, 0
            size += n
        if first < len(sizes):
            yield batch.slice(first)


def _fragments(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One fragment per row in place of its text. Null stands for a text whose tokens lose bytes."""
    pair = tokenizers(folder)
    for batch in _blocks(batches, "text", pc.binary_length):
        texts = pc.fill_null(batch["text"], "").to_pylist()
        a_ids, b_ids = _tokenize(texts, pair)
        a, b = np.concatenate(a_ids), np.concatenate(b_ids)
        a_closes, b_closes = closing(np.cumsum(pair.a_length[a]), np.cumsum(pair.b_length[b]))
        lost = pa.array([bool(t) and not len(i) for t, i in zip(texts, a_ids)], pa.bool_())
        columns = []
        for ids, values in ((a_ids, a.astype(np.int32)), (a_ids, a_closes),
                            (b_ids, b.astype(np.int32)), (b_ids, b_closes)):
            bounds = np.cumsum([0] + [len(i) for i in ids])
            columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                                    pa.array(values), mask=lost))
        kept = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, *columns], [*kept.schema.names, "a", "a_closes", "b", "b_closes"])


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and how many each row has."""
    counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), counts.astype(np.int64)


def _per_group(ids: np.ndarray, group: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Distinct (group, id) in order, how often each occurs, and the number of them per group."""
    keys, times = np.unique(group * size + ids, return_counts=True)
    owner = keys // size
    return owner, keys % size, times, np.bincount(owner, minlength=group[-1] + 1)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, of which run ``i`` has ``counts[i]``."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _measure(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups, links and counts of whole documents in place of their fragments."""
    pair = tokenizers(folder)
    size_a, size_b = len(pair.a_bytes), len(pair.b_bytes)
    block = TaskContext.get().partitionId() << 32
    for batch in _blocks(batches, "a", pc.list_value_length):
        a, n_a = _flat(batch["a"])
        b, n_b = _flat(batch["b"])
        a_closes, b_closes = _flat(batch["a_closes"])[0], _flat(batch["b_closes"])[0]
        a_closes, b_closes = a_closes.astype(bool), b_closes.astype(bool)
        n_groups = _sums(a_closes, n_a)
        n_links = np.zeros(batch.num_rows, np.int64)
        groups, keys, bounds = [""] * batch.num_rows, np.zeros(0, np.int64), np.zeros(
            batch.num_rows + 1, np.int64)
        times = keys
        if len(a):
            a_group, b_group = np.cumsum(a_closes) - a_closes, np.cumsum(b_closes) - b_closes
            a_size, b_size = np.bincount(a_group), np.bincount(b_group)
            n_links = _sums(a_size * b_size, n_groups)
            order = np.empty(len(a) + len(b), np.int64)
            order[np.arange(len(a)) + (np.cumsum(b_size) - b_size)[a_group]] = (
                a + a_closes * size_a)
            order[np.arange(len(b)) + np.cumsum(a_size)[b_group]] = (
                b + b_closes * size_b + 2 * size_a)
            written = pair.written.take(pa.array(order))
            starts = np.frombuffer(written.buffers()[1], np.int64)[
                np.concatenate([[0], np.cumsum(n_a + n_b)])]
            text = memoryview(written.buffers()[2])
            groups = [str(text[s:e - 1], "ascii") if e > s else ""
                      for s, e in zip(starts[:-1].tolist(), starts[1:].tolist())]
            keys, times, bounds = _links(
                _per_group(a.astype(np.int64), a_group, size_a),
                _per_group(b.astype(np.int64), b_group, size_b),
                np.repeat(np.arange(batch.num_rows), n_groups), size_a, size_b, batch.num_rows)
        kept = batch.drop_columns(["a", "a_closes", "b", "b_closes"])
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, *[pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups, n_links)],
             pa.array(groups, pa.string()), lists(keys, bounds), lists(times, bounds),
             pa.array(np.full(batch.num_rows, block), pa.int64())],
            [*kept.schema.names, "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times",
             "block"])
        block += 1


def _links(a_side: tuple, b_side: tuple, row_of: np.ndarray, size_a: int, size_b: int,
           rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct linked pairs of each row, how many links each has, and the rows' bounds."""
    a_group, a, a_times, _ = a_side
    _, b, b_times, b_count = b_side
    partners = b_count[a_group]
    left = np.repeat(np.arange(len(a)), partners)
    ahead = np.cumsum(partners) - partners
    right = np.arange(len(left)) - ahead[left] + (np.cumsum(b_count) - b_count)[a_group[left]]
    key = (row_of[a_group[left]] * size_a + a[left]) * size_b + b[right]
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    times = np.add.reduceat((a_times[left] * b_times[right])[order], first)
    key = key[first]
    bounds = np.searchsorted(key, np.arange(rows + 1) * size_a * size_b)
    return key % (size_a * size_b), times, bounds


def _cut(batches: Iterator[pa.RecordBatch], chunk_chars: int) -> Iterator[pa.RecordBatch]:
    """Texts as numbered chunks, cut at single spaces, where both tokenizers end a token. The
    space itself is left out, as every chunk is read with a space in front."""
    for batch in batches:
        for i, text in enumerate(batch["text"].to_pylist()):
            parts, start = [], 0
            while start <= len(text):
                found = _CUT.search(text, start + chunk_chars)
                stop = found.start() if found else len(text)
                parts.append(text[start:stop])
                start = stop + 1
            kept = batch.slice(i, 1).drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*[pa.concat_arrays([c] * len(parts)) for c in kept.columns],
                 pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.string())],
                [*kept.schema.names, "part", "text"])


def join_fragments(fragments: DataFrame, key: str, fan_in: int = _FAN_IN) -> DataFrame:
    """One fragment per ``key`` from those of its numbered parts, joined ``fan_in`` at a time.

    A key with a null fragment gets a null one.
    """
    fields = ["a", "a_closes", "b", "b_closes"]
    parts = fragments.agg(F.max("part")).first()[0] or 0
    while True:
        gathered = fragments.groupBy(key, F.expr(f"part div {fan_in}").alias("part")).agg(
            F.sort_array(F.collect_list(F.struct("part", *fields))).alias("own"))
        fragments = gathered.select(key, "part", *[F.flatten(f"own.{f}").alias(f) for f in fields])
        parts //= fan_in
        if not parts:
            return fragments.drop("part")


def align_texts(docs: DataFrame, folder: str | None = None,
                chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Both tokenizations of every text and how they cover each other.

    Per row of ``docs``: ``doc_id``; ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``;
    ``groups`` (token ids in order, such as ``a1,a2|b1;a3|b2,b3``); ``pairs`` (the distinct linked
    id pairs, as A id times B's vocabulary size plus B id) and ``times`` (links of each). ``block``
    names the rows that were worked on together. Texts that are null or empty, or whose bytes one
    tokenizer does not keep, have no tokens. Repeated rows stay repeated. ``folder`` holds the two
    tokenizer files and defaults to ``TOKENIZER_DIR``.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    rows = docs.select("doc_id", "text")
    is_long = F.coalesce(F.char_length("text") > chunk_chars, F.lit(False))
    short = rows.where(~is_long).mapInArrow(
        lambda b: _measure(folder, _fragments(folder, b)), f"doc_id {_id_type(docs)}, {MEASURES}")
    numbered = rows.where(is_long).withColumn("row", F.monotonically_increasing_id())
    chunks = stored(numbered.mapInArrow(
        lambda b: _cut(b, chunk_chars),
        f"doc_id {_id_type(docs)}, row bigint, part bigint, text string"), "text-chunks")
    pieces = chunks.select("row", "part", "text").repartition("row", "part").mapInArrow(
        lambda b: _fragments(folder, b), f"row bigint, part bigint, {FRAGMENT}")
    joined = join_fragments(stored(pieces, "fragments"), "row")
    long = (chunks.where("part = 0").select("row", "doc_id").join(joined, "row").drop("row")
            .mapInArrow(lambda b: _measure(folder, b), f"doc_id {_id_type(docs)}, {MEASURES}"))
    return short.unionByName(long)


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def score_links(aligned: DataFrame, folder: str | None = None) -> DataFrame:
    """How usual the links of each row are in the corpus.

    ``aligned`` comes from :func:`align_texts`; its other columns stay, ``pairs``, ``times`` and
    ``block`` go. A pair's count is the number of rows that hold it linked. ``n_best`` counts the
    links whose pair is the most frequent one of its A id (ties included), ``count_sum`` adds up
    the counts over all links. Counts are looked up once per block of rows, not per row.
    """
    size_b = len(tokenizers(folder or os.environ["TOKENIZER_DIR"]).b_bytes)
    aligned = stored(aligned, "alignments")
    asked = stored(aligned.select("block", F.explode("pairs").alias("pair"))
                   .groupBy("block", "pair").agg(F.count(F.lit(1)).alias("n")), "asked-pairs")
    counts = asked.groupBy("pair").agg(F.sum("n").alias("n")).withColumn(
        "a", F.expr(f"pair div {size_b}"))
    top = counts.groupBy("a").agg(F.max("n").alias("top"))
    known = counts.join(top, "a").select("pair", "n", (F.col("n") == F.col("top")).alias("best"))
    answers = asked.select("block", "pair").join(known, "pair")
    kept = [c for c in aligned.columns if c not in ("pairs", "times", "block")]

    def add_up(rows: pa.Table, found: pa.Table) -> pa.Table:
        pairs, n = _flat(rows["pairs"].combine_chunks())
        times = _flat(rows["times"].combine_chunks())[0]
        names = found["pair"].to_numpy()
        order = np.argsort(names)
        at = order[np.searchsorted(names, pairs, sorter=order)] if len(pairs) else pairs
        sums = [_sums(times * found[c].to_numpy().astype(np.int64)[at], n) for c in ("best", "n")]
        return pa.table([*[rows[c] for c in kept], *[pa.array(s, pa.int64()) for s in sums]],
                        [*kept, "n_best", "count_sum"])

    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    return aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add_up, f"{schema}, n_best bigint, count_sum bigint")
