"""Scoring documents by how much more a target model expects them than a background model.

Two word n-gram models with one vocabulary and one smoothing are counted: one over the documents
known to be good, one over the whole corpus. The difference of their losses per word is low for
texts that resemble the good ones, whatever their length or subject.

Every word and every pair of neighbours is counted exactly, so the models grow with the corpus and
no machine holds them whole. Texts are handled in blocks. A block states how often it has each of
its words and pairs; the statements are dealt by hash into buckets, a bucket adds them up, and
every block gets back what the others have of its own words and pairs, mostly nothing. A frequent
pair is thus moved once for each block, not once for each document. A bucket covers a range of
hashes that holds about as many keys as one block, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise.llm.texts import blocks_of, hash_block, mix, owners, stored

_BLOCK_BYTES = 8 << 20
_KEY_BITS = 56
_PAIR_STEP = np.uint64(0xD6E8FEB86659FD93)
_PAIR_WEIGHT = 0.6
_ADDED = 0.5


def _pack(values: np.ndarray, width: int = 4) -> bytes:
    """Compressed numbers of ``width`` bytes: their lowest bytes first, then the next ones."""
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(data: bytes, width: int = 4) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").ravel().astype(np.int64)


def _pack_keys(keys: np.ndarray) -> bytes:
    """Hashes as differences, which are small where the hashes are in order."""
    return _pack(np.diff(keys, prepend=np.uint64(0)), 8)


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, 8)).astype(np.uint64)


def _coded(docs: DataFrame) -> DataFrame:
    """One row per block of texts: the ids and word counts of its documents, its distinct words as
    hashes, the most frequent first, and the place of every word of its texts among them."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for block in blocks_of(batch.column(1), _BLOCK_BYTES):
                hashes, bounds = hash_block(block)
                words, places, times = np.unique(hashes, return_inverse=True, return_counts=True)
                order = np.argsort(-times, kind="stable")
                rank = np.empty_like(order)
                rank[order] = np.arange(len(order))
                ids = batch.column(0).slice(at, len(block))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays([0, len(block)], ids),
                     pa.array([np.diff(bounds)], pa.list_(pa.int32())),
                     pa.array([_pack_keys(words[order])]), pa.array([_pack(rank[places])])],
                    ["block", "doc_ids", "lengths", "words", "places"])
                number += 1
                at += len(block)

    schema = T.StructType([
        T.StructField("block", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)),
        T.StructField("lengths", T.ArrayType(T.IntegerType())),
        T.StructField("words", T.BinaryType()), T.StructField("places", T.BinaryType())])
    return stored(docs.select("doc_id", "text").mapInArrow(code, schema), "coded-texts")


class _Block:
    """The words and word pairs of one row of ``_coded``.

    ``keys`` are the hashes of its distinct words, which are odd, then of its distinct pairs, which
    are even; ``order`` sorts them, and bucket ``i`` has those from ``cuts[i]`` to ``cuts[i + 1]``.
    """

    def __init__(self, row: dict, buckets: int):
        words = _unpack_keys(row["words"])
        self.places = _unpack(row["places"])
        self.bounds = np.concatenate([[0], np.cumsum(row["lengths"], dtype=np.int64)])
        self.owner = owners(self.bounds)
        self.n_words = len(words)
        #: Whether a word follows another one of its text; each that does ends a pair.
        self.follows = np.zeros(len(self.places), bool)
        self.follows[1:] = self.owner[1:] == self.owner[:-1]
        ends = np.flatnonzero(self.follows)
        pairs, self.pair = np.unique(self.places[ends - 1] * self.n_words + self.places[ends],
                                     return_inverse=True)
        self.first, second = np.divmod(pairs, max(self.n_words, 1))
        spare = np.uint64(64 - _KEY_BITS)
        self.keys = np.concatenate([
            words >> spare | np.uint64(1),
            mix(words[self.first] * _PAIR_STEP + words[second]) >> spare & ~np.uint64(1)])
        self.order = np.argsort(self.keys)
        edges = [(i << _KEY_BITS) // buckets for i in range(buckets + 1)]
        self.cuts = np.searchsorted(self.keys[self.order], np.array(edges, np.uint64))

        self.chosen = np.zeros(len(row["lengths"]), bool)
        self.chosen[row["good"] or []] = True

    def counts(self, name: str) -> np.ndarray:
        """How often each key occurs in the target's texts, or in all."""
        inside = self.chosen[self.owner] if name == "target" else np.ones(len(self.owner), bool)
        n_pairs = len(self.keys) - self.n_words
        return np.concatenate([
            np.bincount(self.places[inside], minlength=self.n_words),
            np.bincount(self.pair[inside[self.follows]], minlength=n_pairs)])

    def losses(self, counts: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
        """The mean loss per word of each text under the model with these ``counts`` of the keys."""
        words, pairs = counts[:self.n_words], counts[self.n_words:]
        chance = ((words + _ADDED) / (total + _ADDED * vocabulary))[self.places]
        following = pairs / np.maximum(words[self.first], 1)
        chance[self.follows] = ((1 - _PAIR_WEIGHT) * chance[self.follows]
                                + _PAIR_WEIGHT * following[self.pair])
        n = np.diff(self.bounds)
        return np.bincount(self.owner, -np.log(chance), len(n)) / np.maximum(n, 1)


def _elsewhere(coded: DataFrame, buckets: int) -> DataFrame:
    """How often other blocks have every key of a block, in the target and in the whole corpus: one
    row per ``block`` and ``bucket``, in the order of the block's keys. ``words`` adds up to the
    number of distinct words."""

    def state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = _Block(row, buckets)
                keys = block.keys[block.order]
                columns = [block.counts(n)[block.order] for n in ("target", "background")]
                spans = [(b, *block.cuts[b:b + 2]) for b in np.flatnonzero(np.diff(block.cuts))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _, _ in spans], pa.int32()),
                     pa.array([row["block"]] * len(spans), pa.int64()),
                     pa.array([_pack_keys(keys[a:e]) for _, a, e in spans], pa.binary()),
                     *[pa.array([_pack(c[a:e]) for _, a, e in spans], pa.binary())
                       for c in columns]],
                    ["bucket", "block", "keys", "target", "background"])

    def add_up(stated: pa.Table) -> pa.Table:
        keys = [_unpack_keys(k) for k in stated["keys"].to_pylist()]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        known, at = np.unique(np.concatenate(keys), return_inverse=True)
        words = np.zeros(len(keys), np.int64)
        words[0] = np.count_nonzero(known & np.uint64(1))
        sums = []
        for name in ("target", "background"):
            own = np.concatenate([_unpack(c) for c in stated[name].to_pylist()])
            others = np.bincount(at, own).astype(np.int64)[at] - own
            sums.append(pa.array([_pack(c, 8) for c in np.split(others, cuts)], pa.binary()))
        return pa.table([stated["block"], stated["bucket"], pa.array(words), *sums],
                        ["block", "bucket", "words", "target", "background"])

    stated = coded.select("block", "lengths", "words", "places", "good").mapInArrow(
        state, "bucket int, block bigint, keys binary, target binary, background binary")
    return stored(stated.groupBy("bucket").applyInArrow(
        add_up, "block bigint, bucket int, words bigint, target binary, background binary"),
        "counts-elsewhere")


def score_texts(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` and ``score`` per document.

    The background model counts all of ``docs``, the target model those whose ``doc_id`` is in
    ``target``. Losses are mean negative log probabilities per word; ``score`` is target minus
    background, so the lower, the closer to the target. A text without words has null losses and
    score. Repeated rows count and are scored each on their own. Words and pairs are
    told apart by 56-bit hashes.
    """
    coded = _coded(docs)
    listed = coded.select("block", F.posexplode(F.arrays_zip("doc_ids", "lengths"))).select(
        "block", F.col("pos"), F.col("col.doc_ids").alias("doc_id"), F.col("col.lengths").alias("n"))
    good = stored(listed.join(target.select("doc_id").distinct(), "doc_id", "left_semi")
                  .groupBy("block").agg(F.collect_list("pos").alias("good"), F.sum("n").alias("n")),
                  "target-texts")

    totals = [good.agg(F.sum("n")).first()[0] or 0, listed.agg(F.sum("n")).first()[0] or 0]
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), coded.count())
    marked = coded.join(good.select("block", "good"), "block", "left")
    elsewhere = _elsewhere(marked, buckets)
    vocabulary = elsewhere.agg(F.sum("words")).first()[0] or 0

    def score(counted: pa.Table, texts: pa.Table) -> pa.Table:
        row = texts.select(["lengths", "words", "places", "good"]).to_pylist()[0]
        block = _Block(row, buckets)
        counted = counted.sort_by("bucket")
        n = np.array(row["lengths"], np.int64)
        losses = []
        for name, total in zip(("target", "background"), totals):
            counts = block.counts(name)
            counts[block.order] += np.concatenate(
                [counts[:0], *[_unpack(c, 8) for c in counted[name].to_pylist()]])
            losses.append(block.losses(counts, total, vocabulary))
        return pa.table(
            [texts["doc_ids"].combine_chunks().flatten(), pa.array(n),
             *[pa.array(x, mask=n == 0) for x in (*losses, losses[0] - losses[1])]],
            ["doc_id", "n_words", "target_loss", "background_loss", "score"])

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("n_words", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in ("target_loss", "background_loss", "score")]])
    return (elsewhere.drop("words").groupBy("block")
            .cogroup(marked.groupBy("block")).applyInArrow(score, schema))
