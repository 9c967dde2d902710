"""Groups of near duplicates by the Jaccard similarity of their word n-grams.

Documents and n-grams form a sparse matrix; its product with its transpose counts the n-grams
that two documents share. Two similar documents have one of their rarest n-grams in common, so each
n-gram rare enough names a block of the product: the block of the document that owns it, which is
the same one for most n-grams of a group of copies. A block holds whole documents. The task adds up
their overlaps, discards pairs below the bound that their sizes imply, and puts out only a few
edges that keep linked documents connected.

First every document of a block is compared with the owner alone, which links most near copies.
Blocks are then multiplied only for documents that are still apart, and large ones are split.

Texts are moved only for documents that may be similar by their sketches. A sketch tells for each
slot whether an odd number of n-grams falls into it. Two sets differ in at least as many n-grams as
their sketches differ in slots, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.llm.components import components, least_reached
from gradewise.llm.texts import blocks_of, distinct, hash_block, lists, mix, owners, stored, windows

_SLOTS = 1 << 20
_BLOCK_ROWS = 512
_BLOCK_NGRAMS = 1 << 20
_COLUMNS = 1 << 12  # multiplied at a time
_BROADCAST_ROWS = 1_000_000


def ngram_sets(block: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, and their bounds. A text of fewer words is one n-gram.

    A-Z count as a-z. ``bytes.lower`` changes no other character.
    """
    hashes, bounds = hash_block([b.lower() for b in block])
    size = np.diff(bounds)
    grams = np.append(windows(hashes, words), np.zeros(words - 1, np.uint64))[:len(hashes)]
    for i in np.flatnonzero((size > 0) & (size < words)):
        grams[bounds[i]] = windows(hashes[bounds[i]:bounds[i + 1]], int(size[i]))[0] + np.uint64(
            size[i])
    # Windows that run into the next text go; they are the last ones of each text.
    count = np.where(size < words, np.minimum(size, 1), size - words + 1)
    inside = np.arange(len(grams)) - np.repeat(bounds[:-1], size) < np.repeat(count, size)
    return distinct(grams[inside], np.concatenate([[0], np.cumsum(count)]))


def _sketch(grams: np.ndarray) -> bytes:
    """Per slot, whether an odd number of n-grams falls into it; about one slot an n-gram."""
    slots = max(64, 1 << max(len(grams) - 1, 0).bit_length())
    at = (grams & np.uint64(slots - 1)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=slots) & 1).astype(bool)).tobytes()


def _folded(sketches: list[bytes], width: int) -> np.ndarray:
    """One row per sketch, as it would be with ``8 * width`` slots, which is at most its own number."""
    out = np.zeros((len(sketches), width // 8), np.uint64)
    for i, sketch in enumerate(sketches):
        out[i] = np.bitwise_xor.reduce(
            np.frombuffer(sketch, np.uint64).reshape(-1, width // 8), axis=0)
    return out


def _signatures(texts: pa.Array, words: int) -> pa.Array:
    """Size, hash and sketch of each text's set of n-grams."""
    sizes, sets, sketches = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], []
    for block in blocks_of(texts):
        grams, bounds = ngram_sets(block, words)
        n = np.diff(bounds)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
        sizes.append(n)
        sets.append(mix(total[bounds[1:]] - total[bounds[:-1]] + n.astype(np.uint64)))
        sketches += [_sketch(grams[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(sets).view(np.int64)),
         pa.array(sketches, pa.binary())], ["n", "set", "sketch"])


def _frequency(docs: DataFrame, words: int) -> np.ndarray:
    """How often n-grams occur, from 0 to 255 on a logarithmic scale, counted over all documents
    in a fixed number of hashed slots.

    It only decides which columns count as rare, so shared slots cost time and change no result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            for block in blocks_of(batch.column(0)):
                grams = ngram_sets(block, words)[0]
                counts += np.bincount((grams % np.uint64(_SLOTS)).astype(np.int64),
                                      minlength=_SLOTS)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])],
                                         ["slot", "n"])

    found = (docs.select("text").mapInArrow(count, "slot int, n bigint")
             .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())  # one row a slot at most
    out = np.zeros(_SLOTS, np.int64)
    out[found["slot"].to_numpy()] = found["n"].to_numpy()
    return np.minimum(8 * np.log2(1 + out), 255).astype(np.uint64)


class _Threshold:
    """``share`` percent similarity, in whole numbers."""

    def __init__(self, share: int):
        self.share = share

    def prefix(self, n: np.ndarray) -> np.ndarray:
        """How many n-grams of a set of ``n`` any similar set shares at least one of."""
        return n - -(-self.share * n // 100) + 1

    def may_link(self, differing: np.ndarray, together: np.ndarray) -> np.ndarray:
        """Whether sets with ``together`` n-grams can be similar if they differ in that many."""
        return (100 + self.share) * differing <= (100 - self.share) * together

    def sizes_fit(self, a: Column, b: Column) -> Column:
        return (100 * F.least(a, b)) >= self.share * F.greatest(a, b)


def _texts_of(sets: DataFrame, wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """``set`` and ``text``, the text of one document, for the sets in ``wanted``."""
    leaders = stored(sets.join(wanted.select("set").distinct(), "set", "left_semi")
                     .select("set", "doc_id", "same"), "compared-sets")
    if leaders.count() <= _BROADCAST_ROWS:  # three numbers a row; beyond it, an ordinary join
        leaders = F.broadcast(leaders)
    return stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
                  .join(leaders.withColumnRenamed("doc_id", "leader"),
                        F.col("doc_id").eqNullSafe(F.col("leader"))
                        & (F.col("text_hash") == F.col("same")))
                  .dropDuplicates(["set"]).select("set", "text"), "compared-texts")


def _linked(pairs: DataFrame, texts: DataFrame, words: int, share: int) -> DataFrame:
    """The pairs ``a``, ``b`` of sets that are similar, counted over all their n-grams."""

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        known: dict[str, frozenset] = {}

        def grams(text: pa.Scalar) -> frozenset:
            value = text.as_py()
            if value not in known:
                if len(known) > 2000:
                    known.clear()
                known[value] = frozenset(ngram_sets([value.encode()], words)[0].tolist())
            return known[value]

        out = []
        for x, y in zip(left, right):
            a, b = grams(x), grams(y)
            both = len(a & b)
            out.append(100 * both >= share * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    a, b = (texts.select(F.col("set").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return stored(pairs.select("a", "b").join(a, "a").join(b, "b")
                  .where(F.arrow_udf(similar, "boolean")("text_a", "text_b")).select("a", "b"),
                  "similar-pairs")


def _comparable(pairs: DataFrame, sketches: DataFrame, limit: _Threshold) -> DataFrame:
    """The pairs ``a``, ``b`` of sets that may be similar by their sketches."""

    def possible(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        a, b = (np.array(x.to_pylist(), object) for x in (a, b))
        width = np.array([min(len(x), len(y)) for x, y in zip(a, b)], np.int64)
        differing = np.zeros(len(a), np.int64)
        for w in np.unique(width).tolist():
            at = np.flatnonzero(width == w)
            differing[at] = np.bitwise_count(_folded(a[at], w) ^ _folded(b[at], w)).sum(axis=1)
        return pa.array(limit.may_link(differing, n_a.to_numpy() + n_b.to_numpy()))

    a, b = (sketches.select(F.col("set").alias(c), F.col("n").alias(f"n_{c}"),
                            F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    return stored(pairs.join(a, "a").join(b, "b").where(
        F.arrow_udf(possible, "boolean")("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b"),
        "comparable-pairs")


def _with_partner(limit: _Threshold):
    """The rows of one part of a block, or of two, that may be similar to a row of another component
    by their sketches."""

    def choose(rows: pa.Table) -> pa.Table:
        low, high = (rows[c][0].as_py() for c in ("low", "high"))
        part, group, n = (rows[c].to_numpy() for c in ("part", "component", "n"))
        sketch = np.array(rows["sketch"].to_pylist(), object)
        width = np.array([len(s) for s in sketch])
        chosen = np.zeros(len(part), bool)
        for w in np.unique(width).tolist():
            # Similar sets differ too little in size for sketches further apart than this.
            near = np.flatnonzero((width >= w) & (limit.share * width <= 200 * w))
            folded = _folded(sketch[near], w)
            right = np.flatnonzero(part[near] == high)
            for i in np.flatnonzero(part[near] == low).tolist():
                differing = np.bitwise_count(folded[right] ^ folded[i]).sum(axis=1, dtype=np.int64)
                at = near[right]
                fits = limit.may_link(differing, n[at] + n[near[i]]) & (group[at] != group[near[i]])
                fits &= (width[at] == w) | (width[near[i]] == w)
                chosen[at[fits]] = True
                chosen[near[i]] |= fits.any()
        return rows.select(["owner", "set", "component", "part", "low", "high"]).filter(
            pa.array(chosen))

    return choose


def _product(words: int, share: int):
    """Similar sets within one part of a block, or between two, as edges of a forest."""

    def multiply(rows: pa.Table) -> pa.Table:
        low, high = (rows[c][0].as_py() for c in ("low", "high"))
        part, name = rows["part"].to_numpy(), rows["set"].to_numpy()
        group = rows["component"].to_numpy()
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        grams, bounds = ngram_sets([t.as_py().encode() for t in rows["text"]], words)
        size, owner = np.diff(bounds), owners(bounds)
        # Only columns with two entries or more add to an overlap.
        _, column, times = np.unique(grams, return_inverse=True, return_counts=True)
        place = np.cumsum(times > 1) - 1
        inside = times[column] > 1
        column, owner = place[column[inside]], owner[inside]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        shared = np.zeros((len(left), len(right)), np.float32)
        for first in range(0, int((times > 1).sum()), _COLUMNS):
            a, b = np.searchsorted(column, [first, first + _COLUMNS])
            held = np.zeros((len(name), _COLUMNS), np.float32)
            held[owner[a:b], column[a:b] - first] = 1
            shared += held[left] @ held[right].T
        together = size[left][:, None] + size[right]
        linked = (100 + share) * shared.astype(np.int64) >= share * together
        linked &= group[left][:, None] != group[right]
        least = least_reached(linked, left, right)
        at = np.flatnonzero(least != np.arange(len(name)))
        return pa.table({"a": name[at], "b": name[least[at]]})

    return multiply


def group_near_duplicates(docs: DataFrame, words: int = 5, share: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``words``-grams have a Jaccard similarity of
    ``share`` percent or more; ``component_id`` is the smallest ``doc_id`` reachable by links. A
    text of fewer words is one n-gram. Null and empty texts have none and stay alone. Repeated
    rows are copies of each other. Rows without a ``doc_id`` are linked like all others, and a group
    of nothing else has a null ``component_id``. N-grams are compared by 64-bit hashes.
    """
    limit = _Threshold(share)
    signed = stored(docs.select(
        "doc_id", F.xxhash64("text").alias("same"),
        F.arrow_udf(lambda t: _signatures(t, words), "struct<n: bigint, set: bigint, sketch: binary>")(
            "text").alias("s")).select("doc_id", "same", "s.*"), "signatures")
    sets = stored(signed.where("n > 0").groupBy("set").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "same")).alias("leader"), F.max("n").alias("n"),
        F.any_value("sketch").alias("sketch"))
        .select("set", "leader.doc_id", "leader.same", "n", "sketch"), "ngram-sets")

    # The rarest n-grams of every set: as many as two similar sets cannot both do without.
    frequency = docs.sparkSession.sparkContext.broadcast(_frequency(docs, words))

    def rarest(texts: pa.Array) -> pa.Array:
        values, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for block in blocks_of(texts):
            grams, bounds = ngram_sets(block, words)
            wanted = np.where(np.diff(bounds) > 0, limit.prefix(np.diff(bounds)), 0)
            often = frequency.value[(grams % np.uint64(_SLOTS)).astype(np.int64)]
            # The frequency leads, so that sorting puts the rarest first.
            keys, bounds = distinct(often << np.uint64(56) | grams >> np.uint64(8), bounds)
            n = np.diff(bounds)
            wanted = np.minimum(wanted, n)
            values.append(keys[np.arange(len(keys)) - np.repeat(bounds[:-1], n)
                               < np.repeat(wanted, n)])
            counts.append(wanted)
        return lists(np.concatenate(values).view(np.int64),
                     np.concatenate([[0], np.cumsum(np.concatenate(counts))]))

    rows = docs.select(F.xxhash64("text").alias("same"), F.explode(
        F.arrow_udf(rarest, "array<bigint>")("text")).alias("gram"))
    shared = (rows.groupBy("gram").agg(F.min("same").alias("lo"), F.max("same").alias("hi"))
              .where("lo != hi").select("gram"))
    by_text = (signed.where("n > 0").select("same", "set", "n").distinct()
               .withColumn("draw", F.xxhash64("set")))
    rare = stored(rows.join(shared, "gram", "left_semi").distinct().join(by_text, "same")
                  .select("gram", "set", "n", "draw").distinct(), "rare-ngrams")
    owned = stored(rare.groupBy("gram").agg(F.min(F.struct("draw", "set", "n")).alias("owner"),
                                            F.count(F.lit(1)).alias("sets"))
                   .where("sets > 1").select("gram", "owner.set", "owner.n"), "ngram-owners")
    owned = owned.withColumnsRenamed({"set": "owner", "n": "owner_n"})
    close = (rare.join(owned, "gram").where("set != owner")
             .where(limit.sizes_fit(F.col("n"), F.col("owner_n")))
             .select(F.col("owner").alias("a"), F.col("set").alias("b")).distinct())
    close = _comparable(close, sets, limit)
    ends = close.select(F.explode(F.array("a", "b")).alias("set"))
    first_links = _linked(close, _texts_of(sets, ends, docs), words, share)
    groups = components(first_links, "a", "b").withColumnRenamed("node", "set")

    rare = rare.join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))
    mixed = (rare.groupBy("gram").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo != hi").select("gram"))
    # The owners have been compared with all others of their blocks.
    members = stored(rare.join(owned.join(mixed, "gram", "left_semi"), "gram")
                     .where("set != owner").select("owner", "set", "component", "n").distinct(),
                     "block-members")
    parts = (members.groupBy("owner")
             .agg(F.ceil(F.greatest(F.count(F.lit(1)) / _BLOCK_ROWS,
                                    F.sum("n") / _BLOCK_NGRAMS)).alias("parts"),
                  F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo != hi").select("owner", "parts"))
    dealt = (members.join(parts, "owner")
             .withColumn("part", F.pmod(F.xxhash64("set", "owner"), "parts"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("owner", "set", "component", "part", F.least("part", "with").alias("low"),
                     F.greatest("part", "with").alias("high")))
    dealt = stored(dealt.join(sets.select("set", "n", "sketch"), "set")
                   .groupBy("owner", "low", "high").applyInArrow(_with_partner(limit), dealt.schema),
                   "comparable-members")
    texts = _texts_of(sets, dealt, docs)
    more_links = stored(dealt.join(texts, "set").groupBy("owner", "low", "high").applyInArrow(
        _product(words, share), "a bigint, b bigint"), "block-links")

    groups = components(first_links.unionByName(more_links), "a", "b")
    labels = (sets.select("set", "doc_id").join(groups.withColumnRenamed("node", "set"), "set", "left")
              .withColumn("component", F.coalesce("component", "set")))
    ids = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (signed.select("doc_id", F.col("n").alias("n_shingles"), "set")
            .join(labels.select("set", "component").join(ids, "component"), "set", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))
