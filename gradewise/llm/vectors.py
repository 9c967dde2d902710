"""Near-duplicate groups of embedding vectors by cosine similarity.

The signs of a vector's products with random directions form one key per table. Vectors with equal
keys in some table are compared exactly, a block at a time, as matrix products inside the tasks.
Equal vectors are compared once. Blocks put out only the number of links of each vector and a few
edges that keep linked vectors connected, never the pairs themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.llm.components import components, least_reached
from gradewise.llm.texts import stored

_BLOCK_ROWS = 2048
_LEAST_BITS, _MOST_BITS = 4, 31


def tables_needed(rows: int, similarity: float, recall: float) -> tuple[int, int]:
    """Sign bits per key and the number of tables.

    Keys are long enough for about one block of unrelated vectors per key. With the tables, a pair
    exactly at ``similarity`` meets in at least one of them with probability ``recall``.
    """
    bits = min(max(math.ceil(math.log2(max(rows, 1) / _BLOCK_ROWS)), _LEAST_BITS), _MOST_BITS)
    meet = (1 - math.acos(min(similarity, 1 - 1e-9)) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _units(vectors: pa.ListArray) -> np.ndarray:
    """The rows as unit vectors in double precision; all have the same length."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = rows.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _sign_keys(vectors: Column, bits: int, tables: int, seed: int) -> Column:
    def keys(column: pa.Array) -> pa.Array:
        out = np.zeros((len(column), tables), np.int32)
        sizes = column.value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            directions = np.random.default_rng(seed).standard_normal((size, tables * bits))
            signs = _units(column.take(pa.array(at))) @ directions > 0
            out[at] = signs.reshape(len(at), tables, bits) @ (1 << np.arange(bits))
        return pa.ListArray.from_arrays(
            pa.array(np.arange(len(column) + 1) * tables, pa.int32()), pa.array(out.ravel()))

    return F.arrow_udf(keys, "array<int>")(vectors)


def _compare(similarity: float):
    """Links within one block, or between two, of the vectors that share a key in one table."""

    def compare(rows: pa.Table) -> pa.Table:
        table, low, high = (rows[c][0].as_py() for c in ("table", "low", "high"))
        block = rows["block"].to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        units = _units(rows["vector"].combine_chunks())
        keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
        node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        linked = units[left] @ units[right].T >= similarity
        if low == high:
            np.fill_diagonal(linked, False)
        # A pair that also meets in an earlier table was counted there.
        for earlier in range(table):
            linked &= keys[left, earlier][:, None] != keys[right, earlier]
        links = np.zeros(len(block), np.int64)
        links[left] = linked @ copies[right]
        if low != high:
            links[right] = copies[left] @ linked
        least = least_reached(linked, left, right)
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "links": links[found], "other": node[least[found]]})

    return compare


def _linked(nodes: DataFrame, similarity: float, recall: float, seed: int) -> DataFrame:
    """``node``, ``links`` and ``other`` (a node of the same component), in parts to be added up."""
    bits, tables = tables_needed(nodes.count(), similarity, recall)
    keyed = stored(nodes.withColumn("keys", _sign_keys(F.col("vector"), bits, tables, seed)),
                   "vector-keys")
    places = [F.size("vector").alias("size"), F.posexplode("keys").alias("table", "key")]
    bucket = ["size", "table", "key"]
    # Only keys with more vectors than one block holds; stored, so that their size is known.
    wide = stored(keyed.select(*places).groupBy(*bucket).agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") > _BLOCK_ROWS)
                  .select(*bucket, F.ceil(F.col("n") / _BLOCK_ROWS).alias("blocks")), "wide-keys")
    dealt = (keyed.select("node", "copies", "vector", "keys", *places).join(wide, bucket, "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("node", "table"), F.col("blocks")))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "with"))
             .withColumn("high", F.greatest("block", "with")))
    return dealt.groupBy(*bucket, "low", "high").applyInArrow(
        _compare(similarity), "node bigint, links bigint, other bigint")


def group_vectors(vectors: DataFrame, similarity: float = 0.9, recall: float = 0.99,
                  seed: int = 7) -> DataFrame:
    """Links of every vector to vectors at least ``similarity`` alike, and its group.

    ``vectors`` has ``vec_id`` and ``embedding``. Per row: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest ``vec_id`` reachable by links) and ``kept``
    (whether it is that one). Links are exact; each exists in the result with a probability of at
    least ``recall``. Vectors that are null, empty or zero, or hold a null or non-finite component,
    link with nothing, nor do vectors of different lengths. Repeated rows link with each other.
    Rows without an id count as links, and name a group only if no row in it has an id.
    """
    numbers = F.col("embedding")
    usable = F.coalesce(
        F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists(numbers, lambda x: x != 0), F.lit(False))
    same = [F.xxhash64("embedding").alias("same_1"),
            F.xxhash64(F.reverse("embedding"), F.lit(1)).alias("same_2")]
    rows = vectors.select("vec_id", "embedding", usable.alias("usable"), *same)
    nodes = stored(
        rows.where("usable").groupBy("same_1", "same_2").agg(
            F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"),
            F.any_value("embedding").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()), "vectors")
    linked = stored(_linked(nodes.select("node", "copies", "vector"), similarity, recall, seed),
                    "vector-links")
    groups = components(linked, "node", "other")
    firsts = nodes.select("node", "first")
    named = (groups.join(firsts, "node").groupBy("component").agg(F.min("first").alias("least"))
             .join(groups, "component").select("node", "least"))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    known = (nodes.drop("vector").join(links, "node", "left").join(named, "node", "left")
             .select("same_1", "same_2", F.lit(True).alias("usable"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("least", "first").alias("component_id")))
    return (rows.drop("embedding").join(known, ["same_1", "same_2", "usable"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
