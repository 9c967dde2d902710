"""Equal shards along a Hilbert curve through the metadata of documents.

Each metadata column is cut into ranges with about equally many documents. A Hilbert curve visits
all combinations of ranges so that neighbours on the curve are close in every column; runs of it
therefore have narrow minimum and maximum values in all columns at once, and readers that filter
on any of them skip most shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.operators.ordering import number_rows


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``coordinates`` (``bits`` bits a column)."""
    x = coordinates.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(n):
            turned = x[i] >> level & 1 == 1
            swapped = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(turned, x[0] ^ below, x[0] ^ swapped)
            x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            index = index << 1 | (x[i] >> level & 1)
    return index


def _ranked(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with each string of ``column`` replaced by its rank among the distinct strings."""
    values = rows.select(column).where(F.col(column).isNotNull()).distinct()
    ranks = number_rows(values, [column], "rank")
    return rows.join(ranks, column, "left").withColumn(column, F.col("rank")).drop("rank")


def assign_shards(docs: DataFrame, dimensions: list[str], shards: int,
                  bits: int = 6) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    Rows follow the curve through ``size`` and the given ``dimensions``; the run is cut into
    ``shards`` parts whose row counts differ by one at most, and ``slot`` numbers each part from
    0. ``size`` is 8 plus the UTF-8 bytes of the text. Equal texts take the place of the one with
    the smallest ``doc_id``, so they lie side by side. Strings are placed by their rank among all
    values, so a common start does not matter. A null value sorts before all others, a
    null text counts as empty. Repeated rows each get a slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same"),
        *[F.col(c).alias(f"_{i}") for i, c in enumerate(dimensions)])
    for i, c in enumerate(dimensions):
        if docs.schema[c].dataType.typeName() == "string":
            rows = _ranked(rows, f"_{i}")
    rows = rows.select(
        "doc_id", "size", "text_crc32", "same",
        F.struct(F.col("size").cast("double").alias("_size"),
                 *[F.col(f"_{i}").cast("double") for i in range(len(dimensions))]).alias("at"))
    axes = rows.schema["at"].dataType.names
    shares = [i / 2**bits for i in range(1, 2**bits)]
    edges = rows.agg(*[F.percentile_approx(f"at.{a}", shares, 10_000).alias(a)
                       for a in axes]).first()
    cuts = [np.array(edges[a] or [], np.float64) for a in axes]

    def place(at: pa.Array) -> pa.Array:
        columns = [at.field(i).to_numpy(zero_copy_only=False)
                   for i in range(len(cuts))]
        # A null arrives as NaN. A frequent value spans several ranges and counts as the middle one.
        steps = [np.where(np.isnan(c), 0,
                          (np.searchsorted(e, c) + np.searchsorted(e, c, "right")) // 2)
                 for c, e in zip(columns, cuts)]
        return pa.array(hilbert_index(np.stack(steps, 1), bits))

    leaders = rows.groupBy("same", "size").agg(
        F.min(F.struct(F.col("doc_id"), F.col("at"))).alias("leader"))
    placed = (rows.drop("at").join(leaders, ["same", "size"])
              .withColumn("curve", F.arrow_udf(place, "bigint")("leader.at")))
    numbered = number_rows(placed.drop("leader"), ["curve", "same", "size", "doc_id"], "position")
    total = numbered.count()
    at = F.col("position") - 1
    shard = F.expr(f"(position - 1) * {shards} div {max(total, 1)}")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return numbered.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        (at - start).alias("slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write ``docs`` as one folder of Parquet files per shard, each file in slot order."""
    (docs.join(assigned.select("doc_id", "shard", "slot"), "doc_id")
     .repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
