"""Percentile tiers: A at or above the peers' 60th percentile, B at or above the 30th, else C.

Peers are the non-null values of a group, the row's own included. With n peers of which c are
at most the value, linear-interpolation percentiles give the exact integer test

    A if 10(c-1) >= 6(n-1),  B if 10(c-1) >= 3(n-1),  else C,

and the tier is 'N/A' when the value is null or the peers hold at most one distinct value.
Only counts are needed, so no group's values are ever gathered into memory.

Two plans compute c and n:

* ``windowed``: a range window per group. Used where groups stay small (the courses of one
  department).
* ``bucketed``: for groups that grow with the raw data (instructors or survey rows of a hot course)
  or a single group spanning a whole table. Values are first collapsed to (group, value, multiplicity);
  a bounded quantile sketch per group cuts the values into at most ``buckets`` ordered
  buckets; c is the multiplicity before the value's bucket (a window over at most ``buckets``
  rows per group) plus the running count inside the bucket (a window over one bucket). No task
  ever holds more than one bucket of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NA = "N/A"
UPPER = (6, 10)   # 60th percentile as 6/10
LOWER = (3, 10)   # 30th percentile as 3/10


def _reaches(share: tuple[int, int], c: Column, n: Column) -> Column:
    """Whether a value with c of n peers at or below it is at or above the percentile ``share``."""
    return F.lit(share[1]) * (c - 1) >= F.lit(share[0]) * (n - 1)


def tier_expr(value: Column, c: Column, n: Column, single: Column) -> Column:
    """The tier from the count c of peers at most the value and the peer count n."""
    return (F.when(value.isNull() | single.isNull() | single, F.lit(NA))
            .when(_reaches(UPPER, c, n), F.lit("A"))
            .when(_reaches(LOWER, c, n), F.lit("B"))
            .otherwise(F.lit("C")))


def windowed_tier(df: DataFrame, value: str, groups: list[str], out: str) -> DataFrame:
    """Add tier column ``out`` ranking ``value`` within ``groups`` with range windows."""
    whole = Window.partitionBy(*groups)
    upto = (Window.partitionBy(*groups).orderBy(F.col(value).asc_nulls_first())
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    v = F.col(value)
    c = F.count(v).over(upto)
    n = F.count(v).over(whole)
    single = F.min(v).over(whole) == F.max(v).over(whole)
    return df.withColumn(out, tier_expr(v, c, n, single))


def peer_counts(df: DataFrame, value: str, groups: list[str], buckets: int = 64,
                accuracy: int = 10000) -> DataFrame:
    """Per distinct non-null (groups, value): ``_c`` peers at most the value, ``_n`` peers and
    ``_single`` (all peers equal), by the bucketed plan described in the module."""
    v = F.col(value)
    pairs = (df.where(v.isNotNull()).groupBy(*groups, value)
             .agg(F.count(F.lit(1)).alias("_m")))
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = pairs.groupBy(*groups).agg(
        F.percentile_approx(value, cuts, accuracy).alias("_bounds"),
        F.sum("_m").alias("_n"),
        (F.min(value) == F.max(value)).alias("_single"))
    joined = pairs.join(bounds, groups) if groups else pairs.crossJoin(bounds)
    bucketed = joined.withColumn("_b", F.size(F.filter("_bounds", lambda q: q < v))).drop("_bounds")
    by_bucket = bucketed.groupBy(*groups, "_b").agg(F.sum("_m").alias("_bm"))
    before = (Window.partitionBy(*groups).orderBy("_b")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = by_bucket.select(*groups, "_b",
                               F.coalesce(F.sum("_bm").over(before), F.lit(0)).alias("_before"))
    running = (Window.partitionBy(*groups, "_b").orderBy(value)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = bucketed.withColumn("_local", F.sum("_m").over(running))
    return (local.join(offsets, [*groups, "_b"])
            .select(*groups, value, (F.col("_before") + F.col("_local")).alias("_c"), "_n",
                    "_single"))


def bucketed_tier(df: DataFrame, value: str, groups: list[str], out: str,
                  buckets: int = 64) -> DataFrame:
    """Add tier column ``out`` ranking ``value`` within ``groups`` with the bucketed plan."""
    counts = peer_counts(df, value, groups, buckets)
    keys = [*groups, value]
    renamed = counts.withColumnsRenamed({k: f"_key{i}" for i, k in enumerate(keys)})
    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    joined = df.join(renamed, cond, "left").drop(*[f"_key{i}" for i in range(len(keys))])
    v = F.col(value)
    return (joined.withColumn(out, tier_expr(v, F.col("_c"), F.col("_n"), F.col("_single")))
            .drop("_c", "_n", "_single"))


def cut_offs(peers: DataFrame, groups: list[str], most: int = 10_000) -> DataFrame:
    """One row per group with the lowest values of tiers A and B.

    ``peers`` has the group columns, the ``measure`` that is ranked and its ``value``. All measures
    are counted in one pass. The column ``cuts`` maps each measure to its ``a``, ``b`` and ``single``
    (whether all peers are equal). Groups of up to ``most`` peers are sorted, each in one task; the
    larger ones, of which there are few, are counted by the bucketed plan.
    """
    keys = [*groups, "measure"]
    peers = peers.where(F.col("value").isNotNull())
    large = F.broadcast(peers.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                        .where(F.col("_n") > most).select(*keys))
    group = Window.partitionBy(*keys)
    small = peers.join(large, keys, "left_anti").select(
        *keys, "value", F.row_number().over(group.orderBy("value")).alias("_c"),
        F.count(F.lit(1)).over(group).alias("_n"))
    counts = small.unionByName(peer_counts(peers.join(large, keys, "left_semi"), "value", keys)
                               .drop("_single"))

    def lowest(share: tuple[int, int]) -> Column:
        return F.min(F.when(_reaches(share, F.col("_c"), F.col("_n")), F.col("value")))

    cuts = counts.groupBy(*keys).agg(
        lowest(UPPER).alias("a"), lowest(LOWER).alias("b"),
        (F.min("value") == F.max("value")).alias("single"))
    return cuts.groupBy(*groups).agg(F.map_from_entries(F.collect_list(F.struct(
        "measure", F.struct("a", "b", "single")))).alias("cuts"))


def cut_tier(value: str, cut: Column) -> Column:
    """The tier of ``value`` from its struct of :func:`cut_offs`."""
    v = F.col(value)
    return (F.when(v.isNull() | cut["single"].isNull() | cut["single"], F.lit(NA))
            .when(v >= cut["a"], F.lit("A")).when(v >= cut["b"], F.lit("B")).otherwise(F.lit("C")))


def approx_tier(df: DataFrame, value: str, out: str, accuracy: int = 10000) -> DataFrame:
    """Tiers against the whole table from approximate 60th and 30th percentiles.

    One count, one bounded sketch aggregate and a one-row broadcast. With n values, the cut-off is
    the smallest one with at least 60 (30) percent of the other n - 1 values at or below it; its
    rank error is at most 1/accuracy of n, and none in small tables. Equal values always get equal
    tiers, and 'N/A' is exact (all values equal).
    """
    v = F.col(value)
    n = max(df.where(v.isNotNull()).count(), 1)
    # The wanted value is the k-th smallest, k = 1 + (n - 1) * tenths / 10, rounded up.
    ranks = [(-(-(n - 1) * tenths // 10) + 0.5) / n for tenths in (UPPER[0], LOWER[0])]
    cut = df.agg(F.percentile_approx(value, ranks, accuracy).alias("_p"),
                 (F.min(value) == F.max(value)).alias("_single"))
    tier = (F.when(v.isNull() | F.col("_single").isNull() | F.col("_single"), F.lit(NA))
            .when(v >= F.col("_p")[0], F.lit("A"))
            .when(v >= F.col("_p")[1], F.lit("B"))
            .otherwise(F.lit("C")))
    return (df.crossJoin(F.broadcast(cut)).withColumn(out, tier).drop("_p", "_single"))
