"""Dense 1..N numbering of a whole table in a total order, without a single-partition window.

The rows are range-partitioned and sorted on the order columns, so each partition holds a
contiguous slice of the order. Inside a partition the row index comes from
``monotonically_increasing_id`` (partition index in the upper bits, row index in the lower
bits). The numbered slices are checkpointed to the shared checkpoint folder, which fixes the
partition assignment, and each row then adds the number of rows of all earlier partitions,
taken from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewise.session import work_root

_ROW_BITS = 33


def number_rows(df: DataFrame, order: list[Column | str], out: str = "position",
                partitions: int | None = None) -> DataFrame:
    """``df`` with column ``out`` numbering its rows 1..N in ``order``.

    ``order`` must be a total order (ties are broken arbitrarily otherwise).
    """
    spark = df.sparkSession
    work_root(spark)  # makes sure a checkpoint folder is set
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    local = (ordered
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_row", F.monotonically_increasing_id()
                         - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS))
             .checkpoint(eager=True))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # One row per partition: a size bound known before the join.
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_offset") + F.col("_row") + 1)
            .drop("_pid", "_row", "_offset"))
