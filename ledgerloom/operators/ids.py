"""Dense, reproducible row numbers over a total order, computed without a single-task window.

Rows are range-partitioned and sorted by the order, each partition's size is counted, and a
row's number is its position in its partition plus the sizes of all earlier partitions. Only
the per-partition counts (one row per partition) are combined in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows per range partition when numbering: keeps each sorted partition within a task's memory.
ROWS_PER_PARTITION = 4_000_000


def partitions_for(spark: SparkSession, n_rows: int | None) -> int:
    """How many range partitions so many rows need."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(n_rows or 0) // ROWS_PER_PARTITION))


def number_rows(df: DataFrame, order_cols: list[str], start: Column | int, out: str = "id",
                partitions: int | None = None) -> DataFrame:
    """Add `out` = start + 1 + (0-based position of the row in `order_cols` order).

    `order_cols` must order the rows totally (a unique key), which makes the numbers
    reproducible. The ranged rows are checkpointed (reliably, in the checkpoint folder) so
    that the sampled range boundaries cannot change if a stage is recomputed.
    """
    n = partitions or partitions_for(df.sparkSession, df.count())
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded, broadcastable table of offsets.
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_off")
    start_col = start if isinstance(start, Column) else F.lit(start)
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (start_col + F.col("_off") + pos + 1).cast("long"))
        .drop("_pid", "_mid", "_off")
    )
