"""Dense 1-based positions in a global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Instead the rows are range-partitioned on the order key and sorted
within partitions; each partition's row count gives its starting offset
(a table with one row per partition), and a row's position is that offset
plus its index inside the partition.  The ranged data is checkpointed
once so the counts and the numbering see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteworks.sources.workdir import shared_work_root


def with_positions(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    shared_work_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this frame and its broadcast stay tiny.
    offsets = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ranged.join(F.broadcast(offsets.select("_pid", "_start", "_first")), "_pid")
    position = F.col("_start") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return numbered.withColumn(name, position.cast("long")).drop("_pid", "_mid", "_start", "_first")
