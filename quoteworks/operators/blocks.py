"""Windows over the last few rows of a long history, without a history in one task.

A row that looks back over a fixed number of rows needs no more than those.  The
history of a key is therefore cut into blocks of equal size, each with the rows just
before it, and the window runs inside the blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteworks.sources.workdir import shared_work_root

BLOCK_ROWS = 100_000


def in_blocks(rows: DataFrame, keys: list[str], period: Column, order: list, before: int, size: int = BLOCK_ROWS) -> DataFrame:
    """Add ``_block``, and ``_own``: false for the ``before`` rows that precede a block.

    ``period`` must not decrease along ``order``, such as the hour of the time that leads it.  Rows
    are numbered inside their period and the sizes of earlier periods are added, so a
    sort takes in one period of one key.  Keys and periods must not be null, and
    ``before`` must not exceed ``size``.
    """
    shared_work_root(rows.sparkSession)
    inside = Window.partitionBy(*keys, "_period").orderBy(*order)
    numbered = rows.withColumn("_period", period).withColumn("_place", F.row_number().over(inside)).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy(*keys, "_period").agg(F.count("*").alias("_n"))
    starts = sizes.select(*keys, "_period", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    placed = numbered.join(starts, [*keys, "_period"]).withColumn("_place", F.col("_start") + F.col("_place") - 1)
    home = F.floor(F.col("_place") / size)
    blocks = F.when(F.col("_place") % size >= size - before, F.array(home, home + 1)).otherwise(F.array(home))
    cut = placed.withColumn("_home", home).withColumn("_block", F.explode(blocks))
    return cut.withColumn("_own", F.col("_block") == F.col("_home")).drop("_home", "_place", "_start", "_period")
