"""One lasting price history, into which each run merges the bars that landed since.

The history is kept by calendar day.  A run compares its bars with the days they fall
on, writes those days anew where a bar is new or a later revision, and then makes the
new files current.  Other days are neither read nor written.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteworks.sources.versions import read_current, set_current

KEY = ("symbol", "bar_ts")
_VALUES = ("seq", "poll_id", "open", "high", "low", "close", "volume")
_SCHEMA = (
    "symbol string, bar_ts timestamp_ntz, seq long, poll_id long, open double, high double, low double, close double, volume double"
)
COLUMNS = ("symbol", "bar_ts", "poll_id", "seq", "open", "high", "low", "close", "volume")


def latest_revisions(bars: DataFrame) -> DataFrame:
    """The bar with the greatest ``seq`` for each symbol and time; a hot symbol is reduced in every task."""
    last = bars.groupBy(*KEY).agg(F.max_by(F.struct(*_VALUES), "seq").alias("_last"))
    return last.select(*KEY, "_last.*")


def _read_days(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).option("recursiveFileLookup", "true").parquet(*folders)


def _current_days(spark: SparkSession, target: str) -> dict[str, str]:
    """The folder of each day in the history; as many entries as it has days."""
    return json.loads(read_current(spark, target) or "{}")


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """One row per symbol and bar time."""
    return _read_days(spark, list(_current_days(spark, target).values())).select(*COLUMNS)


def merge_bars(spark: SparkSession, bars: DataFrame, target: str) -> list[str]:
    """Merge ``bars`` into the history at ``target``; returns the days written anew.

    A bar with a greater ``seq`` replaces the one stored for its symbol and time, whatever
    the order in which runs bring them.  Values are stored as they are, so a missing price
    replaces a price.  Bars without a symbol or a time can't be told apart and are ignored.
    """
    bars = latest_revisions(bars.where("symbol IS NOT NULL AND bar_ts IS NOT NULL"))
    version = f"{target}/versions/{uuid.uuid4().hex}"
    bars.write.parquet(f"{version}/landed")
    bars = spark.read.schema(bars.schema).parquet(f"{version}/landed")
    day = F.date_format("bar_ts", "yyyy-MM-dd")
    known = _current_days(spark, target)
    landed_days = [r[0] for r in bars.select(day).distinct().collect()]
    held = _read_days(spark, [known[d] for d in landed_days if d in known])
    older = held.select(*KEY, F.col("seq").alias("_held"))
    newer = bars.join(older, list(KEY), "left").where("_held IS NULL OR seq > _held").drop("_held")
    changed = sorted(r[0] for r in newer.select(day).distinct().collect())
    if changed:
        held = _read_days(spark, [known[d] for d in changed if d in known])
        merged = latest_revisions(held.unionByName(bars.where(day.isin(changed)))).withColumn("day", day)
        merged.hint("rebalance", "day").write.partitionBy("day").parquet(f"{version}/merged")
        set_current(spark, target, json.dumps(known | {d: f"{version}/merged/day={d}" for d in changed}))
    return changed
