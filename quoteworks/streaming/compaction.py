"""Rewrite archives into fewer, larger, date-partitioned files, swapped in atomically.

Each run writes a complete new version beside the old ones and then makes it the
current one, so a reader sees either the previous or the new version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quoteworks.sources.versions import read_current, set_current

_COLUMNS = ("topic", "day", "partition", "offset", "instrument", "price", "time_now")
_SCHEMA = "topic string, day date, partition int, offset long, instrument string, price double, time_now string"


def compact_archives(spark: SparkSession, rows: DataFrame, target: str) -> str:
    """Write ``rows`` partitioned by topic and day as the current version of ``target``."""
    version = f"{target}/versions/{uuid.uuid4().hex}"
    (
        rows.hint("rebalance", "topic", "day")
        .write.mode("errorifexists")
        .partitionBy("topic", "day")
        .parquet(version)
    )
    set_current(spark, target, version)
    return version


def read_compacted(spark: SparkSession, target: str) -> DataFrame:
    """The rows of the current version."""
    return spark.read.schema(_SCHEMA).parquet(read_current(spark, target)).select(*_COLUMNS)
