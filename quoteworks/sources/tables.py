"""Read the landed Parquet tables of the quote service by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the quote service lands, one Parquet dataset each.
TABLES = (
    "watchlist",
    "primary_attempts",
    "price_bars",
    "stock_responses",
    "coin_responses",
    "topic_records",
    "envelopes",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
