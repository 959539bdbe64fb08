"""The serving feeds as one table that outlives a run, and the ways quotes get into it.

Rows lie in folders by feed and batch.  Writing a batch again replaces its own rows,
so a run that is repeated after a failure neither loses nor doubles any.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteworks.operators.ordering import with_positions
from quoteworks.operators.records import CRYPTO_TOPIC, decoded_quotes
from quoteworks.operators.serving import feed_rows, feed_topic, wrap_envelopes

FEED_COLUMNS = ("feed", "request_id", "received_at", "payload", "instrument", "price", "volume", "time_now")
_SCHEMA = (
    "feed string, request_id long, received_at timestamp, payload string, instrument string, price double, "
    "volume double, time_now string, batch string"
)
# What makes two quotes of one feed the same.
QUOTE = ("instrument", "price", "volume", "time_now")
# Arrival numbers keep topic, partition and offset of a record apart up to this many partitions.
_MAX_PARTITIONS = 4096


def write_serving_table(rows: DataFrame, path: str, batch: str) -> None:
    """Add a batch of feed rows to the table, partitioned by feed and batch.

    Writing the same ``batch`` again replaces its own rows instead of doubling
    them; rows of other batches stay, also those of the same day.
    """
    (
        rows.withColumn("batch", F.lit(batch))
        .hint("rebalance", "feed")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed", "batch")
        .parquet(path)
    )


def read_serving_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path).select(*FEED_COLUMNS)


def _feed_rows_of(quotes: DataFrame, arrival: Column) -> DataFrame:
    """Decoded quotes as the rows that the backend stores for their envelopes."""
    envelopes = wrap_envelopes(quotes.withColumns({"feed_topic": feed_topic(F.col("topic")), "request_id": arrival}))
    return feed_rows(envelopes.select("request_id", F.current_timestamp().alias("received_at"), "body"))


def start_feeds(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Store the quotes of new topic records in the feeds at ``path``, each micro-batch under its own number."""
    is_coin = F.when(F.col("topic") == CRYPTO_TOPIC, 1).otherwise(0)
    arrival = (F.col("offset") * _MAX_PARTITIONS + F.col("partition")) * 2 + is_coin

    def store(batch: DataFrame, batch_id: int) -> None:
        write_serving_table(_feed_rows_of(decoded_quotes(batch), arrival), path, f"stream-{batch_id}")

    return (
        stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store).trigger(availableNow=True).start()
    )


def missing_quotes(quotes: DataFrame, feeds: DataFrame) -> DataFrame:
    """Distinct decoded quotes that their feed lacks, with the place of their first record and the number of records.

    NULLs equal each other.  Both sides go through one aggregation, which counts
    copies before the shuffle, so a quote that was resent often is one row in it.
    """
    quote = [F.col("topic").alias("feed"), *QUOTE]
    place = F.struct("partition", "offset")
    sent = quotes.select(*quote, place.alias("place"), F.lit(False).alias("held"))
    held = feeds.where("payload IS NOT NULL").select("feed", *QUOTE, F.lit(None).cast(sent.schema["place"].dataType).alias("place"), F.lit(True).alias("held"))
    found = sent.unionByName(held).groupBy("feed", *QUOTE).agg(
        F.min("place").alias("first"), F.count("place").alias("copies"), F.bool_or("held").alias("held")
    )
    return found.where("NOT held").select("feed", "first.partition", "first.offset", *QUOTE, "copies")


def catch_up(quotes: DataFrame, path: str, report: str) -> DataFrame:
    """Add each decoded quote that the feeds at ``path`` lack once; returns those added, stored at ``report``.

    What a feed holds is never touched, so a second run finds nothing.  A run that is cut off
    leaves either none or some of its quotes in the feeds, and the next one adds the rest.
    """
    spark = quotes.sparkSession
    feeds = read_serving_table(spark, path)
    missing_quotes(quotes, feeds).write.parquet(report)
    missing = spark.read.parquet(report)
    if not missing.isEmpty():
        last = feeds.agg(F.max("request_id")).first()[0] or 0
        numbered = with_positions(missing.withColumnRenamed("feed", "topic"), ["topic", "partition", "offset"])
        rows = _feed_rows_of(numbered, F.lit(last) + F.col("position"))
        write_serving_table(rows, path, f"catch-up-{uuid.uuid4().hex}")
    return missing
