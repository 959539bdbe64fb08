"""Encode quotes as keyed JSON topic records and write them to topic logs.

The key is the UTF-8 symbol (NULL when empty) and the value the quote as
JSON with every key present, NULL written as null.  A key always hashes to
the same one of ``partitions`` partitions, as a keyed broker partitioner
does.  On a broker the records go out through Spark's Kafka sink with
``kafka.acks=all``; the file form writes one folder per topic and
partition with offsets rising in write order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteworks.operators.ordering import with_positions
from quoteworks.operators.records import CRYPTO_TOPIC, FINANCIAL_TOPIC
from quoteworks.sources.topics import TOPIC_RECORD_SCHEMA

_JSON = {"ignoreNullFields": "false"}
# Coin quotes carry no volume; the producer writes this text in its place.
COIN_VOLUME_TEXT = "N/A"
_LOG_SCHEMA = "topic string, key binary, value binary, partition int, offset long"


def record_key(symbol: Column) -> Column:
    return F.encode(F.nullif(symbol, F.lit("")), "UTF-8")


def stock_value(q: DataFrame) -> Column:
    return F.to_json(
        F.struct("symbol", "price", "volume", "high_price", "percentage_change", "time_now"), _JSON
    )


def coin_value(q: DataFrame) -> Column:
    return F.to_json(
        F.struct(
            F.col("coin").alias("symbol"),
            "price",
            "market_cap",
            F.col("change_24h").alias("24h_change"),
            F.lit(COIN_VOLUME_TEXT).alias("volume"),
            "time_now",
        ),
        _JSON,
    )


def encode_stock_records(stock_quotes: DataFrame) -> DataFrame:
    """Adds ``key`` and ``value`` (both binary) to stock quotes."""
    return stock_quotes.withColumn("key", record_key(F.col("symbol"))).withColumn(
        "value", F.encode(stock_value(stock_quotes), "UTF-8")
    )


def key_partition(key: Column, value: Column, partitions: int) -> Column:
    """Partition of a record: a hash of the key; unkeyed records spread by value."""
    return F.pmod(F.xxhash64(F.coalesce(key, value)), F.lit(partitions)).cast("int")


def publish_records(stock_quotes: DataFrame, coin_quotes: DataFrame, partitions: int = 3, extra: tuple[str, ...] = ()) -> DataFrame:
    """Records ``(topic, key, value, partition)`` for every stock and coin quote, with the columns ``extra`` of both."""
    stocks = stock_quotes.select(
        F.lit(FINANCIAL_TOPIC).alias("topic"),
        record_key(F.col("symbol")).alias("key"),
        F.encode(stock_value(stock_quotes), "UTF-8").alias("value"),
        *extra,
    )
    coins = coin_quotes.select(
        F.lit(CRYPTO_TOPIC).alias("topic"),
        record_key(F.col("coin")).alias("key"),
        F.encode(coin_value(coin_quotes), "UTF-8").alias("value"),
        *extra,
    )
    recs = stocks.unionByName(coins)
    return recs.withColumn("partition", key_partition(F.col("key"), F.col("value"), partitions))


def with_offsets(recs: DataFrame, order: tuple[str, ...] = ()) -> DataFrame:
    """Offsets 0, 1, 2 ... per (topic, partition), by ``order`` and then in a stable write order."""
    ordered = recs.withColumn("_seq", F.xxhash64("key", "value"))
    numbered = with_positions(ordered, ["topic", "partition", *order, "_seq", "value"], "_pos")
    starts = numbered.groupBy("topic", "partition").agg(F.min("_pos").alias("_start"))
    # One row per topic partition, a handful of rows.
    out = numbered.join(F.broadcast(starts), ["topic", "partition"])
    return out.withColumn("offset", (F.col("_pos") - F.col("_start")).cast("long")).drop("_seq", "_pos", "_start")


def write_topic_log(recs: DataFrame, path: str) -> None:
    """Write records as a new topic log, one folder per topic and partition.

    A topic without records gets no folder.
    """
    with_offsets(recs).write.mode("errorifexists").partitionBy("topic", "partition").parquet(path)


def read_topic_log(spark: SparkSession, path: str) -> DataFrame:
    """The records of a topic log; none if nothing was published."""
    return spark.read.schema(_LOG_SCHEMA).parquet(path)


def write_deliveries(spark: SparkSession, log_path: str, path: str) -> None:
    """Write one row per record that the log holds: its place, the file and when that was stored."""
    stored = read_topic_log(spark, log_path).select(
        "topic", "partition", "offset",
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_modification_time").alias("stored_at"),
    )
    stored.write.mode("errorifexists").parquet(path)


def publish_new(recs: DataFrame, path: str) -> None:
    """Append those records to the topic log at ``path`` that it doesn't hold yet, in the broker's columns.

    ``quote_id`` tells a quote from all others, also from equal ones, and ``quoted_at`` is
    its time as text.  Only the part of the log with the times of ``recs`` is compared.
    Offsets go on behind the last one of each partition.
    """
    spark = recs.sparkSession
    log_schema = T.StructType([*TOPIC_RECORD_SCHEMA, *(T.StructField(name, T.StringType()) for name in ("quote_id", "quoted_at"))])
    spark.createDataFrame([], log_schema).write.mode("ignore").parquet(path)
    log = spark.read.schema(log_schema).parquet(path)
    first, last = recs.agg(F.min("quoted_at"), F.max("quoted_at")).first()
    held = log.where(F.col("quoted_at").between(first, last)).select("quote_id")
    new = with_offsets(recs.join(held, "quote_id", "left_anti"), ("quoted_at",))
    # One row per topic partition.
    ends = F.broadcast(log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_end")))
    placed = new.join(ends, ["topic", "partition"], "left").withColumns({
        "offset": F.col("offset") + F.coalesce("_end", F.lit(0)), "timestamp": F.current_timestamp(), "timestampType": F.lit(0),
    })
    placed.select(*log_schema.names).write.mode("append").parquet(path)


def kafka_sink_options(bootstrap_servers: str) -> dict[str, str]:
    """Options for ``write.format("kafka")``: a write counts once all replicas acknowledge."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": "all"}


def write_to_kafka(recs: DataFrame, bootstrap_servers: str) -> None:
    """Publish records to a broker; needs the Kafka connector on the classpath."""
    recs.select("topic", "key", "value", "partition").write.format("kafka").options(
        **kafka_sink_options(bootstrap_servers)
    ).save()
