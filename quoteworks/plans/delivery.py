"""Jobs that carry quotes on from run to run, on topics, archives, feeds and tables that outlive them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteworks.operators.fetch import LANDED_SCHEMA, HttpProvider, NoProvider, fetch_requests, watchlist_requests
from quoteworks.operators.history import merge_bars, read_history
from quoteworks.operators.publish import publish_new, publish_records
from quoteworks.operators.repair import COLUMNS, old_archive_rows, repair_archive
from quoteworks.operators.serving import feed_rows
from quoteworks.plans.providers import coin_quotes_build, stock_quotes
from quoteworks.plans.topics import TOPICS, decoded
from quoteworks.sources.shipping import ship_package
from quoteworks.sources.tables import read_table
from quoteworks.sources.topics import topic_file_stream
from quoteworks.sources.workdir import kept_dir, new_work_dir, stored
from quoteworks.streaming.alerts import add_alerts
from quoteworks.streaming.archive import ArchivePaths, run_until_done, start_archive
from quoteworks.streaming.feeds import catch_up, read_serving_table, start_feeds, write_serving_table

# Session setting naming the providers' endpoint; without it nothing is called and every status is NULL.
PROVIDER_URL_CONF = "spark.quoteworks.provider.url"
# Quotes, bars and records before this time came with the first run, all others with the second.
SECOND_RUN = "2024-05-20 00:00:00"


def watchlist_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Call the providers once for every request of the watchlist and land what comes back."""
    url = spark.conf.get(PROVIDER_URL_CONF, None)
    ship_package(spark)
    requests = watchlist_requests(read_table(spark, root, "watchlist"))
    landed = f"{new_work_dir(spark, 'watchlist_fetch')}/responses"
    provider = (lambda: HttpProvider(url)) if url else NoProvider
    fetch_requests(requests, provider, spark.sparkContext.defaultParallelism).write.parquet(landed)
    return spark.read.schema(LANDED_SCHEMA).parquet(landed)


def carry_quotes(stocks: DataFrame, coins: DataFrame, target: str) -> None:
    """Publish new quotes to the topics under ``target`` and carry them into archives and feeds there.

    A stock quote is known by poll and symbol, a coin quote by request and coin.  Quotes that an
    earlier run published are passed over, and each stream goes on behind the records it has
    stored.  A run that was cut off is completed by the next one.
    """
    spark, log = stocks.sparkSession, f"{target}/topics"
    stocks = stocks.withColumn("quote_id", F.concat_ws("/", F.lit("stock"), "poll_id", "symbol"))
    coins = coins.withColumn("quote_id", F.concat_ws("/", F.lit("coin"), "request_id", "coin"))
    quoted_at = F.col("time_now").alias("quoted_at")
    publish_new(publish_records(stocks, coins, extra=("quote_id", quoted_at)), log)
    queries = [start_feeds(topic_file_stream(spark, log), f"{target}/feeds", f"{target}/checkpoints/feeds")]
    for topic in TOPICS:
        queries += start_archive(topic_file_stream(spark, log, topic), topic, ArchivePaths.under(target, topic))
    run_until_done(queries)


def poll_to_feed(spark: SparkSession, root: str) -> DataFrame:
    """All quotes of the providers, carried into the serving feeds by two runs and a repeated one."""
    target = kept_dir(spark, "poll_to_feed", root)
    # Read from the providers' answers once, not by every step of every run.
    stocks, coins = stored(stock_quotes(spark, root), "stock_quotes"), stored(coin_quotes_build(spark, root), "coin_quotes")
    early = F.col("time_now") < SECOND_RUN
    for part in (early, ~early, ~early):
        carry_quotes(stocks.where(part), coins.where(part), target)
    return read_serving_table(spark, f"{target}/feeds").select("feed", "instrument", "price", "volume", "time_now")


def feed_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Quotes of the topics that the backend's feeds lack; each is added to its feed once."""
    work = new_work_dir(spark, "feed_catch_up")
    write_serving_table(feed_rows(read_table(spark, root, "envelopes")), f"{work}/feeds", "envelopes")
    return catch_up(decoded(spark, root), f"{work}/feeds", f"{work}/missing")


def bar_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """The price history after two runs of landed bars and a repeated one."""
    target, bars = kept_dir(spark, "bar_history", root), read_table(spark, root, "price_bars")
    early: Column = F.col("fetched_at") < F.lit(SECOND_RUN).cast("timestamp_ntz")
    for part in (early, ~early, ~early):
        merge_bars(spark, bars.where(part), target)
    return read_history(spark, target)


def price_move_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts on prices that moved ten percent since the last one, raised by two runs over the topics."""
    target, recs = new_work_dir(spark, "price_alerts"), read_table(spark, root, "topic_records")
    early = F.col("timestamp") < F.lit(f"{SECOND_RUN} UTC").cast("timestamp")
    add_alerts(recs.where(early), target)
    return add_alerts(recs.where(~early), target)


def archive_repair(spark: SparkSession, root: str) -> DataFrame:
    """Both old archives, repaired from the records that the topics still hold, and stored by topic."""
    recs = read_table(spark, root, "topic_records")
    held = recs.where(F.col("timestamp") >= F.lit(f"{SECOND_RUN} UTC").cast("timestamp"))
    repaired = repair_archive(old_archive_rows(recs), held)
    stored = f"{new_work_dir(spark, 'archive_repair')}/archives"
    repaired.write.partitionBy("topic").parquet(stored)
    return spark.read.schema(repaired.schema).parquet(stored).select(*COLUMNS, "repaired")
