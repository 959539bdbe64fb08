"""Topics, archives and feeds that outlive a run: repeated and cut-off runs change nothing; all quotes are made up."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quoteworks.operators.publish import publish_new
from quoteworks.operators.serving import feed_rows
from quoteworks.plans import delivery, streams
from quoteworks.plans.providers import coin_quotes_build, stock_quotes
from quoteworks.sources.tables import read_table
from quoteworks.streaming.feeds import catch_up, read_serving_table, write_serving_table

STOCKS = "poll_id long, symbol string, price double, volume double, high_price double, percentage_change double, time_now string"
COINS = "request_id long, coin string, price double, market_cap double, change_24h double, time_now string"


def quotes_of(rows):
    return Counter((r["feed"], r["instrument"], r["price"], r["volume"], r["time_now"]) for r in rows.collect())


def test_runs_on_the_same_targets_carry_every_quote_once(spark, tmp_path):
    target, t = str(tmp_path / "kept"), "2024-05-06 10:00:0"
    stocks = [(1, "A", 1.5, None, None, None, t + "0"), (2, "A", 1.5, None, None, None, t + "0"), (3, "", None, float("nan"), 1.0, None, t + "3")]
    coins = [(1, "btc", 0.1, 2.0, None, t + "1"), (2, "btc", 0.1, 2.0, None, t + "1")]

    def run(some_stocks, some_coins):
        delivery.carry_quotes(spark.createDataFrame(some_stocks, STOCKS), spark.createDataFrame(some_coins, COINS), target)
        log = spark.read.parquet(f"{target}/topics")
        assert log.select("topic", "partition", "offset").distinct().count() == log.count()
        archived = sum(spark.read.parquet(f"{target}/archive/{name}").count() for name in ("financial_data", "crypto_data"))
        assert archived == log.count()
        return quotes_of(read_serving_table(spark, f"{target}/feeds"))

    run(stocks[:2], [])
    both = run(stocks[1:], coins)
    assert both == Counter({
        ("financial_data", "A", 1.5, None, t + "0"): 2, ("financial_data", "", None, None, t + "3"): 1,
        ("crypto_data", "btc", 0.1, None, t + "1"): 2,
    })
    assert run(stocks, coins) == both
    # A run that ended after publishing is completed by the next one.
    late = spark.createDataFrame([("financial_data", b"B", b'{"symbol":"B","price":2}', 0, "x", t)], "topic string, key binary, value binary, partition int, quote_id string, quoted_at string")
    publish_new(late, f"{target}/topics")
    assert run([], []) - both == Counter({("financial_data", "B", 2.0, None, None): 1})


def test_all_built_quotes_reach_their_feed(spark, sf0001):
    stocks = stock_quotes(spark, sf0001).select(F.lit("financial_data").alias("feed"), F.col("symbol").alias("instrument"), "price", "volume", "time_now")
    coins = coin_quotes_build(spark, sf0001).select(F.lit("crypto_data").alias("feed"), F.col("coin").alias("instrument"), "price", "volume", "time_now")
    assert quotes_of(delivery.poll_to_feed(spark, sf0001)) == quotes_of(stocks) + quotes_of(coins)


def test_answers_of_the_providers_are_read_once_for_all_runs(spark, sf0001, monkeypatch):
    given = []
    monkeypatch.setattr(delivery, "carry_quotes", lambda *quotes_and_target: given.append(quotes_and_target[:2]))
    monkeypatch.setattr(delivery, "read_serving_table", lambda *_: spark.createDataFrame([], "feed string, instrument string, price double, volume double, time_now string"))
    delivery.poll_to_feed(spark, sf0001)
    files = [file for quotes in given for table in quotes for file in table.inputFiles()]
    assert len(given) == 3 and files and not any(sf0001 in file for file in files)


def test_only_missing_quotes_are_added_and_once(spark, tmp_path):
    path = str(tmp_path / "feeds")
    body = '{"topic":"financial","data":{"symbol":%s,"price":%s,"volume":null,"time_now":"t","topic":"financial"}}'
    envelopes = [(1, body % ('"A"', "1.0")), (2, body % ("null", "2")), (3, '{"topic":"crypto","data":null}')]
    received = spark.createDataFrame(envelopes, "request_id long, body string").withColumn("received_at", F.current_timestamp())
    write_serving_table(feed_rows(received), path, "first")
    rows = [("financial_data", 0, 5, "A", 1.0), ("financial_data", 0, 6, None, 2.0), ("crypto_data", 0, 1, None, None),
            ("financial_data", 1, 2, "A", 3.0), ("financial_data", 0, 9, "A", 3.0), ("crypto_data", 2, 7, "A", 1.0), ("financial_data", 0, 3, "a", 1.0)]
    quotes = spark.createDataFrame(rows, "topic string, partition int, offset long, instrument string, price double").withColumns(
        {"volume": F.lit(None).cast("double"), "time_now": F.when(F.col("instrument").isNotNull() | F.col("price").isNotNull(), F.lit("t"))})
    found = catch_up(quotes, path, str(tmp_path / "report-1"))
    assert sorted((r["feed"], r["partition"], r["offset"], r["price"], r["copies"]) for r in found.collect() if r["price"]) == [
        ("crypto_data", 2, 7, 1.0, 1), ("financial_data", 0, 3, 1.0, 1), ("financial_data", 0, 9, 3.0, 2)]
    assert found.count() == 4  # a feed row without a payload matches nothing, not even an empty quote
    assert catch_up(quotes, path, str(tmp_path / "report-2")).count() == 0
    stored = read_serving_table(spark, path)
    assert stored.count() == 7 and stored.select("request_id").distinct().count() == 7


def test_feeds_of_real_envelopes_are_complete_after_one_run(spark, sf0001, tmp_path):
    from quoteworks.plans.topics import decoded

    path = str(tmp_path / "feeds")
    write_serving_table(feed_rows(read_table(spark, sf0001, "envelopes")), path, "envelopes")
    assert catch_up(decoded(spark, sf0001), path, str(tmp_path / "report-1")).count() > 0
    assert catch_up(decoded(spark, sf0001), path, str(tmp_path / "report-2")).count() == 0


@pytest.mark.parametrize("job", [streams.archive_compaction, streams.serving_push, delivery.bar_history_merge])
def test_a_second_run_finds_and_keeps_the_table_of_the_first(spark, sf0001, job):
    first, files = (lambda df: (Counter(map(str, df.collect())), set(df.inputFiles())))(job(spark, sf0001))
    again = job(spark, sf0001)
    assert Counter(map(str, again.collect())) == first and first
    if job is streams.serving_push:
        posted = set(again.inputFiles()) - files
        assert files <= set(again.inputFiles()) and not (posted and spark.read.parquet(*posted).count())
