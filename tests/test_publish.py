"""Publishing quotes to topic logs, on small made-up quotes."""

import json

from quoteworks.operators.publish import publish_records, read_topic_log, write_deliveries, write_topic_log

STOCKS = "symbol string, price double, volume double, high_price double, percentage_change double, time_now string"
COINS = "coin string, price double, market_cap double, change_24h double, time_now string"


def test_log_holds_every_record_and_its_delivery(spark, tmp_path):
    stocks = spark.createDataFrame([("A", float(i), None, 2.0, 0.5, "t") for i in range(5)] + [("", 1.0, 1.0, 1.0, None, "t")], STOCKS)
    coins = spark.createDataFrame([("btc", 9.0, 1.0, None, "t")] * 2, COINS)
    log, deliveries = str(tmp_path / "log"), str(tmp_path / "deliveries")
    write_topic_log(publish_records(stocks, coins), log)
    write_deliveries(spark, log, deliveries)
    rows = read_topic_log(spark, log).collect()
    assert len(rows) == 8
    assert len({r["partition"] for r in rows if r["key"] == b"A"}) == 1
    assert sorted(r["offset"] for r in rows if r["topic"] == "crypto_data") == [0, 1]
    assert [json.loads(r["value"]) for r in rows if r["key"] is None] == [
        {"symbol": "", "price": 1.0, "volume": 1.0, "high_price": 1.0, "percentage_change": None, "time_now": "t"}
    ]
    assert json.loads(next(r["value"] for r in rows if r["key"] == b"btc")) == {
        "symbol": "btc", "price": 9.0, "market_cap": 1.0, "24h_change": None, "volume": "N/A", "time_now": "t"
    }
    places = {(r["topic"], r["partition"], r["offset"]) for r in rows}
    receipts = spark.read.parquet(deliveries).where("file IS NOT NULL AND stored_at IS NOT NULL").collect()
    assert len(receipts) == 8 and {(r["topic"], r["partition"], r["offset"]) for r in receipts} == places


def test_topics_without_records_are_skipped(spark, tmp_path):
    none, coins = spark.createDataFrame([], STOCKS), spark.createDataFrame([("btc", 9.0, 1.0, None, "t")], COINS)
    write_topic_log(publish_records(none, coins), str(tmp_path / "coins"))
    assert [p.name for p in (tmp_path / "coins").glob("topic=*")] == ["topic=crypto_data"]
    write_topic_log(publish_records(none, coins.limit(0)), str(tmp_path / "empty"))
    assert read_topic_log(spark, str(tmp_path / "empty")).count() == 0
