"""Serving side: project decoded quotes, wrap them in backend envelopes,
validate and route received envelopes, and read the stored feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteworks.functions.json_objects import with_json_object
from quoteworks.operators.records import CRYPTO_TOPIC, FINANCIAL_TOPIC
from quoteworks.operators.responses import variant_number, variant_text

# Backend topic names and the feeds they route to; matching is exact.
FEED_OF_TOPIC = {"financial": FINANCIAL_TOPIC, "crypto": CRYPTO_TOPIC}
TOPIC_OF_FEED = {feed: topic for topic, feed in FEED_OF_TOPIC.items()}
# The payload key naming the instrument in each feed.
ID_KEY_OF_FEED = {FINANCIAL_TOPIC: "symbol", CRYPTO_TOPIC: "coin"}

_SERVED_TYPE = "symbol string, coin string, price double, volume double, time_now string"


def feed_topic(topic: Column) -> Column:
    """'financial' for the stock topic, 'crypto' for the coin topic."""
    return F.when(topic == FINANCIAL_TOPIC, F.lit("financial")).when(
        topic == CRYPTO_TOPIC, F.lit("crypto")
    )


def serving_rows(quotes: DataFrame) -> DataFrame:
    """The four served fields and the backend topic of each decoded quote.

    Input has ``topic``, ``partition``, ``offset``, ``instrument``,
    ``price``, ``volume`` and ``time_now``.
    """
    return quotes.select(
        "topic",
        "partition",
        "offset",
        feed_topic(F.col("topic")).alias("feed_topic"),
        "instrument",
        "price",
        "volume",
        "time_now",
    )


def envelope_body(rows: DataFrame) -> Column:
    """JSON text {"topic": t, "data": {id_key: instrument, price, volume, time_now, topic: t}}.

    Every key is written, NULL as null; id_key is 'symbol' or 'coin'.
    """
    options = {"ignoreNullFields": "false"}

    def data(id_key: str) -> Column:
        return F.struct(
            F.col("instrument").alias(id_key),
            F.col("price").alias("price"),
            F.col("volume").alias("volume"),
            F.col("time_now").alias("time_now"),
            F.col("feed_topic").alias("topic"),
        )

    def wrap(id_key: str) -> Column:
        return F.to_json(F.struct(F.col("feed_topic").alias("topic"), data(id_key).alias("data")), options)

    return F.when(F.col("feed_topic") == "financial", wrap("symbol")).otherwise(wrap("coin"))


def wrap_envelopes(rows: DataFrame) -> DataFrame:
    return rows.withColumn("body", envelope_body(rows))


def last_value(entries: Column, key: str) -> Column:
    """Value of the last of ``entries`` that has ``key``."""
    return F.try_element_at(F.filter(entries, lambda x: x["key"] == key), F.lit(-1))["value"]


def assess_envelopes(envelopes: DataFrame) -> DataFrame:
    """Answer each envelope as the backend does and route it to a feed.

    400 unless the body is a JSON object with both keys 'topic' and 'data'
    (a JSON null under 'data' counts).  A 200 envelope goes to
    'financial_data' or 'crypto_data' when its topic is exactly 'financial'
    or 'crypto'; any other topic is dropped but still answered 200.
    Of a repeated key the last value counts.  ``reason`` explains every
    rejected or dropped row.
    """
    read = with_json_object(envelopes, F.col("body"), "map<string,string>", "_top")
    assessed = read.withColumn("_top", F.when(F.col("_top_valid"), F.map_entries("_top"))).drop("_top_valid")
    e = F.col("_top")
    has_topic, has_data = (F.array_contains(e.getField("key"), key) for key in ("topic", "data"))
    topic = last_value(e, "topic")
    status = F.when(e.isNotNull() & has_topic & has_data, F.lit(200)).otherwise(F.lit(400))
    feed = F.when(status == 200, F.when(topic == "financial", F.lit(FINANCIAL_TOPIC)).when(
        topic == "crypto", F.lit(CRYPTO_TOPIC)))
    reason = (
        F.when(e.isNull(), F.lit("not_json_object"))
        .when(~has_topic & ~has_data, F.lit("missing_topic_and_data"))
        .when(~has_topic, F.lit("missing_topic"))
        .when(~has_data, F.lit("missing_data"))
        .when(feed.isNull(), F.lit("unknown_topic"))
    )
    return assessed.withColumn("status", status.cast("int")).withColumn("feed", feed).withColumn(
        "reason", reason
    )


def envelope_decisions(envelopes: DataFrame) -> DataFrame:
    return assess_envelopes(envelopes).select("request_id", "received_at", "status", "feed", "reason")


def feed_rows(envelopes: DataFrame) -> DataFrame:
    """Routed envelopes with the stored payload and its served fields.

    ``payload`` is 'data' as JSON text, NULL for JSON null; ``instrument``
    is data's 'symbol' (stocks) or 'coin' (coins) when it is text; price and
    volume are data's JSON numbers only.
    """
    assessed = assess_envelopes(envelopes).where(F.col("feed").isNotNull())
    # Variants keep the types of values apart, but refuse objects with repeated keys;
    # those are read by field instead, where the last value counts.
    entries = F.map_entries(F.from_json("body", "map<string,variant>"))
    plain = F.from_json(last_value(F.col("_top"), "data"), _SERVED_TYPE)
    assessed = assessed.select("*", F.explode(F.array(F.struct(last_value(entries, "data").alias("data"), entries.isNull().alias("repeats")))).alias("_read"))
    assessed = assessed.withColumn("_plain", F.when(F.col("_read.repeats"), plain))
    d = F.col("_read.data")

    def field(name: str) -> Column:
        return F.try_variant_get(d, f"$['{name}']", "variant")

    def served(value: Column, name: str) -> Column:
        return F.coalesce(value, F.col("_plain").getField(name)).alias(name)

    stock = F.col("feed") == FINANCIAL_TOPIC
    instrument = F.coalesce(
        F.when(stock, variant_text(field("symbol"))).otherwise(variant_text(field("coin"))),
        F.when(stock, F.col("_plain.symbol")).otherwise(F.col("_plain.coin")),
    )
    payload = F.when(F.col("_read.repeats"), last_value(F.col("_top"), "data")).when(~F.is_variant_null(d), F.to_json(d))
    return assessed.select(
        "feed",
        "request_id",
        "received_at",
        payload.alias("payload"),
        instrument.alias("instrument"),
        served(variant_number(field("price")), "price"),
        served(variant_number(field("volume")), "volume"),
        served(variant_text(field("time_now")), "time_now"),
    )
