"""Decode topic records into typed quotes, quarantine what cannot be decoded.

A record is decodable when its value is UTF-8 text of a JSON object (a bare
NaN number token is accepted).  Values are parsed once with every field as
text, so a quoted number, a JSON number and 'N/A' all survive the parse and
are coerced afterwards; a truncated or non-object value, or one with anything
behind the object, is quarantined instead.

The strict decoders reproduce a consumer that declares 32-bit float fields:
numeric text then becomes NULL and large values are rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteworks.functions.json_objects import END, with_json_object
from quoteworks.functions.numeric import to_number
from quoteworks.functions.text import parse_time_text

FINANCIAL_TOPIC = "financial_data"
CRYPTO_TOPIC = "crypto_data"

# Field names of the two quote messages, in wire order.
STOCK_FIELDS = ("symbol", "price", "volume", "high_price", "percentage_change", "time_now")
COIN_FIELDS = ("coin", "price", "market_cap", "24h_change", "volume", "time_now")
STOCK_NUMERIC = ("price", "volume", "high_price", "percentage_change")
COIN_NUMERIC = ("price", "market_cap", "24h_change", "volume")

# Every field any quote message can carry, read as text.
_ALL_FIELDS = ("symbol", "coin", "price", "volume", "high_price", "percentage_change",
               "market_cap", "24h_change", "time_now")
_TEXT_TYPE = "struct<" + ",".join(f"`{name}`:string" for name in (*_ALL_FIELDS, END)) + ">"


def value_text(value: Column) -> Column:
    """The record value as text, NULL when it is not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def key_text(key: Column) -> Column:
    """The record key as UTF-8 text; NULL when missing or empty."""
    return F.nullif(key.cast("string"), F.lit(""))


def with_parsed_value(records: DataFrame, type_name: str = _TEXT_TYPE) -> DataFrame:
    """Add ``_msg`` (the value parsed with text fields) and ``_reason``.

    ``_reason`` is NULL for a decodable record, else 'null', 'empty' or
    'malformed'.
    """
    parsed = with_json_object(records, value_text(F.col("value")), type_name, "_msg")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(F.octet_length("value") == 0, F.lit("empty"))
        .when(~F.col("_msg_valid"), F.lit("malformed"))
    )
    return parsed.withColumn("_reason", reason).drop("_msg_valid")


def _field(name: str) -> Column:
    return F.col("_msg").getField(name)


def _stock_columns() -> list[Column]:
    cols = [_field("symbol").alias("symbol")]
    cols += [to_number(_field(name)).alias(name) for name in STOCK_NUMERIC]
    cols += [_field("time_now").alias("time_now"), parse_time_text(_field("time_now")).alias("ts")]
    return cols


def _coin_instrument() -> Column:
    return F.coalesce(_field("coin"), _field("symbol"), key_text(F.col("key")))


def _coin_columns() -> list[Column]:
    cols = [_coin_instrument().alias("coin")]
    cols += [to_number(_field(name)).alias(name) for name in COIN_NUMERIC]
    cols += [_field("time_now").alias("time_now"), parse_time_text(_field("time_now")).alias("ts")]
    return cols


def decode_stock_records(records: DataFrame) -> DataFrame:
    """Typed stock quotes from decodable records of any input; keeps partition and offset."""
    parsed = with_parsed_value(records).where(F.col("_reason").isNull())
    return parsed.select(*_stock_columns(), "partition", "offset")


def decode_coin_records(records: DataFrame) -> DataFrame:
    """Typed coin quotes; the coin is 'coin', else 'symbol', else the record key."""
    parsed = with_parsed_value(records).where(F.col("_reason").isNull())
    return parsed.select(*_coin_columns(), "partition", "offset")


def quarantine_records(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with the reason and the raw value text."""
    parsed = with_parsed_value(records).where(F.col("_reason").isNotNull())
    return parsed.select(
        "topic", "partition", "offset", F.col("_reason").alias("reason"),
        F.col("value").cast("string").alias("raw"),
    )


def decoded_quotes(records: DataFrame) -> DataFrame:
    """Both topics decoded in one parse, with a common ``instrument`` column.

    Columns a topic does not carry are NULL for its rows, so grouping on all
    value columns compares exactly that topic's decoded fields.
    """
    parsed = with_parsed_value(records.where(F.col("topic").isin(FINANCIAL_TOPIC, CRYPTO_TOPIC)))
    parsed = parsed.where(F.col("_reason").isNull())
    is_stock = F.col("topic") == FINANCIAL_TOPIC
    number = {name: to_number(_field(name)) for name in set(STOCK_NUMERIC) | set(COIN_NUMERIC)}
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        F.when(is_stock, _field("symbol")).otherwise(_coin_instrument()).alias("instrument"),
        number["price"].alias("price"),
        number["volume"].alias("volume"),
        F.when(is_stock, number["high_price"]).alias("high_price"),
        F.when(is_stock, number["percentage_change"]).alias("percentage_change"),
        F.when(~is_stock, number["market_cap"]).alias("market_cap"),
        F.when(~is_stock, number["24h_change"]).alias("change_24h"),
        _field("time_now").alias("time_now"),
        parse_time_text(_field("time_now")).alias("ts"),
        "value",
    )


VALUE_COLUMNS = ("instrument", "price", "volume", "high_price", "percentage_change",
                 "market_cap", "change_24h", "time_now")


def _strict_schema(names: tuple[str, ...], float_fields: tuple[str, ...]) -> T.StructType:
    return T.StructType(
        [T.StructField(n, T.FloatType() if n in float_fields else T.StringType()) for n in names]
    )


def decode_stock_strict(records: DataFrame) -> DataFrame:
    """Stock records decoded with the consumer's declared float schema.

    Only JSON numbers fill numeric fields, rounded to 32-bit floats; numeric
    text gives NULL.  NULL, empty or malformed values give all-NULL fields.
    """
    schema = _strict_schema(STOCK_FIELDS, STOCK_NUMERIC)
    msg = F.from_json(value_text(F.col("value")), schema)
    return records.select(
        *[msg.getField(name).alias(name) for name in STOCK_FIELDS], "partition", "offset"
    )


def decode_coin_strict(records: DataFrame) -> DataFrame:
    """Coin records decoded with the consumer's declared schema; reads only 'coin'."""
    schema = _strict_schema(COIN_FIELDS, COIN_NUMERIC)
    msg = F.from_json(value_text(F.col("value")), schema)
    return records.select(
        *[msg.getField(name).alias(name) for name in COIN_FIELDS], "partition", "offset"
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Tag each decodable message by the keys it carries, whatever its topic.

    'financial' if the object has the key 'symbol' (even when null), else
    'crypto' if it has 'coin', else NULL.  Keys of nested objects don't count.
    """
    parsed = with_parsed_value(records, "map<string,string>").where(F.col("_reason").isNull())
    keys = F.map_keys("_msg")
    kind = F.when(F.array_contains(keys, "symbol"), F.lit("financial")).when(F.array_contains(keys, "coin"), F.lit("crypto"))
    return parsed.select("topic", "partition", "offset", kind.alias("kind"))


DECODERS_BATCH = {FINANCIAL_TOPIC: decode_stock_records, CRYPTO_TOPIC: decode_coin_records}
