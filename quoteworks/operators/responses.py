"""Assess provider responses: usable ones carry a quote, the rest get a reason.

A response body is parsed once into a map of top-level entries held as
variants, which keeps JSON numbers apart from quoted text and needs no
schema for the dynamic coin names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteworks.functions.json_objects import END

GLOBAL_QUOTE = "Global Quote"
# Entry name a coin provider uses for its own error report.
COIN_STATUS_ENTRY = "status"


def body_entries(body: Column) -> Column:
    """Top-level entries of a JSON object as map<string, variant>; NULL if the text isn't just one object."""
    framed = F.concat(F.lit("["), body, F.lit(f',{{"{END}":"1"}}]'))
    elements = F.from_json(framed, "array<map<string,variant>>", {"allowSingleQuotes": "false"})
    whole = (F.size(elements) == 2) & F.get(elements, F.lit(1)).getItem(END).isNotNull()
    return F.when(whole, F.get(elements, F.lit(0)))


def is_object(value: Column) -> Column:
    """True when a variant holds a JSON object."""
    return F.startswith(F.to_json(value), F.lit("{"))


def is_number(value: Column) -> Column:
    """True when a variant holds a JSON number (not text, null or a container)."""
    return F.to_json(value).rlike(r"^-?[0-9]")


def variant_number(value: Column) -> Column:
    """A variant's JSON number as a double; anything else gives NULL."""
    return F.when(is_number(value), F.try_variant_get(value, "$", "double"))


def variant_text(value: Column) -> Column:
    """A variant's JSON string; anything else gives NULL."""
    return F.when(F.startswith(F.to_json(value), F.lit('"')), F.try_variant_get(value, "$", "string"))


def global_quote(entries: Column) -> Column:
    """The 'Global Quote' object as map<string, string>, or NULL."""
    quote = F.try_element_at(entries, F.lit(GLOBAL_QUOTE))
    return F.when(is_object(quote), F.try_variant_get(quote, "$", "map<string,string>"))


def has_stock_quote(entries: Column) -> Column:
    return F.coalesce(F.size(global_quote(entries)) > 0, F.lit(False))


def has_coin_entry(entries: Column) -> Column:
    """At least one entry whose value is an object and whose name is not 'status'."""
    found = F.exists(
        F.map_entries(entries),
        lambda e: (e["key"] != F.lit(COIN_STATUS_ENTRY)) & is_object(e["value"]),
    )
    return F.coalesce(found, F.lit(False))


def _assess(responses: DataFrame, provider: str, carries_quote) -> DataFrame:
    entries = body_entries(F.col("body"))
    reason = (
        F.when(F.col("status").isNull(), F.lit("transport"))
        .when(F.col("status") >= 400, F.lit("http"))
        .when(F.col("error").isNotNull(), F.lit("transport"))
        .when(entries.isNull(), F.lit("not_json"))
        .when(~carries_quote(entries), F.lit("no_quote"))
    )
    return responses.withColumn("provider", F.lit(provider)).withColumn("reason", reason).withColumn(
        "usable", F.col("reason").isNull()
    )


def assess_stock_responses(responses: DataFrame) -> DataFrame:
    """Adds provider 'stock', ``usable`` and ``reason`` to fallback stock responses."""
    return _assess(responses, "stock", has_stock_quote)


def assess_coin_responses(responses: DataFrame) -> DataFrame:
    """Adds provider 'coin', ``usable`` and ``reason`` to coin responses."""
    return _assess(responses, "coin", has_coin_entry)


def usable_responses(stock_responses: DataFrame, coin_responses: DataFrame) -> DataFrame:
    """One decision row per stock and coin response; the run never fails on bad rows."""
    cols = ["provider", "request_id", "poll_id", "usable", "reason"]
    return assess_stock_responses(stock_responses).select(*cols).unionByName(
        assess_coin_responses(coin_responses).select(*cols)
    )
