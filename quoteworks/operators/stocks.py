"""Stock quotes from the primary provider's bars and the fallback provider's
Global Quote responses, and the two failover policies that combine them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteworks.functions.numeric import finite_or_null, pct_change, to_number
from quoteworks.functions.text import time_text
from quoteworks.operators.responses import body_entries, global_quote

QUOTE_COLUMNS = ("poll_id", "symbol", "source", "price", "volume", "high_price",
                 "percentage_change", "time_now")
PAIR = ("poll_id", "symbol")

# Fields of a Global Quote object, as the fallback provider names them.
GQ_SYMBOL = "01. symbol"
GQ_HIGH = "03. high"
GQ_PRICE = "05. price"
GQ_VOLUME = "06. volume"
GQ_PREVIOUS_CLOSE = "08. previous close"


def fetch_summary(price_bars: DataFrame) -> DataFrame:
    """One row per (poll_id, symbol): the fetch's distinct bars, newest first.

    Copies of a bar share its seq and are dropped.  The data is clustered
    once on the pair; the de-duplication and the collection of one fetch's
    bars (a handful per fetch) reuse that clustering, so there is a single
    shuffle.  Adds ``last``, ``prev`` (NULL for a single bar) and ``n_bars``.
    """
    distinct = price_bars.repartition(*PAIR).dropDuplicates(["poll_id", "symbol", "seq"])
    bar = F.struct("bar_ts", "seq", "close", "high", "volume", "fetched_at")
    grouped = distinct.groupBy(*PAIR).agg(F.sort_array(F.collect_list(bar), asc=False).alias("_bars"))
    return grouped.select(
        *PAIR,
        F.col("_bars")[0].alias("last"),
        F.try_element_at("_bars", F.lit(2)).alias("prev"),
        F.size("_bars").cast("long").alias("n_bars"),
    )


def latest_bars(price_bars: DataFrame) -> DataFrame:
    """The last bar of each fetch: greatest bar_ts, then greatest seq; values unchanged."""
    s = fetch_summary(price_bars)
    return s.select(
        *PAIR, "last.seq", "last.bar_ts", "last.close", "last.high", "last.volume", "n_bars"
    )


def bar_changes(price_bars: DataFrame) -> DataFrame:
    """Percentage change of each fetch's last close against the bar before it."""
    s = fetch_summary(price_bars)
    return s.select(
        *PAIR,
        F.col("prev.close").alias("prev_close"),
        F.col("last.close").alias("last_close"),
        pct_change(F.col("last.close"), F.col("prev.close")).alias("pct_change"),
    )


def primary_quotes(price_bars: DataFrame) -> DataFrame:
    """Stock quotes built from bars; NaN volume becomes NULL."""
    s = fetch_summary(price_bars)
    return s.select(
        *PAIR,
        F.lit("primary").alias("source"),
        F.col("last.close").alias("price"),
        finite_or_null(F.col("last.volume")).alias("volume"),
        F.col("last.high").alias("high_price"),
        pct_change(F.col("last.close"), F.col("prev.close")).alias("percentage_change"),
        time_text(F.col("last.fetched_at")).alias("time_now"),
    )


def _gq(name: str) -> Column:
    return F.try_element_at(F.col("_gq"), F.lit(name))


def global_quotes(stock_responses: DataFrame) -> DataFrame:
    """Typed quotes from status-200 responses with a non-empty Global Quote.

    Every response gives its own row.  ``symbol`` is the body's symbol as
    written; ``requested`` is the ticker that was asked for.
    """
    with_gq = stock_responses.where(F.col("status") == 200).withColumn(
        "_gq", global_quote(body_entries(F.col("body")))
    )
    with_gq = with_gq.where(F.size("_gq") > 0)
    price = to_number(_gq(GQ_PRICE))
    prev_close = to_number(_gq(GQ_PREVIOUS_CLOSE))
    return with_gq.select(
        "request_id",
        "poll_id",
        _gq(GQ_SYMBOL).alias("symbol"),
        F.col("symbol").alias("requested"),
        price.alias("price"),
        to_number(_gq(GQ_VOLUME)).alias("volume"),
        to_number(_gq(GQ_HIGH)).alias("high_price"),
        pct_change(price, prev_close).alias("percentage_change"),
        time_text(F.col("fetched_at")).alias("time_now"),
        "fetched_at",
        _gq(GQ_PRICE).alias("price_text"),
        _gq(GQ_PREVIOUS_CLOSE).alias("prev_text"),
    )


def fallback_quotes(stock_responses: DataFrame) -> DataFrame:
    """One fallback quote per (poll_id, requested symbol): the latest usable response.

    The greatest fetched_at wins, then the greatest request_id; chosen with
    a max over a struct, a partial aggregation that stays cheap for hot symbols.
    """
    quotes = global_quotes(stock_responses)
    best = F.max(
        F.struct("fetched_at", "request_id", "price", "volume", "high_price",
                 "percentage_change", "time_now")
    )
    chosen = quotes.groupBy("poll_id", F.col("requested").alias("symbol")).agg(best.alias("_q"))
    return chosen.select(
        *PAIR,
        F.lit("fallback").alias("source"),
        "_q.price", "_q.volume", "_q.high_price", "_q.percentage_change", "_q.time_now",
    )


def failover_by_symbol(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """All primary quotes, plus the fallback quote of every pair with no bars.

    Both have at most one quote a pair, so one outer join builds each side once.  A
    union of the two would pass on how its parts were dealt out, which adaptive
    execution changes later, and joins on the pair would then fail.
    """
    values = [c for c in QUOTE_COLUMNS if c not in PAIR]
    second = fallback.select(*PAIR, *(F.col(c).alias(f"_{c}") for c in values))
    both = primary.select(*PAIR, *values).join(second, list(PAIR), "full_outer")
    has_bars = F.col("source").isNotNull()
    return both.select(*PAIR, *(F.when(has_bars, F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in values))


def failover_by_poll(primary: DataFrame, fallback: DataFrame, attempts: DataFrame) -> DataFrame:
    """Poll-wide failover: an error refetches every symbol of the poll.

    Per poll, ``e`` is the lowest watchlist position whose attempt raised.
    Primary quotes at positions below ``e`` are kept (all when nothing
    raised).  If anything raised, or the poll has no primary quote at all,
    every fallback quote of the poll is appended, so a pair may appear
    twice with different sources.
    """
    pair_pos = attempts.groupBy(*PAIR).agg(F.min("pos").alias("pos"))
    poll_error = attempts.groupBy("poll_id").agg(
        F.min(F.when(F.col("outcome") == "error", F.col("pos"))).alias("error_pos")
    )
    primary_polls = primary.select("poll_id").distinct().withColumn("has_primary", F.lit(True))

    kept = (
        primary.join(pair_pos, list(PAIR), "left")
        .join(poll_error, "poll_id", "left")
        .where(F.col("error_pos").isNull() | (F.col("pos") < F.col("error_pos")))
    )
    refetch_polls = (
        fallback.select("poll_id").distinct()
        .join(poll_error, "poll_id", "left")
        .join(primary_polls, "poll_id", "left")
        .where(F.col("error_pos").isNotNull() | F.col("has_primary").isNull())
        .select("poll_id")
    )
    refetched = fallback.join(refetch_polls, "poll_id", "left_semi")
    return kept.select(*QUOTE_COLUMNS).unionByName(refetched.select(*QUOTE_COLUMNS))
