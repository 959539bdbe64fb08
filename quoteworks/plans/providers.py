"""Jobs over the provider landing tables: quotes, failover and provider health."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteworks.functions.numeric import pct_change, to_number
from quoteworks.functions.text import parse_time_text, time_text
from quoteworks.operators import coins, responses, stocks
from quoteworks.operators.blocks import in_blocks
from quoteworks.operators.correlation import pairwise_correlation
from quoteworks.operators.graph import connected_components
from quoteworks.operators.quotes import hour_of
from quoteworks.sources.tables import read_table
from quoteworks.sources.workdir import new_work_dir


def _stock_inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "price_bars"), read_table(spark, root, "stock_responses")


def stock_quotes(spark: SparkSession, root: str) -> DataFrame:
    """One stock quote per poll and symbol: bars first, the fallback response per missing pair."""
    bars, resp = _stock_inputs(spark, root)
    return stocks.failover_by_symbol(stocks.primary_quotes(bars), stocks.fallback_quotes(resp))


def stock_quotes_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the stock quote table and read it back."""
    path = new_work_dir(spark, "stock_quotes")
    quotes = stock_quotes(spark, root)
    quotes.write.parquet(path)
    return spark.read.schema(quotes.schema).parquet(path)


def stock_quotes_poll_scope(spark: SparkSession, root: str) -> DataFrame:
    """Stock quotes with poll-wide failover: an error refetches the whole poll."""
    bars, resp = _stock_inputs(spark, root)
    attempts = read_table(spark, root, "primary_attempts")
    return stocks.failover_by_poll(stocks.primary_quotes(bars), stocks.fallback_quotes(resp), attempts)


def failover_scope_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per poll, where poll-wide and per-symbol failover pick different quotes."""
    keys = ["poll_id", "symbol", "source"]
    poll = stock_quotes_poll_scope(spark, root).select(*keys).withColumn("_p", F.lit(1))
    sym = stock_quotes(spark, root).select(*keys).withColumn("_s", F.lit(1))
    rows = poll.join(sym, keys, "full_outer")
    per_row = rows.groupBy("poll_id").agg(
        F.count(F.when(F.col("_s").isNull(), 1)).alias("only_poll"),
        F.count(F.when(F.col("_p").isNull(), 1)).alias("only_symbol"),
    )
    pairs_p = poll.select("poll_id", "symbol").distinct()
    missing = (
        sym.select("poll_id", "symbol").distinct()
        .join(pairs_p, ["poll_id", "symbol"], "left_anti")
        .groupBy("poll_id").agg(F.count(F.lit(1)).alias("missing_in_poll"))
    )
    out = per_row.join(missing, "poll_id", "full_outer").select(
        "poll_id",
        F.coalesce("only_poll", F.lit(0)).cast("long").alias("only_poll"),
        F.coalesce("only_symbol", F.lit(0)).cast("long").alias("only_symbol"),
        F.coalesce("missing_in_poll", F.lit(0)).cast("long").alias("missing_in_poll"),
    )
    return out.where((F.col("only_poll") > 0) | (F.col("only_symbol") > 0) | (F.col("missing_in_poll") > 0))


def latest_bar(spark: SparkSession, root: str) -> DataFrame:
    """The last bar of each primary fetch, per poll and symbol."""
    return stocks.latest_bars(read_table(spark, root, "price_bars"))


def bar_pct_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of each fetch's last close against the bar before it."""
    return stocks.bar_changes(read_table(spark, root, "price_bars"))


def usable_responses(spark: SparkSession, root: str) -> DataFrame:
    """Decision per provider response: usable, or the reason it is not."""
    return responses.usable_responses(
        read_table(spark, root, "stock_responses"), read_table(spark, root, "coin_responses")
    )


def global_quote_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Every usable fallback response as a typed quote, symbol taken from the body."""
    q = stocks.global_quotes(read_table(spark, root, "stock_responses"))
    return q.select("request_id", "poll_id", "symbol", "price", "volume", "high_price",
                    "percentage_change", "time_now")


def _quote_objects(spark: SparkSession, root: str) -> DataFrame:
    resp = read_table(spark, root, "stock_responses")
    with_gq = resp.withColumn("_gq", responses.global_quote(responses.body_entries(F.col("body"))))
    return with_gq.where(F.size("_gq") > 0)


def prev_close_pct_change(spark: SparkSession, root: str) -> DataFrame:
    """Fallback price against the quoted previous close, from the two text fields."""
    q = _quote_objects(spark, root)
    price = F.try_element_at("_gq", F.lit(stocks.GQ_PRICE))
    prev = F.try_element_at("_gq", F.lit(stocks.GQ_PREVIOUS_CLOSE))
    return q.select(
        "request_id",
        price.alias("price_text"),
        prev.alias("prev_text"),
        pct_change(to_number(price), to_number(prev)).alias("pct_change"),
    )


def numeric_coercion(spark: SparkSession, root: str) -> DataFrame:
    """Every numbered Global Quote field brought to a double or NULL."""
    q = _quote_objects(spark, root)
    fields = q.select("request_id", F.explode("_gq").alias("field", "raw"))
    fields = fields.where(F.startswith("field", F.lit("0")))
    return fields.select("request_id", "field", "raw", to_number(F.col("raw"), allow_percent=True).alias("value"))


def ingest_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Fetch times as second-precision text, and that text parsed back."""
    bars = read_table(spark, root, "price_bars").select("seq", "fetched_at").dropDuplicates(["seq"])
    text = time_text(F.col("fetched_at"))
    return bars.select("seq", "fetched_at", text.alias("time_now"), parse_time_text(text).alias("parsed"))


def coin_quotes_build(spark: SparkSession, root: str) -> DataFrame:
    """One coin quote per usable coin response and wanted coin."""
    q = coins.coin_quotes(read_table(spark, root, "coin_responses"), read_table(spark, root, "watchlist"))
    return q.drop("fetched_at")


def coin_price_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of every usable coin response, metrics read by currency."""
    return coins.coin_price_entries(read_table(spark, root, "coin_responses"))


def watchlist_filter(spark: SparkSession, root: str) -> DataFrame:
    """Entries both requested in the watchlist and returned by the provider."""
    entries = coins.coin_price_entries(read_table(spark, root, "coin_responses"))
    kept = coins.keep_wanted(entries, read_table(spark, root, "watchlist"))
    return kept.select("request_id", "currency", F.col("entry").alias("coin"))


def request_batching(spark: SparkSession, root: str, max_ids: int = 25) -> DataFrame:
    """Wanted coin ids folded into comma-joined requests per currency."""
    return coins.request_batches(read_table(spark, root, "watchlist"), max_ids)


def coin_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How often each wanted coin was returned, and which unwanted entries came."""
    return coins.coin_coverage(read_table(spark, root, "coin_responses"), read_table(spark, root, "watchlist"))


def fallback_share(spark: SparkSession, root: str) -> DataFrame:
    """Per stock, the share of its quotes that came from the fallback provider."""
    quotes = stock_quotes(spark, root)
    per_symbol = quotes.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count(F.when(F.col("source") == "fallback", 1)).alias("fallback"),
    )
    attempts = read_table(spark, root, "primary_attempts").select("poll_id", "symbol").distinct()
    without = (
        attempts.join(quotes.select("poll_id", "symbol").hint("merge"), ["poll_id", "symbol"], "left_anti")
        .groupBy("symbol").agg(F.count(F.lit(1)).alias("polls_without_quote"))
    )
    out = per_symbol.join(without, "symbol", "left")
    return out.select(
        "symbol",
        F.col("quotes").cast("long"),
        F.col("fallback").cast("long"),
        (F.col("fallback") / F.col("quotes")).alias("share"),
        F.coalesce("polls_without_quote", F.lit(0)).cast("long").alias("polls_without_quote"),
    )


def _poll_order(spark: SparkSession, root: str) -> DataFrame:
    """attempted_at of each (poll_id, symbol); copies of an attempt collapse."""
    attempts = read_table(spark, root, "primary_attempts")
    return attempts.groupBy("poll_id", "symbol").agg(F.min("attempted_at").alias("attempted_at"))


def quotes_in_poll_order(spark: SparkSession, root: str) -> DataFrame:
    """Stock quotes with the time of their attempt.

    The order has a row for each poll and symbol.  Its files are small for so many rows, and
    Spark would send all of them to every executor if both sides weren't to be sorted.
    """
    quotes = stock_quotes(spark, root)
    return quotes.join(_poll_order(spark, root).hint("merge"), ["poll_id", "symbol"], "left")


def _poll_sort() -> list[Column]:
    return [F.col("attempted_at").asc_nulls_last(), F.col("poll_id")]


def _symbol_order() -> Window:
    return Window.partitionBy("symbol").orderBy(*_poll_sort())


def _in_poll_blocks(rows: DataFrame, before: int) -> DataFrame:
    """Blocks of each symbol's quotes in poll order; quotes without a time come last."""
    day = F.coalesce(F.to_date("attempted_at"), F.lit("9999-12-31").cast("date"))
    return in_blocks(rows, ["symbol"], day, _poll_sort(), before)


def _block_order() -> Window:
    return Window.partitionBy("symbol", "_block").orderBy(*_poll_sort())


def missing_quote_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive polls in which a watchlist stock got no quote at all."""
    polls = _poll_order(spark, root)
    quoted = stock_quotes(spark, root).select("poll_id", "symbol").distinct().withColumn("_q", F.lit(1))
    marked = polls.join(quoted.hint("merge"), ["poll_id", "symbol"], "left").withColumn("missing", F.col("_q").isNull())
    order = _symbol_order()
    marked = marked.withColumn("_i", F.row_number().over(order)).withColumn(
        "_j", F.row_number().over(Window.partitionBy("symbol", "missing").orderBy(
            F.col("attempted_at").asc_nulls_last(), "poll_id"))
    )
    runs = marked.where("missing").groupBy("symbol", (F.col("_i") - F.col("_j")).alias("_run")).agg(
        F.min(F.struct("_i", "poll_id", "attempted_at")).alias("_first"),
        F.max(F.struct("_i", "poll_id", "attempted_at")).alias("_last"),
        F.count(F.lit(1)).alias("n_polls"),
    )
    return runs.select(
        "symbol",
        F.col("_first.poll_id").alias("first_poll_id"),
        F.col("_last.poll_id").alias("last_poll_id"),
        F.col("n_polls").cast("long"),
        F.col("_first.attempted_at").alias("from_at"),
        F.col("_last.attempted_at").alias("to_at"),
    )


def moving_average_20(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-quote simple moving average of each stock's price."""
    rows = _in_poll_blocks(quotes_in_poll_order(spark, root).where(F.col("price").isNotNull()), 19)
    frame = _block_order().rowsBetween(-19, 0)
    averaged = rows.select(
        "symbol",
        "poll_id",
        "price",
        F.avg("price").over(frame).alias("ma20"),
        F.count("price").over(frame).cast("int").alias("n_window"),
        "_own",
    )
    return averaged.where("_own").drop("_own")


def poll_to_poll_change(spark: SparkSession, root: str) -> DataFrame:
    """Each stock's change from one quoted poll to its next."""
    rows = _in_poll_blocks(quotes_in_poll_order(spark, root), 1)
    order = _block_order()
    rows = rows.withColumn("prev_poll_id", F.lag("poll_id").over(order)).withColumn(
        "prev_price", F.lag("price").over(order)
    ).withColumn("_has_prev", F.lag(F.lit(1)).over(order).isNotNull())
    return rows.where("_own AND _has_prev").select(
        "symbol", "poll_id", "prev_poll_id", "price", "prev_price",
        pct_change(F.col("price"), F.col("prev_price")).alias("change_pct"),
    )


EMA_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("ema", T.DoubleType()),
    ]
)


def ema_of_rows(alpha: float):
    """A pandas function that continues the recursive average ``_carried`` over rows of one symbol.

    Defined as a closure so executors receive it by value and need not
    import this package.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        import pandas

        rows = rows.sort_values(["_t", "poll_id"], na_position="last", kind="mergesort")
        carried = rows["_carried"].iloc[:1].dropna()
        ema = pandas.concat([carried, rows["price"]]).ewm(alpha=alpha, adjust=False).mean().iloc[len(carried) :]
        return pandas.DataFrame(
            {"symbol": rows["symbol"], "poll_id": rows["poll_id"], "price": rows["price"], "ema": ema.to_numpy()}
        )

    return run


def moving_averages(rows: DataFrame, alpha: float) -> DataFrame:
    """``(symbol, poll_id, price, ema)`` of ``(symbol, poll_id, price, attempted_at)``, day by day.

    A day of n prices turns an average e into (1 - alpha)^n * e + s.  These summaries, one row a
    day, are combined in order to give what each day starts from; then all days are
    computed side by side, so no task holds a symbol's whole history.
    """
    rows = rows.select(
        "symbol", "poll_id", "price", F.unix_micros(F.col("attempted_at").cast("timestamp")).alias("_t"),
        F.coalesce(F.to_date("attempted_at"), F.lit("9999-12-31").cast("date")).alias("_day"),
    )
    back = Window.partitionBy("symbol", "_day").orderBy(F.col("_t").desc_nulls_first(), F.desc("poll_id"))
    keep = F.lit(1.0 - alpha)
    days = rows.withColumn("_after", F.row_number().over(back) - 1).groupBy("symbol", "_day").agg(
        F.sum(F.lit(alpha) * F.pow(keep, F.col("_after")) * F.col("price")).alias("s"), F.count("*").alias("n"),
        F.max_by("price", "_after").alias("first"),
    )
    history = days.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("_day", "s", "n", "first"))).alias("_days"))
    start = F.struct(F.col("_days")[0]["first"].alias("ema"), F.array().cast("array<double>").alias("starts"))
    steps = F.aggregate("_days", start, lambda at, day: F.struct(
        (F.pow(keep, day["n"]) * at["ema"] + day["s"]).alias("ema"), F.concat(at["starts"], F.array(at["ema"])).alias("starts"),
    ))
    starts = history.select("symbol", F.explode(F.arrays_zip(F.col("_days._day").alias("_day"), steps["starts"].alias("_carried"))).alias("_s"))
    carried = starts.select("symbol", F.col("_s._day").alias("_day"), F.col("_s._carried").alias("_carried"))
    return rows.join(carried, ["symbol", "_day"]).groupBy("symbol", "_day").applyInPandas(ema_of_rows(alpha), EMA_SCHEMA)


def ema_price(spark: SparkSession, root: str, alpha: float = 0.1) -> DataFrame:
    """Exponential moving average of each stock's quote price, carried across polls."""
    return moving_averages(quotes_in_poll_order(spark, root).where(F.col("price").isNotNull()), alpha)


def provider_price_divergence(spark: SparkSession, root: str, threshold_pct: float = 5.0) -> DataFrame:
    """Primary and fallback prices of the same stock and poll that disagree."""
    bars, resp = _stock_inputs(spark, root)
    primary = stocks.latest_bars(bars).select("poll_id", "symbol", F.col("close").alias("primary_price"))
    fallback = stocks.fallback_quotes(resp).select("poll_id", "symbol", F.col("price").alias("fallback_price"))
    both = primary.join(fallback, ["poll_id", "symbol"]).where(
        F.col("primary_price").isNotNull() & F.col("fallback_price").isNotNull() & (F.col("primary_price") != 0)
    )
    diff = (F.col("fallback_price") - F.col("primary_price")) / F.col("primary_price") * F.lit(100.0)
    return both.select(
        "poll_id", "symbol", "primary_price", "fallback_price", diff.alias("diff_pct"),
        (F.abs(diff) > F.lit(threshold_pct)).alias("flagged"),
    )


def provider_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily requests, failures and empty answers of each provider."""
    attempts = read_table(spark, root, "primary_attempts").where(F.col("outcome") != "skipped")
    primary = attempts.select(
        F.lit("primary").alias("provider"),
        F.to_date("attempted_at").alias("day"),
        (F.col("outcome") == "error").alias("_failed"),
        (F.col("outcome") == "empty").alias("_empty"),
    )

    def assessed(frame: DataFrame, name: str) -> DataFrame:
        return frame.select(
            F.lit(name).alias("provider"),
            F.to_date("fetched_at").alias("day"),
            F.col("reason").isin("transport", "http").alias("_failed"),
            F.col("reason").isin("not_json", "no_quote").alias("_empty"),
        )

    fallback = assessed(responses.assess_stock_responses(read_table(spark, root, "stock_responses")), "stock_fallback")
    coin = assessed(responses.assess_coin_responses(read_table(spark, root, "coin_responses")), "coin")
    rows = primary.unionByName(fallback).unionByName(coin)
    agg = rows.groupBy("provider", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("_failed"), 1)).alias("failed"),
        F.count(F.when(F.col("_empty"), 1)).alias("empty"),
    )
    return agg.select(
        "provider", "day", F.col("requests").cast("long"), F.col("failed").cast("long"),
        F.col("empty").cast("long"),
        ((F.col("failed") + F.col("empty")) / F.col("requests")).alias("failure_rate"),
    )


def _coin_quotes_with_time(spark: SparkSession, root: str) -> DataFrame:
    return coins.coin_quotes(read_table(spark, root, "coin_responses"), read_table(spark, root, "watchlist"))


def coin_market_cap_rank(spark: SparkSession, root: str) -> DataFrame:
    """Coins ranked by market capitalisation within every response."""
    q = _coin_quotes_with_time(spark, root).where(F.col("market_cap").isNotNull())
    w = Window.partitionBy("request_id").orderBy(F.desc("market_cap"), "coin")
    return q.select(
        "request_id", "poll_id", "currency", "coin", "market_cap",
        F.row_number().over(w).alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("request_id")).cast("int").alias("n_ranked"),
    )


def wanted_market_caps(spark: SparkSession, root: str) -> DataFrame:
    """Coin quotes with a market capitalisation, from the latest request of each poll and currency."""
    return coins.latest_request_per_poll(_coin_quotes_with_time(spark, root)).where(F.col("market_cap") > 0)


def coin_dominance(spark: SparkSession, root: str) -> DataFrame:
    """Each wanted coin's share of wanted market capitalisation per poll and currency."""
    q = wanted_market_caps(spark, root)
    total = F.sum("market_cap").over(Window.partitionBy("request_id"))
    return q.select("poll_id", "currency", "coin", "market_cap", (F.col("market_cap") / total).alias("share"))


def implied_fx_rate(spark: SparkSession, root: str, base: str = "usd", quote: str = "eur") -> DataFrame:
    """Median eur/usd rate implied by coins priced in both currencies in a poll."""
    q = coins.latest_request_per_poll(_coin_quotes_with_time(spark, root).where(F.col("price") > 0))
    b = q.where(F.col("currency") == base).select("poll_id", "coin", F.col("price").alias("_b"))
    o = q.where(F.col("currency") == quote).select("poll_id", "coin", F.col("price").alias("_o"))
    pairs = b.join(o, ["poll_id", "coin"])
    return pairs.groupBy("poll_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_coins"),
        F.median(F.col("_o") / F.col("_b")).alias("rate"),
    )


def hourly_coin_returns(spark: SparkSession, root: str, currency: str = "usd") -> DataFrame:
    """Hourly log returns per wanted coin, from the latest quote of each hour.

    A return exists only when the hour just before has a price too.
    """
    q = _coin_quotes_with_time(spark, root).where((F.col("currency") == currency) & (F.col("price") > 0))
    q = q.withColumn("_ts", parse_time_text(F.col("time_now"))).where(F.col("_ts").isNotNull())
    hourly = q.groupBy("coin", hour_of(F.col("_ts")).alias("hour")).agg(
        F.max(F.struct("_ts", "request_id", "price")).getField("price").alias("price")
    )
    prev = hourly.select(
        "coin", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("price").alias("_prev")
    )
    return hourly.join(prev, ["coin", "hour"]).select("coin", "hour", F.ln(F.col("price") / F.col("_prev")).alias("r"))


def coin_return_correlation(spark: SparkSession, root: str, min_hours: int = 24) -> DataFrame:
    """Pearson correlation of hourly returns for every pair of wanted coins.

    Returns are pivoted to one row per hour and one column per watchlist
    coin (a bounded dimension); per-partition sufficient statistics then
    give every pair's correlation over the hours both coins have returns.
    """
    watch = coins.wanted_coins(read_table(spark, root, "watchlist")).where(F.col("currency") == "usd")
    names = sorted(r["coin"] for r in watch.select("coin").collect())
    returns = hourly_coin_returns(spark, root)
    wide = returns.groupBy("hour").pivot("coin", names).agg(F.first("r"))
    return pairwise_correlation(wide, names, min_hours)


def correlated_coin_groups(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Clusters of coins whose hourly returns move together (connected components)."""
    corr = coin_return_correlation(spark, root)
    vertices = corr.select(F.col("coin_a").alias("id")).unionByName(corr.select(F.col("coin_b").alias("id"))).distinct()
    edges = corr.where(F.col("corr") >= threshold).select(F.col("coin_a").alias("src"), F.col("coin_b").alias("dst"))
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("coin"), F.col("component").alias("group_id"), F.col("group_size").cast("long")
    )
