"""Jobs over the quote topics: decode views, quarantine, batches, analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteworks.functions.numeric import pct_change
from quoteworks.functions.text import hour_start_utc, ntz_epoch_seconds, utc_date
from quoteworks.operators import quotes as qops
from quoteworks.operators import records
from quoteworks.operators.blocks import BLOCK_ROWS, in_blocks
from quoteworks.operators.fields import field_profile
from quoteworks.operators.serving import serving_rows, wrap_envelopes
from quoteworks.sources.tables import read_table
from quoteworks.sources.workdir import new_work_dir, shared_work_root

TOPICS = (records.FINANCIAL_TOPIC, records.CRYPTO_TOPIC)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def decoded(spark: SparkSession, root: str) -> DataFrame:
    """Both archives' rows, decoded in one pass, with a common instrument column."""
    return records.decoded_quotes(_records(spark, root))


def deduplicated(spark: SparkSession, root: str) -> DataFrame:
    return qops.dedup_replays(decoded(spark, root))


def bad_record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every record of either topic that cannot be decoded, with the reason."""
    recs = _records(spark, root).where(F.col("topic").isin(*TOPICS))
    return records.quarantine_records(recs)


def stock_quote_decode_strict(spark: SparkSession, root: str) -> DataFrame:
    """Stock records decoded with 32-bit float fields, undecodable ones as NULL rows."""
    recs = _records(spark, root).where(F.col("topic") == records.FINANCIAL_TOPIC)
    return records.decode_stock_strict(recs)


def crypto_quote_decode_strict(spark: SparkSession, root: str) -> DataFrame:
    """Coin records decoded reading only 'coin', with 32-bit float fields."""
    recs = _records(spark, root).where(F.col("topic") == records.CRYPTO_TOPIC)
    return records.decode_coin_strict(recs)


def classify_quote(spark: SparkSession, root: str) -> DataFrame:
    """Tag each decodable message financial or crypto by its keys."""
    return records.classify_records(_records(spark, root))


def serving_projection(spark: SparkSession, root: str) -> DataFrame:
    """Decoded quotes cut to the four served fields and a backend topic."""
    return serving_rows(decoded(spark, root))


def envelope_wrap(spark: SparkSession, root: str) -> DataFrame:
    """Each served quote wrapped in the backend envelope."""
    return wrap_envelopes(serving_rows(decoded(spark, root))).select("topic", "partition", "offset", "body")


def batch_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Records per topic and UTC hour of the record timestamp, undecodable ones included."""
    recs = _records(spark, root)
    return recs.groupBy("topic", hour_start_utc(F.col("timestamp")).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("n_records")
    )


def batch_preview(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    """The first decodable records of each hourly batch, in partition and offset order.

    The row-number limit is applied per task before the shuffle
    (a partial window group limit), so a large batch is cut early.
    """
    q = decoded(spark, root).withColumn("batch_start", hour_start_utc(F.col("timestamp")))
    order = Window.partitionBy("topic", "batch_start").orderBy("partition", "offset")
    ranked = q.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows)
    return ranked.select(
        "topic", "batch_start", "rank", "partition", "offset", "instrument", "price",
        F.col("value").cast("string").alias("raw"),
    )


def key_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Records per topic, partition and key, with each key's share and rank in its topic."""
    recs = _records(spark, root)
    counts = recs.groupBy("topic", "partition", F.col("key").cast("string").alias("key")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_topic = Window.partitionBy("topic")
    order = per_topic.orderBy(F.desc("n"), F.col("key").asc_nulls_last(), "partition")
    return counts.select(
        "topic", "partition", "key", F.col("n").cast("long"),
        (F.col("n") / F.sum("n").over(per_topic)).alias("share"),
        F.row_number().over(order).alias("rank"),
    )


def record_lag_report(spark: SparkSession, root: str, late_seconds: float = 300.0) -> DataFrame:
    """How far record times trail the quotes' own times, per topic and UTC day."""
    q = decoded(spark, root).where(F.col("ts").isNotNull())
    lag = F.unix_micros("timestamp") / F.lit(1e6) - ntz_epoch_seconds(F.col("ts"))
    q = q.withColumn("lag_seconds", lag)
    return q.groupBy("topic", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("lag_seconds") > late_seconds, 1)).alias("late"),
        F.count(F.when(F.col("lag_seconds") < 0, 1)).alias("negative"),
        F.max("lag_seconds").alias("max_lag"),
    )


def quote_replay_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Archived quotes with republished copies removed, first occurrence kept."""
    d = deduplicated(spark, root)
    return d.select("topic", "partition", "offset", "instrument", "price", "time_now", "copies")


def daily_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low, close and count per instrument."""
    return qops.daily_bars(deduplicated(spark, root))


def hourly_price_grid(spark: SparkSession, root: str, carry: int = 24) -> DataFrame:
    """All instruments on one hourly grid, each last price carried over up to ``carry`` quiet hours."""
    return qops.hourly_grid(deduplicated(spark, root), carry)


def topic_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the messages and their JSON types per topic and day."""
    return field_profile(_records(spark, root).where(F.col("topic").isin(*TOPICS)))


def hourly_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted average stock price per symbol and hour."""
    d = deduplicated(spark, root).where(
        (F.col("topic") == records.FINANCIAL_TOPIC)
        & F.col("instrument").isNotNull() & F.col("ts").isNotNull()
        & F.col("price").isNotNull() & (F.col("volume") > 0)
    )
    agg = d.groupBy(F.col("instrument").alias("symbol"), qops.hour_of(F.col("ts")).alias("hour")).agg(
        F.sum(F.col("price") * F.col("volume")).alias("_pv"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select("symbol", "hour", (F.col("_pv") / F.col("volume")).alias("vwap"), "volume", F.col("n").cast("long"))


def daily_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of quote-to-quote log returns per instrument and day."""
    r = qops.with_log_returns(deduplicated(spark, root), per_day=True).where(F.col("r").isNotNull())
    agg = r.groupBy("topic", "instrument", "day").agg(
        F.count(F.lit(1)).alias("n_returns"), F.stddev_samp("r").alias("volatility")
    )
    return agg.where(F.col("n_returns") >= 2).select(
        "topic", "instrument", "day", F.col("n_returns").cast("long"), "volatility"
    )


def top_movers_daily(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The instruments with the largest daily gains and losses per topic."""
    bars = qops.daily_bars(deduplicated(spark, root)).where(F.col("open") != 0)
    bars = bars.withColumn("change_pct", pct_change(F.col("close"), F.col("open")))
    up = Window.partitionBy("topic", "day").orderBy(F.desc("change_pct"), "instrument")
    down = Window.partitionBy("topic", "day").orderBy(F.asc("change_pct"), "instrument")

    def ranked(direction: str, order: Window) -> DataFrame:
        return bars.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
            "topic", "day", F.lit(direction).alias("direction"), "rank", "instrument", "change_pct"
        )

    return ranked("up", up).unionByName(ranked("down", down))


def return_spikes(quotes: DataFrame, lookback: int, min_history: int, z_limit: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each return against the ``lookback`` returns before it; a long history is read in blocks."""
    rows = qops.priced(quotes).where("price > 0").select("topic", "instrument", "ts", "partition", "offset", "price")
    order = ["ts", "partition", "offset"]
    # One price more than returns, as the first return needs the price before it.
    rows = in_blocks(rows, ["topic", "instrument"], qops.hour_of(F.col("ts")), order, lookback + 1, block_rows)
    block = Window.partitionBy("topic", "instrument", "_block").orderBy(*order)
    prior = block.rowsBetween(-lookback, -1)
    r = rows.withColumn("r", F.ln(F.col("price") / F.lag("price").over(block))).where("r IS NOT NULL")
    r = r.withColumn("mu", F.avg("r").over(prior)).withColumn("sd", F.stddev_samp("r").over(prior)).withColumn("n_prior", F.count("r").over(prior))
    r = r.where(F.col("_own") & (F.col("n_prior") >= min_history) & (F.col("sd") > 0))
    z = (F.col("r") - F.col("mu")) / F.col("sd")
    return r.select("topic", "partition", "offset", "instrument", "r", z.alias("z"), (F.abs(z) > z_limit).alias("flagged"))


def price_spike_flags(
    spark: SparkSession, root: str, lookback: int = 50, min_history: int = 10, z_limit: float = 4.0
) -> DataFrame:
    """Quotes whose return is extreme against the instrument's previous returns."""
    return return_spikes(deduplicated(spark, root), lookback, min_history, z_limit)


def latest_quote_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Each instrument's most recent archived quote and its move from the one before.

    Only the two newest rows per instrument are needed; the row-number
    limit runs per task before the shuffle, so a hot instrument sends two
    rows per task rather than all of them.
    """
    q = decoded(spark, root).where(F.col("instrument").isNotNull())
    order = Window.partitionBy("topic", "instrument").orderBy(
        F.col("ts").desc_nulls_last(), F.desc("timestamp"), F.desc("partition"), F.desc("offset")
    )
    top2 = q.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= 2)
    pair = top2.groupBy("topic", "instrument").agg(
        F.max(F.when(F.col("_r") == 1, F.struct("price", "ts"))).alias("_last"),
        F.max(F.when(F.col("_r") == 2, F.struct("price"))).alias("_prev"),
    )
    counts = q.groupBy("topic", "instrument").agg(F.count(F.lit(1)).alias("n_quotes"))
    out = pair.join(counts, ["topic", "instrument"])
    return out.select(
        "topic", "instrument",
        F.col("_last.price").alias("price"), F.col("_last.ts").alias("ts"),
        F.col("_prev.price").alias("prev_price"),
        pct_change(F.col("_last.price"), F.col("_prev.price")).alias("change_pct"),
        F.col("n_quotes").cast("long"),
    )


def stale_instruments(spark: SparkSession, root: str, hours: float = 6.0) -> DataFrame:
    """Instruments whose last quote is older than ``hours`` at the end of the data."""
    q = decoded(spark, root).where(F.col("instrument").isNotNull() & F.col("ts").isNotNull())
    last = q.groupBy("topic", "instrument").agg(F.max("ts").alias("last_ts"))
    # One row per instrument: a bounded frame, so the global maximum is cheap.
    as_of = F.max("last_ts").over(Window.partitionBy(F.lit(0)))
    gap = (ntz_epoch_seconds(as_of) - ntz_epoch_seconds(F.col("last_ts"))) / F.lit(3600.0)
    out = last.withColumn("hours_stale", gap)
    return out.where(F.col("hours_stale") > hours).select("topic", "instrument", "last_ts", "hours_stale")


def approx_distinct_instruments(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys and exact record counts per topic and UTC day (HyperLogLog++)."""
    recs = _records(spark, root)
    return recs.groupBy("topic", utc_date(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("key", rsd).alias("approx_keys"),
        F.count(F.lit(1)).alias("exact_records"),
    )


def approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate daily price quartiles and 99th percentile per instrument."""
    q = decoded(spark, root).where(
        F.col("instrument").isNotNull() & F.col("ts").isNotNull() & F.col("price").isNotNull()
    )
    probs = [0.25, 0.5, 0.75, 0.99]
    agg = q.groupBy("topic", "instrument", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("price", probs, accuracy).alias("_p")
    )
    return agg.select(
        "topic", "instrument", "day", F.col("n").cast("long"),
        *[F.col("_p")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )


def frequent_keys(recs: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Keys with at least ``share`` of their topic's keyed records, in one pass with bounded memory.

    Every task keeps a summary of at most ``tracked`` keys for each topic, and summaries are merged.
    ``est_count`` is never below the true count, and above it by a few times one in ``tracked``
    of the topic's records at most.
    """
    most = 2 * int(1 / share)
    keyed = recs.where(F.col("key").isNotNull()).select("topic", F.col("key").cast("string").alias("key"))
    found = keyed.groupBy("topic").agg(F.expr(f"approx_top_k(key, {most}, {tracked})").alias("_keys"), F.count(F.lit(1)).alias("_total"))
    keys = found.select("topic", "_total", F.inline("_keys").alias("key", "est_count"))
    return keys.where(F.col("est_count") >= F.col("_total") * share).select("topic", "key", "est_count")


def heavy_hitter_keys(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``share`` of their topic's keyed records."""
    return frequent_keys(_records(spark, root), share)


def quote_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20240506) -> DataFrame:
    """A reproducible Bernoulli sample of the archived quotes.

    Each row is kept when a seeded hash of its record identity falls below
    ``fraction``, so the sample does not depend on partitioning or order.
    """
    q = decoded(spark, root)
    u = F.pmod(F.xxhash64(F.lit(seed), "topic", "partition", "offset"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return q.where(u < fraction).select("topic", "partition", "offset", "instrument", "price")


def linear_trend_forecast(spark: SparkSession, root: str, min_days: int = 5) -> DataFrame:
    """Least-squares trend of daily closes per instrument and the next day's forecast."""
    bars = qops.daily_bars(deduplicated(spark, root))
    first = F.min("day").over(Window.partitionBy("topic", "instrument"))
    pts = bars.withColumn("x", F.datediff("day", first).cast("double")).withColumn("y", F.col("close"))
    fit = pts.groupBy("topic", "instrument").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("_r2"),
        F.max("x").alias("_last_x"),
        (F.max("y") == F.min("y")).alias("_flat"),
    )
    fit = fit.where(F.col("n_days") >= min_days)
    return fit.select(
        "topic", "instrument", F.col("n_days").cast("long"), "slope", "intercept",
        (F.col("intercept") + F.col("slope") * (F.col("_last_x") + 1)).alias("forecast"),
        F.when(~F.col("_flat"), F.col("_r2")).alias("r2"),
    )


def keyed_json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Built stock quotes as topic key and value bytes, checked by decoding them back."""
    from quoteworks.plans.providers import stock_quotes
    from quoteworks.operators.publish import encode_stock_records

    encoded = encode_stock_records(stock_quotes(spark, root))
    decoded_back = records.with_parsed_value(encoded)
    msg = F.col("_msg")
    same = F.lit(True)
    for name in records.STOCK_FIELDS:
        back = msg.getField(name)
        if name in records.STOCK_NUMERIC:
            back = records.to_number(back)
        same = same & F.col(name).eqNullSafe(back)
    ok = F.col("_reason").isNull() & same
    return decoded_back.select("poll_id", "symbol", "key", "value", ok.alias("roundtrip"))


def publish_quotes(spark: SparkSession, root: str, path: str, partitions: int = 3) -> DataFrame:
    """Write every built stock and coin quote to a new topic log at ``path`` and read the log."""
    from quoteworks.operators.publish import publish_records, read_topic_log, write_topic_log
    from quoteworks.plans.providers import coin_quotes_build, stock_quotes

    write_topic_log(publish_records(stock_quotes(spark, root), coin_quotes_build(spark, root), partitions), path)
    return read_topic_log(spark, path).select("topic", "key", "value", "partition", "offset")


def quote_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish every built stock and coin quote as a keyed JSON record of its topic."""
    published = publish_quotes(spark, root, new_work_dir(spark, "published"))
    return published.select("topic", "key", F.col("value").cast("string").alias("value"), "partition")


def topic_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the quote records to a topic log, with a table of deliveries beside it, and read the log."""
    from quoteworks.operators.publish import write_deliveries

    folder = new_work_dir(spark, "topic_sink")
    published = publish_quotes(spark, root, f"{folder}/log")
    write_deliveries(spark, f"{folder}/log", f"{folder}/deliveries")
    return published


def approx_hourly_volume_sketch(spark: SparkSession, root: str) -> DataFrame:
    """Mergeable per-hour sketches of stock volume per symbol.

    Each row holds a KLL quantile sketch and an HLL distinct-count sketch of
    the hour's volumes.  Sketches of any set of hours merge without the raw
    rows (``volume_over_range``), so quantile and distinct questions over
    arbitrary time ranges are answered from the small sketch table.
    """
    q = decoded(spark, root).where(
        (F.col("topic") == records.FINANCIAL_TOPIC) & F.col("instrument").isNotNull()
        & F.col("ts").isNotNull() & F.col("volume").isNotNull()
    )
    return q.groupBy(F.col("instrument").alias("symbol"), qops.hour_of(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.kll_sketch_agg_double("volume").alias("volume_kll"),
        F.hll_sketch_agg(F.col("volume").cast("string")).alias("volume_hll"),
    )


def volume_over_range(sketches: DataFrame, start, end, probs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Merge hourly sketches with ``start <= hour < end`` into per-symbol answers."""
    window = sketches.where((F.col("hour") >= F.lit(start)) & (F.col("hour") < F.lit(end)))
    merged = window.groupBy("symbol").agg(
        F.sum("n").alias("n"),
        F.kll_merge_agg_double("volume_kll").alias("_kll"),
        F.hll_union_agg("volume_hll").alias("_hll"),
    )
    cols = [F.kll_sketch_get_quantile_double("_kll", F.lit(p)).alias(f"q{int(p * 100)}") for p in probs]
    return merged.select("symbol", "n", *cols, F.hll_sketch_estimate("_hll").alias("distinct_volumes"))


def symbol_return_clusters(spark: SparkSession, root: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster stocks by their daily return and volatility profile into ``k`` groups.

    Features per symbol: mean and standard deviation of daily close-to-open
    returns, and mean intraday volatility, standardised; Spark ML's
    distributed k-means assigns the groups.  Symbols with fewer than two
    days have no profile and are left out.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    bars = qops.daily_bars(deduplicated(spark, root)).where(
        (F.col("topic") == records.FINANCIAL_TOPIC) & (F.col("open") != 0)
    )
    bars = bars.withColumn("ret", (F.col("close") - F.col("open")) / F.col("open"))
    vol = daily_volatility(spark, root).where(F.col("topic") == records.FINANCIAL_TOPIC)
    per_day = bars.join(vol.select("instrument", "day", "volatility"), ["instrument", "day"], "left")
    profile = per_day.groupBy(F.col("instrument").alias("symbol")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("ret").alias("mean_return"),
        F.stddev_samp("ret").alias("return_sd"),
        F.coalesce(F.avg("volatility"), F.lit(0.0)).alias("mean_volatility"),
    ).where(F.col("n_days") >= 2)
    # One row a symbol; scaling and clustering read it again and again.
    shared_work_root(spark)
    profile = profile.checkpoint()
    if profile.isEmpty():
        return profile.withColumn("cluster", F.lit(0)).select("symbol", "n_days", "mean_return", "return_sd", "mean_volatility", "cluster")
    features = VectorAssembler(inputCols=["mean_return", "return_sd", "mean_volatility"], outputCol="_raw").transform(profile)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(features).transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "symbol", "n_days", "mean_return", "return_sd", "mean_volatility", F.col("cluster").cast("int")
    )


def quote_anomaly_model(
    spark: SparkSession, root: str, train_share: float = 0.75, z_limit: float = 6.0, stuck_run: int = 3
) -> DataFrame:
    """Learn each instrument's normal returns and score later quotes for anomalies.

    The model per topic and instrument is the median and the median absolute
    deviation of its quote-to-quote log returns over the first
    ``train_share`` of the time span (robust to the very ticks it should
    catch).  Every later quote gets a robust z-score; ``bad_tick`` flags
    |z| above ``z_limit`` and ``stuck`` flags a price repeated for at least
    ``stuck_run`` consecutive quotes.  ``score`` is |z|, or ``z_limit`` for a
    stuck quote without a larger z.
    """
    rows = qops.with_log_returns(deduplicated(spark, root), per_day=False)
    order = Window.partitionBy("topic", "instrument").orderBy("ts", "partition", "offset")
    change = F.when(F.lag("price").over(order) == F.col("price"), 0).otherwise(1)
    rows = rows.withColumn("_new_run", change).withColumn("_run_id", F.sum("_new_run").over(order))
    run = Window.partitionBy("topic", "instrument", "_run_id").orderBy("ts", "partition", "offset")
    rows = rows.withColumn("run_length", F.row_number().over(run))
    span = rows.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    if span["lo"] is None:
        cutoff = None
    else:
        cutoff = span["lo"] + (span["hi"] - span["lo"]) * train_share
    train = rows.where(F.col("r").isNotNull() & (F.col("ts") < F.lit(cutoff)))
    model = train.groupBy("topic", "instrument").agg(
        F.percentile_approx("r", 0.5, 10000).alias("median_r"),
        F.count(F.lit(1)).alias("n_train"),
    )
    dev = train.join(model, ["topic", "instrument"]).groupBy("topic", "instrument").agg(
        F.percentile_approx(F.abs(F.col("r") - F.col("median_r")), 0.5, 10000).alias("mad_r")
    )
    model = model.join(dev, ["topic", "instrument"])
    scored = rows.where(F.col("ts") >= F.lit(cutoff)).join(model, ["topic", "instrument"], "left")
    z = F.try_divide(F.col("r") - F.col("median_r"), F.col("mad_r") * F.lit(1.4826))
    scored = scored.withColumn("robust_z", z)
    bad = F.coalesce(F.abs("robust_z") > z_limit, F.lit(False))
    stuck = F.col("run_length") >= stuck_run
    score = F.greatest(F.coalesce(F.abs("robust_z"), F.lit(0.0)), F.when(stuck, F.lit(z_limit)).otherwise(F.lit(0.0)))
    score = F.when(F.col("n_train").isNotNull(), score)  # an instrument without training quotes has no score
    return scored.select(
        "topic", "partition", "offset", "instrument", "ts", "price", "r", "robust_z", "run_length",
        bad.alias("bad_tick"), stuck.alias("stuck"), score.alias("score"),
    )
