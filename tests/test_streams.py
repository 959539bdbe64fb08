"""Streaming jobs: restart on a checkpoint, stream/batch parity, push delivery, replay safety."""

from pyspark.sql import functions as F

from quoteworks.operators import records
from quoteworks.plans import streams
from quoteworks.sources.tables import read_table
from quoteworks.streaming.push import post_envelopes


def _keys(df):
    return sorted((r["partition"], r["offset"]) for r in df.select("partition", "offset").collect())


def test_restart_resume_lands_every_record_once(spark, sf0001):
    archived = streams.archive_restart_resume(spark, sf0001)
    topic = read_table(spark, sf0001, "topic_records").where(F.col("topic") == records.FINANCIAL_TOPIC)
    batch = records.decode_stock_records(topic)
    assert _keys(archived) == _keys(batch)
    assert archived.count() == archived.select("partition", "offset").distinct().count()


def test_stream_equals_batch(spark, sf0001):
    rows = {r.topic: r for r in streams.stream_to_batch_parity(spark, sf0001, max_records=300).collect()}
    assert set(rows) == {records.FINANCIAL_TOPIC, records.CRYPTO_TOPIC}
    for r in rows.values():
        assert (r.missing, r.extra, r.differing) == (0, 0, 0)
        assert r.stream_rows == r.batch_rows > 0


def test_archive_and_quarantine_cover_the_topic(spark, sf0001):
    from quoteworks.plans import topics

    recs = read_table(spark, sf0001, "topic_records").where(F.col("topic").isin(*topics.TOPICS))
    total = recs.count()
    fin = streams.financial_archive(spark, sf0001).count()
    cry = streams.crypto_archive(spark, sf0001).count()
    bad = topics.bad_record_quarantine(spark, sf0001).count()
    assert fin + cry + bad == total


class _FlakyEndpoint:
    """A made-up endpoint for the test: refuses every third record, never answers for offset 0."""

    def post(self, body, key):
        offset = int(key.rsplit("/", 1)[1])
        if offset == 0:
            return None, "timed out"
        return (503, "busy") if offset % 3 == 0 else (200, None)


def test_failed_posts_become_status_rows(spark):
    rows = spark.createDataFrame(
        [("financial_data", 0, i, '{"topic": "financial", "data": {}}') for i in range(7)],
        "topic string, partition int, offset long, body string",
    )
    got = {r.offset: r.status for r in post_envelopes(rows, _FlakyEndpoint).collect()}
    assert got == {0: None, 1: 200, 2: 200, 3: 503, 4: 200, 5: 200, 6: 503}


def test_hourly_sketches_merge_to_range_answers(spark, sf001):
    import datetime as dt

    from quoteworks.plans import topics

    sketches = topics.approx_hourly_volume_sketch(spark, sf001)
    start, end = dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1)
    merged = {r.symbol: r for r in topics.volume_over_range(sketches, start, end).collect()}
    exact = (
        topics.decoded(spark, sf001)
        .where((F.col("topic") == records.FINANCIAL_TOPIC) & F.col("instrument").isNotNull()
               & F.col("ts").isNotNull() & F.col("volume").isNotNull())
        .groupBy(F.col("instrument").alias("symbol"))
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("volume")).alias("v"),
             F.count_distinct("volume").alias("d"))
        .collect()
    )
    assert merged and len(merged) == len(exact)
    for row in exact:
        got = merged[row.symbol]
        assert got.n == row.n
        values = row.v
        rank = sum(1 for x in values if x <= got.q50) / len(values)
        assert abs(rank - 0.5) <= 0.05 or len(values) < 20
        assert abs(got.distinct_volumes - row.d) <= max(2, 0.05 * row.d)


def test_return_clusters_cover_profiled_symbols(spark, sf001):
    from quoteworks.plans import topics

    out = topics.symbol_return_clusters(spark, sf001, k=3)
    rows = out.collect()
    assert rows and all(0 <= r.cluster < 3 for r in rows)
    assert len({r.symbol for r in rows}) == len(rows)
    again = {r.symbol: r.cluster for r in topics.symbol_return_clusters(spark, sf001, k=3).collect()}
    assert again == {r.symbol: r.cluster for r in rows}


def test_anomaly_model_flags_a_planted_bad_tick(spark, sf001, tmp_path):
    import shutil

    from quoteworks.plans import topics

    # Made-up records for the test: a steady made-up instrument with one absurd tick and a stuck run.
    prices = [100.0 + ((i * 37) % 11) * 0.1 for i in range(40)] + [10000.0] + [100.2] * 5
    rows = []
    for i, p in enumerate(prices):
        value = '{"symbol": "ZZTEST", "price": %r, "volume": 1, "time_now": "2024-05-%02d %02d:00:00"}' % (p, 6 + i // 24, i % 24)
        rows.append((bytearray(b"ZZTEST"), bytearray(value.encode()), "financial_data", 0, i))
    root = tmp_path / "tables"
    root.mkdir()
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    df.withColumn("timestamp", F.to_timestamp(F.lit("2024-06-01 00:00:00"))).withColumn(
        "timestampType", F.lit(0)).write.parquet(str(root / "topic_records.parquet"))
    scored = {r.offset: r for r in topics.quote_anomaly_model(spark, str(root), train_share=0.7).collect()}
    assert scored[40].bad_tick
    assert scored[45].stuck and not scored[35].bad_tick
