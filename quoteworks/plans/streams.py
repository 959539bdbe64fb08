"""Streaming jobs over the quote topics, run on landed topic files.

Each job lands the topic records as Parquet files with the broker's
columns (the replay form of the topics), streams them with
``trigger(availableNow=True)`` into checkpointed sinks under the session's
shared checkpoint folder, and returns the sink read back.  On a cluster
with a broker the same start functions take ``kafka_topic_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteworks.operators import records
from quoteworks.operators.serving import serving_rows, wrap_envelopes
from quoteworks.plans.topics import TOPICS, decoded
from quoteworks.sources.shipping import ship_package
from quoteworks.sources.tables import read_table
from quoteworks.sources.topics import land_new_records, land_topic_files, time_slice_stream, topic_file_stream
from quoteworks.sources.workdir import kept_dir, new_work_dir
from quoteworks.streaming import stateful
from quoteworks.streaming.archive import ArchivePaths, run_until_done, start_archive
from quoteworks.streaming.push import HttpTransport, NoEndpoint, post_envelopes

# Session setting naming the serving endpoint; without it nothing
# is sent and every delivery status is NULL.
SERVING_URL_CONF = "spark.quoteworks.serving.url"
# Records before this instant form the first run of the restart job.
RESTART_CUTOFF = "2024-05-20 00:00:00"
# Replays hand a stream this many records at a time, in at least so many triggers.
RECORDS_PER_TRIGGER = 5_000_000
MIN_TRIGGERS = 8


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def _archive(spark: SparkSession, root: str, topic: str, name: str) -> DataFrame:
    work = new_work_dir(spark, name)
    landing = land_topic_files(_records(spark, root).where(F.col("topic") == topic), f"{work}/landing")
    paths = ArchivePaths.under(work, name)
    run_until_done(start_archive(topic_file_stream(spark, landing, topic), topic, paths))
    return spark.read.parquet(paths.archive)


def financial_archive(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stock topic into a checkpointed Parquet archive and quarantine."""
    return _archive(spark, root, records.FINANCIAL_TOPIC, "financial_archive")


def crypto_archive(spark: SparkSession, root: str) -> DataFrame:
    """Stream the coin topic into a checkpointed Parquet archive and quarantine."""
    return _archive(spark, root, records.CRYPTO_TOPIC, "crypto_archive")


def archive_restart_resume(spark: SparkSession, root: str) -> DataFrame:
    """Stop and restart the stock archive on its checkpoint; every record lands once.

    Run 1 sees the records before the cutoff; run 2 restarts with no new
    input and must add nothing; run 3 restarts after the rest of the topic
    has landed.
    """
    topic = records.FINANCIAL_TOPIC
    work = new_work_dir(spark, "archive_restart")
    landing = f"{work}/landing"
    paths = ArchivePaths.under(work, "financial")
    recs = _records(spark, root).where(F.col("topic") == topic)
    cutoff = F.to_timestamp(F.lit(RESTART_CUTOFF + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    land_topic_files(recs.where(F.col("timestamp") < cutoff), landing)

    def run() -> int:
        run_until_done(start_archive(topic_file_stream(spark, landing, topic), topic, paths))
        return spark.read.parquet(paths.archive).count()

    first = run()
    again = run()
    if again != first:
        raise RuntimeError(f"restart without new input changed the archive: {first} -> {again}")
    land_topic_files(recs.where(~(F.col("timestamp") < cutoff)), landing, mode="append")
    run()
    return spark.read.parquet(paths.archive)


def stream_to_batch_parity(spark: SparkSession, root: str, max_records: int = 10_000) -> DataFrame:
    """Compare the streamed archives, at most ``max_records`` per trigger, with one batch.

    Each topic is landed apart, so no trigger reads records of the other one, and both are
    streamed side by side.
    """
    work = new_work_dir(spark, "parity")
    topics = {records.FINANCIAL_TOPIC: "financial", records.CRYPTO_TOPIC: "crypto"}
    queries, out = [], []
    for topic, name in topics.items():
        of_topic = _records(spark, root).where(F.col("topic") == topic)
        landing = land_topic_files(of_topic, f"{work}/landing/{name}", max_records_per_file=max_records)
        stream = topic_file_stream(spark, landing, topic, max_files_per_trigger=1)
        queries += start_archive(stream, topic, ArchivePaths.under(work, name))
    run_until_done(queries)
    for topic, name in topics.items():
        streamed = spark.read.parquet(ArchivePaths.under(work, name).archive)
        batch = records.DECODERS_BATCH[topic](_records(spark, root).where(F.col("topic") == topic))
        out.append(stateful.compare_archives(topic, streamed, batch))
    return out[0].unionByName(out[1])


def _sliced_stream(spark: SparkSession, root: str, work: str, per_trigger: int) -> DataFrame:
    """The topics in record-time order, in about ``per_trigger`` records a trigger."""
    return time_slice_stream(spark, _records(spark, root), f"{work}/landing", per_trigger, MIN_TRIGGERS)


def stream_windowed_price(spark: SparkSession, root: str, per_trigger: int = RECORDS_PER_TRIGGER) -> DataFrame:
    """Five-minute tumbling windows of price per instrument, late records bounded by a watermark."""
    work = new_work_dir(spark, "windowed_price")
    stream = _sliced_stream(spark, root, work, per_trigger)
    return stateful.run_windowed_price(spark, stream, work)


def stream_dedup(spark: SparkSession, root: str, per_trigger: int = RECORDS_PER_TRIGGER) -> DataFrame:
    """Republished copies dropped from the streams within one hour."""
    work = new_work_dir(spark, "stream_dedup")
    stream = _sliced_stream(spark, root, work, per_trigger)
    return stateful.run_dedup(spark, stream, work)


def stream_latest_price(spark: SparkSession, root: str, per_trigger: int = RECORDS_PER_TRIGGER) -> DataFrame:
    """A continuously updated serving table of each instrument's latest price."""
    work = new_work_dir(spark, "latest_price")
    stream = _sliced_stream(spark, root, work, per_trigger)
    return stateful.run_latest_price(spark, stream, work)


def stream_activity_sessions(spark: SparkSession, root: str, per_trigger: int = RECORDS_PER_TRIGGER) -> DataFrame:
    """Activity sessions per instrument, split by silences of more than ten minutes."""
    work = new_work_dir(spark, "sessions")
    stream = _sliced_stream(spark, root, work, per_trigger)
    return stateful.run_sessions(spark, stream, work)


def transport_factory(spark: SparkSession):
    """The configured serving endpoint, or none, which leaves every status NULL."""
    url = spark.conf.get(SERVING_URL_CONF, None)
    ship_package(spark)
    if url:
        return lambda: HttpTransport(url)
    return NoEndpoint


def serving_push(spark: SparkSession, root: str) -> DataFrame:
    """Post every decoded quote as a serving envelope; one delivery status per record.

    Checkpoint and statuses outlive the run, so the next one posts new records only.
    """
    work = kept_dir(spark, "serving_push", root)
    landing = land_new_records(_records(spark, root).where(F.col("topic").isin(*TOPICS)), f"{work}/landing")
    stream = topic_file_stream(spark, landing)
    return stateful.run_push(spark, stream, work, transport_factory(spark))


def http_push_sink(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes of the decoded quotes posted once, in one batch, with a stored status per record."""
    rows = wrap_envelopes(serving_rows(decoded(spark, root))).select("topic", "partition", "offset", "body")
    statuses = f"{new_work_dir(spark, 'http_push')}/statuses"
    post_envelopes(rows, transport_factory(spark)).drop("body").write.parquet(statuses)
    return spark.read.parquet(statuses)


def consumer_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Both topics into their archives and, independently, through count, preview and push."""
    work = new_work_dir(spark, "fanout")
    landing = land_topic_files(_records(spark, root).where(F.col("topic").isin(*TOPICS)), f"{work}/landing")
    return stateful.run_fanout(spark, landing, work, transport_factory(spark))


def archive_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Both archives rewritten into date-partitioned files, swapped in atomically."""
    from quoteworks.streaming.compaction import compact_archives, read_compacted

    q = decoded(spark, root).select(
        "topic", F.to_date("ts").alias("day"), "partition", "offset", "instrument", "price", "time_now"
    )
    target = kept_dir(spark, "compacted", root)
    compact_archives(spark, q, target)
    return read_compacted(spark, target)
