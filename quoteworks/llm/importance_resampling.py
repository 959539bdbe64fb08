"""Draw the documents of a corpus that look most like a target set of texts.

Features are runs of words, hashed into a fixed number of buckets.  How much more
often the target has a bucket than the corpus is the bucket's gain; a document's
weight is the sum of the gains of its features.  Noise from its id, distributed
like the greatest of many draws, is added to each weight, so that the highest
scores are a sample without replacement in proportion to the exponential of the
weights.

Neither counts nor draw pass through one task: counts are one array of fixed size
for each partition, and the lowest score drawn is found by narrowing its range,
with one exact count job over the stored scores for each step.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteworks.llm.text_arrays import lower_ascii, runs
from quoteworks.operators.ordering import with_positions
from quoteworks.sources.workdir import new_work_dir

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
# Thresholds counted by one job; each job narrows the range by one more than this.
PROBES = 15
BLOCK_BYTES = 2_000_000
# Longer words are few; their checksums are taken one by one.
_LONG_WORD = 40
_ALL_BITS = np.uint32(0xFFFFFFFF)
_CRC_STEP = np.array([zlib.crc32(bytes([255 - i])) ^ 0xFF000000 for i in range(256)], np.uint32)


def _utf8_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of the texts, A-Z in lower case, and the bounds of each, in blocks of bounded size."""
    texts = texts.fill_null("").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data, start = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + BLOCK_BYTES, side="right")) - 1)
        yield lower_ascii(data[bounds[start] : bounds[end]]), bounds[start : end + 1] - bounds[start]
        start = end


def _checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of bytes, going on from the checksum of what stands before it."""
    states, lengths = before ^ _ALL_BITS, ends - starts
    by_length = np.argsort(-np.minimum(lengths, _LONG_WORD), kind="stable")
    left = np.cumsum(np.bincount(np.minimum(lengths, _LONG_WORD), minlength=_LONG_WORD + 1)[::-1])[::-1]
    for i in range(_LONG_WORD):
        spans = by_length[: left[i + 1]]
        states[spans] = _CRC_STEP[(states[spans] ^ data[starts[spans] + i]) & np.uint32(255)] ^ (states[spans] >> np.uint32(8))
    sums = states ^ _ALL_BITS
    for span in np.flatnonzero(lengths > _LONG_WORD):
        sums[span] = zlib.crc32(data[starts[span] + _LONG_WORD : ends[span]].tobytes(), int(sums[span]))
    return sums


def feature_buckets(data: np.ndarray, bounds: np.ndarray, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every run of 1 to ``longest`` words, and each text's number of words.

    A word is a run of letters and digits; every character beyond ASCII counts as a letter.
    """
    in_word = (data >= 0x80) | ((data >= 0x30) & (data <= 0x39)) | ((data >= 0x61) & (data <= 0x7A))
    starts, ends = runs(in_word, bounds)
    owner = np.searchsorted(bounds, starts, side="right") - 1
    at, sums = np.arange(len(starts)), _checksums(data, starts, ends, np.zeros(len(starts), np.uint32))
    found, space = [(sums % np.uint32(buckets), owner)], np.array([0x20], np.uint8)
    for size in range(1, longest):
        following = np.minimum(at + size, len(starts) - 1)
        goes_on = (at + size < len(starts)) & (owner[following] == owner[at])
        at, following = at[goes_on], following[goes_on]
        sums = _checksums(space, np.zeros_like(at), np.ones_like(at), sums[goes_on])
        sums = _checksums(data, starts[following], ends[following], sums)
        found.append((sums % np.uint32(buckets), owner[at]))
    hashed, of_text = (np.concatenate(column).astype(np.int64) for column in zip(*found))
    return hashed, of_text, np.bincount(owner, minlength=len(bounds) - 1)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features of all ``texts`` in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for data, bounds in _utf8_blocks(batch.column("text")):
                total += np.bincount(feature_buckets(data, bounds, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():  # one row a bucket
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down.

    Every bucket counts one feature more than it has, so that none is impossible.
    """
    in_corpus, in_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([
        math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus.tolist(), target.tolist())
    ])


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``(doc_id, n_features, n_words, weight)`` of each document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for data, bounds in _utf8_blocks(batch.column("text")):
                hashed, owner, words = feature_buckets(data, bounds, longest, len(gains))
                weights = np.zeros(len(words), np.int64)
                np.add.at(weights, owner, gains[hashed])
                columns = [np.bincount(owner, minlength=len(words)), words, weights]
                ids = batch.column("doc_id").slice(start, len(words))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", "n_features", "n_words", "weight"])
                start += len(words)

    fields = [T.StructField(name, T.LongType()) for name in ("n_features", "n_words", "weight")]
    return docs.select("doc_id", "text").mapInArrow(score, T.StructType([docs.select("doc_id").schema[0], *fields]))


def noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate that only depends on the id and the seed, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _narrow(rows: DataFrame, column: str, low: int, high: int, enough: int) -> int:
    """The least value of ``column`` in ``low`` to ``high`` up to which there are ``enough`` rows."""
    while low < high:
        steps = min(PROBES, high - low)
        probes = [low + (high - low) * i // (steps + 1) for i in range(1, steps + 1)]
        counts = rows.agg(*[F.count_if(F.col(column) <= p) for p in probes]).first()
        reached = [p for p, n in zip(probes, counts) if n >= enough]
        missed = [p for p, n in zip(probes, counts) if n < enough]
        low, high = missed[-1] + 1 if missed else low, reached[0] if reached else high
    return low


def _up_to_cutoff(eligible: DataFrame, draw: int) -> Column:
    """Which rows are among the ``draw`` first by ``_from_top`` and ``doc_id``; more only where both are equal."""
    first, last = eligible.agg(F.min("_from_top"), F.max("_from_top")).first()
    cutoff = _narrow(eligible, "_from_top", first, last, draw)
    above, tied = eligible.agg(F.count_if(F.col("_from_top") < cutoff), F.count_if(F.col("_from_top") == cutoff)).first()
    chosen = F.col("_from_top") < cutoff
    if above + tied == draw:
        return chosen | (F.col("_from_top") == cutoff)
    ties = eligible.where(F.col("_from_top") == cutoff)
    last_id = _narrow(ties, "_id", *ties.agg(F.min("_id"), F.max("_id")).first(), draw - above)
    return chosen | ((F.col("_from_top") == cutoff) & (F.col("_id") <= last_id))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
    longest: int = 1, buckets: int = BUCKETS, seed: int = SEED,
) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` of each document; those drawn have a rank from 1.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded down: those
    of the highest score, and of equal ones those of the smallest integer ``doc_id``.  Features are
    runs of up to ``longest`` words of letters and digits, A-Z in lower case; ``target`` needs a
    column ``text``.

    Null, empty and wordless texts have weight 0 and are never drawn while ``min_words`` is above 0.
    Documents without an id share one noise and come last among equal scores.  Rows that share an id
    count one by one.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    folder = new_work_dir(docs.sparkSession, "resampling")
    scored = weigh(docs, gains, longest).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    scored.write.parquet(folder)
    scored = docs.sparkSession.read.parquet(folder)
    columns = ["doc_id", "n_features", "weight", "score"]
    last_id = F.lit((1 << 63) - 1)
    ordered = scored.withColumns({"_from_top": -F.col("score"), "_id": F.coalesce(F.col("doc_id").cast("long"), last_id)})
    eligible = F.col("n_words") >= min_words
    draw = ordered.where(eligible).count() * percent // 100
    if not draw:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    chosen = eligible & _up_to_cutoff(ordered.where(eligible), draw)
    ranked = with_positions(ordered.where(chosen), ["_from_top", "_id"], "rank")
    # Rows that share score and id can't be told apart; those beyond the number to draw lose their rank.
    drawn = ranked.select(*columns, F.when(F.col("rank") <= draw, F.col("rank")).alias("rank"))
    return drawn.unionByName(ordered.where(~chosen).select(*columns, F.lit(None).cast("long").alias("rank")))
