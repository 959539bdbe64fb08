"""Find texts that are equal but for white space, batch by batch against what earlier batches hold.

A batch is first grouped by the digests of its texts, which settles its own copies.
Its different texts are then held against immutable snapshots, one for each earlier
batch.  A snapshot keeps a static filter of about a byte a text, so that nearly all
new texts are known to be new without a look at stored digests.  Only texts that
a filter may hold are joined with the stored digests, and the bytes of both texts are
compared before they count as equal.  What is new becomes the next snapshot.

Texts themselves are only read to be digested and, for one text of each side, to be
compared; copies are grouped and counted by digest before any shuffle.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteworks.llm.fuse_filter import FuseFilter, build_filter
from quoteworks.sources.workdir import new_work_dir

BATCHES = 2
KEYS_PER_FILTER = 1 << 18
# Up to so many ids are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
# Groups with a larger part of all rows than one in so many are joined by broadcast.
HOT_SHARE = 1000
_FILTER = "bucket long, seed long, segment_bits int, slots binary"


def plain_text(text: Column) -> Column:
    """The text with every run of spaces, tabs and line ends as one space; null as empty text."""
    # Single spaces are most of all white space and stay untouched.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _batch_of(docs: DataFrame, batches: int) -> Column:
    """Number of a row's batch, by ranges of about as many ids; rows without an id are in the last one."""
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01))) if batches > 1 else []
    later = [F.when(F.col("doc_id") <= cut, 0).otherwise(1) for cut in cuts]
    return reduce(lambda a, b: a + b, later, F.lit(0)).cast("int")


def build_filters(texts: DataFrame) -> DataFrame:
    """One static filter of the column ``key`` for each ``bucket``."""

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        made = build_filter(rows.column("key").to_numpy().view(np.uint64))
        return pa.table({
            "bucket": pa.array([key[0].as_py()], pa.int64()), "seed": pa.array([made.seed], pa.int64()),
            "segment_bits": pa.array([made.segment_bits], pa.int32()), "slots": pa.array([made.table.tobytes()], pa.binary()),
        })

    return texts.select("bucket", "key").groupBy("bucket").applyInArrow(build, _FILTER)


def screen(texts: DataFrame, filters: DataFrame) -> DataFrame:
    """The rows of ``texts(bucket, key, ...)`` that any of the filters of their bucket may hold."""

    def pick(rows: pa.Table, of_bucket: pa.Table) -> pa.Table:
        keys, found = rows.column("key").to_numpy().view(np.uint64), np.zeros(rows.num_rows, bool)
        for stored in of_bucket.to_pylist():
            found |= FuseFilter(stored["seed"], stored["segment_bits"], np.frombuffer(stored["slots"], np.uint8)).may_hold(keys)
        return rows.filter(pa.array(found))

    return texts.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(pick, texts.schema)


def same_bytes(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Digests of those ``pairs(digest, first_id, keep_id)`` whose two texts are equal byte for byte."""
    ids = pairs.select("digest", F.explode(F.array("first_id", "keep_id")).alias("id"))
    needed = ids.select("id").distinct()
    if pairs.count() <= BROADCAST_IDS // 2:
        ids, needed = F.broadcast(ids), F.broadcast(needed)
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(needed, "id", "left_semi")
    texts = texts.select("id", plain_text(F.col("text")).alias("text")).join(ids, "id")
    # Rows that share an id may hold other texts too; those have another digest.
    texts = texts.where(F.unhex(F.sha2("text", 256)) == F.col("digest"))
    return texts.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("greatest")).where("least = greatest").select("digest")


def _with_group(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """Each row with the group of its batch and digest; copies of very frequent texts aren't shuffled."""
    keys, limit = ["batch", "digest"], max(total // HOT_SHARE, 1)
    # Groups above the limit number at most HOT_SHARE, twice that for small tables.
    hot = F.broadcast(groups.where(F.col("copies") > limit))
    rest = rows.join(hot.select(*keys), keys, "left_anti").join(groups.where(F.col("copies") <= limit), keys)
    return rows.join(hot, keys).unionByName(rest)


def exact_copies(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)`` for each row of ``docs``.

    Texts are equal if they are once every run of spaces, tabs and line ends is one
    space; a null text is an empty one.  Of equal texts the one with the smallest integer
    ``doc_id`` is kept, and ``keep_id`` names it; ``group_size`` counts them all.  ``digest``
    is the SHA-256 of the text in that form.

    Rows without an id are kept only where no equal text has one; ``keep_id`` is null then.
    Rows that share both id and text are kept or dropped together.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "exact_copies")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    digest = F.unhex(F.sha2(plain_text(F.col("text")), 256)).alias("digest")
    rows = stored(docs.select("doc_id", digest, _batch_of(docs, batches).alias("batch")), "digests")
    total = rows.count()
    key = F.xxhash64("digest")
    bucket = F.pmod(key, F.lit(1 + total // KEYS_PER_FILTER)).cast("long")
    snapshots, filters, groups = [], [], []
    for batch in range(batches):
        texts = rows.where(F.col("batch") == batch).groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")
        )
        texts = stored(texts.select("*", key.alias("key"), bucket.alias("bucket")), f"texts-{batch}")
        if snapshots:
            held = reduce(DataFrame.union, snapshots)
            maybe = screen(texts, reduce(DataFrame.union, filters))
            pairs = stored(maybe.join(held, "digest").select("digest", "first_id", "keep_id"), f"pairs-{batch}")
            known = pairs.join(same_bytes(pairs, docs), "digest").select("digest", "keep_id")
            texts = stored(texts.join(known.withColumn("known", F.lit(True)), "digest", "left"), f"compared-{batch}")
        else:
            texts = texts.withColumns({"keep_id": F.lit(None).cast(texts.schema["first_id"].dataType), "known": F.lit(None).cast("boolean")})
        groups.append(texts.select(
            F.lit(batch).alias("batch"), "digest", "copies", F.when(F.col("known"), F.col("keep_id")).otherwise(F.col("first_id")).alias("keep_id")
        ))
        if batch + 1 < batches:
            new = texts.where("known IS NULL")
            snapshots.append(new.select("digest", F.col("first_id").alias("keep_id")))
            filters.append(stored(build_filters(new), f"filters-{batch}"))
    # At most one row a batch in each of these windows.
    sized = reduce(DataFrame.union, groups).withColumn("group_size", F.sum("copies").over(Window.partitionBy("digest", "keep_id")))
    return _with_group(rows, stored(sized, "groups"), total).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def copy_report(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """The rows of ``exact_copies`` with the digest in lower-case hexadecimal digits."""
    return exact_copies(docs, batches).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
