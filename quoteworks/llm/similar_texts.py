"""Confirm candidate pairs of near-duplicate texts and group what they link."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteworks.llm.hash_filter import hash_filter, may_hold
from quoteworks.llm.text_arrays import length_blocks, parts, shared_shingles
from quoteworks.operators.graph import connected_components


def _needed(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts that pairs name, and few others: most are left where they are instead of being shuffled."""
    ids = pairs.select(F.explode(F.array("src", "dst")).alias("id"))
    table = texts.sparkSession.sparkContext.broadcast(hash_filter(ids.select(F.xxhash64("id").alias("hash")), "hash"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hash").to_numpy().view(np.uint64)
            yield batch.select(["id", "text"]).filter(pa.array(may_hold(table.value, hashes)))

    return texts.select("id", "text", F.xxhash64("id").alias("hash")).mapInArrow(pick, "id long, text string")


def confirm(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those pairs ``(src, dst)`` of ``texts(id, text)`` whose whole shingle sets are alike enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 200):
            left, right = batch.column("text").to_pylist(), batch.column("other").to_pylist()
            for a, b in length_blocks([len(x) + len(y) for x, y in zip(left, right)]):
                both, either = shared_shingles(left[a:b], right[a:b], shingle_words)
                alike = pa.array((100 * both >= percent * either) & (either > 0))
                yield batch.select(["src", "dst"]).slice(a, b - a).filter(alike)

    texts = _needed(texts, pairs)
    with_text = pairs.join(texts.select(F.col("id").alias("src"), "text"), "src")
    with_both = with_text.join(texts.select(F.col("id").alias("dst"), F.col("text").alias("other")), "dst")
    return with_both.select("src", "dst", "text", "other").mapInArrow(compare, "src long, dst long")


def linked_groups(candidates: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(id, component)`` for every text that candidates ``(src, dst, weight)`` link to another one.

    Each text is first compared with its most promising partner alone; of the
    other candidates only those between different groups are then compared, as
    the rest can't change a group.  So large groups of near copies cost about one
    comparison a text, and no candidate that matters is left out.
    """
    candidates = candidates.checkpoint()
    either_way = candidates.union(candidates.select("dst", "src", "weight"))
    partner = either_way.groupBy("src").agg(F.max_by("dst", F.struct("weight", "dst")).alias("dst"))
    best = partner.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct().checkpoint()
    links = confirm(best, texts, shingle_words, percent).checkpoint()
    ids = candidates.select(F.col("src").alias("id")).union(candidates.select("dst")).distinct()
    groups = connected_components(ids, links).checkpoint()
    open_pairs = (
        candidates.join(groups.toDF("src", "_src"), "src")
        .join(groups.toDF("dst", "_dst"), "dst")
        .where("_src <> _dst")
        .select("src", "dst")
        .join(best.withColumn("_tried", F.lit(True)), ["src", "dst"], "left_anti")
    ).checkpoint()
    more = confirm(open_pairs, texts, shingle_words, percent)
    return connected_components(ids, links.union(more))
