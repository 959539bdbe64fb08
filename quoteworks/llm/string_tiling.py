"""Find benchmark passages in documents by greedy string tiling.

Runs of words that a document shares with a benchmark item are the seeds of a
match.  Of each document and item that share enough of them, the longest common
stretches are marked again and again, none overlapping, until none of the least
length is left.  The share of the item under these tiles tells a leak, also where
its sentences come in another order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteworks.llm.hash_filter import hash_filter, may_hold
from quoteworks.llm.text_arrays import blocks, letter_words, shingle_hashes

TILE_WORDS = 5
COVERAGE = 0.6
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def _windows(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and rolling hashes of the windows of ``length`` words that are all free."""
    taken = np.append(0, np.cumsum(~free))
    starts = np.flatnonzero(taken[length:] == taken[: len(words) - length + 1])
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(words), _BASE, np.uint64)), dtype=np.uint64)
    inverse = np.cumprod(np.append(np.uint64(1), np.full(len(words), _INVERSE, np.uint64)), dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(words * powers[:-1], dtype=np.uint64))
    return starts, (sums[starts + length] - sums[starts]) * inverse[starts]


def tiles(item: np.ndarray, text: np.ndarray, free_text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """``(start in item, start in text, length)`` of the longest common stretches, none overlapping."""
    free_item, free_text, found = np.ones(len(item), bool), free_text.copy(), []
    longest = min(len(item), len(text))
    while True:
        low, high = least - 1, longest
        while low < high:  # a common stretch contains shorter ones, so the longest is found by halving
            middle = (low + high + 1) // 2
            if np.isin(_windows(item, free_item, middle)[1], _windows(text, free_text, middle)[1]).any():
                low = middle
            else:
                high = middle - 1
        if low < least:
            return found
        longest = low
        in_text: dict[int, list[int]] = {}
        for start, key in zip(*(x.tolist() for x in _windows(text, free_text, longest))):
            in_text.setdefault(key, []).append(start)
        for start, key in zip(*(x.tolist() for x in _windows(item, free_item, longest))):
            places = in_text.get(key, [])
            while places and free_item[start : start + longest].all():
                place = places.pop(0)
                if free_text[place : place + longest].all():
                    free_item[start : start + longest] = free_text[place : place + longest] = False
                    found.append((start, place, longest))


def _item_words(batches: Iterator[pa.RecordBatch], tile_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, cuts = letter_words(batch.column("text").to_pylist())
        parts = [words[a:b] for a, b in zip(cuts, cuts[1:])]
        seeds = [shingle_hashes(p, np.array([0, len(p)]), tile_words)[0] if len(p) >= tile_words else p[:0] for p in parts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), *(pa.array([x.view(np.int64) for x in xs], pa.list_(pa.int64())) for xs in (parts, seeds))],
            ["item_id", "item_words", "seeds"],
        )


def _shared_stretches(batches: Iterator[pa.RecordBatch], table: np.ndarray, tile_words: int) -> Iterator[pa.RecordBatch]:
    """The stretches of each document that can be part of a match, with their seeds."""
    for batch in batches:
        texts, ids = batch.column("text").to_pylist(), batch.column("doc_id").to_numpy()
        for a, b in blocks(texts):
            words, cuts = letter_words(texts[a:b])
            long_enough = np.flatnonzero(np.diff(cuts) >= tile_words)
            seeds, owner = shingle_hashes(words, cuts, tile_words)
            whole = np.isin(owner, long_enough)
            seeds, owner = seeds[whole], owner[whole]
            hits = np.flatnonzero(may_hold(table, seeds))
            if not len(hits):
                continue
            starts = np.arange(len(seeds)) - np.searchsorted(owner, owner) + cuts[owner]
            begins = np.flatnonzero(np.append(True, (starts[hits[1:]] > starts[hits[:-1]] + tile_words) | (owner[hits[1:]] != owner[hits[:-1]])))
            ends = np.append(begins[1:], len(hits))
            rows = [
                (int(ids[a + owner[hits[i]]]), int(starts[hits[i]] - cuts[owner[hits[i]]]),
                 words[starts[hits[i]] : starts[hits[j - 1]] + tile_words].view(np.int64), seeds[hits[i:j]].view(np.int64))
                for i, j in zip(begins.tolist(), ends.tolist())
            ]
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), lists, lists))],
                ["doc_id", "start", "words", "seeds"],
            )


def _tile(batches: Iterator[pa.RecordBatch], tile_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        covered, counts = [], []
        for item, stretches in zip(batch.column("item_words").to_pylist(), batch.column("stretches").to_pylist()):
            text, free = [], []
            for stretch in stretches:  # a taken word between stretches keeps tiles from crossing
                text += [*stretch["words"], 0]
                free += [True] * len(stretch["words"]) + [False]
            found = tiles(np.array(item, np.int64).view(np.uint64), np.array(text, np.int64).view(np.uint64), np.array(free), tile_words)
            covered.append(sum(length for *_, length in found) / len(item))
            counts.append(len(found))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), pa.array(covered, pa.float64()), pa.array(counts, pa.int32())],
            ["doc_id", "item_id", "coverage", "n_tiles"],
        )


def leaks(docs: DataFrame, benchmark: DataFrame, tile_words: int = TILE_WORDS, coverage: float = COVERAGE) -> DataFrame:
    """``(doc_id, item_id, coverage, n_tiles)`` for each benchmark item that a document holds.

    An item counts as held if tiles of at least ``tile_words`` words cover at least
    ``coverage`` of it.  Words are runs of letters and numbers, without regard to
    case.  Items with the same words are reported under the smallest id; those with
    fewer words than a tile, and rows whose id or text is null, match nothing.
    Documents that share an id count as one.
    """
    items = (
        benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
        .mapInArrow(lambda batches: _item_words(batches, tile_words), "item_id long, item_words array<long>, seeds array<long>")
        .groupBy("item_words").agg(F.min("item_id").alias("item_id"), F.first("seeds").alias("seeds"))
        .where(F.size("seeds") > 0)
    )
    item_seeds = (
        items.select("item_id", F.size("item_words").alias("item_size"), F.explode("seeds").alias("seed"))
        .groupBy("item_id", "item_size", "seed").agg(F.count("*").alias("times"))
    )
    table = docs.sparkSession.sparkContext.broadcast(hash_filter(item_seeds, "seed"))
    stretches = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _shared_stretches(batches, table.value, tile_words),
        "doc_id long, start long, words array<long>, seeds array<long>",
    )
    shared = (
        stretches.select("doc_id", "start", "words", F.explode(F.array_distinct("seeds")).alias("seed"))
        .join(item_seeds, "seed")
        .groupBy("doc_id", "item_id", "item_size", "start", "words").agg(F.sum("times").alias("n_seeds"))
        .groupBy("doc_id", "item_id", "item_size")
        .agg(F.sum("n_seeds").alias("n_seeds"), F.sort_array(F.collect_set(F.struct("start", "words"))).alias("stretches"))
        # No tiling can cover more words than the shared seeds have, each as often as the item holds it.
        .where(F.col("n_seeds") * tile_words >= F.col("item_size") * coverage)
    )
    return (
        shared.join(items.select("item_id", "item_words"), "item_id")
        .select("doc_id", "item_id", "item_words", "stretches")
        .mapInArrow(lambda batches: _tile(batches, tile_words), "doc_id long, item_id long, coverage double, n_tiles int")
        .where(F.col("coverage") >= coverage)
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item; columns stay as they are."""
    leaking = leaks(docs, benchmark).select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(leaking, F.col("doc_id") == F.col("_leaking"), "left_anti")
