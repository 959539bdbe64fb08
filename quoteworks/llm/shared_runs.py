"""Runs of words that texts share word by word, wherever they begin and end.

Every window of the least length is compared, so line breaks and the words around a
run don't matter.  Windows that follow each other and have the same anchor, the smallest
hash of a few words in them, make a stretch.  Copies cut alike, so most stretches are found
again whole and need one row each.  Only where an anchor stands in different stretches,
as at the ends of a run or beside an edit, are windows compared one by one, once for each
different stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteworks.llm.hash_filter import hash_filter, may_hold
from quoteworks.llm.text_arrays import blank, blocks, code_points, lower_ascii, mix, runs, span_hashes
from quoteworks.sources.workdir import stored

ANCHOR_WORDS = 5


class Stretches(NamedTuple):
    """Stretches of a block of texts; ``first`` and ``last`` are the words where their windows begin."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    word: np.ndarray
    start: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    version: np.ndarray


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def _stretches(texts: list[str], length: int) -> Stretches | None:
    chars, bounds = code_points(texts)
    starts, ends = runs(~blank(chars), bounds)
    if len(starts) < length:
        return None
    words, cuts = span_hashes(lower_ascii(chars), starts, ends), np.searchsorted(starts, bounds)
    text = np.repeat(np.arange(len(texts)), np.diff(cuts))
    windows = np.flatnonzero(text[length - 1 :] == text[: len(words) - length + 1])
    size = min(ANCHOR_WORDS, length)
    places = np.arange(len(words) - size + 1)
    anchors = mix(_least_in_windows(span_hashes(words, places, places + size), length - size + 1)[windows] + np.uint64(1))
    new = (anchors[1:] != anchors[:-1]) | (text[windows[1:]] != text[windows[:-1]])
    edges = np.flatnonzero(np.append(True, new)[: len(windows)])
    first, last = windows[edges], windows[np.append(edges[1:], len(windows))[: len(edges)] - 1]
    owner = text[first]
    version = span_hashes(chars, starts[first], ends[last + length - 1])
    return Stretches(words, starts, ends, owner, first - cuts[owner], starts[first] - bounds[owner], first, last, anchors[edges], version)


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, Stretches]]:
    """The stretches of each block of texts, with the document of each."""
    for batch in batches:
        texts, ids = batch.column("text").to_pylist(), batch.column("doc_id").to_numpy()
        for a, b in blocks(texts):
            found = _stretches(texts[a:b], length)
            if found is not None:
                yield ids[a + found.owner], found


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int64)) for c in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, list(columns))


def _place_keys(version: np.ndarray, doc_id: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for a stretch at its place."""
    return mix(version.view(np.uint64) + mix(doc_id.view(np.uint64)) + word.astype(np.uint64))


def _repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _blocks(batches, length):
            yield _batch(anchor=found.anchor)

    return texts.mapInArrow(anchors, "anchor long").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")


def _occurrences(texts: DataFrame, length: int) -> DataFrame:
    """Every stretch whose anchor occurs again, and few others."""
    table = texts.sparkSession.sparkContext.broadcast(hash_filter(_repeated_anchors(texts, length), "anchor"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, s in _blocks(batches, length):
            at = may_hold(table.value, s.anchor)
            yield _batch(
                anchor=s.anchor[at], version=s.version[at], doc_id=ids[at], word=s.word[at], start=s.start[at],
                windows=(s.last - s.first + 1)[at], chars=(s.ends[s.last + length - 1] - s.starts[s.first])[at],
            )

    return texts.mapInArrow(find, "anchor long, version long, doc_id long, word long, start long, windows long, chars long")


def _windows(texts: DataFrame, stretches: DataFrame, length: int) -> DataFrame:
    """All windows of ``stretches(version, doc_id, word)``, with places counted from where the stretch begins."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch(key=_place_keys(*(batch.column(c).to_numpy() for c in ("version", "doc_id", "word"))))

    places = stretches.select("version", "doc_id", "word")
    table = texts.sparkSession.sparkContext.broadcast(hash_filter(places.mapInArrow(keys, "key long"), "key"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, s in _blocks(batches, length):
            at = np.flatnonzero(may_hold(table.value, _place_keys(s.version, ids, s.word)))
            counts = (s.last - s.first + 1)[at]
            of = np.repeat(at, counts)
            offset = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
            window = s.first[of] + offset
            begin = s.starts[s.first[of]]
            yield _batch(
                version=s.version[of], doc_id=ids[of], word=s.word[of], offset=offset, hash=span_hashes(s.words, window, window + length),
                start=s.starts[window] - begin, end=s.ends[window + length - 1] - begin,
            )

    found = texts.mapInArrow(find, "version long, doc_id long, word long, offset long, hash long, start long, end long")
    return found.join(stretches, ["version", "doc_id", "word"])


def _joined(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """One row for all pieces ``(word, windows, start, end)`` of the same keys that follow each other."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pieces")
            values = lists.flatten()
            group = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            word, windows, start, end = (values.field(i).to_numpy() for i in range(4))
            first = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (word[1:] > word[:-1] + windows[:-1]))[: len(word)])
            last = np.append(first[1:], len(word))[: len(first)] - 1
            owners = {key: batch.column(key).to_numpy()[group[first]] for key in keys}
            yield _batch(**owners, word=word[first], windows=word[last] + windows[last] - word[first], start=start[first], end=end[last])

    grouped = pieces.groupBy(*keys).agg(F.sort_array(F.collect_set(F.struct("word", "windows", "start", "end"))).alias("pieces"))
    return grouped.mapInArrow(join, ", ".join(f"{c} long" for c in [*keys, "word", "windows", "start", "end"]))


def _repeated_parts(texts: DataFrame, occurrences: DataFrame, length: int) -> DataFrame:
    """The parts of each different stretch that occur again, and where they occur first.

    ``first_word`` is where the whole stretch would begin at that first place.
    """
    place = F.struct("doc_id", "word")
    versions = occurrences.groupBy("anchor", "version", "windows", "chars").agg(F.min(place).alias("first"), F.max(place).alias("last")).checkpoint()
    mixed = versions.groupBy("anchor").agg(F.count("*").alias("_n")).where("_n > 1").select("anchor")
    whole = versions.join(mixed, "anchor", "left_anti").where("first <> last").select(
        "version", F.col("first.doc_id").alias("first_doc_id"), F.col("first.word").alias("first_word"),
        F.lit(0).cast("long").alias("word"), "windows", F.lit(0).cast("long").alias("start"), F.col("chars").alias("end"),
    )
    unlike = versions.join(mixed, "anchor", "left_semi").select("version", "first.doc_id", "first.word", "last").checkpoint()
    windows = _windows(texts, unlike, length).select(
        "version", "offset", "hash", "start", "end", F.struct("doc_id", (F.col("word") + F.col("offset")).alias("word")).alias("first"),
        F.struct("last.doc_id", (F.col("last.word") + F.col("offset")).alias("word")).alias("last"),
    )
    # Over a window of equal hashes the rows are shuffled once; a join with their groups would do so twice.
    equal = Window.partitionBy("hash")
    again = windows.withColumns({"_first": F.min("first").over(equal), "_last": F.max("last").over(equal)}).where("_first <> _last")
    parts = again.select(
        "version", F.col("_first.doc_id").alias("first_doc_id"), (F.col("_first.word") - F.col("offset")).alias("first_word"),
        F.col("offset").alias("word"), F.lit(1).cast("long").alias("windows"), "start", "end",
    )
    return whole.union(_joined(parts, ["version", "first_doc_id", "first_word"]))


def shared_runs(texts: DataFrame, length: int) -> DataFrame:
    """``(doc_id, start, end, n_words, first_doc_id, kept)`` for runs of at least ``length`` words found again.

    Runs with different first documents are rows of their own and may overlap.  The first
    place by document and word is kept.
    """
    texts = texts.select("doc_id", "text")
    occurrences = stored(_occurrences(texts, length), "stretches")
    parts = _repeated_parts(texts, occurrences, length).select(
        "version", "first_doc_id", "first_word", F.col("word").alias("_word"), F.col("windows").alias("_windows"),
        F.col("start").alias("_start"), F.col("end").alias("_end"),
    )
    is_first = (F.col("doc_id") == F.col("first_doc_id")) & (F.col("word") == F.col("first_word"))
    placed = occurrences.join(parts, "version").select(
        "doc_id", "first_doc_id", is_first.cast("long").alias("kept"), (F.col("word") + F.col("_word")).alias("word"),
        F.col("_windows").alias("windows"), (F.col("start") + F.col("_start")).alias("start"), (F.col("start") + F.col("_end")).alias("end"),
    )
    return _joined(placed, ["doc_id", "first_doc_id", "kept"]).select(
        "doc_id", "start", "end", (F.col("windows") + length - 1).alias("n_words"), "first_doc_id", (F.col("kept") == 1).alias("kept")
    )
