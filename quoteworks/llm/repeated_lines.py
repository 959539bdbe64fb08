"""Line de-duplication across documents, answered as one keep bitmap per document.

Hashes of all lines are range-partitioned and sorted by hash, document (the
largest id first) and position, and each partition is streamed once: of a line
found in enough documents only the first document met keeps it.  A very common
line spreads over several partitions; those partitions only report how many
documents they saw, and one small table settles the line for all of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteworks.llm.text_arrays import blank, blocks, code_points, lower_ascii, parts, span_hashes
from quoteworks.sources.workdir import shared_work_root

MIN_CHARS = 20
MIN_DOCS = 3
_LINES = "key_a long, key_b long, doc_id long, line long"


def _line_keys(texts: list[str | None], min_chars: int) -> tuple[np.ndarray, ...]:
    """Text index, line number and two hashes of every line long enough to count."""
    chars, bounds = code_points(texts)
    breaks = np.flatnonzero(chars == 0x0A)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, bounds[1:]]))
    per_text = 1 + np.searchsorted(breaks, bounds[1:]) - np.searchsorted(breaks, bounds[:-1])
    owner = np.repeat(np.arange(len(texts)), per_text)
    number = np.arange(len(starts)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    solid = np.append(np.flatnonzero(~blank(chars)), len(chars))
    first = np.minimum(solid[np.searchsorted(solid, starts)], ends)
    last = np.maximum(np.append(solid + 1, 0)[np.searchsorted(solid, ends) - 1], first)
    long_enough = last - first >= min_chars
    first, last = first[long_enough], last[long_enough]
    lowered = lower_ascii(chars)
    keys = [span_hashes(lowered, first, last, seed).view(np.int64) for seed in (0, 1)]
    return owner[long_enough], number[long_enough], *keys


def _lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        ids, texts = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("text").to_pylist()
        for a, b in blocks(texts):
            owner, number, key_a, key_b = _line_keys(texts[a:b], min_chars)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key_a, key_b, ids[a:b][owner], number)], _names(_LINES))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted rows so that no run of equal keys is cut; the last group is exactly the last run."""
    held: list[np.ndarray] = []
    for batch in batches:
        rows = np.column_stack([column.to_numpy() for column in batch.columns])
        if not len(rows):
            continue
        cut = int(np.argmax((rows[:, :2] == rows[-1, :2]).all(axis=1)))
        if held and (cut or (held[0][0, :2] != rows[0, :2]).any()) or cut:
            yield np.concatenate([*held, rows[:cut]])
            held = []
        held.append(rows[cut:])
    if held:
        yield np.concatenate(held)


def _repeats(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Lines to drop, and all lines of the partition's first and last key, which may go on next door."""
    groups = _whole_runs(batches)
    rows, opening = next(groups, None), True
    while rows is not None:
        following = next(groups, None)
        new_key = np.ones(len(rows), bool)
        new_key[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
        new_doc = new_key.copy()
        new_doc[1:] |= rows[1:, 2] != rows[:-1, 2]
        starts, run, counted = np.flatnonzero(new_key), np.cumsum(new_key) - 1, np.cumsum(new_doc)
        rank = counted - counted[starts][run] + 1
        documents = rank[np.append(starts[1:], len(rows)) - 1]
        open_run = (opening & (run == 0)) | (following is None)
        found = open_run | ((documents[run] >= min_docs) & (rank > 1))
        columns = [*rows[found].T, new_doc[found].astype(np.int64), open_run[found]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*_names(_LINES), "documents", "unsettled"])
        rows, opening = following, False


def _bitmap(lines: list[int]) -> bytes:
    """Compressed bits, one a line, 1 to keep it; lines past the last byte are kept."""
    keep = np.ones(8 * (max(lines) // 8 + 1), bool)
    keep[lines] = False
    return zlib.compress(np.packbits(keep).tobytes())


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``(doc_id, n_dropped, bitmap)`` for each document that loses lines.

    Lines are compared without white space at their ends and with A-Z in lower
    case.  A line of at least ``min_chars`` characters found in at least
    ``min_docs`` documents stays only in the largest ``doc_id``, there at every
    place.  Documents without an id keep all lines and count for none; rows that
    share an id are one document.
    """
    shared_work_root(docs.sparkSession)
    order = ["key_a", "key_b", F.desc("doc_id")]
    found = (
        docs.where("doc_id IS NOT NULL AND length(text) >= %d" % min_chars)
        .select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(lambda batches: _lines(batches, min_chars), _LINES)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order, "line")
        .mapInArrow(lambda batches: _repeats(batches, min_docs), _LINES + ", documents long, unsettled boolean")
        .checkpoint()
    )
    unsettled = found.where("unsettled")
    # At most two keys a partition, so the broadcast side stays small at any input size.
    settled = (
        unsettled.groupBy("key_a", "key_b")
        .agg(F.sum("documents").alias("in_documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("in_documents") >= min_docs)
    )
    late = unsettled.join(F.broadcast(settled), ["key_a", "key_b"]).where(F.col("doc_id") != F.col("keeper"))
    dropped = found.where("NOT unsettled").select("doc_id", "line").union(late.select("doc_id", "line"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch.column("lines").to_pylist()
            columns = [batch.column("doc_id"), pa.array([len(x) for x in lines], pa.int64()), pa.array(map(_bitmap, lines), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_dropped", "bitmap"])

    return (
        dropped.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
        .mapInArrow(pack, "doc_id long, n_dropped long, bitmap binary")
    )


def keep_lines(text: str | None, bitmap: bytes | None) -> str | None:
    """The text without the lines that its bitmap drops."""
    if text is None or bitmap is None:
        return text
    lines = text.split("\n")
    keep = np.ones(len(lines), bool)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[: len(lines)]
    keep[: len(bits)] = bits
    return "\n".join(line for line, stays in zip(lines, keep.tolist()) if stays)


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Documents with their kept lines as ``text``, plus ``n_lines`` before dropping and ``n_dropped``."""
    bitmaps = keep_bitmaps(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("_of"), F.col("n_dropped").alias("_dropped"), F.col("bitmap").alias("_bitmap")
    )
    counted = docs.drop("n_lines", "n_dropped").join(bitmaps, F.col("doc_id") == F.col("_of"), "left").drop("_of")
    counted = counted.withColumns({
        "n_lines": F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long"),
        "n_dropped": F.coalesce("_dropped", F.lit(0).cast("long")),
    }).drop("_dropped")

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            kept = map(keep_lines, batch.column("text").to_pylist(), batch.column("_bitmap").to_pylist())
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(kept, pa.string()))
            yield batch.drop_columns(["_bitmap"])

    return counted.mapInArrow(restore, T.StructType([f for f in counted.schema.fields if f.name != "_bitmap"]))


def kept_line_digests(docs: DataFrame) -> DataFrame:
    """Line counts of every document and a digest of the text that is left."""
    return drop_repeated_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
