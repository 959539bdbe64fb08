"""Passages that several documents repeat, word by word or slightly changed.

Long paragraphs get MinHash signatures cut into bands, as many and as strict as a high
recall needs.  Paragraphs that collide in a band are joined with the one at its centre,
compared on their whole shingle sets and grouped by connected components.  An exact join
on the rarest shingles then finds every link that is left between two groups.  Of each
group the first paragraph stays.  Equal paragraphs count as one text, so a passage
that a third of all documents hold is compared once.  Passages that run over several
lines, or stand among other words of a line, are found where they are shared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteworks.llm.hash_filter import hash_filter, may_hold
from quoteworks.llm.shared_runs import shared_runs
from quoteworks.llm.signature_forest import signatures
from quoteworks.llm.similar_texts import confirm
from quoteworks.llm.text_arrays import blocks, code_points, distinct_per_text, mix, plain_words, shingle_hashes, span_hashes
from quoteworks.operators.graph import connected_components
from quoteworks.sources.workdir import shared_work_root, stored

MIN_WORDS = 50
SHINGLE_WORDS = 5
PERCENT = 80
RECALL = 0.999
MAX_BANDS = 8
# Values of the signature behind each band that tell apart members of a large one.
DEPTH = 8
# Cells in which shingles are counted to put rare ones first.
COUNT_CELLS = 1 << 18
_PARAGRAPHS = "doc_id long, start long, end long, n_words long, same long, size long, bands array<long>"


def tuned_bands(similarity: float, recall: float = RECALL, most: int = MAX_BANDS) -> tuple[int, int]:
    """Bands and values per band: the strictest ones that still find a pair of that similarity."""
    def needed(values: int) -> int:
        return ceil(log(1 - recall) / log(1 - similarity**values))

    values = max([r for r in range(1, 9) if needed(r) <= most], default=1)
    return needed(values), values


def _lines(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[tuple]:
    """Lines of enough words in each block of texts: their text, document, place and words."""
    for batch in batches:
        ids, texts = batch.column("doc_id").to_numpy(), batch.column("text").to_pylist()
        for a, b in blocks(texts):
            pieces = [(i, piece) for i, text in enumerate(texts[a:b]) for piece in text.split("\n")]
            owner, lines = np.array([i for i, _ in pieces]), [piece for _, piece in pieces]
            _, bounds = code_points(lines)
            first = np.searchsorted(owner, owner)
            starts = bounds[:-1] - bounds[first] + np.arange(len(owner)) - first
            words, cuts = plain_words(lines)
            chosen = np.flatnonzero(np.diff(cuts) >= min_words)
            if len(chosen):
                same = span_hashes(words, cuts[chosen], cuts[chosen + 1]).view(np.int64)
                yield lines, chosen, ids[a + owner[chosen]], starts[chosen], (starts + np.diff(bounds))[chosen], words, cuts, same


def _paragraphs(batches: Iterator[pa.RecordBatch], min_words: int, shingle_words: int, bands: int, values: int) -> Iterator[pa.RecordBatch]:
    for lines, chosen, ids, starts, ends, words, cuts, same in _lines(batches, min_words):
        hashes, of = shingle_hashes(words, cuts, shingle_words)
        _, sizes = distinct_per_text(hashes, of, len(lines))
        least = signatures(hashes, of, len(lines), bands * DEPTH)[chosen].reshape(-1, bands, DEPTH).astype(np.uint64)
        keys = [np.tile(mix(np.arange(1, bands + 1, dtype=np.uint64)), (len(chosen), 1))]
        for i in range(DEPTH):
            keys.append(mix(keys[-1] + least[:, :, i]))
        both = np.hstack([keys[values], keys[DEPTH]]).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(chosen) + 1) * 2 * bands, pa.int32()), pa.array(both.ravel()))
        columns = [ids, starts, ends, np.diff(cuts)[chosen], same, sizes[chosen]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], ["doc_id", "start", "end", "n_words", "same", "size", "bands"])


def _place_keys(same: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return mix(same.view(np.uint64) + mix(ids.view(np.uint64)))


def _places(wanted: DataFrame) -> Broadcast:
    """A filter of the paragraphs ``wanted(same, doc_id)`` for ``_chosen``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _place_keys(batch.column("same").to_numpy(), batch.column("doc_id").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["key"])

    table = hash_filter(wanted.select("same", "doc_id").mapInArrow(keys, "key long"), "key")
    return wanted.sparkSession.sparkContext.broadcast(table)


def _texts_of(texts: DataFrame, wanted: DataFrame, min_words: int) -> DataFrame:
    """``(id, text)`` of the paragraphs ``wanted(same, doc_id)``; all others stay where they are."""
    table = _places(wanted)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines, chosen, ids, *_, same in _lines(batches, min_words):
            at = np.flatnonzero(may_hold(table.value, _place_keys(same, ids)))
            yield pa.RecordBatch.from_arrays([pa.array(same[at]), pa.array([lines[i] for i in chosen[at]], pa.string())], ["id", "text"])

    return texts.mapInArrow(pick, "id long, text string").dropDuplicates(["id"])


def _shingle_sets(batches: Iterator[pa.RecordBatch], places: np.ndarray, min_words: int, shingle_words: int) -> Iterator[tuple]:
    """Paragraphs in ``places`` of each block of texts: their ids, distinct shingles and the paragraph of each."""
    for lines, chosen, ids, _, _, words, cuts, same in _lines(batches, min_words):
        at = np.flatnonzero(may_hold(places, _place_keys(same, ids)))
        number = np.full(len(lines), -1)
        number[chosen[at]] = np.arange(len(at))
        hashes, of = shingle_hashes(words, cuts, shingle_words)
        of = number[of]
        hashes, of = hashes[of >= 0], of[of >= 0]
        order = np.lexsort((hashes, of))
        hashes, of = hashes[order], of[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1]))[: len(hashes)]
        yield same[at], hashes[new], of[new]


def _rare_shingles(texts: DataFrame, distinct: DataFrame, min_words: int, shingle_words: int, percent: int) -> DataFrame:
    """``(id, size, at, shingle)`` for the rarest shingles of each distinct paragraph, ``at`` counted from 0.

    There are so many that two paragraphs which have ``percent`` of their union in common share at
    least one.  That holds for any order in which all paragraphs agree, so counts by cell do.
    """
    places, cells = _places(distinct), COUNT_CELLS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells, np.int64)
        for _, hashes, _ in _shingle_sets(batches, places.value, min_words, shingle_words):
            counts += np.bincount((hashes % np.uint64(cells)).astype(np.int64), minlength=cells)
        cell = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(counts[cell])], ["cell", "n"])

    counted = texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(cells, np.int64)
    frequency[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(frequency)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for same, hashes, of in _shingle_sets(batches, places.value, min_words, shingle_words):
            order = np.lexsort((hashes, shared.value[(hashes % np.uint64(cells)).astype(np.int64)], of))
            sizes = np.bincount(of, minlength=len(same))
            at = np.arange(len(of)) - (np.cumsum(sizes) - sizes)[of]
            rare = at <= (sizes - -(-percent * sizes // 100))[of]
            columns = [same[of], sizes[of], at, hashes[order].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c[rare]) for c in columns], ["id", "size", "at", "shingle"])

    return texts.mapInArrow(pick, "id long, size long, at long, shingle long")


def unlinked(rare: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(src, dst)`` of different ``groups(id, component)`` that may be alike, from their rare shingles.

    No pair that is alike is missing.  At the first shingle that two sets share, what follows
    in both must be enough for the overlap they need.  Most shingles stand in one paragraph only,
    and those go first, so that the other steps shuffle and store few rows.
    """
    again = F.count("*").over(Window.partitionBy("shingle"))
    rare = rare.withColumn("_n", again).where("_n > 1").drop("_n")
    members = rare.join(groups, "id", "left").select("shingle", "id", "size", "at", F.coalesce("component", "id").alias("group"))
    members = stored(members, "rare_shingles")
    several = members.groupBy("shingle").agg(F.min("group").alias("_a"), F.max("group").alias("_b")).where("_a <> _b").select("shingle")
    members = members.join(several, "shingle", "left_semi")
    one, other = members.alias("one"), members.alias("other")
    rest = F.least(F.expr("one.size - one.at"), F.expr("other.size - other.at"))
    enough = (100 + percent) * rest >= percent * F.expr("one.size + other.size")
    pairs = one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.group") < F.col("other.group")) & enough)
    return pairs.select(F.least("one.id", "other.id").alias("src"), F.greatest("one.id", "other.id").alias("dst")).distinct()


def colliding(paragraphs: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(src, dst)`` of ``(id, size, bands)`` that share a band.

    Every paragraph is joined with the centre of each of its bands: the one that meets most
    others in all its bands.  Edited copies of one text are often closer to it than to
    each other.  ``bands`` also holds longer parts of the signature, and two bands in a row
    count as one more.  These split a large band, and each part has a centre too, so different
    texts that collide still meet their own kind.  Equally good centres take turns.
    Sets of unfit ``size`` can't be alike and are no pair.
    """
    members = paragraphs.select("id", "size", F.posexplode("bands").alias("place", "band"))
    crowded = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = members.join(crowded, "band").groupBy("id", "size").agg(
        F.sum("n").alias("common"), F.sort_array(F.collect_list(F.struct("place", "band"))).alias("met")
    ).select("id", "size", "common", F.col("met.band").alias("bands")).checkpoint()
    following = F.expr("zip_with(slice(bands, 1, size(bands) - 1), slice(bands, 2, size(bands) - 1), (a, b) -> xxhash64(a, b))")
    members = met.select("id", "size", "common", F.explode(F.concat("bands", following)).alias("band"))
    centres = members.groupBy("band").agg(F.max(F.struct("common", F.xxhash64("id", "band").alias("turn"), "id", "size")).alias("centre"), F.count("*").alias("n")).where("n > 1")
    other, size = F.col("centre.id"), F.col("centre.size")
    fits = 100 * F.least("size", size) >= percent * F.greatest("size", size)
    return (
        members.join(centres, "band").where((F.col("id") != other) & fits)
        .select(F.least("id", other).alias("src"), F.greatest("id", other).alias("dst")).distinct()
    )


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, start, end, n_words, first_doc_id, kept)`` for each passage that is found again.

    A paragraph is a line of at least ``min_words`` words, given as a range of code
    points.  Two are alike when their sets of word shingles have ``percent`` of their
    union in common.  The first one by document and place is kept, the others can go.
    Besides these, runs of ``min_words`` words that are found again word by word are
    passages across line breaks too, unless they lie inside a paragraph already given.
    Rows with a null id or text have no paragraphs; rows that share an id are one document.
    """
    shared_work_root(docs.sparkSession)
    bands, values = tuned_bands(percent / 100)
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    paragraphs = texts.mapInArrow(lambda batches: _paragraphs(batches, min_words, shingle_words, bands, values), _PARAGRAPHS).checkpoint()
    distinct = paragraphs.dropDuplicates(["same"]).select("same", "doc_id", "size", "bands").checkpoint()
    pairs = colliding(distinct.select(F.col("same").alias("id"), "size", "bands"), percent).checkpoint()

    def confirmed(pairs: DataFrame) -> DataFrame:
        paired = pairs.select(F.explode(F.array("src", "dst")).alias("same")).distinct()
        passages = _texts_of(texts, distinct.join(paired, "same", "left_semi"), min_words).checkpoint()
        return confirm(pairs, passages, shingle_words, percent).checkpoint()

    def grouped_by(links: DataFrame) -> DataFrame:
        linked = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        return connected_components(linked, links).toDF("id", "component").checkpoint()

    links = confirmed(pairs)
    groups = grouped_by(links)
    more = unlinked(_rare_shingles(texts, distinct, min_words, shingle_words, percent), groups, percent).checkpoint()
    if not more.isEmpty():
        groups = grouped_by(links.union(confirmed(more)))

    grouped = paragraphs.drop("size", "bands").distinct().join(groups.toDF("same", "_group"), "same", "left").withColumn("_group", F.coalesce("_group", "same"))
    firsts = grouped.groupBy("_group").agg(F.min(F.struct("doc_id", "start")).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    alike = grouped.join(firsts, "_group").select(
        "doc_id", "start", "end", "n_words", F.col("_first.doc_id").alias("first_doc_id"),
        (F.struct("doc_id", "start") == F.col("_first")).alias("kept"),
    ).checkpoint()
    given = alike.select("doc_id", F.col("start").alias("_start"), F.col("end").alias("_end"))
    inside = (F.col("start") >= F.col("_start")) & (F.col("end") <= F.col("_end"))
    runs = shared_runs(texts, min_words).alias("runs")
    return alike.union(runs.join(given.alias("given"), (F.col("runs.doc_id") == F.col("given.doc_id")) & inside, "left_anti").select(alike.columns))
