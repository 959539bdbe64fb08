"""Near-duplicate documents by an LSH forest of sorted MinHash signatures.

Every document gets several signatures, each a row of MinHash values.  For each
of them all documents are sorted; neighbours that share the longest prefix are
candidates.  The depth of a match thus follows the region: where documents are
sparse one common value is enough, among many similar ones only the closest
become neighbours.  Candidates are confirmed on whole shingle sets.

Documents with equal shingle sets form one class beforehand, so thousands of
copies cost no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteworks.llm.similar_texts import linked_groups
from quoteworks.llm.text_arrays import blocks, distinct_per_text, mix, plain_words, set_digests, shingle_hashes
from quoteworks.sources.workdir import shared_work_root

SHINGLE_WORDS = 5
PERCENT = 80
TREES = 16
DEPTH = 8
# First values that make a region: one finds the most, three tell apart groups that share a common passage.
REGION_DEPTHS = (1, 3)


def signatures(hashes: np.ndarray, owner: np.ndarray, count: int, functions: int) -> np.ndarray:
    """MinHash values of each text, one column per hash function; texts without shingles get the largest."""
    values = np.full((count, functions), 0xFFFFFFFF, np.uint32)
    starts = np.searchsorted(owner, np.arange(count))
    filled = np.flatnonzero(np.append(starts[1:], len(owner)) > starts)
    factors = np.random.default_rng(20240506).integers(1 << 31, 1 << 32, functions, np.uint64).astype(np.uint32) | 1
    low = (hashes >> np.uint64(16)).astype(np.uint32)
    if len(filled):
        for i, factor in enumerate(factors):
            values[filled, i] = np.minimum.reduceat(low * factor, starts[filled])
    return values


def _sketches(batches: Iterator[pa.RecordBatch], shingle_words: int, trees: int, depth: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for a, b in blocks(texts):
            hashes, owner = shingle_hashes(*plain_words(texts[a:b]), shingle_words)
            digests, sizes = set_digests(*distinct_per_text(hashes, owner, b - a))
            values = signatures(hashes, owner, b - a, trees * depth)
            orders = values.reshape(b - a, trees, depth).astype(">u4").tobytes()
            width = 4 * depth
            cells = pa.array([orders[i : i + width] for i in range(0, len(orders), width)], pa.binary())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1) * trees, pa.int32()), cells)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(a, b - a), *(pa.array(x.view(np.int64)) for x in (sizes, *digests)), lists],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "orders"],
            )


_FOUND = "src long, dst long, weight long, tree int, signature binary, region long, size long"


def _neighbours(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """What sorted signatures show: pairs side by side, and the members of each region.

    A region holds the texts with the same first values in a tree.  A member's weight is
    the number of texts around it with its whole signature.  The first and last
    row of the partition come out with their signatures, to be paired later.
    """
    schema = pa.schema([("src", pa.int64()), ("dst", pa.int64()), ("weight", pa.int64()), ("tree", pa.int32()), ("signature", pa.binary()), ("region", pa.int64()), ("size", pa.int64())])

    def rows(**columns) -> pa.RecordBatch:
        count = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * count), f.type) for f in schema], schema=schema)

    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        trees, ids, sizes = (batch.column(name).to_numpy() for name in ("tree", "id", "size"))
        cells = batch.column("signature").to_pylist()
        if last is None:
            yield rows(src=ids[:1], tree=trees[:1], signature=cells[:1], size=sizes[:1])
        else:
            trees, ids, sizes = (np.append(before, column) for before, column in zip(last, (trees, ids, sizes)))
            cells = [last[3], *cells]
        values = np.frombuffer(b"".join(cells), ">u4").reshape(len(ids), -1)
        common = np.cumprod(values[1:] == values[:-1], axis=1).sum(axis=1) * (trees[1:] == trees[:-1])
        near = np.flatnonzero((common > 0) & (100 * np.minimum(sizes[1:], sizes[:-1]) >= percent * np.maximum(sizes[1:], sizes[:-1])))
        yield rows(src=np.minimum(ids[near], ids[near + 1]), dst=np.maximum(ids[near], ids[near + 1]), weight=common[near])
        leaf = np.cumsum(np.append(0, common < values.shape[1]))
        shared = np.maximum(np.append(common, 0), np.append(0, common))
        region = mix(trees.astype(np.uint64))
        for depth in range(1, max(REGION_DEPTHS) + 1):
            region = mix(region + values[:, depth - 1].astype(np.uint64))
            member = shared >= depth
            if depth in REGION_DEPTHS:
                yield rows(src=ids[member], weight=np.bincount(leaf)[leaf][member], region=region[member].view(np.int64), size=sizes[member])
        last = trees[-1], ids[-1], sizes[-1], cells[-1]
    if last is not None:
        yield rows(src=[last[1]], tree=[last[0]], signature=[last[3]], size=[last[2]])


def candidates(sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(src, dst, weight)`` of ``(id, size, orders)`` that may be alike; weight says how promising.

    Sets whose ``size`` is less than ``percent`` of the other one can't have that much of
    their union in common, and are no pair.

    Besides neighbours, every text meets the centre of each of its regions: the one
    whose signatures most others have too.  Edited versions of one text are often
    closer to it than to each other, and among thousands of them it is no neighbour.
    """
    order = ["tree", "signature", "id"]

    def fits(one: Column, other: Column) -> Column:
        return 100 * F.least(one, other) >= percent * F.greatest(one, other)

    found = (
        sketches.select("id", "size", F.posexplode("orders").alias("tree", "signature"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(lambda batches: _neighbours(batches, percent), _FOUND)
        .checkpoint()
    )
    # Two rows a partition: the last one of each meets the first one of the next.
    before = Window.orderBy("tree", "signature", "src")
    ends = found.where("signature IS NOT NULL").select(
        "src", F.lag("src").over(before).alias("dst"),
        ((F.lag("tree").over(before) == F.col("tree"))
         & (F.substring(F.lag("signature").over(before), 1, 4) == F.substring("signature", 1, 4))
         & fits(F.lag("size").over(before), F.col("size"))).alias("near"),
    ).where("near").select("src", "dst", F.lit(1).alias("weight"))

    members = found.where("region IS NOT NULL").select("region", F.col("src").alias("id"), "weight", "size")
    common = members.groupBy("id").agg(F.sum("weight").alias("common"))
    centres = members.join(common, "id").groupBy("region").agg(F.max_by(F.struct("id", "size"), F.struct("common", "id")).alias("_centre"))
    to_centre = members.join(centres, "region").where(fits(F.col("size"), F.col("_centre.size"))).select("id", F.col("_centre.id").alias("centre"), F.lit(4).alias("weight"))

    pairs = found.where("dst IS NOT NULL").select("src", "dst", "weight").union(ends).union(to_centre)
    return (
        pairs.where("src <> dst")
        .groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .agg(F.sum("weight").alias("weight"))
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, trees: int = TREES, depth: int = DEPTH
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document that has an id.

    Documents are linked when their sets of word shingles have ``percent`` of their
    union in common; a component is named by its smallest id, which is kept.  A text
    with fewer words than a shingle is one shingle; one without words is linked with
    nothing.  Rows that share an id are one document.
    """
    shared_work_root(docs.sparkSession)
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    sketches = texts.mapInArrow(
        lambda batches: _sketches(batches, shingle_words, trees, depth),
        "doc_id long, n_shingles long, digest_a long, digest_b long, orders array<binary>",
    ).checkpoint()
    same_set = ["n_shingles", "digest_a", "digest_b"]
    classes = sketches.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("class_id"))
    classed = sketches.join(classes, same_set, "left")
    ones = classed.where("doc_id = class_id").select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "orders")
    groups = linked_groups(candidates(ones, percent), texts.withColumnRenamed("doc_id", "id"), shingle_words, percent)
    members = classed.select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id"))
    component = F.coalesce("component", "class_id")
    return members.join(groups.toDF("class_id", "component"), "class_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """Documents without those that repeat another one; columns stay as they are."""
    repeated = near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("_repeated")).distinct()
    return docs.join(repeated, F.col("doc_id") == F.col("_repeated"), "left_anti")
