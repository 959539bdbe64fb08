"""Groups of equal texts equal those of one dictionary, whatever the batches."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from quoteworks.llm.exact_copies import copy_report, same_bytes
from quoteworks.llm.fuse_filter import build_filter


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )


@pytest.mark.parametrize("batches", [1, 2, 4])
def test_groups_equal_a_dictionary(spark, batches):
    rng = random.Random(batches)
    texts = [None, "", " ", "\n\t", "a b", "a  b", "a\nb ", "A b", "a b ", "été\r\nété", "x" * 100_000] + [f"text {i}" for i in range(300)]
    rows = [(i * 3 - 900, "hot text" if i % 3 == 0 else rng.choice(texts)) for i in rng.sample(range(2000), 1500)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, digest int")
    assert sorted(map(tuple, copy_report(docs, batches).collect())) == expected(rows)


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "alone"), (None, "alone"), (None, "both"), (4, "both"), (4, "both"), (4, "one more"), (2, "one  more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["kept"]) for r in copy_report(docs).collect())
    assert got == sorted([
        ("None", "None", 2, True), ("None", "None", 2, True), ("None", "4", 3, False),
        ("4", "4", 3, True), ("4", "4", 3, True), ("4", "2", 2, False), ("2", "2", 2, True),
    ])
    assert copy_report(docs.limit(0)).count() == 0


def test_filters_hold_their_keys_and_little_else():
    rng = np.random.default_rng(5)
    for n in (0, 1, 7, 500, 60_000):
        keys, others = rng.integers(0, 1 << 63, n).astype(np.uint64), rng.integers(0, 1 << 63, 100_000).astype(np.uint64)
        made = build_filter(np.concatenate([keys, keys[:3]]))
        assert made.may_hold(keys).all() and made.may_hold(others).mean() < 0.006
    assert len(made.table) < 1.3 * 60_000


def test_only_equal_bytes_confirm_a_pair(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a\tb"), (3, "c")], "doc_id long, text string")
    digests = {t: hashlib.sha256(t.encode()).digest() for t in ("a b", "c")}
    pairs = spark.createDataFrame([(digests["a b"], 2, 1)], "digest binary, first_id long, keep_id long")
    assert [bytes(r["digest"]) for r in same_bytes(pairs, docs).collect()] == [digests["a b"]]
