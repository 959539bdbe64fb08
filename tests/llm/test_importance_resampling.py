"""The draw equals one made in plain Python with a full sort."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from quoteworks.llm.importance_resampling import resample


def expected(rows, target, percent, min_words, longest=1, buckets=10_000, seed=2024):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(g.encode()) % buckets for g in grams], len(words)

    in_docs = Counter(b for _, text in rows for b in features(text)[0])
    in_target = Counter(b for text in target for b in features(text)[0])
    s_all, t_all = sum(in_docs.values()) + buckets, sum(in_target.values()) + buckets
    out = []
    for doc_id, text in rows:
        found, words = features(text)
        weight = sum(math.floor(1000 * math.log((in_target[b] + 1) * s_all / ((in_docs[b] + 1) * t_all))) for b in found)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words])
    drawn = sorted((r for r in out if r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(drawn[: len(drawn) * percent // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in out)


@pytest.fixture
def corpus():
    rng = random.Random(3)
    words = ["Solve", "the", "équation", "x2", "for", "market", "news", "today", "日本", "and", "rain", "-", "A_b"]
    return [(i * 7 - 500, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(400)] + [(9001, None), (9002, ""), (9003, "...")]


@pytest.mark.parametrize("percent, longest, buckets", [(10, 1, 10_000), (33, 2, 50), (100, 1, 7), (0, 1, 10_000)])
def test_draw_equals_a_full_sort(spark, corpus, percent, longest, buckets):
    target = ["solve the équation for x2", "Solve 日本", None]
    docs = spark.createDataFrame([(*r, 5) for r in corpus], "doc_id long, text string, weight int")
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(docs, benchmark, percent, 20, longest, buckets)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == expected(corpus, target, percent, 20, longest, buckets)


def test_repeated_rows_are_drawn_up_to_the_exact_number(spark):
    rows = [(1, "same words " * 10)] * 30 + [(None, "same words " * 10)] * 10
    got = resample(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([("words",)], "text string"), 50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 21)) and len(got) == 40


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
    some = spark.createDataFrame([(i, f"word{i} " * 25) for i in range(20)], "doc_id long, text string")
    assert resample(some, none).where("rank IS NOT NULL").count() == 2


def test_words_of_any_length_have_the_bucket_of_their_checksum(spark):
    # Made-up words around and far beyond forty bytes, in one and in several bytes a letter.
    words = ["a" * 39, "b" * 40, "C" * 41, "d" * 300, "日本" * 9, "é" * 21 + "X", "short"]
    rows = [(i, " ".join(words[i:] + words[:i] * 3)) for i in range(7)]
    target = [" ".join(words[2:5]), "D" * 300]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(t,) for t in target], "text string")
    # With few buckets many words share one, so a wrong checksum shows in the weights.
    for longest in (1, 2):
        got = resample(docs, benchmark, 50, 5, longest, 3)
        assert sorted(map(tuple, got.collect())) == expected(rows, target, 50, 5, longest, 3)
