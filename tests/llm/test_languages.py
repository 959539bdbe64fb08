import itertools
import os
import random

import numpy as np
from pyspark.sql import functions as F

from quoteworks.llm.languages import best_paths, document_languages, identify, learn, with_known_language


def test_paths_equal_trying_all_labels():
    chance = np.random.default_rng(4)
    texts = [chance.normal(0, 3, (size, 3)).astype(np.float32) for size in (1, 6, 4, 7, 2)]
    for scores, path in zip(texts, best_paths(texts, 2.0)):
        def worth(labels):
            return sum(scores[i, k] for i, k in enumerate(labels)) - 2.0 * sum(a != b for a, b in zip(labels, labels[1:]))

        assert abs(worth(path) - max(map(worth, itertools.product(range(3), repeat=len(scores))))) < 1e-4


def test_mixed_texts_scripts_and_odd_rows(spark, make_docs):
    # Invented words; each language draws on syllables of its own.
    chance = random.Random(1)

    def say(syllables, words):
        return " ".join("".join(chance.choices(syllables, k=3)) for _ in range(words))

    first, second, third = ["ba", "lo", "mi"], ["schu", "ter", "ung"], ["ми", "ро", "да"]
    rows = [(say(s, 40), lang) for s, lang in ((first, "aa"), (second, "bb"), (third, "cc")) for _ in range(20)]
    rows += [(None, "aa"), ("text", None), ("", "bb")]
    model = learn(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]

    left, right = say(first, 30), say(second, 10)
    texts = [left + " " + right, say(third, 1), None, "", "12 !?", "漢字", say(first, 9000), "a"]
    found = {r["doc_id"]: r for r in identify(make_docs(texts).withColumnRenamed("source", "score"), model).collect()}
    assert [found[i]["lang_pred"] for i in range(5)] == ["aa", "cc", "und", "und", "und"]
    assert found[5]["lang_pred"] in model.languages and found[6]["lang_pred"] == "aa"
    assert [tuple(s) for s in found[0]["spans"]] == [(0, len(left), "aa"), (len(left) + 1, len(texts[0]), "bb")]
    assert 0 < found[0]["score"] < 1 and found[2]["score"] == 0


def test_nothing_learned_and_no_rows(spark, make_docs):
    docs = make_docs(["some words"]).withColumn("lang", F.lit(None).cast("string"))
    assert document_languages(docs).first()["lang_pred"] == "und"
    assert document_languages(docs.limit(0)).count() == 0


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held = document_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL")
    right = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_only_rows_with_a_language_stay_and_keep_their_columns(make_docs):
    docs = make_docs(["the cat and the dog", None, "12 34", "", "the end of it"] * 3)
    kept = with_known_language(docs, learn(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 4, 5, 9, 10, 14]
