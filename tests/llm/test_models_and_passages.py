import random

from quoteworks.llm.repeated_passages import repeated_passages, tuned_bands
from quoteworks.llm.toxicity import toxic_documents


def test_chain_finds_unseen_toxic_documents(spark, make_docs):
    chance = random.Random(4)
    # Mild insults stand for toxic words; all texts are made up.
    texts, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        words = chance.choices(["word%d" % k for k in range(60)], k=40) + ["idiot", "stupid"] * toxic
        chance.shuffle(words)
        texts.append(" ".join(words))
        labels.append((i, i % 2, int(toxic)))
    docs = make_docs([*texts, None, ""])
    known = spark.createDataFrame([*labels[:300], (1000, None, 1)], "doc_id long, quality int, toxic int")
    found = {r["doc_id"]: r["toxic"] for r in toxic_documents(docs, known).collect()}
    assert len(found) == 402 and not found[400] and not found[401]
    assert sum(found[i] == (i % 4 == 0) for i in range(300, 400)) >= 95
    assert not any(r["toxic"] for r in toxic_documents(docs, known.limit(0)).collect())


def test_repeated_and_edited_passages(spark, make_docs):
    chance = random.Random(7)

    def prose(words):
        return ["w%d" % chance.randrange(9000) for _ in range(words)]

    passage = prose(80)
    edited = [*passage[:40], "changed", *passage[41:]]
    texts = [f"{' '.join(prose(70))}\n{' '.join(passage)}", " ".join(passage).upper() + "\nend", "x\n" + " ".join(edited), " ".join(prose(90)), None, "", "short line\nshort line"]
    found = {r["doc_id"]: r for r in repeated_passages(make_docs(texts).withColumnRenamed("lang", "start")).collect()}
    assert set(found) == {0, 1, 2} and all(r["first_doc_id"] == 0 and r["kept"] == (d == 0) for d, r in found.items())
    assert texts[2][found[2]["start"] : found[2]["end"]] == " ".join(edited)
    assert repeated_passages(make_docs(texts).limit(0)).count() == 0
    bands, values = tuned_bands(0.8)
    assert 1 - (1 - 0.8**values) ** bands >= 0.999


def test_passages_across_lines_and_among_other_words(spark, make_docs):
    chance = random.Random(11)

    def prose(words):
        return ["w%d" % chance.randrange(9000) for _ in range(words)]

    passage, other = prose(54), prose(60)
    lines = "\n".join(" ".join(passage[i : i + 18]) for i in (0, 18, 36))
    texts = [
        f"{' '.join(prose(30))} {lines} {' '.join(prose(9))}", f"{' '.join(prose(70))} {' '.join(passage)} {' '.join(prose(70))}",
        " ".join(passage[:49]), " ".join([*prose(5), *other, *prose(5), *other]), " ".join(prose(300)), None, "",
    ]
    found = sorted(repeated_passages(make_docs(texts)).collect())
    assert [(r["doc_id"], r["n_words"], r["first_doc_id"], r["kept"]) for r in found] == [(0, 54, 0, True), (1, 54, 0, False), (3, 60, 3, True), (3, 60, 3, False)]
    assert texts[0][found[0]["start"] : found[0]["end"]] == lines
    assert texts[1][found[1]["start"] : found[1]["end"]] == " ".join(passage)


def test_hundreds_of_edits_of_one_passage(spark, make_docs):
    chance = random.Random(12)
    passage = ["w%d" % chance.randrange(9000) for _ in range(80)]
    # No edit leaves 50 words in a row, so each copy is found by its likeness to the original alone.
    copies = [[*passage[:at], "edit%d" % i, *passage[at + 1 :]] for i in range(600) for at in [31 + i % 18]]
    texts = [" ".join(words) for words in [*copies[:300], passage, *copies[300:]]]
    found = repeated_passages(make_docs(texts)).collect()
    assert len(found) == 601 and {r["first_doc_id"] for r in found} == {0} and sum(r["kept"] for r in found) == 1


def test_toxic_is_learned_without_quality_labels(spark, make_docs):
    # A mild insult stands for toxic words; all texts are made up.
    chance = random.Random(5)
    texts = [" ".join(chance.choices(["word%d" % k for k in range(40)], k=20) + ["idiot"] * (i % 4 == 0)) for i in range(120)]
    docs = make_docs(texts)
    one_value = [(i, 1, int(i % 4 == 0)) for i in range(80)]
    null_if_toxic = [(i, None if i % 4 == 0 else i % 2, int(i % 4 == 0)) for i in range(80)]
    for labels in (one_value, null_if_toxic):
        known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
        found = {r["doc_id"]: r["toxic"] for r in toxic_documents(docs, known).collect()}
        assert sum(found[i] == (i % 4 == 0) for i in range(80, 120)) >= 38
