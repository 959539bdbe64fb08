import random
import re
from collections import defaultdict

from quoteworks.llm import repeated_passages as passages
from quoteworks.llm.repeated_passages import repeated_passages, unlinked
from quoteworks.llm.shared_runs import shared_runs


def all_windows(texts, length):
    """Runs found by comparing every window with every other one."""
    places = defaultdict(list)
    words = {doc: [(m.start(), m.end(), m.group().lower()) for m in re.finditer(r"[^\x20\x09-\x0D]+", text)] for doc, text in texts.items()}
    for doc in sorted(words):
        for at in range(len(words[doc]) - length + 1):
            places[tuple(w for _, _, w in words[doc][at : at + length])].append((doc, at))
    owners = defaultdict(list)
    for found in places.values():
        for doc, at in found if len(found) > 1 else []:
            owners[doc, found[0][0], (doc, at) == found[0]].append(at)
    rows = set()
    for (doc, first, kept), starts in owners.items():
        starts.sort()
        for at in [s for s in starts if s - 1 not in starts]:
            end = at
            while end + 1 in starts:
                end += 1
            rows.add((doc, words[doc][at][0], words[doc][end + length - 1][1], end - at + length, first, kept))
    return rows


def test_shared_runs_equal_a_comparison_of_all_windows(spark):
    chance = random.Random(3)
    sources = [[chance.choice("abcdefghijklmnopqrstuvwxyz") * chance.randint(1, 3) for _ in range(60)] for _ in range(6)]
    texts = {}
    for doc in range(5, 85):
        words = []
        for _ in range(chance.randint(0, 4)):
            source, at = chance.choice(sources), chance.randrange(50)
            words += source[at : at + chance.randint(3, 30)]
            words += [chance.choice(["x", "Y", "a"])] * chance.choice([0, 0, 1, 12])
        texts[doc] = "".join(w + chance.choice([" ", " ", " ", "\n", "  "]) for w in words)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    found = [tuple(r) for r in shared_runs(rows, 8).collect()]
    assert len(found) == len(set(found)) and set(found) == all_windows(texts, 8)


def test_edited_paragraphs_equal_a_comparison_of_all_pairs(spark, make_docs):
    chance = random.Random(21)
    texts = []
    for _ in range(40):
        # Groups of up to nine versions, each with a few words changed.
        words = ["w%d" % chance.randrange(5000) for _ in range(90)]
        for _ in range(chance.randint(1, 9)):
            version = list(words)
            for at in chance.sample(range(90), chance.randint(0, 3)):
                version[at] = "e%d" % chance.randrange(10**6)
            texts.append(" ".join(version))
    chance.shuffle(texts)
    sets = [{tuple(t.split()[i : i + 5]) for i in range(86)} for t in texts]
    linked = {i for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j and 100 * len(a & b) >= 80 * len(a | b)}
    whole = {r["doc_id"] for r in repeated_passages(make_docs(texts)).where("n_words = 90").collect()}
    assert whole == linked


def test_a_chain_of_versions_is_one_group(spark, make_docs):
    chance = random.Random(5)
    # Each version changes one more word of the last one, so only neighbours are alike.
    words = ["w%d" % i for i in range(90)]
    texts = []
    for step in range(120):
        words[(37 * step) % 90] = "e%d" % chance.randrange(10**6)
        texts.append(" ".join(words))
    found = repeated_passages(make_docs(texts)).where("n_words = 90").collect()
    assert len(found) == len(texts) and len({r["first_doc_id"] for r in found}) == 1


def test_shingles_of_one_paragraph_are_not_stored(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(passages, "stored", lambda rows, name: kept.append(rows.count()) or rows)
    rare = [(i, 50, at, 100 * i + at) for i in range(40) for at in range(1, 10)]
    rare += [(1, 50, 0, -7), (2, 50, 0, -7), (3, 50, 0, -8), (4, 50, 0, -8)]
    groups = spark.createDataFrame([(3, 3), (4, 3)], "id long, component long")
    pairs = unlinked(spark.createDataFrame(rare, "id long, size long, at long, shingle long"), groups, 80)
    assert [tuple(pair) for pair in pairs.collect()] == [(1, 2)] and kept == [4]
