import random

import numpy as np

from quoteworks.llm.string_tiling import leaks, tiles, without_leaks


def greedy(item, text, free_text, least):
    """Length covered when the longest free common stretch is searched place by place."""
    free_item, free_text, lengths = [True] * len(item), list(free_text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and free_item[i + n] and free_text[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return lengths
        lengths.append(n)
        free_item[i : i + n] = free_text[j : j + n] = [False] * n


def test_tiles_equal_a_search_of_all_places():
    chance = random.Random(8)
    for letters in (3, 30):
        for _ in range(25):
            item = chance.choices(range(1, letters), k=chance.randint(3, 25))
            text = chance.choices(range(1, letters), k=10) + item[10:] + item[:8] + chance.choices(range(1, letters), k=5)
            free = [chance.random() > 0.03 for _ in text]
            found = tiles(np.array(item, np.uint64), np.array(text, np.uint64), np.array(free), 3)
            assert all(item[i : i + n] == text[j : j + n] for i, j, n in found)
            assert sorted(n for *_, n in found)[-1:] == sorted(greedy(item, text, free, 3))[-1:]
            assert len({i + k for i, _, n in found for k in range(n)}) == sum(n for *_, n in found)


def test_finds_reordered_passages_and_leaves_the_rest(spark, make_docs):
    chance = random.Random(6)

    def prose(words):
        return " ".join("w%d" % chance.randrange(5000) for _ in range(words))

    first, second = prose(12), prose(14)
    items = [(1, f"{first}. {second}."), (2, prose(30)), (3, None), (4, ""), (5, "two words"), (None, prose(9)), (7, f"{first}! {second}"), (1, f"{first}. {second}.")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [
        f"{prose(50)} {second.upper()}\n{prose(3)} {first} {prose(9)}", prose(400), None, "", "two words",
        f"{prose(5)} {first[: len(first) // 2]} {prose(80)}", items[1][1], items[1][1], prose(30000) + " " + items[1][1],
    ]
    docs = make_docs(texts).withColumnRenamed("lang", "item_id").withColumnRenamed("source", "words")
    found = {(r["doc_id"], r["item_id"]): r for r in leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 1), (6, 2), (7, 2), (8, 2)}
    assert found[0, 1]["coverage"] == 1 and found[0, 1]["n_tiles"] == 2
    left = without_leaks(docs, benchmark)
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == [1, 2, 3, 4, 5]
    assert leaks(docs.limit(0), benchmark).count() == 0 == leaks(docs, benchmark.limit(0)).count()


def test_finds_an_item_that_repeats_itself(spark, make_docs):
    chant = "row row row your boat " * 20
    benchmark = spark.createDataFrame([(1, chant)], "item_id long, text string")
    found = leaks(make_docs([f"they sang {chant} all day", "row row row your boat gently"]), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"]) for r in found] == [(0, 1, 1.0)]
