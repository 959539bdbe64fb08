import random
import re

from quoteworks.llm.signature_forest import near_duplicates, one_of_each


def exact_components(texts, size, percent):
    """Compare all pairs of whole shingle sets."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        cut = [tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
        sets.append(set(cut))
    group = list(range(len(texts)))
    for i, left in enumerate(sets):
        for j in range(i):
            if left and 100 * len(left & sets[j]) >= percent * len(left | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    return [len(s) for s in sets], group


def edited(chance, words, changes):
    words = list(words)
    for _ in range(changes):
        words[chance.randrange(len(words))] = "edit%d" % chance.randrange(10**6)
    return words


def test_equals_comparison_of_all_pairs(spark, make_docs):
    chance = random.Random(11)
    vocabulary = ["word%d" % i for i in range(3000)]
    texts = [None, "", " \t", "Two words", "two  WORDS", "É a b c d e", "é a b c d e", "x " * 5000, "x " * 4000]
    for copies in (1, 2, 3, 5, 60):
        for _ in range(12 if copies < 60 else 2):
            words = chance.choices(vocabulary, k=chance.choice([4, 30, 200]))
            texts += [" ".join(edited(chance, words, chance.randint(0, len(words) // 40))) for _ in range(copies)]
    chance.shuffle(texts)
    sizes, groups = exact_components(texts, 5, 80)
    found = {r["doc_id"]: r for r in near_duplicates(make_docs(texts).repartition(7)).collect()}
    assert [found[i]["n_shingles"] for i in range(len(texts))] == sizes
    assert [found[i]["component_id"] for i in range(len(texts))] == groups
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())


def test_one_of_each_keeps_columns_clean_rows_and_rows_without_id(spark, make_docs):
    text = "one two three four five six seven"
    docs = make_docs([text, text, "something else altogether", None, text, ""], [5, 3, 8, 9, None, 1])
    docs = docs.withColumnRenamed("lang", "component_id")
    left = one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in left.collect()) == [(False, 1), (False, 3), (False, 8), (False, 9), (True, 0)]
    assert near_duplicates(docs.limit(0)).count() == 0
