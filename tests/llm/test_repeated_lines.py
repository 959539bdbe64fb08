import hashlib
import random

from quoteworks.llm.repeated_lines import drop_repeated_lines, kept_line_digests

BLANK = " \t\n\x0b\x0c\r"


def expected(rows, min_chars=20, min_docs=3):
    """Plain version over a dict of texts by id."""
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANK))

    holders = {}
    for doc, text in rows.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add(doc)
    result = {}
    for doc, text in rows.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs or doc == max(holders[key(x)])]
        result[doc] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return result


def answer(docs):
    return {r["doc_id"]: tuple(r)[1:] for r in kept_line_digests(docs).collect()}


def test_equals_plain_version_with_a_line_in_most_documents(spark, make_docs):
    chance = random.Random(3)
    pool = ["  Épaule de la ligne numéro %d\t" % i for i in range(40)] + ["short", "", " ", "x" * 19, "y" * 20]
    texts = [
        "\n".join(["A line that nearly everyone has"] * (i % 3) + chance.choices(pool, k=chance.randint(0, 9)))
        for i in range(600)
    ]
    texts += [None, "", "\n", "\n\n", "A LINE that nearly everyone has  ", "z" * 30 + "\r\n" + "Z" * 30, "\n" * 5000]
    ids = [i * 7 - 300 for i in range(len(texts))]
    docs = make_docs(texts, ids).repartition(5)
    assert answer(docs) == expected(dict(zip(ids, texts)))


def test_null_ids_keep_their_lines_and_other_columns_stay(spark, make_docs):
    line = "the same long line in all of them"
    docs = make_docs([line] * 5, [None, None, 1, 2, 3]).withColumnRenamed("lang", "n_dropped").withColumnRenamed("source", "line")
    rows = drop_repeated_lines(docs).collect()
    assert sorted(r["text"] for r in rows) == ["", "", line, line, line]
    assert {r["line"] for r in rows} == {"src"}
    assert kept_line_digests(docs.limit(0)).count() == 0
