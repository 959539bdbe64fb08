import hashlib
import random

import numpy as np
import pytest
import tiktoken

from quoteworks.llm.byte_pairs import BytePairs, decode_ids, encode_and_decode, encode_texts, read_ranks, token_digests

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Made up to meet every branch of the split pattern and of merging.
ODD = [
    None, "", " ", "  a", " \n a", "a  ", "\n\nb", "it's 'tis don't we've they'll I'm he'd 're 'sa ''s !'s a 's", "'",
    "a'", "12'd9", "日本語 漢字", "é  x　y", "\x1c \x1dz", "a" * 3000, "ab" * 2000, " " * 3000 + "x", "👩‍👧 ok\t\tend",
    "'l 'v 'r", "٣٤ ½x²", "\r\n\r\n a", "a b", "same", "same",
]


@pytest.fixture(scope="module")
def library(spark, rank_path):
    ranks = BytePairs(read_ranks(spark, rank_path)).ranks
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def expected(library, text):
    return np.array(library.encode_ordinary(text or ""), "<u4").tobytes()


def test_ids_equal_the_library_on_random_text(spark, rank_path, library):
    chance = random.Random(5)
    texts = ["".join(chance.choices("ab's \n\t1!té日lrevmd'", k=chance.randint(0, 40))) for _ in range(1500)]
    texts += ["".join(chance.choices("abcdefghijklmnop", k=300)) for _ in range(20)]
    model = BytePairs(read_ranks(spark, rank_path))
    packed = model.encode(texts)
    assert packed == [expected(library, t) for t in texts]
    assert model.decode(packed) == [t.encode() for t in texts]


def test_odd_rows_round_trip(spark, make_docs, rank_path, library):
    digests = {r["doc_id"]: r for r in token_digests(make_docs(ODD), read_ranks(spark, rank_path)).collect()}
    assert len(digests) == len(ODD)
    for i, text in enumerate(ODD):
        ids = expected(library, text)
        assert digests[i]["n_tokens"] == len(ids) // 4
        assert digests[i]["ids_sha256"] == hashlib.sha256(ids).hexdigest()
        assert digests[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_other_columns_stay_and_empty_tables_work(spark, make_docs, rank_path):
    ranks = read_ranks(spark, rank_path)
    docs = make_docs(["a b"]).withColumnRenamed("lang", "token_ids").withColumnRenamed("source", "decoded")
    coded = decode_ids(encode_texts(docs, ranks), ranks)
    assert coded.columns == ["doc_id", "n_chars", "token_ids", "decoded"]
    assert bytes(coded.first()["decoded"]) == b"a b"
    assert token_digests(docs.limit(0), ranks).count() == 0


def test_one_python_worker_a_task_encodes_and_decodes(spark, make_docs, rank_path):
    ranks = read_ranks(spark, rank_path)
    both = encode_and_decode(make_docs(ODD), ranks)
    assert sorted(both.collect()) == sorted(decode_ids(encode_texts(make_docs(ODD), ranks), ranks).collect())
    for coded in (both, token_digests(make_docs(ODD), ranks)):
        assert coded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
