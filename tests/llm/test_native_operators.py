import random
import re

from pyspark.sql import functions as F

from quoteworks.llm.fingerprints import fingerprints, within_radius
from quoteworks.llm.personal_data import find_personal_data
from quoteworks.llm.perspectives import rotate_perspectives


def test_equal_texts_have_equal_fingerprints_and_odd_rows_have_one(spark, make_docs):
    texts = [None, "", " \n", "one", "one", "a b c d e f g h " * 3000, "É ü 漢字"]
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints(make_docs(texts).withColumnRenamed("lang", "fingerprint")).collect()}
    assert found[0] == found[1] == found[2] == "0" * 16
    assert found[3] == found[4] != found[6] and all(len(x) == 16 for x in found.values())
    assert fingerprints(make_docs(texts).limit(0)).count() == 0


def test_block_tables_find_all_within_the_radius(spark):
    chance = random.Random(9)
    values = [chance.getrandbits(64) for _ in range(60)]
    values += [v ^ sum(1 << b for b in chance.sample(range(64), chance.randint(0, 6))) for v in values for _ in range(3)]
    prints = spark.createDataFrame([("%016x" % v,) for v in values] + [(None,)], "fingerprint string")
    expected = {("%016x" % a, "%016x" % b, (a ^ b).bit_count()) for a in values for b in values if (a ^ b).bit_count() <= 3}
    assert {tuple(r) for r in within_radius(prints, prints, 3).select("query", "fingerprint", "distance").collect()} == expected


def test_personal_data_kinds_checks_and_context(spark, make_docs):
    # All addresses and numbers are made up for the test; the card and the bank number are public examples.
    texts = [
        "mail a@b.c_d@e.f now", "10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        "+1 (269) 555-3296", "IBAN GB82 WEST 1234 5698 7654 32", "account 12345678", "order 12345678", None, "",
        "é漢 x@y.zz", "7" * 20000, "a" * 50000,
    ]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["personal_data"]] for r in find_personal_data(make_docs(texts)).collect()}
    assert found[0] == [("email", 5, 10), ("email", 10, 16)]
    assert found[1] == [("ip", 0, 10)] and found[2] == [("card", 5, 24)] and found[3] == [("phone", 0, 17)]
    assert found[4] == [("iban", 5, 32)] and found[5] == [("account", 8, 16)]
    assert found[9] == [("email", 3, 9)] and not any(found[i] for i in (6, 7, 8, 10, 11))


def test_bank_numbers_end_where_their_country_says(spark, make_docs):
    # The bank numbers are public examples; the rest is made up for the test.
    iban, spaced = "DE89370400440532013000", "DE89 3704 0044 0532 0130 00"
    texts = [f"{iban} Please pay", f"{spaced} BIC COBADEFF", f"{spaced} 250 EUR", f"{iban} {spaced}", f"{iban}7", f"{iban[:-1]}1 Please"]
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["personal_data"] if s["kind"] == "iban"] for r in find_personal_data(make_docs(texts)).collect()}
    assert found == {0: [(0, 22)], 1: [(0, 27)], 2: [(0, 27)], 3: [(0, 22), (23, 50)], 4: [], 5: []}


def test_account_numbers_in_sentences(spark, make_docs):
    # All numbers are made up for the test.
    texts = [
        "my account is 12345678.", "accounts 12345678 and 87654321", "12345678 is my account", "account 12345678.50",
        "account " + "x" * 40 + " 12345678 " + "x" * 40 + " account", "12345678, 87654321 and 11223344: accounts", "order 12345678.",
    ]
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["personal_data"]] for r in find_personal_data(make_docs(texts)).collect()}
    assert found == {0: [(14, 22)], 1: [(9, 17), (22, 30)], 2: [(0, 8)], 3: [], 4: [], 5: [(0, 8), (10, 18), (23, 31)], 6: []}


def test_each_speaker_becomes_the_assistant(spark):
    # An invented conversation of three speakers, with an unnamed turn.
    rows = [(1, 0, "system", "Rules"), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, None, "Hm"), (2, 0, "system", "alone"), (None, 0, "ann", "x")]
    seen = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    views = {(r["assistant"], r["turn"]): r for r in seen.collect()}
    assert set(views) == {(who, turn) for who in ("ann", "bob") for turn in range(4)}
    own, other = views["ann", 1], views["bob", 1]
    assert own["segment"][own["loss_start"] : own["loss_end"]] == "Hi<|im_end|>" and own["role"] == "assistant"
    assert other["name"] == "ann" and other["role"] == "user" and other["loss_end"] == 0
    assert views["ann", 0]["role"] == "system" and views["ann", 3]["name"] is None
    assert seen.where(F.col("conv_id") == 2).count() == 0


def test_many_matches_in_one_text_keep_their_places(spark):
    parts = ["write a.b@ex.com or é ", "+1 234 567 8901, ", "account 12345678 "] * 10_000  # made up for the test
    text = "".join(parts)
    found = find_personal_data(spark.createDataFrame([(text,)], "text string")).first()["personal_data"]
    expected = {"email": "a.b@ex.com", "phone": "+1 234 567 8901", "account": "12345678"}
    assert {kind: [s.start for s in found if s.kind == kind] for kind in expected} == {
        kind: [m.start() for m in re.finditer(re.escape(value), text)] for kind, value in expected.items()
    }
    assert all(text[s.start : s.end] == expected[s.kind] for s in found)
