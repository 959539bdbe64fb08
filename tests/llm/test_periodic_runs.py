"""Runs of repeated words equal those found by trying every start and period."""

import hashlib
import random

import numpy as np
import pytest

from quoteworks.llm.periodic_runs import collapse_runs, find_runs, run_report


def every_run(words, min_words, min_periods):
    """All runs by trying each period at each place, in plain Python."""
    runs = {}
    for q in range(1, len(words) // min_periods + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(min_words, min_periods * q):
                runs.setdefault((start, end + q - start), q)  # a shorter period came first
            start = end + 1
    return sorted((start, length, q) for (start, length), q in runs.items())


@pytest.mark.parametrize("min_words, min_periods", [(6, 4), (20, 4), (1, 3), (7, 5)])
def test_runs_equal_a_search_of_all_periods(min_words, min_periods):
    rng = random.Random(7)
    texts = []
    for _ in range(300):
        words = []
        while len(words) < rng.choice((0, 5, 30, 400)):
            phrase = [rng.randrange(rng.choice((1, 2, 9))) for _ in range(rng.randint(1, 25))]
            words += phrase * rng.choice((1, 1, 3, 4, 9)) + phrase[: rng.randrange(4)]
        texts.append(words)
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    found = find_runs(np.array(sum(texts, [])), bounds, min_words, min_periods)
    wanted = [(a + int(b), length, q) for t, b in zip(texts, bounds) for a, length, q in every_run(t, min_words, min_periods)]
    assert [tuple(r) for r in found.tolist()] == sorted(wanted, key=lambda r: (r[0], r[2]))
    assert len(wanted) > 100


def test_repeats_are_taken_out_but_their_first_period_stays(make_docs):
    texts = [
        "start here " + "la " * 7 + "and stop", "a b c d e f g a b c", None, "", " \n\t ",
        "One one " * 3, "go to it\n" * 5 + "go", "ok ok " * 6,
    ]
    rows = {r["doc_id"]: r for r in collapse_runs(make_docs(texts).withColumnRenamed("lang", "runs")).collect()}
    assert [tuple(r) for r in rows[0]["runs"]] == [(2, 7, 1)]
    assert rows[0]["collapsed"] == "start here la and stop"
    assert rows[1]["runs"] == [] and rows[1]["collapsed"] == texts[1]
    assert all(rows[i]["runs"] == [] and rows[i]["collapsed"] == "" for i in (2, 3, 4))
    assert rows[5]["runs"] == []  # three periods are too few, and case matters
    assert [tuple(r) for r in rows[6]["runs"]] == [(0, 16, 3)] and rows[6]["collapsed"] == "go to it"
    assert [tuple(r) for r in rows[7]["runs"]] == [(0, 6, 1)]


def test_report_names_the_longest_run(make_docs):
    rows = run_report(make_docs(["x " * 6 + "y " * 6 + "a b " * 3, "no runs", None], ids=[5, 5, None])).collect()
    busy = next(r for r in rows if r["n_runs"])
    assert (busy["n_runs"], busy["start"], busy["length"], busy["period"], busy["exponent_milli"]) == (2, 0, 6, 1, 6000)
    assert busy["runs_sha256"] == hashlib.sha256(b"0,6,1\n6,6,1\n").hexdigest()
    assert busy["collapsed_sha256"] == hashlib.sha256(b"x y a b a b a b").hexdigest()
    empty = next(r for r in rows if r["doc_id"] is None)
    assert empty["runs_sha256"] == empty["collapsed_sha256"] == hashlib.sha256(b"").hexdigest() and empty["start"] is None


def test_long_texts_and_empty_tables(make_docs):
    texts = ["word " * 300_000, " ".join(map(str, range(200_000))) + " " + "tick tock " * 50_000]
    rows = {r["doc_id"]: r for r in run_report(make_docs(texts)).collect()}
    assert (rows[0]["length"], rows[0]["period"]) == (300_000, 1)
    assert (rows[1]["start"], rows[1]["length"], rows[1]["period"]) == (200_000, 100_000, 2)
    assert run_report(make_docs([])).count() == 0
