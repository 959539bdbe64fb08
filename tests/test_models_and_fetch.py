"""Direction model, frequent keys and provider calls, on made-up rows."""

import datetime as dt
import random
from collections import Counter

from quoteworks.operators.fetch import call_once
from quoteworks.plans import delivery
from quoteworks.plans.direction import direction_accuracy, direction_rows, score_directions
from quoteworks.plans.topics import frequent_keys

QUOTES = "symbol string, poll_id long, attempted_at timestamp_ntz, price double, volume double, source string"


def quotes(spark, moves):
    rows, start = [], dt.datetime(2024, 5, 6)
    for symbol in ("A", "B", "C"):
        price = 100.0
        for i, move in enumerate(moves(random.Random(symbol))):
            price *= 1 + move
            rows.append((symbol, i, start + dt.timedelta(hours=i), price, float(i % 7), "fallback" if i % 3 else "primary"))
    return spark.createDataFrame(rows, QUOTES)


def back_and_forth(rng):
    last = 0.01
    for _ in range(300):
        last = (-last if rng.random() < 0.9 else last)
        yield last * rng.uniform(0.9, 1.1)


def test_direction_is_learned_from_the_past_and_judged_on_later_quotes(spark):
    rows = direction_rows(quotes(spark, back_and_forth))
    last = {r["symbol"]: r["up"] for r in rows.where("poll_id = 299").collect()}
    assert last == {"A": None, "B": None, "C": None}
    scored = score_directions(rows)
    report = direction_accuracy(scored).first()
    assert report["n"] > 150 and report["accuracy"] > 0.8 > report["usual_accuracy"]
    assert scored.where("held_out").agg({"poll_id": "min"}).first()[0] > scored.where("NOT held_out").agg({"poll_id": "max"}).first()[0]


def test_no_direction_without_rows_of_both_kinds(spark):
    assert score_directions(direction_rows(quotes(spark, lambda rng: [0.01] * 50))).count() == 0
    assert score_directions(direction_rows(spark.createDataFrame([], QUOTES))).count() == 0


def test_frequent_keys_keep_their_error_bounds(spark):
    rng = random.Random(2)
    keys = ["hot"] * 30_000 + [f"warm{i}" for i in range(20) for _ in range(1200)] + [f"cold{i}" for i in range(40_000)] + [None] * 5000
    rng.shuffle(keys)
    found = {r["key"]: r["est_count"] for r in frequent_keys(
        spark.createDataFrame([("t", k and bytearray(k.encode())) for k in keys], "topic string, key binary").repartition(7)).collect()}
    true, n = Counter(k for k in keys if k), sum(k is not None for k in keys)
    assert {k for k, c in true.items() if c >= n / 100} <= set(found)
    assert all(true[k] >= n / 200 and true[k] <= count <= true[k] + n / 200 for k, count in found.items())


def test_a_repeated_task_does_not_call_again():
    class Provider:
        calls = 0

        def fetch(self, *request):
            self.calls += 1
            return 200, "{}", None

    provider = Provider()
    assert call_once(provider, 0, "stock", "A", "usd") == (200, "{}", None)
    assert call_once(provider, 1, "stock", "A", "usd")[0] is None and provider.calls == 1


def test_without_a_provider_every_request_lands_without_a_status(spark, sf0001):
    landed = delivery.watchlist_fetch(spark, sf0001).collect()
    assert landed and all(r["status"] is None and r["error"] == "no provider configured" for r in landed)
    assert len({(r["kind"], r["ids"], r["currency"]) for r in landed}) == len(landed)
