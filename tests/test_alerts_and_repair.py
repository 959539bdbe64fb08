"""Alerts carried over runs, repaired archives and windows in blocks, against plain Python."""

import json
import math
import random
from datetime import datetime, timedelta
from statistics import mean, stdev

import pytest
from quoteworks.plans.providers import moving_average_20, poll_to_poll_change, quotes_in_poll_order
from quoteworks.plans.topics import return_spikes

START = datetime(2024, 5, 6, 8)


def _record(offset, minute, topic, value, key=b"k"):
    value = value if value is None or isinstance(value, bytes) else json.dumps(value).encode()
    return (key, value, topic, offset % 2, offset, START + timedelta(minutes=minute), 0)


def _expected_alerts(quotes):
    seen, reference, alerts = {}, {}, {}
    for offset, (minute, name, at, price) in sorted(enumerate(quotes), key=lambda q: (q[1][0], q[0] % 2, q[0])):
        if price is None or price <= 0 or (name in seen and at <= seen[name]):
            continue
        seen[name] = at
        change = (price - reference.setdefault(name, price)) / reference[name] * 100
        if abs(change) >= 10:
            alerts[offset] = (reference[name], price, change)
            reference[name] = price
    return alerts


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_returns_are_compared_with_those_before_them(spark, block_rows):
    chance = random.Random(6)
    rows = [("t", name, START + timedelta(minutes=29 * i), 0, i, chance.choice([50.0, 51.0, 52.0, 90.0])) for name in "xy" for i in range(60)]
    quotes = spark.createDataFrame(rows + [("t", None, START, 0, 99, 1.0), ("t", "x", START, 0, 98, 0.0)], "topic string, instrument string, ts timestamp_ntz, partition int, offset long, price double")
    found = {(r.instrument, r.offset): (r.r, r.z, r.flagged) for r in return_spikes(quotes, 5, 3, 1.5, block_rows).collect()}
    expected = {}
    for name in "xy":
        prices = [r[5] for r in rows if r[1] == name]
        returns = [math.log(b / a) for a, b in zip(prices, prices[1:])]
        for i, r in enumerate(returns):
            prior = returns[max(0, i - 5) : i]
            if len(prior) >= 3 and stdev(prior) > 0:
                z = (r - mean(prior)) / stdev(prior)
                expected[name, i + 1] = (r, z, abs(z) > 1.5)
    assert found.keys() == expected.keys() and any(e[2] for e in expected.values())
    for place, (r, z, flagged) in expected.items():
        assert found[place] == (pytest.approx(r), pytest.approx(z), flagged)


def test_moving_averages_and_changes_follow_the_polls_of_a_symbol(spark, sf0001):
    quotes = quotes_in_poll_order(spark, sf0001).where("price IS NOT NULL").toPandas().sort_values(["symbol", "attempted_at", "poll_id"])
    by_symbol = quotes.groupby("symbol")["price"]
    quotes["ma"] = by_symbol.transform(lambda p: p.rolling(20, min_periods=1).mean())
    quotes["before"] = by_symbol.shift()
    expected = {(q.symbol, q.poll_id): q.ma for q in quotes.itertuples()}
    assert {(r.symbol, r.poll_id): r.ma20 for r in moving_average_20(spark, sf0001).collect()} == pytest.approx(expected)
    changes = {(r.symbol, r.poll_id): r.prev_price for r in poll_to_poll_change(spark, sf0001).where("price IS NOT NULL AND prev_price IS NOT NULL").collect()}
    known = {(q.symbol, q.poll_id): q.before for q in quotes.itertuples()}
    assert changes and changes == {place: known[place] for place in changes}
