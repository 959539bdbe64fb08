import random
from datetime import datetime, timedelta

import pytest
from quoteworks.plans.providers import moving_averages


def test_moving_average_is_carried_over_days(spark):
    chance = random.Random(9)
    start = datetime(2024, 5, 1)
    rows = [(symbol, i, chance.uniform(1, 99), start + timedelta(hours=7 * i)) for symbol in "xy" for i in range(40)]
    found = {(r["symbol"], r["poll_id"]): r["ema"] for r in moving_averages(
        spark.createDataFrame(rows, "symbol string, poll_id long, price double, attempted_at timestamp").repartition(5), 0.1).collect()}
    expected, last = {}, {}
    for symbol, poll, price, _ in rows:
        last[symbol] = expected[symbol, poll] = 0.1 * price + 0.9 * last.get(symbol, price)
    assert found == pytest.approx(expected)
