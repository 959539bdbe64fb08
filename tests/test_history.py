"""The price history is the same whatever the runs and their order; all bars are made up."""

import datetime as dt
import random

from quoteworks.operators.history import merge_bars, read_history

SCHEMA = ("poll_id long, symbol string, bar_ts timestamp_ntz, seq long, open double, high double, low double, "
          "close double, volume double, fetched_at timestamp_ntz")


def bar(seq, symbol, day, close):
    at = dt.datetime(2024, 5, day)
    return (seq * 10, symbol, at, seq, 1.0, 2.0, 0.5, close, float(seq), at)


def history(spark, target):
    return sorted((r["symbol"], r["bar_ts"].day, r["seq"], r["poll_id"], r["close"]) for r in read_history(spark, target).collect())


def test_any_split_and_order_of_runs_gives_the_same_history(spark, tmp_path):
    rng = random.Random(1)
    bars = [bar(seq, rng.choice(["A", "a", "A ", "HOT"]), rng.randint(1, 6), rng.choice([None, 0.0, float(seq)])) for seq in range(200)]
    last = {}
    for row in bars:
        last[row[1], row[2].day] = row
    wanted = sorted((s, d, r[3], r[0], r[7]) for (s, d), r in last.items())
    for attempt in range(3):
        target, rows = str(tmp_path / str(attempt)), rng.sample(bars, len(bars))
        cuts = [0, *sorted(rng.sample(range(200), attempt + 1)), 200]
        for a, b in zip(cuts, cuts[1:]):
            merge_bars(spark, spark.createDataFrame(rows[a:b] + rows[a:b][:5], SCHEMA), target)
        assert history(spark, target) == wanted


def test_only_days_that_change_are_written(spark, tmp_path):
    target = str(tmp_path / "history")
    first = [bar(5, "A", 1, 1.0), bar(6, "A", 2, 2.0), bar(7, "B", 2, 3.0)]
    assert merge_bars(spark, spark.createDataFrame(first, SCHEMA), target) == ["2024-05-01", "2024-05-02"]
    assert merge_bars(spark, spark.createDataFrame(first, SCHEMA), target) == []
    late = [bar(4, "A", 1, 9.0), bar(8, "B", 2, None)]  # an older revision that lands late, and a newer one
    assert merge_bars(spark, spark.createDataFrame(late, SCHEMA), target) == ["2024-05-02"]
    assert history(spark, target) == [("A", 1, 5, 50, 1.0), ("A", 2, 6, 60, 2.0), ("B", 2, 8, 80, None)]


def test_history_without_bars_is_empty(spark, tmp_path):
    assert merge_bars(spark, spark.createDataFrame([], SCHEMA), str(tmp_path)) == []
    assert read_history(spark, str(tmp_path)).count() == 0
