"""Quote building and failover on small hand-built provider rows."""

import datetime as dt

import pytest

from quoteworks.operators import responses, stocks
from quoteworks.plans import providers

T0 = dt.datetime(2024, 5, 6, 10, 0, 0, 500000)


def _bars(spark, rows):
    return spark.createDataFrame(
        [(p, s, T0 + dt.timedelta(days=d), seq, 0.0, h, 0.0, c, v, T0) for p, s, d, seq, c, h, v in rows],
        "poll_id long, symbol string, bar_ts timestamp_ntz, seq long, open double, high double, low double,"
        " close double, volume double, fetched_at timestamp_ntz",
    )


def test_latest_bar_and_change(spark):
    bars = _bars(spark, [
        (1, "A", 0, 1, 100.0, 120.0, 5.0), (1, "A", 1, 2, 110.0, 111.0, 6.0),
        (1, "A", 1, 2, 110.0, 111.0, 6.0),  # an exact copy of the previous bar
        (1, "B", 0, 3, 50.0, 51.0, float("nan")),
        (1, "C", 0, 4, 0.0, 1.0, 1.0), (1, "C", 1, 5, 5.0, 6.0, 1.0),
        (1, "D", 2, 6, 1.0, 1.0, 1.0), (1, "D", 2, 7, 2.0, 2.0, 1.0),
    ])
    q = {r.symbol: r for r in stocks.primary_quotes(bars).collect()}
    assert (q["A"].price, q["A"].high_price, q["A"].percentage_change) == (110.0, 111.0, 10.0)
    assert q["B"].percentage_change is None and q["B"].volume is None
    assert q["C"].percentage_change is None
    assert q["D"].price == 2.0
    latest = {r.symbol: r for r in stocks.latest_bars(bars).collect()}
    assert latest["A"].n_bars == 2 and latest["D"].seq == 7


def _responses(spark, rows):
    return spark.createDataFrame(
        [(rid, p, s, T0 + dt.timedelta(seconds=rid), st, None, b) for rid, p, s, st, b in rows],
        "request_id long, poll_id long, symbol string, fetched_at timestamp_ntz, status int, error string, body string",
    )


def _gq(symbol, price, prev=None):
    q = {"01. symbol": symbol, "05. price": price, "06. volume": "10", "03. high": "9.0000"}
    if prev is not None:
        q["08. previous close"] = prev
    import json

    return json.dumps({"Global Quote": q})


def test_fallback_quotes_skip_bad_responses(spark):
    resp = _responses(spark, [
        (1, 1, "A", 200, _gq("A", "30", "40")),
        (2, 1, "A", 200, _gq("a ", "31", "0.0000")),  # later retry wins; lower-case body symbol
        (3, 1, "B", 500, None),
        (4, 1, "B", 200, '{"Global Quote": {}}'),
        (5, 1, "C", 200, '{"Note": "slow down"}'),
        (6, 1, "D", 200, _gq("D", "", "1")),
    ])
    fb = {r.symbol: r for r in stocks.fallback_quotes(resp).collect()}
    assert sorted(fb) == ["A", "D"]
    assert fb["A"].price == 31.0 and fb["A"].percentage_change is None
    assert fb["D"].price is None
    flat = {r.request_id: r for r in stocks.global_quotes(resp).collect()}
    assert flat[1].percentage_change == -25.0 and flat[2].symbol == "a "
    reasons = {r.request_id: r.reason for r in responses.assess_stock_responses(resp).collect()}
    assert reasons == {1: None, 2: None, 3: "http", 4: "no_quote", 5: "no_quote", 6: None}


def test_failover_scopes(spark):
    cols = "poll_id long, symbol string, source string, price double, volume double, high_price double, percentage_change double, time_now string"
    prim = spark.createDataFrame([(1, "A", "primary", 1.0, None, None, None, "t"), (1, "C", "primary", 3.0, None, None, None, "t"),
                                  (2, "A", "primary", 1.0, None, None, None, "t"), (2, "C", "primary", 3.0, None, None, None, "t")], cols)
    fb = spark.createDataFrame([(p, s, "fallback", 9.0, None, None, None, "t") for p in (1, 2, 3) for s in "ABC"], cols)
    attempts = spark.createDataFrame(
        [(1, "A", 0, "ok"), (1, "B", 1, "empty"), (1, "C", 2, "ok"),
         (2, "A", 0, "ok"), (2, "B", 1, "error"), (2, "C", 2, "skipped"),
         (3, "A", 0, "empty"), (3, "B", 1, "empty"), (3, "C", 2, "empty")],
        "poll_id long, symbol string, pos int, outcome string",
    )
    by_symbol = sorted((r.poll_id, r.symbol, r.source[0]) for r in stocks.failover_by_symbol(prim, fb).collect())
    assert by_symbol == [(1, "A", "p"), (1, "B", "f"), (1, "C", "p"), (2, "A", "p"), (2, "B", "f"), (2, "C", "p"),
                         (3, "A", "f"), (3, "B", "f"), (3, "C", "f")]
    by_poll = sorted((r.poll_id, r.symbol, r.source[0]) for r in stocks.failover_by_poll(prim, fb, attempts).collect())
    assert by_poll == [(1, "A", "p"), (1, "C", "p"),
                       (2, "A", "f"), (2, "A", "p"), (2, "B", "f"), (2, "C", "f"),
                       (3, "A", "f"), (3, "B", "f"), (3, "C", "f")]


class _FakeProviders:
    """A made-up provider for the test: coins answer, one ticker raises."""

    def fetch(self, kind, ids, currency):
        if kind == "stock" and ids == "BAD":
            raise TimeoutError("no answer")
        if kind == "stock":
            return 200, '{"Global Quote": {"01. symbol": "%s", "05. price": "1.0000"}}' % ids, None
        return 200, "{" + ",".join('"%s": {"%s": 1.0}' % (i, currency) for i in ids.split(",")) + "}", None


def test_fetch_lands_every_request_and_failures_become_rows(spark):
    from quoteworks.operators.fetch import fetch_requests, watchlist_requests

    watch = spark.createDataFrame([("IBM", "stock", "usd", 0), ("BAD", "stock", "usd", 1), ("IBM", "stock", "usd", 2),
                                   ("btc", "coin", "usd", 0), ("eth", "coin", "usd", 1)],
                                  "id string, kind string, currency string, pos int")
    landed = {(r.kind, r.ids): r for r in fetch_requests(watchlist_requests(watch), _FakeProviders, 2).collect()}
    assert sorted(landed) == [("coin", "btc,eth"), ("stock", "BAD"), ("stock", "IBM")]
    assert landed[("stock", "BAD")].status is None and "TimeoutError" in landed[("stock", "BAD")].error
    assert landed[("coin", "btc,eth")].status == 200


@pytest.mark.parametrize("job", [providers.fallback_share, providers.ema_price])
def test_quotes_join_their_attempts_when_bars_and_responses_differ_much_in_size(spark, tmp_path, job):
    """Parts of very different size are dealt out anew while the query runs; joins on the result still line up."""
    at = "timestamp_ntz'2024-05-06 00:00:00'"
    # Made-up tables: bars for three polls in four, long responses for every poll.
    polls = spark.range(4000).selectExpr("id AS poll_id", "concat('S', id % 3) AS symbol")
    polls.selectExpr("*", "0 AS pos", f"{at} AS attempted_at", "'ok' AS outcome").write.parquet(f"{tmp_path}/primary_attempts.parquet")
    polls.where("poll_id % 4 > 0").selectExpr(
        "*", f"{at} AS bar_ts", "poll_id AS seq", "1.0D AS close", "2.0D AS high", "3.0D AS volume", f"{at} AS fetched_at"
    ).write.parquet(f"{tmp_path}/price_bars.parquet")
    body = """concat('{"Global Quote": {"01. symbol": "', symbol, '", "05. price": "1.5"}}')"""
    polls.where("poll_id % 8 < 7").selectExpr(
        "poll_id AS request_id", "*", f"{at} AS fetched_at", "200 AS status", "string(NULL) AS error", f"{body} AS body"
    ).write.parquet(f"{tmp_path}/stock_responses.parquet")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = job(spark, str(tmp_path)).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    if job is providers.ema_price:
        assert len({r.poll_id for r in rows}) == len(rows) == 4000 and all(1.0 <= r.ema <= 1.5 for r in rows)
    else:
        assert [sum(r[c] for r in rows) for c in ("quotes", "fallback", "polls_without_quote")] == [4000, 1000, 0]


def test_poll_order_is_not_broadcast(spark, tmp_path, capsys):
    attempts = [(1, "A", 0, T0, "ok", None), (2, "A", 0, T0 + dt.timedelta(hours=1), "ok", None)]
    tables = {
        "price_bars": _bars(spark, [(1, "A", 0, 1, 10.0, 10.0, 1.0), (2, "A", 1, 2, 20.0, 20.0, 1.0)]),
        "stock_responses": _responses(spark, []),
        "primary_attempts": spark.createDataFrame(attempts, "poll_id long, symbol string, pos int, attempted_at timestamp_ntz, outcome string, error string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    averages = providers.ema_price(spark, str(tmp_path))
    averages.explain()
    assert not [line for line in capsys.readouterr().out.splitlines() if "BroadcastHashJoin [poll_id" in line]
    assert {r["poll_id"]: r["ema"] for r in averages.collect()} == pytest.approx({1: 10.0, 2: 11.0})
