"""Decoding topic records: lenient and strict decoders, quarantine, classification."""

from quoteworks.operators import records, serving


def _records(spark, values, topic="financial_data", keys=None):
    rows = []
    for i, v in enumerate(values):
        key = (keys[i] if keys else "S1")
        rows.append((
            None if key is None else bytearray(key.encode()),
            None if v is None else bytearray(v if isinstance(v, bytes) else v.encode()),
            topic, 0, i,
        ))
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")


VALUES = [
    '{"symbol": "A", "price": "1.5", "volume": 52164537, "high_price": NaN, "percentage_change": null, "time_now": "2024-05-06 01:02:03"}',
    '{"symbol": "B", "price": 2.0',  # truncated JSON
    "",
    None,
    b"\xff\xfe",  # not UTF-8
    "[1, 2]",
    "{}",
    '{"Symbol": "C", "price": "N/A", "time_now": "06/05/2024"}',
]


def test_lenient_stock_decode(spark):
    rows = {r["offset"]: r for r in records.decode_stock_records(_records(spark, VALUES)).collect()}
    assert sorted(rows) == [0, 6, 7]
    a = rows[0]
    assert (a.symbol, a.price, a.volume, a.high_price, a.percentage_change) == ("A", 1.5, 52164537.0, None, None)
    assert str(a.ts) == "2024-05-06 01:02:03"
    assert rows[6].symbol is None and rows[6].price is None
    assert rows[7].symbol is None and rows[7].price is None and rows[7].ts is None


def test_quarantine_is_the_complement(spark):
    recs = _records(spark, VALUES)
    q = {r["offset"]: r["reason"] for r in records.quarantine_records(recs).collect()}
    assert q == {1: "malformed", 2: "empty", 3: "null", 4: "malformed", 5: "malformed"}
    assert records.decode_stock_records(recs).count() + len(q) == len(VALUES)


def test_strict_stock_decode_uses_floats(spark):
    rows = {r["offset"]: r for r in records.decode_stock_strict(_records(spark, VALUES)).collect()}
    assert len(rows) == len(VALUES)
    assert rows[0].price is None
    assert rows[0].volume == 52164536.0
    assert all(v is None for v in rows[2][:6]) and all(v is None for v in rows[3][:6])


def test_coin_decode_falls_back_to_symbol_then_key(spark):
    values = [
        '{"coin": "bitcoin", "price": 1, "volume": "N/A", "time_now": "2024-05-06 00:00:00"}',
        '{"symbol": "lumora", "price": 2, "market_cap": 3.5, "24h_change": -1, "volume": "N/A"}',
        '{"price": 3}',
        '{"price": 4}',
    ]
    recs = _records(spark, values, topic="crypto_data", keys=["k0", "k1", "zenara", ""])
    rows = {r["offset"]: r for r in records.decode_coin_records(recs).collect()}
    assert [rows[i].coin for i in range(4)] == ["bitcoin", "lumora", "zenara", None]
    assert rows[1]["24h_change"] == -1.0 and rows[1].market_cap == 3.5 and rows[1].volume is None
    strict = {r["offset"]: r for r in records.decode_coin_strict(recs).collect()}
    assert strict[1].coin is None and strict[0].coin == "bitcoin"


def test_classify_by_keys(spark):
    values = ['{"symbol": null}', '{"coin": "x"}', '{"coin": "x", "symbol": "y"}', '{"other": 1}',
              '{"symbol": "A", "price": NaN}', "junk"]
    got = {r["offset"]: r["kind"] for r in records.classify_records(_records(spark, values)).collect()}
    assert got == {0: "financial", 1: "crypto", 2: "financial", 3: None, 4: "financial"}


def test_only_one_whole_object_is_json(spark):
    # Deliberately corrupted text, made up for the test.
    values = [
        '{"symbol":"A"}{"symbol":"B"}', '{"symbol":"A"},{"symbol":"B"}', '{"symbol":"A"}]', '{"symbol":"A"} x', "{'symbol':'A'}",
        '{"price":Infinity}', '{"price":-INF}', "5", "null", " ",
        ' {"symbol":"Infinity \\" INF","price":NaN}\n', '{"a":{"symbol":1},"price":NaN}', '{"symbol":null,"coin":"c"}', '{"coin":"c"}',
    ]
    rows = _records(spark, values)
    assert {r.offset for r in records.quarantine_records(rows).collect()} == set(range(10))
    assert {r.offset: r.kind for r in records.classify_records(rows).collect()} == {10: "financial", 11: None, 12: "financial", 13: "crypto"}


def test_envelopes_need_json_and_the_last_repeated_key_counts(spark):
    # Deliberately corrupted text, made up for the test.
    bodies = [
        '{"topic":"financial","data":{}}{}', "{'topic':'financial','data':1}", "", None, '{"topic":"financial"}',
        '{"topic":"x","data":1,"topic":"crypto"}', '{"topic":"financial","data":{"symbol":"A","price":1,"price":2.5}}',
        '{"topic":"financial","data":null}', '{"topic":"Financial","data":1}',
    ]
    rows = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string").selectExpr("*", "timestamp'2024-01-01' AS received_at")
    found = {r.request_id: (r.status, r.feed) for r in serving.envelope_decisions(rows).collect()}
    assert found == {i: (400, None) for i in range(5)} | {5: (200, "crypto_data"), 6: (200, "financial_data"), 7: (200, "financial_data"), 8: (200, None)}
    served = {r.request_id: (r.instrument, r.price, r.payload) for r in serving.feed_rows(rows).collect()}
    assert served == {5: (None, None, "1"), 6: ("A", 2.5, '{"symbol":"A","price":1,"price":2.5}'), 7: (None, None, None)}
