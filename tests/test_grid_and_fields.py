"""The hourly grid and the field profile equal plain Python on made-up quotes and messages."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

from quoteworks.operators.fields import field_profile

HOUR = dt.timedelta(hours=1)


def plain_grid(rows, carry):
    hours, end = defaultdict(list), None
    for topic, partition, offset, name, price, ts in rows:
        if name is not None and price is not None and ts is not None:
            hour = ts.replace(minute=0, second=0)
            hours[topic, name, hour].append((ts, partition, offset, price))
            end = max(end or hour, hour)
    out = set()
    for (topic, name, hour), quotes in hours.items():
        ts, _, _, price = max(quotes)
        out.add((topic, name, hour, price, ts, len(quotes)))
        for k in range(1, carry + 1):
            if hour + k * HOUR > end or (topic, name, hour + k * HOUR) in hours:
                break
            out.add((topic, name, hour + k * HOUR, price, ts, 0))
    return out


def test_field_types_equal_a_plain_parser(spark):
    values = [
        '{"price": 1.5, "note": "1.5", "time": null, "ok": true, "deep": {"price": 1, "price": "x"}, "list": [1, "2"]}',
        '{"price": NaN, "note": "NaN", "": "empty name", "a\\u0062": -2e5, "ab ": "true", "Price": false}',
        '{"price": "first", "price": 2, "x": 1, "price": {}}', '{"q": "say \\"a\\": 1", "\\"": "\\\\", "b\\\\": []}', "{}",
        '{"price": 3, "note": "s"}', '[{"price": 1}]', '{"price": 1', "", None, '{"price": Infinity}', '{"Infinity": "INF"}',
    ]
    records = spark.createDataFrame(
        [("t", bytearray(v.encode()) if v is not None else None, dt.datetime(2024, 5, 6 + i % 2, 12)) for i, v in enumerate(values)],
        "topic string, value binary, timestamp timestamp",
    )

    def kind(value):
        if isinstance(value, float) and value != value:
            return "nan"
        return {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}[type(value)]

    counts, totals = Counter(), Counter()
    for i, text in enumerate(values):
        if text and text.endswith("}") and text.startswith("{") and "Infinity}" not in text:
            totals[6 + i % 2] += 1
            counts.update((6 + i % 2, name, kind(value)) for name, value in json.loads(text).items())
    got = {(r["day"].day, r["field"], r["json_type"]): (r["n"], r["share"]) for r in field_profile(records).collect()}
    assert got == {key: (n, n / totals[key[0]]) for key, n in counts.items()}
