"""Deliver serving envelopes over HTTP and keep one delivery status per record.

Posting happens on executors through ``mapInArrow``: one transport per
partition, one POST per envelope with a timeout, and a failure recorded as
a status row instead of stopping the batch.  The transport is injected, so
the same job posts to any endpoint.
Delivery is at-least-once; ``(topic, partition, offset)`` travels with each
post as its idempotency key, and the status table is written once per
micro-batch, so a restarted stream neither re-posts delivered batches nor
re-evaluates them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class HttpTransport:
    """POSTs JSON bodies to one URL with a timeout, using only the standard library."""

    def __init__(self, url: str, timeout: float = 5.0):
        self.url = url
        self.timeout = timeout

    def post(self, body: str, idempotency_key: str) -> tuple[int | None, str | None]:
        import urllib.error
        import urllib.request

        request = urllib.request.Request(
            self.url,
            data=body.encode("utf-8"),
            headers={"Content-Type": "application/json", "Idempotency-Key": idempotency_key},
            method="POST",
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return int(response.status), None
        except urllib.error.HTTPError as exc:
            return int(exc.code), str(exc.reason)
        except Exception as exc:
            return None, f"{type(exc).__name__}: {exc}"


class NoEndpoint:
    """Stands where no endpoint is configured: nothing is sent and no status comes back."""

    def post(self, body: str, idempotency_key: str) -> tuple[int | None, str | None]:
        return None, "no endpoint configured"


def post_envelopes(rows: DataFrame, make_transport) -> DataFrame:
    """POST each row's ``body``; returns the rows with the ``status`` and ``error`` that came back.

    Rows are told apart by ``topic``, ``partition`` and ``offset``.  ``make_transport`` is
    called once per partition on the executor and must return an object with
    ``post(body, idempotency_key)``.
    """

    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transport = make_transport()
        for batch in batches:
            sent = zip(*(batch.column(name).to_pylist() for name in ("topic", "partition", "offset", "body")))
            answers = [transport.post(body, f"{topic}/{partition}/{offset}") for topic, partition, offset, body in sent]
            statuses, errors = ([answer[i] for answer in answers] for i in (0, 1))
            columns = [*batch.columns, pa.array(statuses, pa.int32()), pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "status", "error"])

    answered = T.StructType([*rows.schema, T.StructField("status", T.IntegerType()), T.StructField("error", T.StringType())])
    return rows.mapInArrow(deliver, answered)
