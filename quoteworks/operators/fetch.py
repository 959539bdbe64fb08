"""Call price providers for every watchlist request and land raw responses.

Requests are rows (one per stock ticker, one per batched coin request);
``repartition`` spreads them over tasks and each task opens one client
through the injected ``make_transport``.  Every call yields one landed row
with the raw body, HTTP status, error text and fetch time; a failure is a
row, never an exception.  A task that Spark runs again lands rows without an
answer instead of calling twice.  Parsing happens later, from the landed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteworks.operators.coins import request_batches

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("ids", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def watchlist_requests(watchlist: DataFrame, max_coin_ids: int = 25) -> DataFrame:
    """One request per distinct stock ticker and one per batch of coin ids."""
    stocks = (
        watchlist.where(F.col("kind") == "stock")
        .select(F.lit("stock").alias("kind"), F.col("id").alias("ids"), "currency")
        .distinct()
    )
    coins = request_batches(watchlist, max_coin_ids).select(F.lit("coin").alias("kind"), "ids", "currency")
    return stocks.unionByName(coins)


class HttpProvider:
    """GETs one URL with the request's kind, ids and currency, using only the standard library."""

    def __init__(self, url: str, timeout: float = 10.0):
        self.url = url
        self.timeout = timeout

    def fetch(self, kind: str, ids: str, currency: str) -> tuple[int | None, str | None, str | None]:
        import urllib.error
        import urllib.parse
        import urllib.request

        query = urllib.parse.urlencode({"kind": kind, "ids": ids, "currency": currency})
        try:
            with urllib.request.urlopen(f"{self.url}?{query}", timeout=self.timeout) as response:
                return int(response.status), response.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            return int(exc.code), None, str(exc.reason)


class NoProvider:
    """Stands where no provider is configured: nothing is called and no status comes back."""

    def fetch(self, kind: str, ids: str, currency: str) -> tuple[int | None, str | None, str | None]:
        return None, None, "no provider configured"


def call_once(transport, attempt: int, kind: str, ids: str, currency: str) -> tuple[int | None, str | None, str | None]:
    """The provider's answer; a task that is run again doesn't call, as its first run may have."""
    if attempt:
        return None, None, "not repeated after a lost task"
    try:
        return transport.fetch(kind, ids, currency)
    except Exception as exc:
        return None, None, f"{type(exc).__name__}: {exc}"


def fetch_requests(requests: DataFrame, make_transport, partitions: int | None = None) -> DataFrame:
    """Run every request through ``make_transport().fetch(kind, ids, currency)``.

    ``fetch`` returns ``(status, body, error)``; the fetch time is taken on
    the executor when the call returns.  Write the result once and read it from there:
    every evaluation calls again.
    """

    def call(batches):
        import datetime as dt

        import pandas as pd
        from pyspark import TaskContext

        attempt, transport = TaskContext.get().attemptNumber(), make_transport()
        for pdf in batches:
            out = []
            for request in zip(pdf["kind"], pdf["ids"], pdf["currency"]):
                status, body, error = call_once(transport, attempt, *request)
                out.append((*request, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, error, body))
            frame = pd.DataFrame(out, columns=LANDED_SCHEMA.fieldNames())
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    spread = requests.repartition(partitions) if partitions else requests
    return spread.mapInPandas(call, LANDED_SCHEMA)
