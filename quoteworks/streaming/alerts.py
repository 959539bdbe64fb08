"""Alerts on quote streams: prices that moved far since the instrument's last alert.

Each instrument's state is the time of its newest quote and the price of its last
alert.  It lives in the stream's checkpoint, so a later run goes on from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quoteworks.functions.text import ntz_epoch_seconds
from quoteworks.operators.quotes import priced
from quoteworks.operators.records import decoded_quotes
from quoteworks.sources.topics import time_slice_stream
from quoteworks.streaming.archive import run_until_done

ALERT_SCHEMA = (
    "topic string, partition int, offset long, instrument string, ts timestamp_ntz, from_price double, price double, change_pct double"
)
STATE_SCHEMA = "seen long, reference double"
# Records a trigger takes in, which bounds what one instrument brings into a task.
TRIGGER_RECORDS = 5_000_000


def moves_beyond(limit_pct: float) -> Callable:
    """A state function for one instrument's quotes, which may come in any order within a trigger.

    Defined as a closure so executors receive it by value and need not import this package.
    """

    def run(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        import pandas

        quotes = pandas.concat(list(parts)).sort_values(["timestamp", "partition", "offset"], ignore_index=True)
        seen, reference = state.get if state.exists else (None, None)
        places, references, changes = [], [], []
        for place, (second, price) in enumerate(zip(quotes["second"].tolist(), quotes["price"].tolist())):
            if seen is not None and second <= seen:
                continue
            seen = second
            if reference is None:
                reference = price
                continue
            change = (price - reference) / reference * 100
            if abs(change) >= limit_pct:
                places.append(place)
                references.append(reference)
                changes.append(change)
                reference = price
        state.update((seen, reference))
        if not places:
            return
        alerts = quotes.iloc[places][["topic", "partition", "offset", "instrument", "ts", "price"]]
        alerts = alerts.assign(from_price=references, change_pct=changes)
        yield alerts[["topic", "partition", "offset", "instrument", "ts", "from_price", "price", "change_pct"]]

    return run


def price_moves(stream: DataFrame, limit_pct: float) -> DataFrame:
    """One row for each quote that is ``limit_pct`` percent away from the price of the last alert.

    The first quote of an instrument sets the price to compare with.  Quotes that aren't
    later than all before them are passed over, so late and republished ones raise nothing.
    """
    quotes = priced(decoded_quotes(stream)).where("price > 0")
    quotes = quotes.select("topic", "instrument", "timestamp", "partition", "offset", "ts", ntz_epoch_seconds(F.col("ts")).cast("long").alias("second"), "price")
    return quotes.groupBy("topic", "instrument").applyInPandasWithState(
        moves_beyond(limit_pct), ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def add_alerts(records: DataFrame, target: str, limit_pct: float = 10.0, trigger_records: int = TRIGGER_RECORDS) -> DataFrame:
    """Stream newly arrived ``records`` in the order of their time and add their alerts to ``target``; returns all alerts."""
    spark = records.sparkSession
    stream = time_slice_stream(spark, records, f"{target}/landed/{uuid.uuid4().hex}", trigger_records, read=f"{target}/landed/*")
    query = (
        price_moves(stream, limit_pct).writeStream.format("parquet").outputMode("append").option("path", f"{target}/alerts")
        .option("checkpointLocation", f"{target}/checkpoints/alerts").trigger(availableNow=True).start()
    )
    run_until_done([query])
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{target}/alerts")
