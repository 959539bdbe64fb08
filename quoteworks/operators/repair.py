"""Repair archives whose decoder lost names and quoted numbers, from records still at hand.

The old rows carry no offsets, so a record finds its row by what the old decoder made
of it.  Rows that look alike are interchangeable: they are counted, not paired.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteworks.operators import records

NUMBERS = ("price", "volume", "high_price", "percentage_change", "market_cap", "24h_change")
COLUMNS = ("topic", "instrument", *NUMBERS, "time_now")
# Equal rows that one task writes out again.
COPIES = 1_000_000


def _finite(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def old_archive_rows(recs: DataFrame) -> DataFrame:
    """What the old decoder stored of each record of both topics, 32-bit floats widened."""
    decoders = (
        (records.FINANCIAL_TOPIC, records.decode_stock_strict, "symbol"),
        (records.CRYPTO_TOPIC, records.decode_coin_strict, "coin"),
    )
    parts = []
    for topic, decode, name in decoders:
        rows = decode(recs.where(F.col("topic") == topic))
        numbers = [_finite(F.col(c).cast("double")) if c in rows.columns else F.lit(None).cast("double") for c in NUMBERS]
        parts.append(rows.select(F.lit(topic).alias("topic"), F.col(name).alias("instrument"), *(n.alias(c) for n, c in zip(numbers, NUMBERS)), "time_now"))
    return reduce(DataFrame.unionByName, parts)


def _repeated(rows: DataFrame, copies: int) -> DataFrame:
    """Each row ``_n`` times; many copies of one row are spread over tasks."""
    shares = rows.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(copies).cast("long"))))
    share = F.least(F.lit(copies).cast("long"), F.col("_n") - F.col("_from")).cast("int")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = shares.withColumn("_n", share).repartition(tasks, *COLUMNS, "_from")
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n", "_from", "_copy")


def repair_archive(old: DataFrame, held: DataFrame, copies: int = COPIES) -> DataFrame:
    """The rows of ``old``, those of decodable ``held`` records replaced by their full decoding.

    Columns are ``COLUMNS`` and ``repaired``.  ``old`` must have a row for each of these records; it may have
    any number of others, also equal ones, and all of them stay.
    """
    decoded = records.decoded_quotes(held)
    counted = old.select(*COLUMNS, F.lit(1).alias("_n")).unionByName(old_archive_rows(decoded).withColumn("_n", F.lit(-1)))
    left = counted.groupBy(*COLUMNS).agg(F.sum("_n").alias("_n")).where("_n > 0")
    repaired = decoded.withColumnRenamed("change_24h", "24h_change").select(*COLUMNS, F.lit(True).alias("repaired"))
    return _repeated(left, copies).withColumn("repaired", F.lit(False)).unionByName(repaired)
