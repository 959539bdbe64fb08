"""Will a stock's next quote be higher?  A classifier that only sees what was known at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteworks.plans.providers import quotes_in_poll_order
from quoteworks.sources.workdir import shared_work_root

FEATURES = ("change", "change_before", "change_two_before", "volume_change", "from_fallback")
_SCORED = "poll_id long, symbol string, held_out boolean, up boolean, p_up double, predicted_up boolean, usual_up boolean"


def direction_rows(quotes: DataFrame) -> DataFrame:
    """Past changes of each quote as features, and whether the next quote is higher (null for the last one).

    ``quotes`` has one row per symbol and poll, with ``attempted_at``, ``price``, ``volume`` and ``source``.
    """
    order = Window.partitionBy("symbol").orderBy("attempted_at", "poll_id")

    def change(value: Column) -> Column:
        return F.ln(value / F.lag(value).over(order))

    priced = quotes.where("price > 0 AND attempted_at IS NOT NULL").withColumns({
        "change": change(F.col("price")),
        "volume_change": F.coalesce(change(F.col("volume") + 1), F.lit(0.0)),
        "from_fallback": (F.col("source") == "fallback").cast("double"),
        "known_at": F.lead("attempted_at").over(order),
        "up": F.lead("price").over(order) > F.col("price"),
    })
    lagged = priced.withColumns({"change_before": F.lag("change", 1).over(order), "change_two_before": F.lag("change", 2).over(order)})
    return lagged.where("change_two_before IS NOT NULL").select("poll_id", "symbol", "attempted_at", "known_at", "up", *FEATURES)


def score_directions(rows: DataFrame, train_share: float = 0.75) -> DataFrame:
    """Probability that the next quote is higher, for every row of ``direction_rows``.

    The earliest ``train_share`` of the rows are learned from, as far as their next quote lies in
    that time too; later rows are ``held_out``.  ``usual_up`` is the more frequent direction
    among those learned from.  Without rows of both directions to learn from there is no result.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    spark = rows.sparkSession
    shared_work_root(spark)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).checkpoint()
    cut = rows.agg(F.percentile_approx(F.unix_micros(F.col("attempted_at").cast("timestamp")), train_share)).first()[0]
    early = F.unix_micros(F.col("attempted_at").cast("timestamp")) <= F.lit(cut)
    known = F.unix_micros(F.col("known_at").cast("timestamp")) <= F.lit(cut)
    train = rows.where(early & known & F.col("up").isNotNull()).withColumn("label", F.col("up").cast("double"))
    n, ups = train.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not n or ups in (0, n):
        return spark.createDataFrame([], _SCORED)
    model = LogisticRegression(regParam=0.001).fit(train)
    return model.transform(rows).select(
        "poll_id", "symbol", (~early).alias("held_out"), "up", vector_to_array("probability")[1].alias("p_up"),
        (F.col("prediction") == 1).alias("predicted_up"), F.lit(2 * ups > n).alias("usual_up"),
    )


def direction_accuracy(scored: DataFrame) -> DataFrame:
    """Share of held-out rows whose direction was predicted, beside that of always guessing the usual one."""
    known = scored.where("held_out AND up IS NOT NULL")
    return known.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("up") == F.col("predicted_up")).cast("double")).alias("accuracy"),
        F.avg((F.col("up") == F.col("usual_up")).cast("double")).alias("usual_accuracy"),
    )


def return_direction_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted direction of each stock's next quote, from its recent changes, volume and provider."""
    return score_directions(direction_rows(quotes_in_poll_order(spark, root)))
