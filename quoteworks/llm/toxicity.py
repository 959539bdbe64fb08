"""Toxicity by a classifier chain of linear models.

The categories are predicted one after another, and each model also sees the
probabilities of the categories before it.  While training, those come from models
that have not seen the document, as they do later on.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 16
FOLDS = 3
# Labelled documents that are used for fitting, about; all documents are scored.
MAX_LABELLED = 20_000
# Partitions of the rows for fitting, whose number is bounded.  Each step of the
# optimiser is a job over them; up to four are added up without another shuffle.
TRAINING_PARTS = 4
THRESHOLD = 0.5


@dataclass
class ToxicityChain:
    """Categories in order, each with its model."""

    models: dict[str, LogisticRegressionModel]


def _features(docs: DataFrame) -> DataFrame:
    """Add ``_words``: which words a text has, hashed; a null text has none."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_terms", outputCol="_words")
    return hashing.transform(docs.withColumn("_terms", words)).drop("_terms")


@F.udf(VectorUDT())
def _extended(words: SparseVector, more: list[float]) -> SparseVector:
    places = np.arange(words.size, words.size + len(more))
    return SparseVector(words.size + len(more), np.append(words.indices, places), np.append(words.values, more))


def _inputs(scored: DataFrame, earlier: list[str]) -> DataFrame:
    """Add ``_inputs``: the words and the probabilities of earlier categories.

    Spark's own assembler would name each of the many word features in the column's
    metadata, which makes every later plan take minutes.
    """
    words = F.col("_words")
    return scored.withColumn("_inputs", _extended(words, F.array(*(f"p_{c}" for c in earlier))) if earlier else words)


def _fit(rows: DataFrame, category: str) -> LogisticRegressionModel | None:
    """A model of the category from the rows that have its label; none if they don't hold both values."""
    rows = rows.where(F.col(category).isNotNull())
    if rows.select(category).distinct().count() < 2:
        return None
    model = LogisticRegression(featuresCol="_inputs", labelCol=category, regParam=0.01, maxIter=40, standardization=False)
    return model.setRawPredictionCol("_raw").setProbabilityCol("_probability").setPredictionCol("_predicted").fit(rows)


def _fit_each(parts: list[DataFrame], category: str) -> list[LogisticRegressionModel | None]:
    """A model of each part.  A fit is a row of short jobs, so the parts take turns on the executors."""
    with ThreadPool(len(parts)) as pool:
        return pool.map(inheritable_thread_target(parts[0].sparkSession)(lambda rows: _fit(rows, category)), parts)


def _predict(model: LogisticRegressionModel, inputs: DataFrame, name: str) -> DataFrame:
    scored = model.transform(inputs)
    return scored.withColumn(name, vector_to_array("_probability")[1]).drop("_raw", "_probability", "_predicted")


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], max_labelled: int = MAX_LABELLED, folds: int = FOLDS) -> ToxicityChain:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, <category 0/1>, ...)``.

    Each category is learned from all rows that have its own label.  Of more than ``max_labelled`` labels a
    random part of about that size is used.  A category without both values gets no
    model, and those after it do without its probability.
    """
    labelled = labels.select("doc_id", *(F.col(c).cast("double") for c in categories)).dropna("all", subset=categories)
    share = max_labelled / max(labelled.count(), 1)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    # About max_labelled ids and labels, so the broadcast side has a fixed size.
    known = [F.first(c, ignorenulls=True).alias(c) for c in categories]
    chosen = F.broadcast(labelled.where(chance < share * 1_000_000).groupBy("doc_id").agg(*known))
    rows = _features(docs.select("doc_id", "text").join(chosen, "doc_id").withColumn("_fold", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(folds))))
    rows = rows.drop("text").repartition(TRAINING_PARTS).persist()
    models: dict[str, LogisticRegressionModel] = {}
    rows.count()
    for place, category in enumerate(categories):
        inputs = _inputs(rows, list(models))
        needed = range(folds) if place + 1 < len(categories) else ()
        model, *apart = _fit_each([inputs, *(inputs.where(F.col("_fold") != fold) for fold in needed)], category)
        if model is None:
            continue
        models[category] = model
        if apart:
            scored, unseen = inputs, []
            for fold in needed:
                scored = _predict(apart[fold] or model, scored, f"_fold_{fold}")
                unseen.append(F.when(F.col("_fold") == fold, F.col(f"_fold_{fold}")))
            joined = scored.withColumn(f"p_{category}", F.coalesce(*unseen)).drop("_inputs", *(f"_fold_{fold}" for fold in range(folds)))
            seen, rows = rows, joined.persist()
            rows.count()
            seen.unpersist()
    rows.unpersist()
    return ToxicityChain(models)


def score(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``doc_id`` and ``p_<category>`` of every row, from the whole text."""
    scored, earlier = _features(docs.select("doc_id", "text")).drop("text"), []
    for category, model in chain.models.items():
        scored = _predict(model, _inputs(scored, earlier), f"p_{category}").drop("_inputs")
        earlier.append(category)
    return scored.drop("_words")


def toxic_documents(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = ("quality", "toxic"), threshold: float = THRESHOLD) -> DataFrame:
    """Every document with its probabilities and whether the last category, toxic, applies.

    Without labels to learn from, no document is called toxic.
    """
    chain = fit_chain(docs, labels, list(categories))
    last = categories[-1]
    verdict = F.col(f"p_{last}") >= threshold if last in chain.models else F.lit(False)
    return score(docs, chain).withColumn(last, verdict)
