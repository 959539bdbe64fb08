"""Find stretches in which a text repeats the same words over and over, and take the repeats out.

Generators that got stuck and pages built from one template leave such runs.  A run
of period q matches itself q words further on, for at least the words that its
least length leaves over.  So runs of words as long as that overlap are indexed,
equal ones in the same text are paired with the next occurrence, and each pair is
a seed on the diagonal of its lag.  Seeds are extended word by word to both ends;
a table of how far each lag is covered keeps a run from being extended again.

Lags are handled in classes that share one length of seeds.  A seed is at least as
long as every lag of its class, and so can't recur within a period: neighbouring
occurrences are enough, however often a text repeats a phrase, and the lag of a
seed is the run's smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteworks.llm.text_arrays import blank, blocks, code_points, parts, span_hashes
from quoteworks.llm.text_arrays import runs as word_spans

MIN_WORDS = 6
MIN_PERIODS = 4
RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])
_ARROW_RUNS = pa.list_(pa.struct([pa.field(name, pa.int64(), False) for name in RUN.names]))


def lag_classes(longest: int, min_words: int, min_periods: int) -> Iterator[tuple[int, int]]:
    """``(least lag, words of a seed)`` of each class; its lags go up to the words of its seeds."""
    turn = min_words // min_periods  # up to this lag, min_words decides the least length of a run
    lag = 1
    while max(min_words, min_periods * lag) <= longest:
        overlap = min(max(min_words, min_periods * q) - q for q in (max(lag, turn), max(lag, turn + 1)))
        yield lag, overlap
        lag = overlap + 1


def _matching(words: np.ndarray, other: np.ndarray) -> int:
    """Number of leading words that are equal, looked for in steps of growing size."""
    found, step = 0, 64
    while found < len(words):
        differ = words[found : found + step] != other[found : found + step]
        first = int(differ.argmax())
        if differ[first]:
            return found + first
        found, step = found + len(differ), 2 * step
    return found


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs, by start and period.

    ``words`` holds a number for each word of several texts, one after the other, and
    ``bounds`` where each text begins; no run goes beyond its text.
    """
    counts = np.diff(bounds)
    end_of = np.repeat(bounds[1:], counts)
    places, runs = np.arange(len(words)), []
    for least_lag, size in lag_classes(int(counts.max(initial=0)), min_words, min_periods):
        places = places[places + size <= end_of[places]]
        grams = span_hashes(words, places, places + size)
        order = np.argsort(grams, kind="stable")
        here, following = places[order[:-1]], places[order[1:]]
        equal = (grams[order[:-1]] == grams[order[1:]]) & (end_of[here] == end_of[following])
        here, following = here[equal], following[equal]
        # The longer seeds of the next class recur only where these do.
        recurs = np.zeros(len(words), bool)
        recurs[here] = recurs[following] = True
        places = np.flatnonzero(recurs)
        near = (following - here >= least_lag) & (following - here <= size)
        seeds = np.argsort(here[near])
        covered: dict[int, int] = {}
        for at, lag in zip(here[near][seeds].tolist(), (following - here)[near][seeds].tolist()):
            if at < covered.get(lag, 0):
                continue
            end = int(end_of[at])
            begin = int(bounds[np.searchsorted(bounds, at, side="right") - 1])
            right = at + _matching(words[at : end - lag], words[at + lag : end])
            left = at - _matching(words[begin:at][::-1], words[begin + lag : at + lag][::-1])
            covered[lag] = right
            if right - left >= size and right - left + lag >= max(min_words, min_periods * lag):
                runs.append((left, right - left + lag, lag))
    return np.array(sorted(runs, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _collapse(texts: list[str | None], min_words: int, min_periods: int) -> tuple[list[list[dict]], list[str]]:
    chars, text_bounds = code_points(texts)
    starts, ends = word_spans(~blank(chars), text_bounds)
    bounds = np.searchsorted(starts, text_bounds)
    runs = find_runs(span_hashes(chars, starts, ends), bounds, min_words, min_periods)
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(edges[:-1]) == 0
    of_text = np.searchsorted(runs[:, 0], bounds)
    found, collapsed = [], []
    for i, text in enumerate(texts):
        mine, words = runs[of_text[i] : of_text[i + 1]], (text or "").encode("utf-8", "surrogatepass").split()
        found.append([dict(zip(RUN.names, (start - int(bounds[i]), length, period))) for start, length, period in mine.tolist()])
        kept = compress(words, stays[bounds[i] : bounds[i + 1]].tolist()) if len(mine) else words
        collapsed.append(b" ".join(kept).decode("utf-8", "surrogatepass"))
    return found, collapsed


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for each row of ``docs``.

    ``runs`` lists every stretch of at least ``min_words`` words and ``min_periods``
    (3 or more) times its smallest period that can't be made longer, as start, length
    and period in words, by start and period.  ``collapsed`` has the words that no run
    holds after its first period, joined by one space.  Words are what stands between
    spaces, tabs and line ends, and must match exactly.

    A null, empty or blank text has no runs and an empty ``collapsed``.  Rows that share
    an id, or have none, are answered one by one; other columns are ignored.
    """
    if min_periods < 3:
        raise ValueError("min_periods must be at least 3")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            texts = batch.column("text").to_pylist()
            for a, b in blocks(texts):
                found, collapsed = _collapse(texts[a:b], min_words, min_periods)
                columns = [batch.column("doc_id").slice(a, b - a), pa.array(found, _ARROW_RUNS), pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    schema = T.StructType([
        docs.select("doc_id").schema[0], T.StructField("runs", T.ArrayType(RUN, False)), T.StructField("collapsed", T.StringType()),
    ])
    return docs.select("doc_id", "text").mapInArrow(collapse, schema)


def run_report(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """The number of runs in each text, its longest run, and digests of all runs and of what is left.

    Of equally long runs the first one counts, then that of the smallest period; without
    runs its columns are null.  ``exponent_milli`` is a thousandth of the times that the
    longest run holds its period, rounded down.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"])))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    report = collapse_runs(docs, min_words, min_periods).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    length, start, period = (F.col("longest").getField(i) for i in ("length", "col2", "col3"))
    return report.select(
        "doc_id", "n_runs", (-start).alias("start"), length.alias("length"), (-period).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
