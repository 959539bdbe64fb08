"""Language identification, also of texts that mix languages.

A model of hashed character trigrams is counted from labelled documents.  The
script of a word narrows the languages it may belong to; every word gets a score
per language, and a Viterbi pass with a penalty for switching labels the words,
so a text falls into spans of one language each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteworks.llm.text_arrays import LETTER, blocks, char_kinds, code_points, lower_case, mix, parts, runs

UNKNOWN = "und"
BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
SCORED_CHARS = 300_000
# A language uses a script if at least this share of its letters is written in it.
SCRIPT_SHARE = 0.01
OTHER_SCRIPT = -40.0

# First code point of each range of letters, and the script it belongs to.
SCRIPT_RANGES = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"),
    (0x0A80, "gujarati"), (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"),
    (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"),
    (0x1000, "burmese"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"),
    (0x1780, "khmer"), (0x1800, "mongolian"), (0x18B0, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3130, "hangul"), (0x3190, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD800, "other"), (0xF900, "han"), (0xFB00, "latin"),
    (0xFB10, "other"), (0x20000, "han"), (0x32000, "other"),
)
SCRIPTS = tuple(dict.fromkeys(name for _, name in SCRIPT_RANGES))


def _scripts(chars: np.ndarray) -> np.ndarray:
    firsts = np.array([first for first, _ in SCRIPT_RANGES])
    codes = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])
    return codes[np.searchsorted(firsts, chars, side="right") - 1]


def _trigrams(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's trigrams, its edges counted as a character, and where each word's part begins."""
    sizes = ends - starts + 1
    offsets = np.cumsum(sizes) - sizes
    padded = np.zeros(int(sizes.sum()) + 2, np.uint64)
    places = np.arange(int(sizes.sum())) - np.repeat(offsets - starts, sizes)
    inside = places < np.repeat(ends, sizes)
    padded[2:][inside] = lower_case()[chars[places[inside]]]
    first = np.zeros(len(inside), bool)
    first[offsets] = True  # the place before a word's first letter belongs to the word before: an edge
    second_back = np.where(first, np.uint64(0), padded[:-2])
    return (mix(second_back * np.uint64(0x1F35B) + (padded[1:-1] << np.uint64(21)) + (padded[2:] << np.uint64(42))) >> np.uint64(48)).astype(np.int64), offsets


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points, starts and ends of the runs of letters, and the bounds of each text's runs."""
    chars, bounds = code_points(texts)
    starts, ends = runs(char_kinds()[chars] == LETTER, bounds)
    return chars, starts, ends, np.searchsorted(starts, bounds)


@dataclass
class LanguageModel:
    """Log likelihoods of trigram buckets, and which scripts each language uses."""

    languages: list[str]
    likelihood: np.ndarray  # languages x buckets
    scripts: np.ndarray  # languages x scripts

    def word_scores(self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        grams, offsets = _trigrams(chars, starts, ends)
        scores = np.column_stack([np.add.reduceat(row[grams], offsets) for row in self.likelihood])
        script = _scripts(chars[starts])
        excluded = ~self.scripts[:, script].T & self.scripts[:, script].any(axis=0)[:, None]
        return scores + np.where(excluded, np.float32(OTHER_SCRIPT), np.float32(0))


def learn(labelled: DataFrame) -> LanguageModel:
    """Count a model from all rows of ``(text, lang)``; rows with a null are passed over.

    The driver receives at most one count per language and bucket, whatever the
    number of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in parts(batches):
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
            for a, b in blocks(texts, SCORED_CHARS):
                chars, starts, ends, cuts = _words(texts[a:b])
                if not len(starts):
                    continue
                grams, offsets = _trigrams(chars, starts, ends)
                of_text = np.repeat(np.arange(b - a), np.diff(cuts))
                sizes, script = ends - starts, _scripts(chars[starts])
                for lang in set(langs[a:b]):
                    chosen = (langs[a:b] == lang)[of_text]
                    seen = np.bincount(grams[np.repeat(chosen, sizes + 1)], minlength=BUCKETS)
                    written = np.bincount(script[chosen], sizes[chosen], minlength=len(SCRIPTS)).astype(np.int64)
                    totals[lang] = totals.get(lang, 0) + np.append(seen, written)
        for lang, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()), "bucket": found, "n": counts[found]})

    counted = (
        labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPTS)))
    counts[np.searchsorted(languages, counted["lang"]), counted["bucket"]] = counted["n"]
    grams, written = counts[:, :BUCKETS] + 0.1, counts[:, BUCKETS:]
    return LanguageModel(
        languages,
        np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32),
        written >= SCRIPT_SHARE * np.maximum(written.sum(axis=1, keepdims=True), 1),
    )


def _may_switch(scores: np.ndarray, cuts: np.ndarray, best: np.ndarray, penalty: float) -> np.ndarray:
    """Texts in which some stretch gains enough by another language to be worth a switch.

    Elsewhere one language throughout is the best path, and no search is needed.
    """
    of_text = np.repeat(np.arange(len(best)), np.diff(cuts))
    gains = scores.astype(np.float64) - scores[np.arange(len(scores)), best[of_text]][:, None]
    apart = of_text[:, None] * (2 * np.abs(gains).sum(axis=0).max() + 1)
    reached = np.cumsum(gains, axis=0) - apart
    lowest = np.minimum.accumulate(reached - gains, axis=0)
    rise = (reached - lowest).max(axis=1)
    switch = np.zeros(len(best), bool)
    np.logical_or.at(switch, of_text[rise > penalty / 2], True)
    return switch


def best_paths(scores: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """Viterbi labels for the words of several texts, which advance word by word together."""
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    sizes = np.array([len(scores[i]) for i in order])
    flat = np.concatenate([scores[i] for i in order])
    offsets = np.cumsum(sizes) - sizes
    labels = np.zeros(len(flat), np.int16)
    switched = np.zeros(flat.shape, bool)
    origin = np.zeros(len(flat), np.int16)
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    value = flat[offsets].astype(np.float64)
    for step in range(1, sizes[0]):
        value_now, at = value[: active[step]], offsets[: active[step]] + step
        leader = value_now.argmax(axis=1)
        other = value_now[np.arange(len(leader)), leader][:, None] - penalty
        origin[at], switched[at] = leader, other > value_now
        value[: active[step]] = np.maximum(value_now, other) + flat[at]
    current = value.argmax(axis=1)
    for step in range(sizes[0] - 1, -1, -1):
        now, at = current[: active[step]], offsets[: active[step]] + step
        labels[at] = now
        current[: active[step]] = np.where(switched[at, now], origin[at], now)
    paths = [labels[:0]] * len(scores)
    for i, start, size in zip(order, offsets, sizes):
        paths[i] = labels[start : start + size]
    return paths


def _spans(starts: np.ndarray, ends: np.ndarray, labels: np.ndarray, model: LanguageModel) -> tuple[str, float, list[dict]]:
    """Main language, its share of the letters, and the spans of a text."""
    letters = np.bincount(labels, ends - starts)
    main = int(letters.argmax())
    cuts = np.flatnonzero(np.append(True, labels[1:] != labels[:-1]))
    lasts = np.append(cuts[1:], len(labels)) - 1
    spans = [
        {"start": a, "end": b, "lang": model.languages[k]}
        for a, b, k in zip(starts[cuts].tolist(), ends[lasts].tolist(), labels[cuts].tolist())
    ]
    return model.languages[main], float(letters[main] / letters.sum()), spans


def _label(texts: list[str | None], model: LanguageModel, penalty: float) -> list[tuple[str, float, list[dict]]]:
    """Main language, its share of the letters and the spans of each text."""
    found: list[tuple] = [(UNKNOWN, 0.0, [])] * len(texts)
    mixed = []
    for a, b in blocks(texts, SCORED_CHARS) if model.languages else ():
        chars, starts, ends, cuts = _words(texts[a:b])
        if not len(starts):
            continue
        scores = model.word_scores(chars, starts, ends)
        sums = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0, dtype=np.float64)])
        best = (sums[cuts[1:]] - sums[cuts[:-1]]).argmax(axis=1)
        switch = _may_switch(scores, cuts, best, penalty)
        begins = np.append(0, np.cumsum([len(t or "") for t in texts[a:b]]))
        for i in np.flatnonzero(np.diff(cuts)).tolist():
            part = slice(cuts[i], cuts[i + 1])
            if switch[i]:
                mixed.append((a + i, starts[part] - begins[i], ends[part] - begins[i], scores[part].copy()))
            else:
                lang = model.languages[best[i]]
                span = {"start": int(starts[part][0] - begins[i]), "end": int(ends[part][-1] - begins[i]), "lang": lang}
                found[a + i] = (lang, 1.0, [span])
    if mixed:
        for (i, starts, ends, _), labels in zip(mixed, best_paths([m[3] for m in mixed], penalty)):
            found[i] = _spans(starts, ends, labels, model)
    return found


def identify(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``(doc_id, lang_pred, score, spans)`` for every row, by its text alone.

    ``lang_pred`` is the language of most letters and ``score`` its share of them;
    ``spans`` are code point ranges, end exclusive.  A text that is null or has no
    letter is ``und`` with score 0, and so is any text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 4000):
            found = _label(batch.column("text").to_pylist(), shared.value, penalty)
            langs, shares, spans = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, span_type)],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        label, "doc_id long, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
    )


def with_known_language(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The rows that ``identify`` gives a language, with all their columns and without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            found = _label(batch.column("text").to_pylist(), shared.value, penalty)
            yield batch.filter(pa.array([lang != UNKNOWN for lang, _, _ in found], pa.bool_()))

    return docs.mapInArrow(pick, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is left out of learning: one in four, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, learned from the labels of those not held out."""
    model = learn(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
