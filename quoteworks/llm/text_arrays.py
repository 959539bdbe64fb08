"""Vectorised text helpers for functions that run inside Spark tasks.

Texts are handled as one array of code points with the bounds of each text,
so words, shingles and their hashes come from a few numpy passes instead of a
Python loop over words.  Batches are cut into blocks of bounded size first;
a text longer than a block gets a block of its own.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_CHARS = 1_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3


def parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are Python objects at a time.

    After each batch, memory that is free goes back to the system.  Workers outlive their
    task, and those that wait for the next one would keep it from the others.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()


def blocks(texts: list[str | None], block_chars: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of texts that hold about ``block_chars`` each."""
    return length_blocks([len(text or "") for text in texts], block_chars)


def length_blocks(lengths: list[int], block_chars: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of lengths that come to about ``block_chars`` each."""
    start = size = 0
    for i, n in enumerate(lengths):
        if size and size + n > block_chars:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield start, len(lengths)


def code_points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All code points in one array, and where each text begins (one bound more than texts)."""
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t or "") for t in texts], out=bounds[1:])
    joined = "".join(t or "" for t in texts).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, np.uint32), bounds


@lru_cache(maxsize=1)
def char_kinds() -> np.ndarray:
    """Kind of every code point: white space, letter, number or other."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for c in range(0x110000):
        general = unicodedata.category(chr(c))[0]
        if general == "L":
            kinds[c] = LETTER
        elif general == "N":
            kinds[c] = NUMBER
        elif chr(c).isspace() and not 0x1C <= c <= 0x1F:
            kinds[c] = SPACE
    return kinds


@lru_cache(maxsize=1)
def lower_case() -> np.ndarray:
    """Lower-case letter of every code point; those whose lower case is longer stay."""
    table = np.arange(0x110000, dtype=np.uint32)
    for c in np.flatnonzero(char_kinds() == LETTER).tolist():
        lowered = chr(c).lower()
        if len(lowered) == 1:
            table[c] = ord(lowered)
    return table


def lower_ascii(chars: np.ndarray) -> np.ndarray:
    """A-Z in lower case, everything else as it is; bytes stay bytes."""
    return np.where((chars >= 65) & (chars <= 90), chars + chars.dtype.type(32), chars)


def blank(chars: np.ndarray) -> np.ndarray:
    """Which characters are a space or one of the controls from tab to carriage return."""
    return (chars == 0x20) | ((chars >= 0x09) & (chars <= 0x0D))


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def span_hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hash of each span of ``chars``; equal spans have equal hashes, and seeds give independent ones."""
    count = 1 << max(int(len(chars)), BLOCK_CHARS).bit_length()
    values = chars.astype(np.uint64) + np.uint64(0x51ED)
    if seed:
        values = mix(values * np.uint64(2 * seed + 1))
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, count)[: len(chars)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, count)[starts])


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, cut at the bounds of the texts."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    starts = cuts[:-1][inside[cuts[:-1]]] if len(inside) else np.zeros(0, np.int64)
    ends = cuts[np.searchsorted(cuts, starts, side="right")] if len(starts) else starts
    return starts, ends


def shingle_hashes(words: np.ndarray, word_bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in each text, and the text of each.

    A text with fewer words gives its whole sequence as one shingle; a text
    without words gives none.
    """
    counts = np.diff(word_bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    base = np.uint64(_BASE)
    left = word_bounds[owner + 1] - np.arange(len(words))
    whole = (counts[owner] < size) & (left == counts[owner])
    total = np.zeros(len(words), np.uint64)
    for step in range(size):
        total *= base
        inside = left > step
        shifted = np.zeros(len(words), np.uint64)
        shifted[: max(len(words) - step, 0)] = words[step:]
        total += np.where(inside, shifted, np.uint64(step + 1))
    keep = (left >= size) | whole
    return mix(total[keep]), owner[keep]


def distinct_per_text(hashes: np.ndarray, owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text as sorted keys, and the number of each text.

    A key holds the text's number in its top bits and the hash in the rest, so
    one sort serves all texts of a block and keys of two blocks of as many texts
    can be compared.
    """
    bits = np.uint64(max(count - 1, 1).bit_length())
    keys = np.sort((owner.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys, np.bincount((keys >> (np.uint64(64) - bits)).astype(np.int64), minlength=count)


def letter_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of letters and numbers in lower case, and the bounds of each text's words."""
    chars, bounds = code_points(texts)
    kinds = char_kinds()[chars]
    starts, ends = runs((kinds == LETTER) | (kinds == NUMBER), bounds)
    return span_hashes(lower_case()[chars], starts, ends), np.searchsorted(starts, bounds)


def set_digests(keys: np.ndarray, sizes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Two 64-bit digests of each text's set of hashes, from the keys of ``distinct_per_text``, and the sizes."""
    bits = max(len(sizes) - 1, 1).bit_length()
    shared = (keys << np.uint64(bits)) >> np.uint64(24)  # the part of a hash that blocks of any size keep
    bounds = np.append(0, np.cumsum(sizes))
    digests = []
    for seed in (1, 2):
        sums = np.append(np.uint64(0), np.cumsum(mix(shared * np.uint64(2) + np.uint64(seed)), dtype=np.uint64))
        digests.append(sums[bounds[1:]] - sums[bounds[:-1]])
    return digests, sizes


def plain_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words between blanks, A-Z in lower case, and the bounds of each text's words."""
    chars, bounds = code_points(texts)
    starts, ends = runs(~blank(chars), bounds)
    return span_hashes(lower_ascii(chars), starts, ends), np.searchsorted(starts, bounds)


def shared_shingles(left: list[str | None], right: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of shingles in both and in either text of each pair, counted on whole sets."""
    sets = [distinct_per_text(*shingle_hashes(*plain_words(texts), size), len(texts)) for texts in (left, right)]
    keys = np.sort(np.concatenate([sets[0][0], sets[1][0]]))
    common = keys[1:][keys[1:] == keys[:-1]]
    bits = np.uint64(64 - max(len(left) - 1, 1).bit_length())
    both = np.bincount((common >> bits).astype(np.int64), minlength=len(left))
    return both, sets[0][1] + sets[1][1] - both
