"""SimHash fingerprints of texts, and all fingerprints within a Hamming radius.

Every run of words is a term; its hash votes on each of 64 signed bits, once per
occurrence, so frequent terms weigh more.  A fingerprint's bits are the signs of
the sums.  Only built-in functions are used.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
TERM_WORDS = 5
_BLANKS = r"[\x20\x09-\x0D]+"
# A long holds the counters of two bits, 32 apart, so half as many sums are needed.
_PAIR = (1 << 32) | 1


def _terms(text: Column, term_words: int) -> Column:
    """Hashes of all runs of ``term_words`` words; a shorter text is one term."""
    words = F.array_remove(F.split(text, _BLANKS), "")
    last = F.greatest(F.size("_words") - term_words, F.lit(0)) + 1
    hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice("_words", i, term_words)))
    return words, F.when(F.size("_words") > 0, hashes)


def fingerprints(df: DataFrame, text: str = "text", name: str = "fingerprint", term_words: int = TERM_WORDS) -> DataFrame:
    """Replace ``text`` by its fingerprint, 16 hexadecimal digits.

    Equal texts have equal fingerprints; a text without words, or null, has zeros.
    Each row is on its own, also where rows repeat.  The other columns are grouped
    by and so can't be maps.
    """
    others = [c for c in df.columns if c not in (text, name)]
    words, hashes = _terms(F.col(text), term_words)
    votes = df.select(*others, F.monotonically_increasing_id().alias("_row"), words.alias("_words"))
    votes = votes.select(*others, "_row", F.explode_outer(hashes).alias("_hash"))
    sums = [F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(_PAIR))).alias(f"_{i}") for i in range(BITS // 2)]
    counted = votes.groupBy("_row", *others).agg(F.count("_hash").alias("_n"), *sums)

    def half(shift: int) -> Column:
        bits = (F.when(F.shiftrightunsigned(f"_{i}", shift).bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.col("_n"), F.lit(1 << i)).otherwise(F.lit(0)) for i in range(BITS // 2))
        return F.lpad(F.lower(F.hex(sum(bits, F.lit(0).cast("long")))), BITS // 8, "0")

    return counted.select(*others, F.concat(half(32), half(0)).alias(name))


def _number(fingerprint: str, half: int) -> Column:
    return F.conv(F.substring(fingerprint, 1 + 8 * half, 8), 16, 10).cast("long")


def distance(left: str, right: str) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(_number(left, k).bitwiseXOR(_number(right, k))) for k in (0, 1)), F.lit(0))


def likeness(left: str, right: str) -> Column:
    """Share of equal bits, from 0 to 1; texts without anything in common come near one half."""
    return 1 - distance(left, right) / BITS


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs ``(query, fingerprint, distance)`` of distinct fingerprints at most ``radius`` bits apart.

    The bits are cut into ``blocks``; two fingerprints that near agree in at least
    ``blocks - radius`` whole ones.  There is a table for every such choice of blocks,
    keyed by their bits, and a pair that meets in any of them is compared in full.
    """
    bounds = [round(i * BITS / blocks) for i in range(blocks + 1)]

    def keyed(df: DataFrame, name: str) -> DataFrame:
        bits = F.concat(*(F.lpad(F.bin(_number("fingerprint", k)), 32, "0") for k in (0, 1)))
        tables = [
            F.concat(F.lit(f"{n}:"), *(F.substring(bits, bounds[b] + 1, bounds[b + 1] - bounds[b]) for b in chosen))
            for n, chosen in enumerate(combinations(range(blocks), blocks - radius))
        ]
        return df.select("fingerprint").where("fingerprint IS NOT NULL").distinct().select(F.col("fingerprint").alias(name), F.explode(F.array(*tables)).alias("key"))

    pairs = keyed(queries, "query").join(keyed(prints, "fingerprint"), "key")
    return pairs.withColumn("distance", distance("query", "fingerprint")).where(F.col("distance") <= radius).drop("key").distinct()
