"""Personal data in texts: patterns propose spans, checksums confirm, context scores.

Only built-in functions are used.  Positions are code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3
MIN_SCORE = 0.5
# No match of any kind has fewer characters, which bounds how many lie in a context.
SHORTEST = 5
# Positions are added up for so many matches at a time.
BLOCK = 256


@dataclass(frozen=True)
class Kind:
    """A pattern, the check its matches must pass, its own score and words that raise it."""

    name: str
    pattern: str
    valid: str
    score: float
    context: str


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_PART = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Country code and check digits go to the end, letters count from 10, and the rest by 97 is 1.
_MOD_97 = (
    "aggregate(split(concat(substring(replace(value, ' ', ''), 5), substring(value, 1, 4)), ''), 0, "
    "(rest, c) -> (rest * IF(c RLIKE '[A-Z]', 100, 10) + CAST(conv(IF(c = '', '0', c), 36, 10) AS INT)) % 97) = 1"
)

# Length of an IBAN without spaces, and the countries that use it.  A pattern that
# reads any length would take the words or numbers after the IBAN into it.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in _IBAN_COUNTRIES.items())

# A match starts where the one before ended or where no character of its first run
# precedes; other places can't match, and long runs are read once.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true", 0.6, "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", f"value RLIKE '^{_PART}([.]{_PART}){{3}}$'", 0.6, r"\bip\b|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", f"length({_DIGITS}) BETWEEN 13 AND 19 AND luhn_check({_DIGITS})", 0.6, "card|visa|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 9 AND 15", 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", _MOD_97, 0.6, "iban|bank|konto|account"),
    Kind("account", r"(?<![0-9+-])(?<![0-9]\.)[0-9]{6,12}+(?![0-9-]|\.[0-9])", "true", 0.3, r"account|acct|passport|konto|cuenta|compte"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
_SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where ``body`` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sums_before(numbers: Column) -> Column:
    """The sum of the numbers before each one.

    Adding to an array copies it, so that is done for a block of numbers at a time.
    """
    nothing = F.struct(F.lit(0).alias("total"), F.expr("CAST(array() AS array<int>)").alias("before"))

    def sums(part: Column) -> Column:
        return F.aggregate(part, nothing, lambda s, n: F.struct((s["total"] + n).alias("total"), F.concat(s["before"], F.array(s["total"])).alias("before")))

    def joined(blocks: Column) -> Column:
        earlier = sums(F.transform(blocks, lambda b: b["total"]))["before"]
        return _bound(earlier, lambda e: F.flatten(F.transform(blocks, lambda b, i: F.transform(b["before"], lambda n: n + F.get(e, i)))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK))
    return _bound(F.transform(starts, lambda at: sums(F.slice(numbers, at, F.lit(BLOCK)))), joined)


def _located(kind: Kind) -> Column:
    """Spans of a kind from its matches and the text between them, each with the text around it."""
    matches, between = F.col(f"_{kind.name}"), F.split("_text", kind.pattern, -1)
    near, reach = F.lit(CONTEXT_CHARS), F.lit(CONTEXT_CHARS // SHORTEST)

    def edges(found: Column) -> Column:
        """What each match, with the text before or after it, adds to the context of its neighbours."""
        values, texts = found["values"], found["texts"]
        return F.struct(
            values.alias("values"), texts.alias("texts"),
            F.transform(values, lambda v, i: F.right(F.concat(F.get(texts, i), v), near)).alias("left"),
            F.transform(values, lambda v, i: F.left(F.concat(v, F.get(texts, i + 1)), near)).alias("right"),
            _bound(F.transform(values, lambda v, i: F.length(F.get(texts, i)) + F.length(v)), _sums_before).alias("offsets"),
        )

    def spans(found: Column) -> Column:
        def span(value: Column, i: Column) -> Column:
            start = F.get(found["offsets"], i) + F.length(F.get(found["texts"], i))
            first = F.greatest(i - reach, F.lit(0))
            before = F.concat(F.array_join(F.slice(found["left"], first + 1, i - first), ""), F.right(F.get(found["texts"], i), near))
            after = F.concat(F.left(F.get(found["texts"], i + 1), near), F.array_join(F.slice(found["right"], i + 2, reach), ""))
            around = F.concat_ws("\n", F.right(before, near), F.left(after, near))
            return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), around.alias("around"))

        return F.transform(found["values"], span)

    found = F.struct(matches.alias("values"), between.alias("texts"))
    return F.when(F.size(matches) > 0, _bound(_bound(found, edges), spans))


def _scored(kind: Kind, min_score: float) -> str:
    """SQL for the spans that pass the check and reach the score."""
    score = f"round({kind.score} + IF(lower(s.around) RLIKE '{kind.context}', {CONTEXT_GAIN}, 0), 2)"
    valid = kind.valid.replace("value", "s.value")
    return (
        f"coalesce(transform(filter(_at_{kind.name}, s -> {valid} AND {score} >= {min_score}), "
        f"s -> named_struct('kind', '{kind.name}', 'start', s.start, 'end', s.end, 'score', CAST({score} AS DOUBLE))), CAST(array() AS array<{_SPAN}>))"
    )


def find_personal_data(df: DataFrame, text: str = "text", name: str = "personal_data", min_score: float = MIN_SCORE) -> DataFrame:
    """Add an array of ``(kind, start, end, score)``, by kind and then by place.

    E-mail and IP addresses, payment cards and international phone numbers count by
    pattern and check alone; account numbers need a word nearby that speaks of them.
    A null or empty text has an empty array.
    """
    others = [c for c in df.columns if c != name]
    content = F.coalesce(text, F.lit(""))
    found = df.select(*others, content.alias("_text"), *(F.regexp_extract_all(content, F.lit(k.pattern), F.lit(0)).alias(f"_{k.name}") for k in KINDS))
    located = found.select(*others, *(_located(k).alias(f"_at_{k.name}") for k in KINDS))
    return located.select(*others, F.concat(*(F.expr(_scored(k, min_score)) for k in KINDS)).alias(name))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per document, a digest of the four basic kinds and all spans as text."""
    found = find_personal_data(docs.select("doc_id", "text"))
    spans = F.col("personal_data")
    counts = [F.expr(f"CAST(size(filter(personal_data, s -> s.kind = '{k}')) AS LONG) AS n_{k}") for k in BASE_KINDS]
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(spans).alias("spans"))
