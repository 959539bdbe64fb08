"""Read text that must be one whole JSON object, with nothing around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name of the entry in an object that is put behind the text before it is read.
END = "_end_of_text"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_INFINITE = "INF|Infinity"


def with_json_object(rows: DataFrame, text: Column, type_name: str, name: str) -> DataFrame:
    """Add ``name``: the object in ``text`` as ``type_name``, and ``<name>_valid``.

    The type is a map from text, or a struct with a text field named like ``END``.
    The text is read as the first of two array elements, as a reader of single
    objects would pass over anything that follows the first one.  A bare NaN
    counts as a number, a bare infinity doesn't.  Where ``<name>_valid`` is false,
    ``name`` has no meaning.
    """
    framed = F.concat(F.lit("["), text, F.lit(f',{{"{END}":"1"}}]'))
    elements = F.from_json(framed, f"array<{type_name}>", {"allowSingleQuotes": "false"})
    # The one-element explode keeps later filters on the object from being pushed
    # below the parse, which would run the JSON parser twice.
    read = rows.select("*", F.explode(F.array(elements)).alias("_elements"))
    infinite = F.when(text.rlike(_INFINITE), F.regexp_replace(text, _STRING, "").rlike(_INFINITE)).otherwise(False)
    end = F.get("_elements", F.lit(1)).getItem(END)
    whole = (F.size("_elements") == 2) & F.get("_elements", F.lit(0)).isNotNull() & end.isNotNull() & ~infinite
    return read.select(
        *rows.columns, F.get("_elements", F.lit(0)).alias(name), F.coalesce(whole, F.lit(False)).alias(f"{name}_valid")
    )


def last_of_each_name(entries: Column) -> Column:
    """The entries without those whose name comes again later."""
    names = entries.getField("key")
    reversed_names = F.reverse(names)
    last = F.filter(entries, lambda entry, i: F.array_position(reversed_names, entry["key"]) == F.size(names) - i)
    return F.when(F.size(F.array_distinct(names)) == F.size(names), entries).otherwise(last)
