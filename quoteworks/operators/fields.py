"""Which fields JSON messages carry, and in which types, without a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteworks.functions.json_objects import last_of_each_name, with_json_object
from quoteworks.functions.text import utc_date
from quoteworks.operators.records import value_text
from quoteworks.sources.workdir import shared_work_root

# Every string gets this mark before the text is parsed into a map of text, which
# otherwise would not tell "12.5" from 12.5.  Names get it too and lose it again.
_MARK = "s"
_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def json_type(marked: Column) -> Column:
    """Type of a value whose text starts with the mark if it is a string."""
    first = F.substring(marked, 1, 1)
    return (
        F.when(marked.isNull(), F.lit("null"))
        .when(first == _MARK, F.lit("string"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(marked.isin("true", "false"), F.lit("boolean"))
        .when(marked.isin('NaN', '"NaN"'), F.lit("nan"))  # the parser hands a bare NaN on in quotes
        .otherwise(F.lit("number"))
    )


def field_profile(records: DataFrame) -> DataFrame:
    """Records of each topic and UTC day that carry a top-level field in a JSON type, and their share.

    Only records whose value is one JSON object count.  Of a name repeated in an object the
    last value counts.  The share is that of all such records of the topic and day.
    """
    shared_work_root(records.sparkSession)
    marked = F.regexp_replace(value_text(F.col("value")), _STRING, f'"{_MARK}$1"')
    read = with_json_object(records.select("topic", utc_date(F.col("timestamp")).alias("day"), "value"), marked, "map<string,string>", "_msg")
    entries = read.where("_msg_valid").select("topic", "day", F.map_entries("_msg").alias("_entries"))
    # One entry without a name stands for the record itself.
    record = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    fields = entries.select("topic", "day", F.explode(F.concat(record, last_of_each_name(F.col("_entries")))).alias("_e"))
    name = F.expr("substring(_e.key, 2)").alias("field")
    counts = fields.groupBy("topic", "day", name, json_type(F.col("_e.value")).alias("json_type")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = counts.where("field IS NULL").select("topic", "day", F.col("n").alias("_records"))
    return counts.where("field IS NOT NULL").join(totals, ["topic", "day"]).select(
        "topic", "day", "field", "json_type", "n", (F.col("n") / F.col("_records")).alias("share")
    )
