"""A small text file that says which files of a table are current, replaced in one step.

Writers put new files beside the old ones and then replace the text by an atomic
rename, so a reader sees the table before or after a change and never in between,
and a writer that dies leaves the old table in place.  One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

POINTER = "CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm, jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_current(spark: SparkSession, target: str) -> str | None:
    """The text last set for ``target``, or None if there is none yet."""
    jvm, fs = _fs(spark, target)
    pointer = jvm.org.apache.hadoop.fs.Path(f"{target}/{POINTER}")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def set_current(spark: SparkSession, target: str, text: str) -> None:
    jvm, fs = _fs(spark, target)
    staged = jvm.org.apache.hadoop.fs.Path(f"{target}/{POINTER}.{uuid.uuid4().hex}.tmp")
    out = fs.create(staged, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(staged.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    renames = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    renames[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(staged, jvm.org.apache.hadoop.fs.Path(f"{target}/{POINTER}"), renames)
