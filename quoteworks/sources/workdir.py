"""Shared folders for checkpoints, archives and landed stream input.

On a cluster the folder comes from ``spark.checkpoint.dir``, which every
executor sees.  Only a local session that names none gets a private temporary
folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local one is made only where Spark runs locally."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="quoteworks-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job.

    A streaming checkpoint must always be paired with its own sink folder;
    a new run therefore never reuses an earlier run's paths.
    """
    return f"{shared_work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet; of many rows that takes much less disk than a checkpoint."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def kept_dir(spark: SparkSession, name: str, root: str) -> str:
    """The folder under the shared root that every run of a job over the same landed tables uses.

    Tables and checkpoints in it outlive a run: the next one finds its part done and repeats
    nothing.  ``root`` is known by its path and by the names, sizes and times of what lies in it, so
    tables that were landed anew start afresh.  To go on with tables that grow, give the functions
    that take a target a folder of your own.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    tables = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    known = sorted((t.getPath().toString(), t.getLen(), t.getModificationTime()) for t in tables)
    return f"{shared_work_root(spark)}/{name}-{hashlib.sha256(repr(known).encode()).hexdigest()[:12]}"
