"""Make this package importable on executors that run Python code.

Jobs that hand package classes to ``mapInPandas`` or ``foreachBatch``
ship a zip of the package to the cluster once per session.
"""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import SparkSession

from quoteworks.sources.workdir import new_work_dir

_SHIPPED_CONF = "spark.quoteworks.shippedPackage"


def ship_package(spark: SparkSession) -> None:
    if spark.conf.get(_SHIPPED_CONF, None):
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    # Written through Hadoop, as the shared folder can be in any store that Spark knows.
    archive = f"{new_work_dir(spark, 'pyfiles')}/quoteworks.zip"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(archive)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(packed.getvalue())
    out.close()
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, archive)
