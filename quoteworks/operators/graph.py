"""Connected components of an undirected graph by repeated contraction.

Every vertex points at the smallest vertex around it; following pointers of
pointers doubles the reach each time, so long chains need few steps.  The
trees found are then contracted to single vertices, and the edges left between
them go into the next round, until none is left.  Every round at least halves
the vertices that still have edges, and there is no limit on rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteworks.sources.workdir import shared_work_root


def _roots(pointers: DataFrame) -> DataFrame:
    """Follow ``(id, parent)`` up to the vertex that points at itself."""
    while True:
        above = pointers.select(F.col("id").alias("parent"), F.col("parent").alias("_above"))
        jumped = pointers.join(above, "parent").select(
            "id", F.col("_above").alias("parent"), (F.col("_above") != F.col("parent")).alias("_moved")
        ).checkpoint()
        pointers = jumped.drop("_moved")
        if jumped.where("_moved").isEmpty():
            return pointers


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(id)``, ``edges(src, dst)`` -> ``(id, component)``; component is the smallest id reachable.

    Repeated edges and loops change nothing; an edge with a null end is ignored.
    """
    shared_work_root(vertices.sparkSession)
    labels = vertices.select("id", F.col("id").alias("component"))
    links = edges.select("src", "dst").where("src <> dst").distinct().checkpoint()
    while not links.isEmpty():
        around = links.union(links.select("dst", "src")).groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("_near"))
        pointers = _roots(around.select("id", F.least("id", "_near").alias("parent")).checkpoint())
        links = (
            links.join(pointers.toDF("src", "_src"), "src")
            .join(pointers.toDF("dst", "_dst"), "dst")
            .select(F.col("_src").alias("src"), F.col("_dst").alias("dst"))
            .where("src <> dst").distinct().checkpoint()
        )
        labels = labels.join(pointers.toDF("component", "_root"), "component", "left").select(
            "id", F.coalesce("_root", "component").alias("component")
        )
    return labels
