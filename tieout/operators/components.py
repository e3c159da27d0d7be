"""Connected components by alternating large-star and small-star steps.

Both steps preserve connectivity and never increase the edge count, and each iteration roughly halves the length
of a chain (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014). A node's neighbours are
only aggregated to their minimum, never collected, so high-degree nodes are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.frames import union_by_name
from tieout.operators.joins import lookup
from tieout.workspace import delete_staged, stage


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each ``node`` linked to another node, with the smallest node in its component as ``component``."""
    links = stage(
        edges.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent"))
        .distinct()
    )
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            links, previous_links = stage(step(links)), links
            delete_staged(previous_links)
    roots = links.select(F.col("parent").alias("node"), "parent").distinct()
    return union_by_name(links, roots).withColumnRenamed("parent", "component")


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent."""
    grandparents = _get_min_parents(links).withColumnRenamed("node", "parent")
    return lookup(links, grandparents, ["parent"]).select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and reattach its other parents to that one."""
    new_child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    with_min_parent = lookup(links, _get_min_parents(links), ["node"])
    return with_min_parent.select(
        new_child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = links.unpivot([], ["node", "parent"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("end") == "node").alias("is_child"),
    )
    return degrees.filter(F.col("is_child") & (F.col("degree") > 1)).isEmpty()
