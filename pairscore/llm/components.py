"""Connected components of a link table, by repeated contraction in Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.llm.tables import written


def _follow(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace ``column`` by its parent where it has one."""
    up = parents.select(F.col("node").alias("_node"), F.col("parent").alias("_parent"))
    return (rows.join(up, F.col(column) == F.col("_node"), "left")
            .withColumn(column, F.coalesce("_parent", column)).drop("_node", "_parent"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, parent)``: each linked node with the smallest node of its component.

    ``links`` has two long columns ``a`` and ``b``.  The smallest node of a
    component and nodes without links are not listed.  Each pass hangs every node
    below its smallest smaller neighbour, halves those chains until every node hangs
    directly below a root, and replaces link ends by their roots, until no link is
    left.  All
    passes are joins against a table with one row per node, so a node with very
    many links can be split over tasks.
    """
    links = written(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct(), "links")
    found = None
    while not links.isEmpty():
        parents = written(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent")),
                          "parents")
        while not parents.join(parents.select(F.col("node").alias("parent")), "parent",
                               "left_semi").isEmpty():
            parents = written(_follow(parents, "parent", parents), "parents")
        found = parents if found is None else written(
            _follow(found, "parent", parents).unionByName(parents), "components")
        moved = _follow(_follow(links, "a", parents), "b", parents)
        links = written(
            moved.where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
            "links")
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("parent"))
    return found
