"""Connected components of a graph stored as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.joins import skew_join_aggregate
from playledger.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), return each ``node`` with its component's smallest node as ``root``.

    Roots have no output row. Each iteration hooks every node to its smallest neighbour, redirects its
    other edges there and halves the paths, so the iteration count is logarithmic in the path length.
    """
    edges = input_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = edges.filter(F.col("high") != F.col("low"))
    while True:
        edges = materialize(_hook_and_shorten(edges), "components")
        if edges.filter("moved").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _hook_and_shorten(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    is_parent_edge = F.col("low") == F.col("parent")
    source = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
    target = F.coalesce("above", "low")
    edges_with_parent = skew_join_aggregate(edges, parents, "high")
    return (
        skew_join_aggregate(
            edges_with_parent, parents.toDF("low", "above"), "low", "left"
        )
        .filter(source != target)
        .groupBy(
            F.greatest(source, target).alias("high"),
            F.least(source, target).alias("low"),
        )
        .agg(F.bool_or(~is_parent_edge | F.col("above").isNotNull()).alias("moved"))
    )
