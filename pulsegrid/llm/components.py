"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from pulsegrid.llm.joins import lookup_join
from pulsegrid.sources.storage import checkpoint


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, the smallest reachable node id. Root nodes are omitted.

    `pairs` has two columns of node ids. Duplicate edges, self-loops and edges with a null endpoint
    are ignored. No step collects a node's neighbours, so components can be arbitrarily large.
    """
    edges = checkpoint(_normalize_edges(pairs))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.toDF("node", "component")


def _normalize_edges(pairs: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
    return pairs.toDF("a", "b").filter("a != b").select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("n"), F.sum("is_high").alias("n_lower")
    )
    return not degrees.filter("n_lower > 0 AND n > 1").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return _normalize_edges(
        lookup_join(edges, min_neighbours, "low", "left").select(
            "high", coalesce("lowest", "low")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _normalize_edges(
        lookup_join(edges, min_neighbours, "high").select(source_node, "lowest")
    )
