"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.operators.slices import Slices
from gatelens.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, as ``(node, component)`` rows.

    ``edges`` has two columns of node IDs. The smallest node in a component has no output row of its own.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and even long chains converge in a few
    iterations. Neighbourhoods are never collected, and edges of high-degree nodes are joined per slice.
    """
    src_col, dst_col = edges.columns
    links = _orient_edges(
        edges.select(F.col(src_col).alias("node"), F.col(dst_col).alias("neighbour"))
    )
    while not _forms_stars(links):
        for step in (_large_star, _small_star):
            previous_links, links = links, step(links)
            release(previous_links)
    return links.withColumnRenamed("neighbour", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger to smaller node, drop self-loops and duplicates, and materialize to truncate lineage."""
    non_loops = edges.filter(F.col("node") != F.col("neighbour"))
    endpoints = F.greatest("node", "neighbour").alias("node"), F.least(
        "node", "neighbour"
    ).alias("neighbour")
    return materialize(non_loops.select(*endpoints).distinct())


def _reverse_edges(links: DataFrame) -> DataFrame:
    return links.select(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _with_smallest_neighbour(edges: DataFrame, links: DataFrame) -> DataFrame:
    joined = Slices.of(edges, ["node"], ["neighbour"]).join(
        edges, _smallest_neighbours(links), "left"
    )
    return joined.withColumn("smallest", F.coalesce("smallest", "node"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    larger_neighbours = _with_smallest_neighbour(_reverse_edges(links), links)
    return _orient_edges(
        larger_neighbours.select(F.col("smallest").alias("node"), "neighbour")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = _with_smallest_neighbour(links, links)
    src = F.when(F.col("neighbour") == F.col("smallest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return _orient_edges(
        smaller_neighbours.select(
            src.alias("node"), F.col("smallest").alias("neighbour")
        )
    )


def _forms_stars(links: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has degree 1."""
    endpoints = links.select("node", F.lit(1).alias("out")).union(
        links.select("neighbour", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("out").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("degree") > 1)).isEmpty()
