"""Connected components and spanning forests of edge tables with ``source`` and ``target`` columns.

Both algorithms alternate between two steps, staging each result in the shared directory. First, each
task prunes its local edges to a forest. Then joins and aggregations contract adjacent nodes, shrinking
the graph by a constant factor. The same steps run at any graph size and repeat until convergence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import forests
from marketbars.operators.keyed import salted_join
from marketbars.sources.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every edge endpoint. A component's ID is its smallest node."""
    star_edges = _prune_edges_per_partition(
        edges.select("source", "target"), forests.stars
    )
    star_centers = star_edges.groupBy(F.col("source").alias("node")).agg(
        F.min("target").alias("component"),
        (F.min("target") != F.max("target")).alias("disputed"),
    )
    parents = stage(star_centers, "parents")
    if parents.filter("disputed").isEmpty():
        return parents.drop("disputed")
    roots = _resolve_roots(parents.drop("disputed"))
    root_components = connected_components(
        _contract_edges(star_edges, roots).distinct()
    )
    return stage(
        _map_nodes_to_components(roots, "component", root_components), "components"
    )


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the ``cost`` of each edge in the minimum spanning forest, using Boruvka's algorithm.

    ``cost`` is a struct that orders the edges without ties, so it also uniquely identifies each edge.
    """
    edges = _prune_edges_per_partition(edges, forests.cheapest_forest)
    if edges.isEmpty():
        return edges.select("cost")
    endpoints = edges.withColumn("node", F.explode(F.array("source", "target")))
    min_cost_edges = endpoints.groupBy("node").agg(
        F.min(F.struct("cost", "source", "target")).alias("edge")
    )
    forest_edges = stage(min_cost_edges.select("edge.*").distinct(), "forest-edges")
    contracted_edges = _contract_edges(edges, connected_components(forest_edges))
    remaining_edges = contracted_edges.groupBy("source", "target").agg(
        F.min("cost").alias("cost")
    )
    return forest_edges.select("cost").union(minimum_spanning_forest(remaining_edges))


def _map_nodes_to_components(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its component. The join is salted because hub nodes can cause skew."""
    labels = components.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    joined_df = salted_join(df, labels, node_col, df.columns, "left")
    return joined_df.withColumn(node_col, F.coalesce("_label", node_col)).select(
        *df.columns
    )


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each node to its root by pointer jumping, which doubles the distance covered per iteration."""
    while True:
        ancestors = stage(
            _map_nodes_to_components(parents, "component", parents), "parents"
        )
        if ancestors.join(parents, ["node", "component"], "left_anti").isEmpty():
            return ancestors
        parents = ancestors


def _contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Replace edge endpoints with their components and drop the resulting self-loops."""
    mapped_edges = _map_nodes_to_components(
        stage(_map_nodes_to_components(edges, "source", components), "edges"),
        "target",
        components,
    )
    cross_edges = mapped_edges.filter(F.col("source") != F.col("target"))
    return cross_edges.withColumns(
        {
            "source": F.least("source", "target"),
            "target": F.greatest("source", "target"),
        }
    )


def _prune_edges_per_partition(
    edges: DataFrame, prune_func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from prune_func(pa.table(batch)).to_batches()

    return stage(edges.mapInArrow(prune_batches, edges.schema), "edges")
