"""Iterative graph algorithms that use aggregations and joins without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import BROADCAST_BYTES, broadcast_if_small, skew_join
from reelrank.operators.spread import KeyPartitioner
from reelrank.operators.totals import count_by
from reelrank.scratch import LoopState

_ROW_OVERHEAD_BYTES = 64
_FILTER_BYTES = 32 << 10


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` links each `high` node to a smaller `low` one. Alternating the large-star and
    small-star steps of Kiveris et al. (2014) halves long chains on every iteration, whereas label
    propagation would need one iteration per edge.
    """
    state = LoopState("component-edges")
    previous_checksum = None
    edges = state.save(edges.distinct())
    while True:
        edges, checksum = state.save_and_measure(
            _small_star(_large_star(edges)),
            size=F.count("*"),
            digest=F.bit_xor(F.xxhash64("high", "low")),
        )
        if checksum == previous_checksum:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        previous_checksum = checksum


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_join(edges, _min_neighbours(edges), "high")
        .select(source_node.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def compute_k_core_degrees(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return each `node` and its `degree` in the k-core of the graph, where k is `min_degree`.

    `edges` holds every distinct edge in both directions, as `node` and `neighbour`. Each iteration
    removes the nodes below `min_degree` and incrementally updates their neighbours' degrees. If
    that could leave a quarter of the stored edges stale, it instead compacts the edge table and
    recomputes the degrees. Compacted edges are sorted by `node`, so later iterations, which remove
    few nodes, can skip most of the data.
    """
    degree_state = LoopState("degrees")
    edge_state = LoopState("edges")
    edges, edge_metrics = edge_state.save_and_measure(edges, size=F.count("*"))
    degrees = count_by(edges, "node", "degree")
    is_below_min = F.col("degree") < min_degree
    node_bytes = _ROW_OVERHEAD_BYTES + F.octet_length(F.col("node").cast("string"))
    # Removing a node removes its edges in both directions.
    live_edges = F.sum(
        F.when(is_below_min, -F.col("degree")).otherwise(F.col("degree"))
    )
    while True:
        degrees, degree_metrics = degree_state.save_and_measure(
            degrees,
            short_bytes=F.sum(F.when(is_below_min, node_bytes)),
            live_edges=live_edges,
        )
        if not degree_metrics.short_bytes:
            return degrees
        if degree_metrics.live_edges <= edge_metrics.size * 3 / 4:
            remaining_edges = _induced_subgraph(
                edges, edge_metrics.size, degrees.filter(~is_below_min).select("node")
            )
            edges, edge_metrics = edge_state.save_and_measure(
                remaining_edges, size=F.count("*")
            )
            degrees = count_by(edges, "node", "degree")
            continue
        removed_nodes = degrees.filter(is_below_min).select("node")
        removed_edges = _filter_edges_by_node(
            edges, edge_metrics.size, removed_nodes, degree_metrics.short_bytes
        )
        # Previously removed nodes receive only decrements, so the final filter drops them.
        degrees = (
            degrees.filter(~is_below_min)
            .union(removed_edges.select("neighbour", F.lit(-1)))
            .groupBy("node")
            .agg(F.sum("degree").alias("degree"))
            .filter(F.col("degree") > 0)
        )


def _induced_subgraph(edges: DataFrame, num_edges: int, nodes: DataFrame) -> DataFrame:
    """Filter materialized `edges` to those with both endpoints in `nodes`, sorted by `node`."""
    partitioner = KeyPartitioner(edges, "node", num_edges)
    # Every edge is stored in both directions, so reversing them all does not change the result.
    reversed_edges = (
        partitioner.join(edges, nodes)
        .select("neighbour", "node")
        .toDF("node", "neighbour")
    )
    partitioned = partitioner.join(reversed_edges, nodes).repartitionByRange(
        partitioner.tasks, "node", "neighbour"
    )
    return partitioned.sortWithinPartitions("node")


def _filter_edges_by_node(
    edges: DataFrame, num_edges: int, nodes: DataFrame, measured_bytes: int
) -> DataFrame:
    """Return edges from `nodes`. Small sets use `isin`, which unlike a join allows data skipping."""
    if measured_bytes <= _FILTER_BYTES:
        return edges.filter(F.col("node").isin([row.node for row in nodes.collect()]))
    if measured_bytes > BROADCAST_BYTES:
        return KeyPartitioner(edges, "node", num_edges).join(edges, nodes)
    return skew_join(
        edges, broadcast_if_small(nodes, measured_bytes), "node", "left_semi"
    )
