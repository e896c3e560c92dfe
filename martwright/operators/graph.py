"""Connected components and PageRank on an undirected graph, given as a materialized table with one row per edge.

No step collects a node's adjacency list, so a high-degree node is distributed across tasks like any other skewed
key. The latest state is checkpointed to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from martwright.operators.joins import lookup_join
from martwright.storage.scratch import IterationCheckpointer, materialize

_CONVERGENCE_CHECK_INTERVAL = 6


class ConvergenceError(Exception):
    """Raised when an algorithm does not converge within its iteration limit."""


def _symmetrize_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(
        inline(array(struct("source", "target"), reversed_edge)), *extra_columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``source``, ``target``) edges with the minimum node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until each component is a star graph.
    The number of iterations grows logarithmically with path length.
    """
    descending_edges = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("source"),
        least("source", "target").alias("target"),
    )
    checkpointer = IterationCheckpointer()
    while not _is_star_forest(descending_edges):
        descending_edges = checkpointer.advance(
            _small_star(_large_star(descending_edges))
        )
    roots = descending_edges.select(col("target").alias("source"), "target").distinct()
    return descending_edges.unionByName(roots).toDF("node", "component")


def _large_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        descending_edges.groupBy("source").agg(F.min("target")).toDF("target", "lowest")
    )
    edges_with_min = lookup_join(descending_edges, min_neighbours, "target", "left")
    return edges_with_min.select(
        "source", coalesce("lowest", "target").alias("target")
    ).distinct()


def _small_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = descending_edges.groupBy("source").agg(
        F.min("target").alias("lowest")
    )
    new_source = when(col("target") == col("lowest"), col("source")).otherwise(
        col("target")
    )
    return (
        lookup_join(descending_edges, min_neighbours, "source")
        .select(new_source, "lowest")
        .toDF("source", "target")
        .distinct()
    )


def _is_star_forest(descending_edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    node_stats = (
        _symmetrize_edges(descending_edges)
        .groupBy("source")
        .agg(count("*").alias("degree"), F.min("target").alias("lowest"))
    )
    return node_stats.filter(
        (col("lowest") < col("source")) & (col("degree") > 1)
    ).isEmpty()


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_steps: int = 600,
) -> DataFrame:
    """Compute the degree (``neighbours``) and PageRank ``score`` of each ``node``.

    ``edges`` has columns ``source``, ``target`` and ``weight``. An undirected graph's transition matrix has real
    eigenvalues, so Chebyshev acceleration (Golub and Varga, 1961) applies, taking under a third of the steps of power
    iteration. It converges when no score's relative change in one step exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must lie in [0, 1), not {damping}")
    directed_edges = _symmetrize_edges(edges, "weight")
    degrees = directed_edges.groupBy("source").agg(
        count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    # Every step shuffles edge endpoints, so use numeric IDs. Materialize the IDs to keep them stable across retries.
    nodes = materialize(degrees.withColumn("number", monotonically_increasing_id()))
    node_count = nodes.count()
    if node_count == 0:
        return nodes.select(
            col("source").alias("node"), "neighbours", lit(0.0).alias("score")
        )

    # Zero-weight self-loops carry each node's own state through the aggregation, so each step reads the state once.
    probability = col("weight") / col("strength")
    transitions = lookup_join(directed_edges, nodes, "source").select(
        col("number").alias("source"), "target", probability.alias("share")
    )
    transitions = lookup_join(
        transitions, nodes.select(col("source").alias("target"), "number"), "target"
    )
    self_loops = nodes.select("number", "number", lit(0.0))
    links = materialize(
        transitions.select("source", "number", "share")
        .union(self_loops)
        .toDF("source", "target", "share")
    )

    state = nodes.select("number", lit(1 / node_count), lit(1 / node_count)).toDF(
        "source", "score", "previous"
    )
    is_self_loop = col("source") == col("target")
    momentum = 1.0
    checkpointer = IterationCheckpointer()
    for step in range(1, max_steps + 1):
        propagated_scores = (
            lookup_join(links, state, "source")
            .groupBy("target")
            .agg(
                (
                    (1 - damping) / node_count
                    + damping * F.sum(col("score") * col("share"))
                ).alias("walked"),
                F.max(when(is_self_loop, col("score"))).alias("score"),
                F.max(when(is_self_loop, col("previous"))).alias("previous"),
            )
        )
        accelerated_score = col("previous") + momentum * (
            col("walked") - col("previous")
        )
        state = propagated_scores.select("target", accelerated_score, "score").toDF(
            "source", "score", "previous"
        )
        momentum = 1 / (1 - damping**2 * (0.5 if step == 1 else momentum / 4))
        if step % _CONVERGENCE_CHECK_INTERVAL == 0:
            state = checkpointer.advance(state)
            if state.filter(
                F.abs(col("score") - col("previous")) > tolerance * col("score")
            ).isEmpty():
                scores = state.withColumnRenamed("source", "number")
                return nodes.join(scores, "number").select(
                    col("source").alias("node"), "neighbours", "score"
                )
    raise ConvergenceError(f"PageRank did not settle within {max_steps} steps")
