"""Iterative graph algorithms on edge lists, with source ``node`` and destination ``other``.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from playmart.functions.predicates import all_not_null
from playmart.operators.joins import explode_range, lookup_join, union_all
from playmart.session import Scratch, cached, reliable_checkpoint, materialize

# Out-degree above which a node's edges are split across tasks.
HUB_EDGES = 10_000


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    return lookup_join(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.select(
        col("other").alias("node"), col("node").alias("other")
    )
    return (
        _with_min_neighbour(edges.unionByName(reversed_edges))
        .filter(col("other") > col("node"))
        .select(col("other").alias("node"), least("node", "lowest").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _with_min_neighbour(edges)
        .select(
            explode(array("node", "other")).alias("node"), col("lowest").alias("other")
        )
        .filter(col("node") != col("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node is a root (no outgoing edges) or a leaf (one edge, outgoing)."""
    return (
        edges.select(posexplode(array("other", "node")).alias("leaves", "node"))
        .groupBy("node")
        .agg(F.sum("leaves").alias("leaving"), count("*").alias("edges"))
        .filter((col("leaving") > 0) & (col("edges") > 1))
        .isEmpty()
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, its component's smallest node. Roots are omitted.

    The number of iterations is logarithmic in the path length (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014).
    """
    oriented_edges = input_edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    with Scratch(input_edges.sparkSession) as scratch:
        edges = scratch.store(oriented_edges.distinct())
        while not _is_star_forest(edges):
            edges, previous_edges = (
                scratch.store(_small_star(_large_star(edges))),
                edges,
            )
            scratch.drop(previous_edges)
        return scratch.keep(edges).withColumnRenamed("other", "root")


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each edge's transition probability, ``share``, and hash it into a ``tile``."""
    transitions = lookup_join(
        edges.filter(all_not_null("other")), nodes, ["node"]
    ).select(
        "node",
        "other",
        pmod(xxhash64("other"), "tiles").alias("tile"),
        (col("weight") / col("total")).alias("share"),
    )
    # Zero-weight self-loops keep every node, and its tile count, in the scores.
    self_loops = nodes.select("node", "tiles").withColumns(
        {"other": col("node"), "tile": lit(0), "share": lit(0.0)}
    )
    return union_all([transitions, self_loops])


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` with fixed iterations from uniform scores.

    Edges have a ``weight``. Every node must appear in ``node``; a dangling node has a null
    ``other`` and its score is distributed evenly over all nodes. The edges are partitioned once,
    so each iteration's join shuffles only the scores.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.groupBy("node").agg(
            F.sum(when(all_not_null("other"), col("weight"))).alias("total"),
            ceil(count("*") / HUB_EDGES).alias("tiles"),
        )
    )
    num_nodes = nodes.count()
    if not num_nodes:
        return nodes.select("node", lit(0.0).alias("score"))

    scores = nodes.select("node", "tiles", lit(1 / num_nodes).alias("score"))
    incoming_score = damping * F.sum(col("score") * col("share"))
    with cached(
        _build_transitions(edges, nodes).repartition("node", "tile")
    ) as transitions:
        for _ in range(iterations):
            tiled_scores = scores.select(
                "node", "score", explode_range(col("tiles")).alias("tile")
            )
            contributions = reliable_checkpoint(
                transitions.join(tiled_scores.hint("shuffle_hash"), ["node", "tile"])
                .groupBy(col("other").alias("node"))
                .agg(F.max("tiles").alias("tiles"), incoming_score.alias("score"))
            )
            # Redistribute the teleport and dangling-node mass evenly.
            residual_mass = 1 - contributions.agg(F.sum("score")).first()[0]
            scores = contributions.withColumn(
                "score", col("score") + residual_mass / num_nodes
            )
    return scores.drop("tiles")
