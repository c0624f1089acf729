"""Connected components and PageRank on edge tables, without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tallymill.operators.iteration import IterationCheckpointer, iterate
from tallymill.operators.joins import skew_join, add_group_aggregates
from tallymill.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the edges (`source`, `target`) to `root`, its component's smallest node.

    Roots themselves are omitted. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and
    the number of iterations is logarithmic in the length of a chain.
    """
    checkpointer = IterationCheckpointer()
    directed_edges = checkpointer.store(
        edges.filter(col("source") != col("target"))
        .select(
            greatest("source", "target").alias("node"),
            least("source", "target").alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = checkpointer.store(_small_star(_large_star(directed_edges)))
    return directed_edges


def _find_min_neighbours(directed_edges: DataFrame) -> DataFrame:
    return directed_edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(directed_edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    min_neighbours = _find_min_neighbours(directed_edges).withColumnRenamed(
        "node", "root"
    )
    joined = skew_join(directed_edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    larger_endpoint = when(col("root") == col("lowest"), col("node")).otherwise(
        col("root")
    )
    joined = skew_join(directed_edges, _find_min_neighbours(directed_edges), ["node"])
    return joined.select(
        larger_endpoint.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(directed_edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = directed_edges.select(
        posexplode(array("node", "root")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node` over the edges (`source`, `target`, `weight`).

    Nodes must be distinct and non-null. Scores start uniform and sum to 1. A node distributes its
    score in proportion to its outgoing edge weights, or uniformly to all nodes if it has no
    outgoing edge. Both inputs are read more than once.
    """
    transitions = materialize(_build_transitions(nodes, edges))
    is_virtual_node = col("node").isNull()
    teleport_mass = when(is_virtual_node, 1 - damping).otherwise(0)
    contribution = col("chance") * (damping * col("score") + teleport_mass)

    def update_scores(scores: DataFrame) -> DataFrame:
        joined = skew_join(transitions, scores, ["node"], nulls_match=True)
        return joined.groupBy(col("target").alias("node")).agg(
            F.sum(contribution).alias("score")
        )

    initial_scores = transitions.filter(is_virtual_node).select(
        col("target").alias("node"), col("chance").alias("score")
    )
    return iterate(initial_scores, update_scores, iterations).filter(~is_virtual_node)


def _build_transitions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the transition probability (`chance`) from each `node` to each of its targets.

    Null is a virtual node that represents all dangling nodes: it receives a copy of any score that
    reaches one, and distributes it uniformly to all nodes. Each iteration is then one join and one
    sum, with no separate total to compute in between.
    """
    outgoing = edges.withColumnRenamed("source", "node")
    edge_transitions = add_group_aggregates(
        outgoing, ["node"], total=F.sum("weight")
    ).select("node", "target", (col("weight") / col("total")).alias("chance"))
    from_virtual_node = add_group_aggregates(nodes, [], total=count("*")).select(
        lit(None).alias("node"),
        col("node").alias("target"),
        (1 / col("total")).alias("chance"),
    )
    to_real_nodes = edge_transitions.unionByName(from_virtual_node)
    non_dangling_nodes = (
        edges.select("source", lit(True)).distinct().toDF("target", "leads_on")
    )
    dangling_probability = when(col("leads_on"), 0.0).otherwise(col("chance"))
    to_virtual_node = (
        skew_join(to_real_nodes, non_dangling_nodes, ["target"], "left")
        .groupBy("node")
        .agg(F.sum(dangling_probability).alias("chance"))
    )
    return to_real_nodes.unionByName(to_virtual_node, allowMissingColumns=True)
