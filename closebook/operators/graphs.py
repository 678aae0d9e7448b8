"""Graph reachability using iterative joins.

Both operators run until convergence, in a number of iterations logarithmic in the longest path.
Each iteration is materialized to shared storage, so losing an executor requires recomputing at
most the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.joins import skew_safe_join
from closebook.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    Returns `node` and `component`, where the component id is an arbitrary member. Nodes with only
    self-loops are excluded. Each iteration merges every node into a pseudo-randomly chosen
    neighbour, which shrinks the graph geometrically (randomised contraction; Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    edges = _materialize_edges(edges.toDF("node", "neighbour"))
    while not edges.isEmpty():
        mapping = _select_representatives(edges, seed=len(contractions))
        contractions.append(mapping)
        for _ in ("one end", "the other end"):
            relabelled = skew_safe_join(edges, mapping, "node")
            edges = relabelled.select("neighbour", "component").toDF(
                "node", "neighbour"
            )
        edges = _materialize_edges(edges)

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for mapping in reversed(contractions):
        labels = skew_safe_join(
            mapping, labels.toDF("component", "merged"), "component", "left"
        )
        labels = labels.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Compute the reflexive transitive closure of a (child, parent) edge list.

    Returns distinct (`node`, `ancestor`) pairs, including each node paired with itself. Null
    parents, multiple parents and cycles are supported. Each iteration doubles the search depth,
    extending only the paths whose length equals the current depth.
    """
    edges = edges.toDF("node", "ancestor")
    self_paths = edges.select(
        "node", F.col("node").alias("ancestor"), F.lit(0).alias("steps")
    )
    parent_paths = edges.where(F.col("ancestor").isNotNull()).withColumn(
        "steps", F.lit(1)
    )
    paths = _materialize_shortest_paths(self_paths.union(parent_paths))
    depth = 1
    while not (frontier := paths.where(F.col("steps") == depth)).isEmpty():
        extended = skew_safe_join(
            frontier.select("node", F.col("ancestor").alias("via")),
            paths.where(F.col("steps") > 0).withColumnRenamed("node", "via"),
            "via",
        )
        paths = _materialize_shortest_paths(
            paths.union(extended.select("node", "ancestor", F.col("steps") + depth))
        )
        depth *= 2
    return paths.drop("steps")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    cols = ("node", "neighbour")
    non_loop_edges = edges.where(F.col("node") != F.col("neighbour"))
    return materialize(
        non_loop_edges.select(F.least(*cols), F.greatest(*cols)).toDF(*cols).distinct(),
        "graph-links",
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    hashed_endpoints = [
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("lot"),
            F.col(endpoint).alias("holder"),
        )
        for endpoint in ("node", "neighbour")
    ]
    return (
        edges.select(
            F.explode(F.array("node", "neighbour")), F.least(*hashed_endpoints)
        )
        .toDF("node", "best")
        .groupBy("node")
        .agg(F.min("best")["holder"].alias("component"))
    )


def _materialize_shortest_paths(paths: DataFrame) -> DataFrame:
    shortest = paths.groupBy("node", "ancestor").agg(F.min("steps").alias("steps"))
    return materialize(shortest, "graph-paths")
