"""Subtree totals for every node, without computing the full transitive closure.

The edges of single-parent nodes form trees, some of which are rooted on a cycle. These are summed
by pointer jumping, which keeps one row per node and doubles the jump distance in every pass. Only
*forks*, the nodes with multiple parents, are paired with their ancestors, each representing its
own tree.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.graphs import find_ancestors
from closebook.operators.joins import anti_join, semi_join, skew_safe_join
from closebook.sources.scratch import materialize


def compute_subtree_totals(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Sum the values of each node and all its descendants, counting each of them once.

    `nodes` has a unique `node` column and numeric value columns. `edges` has (child, parent) rows.
    Multiple parents and cycles are allowed, and a null or unknown parent ends a path.
    """
    value_cols = nodes.drop("node").columns
    edges = (
        edges.toDF("node", "parent").where(F.col("node") != F.col("parent")).distinct()
    )
    edges = materialize(
        semi_join(edges, nodes.selectExpr("node AS parent"), "parent"), "links"
    )
    single_parent = F.when(F.count("*") == 1, F.min("parent")).alias("parent")
    parents = edges.groupBy("node").agg(single_parent)

    passes = _run_pointer_jumping(nodes.join(parents, "node", "left"), value_cols)
    tree_totals = _collapse_cycles(passes[-1], nodes, value_cols)
    fork_edges = semi_join(edges, parents.where(F.col("parent").isNull()), "node")
    ancestors = materialize(_find_fork_ancestors(fork_edges, passes), "fork-ancestors")
    inherited = skew_safe_join(
        ancestors, passes[-1].selectExpr("node AS top", *value_cols), "top"
    )
    # Avoid double counting: a node on a cycle through its own fork inherits that fork's whole tree,
    # which already includes the node's own subtree.
    return _sum_by_key(
        anti_join(tree_totals, ancestors, ["top", "node"]).unionByName(inherited),
        "node",
        value_cols,
    )


def _sum_by_key(rows: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    return rows.groupBy(key).agg(*[F.sum(name).alias(name) for name in value_cols])


def _run_pointer_jumping(
    nodes: DataFrame, value_cols: Sequence[str]
) -> list[DataFrame]:
    """Run pointer jumping and return the state of every pass.

    In pass k, `top` is the ancestor 2**k hops up if `goes_on`, and otherwise the root. `least` is
    the smallest node id on the way there. Values are summed over nodes fewer than 2**k hops down.
    """
    state = nodes.select(
        "node",
        F.coalesce("parent", "node").alias("top"),
        F.col("parent").isNotNull().alias("goes_on"),
        F.col("node").alias("least"),
        *value_cols,
    )
    passes, prev_active_count = [], None
    while True:
        passes.append(state := materialize(state, "tree-jumps"))
        active_count = state.where("goes_on").count()
        # Once no more paths terminate, the rest lead into cycles, which must be fully traversed.
        if active_count == 0 or prev_active_count == active_count <= 2 ** (
            len(passes) - 1
        ):
            return passes
        prev_active_count = active_count
        jump_targets = state.select("node", F.struct("top", "goes_on", "least")).toDF(
            "top", "up"
        )
        propagated = state.where("goes_on").select("top", *value_cols)
        state = (
            skew_safe_join(state, jump_targets, "top")
            .select(
                "node",
                "up.top",
                "up.goes_on",
                F.least("least", "up.least").alias("least"),
            )
            .join(
                _sum_by_key(
                    state.select("node", *value_cols).union(propagated),
                    "node",
                    value_cols,
                ),
                "node",
            )
        )


def _collapse_cycles(
    state: DataFrame, nodes: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return each node's `top` and totals. Nodes on a cycle sum over all nodes that reach it."""
    active = state.where("goes_on")
    cycles = semi_join(active.selectExpr("node AS top", "least AS loop"), active, "top")
    component_nodes = skew_safe_join(active.select("node", "top"), cycles, "top").join(
        nodes, "node"
    )
    cycle_totals = skew_safe_join(
        cycles, _sum_by_key(component_nodes, "loop", value_cols), "loop"
    )
    non_cycle_nodes = anti_join(state, cycles.selectExpr("top AS node"), "node")
    return non_cycle_nodes.select("node", "top", *value_cols).union(
        cycle_totals.select("top", "top", *value_cols)
    )


def _find_fork_ancestors(fork_edges: DataFrame, passes: list[DataFrame]) -> DataFrame:
    """Pair each fork, as `top`, with every `node` reachable from it in one or more hops."""
    roots = passes[-1].select(F.col("node").alias("parent"), "top")
    fork_closure = find_ancestors(
        skew_safe_join(fork_edges, roots, "parent").select("node", "top")
    )
    reachable = skew_safe_join(fork_closure.toDF("fork", "node"), fork_edges, "node")
    reachable = reachable.select("fork", F.col("parent").alias("node"))
    for state in passes:
        jumps = skew_safe_join(reachable, state.select("node", "top"), "node")
        reachable = jumps.select(
            "fork", F.explode(F.array("node", "top")).alias("node")
        ).distinct()
    return reachable.withColumnRenamed("fork", "top")
