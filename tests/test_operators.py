"""Test the operators against brute-force references, covering skewed groups and edge cases."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, pairwise
from math import ceil

import pytest

from closebook.operators import joins, ordering
from closebook.operators.apportion import apportion
from closebook.operators.graphs import find_ancestors, connected_components
from closebook.operators.latest import get_latest_rows
from closebook.operators.pruning import build_key_range_filters
from closebook.operators.subtrees import compute_subtree_totals
from tests.support import collect_multiset, make_df, settings, collect_tuples

LEFT_ROWS = [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d")]
RIGHT_ROWS = [(1, "x", 1), (1, "x", 2), (1, "y", 3), (3, "z", 4), (None, "w", 5)]


@pytest.fixture
def sides(spark):
    return make_df(spark, LEFT_ROWS, "k int, l string"), make_df(
        spark, RIGHT_ROWS, "k int, r string, n int"
    )


@pytest.fixture(scope="module")
def groups():
    """Return sorted (time, id, value) rows by group. Group 0 has half, with many ties on time."""
    rng = random.Random(3)
    rows_by_group = defaultdict(list)
    for row_id in range(600):
        group = 0 if row_id % 2 else rng.randrange(1, 120)
        time = rng.choice([5, rng.randrange(-50, 50)])
        rows_by_group[group].append(
            (time, row_id, Decimal(rng.randrange(-99, 999)).scaleb(-10))
        )
    return {group: sorted(group_rows) for group, group_rows in rows_by_group.items()}


@pytest.fixture(scope="module")
def grouped(spark, groups):
    rows = [(group, *row) for group, group_rows in groups.items() for row in group_rows]
    return make_df(spark, rows, "g int, time int, id int, value decimal(32,10)")


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_skew_safe_join_matches_builtin_join(sides, how):
    left, right = sides
    actual_df = joins.skew_safe_join(left, right, "k", how)
    expected_df = left.join(right, "k", how)
    assert actual_df.columns == expected_df.columns and collect_multiset(
        actual_df
    ) == collect_multiset(expected_df)


def test_skew_safe_left_join_matches_builtin_left_join(sides):
    left, right = sides
    assert collect_multiset(
        joins.skew_safe_left_join(left, right, "k")
    ) == collect_multiset(left.join(right, "k", "left"))


def test_lookup_join_deduplicates_on_selected_columns(sides):
    assert collect_multiset(joins.lookup_join(*sides, "k", ["r", "elsewhere"])) == {
        (1, "a", "x"): 2,
        (1, "a", "y"): 2,
        (1, "b", "x"): 1,
        (1, "b", "y"): 1,
    }


def test_null_keys_match_only_in_null_safe_join(sides):
    match_flags = collect_tuples(joins.mark_matches(*sides, "k", "found"), "l", "found")

    assert sorted(match_flags) == [
        ("a", True),
        ("a", True),
        ("b", True),
        ("c", False),
        ("d", False),
    ]
    assert collect_multiset(joins.anti_join(*sides, "k")) == {
        (2, "c"): 1,
        (None, "d"): 1,
    }
    assert collect_multiset(joins.null_safe_filter_join(*sides, "k", "left_anti")) == {
        (2, "c"): 1
    }


def test_fan_out_join_yields_every_pair_once(spark):
    sizes = {1: (40, 25), 2: (9, 7), 3: (1, 2), 4: (0, 9), None: (8, 8)}
    left = [(key, n // 2) for key, (size, _) in sizes.items() for n in range(size)]
    right = [(key, n) for key, (_, size) in sizes.items() for n in range(size)]

    pairs_df = joins.fan_out_join(
        make_df(spark, left, "k int, l int"),
        make_df(spark, right, "k int, r int"),
        "k",
        tile_rows=3,
    )

    assert collect_multiset(pairs_df) == Counter(
        (k, a, b) for k, a in left for j, b in right if k == j and k
    )


def test_key_range_filters_match_keys_and_match_nothing_for_all_null_column(spark):
    keys_df = make_df(
        spark, [(3, None), (None, None), (5, None)], "id long, other long"
    )
    id_filter, other_filter = build_key_range_filters(keys_df, "id", "other")

    assert collect_tuples(spark.range(9).where(id_filter)) == [(3,), (5,)]
    assert spark.range(9).toDF("other").where(other_filter).isEmpty()


def test_key_range_filters_isolate_outliers_and_cover_all_ids(spark):
    small_ids = [3, *range(500, 600), 990]
    outlier_ids = [-(2**63), -7, 2**63 - 1]
    (clustered_filter,) = build_key_range_filters(
        make_df(spark, zip(small_ids + outlier_ids), "id long"), "id"
    )
    sparse_df = make_df(
        spark, zip([*outlier_ids, *(3**power for power in range(39))]), "id long"
    )
    (sparse_filter,) = build_key_range_filters(sparse_df, "id")

    assert collect_tuples(spark.range(1000).where(clustered_filter)) == list(
        zip(small_ids)
    )
    assert collect_multiset(sparse_df.where(sparse_filter)) == collect_multiset(
        sparse_df
    )


def test_latest_rows_break_ties_in_column_order_with_null_lowest(spark):
    rows = [
        (1, "z", 1),
        (1, None, 2),
        (1, "Z", 2),
        (1, "a", 2),
        (2, None, None),
        (2, "b", None),
    ]
    latest_df = get_latest_rows(
        make_df(spark, rows, "k int, text string, time int"), ["k"], "time"
    )
    assert sorted(collect_tuples(latest_df)) == [(1, "a", 2), (2, "b", None)]


def test_previous_and_next_rows_cross_slice_boundaries(grouped, groups):
    adjacent_ids = [
        (a[1], b[1]) for group_rows in groups.values() for a, b in pairwise(group_rows)
    ]
    null_defaults = dict.fromkeys(range(600))

    previous_df = ordering.with_previous(grouped, ["g"], ["time", "id"], "other")
    next_df = ordering.with_next(grouped, ["g"], ["time", "id"], "other")

    assert sorted(collect_tuples(next_df, "id", "other.id")) == list(
        (null_defaults | dict(adjacent_ids)).items()
    )
    assert dict(collect_tuples(previous_df, "id", "other.id")) == null_defaults | {
        b: a for a, b in adjacent_ids
    }


@pytest.mark.parametrize(
    ("keys", "partitions"), [(["g"], 8), ([], 8), (["g"], 1), (["g"], 200)]
)
def test_running_totals_are_exact(spark, grouped, groups, keys, partitions):
    expected = []
    for group_rows in groups.values() if keys else [sorted(sum(groups.values(), []))]:
        running_totals = list(accumulate(value for *_, value in group_rows))
        expected += [
            (row[1], total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        ]

    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        totals_df = ordering.with_running_total(grouped, keys, ["time", "id"], "value")
        assert sorted(
            collect_tuples(totals_df, "id", "running_total", "group_total")
        ) == sorted(expected)


def test_adjacent_non_null_values_propagate_across_slices(grouped, groups):
    expected = {}
    for group_rows in groups.values():
        marks = [row_id if row_id % 37 < 2 else None for _, row_id, _ in group_rows]
        for index, (_, row_id, _) in enumerate(group_rows):
            sides = (reversed(marks[:index]), marks[index + 1 :])
            nearest = [
                next((mark for mark in side if mark is not None), None)
                for side in sides
            ]
            expected[row_id] = tuple(nearest)
    marked_df = grouped.selectExpr("*", "if(id % 37 < 2, id, NULL) AS mark")

    actual_df = ordering.with_adjacent_values(
        marked_df, ["g"], ["time", "id"], ["mark"]
    )

    assert {
        row[0]: row[1:]
        for row in collect_tuples(actual_df, "id", "mark_before", "mark_after")
    } == expected


def test_quantiles_are_exact(spark, grouped, groups):
    probabilities = {
        "half": Fraction(1, 2),
        "most": Fraction(9, 10),
        "all": Fraction(1),
    }
    nulls_df = make_df(spark, [(0, None), (None, 1)], "g int, time int")

    actual_df = ordering.exact_quantiles(
        grouped.select("g", "time").union(nulls_df),
        ["g"],
        "time",
        probabilities,
        "size",
    )

    assert sorted(collect_tuples(actual_df)) == sorted(
        (
            group,
            len(rows),
            *[rows[ceil(p * len(rows)) - 1][0] for p in probabilities.values()],
        )
        for group, rows in groups.items()
    )


def test_apportioned_shares_sum_to_total_with_rounding_error_below_one(spark):
    rng = random.Random(5)
    totals = [0, 1, -1, 100, -100, 10**8, 10**21 - 1, -(10**24) + 1]
    totals += [rng.randrange(-(10**digits), 10**digits) for digits in range(1, 24)]
    weights = ["0.0001", "1", "1", "1", "3.3333", "999999999999999999.9999"]
    rows = [
        (group, part, total, rng.choice(weights))
        for group, total in enumerate(totals)
        for part in range(rng.randrange(1, 8))
    ]
    parts_df = make_df(
        spark, rows, "g int, part int, total decimal(25,0), weight decimal(38,4)"
    )

    shares = collect_tuples(
        apportion(parts_df, ["g"], "part", "total", "weight", "share")
    )

    assert len(shares) == len(rows)
    for group, total in enumerate(totals):
        group_shares = [
            (Fraction(weight), int(share))
            for g, _, _, weight, share in shares
            if g == group
        ]
        total_weight = sum(weight for weight, _ in group_shares)
        assert sum(share for _, share in group_shares) == total
        assert all(
            abs(share - total * weight / total_weight) < 1
            for weight, share in group_shares
        )


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    chain = random.Random(1).sample(range(100), 100)
    star = [(200, leaf) for leaf in range(201, 260)]
    edges = [
        *pairwise(chain),
        *star,
        (300, 301),
        (301, 302),
        (302, 300),
        (301, 300),
        (400, 400),
    ]

    nodes_by_component = defaultdict(list)
    for node, component in collect_tuples(
        connected_components(make_df(spark, edges, "a int, b int"))
    ):
        nodes_by_component[component].append(node)

    actual = sorted(sorted(nodes) for nodes in nodes_by_component.values())
    assert actual == [list(range(100)), list(range(200, 260)), [300, 301, 302]]


def test_ancestors_are_unique_with_cycles_and_multiple_paths(spark):
    chain = list(pairwise(range(20)))
    diamond = [(30, 31), (30, 32), (31, 33), (32, 33), (33, None)]
    cycles = [(40, 41), (41, 42), (42, 40), (43, 40), (42, 30), (50, 50)]
    edges = [*chain, *diamond, *cycles]
    expected = {(child, child) for child, _ in edges}
    for _ in edges:
        expected |= {
            (a, d) for a, b in expected for c, d in edges if b == c and d is not None
        }

    assert sorted(
        collect_tuples(find_ancestors(make_df(spark, edges, "a int, b int")))
    ) == sorted(expected)


def test_subtree_totals_count_each_node_once_in_diamond_graph(spark):
    nodes_df = make_df(
        spark, [(1, 1), (2, 10), (3, 100), (4, 1000), (5, 10000)], "node int, n long"
    )
    edges_df = make_df(
        spark, [(1, 2), (2, 3), (2, 4), (3, 5), (4, 5), (5, None)], "a int, b int"
    )

    totals = dict(collect_tuples(compute_subtree_totals(nodes_df, edges_df)))

    assert totals == {1: 1, 2: 11, 3: 111, 4: 1011, 5: 11111}


def test_subtree_totals_handle_cycles_and_multiple_or_unknown_parents(spark):
    rng, subgraph_size = random.Random(11), 12
    edges = [
        (
            node,
            (
                node // subgraph_size * subgraph_size + rng.randrange(subgraph_size)
                if rng.random() < 0.9
                else 999
            ),
        )
        for node in range(30 * subgraph_size)
        for _ in range(rng.choice([1, 1, 1, 1, 2, 3]))
    ]
    subtree_masks = {node: 1 << node % subgraph_size for node, _ in edges}
    nodes_df = make_df(spark, subtree_masks.items(), "node int, members long")
    for child, parent in edges * subgraph_size:
        if parent in subtree_masks:
            subtree_masks[parent] |= subtree_masks[child]

    assert (
        dict(
            collect_tuples(
                compute_subtree_totals(nodes_df, make_df(spark, edges, "a int, b int"))
            )
        )
        == subtree_masks
    )
