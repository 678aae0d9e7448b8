import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm import cgk
from closebook.llm.decontamination import (
    LeakSearchConfig,
    drop_leaks,
    find_leaks,
    mark_leaks,
)
from closebook.llm.edit_distance import substring_distance
from closebook.llm.item_copies import TermHasher, item_edit_distances
from closebook.llm.key_filter import KeyFilter
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORDS,
    documents,
    make_edge_case_documents,
    generate_text,
    generate_words,
)
from tests.support import collect_multiset, make_df, collect_tuples

BENCHMARK_ITEMS = [
    (item_id, generate_text(1000 + item_id, 12 + item_id % 50))
    for item_id in range(150)
]
# Each edit type is a tuple of (words removed, words added).
DELETION, INSERTION, SUBSTITUTION = EDITS = (1, 0), (0, 1), (1, 1)


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, items, "item_id long, text string")


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for text_char in text:
        previous, column = column, [0]
        for i, pattern_char in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (pattern_char != text_char),
                    previous[i + 1] + 1,
                    column[i] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


@settings(max_examples=300, derandomize=True)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=100))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


def apply_random_edits(item, num_edits, kinds, rng):
    words = item.split()
    for position in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        num_removed, num_added = rng.choice(kinds)
        words[position : position + num_removed] = rng.choices(WORDS, k=num_added)
    return words


def find_leaks_locally(texts, items=BENCHMARK_ITEMS, config=LeakSearchConfig()):
    """Run the leak search in-process and return (item_id, edit distance) pairs for each text."""
    hasher = TermHasher()
    item_words = hasher(pa.array(text for _, text in items))
    text_words = hasher(pa.array(texts))
    scheme = config.scheme(item_words.lengths)
    (item_indices, keys), run_keys = scheme.item_keys(item_words)
    key_filter = KeyFilter.empty(len(keys), config.filter_bytes)
    key_filter.add(np.concatenate([keys, run_keys]))
    inverted_index = defaultdict(set)
    for item_index, key in zip(item_indices.tolist(), keys.tolist()):
        inverted_index[key].add(item_index)
    text_keys = scheme.text_keys(text_words, key_filter)
    leaks = []
    for row in range(len(texts)):
        candidates = sorted(
            {
                item_index
                for key in text_keys[row].tolist()
                for item_index in inverted_index[key]
            }
        )
        distances = item_edit_distances(
            text_words[row], [item_words[n] for n in candidates], config.edit_percent
        )
        leaks.append(
            [
                (items[n][0], distance)
                for n, distance in zip(candidates, distances)
                if distance >= 0
            ]
        )
    return leaks


@settings(max_examples=300, derandomize=True, deadline=None)
@given(
    st.text("ab", min_size=1, max_size=25),
    st.text("abc", max_size=80),
    st.integers(0, 30),
)
def test_pruning_to_candidate_regions_preserves_edit_distance(item, text, edit_percent):
    code_points = [np.array(list(map(ord, chars)), np.int64) for chars in (item, text)]
    distance = reference_edit_distance(item, text)

    expected = distance if distance <= len(item) * edit_percent // 100 else -1
    assert item_edit_distances(code_points[1], code_points[:1], edit_percent) == [
        expected
    ]


def test_merged_cgk_walk_keys_match_per_window_walks():
    term_hashes = TermHasher()(pa.array([generate_text(1, 400)])).values
    steps = (2, 9, 20, 41)

    def compute_window_key(position):
        embedding = []
        for multiplier in cgk.walk_multipliers(7, 42).tolist():
            embedding.append(int(term_hashes[position]) * multiplier % 2**64)
            position += embedding[-1] >> 63
        return sum(embedding[step] for step in steps) % 2**64

    keys = cgk.Walk(7, term_hashes, np.arange(300), 42).keys(steps)
    assert keys.view(np.uint64).tolist() == [
        compute_window_key(start) for start in range(300)
    ]


@pytest.mark.parametrize("kinds", [[DELETION], [INSERTION], [SUBSTITUTION], EDITS])
@pytest.mark.parametrize("recall", [0.8, 0.95])
def test_meets_target_recall_at_max_edit_count(recall, kinds):
    rng, cases = random.Random(5), []
    items = BENCHMARK_ITEMS + [
        (200 + n, generate_text(n, size)) for n, size in enumerate([5, 10, 65, 150] * 8)
    ]
    for seed, (item_id, item) in enumerate(items * 3):
        edited = apply_random_edits(item, len(item.split()) // 5, kinds, rng)
        words = (
            generate_words(seed, seed % 30) + edited + generate_words(-seed, seed % 7)
        )
        cases.append(
            (" ".join(words), (item_id, substring_distance(item.split(), words)))
        )
    texts, expected = zip(*cases)

    actual = find_leaks_locally(texts, items, LeakSearchConfig(recall=recall))

    assert np.mean([leak in leaks for leaks, leak in zip(actual, expected)]) >= recall
    assert (
        find_leaks_locally(texts[::-1], items, LeakSearchConfig(recall=recall))
        == actual[::-1]
    )


def test_finds_all_exact_copies_and_rejects_dissimilar_texts():
    reformatted = [
        f"“{',\n'.join(item.upper().split())}!”" for _, item in BENCHMARK_ITEMS
    ]
    corrupted = [
        " ".join(w if n % 3 else "x" for n, w in enumerate(t.split()))
        for _, t in BENCHMARK_ITEMS
    ]

    assert find_leaks_locally(reformatted) == [
        [(item_id, 0)] for item_id, _ in BENCHMARK_ITEMS
    ]
    assert not any(find_leaks_locally([*corrupted, generate_text(1, 20_000)]))


def test_leak_precision_and_recall_against_brute_force(spark):
    rng = random.Random(3)
    items = list(
        enumerate(
            generate_text(900 + n, n) for n in [2, 3, 4, 5, 7, 10, 15, 33, 64, 65, 500]
        )
    )
    texts = [generate_text(seed, 200) for seed in range(20)]
    for _, item in items * 12:
        edited = apply_random_edits(
            item, rng.randint(0, len(item.split()) * 3 // 10), EDITS, rng
        )
        texts.append(
            " ".join(
                generate_words(rng.random(), 20)
                + edited
                + generate_words(rng.random(), 9)
            )
        )
    texts += [" ".join(item.split()[: len(item.split()) * 2 // 3]) for _, item in items]

    leaks = find_leaks(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )

    expected = {
        (doc_id, item_id, edits, len(item.split()))
        for doc_id, text in enumerate(texts)
        for item_id, item in items
        if (edits := substring_distance(item.split(), text.split()))
        <= len(item.split()) // 5
    }
    actual = set(collect_tuples(leaks, "row.doc_id", "item_id", "edits", "item_words"))
    assert actual <= expected and len(actual) >= 0.95 * len(expected)
    assert all(edits > 0 for _, _, edits, _ in expected - actual)
    assert {size for *_, size in actual} == {len(item.split()) for _, item in items}


def test_handles_short_cjk_and_duplicate_items(spark):
    cjk_text = "天地玄黄宇宙洪荒日月盈昃"
    items = [
        (1, "!"),
        (2, "ta ne"),
        (3, None),
        *[(n, cjk_text) for n in (4, 5, 5, None)],
    ]
    docs = documents(spark, enumerate(["ne ta!", "Ta, ne", f"前{cjk_text[:-1]}後"]))

    leaks = find_leaks(docs, make_benchmark_df(spark, items))

    expected = {(1, 2, 0), (2, 4, 1), (2, 5, 1), (2, None, 1)}
    assert collect_multiset(leaks, "row.doc_id", "item_id", "edits") == dict.fromkeys(
        expected, 1
    )
    decontaminated = drop_leaks(docs, make_benchmark_df(spark, items), min_words=3)
    assert collect_multiset(decontaminated, "doc_id") == {(0,): 1, (1,): 1}


def test_distributed_key_filter_matches_local_build(spark):
    keys = spark.range(100_000).selectExpr("xxhash64(id) AS key")
    values = keys.toArrow()["key"].to_numpy()
    local_filter = KeyFilter.empty(len(values), 2**22)
    local_filter.add(values)

    distributed_filter = KeyFilter.of(keys, 2**22)

    assert (
        np.array_equal(distributed_filter.cells, local_filter.cells)
        and len(distributed_filter.cells) == 2**22
    )
    assert (
        len(distributed_filter.passing(values)) == len(values)
        and len(distributed_filter.passing(~values)) == 0
    )


def test_marks_edge_case_rows_and_preserves_columns(spark):
    text_with_two_leaks = (
        f"{generate_text(3, 60_000)} {BENCHMARK_ITEMS[9][1]} {BENCHMARK_ITEMS[4][1]}"
    )
    docs = make_edge_case_documents(
        spark,
        [*EDGE_CASE_ROWS, (7, text_with_two_leaks), (None, BENCHMARK_ITEMS[3][1])],
    )
    items = BENCHMARK_ITEMS[:10]

    marked, decontaminated = (
        transform(docs, make_benchmark_df(spark, items))
        for transform in (mark_leaks, drop_leaks)
    )

    clean_rows = [(doc_id, False, 0, None, None, None) for doc_id, _ in EDGE_CASE_ROWS]
    assert collect_multiset(marked) == Counter(
        [*clean_rows, (7, True, 2, 9, 0, 21), (None, True, 1, 3, 0, 15)]
    )
    assert decontaminated.columns == docs.columns
    assert collect_multiset(decontaminated) == collect_multiset(
        make_edge_case_documents(spark)
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    marked = mark_leaks(
        documents(spark, [BENCHMARK_ITEMS[1]]), make_benchmark_df(spark, [])
    )

    assert collect_tuples(marked) == [(1, False, 0, None, None, None)]
    assert mark_leaks(documents(spark, []), make_benchmark_df(spark)).isEmpty()
