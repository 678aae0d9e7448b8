import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closebook.llm import confirmation, near_duplicates
from closebook.llm.components import label_components
from closebook.llm.minhash import SimilarityConfig, compute_signatures
from closebook.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    generate_words,
)
from tests.support import collect_multiset, make_df, collect_tuples

BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2)


def apply_random_edits(words, num_edits, rng):
    edited = list(words)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"x{rng.randrange(10**6)}"
    return edited


def brute_force_clusters(texts, width):
    shingle_sets = []
    for text in texts:
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
        )
        shingles = {
            tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
        }
        shingle_sets.append(shingles - {()})
    labels = list(range(len(texts)))
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        if shingles_a and 100 * len(shingles_a & shingles_b) >= 80 * len(
            shingles_a | shingles_b
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (n, len(shingle_sets[n]), labels[n], labels[n] == n) for n in range(len(texts))
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs in each batch of exact comparisons."""
    pair_counts = []

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.count())
        return confirmation.confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "confirmed", count_and_confirm)
    return pair_counts


@pytest.mark.parametrize(
    ("width", "most_changes", "row_cost"), [(2, 7, 50), (5, 3, -1000)]
)
def test_clusters_near_threshold_match_brute_force(
    spark, monkeypatch, width, most_changes, row_cost
):
    monkeypatch.setattr(near_duplicates, "_PAIRS_PER_ROW", row_cost)
    monkeypatch.setattr(confirmation, "_TILE_SHINGLES", 500)
    monkeypatch.setattr(confirmation, "_TILE_VISITORS", 8)
    monkeypatch.setattr(near_duplicates, "_PIVOT_GROWTH", 4)
    monkeypatch.setattr(near_duplicates, "_TILE_MEMBERS", 8)
    rng = random.Random(width)
    chain = [generate_words(0, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], most_changes - 2, rng))
    variants = [
        apply_random_edits(generate_words(seed, 100), rng.randint(1, most_changes), rng)
        for seed, size in enumerate([90, 20, 5, *[2] * 40], start=1)
        for _ in range(size)
    ]
    texts = [" ".join(words) for words in chain + variants]
    texts += [*texts[:9], texts[50].upper(), "a b", "A\tb ", "b", "É", "é", "", " "]
    rng.shuffle(texts)

    groups = group_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(width)
    )

    assert sorted(collect_tuples(groups.drop("row"))) == brute_force_clusters(
        texts, width
    )


def test_long_templated_texts_avoid_all_pairs_comparison(spark, compared):
    rng = random.Random(1)
    template = [f"w{i}" for i in range(4090)]
    texts = [apply_random_edits(template, 550, rng) for _ in range(200)]
    # These near-duplicates have more than 4,096 shingles, so they use a different sketch size.
    texts += [
        apply_random_edits(text, 190, rng) + generate_words(1, 20)
        for text in texts[:20]
    ]

    groups = group_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts))), BIGRAM_SIMILARITY
    )

    assert dict(collect_tuples(groups, "doc_id", "component_id")) == {
        n: n % 200 for n in range(220)
    }
    assert sum(compared) < 300


def test_text_is_shuffled_once_per_tile_regardless_of_pair_count(spark):
    sizes = spark.range(100).selectExpr(
        "id AS doc_id", "0L AS hub", "10000L AS n_shingles"
    )
    pairs = make_df(spark, combinations(range(100), 2), "visitor long, anchor long")

    tile_assignments = confirmation._assign_tiles(pairs, sizes)

    assert tile_assignments.count() <= 5 * 100 and collect_tuples(
        tile_assignments, F.sum(F.size("anchors"))
    ) == [(4950,)]


def test_large_cluster_needs_about_one_comparison_per_member(spark, compared):
    rng = random.Random(1)
    texts = [
        " ".join(apply_random_edits(generate_words(1, 150), 2, rng))
        for _ in range(1000)
    ] + [generate_text(2)] * 1000

    groups = group_near_duplicates(
        documents(spark, enumerate(texts)), BIGRAM_SIMILARITY
    )

    assert collect_multiset(groups, "component_id") == {(0,): 1000, (1000,): 1000}
    assert sum(compared) < 1100


def test_lsh_collision_rate_at_threshold_matches_theory():
    texts = [
        " ".join(f"{n}-{k}" for k in range(size))
        for n in range(1500)
        for size in (41, 51)
    ]
    assert BIGRAM_SIMILARITY.holds(
        *(BIGRAM_SIMILARITY.shingles(text.encode()) for text in texts[:2])
    )

    _, _, half_keys, parity, _ = compute_signatures(pa.array(texts), BIGRAM_SIMILARITY)

    half_keys = np.array(half_keys.to_pylist())
    parity = np.array(parity.to_pylist())
    collisions = half_keys[::2] == half_keys[1::2]
    assert collisions.mean() == pytest.approx(
        0.8**BIGRAM_SIMILARITY.half_width, abs=0.01
    )
    assert collisions.sum(axis=1).var() == pytest.approx(
        collisions.shape[1] * collisions.var(), rel=0.15
    )
    assert (collisions[:, ::2].any(axis=1) & collisions[:, 1::2].any(axis=1)).all()
    assert (
        np.bitwise_count((parity[::2] ^ parity[1::2]).view(np.uint64)).sum(axis=1).max()
        == 10
    )


@pytest.mark.parametrize("links_per_task", [1000, 40])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, links_per_task
):
    chain = random.Random(1).sample(range(100), 100)
    edges = make_df(
        spark,
        [*pairwise(chain), *[(260, n) for n in range(200, 260)]],
        "a long, b long",
    )

    labels = dict(collect_tuples(label_components(edges, links_per_task)))

    assert labels == dict.fromkeys(range(100), 0) | dict.fromkeys(range(200, 261), 200)


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    extra_rows = [
        (20, generate_text(8)),
        (21, "ONE"),
        (22, "x " + EDGE_CASE_ROWS[6][1]),
    ]
    extra_rows += [(23, None), (None, generate_text(1)), (None, generate_text(9))]
    docs = make_edge_case_documents(spark, EDGE_CASE_ROWS + extra_rows)

    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.columns == docs.columns
    dropped = collect_multiset(docs, "doc_id") - collect_multiset(
        deduplicated, "doc_id"
    )
    assert dropped == {(1,): 1, (20,): 1, (21,): 1, (22,): 1, (None,): 1}


def test_empty_input_produces_no_clusters(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
