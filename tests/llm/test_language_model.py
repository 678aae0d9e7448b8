import re
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from closebook.llm import language_model, ngram_chunks
from closebook.llm.language_model import score_documents
from closebook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_physical_plan, settings, collect_tuples
from tests.test_scaling import LARGE_SCALE_SETTINGS


def tokenize(text):
    return (text or "").lower().encode().split()


def count_reference_ngrams(text, order):
    """Count n-grams of every length up to `order`. The empty n-gram holds the token count."""
    tokens = tokenize(text)
    ends = range(1, len(tokens) + 1)
    return Counter(
        tuple(tokens[end - n : end]) for end in ends for n in range(min(order, end) + 1)
    )


def brute_force_score(text, counts, order):
    def score_ngram(ngram):
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    tokens = tokenize(text)
    return sum(
        log10(score_ngram(tuple(tokens[max(n - order, 0) : n])))
        for n in range(1, len(tokens) + 1)
    )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_brute_force_across_chunks_and_passes(spark, order):
    texts = [
        f"{generate_text(seed % 7, 9)} {generate_text(seed, seed % 40)}"
        for seed in range(150)
    ]
    corpus_counts = sum(
        (count_reference_ngrams(text, order) for text in texts), Counter()
    )
    docs = documents(spark, enumerate(texts)).repartition(3)

    scored = score_documents(docs, order=order, chunk_bytes=2000, passes=2)

    expected = [
        brute_force_score(
            text, corpus_counts - count_reference_ngrams(text, order), order
        )
        for text in texts
    ]
    assert dict(collect_tuples(scored, "doc_id", "log10_score")) == pytest.approx(
        dict(enumerate(expected))
    )


def test_plan_uses_partial_aggregation_and_skew_join_for_hot_key(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df, purpose):
        df.toArrow()
        plans.append(get_physical_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(language_model, "materialize", capture_plan_and_materialize)
    docs = spark.range(2000, numPartitions=4).selectExpr(
        "id AS doc_id", "'the w' || id AS text"
    )

    with settings(spark, LARGE_SCALE_SETTINGS):
        score_documents(docs, order=2, chunk_bytes=4, passes=1)

    assert re.search(
        r"HashAggregate\(keys=\[ngram#\w+\], functions=\[partial_sum", plans[1]
    )
    assert re.search(r"SortMergeJoin\(skew=true\) \[\S+ ngram", plans[1])
    assert re.search(
        r"ShuffledHashJoin \[ngram.*ReusedExchange \[ngram", plans[2], re.DOTALL
    )


def test_reference_corpus_score_matches_hand_computed_value(spark):
    corpus = documents(spark, [(1, "a b c"), (2, "A b d b")])
    docs = documents(spark, [(9, "a b c b x")])

    ((_, *counts, score, perplexity),) = collect_tuples(score_documents(docs, corpus))

    expected = 2 / 7 * 2 / 2 * 1 / 2 * (0.4**2 * 3 / 7) * (0.4**3 / 8)
    assert counts == [5, 5, 1]
    assert (10**score, perplexity) == pytest.approx((expected, expected**-0.2))


def test_edge_case_row_scores_match_brute_force(spark):
    corpus_counts = sum(
        (count_reference_ngrams(text, 3) for _, text in EDGE_CASE_ROWS), Counter()
    )

    scored = collect_tuples(
        score_documents(make_edge_case_documents(spark)),
        "doc_id",
        "log10_score",
        "perplexity",
    )

    doc_ids, scores, perplexities = zip(*scored)
    expected = [
        brute_force_score(text, corpus_counts - count_reference_ngrams(text, 3), 3)
        for _, text in EDGE_CASE_ROWS
    ]
    assert Counter(doc_ids) == Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)
    assert (
        sorted(scores) == pytest.approx(sorted(expected))
        and perplexities.count(None) == 4
    )


def test_handles_empty_input_and_null_text(spark):
    assert score_documents(documents(spark, [])).isEmpty()
    assert collect_tuples(score_documents(documents(spark, [(1, None)]))) == [
        (1, 0, 0, 0, 0, None)
    ]


@given(
    st.lists(
        st.tuples(st.sampled_from([0, 2**40, 2**63]), st.integers(0, 9), st.booleans())
    )
)
def test_keys_differing_only_in_low_bits_are_grouped_separately(rows):
    keys = [high + low for high, low, _ in rows]
    selected = np.flatnonzero([is_selected for *_, is_selected in rows])

    distinct_keys, positions = ngram_chunks.positions_by_key(
        np.array(keys, np.uint64), selected
    )

    assert distinct_keys.tolist() == sorted({keys[i] for i in selected})
    for row, key in enumerate(distinct_keys.tolist()):
        assert positions[row].tolist() == [i for i in selected if keys[i] == key]


@pytest.mark.parametrize("rows", [1, 25, 1000])
def test_totals_are_routed_to_their_chunks_for_any_bundle_size(rows):
    chunk_ids = [0, 7, 2**31 - 1]
    packed_positions = [
        (chunk_id << ngram_chunks.SLOT_BITS) + slot
        for slot in range(40)
        for chunk_id in chunk_ids
    ]
    joined = pa.table(
        {"place": packed_positions, "total": packed_positions}
    ).to_batches(max_chunksize=7)

    bundles = pa.Table.from_batches(ngram_chunks.bundle_totals(iter(joined), rows))

    for chunk_id in chunk_ids:
        chunk_bundles = bundles.filter(bundles["chunk"].to_numpy() == chunk_id)
        slots = np.frombuffer(
            b"".join(chunk_bundles["slots"].to_pylist()), np.uint32
        ).tolist()
        totals = np.frombuffer(
            b"".join(chunk_bundles["totals"].to_pylist()), np.int64
        ).tolist()
        assert slots == list(range(40))
        assert totals == [(chunk_id << ngram_chunks.SLOT_BITS) + slot for slot in slots]


def make_chunk(texts):
    columns = ngram_chunks.make_chunk(pa.array(range(len(texts))), pa.array(texts))
    row = {
        name: value for name, (value,) in zip(ngram_chunks.CHUNK_SCHEMA.names, columns)
    }
    return row | {"chunk": 0, "is_scored": True, "is_counted": True}


def explode_all_shards(chunk, order):
    return [ngram_chunks.explode_ngrams(chunk, order, shard, 3) for shard in range(3)]


@pytest.mark.parametrize(
    ("order", "known", "expected"),
    [(1, {}, 0), (2, {}, 499), (3, {"shorter": None}, 0)],
)
def test_explode_does_not_sort_unigrams_or_pruned_ngrams(
    monkeypatch, order, known, expected
):
    original_sort = ngram_chunks.positions_by_key
    sort_sizes = []

    def record_size_and_sort(keys, positions):
        sort_sizes.append(len(positions))
        return original_sort(keys, positions)

    monkeypatch.setattr(ngram_chunks, "positions_by_key", record_size_and_sort)

    explode_all_shards(
        make_chunk([" ".join(f"w{i % 70}" for i in range(500))]) | known, order
    )

    assert sum(sort_sizes) == expected


def test_trigrams_with_shared_bigrams_are_exploded_with_full_counts():
    words = [
        f"w{word_id}" for word_id in np.random.default_rng(1).integers(30, size=20_000)
    ]
    chunk = make_chunk([" ".join(words)])
    bigram_totals = []
    shared_bigrams = set()
    for bigrams in explode_all_shards(chunk, 2):
        positions = bigrams["place"].to_pylist()[::2]
        shared_bigrams.update(tuple(words[end - 1 : end + 1]) for end in positions)
        bundles = ngram_chunks.bundle_totals(
            [pa.record_batch({"place": positions, "total": positions})]
        )
        bigram_totals += ngram_chunks.gather_totals(
            pa.Table.from_batches(bundles)
        ).to_pylist()

    rows = pa.Table.from_batches(
        explode_all_shards(chunk | {"shorter": bigram_totals}, 3)
    ).to_pylist()

    actual = {
        tuple(words[row["place"] - 2 : row["place"] + 1]): row["count"] for row in rows
    }
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    required = {
        trigram
        for trigram in trigram_counts
        if {trigram[:2], trigram[1:]} <= shared_bigrams
    }
    assert actual.items() <= trigram_counts.items()
    assert required <= actual.keys() and len(rows) == len(actual) < 1.1 * len(required)


def test_reference_corpus_scores_match_brute_force_across_chunks_and_passes(spark):
    texts = [
        f"{generate_text(seed % 7, 9)} {generate_text(seed % 50, seed % 40)}"
        for seed in range(150)
    ]
    corpus_counts = sum(
        (count_reference_ngrams(text, 3) for text in texts[:40]), Counter()
    )
    corpus = documents(spark, enumerate(texts[:40]))
    docs = documents(spark, enumerate(texts))

    scored = score_documents(docs, corpus, chunk_bytes=2000)

    expected = [brute_force_score(text, corpus_counts, 3) for text in texts]
    assert dict(collect_tuples(scored, "doc_id", "log10_score")) == pytest.approx(
        dict(enumerate(expected))
    )
