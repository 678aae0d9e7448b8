import random
from collections import Counter
from itertools import combinations

import pytest

from closebook.llm import tasks
from closebook.llm.packing import (
    PackingLayout,
    assemble_sequences,
    pack_documents,
    pack_pools,
)
from closebook.llm.queries import WORD_VOCABULARY
from closebook.llm.vocabularies import load_vocabulary
from closebook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    unpack_token_ids,
)
from tests.support import collect_multiset, collect_tuples

EOS_TOKEN_ID = 2
SMALL_LAYOUT = PackingLayout(tiers=(32, 128, 512), ranks=2, pool_bytes=150_000)
ROWS = [
    (n, generate_text(n, int(random.Random(n).lognormvariate(3, 1.3))))
    for n in range(1200)
]


@pytest.fixture(scope="module")
def packed(spark):
    pieces = pack_documents(
        documents(spark, ROWS), WORD_VOCABULARY, EOS_TOKEN_ID, SMALL_LAYOUT
    )
    return materialize(pieces, "pieces")


def assert_contiguous(pieces):
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == list(sequence.length.cumsum() - sequence.length)
        assert sequence.length.sum() <= sequence.tier.iloc[0]


def test_pieces_preserve_document_token_ids_in_order(packed):
    pieces = packed.toPandas()
    encode = load_vocabulary(WORD_VOCABULARY).encode_whole
    by_document = pieces.sort_values("start").groupby("doc_id")

    for (doc_id, text), (actual_id, group) in zip(ROWS, by_document, strict=True):
        assert (actual_id, unpack_token_ids(b"".join(group.ids))) == (
            doc_id,
            [*encode(text), EOS_TOKEN_ID],
        )
        assert list(group.start) == list(group.length.cumsum() - group.length)
        assert set(group.doc_tokens) == {group.length.sum()}
    assert_contiguous(pieces)


def test_uses_all_tiers_and_pads_at_most_one_sequence_per_pool(packed):
    pieces = packed.toPandas()
    sequences = (
        pieces.groupby(["sequence_id", "tier"]).length.agg(["sum", "min"]).reset_index()
    )
    n_pools = (sequences.sequence_id // 2**32).nunique()

    assert set(sequences.tier) == set(SMALL_LAYOUT.tiers) and n_pools > 1
    assert (sequences["sum"] < sequences.tier).sum() <= n_pools
    assert (sequences[sequences.tier == 512]["min"] <= 32).any()


def test_short_document_is_split_only_when_no_other_fits_the_gap(packed):
    pieces = (
        packed.toPandas().query("doc_tokens <= 512").eval("pool = sequence_id // 2**32")
    )
    unsplit = pieces[pieces.length == pieces.doc_tokens]

    for piece in pieces[pieces.start + pieces.length < pieces.doc_tokens].itertuples():
        pending = unsplit[(unsplit.pool == piece.pool) & (unsplit.tier < piece.tier)]
        assert (
            piece.offset + piece.length == piece.tier
            and (pending.length > piece.length).all()
        )


def test_steps_balance_tokens_and_attention_cost_across_ranks(packed):
    pieces = packed.toPandas().assign(cost=lambda pdf: pdf.length**2)
    loads = (
        pieces.groupby(["step_id", "rank"])[["length", "cost"]]
        .sum()
        .unstack(fill_value=0)
    )
    full_steps = loads[(loads["length"] == 512).all(axis=1)]

    assert (
        len(loads) - len(full_steps)
        <= len(SMALL_LAYOUT.tiers) * (pieces.step_id // 2**32).nunique()
    )
    assert (
        full_steps["cost"].min(axis=1).sum()
        > 0.97 * full_steps["cost"].max(axis=1).sum()
    )
    assert pieces.groupby("step_id").tier.nunique().max() == 1


def test_at_most_one_partial_step_per_tier_regardless_of_pool_count(spark):
    layout = PackingLayout(SMALL_LAYOUT.tiers, ranks=3, pool_bytes=20_000)

    pieces = pack_documents(
        documents(spark, ROWS), WORD_VOCABULARY, EOS_TOKEN_ID, layout
    ).toPandas()

    assert (pieces.sequence_id // 2**32).nunique() > 20
    for tier, group in pieces.groupby("tier"):
        loads = (
            group.groupby(["step_id", "rank"])
            .sequence_id.nunique()
            .unstack(fill_value=0)
        )
        assert loads.values.sum() == group.sequence_id.nunique()
        assert (loads != 512 // tier).any(axis=1).sum() <= 1


def reference_pack(lengths, tiers):
    """Fill each gap by brute-force search and return a Counter of (tier, *piece lengths)."""
    pending = [
        min(tiers[-1], size - start)
        for size in lengths
        for start in range(0, size, tiers[-1])
    ]
    sequences = []
    while pending:
        tier = gap = min(tier for tier in tiers if tier >= max(pending))
        pieces = []
        while gap and pending:
            candidates = [size for size in pending if size <= gap]
            exact_fits = [
                max(pair)
                for pair in combinations([0, *candidates], 2)
                if sum(pair) == gap
            ]
            chosen = max((exact_fits if pieces else []) or candidates or [min(pending)])
            pending.remove(chosen)
            pending += [chosen - gap] * (chosen > gap)
            pieces.append(min(chosen, gap))
            gap -= pieces[-1]
        sequences.append((tier, *pieces))
    return Counter(sequences)


def test_pool_packing_matches_reference_implementation(spark):
    rows = ROWS[:300]
    encode = load_vocabulary(WORD_VOCABULARY).encode_whole

    pieces = pack_pools(
        documents(spark, rows),
        WORD_VOCABULARY,
        EOS_TOKEN_ID,
        PackingLayout(SMALL_LAYOUT.tiers),
    )

    by_sequence = (
        pieces.toPandas().sort_values("offset").groupby(["sequence_id", "tier"])
    )
    actual = Counter((tier, *group.length) for (_, tier), group in by_sequence)
    assert actual == reference_pack(
        [len(encode(text)) + 1 for _, text in rows], SMALL_LAYOUT.tiers
    )


def test_gap_is_filled_from_shorter_tier_before_splitting(spark):
    docs = documents(spark, [(size, "a " * (size - 1)) for size in (11, 6, 5, 4)])

    pieces = pack_documents(
        docs, WORD_VOCABULARY, EOS_TOKEN_ID, PackingLayout(tiers=(4, 8))
    )

    assert sorted(
        collect_tuples(
            pieces, "sequence_id", "tier", "offset", "doc_id", "start", "length"
        )
    ) == [
        (0, 8, 0, 11, 0, 8),
        (1, 8, 0, 6, 0, 6),
        (1, 8, 6, 11, 8, 2),
        (2, 8, 0, 5, 0, 5),
        (2, 8, 5, 11, 10, 1),
        (2, 8, 6, 4, 0, 2),
        (3, 4, 0, 4, 2, 2),
    ]


def test_packing_is_independent_of_row_order(spark, packed):
    shuffled = documents(spark, reversed(ROWS)).repartition(5)
    assert collect_multiset(
        pack_documents(shuffled, WORD_VOCABULARY, EOS_TOKEN_ID, SMALL_LAYOUT)
    ) == collect_multiset(packed)


def test_duplicate_rows_are_evenly_distributed_with_more_pools_than_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(tasks, "_TASKS_PER_CORE", 0)
    docs = documents(spark, [(None, "the same")] * 1000 + ROWS[:50])

    pieces = pack_documents(
        docs, WORD_VOCABULARY, EOS_TOKEN_ID, PackingLayout(pool_bytes=10_000)
    )

    duplicates = pieces.where("doc_id IS NULL AND start = 0").toPandas()
    pool_counts = (duplicates.sequence_id // 2**32).value_counts()
    assert pool_counts.sum() == 1000 and pool_counts.max() - pool_counts.min() == 1
    assert len(pool_counts) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_assemble_sequences_concatenates_and_pads_pieces(packed):
    expected = (
        packed.toPandas().sort_values("offset").groupby("sequence_id").ids.agg(b"".join)
    )

    for sequence in assemble_sequences(packed, pad_id=7).toArrow().to_pylist():
        padding = [7] * (sequence["tier"] - sum(sequence["lengths"]))
        assert (
            unpack_token_ids(sequence["ids"])
            == unpack_token_ids(expected[sequence["sequence_id"]]) + padding
        )


def test_edge_case_rows_keep_all_tokens_and_empty_input_yields_no_pieces(spark):
    encode = load_vocabulary(WORD_VOCABULARY).encode_whole

    pieces = pack_documents(
        make_edge_case_documents(spark), WORD_VOCABULARY, EOS_TOKEN_ID
    ).toArrow()

    actual = Counter(
        (row["doc_id"], token)
        for row in pieces.to_pylist()
        for token in unpack_token_ids(row["ids"])
    )
    assert actual == Counter(
        (doc_id, token)
        for doc_id, text in EDGE_CASE_ROWS
        for token in [*encode(text or ""), EOS_TOKEN_ID]
    )
    assert_contiguous(pieces.to_pandas())
    assert pack_documents(documents(spark, []), WORD_VOCABULARY, EOS_TOKEN_ID).isEmpty()


@pytest.mark.parametrize("tiers", [(), (8, 4), (3, 8), (0, 8)])
def test_tiers_must_be_ascending_divisors_of_largest_tier(tiers):
    with pytest.raises(ValueError):
        PackingLayout(tiers)
