import json
import os
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.lexicon import PUNCTUATION, Lexicon, balanced_batches
from closebook.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY, WORD_VOCABULARY
from closebook.llm.ragged import Ragged
from closebook.llm.token_counts import with_token_counts
from closebook.llm.vocabularies import load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_multiset, get_physical_plan

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u200b\u0301\x00▁Σİ日🏗'sSt1<|>-_"
]
FRAGMENTS += [*PUNCTUATION, " ", " ", "\n", "the", "The", "'ll", "..."]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "</s>"]
load_small_batch_vocabulary = cache(lambda name: load_vocabulary(name, batch_bytes=16))


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY, PIECE_VOCABULARY])
@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=5)
)
def test_splitting_texts_preserves_token_ids(name, texts):
    vocabulary = load_small_batch_vocabulary(name)
    column = pa.array(["skipped", *texts])[1:]
    expected = [vocabulary.encode_whole(text) for text in texts]

    ids = vocabulary.encode(column)

    assert [ids[row].tolist() for row in range(len(texts))] == expected
    assert vocabulary.count(column).tolist() == list(map(len, expected))


def test_batch_sizes_are_balanced_for_skewed_text_lengths():
    texts = Ragged.of_binary(
        pa.array([*["a"] * 3000, generate_text(1, 20_000), "", generate_text(2, 50)])
    )

    spans = [
        (offsets[0], offsets[-1])
        for offsets in balanced_batches(texts, 5000, PUNCTUATION)
    ]

    sizes = [end - start for start, end in spans]
    assert (
        sum(sizes) == len(texts.values)
        and max(sizes) < 5020
        and max(sizes) - min(sizes) < 40
    )


def test_lexicon_cache_eviction_preserves_token_ids():
    cache_misses = []

    def encode_pieces(pieces):
        cache_misses.extend(pieces)
        return Ragged.of_lists([piece.encode() for piece in pieces], np.uint8)

    text = generate_text(3, 5000)
    encoded = Lexicon(
        encode_pieces, np.uint8, batch_bytes=500, remembered_bytes=600
    ).encode(pa.array([text]))

    assert encoded.values.tobytes().decode() == text
    assert len(set(cache_misses)) < len(cache_misses) < 4000


def test_rejects_tokenizer_when_splitting_would_change_token_ids(tmp_path):
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))

    with pytest.raises(ValueError, match="cannot be cut"):
        load_vocabulary(str(tmp_path / "other.json"))


def test_counts_all_tokens_in_edge_case_rows_without_extra_shuffle(spark):
    docs = make_edge_case_documents(spark)
    encode = load_vocabulary(BYTE_VOCABULARY).encode_whole

    counts_df = with_token_counts(docs, BYTE_VOCABULARY, batch_bytes=50_000)

    assert counts_df.columns == [*docs.columns, "n_bytes"]
    assert collect_multiset(counts_df, "doc_id", "n_bytes", "n_tokens") == Counter(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )
    empty_df = with_token_counts(documents(spark, []), BYTE_VOCABULARY)
    assert empty_df.isEmpty() and get_physical_plan(counts_df).count("Exchange") == 1


def test_invalid_utf8_counts_as_replacement_character(spark):
    malformed_df = spark.sql("SELECT CAST(x'61ff' AS STRING) AS text")
    expected = len(load_vocabulary(BYTE_VOCABULARY).encode_whole("a\ufffd"))

    assert collect_multiset(
        with_token_counts(malformed_df, BYTE_VOCABULARY), "n_tokens"
    ) == {(expected,): 1}
