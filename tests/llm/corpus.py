"""Helpers for building small test corpora. All texts are synthetic."""

import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tests.support import make_df

_SYLLABLES = "ta ne ri so mu la ke do ver in on at".split()
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_WEIGHTS = [1 / (rank + 3) for rank in range(len(WORDS))]
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = """row kept start end spans score pool part n_tokens n_words leaks component_id measures
    fingerprint chunk host path rule verdict tokens toxic a.b""".split()


def generate_words(seed, num_words):
    return random.Random(seed).choices(WORDS, _WEIGHTS, k=num_words)


def generate_text(seed, num_words=120):
    return " ".join(generate_words(seed, num_words))


EDGE_CASE_ROWS = [
    (1, generate_text(1)),
    (1, generate_text(1)),
    (2, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c "),
    (5, "one"),
    (6, generate_text(6, 250_000)),
    (7, generate_text(7)),
    (7, generate_text(8)),
    (-(2**63), "Ñandú İ ß 日本語 🏗 \x00 a\u00a0b \u2028 <|endoftext|> e\u0301"),
    (2**63 - 1, "x" * 20_000),
    (None, generate_text(9)),
    (None, None),
]


def documents(spark, rows):
    return make_df(spark, list(rows), "doc_id long, text string")


def make_edge_case_documents(spark, rows=EDGE_CASE_ROWS):
    """Build edge-case documents in several partitions, with null `lang` and conflicting columns."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS} | {
        "lang": F.lit(None).cast("string")
    }
    return documents(spark, rows).withColumns(extra_columns).repartition(3)


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()
