"""Per-document token counts, computed by an Arrow UDF that returns only the lengths."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.documents import sanitize_text
from closebook.llm.lexicon import PIECE_BATCH_BYTES
from closebook.llm.tasks import broadcast
from closebook.llm.vocabularies import load_vocabulary


def with_token_counts(
    docs: DataFrame, vocabulary: str, batch_bytes: int = PIECE_BATCH_BYTES
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` to every row, without a shuffle.

    Each task encodes its texts in equally sized batches of up to `batch_bytes`, regardless of text
    length. Long texts are split across batches only at guaranteed token boundaries, so their counts
    are exact.

    Null or empty texts have a count of 0. Duplicate rows are counted separately, and empty input
    returns an empty DataFrame. Other columns pass through, but existing `n_bytes` and `n_tokens`
    columns are overwritten.
    """
    broadcast_vocab = broadcast(
        docs.sparkSession, load_vocabulary(vocabulary, batch_bytes)
    )

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_vocab.value.count(texts))

    text = sanitize_text()
    return docs.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": count_tokens(text)}
    )
