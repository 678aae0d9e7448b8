"""Fill-in-the-middle (FIM): moves a span of each text to the end so a model learns to infill.

The formats follow Bavarian et al. (2022), where P, S and M are the sentinels:

    psm     P prefix S suffix M middle
    spm     S suffix P prefix M middle
    plain   the unchanged text

A corpus is encoded as frames once and can then be stored and transformed with any number of seeds,
e.g. one per epoch. The transform samples split points from the seek tables, decompresses at most
two frames per text, and reorders the rest while still compressed. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import product
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebook.llm.documents import select_id_and_text
from closebook.llm.frames import (
    FRAME_BYTES,
    FRAMED_SCHEMA,
    FrameSplitter,
    encode_frames,
    decode_frames,
)
from closebook.llm.tasks import record_batch

PLAIN, PSM, SPM = "plain", "psm", "spm"
_FIM_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_units": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "frames": pa.list_(pa.binary()),
    }
)
_BATCH_ROWS = 512


@dataclass(frozen=True)
class Sentinels:
    """Tokens that precede the three segments. They must not overlap, so texts can be restored."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        has_nested = sum(
            left in right for left, right in product(tokens, tokens)
        ) > len(tokens)
        suffixes = [token[start:] for token in tokens for start in range(1, len(token))]
        if has_nested or any(
            token.startswith(s) for token, s in product(tokens, suffixes)
        ):
            raise ValueError("no sentinel may contain another, or end as one begins")


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: `percent` of texts are transformed, and `spm_percent` of those use SPM."""

    seed: int = 42
    percent: int = 50
    spm_percent: int = 80
    sentinels: Sentinels = Sentinels()

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must be from 0 to 100")


def frame_documents(
    docs_df: DataFrame,
    sentinels: Sentinels = Sentinels(),
    frame_bytes: int = FRAME_BYTES,
) -> DataFrame:
    """Encode each document as `doc_id`, `has_sentinel`, `frames`, `unit_ends` and `char_ends`.

    Null text is treated as empty and has no frames; very long text simply uses more frames.
    Duplicate rows and null ids are preserved, other columns are dropped, and empty input returns
    no rows.
    """
    has_sentinel = reduce(
        or_, (F.col("text").contains(token) for token in astuple(sentinels))
    )
    return (
        select_id_and_text(docs_df)
        .select("doc_id", has_sentinel, encode_frames("text", frame_bytes))
        .toDF("doc_id", "has_sentinel", "framed")
        .select("doc_id", "has_sentinel", "framed.*")
    )


def fill_in_middle(
    framed_df: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM to the output of `frame_documents`, which must have used the same sentinels.

    Returns `doc_id`, `n_units`, `form`, `prefix_chars` and `middle_chars` (null if plain), plus the
    result as both ordered `frames` and `text`. The text is only decompressed if it is selected.

    The format and both split points are derived from the seed and id, so task retries and duplicate
    rows produce identical output. Equal split points give an empty middle. A text stays plain if it
    is empty, contains a sentinel, or has a null id. Other columns are dropped, and empty input
    returns no rows.
    """
    sentinels = [token.encode() for token in astuple(config.sentinels)]

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        splitter = FrameSplitter()
        for batch in batches:
            for offset in range(0, len(batch), _BATCH_ROWS):
                yield _transform_batch(
                    batch.slice(offset, _BATCH_ROWS), splitter, sentinels
                )

    draws_df = _with_random_draws(framed_df, config)
    transformed_df = draws_df.mapInArrow(
        transform_partition, from_arrow_schema(_FIM_SCHEMA)
    )
    return transformed_df.withColumn("text", decode_frames("frames"))


def restore_text(
    text: Column | str = "text",
    form: Column | str = "form",
    sentinels: Sentinels = Sentinels(),
) -> Column:
    """Reconstruct the original text from the transformed text and its FIM format."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    context = F.substring_index(text, sentinels.middle, 1)
    middle = F.substring_index(text, sentinels.middle, -1)

    def get_segments(first: str, second: str) -> list[Column]:
        leading = F.substr(F.substring_index(context, second, 1), F.lit(len(first) + 1))
        return [leading, middle, F.substring_index(context, second, -1)]

    return (
        F.when(form == PSM, F.concat(*get_segments(sentinels.prefix, sentinels.suffix)))
        .when(
            form == SPM,
            F.concat(*reversed(get_segments(sentinels.suffix, sentinels.prefix))),
        )
        .otherwise(text)
    )


def _with_random_draws(framed_df: DataFrame, config: InfillingConfig) -> DataFrame:
    """Derive split points and format from four 32-bit words of the SHA-256 of "<seed>:<doc_id>"."""
    digest = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")), 256
    )
    split_draw_a, split_draw_b, fim_draw, spm_draw = (
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    n_units = F.coalesce(F.try_element_at("unit_ends", F.lit(-1)), F.lit(0))
    use_fim = (n_units > 0) & ~F.col("has_sentinel") & (fim_draw % 100 < config.percent)
    form = F.when(
        use_fim, F.when(spm_draw % 100 < config.spm_percent, SPM).otherwise(PSM)
    )
    split_points = F.sort_array(
        F.array(split_draw_a % (n_units + 1), split_draw_b % (n_units + 1))
    )
    return framed_df.select(
        *["doc_id", n_units.alias("n_units"), form.otherwise(PLAIN).alias("form")],
        *[*FRAMED_SCHEMA.names, split_points.alias("cuts")],
    )


def _transform_batch(
    batch: pa.RecordBatch, splitter: FrameSplitter, sentinels: list[bytes]
) -> pa.RecordBatch:
    prefix_token, suffix_token, middle_token = map(splitter.compress, sentinels)
    columns = (
        batch[name].to_pylist() for name in ("form", *FRAMED_SCHEMA.names, "cuts")
    )
    rows = []
    for form, frames, unit_ends, char_ends, split_points in zip(*columns, strict=True):
        if form == PLAIN:
            rows.append((None, None, frames))
            continue
        prefix, middle, suffix = splitter.split(
            frames, unit_ends, char_ends, split_points
        )
        prefix_part = [prefix_token, *prefix.frames]
        suffix_part = [suffix_token, *suffix.frames]
        context = (
            prefix_part + suffix_part if form == PSM else suffix_part + prefix_part
        )
        rows.append(
            (prefix.chars, middle.chars, [*context, middle_token, *middle.frames])
        )
    passthrough_columns = [batch["doc_id"], batch["n_units"], batch["form"]]
    return record_batch(_FIM_SCHEMA, [*passthrough_columns, *zip(*rows, strict=True)])
