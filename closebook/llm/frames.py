"""Texts stored as independent zstandard frames, splittable without full decompression.

Each text has two seek tables alongside its frames: the cumulative counts of units and code points
completed by the end of each frame. A unit is a word with its leading whitespace, or a text's
trailing whitespace. Splitting after a unit only decompresses the frame in which that unit ends.
Frames concatenated in any order form a valid zstandard stream.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.llm.documents import sanitize_text
from closebook.llm.ragged import Ragged
from closebook.llm.tasks import make_text_udf
from closebook.llm.words import is_word_byte

FRAME_BYTES = 2**14
FRAMED_SCHEMA = pa.schema(
    {
        "frames": pa.list_(pa.binary()),
        "unit_ends": pa.list_(pa.int64()),
        "char_ends": pa.list_(pa.int64()),
    }
)
_MAX_UTF8_CHAR_BYTES = 4


def encode_frames(
    text: Column | str = "text", frame_bytes: int = FRAME_BYTES
) -> Column:
    """Encode text as a struct of `frames` and the cumulative counts `unit_ends` and `char_ends`.

    Each frame holds about `frame_bytes` of text, aligned to code point boundaries; a unit may span
    several frames. Null or empty text has no frames.
    """
    if frame_bytes < _MAX_UTF8_CHAR_BYTES:
        raise ValueError(f"a frame must hold at least {_MAX_UTF8_CHAR_BYTES} bytes")
    return make_text_udf(lambda texts: frame_texts(texts, frame_bytes), FRAMED_SCHEMA)(
        sanitize_text(text)
    )


def decode_frames(frames: Column | str) -> Column:
    """Decompress an array of frames into text."""

    def decode_batch(rows: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _decompress_rows(rows)), pa.string(), size=len(rows)
        )

    return F.arrow_udf(decode_batch, "string")(frames)


def streamed_sha256(frames: Column | str) -> Column:
    """Compute the SHA-256 hex digest of framed text, decompressing one frame at a time."""

    def hash_stream(stream: Iterable[bytes]) -> str:
        hasher = sha256()
        for chunk in stream:
            hasher.update(chunk)
        return hasher.hexdigest()

    def hash_batch(rows: pa.Array) -> pa.Array:
        return pa.array(
            map(hash_stream, _decompress_rows(rows)), pa.string(), size=len(rows)
        )

    return F.arrow_udf(hash_batch, "string")(frames)


def frame_texts(texts: pa.Array, frame_bytes: int) -> list[pa.Array]:
    """Encode a batch of texts into the columns of FRAMED_SCHEMA."""
    text_bytes = Ragged.of_binary(texts)
    frame_counts = -(-text_bytes.lengths // frame_bytes)
    by_text = Ragged.of_lengths(
        np.repeat(text_bytes.offsets[:-1], frame_counts), frame_counts
    )
    frame_starts = by_text.values + by_text.places() * frame_bytes
    for _ in range(_MAX_UTF8_CHAR_BYTES - 1):
        frame_starts -= _is_continuation_byte(text_bytes.values[frame_starts])
    bounds = np.append(frame_starts, len(text_bytes.values))

    def count_through_frame(ends: np.ndarray) -> np.ndarray:
        base, total = (
            np.searchsorted(ends, pos, "right") for pos in (by_text.values, bounds[1:])
        )
        return total - base

    is_unit_end = _is_unit_boundary(text_bytes.values)
    is_unit_end[text_bytes.offsets] = True
    n_continuation = count_through_frame(
        np.flatnonzero(_is_continuation_byte(text_bytes.values)) + 1
    )
    compress = zstandard.ZstdCompressor().compress
    columns = (
        [
            compress(text_bytes.values[start:end])
            for start, end in pairwise(bounds.tolist())
        ],
        count_through_frame(np.flatnonzero(is_unit_end)),
        bounds[1:] - by_text.values - n_continuation,
    )
    return [
        pa.ListArray.from_arrays(
            by_text.offsets, pa.array(values, field.type.value_type)
        )
        for values, field in zip(columns, FRAMED_SCHEMA, strict=True)
    ]


@dataclass(frozen=True)
class TextSegment:
    """A span of text as compressed frames, with its length in code points."""

    frames: list[bytes]
    chars: int


class FrameSplitter:
    """Splits framed texts. Instances are reusable across texts but are not thread-safe."""

    def __init__(self) -> None:
        self.compress = zstandard.ZstdCompressor().compress
        self.decompress = zstandard.ZstdDecompressor().decompress

    def split(
        self,
        frames: list[bytes],
        unit_ends: list[int],
        char_ends: list[int],
        split_points: Sequence[int],
    ) -> list[TextSegment]:
        """Split a framed text into segments at `split_points`, given as ascending unit offsets.

        A frame containing a split point is decompressed once. All others pass through unchanged.
        """
        decompressed: dict[int, bytes] = {}
        boundaries = [(0, 0, 0)]
        for unit_offset in split_points:
            if unit_offset == 0:
                boundaries.append(boundaries[0])
                continue
            idx = bisect_left(unit_ends, unit_offset)
            if idx not in decompressed:
                decompressed[idx] = self.decompress(frames[idx])
            prev_units, prev_chars = (
                (unit_ends[idx - 1], char_ends[idx - 1]) if idx else (0, 0)
            )
            ends = np.flatnonzero(
                _is_unit_boundary(np.frombuffer(decompressed[idx], np.uint8))
            )
            offset = int(ends[unit_offset - prev_units - 1])
            boundaries.append(
                (idx, offset, prev_chars + len(decompressed[idx][:offset].decode()))
            )
        boundaries.append((len(frames), 0, char_ends[-1] if frames else 0))

        def slice_frames(
            first: int, start_byte: int, last: int, end_byte: int
        ) -> Iterator[bytes]:
            for idx in range(first, last + (end_byte > 0)):
                span = slice(
                    start_byte if idx == first else 0, end_byte if idx == last else None
                )
                if idx not in decompressed:
                    yield frames[idx]
                elif content := decompressed[idx][span]:
                    yield self.compress(content)

        return [
            TextSegment(
                list(slice_frames(first, start_byte, last, end_byte)), end - start
            )
            for (first, start_byte, start), (last, end_byte, end) in pairwise(
                boundaries
            )
        ]


def _is_unit_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to len(data), true at word ends and at the end of the data."""
    in_word = is_word_byte(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[:-1] & ~in_word[1:]
    is_boundary[-1] = True
    return is_boundary


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def _decompress_rows(rows: pa.Array) -> Iterator[Iterator[bytes]]:
    decompress = zstandard.ZstdDecompressor().decompress
    return (map(decompress, frames.as_py() or []) for frames in rows)
