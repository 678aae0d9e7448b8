"""Public tokenizer vocabularies: Hugging Face `.json` files and SentencePiece `.model` files.

Token ids match what the underlying library returns for the full text, without added special
tokens, truncation or padding.
"""

import os
import re
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from closebook.llm.lexicon import PUNCTUATION, PIECE_BATCH_BYTES, Lexicon
from closebook.llm.ragged import Ragged

_PIECES_PER_CALL = 512
_PROBE_TEXT = (
    " One of the  words, it's 12 345\n\n in a\ttext;\r\n naïve  日本語 \nends. "
)


class Vocabulary(ABC):
    """A tokenizer serialized as raw model bytes, so executors don't need the model file."""

    def __init__(self, model_bytes: bytes, batch_bytes: int) -> None:
        self._model = model_bytes
        self._batch_bytes = batch_bytes

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        return self._lexicon.encode(self._prepared(texts))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return self._lexicon.count(self._prepared(texts))

    def encode_documents(self, texts: pa.Array, eos_id: int) -> Ragged:
        """Return the token ids of each text with `eos_id` appended."""
        ids = self.encode(texts)
        values = ids.values.astype(
            np.min_scalar_type(max(self.size - 1, eos_id)), copy=False
        )
        return Ragged.of_lengths(
            np.insert(values, ids.offsets[1:], eos_id), ids.lengths + 1
        )

    @property
    @abstractmethod
    def size(self) -> int:
        """The number of tokens in the vocabulary."""

    @property
    @abstractmethod
    def is_fallback(self) -> np.ndarray:
        """Boolean mask of byte-fallback ids, which encode out-of-vocabulary characters."""

    @abstractmethod
    def encode_whole(self, text: str) -> list[int]:
        """Encode one full text directly with the underlying library."""

    @abstractmethod
    def _tokens(self) -> list[str]: ...

    @abstractmethod
    def _encode_pieces(self, pieces: list[str]) -> Ragged: ...

    def _prepared(self, texts: pa.Array) -> pa.Array:
        return texts

    @cached_property
    def _id_type(self) -> np.dtype:
        return np.min_scalar_type(self.size - 1)

    @cached_property
    def _lexicon(self) -> Lexicon:
        chars_after_letters = set(
            re.findall("(?<=[A-Za-z])[^A-Za-z]", " ".join(self._tokens()))
        )
        split_chars = "".join(
            char for char in PUNCTUATION if char not in chars_after_letters
        )
        return Lexicon(
            self._encode_pieces, self._id_type, self._batch_bytes, split_chars
        )


def load_vocabulary(path: str, batch_bytes: int = PIECE_BATCH_BYTES) -> Vocabulary:
    """Load a vocabulary file, resolving relative paths against TOKENIZER_DIR.

    Raises ValueError if splitting a probe text on whitespace changes its token ids.
    """
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    encoder_classes = {".json": _HuggingFaceEncoder, ".model": _SentencePieceEncoder}
    if file.suffix not in encoder_classes:
        raise ValueError(f"{file.name} is neither a .json nor a .model vocabulary")
    encoder_cls = encoder_classes[file.suffix]
    model_bytes = file.read_bytes()
    vocab = encoder_cls(model_bytes, batch_bytes)
    if vocab.encode(pa.array([_PROBE_TEXT])).values.tolist() != vocab.encode_whole(
        _PROBE_TEXT
    ):
        raise ValueError(
            f"texts cannot be cut at spaces and line feeds for {file.name}"
        )
    return encoder_cls(model_bytes, batch_bytes)


class _HuggingFaceEncoder(Vocabulary):
    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def size(self) -> int:
        return self._tokenizer.get_vocab_size()

    @cached_property
    def is_fallback(self) -> np.ndarray:
        decode = decoders.ByteLevel().decode
        return np.array(["\ufffd" in decode([token]) for token in self._tokens()])

    def encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _tokens(self) -> list[str]:
        return [
            self._tokenizer.id_to_token(token_id) or "" for token_id in range(self.size)
        ]

    def _encode_pieces(self, pieces: list[str]) -> Ragged:
        ids, lengths = [], []
        for batch in batched(pieces, _PIECES_PER_CALL):
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, self._id_type))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        return Ragged.of_lengths(np.concatenate(ids), np.concatenate(lengths))


class _SentencePieceEncoder(Vocabulary):
    """A SentencePiece tokenizer that adds the dummy prefix space to full texts only.

    The library prepends a space to every input. To avoid one per piece, texts are prefixed here,
    and each piece is encoded with a leading newline whose tokens are then stripped.
    """

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def size(self) -> int:
        return self._processor.vocab_size()

    @cached_property
    def is_fallback(self) -> np.ndarray:
        # Exclude newlines and tabs: they are byte tokens too, but don't indicate text quality.
        whitespace_ids = {
            self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in b"\t\n\r"
        }
        is_byte = self._processor.is_byte
        return np.array(
            [is_byte(i) and i not in whitespace_ids for i in range(self.size)]
        )

    def encode_whole(self, text: str) -> list[int]:
        return self._processor.encode(text)

    def _tokens(self) -> list[str]:
        return list(map(self._processor.id_to_piece, range(self.size)))

    def _prepared(self, texts: pa.Array) -> pa.Array:
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )

    def _encode_pieces(self, pieces: list[str]) -> Ragged:
        prefix_len = len(self._processor.encode("\n"))
        prefixed_ids = self._processor.encode(
            ["\n" + piece for piece in pieces], num_threads=1
        )
        ids = Ragged.of_lists(prefixed_ids, self._id_type)
        return ids.spans(ids.offsets[:-1] + prefix_len, ids.lengths - prefix_len)
