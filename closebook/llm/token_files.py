"""Binary token files that use Elias-Fano encoded document boundaries instead of offset tables.

A corpus is a directory of shards and a Parquet `manifest` that lists them in order. A shard holds:

- the concatenated token ids of its documents, as little-endian unsigned integers of the smallest
  width that fits the vocabulary, starting at byte 0 so that they can be memory-mapped;
- the document boundaries in that array, Elias-Fano encoded;
- the document ids as deltas from the first id, Elias-Fano encoded;
- a fixed-size footer, laid out as `_FOOTER_FORMAT`.

Shards are written and read with pyarrow's file systems, so the directory may be on a shared mount,
HDFS or an object store.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebook.llm.documents import select_id_and_text
from closebook.llm.elias_fano import EliasFano
from closebook.llm.lexicon import PIECE_BATCH_BYTES
from closebook.llm.ragged import Ragged
from closebook.llm.tasks import broadcast, byte_slices, even_slices, record_batch
from closebook.llm.vocabularies import load_vocabulary
from closebook.operators.ordering import with_running_total
from closebook.sources.scratch import materialize

_MAGIC = b"CBTOKEN1"
# Bytes per token id, boundary index size, document id index size, first document id, magic bytes.
_FOOTER_FORMAT = "<BIIq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_SHARD_DOCUMENTS = 2**18
_READ_TOKENS = 2**21
_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "serial": pa.int32(),
        "file": pa.string(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
        "boundary_bytes": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    vocabulary: str,
    end_id: int,
    shard_tokens: int = 2**28,
) -> DataFrame:
    """Write each document's token ids followed by `end_id`, in ascending `doc_id` order.

    Returns the manifest, with one row per shard: `file`, `n_documents`, `n_tokens`,
    `boundary_bytes` and `start`, its token offset in the corpus. A shard is closed after the batch
    that reaches `shard_tokens`. `corpus_dir` must not already contain a corpus.

    Each task attempt writes its own files. The manifest is written last and lists only files from
    successful attempts, so a lost executor leaves at worst an orphaned file that is never read.

    A null or empty text is written as just `end_id`, and no document spans two shards. Null ids
    sort first. Duplicate rows are all written, with ties ordered by text hash. Other columns are
    ignored, and empty input produces an empty manifest.
    """
    uri = _resolve_uri(docs.sparkSession, corpus_dir)
    fs, path = FileSystem.from_uri(uri)
    if fs.get_file_info(f"{path}/manifest").type != FileType.NotFound:
        raise FileExistsError(f"{corpus_dir} already holds a corpus")
    broadcast_vocab = broadcast(docs.sparkSession, load_vocabulary(vocabulary))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (
                batch[rows],
                broadcast_vocab.value.encode_documents(batch["text"][rows], end_id),
            )
            for batch in batches
            for rows in byte_slices(batch["text"], min(PIECE_BATCH_BYTES, shard_tokens))
        )
        for shard_index, (batch, tokens) in enumerate(encoded):
            partition_id = batch["part"][0].as_py()
            filename = f"{partition_id:06}-{shard_index:05}-{uuid4().hex}.tokens"
            stats = _write_shard(
                uri, filename, chain([(batch, tokens)], encoded), shard_tokens
            )
            yield record_batch(
                _SHARD_SCHEMA,
                [[value] for value in (partition_id, shard_index, filename, *stats)],
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    shards = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(write_shards, from_arrow_schema(_SHARD_SCHEMA))
    )
    shards = materialize(shards, "token-shards")
    manifest = with_running_total(shards, [], ["part", "serial"], "n_tokens").select(
        *_SHARD_SCHEMA.names[2:],
        (F.col("running_total") - F.col("n_tokens")).alias("start"),
    )
    manifest.write.parquet(f"{corpus_dir}/manifest")
    return docs.sparkSession.read.parquet(f"{corpus_dir}/manifest")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    uri = _resolve_uri(spark, corpus_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                shard = TokenShard(file)
                for rows in even_slices(shard.boundaries(0, len(shard)), _READ_TOKENS):
                    tokens = shard.documents(rows.start, rows.stop)
                    starts = (
                        shard.boundaries(rows.start, rows.stop)[:-1] + entry["start"]
                    )
                    payload = Ragged(
                        tokens.values.astype("<u4"), tokens.offsets
                    ).to_binary()
                    doc_ids = shard.doc_ids(rows.start, rows.stop)
                    yield record_batch(
                        _DOCUMENT_SCHEMA, [doc_ids, starts, tokens.lengths, payload]
                    )

    manifest = spark.read.parquet(f"{corpus_dir}/manifest").select("file", "start")
    partitioned_by_shard = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    return partitioned_by_shard.mapInArrow(
        read_shards, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


class TokenShard:
    """Random-access reader for the documents in an open shard, indexed by position."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - _FOOTER_BYTES
        footer = (
            file.read_at(_FOOTER_BYTES, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        fields = struct.unpack(_FOOTER_FORMAT, footer)
        self._id_bytes, boundary_bytes, doc_id_bytes, self._first_name, _ = fields
        index = file.read_at(
            boundary_bytes + doc_id_bytes, footer_offset - doc_id_bytes - boundary_bytes
        )
        self._file = file
        self._boundaries = EliasFano.from_bytes(index[:boundary_bytes])
        self._names = EliasFano.from_bytes(index[boundary_bytes:])

    def __len__(self) -> int:
        return self._boundaries.size - 1

    def boundaries(self, start: int, stop: int) -> np.ndarray:
        """Return the token offsets of documents `[start, stop)`, plus the final end offset."""
        return self._boundaries.select(start, stop + 1).astype(np.int64)

    def documents(self, start: int, stop: int) -> Ragged:
        """Fetch the token ids of documents `[start, stop)` in a single read."""
        boundaries = self.boundaries(start, stop)
        start_byte, end_byte = (boundaries[[0, -1]] * self._id_bytes).tolist()
        tokens = np.frombuffer(
            self._file.read_at(end_byte - start_byte, start_byte), f"<u{self._id_bytes}"
        )
        return Ragged(tokens, boundaries - boundaries[0])

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the `doc_id` values of documents `[start, stop)`."""
        n_null_ids = len(self) - self._names.size
        deltas = self._names.select(
            max(start - n_null_ids, 0), max(stop - n_null_ids, 0)
        )
        doc_ids = pa.array(deltas.view(np.int64) + self._first_name)
        return pa.concat_arrays(
            [pa.nulls(stop - start - len(doc_ids), pa.int64()), doc_ids]
        )


def _resolve_uri(spark: SparkSession, directory: str) -> str:
    """Resolve `directory` to a URI as Spark does. pyarrow treats bare paths as executor-local."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().toASCIIString()


def _write_shard(
    uri: str,
    filename: str,
    encoded: Iterable[tuple[pa.RecordBatch, Ragged]],
    shard_tokens: int,
) -> tuple[int, int, int]:
    """Write batches until the shard is full. Return document, token and boundary byte counts."""
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path)
    boundaries = [[0]]
    doc_ids = []
    n_documents = 0
    n_tokens = 0
    with fs.open_output_stream(f"{path}/{filename}") as file:
        for batch, tokens in encoded:
            file.write(tokens.values.astype(f"<u{tokens.values.itemsize}").tobytes())
            boundaries.append(tokens.offsets[1:] + n_tokens)
            doc_ids.append(np.array(batch["doc_id"].drop_null()))
            n_documents, n_tokens = n_documents + len(tokens), n_tokens + len(
                tokens.values
            )
            if n_tokens >= shard_tokens or n_documents >= _SHARD_DOCUMENTS:
                break
        doc_ids = np.concatenate(doc_ids)
        first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
        index = [
            EliasFano.encode(np.concatenate(boundaries)).to_bytes(),
            EliasFano.encode((doc_ids - first_doc_id).view(np.uint64)).to_bytes(),
        ]
        footer = struct.pack(
            _FOOTER_FORMAT,
            tokens.values.itemsize,
            *map(len, index),
            first_doc_id,
            _MAGIC,
        )
        file.write(b"".join([*index, footer]))
    return n_documents, n_tokens, len(index[0])
