"""Helpers for Spark's Python tasks: evenly sized Arrow batches and model broadcasting."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebook.llm.documents import select_id_and_text
from closebook.llm.ragged import Ragged

BATCH_BYTES = 2**20
_TASKS_PER_CORE = 64
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def even_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Split rows, given by their offsets, into slices that span at most `size` plus one row."""
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // size + 1, endpoint=False
    )
    boundaries = np.union1d(
        np.searchsorted(offsets, target_offsets), [len(offsets) - 1]
    )
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def byte_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Batch whole texts by byte size. This bounds task memory, as Spark batches by row count."""
    return even_slices(Ragged.of_binary(texts).offsets, batch_bytes)


def record_batch(schema: pa.Schema, columns: Sequence) -> pa.RecordBatch:
    """Build a record batch, casting `columns` to the exact types declared to Spark in `schema`."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def make_text_udf(
    batch_fn: Callable[[pa.Array], Sequence],
    schema: pa.Schema,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `batch_fn` to text batches and returns a `schema` struct."""

    def process_batches(texts: pa.Array) -> pa.Array:
        results = (batch_fn(texts[rows]) for rows in byte_slices(texts, batch_bytes))
        return pa.concat_arrays(
            [record_batch(schema, cols).to_struct_array() for cols in results]
        )

    return F.arrow_udf(process_batches, from_arrow_schema(schema))


def map_documents(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array, pa.Array], Sequence],
    schema: pa.Schema,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to each batch of ids and texts, returning its columns as a DataFrame."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in byte_slices(batch["text"], batch_bytes):
                yield record_batch(
                    schema, batch_fn(batch["doc_id"][rows], batch["text"][rows])
                )

    return select_id_and_text(docs).mapInArrow(
        process_batches, from_arrow_schema(schema)
    )


def repartition_groups_round_robin(
    rows: DataFrame, number: str, n_groups: int
) -> DataFrame:
    """Assign groups to partitions round-robin by the zero-based group index in column `number`.

    Hash partitioning would give some tasks many groups and others none. The group count scales with
    the corpus, but the partition count is capped by cluster size, since a shuffle cannot have
    millions of partitions.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_partitions = max(
        shuffle_partitions, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return rows.repartitionById(min(n_groups, max_partitions), number)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each job ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the Python workers, which cache it across tasks."""
    return spark.sparkContext.broadcast(_ByValuePickleWrapper(model))


class _ByValuePickleWrapper:
    """Unpickles as the wrapped model. A plain broadcast pickles its class only by reference."""

    def __init__(self, model: object) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
