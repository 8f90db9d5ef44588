"""Shared Spark helpers for the corpus operators: readers, per-document Arrow UDFs and materialized steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import iter_batch_slices, lengths_to_offsets, segment_sums
from tallyhouse.session import session_settings
from tallyhouse.sources import filesystem
from tallyhouse.sources.scratch import ScratchSpace

# A task processes about this much text at a time, since its intermediate arrays are many times the size of the text.
CHUNK_BYTES = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Below this size a table is often one Parquet row group, which would be processed by a single task.
_SMALL_TABLE_BYTES = 32 * 2**20

type Columns = Mapping[str, np.ndarray | pa.Array]


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is small and has fewer files than there are cores."""
    docs = read_table(spark, corpus_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(docs.inputFiles()) < parallelism
        and filesystem.size(spark, f"{corpus_dir}/documents.parquet")
        < _SMALL_TABLE_BYTES
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs


def held_out() -> Column:
    """Return whether a document is in the 20% holdout split excluded from training. Null if `doc_id` is null."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few chunks, unless the session already sets a limit.

    Each batch is buffered several times off-heap, so Spark's default of 64 MB costs hundreds of MB per executor.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4_000_000)


def add_columns_with_arrow(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` with an Arrow UDF, replacing any with the same names. Does not shuffle.

    `func` receives the inputs as Arrow arrays, in chunks holding about `chunk_bytes` of the first input, which must
    be a non-null string or array of strings. Other columns are not sent to Python.
    """
    limit_arrow_batches(df.sparkSession)
    fields = StructType.fromDDL(schema)
    result_type = to_arrow_type(fields)

    def process_chunk(*arrays: pa.Array) -> pa.Array:
        columns = func(*arrays)
        return pa.StructArray.from_arrays(
            [columns[name] for name in fields.names], fields.names
        ).cast(result_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        chunks = iter_batch_slices(_byte_sizes(arrays[0]) + 1, chunk_bytes)
        results = [
            process_chunk(*(array[chunk] for array in arrays)) for chunk in chunks
        ]
        return pa.chunked_array(results, result_type).combine_chunks()

    # Unlike a projection, a generator is not inlined into downstream filters, so the UDF is evaluated only once.
    return df.drop(*fields.names).select(
        "*", F.inline(F.array(F.arrow_udf(process_batch, fields)(*inputs)))
    )


def _byte_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return segment_sums(
            _byte_sizes(values.flatten()),
            lengths_to_offsets(values.value_lengths().to_numpy()),
        )
    return pc.binary_length(values).to_numpy()


def iter_text_chunks(
    stream: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in chunks holding about `chunk_bytes` of `text`, which must not be null."""
    for batch in stream:
        for chunk in iter_batch_slices(_byte_sizes(batch["text"]) + 1, chunk_bytes):
            yield batch[chunk]


@contextmanager
def stored_steps(spark: SparkSession, label: str) -> Iterator[ScratchSpace]:
    """Provide scratch space for a multi-step job. Spark cleans up a step's shuffle files once it is materialized."""
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with (
        session_settings(spark, shuffle_cleanup_conf),
        ScratchSpace(spark, label) as scratch,
    ):
        yield scratch
