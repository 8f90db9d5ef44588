"""Best-fit decreasing packing of tokenized documents into training sequences, so only long documents are split.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    split_sequences,
    build_struct_lists,
    lengths_to_offsets,
    pack_binary,
)
from tallyhouse.llm.corpus import (
    Columns,
    add_columns_with_arrow,
    read_documents,
    sanitize_text,
)
from tallyhouse.llm.encoding import Encoder, resolve_tokenizer_path
from tallyhouse.sources.scratch import materialize

_PIECE_FIELDS = {"piece": "int", "start": "long", "length": "long", "ids": "binary"}
_PLACEMENT_SCHEMA = StructType().add("sequence_id", "long").add("offset", "long")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document piece's placement in 2,048-token sequences, with a checksum of its token ids."""
    encoder = Encoder(
        spark,
        tokenizer_path or resolve_tokenizer_path("word_bpe_49k.json"),
        by_word=True,
    )
    pieces = tokenize_and_split(
        read_documents(spark, data_dir).select("doc_id", "text"), encoder
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def tokenize_and_split(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and explode into one row per piece of at most `capacity` tokens.

    Each row has the `piece` index, its `start` in the document, its `length`, and its token `ids` as little-endian
    uint32 values. Other columns are preserved unless they have one of these names. A null or empty text yields one
    piece containing only `end_id`. Rows are split independently, regardless of document id.
    """

    def tokenize_batch(texts: pa.Array) -> Columns:
        ids, counts = encoder.encode(texts)
        ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4", copy=False)
        doc_idx, starts, lengths = split_sequences(counts + 1, capacity)
        fields = {
            "piece": starts // capacity,
            "start": starts,
            "length": lengths,
            "ids": pack_binary(ids, lengths_to_offsets(lengths)),
        }
        return {
            "ids": build_struct_lists(
                lengths_to_offsets(np.bincount(doc_idx)), **fields
            )
        }

    schema = f"ids array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in _PIECE_FIELDS.items())}>>"
    encoded = add_columns_with_arrow(
        docs.drop(*_PIECE_FIELDS), tokenize_batch, schema, sanitize_text()
    ).drop("text")
    return encoded.select("*", F.inline("ids")).drop(encoded["ids"])


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 200_000
) -> DataFrame:
    """Bin-pack rows by `length`, adding `sequence_id` and `offset` and replacing any existing columns with those names.

    The pieces are materialized and their lengths are hash-partitioned into shards of about `shard_pieces` rows. Each
    shard streams through one task in descending length order, with only the open sequences in memory, and the
    placements are then joined back to the rows. Sequences are filled contiguously from offset 0, and their ids are not
    consecutive. Duplicate rows are placed separately, and pieces of equal length are processed in materialized order.
    Raises `ValueError` if a length is null or not between 1 and `capacity`.
    """
    rows = pieces.drop(*_PLACEMENT_SCHEMA.names).select(F.struct("*").alias("row"))
    materialized = materialize(
        rows.withColumn("number", F.monotonically_increasing_id()), "pieces"
    )
    n_pieces, n_valid = materialized.agg(
        F.count("*"), F.count_if(F.col("row.length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity)
        for batch in batches:
            bin_ids, offsets = (
                np.array(list(map(packer.place, batch["length"].to_pylist())), np.int64)
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                [batch["number"], batch["shard"].to_numpy() << 32 | bin_ids, offsets],
                schema.names,
            )

    schema = StructType([materialized.schema["number"], *_PLACEMENT_SCHEMA])
    shards = materialized.select("number", "row.length").repartition(
        max(math.ceil(n_pieces / shard_pieces), 1), "number"
    )
    sorted_shards = shards.sortWithinPartitions(F.desc("length"), "number")
    placements = sorted_shards.withColumn(
        "shard", F.spark_partition_id().cast("long")
    ).mapInArrow(pack_partition, schema)
    return materialized.join(placements, "number").select(
        "row.*", *_PLACEMENT_SCHEMA.names
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its pieces' `doc_ids` and `lengths` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


class BestFitPacker:
    """Best-fit bin packer backed by a segment tree over the remaining capacities of the open bins.

    Leaf `r` holds `r` if some bin has exactly that remaining capacity and 0 otherwise. Each internal node holds the
    maximum of its children. A single descent, taking the left child whenever it is large enough, finds the best fit.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, opening a new one if needed. Return the bin id and offset."""
        if self._tree[1] < length:
            remaining, bin_id = self._capacity, self._opened
            self._opened += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._tree[2 * node] < length)
            remaining = node - self._leaves
            bin_id = self._with_room[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._with_room[remaining - length].append(bin_id)
            self._refresh(remaining - length)
        return bin_id, self._capacity - remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        value = remaining if self._with_room[remaining] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])
