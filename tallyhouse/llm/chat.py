"""Render conversations as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    to_numpy_mask,
    build_struct_lists,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from tallyhouse.llm.corpus import Columns, add_columns_with_arrow, sanitize_text

_RENDERED_SCHEMA = "text string, loss_spans array<struct<start: long, length: long>>"
_CHECKSUM_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    r"""A template that renders each turn as `turn_start`, the role, `role_end`, the text and `turn_end`.

    Control strings (`controls`) in a role or text are escaped with a backslash after their first character, and
    existing backslashes are doubled. So ``</s>`` becomes ``<\/s>``, which no tokenizer treats as the end of a turn.
    """

    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    controls: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control in self.controls:
            overlaps_itself = any(
                control.startswith(control[i:]) for i in range(1, len(control))
            )
            if len(control) < 2 or "\\" in control or overlaps_itself:
                raise ValueError(f"{control!r} can't be escaped")
        for marker in (self.turn_start, self.role_end, self.turn_end):
            if not marker.startswith(self.controls):
                raise ValueError(f"{marker!r} must start with a control string")

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape backslashes and control strings in each text."""
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for control in self.controls:
            texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
        return texts

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse `escape` to recover the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse rendered text into one (role, text) pair per turn."""
        pattern = "(.*?)".join(
            map(re.escape, (self.turn_start, self.role_end, self.turn_end))
        )
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in re.findall(pattern, rendered, re.DOTALL)
        ]


def format_conversations(
    turns: DataFrame, template: ChatTemplate | None = None, part_turns: int = 256
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `text` and `loss_spans`.

    Concatenating a conversation's rows in `part` order gives its full text. A part covers `part_turns` turn numbers
    and at most that many input rows, so a typical conversation is one row and a very long one is split across tasks.
    Spans cover the escaped text of each turn with a trained role, as 0-based code point offsets within the part.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Other columns are
    ignored.
    """
    turn_bucket = F.coalesce(F.expr(f"turn div {part_turns}"), F.lit(2**63 - 1))
    message_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
    bucketed = turns.select(
        "conv_id", turn_bucket.alias("stretch"), "turn", *message_cols
    )
    row_idx = (
        F.row_number().over(
            Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
        )
        - 1
    )
    parts = (
        bucketed.withColumn("place", row_idx)
        .groupBy("conv_id", "stretch", F.expr(f"place div {part_turns}").alias("piece"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias(
                "turns"
            )
        )
    )
    render = partial(_render_turns, template=template or ChatTemplate())
    rendered = add_columns_with_arrow(
        parts, render, _RENDERED_SCHEMA, F.col("turns.text"), F.col("turns.role")
    )
    return rendered.select(
        "conv_id", F.struct("stretch", "piece").alias("part"), "text", "loss_spans"
    )


def _render_turns(texts: pa.Array, roles: pa.Array, template: ChatTemplate) -> Columns:
    """Render turns by scattering their five segments into a single buffer, and compute their loss spans."""
    part_offsets = lengths_to_offsets(texts.value_lengths().to_numpy())
    roles = roles.flatten()
    segments = [
        pa.repeat(template.turn_start, len(roles)),
        template.escape(roles),
        pa.repeat(template.role_end, len(roles)),
        contents := template.escape(texts.flatten()),
        pa.repeat(template.turn_end, len(roles)),
    ]
    lengths = np.column_stack([pc.binary_length(segment) for segment in segments])
    offsets = lengths_to_offsets(lengths.ravel())
    output = np.frombuffer(pa.allocate_buffer(offsets[-1]), np.uint8)
    for i, segment in enumerate(segments):
        output[concat_ranges(offsets[i : -1 : len(segments)], lengths[:, i])] = (
            unpack_binary(segment)[0]
        )

    turn_ends = lengths_to_offsets(
        sum(pc.utf8_length(segment).to_numpy() for segment in segments)
    )
    part_start = np.repeat(turn_ends[part_offsets[:-1]], np.diff(part_offsets))
    content_chars = pc.utf8_length(contents).to_numpy()
    content_start = turn_ends[1:] - len(template.turn_end) - content_chars - part_start
    is_trained = to_numpy_mask(
        pc.is_in(roles, pa.array(template.trained_roles, pa.string()))
    )
    spans = build_struct_lists(
        lengths_to_offsets(is_trained)[part_offsets],
        start=content_start[is_trained],
        length=content_chars[is_trained],
    )
    return {
        "text": pack_binary(output, offsets[part_offsets * len(segments)]).view(
            pa.large_string()
        ),
        "loss_spans": spans,
    }


def compute_conversation_checksums(
    formatted: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Compute checksums for each conversation using only the output of `format_conversations`.

    `turns_sha256` covers each turn's role and text, each followed by a line feed. `loss_chars` and `loss_sha256`
    cover the unescaped text under the loss mask. Digests must be computed sequentially, so all parts of a
    conversation are streamed through a single task, one at a time.
    """
    template = template or ChatTemplate()
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_CHECKSUM_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def checksum_partition(
        stream: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in stream for part in batch.to_pylist())
        rows = [
            _checksum_conversation(conv_id, group, template)
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(arrow_schema)))

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.drop("part").mapInArrow(checksum_partition, schema)


def _checksum_conversation(
    conv_id: object, parts: Iterator[dict], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = template.unescape(
                part["text"][span["start"] : span["start"] + span["length"]]
            )
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
