"""Read and write tables as CSV files in the platform's delivery format.

Spark's CSV reader assigns a whole file to one task in multiline mode. This module instead reads files as plain text,
which is splittable, and reassembles the lines into records. The same reader handles files of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import (
    parse_header_layout,
    cell_values,
    column_names,
    has_unclosed_quote,
    map_cells_to_columns,
)
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources import filesystem
from tallyhouse.sources.scratch import ScratchSpace

# The delivery CSV dialect: quotes within quoted cells are escaped by doubling, and whitespace is preserved.
_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Quote states: a line or block starts outside or inside a quoted cell. Two-element arrays are indexed by start state.
_OUTSIDE, _INSIDE = 0, 1


class InvalidCsvError(ValueError):
    """Raised when a CSV file is missing, is empty, has duplicate column names or ends inside a quoted cell."""


def write_csv(
    df: DataFrame, output_dir: str, records_per_file: int = 1_000_000
) -> None:
    """Overwrite a directory with CSV files, each with a header and at most `records_per_file` records."""
    df.write.options(**_DIALECT, header=True, maxRecordsPerFile=records_per_file).csv(
        output_dir, mode="overwrite"
    )


def read_csv(
    spark: SparkSession, location: str, columns: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Read a CSV file, or a directory of files with their own headers, into string columns via `map_cells_to_columns`.

    Header names are lowercased, and empty names become ``_c<position>``. LF and CRLF line endings may be mixed, and a
    quote is special only at the start of a cell. Files are validated eagerly, raising `InvalidCsvError` if invalid.
    The result is backed by a copy of the lines materialized in `scratch`.
    """
    if not filesystem.exists(spark, location):
        raise InvalidCsvError(f"{location} is missing")
    lines = scratch.keep(_read_lines(spark, location))
    blocks = scratch.keep(_compute_block_start_states(lines))
    header_records = _assemble_records(
        lines, blocks.filter("earlier_records = 0"), F.col("record") == 0
    )
    headers = scratch.keep(
        header_records.select(
            "file", _parse_header_names(F.col("text")).alias("header")
        )
    )
    _validate_csv_files(location, blocks, headers)

    layouts = headers.select(
        "file", parse_header_layout(F.col("header"), columns).alias("layout")
    )
    records = _assemble_records(
        lines,
        skew_aware_join(blocks, layouts, ["file"], "inner"),
        F.col("record") > 0,
        "layout",
    )
    return records.select("layout", cell_values(F.col("text")).alias("cells")).select(
        map_cells_to_columns(columns)
    )


def _with_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the quote states `before` and `after` each segment (line or block) by composing the `step` transitions.

    A transition maps a segment's start state to its end state: it preserves the state, flips it or resets it to a
    constant. The current state is therefore the state after the last reset, XORed with the parity of the flips since.
    """
    step, parity = F.col("step"), F.col("flipped")
    last_reset = F.last(
        F.when(step[_OUTSIDE] == step[_INSIDE], step[_OUTSIDE].bitwiseXOR(parity)),
        ignorenulls=True,
    )
    end_states = [
        F.coalesce(last_reset.over(window), F.lit(start)).bitwiseXOR(parity)
        for start in (_OUTSIDE, _INSIDE)
    ]
    return (
        segments.withColumn(
            "flipped",
            (F.count_if(step[_OUTSIDE] > step[_INSIDE]).over(window) % 2).cast("int"),
        )
        .withColumn("after", F.array(*end_states))
        .withColumn(
            "before",
            F.coalesce(F.lag("after").over(window), F.lit([_OUTSIDE, _INSIDE])),
        )
        .drop("step", "flipped")
    )


def _read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines with their `before` and `after` quote states and a running count of `ended` records, all per block."""
    text = F.col("value")
    end_states = [
        has_unclosed_quote(line).cast("int")
        for line in (text, F.concat(F.lit('"'), text))
    ]
    lines = spark.read.text(location, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        text.alias("text"),
        F.when(text.contains('"'), F.array(*end_states))
        .otherwise(F.lit([_OUTSIDE, _INSIDE]))
        .alias("step"),
    )
    window = Window.partitionBy("file", "block").orderBy("line")
    counts = [
        F.count_if((F.col("after")[start] == _OUTSIDE) & ~_is_blank())
        for start in (_OUTSIDE, _INSIDE)
    ]
    return _with_quote_state(lines, window).withColumn(
        "ended", F.array(*(count.over(window) for count in counts))
    )


def _is_blank() -> Column:
    return F.col("text").isin("", "\r")


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Return one row per block with its `start` quote state and its record offset in the file (`earlier_records`)."""
    last_lines = lines.groupBy("file", "block").agg(
        F.max(F.struct("line", "after", "ended")).alias("last")
    )
    window = Window.partitionBy("file").orderBy("block")
    start_state = F.col("before")[_OUTSIDE]
    block_record_count = F.col("last.ended")[start_state]
    return _with_quote_state(
        last_lines.withColumn("step", F.col("last.after")), window
    ).select(
        "file",
        "block",
        start_state.alias("start"),
        (F.sum(block_record_count).over(window) - block_record_count).alias(
            "earlier_records"
        ),
        (
            F.lead("block").over(window).isNull()
            & (F.col("after")[_OUTSIDE] == _INSIDE)
        ).alias("is_cut_off"),
    )


def _assemble_records(
    lines: DataFrame, blocks: DataFrame, record_filter: Column, *passthrough_cols: str
) -> DataFrame:
    """Assemble the `text` of records whose `record` number passes the filter. Only multiline records are grouped."""
    start_state = F.col("start")
    starts_record = F.col("before")[start_state] == _OUTSIDE
    ends_record = F.col("after")[start_state] == _OUTSIDE
    record_lines = (
        lines.join(blocks, ["file", "block"])
        .withColumn(
            "record",
            F.col("earlier_records")
            + F.col("ended")[start_state]
            - ends_record.cast("int"),
        )
        .filter(record_filter & ~(starts_record & _is_blank()))
    )
    multiline_df = (
        record_lines.filter(~(starts_record & ends_record))
        .groupBy("file", *passthrough_cols, "record")
        .agg(
            F.sort_array(F.collect_list(F.struct("block", "line", "text"))).alias(
                "lines"
            )
        )
        .select(
            "file", *passthrough_cols, F.array_join("lines.text", "\n").alias("text")
        )
    )
    records = (
        record_lines.filter(starts_record & ends_record)
        .select(*multiline_df.columns)
        .unionByName(multiline_df)
    )
    text = F.col("text")
    return records.withColumn(
        "text",
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text),
    )


def _parse_header_names(header: Column) -> Column:
    names = column_names(header)
    return F.transform(
        names,
        lambda name, index: F.when(
            name == "", F.format_string("_c%d", index)
        ).otherwise(name),
    )


def _validate_csv_files(location: str, blocks: DataFrame, headers: DataFrame) -> None:
    name_counts = (
        headers.select("file", F.explode("header").alias("name"))
        .groupBy("file", "name")
        .count()
    )
    header_checks = name_counts.select(
        F.when(
            F.col("count") > 1,
            F.format_string("the header of %s repeats %s", "file", "name"),
        )
    )
    quote_errors = blocks.filter("is_cut_off").select(
        F.format_string("%s has unbalanced quotes", "file")
    )
    row_count, error = (
        header_checks.union(quote_errors)
        .toDF("complaint")
        .agg(F.count("*"), F.min("complaint"))
        .first()
    )
    if error or not row_count:
        raise InvalidCsvError(error or f"{location} is empty")
