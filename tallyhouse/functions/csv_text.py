"""Split a column of CSV text into records and cells.

Spark's CSV functions require a single schema and one record per row. Each delivered file has its own header and is
stored as a single string value, so it is split with regular expressions, which also run in the JVM.
All quantifiers are possessive, so matching runs in linear time without stack growth, regardless of cell length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw table column that stores cells whose header names are not in the schema, as a JSON array (null if there are
# none). This keeps the table schema fixed no matter how many extra columns a delivery contains.
EXTRA_CELLS = "_extra_cells"

# Quoting applies only at the start of a cell. An escaped (doubled) quote matches as two adjacent quoted segments.
_CELL_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_UNCLOSED_CELL_PATTERN = r'(?:"[^"]*+")*+"[^"]*+\z'
# Fast path: most records have no quotes and can be matched whole instead of cell by cell.
_UNQUOTED_RECORD_PATTERN = r'[^"\r\n]++(?=\r?\n|\z)'
# A record cannot start at a line ending, the end of the input or a leading byte order mark.
_RECORD_PATTERN = rf"(?!\r?\n|\z|\A\uFEFF)(?:{_UNQUOTED_RECORD_PATTERN}|{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"


def header_record(content: Column) -> Column:
    """Return a file's first record, or an empty string if the file has only blank lines."""
    return F.regexp_extract(content, _RECORD_PATTERN, 0)


def data_records(content: Column) -> Column:
    """Return the raw records after the header, skipping blank lines."""
    return F.filter(
        F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0),
        lambda _, index: index > 0,
    )


def record_count(content: Column) -> Column:
    """Count the records after the header. Assumes the file has a header."""
    return F.regexp_count(content, F.lit(_RECORD_PATTERN)) - 1


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted cell."""
    return line.rlike(
        rf"\A(?:(?!{_UNCLOSED_CELL_PATTERN}){_CELL_PATTERN},)*+{_UNCLOSED_CELL_PATTERN}"
    )


def split_cells(record: Column) -> Column:
    """Split a record into raw cells, preserving quotes."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_cells).otherwise(
        F.split(record, ",")
    )


def cell_value(cell: Column) -> Column:
    """Unquote and unescape a raw cell. Empty cells become null, whether quoted or not."""
    unquoted = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    return F.when(~cell.isin("", '""'), F.when(is_quoted, unquoted).otherwise(cell))


def cell_values(record: Column) -> Column:
    """Parse a record into an array of unquoted cell values."""
    return F.transform(split_cells(record), cell_value)


def column_names(header: Column) -> Column:
    """Parse a header record into lowercase column names, without trimming whitespace."""
    return F.transform(
        split_cells(header),
        lambda cell: F.lower(F.coalesce(cell_value(cell), F.lit(""))),
    )


def parse_header_layout(header: Column, columns: Sequence[str]) -> Column:
    """Return the header indices of `columns`, plus the names and indices of extra columns. Computed once per file."""
    indices = F.transform(
        F.lit(list(columns)),
        lambda column: (F.array_position(header, column) - 1).cast("int"),
    )
    indexed_header = F.transform(
        header, lambda name, index: F.struct(name.alias("name"), index.alias("place"))
    )
    extra_columns = F.filter(indexed_header, lambda cell: ~cell["name"].isin(*columns))
    return F.struct(indices.alias("places"), extra_columns.alias("others"))


def map_cells_to_columns(columns: Sequence[str]) -> list[Column]:
    """Map a record's `cells` to `columns` and `EXTRA_CELLS`, using its file's `layout`.

    A column is null if it is missing from the header or the record is too short. Cells beyond the header are dropped.
    """
    column_exprs = [
        F.expr(f"get(cells, layout.places[{index}])").alias(name)
        for index, name in enumerate(columns)
    ]
    extra_cells = F.transform(
        "layout.others",
        lambda cell: F.struct(
            cell["name"].alias("name"), F.get("cells", cell["place"]).alias("value")
        ),
    )
    extra_cells_json = F.nullif(
        F.to_json(F.filter(extra_cells, lambda cell: cell["value"].isNotNull())),
        F.lit("[]"),
    )
    return [
        *column_exprs,
        F.when(F.size("layout.others") > 0, extra_cells_json).alias(EXTRA_CELLS),
    ]


def parse_extra_cells() -> Column:
    """Parse `EXTRA_CELLS` into an array of (`name`, `value`) structs."""
    return F.coalesce(
        F.from_json(EXTRA_CELLS, "array<struct<name: string, value: string>>"),
        F.array(),
    )
