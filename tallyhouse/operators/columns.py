"""Column transformations for DataFrames whose source may be missing columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.json_lists import concat_field_values, parse_entries
from tallyhouse.functions.values import parse_as
from tallyhouse.schemas import ColumnKind


def quoted(name: str) -> str:
    """Quote a column name so Spark resolves it literally. CSV headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def cast_columns(df: DataFrame, kinds: Mapping[str, ColumnKind]) -> DataFrame:
    """Cast string columns according to `kinds`, keeping their names. Missing columns are skipped."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: parse_as(kind, F.col(name))
            for name, kind in kinds.items()
            if name in existing_cols
        }
    )


def flatten_entries(
    df: DataFrame, source_col: str, entry_schema: StructType, fields: Mapping[str, str]
) -> DataFrame:
    """Parse a JSON entry list once and add a column of comma-separated values for each requested field.

    `fields` maps output column names to entry fields. If `source_col` is missing, `df` is returned unchanged.
    """
    if source_col not in df.columns:
        return df
    return (
        df.withColumn("_entries", parse_entries(F.col(source_col), entry_schema))
        .withColumns(
            {
                output_col: concat_field_values(F.col("_entries"), field)
                for output_col, field in fields.items()
            }
        )
        .drop("_entries")
    )


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select the columns in `schema` first, adding missing ones as typed nulls. Extra columns are kept at the end."""
    existing_cols = df.columns
    schema_cols = [
        (
            quoted(name)
            if name in existing_cols
            else F.lit(None).cast(data_type).alias(name)
        )
        for name, data_type in schema.items()
    ]
    return df.select(
        *schema_cols, *(quoted(name) for name in existing_cols if name not in schema)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def all_not_null(*names: str) -> Column:
    """Return a predicate that all named columns are non-null. Unlike `dropna`, it is pushed down to the scan."""
    return reduce(and_, map(F.isnotnull, names))


def row_digest(df: DataFrame) -> Column:
    """Return a 32-byte SHA-256 digest of each row for comparing wide rows. Null and empty string hash differently."""
    return F.unhex(F.sha2(F.to_json(F.struct(*map(quoted, df.columns))), 256))


def row_hash(df: DataFrame, seed: int) -> Column:
    """Return a 64-bit row hash, much cheaper than `row_digest`. Unlike plain `xxhash64`, it includes null positions."""
    columns = list(map(quoted, df.columns))
    return F.xxhash64(F.lit(seed), *map(F.isnull, columns), *columns)
