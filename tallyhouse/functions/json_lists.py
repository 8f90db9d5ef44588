"""Parse the JSON lists that the platform exports in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.schemas import CHECKPOINT_ITEM

# Accepted entry list formats: an array with a closing bracket on the first line, or a single-line object.
_JSON_ARRAY_PATTERN = r"^\[.*\]"
_JSON_OBJECT_PATTERN = r"^\{.*\}$"

# Sentinel count for an enrolment whose items are missing or unparseable.
UNKNOWN_ITEM_COUNT = -1


def classify_json_shape(text: Column) -> Column:
    """Classify a string as MISSING, ARRAY, OBJECT or OTHER by pattern matching, without parsing it."""
    return (
        F.when(text.isNull(), "MISSING")
        .when(text.rlike(_JSON_ARRAY_PATTERN), "ARRAY")
        .when(text.rlike(_JSON_OBJECT_PATTERN), "OBJECT")
        .otherwise("OTHER")
    )


def parse_entries(text: Column, entry_schema: StructType) -> Column:
    """Parse an entry list into an array of structs, returning null if it is unparseable.

    A single object becomes one entry, with all fields null if the object is malformed.
    """
    is_object = text.rlike(_JSON_OBJECT_PATTERN)
    null_entry = F.struct(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in entry_schema)
    )
    parsed = F.from_json(
        F.when(text.rlike(_JSON_ARRAY_PATTERN) | is_object, text),
        ArrayType(entry_schema),
    )
    return F.coalesce(parsed, F.when(is_object, F.array(null_entry)))


def concat_field_values(entries: Column, field_name: str) -> Column:
    """Join a field's values with commas, skipping nulls. Return an empty string if there are no entries."""
    return F.coalesce(
        F.array_join(entries.getField(field_name).cast("array<string>"), ","), F.lit("")
    )


def parse_checkpoint_items(text: Column) -> Column:
    """Parse an enrolment's checkpoint items. A single object becomes one item, and whitespace is ignored."""
    return F.from_json(text, ArrayType(CHECKPOINT_ITEM))


def count_items(text: Column) -> Column:
    """Count an enrolment's checkpoint items, regardless of status."""
    return F.coalesce(
        F.array_size(parse_checkpoint_items(text)), F.lit(UNKNOWN_ITEM_COUNT)
    )
