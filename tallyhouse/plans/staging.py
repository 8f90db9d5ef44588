"""Staging layer: cast raw string columns to their declared types, standardize names and flatten JSON.

All transformations are row-level, so they need no shuffle and work unchanged on streams. Rows are never dropped or
merged: unparseable values become null, and unknown columns pass through.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_lists import count_items
from tallyhouse.functions.values import clip_time
from tallyhouse.operators.columns import (
    conform_to_schema,
    flatten_entries,
    cast_columns,
)
from tallyhouse.schemas import (
    CHALLENGES,
    COUNTRY_PRICE,
    ENROLMENTS,
    EVENTS,
    FOLDERS,
    GRANTS,
    PAYMENT_METHOD,
    RAW_TABLES,
    REGISTRATIONS,
    TRANSACTIONS,
    RawTable,
)
from tallyhouse.sources.warehouse import (
    Layer,
    RawSnapshot,
    Source,
    TableSource,
    Target,
    open_target,
    read_raw,
)

log = logging.getLogger(__name__)

# Raw-to-staging name mappings for the timestamp columns of challenges, enrolments and events.
SCHEDULE_COLUMN_RENAMES = {"starttime": "start_time", "endtime": "end_time"}
LIFECYCLE_COLUMN_RENAMES = {
    "createdat": "created_date",
    "updatedat": "updated_date",
    "joineddate": "joined_date",
    "completeddate": "completed_date",
    "declaredwinnerdate": "declared_winner_date",
    "kickedoutdate": "kicked_out_date",
}

# Flattened column names mapped to their source JSON fields.
PAYMENT_METHOD_COLUMNS = {
    "paymentmethod_values": "value",
    "paymentmethod_labels": "label",
    "paymentmethod_icons": "icon",
}
COUNTRY_PRICE_COLUMNS = {
    "countryprice_countries": "country",
    "countryprice_currencies": "currency",
    "countryprice_localiseflags": "localiseBasePrice",
}

# Columns and types guaranteed in staged events, regardless of the export's schema.
EVENT_COLUMNS = {
    "_id": "string",
    "title": "string",
    "description": "string",
    "start_time": "timestamp",
    "end_time": "timestamp",
    "livelink": "string",
    "recordinglink": "string",
    "isactive": "boolean",
    "status": "string",
    "type": "string",
    "communities": "string",
    "access": "string",
    "currency": "string",
    "timezoneid": "string",
    "iscapacityset": "string",
    "maxquantityperpurchase": "string",
    "pricetype": "string",
    "suggestedamount": "double",
    "minamount": "double",
    **dict.fromkeys(PAYMENT_METHOD_COLUMNS, "string"),
    **dict.fromkeys(COUNTRY_PRICE_COLUMNS, "string"),
}


def clean_challenges(raw: DataFrame) -> DataFrame:
    """Cast challenge timestamps, prices, durations and rule flags, and rename the timestamp columns."""
    return cast_columns(raw, CHALLENGES.typed_columns).withColumnsRenamed(
        _get_timestamp_renames(CHALLENGES)
    )


def clean_enrolments(raw: DataFrame) -> DataFrame:
    """Cast enrolment timestamps and points, rename the timestamp columns and add `num_items_completed`.

    That column counts all checkpoint items regardless of status. The misleading name is the one dashboards use.
    """
    typed_df = cast_columns(raw, ENROLMENTS.typed_columns).withColumnsRenamed(
        _get_timestamp_renames(ENROLMENTS)
    )
    return typed_df.withColumn("num_items_completed", count_items(F.col("items")))


def clean_events(raw: DataFrame) -> DataFrame:
    """Cast and clip event start and end times, and replace the two JSON arrays with flattened columns.

    Event export schemas vary, so any source column may be missing. Columns derived from it are then null.
    """
    events = cast_columns(
        raw,
        EVENTS.kinds_of(
            *SCHEDULE_COLUMN_RENAMES, "isactive", "suggestedamount", "minamount"
        ),
    )
    events = flatten_entries(
        events, "paymentmethods", PAYMENT_METHOD, PAYMENT_METHOD_COLUMNS
    )
    events = flatten_entries(
        events, "countrywiseprice", COUNTRY_PRICE, COUNTRY_PRICE_COLUMNS
    )
    events = conform_to_schema(
        events.withColumnsRenamed(SCHEDULE_COLUMN_RENAMES), EVENT_COLUMNS
    )
    clipped_times = {
        name: clip_time(F.col(name)) for name in SCHEDULE_COLUMN_RENAMES.values()
    }
    return events.withColumns(clipped_times).drop("paymentmethods", "countrywiseprice")


def clean_registrations(raw: DataFrame) -> DataFrame:
    """Cast the amount and quantity columns of event registrations to integers, if present."""
    return cast_columns(raw, REGISTRATIONS.kinds_of("amount", "quantity"))


def clean_folders(raw: DataFrame) -> DataFrame:
    """Add flattened country prices to content folders. All source columns, including prices, remain strings."""
    return flatten_entries(
        raw, "countrywiseprice", COUNTRY_PRICE, COUNTRY_PRICE_COLUMNS
    )


def clean_grants(raw: DataFrame) -> DataFrame:
    """Return folder access grants unchanged."""
    return raw


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Cast transaction timestamps, amounts, retry count and flags. No columns are renamed."""
    return cast_columns(raw, TRANSACTIONS.typed_columns)


def _get_timestamp_renames(table: RawTable) -> dict[str, str]:
    return {
        old: new
        for old, new in (SCHEDULE_COLUMN_RENAMES | LIFECYCLE_COLUMN_RENAMES).items()
        if old in table.columns
    }


CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    CHALLENGES.name: clean_challenges,
    ENROLMENTS.name: clean_enrolments,
    EVENTS.name: clean_events,
    REGISTRATIONS.name: clean_registrations,
    FOLDERS.name: clean_folders,
    GRANTS.name: clean_grants,
    TRANSACTIONS.name: clean_transactions,
}


class StagedSnapshot(RawSnapshot):
    """A snapshot directory whose staging tables are computed on read, only for the columns a query uses.

    Raw tables are read with exactly the catalogued schema. Columns missing from the snapshot are null.
    """

    def read(self, layer: Layer, table: str) -> DataFrame:
        if layer is Layer.STAGING:
            return CLEANERS[table](
                self.spark.read.schema(RAW_TABLES[table].schema).parquet(
                    self.location(table)
                )
            )
        return super().read(layer, table)


def open_source(spark: SparkSession, source: Source) -> TableSource:
    """Resolve a job's `source` argument to a `TableSource` for the raw and staging layers."""
    return StagedSnapshot(spark, source) if isinstance(source, str) else source


def read_staged(spark: SparkSession, source: Source, table: RawTable) -> DataFrame:
    """Read a table from the staging layer."""
    return open_source(spark, source).read(Layer.STAGING, table.name)


def stage_table(
    spark: SparkSession, source: Source, target: Target, table: RawTable
) -> DataFrame:
    """Clean a raw table from `source`, overwrite its staging table in `target` and return the stored result."""
    staged_df = CLEANERS[table.name](read_raw(spark, source, table))
    log.info("schema of staging.%s: %s", table.name, staged_df.schema.simpleString())
    return open_target(spark, target).replace(Layer.STAGING, table.name, staged_df)


def stage_challenges(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Refresh the challenges staging table, casting columns and renaming timestamps."""
    return stage_table(spark, source, target, CHALLENGES)


def stage_challenge_participants(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Refresh the enrolments staging table, casting columns and adding checkpoint item counts."""
    return stage_table(spark, source, target, ENROLMENTS)


def stage_events(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Refresh the live events staging table, clipping timestamps and flattening payment methods and country prices."""
    return stage_table(spark, source, target, EVENTS)


def stage_event_attendees(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Refresh the event registrations staging table, casting amount and quantity to integers."""
    return stage_table(spark, source, target, REGISTRATIONS)


def stage_folders(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Refresh the content folders staging table, flattening country prices."""
    return stage_table(spark, source, target, FOLDERS)


def stage_folder_access(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Refresh the folder grants staging table as an exact copy of the raw table."""
    return stage_table(spark, source, target, GRANTS)


def stage_transactions(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Refresh the typed transactions staging table used by reports and dashboard views."""
    return stage_table(spark, source, target, TRANSACTIONS)
