"""Stage events directly from the delivered files, handling schema drift between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.staging import (
    COUNTRY_PRICE_COLUMNS,
    EVENT_COLUMNS,
    PAYMENT_METHOD_COLUMNS,
    clean_events,
)
from tallyhouse.schemas import EVENTS
from tallyhouse.sources.deliveries import (
    inspect_files,
    matches_table,
    is_loadable,
    read_columns,
    read_deliveries,
)

_FLATTENED_COLUMNS_BY_SOURCE = {
    "paymentmethods": PAYMENT_METHOD_COLUMNS,
    "countrywiseprice": COUNTRY_PRICE_COLUMNS,
}


def conform_event_exports(spark: SparkSession, source: str) -> DataFrame:
    """Conform all delivered events to the staging schema, each with its `export_id`.

    Unlike the raw table, a file's header shows whether a list column was exported. The flattened columns are null if
    the source column is missing from the file, and empty strings if the list is empty or malformed.
    """
    files_df = inspect_files(
        read_deliveries(spark, source).filter(matches_table(EVENTS))
    ).filter(is_loadable())
    presence_flags = {
        f"_has_{column}": F.array_contains("header", column)
        for column in _FLATTENED_COLUMNS_BY_SOURCE
    }
    events_df = clean_events(
        read_columns(
            files_df.withColumns(presence_flags),
            list(EVENTS.columns),
            ["export_id", *presence_flags],
        )
    )
    flattened_exprs = {
        flattened_col: F.when(F.col(f"_has_{column}"), F.col(flattened_col))
        for column, flattened_cols in _FLATTENED_COLUMNS_BY_SOURCE.items()
        for flattened_col in flattened_cols
    }
    return events_df.withColumns(flattened_exprs).select("export_id", *EVENT_COLUMNS)
