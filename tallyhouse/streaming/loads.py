"""Streaming loads into the raw, staging and report layers, using the same transformations as the batch jobs."""

from __future__ import annotations

from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from tallyhouse.operators.columns import row_digest
from tallyhouse.plans.ingest import load_raw_tables, compute_table_stats
from tallyhouse.plans.reports import enrich_transactions, union_reported_products
from tallyhouse.plans.staging import clean_transactions
from tallyhouse.schemas import RAW_TABLES, TRANSACTIONS
from tallyhouse.sources.warehouse import Layer, TableSource
from tallyhouse.streaming.runner import StreamRunner

# The report table of transactions with product details.
ENRICHED_TRANSACTIONS = "enriched_transactions"


def start_export_ingest(runner: StreamRunner, files: DataFrame) -> StreamingQuery:
    """Ingest incoming files into the seven raw tables, tagging each record with its `export_id`.

    Files that fail to load are recorded in the audit layer and don't stop the stream. Each micro-batch writes to its
    own directory in every table, which a replay overwrites, so no record is loaded twice.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_raw_tables(
            batch_df,
            partial(runner.warehouse.add_batch, batch_id=batch_id),
            tags=["export_id"],
        )

    return runner.for_each_batch(files, "export-ingest", load_batch)


def summarize_loaded_exports(source: TableSource) -> DataFrame:
    """Count the records, distinct IDs and populated cells loaded by `start_export_ingest`, per export and table."""
    return compute_table_stats(
        {name: source.read(Layer.RAW, name) for name in RAW_TABLES}, "export_id"
    )


def start_transaction_staging(
    runner: StreamRunner, raw_transactions: DataFrame
) -> StreamingQuery:
    """Append deduplicated transactions to the staging table, however far apart the duplicates arrive.

    Deduplication runs before type casting, so rows that differ only in raw formatting are all kept.
    """
    return runner.append(
        clean_transactions(deduplicate_stream(raw_transactions)),
        Layer.STAGING,
        TRANSACTIONS.name,
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, keeping one digest per distinct row as state.

    Streaming `dropDuplicates` shuffles all copies of a row to one task. To limit skew, rows are deduplicated within
    each Arrow batch before the shuffle. Only the digests are sent to Python.
    """

    # A nested function is serialized by value, so executors don't need this package installed.
    @F.pandas_udf(BooleanType())
    def is_duplicate(digests: pd.Series) -> pd.Series:
        return digests.duplicated()

    return (
        df.withColumn("_digest", row_digest(df))
        .withColumn("_is_repeated", is_duplicate.asNondeterministic()("_digest"))
        .where("NOT _is_repeated")
        .dropDuplicates(["_digest"])
        .drop("_digest", "_is_repeated")
    )


def start_transaction_enrichment(
    runner: StreamRunner,
    raw_transactions: DataFrame,
    challenges: DataFrame,
    folders: DataFrame,
) -> StreamingQuery:
    """Enrich challenge and folder transactions with staged product details and append them to a report table."""
    enriched = enrich_transactions(
        clean_transactions(raw_transactions),
        union_reported_products(challenges, folders),
    )
    return runner.append(enriched, Layer.REPORT, ENRICHED_TRANSACTIONS)
