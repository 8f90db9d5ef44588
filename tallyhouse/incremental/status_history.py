"""Build an SCD Type 2 status history from exported enrolment versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import all_not_null
from tallyhouse.operators.timelines import build_validity_periods
from tallyhouse.plans.staging import read_staged
from tallyhouse.schemas import ENROLMENTS
from tallyhouse.sources.warehouse import Layer, Source, Target, open_target

# Report table of status validity periods.
STATUS_HISTORY = "participant_status_history"


def build_status_periods(enrolments_df: DataFrame) -> DataFrame:
    """Collapse consecutive enrolment versions with the same status into contiguous, non-overlapping periods.

    Null is treated as a regular status. If versions share an update timestamp, the maximum status is used.
    """
    versions_df = (
        enrolments_df.filter(all_not_null("_id", "updated_date"))
        .groupBy(F.col("_id").alias("enrolment_id"), "updated_date")
        .agg(F.max("status").alias("status"))
    )
    periods_df = build_validity_periods(
        versions_df, ["enrolment_id"], "updated_date", "status"
    )
    return periods_df.withColumn("is_current", ~all_not_null("valid_to"))


def participant_status_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Overwrite the enrolment status history table and return it.

    The table is rebuilt from all versions, because a late-arriving version can split an existing period.
    """
    periods_df = build_status_periods(read_staged(spark, source, ENROLMENTS))
    return open_target(spark, target).replace(Layer.REPORT, STATUS_HISTORY, periods_df)
