"""Shared business definitions, implemented as expressions over staged columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS = "Success"
FAILED = "Failed"

# Sort key for a transaction's exported versions: the highest is the latest, and nulls sort lowest. Ties are broken
# by content, so the result is independent of arrival order.
VERSION_ORDER = (
    "updatedat",
    "status",
    "amount_paid",
    "transactioncreatedat",
    "learnerobjectid",
    "entityobjectid",
    "purchasetype",
)


def is_success() -> Column:
    """Return whether the transaction succeeded. Includes free checkouts and refunds."""
    return F.col("status") == SUCCESS


def is_failure() -> Column:
    """Return whether the transaction was declined. Excludes pending and expired transactions."""
    return F.col("status") == FAILED


def is_payment() -> Column:
    """Return whether the transaction succeeded with a positive amount paid."""
    return is_success() & (F.col("amount_paid") > 0)


def is_refund() -> Column:
    """Return whether the transaction succeeded with a negative amount paid."""
    return is_success() & (F.col("amount_paid") < 0)


def is_resolved_payment_attempt() -> Column:
    """Return whether the transaction has a positive original amount and either succeeded or failed."""
    return F.col("status").isin(SUCCESS, FAILED) & (F.col("originalamount") > 0)


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
