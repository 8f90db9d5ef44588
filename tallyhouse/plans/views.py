"""The four dashboard views, defined over the staging tables.

The views are written in SQL because a catalog can only store a view as text. Grouping keys and measures are named
expressions so that the streaming and incremental jobs, which maintain the same metrics, can reuse their definitions.

All views count transactions regardless of status and sum amounts regardless of currency.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.commerce import sum_or_zero
from tallyhouse.operators.columns import union_by_name
from tallyhouse.plans.staging import open_source
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import (
    CatalogWarehouse,
    Layer,
    Source,
    TableSource,
    Target,
    open_target,
)


@dataclass(frozen=True)
class Summary:
    """A grouped aggregation, defined as SQL expressions keyed by output column name."""

    keys: Mapping[str, str]
    measures: Mapping[str, str]

    def sql(self, relation: str) -> str:
        """Build the SQL query that aggregates a table or subquery."""
        select_list = ", ".join(
            f"{expression} AS {name}"
            for name, expression in {**self.keys, **self.measures}.items()
        )
        return f"SELECT {select_list} FROM {relation} GROUP BY {', '.join(self.keys.values())}"

    def of(self, df: DataFrame) -> DataFrame:
        """Apply the aggregation to a batch or streaming DataFrame."""
        grouped = df.groupBy(
            *(F.expr(expression).alias(name) for name, expression in self.keys.items())
        )
        return grouped.agg(
            *(
                F.expr(expression).alias(name)
                for name, expression in self.measures.items()
            )
        )


# Refunds are negative, so they count as neither paid nor unpaid.
_PAID_COUNT = "count_if(amount_paid > 0)"
_UNPAID_COUNT = "count_if(coalesce(amount_paid, 0) = 0)"

_MONTH_AND_TYPE = {
    "year": "bigint(year(transactioncreatedat))",
    "month": "bigint(month(transactioncreatedat))",
    "product_type": "purchasetype",
}

LEARNER_TRANSACTIONS = Summary(
    keys={"learnerobjectid": "learnerobjectid", "product_type": "purchasetype"},
    measures={
        "total_transactions": "count(*)",
        "paid_transactions": _PAID_COUNT,
        "unpaid_transactions": _UNPAID_COUNT,
        "total_amount_spent": "sum(amount_paid)",
        "transaction_statuses": "sort_array(collect_set(status))",
        "first_transaction": "min(transactioncreatedat)",
        "last_transaction": "max(transactioncreatedat)",
    },
)

LEARNER_FREE_CHALLENGES = Summary(
    keys={"learnerobjectid": "learnerobjectid"},
    measures={
        "free_challenges_joined": "count(DISTINCT programobjectid)",
        "challenge_titles": "sort_array(collect_set(challenge_title))",
        "first_joined_date": "min(joined_date)",
        "last_joined_date": "max(joined_date)",
    },
)

MONTHLY_ACTIONS = Summary(
    keys=_MONTH_AND_TYPE,
    measures={
        "total_product_actions": "count(*)",
        "paid_product_actions": _PAID_COUNT,
        "free_product_actions": _UNPAID_COUNT,
        # Multiply before dividing so that exact halves avoid floating-point error and round up.
        "paid_percentage": f"round(100 * {_PAID_COUNT} / count(*), 2)",
        "free_percentage": f"round(100 * {_UNPAID_COUNT} / count(*), 2)",
    },
)

MONTHLY_REVENUE = Summary(
    keys=_MONTH_AND_TYPE,
    measures={
        "total_transactions": "count(*)",
        "paid_count": _PAID_COUNT,
        # Stricter than _UNPAID_COUNT: a null amount does not count as free.
        "free_count": "count_if(amount_paid = 0)",
        "total_revenue": "sum(amount_paid)",
    },
)

# The window spans the rows of MONTHLY_REVENUE, one per month and product type. Amounts have two decimal places, so a
# grand total within 1e-4 of zero is floating-point error from charges and refunds that cancel out.
REVENUE_PERCENT = "if(abs(sum(total_revenue) OVER ()) < 1e-4, NULL, 100 * total_revenue / sum(total_revenue) OVER ())"

# The hash join key is redundant, but lets Spark split a skewed challenge across tasks; see `skew_aware_join`.
_FREE_ENROLMENTS = """
    {challenge_participants}
    JOIN (SELECT DISTINCT _id AS free_id, title AS challenge_title FROM {challenge} WHERE minamount = 0)
    ON programobjectid = free_id AND xxhash64(programobjectid) = xxhash64(free_id)
"""

VIEWS = {
    "learner_transaction_summary": LEARNER_TRANSACTIONS.sql("{raw_transaction}"),
    "learner_free_product_actions": LEARNER_FREE_CHALLENGES.sql(_FREE_ENROLMENTS),
    "product_type_contribution_monthly": (
        f"SELECT * FROM ({MONTHLY_ACTIONS.sql('{raw_transaction}')}) ORDER BY {', '.join(_MONTH_AND_TYPE)}"
    ),
    "product_contribution_summary": (
        f"SELECT *, {REVENUE_PERCENT} AS revenue_percent FROM ({MONTHLY_REVENUE.sql('{raw_transaction}')})"
    ),
}

_ACTION_COUNT_COLUMNS = (
    "total_transactions",
    "free_challenges_joined",
    "total_product_actions",
)
_AMOUNT_COLUMNS = ("total_amount_spent", "total_revenue")


def with_revenue_percent(monthly_revenue: DataFrame) -> DataFrame:
    """Add each row's percentage of total revenue across all months to the output of `MONTHLY_REVENUE`."""
    return monthly_revenue.withColumn("revenue_percent", F.expr(REVENUE_PERCENT))


def define_views(table_source: TableSource) -> dict[str, DataFrame]:
    """Create or replace all four views and return them keyed by name."""
    return {
        name: table_source.define_view(name, query) for name, query in VIEWS.items()
    }


def publish_views(spark: SparkSession, target: Target) -> None:
    """Persist the four views: as permanent views for a catalog target, otherwise as report tables."""
    warehouse = open_target(spark, target)
    views = define_views(warehouse)
    if not isinstance(warehouse, CatalogWarehouse):
        run_concurrently(
            spark,
            {
                name: partial(warehouse.replace, Layer.REPORT, name, views[name])
                for name in views
            },
        )


def compute_view_totals(spark: SparkSession) -> DataFrame:
    """Return the current row count, action total and amount total for each of the session's four views."""

    def aggregate_view(name: str) -> DataFrame:
        view = spark.table(name)
        action_col = next(
            column for column in view.columns if column in _ACTION_COUNT_COLUMNS
        )
        amount_col = next(
            (column for column in view.columns if column in _AMOUNT_COLUMNS),
            F.lit(None).cast("double"),
        )
        return view.select(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            sum_or_zero(action_col).alias("action_total"),
            F.sum(amount_col).alias("amount_total"),
        )

    return union_by_name(map(aggregate_view, VIEWS))


def _define_view(spark: SparkSession, source: Source, name: str) -> DataFrame:
    return open_source(spark, source).define_view(name, VIEWS[name])


def learner_transaction_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Define the view of each learner's paid and unpaid transactions, spending and statuses by product type."""
    return _define_view(spark, source, "learner_transaction_summary")


def learner_free_product_actions(spark: SparkSession, source: Source) -> DataFrame:
    """Define the view of free challenges (minimum price of zero) joined by each learner."""
    return _define_view(spark, source, "learner_free_product_actions")


def product_type_contribution_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Define the view of paid and free action counts and percentages, ordered by month and product type."""
    return _define_view(spark, source, "product_type_contribution_monthly")


def product_contribution_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Define the view of revenue by month and product type, with each group's share of total revenue."""
    return _define_view(spark, source, "product_contribution_summary")
