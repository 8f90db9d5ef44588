"""Tests that physical plans include the optimizations the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import challenges, learners, products, revenue
from tallyhouse.audits.integrity import orphan_reference_audit
from tallyhouse.plans import reports, views
from tallyhouse.plans.staging import read_staged, stage_transactions
from tallyhouse.schemas import EVENTS, PRODUCT_TABLES, RAW_TABLES
from tallyhouse.session import session_settings
from tests.support import get_final_plan

# Thresholds are scaled down so that Spark plans a few thousand rows like tables that are too large to broadcast.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Write a snapshot in which one learner and one challenge each account for half of the rows."""
    snapshot_dir = tmp_path_factory.mktemp("skewed")
    product_id_expr = "if(id % 2 = 0, 0, id % 101)"
    column_exprs = {
        **dict.fromkeys(
            ["entityobjectid", "programobjectid", "eventobjectid", "folderobjectid"],
            product_id_expr,
        ),
        "_id": "id",
        "learnerobjectid": "if(id % 4 < 2, 0, id % 997)",
        "purchasetype": "'CHALLENGE'",
        "status": "'Success'",
        "amount_paid": "abs(hash(id))",
        "pricetype": "'FLEXIBLE'",
        "suggestedamount": "5",
        "minamount": "0",
    }
    for table in RAW_TABLES.values():
        ids = spark.range(
            100 if table in PRODUCT_TABLES.values() else 10_000, numPartitions=4
        )
        df = ids.select(
            *(
                F.expr(f"string({column_exprs.get(name, 'NULL')})").alias(name)
                for name in table.columns
            )
        )
        df.write.parquet(str(snapshot_dir / f"{table.source_name}.parquet"))
    return str(snapshot_dir)


def make_lazy_report_job(report):
    return lambda spark, source: report.build(
        *(read_staged(spark, source, table) for table in report.inputs)
    )


@pytest.mark.parametrize(
    ("job", "hot_joins"),
    [
        (make_lazy_report_job(reports.PARTICIPANT_REPORT), 1),
        (make_lazy_report_job(reports.TRANSACTION_REPORT), 3),
        (views.learner_free_product_actions, 1),
        (products.transaction_details_all_products, 1),
        (products.flexible_price_uplift, 1),
        (learners.member_insights, 1),
        (orphan_reference_audit, 4),
    ],
)
def test_hot_key_joins_use_skew_join_optimization(spark, skewed, job, hot_joins):
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        assert get_final_plan(job(spark, skewed)).count("Join(skew=true)") == hot_joins


@pytest.mark.parametrize("table", RAW_TABLES)
def test_staging_has_no_shuffles_or_python_udfs(spark, messy, table):
    assert not re.search(
        "Exchange|Python", get_final_plan(read_staged(spark, messy, RAW_TABLES[table]))
    )


def test_json_array_is_parsed_once_for_all_flattened_columns(spark, messy):
    plan = get_final_plan(
        read_staged(spark, messy, EVENTS).select(
            "paymentmethod_values", "paymentmethod_icons"
        )
    )
    assert len(re.findall("from_json|JsonToStructs", plan)) == 1


def test_staging_table_scan_uses_predicate_pushdown_and_column_pruning(
    spark, messy, warehouse
):
    stage_transactions(spark, messy, warehouse)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(revenue.product_revenue_growth(spark, warehouse))
    assert "EqualTo(status,Success)" in plan and "GreaterThan(amount_paid,0.0)" in plan
    assert (
        "struct<purchasetype:string,status:string,amount_paid:double,transactioncreatedat:timestamp>"
        in plan
    )


def test_leaderboard_applies_window_group_limit_before_shuffle(spark, messy):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_final_plan(challenges.challenge_leaderboard(spark, messy)),
    )
