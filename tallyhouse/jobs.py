"""Registry of the jobs available from the CLI."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from tallyhouse.analytics import (
    access,
    challenges,
    conversion,
    estimates,
    learners,
    networks,
    payments,
    prices,
    products,
    refunds,
    retention,
    revenue,
)
from tallyhouse.audits import deliveries, integrity, plausibility, values
from tallyhouse.incremental import monthly_revenue, status_history, transactions
from tallyhouse.models import classifiers, forecast, recommendations, segments
from tallyhouse.plans import (
    csv_folders,
    event_exports,
    ingest,
    publish,
    refresh,
    reports,
    staging,
    views,
)
from tallyhouse.schemas import (
    CHALLENGES,
    DELIVERIES,
    ENROLMENTS,
    FOLDERS,
    TRANSACTIONS,
    RawTable,
)
from tallyhouse.sources.deliveries import pack_deliveries
from tallyhouse.sources.warehouse import Layer
from tallyhouse.streaming import enrolment_match, loads, sessions, summaries

# Jobs that write their own output tables.
BUILDS = (
    refresh.refresh_from_csv_folder,
    refresh.warehouse_full_refresh,
    refresh.resumable_refresh,
    publish.external_warehouse_publish,
    csv_folders.ingest_csv_folder,
    csv_folders.export_csv_folder,
    pack_deliveries,
    ingest.ingest_csv_exports,
    staging.stage_challenges,
    staging.stage_challenge_participants,
    staging.stage_events,
    staging.stage_event_attendees,
    staging.stage_folders,
    staging.stage_folder_access,
    staging.stage_transactions,
    reports.report_challenge_participants,
    reports.report_transaction_details,
    views.publish_views,
    deliveries.csv_ragged_record_quarantine,
    transactions.merge_transaction_increment,
    monthly_revenue.add_revenue_increment,
    monthly_revenue.monthly_contribution_restate,
    status_history.participant_status_history,
    estimates.approx_active_learners,
    classifiers.challenge_completion_model,
    classifiers.payment_failure_model,
    classifiers.free_to_paid_propensity,
    recommendations.folder_recommendations,
    forecast.revenue_forecast,
)

# Jobs that only return a DataFrame, keyed by output layer. The CLI writes each result to a table named after the job.
QUERIES = {
    Layer.STAGING: (event_exports.conform_event_exports,),
    Layer.AUDIT: (
        deliveries.export_delivery_audit,
        deliveries.export_schema_drift,
        values.raw_value_audit,
        values.json_shape_audit,
        integrity.duplicate_key_audit,
        integrity.orphan_reference_audit,
        integrity.report_revenue_reconciliation,
        plausibility.label_variant_audit,
        plausibility.business_rule_audit,
        plausibility.late_recording_audit,
    ),
    Layer.REPORT: (
        reports.learner_revenue_summary,
        products.country_price_json_normalize,
        products.product_country_prices,
        products.transaction_details_all_products,
        products.event_payment_method_usage,
        products.flexible_price_uplift,
        products.top_products_by_community,
        prices.challenge_price_at_purchase,
        prices.revenue_in_one_currency,
        revenue.revenue_rollup,
        revenue.product_revenue_growth,
        revenue.community_statements,
        challenges.challenge_outcomes,
        challenges.challenge_checkpoint_funnel,
        challenges.challenge_leaderboard,
        challenges.challenge_active_participants,
        access.event_attendance_summary,
        access.event_host_summary,
        access.folder_access_summary,
        access.purchase_access_reconciliation,
        payments.payment_channel_health,
        payments.failed_payment_recovery,
        payments.refund_matches,
        refunds.refund_allocations,
        payments.double_charge_suspects,
        payments.implied_exchange_rates,
        learners.member_insights,
        learners.learner_rfm_scores,
        learners.rolling_active_learners,
        learners.learner_product_mix,
        conversion.free_to_paid_conversion,
        conversion.free_challenge_revenue_attribution,
        retention.subscription_churn,
        retention.learner_cohort_retention,
        networks.products_bought_together,
        networks.community_audience_components,
        networks.product_journey_rank,
        estimates.approx_payment_percentiles,
        estimates.approx_heavy_keys,
        segments.learner_segments,
    ),
}


@dataclass(frozen=True)
class Stream:
    """A streaming job definition. `start` takes the runner, then the named feeds, then the staging lookup tables."""

    start: Callable[..., StreamingQuery]
    feeds: tuple[str, ...] = (TRANSACTIONS.source_name,)
    lookups: tuple[RawTable, ...] = ()


STREAMS = {
    "stream_export_ingest": Stream(loads.start_export_ingest, feeds=(DELIVERIES,)),
    "stream_stage_transactions": Stream(loads.start_transaction_staging),
    "stream_transaction_enrichment": Stream(
        loads.start_transaction_enrichment, lookups=(CHALLENGES, FOLDERS)
    ),
    "stream_monthly_contribution": Stream(summaries.start_monthly_contribution),
    "stream_learner_totals": Stream(summaries.start_learner_totals),
    "stream_payment_failure_windows": Stream(summaries.start_payment_failure_windows),
    "stream_checkout_sessions": Stream(sessions.start_checkout_sessions),
    "stream_purchase_enrolment_match": Stream(
        enrolment_match.start_purchase_enrolment_match,
        feeds=(TRANSACTIONS.source_name, ENROLMENTS.source_name),
    ),
}
