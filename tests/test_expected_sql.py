"""Compare all SQL-expressible batch results with DuckDB on sample, edge-case and empty tables."""

import pytest

from tallymill.catalog import BATCH_JOBS
from tallymill.plans.audience import expected_sql as audience
from tallymill.plans.audience.people import typed_people
from tallymill.plans.bookstore import expected_sql as bookstore
from tallymill.plans.manufacturing import expected_sql as manufacturing
from tallymill.plans.manufacturing.jobs import INPUTS
from tallymill.plans.manufacturing.lines import production_lines, sale_lines
from tallymill.plans.manufacturing.reconciliation import reconcile
from tallymill.plans.manufacturing.reports import ReportOptions
from tallymill.plans.orders import expected_sql as orders
from tallymill.plans.orders.feed_schema import infer_fields
from tallymill.plans.orders.items import validate_orders, order_items
from tallymill.plans.profiling import expected_sql as profiling
from tallymill.plans.ratings import expected_sql as ratings
from tallymill.plans.ratings.lines import star_counts
from tallymill.plans.weblog import expected_sql as weblog
from tallymill.plans.weblog.usage import count_by_endpoint, endpoint_shares
from tallymill.sources.tables import read_table, read_tables
from tests.support import assert_matches_sql, settings

JOB_SQL = {
    "defect_rate_report": manufacturing.DEFECT_RATES_SQL,
    "customer_group_report": manufacturing.CUSTOMER_GROUPS_SQL,
    "qa_detection_report": manufacturing.QA_DETECTION_SQL,
    "quality_stage_counts": manufacturing.STAGE_COUNTS_SQL,
    "complained_quantity": manufacturing.COMPLAINED_QUANTITY_SQL,
    "production_batch_totals": manufacturing.BATCH_TOTALS_SQL,
    "first_batches_preview": manufacturing.FIRST_BATCHES_SQL,
    "batch_quality": manufacturing.BATCH_QUALITY_SQL,
    "defect_ledger": manufacturing.DEFECT_LEDGER_SQL,
    "complaint_matches": manufacturing.COMPLAINT_MATCHES_SQL,
    "complaints_by_group": manufacturing.GROUP_COMPLAINTS_SQL,
    "purchases_by_group": manufacturing.GROUP_PURCHASES_SQL,
    "group_item_summary": manufacturing.GROUP_ITEMS_SQL,
    "defect_cost_inline_prices": manufacturing.DEFECT_COSTS_SQL,
    "quality_input_rejects": manufacturing.INPUT_REJECTS_SQL,
    "unmatched_complaints": manufacturing.UNMATCHED_COMPLAINTS_SQL,
    "discard_order_audit": manufacturing.DISCARD_ORDER_CONFLICTS_SQL,
    "defect_rate_corrected": manufacturing.CORRECTED_DEFECT_RATES_SQL,
    "worst_units_per_item": manufacturing.WORST_UNITS_SQL,
    "batch_stock_balance": manufacturing.STOCK_BALANCE_SQL,
    "recall_customers": manufacturing.RECALL_LIST_SQL,
    "customer_complaint_rates": manufacturing.COMPLAINT_RATES_SQL,
    "linked_unit_groups": manufacturing.LINKED_UNITS_SQL,
    "read_requests": weblog.REQUESTS_SQL,
    "method_hourly_health": weblog.HOURLY_HEALTH_SQL,
    "client_sessions": weblog.CLIENT_SESSIONS_SQL,
    "query_parameter_usage": weblog.PARAMETER_USAGE_SQL,
    "method_flow_rank": weblog.METHOD_RANKS_SQL,
    "order_rejects": orders.ORDER_REJECTS_SQL,
    "current_order_items": orders.CURRENT_ITEMS_SQL,
    "order_totals": orders.ORDER_TOTALS_SQL,
    "product_size_rollup": orders.PRODUCT_ROLLUP_SQL,
    "frequent_product_sets": orders.FREQUENT_SETS_SQL,
    "current_ratings": ratings.CURRENT_RATINGS_SQL,
    "movie_rating_summary": ratings.RATING_SUMMARY_SQL,
    "similar_movies": ratings.SIMILAR_MOVIES_SQL,
    "rating_bias_scores": ratings.BIAS_ADJUSTED_SCORES_SQL,
    "running_avg_range": audience.AVERAGE_BY_DAY_SQL,
    "running_avg_rows": audience.AVERAGE_BY_VISIT_SQL,
    "user_running_avg": audience.USER_RUNNING_MEANS_SQL,
    "rolling_week_avg": audience.WEEK_MEANS_SQL,
    "engagement_by_age": audience.AGE_ENGAGEMENT_SQL,
    "visit_retention_cohorts": audience.WEEKLY_COHORTS_SQL,
    "customer_purchases": bookstore.CUSTOMER_PURCHASES_SQL,
    "customer_purchase_genres": bookstore.PURCHASE_GENRES_SQL,
    "customer_purchase_addresses": bookstore.PURCHASE_ADDRESSES_SQL,
    "purchase_counts_by_address": bookstore.COUNTS_BY_ADDRESS_SQL,
    "sql_over_views": bookstore.CITY_AND_GENDER_REVENUE_SQL,
    "bookstore_join_audit": bookstore.JOIN_OUTCOMES_SQL,
    "address_key_collisions": bookstore.KEY_COLLISIONS_SQL,
    "genre_sales_by_year": bookstore.GENRE_YEARS_SQL,
    "top_customers_per_shop_genre": bookstore.TOP_SPENDERS_SQL,
    "line_file_audit": profiling.LINE_QUALITY_SQL,
    "join_key_skew": profiling.KEY_SKEW_SQL,
}

# Intermediate steps of jobs that read raw files: (input table, transformation, reference SQL).
STEP_SQL = {
    "sale_lines": ("invoices", sale_lines, manufacturing.SALE_LINES_SQL),
    "production_lines": (
        "production_logs",
        production_lines,
        manufacturing.PRODUCTION_LINES_SQL,
    ),
    "endpoint_shares": (
        "access_log",
        lambda lines_df: endpoint_shares(count_by_endpoint(lines_df)),
        weblog.ENDPOINT_SHARES_SQL,
    ),
    "order_items": (
        "order_feed",
        lambda lines_df: order_items(validate_orders(lines_df)),
        orders.ORDER_ITEMS_SQL,
    ),
    "strict_order_items": (
        "order_feed",
        lambda lines_df: order_items(validate_orders(lines_df, strict=True)),
        orders.STRICT_ORDER_ITEMS_SQL,
    ),
    "feed_fields": ("order_feed", infer_fields, orders.FEED_FIELDS_SQL),
    "star_counts": ("rating_lines", star_counts, ratings.STAR_COUNTS_SQL),
    "people": ("people_lines", typed_people, audience.PEOPLE_SQL),
}


@pytest.mark.parametrize("job", JOB_SQL)
def test_job_matches_sql(spark, data_dir, job):
    result_df = BATCH_JOBS[job](spark, data_dir)
    assert_matches_sql(
        result_df, JOB_SQL[job], data_dir, ordered=job.endswith("_report")
    )


@pytest.mark.parametrize("name", STEP_SQL)
def test_step_matches_sql(spark, data_dir, name):
    table, step, sql = STEP_SQL[name]
    assert_matches_sql(step(read_table(spark, data_dir, table)), sql, data_dir)


def test_reconciliation_matches_sql(spark, data_dir):
    audit_df = reconcile(*read_tables(spark, data_dir, *INPUTS), ReportOptions())
    assert_matches_sql(audit_df, manufacturing.RECONCILIATION_SQL, data_dir)


@pytest.mark.parametrize(
    "job",
    [
        "defect_rate_report",
        "read_requests",
        "method_hourly_health",
        "order_totals",
        "rolling_week_avg",
    ],
)
def test_results_do_not_depend_on_session_settings(spark, odd_data, job):
    conf_overrides = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": False,
        "spark.sql.caseSensitive": True,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf_overrides):
        assert_matches_sql(BATCH_JOBS[job](spark, odd_data), JOB_SQL[job], odd_data)
