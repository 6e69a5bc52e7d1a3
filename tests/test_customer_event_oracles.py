"""Customer and click-stream marts against reference SQL."""

import pytest

from atelier.plans import customers, events
from tests.oracle import assert_matches, duck

CASES = [
    ("customer_clv", customers.run_customer_clv, customers.CUSTOMER_CLV_SQL),
    ("purchase_frequency", customers.run_purchase_frequency, customers.PURCHASE_FREQUENCY_SQL),
    ("rfm", customers.run_rfm, customers.RFM_SQL),
    ("customer_engagement", customers.run_customer_engagement, customers.CUSTOMER_ENGAGEMENT_SQL),
    ("customer_demographics", customers.run_customer_demographics, customers.CUSTOMER_DEMOGRAPHICS_SQL),
    ("trailing_window_spend", customers.run_trailing_window_spend, customers.TRAILING_WINDOW_SPEND_SQL),
    ("order_behavior", customers.run_order_behavior, customers.ORDER_BEHAVIOR_SQL),
    ("top_category", customers.run_top_category, customers.TOP_CATEGORY_SQL),
    ("top_k_categories", customers.run_top_k_categories, customers.TOP_K_CATEGORIES_SQL),
    ("channel_preference", customers.run_channel_preference, customers.CHANNEL_PREFERENCE_SQL),
    ("rfm_quintiles", customers.run_rfm_quintiles, customers.RFM_QUINTILES_SQL),
    ("loyalty_summary", customers.run_loyalty_summary, customers.LOYALTY_SUMMARY_SQL),
    ("customer_history", customers.run_customer_history, customers.CUSTOMER_HISTORY_SQL),
    ("conform_customers", customers.run_conform_customers, customers.CONFORM_CUSTOMERS_SQL),
    ("events_enriched", events.run_events_enriched, events.EVENTS_ENRICHED_SQL),
    ("event_type_counts", events.run_event_type_counts, events.EVENT_TYPE_COUNTS_SQL),
    ("events_per_hour", events.run_events_per_hour, events.EVENTS_PER_HOUR_SQL),
    ("event_stats", events.run_event_stats, events.EVENT_STATS_SQL),
    ("funnel_metrics", events.run_funnel_metrics, events.FUNNEL_METRICS_SQL),
    ("funnel_by_article_users", events.run_funnel_by_article_users, events.FUNNEL_BY_ARTICLE_USERS_SQL),
    ("sessionize", events.run_sessionize, events.SESSIONIZE_SQL),
    ("session_paths", events.run_session_paths, events.SESSION_PATHS_SQL),
    ("session_counts", events.run_session_counts, events.SESSION_COUNTS_SQL),
    ("latest_events", events.run_latest_events, events.LATEST_EVENTS_SQL),
    ("event_search", events.run_event_search, events.EVENT_SEARCH_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, data_root, folder, name, run, sql):
    base = f"{data_root}/{folder}"
    assert_matches(run(spark, base), duck(base), sql, rel=1e-9, abs_=1e-6)
