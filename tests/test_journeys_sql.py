"""Journey and campaign reports agree row for row with independent DuckDB statements."""

import pytest

from compare import assert_same_rows
from eventflow.plans import journeys as J

CASES = [
    ("journey_summary", J.journey_summary, J.JOURNEY_SUMMARY_SQL),
    ("funnel_conversion", J.funnel_conversion, J.FUNNEL_CONVERSION_SQL),
    ("funnel_by_segment", J.funnel_by_segment, J.FUNNEL_BY_SEGMENT_SQL),
    ("funnel_over_event_table", J.funnel_over_event_table, J.FUNNEL_OVER_EVENT_TABLE_SQL),
    ("dropoff_alerts", J.dropoff_alerts, J.DROPOFF_ALERTS_SQL),
    ("abandoned_products", J.abandoned_products, J.ABANDONED_PRODUCTS_SQL),
    ("top_abandoned_products", J.top_abandoned_products, J.TOP_ABANDONED_PRODUCTS_SQL),
    ("frequent_abandoners", J.frequent_abandoners, J.FREQUENT_ABANDONERS_SQL),
    ("cart_reminders", J.cart_reminders, J.CART_REMINDERS_SQL),
    ("campaign_conversion", J.campaign_conversion, J.CAMPAIGN_CONVERSION_SQL),
    ("reallocate_budget", J.reallocate_budget, J.REALLOCATE_BUDGET_SQL),
    ("drop_bounced_journeys", J.drop_bounced_journeys, J.DROP_BOUNCED_JOURNEYS_SQL),
    ("journey_path_counts", J.journey_path_counts, J.JOURNEY_PATH_COUNTS_SQL),
    ("daily_campaign_report", J.daily_campaign_report, J.DAILY_CAMPAIGN_REPORT_SQL),
    ("user_lifetime_summary", J.user_lifetime_summary, J.USER_LIFETIME_SUMMARY_SQL),
    ("campaign_abandonment_rate", J.campaign_abandonment_rate, J.CAMPAIGN_ABANDONMENT_RATE_SQL),
    ("multi_touch_attribution", J.multi_touch_attribution, J.MULTI_TOUCH_ATTRIBUTION_SQL),
    ("checkout_recovery_rate", J.checkout_recovery_rate, J.CHECKOUT_RECOVERY_RATE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, duck, name, query, sql):
    assert_same_rows(query(spark, sf), duck, sql, name)
