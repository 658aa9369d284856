"""Profile, enrichment and fraud queries agree with independent DuckDB statements."""

import pytest

from compare import assert_same_rows
from eventflow.plans import customers as U

CASES = [
    ("current_user_profiles", U.current_user_profiles, U.CURRENT_USER_PROFILES_SQL),
    ("enrich_events", U.enrich_events, U.ENRICH_EVENTS_SQL),
    ("enriched_abandoned_alerts", U.enriched_abandoned_alerts, U.ENRICHED_ABANDONED_ALERTS_SQL),
    ("events_with_past_profile", U.events_with_past_profile, U.EVENTS_WITH_PAST_PROFILE_SQL),
    ("timed_behavior_patterns", U.timed_behavior_patterns, U.TIMED_BEHAVIOR_PATTERNS_SQL),
    ("weekly_user_retention", U.weekly_user_retention, U.WEEKLY_USER_RETENTION_SQL),
    ("cart_velocity", U.cart_velocity, U.CART_VELOCITY_SQL),
    ("purchase_velocity", U.purchase_velocity, U.PURCHASE_VELOCITY_SQL),
    ("ip_purchase_velocity", U.ip_purchase_velocity, U.IP_PURCHASE_VELOCITY_SQL),
    ("past_behavior", U.past_behavior, U.PAST_BEHAVIOR_SQL),
    ("fraud_review_queue", U.fraud_review_queue, U.FRAUD_REVIEW_QUEUE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, duck, name, query, sql):
    assert_same_rows(query(spark, sf), duck, sql, name)


@pytest.mark.parametrize("steps,missing", [
    ((("ad_impression", None), ("ad_click", 10), ("add_to_cart", 60), ("add_to_cart", 60)), ("checkout_start", 600)),
    ((("add_to_cart", None), ("add_to_cart", 3600), ("add_to_cart", 86400)), ("purchase", 0)),
], ids=["four steps", "one type"])
def test_other_patterns(spark, sf, duck, steps, missing):
    got = U.timed_behavior_patterns(spark, sf, tuple((t, s and f"{s} seconds") for t, s in steps), (missing[0], f"{missing[1]} seconds"))
    assert_same_rows(got, duck, U.timed_patterns_sql(steps, missing))
