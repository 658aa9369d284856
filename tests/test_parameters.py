"""Queries at their alternative parameters agree with the reference statements."""

import pytest

from compare import assert_same_rows
from eventflow.plans import customers as U
from eventflow.plans import events as E
from eventflow.plans import journeys as J
from eventflow.plans.reference_sql import with_events

SIX_HOURS = "INTERVAL 21600 SECOND"

CASES = [
    ("abandoned_6h", lambda s, f: E.abandoned_checkouts(s, f, timeout="6 hours"),
     E.ABANDONED_CHECKOUTS_SQL.replace("INTERVAL 30 SECOND", SIX_HOURS)),
    ("pending_6h", lambda s, f: E.pending_checkouts(s, f, timeout="6 hours"),
     E.PENDING_CHECKOUTS_SQL.replace("INTERVAL 30 SECOND", SIX_HOURS)),
    ("campaign_abandonment_6h", lambda s, f: J.campaign_abandonment_rate(s, f, timeout="6 hours"),
     J.CAMPAIGN_ABANDONMENT_RATE_SQL.replace("INTERVAL 30 SECOND", SIX_HOURS)),
    ("enriched_alerts_6h", lambda s, f: U.enriched_abandoned_alerts(s, f, timeout="6 hours"),
     U.ENRICHED_ABANDONED_ALERTS_SQL.replace("INTERVAL 30 SECOND", SIX_HOURS)),
    ("join_6h", lambda s, f: E.join_checkouts_purchases(s, f, window="6 hours"),
     E.JOIN_CHECKOUTS_PURCHASES_SQL.replace("<= 10000000", "<= 21600000000")),
    ("unmatched_6h", lambda s, f: E.unmatched_checkouts(s, f, window="6 hours"),
     E.UNMATCHED_CHECKOUTS_SQL.replace("<= 10000000", "<= 21600000000")),
    ("retargeting_6h", lambda s, f: E.retargeting_candidates(s, f, wait="6 hours"),
     E.RETARGETING_CANDIDATES_SQL.replace("INTERVAL 10 MINUTE", "INTERVAL 6 HOUR")),
    ("cart_velocity_3_24h", lambda s, f: U.cart_velocity(s, f, n=3, within="24 hours"),
     with_events(U._velocity_sql("add_to_cart", "user_id", 86400, 3))),
    ("purchase_velocity_2_24h", lambda s, f: U.purchase_velocity(s, f, n=2, within="24 hours"),
     with_events(U._velocity_sql("purchase", "user_id", 86400, 2))),
    ("ip_velocity_5_1h", lambda s, f: U.ip_purchase_velocity(s, f, n=5, within="1 hour"),
     U.IP_PURCHASE_VELOCITY_SQL.replace("INTERVAL 10 SECOND", "INTERVAL 3600 SECOND")
     .replace("count >= 50", "count >= 5")),
    ("dropoff_036", lambda s, f: J.dropoff_alerts(s, f, below=0.36),
     J.DROPOFF_ALERTS_SQL.replace("< 0.20", "< 0.36")),
    ("funnel_by_user", lambda s, f: J.funnel_conversion(s, f, unit="user_id"),
     J.FUNNEL_CONVERSION_SQL.replace("SELECT tracking_id, bool_or", "SELECT user_id, bool_or")
     .replace("WHERE tracking_id IS NOT NULL GROUP BY tracking_id", "WHERE user_id IS NOT NULL GROUP BY user_id")),
]


def test_variants_differ_from_defaults():
    for name, _query, sql in CASES:
        assert sql not in (E.ABANDONED_CHECKOUTS_SQL, E.PENDING_CHECKOUTS_SQL, J.CAMPAIGN_ABANDONMENT_RATE_SQL,
                           U.ENRICHED_ABANDONED_ALERTS_SQL, E.JOIN_CHECKOUTS_PURCHASES_SQL,
                           E.UNMATCHED_CHECKOUTS_SQL, E.RETARGETING_CANDIDATES_SQL, U.IP_PURCHASE_VELOCITY_SQL,
                           J.DROPOFF_ALERTS_SQL, J.FUNNEL_CONVERSION_SQL), name


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_alternative_parameters(spark, sf, duck, name, query, sql):
    df = query(spark, sf)
    assert_same_rows(df, duck, sql, name)
