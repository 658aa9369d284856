"""Event queries agree row for row with independent DuckDB statements."""

import pytest

from compare import assert_same_rows
from eventflow.plans import events as E

CASES = [
    ("validate_events", E.validate_events, E.VALIDATE_EVENTS_SQL),
    ("checkout_events", E.checkout_events, E.CHECKOUT_EVENTS_SQL),
    ("purchase_events", E.purchase_events, E.PURCHASE_EVENTS_SQL),
    ("events_keyed_by_user", E.events_keyed_by_user, E.EVENTS_KEYED_BY_USER_SQL),
    ("abandoned_checkouts", E.abandoned_checkouts, E.ABANDONED_CHECKOUTS_SQL),
    ("latest_checkouts", E.latest_checkouts, E.LATEST_CHECKOUTS_SQL),
    ("pending_checkouts", E.pending_checkouts, E.PENDING_CHECKOUTS_SQL),
    ("join_checkouts_purchases", E.join_checkouts_purchases, E.JOIN_CHECKOUTS_PURCHASES_SQL),
    ("unmatched_checkouts", E.unmatched_checkouts, E.UNMATCHED_CHECKOUTS_SQL),
    ("retargeting_candidates", E.retargeting_candidates, E.RETARGETING_CANDIDATES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, duck, name, query, sql):
    assert_same_rows(query(spark, sf), duck, sql, name)
