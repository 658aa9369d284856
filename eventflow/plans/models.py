"""Model queries: journey conversion propensity and purchase anomaly scores."""

from __future__ import annotations

import logging

from eventflow.operators import models as M
from eventflow.operators import recommend as R
from eventflow.operators.validate import valid_events
from eventflow.sources.tables import read_raw_events, read_table

log = logging.getLogger(__name__)


def conversion_propensity_model(spark, folder, horizon="2 minutes", open_after="1 hour", as_of=None):
    """Purchase probability per journey from its early activity; open journeys are scored."""
    return M.conversion_propensity(valid_events(read_raw_events(spark, folder)),
                                   read_table(spark, folder, "user_profiles"), horizon, open_after, as_of)


def purchase_anomaly_model(spark, folder, min_history: int = 3, threshold: float = 3.0):
    """Each purchase scored against its user's earlier rhythm and the purchases from its IP address."""
    events = valid_events(read_raw_events(spark, folder), ("user_id", "event_type", "ts"))
    return M.purchase_anomalies(events, read_table(spark, folder, "user_profiles"), min_history, threshold)


def _carts(spark, folder):
    return R.cart_counts(valid_events(read_raw_events(spark, folder), ("user_id", "event_type", "product_id"), ("add_to_cart",)))


def product_recommendations(spark, folder, k: int = 10):
    """Up to ``k`` new products for each user, learned from all carts.

    The log reports how often such offers, and a plain list of the most carted products,
    would have named a product held out from a user's cart.
    """
    for row in recommendation_hits(spark, folder, k).collect():
        log.warning("%s offers name %s of %s held-out products", row["offers"], row["found"], row["held_out"])
    return R.recommend_products(_carts(spark, folder), k)


def cart_offer_rules(spark, folder, min_baskets: int = 3):
    """What to offer to someone whose cart holds certain products, from all journeys' carts together."""
    added = valid_events(read_raw_events(spark, folder), ("tracking_id", "product_id"), ("add_to_cart",))
    return R.cart_offer_rules(added.filter("tracking_id IS NOT NULL"), min_baskets)


def recommendation_hits(spark, folder, k: int = 10):
    """How often ``k`` learned offers name a held-out cart product, beside the ``k`` most carted products."""
    return R.held_out_hits(_carts(spark, folder), k)
