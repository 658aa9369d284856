"""Campaign decisions: credit, budget, sudden drops and reach."""

from __future__ import annotations

from eventflow.operators import campaigns as C
from eventflow.operators.validate import valid_events
from eventflow.session import new_work_dir
from eventflow.sources.sinks import published
from eventflow.sources.tables import read_raw_events, read_table

DROPS_TOPIC = "campaign-click-drops"


def campaign_removal_credit(spark, folder):
    """Purchases shared among campaigns by how many would be lost without each of them."""
    events = valid_events(read_raw_events(spark, folder), ("user_id", "ts", "event_type", "campaign_id"), ("ad_click", "purchase"))
    return C.campaign_removal_credit(events)


def budget_by_chance_of_best(spark, folder, total: float = 1_000_000.0, prior: float = 100):
    """A budget split by each campaign's chance to sell best, given how few or many clicks its rate rests on."""
    return C.budget_by_chance_of_best(valid_events(read_raw_events(spark, folder)), total, prior)


def campaign_click_drops(spark, folder, drop: float = 0.5, limit: float = 10, destination: str | None = None,
                         kafka_options: dict | None = None):
    """Hours in which a campaign is clicked much less than before; each is also published to the campaign-click-drops topic.

    Without ``destination`` a fresh folder under the checkpoint root stands in for the topic.
    """
    events = valid_events(read_raw_events(spark, folder), ("tracking_id", "ts", "event_type", "campaign_id"), (C.IMPRESSION, C.CLICK))
    return published(C.campaign_click_drops(events, C.stored_ad_events(read_table(spark, folder, "event_log")), drop, limit),
                     C.click_drop_messages, DROPS_TOPIC, destination, kafka_options)


def campaign_reach_by_period(spark, folder, periods=(("2025-03-03T00:00:00Z", "2025-03-10T00:00:00Z"),
                                                     ("2025-03-10T00:00:00Z", "2025-03-31T00:00:00Z"),
                                                     ("2025-03-03T00:00:00Z", "2025-03-31T00:00:00Z"),
                                                     ("2025-03-05T07:00:00Z", "2025-03-06T19:00:00Z")), summaries: str | None = None):
    """People that each campaign reached in any period, and how many of them bought, from stored hourly summaries.

    The topic's events are added to the table at ``summaries``, a fresh one by default.
    """
    path = summaries or new_work_dir(spark, "hourly-users")
    C.add_hourly_users(valid_events(read_raw_events(spark, folder)), path)
    return C.campaign_reach(spark.read.parquet(path), list(periods))
