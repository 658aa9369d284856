"""Campaign credit, budget, drops and reach against direct computations."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from fixtures import event, raw_frame
from eventflow.operators import campaigns as C
from eventflow.operators.validate import valid_events
from eventflow.plans import campaigns
from eventflow.plans.reference_sql import with_events


def credit_by_removal(paths):
    """Solves the chain anew without each campaign. A path is its campaigns and whether it ended in a purchase."""
    names = sorted({c for clicked, _ in paths for c in clicked})
    moves = defaultdict(lambda: defaultdict(int))
    for clicked, bought in paths:
        for a, b in zip(["start", *clicked], [*clicked, "buy" if bought else "end"]):
            moves[a][b] += 1

    def chance(removed=None):
        places = ["start", *names]
        matrix, target = np.eye(len(places)), np.zeros(len(places))
        for i, place in enumerate(places):
            total = sum(moves[place].values())
            for to, n in moves[place].items():
                if to == "buy":
                    target[i] = n / total
                elif to not in ("end", removed):
                    matrix[i, places.index(to)] -= n / total
        return np.linalg.solve(matrix, target)[0]

    bought = sum(b for _, b in paths)
    effects = {c: 1 - chance(c) / chance() if bought else 0.0 for c in names}
    return {c: (e, bought * e / sum(effects.values()) if bought else 0.0) for c, e in effects.items()}


def user_paths(events):
    users = defaultdict(list)
    for user, ts, kind, event_id, campaign in events:
        users[user].append((ts, kind == "purchase", event_id, campaign))
    for steps in users.values():
        path = []
        for _, is_purchase, _, campaign in sorted(steps):
            if not is_purchase:
                path.append(campaign)
            elif path:
                yield path, True
                path = []
        if path:
            yield path, False


def test_removal_credit(spark, sf, duck):
    rows = duck.sql(with_events("SELECT user_id, ts, event_type, event_id, campaign_id FROM valid "
                                "WHERE event_type IN ('ad_click', 'purchase')")).fetchall()
    got = {r.campaign_id: (r.removal_effect, r.credit) for r in campaigns.campaign_removal_credit(spark, sf).collect()}
    want = credit_by_removal(list(user_paths(rows)))
    assert got.keys() == want.keys()
    assert all(got[c] == pytest.approx(want[c], abs=1e-8) for c in want)


def test_removal_credit_without_purchases(spark):
    events = valid_events(raw_frame(spark, [event("a", "ad_click", 1), event("b", "ad_click", 2, campaign_id="c2")]))
    assert sorted(map(tuple, C.campaign_removal_credit(events).collect())) == [("c1", 0.0, 0.0), ("c2", 0.0, 0.0)]
    assert C.campaign_removal_credit(events.limit(0)).count() == 0


def test_chance_of_best_of_two_equals_closed_form():
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    for a1, b1, a2, b2 in ((3, 40, 5, 50), (1, 1, 1, 1), (200, 9000, 180, 9000), (1, 500, 60, 4000)):
        second = sum(math.exp(log_beta(a1 + i, b1 + b2) - math.log(b2 + i) - log_beta(1 + i, b2) - log_beta(a1, b1)) for i in range(a2))
        alpha, beta = np.array([a1, a2], float), np.array([b1, b2], float)
        assert C.chances_of_best(alpha, beta, alpha, beta, np.arange(2)) == pytest.approx([1 - second, second], abs=2e-4)


def test_budget_does_not_follow_one_lucky_click(spark, sf):
    made = [event(f"i{n}", "ad_click", n, tracking_id=f"t{n}", campaign_id="big") for n in range(300)]
    made += [event(f"p{n}", "purchase", n + 1, tracking_id=f"t{n}") for n in range(30)]
    made += [event("x", "ad_click", 1, tracking_id="x", campaign_id="lucky"), event("y", "purchase", 2, tracking_id="x")]
    rows = {r.campaign_id: r for r in C.budget_by_chance_of_best(valid_events(raw_frame(spark, made)), 100.0).collect()}
    assert (rows["lucky"].clicked, rows["lucky"].bought) == (1, 1) and rows["lucky"].budget < 65
    given = campaigns.budget_by_chance_of_best(spark, sf).collect()
    assert sum(r.share for r in given) == pytest.approx(1) and sum(r.budget for r in given) == pytest.approx(1e6)
    random = np.random.default_rng(2)
    common = sum(r.bought for r in given) / sum(r.clicked for r in given)
    draws = random.beta([r.bought + 100 * common for r in given], [r.clicked - r.bought + 100 * (1 - common) for r in given], (200_000, len(given)))
    drawn = np.bincount(draws.argmax(axis=1), minlength=len(given)) / len(draws)
    assert np.abs(drawn - [r.share for r in given]).max() < 0.003
    no_sales = valid_events(raw_frame(spark, [event("a", "ad_click", 1), event("b", "ad_click", 1, tracking_id="u", campaign_id="c2")]))
    assert {(r.rate, r.share) for r in C.budget_by_chance_of_best(no_sales).collect()} == {(0.0, 0.5)}


def drops_by_hand(usual, hourly, drop, limit):
    for campaign, hours in hourly.items():
        p, score = usual.get(campaign, 0), 0.0
        for hour, (views, clicked) in sorted(hours.items()) if 0 < p < 1 else ():
            if score == 0:
                since, seen, hit = hour, 0, 0
            seen, hit = seen + views, hit + clicked
            score = max(0.0, score + clicked * math.log(1 - drop) + (views - clicked) * math.log((1 - p * (1 - drop)) / (1 - p)))
            if score >= limit:
                yield campaign, hour, since, seen, hit, round(p, 9), round(score, 6)
                score = 0.0


def test_click_drops(spark, sf, duck):
    pairs = """SELECT campaign_id, min(ts) FILTER (event_type = 'ad_impression') AS seen, bool_or(event_type = 'ad_click') AS clicked
               FROM {} WHERE event_type IN ('ad_impression', 'ad_click') GROUP BY tracking_id, campaign_id HAVING seen IS NOT NULL"""
    log = """(SELECT tracking_id, event_type, epoch_ms(0) AS ts, json_extract_string(event_data, '$.campaign_id') AS campaign_id
              FROM event_log WHERE tracking_id <> '' AND json_type(event_data, '$.campaign_id') = 'VARCHAR')"""
    usual = dict(duck.sql(f"SELECT campaign_id, avg(clicked::int) FROM ({pairs.format(log)}) GROUP BY 1").fetchall())
    hourly = defaultdict(dict)
    for campaign, hour, views, clicked in duck.sql(with_events(
            f"SELECT campaign_id, date_trunc('hour', seen), count(*), count(*) FILTER (clicked) "
            f"FROM ({pairs.format('(SELECT * FROM valid WHERE tracking_id IS NOT NULL)')}) GROUP BY ALL")).fetchall():
        hourly[campaign][hour.astimezone(dt.timezone.utc).replace(tzinfo=None) if hour.tzinfo else hour] = (views, clicked)
    for limit in (3, 1):
        rows = campaigns.campaign_click_drops(spark, sf, limit=limit).selectExpr(
            "campaign_id", "cast(hour_start AS timestamp_ntz)", "cast(since AS timestamp_ntz)", "views", "clicked", "round(usual_rate, 9)",
            "round(score, 6)").collect()
        assert sorted(map(tuple, rows)) == sorted(drops_by_hand(usual, hourly, 0.5, limit))
    assert rows


def test_a_planted_drop_is_found_and_steady_clicks_are_not(spark):
    """Made-up views: 40 an hour, half of them clicked, until campaign c1 is hardly clicked from the third hour on."""
    def views(campaign, hour, clicked, prefix):
        for n in range(40):
            journey = f"{prefix}{campaign}{hour}-{n}"
            yield event("i" + journey, "ad_impression", 3600 * hour + n, tracking_id=journey, campaign_id=campaign)
            if n < clicked:
                yield event("c" + journey, "ad_click", 3600 * hour + n + 1, tracking_id=journey, campaign_id=campaign)

    usual = [e for c in ("c1", "c2") for h in range(5) for e in views(c, h, 20, "old")]
    new = [e for h in range(6) for c in ("c1", "c2") for e in views(c, h, 4 if c == "c1" and h >= 2 else 20, "new")]
    history, events = (valid_events(raw_frame(spark, values)) for values in (usual, new))
    rows = C.campaign_click_drops(events, history).collect()
    assert {r.campaign_id for r in rows} == {"c1"} and min(r.hour_start.hour for r in rows) == min(r.since.hour for r in rows) == 2


def test_reach_of_periods(spark, sf, duck):
    rows = campaigns.campaign_reach_by_period(spark, sf).selectExpr(
        "cast(period_start AS timestamp_ntz) AS start", "cast(period_end AS timestamp_ntz) AS end", "campaign_id", "reached", "buyers").collect()
    events = duck.sql(with_events("SELECT ts::TIMESTAMP, user_id, event_type, campaign_id FROM valid")).fetchall()
    keys = set()
    for start, end in {(r.start, r.end) for r in rows}:
        reached, bought = defaultdict(set), set()
        for ts, user, kind, campaign in events:
            if start <= ts < end:
                if campaign is not None:
                    reached[campaign].add(user)
                if kind == "purchase":
                    bought.add(user)
        keys |= {(start, end, c) for c in reached}
        for r in rows:
            if r.start == start and r.end == end:
                users = reached[r.campaign_id]
                assert abs(r.reached - len(users)) <= max(1, 0.05 * len(users))
                assert abs(r.buyers - len(users & bought)) <= max(1, 0.05 * len(users | bought))
    assert {(r.start, r.end, r.campaign_id) for r in rows} == keys and len(keys) == len(rows)


def test_large_reach_grows_with_new_events_and_counts_users_once(spark, tmp_path):
    users = spark.range(60_000).selectExpr("id AS user_id", "'ad_click' AS event_type", "'c' AS campaign_id",
                                           "timestamp_seconds(1735689600 + id % 7200) AS ts")
    buyers = users.filter("user_id % 4 = 0").selectExpr("user_id", "'purchase' AS event_type", "cast(null AS string) AS campaign_id", "ts")
    path = str(tmp_path / "hours")
    C.add_hourly_users(users, path)
    C.add_hourly_users(users.filter("user_id < 9000").unionByName(buyers), path)
    row = C.campaign_reach(spark.read.parquet(path), [("2025-01-01T00:00:00Z", "2025-01-01T02:00:00Z")]).first()
    assert row.reached == pytest.approx(60_000, rel=0.05) and abs(row.buyers - 15_000) < 3_000
