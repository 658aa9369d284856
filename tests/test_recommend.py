"""Product offers: their laws on the given carts, and taste learned from carts made up for the test."""

from collections import defaultdict

from fixtures import event, raw_frame
from eventflow.operators.recommend import cart_counts, held_out_hits, recommend_products
from eventflow.operators.validate import valid_events
from eventflow.plans import models
from eventflow.plans.reference_sql import with_events


def test_offers_are_new_ranked_and_complete(spark, sf, duck):
    carts = defaultdict(set)
    for user, product in duck.sql(with_events("SELECT user_id, product_id FROM valid WHERE event_type = 'add_to_cart'")).fetchall():
        carts[user].add(product)
    catalogue = set().union(*carts.values())
    offers = defaultdict(list)
    for row in models.product_recommendations(spark, sf).orderBy("user_id", "rank").collect():
        offers[row.user_id].append(row)
    assert max(carts) > 1 << 32
    for user, had in carts.items():
        rows = offers.pop(user, [])
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(catalogue - had)) + 1))
        assert len({r.product_id for r in rows} - had) == len(rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    assert not offers


def test_offers_follow_taste(spark):
    """Two groups of users, each with its own eight products; one user has all of them."""
    adds = [(group * 10 ** 12 + user, f"{group}-{(user + n) % 8}") for group in (1, 2) for user in range(40) for n in range(5)]
    adds += [(7, f"{group}-{n}") for group in (1, 2) for n in range(8)]
    carts = cart_counts(valid_events(raw_frame(spark, [
        event(str(i), "add_to_cart", i, user_id=user, product_id=product) for i, (user, product) in enumerate(adds)])))
    rows = recommend_products(carts, 3, rank=4).collect()
    assert len(rows) == 80 * 3 and sum(r.product_id[0] == str(r.user_id)[0] for r in rows) > 0.95 * len(rows)
    assert recommend_products(carts.filter("user_id = 7"), 3).count() == 0
    assert recommend_products(carts.limit(0)).count() == 0
    hits = {r.offers: r for r in held_out_hits(carts, 3).collect()}
    assert hits["learned"].held_out == hits["most carted"].held_out > 5
    assert hits["learned"].found > hits["most carted"].found
