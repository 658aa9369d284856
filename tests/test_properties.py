"""Properties: results do not depend on partitioning, and the abandonment rule agrees
with a direct Python version on random timelines. All events are made up."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import spark_rows
from fixtures import event, raw_frame
from eventflow.operators import checkout as C
from eventflow.operators.validate import valid_events
from eventflow.plans import customers, events, journeys


def test_partitioning_changes_no_result(spark, sf):
    queries = [events.abandoned_checkouts, journeys.journey_summary, customers.past_behavior,
               events.join_checkouts_purchases]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(spark_rows(q(spark, sf)), key=str) for q in queries])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _brute_force(timeline, timeout):
    """Abandoned checkout ids by the rule, computed directly."""
    by_user = {}
    for eid, user, kind, sec in timeline:
        by_user.setdefault(user, []).append((sec, 0 if kind == "checkout_start" else 1, eid))
    out = set()
    for rows in by_user.values():
        rows.sort()
        for i, (sec, rank, eid) in enumerate(rows):
            if rank == 0 and (i + 1 == len(rows) or rows[i + 1][0] > sec + timeout):
                out.add(eid)
    return out


timelines = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["checkout_start", "purchase"]), st.integers(0, 400)),
    min_size=1, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(timelines, st.sampled_from([10, 30, 60]))
def test_abandonment_matches_brute_force(spark, rows, timeout):
    timeline = [(f"e{i:03d}", user, kind, sec) for i, (user, kind, sec) in enumerate(rows)]
    values = [event(eid, kind, sec, user_id=user, tracking_id=f"t{user}") for eid, user, kind, sec in timeline]
    frame = valid_events(raw_frame(spark, values))
    got = {r.event_id for r in C.abandoned_checkouts(frame, timeout=f"{timeout} seconds",
                                                     bucket_us=45_000_000).collect()}
    assert got == _brute_force(timeline, timeout)


def test_small_explicit_buckets_are_widened(spark):
    values = [event("c", "checkout_start", 44, user_id=1), event("p", "purchase", 103, user_id=1)]
    frame = valid_events(raw_frame(spark, values))
    got = C.abandoned_checkouts(frame, timeout="60 seconds", bucket_us=45_000_000).collect()
    assert got == []


REQUIRED = {
    "ad_impression": ("campaign_id", "ad_platform", "device"),
    "ad_click": ("campaign_id", "ad_platform", "landing_page"),
    "landing_page_view": ("campaign_id", "landing_page", "referrer"),
    "add_to_cart": ("product_id",),
    "checkout_start": (),
    "purchase": ("order_id",),
}
OPTIONAL = {"checkout_start": ("email",), "purchase": ("payment_method",)}
ISO = __import__("re").compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})")


def _expected_error(obj):
    """The validation outcome of one decoded object, stated directly from the rules."""
    def is_text(v):
        return isinstance(v, str)
    t = obj.get("event_type")
    if not isinstance(t, str) or t not in REQUIRED:
        return "unknown_event_type"
    uid = obj.get("user_id")
    ok = (is_text(obj.get("event_id")) and is_text(obj.get("timestamp"))
          and isinstance(uid, int) and not isinstance(uid, bool) and -2 ** 63 <= uid < 2 ** 63
          and (obj.get("tracking_id") is None or is_text(obj.get("tracking_id"))))
    ok = ok and all(is_text(obj.get(f)) for f in REQUIRED[t])
    ok = ok and all(obj.get(f) is None or is_text(obj.get(f)) for f in OPTIONAL.get(t, ()))
    if t == "checkout_start":
        cart = obj.get("cart_items")
        ok = ok and isinstance(cart, list) and all(is_text(x) for x in cart)
    if not ok:
        return "invalid_field"
    ts = obj["timestamp"]
    if not ISO.fullmatch(ts):
        return "invalid_timestamp"
    return None


_mutations = st.lists(st.tuples(
    st.sampled_from(["event_id", "timestamp", "user_id", "event_type", "tracking_id", "campaign_id", "ad_platform",
                     "device", "landing_page", "referrer", "product_id", "cart_items", "email", "order_id",
                     "payment_method"]),
    st.sampled_from(["drop", "null", "int", "text", "float", "list_text", "list_mixed", "bool", "big"])),
    max_size=3)
_VALUES = {"null": None, "int": 7, "text": "x", "float": 1.5, "list_text": ["a", "b"], "list_mixed": ["a", None],
           "bool": True, "big": 2 ** 70}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(list(REQUIRED)), _mutations,
                          st.sampled_from(["2025-01-01T00:00:00Z", "2025-01-01T00:00:00.5+02:00", "2025-01-01",
                                           "2025-01-01 00:00:00", "x"])), min_size=1, max_size=12))
def test_validation_matches_direct_rules(spark, cases):
    import json
    from eventflow.operators.validate import validate_events
    objs = []
    for i, (etype, mutations, ts) in enumerate(cases):
        obj = json.loads(event(f"v{i}", etype, 0, user_id=i, email="a@x" if etype == "checkout_start" else None))
        obj = {k: v for k, v in obj.items() if v is not None}
        obj["timestamp"] = ts
        for key, how in mutations:
            if how == "drop":
                obj.pop(key, None)
            else:
                obj[key] = _VALUES[how]
        objs.append(obj)
    got = [r.error for r in validate_events(raw_frame(spark, [json.dumps(o) for o in objs])).orderBy("offset")
           .collect()]
    assert got == [_expected_error(o) for o in objs]
