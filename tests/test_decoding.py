"""Records are decoded in one pass over their fields. All records are made up for the test."""

import json

from eventflow.operators.validate import parse_events, validate_events
from fixtures import event, raw_frame


def test_fields_are_not_looked_up_one_by_one(spark):
    plan = parse_events(raw_frame(spark, [event("a", "purchase", 0)]))._jdf.queryExecution().optimizedPlan().toString()
    assert "$.event_id" not in plan and "$.user_id" not in plan and "$[2]" not in plan


def test_odd_records_keep_their_outcome(spark):
    good = json.loads(event("a", "ad_click", 0, user_id=7))
    changed = [({}, None), ({"other": {"event_id": "b"}}, None), ({"tracking_id": None}, None), ({"tracking_id": 1}, "invalid_field"),
               ({"user_id": None}, "invalid_field"), ({"user_id": "7"}, "invalid_field"), ({"user_id": 7.5}, "invalid_field"),
               ({"event_id": 5}, "invalid_field"), ({"event_type": None}, "unknown_event_type"), ({"event_type": ["ad_click"]}, "unknown_event_type"),
               ({"timestamp": "2025-13-01T00:00:00Z"}, "invalid_timestamp")]
    texts = [(json.dumps(good | change), error) for change, error in changed]
    texts += [(None, "malformed_json"), ("", "malformed_json"), ("{}", "unknown_event_type"), (" \n{}", "unknown_event_type"),
              ("null", "not_an_object"), ("7", "not_an_object"), ('"{"', "not_an_object"), ("[{}]", "not_an_object"),
              ("{}, {}", "malformed_json"), ("{}]", "malformed_json"), ('{}, "end-of-text"', "malformed_json")]
    rows = validate_events(raw_frame(spark, [text for text, _ in texts])).orderBy("offset").collect()
    assert [row.error for row in rows] == [error for _, error in texts]
    assert [(row.event_id, row.user_id, row.tracking_id, row.campaign_id) for row in rows[:3]] == [("a", 7, "t1", "c1")] * 2 + [("a", 7, None, "c1")]
    assert all(row.event_id is row.ts is row.user_id is None for row in rows[3:])
