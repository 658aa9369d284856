"""Declared schemas and the domain constants every job shares."""

from __future__ import annotations

# The six funnel steps, in order; a journey walks a prefix of them.
FUNNEL_STEPS = (
    "ad_impression",
    "ad_click",
    "landing_page_view",
    "add_to_cart",
    "checkout_start",
    "purchase",
)
STEP_NUMBER = {name: i + 1 for i, name in enumerate(FUNNEL_STEPS)}

# Fields every typed event must carry.
COMMON_FIELDS = ("event_id", "timestamp", "user_id", "event_type")

# Envelope columns kept on top; every other key is nested under event_data.
ENVELOPE_KEYS = ("event_id", "tracking_id", "timestamp", "user_id", "event_type")

# Required text fields per event type (checkout_start requires cart_items, an array).
REQUIRED_TEXT_FIELDS = {
    "ad_impression": ("campaign_id", "ad_platform", "device"),
    "ad_click": ("campaign_id", "ad_platform", "landing_page"),
    "landing_page_view": ("campaign_id", "landing_page", "referrer"),
    "add_to_cart": ("product_id",),
    "checkout_start": (),
    "purchase": ("order_id",),
}
# Optional text fields per event type; tracking_id is optional on every type.
OPTIONAL_TEXT_FIELDS = {
    "checkout_start": ("email",),
    "purchase": ("payment_method",),
}
# Columns of the typed event beyond the common ones, in output order.
TYPED_FIELDS = (
    "campaign_id", "ad_platform", "device", "landing_page", "referrer",
    "product_id", "cart_items", "email", "order_id", "payment_method",
)
FIELDS_BY_TYPE = {
    t: tuple(REQUIRED_TEXT_FIELDS[t]) + (("cart_items",) if t == "checkout_start" else ())
    + OPTIONAL_TEXT_FIELDS.get(t, ())
    for t in FUNNEL_STEPS
}

# Validation outcomes, in the order they are tested.
ERRORS = ("malformed_json", "not_an_object", "unknown_event_type", "invalid_field", "invalid_timestamp")

# The nine weather-station metrics.
METRICS = (
    "temperature",
    "air_humidity",
    "pressure",
    "wind_speed",
    "wind_direction",
    "solar_radiation",
    "uv_index",
    "precipitation_rate",
    "soil_humidity",
)

# Wide station records: output column -> source metric. Columns no station
# produces stay NULL.
MEASURE_GROUPS = {
    "air": (
        ("temperature", "temperature"),
        ("humidity", "air_humidity"),
        ("pressure", "pressure"),
        ("wind_speed", "wind_speed"),
        ("wind_direction", "wind_direction"),
        ("solar_radiation", "solar_radiation"),
    ),
    "ground": (
        ("ground_acceleration", "ground_acceleration"),
        ("frequency", "frequency"),
        ("inclination", "inclination"),
        ("soil_temperature", "soil_temperature"),
        ("soil_humidity", "soil_humidity"),
    ),
    "water": (
        ("precipitation_rate", "precipitation_rate"),
        ("daily_accumulated", "daily_accumulated"),
        ("water_level", "water_level"),
    ),
}

TABLE_SCHEMAS = {
    "raw_events": "topic STRING, partition INT, offset BIGINT, kafka_ts TIMESTAMP, key STRING, value STRING",
    "event_log": ("user_id BIGINT, event_id STRING, tracking_id STRING, timestamp STRING, "
                  "event_type STRING, event_data STRING"),
    "user_profiles": ("user_id BIGINT, email STRING, country_code STRING, city STRING, ip_address STRING, "
                      "signup_ts TIMESTAMP, updated_at TIMESTAMP"),
    "sensor_readings": "sensor STRING, metric STRING, value DOUBLE, ts TIMESTAMP",
    "station_snapshots": "sensor STRING, ts TIMESTAMP, " + ", ".join(f"{m} DOUBLE" for m in METRICS),
    "alert_responses": "response_id BIGINT, fetched_at TIMESTAMP, body STRING",
    "forecast_responses": ("response_id BIGINT, fetched_at TIMESTAMP, office STRING, grid_x INT, grid_y INT, "
                           "body STRING"),
}
