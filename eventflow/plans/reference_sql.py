"""DuckDB statements that state, independently of the Spark code, what the event
queries return. They read the tables as views under their own names and serve as
test oracles: simple formulations (``lead``, ``NOT EXISTS``, correlated counts)
rather than the bucketed plans the Spark jobs use.
"""

_STR = "'VARCHAR'"

# Raw records decoded and validated, then the distinct valid events.
EVENTS_CTE = f"""
_p AS (
  SELECT partition, "offset", kafka_ts, key, value,
         CASE WHEN value IS NOT NULL AND json_valid(value) THEN value END AS j
  FROM raw_events),
_o AS (
  SELECT *, CASE WHEN j IS NOT NULL THEN json_type(j) END AS jt,
         CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN json_keys(j) END AS ks
  FROM _p),
_k AS (
  SELECT *,
    CASE WHEN jt = 'OBJECT' THEN json_type(j, '$.event_id') END AS k_event_id,
    CASE WHEN jt = 'OBJECT' THEN json_type(j, '$.timestamp') END AS k_timestamp,
    CASE WHEN jt = 'OBJECT' THEN json_type(j, '$.user_id') END AS k_user_id,
    CASE WHEN jt = 'OBJECT' THEN json_type(j, '$.event_type') END AS k_event_type,
    CASE WHEN jt = 'OBJECT' THEN json_type(j, '$.tracking_id') END AS k_tracking_id,
    CASE WHEN jt = 'OBJECT' THEN json_type(j, '$.campaign_id') END AS k_campaign_id,
    CASE WHEN jt = 'OBJECT' THEN json_type(j, '$.ad_platform') END AS k_ad_platform,
    CASE WHEN jt = 'OBJECT' THEN json_type(j, '$.device') END AS k_device,
    CASE WHEN jt = 'OBJECT' THEN json_type(j, '$.landing_page') END AS k_landing_page,
    CASE WHEN jt = 'OBJECT' THEN json_type(j, '$.referrer') END AS k_referrer,
    CASE WHEN jt = 'OBJECT' THEN json_type(j, '$.product_id') END AS k_product_id,
    CASE WHEN jt = 'OBJECT' THEN json_type(j, '$.cart_items') END AS k_cart_items,
    CASE WHEN jt = 'OBJECT' THEN json_type(j, '$.email') END AS k_email,
    CASE WHEN jt = 'OBJECT' THEN json_type(j, '$.order_id') END AS k_order_id,
    CASE WHEN jt = 'OBJECT' THEN json_type(j, '$.payment_method') END AS k_payment_method,
    CASE WHEN jt = 'OBJECT' THEN json_extract_string(j, '$.event_type') END AS s_event_type,
    CASE WHEN jt = 'OBJECT' THEN json_extract_string(j, '$.timestamp') END AS s_timestamp
  FROM _o),
_e AS (
  SELECT *, CASE
    WHEN j IS NULL OR (jt = 'OBJECT' AND len(ks) <> len(list_distinct(ks))) THEN 'malformed_json'
    WHEN jt <> 'OBJECT' THEN 'not_an_object'
    WHEN k_event_type IS DISTINCT FROM {_STR} OR s_event_type NOT IN
         ('ad_impression','ad_click','landing_page_view','add_to_cart','checkout_start','purchase')
      THEN 'unknown_event_type'
    WHEN NOT (coalesce(k_event_id = {_STR}, false) AND coalesce(k_timestamp = {_STR}, false)
              AND coalesce(k_user_id IN ('BIGINT', 'UBIGINT'), false)
              AND try_cast(json_extract_string(j, '$.user_id') AS BIGINT) IS NOT NULL
              AND coalesce(k_tracking_id IN ({_STR}, 'NULL'), true)
              AND CASE s_event_type
                WHEN 'ad_impression' THEN coalesce(k_campaign_id = {_STR} AND k_ad_platform = {_STR}
                                                   AND k_device = {_STR}, false)
                WHEN 'ad_click' THEN coalesce(k_campaign_id = {_STR} AND k_ad_platform = {_STR}
                                              AND k_landing_page = {_STR}, false)
                WHEN 'landing_page_view' THEN coalesce(k_campaign_id = {_STR} AND k_landing_page = {_STR}
                                                       AND k_referrer = {_STR}, false)
                WHEN 'add_to_cart' THEN coalesce(k_product_id = {_STR}, false)
                WHEN 'checkout_start' THEN coalesce(k_cart_items = 'ARRAY', false)
                     AND coalesce(list_bool_and(list_transform(json_extract(j, '$.cart_items[*]'),
                                                              lambda x: json_type(x) = {_STR})), true)
                     AND coalesce(k_email IN ({_STR}, 'NULL'), true)
                WHEN 'purchase' THEN coalesce(k_order_id = {_STR}, false)
                     AND coalesce(k_payment_method IN ({_STR}, 'NULL'), true)
              END) THEN 'invalid_field'
    WHEN NOT regexp_full_match(s_timestamp,
              '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})')
         OR try_cast(s_timestamp AS TIMESTAMPTZ) IS NULL THEN 'invalid_timestamp'
  END AS error
  FROM _k),
validated AS (
  SELECT partition, "offset", kafka_ts, key, error,
    CASE WHEN error IS NULL THEN json_extract_string(j, '$.event_id') END AS event_id,
    CASE WHEN error IS NULL AND k_tracking_id = {_STR} THEN json_extract_string(j, '$.tracking_id') END
      AS tracking_id,
    CASE WHEN error IS NULL THEN s_timestamp END AS timestamp,
    CASE WHEN error IS NULL THEN try_cast(s_timestamp AS TIMESTAMPTZ) END AS ts,
    CASE WHEN error IS NULL THEN try_cast(json_extract_string(j, '$.user_id') AS BIGINT) END AS user_id,
    CASE WHEN error IS NULL THEN s_event_type END AS event_type,
    CASE WHEN error IS NULL AND s_event_type IN ('ad_impression', 'ad_click', 'landing_page_view')
      THEN json_extract_string(j, '$.campaign_id') END AS campaign_id,
    CASE WHEN error IS NULL AND s_event_type IN ('ad_impression', 'ad_click')
      THEN json_extract_string(j, '$.ad_platform') END AS ad_platform,
    CASE WHEN error IS NULL AND s_event_type = 'ad_impression' THEN json_extract_string(j, '$.device') END
      AS device,
    CASE WHEN error IS NULL AND s_event_type IN ('ad_click', 'landing_page_view')
      THEN json_extract_string(j, '$.landing_page') END AS landing_page,
    CASE WHEN error IS NULL AND s_event_type = 'landing_page_view' THEN json_extract_string(j, '$.referrer') END
      AS referrer,
    CASE WHEN error IS NULL AND s_event_type = 'add_to_cart' THEN json_extract_string(j, '$.product_id') END
      AS product_id,
    CASE WHEN error IS NULL AND s_event_type = 'checkout_start'
      THEN json_extract_string(j, '$.cart_items[*]') END AS cart_items,
    CASE WHEN error IS NULL AND s_event_type = 'checkout_start' AND k_email = {_STR}
      THEN json_extract_string(j, '$.email') END AS email,
    CASE WHEN error IS NULL AND s_event_type = 'purchase' THEN json_extract_string(j, '$.order_id') END
      AS order_id,
    CASE WHEN error IS NULL AND s_event_type = 'purchase' AND k_payment_method = {_STR}
      THEN json_extract_string(j, '$.payment_method') END AS payment_method
  FROM _e),
valid AS (
  SELECT DISTINCT ON (event_id) event_id, tracking_id, timestamp, ts, user_id, event_type, campaign_id,
         ad_platform, device, landing_page, referrer, product_id, cart_items, email, order_id, payment_method
  FROM validated WHERE error IS NULL)
"""


def with_events(body: str) -> str:
    """A full statement: the validation CTEs followed by ``body``'s own CTEs or query."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + EVENTS_CTE.strip() + ",\n" + body[5:]
    return "WITH " + EVENTS_CTE.strip() + "\n" + body
