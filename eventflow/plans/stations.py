"""Weather-station and weather-service queries."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from eventflow.functions.time import instant, plus
from eventflow.operators import forecasts
from eventflow.operators import sensors as S
from eventflow.operators import weather as W
from eventflow.schemas import MEASURE_GROUPS, METRICS
from eventflow.session import new_work_dir
from eventflow.sources.sinks import published
from eventflow.sources.tables import read_table

# Alert kinds the disaster feed publishes by default.
DEFAULT_ALERT_KINDS = ("Hurricane Warning", "Tornado Warning")
# Values at which danger begins and ends, by metric.
DANGER_LEVELS = {"wind_speed": (8, 5), "precipitation_rate": (3, 1)}

log = logging.getLogger(__name__)


def _readings(spark, folder):
    return read_table(spark, folder, "sensor_readings")


def unpivot_snapshots(spark, folder):
    """Wide station snapshots as one (sensor, ts, metric, value) row per non-NULL metric."""
    return S.unpivot_snapshots(read_table(spark, folder, "station_snapshots"))


def snapshot_metric_routing(spark, folder, destination: str | None = None, kafka_options: dict | None = None):
    """Snapshot values split per metric and normalised; each is also published to its metric's topic."""
    long = S.unpivot_snapshots(read_table(spark, folder, "station_snapshots"))
    return published(S.route_readings(long).select("sensor", "ts", "metric", "value", "topic"), S.reading_messages, None,
                     destination, kafka_options)


def sensor_metric_routing(spark, folder, destination: str | None = None, quarantine: str | None = None,
                          kafka_options: dict | None = None):
    """Valid readings, normalised; each is also published to the topic named after its metric.

    Readings of unknown metrics go to the table ``quarantine``, by default a fresh folder
    under the checkpoint root.
    """
    readings = _readings(spark, folder)
    S.quarantined_readings(readings).write.mode("append").parquet(quarantine or new_work_dir(spark, "unknown-metrics"))
    return published(S.route_readings(readings).select("sensor", "metric", "value", "ts", "topic"), S.reading_messages, None,
                     destination, kafka_options)


def station_current_values(spark, folder):
    """The current value of each station and metric (latest ts, then greatest value)."""
    return S.current_values(_readings(spark, folder))


def measure_groups(spark, folder, group: str = "air"):
    """The latest wide air, ground or water record per station."""
    return S.measure_groups(_readings(spark, folder), group=group)


def sensor_hourly_stats(spark, folder):
    """Hourly count, minimum, maximum and mean per station and metric."""
    return S.hourly_stats(_readings(spark, folder))


def sensor_value_quantiles(spark, folder):
    """5th, 50th and 95th percentile of each station's metric values."""
    return S.value_quantiles(_readings(spark, folder))


def stale_stations(spark, folder, as_of="2025-03-09T12:00:00Z", threshold="1 hour"):
    """Stations silent for longer than ``threshold`` at ``as_of``."""
    return S.stale_stations(_readings(spark, folder), as_of=as_of, threshold=threshold)


def sensor_gap_report(spark, folder, threshold="5 minutes"):
    """Gaps longer than ``threshold`` between consecutive valid readings of each station's metric."""
    readings = _readings(spark, folder).filter(F.col("metric").isin(*METRICS))
    return S.reading_gaps(readings, threshold)


def reading_quality_report(spark, folder):
    """Per station, readings that validation or normalisation would reject or change."""
    return S.quality_report(_readings(spark, folder))


def weather_alert_feed(spark, folder, kinds=DEFAULT_ALERT_KINDS, destination: str | None = None,
                       kafka_options: dict | None = None):
    """One row per stored alert of the chosen ``kinds``; its properties are also published to the weather-alerts topic."""
    return published(W.alert_feed(read_table(spark, folder, "alert_responses"), kinds), W.alert_messages, "weather-alerts",
                     destination, kafka_options)


def weather_alert_changes(spark, folder, destination: str | None = None, kafka_options: dict | None = None):
    """When each weather alert started and ended; each change is also published to the weather-alerts topic.

    Without ``destination`` a fresh folder under the checkpoint root stands in for the topic.
    """
    return published(W.alert_changes(read_table(spark, folder, "alert_responses")), W.alert_change_messages, "weather-alerts",
                     destination, kafka_options)


def station_time_series(spark, folder, step="15 minutes", max_age="1 hour"):
    """One regular wide series per station: the latest value of each metric at every ``step``."""
    return S.station_time_series(_readings(spark, folder), step=step, max_age=max_age)


def dangerous_weather_periods(spark, folder, levels=DANGER_LEVELS, destination: str | None = None, kafka_options: dict | None = None):
    """When dangerous weather began and ended at each station; each change is also published to the dangerous-weather topic.

    Without ``destination`` a fresh folder under the checkpoint root stands in for the topic.
    """
    return published(S.dangerous_periods(_readings(spark, folder), levels), S.danger_messages, "dangerous-weather",
                     destination, kafka_options)


def station_forecasts(spark, folder, as_of="2025-03-09T00:00:00Z"):
    """Each station's metrics in the 24 hours from ``as_of``, with the range that four in five readings should keep.

    The log reports how forecasts made a day earlier met the readings up to ``as_of``.
    """
    for row in station_forecast_errors(spark, folder, plus(instant(as_of), "-1 day")).collect():
        log.warning("%s: mean absolute error %.4g on %s held-out readings, %.4g for the plain mean; %.0f%% in range",
                    row["metric"], row["error"], row["readings"], row["mean_error"], 100 * row["in_range"])
    return forecasts.station_forecasts(_readings(spark, folder), as_of).drop("mean")


def station_forecast_errors(spark, folder, as_of="2025-03-09T00:00:00Z"):
    """Errors of forecasts made at ``as_of`` on the day that follows, by metric, beside those of the plain mean."""
    return forecasts.forecast_errors(_readings(spark, folder), as_of)


def distinct_active_alerts(spark, folder):
    """One row per alert ever seen: first and last sighting, polls and latest content."""
    return W.distinct_alerts(read_table(spark, folder, "alert_responses"))


def alert_counts_by_event(spark, folder):
    """New alerts per UTC day of first sighting and alert kind."""
    return W.alert_counts_by_event(read_table(spark, folder, "alert_responses"))


def forecast_periods_feed(spark, folder):
    """One row per forecast period of the stored grid-point replies."""
    return W.forecast_periods(read_table(spark, folder, "forecast_responses"))


def latest_forecast_by_grid(spark, folder):
    """The newest usable forecast per grid point with its first period."""
    return W.latest_forecasts(read_table(spark, folder, "forecast_responses"))


# --- DuckDB reference statements (test oracles) -------------------------------

_METRIC_LIST = ", ".join(f"'{m}'" for m in METRICS)
# Round half away from zero on the shortest decimal text of the double.
_ROUND2 = "CAST(round(CAST(CAST({v} AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)"

UNPIVOT_SNAPSHOTS_SQL = f"""
SELECT sensor, ts, metric, value FROM (
  UNPIVOT station_snapshots ON {", ".join(METRICS)} INTO NAME metric VALUE value)"""

SNAPSHOT_METRIC_ROUTING_SQL = f"""
SELECT sensor, ts, metric, {_ROUND2.format(v="greatest(value, 0.0)")} AS value, 'sensor_' || metric AS topic
FROM (UNPIVOT station_snapshots ON {", ".join(METRICS)} INTO NAME metric VALUE value)"""

SENSOR_METRIC_ROUTING_SQL = f"""
SELECT sensor, metric, CASE WHEN value IS NOT NULL THEN {_ROUND2.format(v="greatest(value, 0.0)")} END AS value,
       ts, 'sensor_' || metric AS topic
FROM sensor_readings WHERE metric IN ({_METRIC_LIST})"""

_CURRENT = """
cur AS (SELECT sensor, metric, value, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor, metric ORDER BY ts DESC, value DESC) AS rn
  FROM sensor_readings WHERE value IS NOT NULL) WHERE rn = 1)"""

STATION_CURRENT_VALUES_SQL = f"WITH {_CURRENT.strip()} SELECT * FROM cur"

MEASURE_GROUPS_SQL = f"""
WITH {_CURRENT.strip()}
SELECT sensor, {", ".join(f"max(value) FILTER (WHERE metric = '{src}') AS {out}" for out, src in MEASURE_GROUPS["air"])}
FROM cur WHERE metric IN ({", ".join(f"'{src}'" for _, src in MEASURE_GROUPS["air"])}) GROUP BY sensor"""

SENSOR_HOURLY_STATS_SQL = f"""
SELECT sensor, metric, date_trunc('hour', ts) AS hour_start, count(*) AS readings, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value
FROM sensor_readings WHERE metric IN ({_METRIC_LIST}) AND value IS NOT NULL GROUP BY 1, 2, 3"""

STALE_STATIONS_SQL = """
SELECT sensor, max(ts) AS last_seen,
       (epoch_us(TIMESTAMPTZ '2025-03-09 12:00:00+00') - epoch_us(max(ts))) / 1e6 AS silent_seconds
FROM sensor_readings WHERE ts <= TIMESTAMPTZ '2025-03-09 12:00:00+00'
GROUP BY sensor HAVING max(ts) < TIMESTAMPTZ '2025-03-09 11:00:00+00'"""

READING_QUALITY_REPORT_SQL = f"""
SELECT sensor, count(*) AS readings,
       count(*) FILTER (WHERE metric IS NULL OR metric NOT IN ({_METRIC_LIST})) AS unknown_metric,
       count(*) FILTER (WHERE value IS NULL) AS null_value,
       count(*) FILTER (WHERE metric IN ({_METRIC_LIST}) AND value < 0) AS negative,
       count(*) FILTER (WHERE metric = 'wind_direction' AND value >= 360) AS wind_out_of_range,
       count(*) FILTER (WHERE metric IN ({_METRIC_LIST}) AND {_ROUND2.format(v="value")} <> value) AS extra_decimals
FROM sensor_readings GROUP BY sensor"""

_FEATURES = """
r AS (SELECT response_id, fetched_at, body FROM alert_responses
      WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.features') = 'ARRAY'),
f AS (SELECT response_id, fetched_at, CAST(i AS INTEGER) AS position,
             json_extract(body, '$.features[' || i || ']') AS e
      FROM r, range(CAST(json_array_length(body, '$.features') AS BIGINT)) AS t(i)),
a AS (SELECT response_id, fetched_at, position,
             json_extract_string(e, '$.properties.id') AS alert_id,
             json_extract_string(e, '$.properties.event') AS event,
             json_extract_string(e, '$.properties.severity') AS severity,
             json_extract_string(e, '$.properties.areaDesc') AS area_desc,
             json_extract_string(e, '$.properties.headline') AS headline,
             json_extract_string(e, '$.properties.description') AS description
      FROM f)"""

WEATHER_ALERT_FEED_SQL = f"""
WITH {_FEATURES.strip()}
SELECT response_id, fetched_at, position, alert_id, event, severity, area_desc, headline, description
FROM a WHERE event IN ('Hurricane Warning', 'Tornado Warning')"""

DISTINCT_ACTIVE_ALERTS_SQL = f"""
WITH {_FEATURES.strip()},
s AS (SELECT alert_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
             count(DISTINCT response_id) AS polls FROM a WHERE alert_id IS NOT NULL GROUP BY alert_id),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY fetched_at DESC,
                          response_id DESC, position ASC) AS rn FROM a WHERE alert_id IS NOT NULL) WHERE rn = 1)
SELECT s.alert_id, s.first_seen, s.last_seen, s.polls, l.event, l.severity, l.area_desc, l.headline
FROM s JOIN latest l USING (alert_id)"""

ALERT_COUNTS_BY_EVENT_SQL = f"""
WITH {_FEATURES.strip()},
s AS (SELECT alert_id, min(fetched_at) AS first_seen FROM a WHERE alert_id IS NOT NULL GROUP BY alert_id),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY fetched_at DESC,
                          response_id DESC, position ASC) AS rn FROM a WHERE alert_id IS NOT NULL) WHERE rn = 1)
SELECT CAST(timezone('UTC', s.first_seen) AS DATE) AS day, l.event, count(*) AS alerts
FROM s JOIN latest l USING (alert_id) GROUP BY 1, 2"""

_PERIODS = """
r AS (SELECT * FROM forecast_responses
      WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.properties.periods') = 'ARRAY')"""

FORECAST_PERIODS_FEED_SQL = f"""
WITH {_PERIODS.strip()}
SELECT response_id, fetched_at, office, grid_x, grid_y, CAST(i AS INTEGER) AS position,
       json_extract_string(body, '$.properties.periods[' || i || '].name') AS name,
       json_extract_string(body, '$.properties.periods[' || i || '].detailedForecast') AS detailed_forecast
FROM r, range(CAST(json_array_length(body, '$.properties.periods') AS BIGINT)) AS t(i)"""

LATEST_FORECAST_BY_GRID_SQL = f"""
WITH {_PERIODS.strip()},
u AS (SELECT *, row_number() OVER (PARTITION BY office, grid_x, grid_y ORDER BY fetched_at DESC,
                                   response_id DESC) AS rn
      FROM r WHERE json_array_length(body, '$.properties.periods') > 0)
SELECT office, grid_x, grid_y, response_id, fetched_at,
       CAST(json_array_length(body, '$.properties.periods') AS INTEGER) AS periods,
       json_extract_string(body, '$.properties.periods[0].name') AS first_name,
       json_extract_string(body, '$.properties.periods[0].detailedForecast') AS first_detailed_forecast
FROM u WHERE rn = 1"""

SENSOR_GAP_REPORT_SQL = f"""
SELECT sensor, metric, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM (SELECT sensor, metric, ts, lag(ts) OVER (PARTITION BY sensor, metric ORDER BY ts) AS prev
      FROM sensor_readings WHERE metric IN ({_METRIC_LIST}))
WHERE prev IS NOT NULL AND epoch_us(ts) - epoch_us(prev) > 300000000"""

WEATHER_ALERT_CHANGES_SQL = """
WITH r AS (SELECT response_id, fetched_at, body, row_number() OVER (ORDER BY fetched_at, response_id) AS n
           FROM alert_responses
           WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.features') = 'ARRAY' ELSE false END),
f AS (SELECT n, generate_subscripts(json_extract(body, '$.features[*]'), 1) AS i,
             unnest(json_extract(body, '$.features[*]')) AS f FROM r),
a AS (SELECT n, f->>'$.properties.id' AS alert_id, arg_min(f, i) AS f FROM f
      WHERE json_type(f, '$.properties.id') = 'VARCHAR' GROUP BY 1, 2),
c AS (SELECT n, alert_id, f, 'started' AS change FROM a
      WHERE NOT EXISTS (FROM a b WHERE b.n = a.n - 1 AND b.alert_id = a.alert_id)
      UNION ALL
      SELECT n + 1, alert_id, f, 'ended' FROM a
      WHERE NOT EXISTS (FROM a b WHERE b.n = a.n + 1 AND b.alert_id = a.alert_id))
SELECT response_id, fetched_at, alert_id, change, f->>'$.properties.event' AS event, f->>'$.properties.severity' AS severity,
       f->>'$.properties.areaDesc' AS area_desc, f->>'$.properties.headline' AS headline
FROM c JOIN r USING (n)"""

STATION_TIME_SERIES_SQL = f"""
WITH v AS (SELECT sensor, metric, ts, value, CAST(ceil(epoch_us(ts) / 900000000) AS BIGINT) AS first FROM sensor_readings
           WHERE value IS NOT NULL AND metric IN ({", ".join(f"'{m}'" for m in METRICS)})),
t AS (SELECT sensor, metric, ts, value, first + k AS tick FROM v, range(0, 5) AS s(k)
      WHERE (first + k) * 900000000 < epoch_us(ts) + 3600000000)
SELECT sensor, to_timestamp(tick * 900) AS tick,
       {", ".join(f"arg_max(value, (ts, value)) FILTER (WHERE metric = '{m}') AS {m}" for m in METRICS)}
FROM t GROUP BY sensor, t.tick"""

DANGEROUS_WEATHER_PERIODS_SQL = """
WITH levels(metric, start, stop) AS (VALUES ('wind_speed', 8, 5), ('precipitation_rate', 3, 1)),
r AS (SELECT sensor, metric, ts, start, stop, max(value) AS value FROM sensor_readings JOIN levels USING (metric)
      WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
s AS (SELECT *, last_value(CASE WHEN value >= start THEN 1 WHEN value <= stop THEN 0 END IGNORE NULLS)
                OVER (PARTITION BY sensor, metric ORDER BY ts) AS open FROM r),
c AS (SELECT *, coalesce(lag(open) OVER (PARTITION BY sensor, metric ORDER BY ts), 0) AS was FROM s),
p AS (SELECT *, sum(CASE WHEN open = 1 AND was = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY sensor, metric ORDER BY ts) AS period FROM c)
SELECT sensor, metric, min(ts) FILTER (WHERE open = 1) AS started_at, min(ts) FILTER (WHERE open = 0) AS ended_at,
       max(value) FILTER (WHERE open = 1) AS peak
FROM p WHERE period > 0 GROUP BY sensor, metric, period"""
