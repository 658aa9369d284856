"""Sensor and weather queries agree with independent DuckDB statements."""

import pytest

from compare import assert_same_rows
from eventflow.plans import stations as S

CASES = [
    ("unpivot_snapshots", S.unpivot_snapshots, S.UNPIVOT_SNAPSHOTS_SQL),
    ("snapshot_metric_routing", S.snapshot_metric_routing, S.SNAPSHOT_METRIC_ROUTING_SQL),
    ("sensor_metric_routing", S.sensor_metric_routing, S.SENSOR_METRIC_ROUTING_SQL),
    ("station_current_values", S.station_current_values, S.STATION_CURRENT_VALUES_SQL),
    ("measure_groups", S.measure_groups, S.MEASURE_GROUPS_SQL),
    ("sensor_hourly_stats", S.sensor_hourly_stats, S.SENSOR_HOURLY_STATS_SQL),
    ("stale_stations", S.stale_stations, S.STALE_STATIONS_SQL),
    ("reading_quality_report", S.reading_quality_report, S.READING_QUALITY_REPORT_SQL),
    ("sensor_gap_report", S.sensor_gap_report, S.SENSOR_GAP_REPORT_SQL),
    ("station_time_series", S.station_time_series, S.STATION_TIME_SERIES_SQL),
    ("dangerous_weather_periods", S.dangerous_weather_periods, S.DANGEROUS_WEATHER_PERIODS_SQL),
    ("weather_alert_changes", S.weather_alert_changes, S.WEATHER_ALERT_CHANGES_SQL),
    ("weather_alert_feed", S.weather_alert_feed, S.WEATHER_ALERT_FEED_SQL),
    ("distinct_active_alerts", S.distinct_active_alerts, S.DISTINCT_ACTIVE_ALERTS_SQL),
    ("alert_counts_by_event", S.alert_counts_by_event, S.ALERT_COUNTS_BY_EVENT_SQL),
    ("forecast_periods_feed", S.forecast_periods_feed, S.FORECAST_PERIODS_FEED_SQL),
    ("latest_forecast_by_grid", S.latest_forecast_by_grid, S.LATEST_FORECAST_BY_GRID_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, duck, name, query, sql):
    assert_same_rows(query(spark, sf), duck, sql, name)
