"""Spark jobs against SQL statements of their results, run by DuckDB over the same tables."""

import collections
import datetime as dt
import os

import duckdb
import pytest

from ridegrid.plans import feeds, kiosk, taxi, trips

CASES = [
    ("daily_trips", trips.daily_trips, trips.DAILY_TRIPS_SQL),
    ("busiest_peak_stations", trips.busiest_peak_stations, trips.BUSIEST_PEAK_STATIONS_SQL),
    ("popular_station", trips.popular_station, trips.POPULAR_STATION_SQL),
    ("publish_daily_counts", trips.publish_daily_counts, trips.PUBLISH_DAILY_COUNTS_SQL),
    ("peak_station_message", trips.peak_station_message, trips.PEAK_STATION_MESSAGE_SQL),
    ("replay_week_trips", trips.replay_week_trips, trips.REPLAY_WEEK_TRIPS_SQL),
    ("trips_in_time_order", trips.trips_in_time_order, trips.TRIPS_IN_TIME_ORDER_SQL),
    ("sample_trips", trips.sample_trips, trips.SAMPLE_TRIPS_SQL),
    ("trips_per_station", trips.trips_per_station, trips.TRIPS_PER_STATION_SQL),
    ("top_stations", trips.top_stations, trips.TOP_STATIONS_SQL),
    ("hourly_trips", trips.hourly_trips, trips.HOURLY_TRIPS_SQL),
    ("avg_duration_per_month", trips.avg_duration_per_month, trips.AVG_DURATION_PER_MONTH_SQL),
    ("usertype_daily_trips", trips.usertype_daily_trips, trips.USERTYPE_DAILY_TRIPS_SQL),
    ("round_trip_share", trips.round_trip_share, trips.ROUND_TRIP_SHARE_SQL),
    ("peak_share_per_station", trips.peak_share_per_station, trips.PEAK_SHARE_PER_STATION_SQL),
    ("bike_daily_usage", trips.bike_daily_usage, trips.BIKE_DAILY_USAGE_SQL),
    ("complete_trips", trips.complete_trips, trips.COMPLETE_TRIPS_SQL),
    ("project_trips", trips.project_trips, trips.PROJECT_TRIPS_SQL),
    ("peak_hour_trips", trips.peak_hour_trips, trips.PEAK_HOUR_TRIPS_SQL),
    ("shift_trip_times", trips.shift_trip_times, trips.SHIFT_TRIP_TIMES_SQL),
    ("station_trips_per_window", trips.station_trips_per_window, trips.STATION_TRIPS_PER_WINDOW_SQL),
    ("top_stations_per_window", trips.top_stations_per_window, trips.TOP_STATIONS_PER_WINDOW_SQL),
    ("avg_duration_per_window", trips.avg_duration_per_window, trips.AVG_DURATION_PER_WINDOW_SQL),
    ("tumbling_window_trip_counts", trips.tumbling_window_trip_counts, trips.TUMBLING_WINDOW_TRIP_COUNTS_SQL),
    ("trip_calendar_keys", trips.trip_calendar_keys, trips.TRIP_CALENDAR_KEYS_SQL),
    ("trip_epoch_seconds", trips.trip_epoch_seconds, trips.TRIP_EPOCH_SECONDS_SQL),
    ("parse_trip_times", trips.parse_trip_times, trips.PARSE_TRIP_TIMES_SQL),
    ("duration_mismatch_trips", trips.duration_mismatch_trips, trips.DURATION_MISMATCH_TRIPS_SQL),
    ("dedupe_bike_trips", trips.dedupe_bike_trips, trips.DEDUPE_BIKE_TRIPS_SQL),
    ("ingest_bike_trips", trips.ingest_bike_trips, trips.INGEST_BIKE_TRIPS_SQL),
    ("bike_trip_rejects", trips.bike_trip_rejects, trips.BIKE_TRIP_REJECTS_SQL),
    ("station_directory", trips.station_directory, trips.STATION_DIRECTORY_SQL),
    ("kiosk_replay_week", kiosk.kiosk_replay_week, kiosk.KIOSK_REPLAY_WEEK_SQL),
    ("kiosk_daily_trips", kiosk.kiosk_daily_trips, kiosk.KIOSK_DAILY_TRIPS_SQL),
    ("message_event_times", taxi.message_event_times, taxi.MESSAGE_EVENT_TIMES_SQL),
    ("message_arrival_lag", taxi.message_arrival_lag, taxi.MESSAGE_ARRIVAL_LAG_SQL),
    ("decode_taxi_messages", taxi.decode_taxi_messages, taxi.DECODE_TAXI_MESSAGES_SQL),
    ("message_reject_report", taxi.message_reject_report, taxi.MESSAGE_REJECT_REPORT_SQL),
    ("feed_reject_report", feeds.feed_reject_report, feeds.FEED_REJECT_REPORT_SQL),
    ("ingest_trip_lines", feeds.ingest_trip_lines, feeds.INGEST_TRIP_LINES_SQL),
    ("daily_trips_from_exports", feeds.daily_trips_from_exports, feeds.DAILY_TRIPS_FROM_EXPORTS_SQL),
    ("trip_quality_report", trips.trip_quality_report, trips.TRIP_QUALITY_REPORT_SQL),
    ("kiosk_top_stations", kiosk.kiosk_top_stations, kiosk.KIOSK_TOP_STATIONS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in ("bike_trips", "kiosk_trips", "taxi_messages", "trip_lines", "trip_exports"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_statement(spark, tables, name, job, sql):
    folder, con = tables
    df = job(spark, folder)
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    want = collections.Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
    assert got == want
    assert df.columns == [d[0] for d in con.execute(sql).description]
