"""Totals per zone, and the forms in which messages and trips are passed on. All rows are made up for the test."""

import datetime as dt
import json

import pytest

from ridegrid.plans import feeds, taxi, trips, zones
from ridegrid.sources import schemas
from tests.helpers import message, square, trip, write_messages, write_table, write_trips, write_zones

DAY = dt.datetime(2024, 6, 10, tzinfo=dt.timezone.utc)


def point(number, hours, x, increment, ride="r", status="enroute"):
    ts = (DAY + dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = {"ride_id": ride, "latitude": 0.5, "longitude": x, "meter_increment": increment, "ride_status": status}
    return message(number, ts, DAY + dt.timedelta(hours=hours), body)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    write_zones(spark, path, [("west", {"type": "Polygon", "coordinates": [square(0, 0, 1, 1)]}), (None, {"type": "Polygon", "coordinates": [square(1, 0, 2, 1)]})])
    sent = [
        point(1, 1.5, 0.5, 2, status="pickup"), point(2, 1.75, 0.5, 3, ride="s", status="pickup"), point(3, 25, 0.5, 4),
        point(4, 2, 1.5, 1, ride=None, status="pickup"), point(5, 2, 1.0, 8, status="Pickup"), point(6, 2, None, 16),
        point(7, 3, 0.5, None), message(8, "no time", DAY, {"meter_increment": 1}),
    ]
    write_messages(spark, path, [*sent, sent[0]])
    ends = {"end_station_longitude": 1.5, "end_station_latitude": 0.5}
    start = {"start_station_longitude": 0.5, "start_station_latitude": 0.5}
    rows = [trip(1, "2017-01-01T00:00:00", **start, **ends), trip(2, None, 5, **start, **ends), trip(3, None, None, **start, **ends)]
    rows += [trip(4, None, 5, **start | {"start_station_latitude": 7.0}, end_station_longitude=None)]
    write_trips(spark, path, [*rows, rows[0]])
    lines = [{"line_id": i, "file_name": "f", "written_at": DAY, "line_no": i, "line": x} for i, x in enumerate(["{", "", '{"starttime": "2024-06-10T00:00:00"}'], 1)]
    write_table(spark, path, "trip_lines", lines, schemas.TRIP_LINES)
    return path


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_message_totals(spark, folder):
    assert found(taxi.zone_ride_summary(spark, folder)) == sorted([("west", 3, 2, 9.0), (None, 1, 0, 1.0), ("unknown", 2, 1, 24.0)], key=str)
    first, second = dt.date(2024, 6, 10), dt.date(2024, 6, 11)
    days = [("west", first, 2, 5.0), ("west", second, 1, 4.0), (None, first, 1, 1.0), ("unknown", first, 2, 24.0)]
    assert found(taxi.zone_daily_revenue(spark, folder)) == sorted(days, key=str)
    pickups = [("west", dt.datetime(2024, 6, 10, 1), 2), (None, dt.datetime(2024, 6, 10, 2), 1)]
    assert found(taxi.pickup_zone_counts(spark, folder)) == sorted(pickups, key=str)


def test_each_message_is_kept_once_and_whole(spark, folder):
    rows = {r["message_id"]: r for r in taxi.dedupe_taxi_messages(spark, folder).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8] and taxi.dedupe_taxi_messages(spark, folder).count() == 8
    assert rows[8]["attributes"] == {"origin": "meter-v1", "ts": "no time"} and json.loads(rows[1]["data"])["meter_increment"] == 2


def test_trips_between_zones_and_their_messages(spark, folder):
    assert found(zones.zone_flow_matrix(spark, folder)) == sorted([("west", None, 2), ("unknown", "unknown", 1)], key=str)
    assert found(zones.station_zones(spark, folder)) == [(1, 0.5, 0.5, "west"), (1, 7.0, 0.5, "unknown")]
    bodies = {r["trip_id"]: json.loads(r["payload"]) for r in trips.encode_trip_messages(spark, folder).collect()}
    assert sorted(bodies) == [1, 2, 3, 4] and bodies[3]["tripduration"] is None and bodies[3]["end_station_longitude"] == 1.5


def test_rejected_lines_are_kept_as_they_are(spark, folder):
    assert [(r["line_id"], r["line_no"], r["line"]) for r in feeds.trip_line_rejects(spark, folder).orderBy("line_id").collect()] == [(1, 1, "{"), (2, 2, "")]
