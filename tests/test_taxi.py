"""Meter message decoding and revenue rules on made-up messages.

All rows are made up for the test; the truncated, mistyped or otherwise corrupted
ones are deliberate.
"""

import datetime as dt

import pytest

from ridegrid.plans import taxi
from tests.helpers import message, square, write_messages, write_zones

T0 = dt.datetime(2024, 6, 10, 0, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def body(increment=0.5, lat=0.5, lon=0.5, ride="r1", idx=0, status="enroute"):
    return {"ride_id": ride, "point_idx": idx, "latitude": lat, "longitude": lon, "meter_reading": 3.5,
            "meter_increment": increment, "ride_status": status, "passenger_count": 1}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("taxi"))
    rows = [
        message(1, "2024-06-10T00:01:00Z", at(61), body(1.0, idx=0, status="pickup")),
        message(1, "2024-06-10T00:01:00Z", at(61), body(1.0, idx=0, status="pickup")),  # redelivered copy
        message(2, str(int((T0 + dt.timedelta(minutes=2)).timestamp() * 1000)), at(121), body(2.0, idx=1)),
        message(3, "2024-06-10T00:03:00.5Z", at(60 * 10 - 1), body(4.0, idx=2)),  # 1 s before end + 300 s
        message(4, "2024-06-10T00:04:00Z", at(60 * 10), body(8.0, idx=3)),  # exactly at end + 300 s: late
        message(5, "yesterday", at(100), body(1.0)),
        message(6, None, at(100), body(1.0)),
        message(7, "2024-06-10T00:01:00Z", at(100), '{"ride_id": "r1", "meter_incr'),  # truncated body
        message(8, "2024-06-10T00:01:00Z", at(100), {"ride_id": "r1", "latitude": 0.5, "longitude": 0.5}),
        message(9, "2024-06-10T00:01:00Z", at(100), body("1.5")),  # increment as text
        message(10, "2024-06-10T00:01:00Z", at(100), b'{"meter_increment": 1.0} trailing'),
        message(11, "2024-06-10T00:06:00Z", at(370), body(16.0, lat=None, ride="r2")),  # null coordinate
        message(12, "2024-06-10T00:06:00Z", at(370), body(32.0, lat=5.0, lon=5.0, ride="r2", idx=1)),
        message(13, "2024-06-10T00:06:00Z", at(370), b"\xff\xfe{}"),  # not UTF-8
    ]
    write_messages(spark, folder, rows)
    write_zones(spark, folder, [("inner", {"type": "Polygon", "coordinates": [square(0, 0, 1, 1)]})])
    return folder


def test_reject_report(spark, folder):
    got = {r["outcome"]: r["messages"] for r in taxi.message_reject_report(spark, folder).collect()}
    assert got == {"bad_ts": 2, "bad_json": 3, "no_meter_increment": 2, "valid": 6}


def test_decode_typed_fields(spark, folder):
    rows = {r["message_id"]: r for r in taxi.decode_taxi_messages(spark, folder).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 11, 12]
    assert rows[2]["event_time"] == dt.datetime(2024, 6, 10, 0, 2)
    assert rows[3]["event_time"] == dt.datetime(2024, 6, 10, 0, 3, 0, 500000)
    assert rows[11]["latitude"] is None and rows[11]["meter_increment"] == 16.0
    rejects = {r["message_id"] for r in taxi.taxi_message_rejects(spark, folder).collect()}
    assert rejects == {5, 6, 7, 8, 9, 10, 13}


def test_zone_revenue_batch_counts_every_valid_message(spark, folder):
    got = {(r["borough"], r["window_start"]): r["value"] for r in taxi.zone_revenue_batch(spark, folder).collect()}
    assert got == {
        ("inner", dt.datetime(2024, 6, 10, 0, 0)): 15.0,
        ("unknown", dt.datetime(2024, 6, 10, 0, 5)): 48.0,
    }


def test_on_time_revenue_and_late_audit(spark, folder):
    got = {(r["borough"], r["window_start"]): r["value"] for r in taxi.zone_revenue_on_time(spark, folder).collect()}
    assert got[("inner", dt.datetime(2024, 6, 10, 0, 0))] == 7.0
    (late,) = taxi.late_message_audit(spark, folder).collect()
    assert (late.late_messages, late.late_value, late.max_delay_seconds) == (1, 8.0, 300.0)


def test_ride_summaries(spark, folder):
    rows = {r["ride_id"]: r for r in taxi.ride_summaries(spark, folder).collect()}
    assert rows["r1"]["points"] == 4 and rows["r1"]["pickup_zone"] == "inner"
    assert rows["r2"]["pickup_zone"] == "unknown" and rows["r2"]["dropoff_zone"] == "unknown"


def test_arrival_lag_nearest_rank(spark, folder):
    rows = {r["window_start"]: r for r in taxi.message_arrival_lag(spark, folder).collect()}
    first = rows[dt.datetime(2024, 6, 10, 0, 0)]
    # Messages with a readable ts in the first window: 1, 2, 3, 4, 7, 8, 9 and 10.
    assert first["messages"] == 8
    assert first["over_allowance"] == 1
