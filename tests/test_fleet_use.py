"""Bikes under way, peak frames and traffic speed, each against a plain-Python answer. All rows are made up for the test."""

import datetime as dt
import math
import random

import pytest

from ridegrid.plans import fleet, taxi
from tests.helpers import message, square, trip, write_messages, write_trips, write_zones

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2017, 1, 1)


def _iso(t):
    return t.isoformat(timespec="milliseconds" if t.microsecond else "seconds")


@pytest.fixture()
def rides(spark, scratch):
    rng = random.Random(3)
    rides = [(T0 + DAY * 0.5, T0 + DAY * 4), (T0 + DAY, T0 + DAY * 1.25), (T0 + DAY * 6, T0 + DAY * 7)]
    for _ in range(150):
        start = T0 + dt.timedelta(seconds=rng.randrange(3 * 86400), milliseconds=rng.choice([0, 0, 500]))
        rides.append((start, start + dt.timedelta(seconds=rng.choice([1, 30, 600, 7200, 90000]))))
    rows = [trip(i, _iso(a), rng.choice([None, 100, 900]), stoptime=_iso(b)) for i, (a, b) in enumerate(rides)]
    odd = [trip(900, "2017-01-01T10:00:00", stoptime="2017-01-01T10:00:00"), trip(901, "2017-02-30T10:00:00"), trip(902, None)]
    write_trips(spark, scratch, rows + rows[:20] + odd)
    return rides, rows + odd[:1]


def test_fleet_in_use(spark, scratch, rides):
    rides, _ = rides
    got = {r["day"]: r for r in fleet.fleet_in_use(spark, scratch).collect()}
    assert got.keys() == {t.date() for ride in rides for t in ride}
    for day, row in got.items():
        begin = dt.datetime.combine(day, dt.time())
        moments = sorted({begin, *(t for ride in rides for t in ride if t.date() == day)})
        under_way = [sum(a <= t < b for a, b in rides) for t in moments]
        assert row["peak_trips"] == max(under_way)
        assert row["peak_time"] == moments[under_way.index(max(under_way))]
        seconds = sum(max((min(b, begin + DAY) - max(a, begin)).total_seconds(), 0) for a, b in rides)
        assert row["mean_trips"] == pytest.approx(seconds / 86400)


def test_daily_peak_frames(spark, scratch, rides):
    _, rows = rides
    starts = [(dt.datetime.fromisoformat(r["starttime"]), r["tripduration"]) for r in rows]
    got = {(r["day"], r["half"]): tuple(r)[2:] for r in fleet.daily_peak_frames(spark, scratch).collect()}
    assert got.keys() == {(t.date(), "morning" if t.hour < 12 else "evening") for t, _ in starts}
    for (day, half), row in got.items():
        first = dt.datetime.combine(day, dt.time(0 if half == "morning" else 12))
        frames = [first + dt.timedelta(minutes=10 * i) for i in range(61)]
        inside = [[s for t, s in starts if f <= t < f + dt.timedelta(hours=2)] for f in frames]
        best = max(range(61), key=lambda i: (len(inside[i]), -i))
        timed = [s for s in inside[best] if s is not None]
        want = sum(timed) / len(timed) if timed else None
        assert row == (frames[best], frames[best] + dt.timedelta(hours=2), len(inside[best]), pytest.approx(want) if timed else None)


def test_zone_traffic_speed(spark, scratch):
    def point(i, ride, second, lon):
        at = dt.datetime(2024, 6, 10, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)
        return message(i, at.strftime("%Y-%m-%dT%H:%M:%SZ"), at, {"ride_id": ride, "latitude": 0.0, "longitude": lon})

    write_zones(spark, scratch, [("west", {"type": "Polygon", "coordinates": [square(-1, -1, 0.5, 1)]})])
    rows = [
        point(3, "a", 600, 0.6), point(1, "a", 0, 0.4), point(2, "a", 100, 0.45),  # the second leg leaves the zone
        point(4, "b", 10, 0.1), point(5, "b", 10, 0.1),  # two points at one time
        point(6, "c", 900, 0.7), point(7, "c", 900, 0.7), point(8, "d", 0, 0.0), point(9, "e", 0, None),
    ]
    write_messages(spark, scratch, rows + rows[:2])
    got = {(r["borough"], r["window_start"].minute): (r["legs"], r["rides"], r["speed_kmh"]) for r in taxi.zone_traffic_speed(spark, scratch).collect()}
    km = math.radians(0.2) * 6371
    assert got == {("west", 0): (3, 2, pytest.approx(km * 6)), ("unknown", 15): (1, 1, None)}
