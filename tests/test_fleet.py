"""Bike positions, the common trip table and taxi audits on small made-up tables."""

import datetime as dt

import pytest

from ridegrid.plans import fleet, model, taxi
from ridegrid.sources import schemas
from tests.helpers import message, trip, write_messages, write_table, write_trips

T0 = dt.datetime(2024, 6, 10, tzinfo=dt.timezone.utc)  # a Monday


def test_bike_relocations(spark, scratch):
    def ride(i, start, a, b, stop=None):
        return trip(i, start, bikeid=7, start_station_id=a, end_station_id=b, stoptime=stop)

    rows = [
        ride(1, "2017-01-01T08:00:00", 1, 2, "2017-01-01T08:10:00"),
        ride(2, "2017-01-01T09:00:00", 3, 4),  # moved from 2 to 3
        ride(3, "2017-01-01T10:00:00", 5, 5),  # moved from 4 to 5, stop unknown
        ride(4, "2017-01-01T11:00:00", None, 6),  # unknown start: no move, but the next one's predecessor
        ride(5, "2017-01-01T12:00:00", 6, 1),
        ride(6, "not a time", 9, 9),
    ]
    write_trips(spark, scratch, rows + rows[:2])
    got = sorted(map(tuple, fleet.bike_relocations(spark, scratch).collect()))
    assert got == [(2, 1, 7, 2, 3, 3000.0), (3, 2, 7, 4, 5, None)]


def test_station_stock_needs(spark, scratch):
    def ride(i, start, stop):
        return trip(i, f"2017-01-01T{start}:00", start_station_id=1, end_station_id=2, stoptime=stop and f"2017-01-01T{stop}:00")

    back = trip(9, "2017-01-01T08:30:00", start_station_id=2, end_station_id=1, stoptime="2017-01-01T09:00:00")
    write_trips(spark, scratch, [ride(1, "08:00", "08:30"), ride(2, "08:10", "08:40"), ride(3, "09:00", None), back, back])
    got = sorted(map(tuple, fleet.station_stock_needs(spark, scratch).collect()))
    day = dt.date(2017, 1, 1)
    # At 09:00 a bike leaves station 1 as another arrives; at 08:30 the same at station 2.
    assert got == [(1, day, 3, 1, 2, 0), (2, day, 1, 2, 0, 1)]


def test_unified_trips(spark, scratch):
    write_trips(spark, scratch, [trip(1, "2017-01-01T08:00:00", usertype=" Subscriber\t"), trip(2, None)])
    values = {"trip_id": 1, "start_time": T0, "duration_minutes": 5, "subscriber_type": " Walk Up"}
    row = {f.name: values.get(f.name) for f in schemas.KIOSK_TRIPS.fields}
    if schemas.KIOSK_TRIPS["trip_id"].dataType.typeName() == "string":
        row["trip_id"] = "1"
    write_table(spark, scratch, "kiosk_trips", [row], schemas.KIOSK_TRIPS)
    got = {r["system"]: r for r in fleet.unified_trips(spark, scratch).collect()}
    assert got.keys() == {"bike", "kiosk"}
    assert (got["bike"]["trip_id"], got["bike"]["rider_type"]) == ("1", "subscriber")
    assert got["kiosk"]["duration_seconds"] == 300 and got["kiosk"]["rider_type"] == "walk up"
    assert got["kiosk"]["start_time"] == dt.datetime(2024, 6, 10)


def test_ride_meter_audit(spark, scratch):
    def point(i, idx, reading, increment, ts="2024-06-10T00:00:00Z"):
        return message(i, ts, T0, {"ride_id": "r", "point_idx": idx, "meter_reading": reading, "meter_increment": increment})

    rows = [point(1, 0, 1.0, 1.0), point(2, 1, 3.0, 2.0), point(3, 3, 7.0, 4.0, ts="bad"), point(4, 4, 8.0, 1.0), point(5, 4, 8.0, None)]
    write_messages(spark, scratch, rows + rows[1:2])
    assert [tuple(r) for r in taxi.ride_meter_audit(spark, scratch).collect()] == [("r", 4, 1, 2, 7.0, 3.0)]


def test_revenue_by_hour_of_week(spark, scratch):
    def pane(i, zone, value, hours):
        start = T0 + dt.timedelta(hours=hours)
        return {"pane_id": i, "borough": zone, "value": value, "window_start": start, "window_end": start + dt.timedelta(minutes=5)}

    rows = [pane(1, "a", 4.0, 0), pane(2, "a", 2.0, 0), pane(3, None, 9.0, 168), pane(4, "a", 3.0, 336)]
    write_table(spark, scratch, "revenue_panes", rows + rows[:1], schemas.REVENUE_PANES)
    got = {(r[0], r[1]): tuple(r)[2:] for r in taxi.zone_revenue_by_hour_of_week(spark, scratch).collect()}
    assert len(got) == 2 * 168
    assert got["a", 0] == (3, 3.0, 3.0) and got[None, 0] == (3, 3.0, 0.0) and got["a", 5] == (2, 0.0, 0.0)


def test_forecast_covers_every_station_of_the_history(spark, scratch):
    starts = ["2017-01-02T08:00:00", "2017-06-05T08:00:00", "2017-06-05T08:30:00"]
    write_trips(spark, scratch, [trip(i, s, start_station_id=min(i, 1)) for i, s in enumerate(starts)])
    out = model.station_demand_forecast(spark, scratch).collect()
    assert len(out) == 2 * 168
    best = {s: max((r for r in out if r["station_id"] == s), key=lambda r: r["expected_trips"]) for s in (0, 1)}
    assert best[0]["hour_start"] == best[1]["hour_start"] == dt.datetime(2017, 6, 12, 8)
    assert 0 < best[0]["expected_trips"] < best[1]["expected_trips"] == pytest.approx(2 / sum(0.5 ** (w / 8) for w in range(23)))
