"""Trip-history jobs on small made-up tables with odd rows.

All rows are made up for the test; the truncated, mistyped or otherwise corrupted
ones are deliberate.
"""

import datetime as dt
import json

import pytest

from ridegrid.plans import trips as T
from tests.helpers import trip, write_trips

AS_OF = dt.date(2024, 1, 1)  # replay week: shifted starts in (2023-12-25, 2024-01-01)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("trips"))
    rows = [
        trip(1, "2017-12-25T08:00:00", name="Zed"),
        trip(1, "2017-12-25T08:00:00", name="Zed"),  # re-exported copy
        trip(2, "2017-12-25T08:30:00.250", name="Abe"),
        trip(3, "2017-12-26T17:15:00", name="Abe"),
        trip(4, "2017-12-26T17:15:00", name="Zed"),
        trip(5, "2017-12-26T12:00:00", name=None),
        trip(6, "2017-12-26T07:10:00", name=None),  # null names are counted, never ranked
        trip(7, "2017-12-27T09:00:00", name="Abe"),  # 09:00 is not peak
        trip(8, "2017-12-27T10:00:00", tripduration=None, name="Abe"),  # incomplete
        trip(9, "2017-12-24T23:59:59", name="Abe"),  # shifted start before the week
        trip(10, "2017-12-25T00:00:00", name="Abe"),  # shifted start exactly on the lower midnight
        trip(11, "2018-01-01T00:00:00", name="Abe"),  # upper midnight
        trip(12, "2017-12-27 10:00:00", name="Abe"),  # space separator does not parse
        trip(13, "", name="Abe"),
        trip(14, None, name="Abe"),
        trip(15, "2017-02-30T10:00:00", name="Abe"),
        trip(16, "2017-12-31T23:59:59.999999", name="Cy\u0301"),  # decomposed accent
        trip(17, "2016-02-29T10:11:12", name="Leap"),
    ]
    write_trips(spark, folder, rows)
    return folder


def test_daily_trips(spark, folder):
    got = {r["day"]: r["trips"] for r in T.daily_trips(spark, folder, AS_OF).collect()}
    assert got == {"2017-12-25": 2, "2017-12-26": 4, "2017-12-27": 1, "2017-12-31": 1}


def test_daily_trip_estimate(spark, folder):
    rows = {r["day"]: r for r in T.daily_trip_estimate(spark, folder, AS_OF).collect()}
    day = rows["2017-12-26"]
    assert (day.trips, day.distinct_starts) == (4, 3)
    assert day.estimate == pytest.approx(3, rel=0.02)
    assert day.ratio_pct == pytest.approx(75.0, rel=0.02)


def test_busiest_peak_stations_ranks_named_only(spark, folder):
    got = [tuple(r) for r in T.busiest_peak_stations(spark, folder, AS_OF).orderBy("rank").collect()]
    # Abe: trips 2 and 3; Zed: trips 1 and 4; ties go to the lower name.
    assert got == [(1, "Abe", 2), (2, "Zed", 2)]
    msg = T.peak_station_message(spark, folder, AS_OF).collect()
    assert [r["message"] for r in msg] == ["Abe, Zed"]


def test_popular_station_and_empty_week(spark, folder):
    assert [tuple(r) for r in T.popular_station(spark, folder, AS_OF).collect()] == [("Abe", 3)]
    assert [tuple(r) for r in T.popular_station(spark, folder, dt.date(2030, 1, 1)).collect()] == [(None, None)]
    assert T.peak_station_message(spark, folder, dt.date(2030, 1, 1)).collect()[0]["message"] == ""


def test_replay_payload_keeps_nulls(spark, folder):
    rows = {r["trip_id"]: r for r in T.replay_trips(spark, folder, AS_OF).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 16]
    payload = json.loads(rows[2]["payload"])
    assert set(payload) == set(T.PAYLOAD_FIELDS)
    assert payload["stoptime"] is None and payload["starttime"] == "2017-12-25T08:30:00.250"
    assert rows[2]["shifted_start"] == dt.datetime(2023, 12, 25, 8, 30, 0, 250000)


def test_replay_first_trips_include_unknown_duration(spark, folder):
    rows = T.replay_first_trips(spark, folder, AS_OF).orderBy("position").collect()
    assert [r["trip_id"] for r in rows] == [1, 2, 6, 5, 3, 4, 7, 8, 16]
    assert [r["position"] for r in rows] == list(range(1, 10))


def test_trips_in_time_order_numbers_globally(spark, folder):
    rows = T.trips_in_time_order(spark, folder, AS_OF).orderBy("seq").collect()
    assert [r["trip_id"] for r in rows] == [1, 2, 6, 5, 3, 4, 7, 16]
    assert [r["seq"] for r in rows] == list(range(1, 9))


def test_sample_trips_shift_one_year(spark, folder):
    rows = T.sample_trips(spark, folder).orderBy("position").collect()
    assert rows[0]["trip_id"] == 17 and rows[0]["shifted_start"] == dt.datetime(2017, 2, 28, 10, 11, 12)
    assert len(rows) == 13  # every trip whose start parses


def test_quality_report(spark, folder):
    got = {r["defect"]: r["trips"] for r in T.trip_quality_report(spark, folder).collect()}
    assert got["repeated_rows"] == 1
    assert got["null_tripduration"] == 1
    assert got["bad_starttime"] == 4
    assert got["bad_stoptime"] == 17  # no stop times at all
    assert got["missing_start_station"] == 2
    assert len(got) == 7


def test_top_stations_and_counts(spark, folder):
    counts = {r["station"]: r["trips"] for r in T.trips_per_station(spark, folder).collect()}
    assert counts[None] == 2 and counts["Abe"] == 11 and counts["Zed"] == 2
    top = [tuple(r) for r in T.top_stations(spark, folder).orderBy("rank").collect()]
    assert top[0] == (1, "Abe", 11) and all(r[1] is not None for r in top)


def test_station_name_variants(spark, scratch):
    composed, decomposed = "Caf\u00e9", "Cafe\u0301"
    rows = [trip(i, "2017-01-01T10:00:00", name=composed) for i in range(3)]
    rows += [trip(10, "2017-01-01T10:00:00", name=decomposed), trip(11, "2017-01-01T10:00:00", name=" CAF\u00c9 ")]
    write_trips(spark, scratch, rows)
    got = {r["variant"]: (r["canonical"], r["uses"]) for r in T.station_name_variants(spark, scratch).collect()}
    assert got == {decomposed: (composed, 1), " CAF\u00c9 ": (composed, 1)}


def test_station_directory_ties(spark, scratch):
    rows = [
        trip(1, "2017-01-01T10:00:00", name="b", start_station_latitude=1.0, start_station_longitude=2.0),
        trip(2, "2017-01-01T10:00:00", name="a", start_station_latitude=0.5, start_station_longitude=2.0),
        trip(3, "2017-01-01T10:00:00", name=None),
    ]
    write_trips(spark, scratch, rows)
    (row,) = T.station_directory(spark, scratch).collect()
    assert (row.name, row.name_variants, row.latitude, row.trips) == ("a", 2, 0.5, 3)


def test_duration_mismatch(spark, scratch):
    rows = [
        trip(1, "2017-01-01T10:00:00", tripduration=600, stoptime="2017-01-01T10:10:30"),
        trip(2, "2017-01-01T10:00:00", tripduration=600, stoptime="2017-01-01T10:11:00.5"),
    ]
    write_trips(spark, scratch, rows)
    got = [tuple(r) for r in T.duration_mismatch_trips(spark, scratch).collect()]
    assert got == [(2, 600, 660.5, -60.5)]
