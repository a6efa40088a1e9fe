"""Topics that streams read back, and jobs that compare both kinds of trips. All rows are made up for the test."""

import datetime as dt
import os
import statistics

import pytest

from ridegrid import jobs
from ridegrid.operators import quantiles
from ridegrid.plans import zones as plans
from ridegrid.sinks import messages as topic
from ridegrid.sources import tables, zones
from ridegrid.streaming import demand
from ridegrid.streaming.revenue import message_stream
from tests.helpers import message, square, trip, write_messages, write_trips, write_zones

ZONES = [("west", {"type": "Polygon", "coordinates": [square(0, 0, 1, 1)]}), (None, {"type": "Polygon", "coordinates": [square(1, 0, 2, 1)]}),
         ("east", {"type": "Polygon", "coordinates": [square(2, 0, 3, 1)]})]


def at(prefix, x, y=0.5):
    return {f"{prefix}_station_longitude": x, f"{prefix}_station_latitude": y}


def test_history_is_published_once_and_read_back_as_a_stream(spark, scratch):
    rows = [
        trip(1, "2016-02-29T23:59:59.25", 100, **at("start", 0.5)), trip(1, "2016-02-29T23:59:59.25", 100, **at("start", 0.5)),
        trip(2, "2016-02-28T23:55:00", 200, **at("start", 0.25)), trip(3, "2016-02-28T12:00:00", 50, **at("start", 1.5)),
        trip(4, "2016-02-28T12:00:00", 70, **at("start", None)), trip(5, "2016-02-28T12:04:59", 30, **at("start", 1.0)),
        trip(6, "2016-02-28T12:00:00", None), trip(7, "2016-02-28 12:00:00", 10), trip(8, "2016-02-28T12:05:00", 5, **at("start", 2.5)),
    ]
    write_trips(spark, scratch, rows)
    write_zones(spark, scratch, ZONES)
    dest, out, ckpt = (os.path.join(scratch, k) for k in ("topic", "out", "ckpt"))
    publish = ["publish-history", "--tables", scratch, "--dest", dest]
    count = ["demand-stream", "--tables", scratch, "--source", dest, "--dest", out, "--checkpoint", ckpt, "--once"]
    for command in (publish, count, publish, count):  # started anew, both jobs do nothing
        jobs.main(command)
    day = dt.datetime(2022, 2, 28)
    window = {h: day + dt.timedelta(minutes=h) for h in (720, 725, 1435)}
    want = {
        ("west", window[1435]): (2, 150.0), (None, window[720]): (1, 50.0), ("unknown", window[720]): (2, 50.0), ("east", window[725]): (1, 5.0),
    }
    got = demand.trip_demand(spark, out).collect()
    assert {(r["borough"], r["window_start"]): (r["trips"], r["average_duration"]) for r in got} == want
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(minutes=5) for r in got)
    # A later message counts too, however old its event time is.
    late = spark.createDataFrame([('{"tripduration": 30, "start_station_longitude": 2.5, "start_station_latitude": 0.5}', day)], "m string, t timestamp_ntz")
    topic.publish(late.withColumn("t", late["t"] + dt.timedelta(minutes=725)), "m", dest, event_time="t")
    jobs.main(count)
    got = {(r["borough"], r["window_start"]): r["trips"] for r in demand.trip_demand(spark, out).collect()}
    assert got == {k: n for k, (n, _) in want.items()} | {("east", window[725]): 2}


def test_every_topic_has_the_layout_of_the_message_log(spark, scratch):
    sent = spark.createDataFrame([("a",), ("b",)], "m string")
    assert topic.publish(sent, "m", scratch, batch="x") and not topic.publish(sent, "m", scratch, batch="x")
    topic.publish_batch(sent, "m", scratch, 7)
    topic.publish_batch(sent, "m", scratch, 7)
    assert message_stream(spark, scratch).columns == ["message_id", "publish_time", "attributes", "data"]
    rows = spark.read.parquet(scratch).collect()
    assert sorted(bytes(r["data"]) for r in rows) == [b"a", b"a", b"b", b"b"] and len({r["message_id"] for r in rows}) == 4


def test_travel_times_by_bike_and_taxi(spark, scratch):
    bikes = [trip(i, None, s, **at("start", 0.5), **at("end", 2.5)) for i, s in enumerate([900, 100, 400, 300])]
    bikes += [bikes[0], trip(10, None, 5, **at("start", 0.5), **at("end", 1.5)), trip(11, None, 7, **at("start", 2.5), **at("end", 0.5))]
    bikes += [trip(12, None, None, **at("start", 0.5), **at("end", 2.5)), trip(13, None, 1, **at("start", 0.5), **at("end", 9.0))]
    write_trips(spark, scratch, bikes)
    write_zones(spark, scratch, ZONES)
    start = dt.datetime(2024, 6, 10, tzinfo=dt.timezone.utc)
    sent = []
    for ride, seconds in (("a", 60.5), ("b", 30), ("c", 90)):
        for x, s in ((0.5, 0), (1.5, 10), (2.5, seconds), (0.5, seconds)):  # of two last messages the first counts
            ts = (start + dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
            sent.append(message(len(sent), ts, start, {"ride_id": ride, "latitude": 0.5, "longitude": x, "meter_increment": 1}))
    sent += [sent[0], message(99, "2024-06-10T09:00:00Z", start, {"ride_id": "a", "latitude": 0.5, "longitude": 0.5})]
    write_messages(spark, scratch, sent)
    got = [tuple(r) for r in plans.bike_taxi_time_comparison(spark, scratch).collect()]
    assert got == [("west", "east", 4, 3, 350.0, 60.5)]


@pytest.mark.parametrize("limit", [1, 100_000])
def test_medians_of_large_groups_are_exact(spark, monkeypatch, limit):
    """A group with more values than ``limit`` is narrowed down, not gathered."""
    monkeypatch.setattr(quantiles.nearest_rank, "__defaults__", (quantiles.ACCURACY, limit, None))
    values = {"a": [i * i % 977 for i in range(4000)], "b": [5], "c": [1, 2], "d": [3, 3, 9], "e": [0.5] * 10 + [7] * 10}
    rows = spark.createDataFrame([(k, float(x)) for k, v in values.items() for x in v], "k string, x double")
    got = {r["k"]: (r["n"], r["m"]) for r in quantiles.median(rows, ["k"], "x", "m").collect()}
    assert got == {k: (len(v), statistics.median(v)) for k, v in values.items()}


def test_flows_count_every_trip(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    complete = tables.bike_trips(spark, folder).where("tripduration is not null").select("trip_id").distinct().count()
    assert plans.zone_flow_matrix(spark, folder).agg({"trips": "sum"}).first()[0] == complete
    assert zones.load_zones(spark, folder).count() > 0
