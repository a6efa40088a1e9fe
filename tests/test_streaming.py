"""Streaming jobs over landing folders written file by file, with restarts.

All rows are made up for the test; the truncated, mistyped or otherwise corrupted
ones are deliberate.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ridegrid.plans import feeds as feed_plans
from ridegrid.plans import taxi
from ridegrid.sources import schemas, tables, zones
from ridegrid.streaming import feed, revenue
from tests.helpers import message, square, write_table, write_zones

T0 = dt.datetime(2024, 6, 10, 0, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def body(increment, lat=0.5, ride="r1"):
    return {"ride_id": ride, "point_idx": 0, "latitude": lat, "longitude": 0.5, "meter_increment": increment}


# One list per landing file, in publish order. Windows are 5 minutes.
WAVES = [
    [message(1, "2024-06-10T00:01:00Z", at(61), body(1)), message(2, "2024-06-10T00:02:00Z", at(121), body(2))],
    [message(2, "2024-06-10T00:02:00Z", at(121), body(2)),  # redelivered copy
     message(3, "2024-06-10T00:03:00Z", at(181), body(4)), message(4, "2024-06-10T00:07:00Z", at(421), body(10))],
    [message(5, "2024-06-10T00:00:30Z", at(480), body(8, ride="r2")),  # late but within the allowance
     message(6, "bad", at(480), body(1)), message(7, "2024-06-10T00:08:00Z", at(480), "{bad")],
    [message(8, "2024-06-10T00:04:30Z", at(600), body(16)),  # published at end + 300 s: dropped
     message(9, "2024-06-10T00:11:00Z", at(660), body(100, lat=None))],
]


def _land(spark, folder, rows):
    df = spark.createDataFrame([tuple(r[f.name] for f in schemas.TAXI_MESSAGES.fields) for r in rows],
                               schemas.TAXI_MESSAGES)
    df.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def revenue_setup(spark, scratch):
    write_zones(spark, scratch, [("inner", {"type": "Polygon", "coordinates": [square(0, 0, 1, 1)]})])
    z = zones.zones_table(tables.zone_shapes(spark, scratch))
    dirs = {k: os.path.join(scratch, k) for k in ("land", "table", "sketch", "rejects", "updates", "ckpt", "ckpt2")}
    return z, dirs


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_revenue_panes_restart_and_totals(spark, revenue_setup):
    z, d = revenue_setup
    for i, wave in enumerate(WAVES):
        _land(spark, d["land"], wave)
        # A run after every landed file, each resuming from the checkpoint.
        _run(revenue.start_revenue_job(spark, d["land"], z, d["table"], d["sketch"], d["rejects"], d["ckpt"],
                                       available_now=True))
        if i == 1:  # a run with nothing new must add nothing
            _run(revenue.start_revenue_job(spark, d["land"], z, d["table"], d["sketch"], d["rejects"], d["ckpt"],
                                           available_now=True))
    merged = {(r["borough"], r["window_start"]): r["value"] for r in revenue.merged_revenue(spark, d["table"]).collect()}
    assert merged == {
        ("inner", dt.datetime(2024, 6, 10, 0, 0)): 15.0,
        ("inner", dt.datetime(2024, 6, 10, 0, 5)): 10.0,
        ("unknown", dt.datetime(2024, 6, 10, 0, 10)): 100.0,
    }
    panes = revenue.revenue_panes(spark, d["table"]).collect()
    assert sorted(p["value"] for p in panes if p["window_start"] == dt.datetime(2024, 6, 10, 0, 0)) == [3.0, 4.0, 8.0]
    rejects = sorted(r["message_id"] for r in spark.read.parquet(d["rejects"]).collect())
    assert rejects == [6, 7]
    rides = {(r["borough"], r["window_start"]): r["rides_estimate"] for r in revenue.ride_estimates(spark, d["sketch"]).collect()}
    assert rides[("inner", dt.datetime(2024, 6, 10, 0, 0))] == 2.0


def test_messages_far_behind_count_once_and_late_ones_are_kept(spark, revenue_setup):
    """A message that lands hours after newer ones counts, also in running totals; its copy doesn't."""
    z, d = revenue_setup
    straggler = message(20, "2024-06-10T00:02:30Z", at(151), body(32))
    newer = message(21, "2024-06-10T09:00:00Z", at(9 * 3600), body(7))
    for wave in [*WAVES, [newer], [straggler], [straggler, newer], [message(22, "2024-06-10T09:01:00Z", at(9 * 3600 + 60), body(1))]]:
        _land(spark, d["land"], wave)
    _run(revenue.start_revenue_job(spark, d["land"], z, d["table"], d["sketch"], d["rejects"], d["ckpt"],
                                   available_now=True, compact_every=3))
    _run(revenue.start_running_totals_job(spark, d["land"], z, d["updates"], d["ckpt2"], available_now=True))
    want = {0: 47.0, 5: 10.0, 10: 100.0, 540: 8.0}
    start = dt.datetime(2024, 6, 10)
    merged = revenue.merged_revenue(spark, d["table"]).collect()
    assert {(r["window_start"] - start).seconds // 60: r["value"] for r in merged} == want
    last = {}
    for r in revenue.running_total_updates(spark, d["updates"]).orderBy("batch").collect():
        last[(r["window_start"] - start).seconds // 60] = r["value"]
    assert last == want
    assert [r["message_id"] for r in revenue.late_messages(spark, d["table"]).collect()] == [8]


def test_rejects_and_late_messages_of_a_batch_share_a_file(spark, revenue_setup):
    z, d = revenue_setup
    bad = [message(100 + i, "bad", at(480), body(1)) for i in range(40)]
    late = [message(200 + i, "2024-06-10T00:04:30Z", at(600), body(1)) for i in range(40)]
    _land(spark, d["land"], bad + late)
    _run(revenue.start_revenue_job(spark, d["land"], z, d["table"], d["sketch"], d["rejects"], d["ckpt"], available_now=True))
    for folder in (d["rejects"], os.path.join(d["table"], "late")):
        assert spark.read.parquet(folder).count() == 40
        assert len([f for f in os.listdir(os.path.join(folder, "batch=0")) if f.endswith(".parquet")]) == 1


def test_running_totals_laws(spark, revenue_setup):
    z, d = revenue_setup
    for wave in WAVES:
        _land(spark, d["land"], wave)
        _run(revenue.start_running_totals_job(spark, d["land"], z, d["updates"], d["ckpt2"], available_now=True))
    updates = revenue.running_total_updates(spark, d["updates"]).collect()
    by_key = {}
    for u in sorted(updates, key=lambda u: u["batch"]):
        by_key.setdefault((u["borough"], u["window_start"]), []).append(u["value"])
    assert by_key[("inner", dt.datetime(2024, 6, 10, 0, 0))] == [3.0, 7.0, 15.0]
    assert all(v == sorted(v) for v in by_key.values())
    assert {k: v[-1] for k, v in by_key.items()}[("unknown", dt.datetime(2024, 6, 10, 0, 10))] == 100.0


def test_batch_on_time_revenue_equals_stream(spark, revenue_setup, scratch):
    z, d = revenue_setup
    rows = [m for wave in WAVES for m in wave]
    write_table(spark, scratch, "taxi_messages", rows, schemas.TAXI_MESSAGES)
    got = {(r["borough"], r["window_start"]): r["value"] for r in taxi.zone_revenue_on_time(spark, scratch).collect()}
    assert got[("inner", dt.datetime(2024, 6, 10, 0, 0))] == 15.0


def _line(i, start, duration=600, name="A"):
    obj = {"tripduration": duration, "starttime": start, "start_station_name": name}
    return {"line_id": i, "file_name": f"f{i}.jsonl", "written_at": T0 + dt.timedelta(minutes=i), "line_no": 1,
            "line": json.dumps(obj)}


def test_feed_job_panes_rankings_and_loads(spark, scratch):
    waves = [
        [_line(1, "2024-06-10T07:10:00"), _line(2, "2024-06-10T07:20:00", name="B"), _line(3, "2024-06-10T12:00:00")],
        [_line(4, "2024-06-10T07:30:00", name="B"), _line(5, "2024-06-10T07:40:00", name="B"), _line(6, "x")],
        [_line(7, "2024-06-09T08:00:00", duration=None)],  # a day late
    ]
    land, out, ckpt = (os.path.join(scratch, k) for k in ("land", "out", "ckpt"))
    for wave in waves:
        write_table(spark, scratch, "trip_lines", wave, schemas.TRIP_LINES)
        spark.read.parquet(os.path.join(scratch, "trip_lines.parquet")).coalesce(1).write.mode("append").parquet(land)
        _run(feed.start_feed_job(spark, land, out, ckpt, available_now=True))
    panes = feed.station_panes(spark, out).groupBy("window_start", "station").agg(F.sum("trips").alias("n"))
    got = {(r["window_start"].hour, r["station"]): r["n"] for r in panes.collect()}
    assert got == {(6, "A"): 1, (6, "B"): 3, (12, "A"): 1, (8, "A"): 1}
    ranks = [(r["rank"], r["station"], r["trips"]) for r in
             feed.final_peak_rankings(spark, out).where(F.hour("window_start") == 6).orderBy("rank").collect()]
    assert ranks == [(1, "B", 3), (2, "A", 1)]
    loaded = sorted(r["line_id"] for r in feed.loaded_trips(spark, out).collect())
    assert loaded == [1, 2, 3, 4, 5, 7]
    # Each day keeps its last totals and those before.
    assert sorted(os.listdir(os.path.join(out, "duration_totals", "wday=2024-06-10"))) == ["batch=0", "batch=1"]
    prof = {r["window_start"].hour * 60 + r["window_start"].minute: r["trips"] for r in feed.duration_profile(spark, out).collect()}
    assert prof == {430: 1, 440: 1, 720: 1, 450: 1, 460: 1}
    est = {r["day"]: (r["trips"], r["distinct_starts"]) for r in feed.daily_start_estimates(spark, out).collect()}
    assert est == {"2024-06-10": (5, 5)}
    assert feed_plans.TYPED_TRIP_COLUMNS[0] == "tripduration"


def test_daily_counts_close_once_and_take_late_lines(spark, scratch):
    """A start in the far future closes no day, and a line a month late corrects one."""
    hours = {1: 0, 2: 1, 3: 60, 4: 61, 5: 62}
    lines = {
        1: _line(1, "2024-06-10T07:10:00"), 2: _line(2, "2124-01-01T00:00:00"), 3: _line(3, "2024-06-12T12:00:00"),
        4: _line(4, "2024-06-10T09:00:00"), 5: _line(5, "2024-05-11T09:00:00"),
    }
    land, out, ckpt = (os.path.join(scratch, k) for k in ("land", "out", "ckpt"))
    for i, line in lines.items():
        line["written_at"] = T0 + dt.timedelta(hours=hours[i])
        write_table(spark, scratch, "trip_lines", [line], schemas.TRIP_LINES)
        spark.read.parquet(os.path.join(scratch, "trip_lines.parquet")).coalesce(1).write.mode("append").parquet(land)
        for _ in range(2):  # a restart with nothing new repeats no message
            _run(feed.start_daily_count_job(spark, land, out, ckpt, available_now=True))
    got = {r["day"]: r["trips"] for r in feed.daily_counts(spark, out).collect()}
    assert got == {"2024-06-10": 2, "2124-01-01": 1, "2024-06-12": 1, "2024-05-11": 1}
    sent = spark.read.parquet(f"{out}/messages").orderBy("batch").collect()
    assert [json.loads(bytes(m["data"])) for m in sent] == [["2024-06-10", 1], ["2024-06-10", 2], ["2024-05-11", 1]]


def test_running_totals_of_many_batches_keep_two_folders(spark, scratch):
    """The third batch of one run merges with the second and removes the first; a repeated one changes nothing."""
    out = os.path.join(scratch, "out")
    writer = feed.FeedWriter(out, ["peak", "duration"])
    for batch_id in (0, 1, 2, 2):
        name = "AB"[batch_id % 2]
        lines = [_line(10 * batch_id + i, "2024-06-10T07:10:00", duration=100 * (batch_id + 1), name=name) for i in range(2)]
        writer(spark.createDataFrame([tuple(r[f.name] for f in schemas.TRIP_LINES.fields) for r in lines], schemas.TRIP_LINES), batch_id)
    (prof,) = feed.duration_profile(spark, out).collect()
    assert (prof["trips"], prof["average_duration"]) == (6, 200.0)
    ranks = feed.final_peak_rankings(spark, out).orderBy("rank").collect()
    assert [(r["station"], r["trips"]) for r in ranks] == [("A", 4), ("B", 2)]
    for name in ("peak_totals", "duration_totals"):
        assert sorted(os.listdir(os.path.join(out, name, "wday=2024-06-10"))) == ["batch=1", "batch=2"]
