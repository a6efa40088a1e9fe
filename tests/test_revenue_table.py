"""Upserts of the revenue table: overlapping, repeated and broken runs. All messages are made up for the test."""

import datetime as dt
import os

from ridegrid.plans import revenue_table
from ridegrid.sources import schemas, tables, zones
from tests.helpers import message, square, write_zones

T0 = dt.datetime(2024, 6, 10, tzinfo=dt.timezone.utc)


def _messages(spark, increments):
    """One message every 100 s, so that three share a window; every other one lies outside all zones."""
    rows = [
        message(i, (T0 + dt.timedelta(seconds=100 * i)).strftime("%Y-%m-%dT%H:%M:%SZ"), T0 + dt.timedelta(seconds=100 * i),
                {"ride_id": "r", "point_idx": i, "latitude": 0.5, "longitude": 0.5 + i % 2, "meter_increment": x})
        for i, x in increments
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.TAXI_MESSAGES.fields) for r in rows], schemas.TAXI_MESSAGES)


def test_runs_replace_add_and_survive_a_broken_one(spark, scratch, monkeypatch):
    monkeypatch.setattr(revenue_table, "RUNS_PER_COPY", 2)
    write_zones(spark, scratch, [("inner", {"type": "Polygon", "coordinates": [square(0, 0, 1, 1)]})])
    z, table = zones.zones_table(tables.zone_shapes(spark, scratch)), os.path.join(scratch, "revenue")
    assert revenue_table.read_revenue_table(spark, table).count() == 0
    log = [(i, float(2**i)) for i in range(9)]
    for first, end in ((0, 4), (3, 7), (3, 7), (6, 9), (9, 9)):
        revenue_table.merge_revenue(spark, _messages(spark, log[:end] * 2), _messages(spark, log[first:end]), z, table)
        # What a run leaves that dies while writing: nobody reads it.
        _messages(spark, log).write.mode("append").parquet(os.path.join(table, "_unfinished-x"))
        want = {}
        for i, x in log[:end]:
            key = ("unknown" if i % 2 else "inner", dt.datetime(2024, 6, 10) + dt.timedelta(minutes=5 * (i // 3)))
            want[key] = want.get(key, 0) + x
        rows = revenue_table.read_revenue_table(spark, table).collect()
        assert {(r["borough"], r["window_start"]): r["value"] for r in rows} == want and len(rows) == len(want)
        assert all(r["window_end"] - r["window_start"] == dt.timedelta(minutes=5) for r in rows)
    assert sorted(n for n in os.listdir(table) if n.startswith("run=")) == [f"run={i}" for i in range(4)]
