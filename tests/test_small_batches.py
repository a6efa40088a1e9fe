"""Small micro-batches run few tasks, and a failed write fails its batch. All messages are made up for the test."""

import datetime as dt
import os

import pytest

from ridegrid.operators import spatial
from ridegrid.sinks.panes import PaneTable
from ridegrid.sinks.tables import side_by_side
from ridegrid.sources import schemas, tables, zones
from ridegrid.streaming import revenue
from tests.helpers import message, square, write_zones

T0 = dt.datetime(2024, 6, 10, 0, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_what_a_small_batch_keeps_is_not_dealt_over_all_shuffle_partitions(spark, scratch, many_partitions):
    write_zones(spark, scratch, [("inner", {"type": "Polygon", "coordinates": [square(0, 0, 1, 1)]})])
    index = spatial.prepare_index(zones.zones_table(tables.zone_shapes(spark, scratch)))
    body = {"ride_id": "r", "latitude": 0.5, "longitude": 0.5, "meter_increment": 2}
    rows = [message(i % 50, "2024-06-10T00:01:00Z", T0, body) for i in range(100)]
    batch = spark.createDataFrame([tuple(r[f.name] for f in schemas.TAXI_MESSAGES.fields) for r in rows], schemas.TAXI_MESSAGES)
    located = revenue.located_once(batch, 0, os.path.join(scratch, "seen"), index)
    assert {r["borough"] for r in located.collect()} == {"inner"}
    assert located.count() == 50
    assert index[0].rdd.getNumPartitions() < 10
    assert located.rdd.getNumPartitions() < 10
    located.unpersist()


def test_totals_before_the_first_compaction_come_from_panes_alone(spark, scratch):
    start = dt.datetime(2024, 6, 10)
    table = PaneTable(spark, os.path.join(scratch, "table"))
    for batch in range(2):
        pane = [("inner", 2.0, start, start + dt.timedelta(minutes=5))]
        table.append(spark.createDataFrame(pane, "borough string, value double, window_start timestamp_ntz, window_end timestamp_ntz"), batch)
    rows = table.rows()
    assert "Union" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in rows.collect()] == [("inner", 4.0, start, start + dt.timedelta(minutes=5))]


def test_a_failed_write_fails_its_batch_after_the_others_ended(spark):
    done = []

    def broken():
        raise OSError("disk is full")

    with pytest.raises(OSError, match="disk is full"):
        side_by_side(spark, broken, lambda: done.append(spark.range(3).count()))
    assert done == [3]
