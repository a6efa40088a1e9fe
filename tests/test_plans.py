"""Physical plan choices the jobs rely on at scale."""

import os

import pytest

from ridegrid.plans import taxi, trips


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _explain(spark, df):
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_replay_week_pushes_range_and_prunes_columns(spark, folder):
    text = _explain(spark, trips.daily_trips(spark, folder))
    assert "GreaterThanOrEqual(starttime,2017-12-24)" in text and "LessThan(starttime,2018-01-02)" in text
    assert "ReadSchema: struct<trip_id:bigint,tripduration:bigint,starttime:string>" in text


def test_zone_lookup_broadcasts_band_table(spark, folder):
    text = _explain(spark, taxi.locate_zone(spark, folder))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_deduplication_is_hash_based(spark, folder):
    for df in (trips.dedupe_bike_trips(spark, folder), taxi.decode_taxi_messages(spark, folder)):
        assert "SortAggregate" not in _explain(spark, df)


def test_top_k_per_window_limits_before_the_shuffle(spark, folder):
    assert "WindowGroupLimit" in _explain(spark, trips.top_stations_per_window(spark, folder))
