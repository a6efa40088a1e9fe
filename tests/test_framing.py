"""Texts that are almost one JSON value or almost a time. All of them are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from ridegrid.functions import json as J
from ridegrid.functions import times
from ridegrid.sources import feeds

TRIP = {"starttime": "2024-05-27T10:00:00", "tripduration": 60, "start_station_name": "A"}


def test_only_one_complete_value_counts(spark):
    good = ['{"a": 1}', ' {"a": 1}\n', '\t{"a": 1}\r\n']
    bad = ['{"a": 1} {"b": 2}', '{"a": 1} junk}', '{"a": 1}, {}', '{"a": 1}] [{}', '{"a": 1', "[1]", "", "{}}", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = [r[0] for r in rows.select(J.parse_object("t").isNotNull()).collect()]
    assert got == [True] * len(good) + [False] * len(bad)
    arrays = spark.createDataFrame([(t,) for t in ["[1]\n", "[1][2]", "[1", "{}"]], "t string")
    assert [r[0] for r in arrays.select(J.parse_array("t").isNotNull()).collect()] == [True, False, False, False]


def test_times_end_with_the_text(spark):
    rows = spark.createDataFrame([("2024-01-01T00:00:00",), ("2024-01-01T00:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(times.parse_wallclock(F.col("t"))).collect()] == [False, True]


@pytest.mark.parametrize("end", ["", "\n", "\r\n"])
def test_raw_files_become_typed_trips(spark, tmp_path, end):
    (tmp_path / "lines").mkdir()
    (tmp_path / "arrays").mkdir()
    (tmp_path / "lines" / "a.json").write_bytes(("\r\n".join([json.dumps(TRIP), "{", json.dumps(TRIP)]) + end).encode())
    (tmp_path / "arrays" / "b.json").write_bytes((json.dumps([TRIP, 7]) + end).encode())
    lines = feeds.parse_lines(feeds.read_json_lines(spark, str(tmp_path / "lines")))
    assert [r["outcome"] for r in lines.orderBy("line_no").collect()] == ["valid", "not_json", "valid"]
    exports = feeds.read_json_array_files(spark, str(tmp_path / "arrays"))
    assert feeds.valid_export_trips(exports).first()["start_station_name"] == "A"
    assert feeds.export_element_rejects(exports).count() == 1
