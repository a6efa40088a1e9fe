"""Command-line jobs, raw feed file readers and window alignment.

All rows are made up for the test; the truncated, mistyped or otherwise corrupted
ones are deliberate.
"""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ridegrid import jobs
from ridegrid.functions import times
from ridegrid.sources import feeds
from tests.helpers import trip, write_trips


def test_daily_counts_job_publishes_pairs(spark, scratch):
    write_trips(spark, scratch, [trip(1, "2017-12-26T08:00:00"), trip(2, "2017-12-26T09:00:00"),
                                 trip(3, "2017-12-27T10:00:00")])
    dest = os.path.join(scratch, "topic")
    jobs.main(["daily-counts", "--tables", scratch, "--dest", dest, "--as-of", "2024-01-01"])
    got = sorted(r["data"].decode() for r in spark.read.parquet(dest).collect())
    assert got == ['["2017-12-26", 2]', '["2017-12-27", 1]']


def test_replay_job_carries_event_time(spark, scratch):
    write_trips(spark, scratch, [trip(1, "2017-12-26T08:00:00.5")])
    dest = os.path.join(scratch, "topic")
    jobs.main(["replay", "--tables", scratch, "--dest", dest, "--as-of", "2024-01-01"])
    (row,) = spark.read.parquet(dest).collect()
    assert row["attributes"]["ts"] == "2023-12-26T08:00:00.500000Z"
    assert json.loads(row["data"])["starttime"] == "2017-12-26T08:00:00.5"


def test_raw_feed_readers(spark, scratch):
    lines_dir = os.path.join(scratch, "lines")
    os.makedirs(lines_dir)
    with open(os.path.join(lines_dir, "a.jsonl"), "w") as fh:
        fh.write('{"starttime": "2024-05-27T10:00:00"}\n\n{"starttime": "bad"}\n')
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in feeds.read_json_lines(spark, lines_dir).collect())
    assert got == [("a.jsonl", 1, '{"starttime": "2024-05-27T10:00:00"}'), ("a.jsonl", 2, ""),
                   ("a.jsonl", 3, '{"starttime": "bad"}')]
    outcomes = [r["outcome"] for r in feeds.parse_lines(feeds.read_json_lines(spark, lines_dir)).orderBy("line_no").collect()]
    assert outcomes == ["valid", "blank", "bad_starttime"]
    arrays_dir = os.path.join(scratch, "arrays")
    os.makedirs(arrays_dir)
    with open(os.path.join(arrays_dir, "x.json"), "w") as fh:
        fh.write('[\n {"starttime": "2024-05-27T10:00:00"}\n]\n')
    (row,) = feeds.read_json_array_files(spark, arrays_dir).collect()
    assert row["file_name"] == "x.json" and json.loads(row["content"]) == [{"starttime": "2024-05-27T10:00:00"}]


def test_window_offset(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 1, 1, 7, 30),)], "t timestamp_ntz")
    (aligned,) = df.select(times.epoch_window("t", 7200).start.alias("s")).collect()
    (shifted,) = df.select(times.epoch_window("t", 7200, offset_seconds=3600).start.alias("s")).collect()
    assert aligned["s"] == dt.datetime(2017, 1, 1, 6, 0) and shifted["s"] == dt.datetime(2017, 1, 1, 7, 0)
    assert df.select(F.lit(1)).count() == 1
