"""Folders of raw feed and export files. All contents are made up for the test, broken ones on purpose."""

import json
import os

import pytest

from ridegrid import jobs
from ridegrid.functions import json as J
from ridegrid.plans import feeds
from ridegrid.sources.arrays import ArrayReader

TRIP = {"starttime": "2017-05-27T10:00:00", "tripduration": 60, "start_station_name": "A } [ \\ \" é", "more": {"deep": [{}, {"x": "}"}]}}


def write(folder, name, data):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data if isinstance(data, bytes) else data.encode())


def elements(text, size):
    """What a reader finds in a text cut after every ``size``-th closing brace, or None."""
    reader, found = ArrayReader(), []
    pieces = text.split("}")
    for i in range(0, len(pieces), size):
        last = i + size >= len(pieces)
        found += reader.feed("}".join(pieces[i : i + size]) + ("" if last else "}"), last)
    return [json.loads(x) for x in found] if reader.complete else None


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_elements_of_arrays_in_pieces(size):
    values = [TRIP, 5, "}", None, [TRIP, [1, 2]], {"a": {"b": {}}}, -1.5e3, True]
    for good in ([], values, [TRIP] * 50):
        assert elements(json.dumps(good), size) == good
        assert elements("\n " + json.dumps(good, indent=2) + "\r\n", size) == good
    text = json.dumps(values)
    bad = ["", " ", "{}", text[:-1], text[:-40], text + "]", text + "}", text + " 1", "[1,]", "[,1]", "[1 2]", "[{}{}]", "[NaN]", '["a]', "﻿[]", '[{"a":}]', "[01]"]
    assert [elements(t, size) for t in bad] == [None] * len(bad)


def test_export_files_are_loaded_whole_or_not_at_all(spark, scratch):
    source = os.path.join(scratch, "exports")
    spaced = json.dumps({k: TRIP[k] for k in reversed(TRIP)}, indent=3)
    write(source, "7.json", f"[{json.dumps(TRIP)}, 3, {spaced}, {json.dumps(TRIP | {'tripduration': '60'})}]\n")
    write(source, "8", json.dumps([TRIP, TRIP | {"starttime": "2017-05-27T11:00:00"}]) + "\n")
    write(source, "9", json.dumps([TRIP] * 30)[:-9])
    write(source, "10", json.dumps([TRIP]) + "}")
    write(source, "11", "")
    write(source, "no trips+%.json", "")
    write(source, "12", b'[{"starttime": "\xff"}]')
    write(os.path.join(source, "day=1"), "same.json", json.dumps([TRIP]))
    write(os.path.join(source, "day=2"), "same.json", json.dumps([TRIP]))
    dest = os.path.join(scratch, "table")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        jobs.main(["load-export-files", "--source", source, "--dest", dest])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    trips = spark.read.parquet(f"{dest}/trips")
    named = sorted((r["export_id"], r["position"]) for r in trips.where("export_id between 7 and 12").collect())
    assert named == [(7, 1), (8, 1), (8, 2)]
    assert trips.count() == 5 and trips.select("export_id").distinct().count() == 4
    assert {r["start_station_name"] for r in trips.collect()} == {TRIP["start_station_name"]}
    assert sorted(r["file_name"] for r in spark.read.parquet(f"{dest}/file_rejects").collect()) == ["10", "11", "12", "9", "no trips+%.json"]
    assert sorted((r["export_id"], r["position"]) for r in spark.read.parquet(f"{dest}/element_rejects").collect()) == [(7, 2), (7, 4)]


def test_an_export_file_may_be_larger_than_any_value(spark, scratch):
    """More than Spark's largest JSON value, 128 MiB, in one file."""
    trip = json.dumps(TRIP | {"note": "x" * 50_000})
    write(scratch, "big.json", "[" + ",".join([trip] * 2800 + [json.dumps(TRIP)]) + "]")
    assert os.path.getsize(os.path.join(scratch, "big.json")) > 128 << 20
    assert sorted(r["position"] for r in feeds.trips_from_export_files(spark, scratch).collect()) == [1, 2801]


def test_lines_keep_their_numbers_when_several_tasks_read_a_file(spark, scratch):
    source = os.path.join(scratch, "lines")
    lines = [json.dumps({"starttime": f"2024-05-27T10:{i % 80:02d}:00", "bikeid": i}) + "\r" * (i % 2) for i in range(900)]
    lines[5] = lines[17] = ""
    lines[30] = "one\rline"
    write(source, "a.jsonl", "\n".join(lines) + "\n")
    write(source, "b.jsonl", "{}\n" + lines[0])
    dest = os.path.join(scratch, "table")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert spark.read.text(source).rdd.getNumPartitions() > 5
        jobs.main(["load-line-files", "--source", source, "--dest", dest])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    trips, rejects = spark.read.parquet(f"{dest}/trips").collect(), spark.read.parquet(f"{dest}/rejects").collect()
    valid = {i + 1 for i in range(900) if i % 80 < 60 and i not in (5, 17, 30)}
    assert {r["line_no"] for r in trips if r["file_name"] == "a.jsonl"} == valid
    assert all(r["bikeid"] == r["line_no"] - 1 for r in trips if r["file_name"] == "a.jsonl")
    assert {(r["file_name"], r["line_no"]): r["line"] for r in rejects if r["line_no"] in (6, 18, 31)} == {("a.jsonl", 6): "", ("a.jsonl", 18): "", ("a.jsonl", 31): "one\rline"}
    assert len(trips) + len(rejects) == 902


def test_nothing_may_follow_a_json_object(spark):
    texts = ['{"a":1}', '{"a":1},"end-of-the-only-value"', '{"a":1},"end-of-the-only-value",null']
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(J.parse_object("t").isNotNull()).collect()] == [True, False, False]
