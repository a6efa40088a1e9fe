"""JSON line feed and JSON-array export parsing on made-up lines.

All rows are made up for the test; the truncated, mistyped or otherwise corrupted
ones are deliberate.
"""

import datetime as dt
import json

from ridegrid.plans import feeds as P
from ridegrid.sources import schemas
from tests.helpers import write_table


def _trip(**over):
    row = {"tripduration": 600, "starttime": "2024-05-27T10:00:00", "stoptime": "2024-05-27T10:10:00",
           "start_station_id": 1, "start_station_name": "A", "start_station_latitude": 40.7,
           "start_station_longitude": -73.9, "end_station_id": 2, "end_station_name": "B",
           "end_station_latitude": 40.71, "end_station_longitude": -73.91, "bikeid": 7}
    row.update(over)
    return row


LINES = [
    json.dumps(_trip()),
    "",
    "   ",
    json.dumps(_trip())[:40],  # truncated
    "[1, 2]",
    json.dumps(_trip(starttime="2024-05-27 10:00:00")),
    json.dumps(_trip(tripduration="600")),  # quoted duration
    json.dumps(_trip(tripduration=None, start_station_name=None, stoptime="bad")),
    json.dumps({k: v for k, v in _trip().items() if k not in ("tripduration", "start_station_name")}),
    '{"starttime": "2024-05-27T10:00:00.123", "start_station_name": "Caf\\u00e9", "bikeid": "7"}',
]


def _write_lines(spark, folder):
    rows = [
        {"line_id": i, "file_name": f"f{i % 2}.jsonl", "written_at": dt.datetime(2024, 5, 27, tzinfo=dt.timezone.utc),
         "line_no": i // 2 + 1, "line": line}
        for i, line in enumerate(LINES)
    ]
    write_table(spark, folder, "trip_lines", rows, schemas.TRIP_LINES)


def test_line_outcomes_and_types(spark, scratch):
    _write_lines(spark, scratch)
    rows = {r["line_id"]: r for r in P.ingest_trip_lines(spark, scratch).collect()}
    assert sorted(rows) == [0, 7, 8, 9]
    assert rows[7]["tripduration"] is None and rows[7]["stoptime"] is None
    assert rows[9]["start_station_name"] == "Caf\u00e9" and rows[9]["bikeid"] is None
    assert rows[9]["starttime"] == dt.datetime(2024, 5, 27, 10, 0, 0, 123000)
    report = {r["file_name"]: r.asDict() for r in P.feed_reject_report(spark, scratch).collect()}
    total = {k: sum(r[k] for r in report.values()) for k in ("lines", "valid", "blank", "not_json",
                                                             "bad_starttime", "bad_tripduration")}
    assert total == {"lines": 10, "valid": 4, "blank": 2, "not_json": 2, "bad_starttime": 1, "bad_tripduration": 1}


def test_exports(spark, scratch):
    good = [_trip(), _trip(), _trip(starttime="2024-05-28T10:00:00"), 5, _trip(tripduration=1.5)]
    rows = [
        {"export_id": 1, "file_name": "a.json", "exported_at": dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc),
         "content": json.dumps(good, indent=1)},
        {"export_id": 2, "file_name": "b.json", "exported_at": dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc),
         "content": json.dumps([_trip()])[:-5]},  # cut off
        {"export_id": 3, "file_name": "c.json", "exported_at": dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc),
         "content": json.dumps([_trip()])},
    ]
    write_table(spark, scratch, "trip_exports", rows, schemas.TRIP_EXPORTS)
    trips = P.ingest_trip_exports(spark, scratch).collect()
    assert sorted(r["export_id"] for r in trips) == [1, 1, 3]
    days = {r["day"]: r["trips"] for r in P.daily_trips_from_exports(spark, scratch).collect()}
    assert days == {"2024-05-27": 2, "2024-05-28": 1}
    assert [r["export_id"] for r in P.export_file_rejects(spark, scratch).collect()] == [2]
    bad = sorted((r["export_id"], r["position"]) for r in P.export_element_rejects(spark, scratch).collect())
    assert bad == [(1, 4), (1, 5)]
    est = {r["day"]: r for r in P.daily_estimate_from_exports(spark, scratch).collect()}
    assert est["2024-05-27"]["distinct_starts"] == 1 and est["2024-05-27"]["ratio_pct"] == 50.0
