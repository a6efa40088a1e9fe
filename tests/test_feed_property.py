"""Feed line validation against a plain-Python classifier on generated lines.

All rows are made up for the test; the truncated, mistyped or otherwise corrupted
ones are deliberate.
"""

import datetime as dt
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ridegrid.sources import feeds

WALLCLOCK = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")


def _parses(text):
    if not isinstance(text, str) or not WALLCLOCK.fullmatch(text):
        return False
    try:
        dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return False
    return True


def classify(line):
    if line.strip() == "":
        return "blank"
    try:
        obj = json.loads(line)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    if not _parses(obj.get("starttime")):
        return "bad_starttime"
    d = obj.get("tripduration")
    if d is not None and (isinstance(d, bool) or not isinstance(d, int)):
        return "bad_tripduration"
    return "valid"


times = st.one_of(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(
        lambda t: t.isoformat(timespec="seconds")
    ),
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(
        lambda t: t.isoformat(timespec="milliseconds")
    ),
    st.sampled_from(["2017-02-30T10:00:00", "2016-13-45T25:61:00", "2017-01-01 10:00:00", "", "junk",
                     "2017-01-01T10:00:00Z", "2017-01-01T10:00:00.1234567"]),
    st.integers(-5, 5),
    st.none(),
)
durations = st.one_of(st.integers(-10, 10**6), st.floats(allow_nan=False, allow_infinity=False),
                      st.text(max_size=4), st.none(), st.booleans())
objects = st.fixed_dictionaries(
    {},
    optional={"starttime": times, "tripduration": durations, "start_station_name": st.text(max_size=5)},
)
lines = st.one_of(
    objects.map(json.dumps),
    st.tuples(objects.map(json.dumps), st.integers(1, 20)).map(lambda p: p[0][: max(0, len(p[0]) - p[1])]),
    st.lists(st.integers(), max_size=3).map(json.dumps),
    st.sampled_from(["", "   ", "\t", "null", "{}", "{bad"]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(lines, min_size=1, max_size=40))
def test_outcomes_match_python(spark, batch):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(batch)], "line_id long, line string")
    got = {r["line_id"]: r["outcome"] for r in feeds.parse_lines(df).select("line_id", "outcome").collect()}
    for i, line in enumerate(batch):
        assert got[i] == classify(line), line
