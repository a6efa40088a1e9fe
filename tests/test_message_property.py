"""Meter message validation against a plain-Python classifier on generated messages.

All rows are made up for the test; the truncated, mistyped or otherwise corrupted
ones are deliberate.
"""

import datetime as dt
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ridegrid.sources import messages, schemas

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z")
MILLIS = re.compile(r"-?[0-9]{1,18}")


def _ts_ok(ts):
    if ts is None:
        return False
    if ISO.fullmatch(ts):
        try:
            dt.datetime.strptime(ts[:19], "%Y-%m-%dT%H:%M:%S")
            return True
        except ValueError:
            return False
    return bool(MILLIS.fullmatch(ts)) and abs(int(ts)) <= (2**63 - 1) // 1000


def classify(ts, data):
    if not _ts_ok(ts):
        return "bad_ts"
    try:
        obj = json.loads(data.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "bad_json"
    if not isinstance(obj, dict):
        return "bad_json"
    inc = obj.get("meter_increment")
    if inc is None or isinstance(inc, bool) or not isinstance(inc, (int, float)):
        return "no_meter_increment"
    return "valid"


stamps = st.one_of(
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 1, 1)).map(
        lambda t: t.isoformat(timespec="microseconds") + "Z"
    ),
    st.integers(-(10**17), 10**18).map(str),
    st.sampled_from(["yesterday", "2024-06-10T03:36:37", "2024-02-30T00:00:00Z", "", "1e12", "12.5"]),
    st.none(),
)
increments = st.one_of(st.floats(allow_nan=False, allow_infinity=False), st.integers(-5, 10**9), st.text(max_size=3),
                       st.none(), st.booleans(), st.lists(st.integers(), max_size=2))
bodies = st.fixed_dictionaries({}, optional={"meter_increment": increments, "latitude": st.floats(-90, 90)}).map(
    lambda d: json.dumps(d).encode()
)
datas = st.one_of(
    bodies,
    st.tuples(bodies, st.integers(1, 10)).map(lambda p: p[0][: max(0, len(p[0]) - p[1])]),
    st.sampled_from([b"\xff\xfe{}", b"[]", b"null", b"", b'{"meter_increment": 1} x']),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(stamps, datas), min_size=1, max_size=40))
def test_outcomes_match_python(spark, batch):
    publish = dt.datetime(2024, 6, 10, tzinfo=dt.timezone.utc)
    rows = [(i, publish, {"ts": ts} if ts is not None else {}, data) for i, (ts, data) in enumerate(batch)]
    df = spark.createDataFrame(rows, schemas.TAXI_MESSAGES)
    got = {r["message_id"]: r["outcome"] for r in messages.decode(df, ()).select("message_id", "outcome").collect()}
    for i, (ts, data) in enumerate(batch):
        assert got[i] == classify(ts, data), (ts, data)
