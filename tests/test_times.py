import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridegrid.functions import times


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_wallclock_parsing_is_strict(spark):
    values = [
        "2017-10-01T09:16:46",
        "2017-10-01T09:16:46.123",
        "2017-10-01T09:16:46.123456",
        "2017-10-01T09:16:46.1234567",
        "2017-10-01 09:16:46",
        "2017-10-01T09:16:46Z",
        " 2017-10-01T09:16:46",
        "2017-02-30T00:00:00",
        "2016-13-45T25:61:00",
        "2017-10-01T24:00:00",
        "junk",
        "",
        None,
    ]
    got = _eval(spark, values, times.parse_wallclock)
    assert got[0] == dt.datetime(2017, 10, 1, 9, 16, 46)
    assert got[1] == dt.datetime(2017, 10, 1, 9, 16, 46, 123000)
    assert got[2] == dt.datetime(2017, 10, 1, 9, 16, 46, 123456)
    assert got[3:] == [None] * 10
    ok = _eval(spark, values, times.wallclock_ok)
    assert ok == [True, True, True] + [False] * 10


def test_year_shift_clamps_leap_day(spark):
    got = _eval(spark, ["2016-02-29T10:11:12", "2016-03-01T00:00:00.5"],
                lambda c: times.shift_years(times.parse_wallclock(c), 6))
    assert got == [dt.datetime(2022, 2, 28, 10, 11, 12), dt.datetime(2022, 3, 1, 0, 0, 0, 500000)]
    got = _eval(spark, ["2016-02-29T10:11:12"], lambda c: times.shift_years(times.parse_wallclock(c), 4))
    assert got == [dt.datetime(2020, 2, 29, 10, 11, 12)]


def test_peak_hours_boundaries(spark):
    kept = ["2017-01-01T07:00:00", "2017-01-01T08:59:59.9", "2017-01-01T17:00:00", "2017-01-01T18:59:59"]
    dropped = ["2017-01-01T06:59:59", "2017-01-01T09:00:00", "2017-01-01T16:59:59", "2017-01-01T19:00:00"]
    got = _eval(spark, kept + dropped, lambda c: times.in_peak_hours(times.parse_wallclock(c)))
    assert got == [True] * 4 + [False] * 4


def test_event_instant_forms(spark):
    values = ["2024-06-10T03:36:37.000000Z", "2024-06-10T03:36:37Z", "1718086766686", "yesterday",
              "2024-06-10T03:36:37", None, "999999999999999999", "-999999999999999999"]
    got = _eval(spark, values, lambda c: times.utc_wallclock(times.parse_event_instant(c)))
    assert got[0] == dt.datetime(2024, 6, 10, 3, 36, 37)
    assert got[1] == dt.datetime(2024, 6, 10, 3, 36, 37)
    assert got[2] == dt.datetime(2024, 6, 11, 6, 19, 26, 686000)
    assert got[3:] == [None] * 5


def test_epoch_seconds_reads_wallclock_as_utc(spark):
    got = _eval(spark, ["1970-01-02T00:00:01.5"], lambda c: times.epoch_seconds(times.parse_wallclock(c)))
    assert got == [86401.5]


def _shift(day: dt.datetime, years: int) -> dt.datetime:
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return day.replace(year=day.year + years, day=28)


@settings(max_examples=300, deadline=None)
@given(
    start=st.datetimes(min_value=dt.datetime(2012, 1, 1), max_value=dt.datetime(2020, 12, 31)),
    as_of=st.dates(min_value=dt.date(2017, 1, 1), max_value=dt.date(2027, 12, 31)),
    years=st.sampled_from([1, 6]),
)
def test_replay_text_range_never_loses_a_match(start, as_of, years):
    lo, hi = times.replay_bounds(as_of)
    shifted = _shift(start, years)
    if lo < shifted < hi:
        lo_text, hi_text = times.replay_text_range(as_of, years)
        text = start.strftime("%Y-%m-%dT%H:%M:%S")
        assert lo_text <= text < hi_text


def test_replay_range_keeps_leap_day_edge():
    # 2018-02-28 10:00 plus 6 years is 2024-02-28 10:00, inside the week before 2024-02-29.
    lo_text, hi_text = times.replay_text_range(dt.date(2024, 2, 29), 6)
    assert lo_text <= "2018-02-28T10:00:00" < hi_text
