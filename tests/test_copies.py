"""Ids of seen messages, kept over short and long stretches of time. All messages are made up for the test."""

import datetime as dt
import os

from ridegrid.sources import schemas
from ridegrid.streaming import copies
from tests.helpers import message

T0 = dt.datetime(2024, 6, 10, tzinfo=dt.timezone.utc)


def _batch(spark, minutes):
    """One message for each of ``minutes``, which is also its id, dealt over several tasks."""
    rows = [message(m, None, T0 + dt.timedelta(minutes=m), "{}") for m in minutes]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.TAXI_MESSAGES.fields) for r in rows], schemas.TAXI_MESSAGES).repartition(8)


def test_a_batch_over_many_hours_writes_few_files_and_copies_are_found(spark, scratch):
    seen_dir, known = os.path.join(scratch, "seen"), set()
    two_days, one_hour = range(-1440, 1440, 5), range(700, 760)
    for batch_id, minutes in enumerate([two_days, one_hour, [3, 5, 1441], range(0, 3000, 7), [-1440, 1441, 2996, 2997]]):
        batch = _batch(spark, minutes)
        for _ in range(2):  # a batch that is repeated after a failure gives the same again
            first = copies.first_copies(batch, batch_id, seen_dir)
            assert sorted(r["message_id"] for r in first.collect()) == sorted(set(minutes) - known)
            copies.remember(first, batch_id, seen_dir)
        known |= set(minutes)
        files = [f for at, _, names in os.walk(seen_dir) if at.endswith(f"batch={batch_id}") for f in names if f.endswith(".parquet")]
        assert 0 < len(files) <= copies.MOST_FOLDERS


def test_ids_kept_slot_by_slot_are_still_read(spark, scratch):
    """Folders of single slots, as every batch wrote them once, and times before 1970."""
    names = ["slot=7", "slot=3x2", "slot=-1x4", "slot=-1", "slot=__HIVE_DEFAULT_PARTITION__", "_temporary"]
    assert copies._folders_of({7}, names) == ["slot=3x2", "slot=7"]
    assert copies._folders_of({-1, -4}, names) == ["slot=-1", "slot=-1x4"]
    assert copies._folders_of({8, -5}, names) == []
