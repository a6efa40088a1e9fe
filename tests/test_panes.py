"""The revenue table under appends, copies, compactions and broken runs. All panes are made up for the test."""

import datetime as dt
import os
import random

from ridegrid.sinks.panes import PaneTable

T0 = dt.datetime(2024, 6, 10)
SCHEMA = "pane_id bigint, borough string, value double, window_start timestamp_ntz, window_end timestamp_ntz"


def _pane(i, borough, window, value):
    start = T0 + dt.timedelta(minutes=5 * window)
    return (i, borough, float(value), start, start + dt.timedelta(minutes=5))


def _content(table):
    rows = table.rows().collect()
    found = {(r["borough"], r["window_start"]): r["value"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_totals_hold_after_every_append_and_compaction(spark, scratch):
    rng = random.Random(5)
    panes = [_pane(i, rng.choice(["a", "b", None, "unknown"]), rng.randrange(6), rng.randrange(8)) for i in range(60)]
    table, want, seen = PaneTable(spark, os.path.join(scratch, "t")), {}, set()
    assert _content(table) == {} and not table.compact()
    for batch in range(10):
        # Panes of earlier batches come again, some within the batch.
        rows = panes[batch * 6 : batch * 6 + 6] + rng.sample(panes[: batch * 6 + 6], 5)
        assert table.append(spark.createDataFrame(rows, SCHEMA), batch)
        for i, borough, value, start, _ in rows:
            if i not in seen:
                seen.add(i)
                want[borough, start] = want.get((borough, start), 0) + value
        assert _content(table) == want
        # A repeated batch, and what a run leaves that dies while writing.
        assert not table.append(spark.createDataFrame(rows, SCHEMA), batch)
        spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(table.folder, "panes", f"_unfinished-{batch}"))
        if batch % 3 != 1:
            assert table.compact() and not table.compact()
            assert not table.append(spark.createDataFrame(rows, SCHEMA), batch)
            assert _content(table) == want
    assert table.unused() == []
    left = [n for n in os.listdir(os.path.join(table.folder, "panes")) if n.startswith("batch=")]
    assert len(left) <= 3


def test_panes_without_id_all_count_and_other_runs_remove_nothing(spark, scratch):
    folder = os.path.join(scratch, "t")
    row = _pane(None, None, 0, 2)
    for batch in range(4):
        table = PaneTable(spark, folder)
        table.append(spark.createDataFrame([row], SCHEMA).drop("pane_id"), batch)
        table.compact()
        assert _content(table) == {(None, T0): 2.0 * (batch + 1)}
    assert len(os.listdir(os.path.join(folder, "panes"))) == 4
    assert len(table.unused()) == 4
