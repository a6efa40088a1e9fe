"""Keyed zone revenue table, maintained by upserts.

Runs over overlapping slices of the message log each recompute the totals of
the windows their messages touch, over every message seen so far, and merge
them into the table keyed by ``(borough, window_start)``: matching rows are
replaced, new keys inserted, nothing deleted. Re-running a slice gives the same
rows the same values, so runs are idempotent.

No run changes what an earlier one wrote. Each adds a folder ``run=<n>`` that
appears in one step, and a reader takes every key from its latest run; a run
that dies while writing leaves the table as it was. Every ``RUNS_PER_COPY``-th run
writes the whole table, and readers skip all folders before it, so the files to
read do not pile up. One run may write at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions import times
from ridegrid.operators import spatial
from ridegrid.plans.taxi import REVENUE_WINDOW_SECONDS, zone_revenue
from ridegrid.session import checkpoint_ready
from ridegrid.sinks import folders
from ridegrid.sources import messages

RUNS_PER_COPY = 16
COLUMNS = ["borough", "value", "window_start", "window_end"]
_STORED = "borough string, value double, window_start timestamp_ntz, window_end timestamp_ntz, run bigint"


def _latest(rows: DataFrame) -> DataFrame:
    """Each key's row of its latest run."""
    newest = F.max_by(F.struct("value", "window_end"), "run").alias("row")
    return rows.groupBy("borough", "window_start").agg(newest).select("borough", "row.value", "window_start", "row.window_end")


def _stored(spark: SparkSession, table_dir: str, runs: list[int]) -> DataFrame:
    """The rows of all runs since the last copy of the whole table."""
    copy = max((r for r in runs if r % RUNS_PER_COPY == 0), default=0)
    paths = [f"{table_dir}/run={r}" for r in runs if r >= copy]
    return spark.read.schema(_STORED).option("basePath", table_dir).parquet(*paths)


def _runs(spark: SparkSession, table_dir: str) -> list[int]:
    return sorted(int(name[4:]) for name in folders.names(spark, table_dir) if name.startswith("run="))


def merge_revenue(spark: SparkSession, seen: DataFrame, run: DataFrame, zones: DataFrame, table_dir: str) -> None:
    """Upsert the totals of the windows touched by ``run`` into the table.

    ``seen`` is the raw message log seen so far (it includes ``run``); both are
    raw messages (``message_id, publish_time, attributes, data``). Of ``seen``, only
    messages between the first and last touched window are decoded and located.
    """
    checkpoint_ready(spark)
    start = F.window("event_ts", f"{REVENUE_WINDOW_SECONDS} seconds").start
    touched = messages.valid_messages(run).select(start.alias("start")).distinct().checkpoint()
    first, last = touched.agg(F.min(F.unix_seconds("start")), F.max(F.unix_seconds("start"))).first()
    if first is None:
        return
    second = F.unix_seconds(times.parse_event_instant(F.col("attributes")["ts"]))
    near = seen.where(second.between(first, last + REVENUE_WINDOW_SECONDS - 1))
    valid = messages.decode_unique(near, ("latitude", "longitude")).where(F.col("outcome") == "valid")
    located = spatial.locate(valid, "longitude", "latitude", zones)
    windows = touched.select(times.utc_wallclock("start").alias("window_start"))
    totals = zone_revenue(located).join(windows, "window_start", "left_semi").select(*COLUMNS)

    runs = _runs(spark, table_dir)
    number = runs[-1] + 1 if runs else 0
    if runs and number % RUNS_PER_COPY == 0:
        totals = _latest(_stored(spark, table_dir, runs).unionByName(totals.withColumn("run", F.lit(number).cast("bigint"))))
    if not folders.write_folder(totals, table_dir, f"run={number}"):
        raise RuntimeError(f"another run wrote run={number} of {table_dir} meanwhile; start this one again")


def read_revenue_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's present rows; empty before the first run."""
    runs = _runs(spark, table_dir)
    if not runs:
        return spark.createDataFrame([], _STORED).select(*COLUMNS)
    return _latest(_stored(spark, table_dir, runs))


def revenue_table_dir(root: str) -> str:
    return os.path.join(root, "revenue_table")
