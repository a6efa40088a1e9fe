"""Streaming zone revenue over the taxi meter message stream.

The message stream arrives in publish order. Event time is the ``ts``
attribute; windows are 5 minutes, epoch-aligned. A message counts for its
window only if it was published before the window end plus the allowed
lateness (300 s). That rule is applied as a filter on each message's own
publish time, so it is exact whatever the batching, and no per-window state
is needed to enforce it.

Three jobs:

* ``start_revenue_job`` writes, per micro-batch: *discarding panes* (each
  zone and window's increments that arrived in this batch) to the revenue
  table, per-pane ride sketches, the quarantined invalid messages, and the
  valid ones that came too late for their window. A key's panes sum to its
  total; the table's content merged per key is the final revenue.
* ``start_running_totals_job`` emits, per micro-batch, the new total of every
  zone and window that received data, tagged with the batch number.
* ``start_surge_job`` compares such totals, hour by hour, with what each zone
  usually earns.

Every message is counted once or set aside with its reason, however far behind
the newest one it lands: there is no watermark that could drop it (see
``streaming.copies``). Totals so far come from the compacted revenue table, so a
batch costs the same however many came before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridegrid.functions import times
from ridegrid.operators import sketches, spatial
from ridegrid.plans.taxi import ALLOWED_LATENESS_SECONDS, REVENUE_WINDOW_SECONDS, on_time
from ridegrid.session import ensure_utc, in_memory
from ridegrid.sinks import folders
from ridegrid.sinks.panes import PaneTable
from ridegrid.sinks.tables import read_batches, require_not_null, side_by_side, write_batch
from ridegrid.sources import messages
from ridegrid.sources.schemas import TAXI_MESSAGES
from ridegrid.streaming.copies import first_copies, remember

EARLY_PANE_INTERVAL = "5 seconds"
# Batches between two compactions of a table that a running job keeps small.
BATCHES_PER_COMPACTION = 60
REVENUE_COLUMNS = ("borough", "value", "window_start", "window_end")
# Body fields the revenue jobs read.
STREAM_FIELDS = ("ride_id", "latitude", "longitude", "meter_increment")
REQUIRED_REVENUE_COLUMNS = ("value", "window_start", "window_end")
LOCATED_COLUMNS = ("message_id", "publish_time", "event_ts", "meter_increment", "outcome", "borough")
LATE_COLUMNS = ("message_id", "publish_time", "borough", "meter_increment")
_LATE = "message_id bigint, publish_time timestamp, borough string, meter_increment double, window_start timestamp_ntz, window_end timestamp_ntz"


def message_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Messages of a landing folder or of a topic that ``sinks.messages`` writes: ``message_id, publish_time, attributes, data``."""
    ensure_utc(spark)
    return (
        spark.readStream.schema(TAXI_MESSAGES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
        .select(*TAXI_MESSAGES.fieldNames())
    )


def located_once(batch: DataFrame, batch_id: int, seen_dir: str, index: tuple[DataFrame, bool], *more) -> DataFrame:
    """A micro-batch's new messages, each once: event time, increment, outcome, zone and the columns ``more``.

    They are kept in memory for the writes of the batch, without their raw form.
    """
    decoded = messages.decode(first_copies(batch, batch_id, seen_dir), STREAM_FIELDS)
    located = in_memory(spatial.locate(decoded, "longitude", "latitude", None, index=index).select(*LOCATED_COLUMNS, *more))
    located.count()  # Several writes read it at the same time: none should have to make it.
    return located


def in_windows(located: DataFrame) -> DataFrame:
    """The valid messages with their window ``w``, and whether they were published in time for it."""
    valid = located.where(F.col("outcome") == "valid")
    windowed = valid.withColumn("w", times.epoch_window("event_ts", REVENUE_WINDOW_SECONDS))
    return windowed.withColumn("on_time", on_time(ALLOWED_LATENESS_SECONDS))


def _window_columns() -> list:
    return [
        times.utc_wallclock("w.start").alias("window_start"),
        times.utc_wallclock("w.end").alias("window_end"),
    ]


def _panes(rows: DataFrame) -> DataFrame:
    panes = rows.where("on_time").groupBy("borough", "w").agg(F.sum("meter_increment").alias("value"))
    return require_not_null(panes.select("borough", "value", *_window_columns()), REQUIRED_REVENUE_COLUMNS, "revenue")


def revenue_batch_writer(
    index: tuple[DataFrame, bool], table: PaneTable, sketch_dir: str, rejects_dir: str, compact_every: int | None = None
):
    """``foreachBatch`` function writing panes, ride sketches, rejects and late messages of a batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        seen_dir = f"{table.folder}/seen"
        rejected_data = F.when(F.col("outcome") != "valid", F.col("data")).alias("data")
        located = located_once(batch, batch_id, seen_dir, index, "ride_id", rejected_data)
        rows = in_windows(located)
        try:
            rejects = located.where(F.col("outcome") != "valid").select(
                "message_id", "publish_time", "data", messages.reject_reason(F.col("outcome")).alias("reason")
            )
            late = rows.where("not on_time").select(*LATE_COLUMNS, *_window_columns())
            rides = rows.where("on_time and ride_id is not null").groupBy("borough", "w").agg(
                sketches.distinct_sketch(F.col("ride_id")).alias("rides_sketch")
            )
            side_by_side(
                batch.sparkSession,
                # Both are few among many messages: gathered, they fill one file rather than one for each task.
                lambda: write_batch(rejects.hint("rebalance"), rejects_dir, batch_id),
                lambda: write_batch(late.hint("rebalance"), f"{table.folder}/late", batch_id),
                lambda: write_batch(rides.select("borough", *_window_columns(), "rides_sketch"), sketch_dir, batch_id),
                lambda: table.append(_panes(rows), batch_id),
                lambda: remember(located, batch_id, seen_dir),
            )
        finally:
            located.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact()

    return write


def start_revenue_job(
    spark: SparkSession,
    source_dir: str,
    zones: DataFrame,
    table_dir: str,
    sketch_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    files_per_trigger: int = 1,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start the revenue stream: early discarding panes about every 5 s.

    ``available_now`` processes what has landed and stops (for scheduled runs
    and tests); otherwise panes fire every ``EARLY_PANE_INTERVAL``. With
    ``compact_every``, the panes are merged after that many batches each time;
    ``merged_revenue`` stays the same, but ``revenue_panes`` loses merged panes.
    """
    index = spatial.prepare_index(zones)
    write = revenue_batch_writer(index, PaneTable(spark, table_dir), sketch_dir, rejects_dir, compact_every)
    stream = message_stream(spark, source_dir, files_per_trigger)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=EARLY_PANE_INTERVAL)
    return writer.start()


def revenue_panes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every pane whose batch is kept (``borough, value, window_start, window_end, batch``)."""
    return read_batches(spark, f"{table_dir}/panes").select(*REVENUE_COLUMNS, "batch")


def merged_revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    """The revenue table with panes merged per zone and window."""
    return PaneTable(spark, table_dir).rows()


def late_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The valid messages published too late to count for their window."""
    if not folders.names(spark, f"{table_dir}/late"):
        return spark.createDataFrame([], _LATE)
    return spark.read.schema(_LATE).parquet(f"{table_dir}/late")


def ride_estimates(spark: SparkSession, sketch_dir: str) -> DataFrame:
    """Estimated distinct rides per zone and window, merging every pane's sketch."""
    parts = read_batches(spark, sketch_dir)
    return parts.groupBy("borough", "window_start", "window_end").agg(
        sketches.merged_estimate(F.col("rides_sketch")).alias("rides_estimate")
    )


# --- running totals --------------------------------------------------------------


def _changed(totals: DataFrame, panes: DataFrame, key: str) -> DataFrame:
    """The rows of ``totals`` whose zone and ``key`` are among those of a batch's ``panes``."""
    same = F.col("t.borough").eqNullSafe(F.col("p.borough")) & (F.col(f"t.{key}") == F.col(f"p.{key}"))
    return totals.alias("t").join(panes.alias("p"), same, "left_semi")


def totals_writer(index: tuple[DataFrame, bool], out_dir: str, report: Callable[[DataFrame, DataFrame], DataFrame]):
    """``foreachBatch`` function that adds a batch to a revenue table of its own and writes a report on it.

    ``report`` takes the table's rows and the batch's panes. ``out_dir`` gets the folders
    ``table`` and ``updates``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        seen_dir = f"{table.folder}/seen"
        located = located_once(batch, batch_id, seen_dir, index)
        panes = in_memory(_panes(in_windows(located)))

        def add_and_report() -> None:
            table.append(panes, batch_id)
            write_batch(report(table.rows(), panes), f"{out_dir}/updates", batch_id)

        try:
            side_by_side(batch.sparkSession, add_and_report, lambda: remember(located, batch_id, seen_dir))
        finally:
            panes.unpersist()
            located.unpersist()
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            table.compact()

    table = PaneTable(index[0].sparkSession, f"{out_dir}/table")
    return write


def _start_totals_job(
    spark: SparkSession, source_dir: str, zones: DataFrame, out_dir: str, checkpoint_dir: str, report: Callable,
    available_now: bool, files_per_trigger: int,
) -> StreamingQuery:
    index = spatial.prepare_index(zones)
    stream = message_stream(spark, source_dir, files_per_trigger)
    writer = stream.writeStream.foreachBatch(totals_writer(index, out_dir, report)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=EARLY_PANE_INTERVAL)
    return writer.start()


def start_running_totals_job(
    spark: SparkSession,
    source_dir: str,
    zones: DataFrame,
    updates_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the accumulating revenue stream: one running total per updated key and batch."""

    def report(totals: DataFrame, panes: DataFrame) -> DataFrame:
        return _changed(totals, panes, "window_start").select(*REVENUE_COLUMNS)

    return _start_totals_job(spark, source_dir, zones, updates_dir, checkpoint_dir, report, available_now, files_per_trigger)


def running_total_updates(spark: SparkSession, updates_dir: str) -> DataFrame:
    return read_batches(spark, f"{updates_dir}/updates").select("batch", "borough", "value", "window_start", "window_end")


# --- surges ----------------------------------------------------------------------


def compared(totals: DataFrame, usual: DataFrame) -> DataFrame:
    """Revenue per zone and hour beside what the zone usually earns in that hour of the week."""
    hours = totals.groupBy("borough", F.date_trunc("hour", "window_start").cast("timestamp_ntz").alias("hour_start")).agg(
        F.sum("value").alias("revenue")
    )
    hour_of_week = F.weekday("hour_start") * 24 + F.hour("hour_start")
    same = F.col("h.borough").eqNullSafe(F.col("u.borough")) & (hour_of_week == F.col("u.hour_of_week"))
    joined = hours.alias("h").join(usual.alias("u"), same, "left")
    ratio = F.when(F.col("median_revenue") != 0, F.col("revenue") / F.col("median_revenue"))
    return joined.select("h.borough", "hour_start", "revenue", F.col("median_revenue").alias("usual_revenue"), ratio.alias("ratio"))


def start_surge_job(
    spark: SparkSession,
    source_dir: str,
    zones: DataFrame,
    usual: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Compare each zone's revenue with the usual, hour by hour, while it comes in.

    ``usual`` is what ``plans.taxi.zone_revenue_by_hour_of_week`` gives, one row per zone
    and hour of the week. It is computed once, when the job starts. Every batch writes the
    comparisons of the hours it changed, those still open included.
    """
    usual = in_memory(usual.select("borough", "hour_of_week", "median_revenue"))

    def report(totals: DataFrame, panes: DataFrame) -> DataFrame:
        hours = panes.select("borough", F.date_trunc("hour", "window_start").cast("timestamp_ntz").alias("hour_start"))
        return _changed(compared(totals, usual), hours, "hour_start")

    return _start_totals_job(spark, source_dir, zones, out_dir, checkpoint_dir, report, available_now, files_per_trigger)


def revenue_surges(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest comparison of every zone and hour."""
    row = F.max_by(F.struct("revenue", "usual_revenue", "ratio"), "batch").alias("row")
    return read_batches(spark, f"{out_dir}/updates").groupBy("borough", "hour_start").agg(row).select("borough", "hour_start", "row.*")
