"""Streaming jobs over the JSON-lines trip feed.

Feed files land in a folder in the order they are written; each row is one
line (``line_id, file_name, written_at, line_no, line``). Every valid line
counts, however late its file arrives, so no watermark closes a window. Panes and
sketches are kept by batch and merge to exact totals. Rankings and averages come from
running totals: a batch reads the last totals of the days it touches, adds its own
and writes the new ones, so it costs the same however many batches came before.
``start_daily_count_job`` publishes a day's count when the day closes, and again,
corrected, whenever later lines change it.

``start_feed_job`` maintains, per micro-batch and each exactly once (a replayed
batch replaces its own partition):

* ``trips``    - the typed trips table (incremental load) and ``rejects``;
* ``panes``    - discarding panes of trips per station and 2-hour window, also
  published as one JSON message per pane;
* ``peak``     - peak-hour station counts per 2-hour window, and after each
  batch the current top-10 ranking of every window the batch touched, computed
  from running counts and published as one message per window;
* ``duration`` - running duration sums per 10-minute window, and the updated
  average of every touched window published as a JSON message;
* ``starts``   - per-day partial counts, start-text sketches and distinct
  start texts for the daily estimate.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridegrid.functions import times
from ridegrid.operators import relational as rel
from ridegrid.operators import sketches
from ridegrid.plans.feeds import TYPED_TRIP_COLUMNS
from ridegrid.plans.trips import DURATION_WINDOW_SECONDS, PEAK_RANKING_SIZE, STATION_WINDOW_SECONDS, daily_count_messages
from ridegrid.session import ensure_utc
from ridegrid.sinks import folders
from ridegrid.sinks import messages as topic
from ridegrid.sinks.tables import read_batches, write_batch
from ridegrid.sources import feeds
from ridegrid.sources.schemas import TRIP_LINES

EARLY_RANKING_INTERVAL = "10 seconds"
FEED_OUTPUTS = ("trips", "panes", "peak", "duration", "starts")
# A day closes when the feed's files were written this many days after its end.
CLOSING_DAYS = 1
DAY_TOTALS = "day date, trips bigint, written timestamp, closed boolean"


def feed_stream(spark: SparkSession, feed_dir: str, files_per_trigger: int = 1) -> DataFrame:
    ensure_utc(spark)
    return spark.readStream.schema(TRIP_LINES).option("maxFilesPerTrigger", files_per_trigger).parquet(feed_dir)


def _windowed(df: DataFrame, seconds: int) -> DataFrame:
    return df.withColumn("w", times.epoch_window("starttime", seconds)).withColumn(
        "window_start", F.col("w.start")
    ).withColumn("window_end", F.col("w.end"))


class FeedWriter:
    """``foreachBatch`` function maintaining the selected feed outputs under ``out_dir``."""

    def __init__(self, out_dir: str, outputs: Iterable[str] = FEED_OUTPUTS):
        self.out = out_dir.rstrip("/")
        self.outputs = set(outputs)
        unknown = self.outputs - set(FEED_OUTPUTS)
        if unknown:
            raise ValueError(f"unknown feed outputs: {sorted(unknown)}")
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = feeds.parse_lines(batch).persist()
        try:
            valid = parsed.where(F.col("outcome") == "valid")
            if "trips" in self.outputs:
                rejects = parsed.where(F.col("outcome") != "valid").select(
                    "line_id", "file_name", "line_no", "line", feeds.line_reason(F.col("outcome")).alias("reason")
                )
                write_batch(rejects, self.path("rejects"), batch_id)
                write_batch(valid.select("line_id", "file_name", *TYPED_TRIP_COLUMNS), self.path("trips"), batch_id)
            if "panes" in self.outputs:
                panes = _windowed(valid, STATION_WINDOW_SECONDS).groupBy(
                    "window_start", "window_end", F.col("start_station_name").alias("station")
                ).agg(F.count(F.lit(1)).alias("trips"))
                write_batch(panes, self.path("panes"), batch_id)
                body = F.to_json(
                    F.struct(
                        F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss").alias("window_start"),
                        F.date_format("window_end", "yyyy-MM-dd'T'HH:mm:ss").alias("window_end"),
                        "station",
                        "trips",
                    ),
                    {"ignoreNullFields": "false"},
                )
                topic.publish_batch(
                    panes.select("window_start", body.alias("message")), "message", self.path("panes_topic"), batch_id,
                    event_time="window_start",
                )
            if "peak" in self.outputs:
                self._peak(valid, batch_id)
            if "duration" in self.outputs:
                self._duration(valid, batch_id)
            if "starts" in self.outputs:
                self._starts(valid, batch_id)
        finally:
            parsed.unpersist()

    def _add_to_totals(self, name: str, counts: DataFrame, batch_id: int, sums: list[str]) -> DataFrame:
        """Add a batch's sums to the totals of its days; the new totals, persisted, marked where ``touched``.

        The totals before are kept, as a batch that is repeated starts from them. Older ones
        are removed if this writer wrote them.
        """
        spark, path = counts.sparkSession, self.path(name)
        keys = ["wday", *(c for c in counts.columns if c not in sums)]
        counts = counts.withColumn("wday", F.to_date("window_start")).withColumn("touched", F.lit(True))
        before, old = [], []
        # A micro-batch touches a handful of days.
        for row in counts.select("wday").distinct().collect():
            day = f"{path}/wday={row['wday']}"
            stored = sorted(int(n[6:]) for n in folders.names(spark, day) if n.startswith("batch="))
            earlier = [f"{day}/batch={b}" for b in stored if b < batch_id]
            before += earlier[-1:]
            old += earlier[:-1]
            self._made.add(f"{day}/batch={batch_id}")
        if before:
            totals = spark.read.schema(counts.drop("touched").schema).option("basePath", path).parquet(*before)
            counts = counts.unionByName(totals.drop("batch").withColumn("touched", F.lit(False)))
        window = Window.partitionBy("window_start")
        totals = counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums], F.max("touched").alias("touched"))
        totals = totals.withColumn("touched", F.max("touched").over(window)).persist()
        write_batch(totals.drop("touched"), path, batch_id, by=["wday"])
        for folder in self._made.intersection(old):
            folders.remove(spark, folder)
            self._made.remove(folder)
        return totals

    def _peak(self, valid: DataFrame, batch_id: int) -> None:
        peak = _windowed(valid.where(times.in_peak_hours("starttime")), STATION_WINDOW_SECONDS)
        counts = peak.groupBy("window_start", "window_end", F.col("start_station_name").alias("station")).agg(
            F.count(F.lit(1)).alias("trips")
        )
        totals = self._add_to_totals("peak_totals", counts, batch_id, ["trips"])
        ranked = rel.rank_top(totals.where("touched"), "trips", "station", PEAK_RANKING_SIZE, by=["window_start"])
        ranked = ranked.select("window_start", "window_end", "rank", "station", "trips").persist()
        write_batch(ranked, self.path("peak_rankings"), batch_id)
        msgs = ranked.groupBy("window_start").agg(
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("rank", "station"))), lambda s: s["station"]), ", "
            ).alias("message")
        )
        topic.publish_batch(msgs, "message", self.path("peak_topic"), batch_id, event_time="window_start")
        ranked.unpersist()
        totals.unpersist()

    def _duration(self, valid: DataFrame, batch_id: int) -> None:
        rows = _windowed(valid.where(F.col("tripduration").isNotNull()), DURATION_WINDOW_SECONDS)
        sums = rows.groupBy("window_start", "window_end").agg(
            F.count(F.lit(1)).alias("trips"), F.sum("tripduration").alias("total")
        )
        totals = self._add_to_totals("duration_totals", sums, batch_id, ["trips", "total"])
        body = F.to_json(
            F.struct(
                F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss").alias("window_start"),
                (F.col("total") / F.col("trips")).alias("average_duration"),
            )
        )
        msgs = totals.where("touched").select("window_start", body.alias("message"))
        topic.publish_batch(msgs, "message", self.path("duration_topic"), batch_id, event_time="window_start")
        totals.unpersist()

    def _starts(self, valid: DataFrame, batch_id: int) -> None:
        rows = valid.where(F.col("tripduration").isNotNull()).withColumn("day", times.day_label("starttime"))
        parts = rows.groupBy("day").agg(
            F.count(F.lit(1)).alias("trips"), sketches.distinct_sketch(F.col("starttime_text")).alias("sketch")
        )
        write_batch(parts, self.path("start_parts"), batch_id)
        write_batch(rows.select("day", "starttime_text").distinct(), self.path("start_texts"), batch_id)


def start_feed_job(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    outputs: Iterable[str] = FEED_OUTPUTS,
    available_now: bool = False,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the feed job; early results about every 10 s unless ``available_now``."""
    writer = FeedWriter(out_dir, outputs)
    stream = feed_stream(spark, feed_dir, files_per_trigger)
    q = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_dir)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime=EARLY_RANKING_INTERVAL)
    return q.start()


# --- reading the maintained outputs ------------------------------------------------


def loaded_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/trips").drop("batch")


def station_panes(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/panes").select("window_start", "window_end", "station", "trips")


def final_peak_rankings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each window's ranking from the last batch that updated the window."""
    ranks = read_batches(spark, f"{out_dir}/peak_rankings")
    last = ranks.groupBy("window_start").agg(F.max("batch").alias("batch"))
    return ranks.join(last, ["window_start", "batch"]).select("window_start", "window_end", "rank", "station", "trips")


def duration_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    totals = read_batches(spark, f"{out_dir}/duration_totals")
    last = F.max_by(F.struct("trips", "total"), "batch").alias("last")
    out = totals.groupBy("window_start", "window_end").agg(last).select("window_start", "window_end", "last.*")
    return out.select("window_start", "window_end", "trips", (F.col("total") / F.col("trips")).alias("average_duration"))


def daily_start_estimates(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_batches(spark, f"{out_dir}/start_parts")
    merged = parts.groupBy("day").agg(
        F.sum("trips").alias("trips"), sketches.merged_estimate(F.col("sketch")).alias("estimate")
    )
    texts = read_batches(spark, f"{out_dir}/start_texts")
    distinct = texts.groupBy("day").agg(F.count_distinct("starttime_text").alias("distinct_starts"))
    out = merged.join(distinct, "day")
    return out.select(
        "day", "trips", "distinct_starts", "estimate", (F.lit(100.0) * F.col("estimate") / F.col("trips")).alias("ratio_pct")
    )


# --- daily counts ----------------------------------------------------------------


class DailyPublisher:
    """``foreachBatch`` function that publishes the totals of closed days under ``out_dir``.

    Each batch brings the new totals of the days it touched. ``days`` keeps them by
    batch, with the days still open from the batch before, so a batch reads only its
    predecessor's rows. A row without a day carries the feed's clock: when its latest
    file was written. Wrong dates in the lines cannot move it. ``messages`` is the topic.
    """

    def __init__(self, out_dir: str):
        self.out = out_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals = batch
        if batch_id:
            before = spark.read.schema(DAY_TOTALS).parquet(f"{self.out}/days/batch={batch_id - 1}")
            totals = totals.unionByName(before.where(~F.col("closed")).drop("closed"))
        totals = totals.groupBy("day").agg(F.max("trips").alias("trips"), F.max("written").alias("written")).persist()
        try:
            clock = F.lit(totals.agg(F.max("written")).first()[0])
            days = totals.where(F.col("day").isNotNull()).withColumn("closed", F.date_add("day", 1 + CLOSING_DAYS) <= clock)
            tick = spark.range(1).select(
                F.lit(None).cast("date").alias("day"), F.lit(0).cast("bigint").alias("trips"), clock.alias("written"), F.lit(False).alias("closed")
            )
            write_batch(days.unionByName(tick), f"{self.out}/days", batch_id)
            closed = days.where("closed").select(times.day_label("day").alias("day"), "trips")
            topic.publish_batch(daily_count_messages(closed), "message", f"{self.out}/messages", batch_id)
        finally:
            totals.unpersist()


def start_daily_count_job(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Count valid lines with a duration per start day and publish each closed day's count.

    The running counts are Spark's own streaming state, one number for each day, so
    no line is too late to count. A restart repeats no message.
    """
    parsed = feeds.parse_lines(feed_stream(spark, feed_dir, files_per_trigger))
    counted = (F.col("outcome") == "valid") & F.col("tripduration").isNotNull()
    days = parsed.groupBy(F.when(counted, F.to_date("starttime")).alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.max("written_at").alias("written")
    )
    q = days.writeStream.outputMode("update").foreachBatch(DailyPublisher(out_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime=EARLY_RANKING_INTERVAL)
    return q.start()


def daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every day, open days included: ``day, trips``."""
    days = read_batches(spark, f"{out_dir}/days").where(F.col("day").isNotNull())
    # Counts only grow, so a day's largest is its latest.
    return days.groupBy(times.day_label("day").alias("day")).agg(F.max("trips").alias("trips"))
