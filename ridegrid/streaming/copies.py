"""Redelivered copies of messages, whenever they arrive.

Spark's own de-duplication of streams forgets ids after a time and drops every message
that lands later than that. Here no message is too late. The ids of earlier batches are
kept in folders by publishing time. A copy repeats its original's publishing time, so a
batch looks only into the folders of the times at hand, and costs the same however
many batches came before.

A folder covers one slot of time, or 2, 4, 8, ... where a batch reaches over many: writing
a folder for each slot would take longer than all other work of such a batch. The folder
``slot=<n>x<width>`` holds the slots from ``n * width`` on; ``slot=<n>`` holds slot ``n`` alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.sinks import folders
from ridegrid.sinks.tables import write_batch

SLOT_SECONDS = 600
# Folders that a batch may write to.
MOST_FOLDERS = 8
_SEEN = "message_id bigint, slot string, batch bigint"


def _slot() -> F.Column:
    return F.floor(F.unix_seconds("publish_time") / SLOT_SECONDS)


def _slots(messages: DataFrame) -> set[int]:
    return {row[0] for row in messages.select(_slot()).distinct().collect() if row[0] is not None}


def _folders_of(slots: set[int], seen_dir_names: list[str]) -> list[str]:
    """The folders, of those named, that cover any of the slots."""
    by_width: dict[int, dict[int, str]] = {}
    for name in seen_dir_names:
        number, _, width = name.removeprefix("slot=").partition("x")
        if number.removeprefix("-").isdigit():
            by_width.setdefault(int(width or 1), {})[int(number)] = name
    return sorted({found[s // width] for width, found in by_width.items() for s in slots if s // width in found})


def first_copies(batch: DataFrame, batch_id: int, seen_dir: str) -> DataFrame:
    """The messages of a micro-batch that no earlier batch had, one of each id."""
    spark = batch.sparkSession
    paths = [f"{seen_dir}/{name}" for name in _folders_of(_slots(batch), folders.names(spark, seen_dir))]
    unique = batch.dropDuplicates(["message_id"])
    if not paths:
        return unique
    # A batch that is repeated after a failure must not find itself.
    seen = spark.read.schema(_SEEN).option("basePath", seen_dir).parquet(*paths).where(F.col("batch") < batch_id)
    return unique.join(seen.select("message_id"), "message_id", "left_anti")


def remember(messages: DataFrame, batch_id: int, seen_dir: str) -> None:
    """Keep the ids of a micro-batch's messages for later batches."""
    slots, width = _slots(messages), 1
    while len({s // width for s in slots}) > MOST_FOLDERS:
        width *= 2
    folder = F.floor(_slot() / width).cast("string")
    ids = messages.select("message_id", (F.concat(folder, F.lit(f"x{width}")) if width > 1 else folder).alias("slot"))
    # The ids of a folder go to one task, or to a few if they are many, so there are few files.
    write_batch(ids.hint("rebalance", "slot"), seen_dir, batch_id, by=["slot"])
