"""Readers of the corpus tables and helpers shared by the corpus jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.session import shared_dir, small_batches
from ridegrid.sources.tables import table_path

# Texts are worked on in slices of about this many characters, to bound memory.
SLICE_CHARS = 1 << 20
SLICE_TEXTS = 4096
# Bits of the filter that is sent to every task before large rows are chosen by id: 4 MB, whatever the input.
FILTER_BITS = 1 << 25


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of texts or vectors; from then on the session hands rows to Python in small batches."""
    small_batches(spark)
    return spark.read.parquet(table_path(folder, name))


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path below the cluster's shared checkpoint folder that nothing uses yet."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its lineage.

    The table outlives any executor, and later reads take only the columns they need.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_chosen(df: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``df`` whose id is in ``ids``, and some others.

    A filter of fixed size drops most other rows where they are read, so that their
    texts are not shuffled. The more ids there are, the less it drops.
    """
    place = F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(FILTER_BITS)) + 1
    bit = F.bitmap_bit_position(place)
    filled = ids.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = df.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(filled), "_bucket")
    return likely.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*df.columns)


def chosen(df: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``df`` whose id is in ``ids``, which has the same column and each id once; its other columns are added."""
    # Spark would move a semi join below the filter; it leaves an inner join where it is.
    return likely_chosen(df, ids, id_col).join(ids, id_col)


def slices(texts: Sequence[str], chars: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive slices of ``texts``, of about ``chars`` characters and ``SLICE_TEXTS`` texts at most."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (size + len(text) > chars or i - start == SLICE_TEXTS):
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes whose every bit depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
