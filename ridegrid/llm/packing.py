"""Best-fit packing of documents into training sequences, keeping alike documents apart.

Documents are dealt at random into shards of a bounded number of pieces, and each
shard is packed alone. Its bins are kept in the order of the room left. A piece
goes to the tightest bin that has room for it and holds no other piece of its
source or of its group of copies; the search starts at the tightest bin with
room and goes on to the next until one is compatible. Each bin carries two
bitmaps, of the sources and of the groups in it, so a test is one operation.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.corpus import kept, table
from ridegrid.llm.near_duplicates import near_duplicate_classes
from ridegrid.llm.token_planes import token_counter

SEQUENCE_TOKENS = 2048
SHARD_PIECES = 4096

PACKED = "bin string, doc_id long, piece int, position int, start long, n_tokens int"


def bitmaps(values: list) -> list[int]:
    """One bit for each value that occurs more than once; null and single values conflict with nothing."""
    counts = Counter(v for v in values if v is not None and v == v)
    bit = {v: 1 << i for i, v in enumerate(v for v, n in counts.items() if n > 1)}
    return [bit.get(v, 0) for v in values]


def best_fit(sizes: list[int], sources: list[int], groups: list[int], capacity: int) -> list[int]:
    """The bin of each piece, given its size and its source and group bits.

    Larger pieces go first. ``bins`` is sorted by room left, then by number.
    """
    bins: list[tuple[int, int]] = []
    has_source: list[int] = []
    has_group: list[int] = []
    placed = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, source, group = sizes[i], sources[i], groups[i]
        at = bisect_left(bins, (size, 0))
        while at < len(bins) and (has_source[bins[at][1]] & source or has_group[bins[at][1]] & group):
            at += 1
        if at < len(bins):
            room, b = bins.pop(at)
        else:
            room, b = capacity, len(has_source)
            has_source.append(0)
            has_group.append(0)
        has_source[b] |= source
        has_group[b] |= group
        insort(bins, (room - size, b))
        placed[i] = b
    return placed


def pack(docs: DataFrame, n_tokens: Column, source: Column, group: Column, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id") -> DataFrame:
    """Where each document goes: rows of ``PACKED``, one for each piece of a document.

    A document longer than ``capacity`` is cut into pieces of that size and a rest,
    and ``start`` is the piece's first token. Pieces of one document are of one
    source, so they never share a bin. Documents without tokens, or with an unknown
    number, form a piece of size 0 and are packed too. A null source or group conflicts with
    nothing. Repeated rows are packed as often as they occur.
    """
    size = F.greatest(F.coalesce(n_tokens, F.lit(0)), F.lit(0)).cast("long")
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), size.alias("size"), F.xxhash64(source).alias("source"), source.isNull().alias("alone"), F.when(group.isNotNull(), F.xxhash64(group)).alias("group"))
    given = given.withColumn("source", F.when(~F.col("alone"), F.col("source")))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(capacity).cast("long"))
    pieces = given.select("doc_id", "size", "source", "group", F.posexplode(starts).alias("piece", "start"))
    pieces = pieces.withColumn("n_tokens", F.least(F.col("size") - F.col("start"), F.lit(capacity)).cast("int"))
    n = pieces.count()
    shards = max(1, -(-n // SHARD_PIECES))
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards))

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        bits = (bitmaps(rows[c].astype(object).where(rows[c].notna(), None).tolist()) for c in ("source", "group"))
        bins = pd.Series(best_fit(rows["n_tokens"].tolist(), *bits, capacity))
        return pd.DataFrame({
            "bin": f"{key[0]}-" + bins.astype(str), "doc_id": rows["doc_id"], "piece": rows["piece"],
            "position": rows.groupby(bins).cumcount(), "start": rows["start"], "n_tokens": rows["n_tokens"],
        })

    return pieces.select(shard.alias("shard"), "doc_id", "piece", "start", "n_tokens", "source", "group").groupBy("shard").applyInPandas(fill, PACKED)


def count_tokens(text: Column, tokenizer: str | None = None) -> Column:
    """The number of a text's token ids, plus one for the end of the document; a null text has the end alone.

    ``tokenizer`` is a tokenizer file; by default the word vocabulary in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        shared = SparkSession.active().sparkContext.broadcast(f.read())

    @F.pandas_udf("int")
    def count(texts: pd.Series) -> pd.Series:
        counter = token_counter(shared.value)
        return pd.Series([counter.count(t or "") + 1 for t in texts], dtype="int32")

    return count(text)


def copies(text: Column) -> Column:
    """The same value for texts that differ only in letter case and white space."""
    return F.xxhash64(F.regexp_replace(F.lower(F.trim(text)), r"\s+", " "))


def pack_documents(docs: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """Pack whole documents; ``classes`` (doc_id, class_id) names near duplicates to keep apart.

    Without it, and for texts without words, which have no near duplicates, equal texts are kept apart.
    """
    text = F.col("text")
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", count_tokens(text).alias("n_tokens"),
        F.when(F.length(text) > 0, copies(text)).alias("copies"), text.rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]").alias("has_words"),
    )
    # Texts are encoded once, though their sizes are read twice.
    sized, group = kept(sized, "token-counts"), F.col("copies")
    if classes is not None:
        sized = sized.join(kept(classes.distinct(), "classes"), "doc_id", "left")
        group = F.when(F.col("has_words"), F.col("class_id")).otherwise(group)
    return pack(sized, F.col("n_tokens"), F.col("source"), group)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the training sequences."""
    docs = table(spark, folder, "documents")
    return pack_documents(docs, near_duplicate_classes(docs))
