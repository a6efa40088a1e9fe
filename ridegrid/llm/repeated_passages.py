"""Remove passages that repeat, byte for byte, a passage of a document with a smaller id.

A passage counts from 50 bytes. Comparing every 50-byte string of a corpus with all
others would move many times its size, so strings are sampled by their content: of
the 20-byte grams in each 50-byte string, the one with the smallest hash is its
anchor. Equal strings have equal anchors, wherever they stand. Only strings whose
anchor occurs in several documents can repeat, and only those are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.corpus import kept, mixed, table

LENGTH = 50
GRAM = 20
# A bucket of anchors is compared in one task; there is one for so many bytes of text.
BUCKET_BYTES = 8 << 20
# Passages take more room than anchors, so each bucket is cut into so many for them.
PASSAGE_BUCKETS = 4
HASHED_BYTES = 1 << 20
# Anchors that are dealt to their buckets at once: the more, the fewer and larger the rows.
PACKED_ANCHORS = 1 << 20

_VALUE = np.random.default_rng(20240102).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on; runs of 1, 2, 4... bytes are joined."""
    out, done = None, 0
    level, span = _VALUE[data], 1
    while True:
        if size & span:
            tail = level[done:]
            out = tail if out is None else mixed(out[: len(tail)] * _BASE + tail)
            done += span
        if span * 2 > size:
            return out[: max(0, len(data) - size + 1)]
        level = mixed(level[: len(level) - span] * _BASE + level[span:]) if len(level) > span else level[:0]
        span *= 2


def cells(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of neighbouring 50-byte strings with one anchor: the anchors, and where the runs start and end."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    least, span, width = string_hashes(data, GRAM), 1, LENGTH - GRAM + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    n = len(data) - LENGTH + 1
    least = np.minimum(least[:n], least[width - span : width - span + n])
    starts = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1, [n]])
    return least[starts[:-1]], starts


def passage_hashes(passages: list[bytes]) -> np.ndarray:
    """The hashes of all 50-byte strings of each passage, one passage after the other."""
    found, ends = [], np.cumsum([len(p) for p in passages])
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1], HASHED_BYTES)))
    for a, b in zip(cuts, [*cuts[1:], len(passages)], strict=True):
        part = passages[a:b]
        sizes = np.array([len(p) for p in part])
        # A string that begins in one passage and ends in the next does not count.
        inside = np.arange(sizes.sum()) < np.repeat(np.cumsum(sizes) - LENGTH + 1, sizes)
        hashes = string_hashes(np.frombuffer(b"".join(part), np.uint8), LENGTH)
        found.append(hashes[inside[: len(hashes)]])
    return np.concatenate(found)


def later_ranges(rows: pd.DataFrame) -> pd.DataFrame:
    """(doc_id, start, end) of what the passages (doc_id, start, passage) repeat of documents with smaller ids.

    A passage that a smaller document holds too is repeated whole. Only the first
    document's is compared string by string, so many copies take little memory.
    """
    sizes = rows["passage"].map(len).to_numpy()
    doc_id, start = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
    which, distinct = pd.factorize(rows["passage"])
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, which, doc_id)
    copy = doc_id > least[which]
    whole = pd.DataFrame({"doc_id": doc_id[copy], "start": start[copy], "end": (start + sizes)[copy]})

    hashes = passage_hashes(rows["passage"][~copy].tolist())
    counts = sizes[~copy] - LENGTH + 1
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    owner, at = np.repeat(doc_id[~copy], counts), np.repeat(start[~copy], counts) + offset
    order = np.lexsort((owner, hashes))
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])
    first = owner[order][new][np.cumsum(new) - 1]
    again = order[first < owner[order]]
    owner, at = owner[again], at[again]
    order = np.lexsort((at, owner))
    owner, at = owner[order], at[order]
    breaks = np.append(True, (owner[1:] != owner[:-1]) | (at[1:] > at[:-1] + 1))[: len(at)]
    last = np.append(breaks[1:], True)[: len(at)]
    return pd.concat([whole, pd.DataFrame({"doc_id": owner[breaks], "start": at[breaks], "end": at[last] + LENGTH})])


def shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """(text_id, anchor) for the anchors that occur in several different texts."""

    def packed(found: list[np.ndarray], owners: list[int]) -> pd.DataFrame:
        anchor = np.concatenate(found)
        owner = np.repeat(np.array(owners, np.int64), [len(f) for f in found])
        bucket = (anchor % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        parts = [order[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pd.DataFrame({"bucket": range(buckets), "anchors": [anchor[p].tobytes() for p in parts], "owners": [owner[p].tobytes() for p in parts]})

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, owners, size = [], [], 0
        for batch in batches:
            for text_id, data in zip(batch["text_id"], batch["data"], strict=True):
                found.append(np.unique(cells(np.frombuffer(data, np.uint8))[0]))
                owners.append(text_id)
                size += len(found[-1])
                if size >= PACKED_ANCHORS:
                    yield packed(found, owners)
                    found, owners, size = [], [], 0
        if found:
            yield packed(found, owners)

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        anchor = np.frombuffer(b"".join(rows["anchors"]), np.uint64)
        owner = np.frombuffer(b"".join(rows["owners"]), np.int64)
        order = np.lexsort((owner, anchor))
        anchor, owner = anchor[order], owner[order]
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))[: len(anchor)]
        anchor, owner = anchor[new], owner[new]
        same = anchor[1:] == anchor[:-1]
        chosen = (np.append(same, False) | np.append(False, same))[: len(anchor)]
        return pd.DataFrame({"text_id": owner[chosen], "anchor": anchor[chosen].view(np.int64)})

    packed = docs.mapInPandas(anchors, "bucket int, anchors binary, owners binary")
    return packed.groupBy("bucket").applyInPandas(shared, "text_id long, anchor long")


def repeats(docs: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, starts, ends): the byte ranges of each document that repeat a document with a smaller id.

    A copy of a whole document repeats all of it; only the first copy is compared further.
    """
    text = ["text_id", "n_bytes", "check"]
    ids = kept(docs.select("doc_id", *text), "text-ids")
    first = ids.groupBy(*text).agg(F.min("doc_id").alias("first"))
    copies = ids.join(first, text).where(f"doc_id > first and n_bytes >= {LENGTH}")
    copies = copies.select("doc_id", F.array(F.lit(0)).alias("starts"), F.array("n_bytes").alias("ends"))
    wanted = shared_anchors(docs, buckets).groupBy("text_id").agg(F.collect_list("anchor").alias("wanted"))
    wanted = first.join(wanted, "text_id").select(F.col("first").alias("doc_id"), "wanted")

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, data, wanted in zip(batch["doc_id"], batch["data"], batch["wanted"], strict=True):
                anchor, starts = cells(np.frombuffer(data, np.uint8))
                for i in np.flatnonzero(np.isin(anchor, np.asarray(wanted, np.int64).view(np.uint64))):
                    out.append((int(anchor[i] % np.uint64(buckets * PASSAGE_BUCKETS)), doc_id, starts[i], data[starts[i] : starts[i + 1] + LENGTH - 1]))
            yield pd.DataFrame(out, columns=["bucket", "doc_id", "start", "passage"])

    found = docs.select("doc_id", "data").join(wanted, "doc_id").mapInPandas(passages, "bucket int, doc_id long, start int, passage binary")
    ranges = found.groupBy("bucket").applyInPandas(later_ranges, "doc_id long, start int, end int")
    ranges = ranges.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return ranges.unionByName(copies)


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row of ``KEPT`` for each document: its size, what was removed, and the bytes that stay.

    Texts are taken as UTF-8; null texts are empty. A byte goes if any 50-byte string
    over it also starts in a document with a smaller id, as the documents were
    given. Ids must be unique. What stays may begin or end within a character.
    """
    data = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), data.alias("data"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    texts = given.select("*", F.xxhash64("data").alias("text_id"), F.octet_length("data").alias("n_bytes"), F.crc32("data").alias("check"))
    ranges = kept(repeats(texts, 1 + size // BUCKET_BYTES), "repeated-ranges")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, starts, ends in zip(batch["doc_id"], batch["data"], batch["starts"], batch["ends"], strict=True):
                rest, at, spans = [], 0, 0
                for start, end in sorted(zip(starts, ends, strict=True)) if starts is not None else []:
                    if start > at or not spans:
                        rest.append(text[at:start])
                        spans += 1
                    at = max(at, end)
                left = b"".join([*rest, text[at:]])
                out.append((doc_id, len(text), len(text) - len(left), spans, left))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in KEPT.split(", ")])

    return given.join(ranges, "doc_id", "left").mapInPandas(cut, KEPT)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, what was removed as repeated, and a checksum of what stays."""
    left = without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
