"""Joins documents whose sets of five-word shingles are alike: a grouped prefix join, exact.

Every set is sorted by one order of all shingles, the rare ones first. Two sets that
share enough must share one of their first few entries, the *prefix*, so only documents
with a common prefix entry can be a pair. Documents are collapsed twice before that: equal
sets into one, and sets of the same size with the same prefix into a *group*. Groups are
joined on their prefix entries and filtered by size, then expanded into their members,
and each pair of members is verified: first by a bound on what they share, from small
bitmaps, then by counting.

Most prefix entries occur in one group only and are dropped before anything is joined.
An entry of many groups (a family of copies with small changes) is not joined with
itself: its groups are compared with the one that has the smallest set, and those that no
link has brought together by then are compared in blocks of a bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.components import components
from ridegrid.llm.corpus import SLICE_TEXTS, chosen, kept, mixed, slices, table
from ridegrid.llm.near_duplicates import chained, in_blocks, overlaps
from ridegrid.llm.words import NO_WHITE_SPACE, runs, words

SHINGLE_WORDS = 5
PERCENT = 80
# Shingles are counted in this many buckets, whatever the input. The counts only set the order.
COUNT_BUCKETS = 1 << 21
_BLOCK = 1 << 16
BITMAP_BITS = 1024
# Groups with more different sets are not collapsed, and entries with more groups are compared in blocks.
GROUP_SETS = 32
ENTRY_GROUPS = 64

SETS = "doc_id long, n long, digest binary, likeness long, bitmap array<long>, index_size int, prefix array<long>"
_TEXT_BITS = np.uint64(SLICE_TEXTS.bit_length() - 1)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle) of every place in the texts. A text with fewer words than a shingle has is one shingle."""
    found = words(texts, NO_WHITE_SPACE)
    counts = np.diff(found.first)
    text = np.repeat(np.arange(len(texts)), counts)
    owners, out = [], []
    for n in range(1, SHINGLE_WORDS + 1):
        grams = runs(found.hashes, n)
        right = counts >= n if n == SHINGLE_WORDS else counts == n
        whole = right[text[: len(grams)]] & (text[: len(grams)] == text[n - 1 :])
        owners.append(text[: len(grams)][whole])
        out.append(grams[whole])
    return np.concatenate(owners), np.concatenate(out)


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle) of all distinct shingles of each text, sorted."""
    text, shingle = shingles(texts)
    keys = np.unique((text.astype(np.uint64) << (np.uint64(64) - _TEXT_BITS)) | (shingle >> _TEXT_BITS))
    return (keys >> (np.uint64(64) - _TEXT_BITS)).astype(np.int64), keys << _TEXT_BITS


def _bucket(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> np.uint64(64 - COUNT_BUCKETS.bit_length() + 1)).astype(np.int64)


def frequencies(docs: DataFrame) -> np.ndarray:
    """How common the shingles of each bucket are in all ``docs`` (doc_id, text): 8 times the binary logarithm of their number."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNT_BUCKETS, np.uint64)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for part in slices(texts):
                counts += np.bincount(_bucket(shingles(texts[part])[1]), minlength=COUNT_BUCKETS).astype(np.uint64)
        pack = zstandard.ZstdCompressor(level=1).compress
        yield pd.DataFrame([(i, pack(counts[i : i + _BLOCK].tobytes())) for i in range(0, COUNT_BUCKETS, _BLOCK)], columns=["start", "counts"])

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, packed in zip(batch["start"], batch["counts"], strict=True):
                counts = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint64)
                total[start] = total.get(start, 0) + counts
        levels = [(start, (8 * np.log2(counts + 1.0)).astype(np.uint8).tobytes()) for start, counts in total.items()]
        yield pd.DataFrame(levels, columns=["start", "counts"])

    layout = "start long, counts binary"
    rows = docs.select("text").mapInPandas(counted, layout).repartition("start").mapInPandas(summed, layout).collect()
    out = np.zeros(COUNT_BUCKETS, np.uint8)
    for start, levels in rows:
        out[start : start + _BLOCK] = np.frombuffer(levels, np.uint8)
    return out


def _bitmaps(text: np.ndarray, shingle: np.ndarray, texts: int) -> np.ndarray:
    """A row of bits for each text: whether an odd number of its shingles fall on a bit."""
    bit = text * BITMAP_BITS + (mixed(shingle) >> np.uint64(32)).astype(np.int64) % BITMAP_BITS
    odd = np.bincount(bit, minlength=texts * BITMAP_BITS).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view(np.int64).reshape(texts, -1)


def sketched(docs: DataFrame, percent: int) -> DataFrame:
    """A row of ``SETS`` for each document of ``docs`` (doc_id, text) that has words.

    ``digest`` is equal for equal sets, ``likeness`` for sets of one size and prefix.
    ``index_size`` entries of the prefix are enough where the other set is larger.
    """
    levels = docs.sparkSession.sparkContext.broadcast(frequencies(docs))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].fillna("").tolist(), batch["doc_id"].tolist()
            for part in slices(texts):
                many = part.stop - part.start
                text, shingle = shingle_sets(texts[part])
                bits = _bitmaps(text, shingle, many)
                first = np.searchsorted(text, np.arange(many + 1))
                order = np.lexsort((levels.value[_bucket(shingle)], text))
                ordered = shingle[order].view(np.int64)
                out = []
                for i in np.flatnonzero(np.diff(first)):
                    a, b = first[i], first[i + 1]
                    n = int(b - a)
                    prefix = ordered[a : a + n + 1 + -n * percent // 100]
                    digest = hashlib.blake2b(shingle[a:b].tobytes(), digest_size=16).digest()
                    alike = hashlib.blake2b(prefix.tobytes() + n.to_bytes(8, "little"), digest_size=8).digest()
                    index_size = n + 1 + -2 * n * percent // (100 + percent)
                    out.append((ids[part.start + i], n, digest, int.from_bytes(alike, "little", signed=True), bits[i], index_size, prefix))
                yield pd.DataFrame(out, columns=[c.split()[0] for c in SETS.split(", ")])

    return docs.mapInPandas(rows, SETS)


def full_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, shingles) of ``docs`` (doc_id, text)."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for part in slices(texts):
                text, shingle = shingle_sets(texts[part])
                first = np.searchsorted(text, np.arange(1, part.stop - part.start))
                yield pd.DataFrame({"doc_id": batch["doc_id"][part], "shingles": np.split(shingle.view(np.int64), first)})

    return docs.mapInPandas(rows, "doc_id long, shingles array<long>")


def most_different(n: Column, percent: int) -> Column:
    """How many entries only one of two similar sets can have, if they have ``n`` in all, each set counted."""
    return F.floor(n * (100 - percent) / (100 + percent) + 1e-6)


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) of documents whose sets are similar enough."""
    small = sets.select("doc_id", "n", "bitmap")
    both = pairs
    for side in ("u", "v"):
        both = both.join(small.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("bitmap").alias(f"bitmap_{side}")), side)
    differ = F.aggregate(F.zip_with("bitmap_u", "bitmap_v", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
    likely = kept(both.where(differ <= most_different(F.col("n_u") + F.col("n_v"), percent)).select("u", "v", "n_u", "n_v"), "likely-pairs")
    members = kept(likely.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct(), "pair-members")
    full = kept(full_sets(chosen(docs, members)), "pair-sets")
    for side in ("u", "v"):
        likely = likely.join(full.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared = F.size(F.array_intersect("set_u", "set_v"))
    return likely.where(shared * (100 + percent) >= (F.col("n_u") + F.col("n_v")) * percent).select("u", "v")


def _expanded(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs (u, v) of sets from pairs (u, v) of groups; ``members`` has doc_id and group."""
    for side in ("u", "v"):
        member = members.select(F.col("group").alias(side), F.col("doc_id").alias(f"of_{side}"))
        pairs = pairs.join(member, side)
    return pairs.select(F.col("of_u").alias("u"), F.col("of_v").alias("v"))


def _unfinished(common: DataFrame, members: DataFrame, found: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) of similar sets that share an entry of many groups and are not of one component in ``found`` yet.

    Bitmaps first tell which sets may be similar; chains of those make up the groups whose sets
    are then compared. A set gives one row in each block, however many others it resembles.
    """
    classed = common.select("token", "group").join(members, "group").join(found, F.col("doc_id") == F.col("node"), "left")
    classed = classed.select("token", "doc_id", F.coalesce("component", "doc_id").alias("class"))
    several = classed.groupBy("token").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
    still_open = kept(classed.join(several.select("token"), "token"), "open-entries")

    def lookalikes(rows: pd.DataFrame) -> pd.DataFrame:
        bits, n = np.stack(rows["bitmap"]).view(np.uint64), rows["n"].to_numpy()
        differ = sum(np.bitwise_count(column[:, None] ^ column).astype(np.int32) for column in bits.T)
        least, most = np.minimum(n[:, None], n), np.maximum(n[:, None], n)
        near = (differ <= (least + most) * (100 - percent) // (100 + percent)) & (least * 100 >= most * percent)
        part, ids = rows["class"].to_numpy(), rows["doc_id"].to_numpy()
        near &= part[:, None] != part
        some = near.any(axis=1)
        return pd.DataFrame({"u": ids[some], "v": ids[chained(near)][some]})

    def similar(rows: pd.DataFrame) -> pd.DataFrame:
        first = chained(overlaps([np.asarray(x) for x in rows["shingles"]]) >= percent / 100)
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"u": ids, "v": ids[first]})[first != np.arange(len(ids))]

    blocks = in_blocks(still_open, "token").join(sets.select("doc_id", "n", "bitmap"), "doc_id")
    likely = kept(blocks.groupBy("token", "block").applyInPandas(lookalikes, "u long, v long").distinct(), "lookalikes")
    groups = components(likely)
    groups = groups.union(groups.select("component", "component")).distinct().toDF("doc_id", "group")
    groups = kept(groups.join(still_open.select("doc_id", "class").distinct(), "doc_id"), "lookalike-groups")
    full = kept(full_sets(chosen(docs, groups.select("doc_id"))), "lookalike-sets")
    return in_blocks(groups, "group").join(full, "doc_id").groupBy("group", "block").applyInPandas(similar, "u long, v long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Words are runs of anything but white space, A-Z lower-cased. Documents are linked
    when their sets share at least ``percent`` hundredths of what they have together, and
    a component joins all that a chain of links connects; it is named by its smallest
    id. A text of one to four words has one shingle. Null texts and those without words
    have none and are linked with nothing. Rows that repeat an id and text count once.
    """
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = kept(sketched(given, percent), "shingle-sets")

    copies = sets.groupBy("digest", "likeness").agg(F.min("doc_id").alias("first"))
    groups = copies.groupBy("likeness").agg(F.count("first").alias("sets"), F.min("first").alias("group"))
    grouped = copies.join(groups, "likeness").select(
        "digest", F.col("first").alias("doc_id"), F.when(F.col("sets") <= GROUP_SETS, F.col("group")).otherwise(F.col("first")).alias("group")
    )
    members = kept(grouped, "different-sets")

    heads = members.where("doc_id = group").select("doc_id", "group")
    entries = sets.select("doc_id", "n", "index_size", "prefix").join(heads, "doc_id")
    entries = kept(entries.select("group", "n", "index_size", "prefix"), "prefixes")
    entries = entries.select("group", "n", "index_size", F.posexplode("prefix").alias("place", "token"))
    shared = entries.groupBy("token").agg(F.count("group").alias("groups"), F.min(F.struct("n", "group")).alias("least")).where("groups > 1")
    joined = kept(chosen(entries, kept(shared, "shared-entries"), "token"), "entries")

    # The smaller set needs fewer entries, so it must have this one among its first.
    few = joined.where(F.col("groups") <= ENTRY_GROUPS)
    a = few.where(F.col("place") < F.col("index_size")).select("token", F.struct("n", "group").alias("a"))
    b = few.select("token", F.struct("n", "group").alias("b"))
    pairs = a.join(b, "token").where((F.col("a") < F.col("b")) & (F.col("a.n") * 100 >= F.col("b.n") * percent))
    common = joined.where(F.col("groups") > ENTRY_GROUPS)
    to_least = common.where((F.col("group") != F.col("least.group")) & (F.col("least.n") * 100 >= F.col("n") * percent))
    pairs = pairs.select(F.col("a.group").alias("u"), F.col("b.group").alias("v")).union(to_least.select("group", "least.group"))
    pairs = pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    within = members.select("group", F.col("doc_id").alias("u")).join(members.select("group", F.col("doc_id").alias("v")), "group")
    pairs = kept(_expanded(pairs, members).union(within.where("u > v").select("u", "v")), "set-pairs")

    links = kept(verified(pairs, sets, given, percent), "links")
    more = _unfinished(common, members, components(links), sets, given, percent)
    found = components(links.union(kept(more, "more-links")))

    of_set = members.join(found, F.col("doc_id") == F.col("node"), "left").select("digest", F.coalesce("component", "doc_id").alias("component_id"))
    of_doc = sets.select("doc_id", "n", "digest").join(of_set, "digest").select("doc_id", "n", "component_id").distinct()
    every = given.select("doc_id").join(of_doc, "doc_id", "left")
    return every.select("doc_id", F.coalesce("n", F.lit(0).cast("long")).alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def joined_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of similar documents that it belongs to."""
    return similar_documents(table(spark, folder, "documents"))
