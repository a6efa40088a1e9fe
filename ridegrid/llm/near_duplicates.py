"""Near-duplicate documents by weighted MinHash (BagMinHash) of their five-word shingles.

A document is the bag of its shingles: how often one occurs counts. Two documents
are near duplicates if their bags overlap by 0.8 or more (the shared part over the
larger counts). Signatures come from Poisson processes: each shingle has one for
every range of counts (1, 2, 3-4, 5-8, ...), and a document of count c sees the
points of the ranges up to c. The earliest point in each register is the
signature. Only points earlier than the last register to fill are ever drawn, so
the cost hardly depends on the counts. The share of equal registers is an unbiased
estimate of the overlap.

Signatures are cut into bands. Each document is compared with two of those that share
a band with it: the one with the smallest id, and its neighbour in the order of the
registers after that band, which joins most classes at the cost of two comparisons for
each document. Each comparison is confirmed on the whole bags. Then the documents of
bands that still hold several classes are all compared with each other, in blocks of a
bounded size: first by their signatures, then those that look alike by their bags.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.llm.components import components
from ridegrid.llm.corpus import SLICE_TEXTS, chosen, kept, mixed, slices, table
from ridegrid.llm.words import runs, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
REGISTERS = 96
BAND_ROWS = 4
# Pairs whose estimate is lower are not compared in full: five standard errors below 0.8.
LEAST_ESTIMATE = 0.6
# Documents of a group that are compared at once, in one matrix: twice as many.
BLOCK_DOCS = 512
# Parts that a unit of time has in signatures, and points drawn at once for them.
TIME_UNIT = 2.0**40
DRAWN_AT_ONCE = 1 << 14

SKETCH = "doc_id long, digest binary, bands array<long>, signature array<int>, bag array<int>"
_TEXT_BITS = np.uint64(SLICE_TEXTS.bit_length() - 1)


def bags(texts: list[str], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of all distinct shingles, in this order. A text of fewer words is one shingle."""
    found = words(texts)
    counts = np.diff(found.first)
    owners, shingles = [], []
    for n in range(1, size + 1):
        grams = runs(found.hashes, n)
        chosen = counts >= n if n == size else counts == n
        at = np.repeat(chosen, counts)[: len(grams)]
        text = np.repeat(np.arange(len(texts)), counts)
        whole = at & (text[: len(grams)] == text[n - 1 :])
        owners.append(text[: len(grams)][whole])
        shingles.append(grams[whole])
    owner = np.concatenate(owners).astype(np.uint64)
    keys = (owner << (np.uint64(64) - _TEXT_BITS)) | (np.concatenate(shingles) >> _TEXT_BITS)
    keys, weights = np.unique(keys, return_counts=True)
    return (keys >> (np.uint64(64) - _TEXT_BITS)).astype(np.int64), keys << _TEXT_BITS, weights


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, registers: int = REGISTERS) -> np.ndarray:
    """One row of registers for each text; texts without shingles have the largest values."""
    ranges = np.ceil(np.log2(count)).astype(np.int64) + 1
    which = np.repeat(np.arange(len(text)), ranges)
    level = np.arange(len(which)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    rate = np.maximum(low, 1.0)
    owner, weight = text[which], count[which]
    # Point k of a process comes from the k-th hash of its seed. Times are whole numbers, so sums do not depend on their order.
    seed = mixed(shingle[which] + level.astype(np.uint64) + np.uint64(1))
    time, drawn = np.zeros(len(which), dtype=np.int64), np.zeros(len(which), dtype=np.int64)

    total = np.maximum(np.bincount(text, weights=count, minlength=texts), 1)
    until = registers * (np.log(registers) + 2) / total * TIME_UNIT
    filled = np.full((texts, registers), np.iinfo(np.uint64).max, dtype=np.uint64)
    unfilled = np.zeros(texts, dtype=bool)
    unfilled[text] = True
    live = np.arange(len(which))
    while len(live):
        while len(live):
            # Few processes are left when texts are short; each then draws many points at once.
            many = np.arange(1, max(1, DRAWN_AT_ONCE // len(live)) + 1)
            state = mixed(seed[live][:, None] + (drawn[live][:, None] + many).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            gaps = -np.log(_uniform(state)) * (TIME_UNIT / rate[live])[:, None]
            times = time[live][:, None] + np.cumsum(gaps.astype(np.int64), axis=1)
            early = times <= until[owner[live]][:, None]
            row, column = np.nonzero(early)
            at, point = live[row], mixed(state[row, column] ^ np.uint64(0x5BF03635))
            inside = low[at] + _uniform(mixed(point)) * rate[at] <= weight[at]
            seen, when, at = point[inside], times[row, column][inside], at[inside]
            # Time first, then the point's own number, in one integer that sorts by time.
            value = (when.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (seen >> np.uint64(32))
            np.minimum.at(filled, (owner[at], (seen % np.uint64(registers)).astype(np.int64)), value)
            points = early.sum(axis=1)
            some = points > 0
            time[live[some]] = times[some, points[some] - 1]
            drawn[live] += points
            live = live[early[:, -1]]
        unfilled &= (filled == np.iinfo(np.uint64).max).any(axis=1)
        until[unfilled] *= 1.5
        live = np.flatnonzero(unfilled[owner])
    return filled & np.uint64(0xFFFFFFFF)


def sketch(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row of ``SKETCH`` for each document that has words.

    ``digest`` is equal for equal bags. ``bag`` has a 32-bit number for each shingle
    and each time that it occurs, sorted.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].fillna("").tolist(), batch["doc_id"].to_numpy()
            for part in slices(texts):
                text, shingle, count = bags(texts[part])
                n = part.stop - part.start
                registers = signatures(text, shingle, count, n)
                bands = registers.reshape(n, -1, BAND_ROWS)
                keys = np.zeros(bands.shape[:2], dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
                for i in range(BAND_ROWS):
                    keys = mixed(keys + bands[:, :, i])
                copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                entries = (mixed(np.repeat(shingle, count) + copy.astype(np.uint64)) >> np.uint64(32)).astype("<u4")
                first = np.searchsorted(np.repeat(text, count), np.arange(n + 1))
                out = []
                for i in range(n):
                    bag = np.sort(entries[first[i] : first[i + 1]])
                    if len(bag):
                        digest = hashlib.blake2b(bag.tobytes(), digest_size=16).digest()
                        out.append((ids[part.start + i], digest, keys[i].view(np.int64), registers[i].astype(np.uint16).astype(np.int32), bag.view(np.int32)))
                yield pd.DataFrame(out, columns=[c.split()[0] for c in SKETCH.split(", ")])

    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return given.mapInPandas(rows, SKETCH)


def estimate(a: Column, b: Column) -> Column:
    """Share of equal registers of two signatures."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def overlap(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two bags; their entries are distinct."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def _with(pairs: DataFrame, sketches: DataFrame, column: str) -> DataFrame:
    for side in ("u", "v"):
        pairs = pairs.join(sketches.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def confirmed(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (u, v) whose bags are similar, estimated first and then measured.

    Bags are as large as the texts, so they are made only for documents (doc_id, text) of likely pairs.
    """
    likely = _with(pairs, sketches, "signature").where(estimate(F.col("signature_u"), F.col("signature_v")) >= LEAST_ESTIMATE)
    likely = kept(likely.select("u", "v"), "likely-pairs")
    members = kept(likely.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct(), "members")
    bags = kept(sketch(chosen(docs, members)).select("doc_id", "bag"), "bags")
    return _with(likely, bags, "bag").where(overlap(F.col("bag_u"), F.col("bag_v")) >= similarity).select("u", "v")


def in_blocks(members: DataFrame, group: str) -> DataFrame:
    """``members`` (doc_id, class, ``group``) with a column ``block``: any two classes of a group meet, document by document.

    A block has about twice ``BLOCK_DOCS`` rows at most. The largest class of a group needs no
    comparison within itself, so its rows are repeated only if the others are many.
    """
    classes = members.groupBy(group, "class").agg(F.count("doc_id").alias("n"))
    sizes = classes.groupBy(group).agg(F.sum("n").alias("n"), F.max(F.struct("n", "class")).alias("main"))
    parts = F.ceil(F.col("main.n") / BLOCK_DOCS), F.ceil((F.col("n") - F.col("main.n")) / BLOCK_DOCS)
    sizes = sizes.select(group, F.col("main.class").alias("main"), parts[0].alias("of_main"), F.greatest(parts[1], F.lit(1)).alias("of_rest"))
    main, every, number = F.col("class") == F.col("main"), F.col("of_main") + F.col("of_rest"), F.xxhash64("doc_id")
    part = F.when(main, F.pmod(number, "of_main")).otherwise(F.col("of_main") + F.pmod(number, "of_rest"))
    others = F.sequence(F.when(main, F.col("of_main")).otherwise(0), every - 1)
    both = members.join(sizes, group).withColumn("part", part).withColumn("other", F.explode(others)).where("part <> other")
    return both.select(*members.columns, (F.least("part", "other") * every + F.greatest("part", "other")).alias("block"))


def chained(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that a chain of true cells connects it to."""
    first = np.arange(len(alike))
    while True:
        nearer = np.minimum(first, np.where(alike, first, len(alike)).min(axis=1, initial=len(alike)))
        nearer = nearer[nearer]
        if (nearer == first).all():
            return first
        first = nearer


def equal_registers(signatures: np.ndarray) -> np.ndarray:
    """How many registers each two rows have in common."""
    same = np.zeros((len(signatures),) * 2, np.uint8)
    for register in signatures.astype(np.uint16).T:
        same += register[:, None] == register
    return same


def overlaps(bags: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """The weighted Jaccard similarity of each two bags."""
    sizes = np.array([len(b) for b in bags])
    entries, place, count = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(bags)), sizes)
    shared = count > 1
    column, several = (np.cumsum(shared) - 1)[place], shared[place]
    order = np.flatnonzero(several)[np.argsort(column[several], kind="stable")]
    column, owner = column[order], owner[order]
    both = np.zeros((len(bags),) * 2, np.float32)
    for start in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(column, [start, start + columns])
        has = np.zeros((len(bags), columns), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        both += has @ has.T
    return both / (sizes[:, None] + sizes - both)


def remaining(banded: DataFrame, found: DataFrame, sketches: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Links (u, v) of similar documents that share a band but are not of one class in ``found`` (node, component)."""
    classed = banded.select("doc_id", "band").join(found, F.col("doc_id") == F.col("node"), "left")
    classed = classed.select("doc_id", "band", F.coalesce("component", "doc_id").alias("class"))
    # Of two documents, each has been compared with the other.
    mixed_bands = classed.groupBy("band").agg(F.count("doc_id").alias("n"), F.min("class").alias("least"), F.max("class").alias("most"))
    open_bands = mixed_bands.where("n > 2 and least < most").select("band")
    members = kept(classed.join(open_bands, "band"), "open-bands")

    def lookalikes(rows: pd.DataFrame) -> pd.DataFrame:
        alike = equal_registers(np.stack(rows["signature"])) >= LEAST_ESTIMATE * REGISTERS
        group = rows["class"].to_numpy()
        alike &= group[:, None] != group
        ids, some = rows["doc_id"].to_numpy(), alike.any(axis=1)
        return pd.DataFrame({"u": ids[some], "v": ids[chained(alike)][some]})

    def similar(rows: pd.DataFrame) -> pd.DataFrame:
        first = chained(overlaps([np.asarray(b) for b in rows["bag"]]) >= similarity)
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"u": ids, "v": ids[first]})[first != np.arange(len(ids))]

    signed = in_blocks(members, "band").join(sketches.select("doc_id", "signature"), "doc_id")
    likely = kept(signed.groupBy("band", "block").applyInPandas(lookalikes, "u long, v long").distinct(), "lookalikes")
    groups = components(likely)
    groups = groups.union(groups.select("component", "component")).distinct().toDF("doc_id", "group")
    groups = kept(groups.join(members.select("doc_id", "class").distinct(), "doc_id"), "lookalike-groups")
    bags = kept(sketch(chosen(docs, groups.select("doc_id"))).select("doc_id", "bag"), "bags")
    return in_blocks(groups, "group").join(bags, "doc_id").groupBy("group", "block").applyInPandas(similar, "u long, v long")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) of every document; the class is its smallest id, a document without near duplicates its own.

    Documents whose bags are equal are of one class. Null and empty texts, and
    texts without words, are near duplicates of nothing. A class joins all
    documents that a chain of similar pairs connects.
    """
    sketches = kept(sketch(docs, id_col, text_col).drop("bag"), "sketches")
    copies = kept(sketches.groupBy("digest").agg(F.min("doc_id").alias("first")), "copies")
    distinct = sketches.join(copies, F.col("doc_id") == F.col("first"), "left_semi")
    # Similar documents that share a band are likely to share the registers after it too.
    start = (F.col("number") + 1) * BAND_ROWS
    after = F.lit(0).cast("long")
    for i in range(BAND_ROWS):
        after = F.shiftleft(after, 15) + F.shiftright(F.get("signature", (start + i) % REGISTERS), 1)
    banded = distinct.select("doc_id", "signature", F.posexplode("bands").alias("number", "band"))
    banded = kept(banded.select("doc_id", "band", after.alias("after")), "bands")
    centres = banded.groupBy("band").agg(F.min("doc_id").alias("centre"), F.count("doc_id").alias("n")).where("n > 1")
    neighbour = F.lead("doc_id").over(Window.partitionBy("band").orderBy("after", "doc_id"))
    shared = banded.join(centres, "band").select("doc_id", "centre", neighbour.alias("neighbour"))
    pairs = shared.select(F.col("doc_id").alias("u"), F.explode(F.array("centre", "neighbour")).alias("v")).where("u <> v")
    pairs = kept(pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "pairs")

    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    links = kept(confirmed(pairs, sketches, given, similarity), "similar")
    more = kept(remaining(banded, components(links), sketches, given, similarity), "more-similar")
    found = components(links.union(more))

    of_copy = sketches.select("doc_id", "digest").join(copies, "digest").select("doc_id", "first")
    of_copy = of_copy.join(found, F.col("first") == F.col("node"), "left")
    member = of_copy.select("doc_id", F.coalesce("component", "first").alias("class_id"))
    every = docs.select(F.col(id_col).cast("long").alias("doc_id"))
    return every.join(member.distinct(), "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that repeat one with a smaller id; all columns stay."""
    repeats = near_duplicate_classes(docs, id_col, text_col).where("doc_id <> class_id").select(F.col("doc_id").alias(id_col))
    return docs.join(kept(repeats, "repeats"), id_col, "left_anti")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near duplicates that it belongs to."""
    return near_duplicate_classes(table(spark, folder, "documents"))
