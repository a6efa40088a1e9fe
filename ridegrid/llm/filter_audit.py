"""How quality filters interact: what each one removes in every order in which they can be applied.

A filter's own count says little when filters overlap: what the first one removes, the
next cannot. Each document's failures are found once and kept as one bit for each filter.
Documents with the same source and the same bits behave alike under any order, so the
120 orders are worked out on the few combinations, not on the documents.

Repeated texts are found by an existential self-join: a document is a copy if there is a
row with the same hash, the same text and a smaller id.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.corpus import kept, likely_chosen, table

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = r"[#$%&*|]"
WHITE_SPACE = r"[\x09-\x0D\x20]+"


def _bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself: few words, repetitive words, capitals, symbols."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    n = F.size(words)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failures = {
        "A": n < MIN_WORDS,
        "B": F.size(F.array_distinct(words)) * 100 < n * MIN_DISTINCT_PERCENT,
        "C": capitals * 100 > F.length(text) * MAX_CAPITALS_PERCENT,
        "D": text.rlike(SYMBOLS),
    }
    return sum((F.when(failed, _bit(letter)).otherwise(0) for letter, failed in failures.items()), F.lit(0))


def copies(docs: DataFrame) -> DataFrame:
    """The ids of ``docs`` (doc_id, text) whose text a smaller id has too.

    Only texts whose hash occurs more than once are moved, and copies meet their
    original, not each other.
    """
    hashed = docs.withColumn("hash", F.xxhash64("text"))
    repeated = hashed.groupBy("hash").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    some = likely_chosen(hashed, kept(repeated.select("hash"), "repeated-hashes"), "hash")
    smallest = some.groupBy("hash", F.col("text").alias("same_text")).agg(F.min("doc_id").alias("smaller"))
    smallest = smallest.withColumnRenamed("hash", "same_hash")
    exists = (F.col("hash") == F.col("same_hash")) & (F.col("text") == F.col("same_text")) & (F.col("smaller") < F.col("doc_id"))
    return some.join(smallest, exists, "left_semi").select("doc_id")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failures, documents, good, toxic): documents by source and by the filters that they fail.

    The ids that fail by their text, the copies and the labels are put under each other
    and met by id, so texts are not joined with anything.
    """
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    none, no_part = F.lit(0), F.lit(None).cast("string")
    by_text = given.select("doc_id", "part", text_failures(F.col("text")).alias("failures"), none.alias("good"), none.alias("toxic"))
    repeats = copies(given.select("doc_id", "text")).select("doc_id", no_part, F.lit(_bit("E")), none, none)
    labelled = labels.select(F.col("doc_id").cast("long"), no_part, none, (F.coalesce("quality", none) == 1).cast("int"), (F.coalesce("toxic", none) == 1).cast("int"))
    each = by_text.union(repeats).union(labelled).groupBy("doc_id").agg(
        F.min("part").alias("part"), F.bit_or("failures").alias("failures"), F.max("good").alias("good"), F.max("toxic").alias("toxic")
    )
    return each.where("part is not null").groupBy("part", "failures").agg(F.count("doc_id").alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, for every source.

    ``docs`` has doc_id, text and source, ``labels`` has doc_id, quality and toxic. A null
    source counts as an empty one, a null text as an empty text, and a null or missing
    label as 0. Rows that repeat an id count once, and a source without documents has no rows.
    """
    counts = failure_counts(docs, labels)
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = F.sequence(F.lit(1), F.lit(len(FILTERS)))
    each = counts.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(steps).alias("step"))

    def failing(letters: Column) -> Column:
        """Bits of the filters in ``letters`` that the documents fail."""
        return sum((F.when(F.contains(letters, F.lit(x)), F.col("failures").bitwiseAND(_bit(x))).otherwise(0) for x in FILTERS), F.lit(0))

    letter = F.col("filter_order").substr(F.col("step"), F.lit(1))
    each = each.withColumn("before", failing(F.substring("filter_order", F.lit(1), F.col("step") - 1)) > 0)
    each = each.withColumn("fails", failing(letter) > 0).withColumn("filters", F.bit_count("failures"))
    here = F.col("fails") & ~F.col("before")

    def total(condition: Column, value: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")

    # Of all orders, a document's failing filters each come first in an equal share.
    times_first = F.col("documents") * len(list(permutations(FILTERS))) / F.col("filters")
    return each.groupBy("part", "filter_order", "step").agg(
        total(~F.col("fails") & ~F.col("before")).alias("kept"),
        total(here).alias("removed"),
        total(F.col("fails") & F.col("before")).alias("redundant"),
        total(F.col("fails") & (F.col("filters") == 1)).alias("unique_fails"),
        total(here, "good").alias("good_lost"),
        total(here, "toxic").alias("toxic_lost"),
        F.sum(F.when(F.col("fails"), F.round(times_first).cast("long")).otherwise(0)).cast("long").alias("shapley"),
    )


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The filters' effects on all documents, by source."""
    return audit(table(spark, folder, "documents"), table(spark, folder, "labels"))
