"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as an LZ78 compressor would: each phrase is the longest phrase
seen so far plus one character. Texts that compress well together share many
phrases. The set of phrases is hashed and its smallest hashes are the
fingerprint; two fingerprints estimate how much of the phrase sets is common.
Each text is parsed alone, so nothing is shuffled.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegrid.llm.corpus import mixed

HASHES = 64


def phrases(text: str) -> set[str]:
    """The LZ78 phrases of a text; the end of the text may repeat one of them."""
    known: set[str] = set()
    add = known.add
    phrase = ""
    for char in text:
        phrase += char
        if phrase not in known:
            add(phrase)
            phrase = ""
    return known


def fingerprint(text: str, hashes: int = HASHES) -> str:
    """The smallest phrase hashes in order, eight hexadecimal digits each; empty for an empty text."""
    found = phrases(text)
    sums = np.fromiter(map(crc32, map(str.encode, found)), np.uint64, len(found))
    smallest = np.unique(mixed(sums + np.uint64(1)) >> np.uint64(32))[:hashes]
    return smallest.astype(">u4").tobytes().hex()


def fingerprints(*texts: Column) -> Column:
    """An array column with the fingerprint of each given text column.

    Null texts count as empty. Equal texts have equal fingerprints; within a batch
    each distinct text is parsed once.
    """

    @F.pandas_udf("array<string>")
    def parse(*columns: pd.Series) -> pd.Series:
        known: dict[str, str] = {}

        def of(text: str | None) -> str:
            text = text or ""
            if text not in known:
                known[text] = fingerprint(text)
            return known[text]

        return pd.Series([[of(t) for t in row] for row in zip(*columns, strict=True)], dtype=object)

    return parse(*texts)


def likeness(a: Column, b: Column, hashes: int = HASHES) -> Column:
    """Estimated share of common phrases, 0 to 1; 1 for two empty texts.

    Among the smallest hashes of both sets together, the share found in both.
    """
    a, b = (F.regexp_extract_all(x, F.lit("([0-9a-f]{8})"), 1) for x in (a, b))
    smallest = F.slice(F.array_sort(F.array_union(a, b)), 1, hashes)
    common = F.array_intersect(F.array_intersect(a, b), smallest)
    return F.when(F.size(smallest) == 0, 1.0).otherwise(F.size(common) / F.size(smallest))
