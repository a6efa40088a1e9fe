"""The join of similar documents against a comparison of all pairs. All texts are invented."""

import random
import re

import pytest

from ridegrid.llm import shingle_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """{doc_id: (number of shingles, component)} from all pairs."""
    sets = {i: shingles(text) for i, text in rows}
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def edited(words, changes, draw):
    out = list(words)
    for _ in range(changes):
        out[draw.randrange(len(out))] = f"new{draw.randrange(10**6)}"
    return " ".join(out)


def texts():
    draw = random.Random(5)
    notice = " ".join(f"notice{i}" for i in range(60))
    out = [None, "", "   ", "one", "One", "two words", "a b c d", "a b c d", "x\ty z", "...,,, !!!", "word " * 400, "word " * 30]
    for _ in range(6):
        words = [f"w{draw.randrange(800)}" for _ in range(draw.choice([12, 60, 240]))]
        # Between 0.5 and 1 alike, on both sides of the limit.
        out += [edited(words, draw.randrange(7), draw) for _ in range(12)]
        out.append(" ".join(words) + " " + notice)
    # One set in two orders of its parts, and sets of one size that share most of their words.
    out += [f"{notice} {tail}" for tail in ("end", "END", "stop", "end stop", "stop end")]
    out.append(" ".join(f"long{i % 9000}" for i in range(40_000)))
    draw.shuffle(out)
    return list(enumerate(out, 1))


@pytest.mark.parametrize("many", [1000, 2])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, many):
    """Also when entries and groups count as large from a few members on."""
    monkeypatch.setattr(shingle_join, "ENTRY_GROUPS", many)
    monkeypatch.setattr(shingle_join, "GROUP_SETS", many)
    rows = texts()
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, group string, n int")
    got = shingle_join.similar_documents(docs.repartition(3)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected(rows)
    assert len(got) == len(rows)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(4, text), (4, text), (9, text.upper()), (2, None)], "doc_id long, text string")
    got = sorted(tuple(r) for r in shingle_join.similar_documents(docs).collect())
    assert got == [(2, 0, 2), (4, 46, 4), (4, 46, 4), (9, 46, 4)]
    assert shingle_join.similar_documents(docs.where("false")).count() == 0
