"""Vector codes against a direct computation in Python's whole numbers."""

import hashlib
import math
import random

import numpy as np
import pytest

from ridegrid.llm import vector_codes


def expected(rows, parts=16, rounds=2):
    """{vec_id: (code, error)} and the codebooks, part by part."""
    usable = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    size = len(next(iter(usable.values()))) // parts
    cut = {i: [v[p * size : (p + 1) * size] for p in range(parts)] for i, v in usable.items()}
    books = [[cut[i][p] for i in sorted(cut)[:64]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for step in range(rounds + 1):
        found = {i: [nearest(part, book) for part, book in zip(v, books)] for i, v in cut.items()}
        for p in range(parts if step < rounds else 0):
            for k in range(len(books[p])):
                of = [cut[i][p] for i in cut if found[i][p][1] == k]
                if of:
                    books[p][k] = [sum(c) // len(of) for c in zip(*of)]
    return {i: ("".join(f"{k:02x}" for _, k in v), sum(d for d, _ in v)) for i, v in found.items()}, books


def vectors(n, size, spread, seed=3):
    draw = random.Random(seed)
    # Rounded components give many ties; a few vectors are repeated or far away.
    rows = [(i, [round(draw.gauss(0, spread), 2) for _ in range(size)], draw.choice([1, 2, None])) for i in range(5, n + 5)]
    rows += [(n + 10 + i, rows[i][1], 1) for i in range(5)] + [(n + 20, [900.0] * size, 3), (n + 21, [-0.001] * size, 3)]
    rows += [(0, None, 1), (1, [None] + [0.0] * (size - 1), 1), (2, [math.nan] * size, 1), (3, [math.inf] + [0.0] * (size - 1), 1)]
    return rows


@pytest.mark.parametrize(("n", "size", "spread"), [(400, 32, 0.1), (150, 48, 2.0), (20, 16, 0.3)])
def test_codes_equal_a_direct_computation(spark, tmp_path, n, size, spread):
    rows = vectors(n, size, spread)
    given = spark.createDataFrame([(*r, b"clash") for r in rows], "vec_id long, embedding array<double>, label int, code binary")
    given.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vector_codes.encoded_vectors(spark, str(tmp_path)).collect()
    want, books = expected(rows)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == want
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert {r["codebooks_sha256"] for r in got} == {digest}
    label = {i: k for i, _, k in rows}
    for r in got:
        assert r["label_error"] == sum(e for i, (_, e) in want.items() if label[i] == label[r["vec_id"]])


def test_bounds_spare_most_comparisons_and_change_nothing():
    draw = np.random.default_rng(1)
    x = draw.integers(-60, 60, (500, 4, 4))
    books = x[:64].transpose(1, 0, 2)
    moved_books = books + draw.integers(-2, 3, books.shape)
    moved = np.sqrt(((moved_books - books) ** 2).sum(axis=2))
    last = vector_codes.assign(x, books, 16)
    got, want = vector_codes.reassign(x, moved_books, moved, last, 8), vector_codes.assign(x, moved_books, 8)
    assert (got.own == want.own).all() and (got.error == want.error).all()
    true = np.sqrt(np.take_along_axis(vector_codes.distances(x, moved_books), got.listed.astype(int), 2))
    assert (got.bounds[:, :, :-1] <= true).all()
    assert np.median(got.needed) < 16


def test_empty_tables_and_uneven_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, _ = vector_codes.encode(spark.createDataFrame([(1, None, 1)], schema))
    assert codes.count() == 0
    with pytest.raises(ValueError, match="same number"):
        vector_codes.encode(spark.createDataFrame([(1, [0.5] * 16, 1), (2, [0.5] * 32, 1)], schema))
