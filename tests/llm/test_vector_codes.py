"""Vector codes against fitting the codebooks with plain integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from cardlift.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, codes int"


def brute_codes(rows, parts, entries, rounds=6):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    length = -(-max(len(v) for _, v, _ in kept) // parts)
    cut = [[(v + [0] * length * parts)[p * length : (p + 1) * length] for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def assign(p):
        return [min(range(len(books[p])), key=lambda k: (distance(c[p], books[p][k]), k)) for c in cut]

    for _ in range(rounds):
        for p in range(parts):
            own = assign(p)
            for k in set(own):
                members = [c[p] for c, o in zip(cut, own) if o == k]
                books[p][k] = [sum(xs) // len(members) for xs in zip(*members)]
    final = [assign(p) for p in range(parts)]
    errors = [sum(distance(c[p], books[p][final[p][i]]) for p in range(parts)) for i, c in enumerate(cut)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, [final[p][n] for p in range(parts)], errors[n], sum(e for e, k in zip(errors, kept) if k[2] == label)) for n, (i, _, label) in enumerate(kept)), digest


def vectors(n, size, seed=1):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(12)]
    made = [(i, np.float32([x + rng.gauss(0, 0.3) for x in rng.choice(centres)]).tolist(), rng.choice([None, 1, 2])) for i in range(n)]
    return made + [(n + i, made[5][1], 3) for i in range(5)]


def check(spark, rows, parts, entries):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    found, codes = vector_codes.encode_vectors(table, parts, entries)
    expected, digest = brute_codes(rows, parts, entries)
    assert sorted((r.vec_id, r.codes, r.error, r.label_error) for r in vector_codes.with_label_errors(found).collect()) == expected
    assert codes.digest() == digest


@pytest.mark.parametrize(("size", "parts", "entries"), [(16, 4, 16), (6, 2, 40), (4, 4, 2)])
def test_equals_plain_fit(spark, size, parts, entries):
    odd = [(1000, None, 1), (1001, [None] * size, 1), (1002, [math.inf] * size, 2), (1003, [math.nan] + [0.0] * (size - 1), 2), (1004, [0.0] * size, None)]
    check(spark, vectors(250, size) + odd, parts, entries)


def test_few_short_and_uneven_vectors(spark):
    check(spark, [(1, [1.0, 2.0, 3.0], 1), (2, [0.5], 1), (3, [], None)], 2, 16)
    check(spark, [(7, [1.0, -2.0], 1)], 2, 16)


def test_no_vectors(spark):
    found, codes = vector_codes.encode_vectors(spark.createDataFrame([(1, None, 1, "", 0)], SCHEMA))
    assert vector_codes.with_label_errors(found).count() == 0 and codes is None


def test_bounds_settle_most_parts():
    rng = np.random.default_rng(3)
    x = rng.integers(-5000, 5000, (4000, 8))
    book = x[:32].copy()
    near, bounds = vector_codes.nearest(x, book, 8)
    shift = rng.integers(-20, 20, book.shape)
    needed = vector_codes.reassign(x, book + shift, near, bounds, np.sqrt((shift**2).sum(axis=1)))
    assert (near[:, 0] == ((x[:, None] - book - shift) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert (needed == 0).mean() > 0.5 and (needed > 8).mean() < 0.05
