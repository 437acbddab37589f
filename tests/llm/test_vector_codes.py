"""Vector codes against plain Python integers, on small invented vectors."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rostersync.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, total long"


def _plain(rows: list[tuple], parts: int = 8) -> Counter:
    """The expected result, one part at a time in Python's unbounded integers."""
    usable = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    width = len(usable[0][1]) // parts
    cut = lambda r: [[math.floor(4096 * x) for x in r[1][p : p + width]] for p in range(0, width * parts, width)]
    usable = [(r[0], r[2], cut(r)) for r in usable]
    usable.sort(key=lambda r: (r[0] is None, r[0], r[2]))
    books = [[r[2][p] for r in usable[:16]] for p in range(parts)]

    def near(part, book):
        distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(6):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for *_, cuts in usable:
                members[near(cuts[p], book)[0]].append(cuts[p])
            for i, own in members.items():
                book[i] = [sum(column) // len(own) for column in zip(*own)]
    coded = [(i, label, [near(part, book) for part, book in zip(cuts, books)]) for i, label, cuts in usable]
    errors: dict = defaultdict(int)
    for _, label, found in coded:
        errors[label] += sum(e for _, e in found)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return Counter((i, "".join(f"{c:02x}" for c, _ in f), sum(e for _, e in f), errors[label], digest) for i, label, f in coded)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Vectors with ties, repeated rows, missing labels and some that can't be coded."""
    rng = random.Random(2)
    vector = lambda: [float(np.float32(rng.gauss(0, 0.2))) for _ in range(16)]
    rows = [(i, vector(), rng.choice([None, 1, 2, 3]), "x", 1) for i in range(300)]
    rows += [(400 + i, rows[7][1], 1, None, None) for i in range(200)] + [rows[3]] * 3
    odd = [None, [], [None] * 16, [0.5] * 15 + [math.nan], [0.5] * 15 + [math.inf], [-math.inf] * 16]
    return rows + [(600 + i, v, 1, None, None) for i, v in enumerate(odd)]


def test_codes_equal_plain_integers(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert Counter(map(tuple, vector_codes.coding_errors(vectors).collect())) == _plain(rows)


def test_few_vectors_and_none(spark, rows):
    few = spark.createDataFrame(rows[:5], SCHEMA)
    assert Counter(map(tuple, vector_codes.coding_errors(few).collect())) == _plain(rows[:5])
    assert vector_codes.coding_errors(few.limit(0)).count() == 0
    assert vector_codes.coding_errors(spark.createDataFrame(rows[-6:], SCHEMA)).count() == 0


def test_products_of_large_integers_are_exact():
    rng = random.Random(3)
    for size in (10, 1 << 24, 1 << 27, 1 << 29):
        left, right = ([[rng.choice([-size, size, rng.randint(-size, size)]) for _ in range(8)] for _ in range(40)] for _ in "ab")
        want = [[sum(a * b for a, b in zip(x, y)) for y in right] for x in left]
        assert vector_codes.exact_products(np.array(left), np.array(right)).tolist() == want


def test_decoded_vectors_are_near(spark, rows):
    vectors = spark.createDataFrame(rows[:300], SCHEMA)
    books = vector_codes.fit_codebooks(vectors)
    decoded = {r.vec_id: np.array(r.embedding) for r in vector_codes.decode(vector_codes.encode(vectors, books), books).collect()}
    before = sum(np.square(r[1]).sum() for r in rows[:300])
    assert sum(np.square(decoded[r[0]] - r[1]).sum() for r in rows[:300]) < 0.5 * before
