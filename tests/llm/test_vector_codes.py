"""Vector codes against a plain version that compares every part with every entry."""

import hashlib
from math import floor, inf, nan

import numpy as np

from towerflow.llm import vector_codes


def plain_codes(rows, entries=16, rounds=6):
    """Codes, errors and codebooks of ``(id, vector)`` rows in Python's own integers."""
    vectors = {i: [[floor(4096 * x) for x in v[p * len(v) // 8 : (p + 1) * len(v) // 8]] for p in range(8)] for i, v in sorted(rows)}
    books = [[parts[p] for parts in list(vectors.values())[:entries]] for p in range(8)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(8):
            members = [[] for _ in books[p]]
            for parts in vectors.values():
                members[nearest(p, parts[p])[1]].append(parts[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, books[p])]
    found = {i: [nearest(p, parts[p]) for p in range(8)] for i, parts in vectors.items()}
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_match_plain_version(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=16) * (i % 7)).tolist(), i % 3 if i % 4 else None) for i in range(120)]  # zero vectors are repeated rows
    odd = [(-1, None, 0), (-2, [None] * 16, 1), (-3, [nan] * 16, None), (-4, [inf] * 16, 1), (500, [1.0] * 3, 1), (501, [], 1), (502, [1.0] * 8, 1)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.compressed_vectors(spark, str(tmp_path)).collect()
    codes, books = plain_codes([r[:2] for r in rows])
    labels = {i: label for i, _, label in rows}
    total = {label: sum(codes[i][1] for i in codes if labels[i] == label) for label in labels.values()}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert {tuple(r) for r in found} == {(i, bytes(c).hex(), error, total[labels[i]], digest) for i, (c, error) in codes.items()}


def test_fewer_vectors_than_entries_and_none(spark):
    few = spark.createDataFrame([(2, [1.0] * 8, "a"), (1, [0.5] * 8, None)], "vec_id long, embedding array<float>, label string")
    assert {r.vec_id: (set(r.code), r.error) for r in vector_codes.compress(few)[0].collect()} == {1: ({0}, 0), 2: ({1}, 0)}
    assert vector_codes.compress(few.where("false"))[0].count() == 0


def test_pivots_spare_most_distances():
    rng = np.random.default_rng(4)
    entries = rng.integers(-4096, 4096, (16, 8))
    parts = entries[rng.integers(0, 16, 5_000)] + rng.integers(-200, 200, (5_000, 8))
    pivots = vector_codes.spread_pivots(entries)
    to_pivots = np.sqrt(vector_codes.squared(parts[:, None], pivots[None]).astype(float))
    number, distance, evaluated = vector_codes.nearest_entries(parts, to_pivots, entries, pivots)
    every = vector_codes.squared(parts[:, None], entries[None])
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert evaluated < every.size / 4
