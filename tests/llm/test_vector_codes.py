import math
import random

import numpy as np
import pytest

from estatelens.llm.vector_codes import NearestEntry, compress_vectors, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label string, codes string"


def brute_force(vectors, parts, entries, rounds):
    """The same codes by measuring every entry; ``vectors`` in order of id."""
    whole = [[math.floor(256 * x) for x in v] for v in vectors]
    width = len(whole[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for v in whole] for p in range(parts)]
    books = [[list(v) for v in part[:entries]] for part in cut]

    def nearest(p, v):
        return min((sum((a - b) ** 2 for a, b in zip(v, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        moved = []
        for p, part in enumerate(cut):
            groups = [[] for _ in books[p]]
            for v in part:
                groups[nearest(p, v)[1]].append(v)
            moved.append([[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(groups, books[p])])
        books = moved
    found = [[nearest(p, part[i]) for p, part in enumerate(cut)] for i in range(len(whole))]
    return [([f[1] for f in row], sum(f[0] for f in row)) for row in found], books


@pytest.mark.parametrize("spread", [0.02, 0.4, 30])
def test_same_as_measuring_every_entry(spark, spread):
    rng = random.Random(7)
    middle = [[rng.gauss(0, spread) for _ in range(12)] for _ in range(9)]
    vectors = [[float(np.float32(m + rng.gauss(0, spread / 4))) for m in middle[i % 9]] for i in range(700)]
    vectors[3] = vectors[5] = vectors[2]  # equal entries: the first one is taken
    df = spark.createDataFrame([(i, v, "a", "x") for i, v in enumerate(vectors)], SCHEMA).repartition(5)
    coded, books = compress_vectors(df, parts=4, entries=20)
    want, want_books = brute_force(vectors, 4, 20, 2)
    assert books.tolist() == want_books
    assert [(r.codes, r.error) for r in coded.orderBy("vec_id").collect()] == want


def test_cells_give_the_nearest_entry():
    rng = np.random.default_rng(1)
    for width, size in ((1, 5), (3, 300), (4, 3)):
        entries = rng.integers(-size, size, (64, width))
        points = rng.integers(-2 * size, 2 * size, (5000, width))
        every = ((points[:, None] - entries) ** 2).sum(2)
        best, error = NearestEntry(entries)(points)
        assert (best == every.argmin(1)).all() and (error == every.min(1)).all()


def test_odd_rows(spark):
    odd = [(1, None, "", ""), (2, [float("nan"), 1.0], "", ""), (3, [None, 1.0], "", ""), (4, [float("-inf")], "", "")]
    good = [(9, [1.0, -0.001], None, ""), (9, [1.0, -0.001], None, ""), (None, [0.5], "b", ""), (10, [], "b", "")]
    coded, books = compress_vectors(spark.createDataFrame(odd + good, SCHEMA), parts=2, entries=3, rounds=0)
    assert books.tolist() == [[[256], [256], [0]], [[-1], [-1], [0]]]
    rows = sorted(map(tuple, coded.collect()), key=str)
    assert rows == [(10, "b", [2, 2], 0), (9, None, [0, 0], 0), (9, None, [0, 0], 0), (None, "b", [0, 2], 128 ** 2)]
    coded, books = compress_vectors(spark.createDataFrame(odd, SCHEMA))
    assert coded.collect() == [] and books.shape[1] == 0
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1e30], "", "")], SCHEMA))


def test_errors_add_up_by_label(spark, tmp_path):
    rows = [(i, [i * 0.01 * (k % 3) for k in range(16)], None if i % 3 else i % 2) for i in range(200)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    got = vector_codes(spark, str(tmp_path)).collect()
    label = {r[0]: r[2] for r in rows}
    total = {}
    for r in got:
        total[label[r.vec_id]] = total.get(label[r.vec_id], 0) + r.error
    assert len(got) == 200 and all(r.label_error == total[label[r.vec_id]] and len(r.code) == 32 for r in got)
