import math
import random

from pyspark.sql import functions as F

from estatelens.llm.top_matches import top_matches

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(vectors, queries, k):
    q = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors]
    out = []
    for a, (i, v) in enumerate(q):
        if i % queries == 0:
            scores = sorted((-sum(x * y for x, y in zip(v, w)), j) for b, (j, w) in enumerate(q) if a != b)
            out += [(i, r, j, -s) for r, (s, j) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_same_as_comparing_all(spark):
    rng = random.Random(4)
    middle = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(5)]
    draw = lambda i: [float(f"{m + rng.gauss(0, 0.3):.3f}") if i % 9 else 0.5 for m in middle[i % 5]]
    vectors = [(i, draw(i)) for i in range(3000)]
    odd = [(None, [1.0] * 12, ""), (9000, None, ""), (9100, [float("nan")] * 12, ""), (9200, [None] * 12, ""),
           (9300, [float("inf")] * 12, "")]
    df = spark.createDataFrame([(*v, "") for v in vectors] + odd, SCHEMA).repartition(4)
    as_float = [(r.vec_id, r.embedding) for r in df.where("vec_id < 3000").collect()]
    for size in (100, 9000):
        got = top_matches(df, F.col("vec_id") % 100 == 0, shard_rows=size, query_rows=size // 9)
        assert sorted(map(tuple, got.collect())) == brute_force(as_float, 100, 10)


def test_few_rows_repeated_ids_and_empty_table(spark):
    df = spark.createDataFrame([(100, [1.0], ""), (100, [1.0], ""), (3, [-2.0], "")], SCHEMA)
    got = sorted(map(tuple, top_matches(df, F.col("vec_id") == 100).collect()))
    assert got == [(100, 1, 100, 1 << 20), (100, 1, 100, 1 << 20), (100, 2, 3, -2 << 20), (100, 2, 3, -2 << 20)]
    assert top_matches(df.limit(0), F.col("vec_id") == 100).collect() == []
