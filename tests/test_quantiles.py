import random

from estatelens.operators.quantiles import group_quantiles, quantile_name
from tests.conftest import rows_equal


def _brute(values, p):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    h = (len(xs) - 1) * p
    lo, hi = int(h // 1), min(int(h // 1) + 1, len(xs) - 1)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def test_selection_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    # A hot group with repeated values and nulls, a group of one value,
    # a group of two values, and a group whose values are all null.
    for _ in range(3000):
        rows.append(("hot", rnd.choice([None, 1.0, 2.5, rnd.uniform(-50, 900),
                                        float(rnd.randint(0, 20))])))
    rows += [("one", 4.0)] * 5 + [("two", 1.0), ("two", 10.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.25, 0.5, 0.75]
    got = group_quantiles(df, ["g"], ["v"], probs)
    want = []
    for g in {r[0] for r in rows}:
        vals = [r[1] for r in rows if r[0] == g]
        want.append((g, sum(v is not None for v in vals),
                     *[_brute(vals, p) for p in probs]))
    cols = ["g", "v_n"] + [quantile_name("v", p) for p in probs]
    assert rows_equal([tuple(r) for r in got.select(*cols).collect()], want) is None


def test_selection_without_keys(spark):
    from estatelens.operators import quantiles as Q
    rnd = random.Random(3)
    vals = [rnd.randint(0, 40) * 1.0 for _ in range(500)] + [None, 1e9]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = Q.group_quantiles(df, [], ["v"], [0.1, 0.5, 0.9])
    row = got.collect()[0]
    for p in (0.1, 0.5, 0.9):
        assert abs(row[quantile_name("v", p)] - _brute(vals, p)) < 1e-9
    assert row["v_n"] == 501


def test_values_of_very_different_size(spark):
    vals = [s * 10.0 ** e for e in range(-300, 301, 3) for s in (-1, 1, 3)]
    row = group_quantiles(spark.createDataFrame([(v,) for v in vals], "v double").repartition(7),
                          [], ["v"], [0.0, 0.25, 0.5, 1.0]).first()
    assert [row[quantile_name("v", p)] for p in (0.0, 0.25, 0.5, 1.0)] == [_brute(vals, p) for p in (0.0, 0.25, 0.5, 1.0)]
    empty = group_quantiles(spark.createDataFrame([], "v double"), [], ["v"], [0.5]).first()
    assert (empty["v_n"], empty["v_p50"]) == (0, None)


def test_ranges_that_miss_are_widened(spark, monkeypatch):
    """With a sketch that is off by a tenth of the values, results stay exact."""
    from pyspark.sql import functions as F

    from estatelens.operators import quantiles as Q
    rnd = random.Random(5)
    rows = [("a", rnd.gauss(0, 9)) for _ in range(9000)] + [("b", float(rnd.randint(0, 3))) for _ in range(900)]
    sketched = Q._sketched

    def off(stacked, probs, accuracy):
        sketch = sketched(stacked, probs, accuracy)
        wrong = sketched(stacked.withColumn("__v", F.col("__v") + F.when(F.col("__v").between(-9, 9), 3).otherwise(0)),
                         probs, accuracy)
        names = [c for c in sketch.columns if c.startswith("__ranges")]
        last = len(Q._margins(accuracy)) - 1
        whole = sketch.select("__key", "__of", "__n", *[F.col(c)[last].alias(f"w{c}") for c in names])
        return wrong.drop("__n").join(whole, ["__key", "__of"]).select(
            "__key", "__of", "__n", *[F.concat(F.slice(c, 1, last), F.array(f"w{c}")).alias(c) for c in names])

    monkeypatch.setattr(Q, "_sketched", off)
    got = Q.group_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], ["v"], [0.1, 0.5, 0.99])
    for r in got.collect():
        vals = [v for g, v in rows if g == r.g]
        assert r.v_n == len(vals) and abs(r.v_p10 - _brute(vals, 0.1)) + abs(r.v_p50 - _brute(vals, 0.5)) < 1e-9
        assert abs(r.v_p99 - _brute(vals, 0.99)) < 1e-9


def test_large_groups_get_a_finer_sketch(spark, monkeypatch):
    from estatelens.operators import quantiles as Q
    monkeypatch.setattr(Q, "LARGE_GROUP", 1000)
    monkeypatch.setattr(Q, "ACCURACY", 20)
    vals = [float(i * 7919 % 50021) for i in range(50000)]
    row = Q.group_quantiles(spark.createDataFrame([(v,) for v in vals], "v double"), [], ["v"], [0.25, 0.5]).first()
    assert (row["v_p25"], row["v_p50"]) == (_brute(vals, 0.25), _brute(vals, 0.5))
