"""Row-count sequence windows: worked examples, and blocked results equal
to a brute-force computation on made-up sequences with nulls, zeros and
repeated rows."""

import datetime as dt
import random
import re

import pytest

from estatelens.operators.sequence import sequence_features


def frame(spark, values, group="g"):
    rows = [(group, dt.date(2000, 1, 1) + dt.timedelta(days=i), f"id{i:05d}", v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "g string, d date, id string, v double")


def ordered(df):
    return [r for r in sorted(df.collect(), key=lambda r: (r.g, r.d, r.id))]


def test_two_row_mean_and_lag_one(spark):
    df = frame(spark, [10.0, None, 20.0, 40.0, 0.0, 5.0])
    out = ordered(sequence_features(df, "g", "d", ["id"], ["v"],
                                    frames={"m": 2}, lag=1, lag_suffix="chg"))
    assert [r.v_m for r in out] == [10.0, 10.0, 20.0, 30.0, 20.0, 2.5]
    assert [r.v_chg for r in out] == [None, 0.0, 1.0, 1.0, -1.0, None]


def test_four_hundred_rows(spark):
    df = frame(spark, [float(i) for i in range(1, 401)])
    out = ordered(sequence_features(df, "g", "d", ["id"], ["v"], block_rows=37))
    last = out[-1]
    assert last.v_rolling_mean_3m == pytest.approx(355.5)
    assert last.v_rolling_mean_6m == pytest.approx(310.5)
    assert last.v_yoy_change == pytest.approx(10.428571, rel=1e-6)
    assert all(r.v_yoy_change is None for r in out[:365])


def brute_force(rows, frames, lag):
    """Plain per-group computation over (g, d, id, v) tuples."""
    out = {}
    by_group = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    for g, seq in by_group.items():
        seq.sort(key=lambda r: (r[1], r[2], r[3] is not None, r[3] or 0.0))
        filled, last = [], None
        for r in seq:
            last = r[3] if r[3] is not None else last
            filled.append(last)
        for i, r in enumerate(seq):
            feats = []
            for size in frames.values():
                window = [x[3] for x in seq[max(0, i - size + 1):i + 1] if x[3] is not None]
                feats.append(sum(window) / len(window) if window else None)
            if i >= lag and filled[i] is not None and filled[i - lag] not in (None, 0):
                feats.append(filled[i] / filled[i - lag] - 1)
            else:
                feats.append(None)
            out.setdefault((r[0], r[1], r[2], r[3]), []).append(tuple(feats))
    return out


@pytest.mark.parametrize("block_rows", [3, 11, 64, 10_000])
def test_blocked_equals_brute_force(spark, block_rows):
    rng = random.Random(block_rows)
    rows = []
    for g, n in (("hot", 260), ("mid", 70), ("one", 1)):
        for i in range(n):
            day = dt.date(2001, 1, 1) + dt.timedelta(days=rng.randrange(40))
            v = rng.choice([None, 0.0, 1.0, 2.5, float(rng.randrange(1, 50))])
            rows.append((g, day, f"id{rng.randrange(90):03d}", v))
    rows += rows[:15]  # re-sent copies
    df = spark.createDataFrame(rows, "g string, d date, id string, v double")
    frames = {"m3": 5, "m6": 9}
    got = sequence_features(df, "g", "d", ["id", "v"], ["v"], frames=frames, lag=7,
                            lag_suffix="chg", block_rows=block_rows).collect()
    want = brute_force(rows, frames, 7)
    seen = {}
    for r in got:
        seen.setdefault((r.g, r.d, r.id, r.v), []).append((r.v_m3, r.v_m6, r.v_chg))
    assert set(seen) == set(want)

    def order(t):
        return tuple((x is None, x or 0.0) for x in t)

    for key, feats in want.items():
        for a, b in zip(sorted(seen[key], key=order), sorted(feats, key=order)):
            assert [x is None for x in a] == [x is None for x in b]
            assert [x for x in a if x is not None] == \
                pytest.approx([x for x in b if x is not None], rel=1e-9)


def test_small_values_after_a_huge_one_keep_their_precision(spark):
    values = [3.0e10, 1e-4, 51.0, 52.25, 0.0003, 53.5, None, 7.125]
    out = ordered(sequence_features(spark.createDataFrame(
        [("g", dt.date(2000, 1, 1) + dt.timedelta(days=i), f"id{i:05d}", v)
         for i, v in enumerate(values)], "g string, d date, id string, v double"),
        "g", "d", ["id"], ["v"], frames={"m": 2}, lag=None, block_rows=3))
    want = brute_force([("g", None, i, v) for i, v in enumerate(values)], {"m": 2}, 99)
    for i, r in enumerate(out):
        expected = want[("g", None, i, values[i])][0][0]
        assert r.v_m == pytest.approx(expected, rel=1e-12)


def test_values_too_large_for_exact_sums_use_the_row_frame(spark):
    values = [1e30, 2.0, None, 4.0, 8.0, 1e-3, 5.0]
    out = ordered(sequence_features(spark.createDataFrame(
        [("g", dt.date(2000, 1, 1) + dt.timedelta(days=i), f"id{i:05d}", v)
         for i, v in enumerate(values)], "g string, d date, id string, v double"),
        "g", "d", ["id"], ["v"], frames={"m": 3}, lag=2, lag_suffix="chg",
        block_rows=2))
    want = brute_force([("g", None, i, v) for i, v in enumerate(values)], {"m": 3}, 2)
    for i, r in enumerate(out):
        m, chg = want[("g", None, i, values[i])][0]
        assert r.v_m == pytest.approx(m, rel=1e-12)
        assert (r.v_chg is None and chg is None) or r.v_chg == pytest.approx(chg)


def test_one_day_with_all_rows_is_spread_over_blocks(spark, monkeypatch):
    from estatelens.operators import sequence as S
    kept, stored = [], S.stored
    monkeypatch.setattr(S, "stored", lambda df, *name: kept.append(stored(df, *name)) or kept[-1])
    day = dt.date(2020, 2, 29)
    rows = [("g", day, f"id{i:05d}", float(i * 37 % 101) if i % 6 else None) for i in range(3000)]
    frames = {"m": 9}
    out = ordered(sequence_features(spark.createDataFrame(rows, "g string, d date, id string, v double"),
                                    "g", "d", ["id"], ["v"], frames=frames, lag=20, lag_suffix="chg", block_rows=200))
    want = brute_force(rows, frames, 20)
    assert len(out) == 3000
    for r, row in zip(out, rows):
        m, chg = want[row][0]
        assert r.v_m == (None if m is None else pytest.approx(m))
        assert r.v_chg == (None if chg is None else pytest.approx(chg))
    assert kept[-1].select("__block").distinct().count() >= 8


def test_long_frames_are_put_together_from_short_ones(spark):
    rng = random.Random(2)
    rows = [("g", dt.date(2001, 1, 1) + dt.timedelta(days=i), f"{i:03d}", rng.choice([None, 1e-3, 7.0, 1e12]))
            for i in range(130)]
    df = spark.createDataFrame(rows, "g string, d date, id string, v double")
    frames = {"one": 1, "prime": 31, "long": 64}
    made = sequence_features(df, "g", "d", ["id"], ["v"], frames=frames, lag=None)
    want = brute_force(rows, frames, 1)
    for r in made.collect():
        means = want[r.g, r.d, r.id, r.v][0][:3]
        assert [r.v_one, r.v_prime, r.v_long] == [None if m is None else pytest.approx(m, rel=1e-12) for m in means]
    plan = made._jdf.queryExecution().optimizedPlan().toString()
    spans = [int(n) for n in re.findall(r"specifiedwindowframe\(RowFrame, -(\d+), currentrow\$\(\)\)", plan)]
    assert spans and max(spans) < 16
