"""Price index, late rows and backtests on small made-up deeds."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from estatelens.operators import modeling as M
from estatelens.operators.sequence import with_earlier_maximum
from estatelens.plans import deeds as D
from estatelens.plans import forecast as FC
from estatelens.plans import reports as R

from .test_models import yearly

SOLD = "year int, area_name_en string, property_type_en string, price_per_sqm double"


def test_index_ignores_a_shift_to_dearer_districts(spark):
    rows = [(2000, "A", "Unit", 10.0)] * 3 + [(2000, "B", "Unit", 90.0), (2000, "C", "Unit", 5.0), (2000, "A", "Unit", -1.0)]
    rows += [(2001, "A", "Unit", 20.0)] + [(2001, "B", "Unit", 90.0)] * 9 + [(2001, "A", "Villa", 7.0)]
    rows += [(2004, "D", "Land", 1.0), (2005, "D", "Land", 3.0), (2006, "D", "Land", None)]
    got = R.mix_adjusted_price_index(spark.createDataFrame(rows, SOLD))
    want = [(2000, 0, 100.0), (2001, 2, 100 * 2 ** 0.75), (2004, 0, 100 * 2 ** 0.75), (2005, 1, 300 * 2 ** 0.75)]
    assert [(r.year, r.matched_strata, pytest.approx(r.price_index)) for r in got.orderBy("year").collect()] == want
    dearer = R.mix_adjusted_price_index(spark.createDataFrame(rows, SOLD).withColumn("price_per_sqm", F.col("price_per_sqm") * 7))
    assert [pytest.approx(r.price_index) for r in dearer.orderBy("year").collect()] == [w[2] for w in want]


def test_earlier_maximum_spans_tasks_and_skips_the_same_moment(spark):
    at = lambda i: dt.datetime(2020, 1, 1) + dt.timedelta(microseconds=i // 3)
    rows = [(at(i), (i * 7919) % 1009 if i % 11 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "t timestamp, v int").repartition(5)
    best, want = None, []
    for i in range(0, 3000, 3):
        want += [(at(i), v, best) for _, v in rows[i:i + 3]]
        best = max([v for _, v in rows[i:i + 3] if v is not None] + ([] if best is None else [best]), default=None)
    found = with_earlier_maximum(df, "t", "v", "m")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_late_rows(spark):
    moment = lambda day: dt.datetime(2021, 1, 1) + dt.timedelta(days=day)
    rows = [("01-06-2020", moment(0)), ("05-01-2021", moment(1)), ("31-12-2020", moment(1)), ("01-02-2020", moment(2)),
            ("10-01-2021", moment(3)), ("02-02-2020", moment(4)), ("no date", moment(5)), ("01-01-1980", moment(5))]
    got = D.late_row_report(spark.createDataFrame(rows, "instance_date string, received_at timestamp"))
    assert sorted(map(tuple, got.collect())) == [(2020, 4, 2, 10), (2021, 2, 0, 0)]


def test_backtest_reads_earlier_years_only(spark):
    price = lambda y: 50.0 + 3 * (y - 1990) + (y % 5)
    full = yearly(spark, [*range(1990, 1996), *range(1997, 2005)], price, lambda y: 10 + y % 7)
    got = {r.year: r for r in FC.forecast_backtest(full).collect()}
    assert sorted(got) == list(range(1997, 2005)) and [got[y].training_years for y in (1997, 2004)] == [6, 13]
    for y, r in got.items():
        assert r.actual == price(y) and r.last_price == price(y - 1 if y > 1997 else 1995)
        assert r.error == pytest.approx(r.actual - r.prediction) and r.last_price_error == r.actual - r.last_price
    later = full.withColumn("price_per_sqft", F.when(F.col("year") == 2002, 999.0).otherwise(F.col("price_per_sqft")))
    changed = {r.year for r in FC.forecast_backtest(later).collect() if tuple(r) != tuple(got[r.year])}
    assert changed == {2002, 2003, 2004}
    exact = FC.forecast_backtest(yearly(spark, range(1990, 2004), lambda y: 7 + (y - 1980) ** 2 / 9.0)).collect()
    assert all(abs(r.error) < 1e-6 * r.actual for r in exact) and len(exact) == 8
    assert FC.forecast_backtest(yearly(spark, range(1990, 1996))).collect() == []


def test_forecast_with_a_set_supply(spark):
    history = yearly(spark, range(1990, 2025), lambda y: 100.0 + (y - 1990) ** 2, lambda y: 5 + y % 3)
    plain = FC.forecast_table(M.fit_polynomial_forecast(history, M.future_features(history)))
    same = FC.forecast_with_supply(history, F.lit(100000 / 3250))
    assert sorted(map(tuple, same.select(plain.columns).collect())) == sorted(map(tuple, plain.collect()))
    rows = FC.forecast_with_supply(history, M.latest_supply()).orderBy("year").collect()
    assert [r.year for r in rows] == list(range(2025, 2031))
    assert {r.housing_supply_factor for r in rows} == {(5 + 2024 % 3) * 100000 / 3250}
    band = rows[0].upper - rows[0].prediction
    assert all(math.isclose(r.upper - r.prediction, band) and r.lower <= r.prediction for r in rows)


def test_coefficients_reproduce_the_fitted_values(spark):
    history = yearly(spark, range(1990, 2020), lambda y: 40.0 + y % 9, lambda y: 5 + y % 4)
    fit = M.fit_polynomial_forecast(history, M.future_features(history))
    terms = [r.coefficient for r in sorted(FC.importance_table(fit).collect(), key=lambda r: M.RAW_TERM_NAMES.index(r.term))]
    inputs = {r.year: (r.year, r.population_projection, r.housing_supply_factor) for r in history.collect()}
    for r in FC.residual_table(fit).collect():
        t, p, s = inputs[r.year]
        products = [1, t, p, s, t * t, t * p, t * s, p * p, p * s, s * s]
        assert sum(c * x for c, x in zip(terms, products)) == pytest.approx(r.fitted, rel=1e-6)
