"""Forecast inputs, splits and the small-series models."""

import math
import threading

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from estatelens.operators import modeling as M
from estatelens.operators import small_models as SM
from estatelens.plans import forecast as FC


def yearly(spark, years, price=lambda y: 100.0 + (y - 1990) ** 2, count=lambda y: 13):
    rows = [(y, price(y), count(y)) for y in years]
    df = spark.createDataFrame(rows, "year int, price_per_sqft double, transaction_count bigint")
    first, last = min(years), max(years)
    return df.withColumn("population_projection",
                         M.population_projection(F.col("year"), F.lit(first), F.lit(last))) \
        .withColumn("housing_supply_factor",
                    F.col("transaction_count") * 100000 / 3250.0)


def test_population_and_supply(spark):
    df = yearly(spark, [1990, 2007, 2024])
    pops = {r.year: r.population_projection for r in df.collect()}
    assert pops[1990] == pytest.approx(3.25) and pops[2007] == pytest.approx(4.125)
    assert df.first().housing_supply_factor == pytest.approx(400.0)
    fut = {r.year: r for r in M.future_features(df).collect()}
    assert sorted(fut) == list(range(2025, 2031))
    assert fut[2030].population_projection == pytest.approx(5.308824, rel=1e-6)
    assert fut[2030].housing_supply_factor == pytest.approx(30.769231, rel=1e-6)


def test_single_year_has_no_projection(spark):
    df = yearly(spark, [2000])
    assert df.first().population_projection is None


def test_standardization_and_terms(spark):
    df = yearly(spark, [2000, 2001, 2002])
    terms = sorted(M.standardized_terms(df).collect(), key=lambda r: r.year)
    assert [r.t_a for r in terms] == pytest.approx([-1.224745, 0.0, 1.224745], rel=1e-6)
    assert all(r.t_c == 0.0 for r in terms)  # constant supply
    r = terms[2]
    assert r.t_1 == 1.0 and r.t_aa == pytest.approx(r.t_a ** 2)


def test_split_sizes_and_folds(spark):
    df = yearly(spark, list(range(1990, 2025)))
    split = M.split_train_test(df).collect()
    test = [r for r in split if r.is_test]
    assert len(test) == 7 and all(r.fold is None for r in test)
    sizes = [sum(1 for r in split if r.fold == k) for k in range(1, 6)]
    assert sizes == [6, 6, 6, 5, 5]
    again = M.split_train_test(df.repartition(5)).collect()
    assert {(r.year, r.is_test, r.fold) for r in split} == \
        {(r.year, r.is_test, r.fold) for r in again}


def test_correlation_constant_column_is_null(spark):
    df = yearly(spark, [2000, 2001, 2002])
    corr = {(r.x, r.y): r.corr for r in M.correlation_matrix(df).collect()}
    assert corr[("housing_supply_factor", "price_per_sqft")] is None
    assert corr[("price_per_sqft", "price_per_sqft")] == pytest.approx(1.0)
    assert len(corr) == 9


def test_min_norm_least_squares_matches_numpy():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(30, 3))
    y = 2 + x @ np.array([1.0, -2.0, 0.5]) + rng.normal(scale=0.01, size=30)
    b0, b, rank = SM.min_norm_least_squares(x, y)
    ref = np.linalg.lstsq(np.column_stack([np.ones(30), x]), y, rcond=None)[0]
    assert rank == 3
    assert [b0, *b] == pytest.approx(ref, rel=1e-8)
    # a duplicated column: predictions stay those of the full-rank fit
    x2 = np.column_stack([x, x[:, 0]])
    c0, c, rank2 = SM.min_norm_least_squares(x2, y)
    assert rank2 == 3
    assert c0 + x2 @ c == pytest.approx(b0 + x @ b, rel=1e-8)


def test_t_quantiles():
    assert SM.t_975(33) * 10 == pytest.approx(20.345153, abs=1e-6)
    assert SM.t_975(1) == pytest.approx(12.7062047, rel=1e-7)
    assert SM.t_975(60) == pytest.approx(2.0003, abs=1e-3)


def test_polynomial_forecast_matches_numpy(spark):
    years = list(range(1990, 2025))
    df = yearly(spark, years, price=lambda y: 50 + 3 * (y - 1990) + 0.5 * (y - 1990) ** 2,
                count=lambda y: 10 + (y % 7))
    fit = M.fit_polynomial_forecast(df, M.future_features(df))
    res = FC.residual_table(fit).collect()
    train = [r for r in res if not r.is_test]
    assert len(train) == 28
    # a quadratic in year is inside the model space: residuals vanish
    assert max(abs(r.residual) for r in res) < 1e-6 * 700
    fc = sorted(FC.forecast_table(fit).collect(), key=lambda r: r.year)
    assert [r.year for r in fc] == list(range(2025, 2031))
    band = [r.upper - r.prediction for r in fc]
    assert max(band) - min(band) < 1e-9
    imp = FC.importance_table(fit).collect()
    assert len(imp) == 10 and all(r.importance >= 0 for r in imp)


def test_percent_band_orders_bounds(spark):
    df = spark.createDataFrame([(2025, 100.0), (2026, -100.0), (2027, None)],
                               "year int, prediction double")
    out = {r.year: (r.lower, r.upper) for r in FC.percent_band(df).collect()}
    assert out[2025] == pytest.approx((90.0, 110.0))
    assert out[2026] == pytest.approx((-110.0, -90.0))
    assert out[2027] == (None, None)


def test_holdout_metrics_example(spark):
    res = spark.createDataFrame([(1, 1.0, 11.0, True), (2, 2.0, 12.0, True),
                                 (3, 3.0, 13.0, True), (4, 9.0, 9.0, False)],
                                "year int, actual double, fitted double, is_test boolean")
    res = res.withColumn("residual", F.col("actual") - F.col("fitted"))
    m = FC.holdout_metrics(res).first()
    assert (m.test_years, m.mse, m.rmse, m.mae, m.r2) == (3, 100.0, 10.0, 10.0, -149.0)


def test_compared_models_of_a_short_history(spark):
    df = yearly(spark, range(2000, 2010), lambda y: 50.0 + 3 * (y - 2000), lambda y: 10 + y % 4)
    out = M.compare_models(df)
    folds = FC.fold_table(out).collect()
    assert len(folds) == 15
    # Ten years: two for the test, eight in folds of 2, 2, 2, 1 and 1.
    assert sorted(r.fold_years for r in folds if r.model == "random_forest") == [1, 1, 2, 2, 2]
    assert all((r.r2 is None) == (r.fold_years < 2) for r in folds)
    metrics = {r.model: r for r in FC.metrics_table(out).collect()}
    assert set(metrics) == set(M.MODEL_NAMES)
    for name, r in metrics.items():
        assert r.rmse == pytest.approx(math.sqrt(r.mse)) and r.mae <= r.rmse + 1e-12 and r.r2 <= 1
        held = [f.r2 for f in folds if f.model == name and f.r2 is not None]
        assert (r.cv_mean, r.cv_std) == pytest.approx((np.mean(held), np.std(held)))
    # A straight line lies in the space of the linear model.
    assert metrics["linear_regression"].rmse < 0.1
    ahead = FC.forecast_by_model(out).collect()
    assert sorted(r.year for r in ahead) == list(range(2025, 2031))
    assert all(50 <= r.random_forest <= 77 for r in ahead)


def test_no_model_of_a_single_year(spark):
    out = M.compare_models(yearly(spark, [2000]))
    assert [(r.mse, r.cv_mean) for r in FC.metrics_table(out).collect()] == [(None, None)] * 3
    assert FC.fold_table(out).count() == 15


def test_transaction_models_are_fitted_side_by_side_on_evenly_dealt_rows(spark, monkeypatch):
    together, parts = threading.Barrier(2, timeout=60), []

    class Waiting(LinearRegression):
        def _fit(self, dataset):
            parts.append(dataset.rdd.getNumPartitions())
            together.wait()
            return super()._fit(dataset)

    monkeypatch.setattr(M, "transaction_estimators", lambda features, label, seed: {
        name: Waiting(featuresCol=features, labelCol=label) for name in ("one", "two")})
    rows = spark.range(0, 50_000, 1, 1).selectExpr(
        "cast(id as string) transaction_id", "id % 100 year", "3.0 * (id % 100) + 1 price_per_sqm")
    found = M.fit_transaction_models(rows, None).collect()
    assert parts == [4, 4] and [r.model for r in found] == ["one", "two"]
    assert all(r.train_rows + r.test_rows == 50_000 and r.rmse < 1e-6 for r in found)
