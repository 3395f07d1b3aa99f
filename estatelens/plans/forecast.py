"""Forecast and model-comparison jobs: result tables from the fits of
``operators.modeling``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators import modeling as M
from estatelens.operators.joins import stored


def forecast_table(fit: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., year, [training_years,] prediction, lower, upper)."""
    cols = [*by, "year"] + (["training_years"] if by else []) + [
        F.col("value").alias("prediction"), "lower", "upper"]
    return fit.filter(F.col("kind") == "forecast").select(*cols)


def residual_table(fit: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return fit.filter(F.col("kind") == "fit").select(
        *by, "year", "actual", F.col("value").alias("fitted"),
        (F.col("actual") - F.col("value")).alias("residual"), "is_test")


def holdout_metrics(residuals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Test-year count, MSE, RMSE, MAE and R^2 = 1 - SSE/SST (null when SST
    is 0) from the residual table."""
    test = residuals.filter(F.col("is_test"))
    w = Window.partitionBy(*by)
    dev = F.col("actual") - F.avg("actual").over(w)
    scored = test.withColumn("__dev2", dev * dev)
    r = F.col("residual")
    grouped = scored.groupBy(*by) if by else scored.groupBy()
    agg = grouped.agg(F.count(F.lit(1)).alias("test_years"),
                      F.avg(r * r).alias("mse"), F.avg(F.abs(r)).alias("mae"),
                      F.sum(r * r).alias("__sse"), F.sum("__dev2").alias("__sst"))
    return agg.select(*by, "test_years", "mse", F.sqrt("mse").alias("rmse"), "mae",
                      F.when(F.col("__sst") > 0,
                             F.lit(1.0) - F.col("__sse") / F.col("__sst")).alias("r2"))


def importance_table(fit: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return fit.filter(F.col("kind") == "term").select(
        *by, "term", F.col("value").alias("coefficient"),
        F.abs("value").alias("importance"))


def percent_band(forecast: DataFrame, width: float = 0.10) -> DataFrame:
    """Forecast x (1 - width) and x (1 + width), ordered so lower <= upper."""
    p = F.col("prediction")
    a, b = p * (1 - width), p * (1 + width)
    return forecast.select("year", "prediction", F.least(a, b).alias("lower"),
                           F.greatest(a, b).alias("upper"))


def _scores() -> list[Column]:
    """Errors over the rows of a group; R^2 is null if the actual values are
    all the same."""
    error = F.col("actual") - F.col("prediction")
    spread = F.var_pop("actual") * F.count("actual")
    return [F.avg(error * error).alias("mse"), F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.when(F.min("actual") < F.max("actual"), 1 - F.sum(error * error) / spread).alias("r2")]


def fold_table(comparison: DataFrame) -> DataFrame:
    """R^2 of each model on each fold, also on folds that have no year."""
    found = comparison.where("fold is not null").groupBy("model", "fold").agg(
        F.count("*").alias("fold_years"), *_scores())
    every = comparison.sparkSession.createDataFrame(
        [(m, k) for m in M.MODEL_NAMES for k in range(1, M.FOLDS + 1)], "model string, fold int")
    return every.join(found, ["model", "fold"], "left").select(
        "model", "fold", F.coalesce("fold_years", F.lit(0)).alias("fold_years"), "r2")


def metrics_table(comparison: DataFrame) -> DataFrame:
    """Errors of each model on the test years, and how its R^2 varies over the
    folds."""
    folds = fold_table(comparison).groupBy("model").agg(
        F.avg("r2").alias("cv_mean"), F.stddev_pop("r2").alias("cv_std"))
    tested = comparison.where("fold is null and is_test").groupBy("model").agg(*_scores())
    return folds.join(tested, "model", "left").select(
        "model", "mse", "rmse", "mae", "r2", "cv_mean", "cv_std")


def _forecasts(comparison: DataFrame) -> DataFrame:
    return comparison.where("fold is null and is_test is null")


def forecast_by_model(comparison: DataFrame) -> DataFrame:
    """One row per future year, one prediction column per model."""
    return _forecasts(comparison).groupBy("year").pivot("model", list(M.MODEL_NAMES)).agg(F.first("prediction"))


def history_with_forecast(yearly: DataFrame, comparison: DataFrame) -> DataFrame:
    """(series, year, price): history rows, then each model's forecast."""
    history = yearly.select(F.lit("history").alias("series"), "year",
                            F.col("price_per_sqft").alias("price"))
    return history.unionByName(_forecasts(comparison).select(
        F.col("model").alias("series"), "year", F.col("prediction").alias("price")))


def polynomial_forecast_tables(prepared: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The quadratic forecast with its side tables (metrics, residuals,
    term importances, correlation, yearly box figures, percent band)."""
    from estatelens.operators import aggregates as A
    yearly = stored(M.yearly_features(prepared))
    box = stored(A.box_summary(prepared, ["year"]))
    fit = M.fit_polynomial_forecast(yearly, M.future_features(yearly))
    forecast = forecast_table(fit)
    res = residual_table(fit)
    return forecast, {
        "polynomial_forecast": forecast,
        "linear_forecast_metrics": holdout_metrics(res),
        "residuals": res,
        "coefficient_importance": importance_table(fit),
        "percent_band": percent_band(forecast),
        "correlation_matrix": M.correlation_matrix(yearly),
        "price_box_summary": box,
        "price_box_outliers": A.box_outliers(prepared, box, ["year"]),
    }


def model_comparison_tables(prepared: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    yearly = stored(M.yearly_features(prepared))
    comparison = M.compare_models(yearly)
    metrics = metrics_table(comparison)
    return metrics, {
        "model_comparison": metrics,
        "cross_validation_scores": fold_table(comparison),
        "forecast_by_model": forecast_by_model(comparison),
        "history_with_forecast": history_with_forecast(yearly, comparison),
        "correlation_matrix": M.correlation_matrix(yearly),
    }


def forecast_with_supply(yearly: DataFrame, supply: Column) -> DataFrame:
    """The quadratic forecast with a housing supply that the user sets, next to
    the inputs that it rests on."""
    future = M.future_features(yearly, supply=supply)
    fit = forecast_table(M.fit_polynomial_forecast(yearly, future))
    return future.join(fit, "year").select("year", "population_projection", "housing_supply_factor", "prediction",
                                           "lower", "upper")


def forecast_backtest(yearly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each year's price as the quadratic forecast would have put it from earlier
    years only, next to a guess that nothing changes.

    Years need a price and enough earlier ones to fit the model. Population is
    projected over the training years, and the supply of the last one is kept."""
    target = [*by, "target"]
    known = yearly.where("price_per_sqft is not null").select(*by, "year", "price_per_sqft", "housing_supply_factor")
    actual = known.select(*by, F.col("year").alias("target"), F.col("price_per_sqft").alias("actual"))
    # Every year trains all later ones; they are a few dozen.
    last = F.max("year").over(Window.partitionBy(*by))
    earlier = known.withColumn("last", last).where("year < last").withColumn(
        "target", F.explode(F.sequence(F.col("year") + 1, "last"))).join(actual, target)
    whole = Window.partitionBy(*target)
    first, last = F.min("year").over(whole), F.max("year").over(whole)
    training = stored(earlier.withColumn("training_years", F.count("*").over(whole)).where(
        F.col("training_years") >= M.MIN_FORECAST_TRAINING_YEARS).select(
        *target, "year", "actual", "price_per_sqft", "housing_supply_factor", "training_years",
        M.population_projection(F.col("year"), first, last).alias("population_projection"),
        M.population_projection(F.col("target"), first, last).alias("next_population")), "training-years")
    future = training.groupBy(*target).agg(
        F.first("actual").alias("actual"), F.first("training_years").alias("training_years"),
        F.max_by("price_per_sqft", "year").alias("last_price"), M.latest_supply().alias("housing_supply_factor"),
        F.first("next_population").alias("population_projection")).withColumn("year", F.col("target"))
    fit = M.fit_polynomial_forecast(training, future, target, hold_out=False)
    guess = fit.where("kind = 'forecast'").select(*target, F.col("value").alias("prediction"))
    return future.join(guess, target).select(
        *by, "year", "training_years", "actual", "prediction", "last_price",
        (F.col("actual") - F.col("prediction")).alias("error"), (F.col("actual") - F.col("last_price")).alias("last_price_error"))
