"""Forecast inputs and grouped model fits.

Yearly features reduce the prepared table to one row per year (of each
segment) with one aggregation; everything after that works on a table
bounded by segments x years. Segment fits run in ``applyInPandas`` with one
segment per task, so the whole market (``by=()``) and every district or
property type are fitted by the same single job.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import per_sqft, safe_divide
from estatelens.operators import small_models as SM
from estatelens.operators.joins import stored


def _ship_with_tasks() -> None:
    """Pickle the fitting code by value, so Python workers run the grouped
    fits without the package being installed next to them."""
    import sys

    from pyspark import cloudpickle
    for module in (SM, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)

# Population projection (millions): linear from START in the first
# historical year to TARGET in the last.
POPULATION_START = 3.25
POPULATION_TARGET = 5.0
# Housing units added per year.
UNITS_PER_YEAR = 100000
FUTURE_YEARS = tuple(range(2025, 2031))
SEED = 42

TRAINING_FEATURES = (
    "year", "month", "quarter", "day_of_week", "procedure_area",
    "price_per_sqm", "is_residential", "is_commercial",
    "property_type_en_encoded", "reg_type_en_encoded", "area_name_en_encoded",
    "trans_group_en_encoded", "price_per_sqm_rolling_mean_3m",
    "price_per_sqm_rolling_mean_6m", "price_per_sqm_yoy_change",
    "avg_area_price", "price_to_area_avg_ratio")

INPUTS = ("year", "population_projection", "housing_supply_factor")
TERM_COLUMNS = ("t_1", "t_a", "t_b", "t_c", "t_aa", "t_ab", "t_ac", "t_bb",
                "t_bc", "t_cc")
# Names of the raw degree-two terms of (year, population, supply), in order.
RAW_TERM_NAMES = (
    "1", "year", "population_projection", "housing_supply_factor", "year^2",
    "year population_projection", "year housing_supply_factor",
    "population_projection^2", "population_projection housing_supply_factor",
    "housing_supply_factor^2")
MIN_FORECAST_TRAINING_YEARS = 6
FOLDS = 5


def training_features(prepared: DataFrame) -> DataFrame:
    return prepared.select(*TRAINING_FEATURES)


def _window(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by) if by else Window.partitionBy()


def population_projection(year, first, last):
    """START + (TARGET - START) * (year - first) / (last - first); null when
    first equals last. Not clamped outside the bounds."""
    span = (last - first).cast("double")
    return F.lit(POPULATION_START) + F.lit(POPULATION_TARGET - POPULATION_START) \
        * safe_divide((year - first).cast("double"), F.when(span != 0, span))


def yearly_features(prepared: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per year (of each segment): unrounded mean price per square foot,
    deed count, projected population and housing supply factor."""
    by = list(by)
    yearly = prepared.groupBy(*by, "year").agg(
        F.avg(per_sqft("price_per_sqm")).alias("price_per_sqft"),
        F.count("area_name_en").alias("transaction_count"))
    w = _window(by)
    return yearly.select(
        *by, "year", "price_per_sqft", "transaction_count",
        population_projection(F.col("year"), F.min("year").over(w),
                              F.max("year").over(w)).alias("population_projection"),
        (F.col("transaction_count").cast("double") * F.lit(float(UNITS_PER_YEAR))
         / F.lit(POPULATION_START * 1000)).alias("housing_supply_factor"))


def latest_supply() -> Column:
    """The supply factor of a segment's latest year."""
    return F.max_by("housing_supply_factor", "year")


def future_features(yearly: DataFrame, by: Sequence[str] = (),
                    years: Sequence[int] = FUTURE_YEARS, supply: Column | None = None) -> DataFrame:
    """Forecast inputs: population extrapolated from each segment's own
    year bounds, and a supply factor that holds for all years. By default it is
    that of a single deed per year; ``supply`` can be a number (``F.lit(250.0)``)
    or taken from the segment's history (``latest_supply()``)."""
    if supply is None:
        supply = F.lit(UNITS_PER_YEAR / (POPULATION_START * 1000))
    by = list(by)
    bounds = yearly.groupBy(*by).agg(F.min("year").alias("__first"),
                                     F.max("year").alias("__last"), supply.alias("housing_supply_factor"))
    fut = bounds.select(*by, "__first", "__last", "housing_supply_factor", F.explode(
        F.array(*[F.lit(int(y)) for y in years])).alias("year"))
    return fut.select(
        *by, "year",
        population_projection(F.col("year"), F.col("__first"), F.col("__last"))
        .alias("population_projection"), "housing_supply_factor")


def correlation_matrix(yearly: DataFrame, cols: Sequence[str] = (
        "price_per_sqft", "population_projection", "housing_supply_factor"),
        by: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are
    non-null; null under two rows or for a constant column."""
    by = list(by)
    aggs = []
    for x in cols:
        for y in cols:
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
            corr = safe_divide(F.regr_sxy(ys, xs),
                               F.sqrt(F.regr_sxx(ys, xs) * F.regr_syy(ys, xs)))
            n = F.regr_count(ys, xs)
            varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
            aggs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                 F.when((n >= 2) & varies,
                                        F.least(F.greatest(corr, F.lit(-1.0)),
                                                F.lit(1.0))).alias("corr")))
    grouped = yearly.groupBy(*by) if by else yearly.groupBy()
    return grouped.agg(F.array(*aggs).alias("__c")).select(
        *by, F.explode("__c").alias("c")).select(*by, "c.x", "c.y", "c.corr")


def standardization_stats(yearly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per segment: mean and population deviation of the three inputs over
    rows with no null among price and inputs."""
    rows = yearly.dropna(subset=["price_per_sqft", *INPUTS])
    aggs = []
    for c in INPUTS:
        aggs += [F.avg(c).alias(f"__mean_{c}"), F.stddev_pop(c).alias(f"__sd_{c}")]
    grouped = rows.groupBy(*by) if by else rows.groupBy()
    return grouped.agg(*aggs)


def expand_terms(df: DataFrame, stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Standardise the inputs with ``stats`` (0 for a constant column) and
    add the ten degree-two terms t_1 .. t_cc."""
    by = list(by)
    # stats has one row per segment, bounded by the number of segments
    if by:
        joined = df.join(F.broadcast(stats), by)
    else:
        joined = df.withColumn("__k", F.lit(1)).join(
            F.broadcast(stats.withColumn("__k", F.lit(1))), "__k").drop("__k")
    z = {}
    for name, c in zip("abc", INPUTS):
        z[name] = F.when(F.col(f"__sd_{c}") > 0,
                         (F.col(c) - F.col(f"__mean_{c}")) / F.col(f"__sd_{c}")) \
            .otherwise(F.lit(0.0))
    terms = {"t_1": F.lit(1.0), "t_a": z["a"], "t_b": z["b"], "t_c": z["c"],
             "t_aa": z["a"] * z["a"], "t_ab": z["a"] * z["b"],
             "t_ac": z["a"] * z["c"], "t_bb": z["b"] * z["b"],
             "t_bc": z["b"] * z["c"], "t_cc": z["c"] * z["c"]}
    keep = [c for c in df.columns]
    return joined.select(*keep, *[v.alias(k) for k, v in terms.items()])


def standardized_terms(yearly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    rows = yearly.dropna(subset=["price_per_sqft", *INPUTS])
    return expand_terms(rows.select(*by, "price_per_sqft", *INPUTS),
                        standardization_stats(yearly, by), by)


def split_train_test(rows: DataFrame, by: Sequence[str] = (), seed: int = SEED,
                     test_percent: int = 20, folds: int = FOLDS) -> DataFrame:
    """Add ``is_test`` and ``fold``.

    Years are ordered by a seeded hash of the year, so the choice depends
    only on the seed and the years. The first ceil(test_percent% of n)
    are test years; the rest form ``folds`` contiguous blocks in that order,
    sizes differing by at most one, larger first (null fold for test
    years).
    """
    by = list(by)
    order = Window.partitionBy(*by).orderBy(F.xxhash64(F.lit(seed), F.col("year")),
                                            "year")
    n = F.count(F.lit(1)).over(_window(by))
    df = rows.withColumn("__rank", F.row_number().over(order)) \
        .withColumn("__n", n)
    ntest = F.floor((F.col("__n") * test_percent + 99) / 100)
    df = df.withColumn("__ntest", ntest)
    m = F.col("__n") - F.col("__ntest")
    q = F.floor(m / folds)
    r = m - q * folds
    tr = F.col("__rank") - F.col("__ntest")
    fold = F.when(tr <= r * (q + 1), F.floor((tr - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((tr - r * (q + 1) - 1) / q) + 1)
    is_test = F.col("__rank") <= F.col("__ntest")
    return df.withColumn("is_test", is_test) \
        .withColumn("fold", F.when(~is_test, fold.cast("int"))) \
        .drop("__rank", "__n", "__ntest")


# --- quadratic least-squares forecast ----------------------------------------

_FORECAST_SCHEMA = ("kind string, year int, term string, actual double, "
                    "value double, lower double, upper double, is_test boolean, "
                    "training_years long, history_years long")


def _raw_terms(pdf: pd.DataFrame) -> np.ndarray:
    t = pdf["year"].to_numpy(float)
    p = pdf["population_projection"].to_numpy(float)
    s = pdf["housing_supply_factor"].to_numpy(float)
    return np.column_stack([t, p, s, t * t, t * p, t * s, p * p, p * s, s * s])


def _fit_forecast(keys: tuple, pdf: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    hist = pdf[pdf["__kind"] == "history"].dropna(
        subset=["price_per_sqft", *INPUTS]).sort_values("year")
    fut = pdf[pdf["__kind"] == "future"].sort_values("year")
    train = hist[~hist["is_test"].astype(bool)]
    n_train, n_hist = len(train), len(hist)
    out = []
    fitted = np.full(n_hist, np.nan)
    preds = np.full(len(fut), np.nan)
    coefs = np.full(len(RAW_TERM_NAMES), np.nan)
    margin = np.nan
    if n_train >= MIN_FORECAST_TRAINING_YEARS and \
            not fut[list(INPUTS)].isna().any().any():
        model = SM.LinearModel().fit(_raw_terms(train), train["price_per_sqft"])
        fitted = model.predict(_raw_terms(hist))
        preds = model.predict(_raw_terms(fut)) if len(fut) else preds
        coefs = np.concatenate([[model.intercept_], model.coef_])
        if n_hist > 2:
            resid = hist["price_per_sqft"].to_numpy(float) - fitted
            rmse = float(np.sqrt(np.mean(resid ** 2)))
            margin = SM.t_975(n_hist - 2) * rmse
    for (_, r), f in zip(hist.iterrows(), fitted):
        out.append(("fit", int(r["year"]), None, float(r["price_per_sqft"]), f,
                    None, None, bool(r["is_test"])))
    for (_, r), p in zip(fut.iterrows(), preds):
        out.append(("forecast", int(r["year"]), None, None, p, p - margin,
                    p + margin, None))
    for name, c in zip(RAW_TERM_NAMES, coefs):
        out.append(("term", None, name, None, c, None, None, None))
    res = pd.DataFrame(out, columns=["kind", "year", "term", "actual", "value",
                                     "lower", "upper", "is_test"])
    res["training_years"] = n_train
    res["history_years"] = n_hist
    for k, v in zip(by, keys):
        res.insert(0, k, v)
    res[["value", "lower", "upper", "actual"]] = res[
        ["value", "lower", "upper", "actual"]].astype(float).where(
        res[["value", "lower", "upper", "actual"]].notna(), None)
    return res


def fit_polynomial_forecast(yearly: DataFrame, future: DataFrame,
                            by: Sequence[str] = (), hold_out: bool = True) -> DataFrame:
    """Fit price ~ quadratic(year, population, supply) on each segment's
    training years (all of them without ``hold_out``) and return a long, materialised result table:
    ``fit`` rows (actual and fitted per historical year), ``forecast`` rows
    (prediction and band per future year) and ``term`` rows (raw-scale
    coefficients)."""
    by = list(by)
    hist = yearly.dropna(subset=["price_per_sqft", *INPUTS])
    hist = split_train_test(hist, by) if hold_out else hist.withColumn("is_test", F.lit(False))
    rows = hist.select(*by, F.lit("history").alias("__kind"),
                       "price_per_sqft", *INPUTS, "is_test").unionByName(
        future.select(*by, F.lit("future").alias("__kind"),
                      F.lit(None).cast("double").alias("price_per_sqft"),
                      *INPUTS, F.lit(None).cast("boolean").alias("is_test")))
    key_types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                          for f in yearly.schema.fields if f.name in by)
    schema = (key_types + ", " if key_types else "") + _FORECAST_SCHEMA
    group_cols = by if by else [F.lit(0).alias("__all")]
    if not by:
        rows = rows.withColumn("__all", F.lit(0))
        group_cols = ["__all"]

    def run(keys, pdf):
        return _fit_forecast(keys if by else (), pdf.drop(columns=["__all"],
                                                          errors="ignore"), by)

    _ship_with_tasks()
    fitted = rows.groupBy(*group_cols).applyInPandas(run, schema)
    return stored(fitted)


# --- three-model comparison --------------------------------------------------

MODEL_NAMES = ("linear_regression", "random_forest", "gradient_boosting")


def compare_models(yearly: DataFrame, parallelism: int = 6) -> DataFrame:
    """Predictions of three regressors of yearly price on the standardised
    quadratic terms, each fitted on all training years and once without each
    fold: a row per ``model``, ``fold`` (null for all training years) and
    ``year`` that the fit did not see, with ``actual`` and ``prediction``.

    ``is_test`` tells test years from future ones, where it is null. The table
    has one row per year, so it is stored in one partition and the fits, which
    are many short jobs, run side by side. Predictions are null where fewer
    than two years are left to fit.
    """
    from multiprocessing.pool import ThreadPool

    from pyspark import inheritable_thread_target
    from pyspark.ml.feature import VectorAssembler

    history = split_train_test(standardized_terms(yearly))
    future = expand_terms(future_features(yearly), standardization_stats(yearly))
    rows = history.unionByName(future, allowMissingColumns=True)
    terms = VectorAssembler(inputCols=list(TERM_COLUMNS[1:]), outputCol="features", handleInvalid="keep")
    rows = stored(terms.transform(rows).select("year", "price_per_sqft", "is_test", "fold", "features").coalesce(1))
    sizes = {r["fold"]: r["count"] for r in rows.where("not is_test").groupBy("fold").count().collect()}

    def predicted(name: str, fold: int | None) -> DataFrame:
        train, held = rows.where("not is_test"), rows.where("is_test is null or is_test")
        if fold:
            train, held = train.where(F.col("fold") != fold), train.where(F.col("fold") == fold)
        if sum(sizes.values()) - sizes.get(fold, 0) < 2:
            scored = held.withColumn("prediction", F.lit(None).cast("double"))
        else:
            estimator = transaction_estimators("features", "price_per_sqft")[name]
            if name == "linear_regression":
                # Population follows from the year, so the terms are collinear.
                estimator.setSolver("l-bfgs").setMaxIter(1000).setTol(1e-10)
            scored = estimator.fit(train).transform(held)
        return scored.select(F.lit(name).alias("model"), F.lit(fold).cast("int").alias("fold"), "year", "is_test",
                             F.col("price_per_sqft").alias("actual"), "prediction")

    # The slowest first.
    fits = [(name, fold) for name in reversed(MODEL_NAMES) for fold in (None, *range(1, FOLDS + 1))]
    with ThreadPool(parallelism) as pool:
        parts = pool.starmap(inheritable_thread_target(yearly.sparkSession)(predicted), fits, chunksize=1)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return stored(out.coalesce(1))


# --- transaction-level price model (MLlib) -----------------------------------

# Features derived from the label, left out when the label is price_per_sqm.
LABEL_DERIVED = ("price_per_sqm_rolling_mean_3m", "price_per_sqm_rolling_mean_6m",
                 "price_per_sqm_yoy_change", "avg_area_price",
                 "price_to_area_avg_ratio")
# Rows that one task of a model fit reads at least and at most, about.
MODEL_PART_ROWS = (10_000, 500_000)


def seeded_split(df: DataFrame, key: str = "transaction_id", seed: int = SEED,
                 test_percent: int = 20) -> DataFrame:
    """``is_test`` from a seeded hash of the row's id: the same rows are held
    out whatever the partitioning, and copies of a deed stay together."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("is_test", F.pmod(h, F.lit(100)) < test_percent)


def transaction_estimators(features_col: str, label: str, seed: int = SEED):
    from pyspark.ml.regression import (GBTRegressor, LinearRegression,
                                       RandomForestRegressor)
    common = {"featuresCol": features_col, "labelCol": label}
    return {
        "linear_regression": LinearRegression(regParam=0.0, elasticNetParam=0.0,
                                              fitIntercept=True, **common),
        "random_forest": RandomForestRegressor(
            numTrees=100, seed=seed, maxDepth=10, maxBins=64,
            featureSubsetStrategy="all", **common),
        "gradient_boosting": GBTRegressor(maxIter=100, stepSize=0.3, maxDepth=6,
                                          maxBins=64, seed=seed, **common),
    }


def fit_transaction_models(features: DataFrame, model_dir: str | None = None,
                           label: str = "price_per_sqm", seed: int = SEED,
                           test_percent: int = 20, key: str = "transaction_id") -> DataFrame:
    """Fit the three regressors side by side on labelled transaction rows
    (label-derived inputs excluded), score the held-out rows and return one
    metrics row per model; fitted pipelines are saved under ``model_dir`` when
    given."""
    from multiprocessing.pool import ThreadPool

    from pyspark import StorageLevel, inheritable_thread_target
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    spark = features.sparkSession
    inputs = [c for c in features.columns if c not in (label, key, *LABEL_DERIVED)]
    rows = seeded_split(features.filter(F.col(label).isNotNull()), key, seed,
                        test_percent)
    rows = stored(rows.select(*[F.col(c).cast("double") for c in inputs],
                              F.col(label).cast("double"), "is_test"), "model-rows")
    sizes = rows.agg(F.count_if(~F.col("is_test")).alias("train_rows"),
                     F.count_if(F.col("is_test")).alias("test_rows")).first()
    # Boosting runs hundreds of short jobs over the same rows, so every core
    # gets an equal share of them unless they are few.
    total = sizes["train_rows"] + sizes["test_rows"]
    parts = max(min(spark.sparkContext.defaultParallelism, total // MODEL_PART_ROWS[0]), total // MODEL_PART_ROWS[1])
    rows = (rows.repartition(parts) if parts > 1 else rows).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.filter(~F.col("is_test"))
    test = rows.filter(F.col("is_test"))
    assembler = VectorAssembler(inputCols=inputs, outputCol="features",
                                handleInvalid="keep")
    estimators = transaction_estimators("features", label, seed)

    def measured(name: str) -> tuple:
        model = Pipeline(stages=[assembler, estimators[name]]).fit(train)
        if model_dir:
            model.write().overwrite().save(f"{model_dir.rstrip('/')}/{name}")
        scored = model.transform(test)
        err = F.col(label) - F.col("prediction")
        m = scored.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                       F.sum(err * err).alias("sse"),
                       F.var_pop(label).alias("var"), F.count(F.lit(1)).alias("n")).first()
        sst = (m["var"] or 0.0) * (m["n"] or 0)
        rmse = float(np.sqrt(m["mse"])) if m["mse"] is not None else None
        r2 = (1.0 - m["sse"] / sst) if sst and m["sse"] is not None else None
        return name, sizes["train_rows"], sizes["test_rows"], rmse, m["mae"], r2

    rows.count()
    with ThreadPool(len(estimators)) as pool:
        results = pool.map(inheritable_thread_target(spark)(measured), list(estimators), chunksize=1)
    rows.unpersist()
    return spark.createDataFrame(results, "model string, train_rows bigint, "
                                          "test_rows bigint, rmse double, "
                                          "mae double, r2 double")
