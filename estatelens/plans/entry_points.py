"""Runnable jobs: each takes a session and the folder holding the export
tables (``deeds``, ``deed_amendments``, ``projects`` as Parquet) and
returns its result table as a lazy DataFrame.

The functions are thin: they read the tables with their typed schemas and
call the operators and plans that do the work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import aggregates as A
from estatelens.operators import amendments as AM
from estatelens.operators import cleaning as C
from estatelens.operators import modeling as M
from estatelens.operators.joins import stored
from estatelens.plans import deeds as D
from estatelens.plans import forecast as F_
from estatelens.plans import jobs as J
from estatelens.plans import reports as R
from estatelens.plans.deed_state import read_deed_state
from estatelens.plans.prepare import Preparation, cleaning_audit as _audit
from estatelens.sources import read_amendments, read_deeds, read_projects


def _deeds(spark: SparkSession, folder: str) -> DataFrame:
    return read_deeds(spark, os.path.join(folder, "deeds.parquet"))


def _amendments(spark: SparkSession, folder: str) -> DataFrame:
    return read_amendments(spark, os.path.join(folder, "deed_amendments.parquet"))


def _projects(spark: SparkSession, folder: str) -> DataFrame:
    return read_projects(spark, os.path.join(folder, "projects.parquet"))


def _prep(spark: SparkSession, folder: str) -> Preparation:
    return Preparation(_deeds(spark, folder))


def _prepared(spark: SparkSession, folder: str) -> DataFrame:
    return _prep(spark, folder).prepared


def _price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared rows for reports that read prices, dates and labels only."""
    return _prep(spark, folder).price_rows


# --- row-level cleaning steps ------------------------------------------------

def parse_deed_dates(spark, folder):
    return C.with_deed_date(_deeds(spark, folder)).select(
        "transaction_id", "instance_date", "deed_date")


def calendar_features(spark, folder):
    kept = C.keep_analysis_window(C.with_deed_date(_deeds(spark, folder)))
    return C.calendar_features(kept, "deed_date").select(
        "transaction_id", "deed_date", "year", "month", "quarter", "day_of_week")


def coerce_numeric(spark, folder):
    return C.coerce_numeric(_deeds(spark, folder)).select(
        "transaction_id", *C.NUMERIC_COLUMNS)


def unit_price(spark, folder):
    return C.unit_price(C.coerce_numeric(_deeds(spark, folder))).select(
        "transaction_id", "price_per_sqm")


def usage_flags(spark, folder):
    return C.usage_flags(_deeds(spark, folder)).select(
        "transaction_id", "property_usage_en", "is_residential", "is_commercial")


def clean_text(spark, folder):
    return C.clean_text(_deeds(spark, folder)).select(
        "transaction_id", *C.TEXT_COLUMNS)


def impute_type_medians(spark, folder):
    rows = _prep(spark, folder).coerced.select("transaction_id", "property_type_en", *C.NUMERIC_COLUMNS)
    return C.impute_group_median(stored(rows))


def label_mapping(spark, folder):
    return C.label_mapping(C.clean_text(_prep(spark, folder).kept))


def label_encode(spark, folder):
    return _prep(spark, folder).encoded.select(
        "transaction_id", *[f"{c}_encoded" for c in C.CATEGORICAL_COLUMNS])


def cleaning_audit(spark, folder):
    return _audit(_prep(spark, folder))


def _sequence(spark, folder, suffix):
    seq = _prep(spark, folder).sequenced
    return seq.select("transaction_id", "property_type_en",
                      f"actual_worth_{suffix}", f"price_per_sqm_{suffix}")


def rolling_mean_3m(spark, folder):
    return _sequence(spark, folder, "rolling_mean_3m")


def rolling_mean_6m(spark, folder):
    return _sequence(spark, folder, "rolling_mean_6m")


def lagged_change(spark, folder):
    return _sequence(spark, folder, "yoy_change")


def area_price_features(spark, folder):
    return C.area_price_features(_price_rows(spark, folder)).select(
        "transaction_id", "area_name_en", "avg_area_price",
        "price_to_area_avg_ratio")


def _out(spark, name):
    from estatelens.session import fresh_dir
    return fresh_dir(spark, name)


def prepare_transactions(spark, folder):
    return J.run_prepare(_deeds(spark, folder), _out(spark, "prepared"))


def prepared_csv_exchange(spark, folder):
    out = _out(spark, "prepared-exchange")
    return J.run_csv_exchange(J.run_prepare(_deeds(spark, folder), out), out)


def training_features(spark, folder):
    return M.training_features(_prepared(spark, folder))


def sort_chronologically(spark, folder):
    return J.run_ordered_export(_price_rows(spark, folder), _out(spark, "ordered"))


def price_per_sqft(spark, folder):
    return R.price_per_sqft_rows(_price_rows(spark, folder))


def quarantine_rejected_rows(spark, folder):
    return J.run_quarantine(_deeds(spark, folder), _out(spark, "quarantine")).select(
        "transaction_id", "instance_date", "reason")


# --- reports -----------------------------------------------------------------

def yearly_average_price(spark, folder):
    return A.yearly_average_price(_price_rows(spark, folder))


def peak_year(spark, folder):
    return A.peak_year(A.yearly_average_price(_price_rows(spark, folder)))


def _location_rows(spark, folder):
    return _prep(spark, folder).report_table(R.LOCATION_REPORT_COLUMNS, ["actual_worth"])


def _summary_rows(spark, folder):
    return _prep(spark, folder).report_table(R.SUMMARY_COLUMNS, ["procedure_area", "actual_worth"])


def yearly_price_analysis(spark, folder):
    out = _out(spark, "yearly-report")
    return J.run_yearly_price_analysis(_price_rows(spark, folder), out)


def segment_yearly_price_analysis(spark, folder):
    return R.yearly_price_analysis(_price_rows(spark, folder), by=("area_name_en",))


def mall_profile(spark, folder):
    return A.mall_profile(_location_rows(spark, folder))


def landmark_profile(spark, folder):
    return A.landmark_profile(_location_rows(spark, folder))


def mall_analysis(spark, folder):
    out = _out(spark, "mall-report")
    return J.run_mall_analysis(_location_rows(spark, folder), out)


def landmark_analysis(spark, folder):
    out = _out(spark, "landmark-report")
    return J.run_landmark_analysis(_location_rows(spark, folder), out)


def location_overview(spark, folder):
    return A.location_overview(_price_rows(spark, folder))


def location_extremes(spark, folder):
    prepared = _price_rows(spark, folder)
    return A.location_extremes({"mall": A.mall_profile(prepared),
                                "landmark": A.landmark_profile(prepared)})


def district_yearly_volume(spark, folder):
    return R.district_yearly_volume(_price_rows(spark, folder))


def price_per_sqft_by_rooms(spark, folder):
    return R.price_per_sqft_by_rooms(_deeds(spark, folder))


def mix_adjusted_price_index(spark, folder):
    return R.mix_adjusted_price_index(_price_rows(spark, folder))


def property_type_counts(spark, folder):
    return A.value_counts(_price_rows(spark, folder), "property_type_en")


def trans_group_counts(spark, folder):
    return A.value_counts(_price_rows(spark, folder), "trans_group_en")


def location_breakdown(spark, folder):
    return A.location_breakdown(_price_rows(spark, folder))


def mall_price_trend(spark, folder):
    return A.price_trend_pivot(_price_rows(spark, folder))


def dataset_span(spark, folder):
    return A.dataset_span(_price_rows(spark, folder))


def describe_numeric(spark, folder):
    return A.describe_numeric(_summary_rows(spark, folder))


def dataset_summary(spark, folder):
    out = _out(spark, "summary")
    return J.run_dataset_summary(_summary_rows(spark, folder), out)


def price_box_summary(spark, folder):
    return A.box_summary(_price_rows(spark, folder))


def price_box_outliers(spark, folder):
    return A.box_outliers(_price_rows(spark, folder))


def approximate_location_medians(spark, folder):
    return A.approximate_location_medians(_price_rows(spark, folder))


def approximate_yearly_quartiles(spark, folder):
    return A.approximate_yearly_quartiles(_price_rows(spark, folder))


# --- forecast inputs and models ----------------------------------------------

def _yearly(spark, folder, by=()):
    return M.yearly_features(_price_rows(spark, folder), by)


def yearly_features(spark, folder):
    return _yearly(spark, folder)


def segment_yearly_features(spark, folder):
    return _yearly(spark, folder, ("area_name_en",))


def future_features(spark, folder):
    return M.future_features(_yearly(spark, folder))


def correlation_matrix(spark, folder):
    return M.correlation_matrix(_yearly(spark, folder))


def standardized_polynomial_terms(spark, folder):
    return M.standardized_terms(_yearly(spark, folder)).select(
        "year", "price_per_sqft", *M.TERM_COLUMNS)


def split_train_test(spark, folder):
    terms = M.standardized_terms(_yearly(spark, folder))
    return M.split_train_test(terms).select("year", "is_test", "fold")


def _forecast_fit(spark, folder):
    yearly = _yearly(spark, folder)
    return M.fit_polynomial_forecast(yearly, M.future_features(yearly))


def polynomial_forecast(spark, folder):
    out = _out(spark, "polynomial-forecast")
    return J.run_polynomial_forecast(_price_rows(spark, folder), out)


def forecast_with_supply(spark, folder):
    return F_.forecast_with_supply(stored(_yearly(spark, folder)), M.latest_supply())


def forecast_backtest(spark, folder):
    return J.run_forecast_backtest(_price_rows(spark, folder), _out(spark, "forecast-backtest"))


def residuals(spark, folder):
    return F_.residual_table(_forecast_fit(spark, folder))


def linear_forecast_metrics(spark, folder):
    return F_.holdout_metrics(F_.residual_table(_forecast_fit(spark, folder)))


def coefficient_importance(spark, folder):
    return F_.importance_table(_forecast_fit(spark, folder))


def percent_band(spark, folder):
    return F_.percent_band(F_.forecast_table(_forecast_fit(spark, folder)))


def segment_polynomial_forecast(spark, folder):
    yearly = _yearly(spark, folder, ("area_name_en",))
    fit = M.fit_polynomial_forecast(yearly, M.future_features(yearly, ("area_name_en",)),
                                    ("area_name_en",))
    return F_.forecast_table(fit, ("area_name_en",))


def _comparison(spark, folder):
    return M.compare_models(stored(_yearly(spark, folder)))


def model_comparison(spark, folder):
    out = _out(spark, "model-comparison")
    return J.run_model_comparison(_price_rows(spark, folder), out)


def cross_validation_scores(spark, folder):
    return F_.fold_table(_comparison(spark, folder))


def forecast_by_model(spark, folder):
    return F_.forecast_by_model(_comparison(spark, folder))


def history_with_forecast(spark, folder):
    yearly = stored(_yearly(spark, folder))
    return F_.history_with_forecast(yearly, M.compare_models(yearly))


def transaction_price_model(spark, folder):
    from estatelens.session import fresh_dir
    rows = _prepared(spark, folder).select("transaction_id", *M.TRAINING_FEATURES)
    return M.fit_transaction_models(rows, fresh_dir(spark, "transaction-price-models"))


# --- deed register -----------------------------------------------------------

def deduplicate_export(spark, folder):
    from estatelens.session import fresh_dir
    return D.deduplicate_export(_deeds(spark, folder),
                                fresh_dir(spark, "deduplicated-deeds"))


def apply_amendments(spark, folder):
    from estatelens.session import fresh_dir
    return D.merge_amendments(_deeds(spark, folder), _amendments(spark, folder),
                              fresh_dir(spark, "deed-state"))


def amended_yearly_prices(spark, folder):
    current, _ = AM.apply_amendments(_deeds(spark, folder), _amendments(spark, folder))
    return D.amended_yearly_prices(current)


def late_row_report(spark, folder):
    return D.late_row_report(_deeds(spark, folder))


def project_price_summary(spark, folder):
    return D.project_price_summary(_deeds(spark, folder), _projects(spark, folder))


# --- streaming ---------------------------------------------------------------

def load_transactions_incremental(spark, folder):
    from estatelens.session import fresh_dir
    from estatelens.streaming import jobs as S
    run = fresh_dir(spark, "deed-load")
    table = os.path.join(run, "table")
    S.load_deeds_incremental(spark, os.path.join(folder, "deeds.parquet"), table,
                             os.path.join(run, "checkpoint"))
    return S.read_result(spark, table)


def stream_yearly_prices(spark, folder):
    from estatelens.session import fresh_dir
    from estatelens.streaming import jobs as S
    run = fresh_dir(spark, "yearly-prices")
    table = os.path.join(run, "table")
    S.stream_yearly_prices(spark, os.path.join(folder, "deeds.parquet"), table,
                           os.path.join(run, "checkpoint"))
    return S.read_result(spark, table)


def stream_area_price_means(spark, folder):
    from estatelens.session import fresh_dir
    from estatelens.streaming import jobs as S
    run = fresh_dir(spark, "area-means")
    table = os.path.join(run, "table")
    S.stream_area_price_means(spark, os.path.join(folder, "deeds.parquet"), table,
                              os.path.join(run, "checkpoint"))
    return S.read_result(spark, table)


def stream_apply_amendments(spark, folder):
    from estatelens.session import fresh_dir
    from estatelens.streaming import jobs as S
    run = fresh_dir(spark, "deed-state-stream")
    table = os.path.join(run, "table")
    S.stream_apply_amendments(spark, os.path.join(folder, "deeds.parquet"),
                              os.path.join(folder, "deed_amendments.parquet"),
                              table, os.path.join(run, "checkpoint"))
    return read_deed_state(spark, table)


def refresh_reports(spark, folder):
    """Rebuilds every report under ``<shared folder>/reports``; a rerun
    overwrites the same tables."""
    from estatelens.session import shared_dir
    return J.refresh_reports(_deeds(spark, folder),
                             os.path.join(shared_dir(spark), "reports"))
