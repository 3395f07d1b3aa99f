"""Jobs that store their results.

Each ``run_*`` function computes a job's main table and side tables and
overwrites them under ``<output>/<table name>``, so a rerun replaces rather
than appends. ``refresh_reports`` prepares the raw export once, stores the
prepared table partitioned by year, and runs every report from the stored
copy.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import modeling as M
from estatelens.plans import forecast as FC
from estatelens.plans import reports as R
from estatelens.plans.prepare import Preparation, cleaning_audit, rejected_rows
from estatelens.sources import read_csv_table, read_export_csv, write_csv_table, write_table


def _store(tables: Mapping[str, DataFrame], output: str) -> dict[str, str]:
    """Overwrite each table. Most are small, so some are written side by side to
    keep the cluster busy."""
    with ThreadPoolExecutor(4) as pool:
        return dict(zip(tables, pool.map(
            lambda name: write_table(tables[name], os.path.join(output, name)), tables)))


def run_prepare(raw: DataFrame, output: str, block_rows: int | None = None
                ) -> DataFrame:
    """Store the prepared table (partitioned by year), the label mapping
    and the cleaning audit; return the stored prepared table."""
    prep = Preparation(raw) if block_rows is None else Preparation(raw, True, block_rows)
    path = os.path.join(output, "prepare_transactions")
    write_table(prep.prepared, path, ["year"])
    _store({"label_mapping": prep.mapping, "cleaning_audit": cleaning_audit(prep)},
           output)
    stored = raw.sparkSession.read.parquet(path)
    return stored.select(*prep.prepared.columns)


def run_csv_load(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Store the register's CSV export as the typed deed table."""
    path = write_table(read_export_csv(spark, source), os.path.join(output, "deeds"))
    return spark.read.parquet(path)


def run_csv_exchange(prepared: DataFrame, output: str) -> DataFrame:
    """Hand the prepared table on as CSV, replacing what an earlier run wrote,
    and read it back with its types."""
    path = write_csv_table(prepared, os.path.join(output, "prepared_transactions_csv"))
    return read_csv_table(prepared.sparkSession, path, prepared.schema)


def run_quarantine(raw: DataFrame, output: str) -> DataFrame:
    """Store the raw rows the preparation drops, all columns and a reason."""
    path = os.path.join(output, "quarantine_rejected_rows")
    write_table(rejected_rows(raw), path)
    return raw.sparkSession.read.parquet(path)


def run_ordered_export(prepared: DataFrame, output: str) -> DataFrame:
    """Store the prepared rows in (date, transaction id) order with their
    positions; the write range-partitions on the position, so files hold
    consecutive runs of rows."""
    positions = R.sort_chronologically(prepared)
    path = os.path.join(output, "sort_chronologically")
    write_table(positions.orderBy("position"), path)
    return raw_read(prepared, path)


def raw_read(like: DataFrame, path: str) -> DataFrame:
    return like.sparkSession.read.parquet(path)


def run_tables(main_name: str, main: DataFrame, side: Mapping[str, DataFrame],
               output: str) -> DataFrame:
    _store({main_name: main, **{k: v for k, v in side.items() if k != main_name}},
           output)
    return raw_read(main, os.path.join(output, main_name))


def run_yearly_price_analysis(prepared: DataFrame, output: str) -> DataFrame:
    return run_tables("yearly_price_analysis", R.yearly_price_analysis(prepared),
                      {}, output)


def run_dataset_summary(prepared: DataFrame, output: str) -> DataFrame:
    main, side = R.dataset_summary(prepared)
    return run_tables("dataset_summary", main, side, output)


def run_mall_analysis(prepared: DataFrame, output: str) -> DataFrame:
    main, side = R.mall_analysis(prepared)
    return run_tables("mall_analysis", main, side, output)


def run_landmark_analysis(prepared: DataFrame, output: str) -> DataFrame:
    main, side = R.landmark_analysis(prepared)
    return run_tables("landmark_analysis", main, side, output)


def run_polynomial_forecast(prepared: DataFrame, output: str) -> DataFrame:
    main, side = FC.polynomial_forecast_tables(prepared)
    return run_tables("polynomial_forecast", main, side, output)


def run_forecast_backtest(prepared: DataFrame, output: str) -> DataFrame:
    return run_tables("forecast_backtest", FC.forecast_backtest(M.yearly_features(prepared)), {}, output)


def run_model_comparison(prepared: DataFrame, output: str) -> DataFrame:
    main, side = FC.model_comparison_tables(prepared)
    return run_tables("model_comparison", main, side, output)


def refresh_reports(raw: DataFrame, output: str) -> DataFrame:
    """Prepare once, store, and rebuild every report table from the stored
    rows. Returns (table_name, row_count) for every table written.

    The reports run side by side: the model comparison consists of many short
    jobs that leave most of a cluster idle.
    """
    spark = raw.sparkSession
    prep = Preparation(raw)
    path = write_table(prep.prepared, os.path.join(output, "prepare_transactions"), ["year"])
    stored = spark.read.parquet(path).select(*prep.prepared.columns)

    reports = {"model_comparison": FC.model_comparison_tables, "polynomial_forecast": FC.polynomial_forecast_tables,
               "mall_analysis": R.mall_analysis, "landmark_analysis": R.landmark_analysis,
               "dataset_summary": R.dataset_summary}
    tables: dict[str, DataFrame] = {"label_mapping": prep.mapping, "cleaning_audit": cleaning_audit(prep),
                                    "yearly_price_analysis": R.yearly_price_analysis(stored)}
    with ThreadPoolExecutor(len(reports)) as pool:
        made = list(pool.map(lambda report: report(stored), reports.values()))
    # The forecast writes the same correlations.
    made[0][1].pop("correlation_matrix")
    for name, (main, side) in zip(reports, made):
        for name, df in {name: main, **side}.items():
            tables[name] = tables[name].unionByName(df) if name in tables else df
    paths = {"prepare_transactions": path, **_store(tables, output)}
    return spark.createDataFrame([(name, spark.read.parquet(p).count()) for name, p in paths.items()],
                                 "table_name string, row_count bigint")
