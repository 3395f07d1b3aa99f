"""Typed access to the land-registry export.

Every reader binds columns by name and applies an explicit schema, so a
re-ordered or widened export still loads, and a missing required column
fails before any work is scheduled.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw deed export, in export column order.
DEED_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("procedure_id", T.IntegerType()),
    T.StructField("trans_group_id", T.IntegerType()),
    T.StructField("trans_group_en", T.StringType()),
    T.StructField("trans_group_ar", T.StringType()),
    T.StructField("procedure_name_en", T.StringType()),
    T.StructField("instance_date", T.StringType()),
    T.StructField("property_type_en", T.StringType()),
    T.StructField("property_type_ar", T.StringType()),
    T.StructField("property_sub_type_en", T.StringType()),
    T.StructField("property_usage_en", T.StringType()),
    T.StructField("reg_type_en", T.StringType()),
    T.StructField("area_name_en", T.StringType()),
    T.StructField("area_name_ar", T.StringType()),
    T.StructField("building_name_en", T.StringType()),
    T.StructField("project_number", T.LongType()),
    T.StructField("project_name_en", T.StringType()),
    T.StructField("master_project_en", T.StringType()),
    T.StructField("nearest_landmark_en", T.StringType()),
    T.StructField("nearest_metro_en", T.StringType()),
    T.StructField("nearest_mall_en", T.StringType()),
    T.StructField("rooms_en", T.StringType()),
    T.StructField("has_parking", T.IntegerType()),
    T.StructField("procedure_area", T.DoubleType()),
    T.StructField("actual_worth", T.DoubleType()),
    T.StructField("meter_sale_price", T.StringType()),
    T.StructField("rent_value", T.StringType()),
    T.StructField("meter_rent_price", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

AMENDMENT_SCHEMA = T.StructType([
    T.StructField("amendment_id", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("amended_at", T.TimestampType()),
    T.StructField("change_kind", T.StringType()),
    T.StructField("actual_worth", T.DoubleType()),
    T.StructField("procedure_area", T.DoubleType()),
    T.StructField("property_type_en", T.StringType()),
    T.StructField("instance_date", T.StringType()),
    T.StructField("note", T.StringType()),
])

PROJECT_SCHEMA = T.StructType([
    T.StructField("project_number", T.LongType()),
    T.StructField("project_name_en", T.StringType()),
    T.StructField("master_project_en", T.StringType()),
    T.StructField("area_name_en", T.StringType()),
    T.StructField("developer_name_en", T.StringType()),
    T.StructField("project_status", T.StringType()),
    T.StructField("project_start_date", T.DateType()),
    T.StructField("project_end_date", T.DateType()),
    T.StructField("no_of_units", T.IntegerType()),
    T.StructField("percent_completed", T.DoubleType()),
])

# Columns the preparation job cannot run without.
REQUIRED_DEED_COLUMNS = (
    "transaction_id", "procedure_id", "trans_group_id", "instance_date", "procedure_area", "actual_worth",
    "meter_sale_price", "rent_value", "meter_rent_price", "property_type_en",
    "property_usage_en", "area_name_en",
)

def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fail fast, naming every required column the input lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")
    return df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the schema's columns by name; keep any other column as it is. Text
    that doesn't fit its type becomes null."""
    wanted = {f.name: f.dataType for f in schema.fields}
    return df.select([
        F.col(c).try_cast(wanted[c]).alias(c) if c in wanted else F.col(c)
        for c in df.columns
    ])


def read_table(spark: SparkSession, path: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; with a schema, bind and cast its columns by name."""
    df = spark.read.parquet(path)
    return conform(df, schema) if schema is not None else df


def read_deeds(spark: SparkSession, path: str) -> DataFrame:
    """The raw deed export (Parquet) with its typed, by-name schema."""
    return require_columns(read_table(spark, path, DEED_SCHEMA),
                           REQUIRED_DEED_COLUMNS)


def read_amendments(spark: SparkSession, path: str) -> DataFrame:
    return require_columns(read_table(spark, path, AMENDMENT_SCHEMA),
                           [f.name for f in AMENDMENT_SCHEMA.fields[:5]])


def read_projects(spark: SparkSession, path: str) -> DataFrame:
    return require_columns(read_table(spark, path, PROJECT_SCHEMA),
                           ["project_number", "project_name_en",
                            "project_status"])


def _by_partition(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of one partition side by side, in tasks of similar size, so that each
    writes few files of a useful size however large a partition is."""
    return df.hint("rebalance", *columns) if columns else df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Overwrite one result table; a rerun replaces it instead of appending."""
    _by_partition(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by).parquet(path)
    return path


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Replace only the partitions that ``df`` has rows for."""
    _by_partition(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by).parquet(path)
    return path


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each named report table to ``folder/<name>``."""
    return {name: write_table(df, os.path.join(folder, name))
            for name, df in tables.items()}
