"""Cleaning operators for the raw deed export.

Each operator is one step of the preparation job and can be used alone.
Steps that need a statistic of the whole table (type medians, label codes,
district means) compute it with one aggregation and join it back; the joined
side has one row per group, and adaptive execution broadcasts it once its
run-time size is known to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import (
    clean_label,
    contains_flag,
    in_analysis_window,
    parse_deed_date,
    safe_divide,
    to_finite_double,
)
from estatelens.operators.joins import stored
from estatelens.operators.quantiles import group_quantiles, quantile_name

NUMERIC_COLUMNS = ("procedure_area", "actual_worth", "meter_sale_price",
                   "rent_value", "meter_rent_price")

TEXT_COLUMNS = ("property_type_en", "property_usage_en", "reg_type_en",
                "area_name_en", "trans_group_en", "procedure_name_en",
                "nearest_landmark_en", "nearest_metro_en", "nearest_mall_en")

CATEGORICAL_COLUMNS = ("property_type_en", "reg_type_en", "area_name_en",
                       "trans_group_en", "procedure_name_en")

ID_COLUMNS = ("procedure_id", "trans_group_id")

DETAIL_COLUMNS = ("building_name_en", "project_number", "project_name_en",
                  "master_project_en", "rooms_en", "has_parking")

UNKNOWN = "Unknown"


def removed_columns(columns: Sequence[str], keep_id: bool = True) -> list[str]:
    """Columns the preparation removes: Arabic-script labels, id codes and
    optional detail columns, in input order."""
    drop = set(ID_COLUMNS) | set(DETAIL_COLUMNS)
    if not keep_id:
        drop.add("transaction_id")
    return [c for c in columns if c.endswith("_ar") or c in drop]


def drop_export_columns(df: DataFrame, keep_id: bool = True) -> DataFrame:
    return df.drop(*removed_columns(df.columns, keep_id))


def with_deed_date(df: DataFrame, source: str = "instance_date",
                   target: str = "deed_date") -> DataFrame:
    """Add the parsed deed date next to the raw text."""
    return df.withColumn(target, parse_deed_date(source))


def keep_analysis_window(df: DataFrame, date_col: str = "deed_date") -> DataFrame:
    """Rows whose parsed date lies in the analysis window (nulls drop)."""
    return df.filter(in_analysis_window(date_col))


def calendar_features(df: DataFrame, date_col: str = "instance_date") -> DataFrame:
    """Year, month, quarter and day of week with Monday = 0."""
    d = F.col(date_col)
    return df.select("*", F.year(d).alias("year"), F.month(d).alias("month"),
                     F.quarter(d).alias("quarter"),
                     F.weekday(d).alias("day_of_week"))


def coerce_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Readable finite numbers become doubles; anything else becomes null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in columns if c in types]
    return df.withColumns({c: to_finite_double(c, types[c]) for c in present})


def unit_price(df: DataFrame, worth: str = "actual_worth",
               area: str = "procedure_area",
               target: str = "price_per_sqm") -> DataFrame:
    """Worth divided by area; null for a missing side or a zero area."""
    return df.withColumn(target, safe_divide(worth, area))


def group_medians(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS,
                  by: str = "property_type_en") -> DataFrame:
    """(``by``, ``__median_<c>``...): exact median of each column per
    non-null group key."""
    present = [c for c in columns if c in df.columns]
    medians = group_quantiles(df.select(by, *present)
                              .filter(F.col(by).isNotNull()), [by], present, [0.5])
    return medians.select(
        F.col(by).alias("__group"),
        *[F.col(quantile_name(c, 0.5)).alias(f"__median_{c}") for c in present])


def fill_from_medians(df: DataFrame, medians: DataFrame,
                      columns: Sequence[str] = NUMERIC_COLUMNS,
                      by: str = "property_type_en") -> DataFrame:
    """Fill nulls from a ``group_medians`` table (broadcast when its
    measured size allows); other columns keep their place."""
    present = [c for c in columns if c in df.columns]
    joined = df.join(stored(medians), F.col(by) == F.col("__group"),
                     "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"__median_{c}")).alias(c)
          if c in present else F.col(c) for c in df.columns])


def impute_group_median(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS,
                        by: str = "property_type_en") -> DataFrame:
    """Fill nulls with the exact median of the same group.

    The group key is used as it is (padded or differently cased labels are
    separate groups); rows with a null key and groups without any value keep
    their nulls.
    """
    return fill_from_medians(df, group_medians(df, columns, by), columns, by)


def usage_flags(df: DataFrame, usage: str = "property_usage_en") -> DataFrame:
    """0/1 flags for usage text containing Residential or Commercial."""
    return df.withColumns({
        "is_residential": contains_flag(usage, "Residential"),
        "is_commercial": contains_flag(usage, "Commercial"),
    })


def clean_text(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS,
               fill: str = UNKNOWN) -> DataFrame:
    """Strip surrounding white space; null or blank becomes ``fill``.
    Only the listed columns that exist are touched."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: clean_label(c, fill) for c in present})


def label_mapping(df: DataFrame,
                  columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """(column_name, label, code): each column's distinct labels numbered
    from 0 in code-point order.

    The labels are unpivoted and de-duplicated with one aggregation, so the
    shuffle carries distinct labels only; the numbering window then runs
    over one column's distinct labels, never over transaction rows.
    """
    present = [c for c in columns if c in df.columns]
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label"))
        for c in present])).alias("e")).select("e.*")
    distinct = stacked.filter(F.col("label").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("label")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def label_encode(df: DataFrame, mapping: DataFrame,
                 columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Attach ``<column>_encoded`` from a label mapping.

    The mapping is materialised once and broadcast when its measured size
    allows; each column then looks its code up with a map-side join.
    """
    small = stored(mapping.select("column_name", "label", "code"))
    out = df
    for c in [c for c in columns if c in df.columns]:
        codes = (small.filter(F.col("column_name") == c)
                 .select(F.col("label").alias(f"__label_{c}"),
                         F.col("code").alias(f"{c}_encoded")))
        out = (out.join(codes, F.col(c) == F.col(f"__label_{c}"), "left")
               .drop(f"__label_{c}"))
    return out


def district_means(df: DataFrame, area: str = "area_name_en",
                   price: str = "price_per_sqm") -> DataFrame:
    """(``__area``, ``avg_area_price``): mean unit price per district."""
    return df.groupBy(F.col(area).alias("__area")) \
        .agg(F.avg(price).alias("avg_area_price"))


def attach_district_means(df: DataFrame, means: DataFrame,
                          area: str = "area_name_en",
                          price: str = "price_per_sqm") -> DataFrame:
    joined = df.join(stored(means),
                     F.col(area).eqNullSafe(F.col("__area")), "left") \
        .drop("__area")
    return joined.withColumn("price_to_area_avg_ratio",
                             safe_divide(price, "avg_area_price"))


def area_price_features(df: DataFrame, area: str = "area_name_en",
                        price: str = "price_per_sqm") -> DataFrame:
    """District mean unit price (row itself included) and each row's ratio
    to it."""
    return attach_district_means(df, district_means(df, area, price), area, price)
