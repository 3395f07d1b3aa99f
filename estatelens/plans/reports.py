"""Report jobs over the prepared table.

Each job returns its main table and a dict of side tables; ``write_report``
stores every table under one folder, replacing what a previous run wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import per_sqft
from estatelens.operators import aggregates as A
from estatelens.operators import cleaning as C
from estatelens.operators.joins import stored
from estatelens.operators.quantiles import group_quantiles, quantile_name


def yearly_price_analysis(prepared: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rounded mean price per square foot per year, percent change from the
    previous present year and the peak-year flag (per segment if ``by``)."""
    yearly = A.yearly_average_price(prepared, by)
    yearly = A.yearly_change(yearly, by=by)
    return A.peak_flags(yearly, by=by).select(
        *by, "year", "avg_price_per_sqft", "pct_change", "is_peak")


def dataset_summary(prepared: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Descriptive statistics, with span and category counts as side tables."""
    statistics = stored(A.describe_numeric(prepared))
    return statistics, {
        "dataset_span": A.dataset_span(prepared),
        "property_type_counts": A.value_counts(prepared, "property_type_en"),
        "trans_group_counts": A.value_counts(prepared, "trans_group_en"),
        "describe_numeric": statistics,
    }


# Columns that the location reports and the summary read.
LOCATION_REPORT_COLUMNS = ("transaction_id", "year", "price_per_sqm", "actual_worth", "property_type_en",
                           "property_usage_en", *A.LOCATION_COLUMNS.values())
SUMMARY_COLUMNS = ("instance_date", "price_per_sqm", "procedure_area", "actual_worth", "property_type_en",
                   "trans_group_en")


def _location_tables(prepared: DataFrame, kind: str, mode_cols: Sequence[tuple[str, str]]
                     ) -> tuple[DataFrame, dict[str, DataFrame]]:
    col = A.LOCATION_COLUMNS[kind]
    rows = A.known(prepared, col)
    box = stored(A.box_summary(rows, [kind]))
    # The middle of each box is the median that the profile reports.
    medians = box.select(F.col("group_value").alias(col), "median")
    profile = stored(A.location_profile(rows, col, mode_cols, medians))
    return profile, {
        "location_overview": A.location_overview(rows, [kind]),
        "location_extremes": A.location_extremes({kind: profile}),
        "location_breakdown": A.location_breakdown(rows, [b for b in A.BREAKDOWNS if b[1] == kind]),
        "price_box_summary": box,
        "price_box_outliers": A.box_outliers(rows, box, [kind]),
    }


def mall_analysis(prepared: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Mall profile with overview, extremes, breakdowns by type and usage,
    the mall-by-year price table and box-plot figures as side tables."""
    profile, tables = _location_tables(prepared, "mall", A.MALL_MODES)
    return profile, tables | {"mall_price_trend": A.price_trend_pivot(prepared)}


def landmark_analysis(prepared: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Landmark profile with overview, extremes, breakdown by type and
    box-plot figures as side tables."""
    return _location_tables(prepared, "landmark", A.LANDMARK_MODES)


def price_per_sqft_rows(prepared: DataFrame) -> DataFrame:
    return prepared.select("transaction_id", "year",
                           per_sqft("price_per_sqm").alias(A.PRICE))


def sort_chronologically(prepared: DataFrame, date_col: str = "instance_date",
                         id_col: str = "transaction_id") -> DataFrame:
    """1-based position of every row in (date, transaction id) order.

    Rows are dealt out by ranges of that order and numbered within their range;
    the sizes of the earlier ranges, one row each, give its first position.
    Identical re-sent rows take consecutive positions and can be in two ranges,
    so neither a busy day nor a deed sent many times fills one task.
    """
    parts = int(prepared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(prepared.select(id_col, date_col).withColumn("__copy", F.monotonically_increasing_id())
                    .repartitionByRange(parts, date_col, id_col, "__copy")
                    .withColumn("__part", F.spark_partition_id()), "ranged-deeds")
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("__part").count().select(
        "__part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy("__part").orderBy(date_col, id_col)
    # One row per range, as many as there are shuffle partitions.
    return ranged.withColumn("__rank", F.row_number().over(within)).join(F.broadcast(before), "__part").select(
        id_col, date_col, (F.col("__before") + F.col("__rank")).cast("bigint").alias("position"))


def district_yearly_volume(rows: DataFrame) -> DataFrame:
    """Deeds and their total registered worth per district and year. Deeds
    without a worth count but add nothing; ``rows`` must not have gaps filled."""
    return rows.groupBy("area_name_en", "year").agg(
        F.count("*").alias("deeds"), F.sum("actual_worth").alias("total_worth"))


def price_per_sqft_by_rooms(raw: DataFrame) -> DataFrame:
    """Yearly mean price per square foot of each room count. The preparation
    drops that column, so this starts from the export."""
    kept = C.keep_analysis_window(C.with_deed_date(raw))
    priced = C.unit_price(C.coerce_numeric(kept, ["actual_worth", "procedure_area"]))
    return C.clean_text(priced, ["rooms_en"]).groupBy("rooms_en", F.year("deed_date").alias("year")).agg(
        F.count("*").alias("deeds"), F.count("price_per_sqm").alias("priced_deeds"),
        F.avg(per_sqft("price_per_sqm")).alias("avg_price_per_sqft"))


def mix_adjusted_price_index(rows: DataFrame) -> DataFrame:
    """Yearly price index that compares each district and property type only with
    itself, so that a shift towards dearer ones is no price rise.

    The index starts at 100. Each year it moves by the mean change of the medians
    of all pairs sold both then and in the year before, as a geometric mean
    weighted by the deeds of the year before; without such pairs it stays."""
    pair = ["area_name_en", "property_type_en"]
    priced = rows.where("price_per_sqm > 0")
    medians = group_quantiles(priced, ["year", *pair], ["price_per_sqm"], [0.5]).select(
        "year", *pair, F.col("price_per_sqm_n").alias("deeds"), F.col(quantile_name("price_per_sqm", 0.5)).alias("price"))
    in_order = Window.orderBy("year")  # one row per year
    years = stored(medians.select("year").distinct().withColumn("last_year", F.lag("year").over(in_order)), "priced-years")
    before = medians.select(F.col("year").alias("last_year"), *pair, F.col("deeds").alias("weight"),
                            F.col("price").alias("last_price"))
    matched = medians.join(years, "year").join(before, ["last_year", *pair]).groupBy("year").agg(
        F.count("*").alias("matched_strata"),
        (F.sum(F.col("weight") * F.log(F.col("price") / F.col("last_price"))) / F.sum("weight")).alias("change"))
    return years.join(matched, "year", "left").select(
        "year", F.coalesce("matched_strata", F.lit(0)).alias("matched_strata"),
        (100 * F.exp(F.sum(F.coalesce("change", F.lit(0.0))).over(in_order))).alias("price_index"))
