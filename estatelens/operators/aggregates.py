"""Aggregations over the prepared transaction table.

Prices are reported per square foot. Means, medians and deviations skip
null prices; reported doubles are rounded half to even at two decimals,
and ranks, changes and extremes read the rounded values. Ties in modes and
ranks go to the smallest name by code points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import per_sqft, round_half_even, safe_divide
from estatelens.operators.quantiles import approx_quantile, group_quantiles, quantile_name

UNKNOWN = "Unknown"
PRICE = "price_per_sqft"

# Location columns of the neighbourhood reports, by report kind.
LOCATION_COLUMNS = {"mall": "nearest_mall_en",
                    "landmark": "nearest_landmark_en"}


def with_price_per_sqft(df: DataFrame, source: str = "price_per_sqm") -> DataFrame:
    return df.withColumn(PRICE, per_sqft(source))


def known(df: DataFrame, col: str, sentinel: str = UNKNOWN) -> DataFrame:
    """Rows whose (cleaned) location is known: neither null nor sentinel."""
    return df.filter(F.col(col).isNotNull() & (F.col(col) != sentinel))


# --- yearly series -----------------------------------------------------------

def yearly_average_price(df: DataFrame, by: Sequence[str] = (),
                         with_counts: bool = False) -> DataFrame:
    """Rounded mean price per square foot for each year (of each segment)."""
    aggs = [round_half_even(F.avg(per_sqft("price_per_sqm")))
            .alias("avg_price_per_sqft")]
    if with_counts:
        aggs.insert(0, F.count(F.lit(1)).alias("deeds"))
    return df.groupBy(*by, "year").agg(*aggs)


def yearly_change(yearly: DataFrame, value: str = "avg_price_per_sqft",
                  by: Sequence[str] = ()) -> DataFrame:
    """Percent change from the previous present year, nulls carried
    forward from the nearest earlier value; null for the first year, a null
    side or a zero divisor. The window runs over one row per year."""
    w = Window.partitionBy(*by).orderBy("year") if by \
        else Window.orderBy("year")
    filled = F.last(value, ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    with_fill = yearly.withColumn("__filled", filled)
    prev = F.lag("__filled", 1).over(w)
    return with_fill.withColumn(
        "pct_change",
        F.lit(100.0) * (safe_divide(F.col("__filled"), prev) - F.lit(1.0))
    ).drop("__filled")


def peak_flags(yearly: DataFrame, value: str = "avg_price_per_sqft",
               by: Sequence[str] = ()) -> DataFrame:
    """``is_peak``: the single year with the highest value, earliest on a
    tie; all false when every value is null. The window runs over one row
    per year of each segment."""
    w = Window.partitionBy(*by).orderBy(F.col(value).desc_nulls_last(),
                                        F.col("year").asc())
    return yearly.withColumn(
        "is_peak", (F.row_number().over(w) == 1) & F.col(value).isNotNull())


def peak_year(yearly: DataFrame, value: str = "avg_price_per_sqft") -> DataFrame:
    """One row: the year with the highest non-null value, earliest on a tie;
    no row when all values are null."""
    best = F.max_by(F.struct("year", F.col(value)),
                    F.struct(F.col(value), -F.col("year")))
    return (yearly.filter(F.col(value).isNotNull()).agg(best.alias("b"))
            .filter(F.col("b").isNotNull())
            .select(F.col("b.year").alias("year"),
                    F.col(f"b.{value}").alias(value)))


# --- location profiles -------------------------------------------------------

def group_mode(df: DataFrame, by: str, col: str, alias: str) -> DataFrame:
    """Most frequent value of ``col`` per group, smallest value on a tie.
    Counts are aggregated per (group, value) first, so no group's values
    are gathered in one place."""
    counts = df.groupBy(by, col).agg(F.count(F.lit(1)).alias("__n"))
    return counts.groupBy(by).agg(
        F.min_by(F.col(col), F.struct(-F.col("__n"), F.col(col))).alias(alias))


def rank_by_price(profile: DataFrame, name: str,
                  value: str = "avg_price_per_sqft") -> DataFrame:
    """1-based ``price_rank``: rounded mean descending, nulls last, then
    name ascending. The window runs over one row per location."""
    w = Window.orderBy(F.col(value).desc_nulls_last(), F.col(name).asc())
    return profile.withColumn("price_rank", F.row_number().over(w).cast("int"))


def location_profile(df: DataFrame, by: str, mode_cols: Sequence[tuple[str, str]],
                     medians: DataFrame | None = None) -> DataFrame:
    """Per known location: count of priced rows, rounded mean, median and
    sample deviation of price per square foot, rounded mean worth, modal
    categories, and price rank. ``medians`` (``by``, ``median``) saves computing
    them again."""
    rows = with_price_per_sqft(known(df, by))
    stats = rows.groupBy(by).agg(
        F.count(PRICE).alias("number_of_properties"),
        round_half_even(F.avg(PRICE)).alias("avg_price_per_sqft"),
        round_half_even(F.stddev_samp(PRICE)).alias("std_price_per_sqft"),
        round_half_even(F.avg("actual_worth")).alias("avg_actual_worth"))
    if medians is None:
        medians = group_quantiles(rows, [by], [PRICE], [0.5]).withColumnRenamed(quantile_name(PRICE, 0.5), "median")
    stats = stats.join(medians.select(by, round_half_even("median").alias("median_price_per_sqft")), by, "left").select(
        by, "number_of_properties", "avg_price_per_sqft", "median_price_per_sqft",
        "std_price_per_sqft", "avg_actual_worth")
    for col, alias in mode_cols:
        stats = stats.join(group_mode(rows, by, col, alias), by, "left")
    return rank_by_price(stats, by)


# (column, name of its most common value) of each location report.
LANDMARK_MODES = (("property_type_en", "most_common_property_type"),)
MALL_MODES = (*LANDMARK_MODES, ("property_usage_en", "most_common_usage"))


def mall_profile(df: DataFrame) -> DataFrame:
    return location_profile(df, "nearest_mall_en", MALL_MODES)


def landmark_profile(df: DataFrame) -> DataFrame:
    return location_profile(df, "nearest_landmark_en", LANDMARK_MODES)


def location_overview(df: DataFrame, kinds: Sequence[str] = ("mall", "landmark")
                      ) -> DataFrame:
    """Per location kind: rows with a known location, distinct locations,
    unrounded mean and median price per square foot."""
    parts = []
    for kind in kinds:
        col = LOCATION_COLUMNS[kind]
        rows = with_price_per_sqft(known(df, col))
        median = group_quantiles(rows.withColumn("location_kind", F.lit(kind)), ["location_kind"],
                                 [PRICE], [0.5])
        parts.append(rows.agg(
            F.lit(kind).alias("location_kind"),
            F.count(F.lit(1)).alias("total_transactions"),
            F.count_distinct(col).alias("distinct_locations"),
            F.avg(PRICE).alias("avg_price_per_sqft")).join(median.select(
                "location_kind", F.col(quantile_name(PRICE, 0.5)).alias("median_price_per_sqft")),
                "location_kind", "left"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def location_extremes(profiles: dict[str, DataFrame]) -> DataFrame:
    """Per location kind: most and least expensive location by rounded
    mean (null means skipped) and the gap between them."""
    parts = []
    for kind, profile in profiles.items():
        name = LOCATION_COLUMNS[kind]
        priced = profile.filter(F.col("avg_price_per_sqft").isNotNull())
        parts.append(priced.agg(
            F.min_by(F.struct(F.col(name).alias("n"),
                              F.col("avg_price_per_sqft").alias("v")),
                     F.col("price_rank")).alias("hi"),
            F.max_by(F.struct(F.col(name).alias("n"),
                              F.col("avg_price_per_sqft").alias("v")),
                     F.col("price_rank")).alias("lo"))
            .filter(F.col("hi").isNotNull())
            .select(F.lit(kind).alias("location_kind"),
                    F.col("hi.n").alias("most_expensive"),
                    F.col("hi.v").alias("max_avg_price_per_sqft"),
                    F.col("lo.n").alias("least_expensive"),
                    F.col("lo.v").alias("min_avg_price_per_sqft"),
                    (F.col("hi.v") - F.col("lo.v")).alias("price_gap")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, col: str, count_name: str = "deeds") -> DataFrame:
    """Rows per value, with a 1-based rank by count descending, then value."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.orderBy(F.col(count_name).desc(), F.col(col).asc())
    return counts.withColumn("count_rank", F.row_number().over(w).cast("int"))


# (breakdown name, location kind, category column) of the breakdown report.
BREAKDOWNS = (("mall_type", "mall", "property_type_en"),
              ("mall_usage", "mall", "property_usage_en"),
              ("landmark_type", "landmark", "property_type_en"))


def location_breakdown(df: DataFrame, breakdowns=BREAKDOWNS) -> DataFrame:
    """Row counts by location and category for each breakdown, from a
    single scan: every row is expanded into its breakdown keys and counted
    in one aggregation."""
    keys = []
    for name, kind, category in breakdowns:
        loc = F.col(LOCATION_COLUMNS[kind])
        keys.append(F.when(loc.isNotNull() & (loc != UNKNOWN), F.struct(
            F.lit(name).alias("breakdown"), loc.alias("location"),
            F.col(category).alias("category"))))
    exploded = df.select(F.explode(F.filter(F.array(*keys),
                                            lambda k: k.isNotNull())).alias("k"))
    return exploded.groupBy("k.breakdown", "k.location", "k.category").agg(
        F.count(F.lit(1)).alias("deeds"))


def price_trend_pivot(df: DataFrame, by: str = "nearest_mall_en",
                      years: Sequence[int] = tuple(range(1990, 2025))) -> DataFrame:
    """Location x year table of rounded mean price per square foot, one
    column per listed year (null where a location has no priced row)."""
    rows = with_price_per_sqft(known(df, by))
    return rows.groupBy(by).pivot("year", list(years)).agg(
        round_half_even(F.avg(PRICE)))


def dataset_span(df: DataFrame, date_col: str = "instance_date") -> DataFrame:
    return df.agg(F.min(date_col).alias("first_date"),
                  F.max(date_col).alias("last_date"),
                  F.count(F.lit(1)).alias("deeds"))


DESCRIBE_STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def describe_numeric(df: DataFrame, cols: Sequence[str] = (
        "price_per_sqm", "procedure_area", "actual_worth")) -> DataFrame:
    """One row per statistic, one column per measure."""
    exprs = {
        "count": lambda c: F.count(c).cast("double"),
        "mean": lambda c: F.avg(c),
        "std": lambda c: F.stddev_samp(c),
        "min": lambda c: F.min(c).cast("double"),
        "max": lambda c: F.max(c).cast("double"),
    }
    quartiles = {"25%": 0.25, "50%": 0.5, "75%": 0.75}
    wide = df.agg(*[e(c).alias(f"{s}__{c}") for s, e in exprs.items() for c in cols])
    ranks = group_quantiles(df, [], cols, list(quartiles.values()))

    def long(row: DataFrame, names: dict) -> DataFrame:
        return row.select(F.explode(F.array(*[
            F.struct(F.lit(s).alias("statistic"), *[F.col(f"`{name(c)}`").alias(c) for c in cols])
            for s, name in names.items()])).alias("r")).select("r.*")
    return long(wide, {s: lambda c, s=s: f"{s}__{c}" for s in exprs}).unionByName(
        long(ranks, {s: lambda c, p=p: quantile_name(c, p) for s, p in quartiles.items()}))


# --- box plots ---------------------------------------------------------------

def _box_groups(df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """(group_kind, group_value, transaction_id, price_per_sqft) for every
    priced row and group it belongs to: its year, known mall, known
    landmark."""
    keys = []
    for kind in kinds:
        if kind == "year":
            keys.append(F.struct(F.lit("year").alias("group_kind"),
                                 F.col("year").cast("string").alias("group_value")))
        else:
            loc = F.col(LOCATION_COLUMNS[kind])
            keys.append(F.when(loc.isNotNull() & (loc != UNKNOWN), F.struct(
                F.lit(kind).alias("group_kind"), loc.alias("group_value"))))
    rows = with_price_per_sqft(df).filter(F.col(PRICE).isNotNull())
    return rows.select("transaction_id", PRICE, F.explode(
        F.filter(F.array(*keys), lambda k: k.isNotNull())).alias("g")) \
        .select("g.group_kind", "g.group_value", "transaction_id", PRICE)


def box_summary(df: DataFrame, kinds: Sequence[str] = ("year", "mall", "landmark"),
                whis: float = 1.5) -> DataFrame:
    """Quartiles and whiskers per group: a whisker is the farthest value
    within ``whis`` IQR of the box, and never lies inside the box."""
    rows = _box_groups(df, kinds)
    keys = ["group_kind", "group_value"]
    quart = group_quantiles(rows, keys, [PRICE], [0.25, 0.5, 0.75]).select(
        *keys, F.col(f"{PRICE}_n").alias("values"), F.col(quantile_name(PRICE, 0.25)).alias("q1"),
        F.col(quantile_name(PRICE, 0.5)).alias("median"), F.col(quantile_name(PRICE, 0.75)).alias("q3"))
    fences = quart.select(
        *keys, (F.col("q1") - whis * (F.col("q3") - F.col("q1"))).alias("__lo"),
        (F.col("q3") + whis * (F.col("q3") - F.col("q1"))).alias("__hi"))
    reach = rows.join(fences, keys).groupBy(*keys).agg(
        F.min(F.when(F.col(PRICE) >= F.col("__lo"), F.col(PRICE))).alias("__min_in"),
        F.max(F.when(F.col(PRICE) <= F.col("__hi"), F.col(PRICE))).alias("__max_in"))
    return quart.join(reach, keys).select(
        *keys, "values", "q1", "median", "q3",
        F.least("q1", "__min_in").alias("lower_whisker"),
        F.greatest("q3", "__max_in").alias("upper_whisker"))


def box_outliers(df: DataFrame, summary: DataFrame | None = None,
                 kinds: Sequence[str] = ("year", "mall", "landmark")) -> DataFrame:
    """Rows whose price lies beyond their group's whiskers, one row per row
    and group."""
    summary = summary if summary is not None else box_summary(df, kinds)
    rows = _box_groups(df, kinds)
    keys = ["group_kind", "group_value"]
    return rows.join(summary.select(*keys, "lower_whisker", "upper_whisker"), keys) \
        .filter((F.col(PRICE) < F.col("lower_whisker"))
                | (F.col(PRICE) > F.col("upper_whisker"))) \
        .select(*keys, "transaction_id", PRICE)


# --- sketched quantiles ------------------------------------------------------

def approximate_location_medians(df: DataFrame, accuracy: int = 10_000,
                                 kinds: Sequence[str] = ("mall", "landmark")
                                 ) -> DataFrame:
    """Per known mall and landmark: exact value count and a sketched median
    (a value of the group within ``1 / accuracy`` rank error). Memory per
    group is fixed, so a location holding most rows is no harder."""
    rows = _box_groups(df, kinds)
    return rows.groupBy(F.col("group_kind").alias("location_kind"),
                        F.col("group_value").alias("location")).agg(
        F.count(PRICE).alias("values"),
        approx_quantile(PRICE, 0.5, accuracy).alias("approx_median"))


def approximate_yearly_quartiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = with_price_per_sqft(df).filter(F.col(PRICE).isNotNull())
    return rows.groupBy("year").agg(
        F.count(PRICE).alias("values"),
        approx_quantile(PRICE, 0.25, accuracy).alias("approx_q1"),
        approx_quantile(PRICE, 0.5, accuracy).alias("approx_median"),
        approx_quantile(PRICE, 0.75, accuracy).alias("approx_q3"))
