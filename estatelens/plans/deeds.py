"""Jobs over the deed register: export de-duplication, amendment merging,
prices after amendments and per-project summaries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import in_analysis_window, parse_deed_date, per_sqft, \
    round_half_even, safe_divide, to_finite_double
from estatelens.operators import amendments as AM
from estatelens.operators import cleaning as C
from estatelens.operators.sequence import with_earlier_maximum
from estatelens.plans.deed_state import merge_into_state, read_deed_state, unknown_amendments
from estatelens.sources import write_table


def deduplicate_export(raw: DataFrame, output: str | None = None) -> DataFrame:
    """Distinct raw rows with their copy counts; with ``output`` the
    de-duplicated table (all raw columns plus ``copies``) is written."""
    distinct = AM.deduplicate_rows(raw)
    if output:
        distinct = raw.sparkSession.read.parquet(write_table(distinct, output))
    return distinct.select("transaction_id", "instance_date", "received_at", "copies")


def merge_amendments(deeds: DataFrame, amendments: DataFrame, store: str) -> DataFrame:
    """Merge deeds and amendments into the stored deed state and return it.
    Amendments of deeds that have not arrived are reported in the store's table
    ``unknown_amendments``."""
    spark = deeds.sparkSession
    merge_into_state(store, deeds, amendments)
    write_table(unknown_amendments(spark, store), os.path.join(store, "unknown_amendments"))
    return read_deed_state(spark, store)


def amended_yearly_prices(current: DataFrame) -> DataFrame:
    """Yearly deed count and rounded mean price per square foot over
    deeds that are not cancelled, from their current values."""
    live = current.filter(~F.col("is_cancelled"))
    dated = live.withColumn("__date", parse_deed_date("instance_date")) \
        .filter(in_analysis_window("__date"))
    types = {f.name: f.dataType for f in current.schema.fields}
    price = safe_divide(to_finite_double("actual_worth", types["actual_worth"]),
                        to_finite_double("procedure_area", types["procedure_area"]))
    return dated.groupBy(F.year("__date").alias("year")).agg(
        F.count_distinct("transaction_id").alias("deeds"),
        round_half_even(F.avg(per_sqft(price))).alias("avg_price_per_sqft"))


def project_price_summary(raw: DataFrame, projects: DataFrame) -> DataFrame:
    """Per listed project: deeds dated in the analysis window, priced
    deeds, mean price per square foot and first and last deed date. Deeds
    are reduced to one row per project before meeting the project list."""
    kept = C.keep_analysis_window(C.with_deed_date(raw))
    priced = C.unit_price(C.coerce_numeric(kept, ("procedure_area", "actual_worth")))
    per_project = priced.filter(F.col("project_number").isNotNull()) \
        .groupBy("project_number").agg(
            F.count(F.lit(1)).alias("deeds"),
            F.count("price_per_sqm").alias("priced_deeds"),
            F.avg(per_sqft("price_per_sqm")).alias("avg_price_per_sqft"),
            F.min("deed_date").alias("first_deed_date"),
            F.max("deed_date").alias("last_deed_date"))
    return projects.select("project_number", "project_name_en", "project_status") \
        .join(per_project, "project_number", "left").select(
            "project_number", "project_name_en", "project_status",
            F.coalesce("deeds", F.lit(0)).alias("deeds"),
            F.coalesce("priced_deeds", F.lit(0)).alias("priced_deeds"),
            "avg_price_per_sqft", "first_deed_date", "last_deed_date")


def late_row_report(raw: DataFrame) -> DataFrame:
    """Per year its deeds, those that arrived after a watermark without delay had
    passed the year, and the days of delay with which none of them is late.

    The watermark is the latest deed date among rows received before. Deeds of a
    year received at the same moment are counted together first, so one large
    batch is no burden."""
    kept = C.keep_analysis_window(C.with_deed_date(raw))
    moments = kept.groupBy("received_at", F.year("deed_date").alias("year")).agg(
        F.count("*").alias("deeds"), F.max("deed_date").alias("latest"))
    passed = with_earlier_maximum(moments, "received_at", "latest", "watermark")
    days = F.date_diff("watermark", F.make_date("year", F.lit(12), F.lit(31)))
    late = passed.withColumn("days", F.greatest(days, F.lit(0)))
    return late.groupBy("year").agg(
        F.sum("deeds").alias("deeds"), F.sum(F.when(F.col("days") > 0, F.col("deeds")).otherwise(0)).alias("late_rows"),
        F.max("days").alias("delay_days_needed"))
