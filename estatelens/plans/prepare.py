"""Preparation job: raw deed export -> prepared transaction table.

Steps, each seeing the previous step's values:

1. parse the deed date and keep deeds dated 1990-01-01..2024-12-31
   (re-sent copies stay); the parsed date replaces the text;
2. drop Arabic-script labels, id codes and optional detail columns;
3. calendar parts; numeric coercion; price per square metre (before
   imputation); exact medians per raw property type fill numeric gaps;
4. usage flags from the raw usage text; text cleaning; label codes;
5. row-sequence features per cleaned property type; district mean price.

The same stages also feed the cleaning audit and the quarantine of dropped
rows, so every count there describes exactly what the job did.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import in_analysis_window
from estatelens.operators import cleaning as C
from estatelens.operators.joins import stored
from estatelens.operators.sequence import DEFAULT_BLOCK_ROWS, sequence_features
from estatelens.sources.tables import REQUIRED_DEED_COLUMNS, require_columns

SEQUENCE_VALUES = ("actual_worth", "price_per_sqm")

# Order of rows within a property type's sequence after the deed date and
# transaction id: the remaining kept columns, so that the order is total
# and any engine can reproduce it (nulls first).
SEQUENCE_ORDER = ("transaction_id", "received_at", "actual_worth", "price_per_sqm",
                  "trans_group_en", "procedure_name_en", "property_sub_type_en",
                  "property_usage_en", "reg_type_en", "area_name_en",
                  "nearest_landmark_en", "nearest_metro_en", "nearest_mall_en",
                  "procedure_area", "meter_sale_price", "rent_value",
                  "meter_rent_price")


@dataclass
class Preparation:
    """Lazily built stages of the preparation of one raw export."""

    raw: DataFrame
    keep_id: bool = True
    block_rows: int = DEFAULT_BLOCK_ROWS

    def __post_init__(self):
        require_columns(self.raw, REQUIRED_DEED_COLUMNS)

    @cached_property
    def dated(self) -> DataFrame:
        """Every raw row with its parsed ``deed_date``."""
        return C.with_deed_date(self.raw)

    @cached_property
    def kept(self) -> DataFrame:
        """Rows dated inside the analysis window, export columns trimmed,
        the parsed date in ``instance_date``."""
        kept = C.keep_analysis_window(self.dated)
        kept = C.drop_export_columns(kept, keep_id=True)
        return kept.withColumn("instance_date", F.col("deed_date")) \
            .drop("deed_date")

    @cached_property
    def coerced(self) -> DataFrame:
        """Calendar parts, coerced numbers and the unimputed unit price."""
        df = C.calendar_features(self.kept, "instance_date")
        df = C.coerce_numeric(df)
        return C.unit_price(df)

    @cached_property
    def unfilled(self) -> DataFrame:
        """The kept rows with usage flags from raw usage and cleaned text, before
        gaps are filled, and the property type as delivered in ``__raw_type``.
        Medians, codes, sequences and district means all read them, so they are
        parsed once and stored."""
        raw_type = F.col("property_type_en").alias("__raw_type")
        return stored(C.clean_text(C.usage_flags(self.coerced.select("*", raw_type))), "cleaned-rows")

    @cached_property
    def medians(self) -> DataFrame:
        """Exact medians of the numeric columns per raw property type."""
        return stored(C.group_medians(self.unfilled, by="__raw_type"), "type-medians")

    @cached_property
    def cleaned(self) -> DataFrame:
        """The cleaned rows with their gaps filled."""
        return C.fill_from_medians(self.unfilled, self.medians, by="__raw_type").drop("__raw_type")

    @cached_property
    def report_rows(self) -> DataFrame:
        """The prepared rows without the code, sequence and district columns.

        Those columns add no rows and change no other column, and no report
        reads them, so report jobs start here and skip the sequence windows
        and lookup joins altogether."""
        return self.cleaned

    @cached_property
    def price_rows(self) -> DataFrame:
        """The report rows before gaps are filled. Unit prices never are, so
        reports that read no other number start here and need no medians."""
        return C.clean_text(C.usage_flags(self.coerced))

    def report_table(self, columns: Sequence[str], fill: Sequence[str]) -> DataFrame:
        """The report rows with only the given columns, stored once for jobs that
        read them often; of the numbers, gaps are filled in ``fill`` alone."""
        raw_type = F.col("property_type_en").alias("__raw_type")
        rows = stored(C.clean_text(C.usage_flags(self.coerced.select("*", raw_type)))
                      .select("__raw_type", *columns), "report-rows")
        medians = C.group_medians(rows, fill, "__raw_type")
        return C.fill_from_medians(rows, medians, fill, "__raw_type").select(*columns)

    @cached_property
    def mapping(self) -> DataFrame:
        """(column_name, label, code) for the categorical columns, built
        from the cleaned labels of the kept rows only."""
        return stored(C.label_mapping(self.unfilled), "label-mapping")

    @cached_property
    def encoded(self) -> DataFrame:
        return C.label_encode(self.cleaned, self.mapping)

    @cached_property
    def sequenced(self) -> DataFrame:
        """Cleaned rows with the row-sequence features."""
        return sequence_features(
            self.cleaned, group="property_type_en", date="instance_date",
            order=[c for c in SEQUENCE_ORDER if c in self.cleaned.columns],
            values=list(SEQUENCE_VALUES),
            block_rows=self.block_rows)

    @cached_property
    def district_means(self) -> DataFrame:
        """Mean unit price per cleaned district, over all kept rows."""
        return C.district_means(self.unfilled)

    @cached_property
    def prepared(self) -> DataFrame:
        seq_cols = [f"{v}_{s}" for v in SEQUENCE_VALUES
                    for s in ("rolling_mean_3m", "rolling_mean_6m", "yoy_change")]
        enc_cols = [f"{c}_encoded" for c in C.CATEGORICAL_COLUMNS
                    if c in self.cleaned.columns]
        df = C.label_encode(self.sequenced, self.mapping)
        df = C.attach_district_means(df, self.district_means)
        base = [c for c in self.cleaned.columns]
        df = df.select(*base, *enc_cols, *seq_cols, "avg_area_price",
                       "price_to_area_avg_ratio")
        return df if self.keep_id else df.drop("transaction_id")


def prepare_transactions(raw: DataFrame, keep_id: bool = True,
                         block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The prepared transaction table of a raw export."""
    return Preparation(raw, keep_id, block_rows).prepared


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows the preparation drops, with all their columns and a reason:
    ``invalid_date`` when the date does not parse, else ``out_of_range``."""
    dated = C.with_deed_date(raw)
    reason = F.when(F.col("deed_date").isNull(), F.lit("invalid_date")) \
        .otherwise(F.lit("out_of_range"))
    return (dated.filter(~F.coalesce(in_analysis_window("deed_date"),
                                     F.lit(False)))
            .withColumn("reason", reason).drop("deed_date"))


def cleaning_audit(prep: Preparation) -> DataFrame:
    """(metric, value) counts of what the preparation did."""
    raw_cols = prep.raw.columns
    removed = C.removed_columns(raw_cols, keep_id=False)
    d = F.col("deed_date")
    in_window = F.coalesce(in_analysis_window(d), F.lit(False))
    sizes = prep.dated.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(d.isNull()).alias("invalid_dates"),
        F.count_if(d.isNotNull() & ~in_window).alias("out_of_range_dates"),
        F.count_if(in_window).alias("rows_kept"))
    numeric = [c for c in C.NUMERIC_COLUMNS if c in raw_cols]
    filled = prep.unfilled.select(
        *[F.col(c).isNull().alias(f"__was_null_{c}") for c in numeric],
        "__raw_type", *numeric)
    filled = C.fill_from_medians(filled, prep.medians, numeric, "__raw_type").agg(
        *[F.count_if(F.col(f"__was_null_{c}") & F.col(c).isNotNull())
          .alias(f"filled_{c}") for c in numeric])
    labels = prep.mapping.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("labels"))
    label_rows = labels.select(
        F.concat(F.lit("labels_"), F.col("column_name")).alias("metric"),
        F.col("labels").cast("bigint").alias("value"))
    spark = prep.raw.sparkSession
    fixed = spark.createDataFrame(
        [("input_columns", len(raw_cols)), ("columns_removed", len(removed))],
        "metric string, value bigint")
    sized = sizes.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("bigint").alias("value"))
        for c in sizes.columns])).alias("m")).select("m.*")
    filled_rows = filled.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("bigint").alias("value"))
        for c in filled.columns])).alias("m")).select("m.*")
    return sized.unionByName(fixed).unionByName(filled_rows) \
        .unionByName(label_rows)
