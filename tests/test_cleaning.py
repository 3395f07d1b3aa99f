"""Cleaning operators on small hand-made tables."""

from pyspark.sql import functions as F

from estatelens.operators import cleaning as C


def test_calendar_features(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 12, 29),)],
                               "d date")
    rows = C.calendar_features(df, "d").collect()
    assert [(r.year, r.month, r.quarter, r.day_of_week) for r in rows] == \
        [(2024, 1, 1, 0), (2024, 12, 4, 6)]


def test_impute_group_median(spark):
    rows = [("A", 10.0), ("A", None), ("A", 30.0), ("A", 100.0),
            ("B", 1.0), ("B", 2.0), ("B", None), ("C", None),
            (None, 7.0), (None, None), (" A", None)]
    df = spark.createDataFrame(rows, "property_type_en string, procedure_area double")
    df = df.withColumn("i", F.monotonically_increasing_id())
    out = {r.i: r.procedure_area for r in
           C.impute_group_median(df, ["procedure_area"]).collect()}
    filled = [out[i] for i in sorted(out)]
    assert filled == [10.0, 30.0, 30.0, 100.0, 1.0, 2.0, 1.5, None, 7.0, None, None]


def test_label_mapping_and_encode(spark):
    df = spark.createDataFrame([("Villa",), ("Unit",), ("Unknown",), ("Land",),
                                ("Unit",), ("unit",)], "property_type_en string")
    mapping = C.label_mapping(df, ["property_type_en"])
    codes = {r.label: r.code for r in mapping.collect()}
    assert codes == {"Land": 0, "Unit": 1, "Unknown": 2, "Villa": 3, "unit": 4}
    enc = C.label_encode(df, mapping, ["property_type_en"])
    assert sorted(r.property_type_en_encoded for r in enc.collect()) == [0, 1, 1, 2, 3, 4]


def test_unit_price_before_imputation(spark):
    df = spark.createDataFrame([(1000.0, 10.0), (1000.0, 0.0), (1000.0, None)],
                               "actual_worth double, procedure_area double")
    assert [r.price_per_sqm for r in C.unit_price(df).collect()] == [100.0, None, None]


def test_area_price_features(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", 30.0), ("a", None), ("b", None),
                                ("z", 0.0)], "area_name_en string, price_per_sqm double")
    rows = sorted(C.area_price_features(df).collect(),
                  key=lambda r: (r.area_name_en, r.price_per_sqm is None, r.price_per_sqm or 0))
    assert [(r.avg_area_price, r.price_to_area_avg_ratio) for r in rows] == [
        (20.0, 0.5), (20.0, 1.5), (20.0, None), (None, None), (0.0, None)]


def test_removed_columns_keeps_id():
    cols = ["transaction_id", "procedure_id", "trans_group_id", "area_name_ar",
            "rooms_en", "instance_date"]
    assert C.removed_columns(cols) == ["procedure_id", "trans_group_id",
                                       "area_name_ar", "rooms_en"]
