"""Report aggregates on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estatelens.operators import aggregates as A
from estatelens.plans import reports as R

SQFT = 10.764


def prepared_rows(spark, rows):
    """rows: (transaction_id, year, mall, landmark, type, usage, price per
    sq ft or None, worth)."""
    data = [(tid, dt.date(y, 1, 1 + i % 28), y, mall, lm, ty, us,
             None if p is None else p * SQFT, w)
            for i, (tid, y, mall, lm, ty, us, p, w) in enumerate(rows)]
    return spark.createDataFrame(data, "transaction_id string, instance_date date, "
                                       "year int, nearest_mall_en string, "
                                       "nearest_landmark_en string, property_type_en string, "
                                       "property_usage_en string, price_per_sqm double, "
                                       "actual_worth double")


def test_profile_statistics_and_modes(spark):
    rows = [("t1", 2020, "M", "L", "b", "R", 1.0, 10.0),
            ("t2", 2020, "M", "L", "a", "R", 2.0, 20.0),
            ("t3", 2021, "M", "L", "c", "C", 3.0, 30.0),
            ("t4", 2021, "M", "L", "a", "C", 10.0, 40.0),
            ("t5", 2021, "M", "Unknown", "b", "C", None, 50.0),
            ("t6", 2021, "N", "Unknown", "b", "R", None, 60.0)]
    df = prepared_rows(spark, rows)
    prof = {r.nearest_mall_en: r for r in A.mall_profile(df).collect()}
    m = prof["M"]
    assert (m.number_of_properties, m.avg_price_per_sqft, m.median_price_per_sqft,
            m.std_price_per_sqft) == (4, 4.0, 2.5, 4.08)
    assert m.avg_actual_worth == 30.0
    assert m.most_common_property_type == "a"  # a, b tie at 2: smallest wins
    assert m.most_common_usage == "C"
    assert prof["N"].avg_price_per_sqft is None and prof["N"].price_rank == 2
    assert m.price_rank == 1
    ext = A.location_extremes({"mall": A.mall_profile(df)}).collect()
    assert [(e.most_expensive, e.least_expensive, e.price_gap) for e in ext] == [("M", "M", 0.0)]


def test_yearly_change_and_peak(spark):
    yearly = spark.createDataFrame([(2020, 100.0), (2021, 120.0), (2022, None),
                                    (2023, 120.0)], "year int, avg_price_per_sqft double")
    out = {r.year: r for r in A.peak_flags(A.yearly_change(yearly)).collect()}
    assert out[2020].pct_change is None
    assert out[2021].pct_change == pytest.approx(20.0)
    assert out[2022].pct_change == pytest.approx(0.0)  # null carried forward
    assert out[2023].pct_change == pytest.approx(0.0)
    assert [y for y in out if out[y].is_peak] == [2021]
    assert A.peak_year(yearly).collect()[0].year == 2021


def test_peak_year_all_null(spark):
    yearly = spark.createDataFrame([(2020, None)], "year int, avg_price_per_sqft double")
    assert A.peak_year(yearly).count() == 0


def test_box_summary_and_outliers(spark):
    rows = [(f"t{i}", 2020, "M", "Unknown", "a", "R", p, 1.0)
            for i, p in enumerate([1.0, 2.0, 3.0, 10.0])]
    df = prepared_rows(spark, rows)
    box = {(r.group_kind, r.group_value): r for r in A.box_summary(df).collect()}
    b = box[("year", "2020")]
    assert (b.q1, b.median, b.q3) == pytest.approx((1.75, 2.5, 4.75))
    assert (b.lower_whisker, b.upper_whisker) == pytest.approx((1.0, 4.75))
    assert ("landmark", "Unknown") not in box
    out = A.box_outliers(df).collect()
    assert sorted((r.group_kind, r.transaction_id) for r in out) == \
        [("mall", "t3"), ("year", "t3")]


def test_breakdown_adds_up_and_counts(spark):
    rows = [(f"t{i}", 2020, mall, lm, ty, us, 1.0, 1.0) for i, (mall, lm, ty, us) in
            enumerate([("M", "L", "a", "R"), ("M", "L", "b", "R"), ("M", "Unknown", "a", "C"),
                       ("Unknown", "L", "a", "R")])]
    df = prepared_rows(spark, rows)
    bd = A.location_breakdown(df).collect()
    total = {}
    for r in bd:
        total[(r.breakdown, r.location)] = total.get((r.breakdown, r.location), 0) + r.deeds
    assert total == {("mall_type", "M"): 3, ("mall_usage", "M"): 3, ("landmark_type", "L"): 3}
    counts = A.value_counts(df, "property_type_en").collect()
    assert [(r.property_type_en, r.deeds, r.count_rank) for r in
            sorted(counts, key=lambda r: r.count_rank)] == [("a", 3, 1), ("b", 1, 2)]


def test_sort_positions_are_dense(spark):
    rows = [(f"t{i % 3}", 2020, "M", "L", "a", "R", 1.0, 1.0) for i in range(7)]
    df = prepared_rows(spark, rows)
    pos = R.sort_chronologically(df).collect()
    assert sorted(r.position for r in pos) == list(range(1, 8))
    ordered = [r for r in sorted(pos, key=lambda r: r.position)]
    keys = [(r.instance_date, r.transaction_id) for r in ordered]
    assert keys == sorted(keys)


def test_pivot_has_every_year(spark):
    rows = [("t1", 2020, "M", "L", "a", "R", 1.005, 1.0)]
    out = A.price_trend_pivot(prepared_rows(spark, rows))
    assert out.columns == ["nearest_mall_en"] + [str(y) for y in range(1990, 2025)]
    row = out.first()
    assert row["2020"] == 1.0 and row["2019"] is None


def test_approximate_quartiles_are_group_values(spark):
    rows = [(f"t{i}", 2020, "M", "L", "a", "R", float(v), 1.0)
            for i, v in enumerate([5, 1, 9, 3, 7])]
    out = A.approximate_yearly_quartiles(prepared_rows(spark, rows)).first()
    assert out["values"] == 5
    assert (out.approx_q1, out.approx_median, out.approx_q3) == \
        pytest.approx((3.0, 5.0, 7.0), rel=1e-9)
    med = A.approximate_location_medians(prepared_rows(spark, rows)).collect()
    got = {r.location_kind: r.approx_median for r in med}
    assert sorted(got) == ["landmark", "mall"]
    assert [got["landmark"], got["mall"]] == pytest.approx([5.0, 5.0])
