"""Report tables on small hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from estatelens.plans import reports as R


def test_one_busy_day_is_numbered_in_many_tasks(spark):
    day = dt.date(2020, 5, 1)
    ids = [f"{i:04d}" for i in range(500)] + ["0007"] * 300
    rows = spark.createDataFrame([(i, day) for i in ids] + [("9", dt.date(1999, 1, 1))],
                                 "transaction_id string, instance_date date")
    out = R.sort_chronologically(rows.repartition(3))
    got = [(r.instance_date, r.transaction_id) for r in out.orderBy("position").collect()]
    assert got == [(dt.date(1999, 1, 1), "9")] + [(day, i) for i in sorted(ids)]
    assert [r.position for r in out.select("position").orderBy("position").collect()] == list(range(1, 802))


def test_district_volume_counts_deeds_without_worth(spark):
    rows = spark.createDataFrame([("A", 2020, 5.0), ("A", 2020, None), ("B", 2020, None), ("A", 2021, 1.0)],
                                 "area_name_en string, year int, actual_worth double")
    got = {tuple(r) for r in R.district_yearly_volume(rows).collect()}
    assert got == {("A", 2020, 2, 5.0), ("B", 2020, 1, None), ("A", 2021, 1, 1.0)}


def test_prices_by_rooms(spark):
    rows = spark.createDataFrame(
        [("01-02-2020", " 2 B/R ", 1076.4, 1.0), ("03-02-2020", "2 B/R", 3229.2, 1.0), ("03-02-2020", "2 B/R", 5.0, 0.0),
         ("03-02-2020", "", None, 1.0), ("03-02-1980", "Studio", 10.0, 1.0), ("no date", "Studio", 10.0, 1.0)],
        "instance_date string, rooms_en string, actual_worth double, procedure_area double")
    got = sorted((r.rooms_en, r.year, r.deeds, r.priced_deeds, r.avg_price_per_sqft and round(r.avg_price_per_sqft, 6))
                 for r in R.price_per_sqft_by_rooms(rows).collect())
    assert got == [("2 B/R", 2020, 3, 2, 200.0), ("Unknown", 2020, 1, 0, None)]
