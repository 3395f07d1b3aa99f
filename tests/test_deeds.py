"""Amendment merging, de-duplication, project summaries and the streaming
jobs, on small made-up deeds (names, ids and amounts are invented)."""

import datetime as dt
import os

import pytest
from pyspark.sql import Row

from estatelens.operators import amendments as AM
from estatelens.plans import deeds as D
from estatelens.plans.deed_state import merge_into_state, read_deed_state, unknown_amendments
from estatelens.sources.tables import AMENDMENT_SCHEMA, DEED_SCHEMA
from estatelens.streaming import jobs as S

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)


def deed(tid, date="05-03-2020", worth=1000.0, area=10.0, received=0, **extra):
    values = {f.name: None for f in DEED_SCHEMA.fields}
    values.update(transaction_id=tid, procedure_id=1, trans_group_id=1,
                  instance_date=date, actual_worth=worth, procedure_area=area,
                  property_type_en="Unit", area_name_en=" Ormar ",
                  received_at=T0 + dt.timedelta(hours=received), **extra)
    return tuple(values[f.name] for f in DEED_SCHEMA.fields)


def amendment(aid, tid, kind, at, revision=1, worth=None, area=None, ptype=None, date=None):
    return (aid, tid, revision, T0 + dt.timedelta(days=at), kind, worth, area, ptype,
            date, None)


DEEDS = [deed("d1"), deed("d1"),  # a re-sent copy
         deed("d2", worth=500.0, received=1), deed("d2", worth=700.0, received=5),
         deed("d3", date="31-02-2020"), deed("d4", date="01-06-2021", area=0.0)]
AMENDMENTS = [
    amendment(1, "d1", "correction", 3, worth=2000.0),
    amendment(2, "d1", "correction", 2, worth=1500.0, area=20.0),   # earlier: applied first
    amendment(2, "d1", "correction", 2, worth=1500.0, area=20.0),   # redelivered
    amendment(3, "d2", "cancellation", 1),
    amendment(4, "d2", "reinstatement", 1, revision=2),
    amendment(5, "d4", "cancellation", 4),
    amendment(6, "nope", "correction", 1, worth=1.0),               # unknown deed
]


@pytest.fixture()
def tables(spark):
    return (spark.createDataFrame(DEEDS, DEED_SCHEMA),
            spark.createDataFrame(AMENDMENTS, AMENDMENT_SCHEMA))


def test_apply_amendments(tables):
    deeds, amendments = tables
    current, unknown = AM.apply_amendments(deeds, amendments)
    got = {r.transaction_id: r for r in current.collect()}
    assert sorted(got) == ["d1", "d2", "d3", "d4"]
    assert (got["d1"].actual_worth, got["d1"].procedure_area) == (2000.0, 20.0)
    assert got["d1"].revision_count == 2 and not got["d1"].is_cancelled
    assert got["d2"].actual_worth == 700.0          # the row received last
    assert not got["d2"].is_cancelled                # reinstated after cancelling
    assert got["d4"].is_cancelled
    assert got["d3"].revision_count == 0 and got["d3"].last_amended_at is None
    assert [r.amendment_id for r in unknown.collect()] == [6]


def test_merge_rewrites_only_touched_buckets(spark, tmp_path, tables):
    deeds, amendments = tables
    store = str(tmp_path)
    want = {tuple(r) for r in AM.apply_amendments(deeds, amendments)[0].collect()}

    def files():
        return {d: sorted(os.listdir(f"{store}/current/{d}")) for d in os.listdir(f"{store}/current") if "=" in d}

    merge_into_state(store, deeds.limit(0), amendments.where("amendment_id < 3"))  # before their deeds
    assert unknown_amendments(spark, store).count() == 2
    merge_into_state(store, deeds, amendments.limit(0))
    merge_into_state(store, deeds, amendments)
    assert {tuple(r) for r in read_deed_state(spark, store).collect()} == want
    assert [r.amendment_id for r in unknown_amendments(spark, store).collect()] == [6]

    before = files()
    merge_into_state(store, deeds.limit(0), amendments.where("transaction_id = 'd2'"))  # delivered again
    assert {tuple(r) for r in read_deed_state(spark, store).collect()} == want
    assert len([d for d, f in files().items() if f != before[d]]) == 1
    merge_into_state(store, deeds.limit(0), amendments.limit(0))
    assert {tuple(r) for r in read_deed_state(spark, store).collect()} == want


def test_amended_yearly_prices(tables):
    deeds, amendments = tables
    current, _ = AM.apply_amendments(deeds, amendments)
    rows = {r.year: r for r in D.amended_yearly_prices(current).collect()}
    assert sorted(rows) == [2020]                    # d3 invalid date, d4 cancelled
    assert rows[2020].deeds == 2
    assert rows[2020].avg_price_per_sqft == round((100.0 + 70.0) / 2 / 10.764, 2)


def test_deduplicate_rows(tables):
    deeds, _ = tables
    out = D.deduplicate_export(deeds).collect()
    assert len(out) == 5
    assert {r.transaction_id: r.copies for r in out if r.transaction_id == "d1"} == {"d1": 2}


def test_deduplicated_table_is_computed_once(spark, tmp_path):
    rows = [(1, None), (1, None), (1, ""), (2, "a"), (None, "a"), (None, "a"), (None, "a")]
    deeds = spark.createDataFrame([(str(a), b, dt.datetime(2020, 1, 1), a) for a, b in rows],
                                  "transaction_id string, instance_date string, received_at timestamp, other int")
    out = D.deduplicate_export(deeds, str(tmp_path / "out"))
    assert out.inputFiles() and all(str(tmp_path / "out") in f for f in out.inputFiles())
    assert sorted((r.transaction_id, str(r.instance_date), r.copies) for r in out.collect()) == [
        ("1", "", 1), ("1", "None", 2), ("2", "a", 1), ("None", "a", 3)]


def test_project_summary(spark):
    deeds = spark.createDataFrame([deed("p1", project_number=7),
                                   deed("p2", project_number=7, area=None),
                                   deed("p3", project_number=9),
                                   deed("p4", project_number=7, date="01-01-1980")],
                                  DEED_SCHEMA)
    projects = spark.createDataFrame([(7, "Made-up Gardens", "ACTIVE"),
                                      (8, "Empty Towers", "PENDING")],
                                     "project_number bigint, project_name_en string, "
                                     "project_status string")
    out = {r.project_number: r for r in D.project_price_summary(deeds, projects).collect()}
    assert sorted(out) == [7, 8]
    assert (out[7].deeds, out[7].priced_deeds) == (2, 1)
    assert out[7].avg_price_per_sqft == pytest.approx(100.0 / 10.764)
    assert (out[8].deeds, out[8].avg_price_per_sqft, out[8].first_deed_date) == (0, None, None)


def write_file(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(folder, name))


def test_incremental_load_survives_restarts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    first, second = DEEDS[:3], DEEDS[3:]
    write_file(spark, first, DEED_SCHEMA, str(tmp_path), "f1")
    os.rename(str(tmp_path / "f1"), os.path.join(landing, "batch1"))
    # the source reads the landing folder recursively through sub-folders
    S.load_deeds_incremental(spark, os.path.join(landing, "*"), table, ckpt)
    assert spark.read.parquet(table).count() == 3
    S.load_deeds_incremental(spark, os.path.join(landing, "*"), table, ckpt)
    assert spark.read.parquet(table).count() == 3   # restart: nothing doubled
    write_file(spark, second, DEED_SCHEMA, str(tmp_path), "f2")
    os.rename(str(tmp_path / "f2"), os.path.join(landing, "batch2"))
    S.load_deeds_incremental(spark, os.path.join(landing, "*"), table, ckpt)
    out = spark.read.parquet(table)
    assert out.count() == len(DEEDS)
    assert sorted(r.transaction_id for r in out.collect()) == \
        sorted(d[0] for d in DEEDS)
    assert "deed_date" in out.columns


def test_streamed_amendments_equal_batch(spark, tmp_path, tables):
    deeds, amendments = tables
    d_land, a_land = str(tmp_path / "deeds"), str(tmp_path / "amend")
    table, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    os.makedirs(d_land)
    os.makedirs(a_land)
    steps = [("a", AMENDMENTS[:2]), ("d", DEEDS[:2]), ("a", AMENDMENTS[2:5]),
             ("d", DEEDS[2:]), ("a", AMENDMENTS[5:])]
    for i, (kind, rows) in enumerate(steps):
        land, schema = (a_land, AMENDMENT_SCHEMA) if kind == "a" else (d_land, DEED_SCHEMA)
        write_file(spark, rows, schema, str(tmp_path), f"s{i}")
        os.rename(str(tmp_path / f"s{i}"), os.path.join(land, f"s{i}"))
        S.stream_apply_amendments(spark, os.path.join(d_land, "*"),
                                  os.path.join(a_land, "*"), table, ckpt)
    streamed = {tuple(r) for r in read_deed_state(spark, table).collect()}
    batch = {tuple(r) for r in AM.apply_amendments(deeds, amendments)[0].collect()}
    assert streamed == batch


def test_streamed_yearly_prices(spark, tmp_path, tables):
    deeds, _ = tables
    land = str(tmp_path / "land")
    os.makedirs(land)
    table, ckpt = str(tmp_path / "yearly"), str(tmp_path / "ckpt")
    for i, rows in enumerate((DEEDS[:2], DEEDS[2:])):
        write_file(spark, rows, DEED_SCHEMA, str(tmp_path), f"y{i}")
        os.rename(str(tmp_path / f"y{i}"), os.path.join(land, f"y{i}"))
        S.stream_yearly_prices(spark, os.path.join(land, "*"), table, ckpt)
    out = {r.year: r for r in spark.read.parquet(table).collect()}
    assert sorted(out) == [2020, 2021]
    assert out[2020].deeds == 4
    assert out[2020].avg_price_per_sqft == round((100 + 100 + 50 + 70) / 4 / 10.764, 2)
    assert out[2021].deeds == 1 and out[2021].avg_price_per_sqft is None
