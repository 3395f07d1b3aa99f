"""Reports read the cleaned rows instead of the full prepared table; both
must hold exactly the same rows, including repeated and odd ones."""

import os

import pytest

from estatelens.plans.prepare import Preparation
from estatelens.sources import read_deeds

from .conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_rows_are_the_prepared_rows(spark, scale):
    prep = Preparation(read_deeds(spark, os.path.join(data_dir(scale), "deeds.parquet")))
    rows = prep.report_rows
    prepared = prep.prepared
    assert set(rows.columns) <= set(prepared.columns)
    shared = rows.columns
    assert rows.count() == prepared.count()
    assert rows.exceptAll(prepared.select(*shared)).count() == 0
    assert prepared.select(*shared).exceptAll(rows).count() == 0


def test_the_export_is_parsed_once(spark):
    raw = read_deeds(spark, os.path.join(data_dir("sf0.001"), "deeds.parquet"))
    assert not set(raw.inputFiles()) & set(Preparation(raw).prepared.inputFiles())
