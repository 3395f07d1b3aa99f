"""The stored current state of every deed, into which deeds and amendments merge.

Deeds are spread over buckets by a hash of their id, and a merge reads and
replaces only the buckets that its rows fall into. Besides the current state, a
store keeps each deed's starting row and its distinct amendments. Merging these
gives the same result in any order and however often rows come again, so a batch
can be repeated after a failure, and an amendment that comes before its deed
waits for it.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from estatelens.operators import amendments as AM
from estatelens.sources import write_partitions
from estatelens.sources.tables import AMENDMENT_SCHEMA

BUCKETS = 64

_CURRENT = ("transaction_id string, instance_date string, property_type_en string, procedure_area double, "
            "actual_worth double, is_cancelled boolean, revision_count int, last_amended_at timestamp, bucket int")


def _table(spark: SparkSession, store: str, name: str, like: DataFrame, buckets: list[int]) -> DataFrame:
    """These buckets of a table of the store; no rows before its first merge."""
    try:
        df = spark.read.schema(like.schema).parquet(os.path.join(store, name))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.limit(0)
    return df.where(F.col("bucket").isin(buckets)).select(like.columns)


def merge_into_state(store: str, deeds: DataFrame, amendments: DataFrame, buckets: int = BUCKETS) -> None:
    """Merge deeds and amendments, either of which may be empty, into a store.

    ``buckets`` must stay the same for the life of a store; choose it so that one
    bucket is a few hundred megabytes.
    """
    spark = deeds.sparkSession
    bucket = F.pmod(F.xxhash64(AM.KEY), F.lit(buckets)).cast("int")
    starts = deeds.select(AM.KEY, *AM.AMENDABLE, "received_at", bucket.alias("bucket"))
    notices = amendments.select(*AMENDMENT_SCHEMA.names, bucket.alias("bucket"))
    changed = [r.bucket for r in starts.select("bucket").union(notices.select("bucket")).distinct().collect()]
    if not changed:
        return
    held = {name: _table(spark, store, name, like, changed) for name, like in (("starts", starts), ("amendments", notices))}
    # Both keep what the store has and add what is new, so repeating them is harmless.
    merged = {"starts": AM.latest_deed_rows(held["starts"].unionByName(starts)).withColumn("bucket", bucket),
              "amendments": AM.distinct_amendments(held["amendments"].unionByName(notices))}
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda name: write_partitions(merged[name], os.path.join(store, name), ["bucket"]), merged))
    current = AM.current_state(_table(spark, store, "starts", starts, changed),
                               _table(spark, store, "amendments", notices, changed))
    write_partitions(current.withColumn("bucket", bucket), os.path.join(store, "current"), ["bucket"])


def read_deed_state(spark: SparkSession, store: str) -> DataFrame:
    """The current state of every deed."""
    return spark.read.schema(_CURRENT).parquet(os.path.join(store, "current")).drop("bucket")


def unknown_amendments(spark: SparkSession, store: str) -> DataFrame:
    """Amendments whose deed has not arrived."""
    bucket = StructField("bucket", IntegerType())
    starts = spark.read.schema(StructType([AMENDMENT_SCHEMA[AM.KEY], bucket])).parquet(os.path.join(store, "starts"))
    held = spark.read.schema(StructType([*AMENDMENT_SCHEMA, bucket])).parquet(os.path.join(store, "amendments"))
    return held.join(starts, ["bucket", AM.KEY], "left_anti").select(AMENDMENT_SCHEMA.names)
