"""Small derived tables that several steps of a job read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from estatelens.session import fresh_dir


def stored(df: DataFrame, name: str = "derived") -> DataFrame:
    """Write a derived table to a new folder of this run and read it back.

    It is computed once, survives the loss of an executor, and can't be
    mistaken for that of an earlier run over other data. Joins with it are
    planned by its size in bytes: Spark broadcasts it below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
