"""Streaming loaders and incrementally maintained aggregates.

Every job reads its source as a file stream with an explicit schema, keeps
its progress (and any aggregation state) in a checkpoint folder, and writes
through an idempotent sink, so it can be stopped and restarted any number
of times without losing or doubling rows:

* the incremental load appends through the Parquet file sink, whose commit
  log admits each micro-batch exactly once;
* aggregate jobs rewrite their (small) result table from the full state at
  every micro-batch;
* the amendment merge replaces the buckets of the stored deed state that a
  micro-batch touches, with the same result if the batch is repeated.

With ``available_now`` the job processes what has arrived and stops, which
is how a scheduled run catches up; without it the query keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions import clean_label, in_analysis_window, parse_deed_date, \
    per_sqft, round_half_even, safe_divide, to_finite_double
from estatelens.operators.amendments import AMENDABLE, KEY
from estatelens.plans.deed_state import merge_into_state
from estatelens.sources.tables import AMENDMENT_SCHEMA, DEED_SCHEMA


def stream_source(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream. ``path`` is a folder the export lands files
    in, a single file, or a pattern of either."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark takes a plain path for a folder, but a pattern may also match a file.
    if not any(c in path for c in "*?[{"):
        path = path.rstrip("/")
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _run(writer, checkpoint: str, available_now: bool = True,
         timeout: float | None = None):
    query = writer.option("checkpointLocation", checkpoint)
    query = (query.trigger(availableNow=True) if available_now
             else query.trigger(processingTime="10 seconds")).start()
    if available_now:
        query.awaitTermination(timeout)
    return query


# --- incremental load --------------------------------------------------------

def load_deeds_incremental(spark: SparkSession, source: str, table: str,
                           checkpoint: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None):
    """Append arriving export rows, typed and with ``deed_date``, to the
    stored deed table. Rows are loaded as they come: re-sent and late rows
    included, nothing dropped."""
    rows = stream_source(spark, source, DEED_SCHEMA, max_files_per_trigger)
    rows = rows.withColumn("deed_date", parse_deed_date("instance_date"))
    writer = rows.writeStream.format("parquet").option("path", table) \
        .outputMode("append")
    return _run(writer, checkpoint, available_now)


# --- incrementally maintained aggregates -------------------------------------

def _dated_prices(rows: DataFrame) -> DataFrame:
    types = {f.name: f.dataType for f in rows.schema.fields}
    price = safe_divide(to_finite_double("actual_worth", types["actual_worth"]),
                        to_finite_double("procedure_area", types["procedure_area"]))
    return rows.withColumn("__date", parse_deed_date("instance_date")) \
        .filter(in_analysis_window("__date")) \
        .withColumn("__price_per_sqm", price)


def _overwrite_each_batch(table: str, finish):
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(table)
    return write


def stream_yearly_prices(spark: SparkSession, source: str, table: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Keep (year, deeds, avg_price_per_sqft) current as rows arrive; each
    row counts in the year of its deed date however late it comes."""
    rows = _dated_prices(stream_source(spark, source, DEED_SCHEMA,
                                       max_files_per_trigger))
    agg = rows.groupBy(F.year("__date").alias("year")).agg(
        F.count(F.lit(1)).alias("deeds"),
        F.sum(per_sqft("__price_per_sqm")).alias("__sum"),
        F.count("__price_per_sqm").alias("__n"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("year", "deeds", round_half_even(
            safe_divide(F.col("__sum"), F.col("__n"))).alias("avg_price_per_sqft"))

    writer = agg.writeStream.outputMode("complete") \
        .foreachBatch(_overwrite_each_batch(table, finish))
    return _run(writer, checkpoint, available_now)


def stream_area_price_means(spark: SparkSession, source: str, table: str,
                            checkpoint: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None):
    """Keep each cleaned district's row count, priced-row count and mean
    price per square metre current as rows arrive."""
    rows = _dated_prices(stream_source(spark, source, DEED_SCHEMA,
                                       max_files_per_trigger))
    agg = rows.groupBy(clean_label("area_name_en").alias("area_name_en")).agg(
        F.count(F.lit(1)).alias("deeds"),
        F.count("__price_per_sqm").alias("priced_deeds"),
        F.sum("__price_per_sqm").alias("__sum"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("area_name_en", "deeds", "priced_deeds", safe_divide(
            F.col("__sum"), F.col("priced_deeds")).alias("avg_price_per_sqm"))

    writer = agg.writeStream.outputMode("complete") \
        .foreachBatch(_overwrite_each_batch(table, finish))
    return _run(writer, checkpoint, available_now)


def read_result(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)


# --- amendment merge ---------------------------------------------------------

_AMENDMENT_ONLY = ("amendment_id", "revision", "amended_at", "change_kind", "note")


def _events(deeds: DataFrame, amendments: DataFrame) -> DataFrame:
    """Deeds and amendments as one stream; deeds have no ``amendment_id``."""
    return deeds.select(KEY, "received_at", *AMENDABLE).unionByName(
        amendments.select(KEY, *AMENDABLE, *_AMENDMENT_ONLY), allowMissingColumns=True)


def stream_apply_amendments(spark: SparkSession, deeds_source: str,
                            amendments_source: str, store: str, checkpoint: str,
                            available_now: bool = True,
                            max_files_per_trigger: int | None = None):
    """Merge deeds and amendments arriving in any interleaving into the
    stored deed state. An amendment that arrives before its deed waits for it,
    a late one is applied in its proper order, and a repeated micro-batch
    changes nothing."""
    events = _events(stream_source(spark, deeds_source, DEED_SCHEMA, max_files_per_trigger),
                     stream_source(spark, amendments_source, AMENDMENT_SCHEMA, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        is_deed = F.col("amendment_id").isNull()
        merge_into_state(store, batch.where(is_deed), batch.where(~is_deed))
    return _run(events.writeStream.foreachBatch(merge), checkpoint, available_now)
