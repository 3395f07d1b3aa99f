"""Deed de-duplication and amendment (correction / cancellation) merging.

Everything here is keyed by ``transaction_id`` or ``amendment_id``; each
step is one aggregation with map-side partial aggregation or one
key-partitioned join, so the work spreads evenly however many deeds and
amendments arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.joins import stored

# So many hashes (64 MB) are broadcast.
_BROADCAST_HASHES = 8_000_000
KEY = "transaction_id"
# Fields an amendment can change, in output order.
AMENDABLE = ("instance_date", "property_type_en", "procedure_area", "actual_worth")
CORRECTION, CANCELLATION, REINSTATEMENT = "correction", "cancellation", "reinstatement"


def deduplicate_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal to nulls), with its number of
    copies. Rows sharing a key but differing anywhere are all kept.

    A row whose hash no other row has is the only one of its kind, so just the
    hashes and the rows with a repeated one are shuffled."""
    cols = df.columns
    hashed = df.withColumn("__hash", F.xxhash64(*cols))
    repeated = stored(hashed.groupBy("__hash").count().where("count > 1").select("__hash"), "repeated-hashes")
    if repeated.count() <= _BROADCAST_HASHES:
        repeated = F.broadcast(repeated)
    single = hashed.join(repeated, "__hash", "left_anti").select(*cols, F.lit(1).cast("long").alias(count_col))
    return single.unionByName(hashed.join(repeated, "__hash", "left_semi").groupBy(*cols).agg(
        F.count(F.lit(1)).alias(count_col)))


def latest_deed_rows(deeds: DataFrame) -> DataFrame:
    """One starting row per transaction id: the row received last; equal
    receipt times are broken by the amendable values, so the choice is
    deterministic. Identical repeats count once."""
    pick = F.max(F.struct(F.col("received_at"), *[F.col(c) for c in AMENDABLE]))
    return deeds.groupBy(KEY).agg(pick.alias("s")).select(
        KEY, *[F.col(f"s.{c}").alias(c) for c in AMENDABLE],
        F.col("s.received_at").alias("received_at"))


def distinct_amendments(amendments: DataFrame) -> DataFrame:
    """Redelivered messages (identical rows) collapse to one; rows that
    differ anywhere, even under one ``amendment_id``, stay separate."""
    return amendments.dropDuplicates()


def amendment_effects(amendments: DataFrame) -> DataFrame:
    """Per deed: the last given value of each amendable field among
    corrections, the last cancel/reinstate state, how many distinct
    amendments applied and when the last was recorded. Order is
    (amended_at, revision, amendment_id), then the amended values."""
    order = F.struct("amended_at", "revision", "amendment_id",
                     *[F.col(c) for c in AMENDABLE])
    kind = F.col("change_kind")
    aggs = [F.max_by(F.col(c), F.when((kind == CORRECTION) & F.col(c).isNotNull(),
                                      order)).alias(f"__new_{c}")
            for c in AMENDABLE]
    aggs += [
        F.max_by(kind == CANCELLATION,
                 F.when(kind.isin(CANCELLATION, REINSTATEMENT), order))
        .alias("__cancelled"),
        F.count_distinct("amendment_id").cast("int").alias("revision_count"),
        F.max("amended_at").alias("last_amended_at"),
    ]
    return amendments.groupBy(KEY).agg(*aggs)


def current_state(start: DataFrame, amendments: DataFrame) -> DataFrame:
    """Every deed's state from its starting row and its distinct amendments.
    Amendments of other deeds are ignored."""
    effects = amendment_effects(amendments)
    return start.join(effects, KEY, "left").select(
        KEY, *[F.coalesce(F.col(f"__new_{c}"), F.col(c)).alias(c) for c in AMENDABLE],
        F.coalesce(F.col("__cancelled"), F.lit(False)).alias("is_cancelled"),
        F.coalesce(F.col("revision_count"), F.lit(0)).cast("int").alias("revision_count"),
        "last_amended_at")


def apply_amendments(deeds: DataFrame, amendments: DataFrame
                     ) -> tuple[DataFrame, DataFrame]:
    """(current state of every deed, amendments naming no known deed).

    Amendments apply in (amended_at, revision, amendment_id) order: a
    correction replaces each field it gives, a cancellation sets
    ``is_cancelled``, a reinstatement clears it.
    """
    start = latest_deed_rows(deeds)
    distinct = distinct_amendments(amendments)
    return current_state(start, distinct), distinct.join(start.select(KEY), KEY, "left_anti")
