"""Row-count windows over long ordered sequences, split into blocks.

A sequence is the rows of one group (for deeds: one cleaned property type)
ordered by date and then by a tie-break. The features count rows, not days:
rolling means over the last N rows and the fractional change from the row L
positions earlier after forward-filling nulls.

A plain ``Window.partitionBy(group)`` would put a whole group into a single
task, and one property type holds most of the rows. Instead:

1. One aggregation counts, per (group, day), the rows and the non-null values of
   every source column. This table is bounded by groups x calendar days, however
   large the input.
2. Small windows over that table give each day its first position in the
   group's sequence, the last day before it that has a value, and a block number
   ``floor(first position / block_rows)``. Blocks hold whole days, but a day with
   more rows than a block is cut at some of its own rows, drawn by hash, and each
   piece then counts as a day.
3. Every block also receives copies of the whole days that hold the last
   ``context`` positions before it, so each row's frame lies inside its
   block. The (group, day) -> block table is joined to the rows (broadcast
   when its measured size allows) and the rows are windowed by
   (group, block): one shuffle, with tasks of about ``block_rows`` rows.
4. Forward-filled values that reach back past the first row of a block take
   the last value of the day found in step 2; only these few days are searched
   for it. Copies are dropped afterwards.

The result equals the unblocked window exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from estatelens.operators.joins import stored

DEFAULT_FRAMES = {"rolling_mean_3m": 90, "rolling_mean_6m": 180}
DEFAULT_LAG = 365
DEFAULT_BLOCK_ROWS = 250_000


def _with_frame_parts(df: DataFrame, w: WindowSpec, values: Sequence[str], frames: Mapping[str, int]
                      ) -> tuple[DataFrame, dict[tuple[str, str], Column]]:
    """Add columns from which the mean over each frame follows, and those means
    by value and frame name.

    Spark adds up all rows of a sliding frame anew for each row. So only short
    frames are added up here, and a long one is put together from the short ones
    that end at every ``step``-th row before.
    """
    sizes = set(frames.values())
    step = min(range(1, max(sizes, default=0) + 1), default=1,
               key=lambda n: n + sum({size % n for size in sizes}) + max(sizes) // n)
    widths = {step for size in sizes if size >= step} | {size % step for size in sizes if size % step}

    def part(width: int) -> Column:
        short = w.rowsBetween(-(width - 1), 0)
        return F.struct(*[c for i, v in enumerate(values) for c in (
            F.coalesce(F.sum(F.col(v).cast("double")).over(short), F.lit(0.0)).alias(f"sum_{i}"),
            F.count(v).over(short).alias(f"given_{i}"))])
    df = df.select("*", *[part(width).alias(f"__part_{width}") for width in sorted(widths)])

    needed = {name: [(step, k * step) for k in range(size // step)]
              + [(size % step, size - size % step)] * (size % step > 0) for name, size in frames.items()}
    back = sorted({p for parts in needed.values() for p in parts})
    df = df.select("*", *[F.lag(f"__part_{width}", rows).over(w).alias(f"__part_{width}_{rows}") for width, rows in back])

    def total(field: str, name: str) -> Column:
        return reduce(add, [F.coalesce(F.col(f"__part_{width}_{rows}.{field}"), F.lit(0)) for width, rows in needed[name]])
    return df, {(v, name): F.try_divide(total(f"sum_{i}", name), total(f"given_{i}", name))
                for i, v in enumerate(values) for name in frames}


def sequence_features(df: DataFrame, group: str, date: str,
                      order: Sequence[str], values: Sequence[str],
                      frames: Mapping[str, int] = DEFAULT_FRAMES,
                      lag: int | None = DEFAULT_LAG,
                      lag_suffix: str = "yoy_change",
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``<value>_<frame name>`` rolling means over ``frames[name]`` rows
    and ``<value>_<lag_suffix>`` changes from ``lag`` rows earlier.

    ``group`` and ``date`` must be non-null. Rows are ordered by ``date``,
    then ``order``, then a hash of the whole row, so rows equal in every
    column are adjacent and the order is the same on every run.
    """
    if block_rows < 1:
        raise ValueError("block_rows must be positive")
    context = max([n - 1 for n in frames.values()] + [lag or 0, 1])
    source_cols = list(df.columns)

    rows = df.withColumn("__tb", F.xxhash64(*[F.col(c) for c in source_cols]))
    order_key = F.struct(*[F.col(c) for c in order], F.col("__tb"))

    # 1. per (group, day): rows and non-null values
    figures = [F.count(F.lit(1)).alias("__cnt"),
               *[F.count(v).alias(f"__given_{i}") for i, v in enumerate(values)]]
    day = stored(rows.groupBy(group, date).agg(*figures), "day-figures")
    busy = day.where(F.col("__cnt") > block_rows).select(group, date)
    if busy.isEmpty():
        rows, day = rows.withColumn("__piece", F.lit(0)), day.withColumn("__piece", F.lit(0))
    else:
        cut = F.pmod("__tb", F.lit(max(2, block_rows // 4))) == 0
        busy = stored(rows.where(cut).join(busy, [group, date]).groupBy(group, date).agg(
            F.array_sort(F.collect_list(order_key)).alias("__cuts")), "day-cuts")
        piece = F.size(F.filter("__cuts", lambda c: c <= order_key))
        rows = rows.join(busy, [group, date], "left").withColumn(
            "__piece", F.when(F.col("__cuts").isNotNull(), piece).otherwise(0)).drop("__cuts")
        day = rows.groupBy(group, date, "__piece").agg(*figures)

    # 2. first position, last earlier day with a value and home block of each day
    wd = Window.partitionBy(group).orderBy(date, "__piece")
    before = wd.rowsBetween(Window.unboundedPreceding, -1)
    day = day.select(
        group, date, "__piece", "__cnt",
        F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__off"),
        *[F.last(F.when(F.col(f"__given_{i}") > 0, F.struct(date, "__piece")), ignorenulls=True).over(before)
          .alias(f"__from_{i}") for i in range(len(values))])
    day = day.withColumn("__end", F.col("__off") + F.col("__cnt")) \
        .withColumn("__home", F.floor(F.col("__off") / F.lit(block_rows)))
    day = stored(day)

    # 3. copy targets: later blocks starting within `context` rows of the
    #    day's end; found with an equi-join on a coarse position bucket.
    blocks = day.groupBy(group, "__home").agg(F.min("__off").alias("__start"))
    day_buckets = day.select(
        group, date, "__piece", "__end",
        F.explode(F.array(F.floor(F.col("__end") / context),
                          F.floor(F.col("__end") / context) + 1))
        .alias("__bucket"))
    block_buckets = blocks.select(
        group, F.col("__home").alias("__block"), "__start",
        F.floor(F.col("__start") / context).alias("__bucket"))
    copies = (day_buckets.join(block_buckets, [group, "__bucket"])
              .filter((F.col("__start") >= F.col("__end"))
                      & (F.col("__start") < F.col("__end") + context))
              .select(group, date, "__piece", "__block", F.lit(True).alias("__copy")))
    home = day.select(group, date, "__piece", F.col("__home").alias("__block"),
                      F.lit(False).alias("__copy"))
    targets = home.unionByName(copies)

    # each block starts at its earliest day: its base position and carries
    day_info = day.select(group, date, "__piece", "__off",
                          *[f"__from_{i}" for i in range(len(values))])
    first = F.min(F.struct("__off", *[f"__from_{i}"
                                      for i in range(len(values))]))
    block_info = stored(targets.join(day_info, [group, date, "__piece"])
                  .groupBy(group, "__block").agg(first.alias("__first"))
                  .select(group, "__block",
                          F.col("__first.__off").alias("__base"),
                          *[F.col(f"__first.__from_{i}").alias(f"__from_{i}")
                            for i in range(len(values))]))
    if lag:
        sources = block_info.select(group, F.explode(F.array(*[f"__from_{i}" for i in range(len(values))])).alias("__from"))
        lasts = stored(rows.join(sources.select(group, "__from.*").distinct(), [group, date, "__piece"])
                       .groupBy(group, F.struct(date, "__piece").alias("__from")).agg(*[
                           F.max_by(v, F.when(F.col(v).isNotNull(), order_key)).alias(f"__last_{i}")
                           for i, v in enumerate(values)]), "last-values")
        for i in range(len(values)):
            block_info = block_info.join(lasts.select(
                group, F.col("__from").alias(f"__from_{i}"), F.col(f"__last_{i}").alias(f"__carry_{i}")),
                [group, f"__from_{i}"], "left")
    block_info = block_info.drop(*[f"__from_{i}" for i in range(len(values))])
    targets = stored(targets.join(block_info, [group, "__block"]))

    # 4. one window per (group, block)
    expanded = rows.join(targets, [group, date, "__piece"])
    w = Window.partitionBy(group, "__block").orderBy(
        date, *order, "__tb")
    pos = F.col("__base") + F.row_number().over(w) - 1
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    expanded, means = _with_frame_parts(expanded, w, values, frames)
    features = []
    for i, v in enumerate(values):
        features += [means[v, name].alias(f"{v}_{name}") for name in frames]
        if lag:
            carry = F.col(f"__carry_{i}")
            here = F.coalesce(F.last(v, ignorenulls=True).over(upto), carry)
            back = F.coalesce(F.last(v, ignorenulls=True).over(
                w.rowsBetween(Window.unboundedPreceding, -lag)), carry)
            features.append(F.when(pos >= lag,
                                   F.try_divide(here, back) - F.lit(1.0))
                            .alias(f"{v}_{lag_suffix}"))
    out = expanded.select(*source_cols, "__copy", *features)
    return out.filter(~F.col("__copy")).drop("__copy")


def with_earlier_maximum(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add the greatest ``value`` among all rows whose ``order``, a timestamp, is
    smaller; null without any. Rows of the same moment don't affect each other.

    Rows are dealt out by ranges of ``order``, and each range starts with the
    greatest value of those before it, so the table is never in one task.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(parts, order).withColumn("__part", F.spark_partition_id()), "ranged-rows")
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, as many as there are shuffle partitions.
    carried = ranged.groupBy("__part").agg(F.max(value).alias("__most")).select(
        "__part", F.max("__most").over(earlier).alias("__carried"))
    within = Window.partitionBy("__part").orderBy(F.unix_micros(order)).rangeBetween(Window.unboundedPreceding, -1)
    return ranged.withColumn("__here", F.max(value).over(within)).join(F.broadcast(carried), "__part").select(
        *df.columns, F.greatest("__here", "__carried").alias(name))
