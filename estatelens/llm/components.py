"""Connected components of a table of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.blocks import stored


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of each node on its smallest neighbour (or itself)."""
    around = links if larger_only is False else links.unionByName(
        links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    hung = around.join(least, "a")
    if larger_only:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return hung.where("a != b")


def _all_stars(links: DataFrame) -> bool:
    """Whether each node hangs on one smaller node that hangs on none."""
    ends = links.select("a", F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionByName(
        links.select(F.col("b").alias("a"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))
    return ends.groupBy("a").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where(
        "hangs + holds > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``a`` (node) and ``b`` (smallest node of its component) for every node
    but the smallest ones, from links between longs ``a`` and ``b``.

    Alternates between hanging larger neighbours and hanging smaller ones on
    the smallest neighbour, until every component is a star. The number of
    steps grows with the logarithm of the component size; each step is stored,
    so a lost executor costs one step at most.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a != b").distinct(), "links")
    while not _all_stars(now):
        now = stored(_to_smallest(_to_smallest(now, True), False).distinct(), "links")
    return now


def with_links(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes``, as ``components`` returns them, joined by further links. Only
    links between the smallest nodes of classes need to be followed."""
    between = links.join(classes.toDF("a", "of_a"), "a", "left").join(classes.toDF("b", "of_b"), "b", "left")
    moved = components(between.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))
    return stored(classes.join(moved.toDF("b", "to"), "b", "left").select("a", F.coalesce("to", "b").alias("b"))
                  .unionByName(moved), "classes")
