"""Exact and approximate quantiles per group.

Exact quantiles interpolate between two order statistics, which are selected in
two passes. A quantile sketch of each group gives a narrow range of values that
holds the wanted ranks. The second pass counts what lies below the range and
ranks the few values inside. Ranges are chosen by the sketch's guaranteed error;
one that still misses its rank is widened until it holds it. A group that holds
most of the rows is spread over many tasks, and none keeps its values in memory:
values inside a range grow with the square root of the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.operators.joins import stored

#: A sketch's ranks are off by at most its group's size over this.
ACCURACY = 10_000
#: Groups beyond this get a finer sketch, so that few values lie in a range.
LARGE_GROUP = 1_000_000_000


def quantile_name(value: str, p: float) -> str:
    return f"{value}_p{round(p * 100):02d}"


def approx_quantile(value: Column | str, p: float,
                    accuracy: int = ACCURACY) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.percentile_approx(v, F.lit(p), F.lit(accuracy))


def _margins(accuracy: int) -> list[float]:
    """Half-widths of a range as shares of the group: from just above the
    sketch's error to the whole group."""
    out = [3 / accuracy]
    while out[-1] < 1:
        out.append(4 * out[-1])
    return out


def _sketched(stacked: DataFrame, probs: Sequence[float], accuracy: int) -> DataFrame:
    """Per group its size and, per probability, the approximate values at each
    margin below and above it."""
    places = sorted({min(1.0, max(0.0, p + s * m)) for p in probs for m in _margins(accuracy) for s in (-1, 1)})
    found = stacked.groupBy("__key", "__of").agg(
        F.count("__v").alias("__n"), F.percentile_approx("__v", places, accuracy).alias("__at"))

    def value(p: float) -> Column:
        return F.col("__at")[places.index(min(1.0, max(0.0, p)))]
    return stored(found.select("__key", "__of", "__n", *[
        F.array(*[F.struct(value(p - m).alias("low"), value(p + m).alias("high")) for m in _margins(accuracy)])
        .alias(f"__ranges{j}") for j, p in enumerate(probs)]), "quantile-ranges")


def _selected(stacked: DataFrame, sketch: DataFrame, probs: Sequence[float], accuracy: int, wider: int) -> DataFrame:
    """The quantile of each group and probability, and whether a range missed."""
    margins = _margins(accuracy)
    # The margin must cover the sketch's error and the two ranks next to p.
    fits = F.lit(len(margins) - 1)
    for k in reversed(range(len(margins))):
        fits = F.when(F.col("__n") * (margins[k] - 2 / accuracy) >= 1.5, F.lit(k)).otherwise(fits)
    level = F.least(fits + wider, F.lit(len(margins) - 1))
    ranges = sketch.select("__key", "__of", "__n", *[
        F.col(f"__ranges{j}")[level].alias(f"__r{j}") for j in range(len(probs))])
    v = F.col("__v")
    aggs, exact, missed = [F.first("__n").alias("__n")], [], F.lit(False)
    for j, p in enumerate(probs):
        low, high = F.col(f"__r{j}.low"), F.col(f"__r{j}.high")
        aggs += [F.first(low).alias(f"__low{j}"), F.first(high).alias(f"__high{j}"),
                 F.count_if(v < low).alias(f"__below{j}"), F.count_if(v == low).alias(f"__first{j}"),
                 F.count_if((v == high) & (low != high)).alias(f"__last{j}"),
                 F.array_sort(F.collect_list(F.when((v > low) & (v < high), v))).alias(f"__in{j}")]

        def at(rank: Column) -> Column:
            inside = F.col(f"__in{j}")
            place = rank - F.col(f"__below{j}") - F.col(f"__first{j}")
            return F.when(rank >= F.col(f"__below{j}"), F.when(place < 0, F.col(f"__low{j}"))
                          .when(place < F.size(inside), F.get(inside, place.cast("int")))
                          .when(place < F.size(inside) + F.col(f"__last{j}"), F.col(f"__high{j}")))
        rank = (F.col("__n") - 1) * F.lit(float(p))
        share = rank - F.floor(rank)
        found = (1 - share) * at(F.floor(rank)) + share * at(F.ceil(rank))
        exact.append(F.when(F.col("__n") > 0, found).alias(f"__q{j}"))
        missed = missed | ((F.col("__n") > 0) & found.isNull())
    return (stacked.join(ranges, ["__key", "__of"]).groupBy("__key", "__of").agg(*aggs)
            .select("__key", "__of", "__n", *exact, missed.alias("__missed")))


def group_quantiles(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                    probs: Sequence[float]) -> DataFrame:
    """One row per group: ``<value>_n`` non-null counts and one exact
    ``<value>_pNN`` column per probability, for every value column. Without
    keys, the table is one group, also when it is empty.

    ``df`` is read twice, so store it first if it is costly to compute.
    """
    stacked = df.select(
        F.struct(*[F.col(k) for k in keys] or [F.lit(0)]).alias("__key"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("__of"), F.col(v).cast("double").alias("__v"))
                            for i, v in enumerate(values)])).alias("__x")).select("__key", "__x.*")
    accuracy = ACCURACY
    sketch = _sketched(stacked, probs, accuracy)
    most = sketch.agg(F.max("__n")).first()[0] or 0
    if most > LARGE_GROUP:
        accuracy = max(accuracy, int(most ** 0.5))
        sketch = _sketched(stacked, probs, accuracy)

    parts, wider = [], 0
    while True:
        part = stored(_selected(stacked, sketch, probs, accuracy, wider), "quantiles")
        missed = part.where("__missed")
        if missed.isEmpty():
            break
        parts.append(part.where("not __missed"))
        sketch, wider = sketch.join(missed.select("__key", "__of"), ["__key", "__of"], "left_semi"), wider + 1
    for other in parts:
        part = part.unionByName(other)

    picked, out = [], []
    for i, v in enumerate(values):
        of = lambda c: F.max(F.when(F.col("__of") == i, F.col(c)))
        picked.append(F.coalesce(of("__n"), F.lit(0)).alias(f"{v}_n"))
        picked += [of(f"__q{j}").alias(quantile_name(v, p)) for j, p in enumerate(probs)]
        out += [f"{v}_n", *[quantile_name(v, p) for p in probs]]
    grouped = part.groupBy("__key") if keys else part.groupBy()
    return grouped.agg(*picked).select(*[F.col("__key")[k].alias(k) for k in keys], *out)
