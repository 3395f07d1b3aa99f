"""Exact nearest vectors by inner product, found with MaxScore.

A component of a query is a term, and its posting list holds that component of
all vectors of a shard. Terms whose best contributions can't reach the current
tenth score by themselves are non-essential: only the others are traversed in
full, and a vector is probed for the rest while it can still get in. Queries
meet shards in blocks of bounded size, and the best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.blocks import stored

_CHUNK = 4096


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Posting lists: a row for each component. Shorter vectors end in zeros."""
    lists = column.combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy().astype(float)
    width = int(size.max(initial=0))
    if (size == width).all():
        return np.ascontiguousarray(values.reshape(len(size), width).T)
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = values
    return np.ascontiguousarray(out.T)


def _dot(weights: np.ndarray, postings: np.ndarray) -> np.ndarray:
    """Exact sums: in floating point while they are small enough for it."""
    if not postings.size or np.abs(weights).sum() * np.abs(postings).max() < 2 ** 53:
        return weights @ postings
    return weights.astype(np.int64) @ postings.astype(np.int64)


def best_of_shard(query: np.ndarray, own: int, postings: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best vectors of a shard, without the row
    ``own``; ties go to the smaller id."""
    width = min(len(query), len(postings))
    query, postings = query[:width], postings[:width]
    most = np.maximum(query * postings.max(axis=1, initial=0), query * postings.min(axis=1, initial=0))
    order = np.argsort(-most, kind="stable")
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)
    place, score = np.zeros(0, np.int64), np.zeros(0)
    for start in range(0, len(ids), _CHUNK):
        there = np.arange(start, min(start + _CHUNK, len(ids)))
        there = there[rows[there] != own]
        least = score[-1] if len(score) == k else -np.inf
        essential = int(np.searchsorted(-rest, -least, "right"))
        found = _dot(query[order[:essential]], postings[np.ix_(order[:essential], there)])
        for begin in range(essential, width, 16):
            alive = found + rest[begin] >= least
            there, found = there[alive], found[alive]
            terms = order[begin:begin + 16]
            found = found + _dot(query[terms], postings[np.ix_(terms, there)])
        place, score = np.append(place, there), np.append(score, found)
        best = np.lexsort((ids[place], -score))[:k]
        place, score = place[best], score[best]
    return place, score


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                shard_rows: int = 8192, query_rows: int = 4096) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Components count as ``floor(scale * x)``, so scores are whole numbers (they
    must fit a long). ``vectors`` needs ``vec_id`` and ``embedding``; other
    columns are ignored. Rows with a null id, or a vector that is null or holds
    null or non-finite components, take no part. ``is_query`` picks the queries,
    each of which meets all rows but its own; a row that repeats an id is a
    vector of its own. An empty table gives an empty one.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"),
        is_query.alias("asks"), F.transform(x, lambda v: F.floor(v * scale)).alias("values")), "vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(8, total // shard_rows + 1), asking // query_rows + 1
    deal = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Vectors go to each block of queries, and queries to each shard.
    held = rows.select("row", "vec_id", "values", deal(shards).alias("shard"), every(blocks).alias("block"))
    asked = rows.where("asks").select("row", "vec_id", "values", every(shards).alias("shard"), deal(blocks).alias("block"))

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"row": [], "query_id": [], "vec_id": [], "score": []}
        if len(candidates) and len(queries):
            postings, weights = _matrix(candidates.column("values")), _matrix(queries.column("values"))
            ids, own = (candidates.column(c).to_numpy() for c in ("vec_id", "row"))
            for i, (row, query) in enumerate(zip(queries.column("row").to_pylist(), queries.column("vec_id").to_pylist())):
                place, score = best_of_shard(weights[:, i], row, postings, own, ids, k)
                out["row"] += [row] * len(place)
                out["query_id"] += [query] * len(place)
                out["vec_id"] += ids[place].tolist()
                out["score"] += [int(s) for s in score]
        return pa.table({c: pa.array(v, pa.int64()) for c, v in out.items()})

    # Stored as a whole: a caller that needs fewer columns would else have Spark
    # drop columns that the search reads.
    found = stored(held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        search, "row long, query_id long, vec_id long, score long"), "shard-matches")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    return top_matches(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
