"""Near-duplicate documents by order min-hashing.

A sketch holds the two occurrence-labelled word 5-grams of a document that a
hash function ranks lowest, in the order of the text; it is likelier to be
shared by texts at a small edit distance than by texts with the same 5-grams
in another order. Exact copies are first reduced to one representative.
Documents that share two sketches are compared with two members of that group, not
with each other, so a group of any size gives at most two pairs per member.
Each pair is verified by aligning its labelled 5-grams within a band. As the
similarity of two members need not show in what each has in common with the
chosen ones, this is repeated between classes until no new link turns up.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.blocks import (SpanHash, U, byte_table, mix, shingles, signed,
                                   stored, text_blocks, word_spans)
from estatelens.llm.components import with_links

_MARKS = b".,;:!?\"'()"
# Ids of at most this many documents (64 MB) are broadcast.
_BROADCAST_IDS = 8_000_000


def _labelled(column: pa.Array, k: int):
    """Per block of texts: its rows, hash and occurrence-labelled hash of each
    word k-gram, and the index of each document's first one."""
    table = byte_table(3, ignore=_MARKS)
    for begin, end, data, offsets in text_blocks(column):
        starts, ends, first = word_spans(data, offsets)
        grams, _, first = shingles(SpanHash(data, table)(starts, ends), first, k)
        owner = np.repeat(np.arange(end - begin, dtype=U), np.diff(first))
        key = grams ^ mix(owner + U(1))
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        new = np.ones(len(key), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        place = np.arange(len(key))
        nth = np.empty(len(key), U)
        nth[order] = place - np.maximum.accumulate(np.where(new, place, 0))
        yield begin, end, grams, mix(grams + nth * U(0x632BE59BD9B4E019)), first


def _lowest(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Index of the least value of each document."""
    least = np.minimum.reduceat(values, first[:-1])
    hits = np.flatnonzero(values == np.repeat(least, np.diff(first)))
    return hits[np.searchsorted(hits, first[:-1])]


def order_sketches(grams: np.ndarray, labels: np.ndarray, first: np.ndarray,
                   count: int) -> np.ndarray:
    """``count`` sketches of each document; none may be without a k-gram."""
    out = np.empty((len(first) - 1, count), U)
    for s in range(count):
        values = mix(labels ^ mix(np.array([s + 1], U)))
        one = _lowest(values, first)
        values[one] = ~U(0)
        two = _lowest(values, first)
        out[:, s] = mix(mix(grams[np.minimum(one, two)] + U(s)) + grams[np.maximum(one, two)])
    return out


def _sketches(k: int, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, grams, labels, first in _labelled(batch.column("text"), k):
                size = np.diff(first)
                some = np.flatnonzero(size)
                values = np.zeros((0, count), U) if not len(some) else order_sketches(
                    grams, labels, np.append(first[some], first[-1]), count)
                edges = np.zeros(end - begin + 1, np.int32)
                edges[1:] = np.cumsum((size > 0) * count)
                rows = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc"), rows.column("hash1"), rows.column("hash2"),
                     pa.array(size.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(edges), pa.array(signed(values.ravel())))],
                    ["doc", "hash1", "hash2", "grams", "sketches"])
    return run


def _sequences(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, _, labels, first in _labelled(batch.column("text"), k):
                short = labels.astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(begin, end - begin),
                     pa.array([short[a:b].tobytes() for a, b in zip(first[:-1], first[1:])],
                              pa.binary())], ["doc", "labels"])
    return run


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of k-grams that an alignment of two texts matches, among all of
    both; 0 if it is below ``least``.

    Within a text, no labelled k-gram occurs twice, so the longest alignment is
    the longest rising run of positions. Positions of a match can't differ by
    more than the k-grams without a match, which bounds the band.
    """
    total = len(a) + len(b)
    need = least * total / (1 + least)
    _, at_a, at_b = np.intersect1d(a, b, return_indices=True)
    if len(at_a) < need - 1e-9:
        return 0.0
    near = np.abs(at_a - at_b) <= total - 2 * need + 1
    at_b = at_b[near][np.argsort(at_a[near])]
    if (np.diff(at_b) > 0).all():
        matched = len(at_b)
    else:
        tails: list[int] = []
        for x in at_b.tolist():
            i = bisect_left(tails, x)
            tails[i:i + 1] = [x]
        matched = len(tails)
    similarity = matched / (total - matched)
    return similarity if similarity >= least - 1e-12 else 0.0


def _verified(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [aligned_similarity(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"), least)
                     for x, y in zip(*(batch.column(c).to_pylist() for c in ("of_a", "of_b")))]
            rows = batch.select(["a", "b"]).filter(pa.array([s > 0 for s in found], pa.bool_()))
            yield rows
    return run


def _shared_keys(kept: DataFrame) -> DataFrame:
    """Each document that shares a pair of sketches with another, and the keys of
    all such pairs. One sketch alone is often shared by texts that have but a
    passage in common, the more of them the larger the corpus. Each sketch is
    paired with the next one and with the one after it."""
    def paired(step: int):
        return F.transform("sketches", lambda s, i: F.xxhash64(
            F.lit(step), i, s, F.element_at("sketches", F.pmod(i + step, F.size("sketches")) + 1)))
    rows = kept.select("doc", "grams", F.explode(F.concat(paired(1), paired(2))).alias("key"))
    common = rows.groupBy("key").count().where("count > 1").select("key")
    return rows.join(common, "key").groupBy("doc").agg(F.first("grams").alias("grams"), F.collect_list("key").alias("keys"))


def _candidates(shared: DataFrame, classes: DataFrame, turn: int, least: float) -> DataFrame:
    """Pairs of each document with two others that share a key: one of the
    smallest class there and one of the largest, others at each turn."""
    rows = shared.join(classes.toDF("doc", "class"), "doc", "left").select(
        "doc", "grams", F.coalesce("class", "doc").alias("class"), F.explode("keys").alias("key"))
    member, rank = F.struct("doc", "grams", "class"), F.struct("class", F.xxhash64("doc", F.lit(turn)))
    ends = rows.groupBy("key").agg(F.min_by(member, rank).alias("low"), F.max_by(member, rank).alias("high"))
    return (rows.join(ends.where("low.class < high.class"), "key")
            .select("doc", "grams", "class", F.explode(F.array("low", "high")).alias("hub"))
            .where((F.col("class") != F.col("hub.class"))
                   & (F.least("grams", "hub.grams") >= least * F.greatest("grams", "hub.grams")))
            .select(F.greatest("doc", "hub.doc").alias("a"), F.least("doc", "hub.doc").alias("b")).distinct())


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, k: int = 5,
                           sketches: int = 16) -> DataFrame:
    """Class of near-duplicates of each document.

    Two texts are linked if an alignment matches at least ``similarity`` of
    their word ``k``-grams (shared ones against all of both); classes are the
    connected components of links. Words are compared without case and without
    punctuation at their end. ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored. A null text is empty, texts without a word are in one
    class only if they are equal, and rows without ``doc_id`` are left out.

    Returns ``doc_id`` and ``class_id``, the smallest ``doc_id`` of the class,
    once for each id. An empty table gives an empty one.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = texts.select("doc", F.xxhash64("text").alias("hash1"),
                          F.xxhash64(F.lit(1), "text").alias("hash2"), "text")
    sketched = stored(hashed.mapInArrow(
        _sketches(k, sketches), "doc long, hash1 long, hash2 long, grams long, sketches array<long>"),
        "sketches")
    kept = stored(sketched.groupBy("hash1", "hash2").agg(
        F.min("doc").alias("doc"), F.first("grams").alias("grams"),
        F.first("sketches").alias("sketches")), "distinct-texts")
    shared = stored(_shared_keys(kept), "shared-sketches")
    ids = shared.select("doc")
    if ids.count() <= _BROADCAST_IDS:
        ids = F.broadcast(ids)
    labels = stored(texts.join(ids, "doc", "left_semi")
                    .mapInArrow(_sequences(k), "doc long, labels binary"), "gram-sequences")
    classes = docs.sparkSession.createDataFrame([], "a long, b long")
    for turn in count():
        found = stored(_candidates(shared, classes, turn, similarity)
                       .join(labels.toDF("a", "of_a"), "a").join(labels.toDF("b", "of_b"), "b")
                       .mapInArrow(_verified(similarity), "a long, b long"), "near-links")
        if found.isEmpty():
            break
        classes = with_links(classes, found)
    return (sketched.select("doc", "hash1", "hash2")
            .join(kept.select("hash1", "hash2", F.col("doc").alias("a")), ["hash1", "hash2"])
            .join(classes, "a", "left")
            .groupBy(F.col("doc").alias("doc_id")).agg(F.min(F.coalesce("b", "a")).alias("class_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each class, that of the smallest ``doc_id``.
    Rows that repeat an id are documents of their own if their texts differ.
    Rows without an id stay."""
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    keyed = docs.where("doc_id is not null").withColumn("text_key", key).dropDuplicates(["text_key"])
    classes = near_duplicate_classes(keyed.select(F.col("text_key").alias("doc_id"), "text"))
    first = (keyed.select("doc_id", "text_key").join(classes.toDF("text_key", "class_id"), "text_key")
             .groupBy("class_id").agg(F.min(F.struct("doc_id", "text_key")).alias("least")).select("least.text_key"))
    return keyed.join(first, "text_key", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
