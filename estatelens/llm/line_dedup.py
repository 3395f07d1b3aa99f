"""Removal of lines that many documents share.

The hashes of all lines are sorted over range partitions by (hash, document
from the largest id, position), so that the first document of each hash is the
one that keeps the line. A range boundary may fall inside a frequent line,
which is then shared by several tasks; the few lines at the partition edges
are summed up on the driver, two per partition. The result is a compressed
bitmap of kept lines for each document, not its text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.blocks import (SPACE, SpanHash, byte_table, signed, stored,
                                   text_blocks)
from estatelens.session import shared_dir

_KEY = "key1 long, key2 long, doc long, text_hash long, line int"
# Stands for a missing doc_id: smaller than any other.
_NO_ID = -(1 << 63)


def _identified(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")


def _line_keys(min_chars: int):
    """Task body: one row per line that may be shared, and one row per document
    without a key whose ``line`` is the number of its lines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = byte_table(1), byte_table(2)
        for batch in batches:
            doc = batch.column("doc").to_numpy()
            text_hash = batch.column("text_hash").to_numpy()
            for first, last, data, offsets in text_blocks(batch.column("text")):
                breaks = np.flatnonzero(data == 10)
                starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
                ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
                # Breaks before the end of each document give its first line.
                first_line = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
                count = np.diff(first_line)
                owner = np.repeat(np.arange(first, last), count)
                solid = np.flatnonzero(~SPACE[data])
                left, right = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
                some = right > left
                key_start, key_end = np.zeros_like(starts), np.zeros_like(starts)
                key_start[some] = solid[left[some]]
                key_end[some] = solid[right[some] - 1] + 1
                chars = np.zeros(len(data) + 1, np.int64)
                np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
                pick = np.flatnonzero(some & (chars[key_end] - chars[key_start] >= min_chars))
                line = np.arange(len(starts)) - np.repeat(first_line[:-1], count)
                keys = [signed(SpanHash(data, t)(key_start[pick], key_end[pick])) for t in tables]
                none = pa.nulls(last - first, pa.int64())
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([pa.array(keys[0]), none]),
                    pa.concat_arrays([pa.array(keys[1]), none]),
                    pa.array(np.concatenate([doc[owner[pick]], doc[first:last]])),
                    pa.array(np.concatenate([text_hash[owner[pick]], text_hash[first:last]])),
                    pa.array(np.concatenate([line[pick], count]).astype(np.int32)),
                ], ["key1", "key2", "doc", "text_hash", "line"])
    return run


def _partition(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table | None, np.ndarray, np.ndarray]:
    """The rows of a sorted partition, the index of each row's key, and
    whether a row is the first of its document under its key."""
    batches = list(batches)
    if not sum(b.num_rows for b in batches):
        return None, np.zeros(0, int), np.zeros(0, bool)
    rows = pa.Table.from_batches(batches)
    key1, key2, doc = (rows.column(c).to_numpy() for c in ("key1", "key2", "doc"))
    new_key = np.ones(len(doc), bool)
    new_key[1:] = (key1[1:] != key1[:-1]) | (key2[1:] != key2[:-1])
    new_doc = new_key.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    return rows, np.cumsum(new_key) - 1, new_doc


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, run, new_doc = _partition(batches)
    if rows is not None:
        at = sorted({0, int(run[-1])})
        row = [int(np.searchsorted(run, r)) for r in at]
        yield pa.RecordBatch.from_pydict({
            "part": rows.column("part").take(row).to_pylist(),
            **{c: rows.column(c).take(row).to_pylist() for c in ("key1", "key2")},
            "docs": [int(new_doc[run == r].sum()) for r in at]})


def _repeats(owner: dict, docs: dict, min_docs: int):
    """Task body: the lines to drop. owner: the partition that holds the first
    document of a key that lies at an edge; docs: its number of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, of_key, new_doc = _partition(batches)
        if rows is None:
            return
        part = rows.column("part")[0].as_py()
        seen = np.cumsum(new_doc)
        start = np.searchsorted(of_key, np.arange(of_key[-1] + 1))
        total = np.add.reduceat(new_doc.astype(np.int64), start)
        nth = seen - seen[start][of_key]
        for r in {0, len(start) - 1}:
            key = tuple(rows.column(c)[int(start[r])].as_py() for c in ("key1", "key2"))
            total[r] = docs[key]
            if owner[key] != part:
                nth[of_key == r] += 1
        drop = pa.array((total[of_key] >= min_docs) & (nth > 0))
        yield from rows.select(["doc", "text_hash", "line"]).filter(drop).to_batches()
    return run


def _bitmap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps, dropped = [], []
        for n, lines in zip(batch.column("n_lines").to_pylist(), batch.column("lines")):
            keep = np.ones(n, bool)
            keep[np.asarray(lines.values, np.int64)] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
            dropped.append(int(n - keep.sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("text_hash"), batch.column("n_lines").cast(pa.int64()),
             pa.array(dropped, pa.int64()), pa.array(maps, pa.binary())],
            ["doc", "text_hash", "n_lines", "n_dropped", "keep"])


def shared_line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines each document keeps.

    Lines are compared without white space at their ends and with A-Z
    lower-cased. A line of at least ``min_chars`` characters that at least
    ``min_docs`` documents hold stays only in the largest ``doc_id`` with it,
    there as often as it occurs. ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored. A null text is one empty line, a null ``doc_id`` a
    document smaller than all others, and rows that repeat an id are one
    document when lines are counted.

    Returns a row per distinct (id, text): ``doc``, ``text_hash``, ``n_lines``,
    ``n_dropped`` and ``keep``, a zlib-compressed bitmap with a bit per line.
    An empty table gives an empty one.
    """
    spark = docs.sparkSession
    shared_dir(spark)  # makes a checkpoint folder known to a local session
    lines = stored(_identified(docs).mapInArrow(_line_keys(min_chars), _KEY), "line-keys")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("key1"), F.col("key2"), F.col("doc").desc()]
    ranged = (lines.where("key1 is not null").repartitionByRange(parts, *order)
              .sortWithinPartitions(*order, "line")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    owner, total = {}, Counter()
    edges = ranged.mapInArrow(_edges, "part long, key1 long, key2 long, docs long").collect()
    for e in sorted(edges, key=lambda e: e.part):
        owner.setdefault((e.key1, e.key2), e.part)
        total[e.key1, e.key2] += e.docs
    drops = ranged.mapInArrow(_repeats(owner, dict(total), min_docs),
                              "doc long, text_hash long, line int")
    return (lines.where("key1 is null").select("doc", "text_hash", F.col("line").alias("n_lines"))
            .unionByName(drops, allowMissingColumns=True)
            .groupBy("doc", "text_hash")
            .agg(F.max("n_lines").alias("n_lines"), F.collect_set("line").alias("lines"))
            .mapInArrow(_bitmap, "doc long, text_hash long, n_lines long, n_dropped long, keep binary"))


def kept_text(text: str | None, n_lines: int, keep: bytes) -> str:
    """A document's kept lines, joined as they were."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n_lines)
    return "\n".join(line for line, b in zip((text or "").split("\n"), bits) if b)


def with_kept_lines(docs: DataFrame, column: str = "kept_text") -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and the kept text in ``column``;
    these replace columns of the same names."""
    @F.pandas_udf("string")
    def applied(text, n_lines, n_dropped, keep):
        return text.where(n_dropped == 0, [kept_text(*x) if d else None for *x, d in
                                           zip(text, n_lines, keep, n_dropped)]).fillna("")

    maps = shared_line_bitmaps(docs)
    keyed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    return (keyed.join(maps, ["doc", "text_hash"])
            .withColumn("kept", applied("row.text", "n_lines", "n_dropped", "keep"))
            .select(*(F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped", column)),
                    "n_lines", "n_dropped", F.col("kept").alias(column)))


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with only the kept lines in ``text``, and ``n_chars``, if there
    is such a column, counted anew."""
    kept = with_kept_lines(docs.select(F.struct("*").alias("row"), "doc_id", "text"), "text")
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return kept.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them are dropped because other
    documents hold them too, and the SHA-256 of what stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_kept_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
