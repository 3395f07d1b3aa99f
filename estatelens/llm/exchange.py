"""Blocks of documents that ask about keys which all documents share.

A pass over a corpus often needs to know, for each of its many hashes, how
often the whole corpus holds it. Sending a row per hash costs far more than the
hash itself. Here documents are packed into blocks of about a megabyte. A block
sends each bucket of the hash space one row with all of its keys there, each
key once with its count, and gets one row back. As a block names a key once, the
commonest key adds one entry per block to its bucket, never one per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.blocks import BLOCK_BYTES, U, stored, text_blocks

_PACKED = "block long, doc_id array<long>, ends array<long>, text binary"
#: Keys that one bucket holds, about.
BUCKET_KEYS = 1_000_000


class Block(NamedTuple):
    """Documents of a block: their ids, joined bytes and offsets therein."""
    number: int
    doc_id: pa.Array
    data: np.ndarray
    offsets: np.ndarray


def _pack(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, codec = TaskContext.get().partitionId() << 32, pa.Codec("zstd", 1)
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text"), size):
                ids = batch.column("doc_id").slice(first, last - first)
                edge = pa.array([0, last - first], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays(edge, ids),
                     pa.ListArray.from_arrays(edge, pa.array(offsets[1:])),
                     pa.array([codec.compress(data.tobytes(), asbytes=True)], pa.binary())],
                    ["block", "doc_id", "ends", "text"])
                number += 1
    return run


def packed(docs: DataFrame, size: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id`` and ``text`` of all rows in stored blocks of ``size`` bytes."""
    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                  .mapInArrow(_pack(size), _PACKED), "text-blocks")


def unpacked(batch: pa.RecordBatch) -> Iterator[Block]:
    codec = pa.Codec("zstd")
    for row in range(batch.num_rows):
        ids, ends = (batch.column(c)[row].values for c in ("doc_id", "ends"))
        offsets = np.concatenate([[0], ends.to_numpy()]).astype(np.int64)
        data = codec.decompress(batch.column("text")[row].as_buffer(), int(offsets[-1]))
        yield Block(batch.column("block")[row].as_py(), ids, np.frombuffer(data, np.uint8), offsets)


def bucket_count(total_keys: float) -> int:
    return max(16, int(total_keys / BUCKET_KEYS) + 1)


def split_by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that puts distinct sorted keys by bucket, the buckets that have
    any, and where each one starts, with the end."""
    of = (keys % U(buckets)).astype(np.int64)
    order = np.argsort(of, kind="stable")
    there, starts = np.unique(of[order], return_index=True)
    return order, there, np.append(starts, len(keys))


def questions(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A row per bucket with the block's distinct keys and their counts."""
    order, there, at = split_by_bucket(keys, buckets)
    keys, counts = keys[order], counts[order].astype("<u4")
    cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(there), pa.array(np.full(len(there), block)), cut(keys), cut(counts)],
        ["bucket", "block", "keys", "counts"])


QUESTIONS = "bucket long, block long, keys binary, counts binary"


def _joined(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return np.concatenate(parts), np.array([len(p) for p in parts])


def _repeated(table: pa.Table) -> pa.Table:
    """For each block its keys that occur twice or more in all, with their
    counts; the count is negative in one of the blocks that hold the key."""
    # In order of blocks, so that all buckets choose the same ones.
    table = table.sort_by("block")
    keys, sizes = _joined(table.column("keys"), "<u8")
    counts, _ = _joined(table.column("counts"), "<u4")
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    total = np.add.reduceat(counts[order].astype(np.int64), first)
    size = np.diff(np.append(first, len(keys)))
    answer = np.repeat(np.minimum(total, 2**31 - 1), size)
    answer[first] *= -1
    back = np.empty(len(keys), "<i4")
    back[order] = answer
    keep = np.abs(back) > 1
    ends = np.cumsum(sizes)
    kept = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])]
    keys, back = keys[keep], back[keep]
    cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(kept[:-1], kept[1:])], pa.binary())
    return pa.table({"block": table.column("block"), "keys": cut(keys), "counts": cut(back)}).filter(
        pa.array(np.diff(kept) > 0))


def answers(asked: DataFrame, answer: Callable[[pa.Table], pa.Table] = _repeated,
            schema: str = "block long, keys binary, counts binary") -> DataFrame:
    """What the buckets say, a row per block that gets an answer."""
    # Spark would also pass the key to a function with a second parameter.
    said = asked.groupBy("bucket").applyInArrow(lambda table: answer(table), schema)
    names = [c for c in said.columns if c != "block"]
    return said.groupBy("block").agg(F.collect_list(F.struct(*names)).alias("answers"))


def answered(said: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and their counts from the answers to a block."""
    if not said.is_valid or not len(said.values):
        return np.zeros(0, U), np.zeros(0, np.int64)
    keys, _ = _joined(said.values.field("keys"), "<u8")
    counts, _ = _joined(said.values.field("counts"), "<i4")
    order = np.argsort(keys)
    return keys[order], counts[order].astype(np.int64)


def look_up(keys: np.ndarray, said: tuple[np.ndarray, np.ndarray], missing: int) -> np.ndarray:
    known, counts = said
    if not len(known):
        return np.full(len(keys), missing, np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, counts[at], missing)
