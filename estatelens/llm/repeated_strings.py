"""Removal of long byte strings that occur more than once in a corpus.

Follows prefix-free parsing. A rolling hash over eight bytes marks phrase
starts, so equal text is cut at equal places wherever it stands. Suffixes that
start a phrase are compared over all the text that the windows of the phrase
reach; this settles nearly every window of a repetitive text at the cost of a
phrase. Suffixes inside a phrase are compared one by one only where two equal
stretches begin or end. As windows have a fixed length, suffixes need to be
brought next to each other only when they agree over that length, so both are
ordered by a key of that prefix instead of by its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.blocks import SpanHash, U, byte_table, mix
from estatelens.llm.exchange import (QUESTIONS, Block, answered, answers, bucket_count,
                                     look_up, packed, questions, unpacked)

# Mean bytes of a phrase.
_PHRASE = 48
_SPREAD = U(0xD6E8FEB86659FD93)
_TABLE = byte_table(4, lower=False)
_OUTER, _INNER = U(0x9FB21C651E98DF25), U(0x2545F4914F6CDD1D)


class Phrases(NamedTuple):
    """Anchors are marked places with ``core`` bytes after them in their
    document. A phrase is [start, stop), restricted to where windows start."""
    anchors: np.ndarray
    anchor_keys: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    keys: np.ndarray
    hashed: SpanHash


def _parse(block: Block, length: int) -> Phrases:
    data, offsets, core = block.data, block.offsets, _core(length)
    hashed = SpanHash(data, _TABLE)
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return Phrases(none, none.astype(U), none, none, none.astype(U), hashed)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    marks = np.flatnonzero(eight * _SPREAD < U((1 << 64) // _PHRASE))
    anchors = marks[marks + core <= offsets[np.searchsorted(offsets, marks, "right")]]
    heads = offsets[:-1][np.diff(offsets) >= length]
    starts = np.union1d(anchors, heads)
    end = offsets[np.searchsorted(offsets, starts, "right")]
    stops = np.minimum(np.append(starts[1:], len(data)), end - length + 1)
    some = stops > starts
    starts, stops, end = starts[some], stops[some], end[some]
    return Phrases(anchors, mix(hashed(anchors, anchors + core) ^ _INNER), starts, stops,
                   mix(hashed(starts, np.minimum(stops - 1 + length, end)) ^ _OUTER), hashed)


def _core(length: int) -> int:
    return max(8, length // 3)


def _phrase_questions(length: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in unpacked(batch):
                p = _parse(block, length)
                keys, counts = np.unique(np.concatenate([p.anchor_keys, p.keys]), return_counts=True)
                yield questions(block.number, keys, counts, buckets)
    return run


def _open_windows(block: Block, length: int, said: pa.Scalar
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of windows that phrases settle as repeated, starts of those still
    to be compared, and the keys of the latter."""
    p, known = _parse(block, length), answered(said)
    count = np.abs(look_up(p.anchor_keys, known, 1))
    of_phrase = look_up(p.keys, known, 1)
    times, leads = np.abs(of_phrase), of_phrase < 0
    # A window that holds an anchor found nowhere else is not repeated.
    lonely = np.zeros(len(block.data) + 1, np.int32)
    lonely[p.anchors[count == 1] + 1] = 1
    lonely = np.cumsum(lonely, dtype=np.int32)
    # If an anchor in all windows of a phrase is no commoner than the phrase
    # with its surroundings, these windows occur nowhere but there.
    reach = length - _core(length)
    at = np.searchsorted(p.anchors, p.stops - 1)
    last = np.searchsorted(p.anchors, p.starts + reach, "right")
    closed = np.zeros(len(at), bool)
    while (at < last).any():
        closed |= (at < last) & (count[np.minimum(at, len(count) - 1)] == times)
        at = at + 1
    size = p.stops - p.starts
    begin = np.cumsum(size) - size
    windows = np.arange(size.sum()) + np.repeat(p.starts - begin, size)
    settled = np.repeat(times > 1, size)
    ask = np.repeat((times == 1) | (leads & ~closed), size)
    ask &= lonely[windows + reach + 1] == lonely[windows]
    open_ = windows[ask]
    return windows[settled], open_, p.hashed(open_, open_ + length)


def _window_questions(length: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, said in zip(unpacked(batch), batch.column("answers")):
                _, _, keys = _open_windows(block, length, said)
                yield questions(block.number, *np.unique(keys, return_counts=True), buckets)
    return run


def _removed(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, said, more in zip(unpacked(batch), batch.column("answers"), batch.column("more")):
                n = len(block.data)
                settled, open_, keys = _open_windows(block, length, said)
                change = np.zeros(n + 1, np.int32)
                for found in (settled, open_[np.abs(look_up(keys, answered(more), 1)) > 1]):
                    change[found] += 1
                    change[found + length] -= 1
                covered = np.zeros(n + 2, bool)
                covered[1:-1] = np.cumsum(change[:-1]) > 0
                edge = np.zeros(n + 1, bool)
                edge[block.offsets] = True
                starts = np.flatnonzero(covered[1:] & (~covered[:-1] | edge))
                ends = np.flatnonzero(covered[:-1] & (~covered[1:] | edge))
                keep = ~covered[1:-1]
                kept = np.concatenate([[0], np.cumsum(keep)])[block.offsets]
                rest = block.data[keep]
                of_doc = np.searchsorted(starts, block.offsets).astype(np.int32)
                base = np.repeat(block.offsets[:-1], np.diff(of_doc))
                yield pa.RecordBatch.from_arrays(
                    [block.doc_id, pa.array(np.diff(block.offsets)),
                     pa.ListArray.from_arrays(pa.array(of_doc), pa.StructArray.from_arrays(
                         [pa.array(starts - base), pa.array(ends - base)], ["start", "end"])),
                     pa.array([rest[a:b].tobytes() for a, b in zip(kept[:-1], kept[1:])], pa.binary())],
                    ["doc_id", "n_bytes", "removed", "kept"])
    return run


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which also
    starts anywhere else, in another document or the same one.

    Texts count as UTF-8 bytes, strings never cross documents, and all of them
    are judged on the input. ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored. A null text is empty. Rows that repeat an id are
    documents of their own, and a null id stays null. An empty table gives an
    empty one. Strings are compared by 64-bit hashes.

    Returns a row per document: ``doc_id``, ``n_bytes``, ``removed`` (spans as
    array of start and end, in bytes) and ``kept`` (the other bytes, joined).
    """
    if length < 24:
        raise ValueError("length must be at least 24 bytes")
    blocks = packed(docs)
    size = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    phrases = answers(blocks.mapInArrow(
        _phrase_questions(length, bucket_count(2 * size / _PHRASE)), QUESTIONS))
    parsed = blocks.join(phrases, "block", "left")
    windows = answers(parsed.mapInArrow(
        _window_questions(length, bucket_count(size / 8)), QUESTIONS))
    return (parsed.join(windows.withColumnRenamed("answers", "more"), "block", "left")
            .mapInArrow(_removed(length), "doc_id long, n_bytes long, "
                        "removed array<struct<start:long,end:long>>, kept binary"))


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many of them lie in strings of 400 bytes
    that occur elsewhere, in how many runs, and the SHA-256 of the rest."""
    done = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return done.select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
