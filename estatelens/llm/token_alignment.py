"""Alignment of two tokenizers' tokens over the same texts.

Both cut a text's bytes, and places where both cut split their tokens into
groups. Most groups hold one token of each, so the search follows a diagonal:
it compares ever longer stretches of the two lists of token ends at the current
shift between them, jumps those that agree, and resolves a group token by token
only where they differ, which gives the next shift.

How often two tokens meet is counted over the whole corpus. A task sends each
pair of tokens once for a few megabytes of text, with the number of documents
that hold it, so traffic follows the text and no common pair floods a task.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.blocks import stored, text_blocks

_BLOCK = 2 << 20
_UNIT = re.compile(" +[^ ]*")
# Around these, the first tokenizer splits white space by what follows it.
_ODD_SPACE = re.compile(r"\s (?:\s|\Z)")
_CACHED_UNITS = 400_000
_LONGEST_CACHED = 64


class TokenizerPair:
    """Token ids of texts under a byte-level BPE vocabulary (a) and a
    SentencePiece one (b).

    Neither joins tokens across a space that follows other text, so units from
    space to space are encoded once and looked up when they return."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self._a = Tokenizer.from_file(a_path)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=b_path)
        self._units: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        self._changed: set[str] = set()
        # Every byte stands as one character in the first vocabulary.
        self.a_sizes = np.array([len(self._a.id_to_token(i) or "") for i in range(self._a.get_vocab_size())])
        self._b_bytes = [self._piece(i) for i in range(self._b.get_piece_size())]
        self.b_sizes = np.array([len(b) for b in self._b_bytes])
        self.words = [b"%d%c" % (i, end) for size, ends in ((len(self.a_sizes), b",|"), (len(self.b_sizes), b",;"))
                      for i in range(size) for end in ends]

    def _piece(self, i: int) -> bytes:
        if self._b.is_byte(i):
            return bytes([int(self._b.id_to_piece(i)[3:-1], 16)])
        return self._b.id_to_piece(i).replace("▁", " ").encode()

    def _encode_a(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._a.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, units: list[str]) -> None:
        for start in range(0, len(units), 20_000):
            part = units[start:start + 20_000]
            self._units[0].update(zip(part, self._encode_a(part)))
            for unit, ids in zip(part, self._b.encode([u[1:] for u in part], num_threads=1)):
                if unit == " ":  # no space is added to an empty text
                    ids = [self._b.piece_to_id("▁")]
                self._units[1][unit] = array("I", ids).tobytes()
                if b"".join([self._b_bytes[i] for i in ids]) != unit.encode():
                    self._changed.add(unit)

    def __call__(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes]]:
        """Ids of a space and the text as unsigned 32-bit numbers.
        Both are empty for an empty text and one that (b) changes."""
        split = [_UNIT.findall(" " + t) if t else [] for t in texts]
        a, b = self._units
        if len(a) > _CACHED_UNITS:
            a.clear(), b.clear(), self._changed.clear()
        new = list({u for units in split for u in units if u not in a})
        self._learn(new)
        for text, units in zip(texts, split):
            if not self._changed.isdisjoint(units):
                yield b"", b""
            elif text and _ODD_SPACE.search(" " + text):
                yield self._encode_a([" " + text])[0], b"".join(map(b.__getitem__, units))
            else:
                yield b"".join(map(a.__getitem__, units)), b"".join(map(b.__getitem__, units))
        for unit in new:
            if len(unit) > _LONGEST_CACHED:
                del a[unit], b[unit]
                self._changed.discard(unit)


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each group its end in either list: the number of tokens up to there.
    ``a`` and ``b`` hold the rising ends of tokens and finish alike."""
    starts, stops, shifts = [], [], []
    i = j = 0
    while i < len(a):
        # The two sides differ: catch up token by token until both cut.
        here, there = a[i], b[j]
        while here != there:
            if here < there:
                i += 1
                here = a[i]
            else:
                j += 1
                there = b[j]
        starts.append(i)
        shifts.append(j - i)
        i, j, step = i + 1, j + 1, 1
        # Tokens now pair up at this shift: jump twice as far each time.
        while i < len(a) and a[i] == b[j]:
            run = a[i:i + step]
            if run == b[j:j + step]:
                i, j, step = i + len(run), j + len(run), 2 * step
            else:
                i, j, step = i + 1, j + 1, 1
        stops.append(i)
    first, shift = np.array(starts, np.int64), np.array(shifts, np.int64)
    size = np.array(stops, np.int64) - first
    of_a = np.arange(1, size.sum() + 1) + np.repeat(first - (np.cumsum(size) - size), size)
    return of_a, of_a + np.repeat(shift, size)


class Aligned(NamedTuple):
    """Tokens and groups of a block of documents. Offsets hold the place of each
    document's first token or group, and the end."""
    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    a_offsets: np.ndarray
    b_offsets: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray
    offsets: np.ndarray


def align(pair: TokenizerPair, texts: list[str | None]) -> Aligned:
    ids = list(zip(*pair(texts)))
    (a, b), (a_offsets, b_offsets) = zip(*[
        (np.frombuffer(b"".join(x), np.uint32).astype(np.int64), np.cumsum([0] + [len(t) // 4 for t in x])) for x in ids])
    a_ends, b_ends = np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b])
    a_groups, b_groups = common_ends(a_ends.tolist(), b_ends.tolist())
    offsets = np.searchsorted(a_groups, a_offsets, "right")
    return Aligned(a, b, a_ends, b_ends, a_offsets, b_offsets, a_groups, b_groups, offsets)


def digests(pair: TokenizerPair, x: Aligned) -> list[str]:
    """SHA-256 of each document's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    last_a, last_b = np.zeros(len(x.a), np.int64), np.zeros(len(x.b), np.int64)
    last_a[x.a_groups - 1] = last_b[x.b_groups - 1] = 1
    size_a, size_b = np.diff(x.a_groups, prepend=0), np.diff(x.b_groups, prepend=0)
    words = np.empty(len(x.a) + len(x.b), np.int64)
    words[np.arange(len(x.a)) + np.repeat(x.b_groups - size_b, size_a)] = 2 * x.a + last_a
    words[np.arange(len(x.b)) + np.repeat(x.a_groups, size_b)] = 2 * (len(pair.a_sizes) + x.b) + last_b
    ends = x.a_offsets + x.b_offsets
    return [hashlib.sha256(b"".join(map(pair.words.__getitem__, words[s:e].tolist()))[:-1]).hexdigest()
            if e > s else "" for s, e in zip(ends[:-1], ends[1:])]


_pairs: dict[tuple[str, str], TokenizerPair] = {}  # kept while a worker is reused


def _pair(*paths: str) -> TokenizerPair:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if paths not in _pairs:
        _pairs[paths] = TokenizerPair(*paths)
    return _pairs[paths]


def _aligned_blocks(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]
                    ) -> Iterator[tuple[pa.Array, TokenizerPair, Aligned]]:
    pair = _pair(*paths)
    for batch in batches:
        column = batch.column("text")
        for first, last, _, _ in text_blocks(column, _BLOCK):
            rows = last - first
            yield batch.column("doc_id").slice(first, rows), pair, align(pair, column.slice(first, rows).to_pylist())


def _groups(paths: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, x in _aligned_blocks(batches, paths):
            def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
            size = np.diff(x.offsets)
            yield pa.RecordBatch.from_arrays(
                [ids, lists(x.a, x.a_offsets), lists(x.b, x.b_offsets),
                 lists(x.a_groups - np.repeat(x.a_offsets[:-1], size), x.offsets),
                 lists(x.b_groups - np.repeat(x.b_offsets[:-1], size), x.offsets)],
                ["doc_id", "a", "b", "a_groups", "b_groups"])
    return run


def token_groups(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """The tokens of each document under two vocabularies, and where both cut it.

    ``a_path`` names a byte-level BPE vocabulary, ``b_path`` a SentencePiece
    model, both readable by every worker; strings of special tokens count as
    plain text. The first reads a space and the text, as the second adds that
    space itself. ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored. A text that is null, empty or changed by the second vocabulary has
    no tokens. Rows that repeat an id are documents of their own, a null id stays
    null, and an empty table gives an empty one.

    Returns ``doc_id``, the ids ``a`` and ``b``, and for each group its end in
    either list (``a_groups``, ``b_groups``).
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _groups((a_path, b_path)),
        "doc_id long, a array<int>, b array<int>, a_groups array<int>, b_groups array<int>")


_DOCUMENT = "struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>"
_LINKED = f"block long, docs array<{_DOCUMENT}>, pairs array<long>, holders array<int>, n_uses long, uses binary"


def _pack(numbers: np.ndarray) -> bytes:
    """Bytes of equal weight stand together, so the zeros cost nothing."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.Codec("zstd", 1).compress(planes.tobytes(), asbytes=True)


def _unpack(data: pa.Buffer, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.Codec("zstd").decompress(data, 8 * count), np.uint8).reshape(8, count)
    return np.ascontiguousarray(planes.T).view("<u8").ravel().astype(np.int64)


def _links(paths: tuple[str, str]):
    """A row per block: its documents, the distinct pairs of tokens that meet in
    it, the number of documents that hold each, and which document holds which
    pair how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for ids, pair, x in _aligned_blocks(batches, paths):
            # Each stretch between neighbouring cuts lies in one token of each.
            cuts = np.sort(np.concatenate([x.a_ends, x.b_ends]), kind="stable")
            cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])] if len(cuts) else cuts
            at = np.searchsorted(x.a_ends, cuts)
            met = x.a[at] << 32 | x.b[np.searchsorted(x.b_ends, cuts)]
            doc = np.searchsorted(x.a_offsets, at, "right") - 1
            pairs, place = np.unique(met, return_inverse=True)
            uses, times = np.unique(doc * len(pairs) + place, return_counts=True)
            holders = np.bincount(uses % max(1, len(pairs)), minlength=len(pairs))
            counts = [np.diff(x.a_offsets), np.diff(x.b_offsets), np.diff(x.offsets),
                      np.bincount(doc, minlength=len(ids))]
            rows = pa.StructArray.from_arrays(
                [ids, *map(pa.array, counts), pa.array(digests(pair, x), pa.string())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), whole(rows), whole(pa.array(pairs, pa.int64())),
                 whole(pa.array(holders, pa.int32())), pa.array([len(uses)]),
                 pa.array([_pack(np.concatenate([np.diff(uses, prepend=0), times]))], pa.binary())],
                ["block", "docs", "pairs", "holders", "n_uses", "uses"])
            number += 1
    return run


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            docs = batch.column("docs")[row].values
            best = total = np.zeros(len(docs), np.int64)
            if batch.column("said")[row].is_valid:
                said = batch.column("said")[row].values
                order = np.argsort(said.field("pair").to_numpy())
                count = said.field("count").to_numpy()[order]
                highest = said.field("highest").to_numpy()[order]
                n = batch.column("n_uses")[row].as_py()
                uses, times = np.split(_unpack(batch.column("uses")[row].as_buffer(), 2 * n), [n])
                doc, place = np.divmod(np.cumsum(uses), len(count))
                # Whole numbers below 2^53 add up exactly.
                best = np.bincount(doc, times * (count == highest)[place], len(docs)).astype(np.int64)
                total = np.bincount(doc, times * count[place], len(docs)).astype(np.int64)
            names = [f.name for f in docs.type]
            yield pa.RecordBatch.from_arrays(
                [docs.field(i) for i in range(len(names))] + [pa.array(best), pa.array(total)],
                names + ["n_best", "count_sum"])


def token_links(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How well two vocabularies map onto each other in each document.

    A link is an occurrence of a token of either vocabulary that share a byte. A
    pair of ids counts as often as documents of the whole table hold it linked.
    Odd rows are treated as in ``token_groups``.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``groups_sha256`` (of the groups as text, empty without tokens), ``n_best``
    (links with the highest count of their first id, ties included) and
    ``count_sum`` (over links).
    """
    blocks = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                    .mapInArrow(_links((a_path, b_path)), _LINKED), "token-links")
    held = blocks.select("block", F.explode(F.arrays_zip("pairs", "holders")).alias("x")).select("block", "x.*")
    counts = held.groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("count"))
    # An id meets at most all ids of the other vocabulary.
    same = Window.partitionBy(F.shiftright("pair", 32))
    counts = stored(counts.withColumn("highest", F.max("count").over(same)), "pair-counts")
    said = (blocks.select("block", F.explode("pairs").alias("pair")).join(counts, "pair")
            .groupBy("block").agg(F.collect_list(F.struct("pair", "count", "highest")).alias("said")))
    return blocks.select("block", "docs", "n_uses", "uses").join(said, "block", "left").mapInArrow(
        _scored, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                 "n_best long, count_sum long")


def vocabulary_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align byte_bpe_50k.json with piece_bpe_32k.model, of the folder that
    TOKENIZER_DIR names, over all documents."""
    files = os.environ["TOKENIZER_DIR"]
    return token_links(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(files, "byte_bpe_50k.json"),
                       os.path.join(files, "piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
