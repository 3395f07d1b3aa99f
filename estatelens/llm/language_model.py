"""Scores of texts under an n-gram model that is learned from the corpus.

Counts of word pairs are kept in log-frequency Bloom filters: a pair seen c
times is entered once for each level up to the logarithm of c, and its level is
read back by probing for one level after the other. A filter of all pairs would
outgrow what can be sent to every worker, so it is cut into slices of bounded
size by hash range. Blocks of documents send their distinct pairs and words to
the slices, each of which learns from them and answers them at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.blocks import SpanHash, U, byte_table, mix, word_spans
from estatelens.llm.exchange import Block, answers, bucket_count, packed, unpacked

_TABLE = byte_table(5)
_END = U(0xE7037ED1A0B428DB)
_BLOCK = 2 << 20
#: How much a text may lean on word pairs. Each weight gives a model, and the
#: probability of a text is their mean, so a text of its own kind loses little.
PAIR_WEIGHTS = (0.0, 0.15, 0.5, 0.9)


class LogFrequencyFilter:
    """Bloom filter of (key, level). Level q stands for a count of at least
    ``2 ** (q - 1)``; it is never read too low, and rarely too high."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, bits_per_entry: int = 20, probes: int = 6):
        levels = np.where(counts > 0, np.frexp(counts.astype(float))[1], 0)
        self._probes = probes
        self._mask = U((1 << int(max(64, levels.sum() * bits_per_entry) - 1).bit_length()) - 1)
        bits = np.zeros(int(self._mask) + 1, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for place in self._places(keys[levels >= level], level):
                bits[place] = True
        self._bits = np.packbits(bits, bitorder="little")

    def _places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        x = mix(keys.astype(U) + (U(level) << U(40)))
        step = (x >> U(32)) | U(1)
        for _ in range(self._probes):
            yield x & self._mask
            x = x + step

    def levels(self, keys: np.ndarray) -> np.ndarray:
        out, rest, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
        while len(rest):
            level += 1
            there = np.ones(len(rest), bool)
            for place in self._places(keys[rest], level):
                there &= (self._bits[place >> U(3)] >> (place & U(7)).astype(np.uint8)) & 1 > 0
            rest = rest[there]
            out[rest] = level
        return out


class Words(NamedTuple):
    """Distinct words and pairs of a block, and which of them each token is. A
    document's tokens are its words and an end; the first follows an end."""
    words: np.ndarray
    word: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray
    first: np.ndarray
    held_out: np.ndarray


def held_out(doc_id: int | None, folds: int, fold: int) -> bool:
    """Whether the CRC-32 of the id as text falls into the fold kept for tests."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold


def _words(block: Block, folds: int, fold: int) -> Words:
    starts, ends, first = word_spans(block.data, block.offsets)
    docs = len(block.offsets) - 1
    first = first + np.arange(docs + 1)
    tokens = np.full(first[-1], _END)
    is_word = np.ones(len(tokens), bool)
    is_word[first[1:] - 1] = False
    tokens[is_word] = SpanHash(block.data, _TABLE)(starts, ends)
    before = np.append(_END, tokens[:-1])
    words, word = np.unique(tokens, return_inverse=True)
    pairs, pair = np.unique(mix(before * U(3) + tokens), return_inverse=True)
    out = np.array([held_out(i, folds, fold) for i in block.doc_id.to_pylist()], bool)
    return Words(words, word, pairs, pair, first, out)


def _cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of the equal ranges of the hash space starts in sorted keys."""
    edges = [(i << 64) // buckets for i in range(1, buckets)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(edges, U)), [len(keys)]]).astype(int)


_ASKED = "bucket int, block long, words binary, counts binary, pairs binary, pair_counts binary"


def _ask(buckets: int, folds: int, fold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in unpacked(batch):
                w = _words(block, folds, fold)
                learn = np.repeat(~w.held_out, np.diff(w.first))
                columns = [pa.array(np.arange(buckets, dtype=np.int32)),
                           pa.array(np.full(buckets, block.number))]
                for keys, of, kind in ((w.words, w.word, "<u8"), (w.pairs, w.pair, "<u4")):
                    at = _cuts(keys, buckets)
                    for x in (keys.astype(kind), np.bincount(of[learn], minlength=len(keys)).astype("<u4")):
                        columns.append(pa.array([x[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "block", "words", "counts", "pairs", "pair_counts"])
    return run


def _learn(table: pa.Table) -> pa.Table:
    """Count what the blocks sent to a slice and answer them."""
    def read(column: str, kind: str) -> tuple[np.ndarray, np.ndarray]:
        parts = [np.frombuffer(x.as_buffer(), kind) for x in table.column(column)]
        return np.concatenate(parts), np.cumsum([0] + [len(p) for p in parts])

    def total(keys: str, kind: str, counts: str):
        sent, at = read(keys, kind)
        known, of = np.unique(sent, return_inverse=True)
        return known, of, np.bincount(of, read(counts, "<u4")[0], len(known)).astype(np.int64), at, sent

    def cut(x: np.ndarray, at: np.ndarray) -> pa.Array:
        return pa.array([x[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())

    _, of, counts, at, _ = total("words", "<u8", "counts")
    pairs, _, pair_counts, pair_at, sent = total("pairs", "<u4", "pair_counts")
    levels = LogFrequencyFilter(pairs, pair_counts).levels(sent)
    same = np.ones(table.num_rows, np.int64)
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"),
                     "counts": cut(counts[of].astype("<u8"), at), "levels": cut(levels, pair_at),
                     "tokens": same * counts.sum(), "known": same * np.count_nonzero(counts)})


def _score(folds: int, fold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, said in zip(unpacked(batch), batch.column("answers")):
                w = _words(block, folds, fold)
                said = said.values.take(pa.compute.sort_indices(said.values.field("bucket")))
                join = lambda c, kind: np.frombuffer(b"".join(said.field(c).to_pylist()), kind)
                count = join("counts", "<u8")[w.word].astype(float)
                level = join("levels", np.uint8)[w.pair].astype(int)
                tokens, known = (int(said.field(c).to_numpy().sum()) for c in ("tokens", "known"))
                single = (count + 1) / (tokens + known + 1)
                before = np.append(0.0, count[:-1])
                before[w.first[:-1]] = count[w.first[1:] - 1]
                seen = np.where(level > 0, np.ldexp(1.0, level - 1), 0)
                pair = np.where(before > 0, np.minimum(1, seen / np.maximum(before, 1)), single)
                by_doc = lambda x: np.add.reduceat(x, w.first[:-1])
                scores = np.array([by_doc(np.log10((1 - p) * single + p * pair)) for p in PAIR_WEIGHTS])
                best = scores.max(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [block.doc_id, pa.array(w.held_out), pa.array(np.diff(w.first)),
                     pa.array(by_doc((count > 0).astype(np.int64))),
                     pa.array(np.full(len(best), tokens)), pa.array(by_doc(np.log10(single))),
                     pa.array(best + np.log10((10 ** (scores - best)).mean(axis=0)))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, folds: int = 7, held_out_fold: int = 2) -> DataFrame:
    """Log10 probability of each text under single words and under word pairs.

    Texts are lower-cased (A-Z) and split at ASCII white space; an end follows
    the words of each. Counts come from the documents for which the CRC-32 of
    ``doc_id`` as text, modulo ``folds``, is not ``held_out_fold``. ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored. A null text is
    empty, rows that repeat an id count each, and a row without an id is learned
    from. An empty table gives an empty one.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    were learned), ``train_tokens``, ``base_score`` (single words with add-one
    smoothing) and ``score`` (word pairs mixed with them).
    """
    blocks = packed(docs, _BLOCK)
    size = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    said = answers(blocks.mapInArrow(_ask(bucket_count(size / 5), folds, held_out_fold), _ASKED), _learn,
                   "block long, bucket int, counts binary, levels binary, tokens long, known long")
    return blocks.join(said, "block").mapInArrow(
        _score(folds, held_out_fold), "doc_id long, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its log10 probabilities; a seventh of the documents
    is scored without being learned from."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
