"""Packing of tokenised documents into fixed-length training sequences.

Tokenising runs where the text is read and leaves only a short row per piece,
so the packing shuffles lengths, not text. Pieces are spread by hash over
groups of about ``group_pieces``; each group is packed on its own by
bounded-space online best-fit, so the number of sequences that stay partly
filled is small against those that a group fills.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.blocks import stored

SEPARATOR_ID = 0
# White space as tokenizers see it; str.split also splits at \x1c-\x1f.
_WORDS = re.compile("[^\t-\r \x85\xa0  -     　]+")
_ODD_SPACE = re.compile("[\x1c-\x1f]")
# Letters, then punctuation: two units that the vocabulary never joins.
_PLAIN = re.compile(r"([A-Za-z]+)([.,!?;:|]*)")
_CACHED_WORDS = 800_000

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of texts for a tokenizer that never joins words across white
    space. Ids are looked up by word, and a batch's new words are encoded
    together, as the same words return again and again."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._model = Tokenizer.from_file(path)
        self._ids: dict[str, bytes] = {}

    def _unit(self, text: str) -> bytes:
        """Ids of a run of lower-case ASCII letters or of punctuation, which
        needs no normalisation or splitting."""
        if text not in self._ids:
            ids = [t.id for t in self._model.model.tokenize(text)]
            self._ids[text] = np.array(ids, "<u4").tobytes()
        return self._ids[text]

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._ids) > _CACHED_WORDS:
            self._ids.clear()
        known = self._ids
        split = [_WORDS.findall(t) if _ODD_SPACE.search(t) else t.split() for t in texts]
        new = []
        for word in {w for words in split for w in words if w not in known}:
            plain = _PLAIN.fullmatch(word)
            if plain:
                stem, marks = plain[1].lower(), plain[2]
                known[word] = self._unit(stem) + (self._unit(marks) if marks else b"")
            else:
                new.append(word)
        for start in range(0, len(new), 20_000):
            part = new[start:start + 20_000]
            for word, e in zip(part, self._model.encode_batch_fast(part, add_special_tokens=False)):
                known[word] = np.array(e.ids, "<u4").tobytes()
        for words in split:
            yield b"".join(map(known.__getitem__, words))


_tokenizers: dict[str, WordTokenizer] = {}  # kept while a worker is reused


def _pieces(path: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = _tokenizers.setdefault(path, None) or WordTokenizer(path)
        _tokenizers[path] = encode
        end = np.array([SEPARATOR_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc, ids in zip(part.column("doc_id").to_pylist(), encode(texts)):
                    ids += end
                    for k, start in enumerate(range(0, len(ids), 4 * length)):
                        piece = ids[start:start + 4 * length]
                        rows.append((doc, k, start // 4, len(piece) // 4, zlib.crc32(piece)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def best_fit(lengths: np.ndarray, size: int, open_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, placed in the given order.

    At most ``open_bins`` bins are open. Bit f of ``free`` is set while an open
    bin has f places left. A length goes to the bin that it leaves fullest; if
    none has room, a new bin opens, and the fullest one closes for it when all
    are in use.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, at, opened, made = 0, [[] for _ in range(size + 1)], 0, 0
    for i, n in enumerate(lengths.tolist()):
        fits = free >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            chosen = at[room].pop()
            if not at[room]:
                free ^= 1 << room
        else:
            if opened == open_bins:
                fullest = (free & -free).bit_length() - 1
                at[fullest].pop()
                if not at[fullest]:
                    free ^= 1 << fullest
                opened -= 1
            room, chosen = size, made
            made += 1
            opened += 1
        bins[i], offsets[i] = chosen, size - room
        if room == n:
            opened -= 1
        else:
            at[room - n].append(chosen)
            free |= 1 << (room - n)
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048,
                   open_bins: int = 32_768, group_pieces: int = 50_000) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens.

    A document is its token ids followed by id 0. Only a longer one is cut,
    into pieces of ``length`` tokens and a last shorter one. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored. A null or empty text is
    the closing id alone, rows that repeat an id are packed each, and a null id
    stays null. An empty table gives an empty one.

    ``tokenizer`` is the path of a vocabulary file whose words end at white
    space, readable by every worker.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (ids of its
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (its place in the sequence).
    """
    pieces = stored(docs.select(F.col("doc_id").cast("long"), "text")
                    .mapInArrow(_pieces(tokenizer, length), _PIECE), "pieces")
    groups = max(1, round(pieces.count() / group_pieces))

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        # Long pieces first: short ones then fill what is left over.
        rows = rows.sort_by([("length", "descending"), ("ids_crc32", "ascending"),
                             ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = best_fit(rows.column("length").to_numpy(), length, open_bins)
        return (rows.drop_columns(["group"])
                .append_column("sequence_id", pa.array(bins + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offsets)))

    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("group").applyInArrow(pack, _PIECE + ", sequence_id long, offset long"))


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into training sequences of 2048 tokens, with the
    vocabulary word_bpe_49k.json of the folder that TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
