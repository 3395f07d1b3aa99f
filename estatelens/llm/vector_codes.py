"""Compression of vectors into short codes, one codebook entry per part.

A vector is cut into parts, and each part is replaced by the nearest entry of
its codebook. Most entries can't be nearest anywhere near a part: space is cut
into a coarse grid, and for each cell that occurs, a task remembers the entries
whose least distance to the cell doesn't exceed the smallest greatest one. Only
those are measured, so results are the same as for all entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.blocks import stored

_CHUNK = 8192
_CACHED_CELLS = 200_000


class NearestEntry:
    """Finds the nearest of a codebook's entries, the first one on a tie."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        # A cell about half as wide as the entries are apart on one axis.
        apart = (np.ptp(entries, axis=0).max() + 1) / len(entries) ** (1 / entries.shape[1]) if len(entries) else 1
        self._shift = int(np.log2(max(1.0, apart / 2)))
        self._clear()

    def _clear(self) -> None:
        self._cells: dict[bytes, int] = {}
        self._known = np.zeros((0, len(self._entries)), np.int16)

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell the entries that can be nearest to a point in it, in
        order, the last one repeated."""
        low = (cells << self._shift)[:, None, :]
        high = low + (1 << self._shift) - 1
        below, above = low - self._entries, self._entries - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
        near = least <= most.min(axis=1)[:, None]
        order = np.argsort(~near, axis=1, kind="stable")
        last = near.sum(1) - 1
        place = np.minimum(np.arange(near.shape[1]), last[:, None])
        return np.take_along_axis(order, place, 1).astype(np.int16)

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of each point."""
        cells = np.ascontiguousarray(points >> self._shift)
        keys, back = np.unique(cells.view(f"V{8 * cells.shape[1]}").ravel(), return_inverse=True)
        if len(self._cells) > _CACHED_CELLS:
            self._clear()
        names = [k.tobytes() for k in keys]
        new = [n for n in names if n not in self._cells]
        if new:
            self._cells.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            fresh = np.frombuffer(b"".join(new), np.int64).reshape(len(new), -1)
            self._known = np.concatenate([self._known] + [
                self._candidates(fresh[i:i + 1024]) for i in range(0, len(fresh), 1024)])
        options = self._known[np.array([self._cells[n] for n in names])][back]
        best = options[:, 0].astype(np.int64)
        error = ((points - self._entries[best]) ** 2).sum(1)
        there = np.arange(len(points))
        for k in range(1, options.shape[1]):
            there = there[options[there, k] != options[there, k - 1]]
            if not len(there):
                break
            entry = options[there, k]
            found = ((points[there] - self._entries[entry]) ** 2).sum(1)
            closer = found < error[there]
            best[there[closer]], error[there[closer]] = entry[closer], found[closer]
        return best, error


def _points(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Part, vector, component. Shorter vectors end in zeros."""
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(size), parts * width), np.int64)
    out[np.arange(parts * width) < size[:, None]] = column.flatten().to_numpy()
    return np.ascontiguousarray(out.reshape(len(size), parts, width).swapaxes(0, 1))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _CHUNK):
            yield batch.slice(at, _CHUNK)


def _sums(books: np.ndarray):
    """Sums and counts of the points nearest to each entry, once per task."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(b) for b in books]
        total, count = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in _chunks(batches):
            for p, points in enumerate(_points(batch.column("values"), parts, width)):
                best, _ = nearest[p](points)
                np.add.at(total[p], best, points)
                count[p] += np.bincount(best, minlength=entries)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]),
             pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "count", "total"])
    return run


def _coded(books: np.ndarray):
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(b) for b in books]
        for batch in _chunks(batches):
            found = [near(points) for near, points in zip(nearest, _points(batch.column("values"), parts, width))]
            codes = np.array([f[0] for f in found], np.int32).T.ravel()
            edges = np.arange(0, len(codes) + 1, parts, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.ListArray.from_arrays(pa.array(edges), pa.array(codes)),
                 pa.array(sum(f[1] for f in found), pa.int64())], ["vec_id", "label", "codes", "error"])
    return run


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                     scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """A short code for each vector, and the codebooks that it refers to.

    Components count as ``floor(scale * x)``, which must stay below 2^28 either
    way so that distances are exact. A vector is cut into ``parts`` equal
    consecutive parts. Each part's codebook starts as that part of the
    ``entries`` smallest ``vec_id`` (fewer, if there are fewer vectors). In each
    of the ``rounds``, every entry moves to the mean of the parts nearest to it,
    rounded down; an entry without any stays.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Vectors that are null or hold null or non-finite components are left
    out. Rows that repeat an id are coded each, and rows with a null id last pick
    the starting entries. Vectors shorter than the longest end in zeros. An empty
    table gives an empty one and codebooks without entries.

    Returns a table of ``vec_id``, ``label``, ``codes`` (an entry per part) and
    ``error`` (the squared distance), and the codebooks as whole numbers by part,
    entry and place within the part.
    """
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    rows = stored(vectors.where(F.col("embedding").isNotNull() & sound).select(
        F.col("vec_id").cast("long"), "label", F.transform(x, lambda v: F.floor(v * scale)).alias("values")), "vectors")
    longest, most, least = rows.agg(
        F.max(F.size("values")), F.max(F.array_max("values")), F.min(F.array_min("values"))).first()
    if (most or 0) >= 1 << 28 or (least or 0) <= -1 << 28:
        raise ValueError("components times scale must stay below 2^28")
    width = max(1, -(-(longest or 0) // parts))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "values").select("values").limit(entries).toArrow()
    books = _points(first.column("values").combine_chunks(), parts, width)
    if len(first):
        for _ in range(rounds):
            # At most one row for each codebook entry reaches the driver.
            moved = rows.select("values").mapInArrow(
                _sums(books), "part long, entry long, count long, total array<long>").groupBy("part", "entry").agg(
                F.sum("count").alias("count"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total"))
            books = books.copy()
            for part, entry, count, total in moved.collect():
                books[part, entry] = [t // count for t in total]
    label = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(_coded(books), f"vec_id long, label {label}, codes array<int>, error long"), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code every embedding in 16 bytes, with its error, the error of all
    embeddings of the same label, and the SHA-256 of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    coded = stored(coded, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same")), "left").select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
