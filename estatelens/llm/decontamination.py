"""Documents that hold a benchmark question, also with other numbers or names.

Texts are turned into templates: numbers, capitalised words and units become
typed slots. Windows of a template are looked up in those of the benchmark, and
a question counts as held if nearly all of its windows are there with values
that fit together: what stands twice in the question must be replaced by the
same thing. A second template keeps capitalised words as words, so that a copy
in other case is found as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.blocks import SpanHash, U, byte_table, shingles, text_blocks, word_spans

UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml l gal ms s sec min h hr d kb mb gb tb w kw mw kwh v a ohm hz "
         "khz mhz ghz k c f pa kpa bar psi j kj cal kcal n px % ° °c °f $ € £ usd eur gbp meters metres miles feet "
         "inches grams kilograms pounds ounces liters litres gallons seconds minutes hours days weeks months years "
         "degrees percent dollars euros cents").split()
_MARKS = b".,;:!?\"'()"
_TABLE = byte_table(6, ignore=_MARKS)
_NUMBER, _NAME, _UNIT = U(11), U(12), U(13)
#: Windows of the benchmark that are sent to workers at a time (about 40 MB).
SLICE_WINDOWS = 1_000_000


class Templates(NamedTuple):
    """Template and value of each word, byte spans, and each document's words."""
    forms: tuple[np.ndarray, np.ndarray]
    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def _hash_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return np.sort(SpanHash(data, _TABLE)(np.concatenate([[0], ends[:-1]]), ends))


def _within(x: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each value stands in the sorted ``known``, or -1."""
    if not len(known):
        return np.full(len(x), -1)
    at = np.minimum(np.searchsorted(known, x), len(known) - 1)
    return np.where(known[at] == x, at, -1)


def _templates(data: np.ndarray, offsets: np.ndarray) -> Templates:
    starts, ends, first = word_spans(data, offsets)
    values = SpanHash(data, _TABLE)(starts, ends)
    total = lambda mask: np.concatenate([[0], np.cumsum(mask)])
    digits, letters = total((data >= 48) & (data <= 57)), total((data | 32 >= 97) & (data | 32 <= 122) | (data >= 128))
    number = (digits[ends] > digits[starts]) & (letters[ends] == letters[starts])
    upper = (data >= 65) & (data <= 90)
    upper[:-1] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)  # capital letters of Latin-1
    head = starts.copy()  # behind an opening mark
    head[np.isin(data[starts], list(_MARKS)) & (ends - starts > 1)] += 1
    unit = np.append(False, number[:-1]) & (_within(values, _hash_of(UNITS)) >= 0)
    plain = np.where(number, _NUMBER, np.where(unit, _UNIT, values))
    return Templates((plain, np.where(upper[head] & ~number & ~unit, _NAME, plain)), values, starts, ends, first)


class Questions(NamedTuple):
    """Benchmark windows in one form, sorted by key: the question and word at
    which each starts, and per question its id, words and number of windows."""
    keys: np.ndarray
    item: np.ndarray
    at: np.ndarray
    ids: list
    values: list[np.ndarray]
    slots: list[np.ndarray]
    windows: np.ndarray


def _windows(t: Templates, form: int, k: int):
    """Windows that hold a word besides slots."""
    keys, at, first = shingles(t.forms[form], t.first, k)
    words = np.concatenate([[0], np.cumsum(t.forms[form] > U(13))])
    stop = np.minimum(at + k, np.repeat(t.first[1:], np.diff(first)))
    some = words[stop] > words[at]
    return keys[some], at[some], np.concatenate([[0], np.cumsum(some)])[first]


def _questions(rows: list, k: int) -> list[Questions]:
    texts = pa.array([r.text for r in rows], pa.string())
    forms: list[list] = [[], []]
    for begin, _, data, offsets in text_blocks(texts, 1 << 40):
        t = _templates(data, offsets)
        for form in (0, 1):
            keys, at, first = _windows(t, form, k)
            item = np.repeat(np.arange(len(first) - 1), np.diff(first))
            order = np.argsort(keys, kind="stable")
            cut = lambda x: [x[a:b] for a, b in zip(t.first[:-1], t.first[1:])]
            forms[form] = Questions(keys[order], item[order], (at - t.first[item])[order], [r.item_id for r in rows],
                                    cut(t.values), cut(t.forms[form] <= U(13)), np.diff(first))
    return forms if rows else []


def _fitting(q: Questions, item: int, at: np.ndarray, place: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Which matched windows count. These are the ones with the question's own
    values, or, if more, those of a passage that replaces every value in one way.

    A window that the question holds twice matches at both words, so a passage is
    followed by the distance between its place and the question's word. Where
    words were put in or left out, it goes on at the nearest other distance."""
    same, passages = np.zeros(len(at), bool), []
    along: dict[int, int] = {}  # the passage at each distance
    ending: dict[int, int] = {}  # the latest passage that ends at each word
    ends: list[tuple[int, int]] = []
    for i in np.lexsort((at, place)).tolist():
        a, p = int(at[i]), int(place[i])
        n = min(k, len(q.values[item]) - a)
        slot = q.slots[item][a:a + n]
        pairs = set(zip(q.values[item][a:a + n][slot].tolist(), values[p:p + n][slot].tolist()))
        same[i] = all(old == new for old, new in pairs)
        goes_on = lambda x: ends[x][0] < a and ends[x][1] < p
        to = along.get(p - a)
        if to is None or not goes_on(to):
            to = min((x for x in ending.values() if goes_on(x)), default=None,
                     key=lambda x: abs(p - a - ends[x][1] + ends[x][0]))
        if to is None:
            to = len(passages)
            passages.append((set(), []))
            ends.append((a, p))
        elif ending.get(ends[to][0]) == to:
            del ending[ends[to][0]]
        ends[to] = a, p
        along[p - a] = ending[a] = to
        passages[to][0].update(pairs)
        passages[to][1].append(i)
    whole = max((rows for pairs, rows in passages if len({old for old, _ in pairs}) == len(pairs)), key=len, default=[])
    if len(whole) > len(np.unique(at[same])):
        same[:] = False
        same[whole] = True
    return same


def _leaks(column: pa.Array, questions: list[Questions], k: int, share: float) -> Iterator[tuple]:
    """(row, question id, share, start byte, end byte) of each question held."""
    for begin, _, data, offsets in text_blocks(column):
        t = _templates(data, offsets)
        found: dict = {}
        for form, q in enumerate(questions):
            keys, place, first = _windows(t, form, k)
            hit = np.flatnonzero(_within(keys, q.keys) >= 0)
            low, high = np.searchsorted(q.keys, keys[hit]), np.searchsorted(q.keys, keys[hit], "right")
            size = high - low
            of = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - low, size)
            hit = np.repeat(hit, size)
            doc = np.searchsorted(first, hit, "right") - 1
            pair = doc * len(q.ids) + q.item[of]
            order = np.argsort(pair, kind="stable")
            edges = np.flatnonzero(np.diff(pair[order], prepend=-1, append=-1))
            for a, b in zip(edges[:-1], edges[1:]):
                rows = order[a:b]
                item, need = int(q.item[of[rows[0]]]), share * q.windows[q.item[of[rows[0]]]] - 1e-9
                if b - a < need or len(np.unique(q.at[of[rows]])) < need:
                    continue
                at, where = q.at[of[rows]], place[hit[rows]]
                fit = _fitting(q, item, at, where, t.values, k)
                held = len(np.unique(at[fit])) / q.windows[item]
                row = int(doc[rows[0]])
                if held >= share - 1e-9 and held > found.get((row, item), (0,))[0]:
                    last = min(where[fit].max() + k, t.first[row + 1]) - 1
                    found[row, item] = (held, int(t.starts[where[fit].min()] - offsets[row]), int(t.ends[last] - offsets[row]))
        for (row, item), said in sorted(found.items()):
            yield begin + row, questions[0].ids[item], *said


def _slices(benchmark: DataFrame, k: int) -> Iterator[list[Questions]]:
    """The benchmark in parts of bounded size, each of which fits a worker."""
    rows, size = [], 0
    chosen = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    for row in chosen.toLocalIterator():
        rows.append(row)
        size += len(row.text) // 4 + 1
        if size > SLICE_WINDOWS:
            yield _questions(rows, k)
            rows, size = [], 0
    yield _questions(rows, k)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, k: int = 5, share: float = 0.8) -> DataFrame:
    """Which documents hold which benchmark questions.

    A question is held if a document has at least ``share`` of its windows of
    ``k`` words, numbers, names and units being replaceable. A question of fewer
    words is one window; one without any word but slots is never held. ``docs``
    needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    other columns are ignored. Null texts hold nothing. Rows that repeat an id
    are looked at each. If either table is empty, so is the result.

    Returns ``doc_id``, ``item_id``, ``share`` of windows held, and ``start``
    and ``end`` of the passage in UTF-8 bytes.
    """
    schema = "doc_id long, item_id long, share double, start long, end long"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    out = docs.sparkSession.createDataFrame([], schema)
    for part in _slices(benchmark, k):
        sent = docs.sparkSession.sparkContext.broadcast(part)

        def find(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, *said in _leaks(batch.column("text"), sent.value, k, share):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(row, 1), *([x] for x in said)],
                        ["doc_id", "item_id", "share", "start", "end"])
        out = out.unionByName(texts.mapInArrow(find, schema))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, k: int = 5, share: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark question, with all their columns."""
    for part in _slices(benchmark, k):
        sent = docs.sparkSession.sparkContext.broadcast(part)

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, *_ in _leaks(batch.column("text"), sent.value, k, share)]] = False
                yield batch.filter(pa.array(keep))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaked_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of documents and the benchmark questions that they hold."""
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/benchmark.parquet"))
