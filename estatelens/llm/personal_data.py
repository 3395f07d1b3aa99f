"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the usual notations. A character tagger then learns from what they
found, with part of it rewritten in other notations, and adds spans that the
patterns miss. It reads the whole text in overlapping windows. A span cut by the
edge of one window is whole in the next, and where spans of a document disagree, those with the highest total score stay.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from heapq import nsmallest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.blocks import stored
from estatelens.llm.span_tagger import SpanTagger, encoded, tags_of

KINDS = ("email", "ip", "card", "phone")
#: Characters of a training window.
WINDOW = 128
#: Texts are read in longer windows, which share so many characters.
_LONG, _SHARED = 512, 64
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can't begin within a run of digits where none begins before it.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")
_DIGIT_OR_AT = re.compile("[0-9@]")


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def _luhn(digits: str) -> bool:
    double = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return sum(double[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _sound(kind: int, text: str) -> bool:
    """Whether the numbers of an address or number can be right."""
    if kind == 0:
        return True
    if kind == 1:
        parts = _NOT_DIGITS.split(text)
        return len(parts) == 4 and all(0 < len(p) and len(p.lstrip("0")) < 4 and int(p) <= 255 for p in parts)
    digits = _NOT_DIGITS.sub("", text)
    return 13 <= len(digits) <= 19 and _luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def _cuts_word(text: str, start: int, end: int) -> bool:
    """Whether either edge lies between two letters or digits."""
    return text[max(0, start - 1):start + 1].isalnum() and start > 0 or text[end - 1:end + 1].isalnum() and end < len(text)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start. Each kind is searched from left
    to right without overlaps, in time linear in the text."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        local = at - free - len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append(Span(0, at - local, free))
        at = text.find("@", free)
    for kind, pattern in enumerate((_IP, _CARD, _PHONE), 1):
        found += [Span(kind, m.start(), m.end()) for m in pattern.finditer(text) if _sound(kind, m.group())]
    return found


def _windows(text: str, size: int) -> range:
    """Starts of the windows that cover a whole text."""
    return range(0, max(1, len(text) - _SHARED), size - _SHARED) if text else range(0)


def _best_together(spans: list[tuple[float, Span]]) -> list[Span]:
    """The spans without overlaps that have the highest total score."""
    spans = sorted(spans, key=lambda s: s[1].end)
    ends, best = [s.end for _, s in spans], [(0.0, None, 0)]
    for i, (score, span) in enumerate(spans):
        before = bisect_right(ends, span.start, 0, i)
        best.append(max(best[i], (best[before][0] + score, i, before), key=lambda b: b[0]))
    chosen, i = [], len(spans)
    while i:
        if best[i] is best[i - 1]:
            i -= 1
        else:
            chosen.append(spans[best[i][1]][1])
            i = best[i][2]
    return chosen[::-1]


def _added(tagger: SpanTagger, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """Spans of each text that the tagger finds beside the known ones."""
    places = [(d, start) for d, text in enumerate(texts) for start in _windows(text, _LONG)]
    # Windows of similar length stand together, so that little of them is padding.
    places.sort(key=lambda p: min(_LONG, len(texts[p[0]]) - p[1]))
    found: list[dict[Span, float]] = [{} for _ in texts]
    for first in range(0, len(places), 512):
        part = places[first:first + 512]
        length = min(_LONG, len(texts[part[-1][0]]) - part[-1][1])
        x = encoded([texts[d][s:s + length] for d, s in part], length)
        for w, kind, start, end, score in tagger.spans(x):
            d, base = part[w]
            # A span at the edge goes on beyond it and is whole in the next window.
            if (start == 0 and base > 0) or (end == length and base + end < len(texts[d])):
                continue
            inside = texts[d][base + start:base + end]
            start += len(inside) - len(inside.lstrip())
            span = Span(kind, base + start, base + start + len(inside.strip()))
            found[d][span] = max(score, found[d].get(span, 0.0))
    out = []
    for text, spans, old in zip(texts, found, known):
        new = [(score, s) for s, score in spans.items() if score > 0 and s.start < s.end and _sound(s.kind, text[s.start:s.end])
               and not _cuts_word(text, s.start, s.end) and not any(s.start < o.end and o.start < s.end for o in old)]
        out.append(_best_together(new))
    return out


_LABELLED = "text string, spans array<struct<kind:int,start:int,end:int>>, sort int, checksum long"
_FOUND = "doc_id long, spans array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"


def _examples(limit: int):
    """Windows with the spans that the patterns find: of each sort, the ``limit``
    with the smallest checksums in a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorts: list[dict[tuple[int, str], list[Span]]] = [{}, {}, {}]
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text) if text else []
                for start in _windows(text or "", WINDOW):
                    part = text[start:start + WINDOW]
                    inside = [s for s in spans if start < s.end and s.start < start + WINDOW]
                    if all(start <= s.start and s.end <= start + WINDOW for s in inside):
                        sort = 0 if inside else 1 if _DIGIT_OR_AT.search(part) else 2
                        sorts[sort][zlib.crc32(part.encode("utf-8", "surrogatepass")), part] = [
                            Span(s.kind, s.start - start, s.end - start) for s in inside]
            rows = [{"text": key[1], "spans": [s._asdict() for s in found[key]], "sort": sort, "checksum": key[0]}
                    for sort, found in enumerate(sorts) for key in nsmallest(limit, found)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("text", pa.string()), ("spans", pa.list_(pa.struct([
                    ("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))),
                ("sort", pa.int32()), ("checksum", pa.int64())]))
    return run


def labelled_windows(docs: DataFrame, limit: int = 1000) -> DataFrame:
    """Training rows from the patterns: up to ``limit`` different windows with a
    span, as many without that hold a digit or @, and as many that hold neither,
    those with the smallest checksums in the table."""
    rows = stored(docs.select(F.col("text").cast("string")).mapInArrow(_examples(limit), _LABELLED)
                  .dropDuplicates(["text"]), "labelled-windows")
    with_span, with_digit, plain = (rows.where(F.col("sort") == sort).orderBy("checksum", "text").limit(limit)
                                    .select("text", "spans") for sort in range(3))
    return with_span.unionByName(with_digit).unionByName(plain)


def _rewritten(kind: int, text: str, rng: np.random.Generator) -> str:
    """The same data in another notation."""
    pick = lambda options: options[rng.integers(len(options))]
    if kind == 0:
        return text.replace("@", pick([" @ ", "(@)", " @", "[@]"]))
    if kind == 1:
        return text.replace(".", pick([" . ", "[.]", ",", "-", "(.)"]))
    groups = [g for g in _NOT_DIGITS.split(text) if g]
    if kind == 2:
        digits = "".join(groups)
        return pick([".", "/", "  ", "_", " - "]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if len(groups) < 3:
        groups = [text[1:3], *(text[i:i + 4] for i in range(3, len(text), 4))]
    return pick(["", "00", "+", "(0)"]) + pick(["/", "-", " ", ".", " - "]).join(groups)


def train_tagger(labelled: DataFrame, rounds: int = 6, seed: int = 0) -> SpanTagger | None:
    """Learn from labelled windows (``text``, ``spans`` of kind, start and end).

    Every window is learnt as it is, and those with spans once more with their
    data in another notation or with that of another window right behind, where
    patterns would read both as one. Returns None if no window has a span. All rows are
    brought to the driver, so their number must be bounded.
    """
    rng = np.random.default_rng(seed)
    rows = sorted((r.text, [Span(*s) for s in r.spans]) for r in labelled.collect())
    if not any(spans for _, spans in rows):
        return None
    values = [(s.kind, text[s.start:s.end]) for text, spans in rows for s in spans]
    texts, tags = [], []
    for text, spans in rows:
        texts.append(text)
        tags.append(tags_of(spans, WINDOW))
        if spans:
            made, at, moved = "", 0, []
            for s in sorted(spans, key=lambda s: s.start):
                if s.start >= at:
                    made += text[at:s.start]
                    value = text[s.start:s.end]
                    more = [values[rng.integers(len(values))]] if rng.random() < 0.4 else []
                    for kind, new in [(s.kind, value), *more] if more else [(s.kind, _rewritten(s.kind, value, rng))]:
                        moved.append((kind, len(made), len(made) + len(new)))
                        made += new + " "
                    made, at = made[:-1], s.end
            texts.append(made + text[at:])
            tags.append(tags_of(moved, WINDOW))
    return SpanTagger(len(KINDS), seed=seed).fit(encoded(texts, WINDOW), np.array(tags), rounds, seed=seed)


def _finder(tagger: SpanTagger | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.array(KINDS)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [t or "" for t in part.column("text").to_pylist()]
                known = [pattern_spans(t) for t in texts]
                more = _added(tagger, texts, known) if tagger else [[] for _ in texts]
                rows = [sorted([(*s, True) for s in a] + [(*s, False) for s in b]) for a, b in zip(known, more)]
                kind, start, end, by = (np.array([s[i] for r in rows for s in r], np.int64) for i in range(4))
                spans = pa.StructArray.from_arrays(
                    [kinds.take(pa.array(kind)), pa.array(start), pa.array(end), pa.array(by.astype(bool))],
                    ["kind", "start", "end", "by_pattern"])
                edges = np.cumsum([0] + [len(r) for r in rows])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), spans)],
                    ["doc_id", "spans"])
    return run


def personal_data(docs: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text is empty. Rows that repeat an id are documents of their own, a null id
    stays null, and an empty table gives an empty one. Without a tagger, only the
    patterns are used.

    Returns ``doc_id`` and ``spans``, by kind and start: ``kind``, ``start`` and
    ``end`` in code points, and whether the patterns found it. Those that the
    tagger adds never overlap these or each other.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _finder(tagger), _FOUND)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, found by patterns and by a tagger that
    learns from them. The counts and ``base_sha256`` cover what the patterns find,
    ``n_added`` what the tagger adds, and ``spans`` all."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = personal_data(docs, train_tagger(labelled_windows(docs)))

    def of_kind(spans, kind):
        return F.filter(spans, lambda s: s["kind"] == kind)

    def listed(spans):
        by_kind = F.concat(*[of_kind(spans, k) for k in KINDS])
        return F.array_join(F.transform(by_kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["by_pattern"])
    return found.select(
        "doc_id", *[F.size(of_kind(base, k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(base)).cast("long").alias("n_added"))
