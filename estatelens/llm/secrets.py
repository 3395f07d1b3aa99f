"""Secrets in texts: candidates by pattern, false positives removed by a forest.

Any long run of key characters with a digit is a candidate. A random forest
that is trained on reviewed findings tells secrets from ids, numbers and paths
by how the run is built and what stands around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.blocks import stored, text_blocks

FEATURES = ("length", "changes", "digits", "upper", "distinct", "hex", "dictionary", "path", "assigned",
            "quoted", "named", "before_length", "after_length")
_CANDIDATE = re.compile(rb"[A-Za-z0-9_+/\-]{12,}={0,2}")
_NAMES = re.compile(rb"key|token|secret|passw|pwd|auth|cred|bearer|sign", re.I)
#: Words that people put into names, samples and paths, and seldom into keys.
COMMON_WORDS = ("the and for you your this that with from test example sample demo dummy fake user name data file "
                "home page index image item order account number date time year month week version release build "
                "master main branch source config default value type list node class public static assets").split()
_SCHEMA = "doc_id long, start long, end long, value string, " + ", ".join(f"{c} double" for c in FEATURES)


def _features(text: bytes, start: int, end: int, words: re.Pattern) -> list[float]:
    value = np.frombuffer(text, np.uint8, end - start, start)
    digit, upper, lower = value < 58, (value >= 65) & (value <= 90), value >= 97
    kind = digit + 2 * upper + 4 * lower
    before, after = text[max(0, start - 60):start], text[end:end + 60]
    around = before.rstrip(b" \"'=:").split()[-1:] or [b""]
    covered = sum(len(m[0]) for m in words.finditer(text[start:end].lower()))
    return [len(value), np.count_nonzero(np.diff(kind)) / len(value), digit.mean(), upper.mean(),
            len(set(value.tolist())) / len(value), np.isin(value, list(b"0123456789abcdef")).mean(),
            covered / len(value), float(b"/" in text[start:end] or before[-1:] in (b"/", b".", b"@", b"?", b"&")),
            float(before.rstrip(b" \"'")[-1:] in (b"=", b":")), float(before[-1:] in (b'"', b"'")),
            float(bool(_NAMES.search(around[0]))), len(around[0]), len((after.split()[:1] or [b""])[0])]


def secret_candidates(docs: DataFrame, dictionary: list[str] = COMMON_WORDS) -> DataFrame:
    """Each candidate of each whole text: ``doc_id``, ``start`` and ``end`` in
    UTF-8 bytes, ``value`` and the features. Null texts have none."""
    words = re.compile("|".join(map(re.escape, sorted(dictionary, key=len, reverse=True))).encode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, _, data, offsets in text_blocks(batch.column("text")):
                joined = data.tobytes()
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    text = joined[a:b]
                    for m in _CANDIDATE.finditer(text):
                        if re.search(rb"\d", m[0]):
                            rows.append((batch.column("doc_id")[first + i].as_py(), *m.span(), m[0].decode(),
                                         *map(float, _features(text, *m.span(), words))))
            kinds = [pa.int64()] * 3 + [pa.string()] + [pa.float64()] * len(FEATURES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * len(kinds), kinds)],
                ["doc_id", "start", "end", "value", *FEATURES])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _SCHEMA)


def judged_secrets(candidates: DataFrame, findings: DataFrame, max_rows: int = 20_000, trees: int = 40,
                   depth: int = 8) -> DataFrame:
    """Candidates with the probability that they are secrets.

    ``findings`` are reviewed candidates: ``doc_id``, ``start`` and
    ``is_secret``. At most ``max_rows`` of them, chosen by hash, train the
    forest; null labels are ignored. If they have but one label, or there are
    none, every candidate gets the share of secrets among them (or 0.5).

    Returns ``doc_id``, ``start``, ``end``, ``value``, ``score`` and
    ``is_secret`` (a score of 0.5 or more), a row for each candidate; rows that
    repeat an id are judged each. No candidates give an empty table.
    """
    reviewed = (findings.where("doc_id is not null and is_secret is not null")
                .groupBy("doc_id", "start").agg(F.max(F.col("is_secret").cast("double")).alias("label"))
                .orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start").limit(max_rows))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(candidates)
    rows = stored(vectors.join(F.broadcast(stored(reviewed, "reviewed")), ["doc_id", "start"])
                  .select("features", "label").coalesce(8), "reviewed-candidates")
    total, secret = rows.agg(F.count("*"), F.sum("label")).first()
    if not total or secret in (0, total):
        scored = vectors.withColumn("score", F.lit(secret / total if total else 0.5))
    else:
        forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=5).fit(rows)
        scored = forest.transform(vectors).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", "end", "value", "score", (F.col("score") >= 0.5).alias("is_secret"))
