"""Quality scores of texts from a sparse ensemble of rules.

Trees are grown on statistics of labelled texts, and each way from a root to a
node becomes a rule, a conjunction of comparisons. A logistic regression with
an L1 penalty leaves weights to a few rules. These are compiled into one Spark
column over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from estatelens.llm.blocks import SpanHash, U, byte_table, mix, stored, text_blocks, word_spans

STATISTICS = ("words", "word_bytes", "distinct_words", "repeated_words", "upper_case", "symbols", "digits",
              "other_letters", "stops", "line_words", "distinct_lines", "loud_words")
_TABLE = byte_table(7)
_Z = np.zeros(1, np.int64)


def _distinct(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of distinct keys of each document."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    own = np.unique(mix(keys ^ mix(owner.astype(U) + U(1))), return_index=True)[1]
    return np.bincount(owner[own], minlength=len(first) - 1)


def _statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    starts, ends, first = word_spans(data, offsets)
    hashed = SpanHash(data, _TABLE)
    words, size = hashed(starts, ends), np.diff(offsets)
    per_byte = lambda mask: np.diff(np.concatenate([_Z, np.cumsum(mask)])[offsets])
    per_word = lambda mask: np.diff(np.concatenate([_Z, np.cumsum(mask)])[first])
    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    digit, solid = (data >= 48) & (data <= 57), (data > 32) & (data < 127)
    stop = np.isin(data, list(b".,"))
    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    line_ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    first_line = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    lines = np.diff(first_line)
    n = np.diff(first)
    again = np.append(False, words[1:] == words[:-1]) if len(words) else np.zeros(0, bool)
    odd = np.concatenate([_Z, np.cumsum(solid & ~upper & ~lower & ~digit & ~stop)])
    share = lambda x, of: x / np.maximum(of, 1)
    return [n.astype(float), share(per_word(ends - starts), n), share(_distinct(words, first), n),
            share(per_word(again), n), share(per_byte(upper), per_byte(upper | lower)),
            share(np.diff(odd[offsets]), size), share(per_byte(digit), size), share(per_byte(data >= 128), size),
            share(per_byte(stop), n), share(n, lines),
            share(_distinct(hashed(line_starts, line_ends), first_line), lines),
            share(per_word(odd[ends] - odd[starts] > 1), n)]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each whole text; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), *map(pa.array, _statistics(data, offsets))],
                    ["doc_id", *STATISTICS])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, " + ", ".join(f"{c} double" for c in STATISTICS))


def _rows_with_statistics(docs: DataFrame) -> DataFrame:
    """Whole rows in the column ``row``, beside the statistics of their text."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("row").flatten()[place]
            for first, last, data, offsets in text_blocks(text):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(first, last - first), *map(pa.array, _statistics(data, offsets))],
                    ["row", *STATISTICS])
    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, StructType([*rows.schema, *(StructField(c, DoubleType()) for c in STATISTICS)]))


class RuleModel(NamedTuple):
    """Weighted rules. A rule is a set of (statistic, at most, threshold)."""
    intercept: float
    rules: list[tuple[frozenset, float]]

    def score(self) -> Column:
        """Probability of label 1 as a column over the statistics."""
        total = reduce(add, (F.when(_condition(r), w).otherwise(0.0) for r, w in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _condition(rule: frozenset) -> Column:
    return reduce(and_, (F.col(c) <= t if below else F.col(c) > t for c, below, t in sorted(rule)))


def _paths(node, above: frozenset = frozenset()) -> Iterator[frozenset]:
    if above:
        yield above
    if node.getClass().getSimpleName() == "InternalNode":
        name, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
        yield from _paths(node.leftChild(), above | {(name, True, threshold)})
        yield from _paths(node.rightChild(), above | {(name, False, threshold)})


def in_fold(folds: int, fold: int) -> Column:
    """Whether the CRC-32 of ``doc_id`` as text falls into a fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000,
              penalty: float = 0.002, trees: int = 20, depth: int = 3) -> RuleModel:
    """Learn rules from at most ``max_rows`` labelled documents, chosen by hash
    of their id. Rows with a null label are ignored, and an id with several
    labels takes the lowest. If there is but one label, or none, the model is a
    constant."""
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    chosen = F.broadcast(stored(chosen, "labels"))  # max_rows short rows
    known = docs.select(F.col("doc_id").cast("long"), "text").join(chosen.select("doc_id"), "doc_id", "left_semi")
    rows = stored(VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(
        with_statistics(known).join(chosen, "doc_id")).coalesce(8), "labelled-statistics")
    total, good = rows.agg(F.count("*"), F.sum("label")).first()
    if not total or good in (0, total):
        return RuleModel(float(np.log(((good or 0) + 1) / (total - (good or 0) + 1))), [])
    forest = RandomForestClassifier(featuresCol="statistics", labelCol="label", numTrees=trees, maxDepth=depth,
                                    featureSubsetStrategy="onethird", seed=7).fit(rows)
    rules = sorted({p for t in forest.trees for p in _paths(t._call_java("rootNode"))}, key=sorted)
    facts = rows.select("label", F.array(*(_condition(r).cast("double") for r in rules)).alias("rules"))
    facts = facts.select("label", array_to_vector("rules").alias("rules"))
    fitted = LogisticRegression(featuresCol="rules", labelCol="label", elasticNetParam=1.0, regParam=penalty,
                                maxIter=60).fit(stored(facts, "rule-values"))
    weights = fitted.coefficients.toArray().tolist()
    return RuleModel(float(fitted.intercept), [(r, w) for r, w in zip(rules, weights) if w])


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out_fold: int = 1) -> DataFrame:
    """Probability that each text is of good quality.

    Rules are learned from labelled documents outside the held-out fold (the
    CRC-32 of ``doc_id`` as text, modulo ``folds``). ``docs`` needs ``doc_id``
    and ``text``, ``labels`` needs ``doc_id`` and ``quality``; other columns are
    ignored. A null text is empty, and each row is scored, also those that
    repeat an id or lack one. An empty table gives an empty one.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    """
    model = fit_rules(docs, labels.where(~in_fold(folds, held_out_fold)))
    return with_statistics(docs).select(
        "doc_id", in_fold(folds, held_out_fold).alias("held_out"), model.score().alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out_fold: int = 1) -> DataFrame:
    """The documents that score 0.5 or more, with all their columns."""
    model = fit_rules(docs, labels.where(~in_fold(folds, held_out_fold)))
    return _rows_with_statistics(docs).where(model.score() >= 0.5).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its probability of good quality."""
    return quality_scores(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/labels.parquet"))
