import random

from estatelens.llm.quality import quality_scores, with_statistics
from tests.conftest import data_dir

DOCS = "doc_id long, text string, score string"


def test_held_out_accuracy_on_given_labels(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    rows = scores.join(labels, "doc_id").where("held_out").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad) > 0.95
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in rows) / len(rows) > 0.95


def test_odd_rows(spark):
    rng = random.Random(0)
    text = lambda i: " ".join(rng.choices(["tree", "house", "river"], k=30)) + " !!$$" * (i % 2 * 20)
    docs = spark.createDataFrame([(i, text(i), "") for i in range(200)] + [(None, None, ""), (500, "", ""), (500, "", "")], DOCS)
    labels = spark.createDataFrame([(i, 1 - i % 2, None) for i in range(200)] + [(None, 1, 1), (3, None, 1)],
                                   "doc_id long, quality int, score int")
    rows = quality_scores(docs, labels).collect()
    assert len(rows) == 203 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == 1 - r.doc_id % 2 for r in rows if r.doc_id is not None and r.doc_id < 200)
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels).collect() == []


def test_statistics(spark):
    row = with_statistics(spark.createDataFrame([(1, "Ab ab ab\nx1 ##! é.", "")], DOCS)).first()
    assert (row.words, row.repeated_words, row.distinct_words, row.line_words) == (6, 2 / 6, 4 / 6, 3)
    assert (row.upper_case, row.digits, row.loud_words) == (1 / 7, 1 / 19, 1 / 6)
