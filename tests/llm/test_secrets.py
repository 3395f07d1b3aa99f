import random

from pyspark.sql import functions as F

from estatelens.llm.secrets import judged_secrets, secret_candidates

SCHEMA = "doc_id long, text string, score string"


def test_held_out_accuracy_on_made_up_findings(spark):
    rng = random.Random(6)
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    rows, truth = [], {}
    for i in range(600):  # all keys are random strings made up for this test
        secret = i % 2
        value = (draw("ABCDEFGHJKLMNPQRSTUVWXYZ0123456789", 19) + "7" if secret else
                 rng.choice([draw("0123456789", 16), f"example-file-{i}-version", f"assets/image/page{i}"]))
        rows.append((i, f"çome {rng.choice(['key = ', 'see ', ''])}{value} and more words", ""))
        truth[i] = (value, secret)
    docs = spark.createDataFrame(rows + [(None, "x" * 20 + "1", ""), (900, None, ""), (901, "", ""), (1, rows[1][1], "")], SCHEMA)
    candidates = secret_candidates(docs)
    labels = spark.createDataFrame([(i, s) for i, (_, s) in truth.items() if i % 3], "doc_id long, is_secret int")
    out = judged_secrets(candidates, candidates.join(labels, "doc_id").select("doc_id", "start", "is_secret")).collect()
    assert len(out) == 602
    held = [r for r in out if r.doc_id is not None and r.doc_id % 3 == 0]
    assert all(truth[r.doc_id][0] == r.value and r.end - r.start == len(r.value) for r in held)
    assert sum(r.is_secret == bool(truth[r.doc_id][1]) for r in held) / len(held) > 0.97
    none = candidates.select("doc_id", "start", F.lit(1).alias("is_secret")).limit(0)
    assert {r.score for r in judged_secrets(candidates, none).collect()} == {0.5}
    assert judged_secrets(candidates.limit(0), none).collect() == []
