import random

import corpus_pipeline
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(9)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    text = lambda n: " ".join(rng.choices(words, k=n)) + "."
    question, line = text(25), "all of this line is shared"
    good = [text(120) for _ in range(60)]
    texts = good + [t + " more" for t in good[:10]] + [text(40) + " " + question + " " + text(40)]
    texts += ["!!$$ %%% ## " * 30 for _ in range(40)] + [f"{line}\n{text(60)}" for _ in range(5)]
    docs = [(i, t, "en", None, len(t)) for i, t in enumerate(texts)] + [(None, text(50), None, None, None)]
    labels = [(i, int("$" not in t), 0) for i, t in enumerate(texts)]
    for name, rows, schema in (("documents", docs, SCHEMA), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", [(1, question)], "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(docs.collect())
    ids = [{r.doc_id for r in rows} for rows in left]
    junk = {i for i, t in enumerate(texts) if "$" in t}
    every = set(range(len(texts))) | {None}
    assert ids == [every - junk, every - junk, every - junk - set(range(60, 70)),
                   every - junk - set(range(60, 70)) - {70}]
    assert sum(line in r.text for r in left[1]) == 1
    assert all(r.n_chars == len(r.text) for r in left[1])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == ids[-1]


def test_runs_on_the_sample(spark):
    assert corpus_pipeline.run(spark, data_dir("sf0.001")).count() > 0
