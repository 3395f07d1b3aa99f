import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from estatelens.llm.language_model import LogFrequencyFilter, score_texts

SCHEMA = "doc_id long, text string, score string"


def test_filter_reads_levels_back():
    keys = np.arange(50_000, dtype=np.uint32) * np.uint32(77_777)
    counts = np.arange(50_000) % 40
    levels = LogFrequencyFilter(keys, counts).levels(keys)
    right = np.array([int(c).bit_length() for c in counts])
    assert (levels >= right).all() and (levels > right).mean() < 0.002
    assert LogFrequencyFilter(keys[:0], counts[:0]).levels(keys[:9]).tolist() == [0] * 9


def test_single_word_scores_and_gain_from_pairs(spark):
    rng = random.Random(1)
    words = [f"Wört{i}" for i in range(200)] + ["A\x1cb", "Z"]
    songs = [" ".join(rng.choices(words, k=60)) for _ in range(10)]
    texts = [rng.choice(songs) if i % 2 else "\n ".join(rng.choices(words, k=rng.randint(0, 50)))
             for i in range(400)] + [None, "", " \t", "never seen before"]
    tokens = [re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
              for t in texts]
    out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for t, o in zip(tokens, out) if not o for w in t)
    total = sum(counts.values())
    rows = score_texts(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(5)).collect()
    assert len(rows) == len(texts)
    songs_gain = []
    for r in rows:
        t = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            out[r.doc_id], len(t), sum(w in counts for w in t), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert base - math.log10(4) - 1e-9 <= r.score <= 0
        if r.held_out and texts[r.doc_id] in songs:
            songs_gain.append((r.score - base) / len(t))
    assert min(songs_gain) > 0.5


def test_missing_ids_and_empty_table(spark):
    rows = score_texts(spark.createDataFrame([(None, "a b", "x"), (1, "a", "x"), (1, "a", "x")], SCHEMA), folds=10**9).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.train_tokens) for r in rows) == [(0, 3, 7), (1, 2, 7), (1, 2, 7)]
    assert score_texts(spark.createDataFrame([], SCHEMA)).collect() == []
