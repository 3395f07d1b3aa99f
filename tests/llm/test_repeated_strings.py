import hashlib
import random
from collections import Counter

from estatelens.llm.repeated_strings import remove_repeated_strings

SCHEMA = "doc_id long, text string, removed string"


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        keep = [True] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                keep[i:i + length] = [False] * length
        runs = sum(not k and (i == 0 or keep[i - 1]) for i, k in enumerate(keep))
        out.append((len(d), runs, hashlib.sha256(bytes(b for b, k in zip(d, keep) if k)).hexdigest()))
    return out


def made_texts():
    """Random words with passages copied between texts, some of them edited."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(20, 400))) for _ in range(40)]
    for _ in range(120):
        a, b = rng.sample(range(40), 2)
        at, n, to = rng.randrange(len(texts[a])), rng.randint(10, 400), rng.randrange(len(texts[b]))
        texts[b] = texts[b][:to] + texts[a][at:at + n] + texts[b][to:]
    texts += texts[:4] + [texts[5][:-1], "x" + texts[6], "ab" * 400, "a" * 700, "a" * 60, "", None, None]
    return texts


def test_same_as_comparing_all_windows(spark):
    texts = made_texts()
    for length in (60, 150, 400):
        docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(5)
        rows = {r.doc_id: (r.n_bytes, len(r.removed), hashlib.sha256(r.kept).hexdigest())
                for r in remove_repeated_strings(docs, length).collect()}
        assert [rows[i] for i in range(len(texts))] == brute_force(texts, length)


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_and_missing_ids_stay(spark):
    docs = spark.createDataFrame([(None, "a" * 30, ""), (1, "b" * 20, ""), (1, "b" * 20, "")], SCHEMA)
    assert sorted((r.doc_id or 0, r.n_bytes) for r in remove_repeated_strings(docs, 24).collect()) == [
        (0, 30), (1, 20), (1, 20)]
