import random
from collections import Counter

from estatelens.llm.near_duplicates import near_duplicate_classes, without_near_duplicates

SCHEMA = "doc_id long, text string, class_id string"


def similarity(a, b):
    """Longest common subsequence of labelled 5-grams against all of both."""
    def labelled(t):
        w, seen, out = t.split(), Counter(), []
        for g in ([tuple(w[i:i + 5]) for i in range(len(w) - 4)] or ([tuple(w)] if w else [])):
            out.append((g, seen[g]))
            seen[g] += 1
        return out
    x, y = labelled(a), labelled(b)
    row = [0] * (len(y) + 1)
    for p in x:
        last = row[:]
        for j, q in enumerate(y, 1):
            row[j] = last[j - 1] + 1 if p == q else max(last[j], row[j - 1])
    return row[-1] / max(1, len(x) + len(y) - row[-1])


def test_same_classes_as_comparing_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = [rng.choices(words, k=rng.randint(30, 150)) for _ in range(25)]
    for i in range(60):
        t = texts[rng.randrange(len(texts))][:]
        for _ in range(rng.randint(0, 3)):
            t[rng.randrange(len(t))] = rng.choice(words)
        texts.append(t)
    texts = [" ".join(t) for t in texts] + ["", "", "one two", "one two", "one three"]
    parent = list(range(len(texts)))
    find = lambda i: i if parent[i] == i else find(parent[i])
    for i in range(len(texts)):
        for j in range(i):
            if texts[i] == texts[j] or similarity(texts[i], texts[j]) >= 0.8:
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    want = {i: find(i) for i in range(len(texts))}
    assert sum(got[i] != want[i] for i in want) <= 1  # sketches are random; links near the limit may be missed
    assert all(want[i] == want[got[i]] for i in want)


def test_missing_ids_texts_and_empty_table(spark):
    rows = [(None, "a b c d e f", "x"), (1, None, "x"), (2, "", "x"), (3, "a b c d e f", "x"), (3, "a b c d e f", "x")]
    out = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.class_id) for r in out) == [(1, 1), (2, 1), (3, 3)]
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_different_texts_with_the_same_id_stay(spark):
    rows = [(1, "a b c d e f", "x"), (2, "a b c d e f", "x"), (2, "g h i j k l", "x"), (2, "g h i j k l", "x"),
            (3, "m n o p q r", "x"), (3, "s t u v w x", "x"), (None, "a b c d e f", "x")]
    out = without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.doc_id or 0, r.text) for r in out.collect()) == [
        (0, "a b c d e f"), (1, "a b c d e f"), (2, "g h i j k l"), (3, "m n o p q r"), (3, "s t u v w x")]
