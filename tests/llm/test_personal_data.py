"""All personal data in these tests is made up."""

import hashlib
import random
import re
import tracemalloc
from itertools import product

import numpy as np
import pytest

from estatelens.llm import personal_data as P
from estatelens.llm.span_tagger import SpanTagger, _log_sum, encoded

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_search(text):
    """The patterns as they are, with the rules for their numbers."""
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            sums = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
            if [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True,
                13 <= len(digits) <= 19 and sums % 10 == 0, 9 <= len(digits) <= 15][kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_patterns_find_the_same_as_plain_search():
    rng = random.Random(5)
    parts = ["a@b.cd", "@", ".", "-", " ", "+", "x", "é", "1", "25", "300", "(", "4929348385146306", "10.0.0.1", "\n", "_"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert P.pattern_spans(text) == plain_search(text), text
    for long in ("1" * 300_000, "a" * 300_000 + "@", "a@" * 100_000, "1." * 100_000, "+1 " * 90_000):
        P.pattern_spans(long)


def card(rng):
    digits = "".join(str(rng.randint(0, 9)) for _ in range(15))
    return next(digits + str(d) for d in range(10) if P._luhn(digits + str(d)))


def values(rng):
    number = lambda n: "".join(str(rng.randint(0, 9)) for _ in range(n))
    return [f"{rng.choice('abcdef')}{number(2)}@mail{number(1)}.example.com",
            ".".join(str(rng.randint(0, 255)) for _ in range(4)), card(rng), f"+{number(1)} ({number(3)}) 555-{number(4)}"]


def prose(rng, n):
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    rows = [(i, f"{prose(rng, 15)} {rng.choice(values(rng)) if i % 2 else rng.randint(1, 10 ** 9)} {prose(rng, 15)}")
            for i in range(900)]
    return P.train_tagger(P.labelled_windows(spark.createDataFrame(rows, "doc_id long, text string")))


def test_other_notations_are_found_and_clean_texts_left_alone(spark, tagger):
    rng = random.Random(2)
    rows, want = [], {}
    for i in range(400):
        text, kind = prose(rng, rng.randint(0, 40)) + " ", i % 4
        value = values(rng)[kind]
        other = [value.replace("@", " @ "), value.replace(".", "[.]"), ".".join(re.findall("....", value)),
                 value.replace("+", "00").replace(" ", "/")][kind]
        rows.append((i, text + other + " " + prose(rng, 20)))
        want[i] = (P.KINDS[kind], len(text), len(text) + len(other))
    rows += [(i, f"{prose(rng, 30)} {rng.randint(1, 10 ** 9)} {prose(rng, 30)}") for i in range(400, 800)]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
           for r in P.personal_data(spark.createDataFrame(rows, "doc_id long, text string"), tagger).collect()}
    assert sum(want[i] in got[i] for i in want) >= 0.8 * len(want)
    assert sum(bool(got[i]) for i in range(400, 800)) <= 4


def test_long_texts_equal_short_ones_and_patterns_stay(spark, tagger):
    rng = random.Random(3)
    parts = [f"{prose(rng, 30)} {' '.join(values(rng))} {prose(rng, 30)}" for _ in range(50)]
    df = spark.createDataFrame([(0, "\n".join(parts))], "doc_id long, text string")
    spans = P.personal_data(df, tagger).first().spans
    text = "\n".join(parts)
    known = [(P.KINDS[k], s, e) for k, s, e in plain_search(text)]
    assert [(s.kind, s.start, s.end) for s in spans if s.by_pattern] == known
    added = [s for s in spans if not s.by_pattern]
    assert all(a.end <= b.start or b.end <= a.start for a in added for b in spans if a is not b)


def test_the_tagger_reads_every_position():
    class Marked:
        """Finds each single q."""
        def spans(self, x):
            for w, at in zip(*np.nonzero(x == ord("q"))):
                yield int(w), 0, int(at), int(at) + 1, 1.0

    texts = ["", "q", *(" " * n + "q" + " " * (2000 - n) for n in range(0, 2000, 7)), "q " * 1500]
    for text, found in zip(texts, P._added(Marked(), texts, [[] for _ in texts])):
        assert found == [P.Span(0, m.start(), m.end()) for m in re.finditer("q", text)]


def test_odd_rows_and_tables_without_data(spark):
    rows = [(1, None, 1), (1, "", 2), (None, "a1@b.cd \U0001f600", 3), (4, "\U0001f600 x@y.z", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = P.personal_data(df, None).collect()
    assert sorted([(r.doc_id, [tuple(s) for s in r.spans]) for r in got], key=str) == [
        (1, []), (1, []), (4, [("email", 2, 7, True)]), (None, [("email", 0, 7, True)])]
    assert P.personal_data(df.limit(0), None).collect() == []
    assert P.train_tagger(P.labelled_windows(df.limit(0))) is None


def test_report_counts_and_digests(spark, tmp_path):
    rng = random.Random(4)
    texts = [f"{prose(rng, 9)} {' and '.join(values(rng)[::-1])} {prose(rng, 9)}" for _ in range(30)] + ["", None, "clean"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    for r in P.personal_data_report(spark, str(tmp_path)).collect():
        want = plain_search(texts[r.doc_id] or "")
        listed = [f"{P.KINDS[k]}:{s}:{e}" for k, s, e in want]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w[0] == k for w in want) for k in range(4)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        found = r.spans.split(",") if r.spans else []
        assert set(listed) <= set(found) and len(found) == len(listed) + r.n_added
        order = [(P.KINDS.index(f.split(":")[0]), int(f.split(":")[1])) for f in found]
        assert order == sorted(order)


def test_tagger_gradient():
    rng = np.random.default_rng(0)
    model = SpanTagger(2, hidden=5)
    model.weights = {k: w.astype(float) for k, w in model.weights.items()}
    x, tags = rng.integers(0, 9, (3, 7)), rng.integers(0, 5, (3, 7))

    def loss():
        scores, follow = model._scores(model._states(x)[3]), model.weights["follow"]
        ahead, path = scores[0], scores[0, range(3), tags[:, 0]]
        for t in range(1, 7):
            ahead = scores[t] + _log_sum(ahead[:, :, None] + follow, 1)
            path = path + scores[t, range(3), tags[:, t]] + follow[tags[:, t - 1], tags[:, t]]
        return (_log_sum(ahead, 1) - path).mean()

    for name, grad in model._gradient(x, tags).items():
        weight = model.weights[name]
        for _ in range(10):
            at = tuple(rng.integers(0, min(n, 9)) for n in weight.shape)
            weight[at] += 1e-3
            more = loss()
            weight[at] -= 2e-3
            assert abs((more - loss()) / 2e-3 - grad[at]) < 1e-4
            weight[at] += 1e-3


def test_spans_are_those_of_the_likeliest_path():
    rng = np.random.default_rng(1)
    found = 0
    for seed in range(8):
        model = SpanTagger(1, hidden=4, seed=seed)
        model.weights["follow"] = rng.normal(0, 1, (3, 3)).astype(np.float32)
        model.weights["bias"][0] = seed / 2
        x = rng.integers(32, 120, (20, 5))
        scores, follow = model._scores(model._states(x)[3]), model.weights["follow"]
        want = set()
        for w in range(len(x)):
            path = max(product(range(3), repeat=5), key=lambda p: sum(scores[t, w, p[t]] for t in range(5))
                       + sum(follow[a, b] for a, b in zip(p, p[1:])))
            starts = [t for t in range(5) if path[t] == 1 or path[t] == 2 and (t == 0 or path[t - 1] == 0)]
            want |= {(w, 0, t, next((u for u in range(t + 1, 5) if path[u] != 2), 5)) for t in starts}
        assert {s[:4] for s in model.spans(x)} == want
        found += len(want)
    assert found


def test_reading_keeps_no_gates_of_earlier_steps():
    x = np.random.default_rng(2).integers(32, 120, (512, 512))
    model = SpanTagger(4)
    model.weights["bias"][0] = 20
    tracemalloc.start()
    try:
        assert list(model.spans(x)) == []
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()


def test_characters_beyond_ascii_count_as_one():
    assert encoded(["Aé7\U0001f600"], 5).tolist() == [[97, 1, 48, 1, 0]]
