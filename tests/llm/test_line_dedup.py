import re
from collections import defaultdict

from estatelens.llm.line_dedup import kept_text, shared_line_bitmaps, with_kept_lines

SCHEMA = "doc_id long, text string, n_lines string, doc string"
LONG = "this line is long enough"
TEXTS = ["\n".join([LONG, "short", "own line of document zero"]), f"  {LONG.upper()}\t\nshort", "",
         None, f"{LONG}\n{LONG}\nshort\n", "\n\n", f"{LONG} \x0b\r\nzwölf Zeichen äöü ßßß", "zwölf Zeichen äöü ßßß",
         "zwölf Zeichen äöü ßßß\nshort", "x" * 19 + "\n" + "y" * 20, "x" * 19 + "\n" + "y" * 20,
         "x" * 19 + "\n" + "y" * 20 + "\n" + "Y" * 20]


def brute_force(texts):
    strip = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    docs = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            docs[strip(line)].add(i)
    out = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(k := strip(x)) < 20 or len(docs[k]) < 3 or max(docs[k]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_same_as_brute_force(spark):
    texts = TEXTS + [f"{LONG}\n{i % 7} a line that several hold\nshort {i}" for i in range(300)]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], SCHEMA).repartition(6)
    rows = with_kept_lines(docs.select("doc_id", "text")).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in rows} == brute_force(texts)
    maps = {r.doc: kept_text(texts[r.doc], r.n_lines, r.keep) for r in shared_line_bitmaps(docs).collect()}
    assert maps == {i: t for i, (_, _, t) in brute_force(texts).items()}


def test_other_columns_repeated_rows_and_missing_ids(spark):
    rows = [(None, LONG, "a", "b"), (1, LONG, "a", "b"), (1, LONG, "a", "b"), (2, LONG, "c", None)]
    out = with_kept_lines(spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_lines", "lines")).collect()
    assert sorted((r.doc_id or 0, r.kept_text) for r in out) == [(0, ""), (1, ""), (1, ""), (2, LONG)]


def test_empty_table(spark):
    assert with_kept_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
