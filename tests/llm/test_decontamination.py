import random

from estatelens.llm.decontamination import benchmark_leaks, without_leaks

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id string"
QUESTION = "Anna buys 12 kg of apples and 7 pears, then Anna sells 12 of them to Bertram for 3 dollars each in total"
OTHER = "Clara buys 40 lb of apples and 9 pears, then Clara sells 40 of them to Dieter for 5 euros each in total"
MIXED = "Clara buys 40 lb of apples and 9 pears, then Paula sells 41 of them to Dieter for 5 euros each in total"


def pairs(df):
    return sorted((r.doc_id or 0, r.item_id) for r in df.collect())


def test_finds_copies_and_other_parameters_and_leaves_clean_texts(spark):
    rng = random.Random(2)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(0, QUESTION, ""), (1, text(30), ""), (2, text(12).capitalize(), ""), (3, None, ""), (4, "", ""),
             (5, "1 2 3 4 5 6 7", ""), (6, text(30), "")]
    docs = [text(80) + " " + QUESTION + " " + text(50), text(9) + "\n" + OTHER, MIXED, text(500), None, "",
            text(20) + " " + items[2][1] + " " + text(20), items[1][1].upper(), "9 8 7 6 5 4 3 2 1",
            " ".join(items[6][1].split()[:15]), items[1][1] + " " + text(3) + " " + items[6][1]]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(docs)], DOCS).repartition(3)
    items = spark.createDataFrame(items, ITEMS)
    found = benchmark_leaks(docs, items)
    assert pairs(found) == [(0, 0), (1, 0), (6, 2), (7, 1), (10, 1), (10, 6)]
    first = next(r for r in found.collect() if r.doc_id == 0)
    assert docs.where("doc_id = 0").first().text.encode()[first.start:first.end].decode() == QUESTION
    rest = without_leaks(docs, items)
    assert rest.columns == docs.columns and sorted(r.doc_id for r in rest.collect()) == [2, 3, 4, 5, 8, 9]


def test_empty_tables_and_repeated_rows(spark):
    none, docs = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, QUESTION, ""), (1, QUESTION, ""), (None, QUESTION, "")], DOCS)
    items = spark.createDataFrame([(7, QUESTION, "")], ITEMS)
    assert pairs(benchmark_leaks(none, items)) == [] and pairs(benchmark_leaks(docs, items.limit(0))) == []
    assert pairs(benchmark_leaks(docs, items)) == [(0, 7), (1, 7), (1, 7)]
    assert without_leaks(docs, items.limit(0)).count() == 3 and without_leaks(docs, items).count() == 0


def test_finds_questions_with_parallel_clauses_and_other_values(spark):
    question = "Ann buys 3 apples at 2 dollars each and Bob buys 4 apples at 5 dollars each so who pays more"
    other = "Cleo buys 6 apples at 7 dollars each and Dan buys 8 apples at 9 dollars each so who pays more"
    longer = other.replace("each and", "each today and")
    mixed = "Cleo buys 6 apples at 7 dollars each"
    docs = spark.createDataFrame([(i, f"first some words {t} and then some more", "") for i, t in enumerate(
        (question, other, longer, mixed))], DOCS)
    found = benchmark_leaks(docs, spark.createDataFrame([(1, question, "")], ITEMS), share=0.7)
    assert pairs(found) == [(0, 1), (1, 1), (2, 1)]
    assert pairs(found.where("share > 0.99")) == [(0, 1), (1, 1)]
