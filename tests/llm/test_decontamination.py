"""Benchmark passages in documents: copied, asked again with other values, and merely alike."""

import random

import pytest

from fieldveil.llm import decontamination

SCHEMA = "doc_id long, text string, items int, key string, window string"
# Questions and texts are made up for the test.
QUESTION = ("At the market, Anna buys 12 apples and 30 pears for her friend Boris. Later, Boris gives 12 of them back to "
            "Anna. How many pieces of fruit does Anna have when she walks 5 km home?")
AGAIN = ("At the market, Clara buys 7 apples and 44 pears for her friend David. Later, David gives 7 of them back to "
         "Clara. How many pieces of fruit does Clara have when she walks 9 miles home?")
MIXED = ("At the market, Clara buys 7 apples and 7 pears for her friend Clara. Later, David gives 9 of them back to "
         "Emil. How many pieces of fruit does Frida have when she walks 9 miles home?")


def words(seed, n):
    made = random.Random(seed)
    return " ".join("".join(made.choices("abcdefgh", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, QUESTION), (2, words(1, 40)), (3, None), (4, ""), (5, "three short words"),
                                  (6, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16")], "item_id long, text string")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(10, words(2, 50) + ".\n" + QUESTION + " " + words(3, 50)), (11, words(4, 30) + ".\n" + AGAIN), (12, MIXED),
            (13, words(1, 40).upper()), (14, " ".join(words(1, 40).split()[20:34]) + " " + words(5, 9)),
            (15, " ".join(words(1, 40).split()[20:30]) + " " + words(5, 9)), (16, words(6, 200)), (17, None), (18, ""),
            (19, "Three short words!"), (20, "three short words and more"), (21, "9 " * 40), (None, AGAIN), (22, AGAIN),
            (22, AGAIN), (23, words(7, 20_000) + " " + words(1, 40))]
    return spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)


def test_passages_are_found(docs, benchmark):
    found = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id or 0, r.items, r.changed) for r in found) == [
        (0, "1", True), (10, "1", False), (11, "1", True), (13, "2", False), (14, "2", False), (19, "5", False),
        (22, "1", True), (22, "1", True), (23, "2", False)]


def test_clean_documents_stay(docs, benchmark):
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert sorted(r.doc_id for r in kept.collect()) == [12, 15, 16, 17, 18, 20, 21]


def test_slightly_edited_copies_are_found(spark, benchmark):
    named = "Und der Hund von Anna sah die Katze am Tor, als Boris mit dem Ball und der Tasche aus dem Haus kam."
    items = benchmark.union(spark.createDataFrame([(7, named)], "item_id long, text string"))
    texts = [QUESTION.replace("to Anna", "to Clara"), QUESTION.replace("gives 12", "gives 13"),
             AGAIN.replace("44", "7"), QUESTION.lower(), QUESTION.upper(), QUESTION.replace(" ", "\n"), named.lower(), MIXED]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_benchmark_passages(docs, items).collect()
    assert sorted((r.doc_id, r.items) for r in found) == [(i, "1") for i in range(6)] + [(6, "7")]
    assert {r.doc_id for r in found if not r.changed} >= {3, 4, 5, 6}


def test_shuffled_join_gives_the_same(docs, benchmark, monkeypatch):
    expected = sorted(map(str, decontamination.find_benchmark_passages(docs, benchmark).collect()))
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    assert sorted(map(str, decontamination.find_benchmark_passages(docs, benchmark).collect())) == expected


def test_empty_tables(spark, docs, benchmark):
    assert decontamination.find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
