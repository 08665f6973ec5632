"""Accuracy on texts that the model has not seen, and odd texts."""

import random
import zlib

import pytest

from fieldveil.llm import language_id

SYLLABLES = {"en": ["th", "ing", "er", "on", "and"], "de": ["sch", "ung", "ein", "ü", "keit"], "fr": ["eau", "é", "ou", "tre", "è"]}


def invented(made, language, n):
    return " ".join("".join(made.choices(SYLLABLES[language], k=made.randint(1, 4))) for _ in range(n))


def test_subwords_stay_inside_words():
    assert set(language_id.subwords("ab cd")) == set(language_id.subwords("AB, cd!")) != set(language_id.subwords("abcd"))
    assert len(language_id.subwords("12 !?")) == 0 and len(language_id.subwords("")) == 0


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    made, folder = random.Random(1), str(tmp_path_factory.mktemp("lang"))
    rows = [(i, invented(made, lang, made.choice([3, 10, 100])), lang, "x")
            for i in range(600) for lang in [made.choice(list(SYLLABLES))]]
    rows += [(1000, None, "en", "x"), (1001, "", "en", "x"), (1002, "12 %", "de", "x"), (1003, "é" * 50_000, None, "x"),
             (None, "the thing", None, "x"), (1, rows[1][1], rows[1][2], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").write.parquet(f"{folder}/documents.parquet")
    return {r[0]: r for r in rows}, language_id.languages_of_documents(spark, folder).collect(), len(rows)


def test_held_out_accuracy(found):
    rows, results, size = found
    assert len(results) == size
    unseen = [r for r in results if r.held_out and r.doc_id < 600]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in results if r.doc_id is not None)
    assert sum(r.lang_pred == rows[r.doc_id][2] for r in unseen) >= 0.98 * len(unseen) > 100
    assert all(0 <= r.score <= 1 for r in results)


def test_texts_without_letters(found):
    results = {r.doc_id: r for r in found[1]}
    assert all((results[i].lang_pred, results[i].score) == ("und", 0.0) for i in (1000, 1001, 1002))
    assert results[1003].lang_pred in SYLLABLES and results[None].lang_pred in SYLLABLES


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert language_id.languages_of_documents(spark, str(tmp_path)).count() == 0
