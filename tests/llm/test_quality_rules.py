"""The counts against a brute-force version, and the verdicts on texts with planted outliers."""

import random
import re

import numpy as np
import pytest

from fieldveil.llm import quality_rules as quality

SCHEMA = "doc_id long, text string, lang string, source string, n long, narrow string"
WORD = re.compile("[^\x20\x09-\x0D]+")


def brute_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside))


def prose(made, n):
    return " ".join("".join(made.choices("abcdeilnorst", k=made.randint(2, 9))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    made = random.Random(3)
    rows = [(i, prose(made, made.randint(30, 300)), "en", "a", 1, "x") for i in range(400)]
    rows += [(1000 + i, prose(made, 100).replace(" ", "### "), "en", "a", 1, "x") for i in range(8)]
    rows += [(2000, None, "en", "a", 1, "x"), (2001, "", None, None, None, None), (2002, "few words", "en", "b", 1, "x"),
             (2003, prose(made, 12) * 9, "en", "a", 1, "x"), (2004, prose(made, 50), "en", "rare", 1, "x"),
             (2005, "é è \n a\x0b\nb\n a\x0b\n\n" * 5, "xx", None, 1, "x"), (None, prose(made, 60), "en", "a", 1, "x"),
             (2006, prose(made, 60_000), "en", "a", 1, "x")]
    return spark.createDataFrame(rows + rows[:1], SCHEMA)


def test_counts_equal_brute_force():
    made = random.Random(1)
    texts = [None, "", " ", "a", "a b\n\na b\n"] + [
        "".join(made.choices(["ab", "c", " ", "\n", "\t", " ", "#", "é", "|"], k=made.randint(5, 150)))
        for _ in range(300)]
    for text in texts:
        assert quality.text_statistics(text)[:5] == brute_counts(text)


def test_verdicts(docs):
    found = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert len(found) == docs.select("doc_id").distinct().count()
    assert all(found[i].kept for i in range(400)) and found[None].kept and found[2004].kept and found[2006].kept
    assert not any(found[1000 + i].kept or found[1000 + i].base_failed for i in range(8))
    assert all(found[i].base_failed and not found[i].kept for i in (2000, 2001, 2002, 2003, 2005))


def test_kept_rows_are_unchanged(docs):
    kept = quality.keep_good_documents(docs)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    wanted = {r.doc_id for r in quality.judge_documents(docs).where("kept").collect()}
    rows = kept.collect()
    assert {r.doc_id for r in rows} == wanted and len(rows) == len(wanted) + 1
    assert {tuple(r) for r in rows} <= {tuple(r) for r in docs.collect()}


def test_estimate_resists_outliers(spark):
    made = np.random.default_rng(0)
    points = np.vstack([made.normal(0, 1, (900, quality.FEATURES)), made.normal(30, 1, (150, quality.FEATURES))])
    frame = spark.createDataFrame([("g", [float(v) for v in p]) for p in points], "stratum string, x array<double>")
    fit = quality.fit_groups(frame).collect()[0]
    assert np.abs(fit.centre).max() < 0.2
    scatter = np.linalg.inv(np.reshape(fit.precision, (quality.FEATURES, -1)))
    assert np.abs(scatter - np.eye(quality.FEATURES)).max() < 0.35


@pytest.mark.parametrize("away", [[30.0] * 6, [0, 3.0, 0, 0, 0, 3.0]])
def test_a_third_of_outliers_is_rejected(spark, away):
    made = np.random.default_rng(1)
    points = np.vstack([made.normal(0, 0.2, (1000, quality.FEATURES)), made.normal(away, 0.2, (500, quality.FEATURES))])
    frame = spark.createDataFrame([("g", [float(v) for v in p]) for p in points], "stratum string, x array<double>")
    fit = quality.fit_groups(frame).collect()[0]
    off = points - fit.centre
    far = np.einsum("ij,jk,ik->i", off, np.reshape(fit.precision, (quality.FEATURES, -1)), off) > quality.CUTOFF
    assert far[1000:].all() and far[:1000].mean() < 0.01


def test_empty_table(spark):
    assert quality.judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
