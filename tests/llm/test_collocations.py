"""Collocations against counts made phrase by phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from fieldveil.llm import collocations as module
from fieldveil.llm.collocations import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def by_hand(docs, min_count):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if " " in p and a >= min_count}
        scored = []
        for phrase, a in phrases.items():
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                left, right = found[" ".join(words[:k])], found[" ".join(words[k:])]
                cuts.append((1_000_000 * a * a // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            inside = any(f" {phrase} " in f" {other} " and other != phrase and 100 * b >= 50 * a
                         for other, b in phrases.items())
            if not inside:
                scored.append((-score, -a, phrase.encode(), left, right))
        rows += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                 for rank, (score, a, phrase, left, right) in enumerate(sorted(scored), 1)]
    return sorted(rows)


def mined(spark, docs, **options):
    rows = spark.createDataFrame(docs, "text string, lang string, phrase string, n int").repartition(3)
    return sorted(tuple(r) for r in collocations(rows, **options).select(COLUMNS).collect())


def made_up_documents(seed=5):
    """Invented texts: few words, so that pairs repeat, copies of a passage, and odd characters."""
    pick = random.Random(seed)
    words = ["New", "york", "alpha", "beta", "ünder", "Ünder", "x", "a-very-long-word-indeed", "a-very-long-nord-indeed", " ", "日本"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n", " \x0b", "! "]
    passage = "New York city hall stands near the old river port and its busy market place"
    docs = [("".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randrange(60))), pick.choice(["en", "de", None]))
            for _ in range(150)]
    docs += [(f"{pick.choice(words)} {passage} {pick.choice(words)}", "en") for _ in range(15)]
    return docs + [(None, "en"), ("", "de"), (" ,.\n", None), ("New", "en")]


def test_equals_counts_made_phrase_by_phrase(spark):
    docs = made_up_documents()
    expected = by_hand(docs, 10)
    assert len(expected) > 100 and any(len(r[2].split(" ")) == 3 for r in expected)
    assert mined(spark, [(*d, "clash", 1) for d in docs], first=None) == expected
    assert mined(spark, [(*d, "clash", 1) for d in docs], first=7) == [r for r in expected if r[1] <= 7]


def test_long_texts_are_cut_without_loss(spark, monkeypatch):
    docs = made_up_documents(9)
    whole = [("\n".join(t for t, lang in docs if t), "en")]
    expected = sorted(module._portions([whole[0][0]]))
    monkeypatch.setattr(module, "AT_ONCE", 50)
    assert len(list(module._portions([whole[0][0]]))) > 100
    assert "".join(t for p in module._portions([whole[0][0]]) for t in p) == expected[0][0]
    assert mined(spark, [(*d, "", 0) for d in whole], first=None) == by_hand(whole, 10)


def test_no_rows(spark):
    assert mined(spark, [("a b c", "en", "", 0)]) == []
    assert mined(spark, [("a b", "en", "", 0)] * 3 + [(None, None, None, None)]) == []
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_equal_passages_share_chunks():
    passage = " ".join(f"word{i}" for i in range(400))
    one, other = (set(module.chunks([f"{start} {passage} {end}"]).to_pylist()) for start, end in ("ab", "cd"))
    assert len(one & other) >= len(one) - 2 > 10
