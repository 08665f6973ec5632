"""Links and components against a comparison of all pairs."""

import os
import random
from collections import Counter

import pytest

from fieldveil.llm import jaccard_join
from fieldveil.llm.components import component_labels

SCHEMA = "doc_id long, text string, id string, word string"


def shingle_set(text, length):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    if not words:
        return set()
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))}


def smallest_reachable(sets, percent):
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                high, low = sorted((root(a), root(b)), reverse=True)
                parent[high] = low
    return {i: root(i) for i in sets}


def invented_texts():
    """Texts with near copies, chains of copies, a shared passage and short texts, made up for the test."""
    made = random.Random(7)
    words = [f"w{i}" for i in range(3000)] + ["The", "the", "É"]
    passage = made.choices(words, k=40)
    texts = [None, "", "   ", "one", "One", "one two", "one  two ", "a b c d", "a b c d e", "A B C D"]
    for n in [5, 7, 9, 12, 20, 35, 60, 90, 150, 400, 2500] * 4:
        text = made.choices(words, k=n)
        texts.append(" ".join(text))
        for _ in range(made.randint(0, 6)):
            if made.random() < 0.5:
                text = list(text)  # a chain: the next copy is made from this one
            copy = text if made.random() < 0.5 else list(text)
            for _ in range(made.randint(1, max(1, n // 60))):
                copy[made.randrange(len(copy))] = made.choice(words)
            if made.random() < 0.4:
                copy.extend(made.choices(words, k=max(1, n // 15)))
            texts.append(" ".join(copy))
    texts += [" ".join(made.choices(words, k=made.randint(10, 60)) + passage) for _ in range(60)]
    hub = made.choices(words, k=100)
    for at in range(0, 96, 4):  # each near to the hub, few near to each other
        texts.append(" ".join(hub[:at] + ["x%d" % at, "y%d" % at] + hub[at + 2:]))
    return texts + [" ".join(hub)]


@pytest.mark.parametrize("length, percent", [(4, 85), (5, 80)])
def test_components_equal_all_pairs(spark, length, percent):
    texts = invented_texts()
    ids = random.Random(1).sample(range(10**6), len(texts))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in zip(ids, texts)] + [(None, "one", "x", "y")], SCHEMA)
    found = {r.doc_id: r for r in jaccard_join.link_documents(docs, length, percent).collect()}
    sets = {i: shingle_set(t, length) for i, t in zip(ids, texts)}
    assert found.pop(None).component_id is None
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in found.items()} == smallest_reachable(sets, percent)


def short_texts(count):
    """Unrelated texts of 6 to 12 words, some of them followed by a copy with one more word, made up for the test."""
    made = random.Random(3)
    texts = []
    while len(texts) < count:
        text = [f"w{made.randrange(5000)}" for _ in range(made.randint(6, 12))]
        texts.append(" ".join(text))
        if made.random() < 0.1:
            texts.append(" ".join(text + ["more"]))
    return texts


def test_short_unrelated_texts(spark):
    texts = short_texts(2500)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.component_id for r in jaccard_join.link_documents(docs, 4, 85).collect()}
    assert found == smallest_reachable({i: shingle_set(t, 4) for i, t in enumerate(texts)}, 85)


@pytest.mark.parametrize("length, percent", [(4, 85), (5, 80)])
def test_unrelated_texts_have_few_words_in_common(length, percent):
    """The pairs to compare grow with the texts, not with their square."""
    for count in (5_000, 20_000):
        members = Counter(int(word) for text in short_texts(count)
                          for word in set(jaccard_join.sketch_words(jaccard_join.shingles(text, length), percent)))
        assert sum(n * (n - 1) // 2 for n in members.values()) < 2 * count


def test_one_of_each_group_stays(spark):
    rows = [(5, "a b c d e f", "x", None), (3, "A b c d e f", "x", None), (9, None, None, None), (8, "", "x", "y"),
            (4, "other words", "x", "y"), (4, "other words", "x", "y"), (None, "a b c d e f", "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = jaccard_join.keep_one_of_each_group(docs)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "4", "8", "9", "None"]


def test_sketches_go_when_the_links_are_known(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fieldveil.llm.frames.run_dir", lambda spark, name: f"{tmp_path}/{name}-{len(os.listdir(tmp_path))}")
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(short_texts(50))], SCHEMA)
    assert jaccard_join.link_documents(docs).count() == docs.count()
    left = {name.rsplit("-", 1)[0] for name in os.listdir(tmp_path)}
    assert "near-copies" in left and left <= {"near-copies", "sketch-links", "sketch-labels", "links"}


def test_empty_table(spark):
    assert jaccard_join.link_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_labels_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 7), (5, 5)]
    labels = {r.id: r.label for r in component_labels(spark.createDataFrame(links, "high long, low long")).collect()}
    assert all(labels[i] == 100 for i in range(100, 161)) and all(labels[i] == 3 for i in range(200, 260))
    assert labels[3] == 3 and labels[7] == 3
