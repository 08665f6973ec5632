"""The table of code lengths against a direct computation on a small tree, and the scores of documents."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from fieldveil.llm import context_tree


def test_log_gamma():
    for x in (0.5, 1, 1.5, 7, 100.5, 1e6):
        assert math.isclose(context_tree.log_gamma(np.array(x)), math.lgamma(x), rel_tol=1e-8, abs_tol=1e-8)


def weighted_tree(symbols, bits, depth):
    """Chance of each symbol after each context, by walking the tree of contexts for every decision."""
    size, counts = 2**bits, defaultdict(lambda: [0, 0])
    for at in range(depth, len(symbols)):
        for bit in range(bits):
            prefix, outcome = symbols[at] >> (bits - bit), symbols[at] >> (bits - bit - 1) & 1
            for d in range(depth + 1):
                counts[tuple(symbols[at - d:at]), bit, prefix][outcome] += 1

    def own(node):
        a, b = counts.get(node, (0, 0))
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def mixed(node):
        if len(node[0]) == depth:
            return own(node)
        below = sum(mixed(((s, *node[0]), *node[1:])) for s in range(size))
        return math.log(0.5 * math.exp(own(node)) + 0.5 * math.exp(below))

    def chance(context, bit, prefix, outcome, d=0):
        node = (context[len(context) - d:], bit, prefix)
        a = counts.get(node, (0, 0))
        estimate = (a[outcome] + 0.5) / (sum(a) + 1)
        if d == depth:
            return estimate
        share = 0.5 * math.exp(own(node) - mixed(node))
        return share * estimate + (1 - share) * chance(context, bit, prefix, outcome, d + 1)

    return lambda context, symbol: math.prod(
        chance(context, bit, symbol >> (bits - bit), symbol >> (bits - bit - 1) & 1) for bit in range(bits))


def test_table_equals_the_tree():
    symbols = random.Random(1).choices([0, 1, 2, 3], [5, 3, 1, 0], k=60)
    counts = np.zeros(256, np.float32)
    for at in range(3, len(symbols)):
        a, b, c, d = symbols[at - 3:at + 1]
        counts[64 * a + 16 * b + 4 * c + d] += 1
    table, expected = context_tree.code_table(counts).reshape(4, 4, 4, 4), weighted_tree(symbols, 2, 3)
    assert np.allclose((10.0 ** table).sum(-1), 1, atol=1e-4)
    for context in [(0, 0, 0), (1, 0, 1), (3, 3, 3), (2, 1, 0)]:
        for symbol in range(4):
            assert math.isclose(10 ** table[*context, symbol], expected(context, symbol), rel_tol=1e-4)


def test_scores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(context_tree, "FREQUENT_WORDS", 20)
    made = random.Random(2)
    words = ["".join(made.choices(["th", "on", "er", "ing", "é"], k=made.randint(1, 4))) for _ in range(150)]
    texts = {i: " ".join(made.choices(words, k=made.randint(1, 80))).capitalize() for i in range(300)}
    texts |= {300: None, 301: "", 302: " \n", 303: "unseen 漢字 €", 310: "qx zj kw " * 30, 311: "x" * 100_000}
    rows = [(i, t, "x") for i, t in texts.items()] + [(303, texts[303], "x"), (None, "the", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, word string").write.parquet(f"{tmp_path}/documents.parquet")
    found = context_tree.scores_of_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)

    def tokens(text):
        return [*re.findall("[^\x20\x09-\x0D]+", (text or "").encode().lower().decode()), "\n"]

    held = {i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0 for i, *_ in rows}
    counts = Counter(w for i, t, _ in rows if not held[i] for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    for row in found:
        own = tokens("the" if row.doc_id is None else texts[row.doc_id])
        assert row.held_out == held[row.doc_id] and row.train_tokens == total
        assert (row.n_tokens, row.n_known) == (len(own), sum(counts[w] > 0 for w in own))
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert math.isclose(row.base_score, expected, rel_tol=1e-9)
        assert row.score < 0
    per_byte = {r.doc_id: -r.score / len((texts.get(r.doc_id) or "x").encode()) for r in found}
    unseen = [per_byte[i] for i in range(300) if held[i] and len(texts[i]) > 50]
    assert max(unseen) < 0.75 < math.log10(256)  # well below eight bits a byte on texts that it has not seen


def test_every_byte_is_told_apart(spark):
    made = random.Random(3)
    # Made-up texts of many scripts: more kinds of bytes than there are symbols.
    letters = [chr(made.choice([97, 0x3b1, 0x430, 0x5d0, 0x627, 0x905, 0xe01, 0x4e00]) + made.randint(0, 25)) for _ in range(400)]
    texts = ["".join(made.choices(letters, k=made.randint(0, 60))) for _ in range(60)] + ["", "a\0b"]
    grams = context_tree.count_corpus(spark.createDataFrame([(t,) for t in texts], "text string")).where("gram")
    symbols, used, counts = context_tree._symbol_counts(grams)
    spellings = {bytes(symbols[b][used[b]]) for b in range(256)}
    assert len(spellings) == 256 and len({b for t in texts for b in t.encode()}) > context_tree.SYMBOLS
    expected = Counter(int(g) for t in texts
                       for g in context_tree._grams(context_tree._spelled(t.encode(), symbols, used), context_tree.BITS))
    assert {int(at): int(counts[at]) for at in counts.nonzero()[0]} == expected


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert context_tree.scores_of_documents(spark, str(tmp_path)).count() == 0
