"""The agenda against the sentencepiece library, and the job's digests."""

import hashlib
import random

import numpy as np
import pytest

from fieldveil.llm import piece_tokens

# Texts made up for the test.
TEXTS = ["", " ", "  ", "   a", "a  b", "\ta\xa0b\n\nc", "héé　 x", "ﬁ ① 漢字😀", "a\x00b", "▁x ▁", "​q ",
         "the quick brown fox", "int main() { return 0; }\n", "aaaaaaaaaaaaa " * 20, "x" * 5000, "é" * 300 + "\n" * 9]


@pytest.fixture(scope="module")
def words():
    return piece_tokens.MergeVocabulary(piece_tokens.default_model())


def invented(n):
    made = random.Random(11)
    parts = ["the", "tion", "ing", " ", "  ", "\n", "é", "ß", "1", "42", ".", "漢", "ab", "zq", "'s", "\t", "🙂", "_", "://"]
    return ["".join(made.choices(parts, k=made.randint(1, 60))) for _ in range(n)]


def test_agenda_alone_equals_the_library(words):
    for text in TEXTS + invented(500):
        segments = words.segments.findall(piece_tokens.SPACE + text.replace(" ", piece_tokens.SPACE)) if text else []
        ids = np.frombuffer(b"".join(words.merge(segments)), np.int32).tolist()
        assert ids == words.library.encode(text)
        one_by_one = b"".join(words._spelled(words._merge_one([words.symbols[c] for c in s])) for s in segments)
        assert np.frombuffer(one_by_one, np.int32).tolist() == ids


def test_decoding_equals_the_library(words):
    texts = TEXTS + invented(300)
    for text, ids in zip(texts, words.encode(texts)):
        assert words.decode(ids) == words.library.decode(ids.tolist())


def test_digests_of_documents(spark, words, tmp_path):
    texts = [None, *TEXTS, *invented(50)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "two", "clash")] * 2
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    found = piece_tokens.tokens_of_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = "two" if row.doc_id is None else texts[row.doc_id] or ""
        ids = words.library.encode(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(words.library.decode(ids).encode()).hexdigest()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert piece_tokens.encode_documents(empty, piece_tokens.default_model()).count() == 0
