"""Round trips of codes and token files, against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest

from fieldveil.llm import token_files
from fieldveil.llm.direct_codes import DirectCodes, encode


@pytest.mark.parametrize("size, most", [(0, 9), (1, 300), (5000, 70_000), (1025, 2**32 - 1), (600, 200)])
def test_codes_are_read_by_position(size, most):
    numbers = np.random.default_rng(size).integers(0, most, size)
    codes = DirectCodes(encode(numbers))
    assert len(codes) == size and codes.slice(0, size).tolist() == numbers.tolist()
    for at in np.random.default_rng(1).integers(0, max(size, 1), 50 * (size > 0)):
        assert codes[int(at)] == numbers[at]
        assert codes.slice(int(at), size).tolist() == numbers[at:].tolist()


def invented_texts():
    # Texts made up for the test.
    made = random.Random(4)
    parts = ["The", "cat's", "dog.", "don't", " ", "  ", "\n", "é", "É", "é", "İ", "ß", "1", "42.5", "...", ",", "漢字", "—",
             "\xa0", "　", "½", "🙂", "_a", "<|endoftext|>", "<|ENDOFTEXT|>", "it're", "\x1c", "Σ", "ΑΣ", "İ"]
    return [None, "", " \n ", "word", "x" * 3000] + ["".join(made.choices(parts, k=made.randint(1, 50))) for _ in range(400)]


def test_files_hold_the_tokens_of_the_library(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 700)
    texts = invented_texts()
    ids = random.Random(2).sample(range(-1000, 10_000), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, part string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    token_files.write_token_files(docs, f"{tmp_path}/tokens", tokenizer)
    library = token_files.WordTokenizer(tokenizer).library
    start, everything = 0, []
    found = token_files.read_token_files(spark, f"{tmp_path}/tokens").orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == sorted(ids)
    text_of = dict(zip(ids, texts))
    for row in found:
        expected = [*library.encode(text_of[row.doc_id] or "", add_special_tokens=False).ids, token_files.END_ID]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected, repr(text_of[row.doc_id])
        assert (row.start, row.n_tokens) == (start, len(expected))
        start += len(expected)
        everything += expected
    for a, b in [(0, 1), (650, 760), (start - 5, start), (10, start), (start, start + 5)]:
        assert token_files.tokens_at(spark, f"{tmp_path}/tokens", a, b).tolist() == everything[a:b]


def test_query_reports_positions_and_checksums(spark, tmp_path):
    rows = [(2, "two words"), (1, None), (None, "x"), (2, "two words")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = token_files.token_ids_of_documents(spark, str(tmp_path)).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 1, 2, 2]
    assert found[1].n_tokens == 1 and found[1].ids_crc32 == zlib.crc32(np.array([1], "<u4").tobytes())


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"{tmp_path}/t", os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    assert token_files.read_token_files(spark, f"{tmp_path}/t").count() == 0
