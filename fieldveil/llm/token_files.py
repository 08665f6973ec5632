"""Write the token ids of documents to files in which every token can be read by its number.

Documents are dealt out by ranges of their id and sorted, tokenized, and written
in blocks of about a million ids as directly addressable codes.  The blocks are
the rows of a Parquet table, so they can lie in any store that Spark reads; a
small second table tells at which token each block starts.

A null text counts as empty.  Each document ends with one end id.  Rows that
repeat an id follow each other, rows without an id come first, and an empty table
gives empty files.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldveil.llm.direct_codes import DirectCodes, encode
from fieldveil.llm.frames import documents
from fieldveil.session import run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1_000_000
#: Characters tokenized at once, and words that a worker remembers between batches.
AT_ONCE, REMEMBERED = 4_000_000, 500_000
BLOCKS = "part int, block int, n_ids long, doc_ids array<long>, doc_sizes array<long>, codes binary"


MARKED = re.compile("[A-Z][\u0300-\u036f]")


class WordTokenizer:
    """Token ids of texts by the tokenizers library, which sees each distinct word once.

    For tokenizers that neither keep white space nor join a word to a mark after it.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        # Plain letters are cut off before a mark; others may turn into a letter and an accent that joins the mark.
        self.words = re.compile(r"[a-zß-öø-ÿ]++(?=[.,;:!? \t\n\r\x0b\x0c]|\Z)|[^ \t\n\r\x0b\x0c]+")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(texts) > 1 and sum(map(len, texts)) > AT_ONCE:
            half = len(texts) // 2
            return self.encode(texts[:half]) + self.encode(texts[half:])
        # Capitals A-Z do not matter, except in the names of special tokens and before a combining mark: some letters
        # have a composed form only as small ones, and the tokenizer composes first.
        cut = [self.words.findall(t if "<|" in t or not t.isascii() and MARKED.search(t) else t.encode().lower().decode())
               for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := list(set().union(*cut).difference(self.known)):
            for word, found in zip(new, self.library.encode_batch_fast(new, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, np.uint32).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32) for words in cut]


@lru_cache(maxsize=2)
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    return WordTokenizer(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write `docs` (doc_id, text) to `path`, in ascending order of their ids.

    `tokenizer_file` is a path that every executor can open.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, number = word_tokenizer(tokenizer_file), None, 0
        ids, doc_ids, held = [], [], 0

        def block() -> pa.RecordBatch:
            sizes = list(map(len, ids))
            values = [part, number, sum(sizes), doc_ids, sizes, encode(np.concatenate(ids))]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                              ["part", "block", "n_ids", "doc_ids", "doc_sizes", "codes"])

        for batch in batches:
            columns = batch.to_pydict()
            for doc_id, part, found in zip(columns["doc_id"], columns["part"], words.encode([t or "" for t in columns["text"]])):
                ids.append(np.append(found, np.uint32(end_id)))
                doc_ids.append(doc_id)
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    ids, doc_ids, held, number = [], [], 0, number + 1
        if ids:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(blocks, BLOCKS).write.parquet(
        f"{path}/blocks")
    written = docs.sparkSession.read.schema(BLOCKS).parquet(f"{path}/blocks").select("part", "block", "n_ids")
    # Only one row for each part is ordered in one task; blocks are ordered within their part.
    parts = written.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    (written.join(parts.select("part", before.alias("before")), "part")
     .select("part", "block", (F.col("before") + inside).alias("start"), "n_ids").write.parquet(f"{path}/starts"))


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    starts = spark.read.schema("part int, block int, start long").parquet(f"{path}/starts")
    return spark.read.schema(BLOCKS).parquet(f"{path}/blocks").join(starts, ["part", "block"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document; `ids` are little-endian unsigned 32-bit integers."""

    def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, ends = DirectCodes(row["codes"]), np.cumsum([0, *row["doc_sizes"]])
                numbers = codes.slice(0, len(codes)).astype("<u4").tobytes()
                ids = [numbers[4 * a:4 * b] for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends[:-1], pa.int64()),
                     pa.array(row["doc_sizes"], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (_blocks(spark, path).select("start", "doc_ids", "doc_sizes", "codes")
            .mapInArrow(documents_of, "doc_id long, start long, n_tokens long, ids binary"))


def tokens_at(spark: SparkSession, path: str, start: int, end: int) -> np.ndarray:
    """Token ids `start` to `end` of all documents in order, the end exclusive; reads only the blocks that hold them."""
    found = _blocks(spark, path).where((F.col("start") < end) & (F.col("start") + F.col("n_ids") > start))
    rows = found.select("start", "codes").orderBy("start").collect()
    parts = [DirectCodes(bytes(r.codes)) for r in rows]
    return np.concatenate([codes.slice(max(start - r.start, 0), min(end - r.start, len(codes)))
                           for r, codes in zip(rows, parts)] or [np.empty(0, np.uint32)])


def token_ids_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokens of all documents for training and report, from the files, where each document lies."""
    path = run_dir(spark, "token-files")
    write_token_files(documents(spark, data_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
