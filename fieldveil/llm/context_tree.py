"""Score texts by context-tree weighting over bytes, beside a plain word model.

Texts are spelled in 64 symbols: one for the end of a text, one for each of the 59
most frequent bytes of the training texts, and four that each open a pair of
symbols for one of the other bytes.  So every byte has a spelling and counts of its
own, however many kinds there are.  A symbol is coded by six binary decisions.  At
every decision, contexts of zero to three symbols each keep a Krichevsky-Trofimov
estimate, and all depths are mixed by how well they would have coded the training
texts.  Because that depends on the counts alone, the model follows from the counts
of all groups of four symbols, which those of all groups of four bytes give.  It is
a table of 64^4 code lengths, 64 MB whatever the size of the corpus.

The plain model gives each word its smoothed frequency in the training texts.
Frequent words, up to a fixed number, are known to every task; the counts of all
others are joined.  Both models learn from every training text.

A null text counts as empty and has an end only.  Repeated rows and rows without
an id are scored like others, and an empty table gives an empty result.  A NUL
character counts as the end of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldveil.llm.frames import documents, stored

BITS, DEPTH = 6, 3
SYMBOLS = 2**BITS
#: The first of the symbols that open a pair; with 64 symbols each to follow, they spell all remaining bytes.
OPENING = SYMBOLS - 4
#: Words whose counts every task knows; the others are joined.
FREQUENT_WORDS = 50_000
#: Characters that are counted at once.
AT_ONCE = 4_000_000
#: The end of a text counts as a word; its key is the hash of a line break, which no word holds.
END = int(np.uint64(xxhash.xxh3_64_intdigest(b"\n")).view(np.int64))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series above 7."""
    far = x + 7
    series = (far - 0.5) * np.log(far) - far + 0.5 * np.log(2 * np.pi) + 1 / (12 * far) - 1 / (360 * far**3) + 1 / (1260 * far**5)
    return series - sum(np.log(x + i) for i in range(7))


def _block(counts: np.ndarray) -> np.ndarray:
    """Log probability that a Krichevsky-Trofimov estimator gives to all its decisions."""
    zeros, ones = counts[..., 0], counts[..., 1]
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def _next(counts: np.ndarray) -> np.ndarray:
    """Its probability of either outcome for the next decision."""
    return (counts + 0.5) / (counts.sum(-1, keepdims=True) + 1)


def _weighted(counts: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of a node that mixes its own estimate with those one symbol deeper, and its own share in it."""
    own = _block(counts)
    mixed = np.logaddexp(own, below) - np.log(2)
    return mixed, np.exp(own - np.log(2) - mixed)[..., None]


def code_table(counts: np.ndarray) -> np.ndarray:
    """log10 probability of each symbol after each three, from the counts of all groups of four (oldest first)."""
    size = round(len(counts) ** 0.25)
    counts = counts.reshape((size,) * 4)
    table = np.zeros((size,) * 4, np.float32)
    for bit in range(size.bit_length() - 1):
        split = (2**bit, 2, size >> (bit + 1))

        def nodes(last: int) -> list[np.ndarray]:
            """Counts of this decision in contexts of three, two and one symbols that end in `last`."""
            deep = counts[:, :, last].reshape(size, size, *split).sum(-1, dtype=np.float64)
            return [deep, deep.sum(0), deep.sum((0, 1))]

        tops, logs = [], []
        for last in range(size):
            deep, middle, top = nodes(last)
            mixed, _ = _weighted(middle, _block(deep).sum(0))
            tops.append(top)
            logs.append(_weighted(top, mixed.sum(0)))
        root = np.sum(tops, 0)
        _, root_share = _weighted(root, np.sum([mixed for mixed, _ in logs], 0))
        for last in range(size):
            deep, middle, top = nodes(last)
            _, share = _weighted(middle, _block(deep).sum(0))
            chance = share * _next(middle) + (1 - share) * _next(deep)
            chance = logs[last][1] * _next(top) + (1 - logs[last][1]) * chance
            chance = root_share * _next(root) + (1 - root_share) * chance
            table[:, :, last] += np.repeat(np.log10(chance).reshape(size, size, -1), split[2], axis=-1).astype(np.float32)
    return table.ravel()


def _lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


def _grams(symbols: np.ndarray, bits: int) -> np.ndarray:
    """Each group of four symbols as one number; `symbols` has three ends in front."""
    symbols = symbols.astype(np.uint32)
    count = len(symbols) - DEPTH
    return sum(symbols[i:i + count] << np.uint32(bits * (DEPTH - i)) for i in range(DEPTH + 1))


def _word_keys(data: bytes) -> np.ndarray:
    words = data.split()
    return np.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64), END)


def count_corpus(texts: DataFrame) -> DataFrame:
    """(gram, key, n): how often each group of four bytes (gram) and each word occurs in the column `text`."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sums(texts: list[bytes]) -> Iterator[pa.RecordBatch]:
            ends = bytes(DEPTH)
            grams = _grams(np.frombuffer(ends + ends.join(t + b"\0" for t in texts), np.uint8), 8)
            # Groups whose last byte is one of the added ends belong to no text, except the first of them.
            lengths = np.array([len(t) + 1 for t in texts])
            starts = np.cumsum(np.append(0, lengths[:-1] + DEPTH))
            real = np.zeros(len(grams) + 1, np.int8)
            np.add.at(real, starts, 1)
            np.add.at(real, starts + lengths, -1)
            for gram, keys in ((True, grams[np.cumsum(real[:-1]) > 0].astype(np.int64)),
                               (False, np.concatenate([_word_keys(t) for t in texts]))):
                keys, counts = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), gram)), pa.array(keys), pa.array(counts)],
                                                 ["gram", "key", "n"])

        for batch in batches:
            held, size = [], 0
            for text in batch.column(0).to_pylist():
                held.append(_lowered(text))
                size += len(held[-1])
                if size >= AT_ONCE:
                    yield from sums(held)
                    held, size = [], 0
            if held:
                yield from sums(held)

    return texts.select("text").mapInArrow(counted, "gram boolean, key long, n long").groupBy("gram", "key").agg(
        F.sum("n").alias("n"))


def _spelling(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of each byte, from how often each occurs, and which of the two places are in use."""
    symbols, used = np.zeros((256, 2), np.uint8), np.zeros((256, 2), bool)
    by_count = 1 + np.argsort(-totals[1:], kind="stable")
    symbols[by_count[:OPENING - 1], 0] = np.arange(1, OPENING)
    others = np.sort(by_count[OPENING - 1:])
    symbols[others, 0], symbols[others, 1] = np.divmod(np.arange(len(others)), SYMBOLS)
    symbols[others, 0] += OPENING
    used[:, 0], used[others, 1] = True, True
    return symbols, used


def _spelled(data: bytes, symbols: np.ndarray, used: np.ndarray) -> np.ndarray:
    """The symbols of a text, with three ends in front and its own end."""
    found = np.frombuffer(data, np.uint8)
    pairs = used[found, 1].any()
    own = symbols[found][used[found]] if pairs else symbols[found, 0]
    return np.concatenate([np.zeros(DEPTH, np.uint8), own, np.zeros(1, np.uint8)])


def _symbol_counts(grams: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spelling of each byte (see `_spelling`) and the counts of all groups of four symbols."""
    last = grams.groupBy(F.col("key").bitwiseAND(F.lit(255)).alias("byte")).agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(256)
    for row in last:
        totals[row.byte] = row.n
    symbols, used = _spelling(totals)
    pair = used[:, 1]
    codes = F.array(*map(F.lit, np.where(pair, symbols[:, 0].astype(int) * SYMBOLS + symbols[:, 1], symbols[:, 0]).tolist()))
    widths = F.array(*map(F.lit, np.where(pair, SYMBOLS**2, SYMBOLS).tolist()))
    # Four bytes have four to eight symbols.  The last byte's own ones end the groups that are counted here.
    spelled = F.lit(0).cast("long")
    for i in range(DEPTH, -1, -1):
        byte = F.shiftright("key", 8 * i).bitwiseAND(F.lit(255)).cast("int")
        spelled = spelled * widths[byte] + codes[byte]
    ends = F.when(widths[F.col("key").bitwiseAND(F.lit(255)).cast("int")] > SYMBOLS,
                  F.array("spelled", F.shiftright("spelled", BITS))).otherwise(F.array("spelled"))
    places = grams.select("key", "n", spelled.alias("spelled")).select("n", F.explode(ends).alias("end"))
    # At most 64^4 rows, and as many numbers as the table that every task gets.
    found = (places.groupBy(F.col("end").bitwiseAND(F.lit(SYMBOLS ** (DEPTH + 1) - 1)).alias("place"))
             .agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(SYMBOLS ** (DEPTH + 1), np.float32)
    counts[found.place.to_numpy(np.int64)] = found.n.to_numpy(np.float32)
    return symbols, used, counts


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of `docs`.

    The models learn from the rows where `held_out` is false.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    counts = stored(count_corpus(docs.where(~F.col("held_out"))), "corpus-counts")
    words = counts.where("not gram").select(F.col("key").alias("word"), "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = np.log10(total + 0.1 * (distinct + 1))
    frequent = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas().sort_values("word")
    symbols, used, grams = _symbol_counts(counts.where("gram"))
    model = spark.sparkContext.broadcast((code_table(grams), symbols, used, frequent.word.to_numpy(np.int64),
                                          np.log10(frequent.n.to_numpy(np.float64) + 0.1) - scale))

    @F.arrow_udf("score double, n_tokens long, n_known long, base double, rare array<struct<word: long, times: int>>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, symbols, used, frequent, logs = model.value
        for batch in batches:
            rows = []
            for text in batch.to_pylist():
                data = _lowered(text)
                score = float(table[_grams(_spelled(data, symbols, used), BITS)].sum(dtype=np.float64))
                keys, times = np.unique(_word_keys(data), return_counts=True)
                at = np.minimum(np.searchsorted(frequent, keys), max(len(frequent) - 1, 0))
                known = frequent[at] == keys if len(frequent) else np.zeros(len(keys), bool)
                rows.append({"score": score, "n_tokens": int(times.sum()), "n_known": int(times[known].sum()),
                             "base": float(times[known] @ logs[at[known]]),
                             "rare": [{"word": w, "times": n} for w, n in zip(keys[~known].tolist(), times[~known].tolist())]})
            yield pa.array(rows, pa.struct([("score", pa.float64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                                            ("base", pa.float64()),
                                            ("rare", pa.list_(pa.struct([("word", pa.int64()), ("times", pa.int32())])))]))

    found = docs.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"), scored("text").alias("s"))
    found = stored(found.select("doc_id", "held_out", "row", "s.*"), "text-scores")
    log = F.log10(F.coalesce("n", F.lit(0)) + 0.1) - float(scale)
    others = (found.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(words, "word", "left")
              .groupBy("row").agg(F.sum(F.col("times") * log).alias("more"),
                                  F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known")))
    return found.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")


def scores_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is, learnt from nine tenths of them, to find unusual or garbled texts."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return score_texts(documents(spark, data_dir), held_out)
