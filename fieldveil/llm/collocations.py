"""Mine word pairs and triples that occur together far more often than their parts suggest.

Texts are cut by prefix-free parsing.  Wherever the hash of two neighbouring
words fits a trigger, one chunk ends with these two words and the next begins
with them, so equal passages fall into equal chunks wherever they stand.  The
distinct chunks, with their frequencies, form a dictionary, and phrases are
counted inside its chunks only, each weighted with its chunk's frequency.  A
phrase is counted in the chunk in which it starts before the last two words, so
none in an overlap counts twice.

Most pairs of words are rare.  The pairs of all chunks are counted by hash first,
and a bitmap of fixed size tells which hashes are frequent; phrases are
written out only where all their pairs pass it.  A wrong pass costs a row that
the exact count drops again, so no frequent phrase is lost at any size.

A null text counts as empty, a null language as `und`.  Repeated rows count each
time.  An empty table, or one without frequent phrases, gives no rows.  Columns
other than text and language are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldveil.functions.arrow_text import ranges, text_array, text_bytes
from fieldveil.llm.frames import documents, stored

#: Longest phrase.  Chunks overlap by one word less.
PHRASE_WORDS = 3
OVERLAP = PHRASE_WORDS - 1
#: One pair of neighbouring words in so many ends a chunk.
TRIGGER = 16
#: Bytes of text that are cut at once.
AT_ONCE = 2_000_000
#: Bits of the bitmap of frequent pairs, as a power of two.
BITMAP_POWER = 28
#: Parts of a language that are ranked apart first, so that only the first rows of each are ranked together.
SPREAD = 16

_BREAK = re.compile(r"[.,;:!?\n-\r]")
#: Lower-cases A to Z, makes each break a line feed and each tab a space.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
_SPACE, _LINE = 32, 10


def _mixed(*values: np.ndarray | int) -> np.ndarray:
    """One 64-bit hash of several 64-bit values."""
    mixed = np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        for value in values:
            mixed = (mixed ^ value) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return mixed ^ (mixed >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's length and of its first and last eight bytes."""
    padded = np.concatenate([np.zeros(8, np.uint8), data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    size = (ends - starts).astype(np.uint64)
    unused = np.uint64(8) * (np.uint64(8) - np.minimum(size, np.uint64(8)))
    first = eight[starts + 8] << unused
    last = np.where(size > 8, eight[ends], np.uint64(0))
    return _mixed(first, last, size)


def chunks(texts: list[str]) -> pa.Array:
    """The chunks of all texts: words, each followed by a space, or by a line feed where a phrase cannot go on.

    A chunk whose last two words also begin the next one ends with a space.
    """
    encoded = [text.encode("utf-8", "replace") for text in texts]
    data = np.frombuffer((b"\n".join(encoded) + b"\n").translate(_PLAIN), np.uint8)
    gap = (data == _SPACE) | (data == _LINE)
    before = np.append(True, gap[:-1])
    starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(gap & ~before)
    if not len(starts):
        return pa.array([], pa.string())
    lines = np.flatnonzero(data == _LINE)
    broken = lines[np.searchsorted(lines, ends)] < np.append(starts[1:], len(data))
    text_of = np.searchsorted(np.cumsum([len(text) + 1 for text in encoded]), starts, side="right")
    begins = np.append(True, text_of[1:] != text_of[:-1])
    words = word_hashes(data, starts, ends)
    trigger = _mixed(words[:-1], words[1:]) % np.uint64(TRIGGER) == 0
    first = np.flatnonzero(begins | np.append(trigger & ~begins[1:], False))
    following = np.append(first[1:], len(starts))
    goes_on = np.append(~begins[first[1:]], False)
    counts = following - first + OVERLAP * goes_on
    word = ranges(first, counts)
    sizes = ends[word] - starts[word] + 1
    out = data[ranges(starts[word], sizes)]
    after = np.where(broken[word], _LINE, _SPACE)
    last = np.cumsum(counts) - 1
    after[last] = np.where(goes_on, _SPACE, _LINE)
    out[np.cumsum(sizes) - 1] = after
    return text_array(out, np.add.reduceat(sizes, last - counts + 1))


def _portions(texts: list[str]) -> Iterator[list[str]]:
    """The texts in portions of bounded size; a longer text is cut at breaks, which no phrase crosses."""
    portion, size = [], 0
    for text in texts:
        at = 0
        while at < len(text):
            cut = _BREAK.search(text, at + AT_ONCE)
            part = text[at:cut.end() if cut else len(text)]
            at += len(part)
            if size + len(part) > AT_ONCE and portion:
                yield portion
                portion, size = [], 0
            portion.append(part)
            size += len(part)
    if portion:
        yield portion


def chunk_dictionary(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """(lang, chunk, times): the distinct chunks of each language's texts and how often each occurs."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                texts = batch.column("text").filter(pa.compute.equal(langs.indices, code)).to_pylist()
                for portion in _portions(texts):
                    found = chunks(portion)
                    yield pa.record_batch([pa.repeat(lang, len(found)), found], ["lang", "chunk"])

    rows = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"),
                       F.col(text_column).alias("text")).where("text IS NOT NULL")
    return rows.mapInArrow(cut, "lang string, chunk string").groupBy("lang", "chunk").agg(F.count("*").alias("times"))


class _Chunks:
    """The words of a batch of dictionary chunks, and where phrases start."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, offsets = text_bytes(batch.column("chunk"))
        self.ends = np.flatnonzero((self.data == _SPACE) | (self.data == _LINE))
        self.starts = np.append(0, self.ends[:-1] + 1)
        last = np.searchsorted(self.ends, offsets[1:] - 1)
        sizes = np.diff(np.append(-1, last))
        self.times = np.repeat(batch.column("times").to_numpy(), sizes)
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary
        self.lang = np.repeat(langs.indices.to_numpy(), sizes)
        # The last words of a chunk that goes on are the first ones of another, which counts what starts there.
        self.own = np.ones(len(self.ends), bool)
        shared = last[self.data[offsets[1:] - 1] == _SPACE]
        for back in range(OVERLAP):
            self.own[shared - back] = False
        self.joined = self.data[self.ends] == _SPACE

    def pairs(self) -> np.ndarray:
        """A hash of each word with the one after it and their language."""
        words = word_hashes(self.data, self.starts, self.ends)
        names, ends = text_bytes(self.langs)
        langs = word_hashes(names, ends[:-1], ends[1:])
        return _mixed(words, np.append(words[1:], np.uint64(0)), langs[self.lang])


def frequent_pairs(dictionary: DataFrame, min_count: int) -> np.ndarray:
    """A bitmap in which the bit of every pair of words that occurs `min_count` times is set.

    It has 2^BITMAP_POWER bits whatever the size of the corpus, and reaches the driver as at most a 64th as many numbers.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _Chunks(batch)
            at = found.own & found.joined
            yield pa.record_batch([found.pairs()[at].view(np.int64), found.times[at]], ["pair", "times"])

    pairs = dictionary.mapInArrow(hashed, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    bit = F.shiftrightunsigned("pair", 64 - BITMAP_POWER)
    marks = (pairs.where(F.col("times") >= min_count)
             .groupBy(F.shiftright(bit, 6).alias("at"))
             .agg(F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(pair, {64 - BITMAP_POWER}) & 63 AS int)))")
                  .alias("bits")).toArrow())
    bitmap = np.zeros(1 << (BITMAP_POWER - 6), np.uint64)
    bitmap[marks["at"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    return bitmap


def phrase_counts(dictionary: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to PHRASE_WORDS words that occur `min_count` times.

    The row with an empty phrase counts all words of the language.
    """
    bitmap = dictionary.sparkSession.sparkContext.broadcast(frequent_pairs(dictionary, min_count))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _Chunks(batch)
            bits = found.pairs() >> np.uint64(64 - BITMAP_POWER)
            frequent = bitmap.value[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1) == 1
            frequent &= found.joined
            at = np.flatnonzero(found.own)
            totals = np.bincount(found.lang[at], found.times[at], len(found.langs)).astype(np.int64)
            yield pa.record_batch([found.langs, pa.repeat("", len(totals)), pa.array(totals)], ["lang", "phrase", "n"])
            for words in range(1, PHRASE_WORDS + 1):
                if words > 1:
                    at = at[frequent[at + words - 2]]
                sizes = found.ends[at + words - 1] - found.starts[at]
                rows = pa.table({"lang": found.lang[at], "phrase": text_array(found.data[ranges(found.starts[at], sizes)], sizes),
                                 "n": found.times[at]}).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
                rows = rows.set_column(0, "lang", found.langs.take(rows["lang"])).rename_columns(["lang", "phrase", "n"])
                yield from rows.to_batches()

    counts = dictionary.mapInArrow(counted, "lang string, phrase string, n long")
    counts = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def _with_count(phrases: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """Add as `name` how often the text in column `part` occurs."""
    return phrases.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part]).drop(part)


def collocations(docs: DataFrame, *, min_count: int = 10, inside_percent: int = 50, first: int | None = 2000,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the strongest phrases of each language.

    A phrase that occurs `a` times is cut after each of its words; the parts occur `l` and `r` times, and the cut with
    the lowest a^2 / (l * r), in millionths, gives its score.  Phrases that mostly (by `inside_percent`) stand inside
    one longer phrase are left out.  `first` rows of each language are returned, or all.
    """
    dictionary = stored(chunk_dictionary(docs, text_column, lang_column), "phrase-chunks")
    counts = stored(phrase_counts(dictionary, min_count), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), F.size(words).alias("size")).where("size > 1")
    cuts = phrases.select("lang", "phrase", "a", words.alias("words"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.expr("slice(words, 1, k)"), " ").alias("left"),
                       F.array_join(F.expr("slice(words, k + 1, size(words))"), " ").alias("right"))
    cuts = _with_count(_with_count(cuts, counts, "left", "l"), counts, "right", "r")
    score = F.expr("cast(1000000 AS decimal(38, 0)) * a * a div (cast(l AS decimal(38, 0)) * r)")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.*"))

    longer = phrases.where("size > 2").select("lang", "a", "size", words.alias("words"),
                                              F.explode(F.expr("sequence(2, size - 1)")).alias("part"))
    inner = longer.select("lang", "a", "part", "words", F.explode(F.expr("sequence(1, size - part + 1)")).alias("at"))
    inner = (inner.groupBy("lang", F.array_join(F.expr("slice(words, at, part)"), " ").alias("phrase"))
             .agg(F.max("a").alias("longer")))
    scored = (scored.join(inner, ["lang", "phrase"], "left")
              .where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True))))
    totals = F.broadcast(counts.where("phrase = ''").select("lang", "n"))
    order = "ORDER BY score DESC, a DESC, phrase"
    if first:
        spread = f"row_number() OVER (PARTITION BY lang, pmod(xxhash64(phrase), {SPREAD}) {order})"
        scored = scored.withColumn("rank", F.expr(spread)).where(F.col("rank") <= first).drop("rank")
    ranked = scored.select("*", F.expr(f"row_number() OVER (PARTITION BY lang {order})").alias("rank"))
    ranked = ranked.where(F.col("rank") <= first) if first else ranked
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest word pairs and triples of each language, for glossaries and tokenizer checks."""
    return collocations(documents(spark, data_dir)).withColumn("rank", F.col("rank").cast("long"))
