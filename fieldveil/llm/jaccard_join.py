"""Link documents whose sets of word n-grams overlap, by joining parity sketches.

A document's shingles are hashed and XORed into the words of a sketch.  Shingles
that two documents share cancel out alike, so at most as many words differ as
the documents have shingles apart.  The Jaccard threshold bounds that number for
documents of a size band; with more words than that, two linked documents have
words in common, and a join on single words finds every such pair.  A few words
more than needed let each document leave out those that it shares with the most
others, such as the words of passages that many documents quote.

Documents with equal sets form one class and are compared once.  In each group
of a common word, members are first compared with one of them, then with more,
and only while they are not yet connected, so a large group of near copies costs
a few comparisons per member.  Pairs are dropped when the bit parities of their
sets differ in more places than the threshold allows, and the texts of the rest
are compared exactly.

Words are separated by ASCII white space, and A-Z count as a-z.  A text with
fewer words than an n-gram is one shingle; a null or empty one has none and is
linked with nothing.  Repeated rows are linked with each other.  A row without an
id takes part in no link and has no component.  An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldveil.llm.components import component_labels
from fieldveil.llm.frames import documents, free, packed, stored, unpacked

#: Bits of the parity of small sets; larger sets have at least one for each shingle, always a power of two.
PARITY_BITS = 1024
#: Sizes in a band differ by up to this factor.
BAND_RATIO = 1.35
#: How often the shingles of a set are dealt over words while too many stay empty; the last deal keeps the empty words.
DEALS = 4
ODD = np.uint64(0x9E3779B97F4A7C15)
#: Ranks of the members that the others are compared with, round by round; the last round leaves no pair out.
#: Before, each member is compared with one first member only, which connects most.
ROUNDS = ((0, 0), (1, 1), (2, 16), (17, 2**31 - 1))


def shingles(text: str | None, length: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(length, len(words))
    starts = len(words) - length + 1
    mixed = np.full(starts, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * ODD + hashes[i:i + starts]
    return np.unique(mixed)


@lru_cache(maxsize=None)
def size_band(band: int, percent: int) -> tuple[int, int, int]:
    """Smallest size of a band, and how many words its sketches have and may each leave out.

    Two sets of up to n shingles with the wanted overlap differ in at most 2n (100 - percent) / (100 + percent).
    """
    least, most = -int(-BAND_RATIO ** band // 1), -int(-BAND_RATIO ** (band + 1) // 1) - 1
    apart = 2 * most * (100 - percent) // (100 + percent)
    spare = 1 + apart // 20 if apart else 0
    return least, (apart + 1 + 2 * spare if apart else 0), spare


def sketch_words(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the sketch words for the set's own size band, and for the next if it can hold partners.

    A word that no shingle falls into is the same in many unrelated sets, so it gives no key.  Linked sets can then miss
    each other only if both have fewer other words than `needed`; such sets are dealt again, over other words.
    """
    size, band, keys = len(hashes), 0, [np.empty(0, np.uint64)]
    while size_band(band + 1, percent)[0] <= size:
        band += 1
    for b in (band, band + 1):
        least, words, spare = size_band(b, percent)
        if words and 100 * size >= percent * least:
            largest = min(size_band(b + 1, percent)[0] - 1, 100 * size // percent)
            needed = 1 + 2 * spare + (size + largest) * (100 - percent) // (100 + percent)
            words += words // 32 + 1024 // words ** 2  # the fewer shingles a set has, the more words stay empty
            for deal in range(DEALS):
                sketch = np.zeros(words, np.uint64)
                np.bitwise_xor.at(sketch, (hashes >> np.uint64(20 + 8 * deal)) % np.uint64(words), hashes * ODD)
                filled = np.flatnonzero(sketch) if deal < DEALS - 1 else np.arange(words)
                place = filled.astype(np.uint64) + np.uint64((b << 40) + (deal << 36))
                sketch = sketch[filled]
                mixed = (sketch ^ (sketch >> np.uint64(31))) * ODD + (place + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
                keys.append(mixed ^ (mixed >> np.uint64(32)))
                if len(filled) >= needed:
                    break
    return np.concatenate(keys)


def _sketched(length: int, percent: int):
    """Column function: size, digest, sketch words and bit parities of a text's shingles."""

    @F.arrow_udf("n_shingles long, digest binary, words array<long>, parity array<long>, spare int")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, digests, words, parities, spares = [], [], [], [], []
            for text in batch.to_pylist():
                hashes = shingles(text, length)
                sizes.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                words.append(sketch_words(hashes, percent).view(np.int64))
                size = max(PARITY_BITS, 1 << (len(hashes) - 1).bit_length())
                bits = np.bincount((hashes & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
                parities.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
                spares.append(_spare(len(hashes), percent))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(words, pa.list_(pa.int64())),
                 pa.array(parities, pa.list_(pa.int64())), pa.array(spares, pa.int32())],
                ["n_shingles", "digest", "words", "parity", "spare"])

    return sketched


def _spare(size: int, percent: int) -> int:
    """Words that a set may leave out of each of its sketches."""
    band = 0
    while size_band(band + 1, percent)[0] <= size:
        band += 1
    return size_band(band, percent)[2]


def _groups(classes: DataFrame) -> DataFrame:
    """(word, id, rank): classes that have a sketch word in common with others, ranked within the word."""
    words = classes.select("id", "n_shingles", "spare", F.explode("words").alias("word"))
    same = Window.partitionBy("word")
    words = words.withColumn("members", F.count("*").over(same)).where("members > 1")
    # Each sketch may leave out `spare` words; leaving them out of both sketches together keeps within that.
    own = Window.partitionBy("id")
    words = words.withColumns({"crowded": F.row_number().over(own.orderBy(F.desc("members"), "word")),
                               "met": F.sum("members").over(own)}).where("crowded > spare")
    # The text that a group's copies were made from meets the most others, so it comes first.
    return (words.withColumn("rank", F.row_number().over(same.orderBy(F.desc("met"), "id")))
            .withColumn("members", F.count("*").over(same)).where("members > 1")
            .select("word", "id", "rank"))


def _overlapping(length: int, percent: int):
    """Column function: whether the shingles of two texts overlap enough."""

    @F.arrow_udf("boolean")
    def overlapping(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sets = lru_cache(maxsize=64)(lambda text: shingles(text, length))
        for left, right in batches:
            found = []
            for a, b in zip(left.to_pylist(), right.to_pylist()):
                a, b = sets(a), sets(b)
                both = len(np.intersect1d(a, b, assume_unique=True))
                found.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.array(found, pa.bool_())

    return overlapping


def _close(a: str, b: str, percent: int) -> Column:
    """Whether the bit parities of two sets allow them to overlap enough."""
    left, right = F.col(f"{a}.parity"), F.col(f"{b}.parity")
    longs = F.least(F.size(left), F.size(right))

    def folded(parity: Column) -> Column:
        # The halves of a parity add up to the parity of half its length.
        halves = F.slice(parity, 1, longs), F.slice(parity, longs + 1, longs)
        return F.when(F.size(parity) > longs, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))).otherwise(parity)

    small_sets = F.greatest(F.size(left), F.size(right)) == PARITY_BITS // 64
    apart = F.when(small_sets, sum((F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(PARITY_BITS // 64)), F.lit(0)))
    apart = apart.otherwise(F.aggregate(F.zip_with(folded(left), folded(right), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                                        F.lit(0), lambda total, bits: total + bits))
    small, large = (pick(f"{a}.n_shingles", f"{b}.n_shingles") for pick in (F.least, F.greatest))
    return (100 * small >= percent * large) & ((100 + percent) * apart <= (100 - percent) * (small + large))


def _first_pairs(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Close pairs (a, b) of each group's first member and the others."""
    first = groups.where("rank = 1").select("word", F.col("id").alias("a"))
    pairs = groups.where("rank > 1").join(first, "word").select("a", F.col("id").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.struct("n_shingles", "parity").alias(f"{side}_set")), side)
    return pairs.where(_close("a_set", "b_set", percent)).select("a", "b")


def _unconnected(pairs: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The pairs (a, b) that no links connect yet."""
    if labels is None:
        return pairs
    for side in ("a", "b"):
        pairs = pairs.join(labels.select(F.col("id").alias(side), F.col("label").alias(f"{side}_label")), side, "left")
    return pairs.where(F.coalesce("a_label", "a") != F.coalesce("b_label", "b")).select("a", "b")


def _open_groups(groups: DataFrame, labels: DataFrame | None, sets: DataFrame, first: int) -> DataFrame:
    """The groups whose members are not all connected, with what comparing those of rank `first` and more needs."""
    label = F.col("id")
    if labels is not None:
        groups, label = groups.join(labels, "id", "left"), F.coalesce("label", "id")
    same = Window.partitionBy("word")
    groups = groups.select("word", "id", "rank", label.alias("label"))
    groups = groups.withColumns({"low": F.min("label").over(same), "high": F.max("label").over(same),
                                 "members": F.count("*").over(same)})
    return (groups.where(f"low != high and members > {first}").join(sets, "id")
            .select("word", "id", "rank", "label", "n_shingles", "parity"))


def _further_pairs(groups: DataFrame, first: int, last: int, percent: int) -> DataFrame:
    """Close pairs of unconnected members, one of them of rank `first` to `last`."""
    a, b = groups.where(F.col("rank").between(first, last)).alias("a"), groups.alias("b")
    return (a.join(b, F.expr("a.word = b.word and b.rank > a.rank and a.label != b.label") & _close("a", "b", percent))
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def link_documents(docs: DataFrame, length: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) per document: the smallest id that links lead to, itself included.

    Two documents are linked when their sets of `length`-word shingles have at least `percent` of their union in common.
    """
    if BAND_RATIO * percent <= 100:
        raise ValueError(f"the sketches find overlaps above {100 / BAND_RATIO:.0f} percent only")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketched = stored(docs.select("id", _sketched(length, percent)("text").alias("s")).select("id", "s.*"), "sketches", rows_at_once=1000)
    classes = stored(sketched.where("n_shingles > 0 and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("spare").alias("spare"),
        F.first("words").alias("words"), F.first("parity").alias("parity")), "sketch-classes")
    # Sketches take more room than the texts, so each step keeps only the columns that later ones read.
    sizes = stored(sketched.select("id", "n_shingles", "digest"), "sketch-sizes")
    free(sketched)
    groups = stored(_groups(classes), "sketch-groups")
    members = stored(classes.select("digest", "id"), "sketch-members")
    # Stored by themselves, the ids show how few they are, so the texts need not be shuffled to find them.
    grouped = stored(groups.select("id").distinct(), "sketch-ids")
    sets = stored(classes.select("id", "n_shingles", "parity").join(grouped, "id"), "sketch-sets")
    free(classes)
    texts = stored(docs.join(grouped, "id").dropDuplicates(["id"]), "sketch-texts")

    firsts = stored(_first_pairs(groups, sets, percent), "sketch-pairs")
    links, labels = None, None
    for first, last in ROUNDS:
        if last == 0:
            pairs = firsts.groupBy("b").agg(F.min("a").alias("a"))
        elif last == 1:
            pairs = _unconnected(firsts, labels)
        else:
            groups_left = stored(_open_groups(groups, labels, sets, first), "sketch-groups")
            if not groups_left.head(1):
                free(groups_left)
                break
            pairs = _further_pairs(groups_left, first, last, percent)
        for side in ("b", "a"):
            pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"{side}_text")), side)
        found = stored(pairs.where(_overlapping(length, percent)("a_text", "b_text"))
                       .select(F.col("a").alias("high"), F.col("b").alias("low")), "sketch-links", rows_at_once=1000)
        if last > 1:
            free(groups_left)
        if found.head(1):
            links = found if links is None else links.unionByName(found)
            labels = stored(component_labels(links), "sketch-labels")

    found = members.withColumnRenamed("id", "found")
    if labels is not None:
        found = members.join(labels, "id", "left").select("digest", F.coalesce("label", "id").alias("found"))
    found = sizes.join(found, "digest", "left")
    component = F.when(F.col("id").isNull() | (F.col("n_shingles") == 0), F.col("id")).otherwise(F.col("found"))
    linked = stored(found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id")), "near-copies")
    free(sizes, groups, members, grouped, sets, texts, firsts)
    return linked


def keep_one_of_each_group(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """`docs` without near copies: of each group of linked documents the one with the smallest id stays.

    Rows without an id all stay; of rows that repeat an id one stays.
    """
    linked = link_documents(docs, length, percent).where("doc_id is not null")
    ids = linked.groupBy("doc_id").agg(F.min("component_id").alias("kept"), F.count("*").alias("times"))
    gone, repeated = ids.where("kept != doc_id").select("doc_id"), ids.where("kept = doc_id and times > 1").select("doc_id")
    rows = packed(docs).withColumn("doc_id", F.col("row.doc_id")).join(gone, "doc_id", "left_anti")
    once = rows.join(repeated, "doc_id", "left_anti")
    again = rows.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return unpacked(once.unionByName(again), docs)


def near_copies_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, so that each text is learnt once."""
    return link_documents(documents(spark, data_dir), length=4, percent=85)
