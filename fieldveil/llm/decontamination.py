"""Find benchmark passages in documents, also with other numbers, names or units.

Texts become templates: numbers, units after numbers and capitalised words
inside a sentence turn into typed slots, other words lose case and punctuation.
Every window of eight words of the documents is hashed twice, as plain words and
as a template, and joined to the hashed windows of the benchmark.  Windows with
the same plain words count as they are, whatever their case or line breaks.
Where only the templates agree, the values in the slots are compared: a value of
the benchmark item must have one usual counterpart in the passage, and that
counterpart one usual origin.  Windows with other pairs of values do not count.
A question asked again with new numbers passes that test, a table or form that
merely has the same shape does not.

A document is contaminated when it shares six such windows with an item, about
thirteen words in a row, or all windows of an item that has fewer.  The same
holds for the windows that can be found as templates, where an item has few of
them.  An item or document of fewer words than a window counts as one window.

Null and empty texts match nothing.  Repeated rows are judged alike, rows
without an id too, and an empty table or benchmark gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldveil.llm.frames import documents, packed, row_key, stored, unpacked

WINDOW = 8
SHARED_WINDOWS = 6
#: Words of a template window that are not slots, at least.
LITERAL_WORDS = 4
#: Benchmark windows up to this number go to every executor (about 50 bytes each); more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000
UNITS = ("km|cm|mm|m|miles?|feet|ft|inches|kg|mg|g|grams?|lbs?|pounds?|oz|tons?|ml|l|lit(?:er|re)s?|gallons?|"
         "seconds?|minutes?|min|hours?|h|days?|weeks?|months?|years?|dollars?|euros?|cents?|usd|eur|percent|degrees?")


def slotted_words(text: Column) -> Column:
    """The words of a text, slots as `‹type‹value›`.

    A capitalised word is a name if a small letter or comma and a single space stand before it.
    """
    text = F.regexp_replace(text, r"\p{Lu}(?<=[\p{Ll},;] .)\p{L}+", "‹name‹$0›")
    text = F.regexp_replace(text, r"\d+(?:[.,:/]\d+)*", "‹num‹$0›")
    text = F.regexp_replace(F.lower(text), rf"(?<=›) ?({UNITS})(?![\p{{L}}\p{{N}}])", " ‹unit‹$1›")
    return F.regexp_replace(text, r"[^\p{L}\p{N}\s‹›]+", "")


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, r"\s+"), "")


def _template(text: Column) -> Column:
    return F.regexp_replace(text, "‹(name|num|unit)‹[^›]*›", "‹$1›")


def _plain(text: Column) -> Column:
    """Slotted text with the values in place of the slots."""
    return F.regexp_replace(text, "‹(?:name|num|unit)‹([^›]*)›", "$1")


def _hashed_windows(words: Column) -> Column:
    """Hashes of all windows; a shorter text is one window."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(1)))
    return F.when(F.size(words) > 0, F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, WINDOW))))


def _slotted_windows(words: Column) -> Column:
    """(at, window): hashes of the windows that hold a slot; the others equal those of the plain words."""
    last = F.greatest(F.size(words) - WINDOW + 1, F.lit(1))
    slots = F.filter(F.transform(words, lambda word, at: F.when(word.contains("‹"), at + 1)), lambda at: at.isNotNull())
    starts = F.array_distinct(F.flatten(F.transform(slots, lambda at: F.sequence(
        F.greatest(at - WINDOW + 1, F.lit(1)), F.least(at, last)))))
    return F.transform(starts, lambda at: F.struct((at - 1).alias("at"), F.xxhash64(F.slice(words, at, WINDOW)).alias("window")))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once even where `use` names it in a loop."""
    return F.transform(F.array(value), use)[0]


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(window, item_id, item_at, item_words, item_windows, item_templates), a row for each hash of a window.

    Only windows that have enough words besides slots are hashed as templates; `item_templates` counts them.
    """
    items = (benchmark.where("text is not null").select("item_id", slotted_words(F.col("text")).alias("slotted"))
             .select("item_id", _split(F.col("slotted")).alias("item_words"),
                     _split(_plain(F.col("slotted"))).alias("plain"), _split(_template(F.col("slotted"))).alias("words"))
             .select("item_id", "item_words", "words", F.posexplode(F.arrays_zip(
                 _hashed_windows(F.col("plain")).alias("plain"), _hashed_windows(F.col("words")).alias("template")))
                 .alias("item_at", "hashes")))
    inside = F.slice("words", F.col("item_at") + 1, WINDOW)
    literal = F.size(F.filter(inside, lambda word: ~word.startswith("‹")))
    items = items.withColumn("fit", literal >= F.least(F.lit(LITERAL_WORDS), F.size("words")))
    totals = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("item_windows"),
                                          F.countDistinct(F.when(F.col("fit"), F.col("item_at"))).alias("item_templates"))
    hashes = F.array_distinct(F.array("hashes.plain", F.when(F.col("fit"), F.col("hashes.template"))
                                      .otherwise(F.col("hashes.plain"))))
    return items.join(totals, "item_id").select(F.explode(hashes).alias("window"), "item_id", "item_at", "fit", "item_words",
                                                "item_windows", "item_templates")


def _unusual(slots: Column) -> Column:
    """The pairs (item, doc) of `slots` beside which another pair of the same item or doc value is as frequent."""
    def judged(counted: Column) -> Column:
        return F.filter(counted, lambda pair: F.exists(counted, lambda other: (
            (other["item"] == pair["item"]) != (other["doc"] == pair["doc"])) & (other["n"] >= pair["n"])))

    def counted(slots: Column) -> Column:
        return F.transform(F.array_distinct(slots), lambda pair: F.struct(
            pair["item"].alias("item"), pair["doc"].alias("doc"),
            F.size(F.filter(slots, lambda slot: slot == pair)).alias("n")))

    return F.transform(_with(_with(slots, counted), judged), lambda pair: F.struct(pair["item"].alias("item"),
                                                                                 pair["doc"].alias("doc")))


def _contaminated(rows: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(key, item_id, n_windows, changed) for `rows` (key, text) and the items that they contain."""
    known = stored(benchmark_windows(benchmark), "benchmark-windows")
    windows = known.select("window", "item_id", "item_at", "fit")
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    words = rows.select("key", slotted_words(F.col("text")).alias("slotted")).select(
        "key", _split(_plain(F.col("slotted"))).alias("plain"), _split(_template(F.col("slotted"))).alias("words"))
    plain = F.transform(_hashed_windows(F.col("plain")), lambda window, at: F.struct(at.alias("at"), window.alias("window")))
    hits = stored(words.select("key", F.explode(F.concat(plain, _slotted_windows(F.col("words")))).alias("hash"))
                  .select("key", "hash.at", "hash.window").join(windows, "window")
                  .select("key", "at", "item_id", "item_at", "fit").distinct(), "benchmark-hits")

    # A passage is a run of hits at one distance between document and item.
    passages = hits.groupBy("key", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.struct(F.col("item_at").alias("at"), "fit")).alias("places"))
    items = known.select("item_id", "item_words", "item_windows", "item_templates").distinct()
    found = passages.join(items, "item_id").join(rows, "key")
    inside = F.slice(_split(slotted_words(F.col("text"))), F.greatest(F.col("shift"), F.lit(0)) + 1,
                     F.size("item_words") + F.least(F.col("shift"), F.lit(0)))
    found = found.select("key", "item_id", "item_windows", "item_templates", "places", "item_words",
                         F.greatest(-F.col("shift"), F.lit(0)).alias("skipped"), inside.alias("inside"))
    pairs = F.transform("inside", lambda word, at: _with(
        F.element_at("item_words", at + F.col("skipped") + 1), lambda item: F.struct(
            _plain(item).alias("item"), _plain(word).alias("doc"), item.contains("‹").alias("slot"),
            F.exists("places", lambda place: (at + F.col("skipped")).between(place["at"], place["at"] + WINDOW - 1))
            .alias("hit"))))

    def sound(pairs: Column) -> Column:
        """The places whose windows are equal or hold usual pairs of values only, and whether they are changed."""
        slots = F.transform(F.filter(pairs, lambda pair: pair["hit"] & pair["slot"]),
                            lambda pair: F.struct(pair["item"].alias("item"), pair["doc"].alias("doc")))

        def judged(unusual: Column) -> Column:
            def window(place: Column) -> Column:
                return F.slice(pairs, place["at"] - F.col("skipped") + 1, WINDOW)

            places = F.transform("places", lambda place: F.struct(
                place["at"].alias("at"), place["fit"].alias("fit"),
                F.exists(window(place), lambda pair: pair["item"] != pair["doc"]).alias("changed"),
                F.exists(window(place), lambda pair: F.array_contains(
                    unusual, F.struct(pair["item"].alias("item"), pair["doc"].alias("doc")))).alias("unusual")))
            return F.filter(places, lambda place: ~(place["changed"] & place["unusual"]))

        return _with(_unusual(slots), judged)

    found = found.select("key", "item_id", "item_windows", "item_templates", F.explode(_with(pairs, sound)).alias("place"))
    fit = F.countDistinct(F.when(F.col("place.fit"), F.col("place.at")))
    return (found.groupBy("key", "item_id", "item_windows", "item_templates").agg(
        F.countDistinct("place.at").alias("n_windows"), fit.alias("n_templates"), F.bool_or("place.changed").alias("changed"))
        .where((F.col("n_windows") >= F.least(F.lit(SHARED_WINDOWS), "item_windows"))
               | (F.col("n_templates") > 0) & (F.col("n_templates") >= F.least(F.lit(SHARED_WINDOWS), "item_templates")))
        .select("key", "item_id", "n_windows", "changed"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each contaminated document.

    `items` lists the ids of its benchmark items, `n_windows` counts the shared windows, and `changed` says whether
    some item has other slot values than in the benchmark.
    """
    rows = docs.select("doc_id", "text").where("text is not null")
    rows = rows.withColumn("key", row_key(F.col("doc_id"), F.col("text")))
    found = _contaminated(rows.select("key", "text"), benchmark)
    found = found.groupBy("key").agg(F.array_join(F.array_sort(F.collect_set("item_id")), ",").alias("items"),
                                     F.sum("n_windows").alias("n_windows"), F.bool_or("changed").alias("changed"))
    return rows.select("key", "doc_id").join(found, "key").select("doc_id", "items", "n_windows", "changed")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that contain benchmark passages; all others stay unchanged."""
    rows = packed(docs).withColumn("key", row_key(F.col("row.doc_id"), F.col("row.text")))
    texts = rows.select("key", F.col("row.text").alias("text")).where("text is not null")
    found = stored(_contaminated(texts, benchmark).select("key").distinct(), "contaminated")
    return unpacked(rows.join(found, "key", "left_anti"), docs)


def benchmark_passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that give away benchmark items and would spoil an evaluation."""
    return find_benchmark_passages(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
