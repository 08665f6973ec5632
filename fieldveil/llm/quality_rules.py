"""Reject documents whose text statistics are far from those of their language and source.

Two verdicts decide whether a document is kept.  Fixed rules fail texts that are
very short or mostly repeat themselves.  The others are judged by a vector of
transformed statistics (word length, symbols, repeated lines, repeated passages,
capitals, punctuation): the minimum-covariance-determinant estimate of centre and
scatter is taken for every language and source, and vectors at a large
Mahalanobis distance from it are rejected.

The estimate covers all documents.  It starts from medians and quartiles and is
refined by concentration steps: the documents are counted and summed in narrow
shells of distance, and the innermost shells that hold half of the group give
the next estimate, so that junk may make up more than a third of it.  A group
thus reaches one task only as a few hundred sums, whatever its size.

A null text has no words and fails.  Null languages and sources form groups of
their own.  Groups with few documents are judged by their language as a whole,
and where that is small too, by the fixed rules alone.  Repeated rows are judged
alike, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldveil.llm.frames import documents, packed, stored, unpacked

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = 6
#: Least spread of each feature: differences below it are never unusual.
LEAST_SPREAD = np.array([0.12, 0.06, 0.15, 0.12, 0.08, 0.08])
CORE_SHARE = 0.5
STEPS = 4
LEAST_GROUP = 100
#: A vector of normal data lies beyond the cut-off with this probability.
FALSE_ALARMS = 1e-3


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of `window` words found at least twice in the text."""
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    starts = len(words) - window + 1
    mixed = np.zeros(starts, np.uint64)
    for i in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + starts]
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not twice.size:
        return 0
    begins = np.flatnonzero(np.isin(mixed, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, begins, 1)
    np.add.at(edges, begins + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def text_statistics(text: str | None) -> tuple:
    """The counts of `COUNTS`, then the feature vector."""
    text = text or ""
    data = text.encode()
    words = data.split()
    n, lines = len(words), [line for line in data.split(b"\n") if line.strip()]
    solid = data.translate(None, SPACES)
    chars = len(text) - (len(data) - len(solid))
    symbols = len(solid) - len(solid.translate(None, SYMBOLS))
    doubled, repeated = len(lines) - len(set(lines)), repeated_words(words)
    capitals = len(solid) - len(solid.translate(None, bytes(range(65, 91))))
    marks = len(solid) - len(solid.translate(None, b"!?.,:;-_=+/()[]{}\"'"))
    # Shares are drawn towards usual values by a few made-up words, so that short texts do not stand out by chance,
    # and their square roots spread evenly.
    def share(part: int, whole: int, usual: float, weight: int) -> float:
        return math.sqrt((part + usual * weight) / (whole + weight))

    return (n, chars, symbols, doubled, repeated, [
        math.log((chars + 5.5 * 20) / (n + 20)), share(symbols, chars, 0, 200), share(doubled, len(lines), 0, 5),
        share(repeated, n, 0, 50), share(capitals, chars, 0.03, 200), share(marks, chars, 0.03, 200)])


STATISTICS = T.StructType([*(T.StructField(c, T.LongType()) for c in COUNTS),
                           T.StructField("x", T.ArrayType(T.DoubleType()))])


@F.pandas_udf(STATISTICS)
def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([text_statistics(t) for t in batch], columns=[*COUNTS, "x"])


def _chi_square(x: float, degrees: int) -> float:
    """Distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def _chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi_square(mid, degrees) < share else (low, mid)
    return high


CUTOFF = _chi_square_quantile(1 - FALSE_ALARMS, FEATURES)
#: The scatter of the innermost documents underestimates that of all by this factor.
CONSISTENCY = CORE_SHARE / _chi_square(_chi_square_quantile(CORE_SHARE, FEATURES), FEATURES + 2)

FIT = "stratum string, n long, centre array<double>, precision array<double>"


def distance(x: Column, centre: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance."""
    off = [x[i] - centre[i] for i in range(FEATURES)]
    return sum(((1 if i == j else 2) * precision[i * FEATURES + j] * off[i] * off[j]
                for i in range(FEATURES) for j in range(i, FEATURES)), F.lit(0.0))


def _fit_of_quartiles(groups: pd.DataFrame) -> pd.DataFrame:
    spread = [np.maximum((q[:, 2] - q[:, 0]) / 1.349, LEAST_SPREAD) for q in map(np.stack, groups.quartiles)]
    return pd.DataFrame({"stratum": groups.stratum, "n": groups.n,
                         "centre": [np.stack(q)[:, 1] for q in groups.quartiles],
                         "precision": [np.diag(s ** -2.0).ravel() for s in spread]})


def _fit_of_shells(shells: pd.DataFrame) -> pd.DataFrame:
    """The next estimate of one group: mean and scatter of its innermost shells."""
    shells = shells.sort_values("shell")
    total = int(shells.n.sum())
    core = shells[(shells.n.cumsum() - shells.n < CORE_SHARE * total)]
    n, sums = core.n.sum(), np.stack(core.sums).sum(0)
    centre = sums[:FEATURES] / n
    scatter = np.zeros((FEATURES, FEATURES))
    scatter[np.triu_indices(FEATURES)] = sums[FEATURES:] / n
    scatter = scatter + np.triu(scatter, 1).T - np.outer(centre, centre)
    precision = np.linalg.inv(CONSISTENCY * scatter + np.diag(LEAST_SPREAD ** 2))
    return pd.DataFrame({"stratum": [shells.stratum.iloc[0]], "n": [total], "centre": [centre],
                         "precision": [precision.ravel()]})


def fit_groups(points: DataFrame, steps: int = STEPS) -> DataFrame:
    """Minimum-covariance-determinant estimates of the vectors `x` of each `stratum`."""
    quartiles = F.array(*[F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000) for i in range(FEATURES)])
    fits = stored(points.groupBy("stratum").agg(F.count("*").alias("n"), quartiles.alias("quartiles"))
                  .mapInPandas(lambda batches: map(_fit_of_quartiles, batches), FIT), "quality-fit")
    x = [F.col("x")[i] for i in range(FEATURES)]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i in range(FEATURES) for j in range(i, FEATURES)]
    for _ in range(steps):
        shell = F.floor(16 * F.log2(1 + distance(F.col("x"), F.col("centre"), F.col("precision"))))
        fits = stored(points.join(fits, "stratum").withColumn("shell", shell)
                      .groupBy("stratum", "shell").agg(F.count("*").alias("n"), F.array(*sums).alias("sums"))
                      .groupBy("stratum").applyInPandas(_fit_of_shells, FIT), "quality-fit")
    return fits


def _measured(rows: DataFrame, text: Column, lang: Column, source: Column) -> DataFrame:
    """`rows` with their statistics, and the names of their language and source (`narrow`) and language (`wide`)."""
    lang, source = F.coalesce(lang, F.lit("\0")), F.coalesce(source, F.lit("\0"))
    return rows.withColumns({"stats": measure(text), "narrow": F.concat(lang, F.lit("\x1f"), source), "wide": lang})


def _fitted(measured: DataFrame) -> DataFrame:
    return fit_groups(measured.select(F.explode(F.array("narrow", "wide")).alias("stratum"),
                                      F.col("stats.x").alias("x"))).where(F.col("n") >= LEAST_GROUP)


def _judged(measured: DataFrame, fits: DataFrame) -> DataFrame:
    """`measured` with the columns `distance`, `base_failed` and `kept`."""
    for level in ("narrow", "wide"):
        fit = fits.select(F.col("stratum").alias(level), F.struct("centre", "precision").alias(f"{level}_fit"))
        measured = measured.join(fit, level, "left")
    fit = F.coalesce("narrow_fit", "wide_fit")
    far = distance(F.col("stats.x"), fit["centre"], fit["precision"])
    failed = (F.col("stats.n_words") < 20) | (100 * F.col("stats.n_repeat_words") > 30 * F.col("stats.n_words"))
    return measured.withColumns({"distance": far, "base_failed": failed,
                                 "kept": ~failed & F.coalesce(far <= CUTOFF, F.lit(True))})


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, whether it fails the fixed rules, its distance, and whether it is kept."""
    rows = docs.select("doc_id", "text", "lang", "source")
    measured = _measured(rows, F.col("text"), F.col("lang"), F.col("source"))
    measured = stored(measured.select("doc_id", "stats", "narrow", "wide"), "quality-statistics", rows_at_once=1000)
    return _judged(measured, _fitted(measured)).select(
        "doc_id", *[F.col(f"stats.{c}").alias(c) for c in COUNTS], "base_failed", "kept", "distance")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that are kept, unchanged.

    The statistics are taken twice, once for the estimates and once for the
    verdicts, so that no text is shuffled.
    """
    row = F.col("row")
    measured = _measured(packed(docs), row["text"], row["lang"], row["source"])
    points = stored(measured.select("stats", "narrow", "wide"), "quality-statistics", rows_at_once=1000)
    return unpacked(_judged(measured, _fitted(points)).where("kept"), docs)


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document, to leave junk out of training."""
    return judge_documents(documents(spark, data_dir))
