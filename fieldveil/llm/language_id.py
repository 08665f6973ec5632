"""Tell the language of a text from averaged subword embeddings.

Letters are cut into subwords of two to four characters that do not reach across
words.  Each subword is hashed to a row of an embedding table, the rows of a text
are averaged, and a linear softmax gives the probability of each language.  Both
are trained by stochastic gradient descent on a bounded sample of labelled
documents, on whole texts and on excerpts of a few words alike.  A part of the
sample sets the temperature of the probabilities, and below which probability a
prediction is not to be relied on.

A null text and one without letters is `und`, with probability 0.  Rows without an
id, repeated rows and very long texts are treated like others, and an empty table
gives an empty result.  Without any labelled document all texts are `und`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldveil.llm.frames import documents

UNKNOWN = "und"
SLOTS, DIMENSIONS = 2**16, 16
#: Labelled documents that the model is fitted on, about; every language gets an equal share.
SAMPLE_ROWS = 2400
EPOCHS, RATE = 6, 0.5
CALIBRATION_SHARE = 0.2
#: Accepted predictions are right at least this often on the calibration texts.
ACCEPTED_ACCURACY = 0.99


def subwords(text: str) -> np.ndarray:
    """Table rows of all subwords of a text."""
    points = np.frombuffer(f"{text.lower()} ".encode("utf-32-le"), np.uint32)
    letter = (points >= 97) & (points <= 122) | (points >= 0xC0) & (points != 0xD7) & (points != 0xF7) & (
        (points < 0x2000) | (points > 0x303F))
    keep = letter | np.append(False, letter[:-1]) if len(points) else letter
    points, letter = np.append(0, np.where(letter, points, 0)[keep]).astype(np.uint32), np.append(False, letter[keep])
    found = []
    for size in (2, 3, 4):
        count = len(points) - size + 1
        if count <= 0:
            break
        mixed, inside = np.full(count, size, np.uint32), np.ones(count, bool)
        for i in range(size):
            mixed = (mixed ^ points[i:i + count]) * np.uint32(0x9E3779B1)
            if 0 < i < size - 1:
                inside &= letter[i:i + count]
        found.append((mixed >> np.uint32(16))[inside])
    return np.concatenate(found) if found else np.empty(0, np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Embedding and softmax in one: the part of every subword in the languages' scores.
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def scores(self, text: str) -> np.ndarray:
        rows = subwords(text)
        return self.weights[rows].mean(0) + self.bias if len(rows) else self.bias

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        powers = np.exp((scores - scores.max(-1, keepdims=True)) / self.temperature)
        return powers / powers.sum(-1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, probability, and whether to rely on it."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0, False
        shares = self.probabilities(self.scores(text))
        best = int(shares.argmax())
        return self.languages[best], float(shares[best]), bool(shares[best] >= self.least)


def _excerpt(text: str, made: np.random.Generator) -> str:
    """The whole text, or a few words from anywhere in it."""
    words = text.split()
    if made.random() < 0.4 or len(words) < 3:
        return text
    size = int(np.exp(made.uniform(0.7, np.log(min(len(words), 60)))))
    start = made.integers(0, len(words) - size + 1)
    return " ".join(words[start:start + size])


def train(rows: list[tuple[str, str]], seed: int = 0) -> LanguageModel:
    """Fit a model to (text, language) pairs."""
    made = np.random.default_rng(seed)
    languages = sorted({language for _, language in rows})
    rows = [rows[i] for i in made.permutation(len(rows))]
    held = int(len(rows) * CALIBRATION_SHARE)
    table = made.normal(0, 0.1, (SLOTS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    fitted = rows[held:]
    for epoch in range(EPOCHS):
        rate = np.float32(RATE * (1 - epoch / EPOCHS))
        for i in made.permutation(len(fitted)):
            text, language = fitted[i]
            used, counts = np.unique(subwords(_excerpt(text, made)), return_counts=True)
            if not len(used):
                continue
            share = (counts / counts.sum()).astype(np.float32)
            mean = share @ table[used]
            scores = mean @ output + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[languages.index(language)] -= 1
            # A subword's step does not shrink with the length of the text.
            table[used] -= rate * np.outer(share / share.max(), output @ error)
            output -= rate * np.outer(mean, error)
            bias -= np.float32(0.01) * rate * error
    model = LanguageModel(languages, table @ output, bias)
    return _calibrated(model, rows[:held], made) if held else model


def _calibrated(model: LanguageModel, rows: list[tuple[str, str]], made: np.random.Generator) -> LanguageModel:
    texts = [(_excerpt(text, made), model.languages.index(language)) for text, language in rows for _ in range(3)]
    scores, right = np.stack([model.scores(text) for text, _ in texts]), np.array([language for _, language in texts])
    best = min((2.0 ** power for power in np.arange(-4, 6, 0.25)), key=lambda t: -np.log(np.maximum(
        LanguageModel(model.languages, model.weights, model.bias, t).probabilities(scores)[np.arange(len(right)), right],
        1e-12)).sum())
    model = LanguageModel(model.languages, model.weights, model.bias, float(best))
    shares = model.probabilities(scores)
    order = np.argsort(-shares.max(1))
    accuracy = np.cumsum(shares.argmax(1)[order] == right[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(accuracy >= ACCEPTED_ACCURACY)
    least = float(shares.max(1)[order[good[-1]]]) if len(good) else 1.0
    return LanguageModel(model.languages, model.weights, model.bias, model.temperature, least)


def labelled_sample(docs: DataFrame, rows: int = SAMPLE_ROWS) -> list[tuple[str, str]]:
    """About `rows` labelled texts, chosen by a hash of their ids, as many of each language as there are."""
    labelled = docs.where("lang is not null and text is not null")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return []
    shares = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, rows / len(counts) / n)])
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    return [(r.text, r.lang) for r in
            labelled.where(place < shares[F.col("lang")]).orderBy("doc_id").select("text", "lang").collect()]


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for every document."""

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(map(model.predict, texts), columns=["lang_pred", "score", "accepted"])

    return docs.select("doc_id", predicted("text").alias("found")).select("doc_id", "found.*")


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them so that the rest can measure it."""
    docs = documents(spark, data_dir)
    model = train(labelled_sample(docs.where(~_held_out(F.col("doc_id")))))
    found = predict_languages(docs, model)
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
