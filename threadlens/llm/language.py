"""Language identification by sparse multinomial logistic regression on letter n-grams.

Texts become TF-IDF weights of their runs of one to three characters, hashed into a fixed number
of features; a document's frequency counts come from all learning documents.  The weights are
learnt by follow-the-regularised-leader with an elastic-net penalty from a bounded sample of each
language, and a temperature fitted on a part that learning left out makes the scores honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.graph import checkpointed, with_texts

FEATURES = 1 << 15
SAMPLE = 400
"""Documents of each language to learn from."""
PASSES = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-3, 1e-3
_LETTER = regex.compile(r"\p{L}")


def _features(text: str) -> np.ndarray:
    """The feature of every run of one, two and three characters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    runs, total = [], np.zeros(len(codes), np.uint32)
    for size in range(1, 4):
        if len(codes) < size:
            break
        total = (total[:len(codes) - size + 1] * np.uint32(0x9E3779B1)) + codes[size - 1:] + np.uint32(size)
        mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        runs.append((mixed >> np.uint32(17)).astype(np.int64))
    return np.concatenate(runs) if runs else np.zeros(0, np.int64)


def _weighted(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(_features(text), minlength=FEATURES)
    held = np.flatnonzero(counts)
    weights = (1 + np.log(counts[held])) * idf[held]
    return held, weights / max(np.linalg.norm(weights), 1e-12)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FEATURES + 1, np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            seen = np.zeros(FEATURES, bool)
            seen[_features(text)] = True
            total[:FEATURES] += seen
            total[FEATURES] += 1
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["feature", "n"])


def _softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class Classifier:
    """A model learnt from ``doc_id, text, lang``; rows with a null text or language teach nothing."""

    def __init__(self, learning: DataFrame):
        learning = with_texts(learning).where("text != '' and lang is not null")
        counted = (learning.select("text").mapInArrow(_document_counts, "feature long, n long")
                   .groupBy("feature").agg(F.sum("n").alias("n")).toPandas())
        frequency = np.zeros(FEATURES + 1)
        frequency[counted["feature"].to_numpy(np.int64)] = counted["n"]
        self.idf = np.log((1 + frequency[FEATURES]) / (1 + frequency[:FEATURES])) + 1
        order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "text"), "doc_id")
        chosen = checkpointed(learning.select("doc_id", "lang", F.xxhash64("doc_id", "text").alias("row"), "text")
                              .withColumn("at", F.row_number().over(order)).where(F.col("at") <= SAMPLE)
                              .select("text", "lang", "row"))
        rows = sorted(chosen.toLocalIterator(), key=lambda row: row["row"])
        self.languages = sorted({row["lang"] for row in rows})
        examples = [(*_weighted(row["text"], self.idf), self.languages.index(row["lang"])) for row in rows]
        self.weights = np.zeros((FEATURES, len(self.languages)), np.float32)
        self.temperature = 1.0
        if examples:
            self._learn([example for at, example in zip(count(), examples) if at % 5])
            self._calibrate(examples[::5])

    def _learn(self, examples: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
        shape = self.weights.shape
        pulls, squares = np.zeros(shape), np.zeros(shape)

        def current(held: np.ndarray | slice) -> np.ndarray:
            pull = pulls[held]
            step = (BETA + np.sqrt(squares[held])) / ALPHA + L2
            return np.where(np.abs(pull) <= L1, 0.0, (np.sign(pull) * L1 - pull) / step)

        for _ in range(PASSES):
            for held, values, language in examples:
                weights = current(held)
                error = _softmax(values @ weights)
                error[language] -= 1
                slope = values[:, None] * error
                grown = squares[held] + slope ** 2
                pulls[held] += slope - (np.sqrt(grown) - np.sqrt(squares[held])) / ALPHA * weights
                squares[held] = grown
        self.weights = current(slice(None)).astype(np.float32)

    def _calibrate(self, examples: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
        scores = np.stack([values @ self.weights[held] for held, values, _ in examples])
        truth = [language for *_, language in examples]
        loss = {heat: -np.log(_softmax(scores / heat)[np.arange(len(truth)), truth] + 1e-12).mean()
                for heat in np.geomspace(0.05, 5, 41)}
        self.temperature = float(min(loss, key=loss.get))

    def _named(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not _LETTER.search(text):
            return "und", 0.0
        held, values = _weighted(text, self.idf)
        chances = _softmax((values @ self.weights[held]) / self.temperature)
        return self.languages[int(chances.argmax())], float(chances.max())

    def predict(self, documents: DataFrame) -> DataFrame:
        """``doc_id, lang_pred, score`` for every row, from its whole text alone.

        Texts that are null or have no letter get ``und`` and the score 0, as does everything
        when there was nothing to learn from.
        """
        def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                named = [self._named(text) for text in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([name for name, _ in named], pa.string()),
                     pa.array([score for _, score in named], pa.float64())],
                    names=["doc_id", "lang_pred", "score"])

        return documents.select("doc_id", "text").mapInArrow(
            predicted, "doc_id long, lang_pred string, score double")
