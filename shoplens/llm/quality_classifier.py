"""Text quality scored by a factorisation machine.

A text is described by its hashed words, by statistics of its structure and by
its recorded length.  Besides a weight for each feature, the model has a short
vector for each, and the product of two vectors is the weight of that pair.  All
pairs are summed in linear time, since for every dimension the sum over pairs is
half of (square of the sum - sum of the squares).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log2
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import byte_texts, read_documents, small_batches, small_batches_for

#: Buckets of hashed words, then the structure statistics, then length classes.
WORD_BUCKETS, LENGTH_CLASSES, RANK = 4096, 24, 8
STATISTICS = ("bias", "words", "word_length", "symbols", "capitals", "digits", "stops", "distinct_words",
              "repeated_lines", "line_words")
FEATURES = WORD_BUCKETS + len(STATISTICS) + LENGTH_CLASSES
#: Most labelled texts used to fit the model.
MAX_SAMPLE = 12_000

_SYMBOLS, _DIGITS, _STOPS = b"#*$%&|<>!@^~_=+\\{}[]", b"0123456789", b".,;:?"
_CAPITALS = bytes(range(65, 91))


def features(text: bytes, recorded_length: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of a text's features that are not zero."""
    words = text.lower().split()
    counts = Counter(words)
    buckets: dict[int, float] = {}
    for word, times in counts.items():
        bucket = crc32(word) % WORD_BUCKETS
        buckets[bucket] = buckets.get(bucket, 0.0) + times ** 0.5
    values = np.fromiter(buckets.values(), np.float32, len(buckets))
    values /= np.sqrt((values ** 2).sum()) or 1
    n, size = max(1, len(words)), max(1, len(text))
    lines = [line for line in text.split(b"\n") if line.strip()]

    def share(chars: bytes) -> float:
        return (len(text) - len(text.translate(None, chars))) / size

    statistics = (1.0, min(1.0, log2(1 + len(words)) / 16), min(1.0, size / n / 20), min(1.0, 10 * share(_SYMBOLS)),
                  min(1.0, 2 * share(_CAPITALS)), min(1.0, 5 * share(_DIGITS)), min(1.0, 10 * share(_STOPS)),
                  len(counts) / n, 1 - len(set(lines)) / max(1, len(lines)), min(1.0, n / max(1, len(lines)) / 100))
    length = min(LENGTH_CLASSES - 1, int(log2(1 + max(0, recorded_length if recorded_length is not None else 0))))
    index = np.concatenate((np.fromiter(buckets, np.int32, len(buckets)), np.arange(
        WORD_BUCKETS, WORD_BUCKETS + len(STATISTICS), dtype=np.int32), [WORD_BUCKETS + len(STATISTICS) + length]))
    return index.astype(np.int32), np.concatenate((values, statistics, [0.3])).astype(np.float32)


@dataclass
class FactorisationMachine:
    """``linear`` has a weight and ``factors`` a vector for each feature."""

    linear: np.ndarray
    factors: np.ndarray

    def scores(self, index: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of good quality for texts whose features begin at ``starts``."""
        weighted = self.factors[index] * values[:, None]
        sums = np.add.reduceat(weighted, starts)
        squares = np.add.reduceat((weighted ** 2).sum(1), starts)
        total = np.add.reduceat(self.linear[index] * values, starts) + ((sums ** 2).sum(1) - squares) / 2
        return 1 / (1 + np.exp(-np.clip(total.astype(np.float64), -30, 30)))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 15, batch: int = 256,
        rate: float = 0.1, decay: float = 1e-5, seed: int = 0) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the logistic loss."""
    random = np.random.default_rng(seed)
    model = FactorisationMachine(np.zeros(FEATURES, np.float32), random.normal(0, 0.05, (FEATURES, RANK)).astype(np.float32))
    linear_steps, factor_steps = np.full(FEATURES, 1e-3, np.float32), np.full((FEATURES, RANK), 1e-3, np.float32)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            x = np.zeros((len(chosen), FEATURES), np.float32)
            for row, n in zip(x, chosen):
                row[texts[n][0]] = texts[n][1]
            sums, squared = x @ model.factors, x ** 2
            total = x @ model.linear + ((sums ** 2).sum(1) - squared @ (model.factors ** 2).sum(1)) / 2
            error = ((1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[chosen]) / len(chosen)).astype(np.float32)
            linear = error @ x + decay * model.linear
            factors = x.T @ (error[:, None] * sums) - (error @ squared)[:, None] * model.factors + decay * model.factors
            linear_steps += linear ** 2
            factor_steps += factors ** 2
            model.linear -= rate * linear / np.sqrt(linear_steps)
            model.factors -= rate * factors / np.sqrt(factor_steps)
    return model


def _described(docs: DataFrame, text_col: str, length_col: str | None, *others: Column) -> DataFrame:
    length = F.col(length_col).cast("long") if length_col else F.length(text_col).cast("long")
    return small_batches_for(docs).select(*others, F.col(text_col).cast("string").alias("text"), length.alias("length"))


def train_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                  length_col: str | None = None) -> FactorisationMachine:
    """Fit the model to labelled texts (label 1: good).  All rows come to the
    driver as features, so pass at most some ten thousand.  Rows without a label
    are left out; without any rows every text scores 0.5."""
    rows = _described(labelled, text_col, length_col, F.col(label_col).cast("double").alias("label")).dropna(subset=["label"])

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = [features(t, n) for t, n in zip(byte_texts(batch["text"]), batch["length"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array([i.tobytes() for i, _ in found], pa.binary()),
                 pa.array([v.tobytes() for _, v in found], pa.binary())], ["label", "index", "value"])

    found = sorted(tuple(r) for r in rows.mapInArrow(describe, "label double, index binary, value binary").collect())
    texts = [(np.frombuffer(i, np.int32), np.frombuffer(v, np.float32)) for _, i, v in found]
    if not texts:
        return FactorisationMachine(np.zeros(FEATURES, np.float32), np.zeros((FEATURES, RANK), np.float32))
    return fit(texts, np.array([label for label, _, _ in found], np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text",
                  length_col: str | None = None) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is better) of every row.  NULL and
    empty texts are scored by their statistics alone."""
    rows = _described(docs, text_col, length_col, F.col(id_col).alias("id"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 4 << 20):
            found = [features(t, n) for t, n in zip(byte_texts(batch["text"]), batch["length"].to_pylist())]
            if found:
                sizes = np.array([len(i) for i, _ in found])
                scores = model.scores(*map(np.concatenate, zip(*found)), np.cumsum(sizes) - sizes)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores)], ["id", "score"])

    return rows.mapInArrow(score, f"id {dict(rows.dtypes)['id']}, score double")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, never used to fit."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model fitted to at most
    ``MAX_SAMPLE`` labelled documents that are not held out."""
    docs = read_documents(spark, folder)
    labels = (spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "quality")
              .filter(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_SAMPLE))
    model = train_quality(docs.join(F.broadcast(labels), "doc_id"), length_col="n_chars")
    scored = score_quality(docs, model, length_col="n_chars")
    return scored.select(F.col("id").alias("doc_id"), F.coalesce(held_out(F.col("id")), F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
