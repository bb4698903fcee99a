"""Document quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector. Its word vector is the sum of the index vectors
of its neighbours over the whole corpus, so words used alike get similar vectors. A document is the
mean and spread of its words' vectors, and a two-layer network turns that into a probability, which
a temperature fitted on unseen rows calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.llm import words
from tidyreel.llm.labelled import best_temperature, held_out, labelled_sample, score_column, sigmoid
from tidyreel.llm.tables import documents
from tidyreel.session import table_path


@dataclass(frozen=True)
class Settings:
    """``fit_rows`` bounds the labelled rows the network learns from; the word vectors use all texts."""

    buckets: int = 1 << 14
    dimensions: int = 32
    reach: int = 2
    fit_rows: int = 40_000
    hidden: int = 32
    epochs: int = 12
    accept: float = 0.7


#: Kinds of bytes: white space and controls, symbols, then letters, digits and non-ASCII characters.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[0x21:0x7F] = 1
_KIND[np.flatnonzero(words.ALPHANUMERIC)] = 2
_KIND[ord("A") : ord("Z") + 1] = 2


def find_tokens(data: np.ndarray, offsets: np.ndarray) -> words.Words:
    """Runs of word characters and runs of symbols, so that ``ab***`` is the two tokens ``ab`` and ``***``."""
    kinds = _KIND[data]
    first = np.ones(len(data), dtype=bool)
    first[1:] = kinds[1:] != kinds[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    inside = kinds[starts] > 0
    starts, ends = starts[inside], ends[inside]
    return words.Words(data, starts, ends, np.searchsorted(starts, offsets))


def _token_buckets(data: np.ndarray, offsets: np.ndarray, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    found = find_tokens(data, offsets)
    return (found.hashes() & np.uint64(settings.buckets - 1)).astype(np.int64), found.bounds


def _context_counter(settings: Settings):
    """Sums neighbours' index vectors per word bucket; each task returns one row per bucket it met."""
    width = 2 * settings.dimensions  # an index vector's -1 entries are counted in the second half
    draws = words.mix(np.arange(1, 2 * settings.buckets + 1, dtype=np.uint64)) % np.uint64(width)
    entries = draws.astype(np.int64).reshape(2, settings.buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(settings.buckets * width, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in words.text_slices(batch.column("text"), 2 << 20):
                buckets, bounds = _token_buckets(data, offsets, settings)
                text = words.text_of_word(bounds)
                for distance in range(1, settings.reach + 1):
                    same = text[distance:] == text[:-distance]
                    left, right = buckets[:-distance][same], buckets[distance:][same]
                    cells = [word * width + entry[other] for word, other in ((left, right), (right, left)) for entry in entries]
                    sums += np.bincount(np.concatenate(cells), minlength=len(sums))
        table = sums.reshape(settings.buckets, 2, settings.dimensions)
        table = table[:, 0] - table[:, 1]
        met = np.flatnonzero(sums.reshape(settings.buckets, width).any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(met), *(pa.array(table[met, d]) for d in range(settings.dimensions))],
                                         names=["bucket", *(f"d{d}" for d in range(settings.dimensions))])

    return count


def word_vectors(docs: DataFrame, settings: Settings) -> np.ndarray:
    """One unit vector per word bucket, from the neighbours of its words in all texts of ``docs``."""
    names = [f"d{d}" for d in range(settings.dimensions)]
    schema = "bucket long, " + ", ".join(f"{name} long" for name in names)
    sums = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_context_counter(settings), schema)
            .groupBy("bucket").agg(*(F.sum(name).alias(name) for name in names)).toArrow())
    vectors = np.zeros((settings.buckets, settings.dimensions), dtype=np.float32)
    vectors[sums["bucket"].to_numpy()] = np.stack([sums[name].to_numpy() for name in names], axis=1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    settings: Settings
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean and standard deviation of each text's word vectors; zeros for a text without words."""
        buckets, bounds = _token_buckets(data, offsets, self.settings)
        out = np.zeros((len(offsets) - 1, 2 * self.settings.dimensions), dtype=np.float32)
        counts = np.diff(bounds)
        filled = np.flatnonzero(counts)
        if len(filled):
            own, n = self.vectors[buckets], counts[filled, None]
            mean = np.add.reduceat(own, bounds[:-1][filled]) / n
            own *= own
            spread = np.add.reduceat(own, bounds[:-1][filled]) / n - mean**2
            out[filled] = np.hstack([mean, np.sqrt(np.maximum(spread, 0))])
        return out

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return np.tanh((pooled - self.centre) / self.scale @ first + first_bias) @ second + second_bias

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(self.pooled(data, offsets)) / self.temperature).astype(np.float64)


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> QualityModel:
    """Word vectors from all ``docs``; a network from at most ``fit_rows`` labelled ones.

    A seventh of the labelled rows only sets the temperature. Without any labelled row every text
    scores 0.5.
    """
    size = 2 * settings.dimensions
    draw = np.random.default_rng(11)
    layers = [draw.normal(0, size**-0.5, (size, settings.hidden)), np.zeros(settings.hidden), np.zeros(settings.hidden), np.zeros(1)]
    model = QualityModel(settings, word_vectors(docs, settings), np.zeros(size), np.ones(size), layers)
    pool = docs.sparkSession.sparkContext.broadcast(model)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in words.text_slices(batch.column("text"), 1 << 20):
                rows = pool.value.pooled(data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float32())), batch.column("label").slice(first, len(rows))],
                                                 names=["pooled", "label"])

    sample = labelled_sample(docs, labels, "quality", settings.fit_rows).mapInArrow(pooled, "pooled array<float>, label int").toArrow()
    y = sample["label"].to_numpy().astype(np.float64)
    if not len(y):
        return model
    x = sample["pooled"].combine_chunks().flatten().to_numpy().reshape(len(y), size).astype(np.float64)
    order = np.lexsort((*x.T[:3], y))  # rows arrive in no fixed order
    x, y = x[order], y[order]
    model.centre, model.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    seen = np.arange(len(y)) % 7 != 3
    _fit(model, x[seen], y[seen], draw)
    model.temperature = best_temperature(model.logits(x[~seen]), y[~seen])
    return model


def _fit(model: QualityModel, x: np.ndarray, y: np.ndarray, draw: np.random.Generator, batch: int = 128) -> None:
    """Log loss, minimised by Adam over shuffled batches."""
    x = (x - model.centre) / model.scale
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.layers]
    step = 0
    for epoch in range(model.settings.epochs):
        rate = 0.01 * (1 - epoch / model.settings.epochs)
        for rows in np.array_split(draw.permutation(len(y)), -(-len(y) // batch)):
            first, first_bias, second, second_bias = model.layers
            hidden = np.tanh(x[rows] @ first + first_bias)
            error = (sigmoid(hidden @ second + second_bias) - y[rows]) / len(rows)
            back = error[:, None] * second * (1 - hidden**2)
            step += 1
            for weight, slope, (mean, square) in zip(
                    model.layers, (x[rows].T @ back + 1e-4 * first, back.sum(0), hidden.T @ error + 1e-4 * second, error.sum(keepdims=True)),
                    moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability that a text is of good quality. A null text scores as an empty one."""
    return score_column(model)(F.coalesce(text.cast("string"), F.lit("")))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the documents table.

    Returns ``doc_id``, ``held_out`` (its label was not learnt from), ``score`` and ``predicted``
    (1 from a score of 0.7).
    """
    docs = documents(spark, folder)
    model = train(docs, spark.read.parquet(table_path(folder, "labels")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= model.settings.accept).cast("int")))
