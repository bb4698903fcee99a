"""Toxicity of texts by a factorization machine over hashed terms.

Besides a weight per term, every term has a short vector, and the product of two terms' vectors is
the weight of their meeting in one text. An insult next to the mention of a group can so count for
more than the two apart, which no sum of single weights expresses.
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
from tidyreel.llm.tables import documents, to_binary
from tidyreel.session import table_path


#: Lengths of the word beginnings that are terms of their own.
PREFIX_BYTES = (4, 6, 8)


@dataclass(frozen=True)
class Settings:
    """``fit_rows`` bounds the labelled rows that are learnt from, ``least_rows`` how rare a term may be in them."""

    buckets: int = 1 << 18
    factors: int = 4
    fit_rows: int = 30_000
    least_rows: int = 4
    least_surprise: float = 12.0
    epochs: int = 12
    rate: float = 0.05
    decay: float = 2e-4
    flag: float = 0.3


def text_terms(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct term buckets of each text, end to end, with the bounds of each text.

    Terms are the words and their beginnings, which catch an insult's inflections and compounds.
    """
    found = words.find_words(data, offsets, words.ALPHANUMERIC, True)
    text, hashes = [words.text_of_word(found.bounds)], [found.hashes()]
    for size in PREFIX_BYTES:
        longer, prefixes = found.prefix_hashes(size)
        text.append(text[0][longer])
        hashes.append(prefixes)
    pairs = np.unique(np.concatenate(text) * buckets + (np.concatenate(hashes) & np.uint64(buckets - 1)).astype(np.int64))
    return (pairs % buckets).astype(np.int32), np.searchsorted(pairs // buckets, np.arange(len(offsets)))


@dataclass
class ToxicityModel:
    """``weights`` has a row per term: its single weight, then its factors. Unknown terms have zeros."""

    settings: Settings
    weights: np.ndarray
    bias: float = 0.0
    temperature: float = 1.0

    def logits(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        singles, factors = np.zeros(len(bounds) - 1), np.zeros((len(bounds) - 1, self.settings.factors))
        squares = factors.copy()
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            own = self.weights[terms]
            sums = np.add.reduceat(own, bounds[:-1][filled])
            singles[filled], factors[filled] = sums[:, 0], sums[:, 1:]
            squares[filled] = np.add.reduceat(own[:, 1:] ** 2, bounds[:-1][filled])
        return self.bias + singles + 0.5 * (factors**2 - squares).sum(axis=1)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(*text_terms(data, offsets, self.settings.buckets)) / self.temperature)


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> ToxicityModel:
    """Learn from at most ``fit_rows`` labelled documents; without any, every text scores 0.5."""
    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in words.text_slices(batch.column("text")):
                terms, bounds = text_terms(data, offsets, settings.buckets)
                yield pa.RecordBatch.from_arrays([to_binary(terms, bounds), batch.column("label").slice(first, len(bounds) - 1)],
                                                 names=["terms", "label"])

    sample = labelled_sample(docs, labels, "toxic", settings.fit_rows).mapInArrow(terms_of, "terms binary, label int").toArrow()
    model = ToxicityModel(settings, np.zeros((settings.buckets, 1 + settings.factors), dtype=np.float32))
    rows = sorted(zip(sample["terms"].to_pylist(), sample["label"].to_pylist(), strict=True))  # they arrive in no fixed order
    if not rows:
        return model
    texts, y = [np.frombuffer(terms, dtype=np.int32) for terms, _ in rows], np.array([label for _, label in rows], dtype=np.float64)
    order = np.random.default_rng(5).permutation(len(y))
    seen, unseen = order[len(y) // 8 :], order[: len(y) // 8]
    telling = _telling_terms(texts, y, seen, settings)
    known = telling | _shifting_terms(texts, y, seen, telling, settings)
    texts = [terms[known[terms]] for terms in texts]
    _fit(model, texts, y, seen, known)
    model.temperature = best_temperature(model.logits(*_end_to_end(texts, unseen)), y[unseen])
    return model


def _telling_terms(texts: list[np.ndarray], y: np.ndarray, rows: np.ndarray, settings: Settings) -> np.ndarray:
    """Which terms' shares of toxic texts differ from the overall share by more than chance explains."""
    toxic, uses = (np.bincount(np.concatenate([texts[i] for i in rows if y[i] >= least] or [texts[0][:0]]), minlength=settings.buckets)
                   for least in (1, 0))
    share = np.clip(y[rows].mean(), 1e-6, 1 - 1e-6)
    surprise = (toxic - uses * share) ** 2 / np.maximum(uses * share * (1 - share), 1e-9)
    return (uses >= settings.least_rows) & (surprise > settings.least_surprise)


def _shifting_terms(texts: list[np.ndarray], y: np.ndarray, rows: np.ndarray, telling: np.ndarray, settings: Settings) -> np.ndarray:
    """Which other terms shift the share of toxic texts among those with some telling term.

    They may be neutral on their own, like a group's name that only matters next to an insult. Chernoff's
    bound on a share holds for few meetings too, and the limit grows with the number of pairs compared.
    """
    shifting = np.zeros(settings.buckets, dtype=bool)
    terms, bounds = _end_to_end(texts, rows)
    others = np.flatnonzero((np.bincount(terms, minlength=settings.buckets) >= settings.least_rows) & ~telling)
    if not len(others) or not telling.any():
        return shifting
    place = np.full(settings.buckets, -1)
    place[others] = np.arange(len(others))
    beside = [(own := place[texts[i]])[own >= 0] for i in rows]
    tells = np.flatnonzero(telling[terms])
    tells = tells[np.argsort(terms[tells], kind="stable")]
    limit = settings.least_surprise + 2 * np.log(len(others) * telling.sum())
    for having in np.split(words.text_of_word(bounds)[tells], np.flatnonzero(np.diff(terms[tells])) + 1):
        toxic = having[y[rows[having]] >= 1]
        share = len(toxic) / len(having)
        # No term can surprise more than one that stands in all the toxic texts alone, or in all the others.
        if 0 < share < 1 and -2 * len(having) * min(share * np.log(share), (1 - share) * np.log(1 - share)) > limit:
            met, bad = (np.bincount(np.concatenate([beside[i] for i in part]), minlength=len(others)) for part in (having, toxic))
            surprise = sum(2 * n * np.log(np.maximum(n, 1) / np.maximum(met * usual, 1e-9)) for n, usual in ((bad, share), (met - bad, 1 - share)))
            shifting[others[surprise > limit]] = True
    return shifting


def _end_to_end(texts: list[np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    own = [texts[i] for i in rows]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in own])]).astype(np.int64)
    return np.concatenate(own) if own else np.zeros(0, np.int32), bounds


def _fit(model: ToxicityModel, texts: list[np.ndarray], y: np.ndarray, rows: np.ndarray, known: np.ndarray, batch: int = 64) -> None:
    """Log loss, minimised by steps that shrink with each term's own past slopes."""
    settings, draw = model.settings, np.random.default_rng(6)
    model.weights[known, 1:] = draw.normal(0, 0.01, (int(known.sum()), settings.factors))
    model.bias = float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
    past = np.full_like(model.weights, 1e-2)
    for _ in range(settings.epochs):
        for part in np.array_split(draw.permutation(rows), -(-len(rows) // batch)):
            terms, bounds = _end_to_end(texts, part)
            if not len(terms):
                continue
            error = sigmoid(model.logits(terms, bounds)) - y[part]
            text = words.text_of_word(bounds)
            own = model.weights[terms]
            sums = np.zeros((len(part), settings.factors))
            filled = np.flatnonzero(np.diff(bounds))
            sums[filled] = np.add.reduceat(own[:, 1:], bounds[:-1][filled])
            slopes = np.empty(own.shape)
            slopes[:, 0], slopes[:, 1:] = error[text], error[text, None] * (sums[text] - own[:, 1:])
            met, column = np.unique(terms, return_inverse=True)
            slope = np.stack([np.bincount(column, slopes[:, k], len(met)) for k in range(own.shape[1])], axis=1)
            slope = slope / len(part) + settings.decay * model.weights[met]
            past[met] += slope**2
            model.weights[met] -= settings.rate * slope / np.sqrt(past[met])
            model.bias -= settings.rate * float(error.mean())


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability that a text is toxic. A null text scores as an empty one."""
    return score_column(model)(F.coalesce(text.cast("string"), F.lit("")))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of the documents table.

    Returns ``doc_id``, ``held_out`` (its label was not learnt from), ``score`` and ``predicted``
    (1 from a score of 0.3).
    """
    docs = documents(spark, folder)
    model = train(docs, spark.read.parquet(table_path(folder, "labels")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= model.settings.flag).cast("int")))
