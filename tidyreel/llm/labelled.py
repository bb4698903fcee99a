"""What the trained text classifiers share: the labelled sample, held-out rows and scoring in place."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.llm import words
from tidyreel.llm.tables import identified_texts


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, whose labels no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and 0/1 labels of at most ``rows`` labelled documents, none of them held out.

    The documents are those whose ids hash lowest, so the choice is random but repeatable. The list
    of ids is bounded by ``rows`` and therefore broadcast; no text is shuffled.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).dropna()
    chosen = known.where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    return identified_texts(docs, "doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def score_column(score: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Callable[[Column], Column]:
    """A column function from ``score``, which takes the bytes and bounds of some texts."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            column = pa.array(texts, pa.large_string(), from_pandas=True)
            parts = [score(data, offsets) for _, data, offsets in words.text_slices(column, 1 << 20)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return scored


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits with the least log loss on rows that training did not see."""
    if not len(labels):
        return 1.0
    return float(min(np.geomspace(0.25, 8, 61), key=lambda t: log_loss(logits / t, labels)))
