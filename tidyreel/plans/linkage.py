"""Record linkage: the same film in two sources that share no id.

Films that agree on enough of title, year, runtime and revenue become pairs. Each pair is described by how
well its fields agree. What such agreement is worth is learnt from the pairs themselves, without any known
matches: expectation-maximisation splits them into matches and others (the model of Fellegi and Sunter).
Pairs of one description count as one there, so the driver sees a few hundred counts, whatever the number of films.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions import text as tx
from tidyreel.session import written

#: Compared fields, with the number of levels of agreement; level 0 is none.
LEVELS = {"title": 4, "released": 4, "runtime": 3, "revenue": 3, "budget": 3}
FIELDS = list(LEVELS)


@dataclass(frozen=True)
class Weights:
    """Logarithms of the odds that two films are one: before any comparison, and added by each field's level."""

    prior: float
    fields: dict[str, list[float]]

    @classmethod
    def learnt(cls, levels: np.ndarray, counts: np.ndarray, rounds: int = 200) -> Weights:
        """Weights from distinct descriptions (one column per field, -1 for a missing value) and their counts."""
        if not len(counts):
            return cls(-np.inf, {name: [0.0] * size for name, size in LEVELS.items()})
        sizes = list(LEVELS.values())
        # At first, pairs count as matches by how many of their known fields agree best.
        best = (levels == np.array(sizes) - 1).sum(axis=1) / np.maximum((levels >= 0).sum(axis=1), 1)
        match = np.clip(best, 0.01, 0.99) ** 2
        for _ in range(rounds):
            share = (match @ counts) / counts.sum()
            prior = np.log(share / (1 - share))
            gains = [_gain(levels[:, i], size, match * counts, (1 - match) * counts) for i, size in enumerate(sizes)]
            odds = prior + sum(np.where(levels[:, i] >= 0, gain[levels[:, i]], 0) for i, gain in enumerate(gains))
            match = np.clip(1 / (1 + np.exp(-odds)), 1e-9, 1 - 1e-9)
        return cls(float(prior), {name: gain.tolist() for name, gain in zip(LEVELS, gains, strict=True)})

    def odds(self) -> Column:
        """The logarithm of a pair's odds, from its level columns."""
        total = F.lit(self.prior)
        for name, gains in self.fields.items():
            total = total + F.coalesce(F.element_at(F.array(*map(F.lit, gains)), F.col(name) + 1), F.lit(0.0))
        return total


def _gain(level: np.ndarray, size: int, matches: np.ndarray, others: np.ndarray) -> np.ndarray:
    """By level, how much more often matches have it than other pairs do. Half a pair is added to each, so none is impossible."""
    known = level >= 0
    a, b = (np.bincount(level[known], weights[known], size) + 0.5 for weights in (matches, others))
    return np.log(a / a.sum()) - np.log(b / b.sum())


def link_wiki_to_catalog(films: DataFrame, catalog: DataFrame) -> DataFrame:
    """For cleaned encyclopedia films with an id, the catalog film that is most likely the same.

    ``catalog`` is the export as text; adult films are left out, and numbers that cannot be read are unknown.
    Of repeated catalog ids one row is compared, the first in the order of its fields.
    """
    left = films.where("imdb_id is not null").select("imdb_id", "title", F.col("release_date").alias("released"),
                                                     F.col("running_time").alias("runtime"), F.col("box_office").alias("revenue"), "budget")
    released = F.when(tx.is_real_date(F.col("release_date")), F.try_to_date("release_date", "yyyy-MM-dd"))
    right = (catalog.where("adult = 'False'")
             .select("id", "title", released.alias("released"), *(tx.lenient_number(F.col(c)).alias(c) for c in ("runtime", "revenue", "budget")))
             .groupBy("id").agg(F.min(F.struct("title", "released", "runtime", "revenue", "budget")).alias("film")).select("id", "film.*"))
    return link_films(left, right)


def link_films(films: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per row of ``films``, the most likely candidate ``id`` and the ``probability`` that it is the same film.

    ``films`` has a unique ``imdb_id``, ``candidates`` a unique ``id``, and both ``title``, ``released`` (a
    date), ``runtime``, ``revenue`` and ``budget``. A null or zero number is unknown and speaks neither
    for nor against a match. At most one candidate is taken to be right, so equally good ones share the
    probability; of these the largest id is named. A film without any candidate has a null id and probability 0.
    """
    pairs = (_blocked(films, "film").join(_blocked(candidates, "candidate"), "block")
             .select(F.col("film.imdb_id"), F.col("candidate.id"), *_agreement()).distinct())
    pairs = written(pairs, "film-pairs")
    counted = pairs.groupBy(*FIELDS).agg(F.count("*").alias("n")).toPandas()
    weights = Weights.learnt(counted[FIELDS].fillna(-1).to_numpy(dtype=np.int64), counted["n"].to_numpy(dtype=float))
    best = (pairs.withColumn("odds", weights.odds()).groupBy("imdb_id")
            .agg(F.max_by("id", F.struct("odds", "id")).alias("id"), F.max("odds").alias("odds"), F.sum(F.exp("odds")).alias("all")))
    return (films.select("imdb_id").join(best, "imdb_id", "left")
            .select("imdb_id", "id", F.coalesce(F.exp("odds") / (1 + F.col("all")), F.lit(0.0)).alias("probability")))


def _blocked(rows: DataFrame, side: str) -> DataFrame:
    """A row per block that a film is in. Films are compared if they share one.

    Letters in sorted order survive swapped letters, either half of a title survives a typo in the other.
    Every block also asks for a second field, as many films share a title.
    """
    plain = F.lower(F.regexp_replace("title", r"[^\p{L}\p{N}]+", ""))
    middle = F.floor(F.length("plain") / 2).cast("int")
    year, minutes = F.year("released"), F.when(F.col("runtime") > 0, F.round("runtime").cast("long"))
    money = F.when(F.col("revenue") > 0, F.format_string("%.1e", F.col("revenue").cast("double")))
    letters = F.array_join(F.array_sort(F.split("plain", "")), "")
    parts = [(letters, year), (letters, minutes), (letters, money), (F.left("plain", middle), year, minutes),
             (F.right("plain", middle), year, minutes), (money, minutes)]
    blocks = [F.concat(F.lit(f"{i}"), *(F.concat(F.lit("|"), part.cast("string")) for part in key)) for i, key in enumerate(parts)]
    return (rows.withColumn("plain", F.when(plain != "", plain)).withColumn("block", F.explode(F.array_compact(F.array(*blocks))))
            .select("block", F.struct(*rows.columns, "plain").alias(side)))


def _agreement() -> list[Column]:
    """The level of agreement of each field of a pair, null if a side lacks it."""
    def sides(name: str) -> tuple[Column, Column]:
        return F.col(f"film.{name}"), F.col(f"candidate.{name}")

    def amounts(name: str, close: Column, near: Column) -> Column:
        left, right = sides(name)
        return F.when((left > 0) & (right > 0), F.when(close, 2).when(near, 1).otherwise(0)).alias(name)

    def apart(name: str) -> Column:
        left, right = sides(name)
        return F.try_divide(F.abs(left - right), F.greatest(left, right))

    left, right = sides("plain")
    typos = F.levenshtein(left, right)
    title = F.when(typos == 0, 3).when(typos <= 2, 2).when(typos * 3 <= F.length(left), 1).when(typos.isNotNull(), 0)
    first, second = sides("released")
    years = F.abs(F.year(first) - F.year(second))
    released = F.when(first == second, 3).when(years == 0, 2).when(years == 1, 1).when(years.isNotNull(), 0)
    minutes = F.abs(sides("runtime")[0] - sides("runtime")[1])
    return [title.alias("title"), released.alias("released"), amounts("runtime", minutes <= 1, minutes <= 10),
            *(amounts(name, apart(name) <= 0.02, apart(name) <= 0.25) for name in ("revenue", "budget"))]
