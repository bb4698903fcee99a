import random
from datetime import date

import numpy as np
import pytest

from tidyreel.plans.linkage import LEVELS, Weights, link_films

FILM = "title string, released date, runtime double, revenue double, budget double"
WORDS = ["Stone", "Echo", "Winter", "Road", "Harbor", "Letter", "Paper", "Dream", "Signal", "Violet", "Mirror", "Circus"]


def made_up_film(draw):
    return (" ".join(draw.sample(WORDS, 3)), date(draw.randrange(1950, 2015), draw.randrange(1, 13), 5), float(draw.randrange(70, 180)),
            float(draw.randrange(1, 900)) * 1e6, float(draw.randrange(1, 200)) * 1e6)


def retold(film, draw):
    """The same film as another source has it: a typo, a date without a day, sometimes an unknown or differing number."""
    title, released, runtime, revenue, _ = film
    at = draw.randrange(1, len(title) - 2)
    title = title[:at] + title[at + 1] + title[at] + title[at + 2:]
    return (title, released.replace(month=1, day=1) if draw.random() < 0.9 else None, runtime if draw.random() < 0.9 else 0.0,
            revenue * 1.001 if draw.random() < 0.7 else None, None)


def test_films_are_found_despite_typos(spark):
    draw = random.Random(7)
    films = [made_up_film(draw) for _ in range(600)]
    candidates = [(str(i), *film) for i, film in enumerate(films[:500])]
    wanted = [(f"tt{i}", *retold(film, draw)) for i, film in enumerate(films) if i >= 200]
    wanted += [("no title", None, None, None, None, None), ("blank", " ", date(2000, 1, 1), 90.0, None, None)]
    got = link_films(spark.createDataFrame(wanted, "imdb_id string, " + FILM), spark.createDataFrame(candidates, "id string, " + FILM)).collect()
    assert len(got) == len(wanted) and all(0 <= r.probability <= 1 for r in got)
    sure = [r for r in got if r.probability >= 0.5]
    right = [r for r in sure if r.imdb_id == f"tt{r.id}"]
    assert len(right) >= 0.95 * len(sure) and len(right) >= 0.9 * 300
    assert {(r.id, r.probability) for r in got if r.imdb_id == "no title"} == {(None, 0.0)}


@pytest.mark.parametrize("films, expected", [([], []), ([("tt1", "Echo", None, 90.0, None, None)], [("tt1", None, 0.0)])])
def test_no_films_or_no_candidates(spark, films, expected):
    got = link_films(spark.createDataFrame(films, "imdb_id string, " + FILM), spark.createDataFrame([], "id string, " + FILM))
    assert [tuple(r) for r in got.collect()] == expected


def test_weights_tell_matches_from_others():
    best = [size - 1 for size in LEVELS.values()]
    weights = Weights.learnt(np.array([best, [0] * len(best), [best[0]] + [-1] * (len(best) - 1)]), np.array([50.0, 900.0, 10.0]))
    assert weights.prior < 0 and all(gains[-1] > 1 > gains[0] for gains in weights.fields.values())
