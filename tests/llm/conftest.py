import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """Makes texts of invented words, repeatable for a seed."""
    def make(seed: int, n_words: int, vocabulary: int = 400) -> str:
        draw = random.Random(seed)
        return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n_words))
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up rows that no operator may stumble over."""
    return [None, "", " ", "\n\t", "one", "One two", "one two", "ÀÉ ñ 漢字 🎬", "a b", "x" * 70_000, "word " * 30_000,
            "A\x00B\x1fC", " line ", "İstanbul ẞ K"]
