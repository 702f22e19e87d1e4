"""Helpers shared by the tests of corpus preparation."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def made_up_texts():
    """Invented sentences over a small vocabulary (made up for the tests)."""

    def make(count: int, words: int = 60, seed: int = 1) -> list[str]:
        rng = random.Random(seed)
        vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(900)]
        return [" ".join(rng.choices(vocabulary, k=words)) for _ in range(count)]

    return make
