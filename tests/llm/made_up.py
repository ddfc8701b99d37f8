"""Invented text for the tests."""

from __future__ import annotations

import random


def prose(seed: int, words: int) -> str:
    """Repeatable invented text."""
    draws = random.Random(seed)
    return " ".join("".join(draws.choices("abcdeilmnorstu", k=draws.randint(2, 9))) for _ in range(words))
