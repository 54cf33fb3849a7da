"""Jaro-Winkler: the vectorised batch equals the scalar definition."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

import numpy as np

from kinlink.functions.similarity import jaro, jaro_winkler, jaro_winkler_batch

ALPHABET = "abcdeAB éïŁ'-@."


def test_known_values():
    # classic textbook pairs
    assert round(jaro("MARTHA", "MARHTA"), 6) == round(17 / 18, 6)
    assert round(jaro_winkler("MARTHA", "MARHTA"), 4) == 0.9611
    assert round(jaro_winkler("DWAYNE", "DUANE"), 4) == 0.84
    assert round(jaro_winkler("DIXON", "DICKSONX"), 4) == 0.8133
    assert jaro_winkler("abc", "abc") == 1.0
    assert jaro_winkler("a", "b") == 0.0


def test_prefix_bonus_only_above_point_seven():
    # Jaro of these is below 0.7: no prefix bonus even with a shared prefix
    a, b = "abxyzuvw", "abqrstop"
    assert jaro(a, b) < 0.7
    assert jaro_winkler(a, b) == jaro(a, b)


def test_code_points_not_bytes():
    # two-byte letters count as one character each
    assert round(jaro_winkler(" Anaïs  ", "Anaïs"), 6) == 0.875


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text(ALPHABET, max_size=12), st.text(ALPHABET, max_size=12)),
                min_size=1, max_size=40))
def test_batch_equals_scalar(pairs):
    a = [x for x, _ in pairs]
    b = [y for _, y in pairs]
    got = jaro_winkler_batch(a, b, block=7)
    for x, y, v in zip(a, b, got):
        assert abs(jaro_winkler(x, y) - v) < 1e-12, (x, y)


@settings(max_examples=200, deadline=None)
@given(st.text(ALPHABET, max_size=15), st.text(ALPHABET, max_size=15))
def test_laws(a, b):
    s = jaro_winkler(a, b)
    assert 0.0 <= s <= 1.0
    assert (s == 1.0) == (a == b) or (a != b and s < 1.0)
    assert abs(s - jaro_winkler(b, a)) < 1e-12


def test_batch_mixed_lengths():
    random.seed(3)
    words = ["".join(random.choice("abcdefgh") for _ in range(random.randint(0, 30))) for _ in range(500)]
    a = random.sample(words, 300)
    b = random.sample(words, 300)
    got = jaro_winkler_batch(a, b, block=64)
    assert all(abs(jaro_winkler(x, y) - v) < 1e-12 for x, y, v in zip(a, b, got))


def test_floor_changes_only_lower_values():
    rng = np.random.default_rng(7)
    a, b = (["".join(rng.choice(list("abcé@."), rng.integers(0, 12))) for _ in range(3000)] for _ in range(2))
    b[:300] = [x[::-1] if k % 2 else x + "b" for k, x in enumerate(a[:300])]
    exact = jaro_winkler_batch(a, b)
    for floor in (0.7, 0.88):
        assert [x for x in zip(exact, jaro_winkler_batch(a, b, floor=floor)) if x[0] >= floor and x[0] != x[1]] == []
