"""What a worker remembers of words stays small, and forgetting changes no score."""

from __future__ import annotations

import sys

import numpy as np
import pytest

from ticketlens.llm import subwords


@pytest.fixture
def model():
    scores = np.random.default_rng(5).normal(size=(subwords.BUCKETS, 8)).astype(np.float32)
    return subwords.SubwordModel(list("abcdefgh"), scores, np.zeros(8, np.float32))


def test_remembered_words_take_little_memory(model):
    store, most = subwords.WordScores(model), 0
    for text in range(80):
        store.rows([b"%dx" % n for n in range(text * 5000, text * 5000 + 5000)])
        kept = sum(map(sys.getsizeof, store)) + 32 * len(store) + store.sums.nbytes + store.counts.nbytes
        most = max(most, sys.getsizeof(store) + kept)
    assert most < 40e6


def test_words_that_come_again_are_kept_and_scores_stay(model, monkeypatch):
    monkeypatch.setattr(subwords, "REMEMBERED_WORDS", 100)
    store, often = subwords.WordScores(model), [b"often", b"again", b"often"]
    want = None
    for text in range(40):
        rows = store.rows([*often, *(b"w" + b"x" * text + b"y" * n for n in range(10))])
        found = store.sums[rows[:3]] / store.counts[rows[:3], None]
        want = found if want is None else want
        assert found == pytest.approx(want, rel=1e-5)
        assert len(store) <= 112 and set(often) <= set(store)
        fresh = subwords.WordScores(model)
        alone = fresh.rows([b"w" + b"x" * text + b"y" * n for n in range(10)])
        assert store.sums[rows[3:]] == pytest.approx(fresh.sums[alone], rel=1e-4, abs=1e-4)
    known = len(store)
    store._forget()
    assert set(often) <= set(store) and len(store) < known
