"""Averaged embeddings of hashed character n-grams under a linear softmax, trained in numpy.

A word is a bag of hashed character n-grams (and the word itself). A bag's
embeddings are averaged and a linear layer with softmax gives class
probabilities; both are trained together by stochastic gradient descent. Once
trained, the product of the two layers is one score per n-gram and class, so
scoring a word is a sum over its n-grams and each distinct word is summed once.
"""

from __future__ import annotations

import re
import uuid
import zlib
from dataclasses import dataclass, field

import numpy as np

LETTERS = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 17
SHORTEST, LONGEST = 3, 5
#: Distinct words a worker remembers before it forgets those that did not come again.
REMEMBERED_WORDS = 200_000


def word_grams(word: str) -> list[int]:
    """Hash buckets of a word's n-grams, with marks at its ends, and of the whole word."""
    marked = f"<{word}>".encode("utf-32-le", "surrogatepass")
    size, crc = len(marked), zlib.crc32
    found = [crc(marked) % BUCKETS]
    for n in range(4 * SHORTEST, 4 * LONGEST + 1, 4):
        found += [crc(marked[i:i + n]) % BUCKETS for i in range(0, size - n + 1, 4)]
    return found


def token_words(token: bytes) -> list[str]:
    """The runs of letters in a token, in lower case."""
    found = LETTERS.findall(token.decode("utf-8", "replace").lower())
    if all(map(str.isalpha, found)):
        return found
    # Some numbers count as word characters but are neither digits nor letters: \u00b2, \u00bd, \u2460.
    return "".join(c if c.isalpha() else " " for word in found for c in f"{word} ").split()


@dataclass
class SubwordModel:
    """Scores of every n-gram bucket for every class, and the classes' offsets."""

    classes: list
    gram_scores: np.ndarray
    offsets: np.ndarray
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


def fit(bags: list[list[int]], targets: np.ndarray, weights: np.ndarray, classes: list,
        dim: int = 8, epochs: int = 6, rate: float = 0.3, batch: int = 256, seed: int = 7) -> SubwordModel:
    """Train embeddings and softmax together.

    ``targets`` holds class shares per bag; ``weights`` says how often a bag is drawn.
    """
    rng = np.random.default_rng(seed)
    k = len(classes)
    table = rng.uniform(-1, 1, (BUCKETS, dim)).astype(np.float32) / dim
    out, offsets = np.zeros((dim, k), np.float32), np.zeros(k, np.float32)
    seen_table, seen_out = np.full(BUCKETS, 1e-4, np.float32), np.full((dim, k), 1e-4, np.float32)
    lengths = np.array([len(b) for b in bags], np.int64)
    flat = np.fromiter((g for b in bags for g in b), np.int64, lengths.sum())
    starts = np.concatenate([[0], np.cumsum(lengths)])
    for _ in range(epochs if len(bags) else 0):
        order = rng.choice(len(bags), len(bags), p=weights / weights.sum())
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            n = lengths[rows]
            first = np.concatenate([[0], np.cumsum(n)[:-1]])
            grams = flat[np.repeat(starts[rows] - first, n) + np.arange(n.sum())]
            mean = np.add.reduceat(table[grams], first) / n[:, None]
            z = mean @ out + offsets
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            error = (p - targets[rows]).astype(np.float32)
            back = np.repeat(error @ out.T / n[:, None], n, 0)
            step = mean.T @ error / len(rows)
            seen_out += step ** 2
            out -= rate * step / np.sqrt(seen_out)
            offsets -= rate * error.mean(0)
            by = np.argsort(grams, kind="stable")
            unique, begin = np.unique(grams[by], return_index=True)
            moves = np.add.reduceat(back[by], begin)
            seen_table[unique] += (moves ** 2).mean(1)
            table[unique] -= rate * moves / np.sqrt(seen_table[unique])[:, None] / 4
    return SubwordModel(classes, table @ out, offsets)


class WordScores(dict):
    """Row numbers of tokens; row ``i`` of ``sums`` has a token's summed n-gram scores.

    ``counts`` has the number of n-grams behind each row (0: a token without letters).
    """

    def __init__(self, model: SubwordModel):
        super().__init__()
        self.model = model
        self.sums = np.zeros((0, len(model.classes)), np.float32)
        self.counts = np.zeros(0, np.float32)
        self.again = np.zeros(0, bool)  # met in another text since it was learned or last kept

    def _learn(self, tokens: list[bytes]) -> None:
        """Score tokens not seen before, all at once."""
        grams = [[g for word in token_words(token) for g in word_grams(word)] for token in tokens]
        counts = np.array([len(g) for g in grams])
        at = len(self)
        if at + len(tokens) > len(self.counts):
            room = len(self.counts) + len(tokens) + 4096
            self.sums, self.counts, self.again = (np.concatenate([x, np.zeros((room - len(x), *x.shape[1:]), x.dtype)])
                                                  for x in (self.sums, self.counts, self.again))
        running = np.cumsum(self.model.gram_scores[np.array([g for found in grams for g in found], np.int64)], 0, dtype=np.float64)
        running = np.concatenate([np.zeros((1, len(self.model.classes))), running.reshape(-1, len(self.model.classes))])
        ends = np.cumsum(counts)
        self.sums[at:at + len(tokens)] = running[ends] - running[ends - counts]
        self.counts[at:at + len(tokens)] = counts
        self.update(zip(tokens, range(at, at + len(tokens))))

    def _forget(self) -> None:
        """Keep the words that came again, or none if those alone fill half of the store."""
        kept = np.flatnonzero(self.again[:len(self)])
        if len(kept) > REMEMBERED_WORDS // 2:
            kept = kept[:0]
        tokens = [t for t, row in self.items() if self.again[row]] if len(kept) else []
        self.sums, self.counts, self.again = self.sums[kept], self.counts[kept], np.zeros(len(kept), bool)
        self.clear()
        self.update(zip(tokens, range(len(tokens))))

    def rows(self, tokens: list[bytes]) -> np.ndarray:
        """The row of each token, good until the next call."""
        if len(self) > REMEMBERED_WORDS:
            self._forget()
        known = len(self)
        if new := [t for t in set(tokens) if t not in self]:
            self._learn(new)
        found = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        self.again[found[found < known]] = True
        return found


_STORES: dict[str, WordScores] = {}


def word_scores(model: SubwordModel) -> WordScores:
    """The worker's store for a model, kept from task to task until another model comes."""
    if model.key not in _STORES:
        _STORES.clear()
        _STORES[model.key] = WordScores(model)
    return _STORES[model.key]
