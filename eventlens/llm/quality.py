"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few numbers.  Boosting takes the features in turn, and then the most
useful pairs of them, and each time adds a very shallow tree's steps to that feature's or pair's
lookup table.  A score is a sum of table entries, one per feature and pair, so every part of it can
be read and plotted, and a batch of texts is scored by a few array look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.labelled import labelled_sample, rows_per_sampled
from eventlens.llm.tokens import SPACED, byte_class, words_of

FEATURES = ("log_words", "word_bytes", "symbols", "stops", "digits", "capitals", "other_letters",
            "distinct_words", "repeated_next", "words_per_line", "repeated_lines")
#: Most labelled documents used for fitting, by label.
SAMPLE = {1: 6000, 0: 3000}
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.15
#: Pseudo-observations that keep steps for nearly empty bins small.
CALM = 2.0

_LINES = byte_class(b"\n")
_KINDS = np.full(256, 5, dtype=np.uint8)  # 5: spaces, control characters and a-z
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 0
_KINDS[list(b".,;:'\"()?-")] = 1
_KINDS[48:58] = 2
_KINDS[65:91] = 3
_KINDS[128:] = 4


def describe(texts: pa.Array) -> np.ndarray:
    """The ``FEATURES`` of each text, one row per text; all 0 for texts without words."""
    words, lines = words_of(texts, SPACED), words_of(texts, _LINES)
    counts = words.counts
    n = len(counts)
    size = words.end - words.start
    again = np.zeros(len(size), dtype=bool)
    again[1:] = words.key[1:] == words.key[:-1]
    again[words.first[:-1][counts > 0]] = False
    out = np.zeros((n, len(FEATURES)))
    for i in np.flatnonzero(counts):
        a, b = words.first[i], words.first[i + 1]
        kinds = np.bincount(_KINDS[words.data[words.start[a]:words.end[b - 1]]], minlength=6)
        letters = size[a:b].sum()
        line = lines.key[lines.first[i]:lines.first[i + 1]]
        out[i] = [np.log(b - a), letters / (b - a), *kinds[:5] / letters, len(np.unique(words.key[a:b])) / (b - a) ** 0.8,
                  again[a:b].mean(), (b - a) / len(line), 1 - len(np.unique(line)) / len(line)]
    return out


@dataclass
class AdditiveModel:
    """An intercept, bin borders, and lookup tables for features and for pairs of features."""

    base: float
    cuts: list[np.ndarray]
    tables: np.ndarray
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def logits(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for j, cut in enumerate(self.cuts):
            total += self.tables[j][np.searchsorted(cut, x[:, j], side="right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], x[:, i], side="right"),
                           np.searchsorted(self.coarse[j], x[:, j], side="right")]
        return total

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(x)))


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None) -> AdditiveModel:
    """Boost main effects first, then the pairs that explain most of what they leave."""
    weight = np.ones(len(y)) if weight is None else weight
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    coarse = [np.unique(np.quantile(c, np.linspace(0, 1, PAIR_BINS + 1)[1:-1])) for c in x.T]
    share = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
    model = AdditiveModel(float(np.log(share / (1 - share))), cuts, np.zeros((x.shape[1], BINS)), coarse)
    fine = np.stack([np.searchsorted(c, v, side="right") for c, v in zip(cuts, x.T)])
    rough = np.stack([np.searchsorted(c, v, side="right") for c, v in zip(coarse, x.T)])
    logit = np.full(len(y), model.base)

    def slopes(where: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-logit))
        return (np.bincount(where, weight * (y - p), size), np.bincount(where, weight * p * (1 - p), size))

    for _ in range(ROUNDS):
        for j in range(x.shape[1]):
            step = RATE * _steps(*slopes(fine[j], BINS))
            model.tables[j] += step
            logit += step[fine[j]]
    cells = {(i, j): rough[i] * PAIR_BINS + rough[j] for i, j in combinations(range(x.shape[1]), 2)}
    gains = {pair: _gain(*slopes(cell, PAIR_BINS ** 2)) for pair, cell in cells.items()}
    chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair in chosen:
            slope, curve = (s.reshape(PAIR_BINS, PAIR_BINS) for s in slopes(cells[pair], PAIR_BINS ** 2))
            step = RATE * _quarters(slope, curve)
            model.pairs[pair] += step
            logit += step.ravel()[cells[pair]]
    return model


def _value(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return slope / (curve + CALM)


def _best_cut(slope: np.ndarray, curve: np.ndarray) -> int:
    """Where to split a row of bins in two (the size of the left part) to gain most."""
    left, weight = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
    gain = left ** 2 / (weight + CALM) + (slope.sum() - left) ** 2 / (curve.sum() - weight + CALM)
    return int(np.argmax(gain)) + 1


def _steps(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """The leaf values, by bin, of a tree with up to four leaves over one feature."""
    out = np.empty(len(slope))
    middle = _best_cut(slope, curve)
    for a, b in ((0, middle), (middle, len(slope))):
        cut = a + _best_cut(slope[a:b], curve[a:b]) if b - a > 1 else b
        for s, e in ((a, cut), (cut, b)):
            out[s:e] = _value(slope[s:e].sum(), curve[s:e].sum())
    return out


def _quarters(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """A tree over two features: one cut of the first, then one of the second on either side."""
    out = np.empty(slope.shape)
    middle = _best_cut(slope.sum(axis=1), curve.sum(axis=1))
    for rows in (slice(0, middle), slice(middle, None)):
        s, c = slope[rows].sum(axis=0), curve[rows].sum(axis=0)
        cut = _best_cut(s, c)
        out[rows, :cut] = _value(s[:cut].sum(), c[:cut].sum())
        out[rows, cut:] = _value(s[cut:].sum(), c[cut:].sum())
    return out


def _gain(slope: np.ndarray, curve: np.ndarray) -> float:
    return float((slope ** 2 / (curve + CALM)).sum())


def quality_score(docs: DataFrame, labels: DataFrame, allowed: Column | None = None,
                  sample: dict[int, int] | None = None):
    """Fit on labelled documents and return a function that scores a text column from 0 to 1.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0); ``allowed`` is a condition on ``doc_id`` that
    rows used for fitting must meet, and ``sample`` bounds their number by label.  Scores follow the
    shares of both labels among all those rows, however many are used.  Only texts enter a score.
    Null, empty and blank texts all get the score of a text whose features are 0.
    Without labelled rows of both kinds there is nothing to learn, and fitting raises ValueError.
    """
    sizes = sample or SAMPLE
    texts = labelled_sample(docs, labels, "quality", sizes, allowed)
    if not all(texts.values()):
        raise ValueError("labelled documents of both kinds are needed")
    x = describe(pa.array(texts[1] + texts[0], pa.string()))
    found = [len(texts[1]), len(texts[0])]
    stands_for = rows_per_sampled(labels, "quality", sizes, allowed)
    weight = np.repeat([stands_for[1], stands_for[0]], found)
    model = docs.sparkSession.sparkContext.broadcast(fit(x, np.repeat([1.0, 0.0], found), weight / weight.mean()))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.value.scores(describe(column)), pa.float64())

    return score
