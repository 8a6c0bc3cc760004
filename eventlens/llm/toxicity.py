"""Toxic text recognised by how well two dictionaries compress it.

One zstandard dictionary is trained on ordinary text.  The other has, besides that, the segments
that toxic documents use far more often.  A window of words that gets shorter with the second
dictionary than with the first holds such segments; thresholds and weights for the difference are
calibrated on documents that the dictionaries haven't seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.labelled import labelled_sample, rows_per_sampled, without_repeats
from eventlens.llm.tokens import SPACED, words_of

#: Words in a window, and the lengths in bytes of the substrings that dictionaries are trained on.
WINDOW, GRAMS = 12, (5, 7, 9)
#: Most labelled documents used for fitting, by label; half train dictionaries, half calibrate.
SAMPLE = {1: 2000, 0: 4000}
#: How much more frequent in toxic documents a substring must be.
EXCESS = 10
COMMON_WORDS, MOST_SEGMENTS = 1500, 16384
#: Bytes saved in a window that count as a light, clear and strong sign.
SIGNS = (1, 2, 4, 6)


@dataclass
class ToxicityModel:
    """Dictionaries of ordinary and of toxic text, and weights for the windows they tell apart."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray | None = None

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text: a constant, the most bytes that a window saves, and how many windows save
        at least as much as each of ``SIGNS``, on a logarithmic scale."""
        words = words_of(texts, SPACED)
        place = np.arange(len(words.key)) - np.repeat(words.first[:-1], words.counts)
        start = np.flatnonzero(place % WINDOW == 0)
        end = np.minimum(start + WINDOW, np.repeat(words.first[1:], words.counts)[start])
        text = words.text_of()[start]
        at = np.stack([words.start[start], words.end[end - 1] - words.start[start]], axis=1)
        saved = self._saved(words.data, at)
        n = len(words.first) - 1
        most = np.zeros(n)
        np.maximum.at(most, text, saved)
        counts = [np.log1p(np.bincount(text[saved >= sign], minlength=n)) for sign in SIGNS]
        return np.stack([np.ones(n), np.minimum(most, 12) / 4, *counts], axis=1)

    def _saved(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Bytes that each window is shorter with the toxic dictionary."""
        sizes = []
        for dictionary in (self.ordinary, self.toxic):
            press, parts = _compressor(dictionary), []
            a = 0
            while a < len(at):  # a few megabytes at a time
                low = at[a, 0]
                b = max(a + 1, int(np.searchsorted(at[:, 0], low + (4 << 20))))
                some = (at[a:b] - [low, 0]).astype(np.uint64)
                block = data[low:at[b - 1].sum()].tobytes()
                made = press.multi_compress_to_buffer(zstandard.BufferWithSegments(block, some.tobytes()), threads=1)
                parts.append(np.fromiter((len(made[i]) for i in range(b - a)), np.int64, b - a))
                a = b
            sizes.append(np.concatenate(parts) if parts else np.zeros(0, np.int64))
        return sizes[0] - sizes[1]

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.features(texts) @ self.weights))


_made: dict[bytes, zstandard.ZstdCompressor] = {}


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """A compressor that looks for matches the same way whatever the dictionary's size."""
    if content not in _made:
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=15, chain_log=15, search_log=3, min_match=5,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False)
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        _made[content] = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)
    return _made[content]


def fit(toxic: list[str], ordinary: list[str], odds: float = 1.0) -> ToxicityModel:
    """Train both dictionaries on every other text and calibrate the weights on the rest.

    ``odds`` is how much likelier toxic texts are where scores are used than among these.
    Words in repeated passages don't count for the dictionaries: they would look like signs of toxicity.
    """
    model = _dictionaries(without_repeats(toxic[::2]), without_repeats(ordinary[::2]))
    texts = pa.array(toxic[1::2] + ordinary[1::2], pa.string())
    truth = np.arange(len(texts)) < len(toxic[1::2])
    model.weights = _logistic(model.features(texts), truth.astype(float))
    model.weights[0] += np.log(odds)
    return model


def _dictionaries(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    grams, words = _frequencies(toxic)
    grams = Counter({g: n for g, n in grams.items() if n >= max(5, len(toxic) // 50)})
    usual, common = _frequencies(ordinary, grams)
    marked = {g for g, n in grams.items() if n * len(ordinary) >= EXCESS * (usual[g] + 0.5) * len(toxic)}
    segments: Counter[bytes] = Counter()
    for word, n in words.items():
        padded = b" " + word + b" "
        inside = bytearray(len(padded))
        for i, gram in _grams(padded):
            if gram in marked:
                inside[i:i + len(gram)] = b"x" * len(gram)
        for run in re.finditer(b"x+", bytes(inside)):
            segments[padded[run.start():run.end()]] += n
    # what comes last in a dictionary is the cheapest to refer to
    shared = b" ".join(w for w, _ in reversed(common.most_common(COMMON_WORDS))) or b" "
    special = b"\n".join(s for s, n in reversed(segments.most_common()) if n > 2)[-MOST_SEGMENTS:]
    return ToxicityModel(shared.rjust(8), (special + b"\n" + shared).rjust(8))


def _frequencies(texts: list[str], only: Counter | None = None) -> tuple[Counter, Counter]:
    """In how many texts each substring of a word (``only`` these, if given), and each word, occurs."""
    grams: Counter[bytes] = Counter()
    words: Counter[bytes] = Counter()
    for text in texts:
        own = set(text.encode().split())
        words.update(own)
        grams.update({gram for word in own for _, gram in _grams(b" " + word + b" ") if only is None or gram in only})
    return grams, words


def _grams(word: bytes) -> Iterator[tuple[int, bytes]]:
    return ((i, word[i:i + n]) for n in GRAMS for i in range(len(word) - n + 1))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (y - p) - ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return w


def toxicity_score(docs: DataFrame, labels: DataFrame, allowed: Column | None = None,
                   sample: dict[int, int] | None = None):
    """Fit on labelled documents and return a function that scores a text column from 0 to 1.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); ``allowed`` is a condition on ``doc_id`` that
    rows used for fitting must meet, and ``sample`` bounds their number by label.  Scores follow the
    shares of both labels among all those rows, however many are used.  Only texts enter a score.
    Null, empty and blank texts get the score of a text without any sign of toxicity.
    Without labelled rows of both kinds there is nothing to learn, and fitting raises ValueError.
    """
    sizes = sample or SAMPLE
    texts = labelled_sample(docs, labels, "toxic", sizes, allowed)
    if min(map(len, texts.values())) < 2:
        raise ValueError("at least two labelled documents of each kind are needed")
    stands_for = rows_per_sampled(labels, "toxic", sizes, allowed)
    model = docs.sparkSession.sparkContext.broadcast(fit(texts[1], texts[0], stands_for[1] / stands_for[0]))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.value.scores(column), pa.float64())

    return score
