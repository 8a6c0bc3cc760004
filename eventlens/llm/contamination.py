"""Finding and removing benchmark passages in training documents.

The windows of a benchmark's items fit in memory: their hashes go to every executor, which scans
all word windows of its documents against them and compares the words of each hit.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tokens import LETTERS, Words, cover, isin_sorted, ngram_keys, words_of

WINDOW = 10
#: Most bytes of benchmark text that are sent to every executor; larger sets are refused.
MOST_BYTES = 256 << 20
FOUND = "struct<n_words: long, n_hit: long, items: array<string>, clean: string>"


def contamination(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW):
    """A function of a text column that reports benchmark windows in each document.

    A window is ``window`` consecutive words of an item; an item of fewer words, but not none, is
    one window.  A-Z count as a-z, and every other ASCII character but 0-9 divides words.  The
    result has ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items`` (sorted
    ids, as strings, of items with occurring windows) and ``clean``: the text without the words
    that were hit and what stands between them, unchanged if nothing was.

    Null or empty texts have no words and an empty ``clean``; items without words match nothing;
    rows with the same item id count as one item; items without an id are ignored.
    """
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    if size > MOST_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; at most {MOST_BYTES} are sent to every task")
    rows = benchmark.where(F.col(item_id).isNotNull()).select(F.col(item_id).cast("string"), text).toArrow()
    shared = benchmark.sparkSession.sparkContext.broadcast(_Windows(rows.column(0), rows.column(1), window))

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return shared.value.find(texts)

    return find


class _Windows:
    """The benchmark's windows: words and items by hash, and a sorted array of hashes per length."""

    def __init__(self, ids: pa.ChunkedArray, texts: pa.ChunkedArray, window: int):
        words = words_of(texts, LETTERS, lower=True)
        self.items: dict[int, dict[str, set[str]]] = defaultdict(lambda: defaultdict(set))
        lengths = np.minimum(words.counts, window)
        self.keys = {}
        for n in np.unique(lengths[lengths > 0]).tolist():
            keys, valid = ngram_keys(words, n)
            at = np.flatnonzero(valid & np.repeat(lengths == n, words.counts))
            for i, text in zip(at.tolist(), words.text_of()[at].tolist()):
                self.items[int(keys[i])][_lower(words, i, i + n)].add(ids[text].as_py())
            self.keys[n] = np.unique(keys[at])
        self.items = {k: dict(v) for k, v in self.items.items()}
        #: A small table of hash prefixes settles most windows without a search.
        self.seen = {}
        for n, keys in self.keys.items():
            self.seen[n] = np.zeros(1 << 20, dtype=bool)
            self.seen[n][keys >> np.uint64(44)] = True

    def find(self, texts: pa.Array) -> pa.Array:
        words = words_of(texts, LETTERS, lower=True)
        hit = np.zeros(len(words.key), dtype=bool)
        items: dict[int, set[str]] = defaultdict(set)
        for n, known in self.keys.items():
            keys, valid = ngram_keys(words, n)
            at = np.flatnonzero(self.seen[n][keys >> np.uint64(44)] & valid)
            at = at[isin_sorted(keys[at], known)]
            starts = np.zeros(len(hit), dtype=bool)
            for i, text in zip(at.tolist(), (np.searchsorted(words.first, at, side="right") - 1).tolist()):
                if of := self.items[int(keys[i])].get(_lower(words, i, i + n)):
                    starts[i] = True
                    items[text] |= of
            hit |= cover(starts, n, len(hit))
        total = np.concatenate([[0], np.cumsum(hit)])
        clean = texts.fill_null("")
        if items:
            clean = pa.array([_without(words, hit, i, t) if i in items else t
                              for i, t in enumerate(clean.to_pylist())], pa.string())
        return pa.StructArray.from_arrays(
            [pa.array(words.counts, pa.int64()), pa.array(total[words.first[1:]] - total[words.first[:-1]], pa.int64()),
             pa.array([sorted(items.get(i, ())) for i in range(len(texts))], pa.list_(pa.string())),
             clean], ["n_words", "n_hit", "items", "clean"])


_FOLD = {i: i + 32 for i in range(65, 91)}


def _lower(words: Words, a: int, b: int) -> str:
    return words.slice(a, b).translate(_FOLD)


def _without(words: Words, hit: np.ndarray, text: int, original: str) -> str:
    """A text without its runs of hit words."""
    a, b = words.first[text], words.first[text + 1]
    edge = np.flatnonzero(np.diff(hit[a:b].astype(np.int8), prepend=0, append=0)) + a
    raw = original.encode()
    base = int(words.start[a]) - _leading(raw)
    kept, at = [], 0
    for s, e in zip(edge[::2], edge[1::2]):
        kept.append(raw[at:int(words.start[s]) - base])
        at = int(words.end[e - 1]) - base
    return b"".join([*kept, raw[at:]]).decode()


def _leading(raw: bytes) -> int:
    """Bytes before the first word."""
    return int(np.argmax(LETTERS[np.frombuffer(raw, np.uint8)]))


def scan(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with the finding of each row in a new column ``found``, in place of one so named."""
    found: Column = contamination(benchmark, window=window)(F.col(text))
    return docs.withColumn("found", found)
