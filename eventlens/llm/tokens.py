"""Vectorised words, word hashes and n-gram hashes of a column of texts.

A column of UTF-8 texts in Arrow is one byte buffer plus offsets.  Where the characters that
separate words are all ASCII, words can be found on those bytes directly, for every text of a
batch at once, and a 64-bit hash of each word follows from one running sum.  Nothing here works
per text or per word in Python, and memory is bounded by the block of bytes handled at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RADIX = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_RADIX, -1, 1 << 64)
#: Bytes hashed at a time; a longer word is still hashed whole.
BLOCK = 1 << 20


def byte_class(separators: bytes) -> np.ndarray:
    """A 256-entry table that is True for bytes that belong to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words as white space (space, tab to carriage return) divides them.
SPACED = byte_class(b" \t\n\v\f\r")
#: Words of letters and digits: every ASCII character but 0-9, A-Z and a-z divides.
LETTERS = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums of them behave like independent hashes."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets between them; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


@dataclass
class Words:
    """The words of a batch of texts, one after another.

    ``first`` has the index of each text's first word, and one more entry for the end; ``start``
    and ``end`` are byte positions in ``data``; ``key`` is the 64-bit hash of each word.
    """

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def slice(self, a: int, b: int) -> str:
        """Words ``a`` to ``b`` (exclusive), joined by one space."""
        return b" ".join(self.data[s:e].tobytes()
                         for s, e in zip(self.start[a:b], self.end[a:b])).decode()


def words_of(column: pa.Array | pa.ChunkedArray, in_word: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of every text; ``lower`` folds A-Z (only) first."""
    data, at = text_bytes(column)
    found = []
    a, n = 0, len(at) - 1
    while a < n:  # blocks of texts that fit a processor's cache
        b = max(a + 1, int(np.searchsorted(at, at[a] + BLOCK, side="right")) - 1)
        part = data[at[a]:at[b]]
        if lower:
            part = LOWER[part]
        start, end = _borders(in_word[part], at[a:b + 1] - at[a])
        found.append((start + at[a], end + at[a], hash_ranges(part, start, end)))
        a = b
    if not found:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    start, end, key = (np.concatenate(x) for x in zip(*found))
    return Words(data, np.append(np.searchsorted(start, at[:-1]), len(start)), start, end, key)


def _borders(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end, given which bytes belong to words and where texts start."""
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[:-1] = inside
    edge[1:] ^= inside
    turn = np.flatnonzero(edge)  # starts and ends take turns
    start, end = turn[::2], turn[1::2]
    border = np.unique(at[(at > 0) & (at < len(inside))])
    joined = border[inside[border] & inside[border - 1]]  # one text's last word meets the next's first
    if len(joined):
        start, end = np.sort(np.append(start, joined)), np.sort(np.append(end, joined))
    return start, end


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _radix_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK + 4096)
        made = []
        for radix in (_RADIX, _INVERSE):
            p = np.full(size, radix, np.uint64)
            p[0] = 1
            made.append(np.multiply.accumulate(p))
        if n > BLOCK + 4096:
            return made[0], made[1]
        _powers = made[0], made[1]
    return _powers


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word, from differences of one running sum per block of bytes."""
    key = np.empty(len(start), np.uint64)
    a = 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(end, start[a] + BLOCK, side="right")))
        low, high = start[a], end[b - 1]
        power, inverse = _radix_powers(high - low + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[:high - low], out=total[1:])
        key[a:b] = (total[end[a:b] - low] - total[start[a:b] - low]) * inverse[start[a:b] - low]
        a = b
    return mix(key)


def ngram_keys(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words that start at each word, and whether one does.

    A run never crosses into the next text; where none starts, the hash means nothing.
    """
    size = len(words.key)
    valid = np.zeros(size, dtype=bool)
    total = np.zeros(size, np.uint64)
    if size >= n:
        radix = 1
        for k in range(n):
            total[:size - n + 1] += words.key[k:size - n + 1 + k] * np.uint64(radix)
            radix = radix * _RADIX % (1 << 64)
        left = np.repeat(words.first[1:], words.counts) - np.arange(size)
        valid = left >= n
    return mix(total), valid


def cover(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run of ``n`` words that starts where ``starts`` is True."""
    change = np.zeros(size + n + 1, np.int64)
    at = np.flatnonzero(starts)
    change[at] += 1
    change[at + n] -= 1
    return np.cumsum(change)[:size] > 0


def isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Whether each value is among ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(values), dtype=bool)
    at = np.searchsorted(sorted_keys, values)
    at[at == len(sorted_keys)] = 0
    return sorted_keys[at] == values
