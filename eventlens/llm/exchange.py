"""Questions between groups of documents about the keys they have in common.

Operators here compare documents by 64-bit keys (word runs, shingles), of which a corpus has about
one per word.  One shuffled row per key would dwarf the texts, so documents are dealt to *chunks*
of a few megabytes, each chunk sends its distinct keys as sorted, packed arrays to the *shelf*
that holds that range of keys, and each shelf answers only about keys that other chunks have too.
A key that every document has is sent once per chunk, so no key makes a hot task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a chunk, on average, and chunks' worth of keys on a shelf.
CHUNK_BYTES = 8 << 20
CHUNKS_PER_SHELF = 2
PACKED = "shelf long, chunk long, keys binary, vals binary"


def chunk_count(docs: DataFrame, text: str, least: int | None = None) -> int:
    """How many chunks keep their size near ``CHUNK_BYTES`` (one pass over the texts' lengths)."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    floor = least or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(floor, -(-total // CHUNK_BYTES))


def chunk_of(doc_id: Column, text: Column, chunks: int) -> Column:
    """The chunk of a document; rows without an id are spread by their text."""
    return F.pmod(F.xxhash64(doc_id, F.when(doc_id.isNull(), text)), F.lit(chunks)).cast("long")


def pack(values: np.ndarray) -> bytes:
    """64-bit integers as byte planes, without leading planes of zeros, which shuffles compress."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)
    used = 8
    while used > 1 and not raw[:, used - 1].any():
        used -= 1
    return raw[:, :used].T.tobytes()


def unpack(data: bytes, size: int) -> np.ndarray:
    raw = np.zeros((size, 8), np.uint8)
    if size:
        planes = np.frombuffer(data, np.uint8).reshape(-1, size)
        raw[:, :len(planes)] = planes.T
    return raw.reshape(-1).view(np.uint64)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as their count and differences."""
    return len(keys).to_bytes(8, "little") + pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data[8:], int.from_bytes(data[:8], "little")), dtype=np.uint64)


def reduce_by_key(keys: np.ndarray, vals: np.ndarray, how: np.ufunc) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the reduced value of each, and how often it occurred."""
    if not len(keys):
        return keys, vals, np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable")
    keys, vals = keys[order], vals[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], how.reduceat(vals, first), np.diff(first, append=len(keys))


def to_shelves(chunk: int, keys: np.ndarray, vals: np.ndarray, shelves: int) -> pa.Table:
    """One packed row for each shelf that holds some of the sorted ``keys``; ``vals`` are int64."""
    shelf = (keys >> np.uint64(32)) * np.uint64(shelves) >> np.uint64(32)
    at = np.searchsorted(shelf, np.arange(shelves + 1))
    rows = [(s, chunk, pack_keys(keys[a:b]), pack(vals[a:b]))
            for s, (a, b) in enumerate(zip(at[:-1], at[1:])) if b > a]
    return packed_table(rows)


def packed_table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [(), (), (), ()]
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
    names = ("shelf", "chunk", "keys", "vals")
    return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)})


def answers(questions: DataFrame, how: str,
            wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Reduce each key's values over all chunks (``how``: ``add``, ``minimum`` or ``maximum``).

    Every chunk gets the result for those of its keys that another chunk has too and whose
    reduced value is ``wanted``, as rows shaped like the questions.
    """
    def settle(table: pa.Table) -> pa.Table:
        shelf = table["shelf"][0].as_py()
        asked = [(c, unpack_keys(k), v) for c, k, v in
                 zip(table["chunk"].to_pylist(), table["keys"].to_pylist(), table["vals"].to_pylist())]
        keys, vals, times = reduce_by_key(
            np.concatenate([k for _, k, _ in asked]),
            np.concatenate([unpack(v, len(k)).view(np.int64) for _, k, v in asked]), getattr(np, how))
        told = times > 1
        if wanted:
            told &= wanted(vals)
        keys, vals = keys[told], vals[told]
        rows = []
        for chunk, own, _ in asked:
            if len(keys):
                at = np.searchsorted(keys, own)
                at[at == len(keys)] = 0
                at = at[keys[at] == own]
                if len(at):
                    rows.append((shelf, chunk, pack_keys(keys[at]), pack(vals[at])))
        return packed_table(rows)

    return questions.groupBy("shelf").applyInArrow(settle, PACKED)


def read_answers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys, sorted, and values that a chunk was told."""
    told = [(unpack_keys(k), v) for k, v in zip(table["keys"].to_pylist(), table["vals"].to_pylist())]
    if not told:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys = np.concatenate([k for k, _ in told])
    vals = np.concatenate([unpack(v, len(k)).view(np.int64) for k, v in told])
    order = np.argsort(keys)
    return keys[order], vals[order]


def look_up(keys: np.ndarray, known: np.ndarray, vals: np.ndarray, default: int) -> np.ndarray:
    """The value of each key in the sorted ``known``, or ``default``."""
    if not len(known):
        return np.full(len(keys), default, np.int64)
    at = np.searchsorted(known, keys)
    at[at == len(known)] = 0
    return np.where(known[at] == keys, vals[at], default)
