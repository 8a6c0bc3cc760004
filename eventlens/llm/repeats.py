"""Removal of passages that an earlier document already has.

A passage repeats if a run of ``window`` words also starts in a document with a smaller id.
Repeats are found through fixed-block anchors: every document is cut into non-overlapping blocks,
short enough that any shared run contains a whole block of the earlier document; the blocks are
indexed and probed with every rolling window of that length in all documents.  Around the hits,
runs of full length are compared and joined up to maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import exchange
from eventlens.llm.tokens import SPACED, Words, cover, isin_sorted, ngram_keys, words_of

WINDOW = 13
#: Anchors are compared by 48 bits: a chance hit only costs a comparison of whole runs.
_SHORT = np.uint64(16)
_NO_DOC = np.iinfo(np.int64).max


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """Each document's words without those in runs that start in a document with a smaller id.

    Returns ``doc_id, kept, n_words, n_removed, repeats``: the kept words joined by one space and
    the removed ranges of word positions.  Runs are judged on the input, not on what is left.
    Words are divided by white space and compared unchanged.

    * Null or empty text: no words.  Fewer than ``window`` words: nothing is removed.
    * Rows with the same id don't make each other repeats; each row gives one result row.
    * A row with a null id neither removes words from others nor loses any.
    * Other columns are ignored, whatever they are called.  An empty table gives an empty table.
    """
    block = (window + 1) // 2
    chunks = exchange.chunk_count(docs, text)
    shelves = -(-chunks // exchange.CHUNKS_PER_SHELF)
    dealt = docs.select(exchange.chunk_of(F.col(doc_id), F.col(text), chunks).alias("chunk"),
                        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    by_chunk = dealt.groupBy("chunk")

    def probe(table: pa.Table) -> pa.Table:
        words, _ = _read(table)
        keys, valid = ngram_keys(words, block)
        valid &= _long(words, window)
        keys = keys >> _SHORT << _SHORT
        keys |= _block_starts(words, block)
        keys = np.sort(keys[valid])
        last = np.append(keys[1:] >> _SHORT != keys[:-1] >> _SHORT, True)[:len(keys)]
        keys = keys[last]
        return exchange.to_shelves(table["chunk"][0].as_py(), keys >> _SHORT << _SHORT,
                                   (keys & np.uint64(1)).view(np.int64), shelves)

    def runs(left: pa.Table, right: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """A chunk's runs of full length that contain an anchor: where, and of which document."""
        words, ids = _read(left)
        anchors, _ = exchange.read_answers(right)
        keys, valid = ngram_keys(words, block)
        valid &= _long(words, window)
        keys = keys >> _SHORT << _SHORT
        hit = valid & (isin_sorted(keys, anchors) | _in_two_texts(words, keys, valid))
        near = np.zeros(len(hit), dtype=bool)
        for k in range(min(window - block + 1, len(hit))):
            near[:len(hit) - k] |= hit[k:]
        full, fits = ngram_keys(words, window)
        at = np.flatnonzero(near & fits)
        doc = ids[np.searchsorted(words.first, at, side="right") - 1]
        return words, at, full[at], doc

    def ask(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left):
            return exchange.packed_table([])
        _, _, keys, doc = runs(left, right)
        keys, doc, _ = exchange.reduce_by_key(keys, doc, np.minimum)
        return exchange.to_shelves(left["chunk"][0].as_py(), keys, doc, shelves)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left):
            return _result(Words(*[np.zeros(1, np.int64)] * 5), np.zeros(0, bool), pa.array([], pa.int64()))
        first = right["round"].to_numpy() == 1
        words, at, keys, doc = runs(left, right.filter(pa.array(first)))
        known, low, _ = exchange.reduce_by_key(keys, doc, np.minimum)
        told, least = exchange.read_answers(right.filter(pa.array(~first)))
        low = np.minimum(low, exchange.look_up(known, told, least, _NO_DOC))
        starts = np.zeros(len(words.key), dtype=bool)
        starts[at[(exchange.look_up(keys, known, low, _NO_DOC) < doc) & (doc != _NO_DOC)]] = True
        return _result(words, cover(starts, window, len(words.key)), left["doc_id"])

    anchors = exchange.answers(by_chunk.applyInArrow(probe, exchange.PACKED), "maximum", lambda v: v > 0)
    asked = by_chunk.cogroup(anchors.groupBy("chunk")).applyInArrow(ask, exchange.PACKED)
    told = anchors.withColumn("round", F.lit(1)).unionByName(
        exchange.answers(asked, "minimum").withColumn("round", F.lit(2)))
    return by_chunk.cogroup(told.groupBy("chunk")).applyInArrow(
        cut, "doc_id long, kept string, n_words long, n_removed long, "
             "repeats array<struct<start: long, end: long>>")


def _read(table: pa.Table) -> tuple[Words, np.ndarray]:
    return words_of(table["text"], SPACED), table["doc_id"].combine_chunks().fill_null(_NO_DOC).to_numpy()


def _long(words: Words, window: int) -> np.ndarray:
    """Words of texts that have a whole window."""
    return np.repeat(words.counts >= window, words.counts)


def _block_starts(words: Words, block: int) -> np.ndarray:
    place = np.arange(len(words.key)) - np.repeat(words.first[:-1], words.counts)
    return (place % block == 0).astype(np.uint64)


def _in_two_texts(words: Words, keys: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Keys that occur in more than one text of this chunk."""
    at = np.flatnonzero(valid)
    order = at[np.argsort(keys[at], kind="stable")]
    text = words.text_of()[order]
    same = keys[order][1:] == keys[order][:-1]
    again = np.unique(keys[order][1:][same & (text[1:] != text[:-1])])
    return isin_sorted(keys, again)


def _result(words: Words, removed: np.ndarray, ids: pa.ChunkedArray) -> pa.Table:
    first = words.first
    kept, gone, spans = [], [], []
    for a, b in zip(first[:-1], first[1:]):
        n = int(removed[a:b].sum())
        gone.append(n)
        if not n:
            text = words.data[words.start[a]:words.end[b - 1]].tobytes() if b > a else b""
            kept.append(b" ".join(text.split()))
            spans.append([])
            continue
        mask = removed[a:b]
        kept.append(b" ".join(words.data[words.start[i]:words.end[i]].tobytes()
                              for i in np.flatnonzero(~mask) + a))
        edge = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
        spans.append([{"start": int(s), "end": int(e)} for s, e in zip(edge[::2], edge[1::2])])
    return pa.table({
        "doc_id": ids, "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        "n_words": pa.array(np.diff(first), pa.int64()), "n_removed": pa.array(gone, pa.int64()),
        "repeats": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    })
