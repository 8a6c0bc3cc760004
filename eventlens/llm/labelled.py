"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tokens import SPACED, cover, ngram_keys, words_of

#: Longer texts are scored like any other but not used for fitting, so a sample's size is bounded.
MOST_BYTES = 1 << 16


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int],
                    allowed: Column | None = None) -> dict[int, list[str]]:
    """Up to ``most[value]`` texts for each value of ``label``, the same ones for the same tables.

    ``allowed`` is a condition on ``doc_id`` that rows used for fitting must meet.  The chosen ids,
    whose number is bounded, are sent to the documents; texts are never shuffled.
    """
    rows = _labelled(labels, label, allowed).orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = None
    for value, n in most.items():
        part = rows.where(F.col("label") == value).limit(n)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .where(F.octet_length("text") <= MOST_BYTES)
             .join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text"))
    found: dict[int, list[str]] = {value: [] for value in most}
    for _, value, text in sorted(map(tuple, texts.collect())):
        found[value].append(text)
    return found


def rows_per_sampled(labels: DataFrame, label: str, most: dict[int, int], allowed: Column | None = None) -> dict[int, float]:
    """How many rows each one that ``labelled_sample`` chooses stands for, by value of ``label``."""
    counts = dict(map(tuple, _labelled(labels, label, allowed).where(F.col("label").isin(*most)).groupBy("label").count().collect()))
    return {value: max(1.0, counts.get(value, 0) / n) for value, n in most.items()}


def _labelled(labels: DataFrame, label: str, allowed: Column | None) -> DataFrame:
    rows = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    return (rows if allowed is None else rows.where(allowed)).where("doc_id is not null")


def without_repeats(texts: list[str]) -> list[str]:
    """The texts without words in runs of three that an earlier text has too.

    Copies and shared passages would otherwise pass for something that many texts have in common.
    """
    words = words_of(pa.array(texts, pa.string()), SPACED, lower=True)
    keys, valid = ngram_keys(words, 3)
    at = np.flatnonzero(valid)
    _, first, where = np.unique(keys[at], return_index=True, return_inverse=True)
    text = words.text_of()[at]
    again = np.zeros(len(keys), dtype=bool)
    again[at[text > text[first][where]]] = True
    kept = ~cover(again, 3, len(keys))
    return [b" ".join(words.data[words.start[i]:words.end[i]].tobytes() for i in np.flatnonzero(kept[a:b]) + a).decode()
            for a, b in zip(words.first[:-1], words.first[1:])]
