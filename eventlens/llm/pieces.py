"""SentencePiece encoding and decoding with a unigram model, a column of texts at a time.

The best segmentation of a text is the path of pieces with the highest sum of log scores.  Pieces
hold a word marker only at their start, so the best path never crosses from one word into the next,
and each distinct word of a batch is segmented once: all matches of pieces come from walking a
double-array trie from every position at once, and Viterbi's recursion runs over all words together.
Characters without a piece become the pieces of their bytes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tokens import hash_ranges, text_bytes

MARK = "▁"
#: Bytes of text encoded, and tokens decoded, at a time.
BLOCK = 4 << 20
#: How much worse than the worst piece a character without one is.
UNKNOWN = 10.0


@dataclass
class Coder:
    """A vocabulary and the double-array trie of its pieces' bytes.

    From state ``s``, byte ``b`` leads to ``base[s] + b`` if ``check`` there is ``s``; ``value`` has the
    piece that ends in a state, or -1.  In pieces, a space stands for the word marker.
    """

    scores: np.ndarray
    base: np.ndarray
    check: np.ndarray
    value: np.ndarray
    byte_ids: np.ndarray
    spelled: np.ndarray
    spell_at: np.ndarray


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, next(f for f in sorted(os.listdir(folder)) if f.endswith(".model")))


def load(path: str) -> Coder:
    """Read a SentencePiece model's pieces and scores; it must have pieces for all 256 bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces, scores, byte_ids = {}, [], np.zeros(256, np.int32)
    spelled = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        scores.append(model.get_score(i))
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            spelled.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelled.append(b"")
        else:
            spelled.append(piece.replace(MARK, " ").encode())
            pieces[spelled[-1]] = i
    return make_coder(pieces, np.array(scores), byte_ids, spelled)


def make_coder(pieces: dict[bytes, int], scores: np.ndarray, byte_ids: np.ndarray, spelled: list[bytes]) -> Coder:
    base, check, value = _double_array(pieces)
    return Coder(scores, base, check, value, byte_ids, np.frombuffer(b"".join(spelled), np.uint8),
                 np.concatenate([[0], np.cumsum([len(s) for s in spelled])]))


def _double_array(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place the trie's states so that no two of them claim the same slot."""
    children: dict[bytes, list[int]] = {b"": []}
    for piece in sorted(pieces):
        for n in range(len(piece)):
            if piece[:n + 1] not in children:
                children[piece[:n + 1]] = []
                children[piece[:n]].append(piece[n])
    size = 2 * len(children) + 512
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    taken = bytearray(size)
    taken[0] = 1
    state, free = {b"": 0}, 1
    for prefix in sorted(children, key=len):
        own, s = children[prefix], state[prefix]
        value[s] = pieces.get(prefix, -1)
        if not own:
            continue
        at = free = taken.find(0, free)
        while any(taken[at - own[0] + b] for b in own) or at < own[0]:
            at = taken.find(0, at + 1)
        base[s] = at - own[0]
        for b in own:
            taken[base[s] + b] = 1
            check[base[s] + b] = s
            state[prefix + bytes([b])] = int(base[s]) + b
    return base, check, value


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one range after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def encode(coder: Coder, texts: pa.Array) -> pa.Array:
    """The ids of each text; none for null and empty texts."""
    texts = pc.replace_substring(texts.fill_null(""), MARK, " ")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    data, at = text_bytes(texts)
    ids, sizes, a = [], [], 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(at, at[a] + BLOCK, side="right")) - 1)
        own, size = _encode_block(coder, data[at[a]:at[b]], at[a:b + 1] - at[a])
        ids.append(own)
        sizes.append(size)
        a = b
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids) if ids else [], pa.int32()))


def _encode_block(coder: Coder, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a block of texts and how many each text has."""
    space = data == 32
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens[at[:-1][np.diff(at) > 0]] = True
    start = np.flatnonzero(opens)
    end = np.append(start[1:], len(data))[:len(start)]
    _, first, where = np.unique(hash_ranges(data, start, end), return_index=True, return_inverse=True)
    size = (end - start)[first]
    words = data[_spread(start[first], size)]
    ids, counts = _segment(coder, words, np.concatenate([[0], np.cumsum(size)]))
    begin = np.cumsum(counts) - counts
    total = np.concatenate([[0], np.cumsum(counts[where])])
    return ids[_spread(begin[where], counts[where])], np.diff(total[np.searchsorted(start, at)])


def _segment(coder: Coder, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best pieces of each word, and how many each word has."""
    n = len(at) - 1
    if not n:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    word = np.repeat(np.arange(n), np.diff(at))
    by_length = _matches(coder, data, at, word)
    unknown = len(coder.scores)
    gain = np.concatenate([coder.scores, [coder.scores[coder.value[coder.value >= 0]].min() - UNKNOWN, -np.inf]])
    # a word of m bytes has m + 1 borders; byte i of the block opens border i + word[i]
    best, back = np.full(len(data) + n, -np.inf), np.zeros(len(data) + n, np.int16)
    best[at[:-1] + np.arange(n)] = 0
    depth = np.arange(1, len(data) + 1) - at[word]
    order = np.argsort(depth, kind="stable")
    levels = np.concatenate([[0], np.cumsum(np.bincount(depth)[1:])])
    for d, (a, b) in enumerate(zip(levels[:-1], levels[1:]), start=1):
        last = order[a:b]
        border = last + word[last] + 1
        top, size = np.full(b - a, -np.inf), np.zeros(b - a, np.int16)
        for length, ids in by_length:  # longest first, which wins a tie
            if length <= d:
                total = best[border - length] + gain[ids[last - length + 1]]
                better = total > top
                top[better], size[better] = total[better], length
        best[border], back[border] = top, size
    # walk all words from their ends
    here, left, steps = at[1:] + np.arange(n), np.arange(n), []
    while len(left):
        here = here - back[here]
        steps.append(here - left)
        going = here > at[left] + left
        here, left = here[going], left[going]
    starts = np.sort(np.concatenate(steps))
    size = np.diff(starts, append=len(data))
    chosen = np.empty(len(starts), np.int64)
    for length, ids in by_length:
        own = size == length
        chosen[own] = ids[starts[own]]
    odd = chosen == unknown
    width = np.where(odd, size, 1)
    out = np.repeat(chosen, width)
    out[np.repeat(odd, width)] = coder.byte_ids[data[_spread(starts[odd], width[odd])]]
    return out.astype(np.int32), np.bincount(word[starts], width, n).astype(np.int64)


def _matches(coder: Coder, data: np.ndarray, at: np.ndarray, word: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """By length in bytes, longest first: the piece of that length that starts at each byte.

    -1 is none; a character that is no piece itself has the number after the last piece.
    """
    opens = np.flatnonzero((data & 0xC0) != 0x80)  # characters start here
    width = np.diff(opens, append=len(data))
    found: dict[int, np.ndarray] = {}
    here, state, stop = opens, np.zeros(len(opens), np.int64), at[word[opens] + 1]
    for n in range(1, 1 << 15):
        inside = here + n <= stop
        here, state, stop = here[inside], state[inside], stop[inside]
        to = coder.base[state].astype(np.int64) + data[here + n - 1]
        goes = coder.check[to] == state
        here, state, stop = here[goes], to[goes], stop[goes]
        if not len(here):
            break
        found[n] = np.full(len(data), -1, np.int32)
        found[n][here] = coder.value[state]
    for n in np.unique(width).tolist():
        ids = found.setdefault(n, np.full(len(data), -1, np.int32))
        own = opens[width == n]
        ids[own[ids[own] < 0]] = len(coder.scores)
    return sorted(found.items(), reverse=True)


def decode(coder: Coder, tokens: pa.Array) -> pa.Array:
    """The text of each list of ids: markers become spaces, but for the one before the first word.

    Null lists give an empty text; bytes that don't form characters give U+FFFD.
    """
    counts = tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    ids = tokens.flatten().to_numpy(zero_copy_only=False)
    last = np.concatenate([[0], np.cumsum(counts)])
    texts, a = [], 0
    while a < len(counts):
        b = max(a + 1, int(np.searchsorted(last, last[a] + BLOCK, side="right")) - 1)
        own = ids[last[a]:last[b]]
        size = coder.spell_at[own + 1] - coder.spell_at[own]
        data = coder.spelled[_spread(coder.spell_at[own], size)].tobytes()
        at = np.concatenate([[0], np.cumsum(size)])[last[a:b + 1] - last[a]]
        texts += [data[s + (data[s:s + 1] == b" "):e].decode("utf-8", "replace") for s, e in zip(at[:-1].tolist(), at[1:].tolist())]
        a = b
    return pa.array(texts, pa.string())


def encoder(spark: SparkSession, coder: Coder):
    """A function of a text column that gives its ids."""
    shared = spark.sparkContext.broadcast(coder)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return encode(shared.value, texts)

    return ids


def decoder(spark: SparkSession, coder: Coder):
    """A function of a column of ids that gives their texts."""
    shared = spark.sparkContext.broadcast(coder)

    @F.arrow_udf("string")
    def text(tokens: pa.Array) -> pa.Array:
        return decode(shared.value, tokens)

    return text
