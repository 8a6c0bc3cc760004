"""Token ids of documents in binary files that a trainer can read from anywhere.

A file holds whole documents in ascending order of their ids.  It starts with one line of JSON:

    shard, part      place of the file among the others: they ascend by these two numbers
    bits             width of an id, the least that the vocabulary needs
    block            ids in a block
    docs, no_id, ids documents in the file, how many of them (the first ones) have no id, and all token ids

After the line come, little-endian and without gaps: each document's id (int64), where each
document ends, counted in ids (int64), where each block starts, counted in bytes from the first block,
and the end of the last one (int64), and the blocks.  A block is a stream of bits: id ``k`` takes the
bits from ``k * bits`` on, lowest first, so any block can be read without the ones before it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.tokens import text_bytes

#: Ids in a block, a multiple of 8.
BLOCK = 1 << 16
#: Bytes of text encoded at a time, and of memorised pieces of text.
TEXT_BYTES, MEMORY_BYTES = 4 << 20, 12 << 20
HEADER = "shard long, part long, bits int, block long, docs long, no_id long, ids long"
#: New pieces of text that the tokenizer gets in one string.
TOGETHER = 512
#: Whether a byte can't end white space, which outside ASCII ends in bytes like these (C2 A0, E3 80 80).
NO_SPACE = np.arange(256) > 32
NO_SPACE[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Integers of ``bits`` bits each, 8 of them in every ``bits`` bytes."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    packed = np.zeros((len(lanes), bits), np.uint8)
    for lane, byte, shift in _overlaps(bits):
        value = lanes[:, lane]
        packed[:, byte] |= (value << np.uint64(shift) if shift >= 0 else value >> np.uint64(-shift)).astype(np.uint8)
    return packed.tobytes()


def unpack_bits(data: bytes | memoryview, bits: int, count: int) -> np.ndarray:
    """The first ``count`` integers of a packed block."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    lanes = np.zeros((len(packed), 8), np.uint64)
    for lane, byte, shift in _overlaps(bits):
        value = packed[:, byte].astype(np.uint64)
        lanes[:, lane] |= value >> np.uint64(shift) if shift >= 0 else value << np.uint64(-shift)
    return (lanes & np.uint64((1 << bits) - 1)).astype(np.uint32).reshape(-1)[:count]


def _overlaps(bits: int) -> list[tuple[int, int, int]]:
    """Which of 8 integers has bits in which byte, and how far it is shifted to the left there."""
    return [(lane, byte, lane * bits - 8 * byte) for lane in range(8)
            for byte in range(lane * bits // 8, (lane * bits + bits - 1) // 8 + 1)]


class Encoder:
    """A tokenizer that encodes each distinct piece of text once.

    Byte-level tokenizers never join a character and a space after it, so texts can be cut there
    and the ids of the pieces put in a row.  Others get their texts whole.
    """

    def __init__(self, config: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(config)
        self.cuts = _cuts_at_spaces(json.loads(config))
        if self.cuts:  # such a vocabulary spells each byte as one character
            added = self.tokenizer.get_added_tokens_decoder()
            self.length = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, np.int64)
            for token, i in self.tokenizer.get_vocab().items():
                self.length[i] = len(token.encode() if i in added else token)
        self.forget()

    def forget(self) -> None:
        """Start anew, with no piece known: ``start`` and ``size`` say where the ids of each known piece are in ``ids``."""
        self.known = pa.array([], pa.large_binary())
        self.start, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of some texts at a time, and how many each of them has; a null text has none."""
        data, at = text_bytes(texts)
        a = 0
        while a < len(at) - 1:
            b = max(a + 1, int(np.searchsorted(at, at[a] + TEXT_BYTES, side="right")) - 1)
            yield self._encode(data[at[a]:at[b]], at[a:b + 1] - at[a])
            a = b

    def _encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.zeros(len(data), dtype=bool)
        if self.cuts:
            first[1:] = (data[1:] == 32) & NO_SPACE[data[:-1]]
            first[2:] |= (data[2:] == 32) & (data[:-2] == 0xC3)  # after a letter like é
        first[at[:-1][np.diff(at) > 0]] = True
        start = np.flatnonzero(first)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(start), [
            None, pa.py_buffer(np.append(start, len(data)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
        coded = pieces.dictionary_encode()
        which = self._look_up(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
        size = self.size[which]
        ends = np.cumsum(size)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[which] - (ends - size), size)]
        total = np.concatenate([[0], ends])
        return ids, np.diff(total[np.searchsorted(start, at)])

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """The places of pieces of text among the known ones; new ones are encoded first."""
        if self.known.nbytes > MEMORY_BYTES:
            self.forget()
        new = pieces.filter(pc.index_in(pieces, value_set=self.known).is_null())
        if len(new):
            data, at = _bytes(new)
            joins = (data[at[:-1]] == 32) & NO_SPACE[data[at[1:] - 1]] & self.cuts
            together, alone = new.filter(pa.array(joins)), new.filter(pa.array(~joins))
            found = [*self._encode_together(together), *self._encode_alone(alone)]
            self.known = pa.concat_arrays([self.known, together, alone])
            self.ids = np.concatenate([self.ids, *found[::2]])
            self.size = np.concatenate([self.size, *found[1::2]])
            self.start = np.cumsum(self.size) - self.size
        return pc.index_in(pieces, value_set=self.known).to_numpy(zero_copy_only=False)

    def _encode_alone(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces, and how many each has."""
        found = self.tokenizer.encode_batch_fast([p.decode() for p in pieces.to_pylist()], add_special_tokens=False)
        ids = [np.array(e.ids, np.uint32) for e in found]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.fromiter(map(len, ids), np.int64, len(ids))

    def _encode_together(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that can follow each other: the lengths of tokens tell where each one ends."""
        data, at = _bytes(pieces)
        ids = [np.zeros(0, np.uint32)]
        for k in range(0, len(pieces), TOGETHER):
            text = data[at[k]:at[min(k + TOGETHER, len(pieces))]].tobytes().decode()
            ids.append(np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32))
        ids = np.concatenate(ids)
        return ids, np.diff(np.searchsorted(np.cumsum(self.length[ids]), at[1:]) + 1, prepend=0) if len(pieces) else at[1:]


def _bytes(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of binary values in a row, and the offsets between them."""
    _, offsets, data = pieces.buffers()
    at = np.frombuffer(offsets, np.int64)[pieces.offset:pieces.offset + len(pieces) + 1] if offsets and len(pieces) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data and len(pieces) else np.zeros(0, np.uint8), at - at[0]


def _cuts_at_spaces(config: dict) -> bool:
    """Whether a text's ids are those of its pieces when it is cut before a space that follows another character."""
    splits = config.get("pre_tokenizer") or {}
    return (splits.get("type") == "ByteLevel" and splits.get("use_regex", True) and not splits.get("add_prefix_space")
            and not any(config.get(k) for k in ("normalizer", "truncation", "padding"))
            and not any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") or " " in t["content"]
                        for t in config.get("added_tokens", ())))


@lru_cache(maxsize=1)
def _encoder(config: str) -> Encoder:
    return Encoder(config)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, file_ids: int = 1 << 24) -> None:
    """Encode the ``text`` of every document and write the ids to files in ``path``, in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a JSON file of the tokenizers library.  ``end_id`` follows every
    document.  A file is closed once it has ``file_ids`` ids, so that a task holds one file at most.

    A null or empty text has only its end.  Documents without an id come first; those with the same id
    ascend by a hash of their texts.  Other columns are ignored.  An empty table gives no documents.
    """
    with open(tokenizer, encoding="utf-8") as file:
        config = docs.sparkSession.sparkContext.broadcast(file.read())
    vocabulary = json.loads(config.value)
    most = max([end_id, *vocabulary["model"]["vocab"].values(), *(t["id"] for t in vocabulary.get("added_tokens", ()))])
    bits = max(1, int(most).bit_length())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(config.value), TaskContext.get().partitionId()
        part, held, parts = 0, 0, []

        def close() -> pa.RecordBatch:
            doc_ids, counts, ids = (pa.concat_arrays(x) if isinstance(x[0], pa.Array) else np.concatenate(x) for x in zip(*parts))
            return pa.record_batch({"value": pa.array([file_of(shard, part, doc_ids, counts, ids, bits)], pa.binary())})

        for batch in batches:
            at = 0
            for ids, counts in encoder.encode(batch["text"]):
                ends = np.cumsum(counts)
                parts.append((batch["doc_id"][at:at + len(counts)], counts + 1, np.insert(ids, ends, end_id)))
                at, held = at + len(counts), held + len(ids) + len(counts)
                if held >= file_ids:
                    yield close()
                    part, held, parts = part + 1, 0, []
        if parts:
            yield close()

    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).repartitionByRange(*order)
    files = rows.sortWithinPartitions(*order).mapInArrow(encode, "value binary")
    files.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def file_of(shard: int, part: int, doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray, bits: int) -> bytes:
    """The content of one file; ``counts`` has each document's number of ids."""
    blocks = [pack_bits(ids[a:a + BLOCK], bits) for a in range(0, len(ids), BLOCK)]
    header = {"shard": shard, "part": part, "bits": bits, "block": BLOCK, "docs": len(doc_ids),
              "no_id": doc_ids.null_count, "ids": len(ids)}
    starts = np.cumsum([0, *map(len, blocks)])
    numbers = [doc_ids.fill_null(0).to_numpy(zero_copy_only=False), np.cumsum(counts), starts]
    return b"".join([json.dumps(header).encode(), b"\n", *(x.astype("<i8").tobytes() for x in numbers), *blocks])


class TokenFile:
    """Random access to the content of one file."""

    def __init__(self, content: bytes | memoryview):
        view = memoryview(content)
        line = bytes(view[:4096]).index(b"\n")
        self.header = json.loads(bytes(view[:line]))
        docs, blocks = self.header["docs"], -(-self.header["ids"] // self.header["block"])
        numbers = np.frombuffer(view[line + 1:line + 1 + 8 * (2 * docs + blocks + 1)], "<i8")
        self.doc_ids, self.ends, self.offsets = numbers[:docs], numbers[docs:2 * docs], numbers[2 * docs:]
        self.blocks = view[line + 1 + 8 * len(numbers):]

    def ids(self, a: int, b: int) -> np.ndarray:
        """The token ids from ``a`` to ``b`` (exclusive), read from the blocks that hold them."""
        block, bits = self.header["block"], self.header["bits"]
        first, last = a // block, -(-b // block)
        found = [unpack_bits(self.blocks[self.offsets[k]:self.offsets[k + 1]], bits, min(block, self.header["ids"] - k * block))
                 for k in range(first, last)]
        return np.concatenate([np.zeros(0, np.uint32), *found])[a - first * block:b - first * block]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in all files in ``path``: ``doc_id``, ``start`` (how many ids all documents before it
    have) and ``ids``, as little-endian unsigned 32-bit integers."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                file = TokenFile(content.as_buffer())
                starts, a = np.concatenate([[0], file.ends[:-1]]), 0
                while a < len(file.ends):  # some blocks at a time
                    b = max(a + 1, int(np.searchsorted(file.ends, starts[a] + 16 * BLOCK, side="right")))
                    ids = file.ids(int(starts[a]), int(file.ends[b - 1])).astype("<u4")
                    at = np.append(starts[a:b], file.ends[b - 1]) - starts[a]
                    yield pa.record_batch({
                        "shard": pa.array(np.full(b - a, file.header["shard"])), "part": pa.array(np.full(b - a, file.header["part"])),
                        "doc_id": pa.array(file.doc_ids[a:b], mask=np.arange(a, b) < file.header["no_id"]),
                        "at": pa.array(starts[a:b]),
                        "ids": pa.array([ids[x:y].tobytes() for x, y in zip(at[:-1], at[1:])], pa.binary())})
                    a = b

    header = F.from_json(F.substring_index(F.substring("content", 1, 4096).cast("string"), "\n", 1), HEADER)
    sizes = files.select(header.alias("h")).select("h.shard", "h.part", "h.ids")
    before = lambda window: F.coalesce(F.sum("ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("ids").alias("ids")).select("shard", before(Window.orderBy("shard")).alias("base"))
    bases = (sizes.withColumn("within", before(Window.partitionBy("shard").orderBy("part"))).join(shards, "shard")
             .select("shard", "part", (F.col("base") + F.col("within")).alias("base")))
    found = files.mapInArrow(unpack, "shard long, part long, doc_id long, at long, ids binary")
    # one row for each file, which is a millionth of what the files hold
    return found.join(F.broadcast(bases), ["shard", "part"]).select("doc_id", (F.col("base") + F.col("at")).alias("start"), "ids")
