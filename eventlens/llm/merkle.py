"""A Merkle tree over the rows of a dataset, and proofs that rows belong to it.

Rows are divided into groups, each with a tree of its own, and one more tree joins the groups' roots.
A node is the SHA-256 of its two children's digests, written as hexadecimal text; the last node of an
odd level has one child.

Trees are built and used in *pieces*: runs of ``PIECE`` leaves, each of which fits a task, however
large its group is.  To prove all its rows a piece needs few nodes that it can't compute itself: it
works out where the missing ones are, fetches them once, derives all inner nodes that its rows share
and writes every row's own proof from these (the multiproof known as Octopus).
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from eventlens.llm.scratch import written

#: Levels of a tree that one task computes from the leaves of a piece, and how many leaves that are.
LEVELS = 12
PIECE = 1 << LEVELS
NODES = "tree string, level int, index long, digest string"
#: On which side of a node its neighbour is; the neighbour's digest follows.
LEFT, RIGHT, ALONE = "<", ">", "-"


def row_digest(*fields: str | Column) -> Column:
    """The SHA-256 of a row: each field as its number of bytes, a colon and its text, or ``-`` if it is null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@dataclass
class Manifest:
    """``leaves`` are the rows, with their ``tree``, their ``index`` in it and its ``size``; ``nodes`` all inner
    nodes; ``trees`` has each tree's ``subroot`` and the path from there to the ``root`` of all."""

    leaves: DataFrame
    nodes: DataFrame
    trees: DataFrame


def build_manifest(rows: DataFrame, group: str, order: str, digest: str = "leaf") -> Manifest:
    """Trees over ``rows``, one for each value of the string column ``group``, whose leaves are the digests in
    ``digest`` in ascending ``order``.

    Groups ascend by their bytes, the null one first, and so do rows without an ``order``.  Rows that are equal in
    ``order`` ascend by digest; rows with equal digests are leaves of their own.  Other columns are kept.
    Column names that start with ``_`` or that a manifest uses itself must not be in use.
    """
    keyed = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")))
    leaves, nodes, roots = _grow(keyed, ["tree", order], digest)
    top = _grow(roots.select(F.lit("").alias("tree"), F.col("tree").alias("below"), "subroot"), ["below"], "subroot")
    return Manifest(leaves, nodes, written(_paths_to_root(*top[:2]), "trees"))


def _grow(rows: DataFrame, order: list[str], digest: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The leaves with their places, the inner nodes, and the root of each tree."""
    leaves = _placed(rows, [*order, digest])
    level, size = 0, leaves.agg(F.max("size")).first()[0] or 0
    current = leaves.select("tree", "size", "index", F.col(digest).alias("digest"))
    grown = []
    while size > 1:
        inner = current.groupBy("tree", F.shiftright("index", LEVELS)).applyInArrow(_combine(level), f"size long, {NODES}")
        grown.append(written(inner, "nodes"))
        level, size = level + LEVELS, -(-size // PIECE)
        current = grown[-1].where(F.col("level") == level).drop("level")
    nodes = rows.sparkSession.createDataFrame([], NODES)
    for part in grown:
        nodes = nodes.unionByName(part.drop("size"))
    tops = leaves.where("size = 1").select("tree", F.col(digest).alias("subroot"))
    for part in grown:
        tops = tops.unionByName(part.where("shiftleft(1L, level) >= size").select("tree", F.col("digest").alias("subroot")))
    return leaves, nodes, tops


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``index`` in the order of their tree, and its ``size``: sorted in ranges, each of
    which counts on from those before it."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = written(ranged.withColumn("_at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("_at", 33).alias("_part")
    runs = rows.groupBy("tree", part).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_n").over(Window.partitionBy("tree")).alias("size"))
    return (rows.withColumn("_part", part).join(runs, ["tree", "_part"])
            .withColumn("index", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"))


def _digest(*children: str) -> str:
    return sha256("".join(children).encode()).hexdigest()


def _above(node: str, step: str) -> str:
    """The node above ``node`` and the neighbour in ``step``."""
    return _digest(*{LEFT: (step[1:], node), RIGHT: (node, step[1:]), ALONE: (node,)}[step[0]])


def _combine(level: int):
    """A function that computes the inner nodes above the nodes of a piece, which are at ``level``."""
    def combine(table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        tree, size, first = table["tree"][0].as_py(), table["size"][0].as_py(), table["index"][0].as_py()
        digests, width, found = table["digest"].to_pylist(), -(-size // (1 << level)), []
        for up in range(1, LEVELS + 1):
            if width == 1:
                break
            digests = [_digest(*digests[k:k + 2]) for k in range(0, len(digests), 2)]
            first, width = first >> 1, -(-width // 2)
            found += [(size, tree, level + up, first + k, d) for k, d in enumerate(digests)]
        columns = list(zip(*found)) or [()] * 5
        kinds = pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.string()
        return pa.table({n: pa.array(c, k) for n, c, k in zip(["size", "tree", "level", "index", "digest"], columns, kinds)})
    return combine


def _missing(table: pa.Table) -> pa.Table:
    """Where the nodes are that the rows of a piece need for their proofs and can't derive from each other."""
    tree, piece, width = table["tree"][0].as_py(), table["piece"][0].as_py(), table["size"][0].as_py()
    have, levels, places, level = np.unique(table["index"].to_numpy()), [], [], 0
    while width > 1:
        beside = np.setdiff1d(have ^ 1, have)
        places.append(beside[beside < width])
        levels.append(np.full(len(places[-1]), level, np.int32))
        have, width, level = np.unique(have >> 1), -(-width // 2), level + 1
    places = np.concatenate([np.zeros(0, np.int64), *places])
    return pa.table({"tree": pa.array([tree] * len(places), pa.string()), "piece": pa.array(np.full(len(places), piece, np.int64)),
                     "level": pa.array(np.concatenate([np.zeros(0, np.int32), *levels])), "index": pa.array(places)})


def _proofs(rows: DataFrame, leaves: DataFrame, nodes: DataFrame, digest: str, claim: str) -> DataFrame:
    """``rows`` with their path to the top of their tree, and the top that follows from it and ``claim``."""
    rows = rows.withColumn("piece", F.shiftright("index", LEVELS))
    wanted = rows.select("tree", "piece", "index", "size").groupBy("tree", "piece").applyInArrow(
        _missing, "tree string, piece long, level int, index long")
    known = nodes.unionByName(leaves.select("tree", F.lit(0).alias("level"), "index", F.col(digest).alias("digest")))
    fetched = wanted.join(known, ["tree", "level", "index"])
    schema = StructType([*rows.schema.fields, StructField("path", ArrayType(StringType())), StructField("folded", StringType())])
    names = rows.columns

    def prove(table: pa.Table, others: pa.Table) -> pa.Table:
        places, real, claims = (table[n].to_pylist() for n in ("index", digest, claim))
        levels = [{} for _ in range(int(table["size"][0].as_py() - 1).bit_length() + 1)]
        levels[0].update(zip(places, real))
        for k, i, d in zip(others["level"].to_pylist(), others["index"].to_pylist(), others["digest"].to_pylist()):
            levels[k][i] = d
        for below, above in zip(levels, levels[1:]):  # every shared node is computed once
            for i in {i >> 1 for i in below} - above.keys():
                above[i] = _digest(*[below[j] for j in (2 * i, 2 * i + 1) if j in below])
        paths, tops = [], []
        for i, leaf, node in zip(places, real, claims):
            changed, path = node != leaf and node is not None, []
            for below in levels[:-1]:
                other = below.get(i ^ 1)
                path.append(ALONE if other is None else (LEFT if i & 1 else RIGHT) + other)
                if changed:
                    node = _above(node, path[-1])
                i >>= 1
            paths.append(path)
            tops.append(node if changed or node is None else levels[-1][0])
        return pa.table({**{n: table[n] for n in names}, "path": pa.array(paths, pa.list_(pa.string())), "folded": pa.array(tops, pa.string())})

    return (rows.groupBy("tree", "piece").cogroup(fetched.groupBy("tree", "piece"))
            .applyInArrow(prove, schema).drop("piece"))


def _paths_to_root(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each tree's ``subroot`` and the path from it to the root of all."""
    found = _proofs(leaves, leaves, nodes, "subroot", "subroot")
    return found.select(F.col("below").alias("tree"), "subroot", F.col("path").alias("onward"), F.col("folded").alias("root"))


def prove_rows(manifest: Manifest, rows: DataFrame | None = None, digest: str = "leaf", claim: str = "leaf") -> DataFrame:
    """Proofs of ``rows``, some or all of the manifest's ``leaves``: these with the ``subroot`` of their tree, the
    ``root`` of all, the digests in ``proof`` (from the leaf up; none where a node is alone) and ``folded_root``,
    the root that follows from the proof and the digest in ``claim``.

    A row is as the manifest has it if ``folded_root`` equals ``root``.  A null claim has no ``folded_root``.
    """
    rows = manifest.leaves if rows is None else rows
    found = _proofs(rows, manifest.leaves, manifest.nodes, digest, claim).join(manifest.trees, "tree")

    def above(node: Column, step: Column) -> Column:
        other = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith(LEFT), F.concat(other, node)).when(step.startswith(RIGHT), F.concat(node, other)).otherwise(node), 256)

    proof = F.transform(F.filter(F.concat("path", "onward"), lambda step: step != ALONE), lambda step: F.substring(step, 2, 64))
    root = F.when(F.col("folded") == F.col("subroot"), F.col("root")).otherwise(F.aggregate("onward", F.col("folded"), above))
    return (found.withColumns({"proof": proof, "folded_root": root})
            .drop("tree", "size", "index", "path", "onward", "folded"))
