"""Approximate nearest neighbours through learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into equal parts so that few neighbours
are separated.  A small classifier learns which parts a vector's neighbours are in.  It places every
vector of the table in its most probable part, and sends a query to as many probable parts as it
takes to find its neighbours; there, distances are computed exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.scratch import written

#: Most vectors used for fitting, neighbours in the sample's graph, and vectors in a part (aimed at).
SAMPLE, DEGREE, PART_SIZE, MOST_PARTS = 12_000, 10, 1500, 256
#: Share of a sampled query's true neighbours that its parts must hold.
RECALL = 0.97
#: Vectors and queries that meet in one task at a time.
CELL_VECTORS, CELL_QUERIES = 16_384, 4096


@dataclass
class Router:
    """A softmax classifier over the parts, and how much probability a query's parts must hold."""

    centre: np.ndarray
    scale: float
    weights: np.ndarray
    enough: float = 1.0

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = _inputs((x - self.centre) / self.scale) @ self.weights
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def parts(self, x: np.ndarray) -> list[np.ndarray]:
        """For each query, its most probable parts, up to the probability that is enough."""
        p = self.probabilities(x)
        order = np.argsort(-p, axis=1, kind="stable")
        before = np.cumsum(np.take_along_axis(p, order, axis=1), axis=1) - np.take_along_axis(p, order, axis=1)
        return [row[:max(1, n)] for row, n in zip(order, (before < self.enough).sum(axis=1))]


def _inputs(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1))], axis=1)


def nearest(queries: np.ndarray, x: np.ndarray, k: int, block: int = 128) -> np.ndarray:
    """Indices of the ``k`` vectors of ``x`` nearest to each query, by exact search in blocks."""
    norm = (x ** 2).sum(axis=1)
    return np.concatenate([np.argpartition(norm - 2 * queries[a:a + block] @ x.T, k - 1, axis=1)[:, :k].copy()
                           for a in range(0, len(queries), block)])


def fit(sample: np.ndarray, parts: int, k: int = 10) -> Router:
    """Partition the sample's neighbour graph, learn to route, and measure how far to look."""
    rng = np.random.default_rng(7)
    held = rng.permutation(len(sample))
    tests, x = sample[held[:len(sample) // 10]], sample[held[len(sample) // 10:]]
    centre, scale = x.mean(axis=0), float(x.std()) or 1.0
    router = Router(centre, scale, np.zeros((x.shape[1] + 1, parts)))
    if parts == 1 or len(tests) < 10 or len(x) <= DEGREE + k:
        return router
    graph = nearest(x, x, min(DEGREE + 1, len(x)))
    part = partition(graph, _first_parts(x, parts, rng), parts)
    # the share of a vector's neighbours, itself among them, in each part is what is learned
    target = np.zeros((len(x), parts))
    np.add.at(target, (np.arange(len(x))[:, None], part[graph]), 1 / graph.shape[1])
    _train(router, x, target, rng)
    # each held-out vector's true neighbours tell how much probability must be covered
    placed = router.probabilities(x).argmax(axis=1)
    p = router.probabilities(tests)
    order = np.argsort(-p, axis=1, kind="stable")
    rank = np.argsort(order, axis=1)
    before = np.cumsum(np.take_along_axis(p, order, axis=1), axis=1) - np.take_along_axis(p, order, axis=1)
    found = placed[nearest(tests, x, k)]
    needed = np.take_along_axis(before, np.take_along_axis(rank, found, axis=1), axis=1)
    router.enough = float(np.quantile(needed, RECALL)) + 1e-9
    return router


def _first_parts(x: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Equal parts to start from: split at the median along the widest direction, again and again."""
    groups = [(np.arange(len(x)), parts)]
    part, made = np.zeros(len(x), np.int64), 0
    while groups:
        rows, n = groups.pop()
        if n == 1:
            part[rows] = made
            made += 1
            continue
        some = x[rows] - x[rows].mean(axis=0)
        way = rng.normal(size=x.shape[1])
        for _ in range(8):
            way = some.T @ (some @ way)
            way /= np.linalg.norm(way) or 1.0
        order = rows[np.argsort(some @ way, kind="stable")]
        cut = len(rows) * (n // 2) // n
        groups += [(order[:cut], n // 2), (order[cut:], n - n // 2)]
    return part


def partition(graph: np.ndarray, part: np.ndarray, parts: int, slack: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Move vertices to the part that most of their neighbours are in, while parts stay balanced."""
    n = len(graph)
    most = int(np.ceil(n / parts * (1 + slack)))
    part = part.copy()
    source = np.repeat(np.arange(n), graph.shape[1])
    for turn in range(rounds):
        votes = np.zeros((n, parts), np.int32)
        np.add.at(votes, (source, part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), part[source]), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), part]
        movers = np.flatnonzero(gain > 0)
        movers = movers[(movers + turn) % 2 == 0]  # half at a time, so that neighbours don't swap for ever
        movers = movers[np.argsort(-gain[movers], kind="stable")]
        room = most - np.bincount(part, minlength=parts)
        moved = 0
        for i in movers:
            if room[best[i]] > 0:
                room[best[i]] -= 1
                room[part[i]] += 1
                part[i] = best[i]
                moved += 1
        if not moved and turn % 2:
            break
    return part


def _train(router: Router, x: np.ndarray, target: np.ndarray, rng: np.random.Generator, epochs: int = 30) -> None:
    """Fit the classifier's weights by Adam on small batches."""
    data, w = _inputs((x - router.centre) / router.scale), router.weights
    mean, var, t = np.zeros_like(w), np.zeros_like(w), 0
    for epoch in range(epochs):
        rate = 0.05 * (1 - epoch / epochs) + 0.002
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            z = data[rows] @ w
            z = np.exp(z - z.max(axis=1, keepdims=True))
            slope = data[rows].T @ (z / z.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
            t += 1
            mean = 0.9 * mean + 0.1 * slope
            var = 0.99 * var + 0.01 * slope ** 2
            w -= rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(var / (1 - 0.99 ** t)) + 1e-8)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id",
                       embedding: str = "embedding", sample: int = SAMPLE, part_size: int = PART_SIZE) -> DataFrame:
    """The ``k`` nearest other vectors found for each row of ``vectors`` that ``is_query``.

    Returns ``query_id, rank, vec_id, score``: the Euclidean distance in double precision, nearest
    first, ties to the smaller id.  All rows are candidates; the router is fitted on at most
    ``sample`` distinct vectors.

    * Null, empty or zero vectors, those with null or non-finite components, and rows without an id
      take no part.  Vectors of another length than a query's are no candidates for it.
    * Equal vectors are searched once: at most ``k + 1`` of them can be among anyone's nearest.
    * Rows with the same id and vector count once.  Fewer than ``k`` candidates: all that are found.
    * Other columns are ignored.  An empty table gives an empty table.
    """
    x = F.col(embedding).cast("array<double>")
    usable = (F.col(vec_id).isNotNull() & (F.size(x) > 0) & F.exists(x, lambda v: v != 0)
              & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))))
    rows = vectors.where(usable).select(F.col(vec_id).cast("long").alias("vec_id"), x.alias("x"), is_query.alias("asks"))
    copy = F.row_number().over(Window.partitionBy("x").orderBy("vec_id"))
    index = written(rows.select("vec_id", "x").distinct().withColumn("copy", copy).where(F.col("copy") <= k + 1), "vectors")
    asked = rows.where("asks").select("vec_id", "x").distinct()
    queries = written(asked.join(asked.groupBy("x").agg(F.min("vec_id").alias("speaker")), "x"), "queries")

    width = index.groupBy(F.size("x").alias("w")).count().orderBy(F.desc("count"), "w").first()
    known = index.where((F.col("copy") == 1) & (F.size("x") == (width["w"] if width else 0)))
    some = known.orderBy(F.xxhash64("vec_id")).limit(sample).select("x").toArrow().column("x")
    parts = max(1, min((width["count"] if width else 0) // part_size, MOST_PARTS, len(some) // 40))
    router = vectors.sparkSession.sparkContext.broadcast(fit(_matrix(some), parts, k) if len(some) else None)
    return _search(index, queries, router, k)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _routed(router: Broadcast, one: bool):
    """A function of a vector column that gives each one's part, or a query's parts.

    Vectors of a length that the router doesn't know are all in part 0.
    """
    @F.arrow_udf("array<int>")
    def route(column: pa.Array) -> pa.Array:
        known = router.value.centre.shape[0]
        found = [np.zeros(1, np.int32)] * len(column)
        at = np.flatnonzero(column.value_lengths().to_numpy(zero_copy_only=False) == known)
        if len(at):
            x = _matrix(column.take(pa.array(at)))
            chosen = router.value.probabilities(x).argmax(axis=1)[:, None] if one else router.value.parts(x)
            for i, own in zip(at, chosen):
                found[i] = own.astype(np.int32)
        return pa.array(found, pa.list_(pa.int32()))

    return route


def _search(index: DataFrame, queries: DataFrame, router: Broadcast, k: int) -> DataFrame:
    """Search every query's parts; large parts are divided into cells of bounded size."""
    part = ["width", "part"]
    placed = written(index.select("vec_id", "x", F.size("x").alias("width"), F.explode(_routed(router, True)("x")).alias("part")), "placed")
    sent = written(queries.where("vec_id = speaker").select(
        "speaker", "x", F.size("x").alias("width"), F.explode(_routed(router, False)("x")).alias("part")), "sent")
    # one row for each part, of which there is a bounded number
    rows = placed.groupBy(part).agg(F.ceil(F.count("*") / CELL_VECTORS).alias("cuts"))
    asks = sent.groupBy(part).agg(F.ceil(F.count("*") / CELL_QUERIES).alias("blocks"))
    cells = F.broadcast(rows.join(asks, part))
    left = placed.join(cells, part).select(*part, "vec_id", "x", F.pmod(F.xxhash64("vec_id"), "cuts").alias("cut"),
                                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    right = sent.join(cells, part).select(*part, "speaker", "x", F.pmod(F.xxhash64("speaker"), "blocks").alias("block"),
                                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)).alias("cut"))

    def compare(vectors: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(vectors) or not len(asked):
            return pa.table({"speaker": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        x, q = _matrix(vectors["x"]), _matrix(asked["x"])
        ids, speakers = vectors["vec_id"].to_numpy(), asked["speaker"].to_numpy()
        norm, found = (x ** 2).sum(axis=1), []
        for a in range(0, len(q), 256):
            some = q[a:a + 256]
            rough = norm - 2 * some @ x.T + (some ** 2).sum(axis=1)[:, None]
            last = np.partition(rough, min(k, len(x) - 1), axis=1)[:, min(k, len(x) - 1)]
            slack = 1e-10 * (norm.max() + (some ** 2).sum(axis=1))
            i, j = np.nonzero(rough <= (last + slack)[:, None])
            exact = np.sqrt(((some[i] - x[j]) ** 2).sum(axis=1))
            order = np.lexsort((ids[j], exact, i))
            i, j, exact = i[order], j[order], exact[order]
            keep = np.arange(len(i)) - np.searchsorted(i, i) <= k
            found.append((speakers[a + i[keep]], ids[j[keep]], exact[keep]))
        return pa.table(dict(zip(("speaker", "vec_id", "score"), (np.concatenate(c) for c in zip(*found)))))

    cell = [*part, "cut", "block"]
    near = left.groupBy(cell).cogroup(right.groupBy(cell)).applyInArrow(compare, "speaker long, vec_id long, score double")

    def ranked(by: str):
        return F.row_number().over(Window.partitionBy(by).orderBy("score", "vec_id"))

    best = near.withColumn("rank", ranked("speaker")).where(F.col("rank") <= k + 1).drop("rank")
    return (best.join(queries.select(F.col("vec_id").alias("query_id"), "speaker"), "speaker")
            .where("vec_id <> query_id").withColumn("rank", ranked("query_id")).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
