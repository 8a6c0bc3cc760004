"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Shingles are ordered from rare to frequent over the whole corpus.  Two sets can only be similar
enough if they meet in a short prefix of that order, so documents are joined on prefix shingles,
and most documents, whose rare shingles nobody else has, never enter the join.  Length, position
and suffix filters thin the candidates, and each remaining pair is compared once, exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import exchange
from eventlens.llm.graph import components
from eventlens.llm.scratch import written
from eventlens.llm.tokens import SPACED, Words, mix, ngram_keys, words_of

SHINGLE = 5
PERCENT = 80
#: Ranges of the hash space in which the suffix filter compares how many shingles two sets have.
RANGES = 16
_SHORT = np.uint64(16)
_SETS = ("doc_id long, n_shingles long, set_a long, set_b long, lone long, shared array<long>, "
         "ranges array<int>, prefix array<struct<key: long, place: long>>")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar texts.

    Two documents link when their sets of distinct ``shingle``-word runs have at least ``percent``
    per cent of their union in common.  Returns ``doc_id, n_shingles, component_id``, the last being
    the smallest id that can be reached by links.  A-Z count as a-z; white space divides words.

    * Null, empty or blank text: no shingles, linked with nothing.  Fewer words than ``shingle``:
      the whole sequence is the only shingle.
    * Equal sets are one vertex of the graph, and so are sets that differ only in shingles which no
      other set has: neither copies nor letters made from one form cost pairs.
    * Rows with the same id count as one document with several texts; rows without an id get the
      component of documents with the same shingles, or null.
    * Other columns are ignored.  An empty table gives an empty table.
    """
    sets = written(_sets(docs, doc_id, text, shingle, percent), "shingle-sets")
    own = ["n_shingles", "set_a", "set_b"]
    classes = written(sets.where("n_shingles > 0").groupBy(own).agg(F.min("doc_id").alias("doc_id")), "equal-sets")
    members = written(
        sets.where("prefix is not null").join(classes, ["doc_id", *own]).dropDuplicates(["doc_id", *own])
        .select(F.monotonically_increasing_id().alias("member"), "doc_id", "n_shingles", "lone", "shared", "ranges", "prefix"),
        "similar-candidates")
    followers = written(_followers(members, percent), "followers")
    entries = members.join(followers.select("member"), "member", "left_anti").select(
        "member", "doc_id", "n_shingles", "lone", "ranges", F.inline("prefix"))

    links = written(_links(_hub_pairs(entries, percent), members, percent), "hub-links")
    groups = components(links.select(F.col("one").alias("a"), F.col("two").alias("b")))
    links = links.union(written(_links(_other_pairs(entries, groups, percent), members, percent), "other-links"))
    # what a set is linked with, its followers are linked with too
    linked = links.select(F.explode(F.array("one", "two")).alias("leader")).distinct()
    led = followers.join(linked, "leader", "left_semi").union(followers.where("alike").select("leader", *followers.drop("leader").columns))
    joined = components(links.select("a", "b").union(led.select("doc_id", "leader_doc")))
    named = written(classes.join(joined, F.col("doc_id") == F.col("vertex"), "left").select(
        *own, F.coalesce("component", "doc_id").alias("component")), "components")
    return (sets.select("doc_id", *own).join(named, own, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _followers(members: DataFrame, percent: int) -> DataFrame:
    """Sets that another one, their ``leader``, can stand for, and whether they are ``alike`` enough to be linked with it.

    A shingle that only one set has matches nothing.  So sets of the same size that have the same
    other shingles are equally similar to every further set, and to each other.
    """
    keys = members.select("member", F.explode("shared").alias("key"))
    single = keys.groupBy("key").agg(F.min("member").alias("member"), F.count("*").alias("n")).where("n = 1")
    digests = {f"digest_{salt}": salt for salt in range(2)}

    def digest(key: Column, salt: int) -> Column:
        return F.xxhash64(key, F.lit(salt))

    def all_digests(salt: int) -> Column:
        return F.aggregate("shared", none, lambda found, key: found.bitwiseXOR(digest(key, salt)))

    none = F.lit(0).cast("long")
    single = single.groupBy("member").agg(
        F.count("*").alias("single"), *[F.bit_xor(digest(F.col("key"), salt)).alias(f"single_{name}") for name, salt in digests.items()])
    whole = members.select("member", "doc_id", "n_shingles", F.size("shared").alias("size"),
                           *[all_digests(salt).alias(name) for name, salt in digests.items()])
    common = written(whole.join(single, "member", "left").select(
        "member", "doc_id", "n_shingles", (F.col("size") - F.coalesce("single", none)).alias("common"),
        *[F.col(name).bitwiseXOR(F.coalesce(f"single_{name}", none)).alias(name) for name in digests]), "common-shingles")
    same = ["n_shingles", "common", *digests]
    leaders = written(common.groupBy(same).agg(F.min(F.struct("doc_id", "member")).alias("first"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"), "leaders")
    return common.join(leaders, same).where("member <> first.member").select(
        F.col("first.member").alias("leader"), "member", "doc_id", F.col("first.doc_id").alias("leader_doc"),
        ((100 + percent) * F.col("common") >= 2 * percent * F.col("n_shingles")).alias("alike"))


def _sets(docs: DataFrame, doc_id: str, text: str, shingle: int, percent: int) -> DataFrame:
    """Each document's set: its size and hash, and for those that may be similar to others, the
    shingles others have too and the prefix to join on."""
    chunks = exchange.chunk_count(docs, text)
    shelves = -(-chunks // exchange.CHUNKS_PER_SHELF)
    by_chunk = docs.select(exchange.chunk_of(F.col(doc_id), F.col(text), chunks).alias("chunk"),
                           F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).groupBy("chunk")

    def count(table: pa.Table) -> pa.Table:
        keys, _ = _shingles(words_of(table["text"], SPACED, lower=True), shingle)
        keys, times = np.unique(keys >> _SHORT << _SHORT, return_counts=True)
        return exchange.to_shelves(table["chunk"][0].as_py(), keys, times.astype(np.int64), shelves)

    def sign(left: pa.Table, right: pa.Table) -> pa.Table:
        words = words_of(left["text"], SPACED, lower=True)
        keys, doc = _shingles(words, shingle)
        rarity = _rarity(keys, *exchange.read_answers(right))
        return _signed(left["doc_id"], keys, doc, rarity, percent)

    told = exchange.answers(by_chunk.applyInArrow(count, exchange.PACKED), "add")
    return by_chunk.cogroup(told.groupBy("chunk")).applyInArrow(sign, _SETS)


def _shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, repeats included, and the texts they are of, in order."""
    keys, valid = ngram_keys(words, n)
    counts = words.counts
    for short in range(1, n):
        at = words.first[:-1][counts == short]
        if len(at):
            keys[at] = ngram_keys(words, short)[0][at]
            valid[at] = True
    return keys[valid], words.text_of()[valid]


def _rarity(keys: np.ndarray, told: np.ndarray, total: np.ndarray) -> np.ndarray:
    """How often each key occurs in the corpus: as told, or as counted here if only here."""
    short = keys >> _SHORT << _SHORT
    own, where, times = np.unique(short, return_inverse=True, return_counts=True)
    known = exchange.look_up(own, told, total, 0)
    return np.where(known > 0, known, times)[where]


def _signed(ids: pa.ChunkedArray, keys: np.ndarray, doc: np.ndarray, rarity: np.ndarray, percent: int) -> pa.Table:
    n = len(ids)
    alone = rarity == 1
    lone = np.bincount(doc[alone], minlength=n)
    order = np.flatnonzero(~alone)
    order = order[np.lexsort((keys[order], rarity[order], doc[order]))]
    k, d = keys[order], doc[order]
    new = np.ones(len(k), dtype=bool)
    new[1:] = (k[1:] != k[:-1]) | (d[1:] != d[:-1])
    k, d = k[new], d[new]
    size = lone + np.bincount(d, minlength=n)
    hashes = [_sums(mix(keys[alone] ^ salt), doc[alone], n) + _sums(mix(k ^ salt), d, n)
              for salt in (np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F))]
    first = np.searchsorted(d, np.arange(n + 1))
    reach = size - -(-percent * size // 100) + 1 - lone  # prefix places left for shared shingles
    chosen = np.flatnonzero((reach > 0) & (np.diff(first) > 0))
    # of equal sets, the smallest id speaks for all
    id_order = np.lexsort((ids.combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy()[chosen],
                           hashes[1][chosen], hashes[0][chosen]))
    chosen = chosen[id_order]
    chosen = chosen[np.append(True, (np.diff(hashes[0][chosen]) != 0) | (np.diff(hashes[1][chosen]) != 0))[:len(chosen)]]
    shared, prefix, ranges = [None] * n, [None] * n, [None] * n
    for i in chosen:
        own = k[first[i]:first[i + 1]]
        shared[i] = own.view(np.int64)
        ranges[i] = np.bincount(own >> np.uint64(60), minlength=RANGES)
        prefix[i] = [{"key": key, "place": int(lone[i]) + place}
                     for place, key in enumerate(own[:reach[i]].view(np.int64).tolist())]
    return pa.table({
        "doc_id": ids, "n_shingles": size, "set_a": hashes[0].view(np.int64), "set_b": hashes[1].view(np.int64),
        "lone": lone, "shared": pa.array(shared, pa.list_(pa.int64())), "ranges": pa.array(ranges, pa.list_(pa.int32())),
        "prefix": pa.array(prefix, pa.list_(pa.struct([("key", pa.int64()), ("place", pa.int64())])))})


def _sums(values: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Sums of values by document; documents come in order."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    at = np.searchsorted(doc, np.arange(n + 1))
    return total[at[1:]] - total[at[:-1]]


def _may_match(x: str, y: str, percent: int) -> Column:
    """Length, position and suffix filters for two entries that share a prefix shingle."""
    a, b = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    needed = F.ceil(percent * (a + b) / F.lit(100 + percent) - 1e-6)
    most = F.least(a - F.col(f"{x}.place"), b - F.col(f"{y}.place"))
    apart = F.aggregate(F.zip_with(f"{x}.ranges", f"{y}.ranges", lambda p, q: F.abs(p - q)), F.lit(0), lambda s, v: s + v)
    lone = F.col(f"{x}.lone") + F.col(f"{y}.lone")
    return ((100 * F.least(a, b) >= percent * F.greatest(a, b)) & (most >= needed)
            & (apart + lone <= a + b - 2 * needed))


def _hub_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of each prefix shingle's documents with the one that has the fewest shingles of its own.

    Where many near copies share a shingle, these few pairs join most of them to one component.
    """
    hubs = entries.groupBy("key").agg(
        F.min(F.struct("lone", "doc_id", "member", "n_shingles", "place", "ranges")).alias("hub"),
        F.count("*").alias("n")).where("n > 1").select("key", "hub.*")
    return (entries.alias("x").join(hubs.alias("y"), (F.col("x.key") == F.col("y.key"))
                                    & (F.col("x.member") != F.col("y.member")) & _may_match("x", "y", percent))
            .select(*_pair("x", "y")).distinct())


def _pair(x: str, y: str) -> list[Column]:
    one, two = F.col(f"{x}.member"), F.col(f"{y}.member")
    return [F.least(one, two).alias("one"), F.greatest(one, two).alias("two")]


def _other_pairs(entries: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All further pairs that may match and are not yet in one component.

    Of each shingle's documents, those outside its largest component are paired with all others;
    a shingle whose documents are all in one component needs no pairs.
    """
    placed = entries.join(groups, F.col("member") == F.col("vertex"), "left").select(
        *entries.columns, F.coalesce("component", "member").alias("component"))
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts"))
    largest = largest.where("parts > 1").select("key", F.col("top.component").alias("top"))
    open_ = written(placed.join(largest, "key"), "open-entries")
    return (open_.where("component <> top").alias("x")
            .join(open_.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component"))
                  & ((F.col("y.component") == F.col("y.top")) | (F.col("x.member") < F.col("y.member")))
                  & _may_match("x", "y", percent))
            .select(*_pair("x", "y")).distinct())


def _links(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, compared exactly, and the ids of their documents."""
    compared = pairs
    for side, doc in (("one", "a"), ("two", "b")):
        compared = compared.join(members.select(F.col("member").alias(side), F.col("doc_id").alias(doc), F.col("n_shingles").alias(f"{side}_size"),
                                                F.col("shared").alias(f"{side}_shared")), side)
    both = F.size(F.array_intersect("one_shared", "two_shared"))
    return compared.where((100 + percent) * both >= percent * (F.col("one_size") + F.col("two_size"))).select("one", "two", "a", "b")
