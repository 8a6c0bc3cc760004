"""What to show to whom: items a user is likely to want, items that are bought together, and users who
are likely to buy.

All learn from the behaviour log (``user_behavior``), where an action is a row whose ``behavior`` is exactly
``pv``, ``cart``, ``fav`` or ``buy``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day_from_seconds
from eventlens.operators.numbering import numbered
from eventlens.operators.topn import top_n
from eventlens.plans.behavior import FUNNEL
from eventlens.session import stored
from eventlens.sources.tables import read_table

#: Items scored in one round; their factors go to every task.
ROUND = 1 << 16
#: Scores held by a task at a time, and the items that they are for.
SCORES = 1 << 22
PART = 1 << 10
#: The most items of a basket that are paired in one go.
BASKET_PART = 500
BEST = "user_id long, factors array<float>, own array<long>, items array<long>, scores array<double>, open boolean"


def recommend_items(behaviors: DataFrame, n: int = 10, rank: int = 16, rounds: int = 8, round_items: int = ROUND) -> DataFrame:
    """For every user with an action, the ``n`` items without one that they are most likely to want:
    ``user_id, rnk, item_id, score``.

    Preferences are learned from all actions by alternating least squares on implicit feedback (Hu, Koren and
    Volinsky, ICDM 2008), which gives users and items ``rank`` factors each; a score is their product.  A
    product is at most that of the two lengths, so items are scored in order of length, ``round_items`` at a time,
    and a user is done when no item left can beat the ``n`` found.  The result is that of scoring every pair.
    """
    pairs = (behaviors.where(F.col("behavior").isin(*FUNNEL)).groupBy("user_id", "item_id")
             .agg(F.log1p(F.count("*")).cast("float").alias("weight")))
    pairs = stored(pairs, "actions")
    users = numbered(pairs.select("user_id").distinct(), [F.col("user_id")], "user")
    items = numbered(pairs.select("item_id").distinct(), [F.col("item_id")], "item")
    if items.isEmpty():
        return behaviors.sparkSession.createDataFrame([], "user_id long, rnk long, item_id long, score double")
    known = pairs.join(users, "user_id").join(items, "item_id").select(
        F.col("user").cast("int").alias("user"), F.col("item").cast("int").alias("item"), "weight")
    blocks = max(10, int(behaviors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    model = ALS(rank=rank, maxIter=rounds, implicitPrefs=True, alpha=10.0, regParam=0.05, seed=1, numUserBlocks=blocks,
                numItemBlocks=blocks, userCol="user", itemCol="item", ratingCol="weight").fit(known)
    length = F.sqrt(F.aggregate("factors", F.lit(0.0), lambda s, x: s + x * x))
    ranked = (model.itemFactors.select(F.col("id").cast("long").alias("item"), F.col("features").alias("factors"))
              .join(items, "item").select("item_id", "factors", length.alias("length")))
    ranked = stored(numbered(ranked, [F.desc("length"), F.asc("item_id")], "place"), "items")
    own = pairs.join(ranked.select("item_id", "place"), "item_id").groupBy("user_id").agg(F.collect_list("place").alias("own"))
    waiting = (model.userFactors.select(F.col("id").cast("long").alias("user"), F.col("features").alias("factors"))
               .join(users, "user").join(own, "user_id")
               .select("user_id", "factors", "own", F.array().cast("array<long>").alias("items"),
                       F.array().cast("array<double>").alias("scores"), F.lit(True).alias("open")))
    done, first, count = [], 0, ranked.count()
    while first < count:
        here = ranked.where(F.col("place").between(first, first + round_items)).orderBy("place").toPandas()
        limit = float(here["length"].iloc[-1]) if len(here) > round_items else None
        here = here.iloc[:round_items]
        score = _scorer(first, here["item_id"].to_numpy(), np.stack(here["factors"]).astype(np.float32), limit, n)
        scored = stored(waiting.mapInArrow(score, BEST), "scored")
        done.append(scored.where("not open"))
        waiting, first = scored.where("open"), first + round_items
        if waiting.isEmpty():
            break
    found = done[0]
    for part in done[1:]:
        found = found.unionByName(part)
    return found.select("user_id", F.posexplode(F.arrays_zip("items", "scores")).alias("at", "best")).select(
        "user_id", (F.col("at") + 1).cast("long").alias("rnk"), F.col("best.items").alias("item_id"), F.col("best.scores").alias("score"))


def _scorer(first: int, item_ids: np.ndarray, factors: np.ndarray, limit: float | None, n: int):
    """A function that adds the items of a round to each user's best ones; ``limit`` is the length of the
    first item after them, if there is one.  Items are taken ``PART`` at a time, and a user is left out
    as soon as none of the others can beat the ``n`` found."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.linalg.norm(factors, axis=1)
        for batch in batches:
            for a in range(0, len(batch), SCORES // PART):
                part = batch.slice(a, SCORES // PART)
                users = part["factors"].flatten().to_numpy().reshape(len(part), -1)
                reach = np.linalg.norm(users, axis=1)
                owner = np.repeat(np.arange(len(part)), part["own"].value_lengths().to_numpy())
                own = part["own"].flatten().to_numpy() - first
                by_place = np.argsort(own)
                owner, own = owner[by_place], own[by_place]
                ids, best = np.zeros((len(part), n), np.int64), np.full((len(part), n), -np.inf)
                found = np.arange(n) < part["items"].value_lengths().to_numpy()[:, None]
                ids[found], best[found] = part["items"].flatten().to_numpy(), part["scores"].flatten().to_numpy()
                live = np.arange(len(part))
                for c in range(0, len(item_ids), PART):
                    scores = users[live] @ factors[c:c + PART].T
                    at = np.full(len(part), -1)
                    at[live] = np.arange(len(live))
                    touched = slice(*np.searchsorted(own, [c, c + scores.shape[1]]))
                    row, column = at[owner[touched]], own[touched] - c
                    scores[row[row >= 0], column[row >= 0]] = -np.inf
                    near = np.argpartition(-scores, n - 1, axis=1)[:, :n] if scores.shape[1] > n else np.tile(np.arange(scores.shape[1]), (len(live), 1))
                    values = np.hstack([best[live], np.take_along_axis(scores, near, 1)])
                    known = np.hstack([ids[live], item_ids[c + near]])
                    order = np.lexsort((known, -values))[:, :n]
                    best[live], ids[live] = np.take_along_axis(values, order, 1), np.take_along_axis(known, order, 1)
                    longest = lengths[c + PART] if c + PART < len(item_ids) else limit
                    live = live[:0] if longest is None else live[best[live, -1] < reach[live] * longest]
                    if not len(live):
                        break
                found = best > -np.inf
                ends = np.concatenate([[0], np.cumsum(found.sum(1))]).astype(np.int32)
                still = np.isin(np.arange(len(part)), live)
                yield pa.record_batch({**{c: part[c] for c in ("user_id", "factors", "own")}, "items": pa.ListArray.from_arrays(ends, ids[found]),
                                       "scores": pa.ListArray.from_arrays(ends, best[found]), "open": pa.array(still)})
    return score


def bought_together(behaviors: DataFrame, n: int = 10, part_size: int = BASKET_PART) -> DataFrame:
    """For each item, the ``n`` others that most often lie in one basket with it, ties to the smaller id:
    ``item_id, rnk, other_item_id, basket_count, share``.

    A basket holds the different items that a user bought on a UTC day.  ``share`` is the part of the item's
    baskets that hold the other one too.  Baskets are cut into parts of about ``part_size`` items, and each part is paired with
    itself and with those after it, so the pairs of a very large basket are made by many tasks.
    """
    bought = behaviors.where(F.col("behavior") == "buy").select("user_id", utc_day_from_seconds("ts").alias("day"), "item_id").distinct()
    bought = stored(bought, "baskets")
    basket = ["user_id", "day"]
    sizes = bought.groupBy(*basket).agg(F.ceil(F.count("*") / part_size).alias("parts"))
    parts = (bought.join(sizes, basket).groupBy(*basket, "parts", F.pmod(F.xxhash64("item_id"), "parts").alias("part"))
             .agg(F.collect_list("item_id").alias("items")))
    alone = parts.select(F.col("items").alias("a"), F.col("items").alias("b"), F.lit(True).alias("same"))
    large = parts.where("parts > 1")
    earlier = F.explode(F.sequence(F.lit(0).cast("long"), F.col("part") - 1))
    after = large.where("part > 0").select(*basket, earlier.alias("part"), F.col("items").alias("b"))
    across = large.select(*basket, "part", F.col("items").alias("a")).join(after, [*basket, "part"]).select("a", "b", F.lit(False).alias("same"))
    pairs = (alone.unionByName(across.repartition(F.xxhash64("a", "b"))).select(F.explode("a").alias("x"), "b", "same").select("x", F.explode("b").alias("y"), "same")
             .where("x < y or (not same and x <> y)").groupBy(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
             .agg(F.count("*").alias("basket_count")))
    both = pairs.select(F.explode(F.array(F.struct(F.col("x").alias("item_id"), F.col("y").alias("other_item_id")),
                                          F.struct(F.col("y").alias("item_id"), F.col("x").alias("other_item_id")))).alias("p"), "basket_count")
    best = top_n(both.select("p.*", "basket_count"), ["item_id"], [F.desc("basket_count"), F.asc("other_item_id")], n)
    baskets = bought.groupBy("item_id").agg(F.count("*").alias("_baskets"))
    return best.join(baskets, "item_id").select("item_id", "rnk", "other_item_id", "basket_count",
                                                (F.col("basket_count") / F.col("_baskets")).alias("share"))


def likely_buyers(behaviors: DataFrame) -> DataFrame:
    """How likely each user is to buy on the day after the newest one: ``user_id, buy_probability``.

    A logistic regression learns from what users did before the newest UTC day whether they bought on it, and is
    then asked with what they did up to and on that day.  Where there is only one day, or all or none
    of the known users bought on the newest one, everybody gets the share of users who did.
    """
    bought = F.count_if(F.col("behavior") == "buy")
    daily = stored(behaviors.groupBy("user_id", F.floor(F.col("ts") / 86400).alias("day"))
                   .agg(F.count("*").alias("rows"), bought.alias("buys"), F.count_distinct("item_id").alias("items")), "daily")
    first, last = daily.agg(F.min("day"), F.max("day")).first()

    def habits(before: int) -> DataFrame:
        """What each user did before a day, per day there was."""
        days = max(1, before - first)
        per_day = lambda column: F.log1p(F.sum(column) / days)
        known = daily.where(F.col("day") < before).groupBy("user_id").agg(
            per_day("rows").alias("rows"), per_day("buys").alias("buys"), per_day("items").alias("items"),
            (F.count("*") / days).alias("active"), F.max((F.col("day") == before - 1).cast("double")).alias("recent"))
        return VectorAssembler(inputCols=["rows", "buys", "items", "active", "recent"], outputCol="features").transform(known)

    if last is None:
        return daily.select("user_id", F.lit(0.0).alias("buy_probability"))
    buyers = daily.where((F.col("day") == last) & (F.col("buys") > 0)).select("user_id", F.lit(1.0).alias("label"))
    lessons = habits(last).join(buyers, "user_id", "left").fillna(0.0, ["label"])
    total, positive = lessons.agg(F.count("*"), F.sum("label")).first()
    if not total or positive in (0, total):
        users = daily.select("user_id").distinct()
        return users.withColumn("buy_probability", F.lit(buyers.count() / users.count()))
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(lessons)
    return model.transform(habits(last + 1)).select("user_id", vector_to_array("probability")[1].alias("buy_probability"))


def recommend_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend_items(read_table(spark, base_dir, "user_behavior"))


def bought_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bought_together(read_table(spark, base_dir, "user_behavior"))


def likely_buyers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return likely_buyers(read_table(spark, base_dir, "user_behavior"))
