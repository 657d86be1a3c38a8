"""Learned tastes: factors of users and items, and the best items that a user doesn't have yet.

Purchases are factorised with Spark's alternating least squares on implicit feedback.  A
user's row holds factors and the items already bought; items are scored against it in
slices of bounded size, so neither all items nor all pairs are ever held at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.runtime import Scratch

SLICE_ITEMS = 100_000
"""So many items are sent to the tasks at once, a few MB of factors."""


def numbered(values: DataFrame, column: str, number: str, scratch: Scratch) -> DataFrame:
    """The distinct non-null values of a column with numbers from 0 to their count less one.

    Each written part numbers its own rows; only the parts' sizes meet in one place.
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    parts = scratch.materialize(distinct.withColumn("part", F.spark_partition_id()), f"distinct-{column}")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    own = F.row_number().over(Window.partitionBy("part").orderBy(column)) - 1
    made = parts.withColumn("own", own).join(begins, "part").select(column, (F.col("begin") + F.col("own")).cast("int").alias(number))
    return scratch.materialize(made, f"numbered-{column}")


def learn_tastes(purchases: DataFrame, rank: int = 8, iterations: int = 10, weight: float = 1.0, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Factors ``id, features`` of users and of items from rows of ``user``, ``item`` (numbers) and ``times``.

    Repeated purchases count by their logarithm, so a heavy account doesn't outweigh all others.
    """
    model = ALS(
        rank=rank, maxIter=iterations, regParam=0.1, alpha=weight, implicitPrefs=True, userCol="user", itemCol="item", ratingCol="liked", seed=seed
    ).fit(purchases.select("user", "item", F.log2(F.col("times") + 1).cast("float").alias("liked")))
    return model.userFactors, model.itemFactors


def with_popularity(users: DataFrame, items: DataFrame, purchases: DataFrame, taste: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """Append each item's popularity to the factors, so that a score adds it to the taste.

    Popularity is the logarithm of an item's number of buyers.  ``taste`` is what a full match
    of factors is worth on that scale: 2.0 stands for about seven times as many buyers.
    """
    buyers = purchases.groupBy(F.col("item").alias("id")).agg(F.log(F.count(F.lit(1)).cast("double")).cast("float").alias("popular"))
    scaled = F.transform("features", lambda x: (x * taste).cast("float"))
    return (
        users.withColumn("features", F.concat(scaled, F.array(F.lit(1.0).cast("float")))),
        items.join(buyers, "id").select("id", F.concat("features", F.array("popular")).alias("features")),
    )


def best_new_items(users: DataFrame, items: DataFrame, n: int, slice_items: int = SLICE_ITEMS) -> DataFrame:
    """The ``n`` items with the highest scores that each user lacks: ``user_id, rank, item, score``.

    ``users`` has ``user_id``, ``features`` and ``owned`` (item numbers), ``items`` has ``id`` and
    ``features``, with ids from 0 on.  A score is the product of both factors; ties go by number.
    """
    last = items.agg(F.max("id")).first()[0]
    parts = None
    for begin in range(0, (last if last is not None else 0) + 1, slice_items):
        some = items.where(F.col("id").between(begin, begin + slice_items - 1)).orderBy("id").toPandas()
        part = users.select("user_id", "features", "owned").mapInPandas(_scorer(some, n), "user_id string, item int, score double")
        parts = part if parts is None else parts.unionByName(part)
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "item")
    return parts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("user_id", "rank", "item", "score")


def _scorer(items: pd.DataFrame, n: int):
    ids = items["id"].to_numpy(np.int64)
    factors = np.array(items["features"].tolist(), np.float64).reshape(len(ids), -1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                users = batch.iloc[at:at + 64]
                scores = np.array(users["features"].tolist(), np.float64) @ factors.T
                for row, owned in zip(scores, users["owned"], strict=True):
                    row[np.isin(ids, owned)] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
                found = np.take_along_axis(scores, best, axis=1)
                out = pd.DataFrame({"user_id": np.repeat(users["user_id"].to_numpy(), best.shape[1]), "item": ids[best].ravel(), "score": found.ravel()})
                yield out[np.isfinite(out["score"])]

    return score
