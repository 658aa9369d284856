"""Products for each user, learned from what all users put into their carts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.journeys import ADD
from eventflow.session import ensure_checkpoint_dir

HELD_OUT_SHARE = 5  # one in so many users has a product held out
USERS_AT_ONCE = 256
FIRST_ROWS = (1 << 33) - 1  # monotonically_increasing_id counts rows in these bits


def numbered(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct values of ``column`` with dense numbers from 0, which fit the 32 bits that the factorisation allows.

    Values are numbered within their partitions; one count for each partition sets them apart.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    found = rows.select(column).distinct().withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    part, start = F.shiftright("_row", 33), 0
    sizes = found.groupBy(part.alias("part")).count().orderBy("part").collect()
    starts = []
    for size in sizes:
        starts.append((size["part"], start))
        start += size["count"]
    if start >= 1 << 31:
        raise ValueError(f"{start} different values of {column} are more than a factorisation can hold")
    offsets = F.broadcast(rows.sparkSession.createDataFrame(starts, "_part long, _start long"))  # one row for each partition
    return found.join(offsets, part == F.col("_part")).select(
        column, (F.col("_start") + F.col("_row").bitwiseAND(F.lit(FIRST_ROWS))).cast("int").alias(name))


def cart_counts(events: DataFrame) -> DataFrame:
    """How often each user put each product into the cart."""
    return events.filter(F.col("event_type") == ADD).groupBy("user_id", "product_id").agg(F.count("*").alias("adds"))


def recommend_products(carts: DataFrame, k: int = 10, rank: int = 8, iterations: int = 8) -> DataFrame:
    """The ``k`` products that suit each user best among those not in the cart before.

    ``carts`` are cart_counts. An implicit-feedback factorisation gives every user and
    product a short vector, whose product is near 1 where they suit. A product's popularity,
    from 0 to 1, is added, so that it decides where little is known of a user's taste.
    Users are scored in batches against the vectors of the whole catalogue, which every
    task holds (4 * ``rank`` bytes a product). Returns user_id,
    rank, product_id and score; users who carted the whole catalogue have no rows.
    """
    ensure_checkpoint_dir(carts.sparkSession)
    users, products = numbered(carts, "user_id", "user"), numbered(carts, "product_id", "product")
    known = carts.join(users, "user_id").join(products, "product_id").select("user_id", "user", "product", "adds").checkpoint()
    if known.isEmpty():
        return carts.sparkSession.createDataFrame([], "user_id long, rank int, product_id string, score double")
    model = ALS(rank=rank, maxIter=iterations, implicitPrefs=True, alpha=1.0, regParam=1.0, seed=11, userCol="user", itemCol="product",
                ratingCol="adds").fit(known)
    popular = known.groupBy(F.col("product").alias("id")).agg(F.sum("adds").alias("adds"))
    factors = model.itemFactors.join(popular, "id").toPandas().sort_values("id")
    popularity = (factors["adds"] / factors["adds"].max()).to_numpy(np.float32)
    catalogue = carts.sparkSession.sparkContext.broadcast(
        (factors["id"].to_numpy(), np.array(factors["features"].tolist(), np.float32), popularity))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, vectors, popularity = catalogue.value
        for batch in (b.iloc[at:at + USERS_AT_ONCE] for b in batches for at in range(0, len(b), USERS_AT_ONCE)):
            scores = np.array(batch["features"].tolist(), np.float32) @ vectors.T + popularity
            for row, had in enumerate(batch["had"]):
                scores[row, np.searchsorted(numbers, had)] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            chosen = np.take_along_axis(scores, best, axis=1)
            row, place = np.nonzero(np.isfinite(chosen))
            yield pd.DataFrame({"user_id": batch["user_id"].to_numpy()[row], "rank": place + 1, "product": numbers[best[row, place]],
                                "score": chosen[row, place].astype(float)})

    had = known.groupBy("user_id", "user").agg(F.collect_set("product").alias("had"))  # at most the catalogue
    scored = had.join(model.userFactors, F.col("user") == F.col("id")).select("user_id", "had", "features") \
        .mapInPandas(run, "user_id long, rank int, product int, score double")
    return scored.join(products, "product").select("user_id", "rank", "product_id", "score")


def held_out_hits(carts: DataFrame, k: int = 10) -> DataFrame:
    """How often a product held out from a user's cart is among ``k`` offers, for learned offers and for the most carted products.

    One product of every fifth user with several is held out, chosen by hash. Returns
    offers ("learned" or "most carted"), held_out, found and hit_rate. Both lists leave
    out what a user already has.
    """
    ensure_checkpoint_dir(carts.sparkSession)
    chosen = (carts.filter(F.pmod(F.xxhash64("user_id"), F.lit(HELD_OUT_SHARE)) == 0).groupBy("user_id")
              .agg(F.min_by("product_id", F.xxhash64("product_id", "user_id")).alias("product_id"), F.count("*").alias("n"))
              .filter("n > 1").drop("n").checkpoint())
    rest = carts.join(chosen, ["user_id", "product_id"], "left_anti").checkpoint()
    learned = recommend_products(rest, k).join(chosen, ["user_id", "product_id"], "left_semi").select("user_id")
    # The most carted product that a user lacks comes first in the other list.
    popular = rest.groupBy("product_id").agg(F.sum("adds").alias("total")).select(
        "product_id", F.row_number().over(Window.orderBy(F.desc("total"), "product_id")).alias("place"))  # one row a product
    wanted = chosen.join(popular, "product_id").select("user_id", F.col("place").alias("wanted"))
    owned = rest.select("user_id", "product_id").join(popular, "product_id").join(wanted, "user_id").filter("place < wanted") \
        .groupBy("user_id").agg(F.count("*").alias("owned"))
    most_carted = wanted.join(owned, "user_id", "left").filter(F.col("wanted") - F.coalesce("owned", F.lit(0)) <= k)
    n = chosen.count()
    found = [("learned", learned.count()), ("most carted", most_carted.count())]
    return carts.sparkSession.createDataFrame([(name, n, hits, hits / n if n else None) for name, hits in found],
                                              "offers string, held_out long, found long, hit_rate double")


def cart_offer_rules(carted: DataFrame, min_baskets: int) -> DataFrame:
    """For every set of products that baskets hold, the further products that at least ``min_baskets`` of them hold too.

    ``carted`` has tracking_id and product_id, repeats allowed; a basket is what one
    tracking_id added. Returns products (sorted), offer, baskets (those with all of them),
    confidence (their share of the baskets with the set) and lift (confidence over the
    share of all baskets that hold the offer).
    """
    baskets = carted.groupBy("tracking_id").agg(F.collect_set("product_id").alias("items")).select("items")
    ensure_checkpoint_dir(carted.sparkSession)
    baskets = baskets.checkpoint()
    total = max(baskets.count(), 1)
    # Half a basket less keeps the limit exact when it is turned into a share and back.
    support = min((min_baskets - 0.5) / total, 1.0)
    rules = FPGrowth(minSupport=support, minConfidence=0.0).fit(baskets).associationRules
    return (rules.select(F.array_sort("antecedent").alias("products"), F.col("consequent")[0].alias("offer"),
                         F.round(F.col("support") * total).cast("long").alias("baskets"), "confidence", "lift")
            .filter(F.col("baskets") >= min_baskets))
