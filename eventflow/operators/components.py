"""Connected components of a graph that may hold very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node, as (node, component).

    ``links`` has columns a and b (longs, a != b). Two steps alternate until nothing
    changes: every node passes its smallest neighbour to its larger neighbours, then
    to its smaller ones. Groups end as stars around their smallest node. Each round
    only takes minima by node and joins them back, so no group is collected, and it
    is checkpointed, which keeps the plan short. No links give an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = _directed(links.select("a", "b")).checkpoint()
    state = _fingerprint(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hang(both, F.col("b") > F.col("a"))
        stars = _directed(_hang_smaller(larger)).checkpoint()
        before, state = state, _fingerprint(stars)
        if state == before:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _directed(links: DataFrame) -> DataFrame:
    """Distinct links, each from its larger node a to its smaller node b."""
    return links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hang(links: DataFrame, chosen) -> DataFrame:
    """Link the larger neighbours b of every node a to the smallest of a and its neighbours."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return links.filter(chosen).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link every node a and its smaller neighbours b to the smallest of them."""
    down = _directed(links)
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    return (down.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(smallest.select("a", F.col("m").alias("b"))))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(20,0)"))).first())
