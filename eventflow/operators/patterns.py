"""Users who act in a given order within time limits, and then leave something undone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import to_micros
from eventflow.operators.sequence import with_range_count, with_running_totals
from eventflow.session import ensure_checkpoint_dir

CART_LEFT = (("ad_click", None), ("add_to_cart", "10 minutes"))
NO_PURCHASE = ("purchase", "1 hour")


def timed_patterns(events: DataFrame, steps=CART_LEFT, missing=NO_PURCHASE) -> DataFrame:
    """Events that end a chain of ``steps`` and are not followed by the ``missing`` type.

    ``steps`` are (event type, longest time since the step before); each event of a
    chain is later than the one before, and others may lie between. ``missing`` is an
    event type and the time in which it must not follow, both ends included. Returns
    event_id, user_id, ts and started_at, the latest first event of a chain that ends here.

    The latest earlier event that ends a shorter chain also has the latest start, so a
    running maximum finds it: one pass for each step, and none compares pairs of events.
    """
    ensure_checkpoint_dir(events.sparkSession)
    of_type = events.select("event_id", "user_id", "ts", "event_type")
    chains = of_type.filter(F.col("event_type") == steps[0][0]).withColumn("started_at", F.col("ts"))
    for number, (event_type, within) in enumerate(steps[1:]):
        if number:
            chains = chains.checkpoint()
        # At equal times the next event comes first, so it meets only strictly earlier ones.
        both = (of_type.filter(F.col("event_type") == event_type).withColumn("earlier", F.lit(0))
                .unionByName(chains.withColumn("earlier", F.lit(1)), allowMissingColumns=True))
        chain = F.when(F.col("earlier") == 1, F.struct("ts", "started_at"))
        linked = with_running_totals(both, ["user_id"], ["ts", "earlier", "event_id"], sums={}, maxes={"chain": chain})
        near = F.unix_micros("chain.ts") >= F.unix_micros("ts") - to_micros(within)
        chains = linked.filter((F.col("earlier") == 0) & near).select("event_id", "user_id", "ts", "event_type",
                                                                     F.col("chain.started_at").alias("started_at"))
    event_type, within = missing
    marked = chains.withColumn("ends", F.lit(True)).unionByName(
        of_type.filter(F.col("event_type") == event_type).withColumn("ends", F.lit(False)), allowMissingColumns=True)
    followed = with_range_count(marked.checkpoint(), ["user_id"], F.col("ends"), ~F.col("ends"), 0, to_micros(within), name="followed")
    return followed.filter("followed = 0").select("event_id", "user_id", "ts", "started_at")
