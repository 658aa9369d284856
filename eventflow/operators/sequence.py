"""Per-key sequence operations that stay balanced when one key is hot.

A plain ``Window.partitionBy(user_id)`` sends every row of a key to one task; with
a user holding a large share of all events that task becomes the job. These
helpers split each key's rows into epoch-aligned time buckets, do the in-order
work inside ``(key, bucket)`` partitions, and repair the bucket edges from a small
per-bucket summary (one row per key and bucket), so results stay exact while no
task holds more than one key's bucket. The summary grows with the rows, so it is
joined by sorting and never sent whole to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import MICROS

# Bucket length of the summary-repaired helpers: short enough that one very active
# key's bucket stays small, long enough that the per-bucket summary stays far
# smaller than the events.
DEFAULT_BUCKET = 10 * MICROS["minute"]
# Shadow-row helpers use buckets of at least this many window lengths (shadow
# copies are then at most 1/8 of the rows) and never shorter than a minute.
SHADOW_FACTOR = 8


def _bucket(ts: str, bucket_us: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_us))


def with_neighbor(df: DataFrame, keys, order, carry, ts: str = "ts", direction: str = "next",
                  prefix: str | None = None, bucket_us: int = DEFAULT_BUCKET) -> DataFrame:
    """Add the ``carry`` columns of the next (or previous) row of the same key.

    Rows are ordered by ``order`` (a list of column names whose last entries make
    the order total). The first ``order`` column must be the timestamp ``ts``.
    New columns are ``<prefix><name>``; NULL when there is no such row.
    """
    prefix = prefix if prefix is not None else f"{direction}_"
    keys, order, carry = list(keys), list(order), list(carry)
    forward = direction == "next"
    row = F.struct(*[F.col(c).alias(c) for c in carry])
    order_key = F.struct(*[F.col(c) for c in order])
    staged = df.withColumn("_bk", _bucket(ts, bucket_us))
    in_bucket = Window.partitionBy(*keys, "_bk").orderBy(*order)
    staged = staged.withColumn("_nb", (F.lead if forward else F.lag)(row).over(in_bucket))
    # One row per key and bucket: its first (or last) row, then shifted to the
    # neighbouring non-empty bucket of the same key.
    edge = (staged.groupBy(*keys, "_bk")
            .agg((F.min_by if forward else F.max_by)(row, order_key).alias("_edge")))
    across = Window.partitionBy(*keys).orderBy("_bk")
    edge = edge.select(*keys, "_bk", (F.lead if forward else F.lag)("_edge").over(across).alias("_adj"))
    joined = staged.join(edge.hint("merge"), on=[*keys, "_bk"], how="left")
    neighbour = F.coalesce(F.col("_nb"), F.col("_adj"))
    return joined.select(*df.columns, *[neighbour[c].alias(prefix + c) for c in carry])


def with_running_totals(df: DataFrame, keys, order, sums: dict, maxes: dict, ts: str = "ts",
                        bucket_us: int = DEFAULT_BUCKET) -> DataFrame:
    """Add totals over all strictly earlier rows of the same key.

    ``sums`` maps an output name to a numeric column expression summed over the
    earlier rows (0 when none); ``maxes`` maps an output name to an expression whose
    greatest value over earlier rows is taken (NULL when none or all NULL).
    """
    keys, order = list(keys), list(order)
    staged = df.withColumn("_bk", _bucket(ts, bucket_us))
    for name, expr in {**sums, **maxes}.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    before = Window.partitionBy(*keys, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    for name in sums:
        staged = staged.withColumn(f"_in_{name}", F.sum(f"_v_{name}").over(before))
    for name in maxes:
        staged = staged.withColumn(f"_in_{name}", F.max(f"_v_{name}").over(before))
    per_bucket = staged.groupBy(*keys, "_bk").agg(
        *[F.sum(f"_v_{n}").alias(f"_b_{n}") for n in sums],
        *[F.max(f"_v_{n}").alias(f"_b_{n}") for n in maxes])
    earlier = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *keys, "_bk",
        *[F.sum(f"_b_{n}").over(earlier).alias(f"_p_{n}") for n in sums],
        *[F.max(f"_b_{n}").over(earlier).alias(f"_p_{n}") for n in maxes])
    joined = staged.join(per_bucket.hint("merge"), on=[*keys, "_bk"], how="left")
    return joined.select(
        *df.columns,
        *[(F.coalesce(F.col(f"_in_{n}"), F.lit(0)) + F.coalesce(F.col(f"_p_{n}"), F.lit(0))).alias(n)
          for n in sums],
        *[F.greatest(F.col(f"_in_{n}"), F.col(f"_p_{n}")).alias(n) for n in maxes])


def with_range_count(df: DataFrame, keys, anchor: Column, match: Column, before_us: int, after_us: int,
                     ts: str = "ts", name: str = "count", bucket_us: int = DEFAULT_BUCKET) -> DataFrame:
    """Anchor rows with the number of ``match`` rows of the same key in [ts - before, ts + after].

    Both bounds are inclusive. A match counts for anchors from ``after`` before it to
    ``before`` after it: it adds one where that span begins and takes one off just
    past its end, so a running sum is the count. The work grows with the rows, not
    with the rows in a window, and buckets stay short for windows of any length. Rows
    with a NULL key or ts are dropped (no key, no window). The input is read twice.
    """
    keys = list(keys)
    micros = F.unix_micros(F.col(ts))

    def step(at: Column, change: int) -> Column:
        return F.struct(at.alias("_at"), F.lit(change).alias("_change"))

    steps = F.array_compact(F.array(F.when(anchor, step(micros, 0)), F.when(match, step(micros - F.lit(after_us), 1)),
                                    F.when(match, step(micros + F.lit(before_us + 1), -1))))
    spread = df.dropna(subset=[*keys, ts]).select("*", F.inline(steps))
    own = F.col("_change") == 0
    spread = spread.select(*keys, *[F.when(own, F.col(c)).alias(c) for c in df.columns if c not in keys], "_at", "_change",
                           F.floor(F.col("_at") / F.lit(bucket_us)).alias("_bk"))
    so_far = Window.partitionBy(*keys, "_bk").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    before = (spread.groupBy(*keys, "_bk").agg(F.sum("_change").alias("_total"))
              .select(*keys, "_bk", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")))
    return (spread.withColumn("_within", F.sum("_change").over(so_far)).filter(own).join(before.hint("merge"), [*keys, "_bk"])
            .select(*df.columns, (F.col("_before") + F.col("_within")).alias(name)))


def with_trailing_count(df: DataFrame, keys, within_us: int, ts: str = "ts", name: str = "count",
                        bucket_us: int = DEFAULT_BUCKET) -> DataFrame:
    """Add, per row, the number of rows of the same key with ts in [ts - within, ts], itself included."""
    return with_range_count(df, keys, F.lit(True), F.lit(True), within_us, 0, ts, name, bucket_us)


def with_next_within(df: DataFrame, keys, order, carry, within_us: int, ts: str = "ts",
                     prefix: str = "next_", bucket_us: int | None = None) -> DataFrame:
    """Add the next row's ``carry`` columns when that row lies within ``within`` of this one.

    When the next row of the key (by ``order``, whose first column is ``ts``) is more
    than ``within`` later, or absent, the new columns are NULL. Rows are bucketed
    by time with buckets at least ``within`` long, and rows in the first ``within``
    of a bucket are also copied, as shadows, to the end of the previous bucket. A
    single window over ``(key, bucket)`` then sees every follower that matters:
    one pass, no join, and no task holds more than one key's bucket.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    # A bucket must be at least one window long for the shadows to be complete.
    width = max(bucket_us or max(SHADOW_FACTOR * within_us, MICROS["minute"]), within_us, 1)
    micros = F.unix_micros(F.col(ts))
    base = df.withColumn("_bk", F.floor(micros / F.lit(width)))
    near_start = micros < F.col("_bk") * F.lit(width) + F.lit(within_us)
    shift = F.explode(F.when(near_start, F.array(F.lit(0), F.lit(-1))).otherwise(F.array(F.lit(0))))
    both = (base.select("*", shift.alias("_shift"))
            .withColumn("_bk", F.col("_bk") + F.col("_shift"))
            .withColumn("_real", F.col("_shift") == 0))
    row = F.struct(*[F.col(c).alias(c) for c in carry], F.col(ts).alias("_nts"))
    following = F.lead(row).over(Window.partitionBy(*keys, "_bk").orderBy(*order))
    staged = both.withColumn("_nx", following).filter(F.col("_real"))
    near = F.unix_micros(F.col("_nx._nts")) <= micros + F.lit(within_us)
    return staged.select(*df.columns, *[F.when(near, F.col(f"_nx.{c}")).alias(prefix + c) for c in carry])


def with_range_matches(df: DataFrame, keys, anchor: Column, match: Column, before_us: int, after_us: int,
                       carry, ts: str = "ts", bucket_us: int | None = None) -> DataFrame:
    """Anchor rows with the ``match`` rows of the same key whose ts lies in
    [anchor ts - before, anchor ts + after] (bounds inclusive).

    Adds ``_matched``, an array with the ``carry`` columns of each match. To count
    matches, use :func:`with_range_count`. One pass and no join: rows are bucketed
    by time (buckets at least as long as either bound); a match near a bucket edge
    is also copied into the neighbouring bucket, so a range frame inside each
    ``(key, bucket)`` partition sees every match. The list is bounded by the
    matches themselves. Only anchor rows are returned.
    """
    keys, carry = list(keys), list(carry)
    # A bucket must be at least as long as either bound for the shadows to be complete.
    width = max(bucket_us or max(SHADOW_FACTOR * max(before_us, after_us), MICROS["minute"]),
                before_us, after_us, 1)
    micros = F.unix_micros(F.col(ts))
    rows = (df.filter(anchor | match).withColumn("_is_anchor", anchor).withColumn("_is_match", match)
            .withColumn("_bk", F.floor(micros / F.lit(width))))
    near_end = F.col("_is_match") & (micros >= (F.col("_bk") + 1) * F.lit(width) - F.lit(before_us))
    near_start = F.col("_is_match") & (micros < F.col("_bk") * F.lit(width) + F.lit(after_us))
    shifts = F.filter(F.array(F.lit(0), F.when(near_end, F.lit(1)), F.when(near_start, F.lit(-1))),
                      lambda x: x.isNotNull())
    spread = (rows.select("*", F.explode(shifts).alias("_shift"))
              .withColumn("_bk", F.col("_bk") + F.col("_shift")))
    frame = (Window.partitionBy(*keys, "_bk").orderBy(F.unix_micros(F.col(ts)))
             .rangeBetween(-before_us, after_us))
    picked = F.when(F.col("_is_match"), F.struct(*[F.col(c).alias(c) for c in carry]))
    out = spread.withColumn("_matched", F.collect_list(picked).over(frame))
    return out.filter(F.col("_is_anchor") & (F.col("_shift") == 0)).select(*df.columns, "_matched")
