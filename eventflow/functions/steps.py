"""Funnel-step expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow.schemas import FUNNEL_STEPS


def step_number(event_type: Column) -> Column:
    """1 for ad_impression ... 6 for purchase, NULL for anything else."""
    expr = None
    for i, name in enumerate(FUNNEL_STEPS, start=1):
        expr = F.when(event_type == name, F.lit(i)) if expr is None else expr.when(event_type == name, F.lit(i))
    return expr


def first_by_time(value: Column, present: Column | None = None) -> Column:
    """``value`` of the earliest row by (ts, event_id), among rows where ``present`` holds.

    ``min_by`` skips rows whose ordering key is NULL, so the condition is folded into
    the key; the aggregate stays mergeable map-side.
    """
    key = F.struct(F.col("ts"), F.col("event_id"))
    if present is not None:
        key = F.when(present, key)
    return F.min_by(value, key)


def reached_flags(prefix: str = "has_") -> list[Column]:
    """Per-unit aggregates: whether the unit has an event of each step."""
    return [F.bool_or(F.col("event_type") == name).alias(f"{prefix}{i}")
            for i, name in enumerate(FUNNEL_STEPS, start=1)]


def reached(i: int, prefix: str = "has_") -> Column:
    """A unit reaches step i when it has events of every step 1..i, in any order."""
    cond = F.col(f"{prefix}1")
    for k in range(2, i + 1):
        cond = cond & F.col(f"{prefix}{k}")
    return F.coalesce(cond, F.lit(False))


def six_step_rows(counts: dict[int, Column]) -> Column:
    """An array of (step, event_type, n) structs, one per funnel step."""
    return F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("event_type"), counts[i].alias("n"))
                     for i, name in enumerate(FUNNEL_STEPS, start=1)])
