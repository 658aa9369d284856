"""Bursts of one user's events, found exactly whatever order the events arrive in.

Counts in sliding windows report a burst many times and miss one that falls between two
slides. Here windows overlap by the time of a burst and only choose what to look at. Few
users ever act fast enough for one, so few events are read one by one. Windows with
bursts that follow each other are read together, as an incident may go on in the next.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import to_micros
from eventflow.streaming.jobs import DEFAULT_LATENESS, timed_events

RULES = {"add_to_cart": (10, "5 seconds"), "purchase": (50, "10 seconds")}


class Progress(NamedTuple):
    """One user's events of one type, times in microseconds."""

    waiting: list[int] = []  # not yet passed by event time
    recent: list[int] = []  # the last ones read, at most as many as a burst needs
    started: int = 0  # the open incident, if it has events
    ended: int = 0
    events: int = 0
    after: int = 0  # events read since its last one


def read_on(progress: Progress, arrived: list[int], now: int, n: int, within: int) -> tuple[Progress, list[tuple[int, int, int]]]:
    """Read all events up to ``now`` and return the incidents (start, end, events) that have ended.

    ``n`` events at most ``within`` apart are a burst. It continues the open incident if
    it holds one of its events.
    """
    waiting = sorted([*progress.waiting, *arrived])
    _, recent, started, ended, events, after = progress
    recent, found, read = list(recent), [], 0
    for ts in waiting:
        if ts > now:
            break
        read += 1
        after += 1
        recent = [*recent, ts][-n:]
        if len(recent) == n and ts - recent[0] <= within:
            if events and after < n:
                events += after
            else:
                if events:
                    found.append((started, ended, events))
                started, events = recent[0], n
            ended, after = ts, 0
    if events and ended + within < now:  # no later event can share a burst with it
        found.append((started, ended, events))
        events = 0
    return Progress(waiting[read:], [ts for ts in recent if ts + within >= now] if not events else recent, started, ended, events, after), found


def burst_windows(events: DataFrame, rules: dict = RULES) -> DataFrame:
    """Windows in which a user's events of one type have a burst, with all their times there.

    Windows overlap by the longest time of a burst, so each burst lies within one.
    Returns user_id, event_type, window and times (sorted, in microseconds).
    """
    length, slide = window_sizes(rules)
    windows = (events.groupBy("user_id", "event_type", F.window("ts", f"{length} microseconds", f"{slide} microseconds"))
               .agg(F.sort_array(F.collect_list(F.unix_micros("ts"))).alias("times")))

    def has_burst(n: int, within: int) -> Column:
        spans = F.zip_with(F.slice("times", n, F.size("times")), "times", lambda last, first: last - first)
        return (F.size("times") >= n) & F.exists(spans, lambda span: span <= within)

    return windows.filter(reduce(or_, [(F.col("event_type") == event_type) & has_burst(n, to_micros(within))
                                       for event_type, (n, within) in rules.items()]))


def window_sizes(rules: dict) -> tuple[int, int]:
    """Length and slide of the windows in microseconds, whole milliseconds as watermarks are."""
    overlap = max(1, *(-(-to_micros(within) // 1000) for _, within in rules.values())) * 1000
    return 5 * overlap, 4 * overlap


def incidents_in(windows: list, n: int, within: int) -> list[tuple[int, int, int]]:
    """Incidents (start, end, events) in windows (start, times) of one user that follow each other.

    A window has all events since its start, so it replaces those that the one before it had.
    """
    times: list[int] = []
    for start, found in sorted(windows):
        while times and times[-1] >= start:
            times.pop()
        times += found
    return read_on(Progress(), times, times[-1] + within + 1, n, within)[1]


def burst_stream(raw: DataFrame, rules: dict = RULES, lateness=DEFAULT_LATENESS) -> DataFrame:
    """Each burst of a user's events as one incident, emitted once after it has ended.

    ``rules`` gives for each event type how many events within which time are a burst.
    Bursts that share an event are one incident. Returns user_id, event_type,
    started_at, ended_at and events.
    """
    limits = {event_type: (n, to_micros(within)) for event_type, (n, within) in rules.items()}
    _, slide = window_sizes(rules)
    find = F.udf(lambda event_type, windows: incidents_in(windows, *limits[event_type]), "array<struct<started:long,ended:long,events:long>>")
    events = timed_events(raw, lateness, types=tuple(rules), name="bursts")
    windows = burst_windows(events, rules).select("user_id", "event_type", F.window_time("window").alias("closed"),
                                                  F.struct(F.unix_micros("window.start").alias("start"), "times").alias("found"))
    # An incident that goes on after a window has a burst in the next one too.
    runs = (windows.groupBy("user_id", "event_type", F.session_window("closed", f"{slide + 1000} microseconds"))
            .agg(F.collect_list("found").alias("windows")))
    return (runs.select("user_id", "event_type", F.inline(find("event_type", "windows")))
            .select("user_id", "event_type", F.timestamp_micros("started").alias("started_at"),
                    F.timestamp_micros("ended").alias("ended_at"), "events"))
