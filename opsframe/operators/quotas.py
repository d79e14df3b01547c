"""Per-key quotas over an event table: which events a limiter admits.

The fixed window is a window function. The other policies are sequential
folds (a rejected event uses no quota, so each decision depends on the earlier
decisions) and run as pandas folds per key. A key's events are cut into
segments at gaps long enough that every policy's state is back to its start
(``RESET_GAP_S``), and each segment is folded on its own, so one busy key is
spread over many groups instead of one.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.plans.common import distinct_by
from opsframe.plans.sequences import gap_sessions_blocked


def root_requests(spans: DataFrame) -> DataFrame:
    """Root spans with a client id: the requests a per-client quota sees."""
    roots = (spans.where(F.col("parent_span_id").isNull() & F.col("client_id").isNotNull())
                  .select("client_id", "trace_id", "span_id", "start_ts"))
    return distinct_by(roots, ["trace_id", "span_id"])


def fixed_window(events: DataFrame, key: str, ts: str, tie: str,
                 window_s: int = 600, limit: int = 5) -> DataFrame:
    """Admit the first ``limit`` events of each key in each epoch-aligned
    window of ``window_s`` seconds."""
    win = F.floor(F.unix_micros(ts) / F.lit(window_s * 1_000_000))
    w = Window.partitionBy(key, "_w").orderBy(ts, tie)
    return (events.withColumn("_w", win)
                  .withColumn("admitted", F.row_number().over(w) <= limit)
                  .drop("_w"))


class SlidingLog:
    """Admit while fewer than ``limit`` admitted events are younger than
    ``window_s``."""

    def __init__(self, window_s, limit):
        self.window_s, self.limit, self.admitted = window_s, limit, []

    def admit(self, t):
        self.admitted = [a for a in self.admitted if t - a < self.window_s]
        ok = len(self.admitted) < self.limit
        if ok:
            self.admitted.append(t)
        return ok


class SlidingCounter:
    """Admit while previous-window count x (1 - elapsed share) + current
    count stays under ``limit``; counts are of admitted events."""

    def __init__(self, window_s, limit):
        self.window_s, self.limit, self.counts = window_s, limit, {}

    def admit(self, t):
        w = math.floor(t / self.window_s)
        elapsed = (t - w * self.window_s) / self.window_s
        prev, cur = self.counts.get(w - 1, 0), self.counts.get(w, 0)
        ok = prev * (1 - elapsed) + cur < self.limit
        if ok:
            self.counts = {w - 1: prev, w: cur + 1}
        return ok


class TokenBucket:
    """Starts full; refills continuously at ``limit`` per ``window_s``; an
    admitted event takes one token."""

    def __init__(self, window_s, limit):
        self.rate, self.cap, self.tokens, self.last = limit / window_s, float(limit), float(limit), None

    def admit(self, t):
        if self.last is not None:
            self.tokens = min(self.cap, self.tokens + (t - self.last) * self.rate)
        self.last = t
        ok = self.tokens >= 1
        if ok:
            self.tokens -= 1
        return ok


class LeakyBucket:
    """Starts empty; drains whole units at ``limit`` per ``window_s``, losing
    the fractional drain whenever it leaks; admits while below ``limit``."""

    def __init__(self, window_s, limit):
        self.rate, self.cap, self.level, self.last_leak = limit / window_s, limit, 0, None

    def admit(self, t):
        if self.last_leak is None:
            self.last_leak = t
        leaked = math.floor((t - self.last_leak) * self.rate)
        if leaked > 0:
            self.level -= min(leaked, self.level)
            self.last_leak = t
        ok = self.level < self.cap
        if ok:
            self.level += 1
        return ok


POLICIES = {"sliding_log": SlidingLog, "sliding_counter": SlidingCounter,
            "token_bucket": TokenBucket, "leaky_bucket": LeakyBucket}


def fold_policy(policy: str, times, window_s: int = 600, limit: int = 5) -> list[bool]:
    """Decisions of ``policy`` for one key's event times (seconds, in order)."""
    state = POLICIES[policy](window_s, limit)
    return [state.admit(t) for t in times]

# Seconds without events after which every policy's state equals its start
# state, for windows up to ``RESET_GAP_S / 2``: two windows cover the sliding
# counter's previous window, one covers the others.
def reset_gap(window_s: int) -> int:
    return 2 * window_s


def sequential_quota(events: DataFrame, policy: str, key: str, ts: str, tie: str,
                     window_s: int = 600, limit: int = 5) -> DataFrame:
    """Admit or reject each event by a sequential ``policy`` per key.

    Events of a key are ordered by ``ts`` then ``tie``; the key's first event
    starts the state. Segments (cut at gaps that reset every policy) are
    hash-partitioned and sorted, then one pandas pass per partition folds the
    rows in order, starting a fresh state at each segment.
    """
    cls = POLICIES[policy]
    gap_us = reset_gap(window_s) * 1_000_000
    # Segment ids (the segment's start time) are cut in day blocks per key, so
    # a busy client is spread over many tasks before the fold.
    seg = gap_sessions_blocked(events.withColumn("_us", F.unix_micros(ts)), [key], "_us", tie,
                               gap_us, 86_400_000_000, "_seg")
    ordered = (seg.repartition(key, "_seg")
                  .sortWithinPartitions(key, "_seg", "_us", tie))
    cols = events.columns
    schema = ", ".join(f"{n} {t}" for n, t in events.dtypes) + ", admitted boolean"

    def run(batches):
        current, state = None, None
        for pdf in batches:
            keys = list(zip(pdf[key].tolist(), pdf["_seg"].tolist()))
            secs = (pdf["_us"].to_numpy() / 1e6).tolist()
            decisions = []
            for k, t in zip(keys, secs):
                if k != current:
                    current, state = k, cls(window_s, limit)
                decisions.append(state.admit(t))
            out = pdf[cols].copy()
            out["admitted"] = decisions
            yield out

    return ordered.mapInPandas(run, schema)
