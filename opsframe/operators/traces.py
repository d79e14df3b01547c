"""Trace spans: request signals, SLOs, burn rates, concurrency and trees.

A request is a server span that finished. Trees are walked by pointer doubling:
each pass joins spans to their ancestors and takes over the ancestors' own, so a
trace of any size or depth is handled in few joins, without gathering it in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.plans.common import distinct_by, hour_start, materialize, utc_day
from opsframe.plans.quantiles import interpolated_quantiles
from opsframe.plans.sequences import gap_sessions_blocked

SPAN_KEY = ["trace_id", "span_id"]


def distinct_spans(spans: DataFrame) -> DataFrame:
    return distinct_by(spans, SPAN_KEY)


def requests(spans: DataFrame) -> DataFrame:
    """Finished server spans, each once, with ``latency_ms`` and ``failed``.

    Copies of a span are identical, so the filter comes first and reaches the scan."""
    failed = (F.col("status") == "ERROR") | F.coalesce(F.col("http_status") >= 500, F.lit(False))
    finished = spans.where((F.col("kind") == "server") & F.col("end_ts").isNotNull())
    return (distinct_spans(finished)
                 .withColumn("latency_ms", (F.unix_micros("end_ts") - F.unix_micros("start_ts"))
                             / F.lit(1000.0))
                 .withColumn("failed", failed))


def golden_signals(spans: DataFrame) -> DataFrame:
    """Traffic, errors and latency percentiles per service and hour."""
    req = requests(spans).withColumn("window_start", hour_start(F.col("start_ts")))
    keys = ["service", "window_start"]
    agg = req.groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"),
                                 F.count_if("failed").alias("errors"))
    q = interpolated_quantiles(req, keys, "latency_ms", {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return (agg.join(q, keys)
               .select(*keys, "requests", "errors",
                       (F.col("errors") / F.col("requests")).alias("error_rate"),
                       "p50", "p95", "p99"))


def slo_budget(spans: DataFrame, slo: float = 0.99, rolling_days: int = 7) -> DataFrame:
    """Daily availability SLI, budget spent, and a rolling SLI over the day
    and the ``rolling_days - 1`` days before it."""
    req = requests(spans).withColumn("day", utc_day(F.col("start_ts")))
    daily = req.groupBy("service", "day").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(~F.col("failed")).alias("good"))
    w = (Window.partitionBy("service").orderBy(F.unix_date("day"))
         .rangeBetween(-(rolling_days - 1), 0))
    sli = F.col("good") / F.col("total")
    return daily.select(
        "service", "day", "total", "good", sli.alias("sli"),
        ((1 - sli) / F.lit(1 - slo)).alias("budget_spent"),
        (F.sum("good").over(w) / F.sum("total").over(w)).alias("rolling_sli"))


# Multi-window burn-rate rules: name, long window, short window (minutes)
# and the burn both must exceed.
BURN_RULES = (("page_fast", 60, 5, 14.4),
              ("page_slow", 360, 30, 6.0),
              ("ticket", 4320, 360, 1.0))


def burn_grid(spans: DataFrame, step_min: int = 5, minutes: Sequence[int] = (5, 30, 60, 360, 4320)) -> DataFrame:
    """Requests ``n_<m>`` and failures ``bad_<m>`` of the last ``m`` minutes, per
    service and evaluation step ``_step``.

    Steps are every ``step_min`` minutes on the clock from the first to the last
    request start of all services. A request starting in ``(t - step, t]`` lands
    in the step ending at ``t``, so a window of ``k`` steps is a range frame over
    one row per service and step.
    """
    step_us = step_min * 60 * 1_000_000
    us = F.unix_micros("start_ts")
    req = requests(spans).withColumn("_step", F.ceil(us / F.lit(step_us)).cast("long"))
    per_step = materialize(req.groupBy("service", "_step").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("bad"), F.max(us).alias("_last_us")), "burn-steps")
    bounds = per_step.agg(F.min("_step").alias("_lo"), F.floor(F.max("_last_us") / F.lit(step_us)).cast("long").alias("_hi"))
    services = per_step.select("service").distinct()
    # The bounds are one row.
    grid = services.join(F.broadcast(bounds)).where("_hi >= _lo").select("service", F.explode(F.sequence("_lo", "_hi")).alias("_step"))
    filled = grid.join(per_step, ["service", "_step"], "left").fillna(0, ["n", "bad"])

    def recent(column: str, m: int) -> Column:
        w = Window.partitionBy("service").orderBy("_step").rangeBetween(-(m // step_min - 1), 0)
        return F.sum(column).over(w).alias(f"{column}_{m}")

    return filled.select("service", "_step", *[recent(c, m) for m in minutes for c in ("n", "bad")])


def step_time(step: Column, step_min: int) -> Column:
    return F.timestamp_micros(step * F.lit(step_min * 60 * 1_000_000).cast("long"))


def burn_rate_alerts(spans: DataFrame, slo: float = 0.99, step_min: int = 5,
                     rules: Sequence[tuple] = BURN_RULES) -> DataFrame:
    """Fired burn-rate alerts per service and evaluation time of ``burn_grid``."""
    grid = burn_grid(spans, step_min, sorted({m for _, *windows, _ in rules for m in windows}))

    def burn(m: int) -> Column:
        n, bad = F.col(f"n_{m}"), F.col(f"bad_{m}")
        return F.when(n > 0, bad / n / F.lit(1 - slo)).otherwise(F.lit(0.0))

    checks = F.array(*[F.struct(F.lit(name).alias("rule"), burn(long_m).alias("long_burn"), burn(short_m).alias("short_burn"),
                                F.lit(float(limit)).alias("limit")) for name, long_m, short_m, limit in rules])
    fired = grid.select("service", step_time(F.col("_step"), step_min).alias("eval_ts"), F.explode(checks).alias("c"))
    return fired.where("c.long_burn > c.limit AND c.short_burn > c.limit").select(
        "service", "eval_ts", "c.rule", "c.long_burn", "c.short_burn")


def incident_timeline(spans: DataFrame, slo: str = "0.99", step_min: int = 5, quiet_min: int = 5,
                      rules: Sequence[tuple] = BURN_RULES) -> DataFrame:
    """Incidents per service with the times that burn-rate alerts give them.

    Failed requests are one incident while each starts at most ``quiet_min``
    minutes after the one before. It is detected at the first evaluation from its
    start on, and before the next incident, at which a rule fires; mitigated at
    the first one after that and after its last failure at which no page rule
    fires; resolved at the first one from then on without any alert. Burn rates
    are compared as whole numbers, so a rate equal to its limit never fires.
    """
    def fires(long_m: int, short_m: int, limit: float) -> Column:
        share = Fraction(str(limit)) * (1 - Fraction(slo))
        over = [F.col(f"bad_{m}") * share.denominator > F.col(f"n_{m}") * share.numerator for m in (long_m, short_m)]
        return over[0] & over[1]

    grid = burn_grid(spans, step_min, sorted({m for _, *windows, _ in rules for m in windows}))
    any_rule = reduce(Column.__or__, [fires(*rule[1:]) for rule in rules])
    page = reduce(Column.__or__, [fires(*rule[1:]) for rule in rules if rule[0].startswith("page")])
    onward = Window.partitionBy("service").orderBy("_step").rowsBetween(0, Window.unboundedFollowing)

    def first_step(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("_step"))).over(onward)

    ahead = materialize(grid.select("service", "_step", first_step(any_rule).alias("alert"),
                                    first_step(~page).alias("calm"), first_step(~any_rule).alias("quiet")), "alerts-ahead")
    step_us = step_min * 60 * 1_000_000
    failed = requests(spans).where("failed").select("service", F.unix_micros("start_ts").alias("us"))
    # Equal starts are counted first, so that each has one row to find its incident by.
    times = failed.groupBy("service", "us").agg(F.count(F.lit(1)).alias("n"))
    runs = gap_sessions_blocked(times, ["service"], "us", "n", quiet_min * 60 * 1_000_000 + 1, 86_400_000_000, "started")
    found = runs.groupBy("service", "started").agg(F.max("us").alias("last"), F.sum("n").alias("failures"))
    found = found.withColumn("next", F.lead("started").over(Window.partitionBy("service").orderBy("started")))

    def look_ahead(df: DataFrame, step: Column, column: str, name: str) -> DataFrame:
        found_at = ahead.select("service", F.col("_step").alias("_at"), F.col(column).alias(name))
        return df.withColumn("_at", step).join(found_at, ["service", "_at"], "left").drop("_at")

    # Evaluations begin at the step of the first request, so each start has a step at or after it.
    found = look_ahead(found, F.ceil(F.col("started") / step_us).cast("long"), "alert", "detected")
    found = found.withColumn("detected", F.when(
        F.col("next").isNull() | (F.col("detected") * step_us < F.col("next")), F.col("detected")))
    after_last = F.floor(F.col("last") / step_us).cast("long") + 1
    found = look_ahead(found, F.when(F.col("detected").isNotNull(), F.greatest("detected", after_last)), "calm", "mitigated")
    found = look_ahead(found, F.col("mitigated"), "quiet", "resolved")
    return found.select(
        "service", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("last").alias("last_failure_at"),
        "failures", *[step_time(F.col(c), step_min).alias(f"{c}_at") for c in ("detected", "mitigated", "resolved")])


def concurrency_profile(spans: DataFrame, bucket_s: int = 60) -> DataFrame:
    """Per service and bucket: arrivals, completions, busy seconds, mean
    concurrency and throughput, treating requests as ``[start, end)``.

    Each request is split at bucket edges (one row per bucket it touches);
    busy time is the union of the pieces in a bucket, found by a running
    maximum of end times within the bucket.
    """
    b_us = bucket_s * 1_000_000
    req = requests(spans).select(
        "service", F.unix_micros("start_ts").alias("s"), F.unix_micros("end_ts").alias("e"))
    first_b = F.floor(F.col("s") / b_us)
    last_b = F.floor((F.greatest(F.col("e"), F.col("s") + 1) - 1) / b_us)
    pieces = (req.withColumn("b", F.explode(F.sequence(first_b, last_b)))
                 .withColumn("ps", F.greatest("s", F.col("b") * b_us))
                 .withColumn("pe", F.least("e", (F.col("b") + 1) * b_us))
                 .where(F.col("pe") > F.col("ps")))
    w = Window.partitionBy("service", "b").orderBy("ps", "pe")
    prev_reach = F.max("pe").over(w.rowsBetween(Window.unboundedPreceding, -1))
    merged = pieces.withColumn("_reach", prev_reach).withColumn(
        "_new", F.greatest(F.lit(0), F.col("pe") - F.greatest("ps", F.coalesce("_reach", F.col("ps")))))
    busy = merged.groupBy("service", "b").agg(
        F.sum("_new").alias("busy_us"), F.sum(F.col("pe") - F.col("ps")).alias("flight_us"))
    arrivals = req.groupBy("service", F.floor(F.col("s") / b_us).alias("b")).agg(
        F.count(F.lit(1)).alias("arrivals"))
    completions = req.groupBy("service", F.floor(F.col("e") / b_us).alias("b")).agg(
        F.count(F.lit(1)).alias("completions"))
    j = (busy.join(arrivals, ["service", "b"], "full_outer")
             .join(completions, ["service", "b"], "full_outer")
             .fillna(0, ["busy_us", "flight_us", "arrivals", "completions"]))
    return j.select(
        "service", F.timestamp_micros(F.col("b") * b_us).alias("bucket_start"),
        F.col("arrivals").cast("long"), F.col("completions").cast("long"),
        (F.col("busy_us") / 1e6).alias("busy_s"),
        (F.col("flight_us") / 1e6 / bucket_s).alias("concurrency"),
        (F.col("arrivals") / F.lit(float(bucket_s))).alias("throughput"))


def span_depths(spans: DataFrame) -> DataFrame:
    """Every span reachable from a root: ``trace_id, span_id, root_span_id,
    depth`` (roots have depth 0). Spans whose parent chain never reaches a
    root are left out.

    Each pass takes over the ancestor's own ancestor, so a chain of ``d`` spans
    needs about ``log2(d)`` passes. Spans that still climb after more steps than
    there are spans are on a loop.
    """
    tree = materialize(distinct_spans(spans).select(
        "trace_id", "span_id", F.col("parent_span_id").alias("up"),
        F.when(F.col("parent_span_id").isNull(), F.col("span_id")).alias("root_span_id"),
        F.when(F.col("parent_span_id").isNull(), 0).otherwise(1).alias("depth")), "span-tree")
    for _ in range(tree.count().bit_length() + 1):
        climbing = tree.where(F.col("up").isNotNull())
        if climbing.isEmpty():
            break
        above = tree.select("trace_id", F.col("span_id").alias("up"), F.col("up").alias("_up"),
                            F.col("root_span_id").alias("_root"), F.col("depth").alias("_depth"))
        moved = climbing.join(above, ["trace_id", "up"]).select(
            "trace_id", "span_id", F.col("_up").alias("up"), F.col("_root").alias("root_span_id"),
            (F.col("depth") + F.col("_depth")).alias("depth"))
        tree = materialize(tree.where(F.col("up").isNull()).union(moved), "span-tree")
    return tree.where(F.col("up").isNull()).drop("up")


def stack_paths(spans: DataFrame, separator: str = ",") -> DataFrame:
    """Call paths from root to leaf, ``service:name`` frames joined by ``separator``,
    with their leaves ``n`` and their ``traces``.

    Paths are put together from halves: each pass puts the ancestor's path before
    the span's own. Spans that descend from no root are left out.
    """
    rooted = span_depths(spans).select("trace_id", "span_id")
    frames = distinct_spans(spans).select(
        "trace_id", "span_id", F.col("parent_span_id").alias("up"), F.concat_ws(":", "service", "name").alias("path"))
    frames = materialize(frames.join(rooted, ["trace_id", "span_id"]), "call-paths")
    parents = frames.select("trace_id", F.col("up").alias("span_id")).where(F.col("span_id").isNotNull()).distinct()
    parents = materialize(parents, "parents")
    while not frames.where(F.col("up").isNotNull()).isEmpty():
        above = frames.select("trace_id", F.col("span_id").alias("up"), F.col("up").alias("_up"), F.col("path").alias("_path"))
        moved = frames.where(F.col("up").isNotNull()).join(above, ["trace_id", "up"]).select(
            "trace_id", "span_id", F.col("_up").alias("up"), F.concat("_path", F.lit(separator), "path").alias("path"))
        frames = materialize(frames.where(F.col("up").isNull()).union(moved), "call-paths")
    leaves = frames.join(parents, ["trace_id", "span_id"], "left_anti")
    per_trace = leaves.groupBy("path", "trace_id").agg(F.count(F.lit(1)).alias("n"))
    return per_trace.groupBy("path").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("traces"))


def self_times(spans: DataFrame, block_s: int = 3600) -> DataFrame:
    """Per span ``trace_id, span_id, service, name``: its duration ``total_us`` and
    the part ``self_us`` of it in which no child span runs.

    Unfinished spans, and those that end before they start, are left out, also as
    children. Children are cut at the edges of time blocks, so that the calls of
    one very busy span are merged in many tasks.
    """
    block_us = block_s * 1_000_000
    timed = distinct_spans(spans.where(F.col("end_ts") >= F.col("start_ts"))).select(
        "trace_id", "span_id", "parent_span_id", "service", "name",
        F.unix_micros("start_ts").alias("s"), F.unix_micros("end_ts").alias("e"))
    own = timed.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("s").alias("_s"), F.col("e").alias("_e"))
    calls = (timed.where(F.col("parent_span_id") != F.col("span_id")).join(own, ["trace_id", "parent_span_id"])
             .select("trace_id", "parent_span_id", F.greatest("s", "_s").alias("s"), F.least("e", "_e").alias("e"))
             .where("e > s"))
    pieces = calls.withColumn("b", F.explode(F.sequence(
        F.floor(F.col("s") / block_us), F.floor((F.col("e") - 1) / block_us)))).select(
        "trace_id", "parent_span_id", "b", F.greatest("s", F.col("b") * block_us).alias("s"),
        F.least("e", (F.col("b") + 1) * block_us).alias("e"))
    before = Window.partitionBy("trace_id", "parent_span_id", "b").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    fresh = pieces.withColumn("reach", F.max("e").over(before)).select(
        "trace_id", F.col("parent_span_id").alias("span_id"),
        F.greatest(F.lit(0), F.col("e") - F.greatest("s", F.coalesce("reach", "s"))).alias("us"))
    covered = fresh.groupBy("trace_id", "span_id").agg(F.sum("us").alias("covered"))
    return timed.join(covered, ["trace_id", "span_id"], "left").select(
        "trace_id", "span_id", "service", "name", (F.col("e") - F.col("s")).alias("total_us"),
        (F.col("e") - F.col("s") - F.coalesce("covered", F.lit(0))).alias("self_us"))


def self_time_profile(spans: DataFrame) -> DataFrame:
    """Per operation: spans, total and own time in ms, and its share of all own time."""
    per = self_times(spans).groupBy("service", "name").agg(
        F.count(F.lit(1)).alias("spans"), F.sum("total_us").alias("total"), F.sum("self_us").alias("own"),
        F.max("self_us").alias("most"))
    # One row per operation is left, so a window over all of them is short.
    everything = F.sum("own").over(Window.partitionBy())
    return per.select("service", "name", "spans", (F.col("total") / 1000).alias("total_ms"), (F.col("own") / 1000).alias("self_ms"),
                      (F.col("most") / 1000).alias("max_self_ms"), F.try_divide("own", everything).alias("self_share"))


def trace_summary(spans: DataFrame) -> DataFrame:
    """Per trace: root service and name, root duration, span count, depth
    below the root, services touched and whether any span failed."""
    s = distinct_spans(spans)
    root_pick = F.min(F.when(F.col("parent_span_id").isNull(),
                             F.struct("start_ts", "span_id", "service", "name", "end_ts")))
    per = s.groupBy("trace_id").agg(
        root_pick.alias("root"), F.count(F.lit(1)).alias("spans"),
        F.countDistinct("service").alias("services"),
        F.max(F.col("status") == "ERROR").alias("has_error"))
    depths = span_depths(s)
    deepest = (depths.groupBy(F.col("trace_id").alias("_t"), F.col("root_span_id").alias("_r"))
               .agg((F.max("depth") + 1).alias("depth")))
    j = per.join(deepest, (F.col("trace_id") == F.col("_t"))
                 & (F.col("root.span_id") == F.col("_r")), "left")
    dur = (F.unix_micros("root.end_ts") - F.unix_micros("root.start_ts")) / 1000.0
    return j.select("trace_id", F.col("root.service").alias("root_service"),
                    F.col("root.name").alias("root_name"), dur.alias("duration_ms"),
                    "spans", F.col("depth").cast("int"), "services", "has_error")


def service_edges(spans: DataFrame) -> DataFrame:
    """Calls between services: child spans whose parent is another service."""
    s = distinct_spans(spans)
    parent = s.select("trace_id", F.col("span_id").alias("parent_span_id"),
                      F.col("service").alias("caller"))
    child = s.where(F.col("parent_span_id").isNotNull()).select(
        "trace_id", "parent_span_id", F.col("service").alias("callee"), "status")
    j = child.join(parent, ["trace_id", "parent_span_id"]).where(F.col("caller") != F.col("callee"))
    return j.groupBy("caller", "callee").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status") == "ERROR").alias("errors"))


def sample_bucket(trace_id: Column, buckets: int = 10_000) -> Column:
    """Deterministic bucket of a trace id in ``[0, buckets)``."""
    return F.pmod(F.xxhash64(trace_id), F.lit(buckets))


def tail_sample(spans: DataFrame, slow_ms: float = 1000.0, rate: float = 0.02) -> DataFrame:
    """Traces to keep: any error, a root over ``slow_ms``, or a ``rate``
    sample chosen from the trace id alone."""
    s = distinct_spans(spans)
    per = s.groupBy("trace_id").agg(
        F.max(F.col("status") == "ERROR").alias("err"),
        F.min(F.when(F.col("parent_span_id").isNull(),
                     F.struct("start_ts", "span_id", "end_ts"))).alias("root"))
    dur = (F.unix_micros("root.end_ts") - F.unix_micros("root.start_ts")) / 1000.0
    reason = (F.when(F.col("err"), "error")
               .when(F.coalesce(dur > slow_ms, F.lit(False)), "slow")
               .when(sample_bucket(F.col("trace_id")) < int(rate * 10_000), "sample"))
    return per.select("trace_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def tenant_spans(spans: DataFrame, principal: str) -> DataFrame:
    """Spans of the traces whose root belongs to ``principal``."""
    visible = (spans.where(F.col("parent_span_id").isNull() & (F.col("client_id") == principal))
                    .select("trace_id").distinct())
    return distinct_spans(spans).join(visible, "trace_id", "left_semi").select("trace_id", "span_id", "service", "name")
