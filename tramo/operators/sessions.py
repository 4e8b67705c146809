"""Session windows over event time, computed so that hot keys stay distributed.

A session of a key is a maximal run of its events, in ``(ts, seq)`` order, in
which each event is less than ``gap`` after the previous one; events exactly
``gap`` apart start a new session.  A session reports ``window_start`` = first
ts and ``window_end`` = last ts + gap.

Why not one window per key?  ``lag(ts) OVER (PARTITION BY key ...)`` sends all
events of a key to one task, and one key (say the "unknown vehicle" id every
camera sends) may hold a large share of all rows.  Instead:

1. Events are cut into fixed time buckets per key, and gaps-and-islands runs
   inside each ``(key, bucket)``: one shuffle, bounded work per task, and each
   island is aggregated at once into a compact summary.
2. Islands that touch across bucket edges are merged by a second
   gaps-and-islands per key.  Islands of a key are at least ``gap`` apart, so
   a bucket adds at most ``bucket / gap`` of them, however many events it holds.

All aggregates are mergeable (min, max, count, sums, and the value at the
first/last event), so the merged sessions equal a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000
#: Sums are fixed-point with 18 decimals and so independent of summation order.
#: Values from this size on, which such sums cannot hold, are added as DOUBLE.
LARGE = 1e9


def exact_part(x: Column) -> Column:
    """``x`` as the fixed-point number that exact sums add; zero for large values."""
    return F.when(F.abs(x) < LARGE, x).otherwise(0.0).cast("decimal(38,18)")


def large_part(x: Column) -> Column:
    """``x`` when it is too large for an exact sum, else zero."""
    return F.when(F.abs(x) < LARGE, 0.0).otherwise(x)


def mean(exact_sum: Column, large_sum: Column, n: Column) -> Column:
    """Mean as DOUBLE, from the sums of both parts and the count."""
    return (exact_sum.cast("double") + large_sum) / n


def session_summaries(
    events: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    seq: str = "seq",
    gap_seconds: float = 10.0,
    bucket_seconds: float = 60.0,
    sums: Sequence[str] = (),
    lasts: Sequence[str] = (),
    firsts: Sequence[str] = (),
) -> DataFrame:
    """Summarise every session of every key.

    ``events`` must hold at most one row per ``seq`` (deduplicate first).
    Output columns: ``*keys, window_start, window_end, n_readings, first_seq,
    last_seq``, then ``sum_<c>`` for each column in ``sums`` (pass DECIMAL columns
    for sums that do not depend on the order), ``last_<c>`` (the value at the
    session's last event by ``(ts, seq)``) for each numeric column in ``lasts`` and
    ``first_<c>`` for each in ``firsts``.

    ``bucket_seconds`` bounds the work of one task: a task holds one key's
    events of one bucket.  It must be at least ``gap_seconds``.
    """
    if gap_seconds <= 0:
        raise ValueError("gap_seconds must be positive")
    if bucket_seconds < gap_seconds:
        raise ValueError("bucket_seconds must be at least gap_seconds")
    keys = list(keys)
    gap_us = int(round(gap_seconds * MICROS))
    bucket_us = int(round(bucket_seconds * MICROS))

    t = F.unix_micros(F.col(ts))
    base = events.select(
        *keys,
        t.alias("_t"),
        (t - F.pmod(t, F.lit(bucket_us))).alias("_b"),
        F.col(seq).alias("_seq"),
        *[F.col(c).alias(f"_s_{c}") for c in sums],
        *[F.col(c).alias(f"_l_{c}") for c in lasts],
        *[F.col(c).alias(f"_f_{c}") for c in firsts],
    )

    # Level 1: gaps-and-islands inside each (key, bucket).
    w = Window.partitionBy(*keys, "_b").orderBy("_t", "_seq")
    prev_t = F.lag("_t").over(w)
    next_t = F.lead("_t").over(w)
    flagged = base.select(
        "*",
        (prev_t.isNull() | (F.col("_t") - prev_t >= gap_us)).cast("int").alias("_brk"),
        (next_t.isNull() | (next_t - F.col("_t") >= gap_us)).alias("_end_of_run"),
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = flagged.select("*", F.sum("_brk").over(running).alias("_island"))
    first_row = F.col("_brk") == 1
    last_row = F.col("_end_of_run")
    islands = numbered.groupBy(*keys, "_b", "_island").agg(
        F.min("_t").alias("_start"),
        F.max("_t").alias("_end"),
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(first_row, F.col("_seq"))).alias("_first_seq"),
        F.max(F.when(last_row, F.col("_seq"))).alias("_last_seq"),
        *[F.sum(f"_s_{c}").alias(f"_s_{c}") for c in sums],
        *[F.max(F.when(last_row, F.col(f"_l_{c}"))).alias(f"_l_{c}") for c in lasts],
        *[F.max(F.when(first_row, F.col(f"_f_{c}"))).alias(f"_f_{c}") for c in firsts],
    )

    # Level 2: merge islands that touch across bucket edges.
    w2 = Window.partitionBy(*keys).orderBy("_start", "_first_seq")
    prev_end = F.lag("_end").over(w2)
    next_start = F.lead("_start").over(w2)
    runs = islands.drop("_b", "_island").select(
        "*",
        (prev_end.isNull() | (F.col("_start") - prev_end >= gap_us)).cast("int").alias("_brk"),
        (next_start.isNull() | (next_start - F.col("_end") >= gap_us)).alias("_end_of_run"),
    )
    runs = runs.select("*", F.sum("_brk").over(w2.rowsBetween(Window.unboundedPreceding, 0)).alias("_sid"))
    sessions = runs.groupBy(*keys, "_sid").agg(
        F.min("_start").alias("_start"),
        F.max("_end").alias("_end"),
        F.sum("_n").alias("_n"),
        F.max(F.when(F.col("_brk") == 1, F.col("_first_seq"))).alias("_first_seq"),
        F.max(F.when(F.col("_end_of_run"), F.col("_last_seq"))).alias("_last_seq"),
        *[F.sum(f"_s_{c}").alias(f"_s_{c}") for c in sums],
        *[F.max(F.when(F.col("_end_of_run"), F.col(f"_l_{c}"))).alias(f"_l_{c}") for c in lasts],
        *[F.max(F.when(F.col("_brk") == 1, F.col(f"_f_{c}"))).alias(f"_f_{c}") for c in firsts],
    )
    return sessions.select(
        *keys,
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_end") + F.lit(gap_us)).alias("window_end"),
        F.col("_n").cast("bigint").alias("n_readings"),
        F.col("_first_seq").alias("first_seq"),
        F.col("_last_seq").alias("last_seq"),
        *[F.col(f"_s_{c}").alias(f"sum_{c}") for c in sums],
        *[F.col(f"_l_{c}").alias(f"last_{c}") for c in lasts],
        *[F.col(f"_f_{c}").alias(f"first_{c}") for c in firsts],
    )
