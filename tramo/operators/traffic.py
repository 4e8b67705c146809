"""Speed enforcement on road sections: passes, verdicts, counters, splits.

A pass is a session of one vehicle's readings at one camera (see
:mod:`tramo.operators.sessions`).  Its verdict carries the mean speed over the
pass, the position of its last reading, and ``is_Ticketed`` = mean strictly
above the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramo.operators.sessions import exact_part, large_part, mean, session_summaries

#: Defaults of the enforcement rule: 10 s of silence closes a pass; a mean
#: above 40 (strictly) is ticketed.
DEFAULT_GAP_SECONDS = 10.0
DEFAULT_LIMIT = 40.0
PASS_KEYS = ("radar_id", "vehicle_id")

VERDICT_COLUMNS = (
    "radar_id",
    "vehicle_id",
    "window_start",
    "window_end",
    "avg_speed",
    "coordinates",
    "n_readings",
    "is_Ticketed",
)


def vehicle_sessions(
    readings: DataFrame,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    bucket_seconds: float = 60.0,
    keys: Sequence[str] = PASS_KEYS,
) -> DataFrame:
    """Passes of each vehicle at each camera with their first and last seq."""
    return session_summaries(
        readings.select(*keys, "ts", "seq"),
        keys,
        gap_seconds=gap_seconds,
        bucket_seconds=max(bucket_seconds, gap_seconds),
    )


def ticket_rule(avg_speed: Column, limit: float = DEFAULT_LIMIT) -> Column:
    """A pass is ticketed when its mean speed is strictly above the limit."""
    return avg_speed > F.lit(float(limit))


def speed_verdicts(
    readings: DataFrame,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    limit: float = DEFAULT_LIMIT,
    bucket_seconds: float = 60.0,
    keys: Sequence[str] = PASS_KEYS,
) -> DataFrame:
    """One verdict per pass from valid, deduplicated readings.

    ``readings`` needs ``*keys, ts, seq, speed, location``.  The mean is taken
    from an exact decimal sum, so it does not depend on how rows are
    partitioned or in which order partial sums are merged.
    """
    r = readings.select(
        *keys,
        "ts",
        "seq",
        exact_part(F.col("speed")).alias("exact"),
        large_part(F.col("speed")).alias("large"),
        F.col("location")[0].alias("lat"),
        F.col("location")[1].alias("lon"),
    )
    s = session_summaries(
        r,
        keys,
        gap_seconds=gap_seconds,
        bucket_seconds=max(bucket_seconds, gap_seconds),
        sums=["exact", "large"],
        lasts=["lat", "lon"],
    )
    avg = mean(F.col("sum_exact"), F.col("sum_large"), F.col("n_readings"))
    return s.select(
        *keys,
        "window_start",
        "window_end",
        avg.alias("avg_speed"),
        F.array("last_lat", "last_lon").alias("coordinates"),
        "n_readings",
        ticket_rule(avg, limit).alias("is_Ticketed"),
    )


def split_verdicts(verdicts: DataFrame, flag: str = "is_Ticketed") -> tuple[DataFrame, DataFrame]:
    """Two disjoint outputs (ticketed, unticketed) that together hold every row."""
    return verdicts.filter(F.col(flag)), verdicts.filter(~F.col(flag))


def branch_column(flag: str = "is_Ticketed", yes: str = "fined", no: str = "non_fined") -> Column:
    return F.when(F.col(flag), F.lit(yes)).otherwise(F.lit(no))


def verdict_counts(verdicts: DataFrame, flag: str = "is_Ticketed") -> DataFrame:
    """One row: ``fined`` and ``non_fined`` counts (zero when there are none)."""
    return verdicts.agg(
        F.count_if(F.col(flag)).alias("fined"),
        F.count_if(~F.col(flag)).alias("non_fined"),
    )


def observe_verdict_counts(verdicts: DataFrame, name: str = "verdicts", flag: str = "is_Ticketed"):
    """Attach job metrics ``fined`` and ``non_fined`` to a DataFrame.

    Returns ``(observed_df, observation)``; the metrics are filled in when an
    action on ``observed_df`` finishes.  Persist the result before writing it
    to several sinks, or the counts are taken once per write.
    """
    from pyspark.sql import Observation

    obs = Observation(name)
    observed = verdicts.observe(
        obs,
        F.count_if(F.col(flag)).alias("fined"),
        F.count_if(~F.col(flag)).alias("non_fined"),
    )
    return observed, obs
