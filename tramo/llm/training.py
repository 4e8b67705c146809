"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_each_label(rows: DataFrame, label: str, keys: list[str], most: int) -> DataFrame:
    """About ``most`` rows of each label, or all of a label that has fewer, chosen by the hash of their keys."""
    large = rows.groupBy(label).count().where(F.col("count") > most).collect()  # one row per label
    if not large:
        return rows
    shares = F.create_map(*[F.lit(x) for value, count in large for x in (value, most / count)])
    drawn = F.pmod(F.xxhash64(*keys), F.lit(2**40)) / 2**40
    return rows.where(drawn < F.coalesce(shares[F.col(label)], F.lit(1.0)))
