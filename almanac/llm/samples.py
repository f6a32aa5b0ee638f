"""Samples of a bounded number of rows that stay the same from run to run."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``: those whose ``key`` has the smallest hashes.

    The rows are counted first, and only about as many as needed take part in the sort, so no
    task sends more than its share.
    """
    n, enough = df.count(), rows + 6 * math.sqrt(rows)
    if n > enough:
        df = df.where(F.xxhash64(key) < int(-(2**63) + 2**64 * enough / n))
    return df.orderBy(F.xxhash64(key), key).limit(rows)
