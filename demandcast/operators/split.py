"""Seeded, partition-independent holdout split.

Rows of each series are ranked by a hash of ``(seed, keys, date)``; the first
``ceil(fraction * n)`` ranks are held out.  The choice depends only on the
seed and the rows, never on partitioning or file order, and is shared by every
target of the series.  It is random with respect to time, as a shuffled split
is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOLDOUT_SEED = 42
HOLDOUT_SHARE_DENOMINATOR = 5  # one fifth of each series is held out


def holdout_size(n: int) -> int:
    """``ceil(n / 5)`` in exact integer arithmetic."""
    return (n + HOLDOUT_SHARE_DENOMINATOR - 1) // HOLDOUT_SHARE_DENOMINATOR


def holdout_size_col(n):
    """``ceil(n / 5)`` of a count column, in exact integer arithmetic."""
    return F.floor((n + (HOLDOUT_SHARE_DENOMINATOR - 1)) / HOLDOUT_SHARE_DENOMINATOR)


def split_key(keys: Sequence[str], seed: int = HOLDOUT_SEED):
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col("date"))


def with_holdout(series: DataFrame, keys: Sequence[str] = (), seed: int = HOLDOUT_SEED) -> DataFrame:
    """Add ``is_holdout`` and ``holdout_rank`` (1-based position in the
    shuffled order, the split's own order)."""
    whole = Window.partitionBy(*keys)
    shuffled = Window.partitionBy(*keys).orderBy(split_key(keys, seed), F.col("date"))
    ranked = series.withColumns({
        "holdout_rank": F.row_number().over(shuffled),
        "_n": F.count(F.lit(1)).over(whole),
    })
    return (ranked.withColumn("is_holdout", F.col("holdout_rank") <= holdout_size_col(F.col("_n")))
            .drop("_n"))
