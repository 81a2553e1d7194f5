"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with few rows per key to a DataFrame whose join keys may be skewed.

    Adaptive query execution (AQE) broadcasts the lookup if its runtime size is small, and otherwise splits skewed
    partitions across tasks. Splitting requires the join itself to shuffle both sides, but a lookup aggregated on the
    same keys would skip that shuffle. Wrapping its keys in a no-op expression forces the shuffle, and
    adds none when the lookup is broadcast.
    """
    return df.join(
        lookup.withColumns({key: F.greatest(key, key) for key in keys}), list(keys), how
    )


def null_safe_key(keys: Sequence[str]) -> Column:
    """Combine the key columns into a single struct join key in which nulls compare equal."""
    return F.struct(*keys)
