"""Measures and keys derived from cumulative counters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FAST_PATH_COUNTER_LIMIT = 10**12


def non_negative_delta(current: Column, previous: Column) -> Column:
    """Return the increase in a cumulative counter, or 0 if it decreased or has no previous value.

    A 64-bit overflow also returns 0. An increase that large requires a negative previous value, which is invalid.
    """
    return F.greatest(F.try_subtract(current, previous), F.lit(0).cast("bigint"))


def rounded_quotient(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integer-valued decimals, rounding half away from zero exactly; null for a zero denominator.

    Doubles round some ties incorrectly (2300 / 640 would give 3.5937), and decimal division followed by
    `round` rounds twice. Integer arithmetic avoids both problems.
    """
    divisor = F.abs(F.nullif(denominator, F.lit(0))) * 2
    dividend = F.abs(numerator) * (2 * 10**scale) + F.abs(denominator)
    scaled_quotient = ((dividend - dividend % divisor) / divisor).cast("decimal(32,0)")
    signed_quotient = F.when(
        (numerator < 0) != (denominator < 0), -scaled_quotient
    ).otherwise(scaled_quotient)
    return signed_quotient.cast("double") / 10**scale


def engagement_rate_pct(views: Column, likes: Column, comments: Column) -> Column:
    """Return likes plus comments per 100 views, rounded exactly to four decimal places; null if there are no views.

    Typical counters use 64-bit integer division. Negative or very large ones fall back to slower decimal arithmetic.
    """
    likes = F.zeroifnull(likes)
    comments = F.zeroifnull(comments)
    use_fast_path = (
        (F.least(likes, comments) >= 0)
        & (F.greatest(views, likes, comments) < _FAST_PATH_COUNTER_LIMIT)
        & (views > 0)
    )
    scaled_rate = F.call_function(
        "div",
        (likes.cast("bigint") + comments) * 2_000_000 + views,
        views.cast("bigint") * 2,
    )
    scaled_engagements = (likes.cast("decimal(19,0)") + comments) * F.lit(100).cast(
        "decimal(3,0)"
    )
    return F.when(use_fast_path, scaled_rate / 10_000).otherwise(
        rounded_quotient(scaled_engagements, views.cast("decimal(19,0)"), 4)
    )


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given inclusive bounds."""
    return F.greatest(F.lit(lower_bound), F.least(F.lit(upper_bound), value))


def array_median(values: Column) -> Column:
    """Return the median of a small array, or null if it is empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    middle_values = [
        F.get(sorted_values, F.floor(position / 2).cast("int")).cast("double")
        for position in (size - 1, size)
    ]
    return (middle_values[0] + middle_values[1]) / 2


def surrogate_key(*key_columns: Column) -> Column:
    """Return the MD5 hash of the pipe-delimited key columns, treating nulls as empty strings."""
    return F.md5(
        F.concat_ws(
            "|",
            *(F.coalesce(column.cast("string"), F.lit("")) for column in key_columns),
        )
    )
