"""Column functions for labelling, flagging and rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, isnan, lit, rint, when


def prefix_label(prefix: str, value: Column) -> Column:
    """Cast the value to a string and prepend a prefix, turning a number into a category label. Nulls are preserved."""
    return concat(lit(prefix), value.cast("string"))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def bucketize_three_way(
    value: Column, low: float, high: float, labels: tuple[str, str, str]
) -> Column:
    """Label values below ``low``, from ``low`` to ``high`` inclusive, and above ``high``. Null and NaN map to null."""
    below, between, above = labels
    return (
        when(value < low, below)
        .when(value <= high, between)
        .when((value > high) & ~isnan(value), above)
    )


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Round like NumPy: scale, round half to even, then scale back.

    Spark's ``bround`` uses the decimal representation instead, so it rounds 0.545 to 0.54 where this returns 0.55.
    """
    factor = 10.0 ** abs(decimals)
    return (
        rint(value * factor) / factor
        if decimals >= 0
        else rint(value / factor) * factor
    )
