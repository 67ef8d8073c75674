"""Null and NaN handling, rounding and percentages.

Both rounding modes scale the double by 10^digits first, as NumPy and most SQL engines do. Spark's
``round`` and ``bround`` use the double's decimal representation instead and differ near ties.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, rint, try_divide, var_samp


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None))


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Apply ``nan_to_null`` to every double column."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero, preserving the numeric type."""
    return coalesce(value, lit(0))


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, ties to even; e.g. 0.25 becomes 0.2."""
    return _unscale(rint(value * 10.0**digits), digits)


def round_half_away(value: Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, ties away from zero; e.g. 0.25 to 0.3 and -0.25 to -0.3."""
    return _unscale(F.round(value * 10.0**digits), digits)


def _unscale(value: Column, digits: int) -> Column:
    # Adding zero turns -0.0 into 0.0.
    return value / 10.0**digits + 0.0


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part, total) * 100


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Return an integer percentage for display, rounding ties to even."""
    return rint(percent(part, total)).cast("int")


def sample_variance(value: Column) -> Column:
    """Aggregate to the sample variance: exactly zero if constant, null for fewer than two values.

    Merging partial variances of a constant can introduce floating-point error, which would turn an
    undefined test statistic into a huge one.
    """
    return var_samp(value) * (F.min(value) != F.max(value)).cast("int")
