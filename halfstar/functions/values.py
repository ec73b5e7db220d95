"""Predicates, rounding helpers and SQL literals for scalar values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5


def is_finite(col_name: str) -> Column:
    """Return true unless the numeric column is null, NaN or infinite. Supports predicate pushdown."""
    return F.expr(
        f"`{col_name}` IS NOT NULL AND `{col_name}` > double('-inf') AND `{col_name}` < double('inf')"
    )


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(col_name), F.col(col_name))


def is_missing(df: DataFrame, col_name: str) -> Column:
    """Return true for null and NaN. Zero and the empty string are not considered missing."""
    is_float = isinstance(df.schema[col_name].dataType, (DoubleType, FloatType))
    return F.isnull(col_name) | F.isnan(col_name) if is_float else F.isnull(col_name)


def any_missing(df: DataFrame, col_names: Iterable[str]) -> Column:
    """Return true if any of the columns is null or NaN."""
    condition = F.lit(False)
    for col_name in col_names:
        condition |= is_missing(df, col_name)
    return condition


def is_valid_rating(rating: Column) -> Column:
    """Return true if the rating is a multiple of half a star and within the rating scale."""
    return rating.between(MIN_RATING, MAX_RATING) & (rating % RATING_STEP == 0)


def clip_to_rating_scale(prediction: Column) -> Column:
    """Clip a prediction to the rating scale, preserving nulls."""
    clipped = F.least(F.greatest(prediction, F.lit(MIN_RATING)), F.lit(MAX_RATING))
    return F.when(prediction.isNotNull(), clipped)


def round_to_half_star(prediction: Column) -> Column:
    """Round to the nearest half star, with ties rounded up."""
    steps = prediction / RATING_STEP
    nearest = F.rint(steps)
    return (nearest + (steps - nearest == 0.5).cast("double")) * RATING_STEP


def floor_power_of_ten(count: Column) -> Column:
    """Round a positive count down to a power of ten. Returns 0 for a null count."""
    return F.coalesce(
        F.pow(F.lit(10), F.length(count.cast("string")) - 1).cast("bigint"), F.lit(0)
    )


def is_one_of(col_name: str, values: Iterable[int]) -> Column:
    """Like ``Column.isin`` for integers, but built as a single SQL expression regardless of the number of values."""
    return F.expr(f"`{col_name}` IN ({', '.join(map(str, values)) or 'NULL'})")


def double_sql(value: float | None) -> str:
    """Format a double as a SQL expression that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def double_array(values: Iterable[float | None]) -> Column:
    """Build an array literal of doubles."""
    return F.expr(f"array({', '.join(map(double_sql, values))})")


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal of 64-bit integers."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<bigint>"
    )
