"""Normalize review scores to a common percentage scale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INVALID_SCORE = -1

_NUMBER = r"\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*"
_FRACTION = rf"\A{_NUMBER}/{_NUMBER}\z"
_INTEGER_PERCENT = r"\A\s*([+-]?\d+)\s*%?\s*\z"


def _exact_percent(numerator: Column, denominator: Column) -> Column:
    """Compute a truncated percentage exactly by scaling both decimal strings to integers."""
    decimal_point = F.lit(".")
    decimals = [
        F.split_part(number, decimal_point, F.lit(2))
        for number in (numerator, denominator)
    ]
    scale = F.greatest(*(F.length(digits) for digits in decimals))

    def scale_to_integer(number: Column, digits: Column, places: Column) -> Column:
        integer_part = F.split_part(number, decimal_point, F.lit(1))
        return F.concat(integer_part, F.rpad(digits, places, "0")).try_cast(
            "decimal(38,0)"
        )

    divisor = F.nullif(scale_to_integer(denominator, decimals[1], scale), F.lit(0))
    return F.call_function(
        "div", scale_to_integer(numerator, decimals[0], scale + 2), divisor
    )


def percent_score(rating: Column, exact: bool = False) -> Column:
    """Convert a rating such as ``91%``, ``64`` or ``7.5/10`` to an integer percentage.

    Fractions are truncated. The default uses floating-point arithmetic to match previously stored
    scores, so ``8.7/10`` gives 86; with ``exact`` it gives 87. Results are not clamped. Unparseable
    input or a zero denominator returns ``INVALID_SCORE``, and nulls are preserved.
    """
    integer_score = F.regexp_extract(rating, _INTEGER_PERCENT, 1).try_cast("bigint")
    numerator, denominator = (
        F.regexp_extract(rating, _FRACTION, group) for group in (1, 2)
    )
    ratio = F.try_divide(numerator.try_cast("double"), denominator.try_cast("double"))
    fraction_score = (ratio * 100).try_cast("bigint")
    if exact:
        fraction_score = F.when(
            fraction_score.isNotNull(), _exact_percent(numerator, denominator)
        )
    score = F.when(rating.contains("/"), fraction_score).otherwise(integer_score)
    return F.when(rating.isNotNull(), F.coalesce(score, F.lit(INVALID_SCORE)))


def ten_point_score(rating: Column) -> Column:
    """Convert a ten-point rating such as ``8.7`` to a rounded percentage; null if non-numeric."""
    number = F.when(rating.rlike(rf"\A{_NUMBER}\z"), rating).try_cast("decimal(34,18)")
    return F.round(number * 10).cast("bigint")
