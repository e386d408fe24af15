"""Parse raw prices into exact decimals and compute averages without double rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillslip.functions import strict_json
from tillslip.functions.text import SPACE, replace

MONEY_TYPE = "decimal(10,2)"
DIFFERENCE_TYPE = "decimal(11,2)"
TOTAL_TYPE = "decimal(28,2)"

_PADDED_DECIMAL_PATTERN = rf"\A{SPACE}*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+){SPACE}*+\z"


def extract_price_literal(value: Column) -> Column:
    """Extract a decimal literal from a tagged JSON value as a string, or null if there is none.

    Numbers keep their original digits and booleans map to 1 and 0. Strings may contain the currency
    symbol ``R``, comma thousands separators and surrounding whitespace, as in ``" R1,023.50"``.
    """
    cleaned = replace(F.substr(value, F.lit(2)), {"R": "", ",": ""})
    return (
        F.when(
            strict_json.is_string(value),
            F.get(F.regexp_extract_all(cleaned, F.lit(_PADDED_DECIMAL_PATTERN)), 0),
        )
        .when(value == "true", "1")
        .when(value == "false", "0")
        .otherwise(strict_json.number_literal(value))
    )


def to_money(literal: Column) -> Column:
    """Cast a decimal string to ``MONEY_TYPE``, rounding half away from zero. Return null on overflow.

    The double is only used to guard against extreme exponents, which a decimal cast cannot handle.
    """
    magnitude = F.abs(literal.cast("double"))
    return F.when(magnitude < 0.001, F.lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e9, literal.try_cast(MONEY_TYPE)
    )


def precise_divide(amount: Column, count: Column) -> Column:
    """Divide a total by a count to 16 decimal places, enough to keep later rounding correct for realistic counts."""
    return F.try_divide(amount.cast("decimal(24,2)"), count)


def mean_in_cents(
    amount: Column, count: Column, result_type: str = MONEY_TYPE
) -> Column:
    """Divide a total by a count and round to cents, half away from zero."""
    return F.round(precise_divide(amount, count), 2).cast(result_type)


def exact_mean(amount: Column | str, result_type: str = MONEY_TYPE) -> Column:
    """Return the mean rounded to cents. ``avg`` rounds to six decimals first, which would cause double rounding."""
    return mean_in_cents(F.sum(amount), F.count(amount), result_type)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts to three decimal places, or null if the denominator is zero."""
    return F.round(F.try_divide(numerator.cast("decimal(19,0)"), denominator), 3).cast(
        "decimal(4,3)"
    )


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning zero if it has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)
