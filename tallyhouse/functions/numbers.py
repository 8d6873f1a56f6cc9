"""Exact monetary arithmetic and spreadsheet-style number formatting."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    format_string,
    greatest,
    lit,
    log10,
    regexp_replace,
    rint,
    signum,
    try_multiply,
    when,
    zeroifnull,
)

from tallyhouse.functions.rules import first_match

MONEY_TYPE = "decimal(18,2)"


def whole_number_or_null(number: Column) -> Column:
    """Return the number if it has no fractional part, otherwise null."""
    return when(number % 1 == 0, number)


def round_half_up(number: Column | str, scale: int) -> Column:
    """Round half away from zero, after removing floating-point noise beyond six decimal places."""
    return F.round(F.round(number, 6), scale)


def exact_sum(left: Column, right: Column) -> Column:
    """Add two ``decimal(38,9)`` amounts, treating null as 0. At precision 38, Spark would drop a decimal place."""
    return zeroifnull(left).cast("decimal(37,9)") + zeroifnull(right).cast(
        "decimal(37,9)"
    )


def convert_fixed_rate(
    amount: Column, currency: Column, rates: Mapping[str, float]
) -> Column:
    """Apply a fixed exchange rate in decimal arithmetic and round to cents; return null if the currency has no rate."""
    rate = first_match(
        (currency == code, Decimal(str(rate))) for code, rate in rates.items()
    )
    return (amount.try_cast("decimal(26,9)") * rate.cast("decimal(11,7)")).try_cast(
        MONEY_TYPE
    )


def discounted_amount(quantity: Column, price: Column, discount_pct: Column) -> Column:
    """Compute ``quantity * price * (1 - discount_pct / 100)``, rounded to cents.

    Exact for inputs with up to six decimal places. The product has a scale of 20, more than Spark
    retains, so the inputs are first scaled to integer millionths.
    """

    def to_millionths(number: Column) -> Column:
        return (number.try_cast("decimal(24,6)") * 1_000_000).cast("decimal(31,0)")

    gross = try_multiply(to_millionths(quantity), to_millionths(price))
    net = try_multiply(gross, 100_000_000 - to_millionths(discount_pct))
    return (F.round(net, -18) * Decimal("1e-20")).try_cast(MONEY_TYPE)


def general_format(number: Column) -> Column:
    """Format a double like C's ``%g``: six significant digits, no trailing zeros, never ``-0``."""
    digits = format_string("%.6g", _round_to_six_significant_digits(number))
    return when(number == 0, "0").when(
        number != 0, regexp_replace(digits, r"\.0*(?=e|$)|(\.\d*?)0+(?=e|$)", "$1")
    )


def _round_to_six_significant_digits(number: Column) -> Column:
    """Round to six significant digits as C does: use the exact binary value, and round half to even on exact ties.

    Java would round the shortest decimal representation half up. Scaling can introduce a false tie, so the
    number is split into high and low bits. The partial products are exact, which recovers the rounding error.
    """
    magnitude = F.abs(number)
    shift = 5 - floor(log10(magnitude))
    multiplier = F.pow(10.0, greatest(shift, lit(0)))
    divisor = F.pow(10.0, greatest(-shift, lit(0)))
    scaled = magnitude * multiplier / divisor
    high_bits = magnitude.cast("float").cast("double")
    rounding_error = (high_bits * multiplier - scaled * divisor) + (
        magnitude - high_bits
    ) * multiplier
    corrected = when(scaled % 1 == 0.5, scaled + signum(rounding_error) / 4).otherwise(
        scaled
    )
    return signum(number) * rint(corrected) * divisor / multiplier
