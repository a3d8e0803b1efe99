"""Exact amount arithmetic.

Token amounts arrive as unsigned integers in base units, written as decimal
text of up to 78 digits.  Spark decimals hold 38 digits, so longer amounts
are treated as unusable instead of being wrapped or rounded.  Shares and
ratios are rounded half-up once, from the exact quotient, using integer
arithmetic; dividing two decimals first would round twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INT38 = DecimalType(38, 0)
MONEY = DecimalType(38, 6)

# Base-unit amounts that fit a 38-digit decimal: 1 to 38 decimal digits.
VALID_RAW_AMOUNT = r"^[0-9]{1,38}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_amount_decimal(raw: Column | str) -> Column:
    """Integer value of a base-unit amount string, NULL unless it has 1 to 38 digits."""
    r = _col(raw)
    return F.when(r.rlike(VALID_RAW_AMOUNT), r.cast(INT38))


def scaled_amount(amount_raw: Column | str, decimals: int = 18) -> Column:
    """Base units x 10^-decimals, rounded half-up to 6 places, as decimal(38,6).

    Spark divides the two decimals exactly and rounds the quotient half-up to
    the six-digit result scale, so each amount is rounded once.
    """
    divisor = F.lit(10**decimals).cast(DecimalType(decimals + 1, 0))
    return (_col(amount_raw).cast(INT38) / divisor).cast(MONEY)


def to_units(value: Column | str, scale: int) -> Column:
    """A decimal with ``scale`` places as an integer count of its smallest unit."""
    return (_col(value) * F.lit(10**scale)).cast(INT38)


def from_units(units: Column, scale: int) -> Column:
    """Inverse of :func:`to_units`: integer units back to a decimal with ``scale`` places."""
    if scale == 0:
        return units.cast(INT38)
    step = F.lit(Decimal(1).scaleb(-scale))
    return (units.cast(INT38) * step).cast(DecimalType(38, scale))


def rounded_ratio(num: Column | str, den: Column | str, digits: int, factor: int = 1) -> Column:
    """``factor x num / den`` rounded half-up (away from zero) to ``digits`` places.

    ``num`` and ``den`` must be integer-valued.  The result is an exact
    decimal(38, digits), NULL when either input is NULL, ``den`` is 0 or a
    value on the way exceeds 38 digits, so that one absurd row stops no report.
    """
    n = _col(num).cast(INT38)
    d = F.nullif(_col(den).cast(INT38), F.lit(0).cast(INT38))
    mult = factor * 10**digits
    x = F.try_add(F.try_multiply(F.abs(n), F.lit(2 * mult)).try_cast(INT38), F.abs(d)).try_cast(INT38)
    y = F.try_multiply(F.abs(d), F.lit(2)).try_cast(INT38)
    magnitude = ((x - x % y) / y).cast(INT38)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (magnitude != 0), negated(magnitude)).otherwise(magnitude)
    return from_units(signed, digits)


def whole_sum(value: Column) -> Column:
    """The sum of integers as decimal(38,0); NULL when it or one of them is over 38 digits, that is NULL."""
    return F.when(F.count(value) == F.count(F.lit(1)), F.try_sum(value)).try_cast(INT38)


def fixed_text(value: Column) -> Column:
    """A fixed-point decimal as plain text, e.g. ``1.667``; NULL stays NULL."""
    return value.cast("string")


def percent_text(value: Column) -> Column:
    """A fixed-point decimal as text with a percent sign, e.g. ``34.286%``."""
    return F.concat(value.cast("string"), F.lit("%"))


def negated(value: Column, dtype: DecimalType = INT38) -> Column:
    """``-value`` for 38-digit decimals of type ``dtype``, exactly.

    Spark's unary minus on decimals goes through a 34-digit context and fails
    on longer values; multiplying by -1 keeps every digit.
    """
    return (value * F.lit(-1)).cast(dtype)


def _point_placed(digits: Column, decimals: int) -> Column:
    """Unsigned integer digits as text with a decimal point ``decimals`` from the right."""
    # lpad also cuts longer strings down to its width, so pad only short ones.
    padded = F.when(F.length(digits) <= decimals, F.lpad(digits, decimals + 1, "0")).otherwise(digits)
    length = F.length(padded)
    integer_part = padded.substr(F.lit(1), length - F.lit(decimals))
    fraction = padded.substr(length - F.lit(decimals - 1), F.lit(decimals))
    return F.concat(integer_part, F.lit("."), fraction)


def exact_tokens(amount_raw: Column, decimals: int = 18) -> Column:
    """Base units as whole tokens with ``decimals`` places, exactly.

    Multiplying by 10^-decimals would round to fewer places, so the decimal
    point is placed in the integer's digits instead.  NULL when the result
    does not fit 38 digits.
    """
    return exact_signed_tokens(amount_raw, decimals)


def exact_signed_tokens(amount_raw: Column, decimals: int = 18) -> Column:
    """:func:`exact_tokens` for integers of either sign."""
    text = amount_raw.cast(INT38).cast("string")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(text, "^-", "")
    return F.concat(sign, _point_placed(digits, decimals)).try_cast(DecimalType(38, decimals))
