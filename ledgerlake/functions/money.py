"""Money expressions: parsing export text, guarded ratios and display strings.

Money stays in exact decimals end to end; ratios are doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import strip_ws

MONEY = "decimal(18,2)"
QTY = "decimal(18,6)"
INCOME = "decimal(18,6)"

# A plain signed decimal number: digits with an optional fraction, no exponent.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A number as a spreadsheet cell may hold it: exponent form allowed.
_CELL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_currency(col: Column | str, dtype: str = QTY) -> Column:
    """Brokerage money text to a decimal.

    Outer blanks are stripped; ``(x)`` means ``-x``; ``$`` and ``,`` are
    removed. What is then empty or ``-`` is 0; a plain signed number is its
    value; anything else (``--``, ``N/A``, ``12%``), a number too large for
    the type and null are null.
    """
    s = strip_ws(_c(col))
    negated = s.rlike(r"^\(.*\)$")
    inner = F.when(negated, F.concat(F.lit("-"), F.regexp_extract(s, r"^\((.*)\)$", 1))).otherwise(s)
    cleaned = F.regexp_replace(inner, r"[$,]", "")
    return (F.when(s.isNull(), F.lit(None).cast(dtype))
            .when(cleaned.isin("", "-"), F.lit(0).cast(dtype))
            .when(cleaned.rlike(_PLAIN_NUMBER), cleaned.try_cast("decimal(38,10)").try_cast(dtype))
            .otherwise(F.lit(None).cast(dtype)))


def parse_income_amount(col: Column | str, dtype: str = MONEY) -> Column:
    """Expected-income text to a decimal: ``$`` and ``,`` removed, then a plain
    signed number; anything else (empty, null, ``($5.00)``, a number too large
    for the type) is 0."""
    cleaned = F.regexp_replace(_c(col), r"[$,]", "")
    return (F.when(cleaned.rlike(_PLAIN_NUMBER), F.coalesce(cleaned.try_cast("decimal(38,10)").try_cast(dtype), F.lit(0).cast(dtype)))
            .otherwise(F.lit(0).cast(dtype)))


def parse_cell_number(col: Column | str, dtype: str = MONEY) -> Column:
    """Spreadsheet cell text to a number rounded half-even to the type's scale;
    missing, empty or non-numeric cells are 0."""
    s = strip_ws(_c(col))
    scale = int(dtype.split(",")[1].rstrip(")"))
    value = F.bround(s.try_cast("decimal(38,12)"), scale)
    return (F.when(s.rlike(_CELL_NUMBER), F.coalesce(value, F.lit(0)).cast(dtype))
            .otherwise(F.lit(0).cast(dtype)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the division is undefined."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_if_positive(numerator: Column, denominator: Column, otherwise=None) -> Column:
    """100 * a / b when b > 0, else ``otherwise`` (null by default)."""
    pct = F.lit(100.0) * ratio(numerator, denominator)
    fallback = F.lit(otherwise).cast("double")
    return F.when(denominator > 0, pct).otherwise(fallback)


def dollars(col: Column | str, decimals: int = 0) -> Column:
    """``$`` + the amount with comma thousands, rounded half-even; a negative
    amount shows ``-`` after the ``$`` (``$-1,234``)."""
    return F.concat(F.lit("$"), F.format_number(_c(col), decimals))


def signed_dollars(col: Column | str, decimals: int = 0) -> Column:
    """``+$1,234`` for zero or more, ``$-1,234`` below zero."""
    c = _c(col)
    return F.concat(F.when(c >= 0, F.lit("+")).otherwise(F.lit("")), dollars(c, decimals))


def plain_fixed(col: Column | str, decimals: int = 2) -> Column:
    """Fixed-point text without thousands separators (``1234.50``)."""
    return F.regexp_replace(F.format_number(_c(col), decimals), ",", "")


def signed_percent(col: Column | str, decimals: int = 2) -> Column:
    """``+12.34%`` / ``-3.10%``; null stays null."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(c >= 0, F.lit("+")).otherwise(F.lit("")), plain_fixed(c, decimals), F.lit("%")))


def accounting_dollars(col: Column | str, decimals: int = 0) -> Column:
    """Accounting style: ``$1,234`` and ``($1,234)`` for negatives; half-even."""
    c = _c(col)
    body = F.concat(F.lit("$"), F.format_number(F.abs(c), decimals))
    return F.when(c < 0, F.concat(F.lit("("), body, F.lit(")"))).otherwise(body)


def to_cents(col: Column | str) -> Column:
    """A cents amount (``decimal(18,2)``) as a whole number of cents.

    Summing ``bigint`` cents is plain long arithmetic, while summing the
    decimal widens it past 18 digits, where every addition goes through
    arbitrary-precision objects. A long holds sums up to about 9e16 dollars.
    """
    return (_c(col) * F.lit(100)).cast("bigint")


def from_cents(col: Column | str, dtype: str = MONEY) -> Column:
    """Whole cents back to an exact money decimal."""
    return (_c(col).cast("decimal(20,0)") / F.lit(100)).cast(dtype)
