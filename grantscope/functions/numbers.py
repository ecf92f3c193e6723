"""Number parsing expressions for the French-style amounts of the feeds.

Each feed has its own rule, stated once here. A value that does not follow
its rule reads as NULL; none of these expressions can raise under ANSI mode,
because the text is matched against a pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantscope.functions.text import strip_whitespace

# A finite decimal literal with a dot, optional sign and optional exponent.
DOT_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Optional minus, digits, optional decimal comma and digits.
COMMA_DECIMAL = r"^-?[0-9]+(,[0-9]+)?\z"


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def parse_dot_decimal(text: Column) -> Column:
    """A dot-decimal literal read as a finite double, else NULL."""
    return _finite(F.when(text.rlike(DOT_DECIMAL), text.try_cast("double")))


def parse_comma_decimal(text: Column) -> Column:
    """``-1234,56``-style text read as a double, else NULL."""
    return F.when(
        text.rlike(COMMA_DECIMAL),
        F.regexp_replace(text, ",", ".").try_cast("double"),
    )


def parse_french_amount(text: Column) -> Column:
    """Amount as the green-fund files write it: ``1 234,56``.

    Plain spaces and no-break spaces are removed, the comma becomes the
    decimal point and the rest must be a finite decimal literal. Other inner
    characters (a narrow no-break space, a second separator) make it NULL.
    """
    cleaned = strip_whitespace(F.translate(F.translate(text, "\u0020\u00a0", ""), ",", "."))
    return parse_dot_decimal(cleaned)


def integral_smallint(text: Column) -> Column:
    """A number with an integral value in the SMALLINT range, else NULL."""
    x = parse_dot_decimal(text)
    return F.when(
        (x == F.floor(x)) & (F.abs(x) <= 32767), x.cast("smallint")
    )


#: Amounts from here on are summed as doubles: the exact type has no room for them.
LARGEST_EXACT = 1e20


def money_sum(c: Column) -> Column:
    """Sum of money as a double (NULL if none), whatever single amounts are.

    Amounts under ``LARGEST_EXACT`` are added as decimals, so the order of
    rows cannot change their sum.
    """
    amount = c.cast("double")
    usual = F.abs(amount) < LARGEST_EXACT
    exact = F.sum(F.when(usual, amount.try_cast("decimal(38,6)"))).cast("double")
    huge = F.sum(F.when(~usual, amount))
    return F.coalesce(exact + huge, exact, huge)


def money_sum0(c: Column) -> Column:
    """Sum of money, 0 when every value is NULL or there is none."""
    return F.coalesce(money_sum(c), F.lit(0.0))


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Round half to even; whole numbers come back as BIGINT."""
    r = F.bround(c, digits)
    return r.cast("bigint") if digits == 0 else r
