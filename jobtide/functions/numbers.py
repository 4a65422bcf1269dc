"""SQL expressions for ratios and percentages of counts."""


def ratio(numerator: str, denominator: str) -> str:
    """Return the unrounded ratio as a double, or null if the denominator is zero."""
    return f"try_divide(double({numerator}), {denominator})"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return the ratio of two integers to one decimal place, or null if the denominator is zero.

    Rounds half away from zero. Integer arithmetic avoids floating-point error, such as 6.25
    becoming 6.2499.
    """
    dividend = f"bigint({numerator})"
    divisor = f"nullif(bigint({denominator}), 0)"
    return f"(((20 * {dividend} + IF({dividend} < 0, -1, 1) * {divisor}) DIV (2 * {divisor})) / 10D)"


def percentage(count: str, total: str) -> str:
    """Return ``count`` as a percentage of ``total`` to one decimal place; null for a zero total."""
    return rounded_ratio(f"100 * bigint({count})", total)
