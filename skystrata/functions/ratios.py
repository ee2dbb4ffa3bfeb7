"""Integer ratios, rounded exactly to two decimal places with ties away from zero (HALF_UP).

Floating-point quotients can round incorrectly at ties such as 1.005, and the error then affects rankings. These
expressions use integer arithmetic until the final step.
"""


def to_wide_decimal(expr: str) -> str:
    """Cast an integer to a decimal type wide enough to multiply sums by counts without overflow."""
    return f"CAST({expr} AS DECIMAL(38, 0))"


def ratio_in_hundredths(numerator: str, denominator: str) -> str:
    """Return the ratio as an integer number of hundredths, or null unless the denominator is positive."""
    dividend = to_wide_decimal(numerator)
    divisor = to_wide_decimal(denominator)
    return f"(({dividend} * 200 + if({dividend} < 0, -1, 1) * {divisor}) DIV if({divisor} > 0, {divisor} * 2, NULL))"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return the ratio as a double rounded to two decimal places."""
    return f"({ratio_in_hundredths(numerator, denominator)} / 100)"


def rounded_percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(f"{to_wide_decimal(part)} * 100", total)


def percent(part: str, total: str) -> str:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return f"try_divide(({part}) * 100D, {total})"
