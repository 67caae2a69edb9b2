"""Numeric column expressions: indicators, ratios, deterministic random values and exact means."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def as_double_array(columns: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return F.expr(
        "array(" + ", ".join(f"CAST(`{name}` AS DOUBLE)" for name in columns) + ")"
    )


def fast_bround(column: str, decimals: int) -> Column:
    """Round a double column with the same result as ``bround``, but faster.

    ``bround`` converts every value to a decimal string and back, which is only necessary near a rounding tie.
    """
    scaled = f"`{column}` * {10**decimals}D"
    use_fast_path = f"abs({scaled}) < 1e11D AND abs({scaled} - rint({scaled})) < 0.499D"
    # Adding zero normalises -0.0 to 0.0.
    return F.expr(
        f"IF({use_fast_path}, rint({scaled}) / {10**decimals}D + 0D, bround(`{column}`, {decimals}))"
    )


def seeded_uniform(seed: int, *salt: Column | str) -> Column:
    """Return a uniform value in [0, 1) for each event, deterministic across runs and task retries."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "event_id", *salt), 11) / 2.0**53
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def mean_of_tenths(column: str, decimals: int = 1) -> Column:
    """Aggregate values with one decimal place into a mean, rounded half to even, or null if there are none.

    Values are summed as integer tenths. A floating-point sum would depend on row order,
    so a mean that falls exactly on a tie could round either way.
    """
    return mean_from_tenths(sum_of_tenths(column), F.count(column), decimals)


def sum_of_tenths(column: str) -> Column:
    """Aggregate values with one decimal place into an exact sum, expressed in integer tenths."""
    return F.sum(F.rint(F.col(column) * 10).cast("long"))


def mean_from_tenths(total_tenths: Column, count: Column, decimals: int = 1) -> Column:
    """Compute a mean from ``total_tenths`` and ``count``, rounded half to even, or null if ``count`` is 0."""
    dividend = total_tenths * 10 ** (decimals - 1)
    divisor = F.nullif(count, F.lit(0))
    remainder = F.pmod(dividend, divisor)
    quotient = F.call_function("div", dividend - remainder, divisor)
    should_round_up = 2 * remainder + F.pmod(quotient, F.lit(2)) > divisor
    return (quotient + as_indicator(should_round_up)) / 10**decimals
