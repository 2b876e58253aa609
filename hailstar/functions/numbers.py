"""Numeric helpers that return null for invalid values instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_integer(value: str, type_name: str = "INT") -> Column:
    """Round a double to an integer, half away from zero; return null on NaN or overflow.

    Most codes are already integral and skip ``round``, which needs a string round trip.
    """
    return expr(
        f"try_cast(IF({value} = rint({value}), {value}, round({value})) AS {type_name})"
    )


def to_decimal(value: str, scale: int) -> Column:
    """Round a double by its decimal representation (1.005 to 1.01); null on NaN or overflow.

    Most amounts already fit the scale and skip the direct cast, which converts via a string.
    """
    decimal_type = f"DECIMAL(18, {scale})"
    unscaled = f"rint(({value}) * {10**scale})"
    use_fast_path = f"{unscaled} / {10**scale} = ({value}) AND abs({unscaled}) < 1e9"
    fast_cast = f"CAST(try_cast({unscaled} AS INT) * 1e-{scale}BD AS {decimal_type})"
    return expr(
        f"IF({use_fast_path}, {fast_cast}, try_cast({value} AS {decimal_type}))"
    )


def sum_amounts(amount: str) -> Column:
    """Sum monetary amounts to two decimal places, returning zero if there are none."""
    return expr(f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(28, 2))")


def ratio(numerator: str, denominator: str, times: int = 1) -> Column:
    """Return ``times * numerator / denominator`` as a double; null if the denominator is zero."""
    return expr(
        f"try_divide({times} * CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )
