"""Exact quantiles per group, without ever gathering a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from hailstar.sources import scratch

# A band spans values within 1/64 of each other; a thousand bands cover seven orders of magnitude.
_BANDS_PER_E_FOLD = 64


class _QuantilePosition:
    """SQL for where a quantile lies among ``row_count`` sorted values, in integer arithmetic."""

    def __init__(self, probability: float) -> None:
        numerator, self.parts = (
            Fraction(probability).limit_denominator().as_integer_ratio()
        )
        scaled = f"(row_count - 1) * {numerator}"
        self.below = f"{scaled} DIV {self.parts}"
        self.above = f"({scaled} + {self.parts - 1}) DIV {self.parts}"
        self.parts_past = f"({scaled} % {self.parts})"

    def touches_band(self) -> str:
        return f"{self.above} >= below_band AND {self.below} < below_band + in_band"

    def interpolated(self) -> str:
        lower, upper = (
            f"min(IF(up_to_value > {place}, value, NULL))"
            for place in (self.below, self.above)
        )
        return f"({lower} * {self.parts}L + ({upper} - {lower}) * {self.parts_past}) / {self.parts}"


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    result_type: str = "DOUBLE",
    sums: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Per group: ``keys``, the ``row_count`` and one column for each ``{name: probability}``.

    The quantile for p lies at position p * (n - 1) among the sorted values, interpolated
    linearly; integers and decimals are divided only at the end. Values must be finite; nulls are
    skipped, and null keys form groups of their own. The columns in ``sums`` are totalled too.
    Each row stands for ``weight`` equal values.

    Equal values are counted before any shuffle, then counted again in narrow bands. The few bands
    of a group tell which of them hold the wanted positions, and only those bands get sorted.
    """
    band = (
        f"coalesce(floor(signum(value) * log1p(abs(value)) * {_BANDS_PER_E_FOLD}), 0)"
    )
    subtotals = [F.sum(name).alias(name) for name in sums]
    tallies = (
        rows.filter(f"{value} IS NOT NULL")
        .groupBy(*keys, col(value).alias("value"))
        .agg(expr(f"sum({weight}) AS count"), *subtotals)
        .withColumns({"group_key": struct(*keys), "band": expr(band)})
    )
    if sums:
        # Both uses of the tallies share one shuffle only as long as they need the same columns.
        tallies = scratch.materialize(tallies)

    positions = {
        name: _QuantilePosition(probability) for name, probability in quantiles.items()
    }
    wanted_bands = (
        tallies.groupBy("group_key", "band")
        .agg(F.sum("count").alias("in_band"), *subtotals)
        .selectExpr(
            "group_key",
            "band",
            "in_band",
            *(f"sum({name}) OVER (PARTITION BY group_key) AS {name}" for name in sums),
            "sum(in_band) OVER (PARTITION BY group_key ORDER BY band) - in_band AS below_band",
            "sum(in_band) OVER (PARTITION BY group_key) AS row_count",
        )
        .filter(" OR ".join(position.touches_band() for position in positions.values()))
    )

    in_wanted_bands = tallies.drop(*sums).join(wanted_bands, ["group_key", "band"])
    placed = in_wanted_bands.selectExpr(
        "*",
        "below_band + sum(count) OVER (PARTITION BY group_key, band ORDER BY value) AS up_to_value",
    )
    results = (
        expr(f"CAST({position.interpolated()} AS {result_type}) AS {name}")
        for name, position in positions.items()
    )
    return (
        placed.groupBy("group_key", "row_count", *sums)
        .agg(*results)
        .selectExpr("group_key.*", "row_count", *quantiles, *sums)
    )
