"""Anomaly scoring for meter faults and fraud, based on a trip's deviation from its peer group."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hailstar.gold.fact import with_duration
from hailstar.learning.features import HOUR, log_bucket_sql
from hailstar.operators.combine import as_lookup
from hailstar.sources import scratch

# Histogram bin width for the log-scale signals. Binning limits each group to a few thousand
# rows, regardless of its trip count.
_STEP = 0.02
_IQR_IN_SIGMAS = 1.349


@dataclass(frozen=True)
class _Signal:
    """A trip metric compared within a peer group defined by the ``broad`` and ``narrow`` keys.

    Small groups fall back to the ``broad`` keys alone. ``least_spread`` is a floor on the spread,
    so small deviations in a near-constant metric are not flagged as anomalies.
    """

    value: str
    broad: tuple[str, ...]
    narrow: tuple[str, ...]
    least_spread: float


def _signed_log(amount: str) -> str:
    return f"signum({amount}) * log1p(abs({amount}))"


_YEAR = "year(pickup_datetime_utc)"
_MINUTES = "greatest(trip_duration_seconds, 0) / 60"
_LOG_MILES = "ln(trip_distance + 0.5D)"
_DISTANCE_BUCKET = log_bucket_sql("trip_distance", 3)
_ITEMIZED_TOTAL = (
    "fare_amount + extra_charge + mta_tax + tip_amount + tolls_amount + improvement_surcharge"
    " + coalesce(congestion_surcharge, 0)"
)
_SIGNALS = {
    "distance_for_route": _Signal(
        _LOG_MILES,
        broad=("pickup_borough", "dropoff_borough"),
        narrow=("pu_location_id", "do_location_id"),
        least_spread=0.2,
    ),
    "time_for_distance": _Signal(
        f"ln({_MINUTES} + 0.25D) - {_LOG_MILES}",
        broad=(_DISTANCE_BUCKET,),
        narrow=("pickup_borough", HOUR),
        least_spread=0.2,
    ),
    "fare_for_distance": _Signal(
        "log1p(fare_amount) - log1p(trip_distance)",
        broad=("service_type", "rate_code_id"),
        narrow=(_YEAR, _DISTANCE_BUCKET),
        least_spread=0.12,
    ),
    "tip_for_fare": _Signal(
        "log1p(tip_amount / (fare_amount + 1D))",
        broad=("payment_type_id",),
        narrow=("service_type", "vendor_id"),
        least_spread=0.12,
    ),
    "unexplained_total": _Signal(
        _signed_log(f"total_amount - ({_ITEMIZED_TOTAL})"),
        broad=("service_type",),
        narrow=("vendor_id", _YEAR),
        least_spread=0.4,
    ),
}
_OUTPUT_COLUMNS = (
    "service_type",
    "vendor_id",
    "pickup_datetime_utc",
    "pu_location_id",
    "do_location_id",
    "trip_distance",
    "trip_duration_seconds",
    "fare_amount",
    "tip_amount",
    "total_amount",
)

# Log-scale sentinel for overflowed or malformed amounts; e ** 40 exceeds any storable amount.
_UNREADABLE = 40


def _peer_group_id_sql(signal_name: str, *group_keys: str) -> str:
    """Return SQL for a signal's peer group ID. ``xxhash64`` skips nulls, so hash null flags too."""
    return f"xxhash64('{signal_name}', {', '.join(f'{key} IS NULL, {key}' for key in group_keys)})"


def _with_signals(trips: DataFrame) -> DataFrame:
    columns = {}
    for name, signal in _SIGNALS.items():
        columns[name] = expr(f"coalesce({signal.value}, {_UNREADABLE})")
        columns[f"{name}_kin"] = expr(_peer_group_id_sql(name, *signal.broad))
        columns[f"{name}_peers"] = expr(
            _peer_group_id_sql(name, *signal.broad, *signal.narrow)
        )
    return with_duration(trips).withColumns(columns)


def compute_peer_baselines(trips: DataFrame, min_peers: int = 20) -> DataFrame:
    """Compute each signal's median (``typical``) and scaled IQR (``spread``) per peer group.

    Both statistics are robust to outliers, given enough data. Groups with fewer than
    ``min_peers`` trips fall back to the baseline of their broader group.
    """
    stack_args = ", ".join(
        f"{name}_kin, {name}_peers, rint({name} / {_STEP})" for name in _SIGNALS
    )
    histogram = scratch.materialize(
        _with_signals(trips)
        .selectExpr(f"stack({len(_SIGNALS)}, {stack_args}) AS (kin, peers, steps)")
        .groupBy("kin", "peers", "steps")
        .count()
    )
    group_sizes = histogram.groupBy("kin", "peers").agg(F.sum("count").alias("trips"))
    baseline_keys = group_sizes.selectExpr(
        "peers", f"IF(trips >= {min_peers}, peers, kin) AS norm"
    )
    quartiles = (
        histogram.selectExpr("explode(array(kin, peers)) AS norm", "steps", "count")
        .join(baseline_keys, "norm", "left_semi")
        .groupBy("norm")
        .agg(
            expr(
                f"percentile(steps * {_STEP}, array(0.25, 0.5, 0.75), count) AS quartiles"
            )
        )
    )
    return baseline_keys.join(quartiles, "norm").selectExpr(
        "peers",
        "quartiles[1] AS typical",
        f"(quartiles[2] - quartiles[0]) / {_IQR_IN_SIGMAS} AS spread",
    )


def score_trips(
    trips: DataFrame, baselines: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Compute each silver trip's ``anomaly_score``: its largest absolute robust z-score.

    ``main_signal`` names the top-scoring signal, and ``direction`` is 'high' or 'low'. A signal
    scores zero if the trip's peer group is missing from ``baselines``.
    """
    baselines = as_lookup(baselines)
    df, z_scores = _with_signals(trips), []
    for name, signal in _SIGNALS.items():
        signal_baselines = baselines.toDF(
            *(f"{name}_{column}" for column in baselines.columns)
        )
        df = df.join(signal_baselines, f"{name}_peers", "left")
        spread = f"greatest({name}_spread, {signal.least_spread})"
        z_scores.append(f"coalesce(({name} - {name}_typical) / {spread}, 0) AS {name}")
    score_structs = ", ".join(
        f"named_struct('score', abs({name}), 'signal', '{name}', 'high', {name} >= 0)"
        for name in _SIGNALS
    )
    return (
        df.selectExpr(*_OUTPUT_COLUMNS, *z_scores)
        .withColumn("worst", expr(f"greatest({score_structs})"))
        .selectExpr(
            *_OUTPUT_COLUMNS,
            "worst.score AS anomaly_score",
            "worst.signal AS main_signal",
            "IF(worst.high, 'high', 'low') AS direction",
            f"worst.score > {threshold} AS is_anomaly",
        )
    )
