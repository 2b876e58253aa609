"""Label mappings for trip record codes and hours of the day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from hailstar.functions.quoting import literal

OTHER = "Other"

# Code mappings from the trip record data dictionary.
GREEN_VENDORS = {
    1: "Creative Mobile Technologies",
    2: "Curb Mobility",
    6: "Myle Technologies Inc",
}
YELLOW_VENDORS = {**GREEN_VENDORS, 7: "Helix"}
RATE_CODES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Null/unknown",
}
PAYMENT_TYPES = {
    0: "Flex Fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}
TRIP_TYPES = {1: "Street-hail", 2: "Dispatch"}

# Time-of-day labels used in reports, with their hour ranges.
TIME_SLOTS = {"Mañana": range(6, 12), "Tarde": range(12, 17), "Noche": range(17, 22)}
EARLY_MORNING_SLOT = "Madrugada"
DAY_HOURS = range(6, 22)
DAY_BAND = "DIURNO (6h-22h)"
NIGHT_BAND = "NOCTURNO (22h-6h)"


def _hour_in_range_sql(hour: str, hours: range) -> str:
    return f"{hour} >= {hours.start} AND {hour} < {hours.stop}"


def _lookup_sql(code: str, mapping: Mapping[int, str], default: str | None) -> str:
    cases = " ".join(
        f"WHEN {key} THEN {literal(label)}" for key, label in mapping.items()
    )
    return f"CASE {code} {cases} ELSE {literal(default)} END"


def decode(
    code: str, mapping: Mapping[int, str], default: str | None = OTHER
) -> Column:
    """Map ``code`` to its label, using ``default`` for null and unmapped codes."""
    return expr(_lookup_sql(code, mapping, default))


def lookup_label_by(
    selector: str, code: str, mappings: Mapping[str, Mapping[int, str]]
) -> Column:
    """Look up ``code`` in the mapping for each row's ``selector`` value; null if unmatched."""
    cases = (
        f"WHEN {literal(key)} THEN {_lookup_sql(code, mappings[key], None)}"
        for key in mappings
    )
    return expr(f"CASE {selector} {' '.join(cases)} END")


def rate_code(code: str) -> Column:
    return decode(code, RATE_CODES)


def payment_type(code: str) -> Column:
    return decode(code, PAYMENT_TYPES)


def trip_type(code: str) -> Column:
    return decode(code, TRIP_TYPES, default=None)


def time_slot(hour: str) -> Column:
    cases = " ".join(
        f"WHEN {_hour_in_range_sql(hour, hours)} THEN {literal(slot)}"
        for slot, hours in TIME_SLOTS.items()
    )
    return expr(f"CASE {cases} ELSE {literal(EARLY_MORNING_SLOT)} END")


def is_daytime(hour: str) -> Column:
    return expr(_hour_in_range_sql(hour, DAY_HOURS))


def day_night_band(hour: str) -> Column:
    return when(is_daytime(hour), DAY_BAND).otherwise(NIGHT_BAND)
