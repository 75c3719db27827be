"""Mappings to the receiver's stop event codes and delay reason codes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from haulcast.functions.text import null_if_empty

# Maps each EDI 214 status code to its warehouse event types.
EVENT_TYPES = {
    "X3": (
        "Driver Arrival",
        "In-Gate Loaded",
        "In-Gate Empty",
        "Terminal Arrival",
        "Bobtail In",
    ),
    "X1": ("Driver Departure", "Out-Gate Loaded", "Terminal Departure", "Bobtail Out"),
    "AF": ("Hook Loaded", "Hook Empty"),
    "CP": ("Drop Loaded", "Drop Empty"),
    "X6": ("Drop Unloading Begin",),
    "A9": ("Notification",),
}
# Default codes for unmapped event types and for events without a delay reason.
GENERAL_STATUS = "A9"
NO_DELAY = "NS"

ARRIVAL_TYPES = EVENT_TYPES["X3"]
DEPARTURE_TYPES = EVENT_TYPES["X1"]


def event_code(event_type: Column) -> Column:
    """Map an event type to its status code by exact match, defaulting to `GENERAL_STATUS`."""
    matches = [
        when(event_type.isin(*types), code) for code, types in EVENT_TYPES.items()
    ]
    return coalesce(*matches, lit(GENERAL_STATUS))


def is_mapped(event_type: Column) -> Column:
    """Check whether the event type has an explicit status code mapping. Never null."""
    mapped_types = [name for types in EVENT_TYPES.values() for name in types]
    return event_type.isin(mapped_types).eqNullSafe(True)


def reason_code(late_reason: Column) -> Column:
    """Return the delay reason, or `NO_DELAY` if it is null or empty."""
    return coalesce(null_if_empty(late_reason), lit(NO_DELAY))


def is_late(late_reason: Column) -> Column:
    """Check whether the event has a delay reason. Never null."""
    return reason_code(late_reason) != NO_DELAY


def stop_number(stop_sequence: Column) -> Column:
    """Return the stop sequence number, or null for values below 1, which the receiver rejects."""
    return when(stop_sequence >= 1, stop_sequence)
