"""The IANA time zone database as a lookup table with one row per zone.

Spark can convert a timestamp to a time zone, but it cannot return the abbreviation in effect and
it fails on unknown zones. This table provides the zone names and their transition history.
"""

import struct
import zoneinfo
from bisect import bisect_left
from datetime import UTC, datetime, timedelta
from functools import cache
from importlib import resources
from itertools import pairwise
from pathlib import Path

import pyarrow as pa

# From 2101 on, every zone only follows its recurring rule; 28 years span a full calendar cycle.
REPEATING_YEARS = range(2101, 2129)
# No zone has a transition before this range.
YEARS = range(1800, REPEATING_YEARS.stop)

_YEAR_START_EPOCHS = [
    int(datetime(year, 1, 1, tzinfo=UTC).timestamp()) for year in YEARS
]
_TZIF_HEADER = struct.Struct(">20x6i")


@cache
def get_zone_names() -> tuple[str, ...]:
    """Return all IANA time zone names, sorted and in their exact spelling."""
    return tuple(sorted(zoneinfo.available_timezones() - {"localtime"}))


@cache
def build_zone_table() -> pa.Table:
    """Build the time zone lookup table (about 600 rows and 1 MB, regardless of data volume).

    `changes` holds a zone's transition times in epoch seconds, and `changes_before` holds the
    number of transitions before each year in YEARS. After n transitions, the abbreviation and
    offset in effect are `clocks[periods[n]]`.
    """
    rows, recurring_cache = [], {}
    for zone_name in get_zone_names():
        zone = zoneinfo.ZoneInfo(zone_name)
        transitions, rule = _read_tzif_transitions(zone_name)
        if b"," in rule:
            last_transition = transitions[-1] if transitions else 0
            if (rule, last_transition) not in recurring_cache:
                recurring_cache[rule, last_transition] = _find_recurring_transitions(
                    zone, last_transition
                )
            transitions += recurring_cache[rule, last_transition]
        history = [
            _clock(zone, epoch) for epoch in (_YEAR_START_EPOCHS[0], *transitions)
        ]
        time_type_indices = {
            time_type: index for index, time_type in enumerate(dict.fromkeys(history))
        }
        rows.append(
            {
                "zone_name": zone_name,
                "changes": transitions,
                "changes_before": [
                    bisect_left(transitions, year_start)
                    for year_start in _YEAR_START_EPOCHS
                ],
                "periods": [time_type_indices[time_type] for time_type in history],
                "clocks": [
                    (abbreviation, format_utc_offset(offset))
                    for abbreviation, offset in time_type_indices
                ],
            }
        )
    schema = {
        "zone_name": pa.string(),
        "changes": pa.list_(pa.int64()),
        "changes_before": pa.list_(pa.int16()),
        "periods": pa.list_(pa.int8()),
        "clocks": pa.list_(pa.struct({"code": pa.string(), "offset": pa.string()})),
    }
    return pa.Table.from_pylist(rows, pa.schema(schema))


@cache
def get_max_transitions_per_year() -> int:
    """Return the maximum number of transitions any zone has in a single year."""
    cumulative_counts = build_zone_table()["changes_before"].to_pylist()
    return max(
        after - before
        for zone_counts in cumulative_counts
        for before, after in pairwise(zone_counts)
    )


def format_utc_offset(offset: timedelta) -> str:
    """Format a UTC offset, e.g. UTC-5, UTC+0, UTC+5:30 or UTC-3:30."""
    hours, minutes = divmod(abs(offset) // timedelta(minutes=1), 60)
    sign = "-" if offset < timedelta(0) else "+"
    return f"UTC{sign}{hours}:{minutes:02d}".removesuffix(":00")


def _clock(zone: zoneinfo.ZoneInfo, epoch: int) -> tuple[str, timedelta]:
    local_time = datetime.fromtimestamp(epoch, zone)
    return local_time.tzname(), local_time.utcoffset()


def _read_tzif_transitions(zone_name: str) -> tuple[list[int], bytes]:
    """Read the transition times and the TZ rule for later years from a TZif file (RFC 8536)."""
    data = _read_zone_file(zone_name)
    ut_count, std_count, leap_count, time_count, type_count, char_count = (
        _TZIF_HEADER.unpack_from(data)
    )
    v1_block_size = (
        5 * time_count
        + 6 * type_count
        + char_count
        + 8 * leap_count
        + std_count
        + ut_count
    )
    time_count = _TZIF_HEADER.unpack_from(data, _TZIF_HEADER.size + v1_block_size)[3]
    transitions = struct.unpack_from(
        f">{time_count}q", data, 2 * _TZIF_HEADER.size + v1_block_size
    )
    return [
        epoch for epoch in transitions if epoch > _YEAR_START_EPOCHS[0]
    ], data.split(b"\n")[-2]


def _read_zone_file(zone_name: str) -> bytes:
    for directory in zoneinfo.TZPATH:
        if (path := Path(directory, zone_name)).is_file():
            return path.read_bytes()
    return resources.files("tzdata.zoneinfo").joinpath(zone_name).read_bytes()


def _find_recurring_transitions(zone: zoneinfo.ZoneInfo, after_epoch: int) -> list[int]:
    """Find transitions after `after_epoch`, to the minute, by binary search of each half year."""
    years = range(
        datetime.fromtimestamp(after_epoch, UTC).year, REPEATING_YEARS.stop + 1
    )
    boundaries = [
        int(datetime(y, month, 1, tzinfo=UTC).timestamp())
        for y in years
        for month in (1, 7)
    ]
    transitions = []
    for start, end in pairwise(
        [after_epoch, *(epoch for epoch in boundaries if epoch > after_epoch)]
    ):
        time_type = _clock(zone, start)
        if _clock(zone, end) != time_type:
            minutes = range(start, end + 60, 60)
            transition_index = bisect_left(
                minutes, True, key=lambda epoch: _clock(zone, epoch) != time_type
            )
            transitions.append(minutes[transition_index])
    return transitions
