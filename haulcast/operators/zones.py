"""Resolve the time zone abbreviation and UTC offset in effect at each row's timestamp."""

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from haulcast.functions.times import epoch_seconds, format_utc
from haulcast.sources.zone_database import (
    REPEATING_YEARS,
    YEARS,
    get_max_transitions_per_year,
    get_zone_names,
    build_zone_table,
)


def is_zone_name(column: str) -> Column:
    """Return whether the column exactly matches an IANA time zone name; null for null input."""
    names = ", ".join(f"'{name}'" for name in get_zone_names())
    return expr(f"{column} IN ({names})")


def with_time_zone_fields(df: DataFrame, time_col: str, zone_col: str) -> DataFrame:
    """Add `zone_code` (e.g. CDT) and `zone_offset` (e.g. UTC-5).

    A null zone defaults to UTC; an invalid IANA name yields null in both columns. The fixed-size
    zone table is broadcast to avoid shuffling the input.
    """
    table = build_zone_table()
    zones = broadcast(df.sparkSession.createDataFrame(table))
    prior_transitions = f"get(changes_before, greatest(year(_at) - {YEARS.start}, 0))"
    current_year_transitions = (
        f"if(get(changes, {prior_transitions} + {n}) <= _second, 1, 0)"
        for n in range(get_max_transitions_per_year())
    )
    zone_info = f"get(clocks, get(periods, {' + '.join([prior_transitions, *current_year_transitions])}))"
    lookup_time = _shift_into_zone_table_range(time_col)
    return (
        df.withColumns({"_at": lookup_time, "_second": epoch_seconds(lookup_time)})
        .join(zones, expr(f"{zone_col} = zone_name"), "left")
        .selectExpr(
            f"* EXCEPT (_at, _second, {', '.join(table.column_names)})",
            f"{zone_info} _clock",
        )
        .selectExpr(
            "* EXCEPT (_clock)",
            f"if({zone_col} IS NULL, 'UTC', _clock.code) AS zone_code",
            f"if({zone_col} IS NULL, 'UTC+0', _clock.offset) AS zone_offset",
        )
    )


def build_time_struct(time_col: str) -> Column:
    """Build a document's `time` struct. Requires the columns added by `with_time_zone_fields`."""
    return struct(
        format_utc(col(time_col)).alias("dateTime"),
        col("zone_code").alias("timeZoneCode"),
        col("zone_offset").alias("timeZoneOffset"),
    ).alias("time")


def _shift_into_zone_table_range(time_col: str) -> Column:
    """Shift timestamps past the end of the zone table to a covered year with the same calendar."""
    year_by_calendar = {
        (calendar.isleap(year), date(year, 1, 1).weekday()): year
        for year in REPEATING_YEARS
    }
    equivalent_years = tuple(year for _, year in sorted(year_by_calendar.items()))
    year_start = f"trunc({time_col}, 'year')"
    leap_days = f"(dayofyear(add_months({year_start}, 2)) - 60)"
    target_year_start = f"make_date(array{equivalent_years}[7 * {leap_days} + weekday({year_start})], 1, 1)"
    return expr(
        f"if(year({time_col}) < {YEARS.stop}, {time_col}, {time_col} - ({year_start} - {target_year_start}))"
    )
