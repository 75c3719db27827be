"""Tests comparing the time zone table with row-by-row `zoneinfo` lookups."""

import random
import zoneinfo
from datetime import UTC, datetime, timedelta

import pytest

from haulcast.operators.zones import is_zone_name, with_time_zone_fields
from haulcast.sources import zone_database
from haulcast.sources.zone_database import format_utc_offset, get_zone_names
from tests.builders import create_df


def clocks(spark, cases):
    df = with_time_zone_fields(
        create_df(spark, "zone string, at timestamp_ntz", cases), "at", "zone"
    )
    return {
        (row.zone, row.at): (row.zone_code, row.zone_offset) for row in df.collect()
    }


def lookup_zone_info(zone, utc_time):
    local_time = utc_time.replace(tzinfo=UTC).astimezone(zoneinfo.ZoneInfo(zone))
    return local_time.tzname(), format_utc_offset(local_time.utcoffset())


@pytest.fixture(params=["system files", "tzdata package"])
def database(request):
    """Test both zone sources, since tzdata omits transitions once a yearly rule covers them."""

    def set_tzpath(search_path):
        zoneinfo.reset_tzpath(search_path)
        zoneinfo.ZoneInfo.clear_cache()
        for cached_func in (
            get_zone_names,
            zone_database.build_zone_table,
            zone_database.get_max_transitions_per_year,
        ):
            cached_func.cache_clear()

    set_tzpath([] if request.param == "tzdata package" else None)
    yield
    set_tzpath(None)


def test_known_zone_codes_and_offsets(spark):
    dst_start = datetime(2026, 3, 8, 8)
    expected = {
        ("America/Chicago", dst_start - timedelta(microseconds=1)): ("CST", "UTC-6"),
        ("America/Chicago", dst_start): ("CDT", "UTC-5"),
        ("America/Chicago", datetime(2006, 3, 20)): ("CST", "UTC-6"),
        ("America/St_Johns", datetime(2026, 1, 1)): ("NST", "UTC-3:30"),
        ("Asia/Kolkata", dst_start): ("IST", "UTC+5:30"),
        ("Pacific/Honolulu", dst_start): ("HST", "UTC-10"),
        ("UTC", dst_start): ("UTC", "UTC+0"),
        (None, dst_start): ("UTC", "UTC+0"),
        ("america/chicago", dst_start): (None, None),
        ("", dst_start): (None, None),
    }
    assert clocks(spark, list(expected)) == expected


def test_all_zones_match_zoneinfo_across_centuries(spark, database):
    rng = random.Random(2)
    year_ranges = [
        (2, 1900),
        (1900, 1970),
        (1970, 2026),
        (2026, 2040),
        (2040, 2130),
        (2130, 9998),
    ]
    cases = [
        (
            zone,
            datetime(rng.randrange(*year_range), 1, 1)
            + timedelta(days=rng.uniform(0, 365)),
        )
        for zone in get_zone_names()
        for year_range in year_ranges * 2
    ]
    cases += [
        (
            "America/Chicago",
            datetime(year, 3, day, 8) - timedelta(seconds=seconds_before),
        )
        for year in (2037, 2038, 2100, 2128, 2129, 2200, 2400, 9998)
        for day in range(7, 16)
        for seconds_before in (0, 1)
    ]
    assert clocks(spark, cases) == {case: lookup_zone_info(*case) for case in cases}


def test_is_zone_name_requires_exact_match(spark):
    names = [
        "US/Central",
        " UTC",
        "utc",
        "localtime",
        "posixrules",
        "+05:30",
        "CDT",
        "",
        None,
    ]
    df = create_df(spark, "zone string", [(name,) for name in names])
    assert [r[0] for r in df.select(is_zone_name("zone")).collect()] == [
        True,
        *[False] * 7,
        None,
    ]
