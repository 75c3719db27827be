"""The results of the queries stated a second time, in plain DuckDB SQL, to test them against.

Each file holds one SELECT. A first line `-- uses: a, b` names the other files it reads from.
"""

import re
from datetime import UTC, datetime
from importlib import resources
from zoneinfo import ZoneInfo

from haulcast.sources.zone_database import get_zone_names


def build_statement(name: str) -> str:
    """The complete statement for a file, with everything it uses as common table expressions."""
    parts: dict[str, str] = {}
    _collect_ctes(name, parts)
    tables = ",\n".join(
        f"{part} AS MATERIALIZED (\n{text})" for part, text in parts.items()
    )
    return f"WITH {tables}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def _collect_ctes(name: str, parts: dict[str, str]) -> None:
    if name == "zone_clocks":
        parts[name] = _build_zone_abbreviations_sql()
        return
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if uses := re.match(r"-- uses: (.*)", text):
        for used in uses[1].split(", "):
            if used not in parts:
                _collect_ctes(used, parts)
    parts[name] = text


def _build_zone_abbreviations_sql() -> str:
    """Every IANA name with the abbreviation of its winter and summer offset; DuckDB has none."""
    seasons = [datetime(2026, month, 15, tzinfo=UTC) for month in (1, 7)]
    rows = {
        f"('{name}', {local.utcoffset().total_seconds() // 60:.0f}, '{local.tzname()}')"
        for name in get_zone_names()
        for local in (moment.astimezone(ZoneInfo(name)) for moment in seasons)
    }
    return (
        f"SELECT * FROM (VALUES {', '.join(sorted(rows))}) AS t(zone, minutes, code)\n"
    )
