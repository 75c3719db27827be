"""Structured JSON logging of job events, in the format parsed by `operators.logs`."""

import json
import logging
from datetime import UTC, datetime

LOGGER = logging.getLogger("haulcast")


def log_event(event: str, level: int = logging.INFO, **members: object) -> None:
    """Log an event as a JSON object. Naive datetimes are treated as UTC."""
    record = {
        **members,
        "event": event,
        "level": logging.getLevelName(level).lower(),
        "timestamp": datetime.now(UTC),
    }
    LOGGER.log(level, json.dumps(record, default=_serialize_value))


def _serialize_value(value: object) -> str:
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or UTC).isoformat()
    return str(value)
