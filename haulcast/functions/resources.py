"""Expressions for the resource (trailer, truck or driver) that a position is reported for."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, when

from haulcast.functions.text import is_valid_equipment_id, strip


def equipment_resource(identifier: Column, resource_type: str) -> Column:
    """Build a struct of `id` (trimmed) and `type`, or null for a blank or unknown identifier."""
    return when(
        is_valid_equipment_id(strip(identifier)),
        _resource_struct(identifier, resource_type),
    )


def driver_resource(name: Column) -> Column:
    """Build a driver's resource struct from any non-blank name, or return null otherwise."""
    return when(strip(name) != "", _resource_struct(name, "Driver"))


def _resource_struct(identifier: Column, resource_type: str) -> Column:
    return struct(strip(identifier), lit(resource_type)).cast(
        "struct<id: string, type: string>"
    )
