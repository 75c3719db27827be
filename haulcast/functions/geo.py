"""Geospatial expressions for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, floor, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_plausible(latitude: Column, longitude: Column) -> Column:
    """Check whether coordinates are in range and not (0, 0), which indicates no GPS fix."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def grid_cell(degrees: Column, cells_per_degree: float) -> Column:
    """Return the grid row or column index for a coordinate."""
    return floor(degrees * cells_per_degree).cast("int")
