"""Geospatial helpers for distances and coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, format_string, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def haversine_km(start: Column, end: Column) -> Column:
    """Return the great-circle distance between two structs with ``latitude`` and ``longitude`` in degrees."""
    lat1 = radians(start["latitude"])
    lat2 = radians(end["latitude"])
    delta_lon = radians(end["longitude"]) - radians(start["longitude"])
    haversine = (
        sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin(delta_lon / 2) ** 2
    )
    # Near the antipode floating-point error can push the value just outside [0, 1].
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )


def format_coordinates(point: Column) -> Column:
    """Format a point as ``latitude,longitude`` with seven decimal places; null if either is null."""
    latitude = point["latitude"].cast("double")
    longitude = point["longitude"].cast("double")
    return when(
        latitude.isNotNull() & longitude.isNotNull(),
        format_string("%.7f,%.7f", latitude, longitude),
    )
