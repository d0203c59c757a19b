"""Coordinates and distances on a spherical Earth. Angles are in degrees, lengths in metres."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_METERS = 6_371_000.0


def has_valid_coordinates() -> Column:
    """Check whether a row's `latitude` and `longitude` are within their valid ranges."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def haversine_distance(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_METERS * asin(sqrt(least(haversine, lit(1.0))))


def to_ecef(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to ECEF `x`, `y` and `z`, avoiding grid discontinuities at the poles and date line."""
    lat = radians(latitude)
    lon = radians(longitude)
    return {
        "x": EARTH_RADIUS_METERS * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_METERS * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_METERS * sin(lat),
    }
