"""Coordinates and distances on a sphere."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(longitude: Column, latitude: Column) -> Column:
    """Check that both coordinates are present and in range."""
    return longitude.between(-180, 180) & latitude.between(-90, 90)


def unit_vector(longitude: str, latitude: str) -> list[Column]:
    """Convert to x, y, z on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    lon_rad = F.radians(longitude)
    lat_rad = F.radians(latitude)
    return [
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    ]


def distance_km(
    longitude: str, latitude: str, to_longitude: str, to_latitude: str
) -> Column:
    """Compute the great-circle distance using the haversine formula."""

    def haversine(start: str, end: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(end) - F.col(start)) / 2), 2)

    cos_product = F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude))
    hav_angle = haversine(latitude, to_latitude) + cos_product * haversine(
        longitude, to_longitude
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(hav_angle, F.lit(1.0))))
