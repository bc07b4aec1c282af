"""Positions and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermofleet.functions.expressions import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the great-circle distance between points given in degrees; null if any input is null."""
    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    haversine = _haversine(lat_a, lat_b) + cos_lat_product * _haversine(lon_a, lon_b)
    clamped = F.when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return F.asin(F.sqrt(clamped)) * (2 * EARTH_RADIUS_KM)


def unit_vector(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Convert a point to unit-sphere `x`, `y` and `z`, avoiding pole and date line edge cases."""
    lat, lon = F.radians(lat), F.radians(lon)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def _haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.pow(F.sin((F.radians(end) - F.radians(start)) / 2), 2)
