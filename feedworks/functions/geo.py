"""Geospatial functions on a spherical Earth model. Coordinates are in degrees and distances in kilometres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that coordinates are in range and not (0, 0), the feeds' missing-value sentinel. Never returns null."""
    lat, lon = F.col(latitude), F.col(longitude)
    is_valid = lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    return F.coalesce(is_valid, F.lit(False))


def great_circle_km(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance between two structs with ``latitude`` and ``longitude`` fields."""
    sin_half_dlat = F.sin(F.radians(point_b["latitude"] - point_a["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(point_b["longitude"] - point_a["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(point_a["latitude"])) * F.cos(
        F.radians(point_b["latitude"])
    )
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Return a struct of the coordinates and geocentric ``x``, ``y``, ``z``, which don't wrap at the antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.struct(
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat_rad)).alias("z"),
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance between the same points."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
