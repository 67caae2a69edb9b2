"""Great-circle distance expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _haversine(degrees: Column) -> Column:
    half_chord = F.sin(F.radians(degrees) / 2)
    return half_chord * half_chord


def great_circle_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if a coordinate is null."""
    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    hav_central_angle = _haversine(to_lat - from_lat) + cos_lat_product * _haversine(
        to_lon - from_lon
    )
    # Floating-point error can push the value just outside [0, 1], where sqrt or asin returns NaN.
    return (
        2
        * EARTH_RADIUS_KM
        * F.nanvl(F.asin(F.sqrt(F.abs(hav_central_angle))), F.lit(math.pi / 2))
    )
