"""Spherical geometry as column expressions.

Angles are degrees at the edges and radians inside.  Distances use the
haversine form of the great-circle distance, which stays exact for a point's
distance to itself (the arc-cosine form loses precision and can give NaN there).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in metres used for every distance (the WGS-84 equatorial radius).
EARTH_RADIUS_M = 6378137.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Unit-sphere vector (x, y, z) of a latitude and longitude in degrees."""
    phi = F.radians(_col(lat))
    lam = F.radians(_col(lon))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def vector_lat(x, y, z) -> Column:
    """Latitude in degrees of a (not necessarily unit) vector."""
    return F.degrees(F.atan2(_col(z), F.hypot(_col(x), _col(y))))


def vector_lon(x, y) -> Column:
    """Longitude in degrees of a (not necessarily unit) vector."""
    return F.degrees(F.atan2(_col(y), _col(x)))


def haversine_m(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlam = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))


def wrap_longitude(v) -> Column:
    """Shift by 360 degrees once when strictly outside [-180, 180]."""
    v = _col(v)
    return F.when(v > 180.0, v - 360.0).when(v < -180.0, v + 360.0).otherwise(v)


def valid_lon(lon) -> Column:
    return _col(lon).between(-180.0, 180.0)


def valid_lat(lat) -> Column:
    return _col(lat).between(-90.0, 90.0)
