"""Geospatial expressions for `latitude` and `longitude` coordinates in degrees."""

EARTH_RADIUS_KM = 6371

VALID_POSITION = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def haversine_km(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> str:
    """Return the great-circle distance in km. The haversine formula gives exactly 0 for identical coordinates."""
    haversine = (
        f"pow(sin(radians({other_latitude} - {latitude}) / 2), 2)"
        f" + cos(radians({latitude})) * cos(radians({other_latitude}))"
        f" * pow(sin(radians({other_longitude} - {longitude}) / 2), 2)"
    )
    # Clamp with `if` rather than `least` so that null coordinates yield null.
    return f"(2 * {EARTH_RADIUS_KM} * asin(sqrt(if({haversine} > 1, 1, {haversine}))))"
