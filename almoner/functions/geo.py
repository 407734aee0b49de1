"""Geospatial expressions for coordinate formatting and distance calculation."""

EARTH_RADIUS_MILES = 3958.8


def format_point(latitude: str, longitude: str) -> str:
    """Format a point as `latitude,longitude` with six decimal places; null if either coordinate is null."""
    coordinates = (
        f"CAST(CAST({degrees} AS DECIMAL(9, 6)) AS STRING)"
        for degrees in (latitude, longitude)
    )
    return "concat({}, ',', {})".format(*coordinates)


def haversine_miles(a: str, b: str) -> str:
    """Compute the great-circle distance in miles between two `lat`/`lon` structs in degrees; null if either is null."""
    haversine = (
        f"pow(sin(radians({b}.lat - {a}.lat) / 2), 2)"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)"
    )
    # Clamp to [0, 1]: for antipodal points, floating-point error can push the value outside the domain of asin.
    miles = (
        f"2 * {EARTH_RADIUS_MILES}D * asin(sqrt(greatest(0D, least(1D, {haversine}))))"
    )
    return f"IF({a} IS NULL OR {b} IS NULL, NULL, {miles})"
