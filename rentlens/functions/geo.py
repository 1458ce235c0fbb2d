"""Distances and coordinates on a spherical Earth, in miles."""

import math

EARTH_RADIUS_MILES = 3959


def haversine_miles(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> str:
    """Return the haversine distance between two points given in degrees, or null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({other_latitude} - {latitude}) / 2), 2) + cos(radians({latitude}))"
        f" * cos(radians({other_latitude})) * pow(sin(radians({other_longitude} - {longitude}) / 2), 2)"
    )
    # For antipodal points, rounding error can push the square root just above 1, where asin returns NaN.
    return f"(2 * {EARTH_RADIUS_MILES} * nanvl(asin(sqrt(abs({haversine}))), pi() / 2))"


def has_valid_coordinates(latitude: str, longitude: str) -> str:
    """Check that both coordinates are non-null and in range."""
    return f"({latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180)"


def cartesian_miles(latitude: str, longitude: str) -> dict[str, str]:
    """Convert to Earth-centered x, y and z, which need no special handling at the poles or the antimeridian."""
    parallel_radius = f"{EARTH_RADIUS_MILES} * cos(radians({latitude}))"
    return {
        "x": f"{parallel_radius} * cos(radians({longitude}))",
        "y": f"{parallel_radius} * sin(radians({longitude}))",
        "z": f"{EARTH_RADIUS_MILES} * sin(radians({latitude}))",
    }


def chord_miles(surface_miles: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_MILES * math.sin(surface_miles / (2 * EARTH_RADIUS_MILES))
