"""Coordinates and distances on a spherical earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, conv, cos, floor, radians, sin, sqrt, when

from wardbook.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0


def is_valid_point(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that coordinates are in range and not (0, 0), the sentinel for "unknown"; false for null and NaN."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    has_coordinates = (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ((latitude != 0) | (longitude != 0))
    )
    return has_coordinates & latitude.between(-90, 90) & longitude.between(-180, 180)


def half_chord_to_metres(half_chord: Column) -> Column:
    """Convert a half-chord length on the unit sphere to an arc length, rounded to whole metres."""
    return floor(
        2 * EARTH_RADIUS_M * asin(when(half_chord > 1, 1.0).otherwise(half_chord)) + 0.5
    )


def distance_m(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
) -> Column:
    """Return the haversine distance, in whole metres, between two points given in degrees."""
    sin_half_dlat = sin(radians(as_column(to_latitude) - as_column(latitude)) / 2)
    sin_half_dlon = sin(radians(as_column(to_longitude) - as_column(longitude)) / 2)
    cos_product = cos(radians(latitude)) * cos(radians(to_latitude))
    return half_chord_to_metres(
        sqrt(
            sin_half_dlat * sin_half_dlat + cos_product * sin_half_dlon * sin_half_dlon
        )
    )


def grid_cell(degrees: ColumnOrName, cells_per_degree: Column | int) -> Column:
    """Return the grid row or column index of a coordinate."""
    return floor(as_column(degrees) * cells_per_degree)


def z_order(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Interleave the coordinate bits into a Z-order sort key that mostly preserves spatial locality."""

    def spread_bits(degrees: ColumnOrName) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit beside each one.
        return conv(F.bin(grid_cell(as_column(degrees) + 180, 2**22)), 4, 10).cast(
            "long"
        )

    return spread_bits(latitude) * 2 + spread_bits(longitude)
