"""Geospatial column expressions. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0

# (shift, mask) pairs that spread 31 bits across the even bit positions of a 64-bit integer.
_BIT_INTERLEAVE_MASKS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)
_STEPS_PER_DEGREE = 2**22


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def grid_cell(degrees: Column, cells_per_degree: Column | int) -> Column:
    return F.floor(degrees * cells_per_degree).cast("int")


def great_circle_metres(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance between two (`latitude`, `longitude`) structs; 0 if equal."""

    def haversine(axis: str) -> Column:
        return F.pow(F.sin(F.radians(point_b[axis] - point_a[axis]) / 2), 2)

    cos_lat_product = F.cos(F.radians(point_a["latitude"])) * F.cos(
        F.radians(point_b["latitude"])
    )
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    return (
        2
        * EARTH_RADIUS_METRES
        * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def cartesian_metres(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to 3D Cartesian coordinates, avoiding edge cases at the poles and antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_METRES * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_METRES * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_METRES * F.sin(lat_rad),
    }


def z_order(latitude: Column, longitude: Column) -> Column:
    """Return the Z-order (Morton) code. Points with similar codes tend to be close on the map."""

    def spread_bits(degrees: Column) -> Column:
        bits = F.floor((degrees + 180) * _STEPS_PER_DEGREE)
        for shift, mask in _BIT_INTERLEAVE_MASKS:
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(mask)
        return bits

    return F.shiftleft(spread_bits(latitude), 1).bitwiseOR(spread_bits(longitude))
