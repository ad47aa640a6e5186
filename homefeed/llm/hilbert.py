"""Compute the Hilbert curve index of a grid cell as a column expression.

The curve is a small state machine whose state is the reflection and rotation of the current cube.
At each level it reads one bit of every coordinate and emits that many bits of the index. See
Hamilton, "Compact Hilbert Indices" (2006).
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DIMENSIONS = 5


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Index a grid with 2^`bits` cells per side so that consecutive indices are adjacent cells."""
    n_dims = len(coords)
    if not 1 <= n_dims <= MAX_DIMENSIONS or not 1 <= n_dims * bits <= 62:
        raise ValueError(
            f"the curve takes 1 to {MAX_DIMENSIONS} dimensions and 62 bits in all"
        )
    transitions = F.expr(
        f"array({', '.join(map(str, _build_transition_table(n_dims)))})"
    )
    n_corners = 1 << n_dims

    def encode_level(acc: Column, level: Column) -> Column:
        level_bits = (
            F.getbit(coord, level) * (1 << axis) for axis, coord in enumerate(coords)
        )
        transition = transitions[acc["state"] + reduce(Column.__add__, level_bits)]
        rank = transition % n_corners
        return F.struct(
            (acc["index"] * n_corners + rank).alias("index"),
            (transition - rank).alias("state"),
        )

    initial = F.struct(F.lit(0).cast("bigint").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), initial, encode_level)[
        "index"
    ]


def _build_transition_table(n_dims: int) -> list[int]:
    """Build a table mapping `state + corner` to the next state plus the corner's rank on the curve.

    A state encodes an entry corner and an axis as a multiple of the corner count.
    """
    n_corners = 1 << n_dims

    def rotate_left(corner: int, shift: int) -> int:
        shift %= n_dims
        return (corner << shift | corner >> (n_dims - shift)) % n_corners

    def gray_code(number: int) -> int:
        return number ^ number >> 1

    def trailing_ones(number: int) -> int:
        return (number ^ (number + 1)).bit_length() - 1

    transitions = [0] * (n_corners * n_dims * n_corners)
    for entry in range(n_corners):
        for axis in range(n_dims):
            for rank in range(n_corners):
                corner = rotate_left(gray_code(rank), axis + 1) ^ entry
                subcube_entry = gray_code((rank - 1) & ~1) if rank else 0
                subcube_axis = (
                    trailing_ones(rank if rank % 2 else rank - 1) if rank else 0
                )
                next_entry = entry ^ rotate_left(subcube_entry, axis + 1)
                next_axis = (axis + subcube_axis + 1) % n_dims
                state = entry * n_dims + axis
                next_state = next_entry * n_dims + next_axis
                transitions[state * n_corners + corner] = next_state * n_corners + rank
    return transitions
