"""Aggregate current listings on a geographic grid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.geo import grid_cell, is_valid_coordinate
from homefeed.functions.numbers import is_positive, positive_or_null
from homefeed.operators.components import connected_components
from homefeed.operators.joins import with_group_aggregates
from homefeed.storage import materialize

ZOOM_LEVELS = (10, 100, 1000)

# Adjacency is symmetric, so checking four of a cell's eight neighbours finds every edge.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _filter_valid_coordinates(listings: DataFrame) -> DataFrame:
    return listings.filter(is_valid_coordinate(F.col("latitude"), F.col("longitude")))


def _cell_columns(cells_per_degree: Column | int) -> list[Column]:
    return [
        grid_cell(F.col("latitude"), cells_per_degree).alias("cell_row"),
        grid_cell(F.col("longitude"), cells_per_degree).alias("cell_col"),
    ]


def heatmap(listings: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS) -> DataFrame:
    """Aggregate listing counts and prices per grid cell at each zoom level (cells per degree)."""
    price = positive_or_null(F.col("price"))
    return (
        _filter_valid_coordinates(listings)
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .groupBy("cells_per_degree", *_cell_columns(F.col("cells_per_degree")))
        .agg(
            F.count("*").alias("listings"),
            F.avg(price).alias("average_price"),
            F.max(price).alias("max_price"),
        )
    )


def find_high_price_zones(
    listings: DataFrame, price_threshold: float = 3_000_000, cells_per_degree: int = 100
) -> DataFrame:
    """Find cells where most listings exceed `price_threshold` and group adjacent ones into zones.

    A zone is identified by its first cell, ordered by row and then by column.
    """
    cell_counts = (
        _filter_valid_coordinates(listings)
        .filter(is_positive(F.col("price")))
        .groupBy(*_cell_columns(cells_per_degree))
        .agg(
            F.count("*").alias("listings"),
            F.count_if(F.col("price") > price_threshold).alias("dear"),
        )
    )
    high_price_cells = cell_counts.filter(2 * F.col("dear") > F.col("listings"))
    node = F.struct("cell_row", "cell_col").alias("node")
    cells = materialize(high_price_cells.select(node, "listings"), "cells")

    def shift_cell(row_offset: int, col_offset: int) -> Column:
        return F.struct(
            (F.col("node.cell_row") + row_offset).alias("cell_row"),
            (F.col("node.cell_col") + col_offset).alias("cell_col"),
        )

    neighbour = F.explode(
        F.array(*(shift_cell(*offset) for offset in _FORWARD_NEIGHBOURS))
    )
    edges = cells.select("node", neighbour.alias("other")).join(
        cells.select(F.col("node").alias("other")), "other"
    )
    cells_with_zone = cells.join(
        connected_components(edges), "node", "left"
    ).withColumn("zone", F.coalesce("component", "node"))
    size_aggs = {
        "zone_cells": (F.sum, F.lit(1)),
        "zone_listings": (F.sum, F.col("listings")),
    }
    return with_group_aggregates(cells_with_zone, ["zone"], "node", size_aggs).select(
        "node.*",
        F.col("zone.cell_row").alias("zone_row"),
        F.col("zone.cell_col").alias("zone_col"),
        *size_aggs,
    )
