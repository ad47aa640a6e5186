"""A repeat-listing price index, based on Bailey, Muth and Nourse (1963).

Spark aggregates consecutive observations of each listing into one count and one sum per day pair.
The normal equations have one unknown per day and are solved with the conjugate gradient method.
The driver collects only per-day vectors and each day's highest-weight pairs, which form the
preconditioner. The remaining pairs, which can grow quadratically with the number of days, stay
distributed.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homefeed.models.features import has_plausible_price
from homefeed.operators.components import connected_components
from homefeed.operators.joins import broadcast_if_small
from homefeed.operators.listings import daily_snapshots
from homefeed.storage import materialize

HEAVY_PAIRS_PER_DAY = 32
_TOLERANCE = 1e-12

LinearOperator = Callable[[np.ndarray], np.ndarray]


def repeat_listing_index(
    events: DataFrame, heavy_pairs: int = HEAVY_PAIRS_PER_DAY
) -> DataFrame:
    """Return the listing count and least-squares price index for each day.

    The day with the most listings is the base, with an index of 100. The index is null for days
    not connected to it through repeat observations. `heavy_pairs` affects convergence speed but
    not the result.
    """
    listing_window = Window.partitionBy("zpid").orderBy("day")
    day_pairs = materialize(
        daily_snapshots(events.where(has_plausible_price()), ["price"])
        .select(
            F.unix_date("day").alias("later"),
            F.unix_date(F.lag("day").over(listing_window)).alias("earlier"),
            F.log(F.col("price") / F.lag("price").over(listing_window)).alias("growth"),
        )
        .groupBy("later", "earlier")
        .agg(F.count("*").alias("listings"), F.sum("growth").alias("growth")),
        "day-pairs",
    )
    daily_counts = day_pairs.groupBy(F.col("later").alias("day")).agg(
        F.sum("listings").alias("listings")
    )
    base_row = daily_counts.orderBy(F.desc("listings"), "day").first()
    levels = (
        _solve_price_levels(day_pairs.dropna(), base_row.day, heavy_pairs)
        if base_row
        else []
    )
    levels_df = events.sparkSession.createDataFrame(levels, "day int, level double")
    return daily_counts.join(levels_df, "day", "left").select(
        F.date_from_unix_date("day").alias("day"),
        "listings",
        (100 * F.exp("level")).alias("price_index"),
    )


def _solve_price_levels(
    pairs: DataFrame, base_day: int, heavy_pairs: int
) -> list[tuple[int, float]]:
    """Solve for the log price level of each day in the connected component of `base_day`."""
    components = connected_components(
        pairs.select(F.col("later").alias("node"), F.col("earlier").alias("other"))
    )
    base_component = (
        components.where(F.col("node") == base_day).select("component").scalar()
    )
    connected_days = components.where(F.col("component") == base_component).select(
        F.col("node").alias("later")
    )
    rank_window = Window.partitionBy("later").orderBy(F.desc("listings"), "earlier")
    pairs = materialize(
        pairs.join(connected_days, "later").withColumn(
            "is_heavy", F.row_number().over(rank_window) <= heavy_pairs
        ),
        "tied-pairs",
    )
    totals = (
        _symmetrize_pairs(pairs)
        .groupBy("day")
        .agg(F.sum("listings"), F.sum("growth"))
        .collect()
    )
    if not totals:
        return [(base_day, 0.0)]
    days, degrees, growth = map(np.array, zip(*sorted(totals), strict=True))
    is_free = days != base_day

    heavy_edges = (
        _symmetrize_pairs(pairs.where("is_heavy"))
        .select("day", "other", "listings")
        .toPandas()
    )
    src, dst = (np.searchsorted(days, heavy_edges[name]) for name in ("day", "other"))
    weights = heavy_edges["listings"].to_numpy()
    light_edges = _symmetrize_pairs(pairs.where(~F.col("is_heavy")))

    def heavy_matvec(levels: np.ndarray) -> np.ndarray:
        return is_free * (
            degrees * levels - np.bincount(src, weights * levels[dst], len(days))
        )

    def full_matvec(levels: np.ndarray) -> np.ndarray:
        return heavy_matvec(levels) - is_free * _neighbour_sums(
            light_edges, days, levels
        )

    def precondition(residual: np.ndarray) -> np.ndarray:
        return _solve_conjugate_gradient(heavy_matvec, residual, lambda r: r / degrees)

    levels = _solve_conjugate_gradient(full_matvec, is_free * growth, precondition)
    return list(zip(days.tolist(), levels.tolist(), strict=True))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions, with `growth` measured from `other` to `day`."""

    def orient_pairs(day_col: str, other_col: str, sign: int) -> DataFrame:
        growth = (sign * F.col("growth")).alias("growth")
        return pairs.select(
            F.col(day_col).alias("day"),
            F.col(other_col).alias("other"),
            "listings",
            growth,
        )

    return orient_pairs("later", "earlier", 1).union(
        orient_pairs("earlier", "later", -1)
    )


def _neighbour_sums(
    pairs: DataFrame, days: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    levels_df = pairs.sparkSession.createDataFrame(
        zip(days.tolist(), levels.tolist(), strict=True), "other int, level double"
    )
    weighted_sum = F.sum(F.col("listings") * F.col("level")).alias("total")
    sums = (
        pairs.join(broadcast_if_small(levels_df), "other")
        .groupBy("day")
        .agg(weighted_sum)
        .toPandas()
    )
    return np.bincount(np.searchsorted(days, sums["day"]), sums["total"], len(days))


def _solve_conjugate_gradient(
    matvec: LinearOperator, rhs: np.ndarray, precondition: LinearOperator
) -> np.ndarray:
    """Solve `matvec(x) = rhs` for a positive definite operator `matvec`."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = np.zeros(len(rhs))
    prev_rho = 1.0
    while np.linalg.norm(residual) > _TOLERANCE * np.linalg.norm(rhs):
        preconditioned = precondition(residual)
        rho = residual @ preconditioned
        direction = preconditioned + rho / prev_rho * direction
        product = matvec(direction)
        alpha = rho / (direction @ product)
        solution = solution + alpha * direction
        residual = residual - alpha * product
        prev_rho = rho
    return solution
