"""Robust Mahalanobis distances per cohort, using minimum covariance determinant (MCD) estimates.

See Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator"
(1999), and Boudt et al., "The Minimum Regularized Covariance Determinant Estimator" (2020).

Input points have a `cohort` key, a numeric `spread_by` salt that varies within a cohort, and
feature columns `x0`, `x1` and so on. All cohorts are fitted at once. Each step uses partial
aggregation before the shuffle, so cohorts can be arbitrarily large.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.operators.joins import join_lookup
from homefeed.storage import materialize

_BINS_PER_LOG_UNIT = 64
_LOG_DETERMINANT_TOLERANCE = 0.02
_REWEIGHTING_QUANTILE = 0.975
_STANDARD_NORMAL_IQR = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    shape, x = dof / 2, value / 2
    terms = (
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in range(100 + int(value))
    )
    return sum(terms)


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def fit(points_df: DataFrame, floors: Sequence[float], support: float) -> DataFrame:
    """Fit each cohort's `centre` and `precision` matrix to its most central `support` fraction.

    `floors` gives a minimum standard deviation per feature, whose square is added to the covariance
    diagonal. This regularisation keeps the matrix invertible when a feature is nearly constant,
    such as the symbol count of clean text.

    Starting from the medians, concentration steps (C-steps) repeat until a cohort's determinant
    converges. The floors bound the determinant from below, which guarantees termination. A final
    reweighting step refits on all inliers and reports their count as `n`.
    """
    active_df = materialize(_initial_estimates(points_df, floors), "estimates")
    converged_dfs = []
    while True:
        step_df = materialize(
            _concentration_step(points_df, active_df, floors, support), "estimates"
        )
        has_converged = F.col("gain") < _LOG_DETERMINANT_TOLERANCE
        converged_dfs.append(step_df.filter(has_converged))
        active_df = step_df.filter(~has_converged).drop("gain")
        if active_df.isEmpty():
            break

    scored_df = with_distance(
        points_df, reduce(DataFrame.unionByName, converged_dfs), len(floors)
    )
    is_inlier = F.col("distance") <= chi_square_quantile(
        _REWEIGHTING_QUANTILE, len(floors)
    )
    sums_df = (
        scored_df.filter(is_inlier).groupBy("cohort").agg(*_power_sums(len(floors)))
    )
    return materialize(
        _estimate(sums_df, floors, _REWEIGHTING_QUANTILE, "n"), "estimates"
    )


def with_distance(
    points_df: DataFrame, estimates_df: DataFrame, n_features: int, how: str = "inner"
) -> DataFrame:
    """Join each point to its cohort's estimate and add the squared Mahalanobis `distance`."""
    terms = (
        f"{1 if i == j else 2} * precision[{i}][{j}] * (x{i} - centre[{i}]) * (x{j} - centre[{j}])"
        for i, j in _pairs(n_features)
    )
    joined_df = join_lookup(points_df, estimates_df, ["cohort"], "spread_by", how)
    return joined_df.withColumn("distance", F.expr(" + ".join(terms)))


def _initial_estimates(points_df: DataFrame, floors: Sequence[float]) -> DataFrame:
    # Round to 1/20 of the floor to limit the distinct values the exact percentile has to track.
    quartiles_df = points_df.groupBy("cohort").agg(
        *(
            F.percentile(
                F.rint(F.col(f"x{i}") * 20 / floor) * floor / 20, [0.25, 0.5, 0.75]
            ).alias(f"q{i}")
            for i, floor in enumerate(floors)
        )
    )
    axes = range(len(floors))
    stddevs = [
        (F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / _STANDARD_NORMAL_IQR for i in axes
    ]
    precision_rows = (
        F.array(
            *(
                1 / (stddevs[i] ** 2 + floors[i] ** 2) if i == j else F.lit(0.0)
                for j in axes
            )
        )
        for i in axes
    )
    return quartiles_df.select(
        "cohort",
        F.array(*(F.col(f"q{i}")[1] for i in axes)).alias("centre"),
        F.array(*precision_rows).alias("precision"),
        F.lit(math.inf).alias("log_determinant"),
    )


def _concentration_step(
    points_df: DataFrame,
    estimates_df: DataFrame,
    floors: Sequence[float],
    support: float,
) -> DataFrame:
    """Refit each cohort on the `support` fraction of points nearest to its centre.

    Points are aggregated into narrow distance bins to avoid sorting them. Bins below the cutoff get
    full weight, and the bin that straddles it gets a fractional weight.
    """
    distance_bin = F.floor(
        F.log1p(F.greatest("distance", F.lit(0.0))) * _BINS_PER_LOG_UNIT
    )
    bins_df = (
        with_distance(points_df, estimates_df, len(floors))
        .groupBy(
            "cohort",
            F.col("log_determinant").alias("earlier"),
            distance_bin.alias("ring"),
        )
        .agg(*_power_sums(len(floors)))
    )
    cohort_window = Window.partitionBy("cohort")
    n_preceding = F.sum("n").over(cohort_window.orderBy("ring")) - F.col("n")
    n_remaining = F.ceil(support * F.sum("n").over(cohort_window)) - n_preceding
    bin_weight = F.greatest(F.lit(0.0), F.least(F.lit(1.0), n_remaining / F.col("n")))
    sums_df = (
        bins_df.withColumn("share", bin_weight)
        .groupBy("cohort", "earlier")
        .agg(
            *(F.expr(f"sum(share * {name}) AS {name}") for name in bins_df.columns[3:])
        )
    )
    gain = F.col("earlier") - F.col("log_determinant")
    return (
        _estimate(sums_df, floors, support, "earlier")
        .withColumn("gain", gain)
        .drop("earlier")
    )


def _pairs(n_features: int):
    return combinations_with_replacement(range(n_features), 2)


def _power_sums(n_features: int) -> list[Column]:
    return [
        F.count("*").alias("n"),
        *(F.expr(f"sum(x{i}) AS s{i}") for i in range(n_features)),
        *(F.expr(f"sum(x{i} * x{j}) AS s{i}_{j}") for i, j in _pairs(n_features)),
    ]


def _estimate(
    sums_df: DataFrame, floors: Sequence[float], support: float, *extra_cols: str
) -> DataFrame:
    """Compute centre, precision and log determinant from the `support` fraction's power sums."""
    axes = range(len(floors))
    # Consistency correction: truncating a normal distribution reduces variance by a known factor.
    cutoff = chi_square_quantile(support, len(floors))
    correction = support / chi_square_cdf(cutoff, len(floors) + 2)

    def scatter(i: int, j: int) -> Column:
        covariance = F.expr(f"s{min(i, j)}_{max(i, j)} / n - (s{i} / n) * (s{j} / n)")
        return correction * covariance + (floors[i] ** 2 if i == j else 0.0)

    matrix = F.array(*(F.array(*(scatter(i, j) for j in axes)) for i in axes))
    centre = F.array(*(F.expr(f"s{i} / n") for i in axes)).alias("centre")
    inverse_df = sums_df.select(
        "cohort", *extra_cols, centre, _invert(matrix, len(floors)).alias("inverse")
    )
    return inverse_df.select("cohort", *extra_cols, "centre", "inverse.*")


def _invert(matrix: Column, size: int) -> Column:
    """Compute a positive definite matrix's inverse and log determinant using Gauss-Jordan."""

    def eliminate(state: Column, k: Column) -> Column:
        rows = state["precision"]
        pivot = rows[k][k]

        def sweep(value: Column, i: Column, j: Column) -> Column:
            return (
                F.when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(value - rows[i][k] * rows[k][j] / pivot)
            )

        swept = F.transform(
            rows, lambda row, i: F.transform(row, lambda v, j: sweep(v, i, j))
        )
        return _state(swept, state["log_determinant"] + F.log(pivot))

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(size - 1)), _state(matrix, F.lit(0.0)), eliminate
    )


def _state(matrix: Column, log_determinant: Column) -> Column:
    return F.struct(matrix, log_determinant).cast(
        "struct<precision: array<array<double>>, log_determinant: double>"
    )
