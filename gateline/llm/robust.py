"""Minimum covariance determinant (MCD) estimation for any number of groups, in Spark SQL.

Uses the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): refit the mean and
covariance on the vectors nearest under the previous fit, which never increases the determinant.
Each step is one aggregation. Vectors are aggregated into narrow distance bins, so no group is ever
sorted or collected, and the estimates stay in a table with one row per group and initialization.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateline.llm.scratch import TempTableStore, store
from gateline.operators.lookup import join_low_cardinality

# Bins per unit of log1p(squared distance), giving at most a few thousand bins in total.
_NUM_DISTANCE_BINS = 64
# Terms are summed as integer multiples of this unit, so results do not depend on summation order.
_FIXED_POINT_UNIT = "1e-7"
# Fits are ordered by log-determinant, the first field. Precision is the inverse covariance matrix.
_FIT_SCHEMA = (
    "struct<log_determinant double, centre array<double>, precision array<double>>"
)


def with_robust_distance(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[tuple[Column, float]],
    is_eligible: Column,
    *,
    support_fraction: float = 0.75,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add each row's robust Mahalanobis ``distance`` within its group, and drop ``group_cols``.

    ``group_cols`` are non-null string columns, ordered from the finest grouping to the coarsest.
    Each row is scored against the first of its groups that has at least four distinct vectors per
    feature. The distance is null if there is no such group or the row is not eligible. Vectors are
    deduplicated before fitting, so duplicates cannot dominate the estimate. ``df`` is read more
    than once and must be cheap to recompute.

    Args:
        features: Pairs of feature expression and minimum standard deviation. The corresponding
            variance is added to the covariance diagonal.
        support_fraction: The fraction of a group's vectors included in the MCD support subset.
        tolerance: A fit has converged when its log-determinant decreases by less than this.
    """
    feature_cols, min_stddevs = zip(*features, strict=True)
    df = df.withColumn("vector", F.when(is_eligible, F.array(*feature_cols)))
    df = df.withColumns(
        {name: F.concat(F.lit(f"{name}="), name) for name in group_cols}
    )
    memberships = df.select(F.explode(F.array(*group_cols)).alias("group"), "vector")
    with TempTableStore(df.sparkSession, "robust") as temp_tables:
        vectors = temp_tables.store(memberships.dropna().distinct())
        fits = _run_concentration_steps(
            vectors, min_stddevs, support_fraction, tolerance, temp_tables
        )
        best_fits = fits.groupBy("group").agg(F.min("fit").alias("fit"))
        best_fits = store(
            memberships.select("group").distinct().join(best_fits, "group", "left"),
            "estimates",
        )
    fit_cols = [f"fit_{level}" for level in range(len(group_cols))]
    for group_col, fit_col in zip(group_cols, fit_cols, strict=True):
        df = join_low_cardinality(df, best_fits.toDF(group_col, fit_col), [group_col])
    df = df.withColumn("fit", F.coalesce(*fit_cols))
    distance = F.sqrt(_squared_distance(len(min_stddevs)))
    return df.withColumn("distance", distance).drop(
        "fit", "vector", *group_cols, *fit_cols
    )


def _run_concentration_steps(
    vectors: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float,
    tolerance: float,
    temp_tables: TempTableStore,
) -> DataFrame:
    """Return the converged ``fit`` for each ``group`` and initialization (``start``)."""
    fits = temp_tables.store(
        _compute_initial_estimates(vectors, min_stddevs).withColumn(
            "moving", F.lit(True)
        )
    )
    while not (active_fits := fits.filter("moving")).isEmpty():
        vectors_with_fits = join_low_cardinality(vectors, active_fits, ["group"])
        updated_fits = _fit_support_subset(
            vectors_with_fits, min_stddevs, support_fraction
        )
        has_improved = F.col("before") - F.col("fit.log_determinant") >= tolerance
        updated_fits = updated_fits.select(
            "group", "start", "fit", has_improved.alias("moving")
        )
        fits = temp_tables.store(
            fits.filter(~F.col("moving")).unionByName(updated_fits)
        )
    return fits


def _compute_initial_estimates(
    vectors: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Return two diagonal initial fits per group: one from mean/variance, one from median/IQR."""
    min_stddev = F.get(F.lit(list(min_stddevs)), "axis")
    histogram = (
        vectors.select("group", F.posexplode("vector").alias("axis", "value"))
        .groupBy(
            "group",
            "axis",
            (F.round(F.col("value") / min_stddev * 8) * min_stddev / 8).alias("value"),
        )
        .count()
    )
    value, n = F.col("value"), F.col("count")
    axis_window = Window.partitionBy("group", "axis")
    cdf = F.sum(n).over(axis_window.orderBy(value)) / F.sum(n).over(axis_window)
    q1, median, q3 = (
        F.min(F.when(F.col("reached") >= q, value)) for q in (0.25, 0.5, 0.75)
    )
    mean = F.sum(n * value) / F.sum(n)
    estimates = F.array(
        F.array(mean, F.abs(F.sum(n * value * value) / F.sum(n) - mean * mean)),
        F.array(median, ((q3 - q1) / (2 * NormalDist().inv_cdf(0.75))) ** 2),
    )
    centre = F.col("guess")[0]
    variance = F.col("guess")[1] + min_stddev**2
    axis_estimate = F.struct("axis", centre.alias("centre"), variance.alias("variance"))
    axes = F.col("axes")
    precision = (
        1 / axes[i]["variance"] if i == j else F.lit(0.0)
        for i, j in _upper_triangle_indices(len(min_stddevs))
    )
    return (
        histogram.withColumn("reached", cdf)
        .groupBy("group", "axis")
        .agg(F.sum(n).alias("n"), estimates.alias("guesses"))
        .filter(F.col("n") >= 4 * len(min_stddevs))
        .select("group", "axis", F.posexplode("guesses").alias("start", "guess"))
        .groupBy("group", "start")
        .agg(F.sort_array(F.collect_list(axis_estimate)).alias("axes"))
        .select(
            "group", "start", _fit(F.lit(math.inf), axes["centre"], F.array(*precision))
        )
    )


def _fit_support_subset(
    vectors_with_fits: DataFrame, min_stddevs: Sequence[float], support_fraction: float
) -> DataFrame:
    """Refit on the nearest ``support_fraction`` of the vectors.

    Returns the new ``fit`` and the previous log-determinant as ``before``.
    """
    n_features = len(min_stddevs)
    terms = {f"m{i}": f"vector[{i}]" for i in range(n_features)}
    terms |= {
        f"m{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in _upper_triangle_indices(n_features)
    }
    distance_bin = F.floor(F.log1p(_squared_distance(n_features)) * _NUM_DISTANCE_BINS)
    keys = ["group", "start", "before"]
    binned_df = (
        vectors_with_fits.withColumns(
            {"before": F.col("fit.log_determinant"), "shell": distance_bin}
        )
        .groupBy(*keys, "shell")
        .agg(
            F.count("*").alias("n"),
            *(
                F.expr(f"sum(rint({term} / {_FIXED_POINT_UNIT})) AS {name}")
                for name, term in terms.items()
            ),
        )
    )
    # Weight the boundary bin by the fraction of it needed to complete the support subset.
    fit_window = Window.partitionBy(*keys)
    n = F.col("n")
    n_remaining = support_fraction * F.sum(n).over(fit_window) - (
        F.sum(n).over(fit_window.orderBy("shell")) - n
    )
    means = (
        f"sum(weight * {name}) / sum(weight * n) * {_FIXED_POINT_UNIT} AS {name}"
        for name in terms
    )
    moments = (
        binned_df.withColumn("weight", F.least(n_remaining / n, F.lit(1.0)))
        .filter(F.col("weight") > 0)
        .groupBy(*keys)
        .agg(*map(F.expr, means))
    )
    correction = _consistency_factor(n_features, support_fraction)
    covariance = (
        f"{correction}D * (m{i}_{j} - m{i} * m{j}) + {min_stddevs[i] ** 2 * (i == j)}D"
        for i, j in _upper_triangle_indices(n_features)
    )
    fits = moments.selectExpr(
        *keys,
        f"array({', '.join(f'm{i}' for i in range(n_features))}) AS centre",
        f"array({', '.join(covariance)}) AS matrix",
        "0D AS log_determinant",
    )
    for axis in range(n_features):
        fits = _apply_sweep_operator(fits, axis, n_features)
    precision = F.transform("matrix", lambda entry: -entry)
    return fits.select(
        *keys, _fit(F.col("log_determinant"), F.col("centre"), precision)
    )


def _apply_sweep_operator(fits: DataFrame, axis: int, size: int) -> DataFrame:
    """Sweep the symmetric ``matrix`` on one axis. Sweeping every axis gives its negated inverse."""
    indices = _upper_triangle_indices(size)

    def entry_sql(i: int, j: int) -> str:
        return f"matrix[{indices.index((min(i, j), max(i, j)))}]"

    def swept_entry_sql(i: int, j: int) -> str:
        if axis not in (i, j):
            return f"{entry_sql(i, j)} - {entry_sql(i, axis)} * {entry_sql(axis, j)} / {pivot}"
        return f"{'-1' if i == j else entry_sql(i, j)} / {pivot}"

    pivot = entry_sql(axis, axis)
    # explode() stops Catalyst from collapsing all sweeps into one exponentially large expression.
    matrix = F.expr(
        f"explode(array(array({', '.join(swept_entry_sql(i, j) for i, j in indices)})))"
    )
    fits = fits.withColumn("log_determinant", F.expr(f"log_determinant + ln({pivot})"))
    return fits.withColumn("matrix", matrix)


def _fit(log_determinant: Column, centre: Column, precision: Column) -> Column:
    fit = F.struct(log_determinant, centre, precision)
    return fit.cast(_FIT_SCHEMA).alias("fit")


def _squared_distance(size: int) -> Column:
    deviations = [f"(vector[{i}] - fit.centre[{i}])" for i in range(size)]
    terms = (
        f"{1 if i == j else 2} * fit.precision[{k}] * {deviations[i]} * {deviations[j]}"
        for k, (i, j) in enumerate(_upper_triangle_indices(size))
    )
    return F.abs(F.expr(" + ".join(terms)))


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    """Return the indices of a symmetric matrix's upper triangle, in storage order."""
    return list(combinations_with_replacement(range(size), 2))


def _consistency_factor(size: int, support_fraction: float) -> float:
    """Return the MCD consistency factor (Croux and Haesbroeck, 1999).

    This is the ratio of a normal distribution's covariance to that of its support subset. The
    chi-squared distributions use the Wilson-Hilferty cube-root approximation.
    """

    def wilson_hilferty_dist(dof: int) -> NormalDist:
        return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))

    chi2_quantile = size * wilson_hilferty_dist(size).inv_cdf(support_fraction) ** 3
    return support_fraction / wilson_hilferty_dist(size + 2).cdf(
        (chi2_quantile / (size + 2)) ** (1 / 3)
    )
