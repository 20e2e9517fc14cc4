"""Lightweight models that are fitted with a few aggregations and predict with native column expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_MIN_IMPROVEMENT = 1e-3


def fit_linear_regression(
    training_data: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit least squares in one pass and return the prediction column. Handles constant and collinear features."""
    terms, n = [*features, label], len(features)
    covariances = [F.covar_pop(a, b) for a, b in product(features, terms)]
    means, moments = training_data.agg(
        F.array(*map(F.avg, terms)), F.array(*covariances)
    ).first()
    if means[n] is None:
        return F.lit(None).cast("double")
    covariance = np.reshape(moments, (n, n + 1))
    scale = np.sqrt(np.diag(covariance))
    scale[scale < 1e-12] = 1.0
    correlation = covariance[:, :n] / np.outer(scale, scale)
    weights = (
        np.linalg.lstsq(correlation, covariance[:, n] / scale, rcond=1e-9)[0] / scale
    )
    # Round to single precision to mask differences from partition summation order and keep the model reproducible.
    means, weights = np.float32(means).tolist(), np.float32(weights).tolist()
    contributions = [
        (feature - mean) * weight
        for feature, mean, weight in zip(features, means, weights)
    ]
    return sum(contributions, F.lit(means[n]))


def k_means(
    points: DataFrame,
    id_column: str,
    vector_column: str,
    dimensions: int,
    k: int,
    n_trials: int = 8,
    max_iterations: int = 200,
) -> DataFrame:
    """Cluster materialized points, adding each point's ``cluster`` and its ``distance`` from the cluster mean.

    Produces ``k`` clusters unless there are fewer distinct points. Several trials run together, and the one
    with the lowest cost is used. Each iteration is one aggregation over all points. A trial with too few
    clusters, initially or because one became empty, samples a centroid as in k-means++; the others run one
    step of Lloyd's algorithm. Sampling uses a hash of the ids, so unlike MLlib's k-means, the result does
    not depend on partitioning. Raises ``RuntimeError`` if it does not converge within ``max_iterations``.
    """
    if points.isEmpty():
        return points.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    active_trials = [[] for _ in range(n_trials)]
    converged_trials = []
    for iteration in range(max_iterations):
        summaries = _summarize_clusters(
            points, id_column, vector_column, dimensions, active_trials, seed=iteration
        )
        previous_trials, active_trials = active_trials, []
        for trial, centroids in enumerate(previous_trials):
            clusters = sorted(
                (row for row in summaries if row.trial == trial),
                key=lambda row: row.mean,
            )
            nonempty_centroids = [
                centroids[row.cluster] for row in clusters if centroids
            ]
            sampled = max(clusters, key=lambda row: row.priority)
            if len(nonempty_centroids) < k and sampled.priority > 0:
                active_trials.append([*nonempty_centroids, sampled.point])
                continue
            means = [row.mean for row in clusters]
            cost = sum(row.n_points * row.variance for row in clusters)
            if sum(row.gaps for row in clusters) <= (
                1 + _MIN_IMPROVEMENT
            ) * cost or np.allclose(means, nonempty_centroids, 1e-12, 0):
                converged_trials.append((cost, nonempty_centroids, means))
            else:
                active_trials.append(means)
        if not active_trials:
            _, centroids, means = min(converged_trials)
            assigned = points.withColumn(
                "cluster",
                _nearest_centroid(
                    vector_column, _nested_array_literal(centroids, 2)
                ).cluster,
            )
            cluster_mean = _nested_array_literal(means, 2)[F.col("cluster")]
            return assigned.withColumn(
                "distance", F.sqrt(_squared_distance(vector_column, cluster_mean))
            )
    raise RuntimeError(f"k-means did not settle in {max_iterations} passes")


def _summarize_clusters(
    points: DataFrame,
    id_column: str,
    vector_column: str,
    dimensions: int,
    trials: list,
    seed: int,
) -> list[Row]:
    """Collect per-trial cluster statistics, each with a point sampled by squared distance from the centroid."""
    assigned = points.select(
        id_column,
        vector_column,
        F.posexplode(_nested_array_literal(trials, 3)).alias("trial", "centres"),
    )
    assigned = assigned.select(
        "*", F.inline_outer(F.array(_nearest_centroid(vector_column, F.col("centres"))))
    )
    uniform_sample = (
        F.pmod(
            F.xxhash64(_nested_array_literal([seed], 1), "trial", id_column),
            F.lit(1 << 52),
        )
        + 0.5
    ) / 2.0**52
    assigned = assigned.withColumn(
        "priority", F.coalesce("gap", F.lit(1.0)) / -F.log(uniform_sample)
    )
    axes = [F.col(vector_column)[axis] for axis in range(dimensions)]
    # Clamp the mean so that rounding error cannot shift it when all points are identical.
    means = [
        F.least(F.greatest(F.avg(axis), F.min(axis)), F.max(axis)) for axis in axes
    ]
    clusters = assigned.groupBy("trial", "cluster").agg(
        F.count("*").alias("n_points"),
        F.array(*means).alias("mean"),
        sum(map(F.var_pop, axes)).alias("variance"),
        F.sum("gap").alias("gaps"),
        F.max("priority").alias("priority"),
        F.array(*[F.max_by(axis, "priority") for axis in axes]).alias("point"),
    )
    return clusters.collect()


def _nearest_centroid(vector_column: str, centroids: Column) -> Column:
    """Return a struct of the nearest centroid's squared distance (``gap``) and index (``cluster``), or null if none."""

    def distance_with_index(centroid: Column, index: Column) -> Column:
        return F.struct(
            _squared_distance(vector_column, centroid).alias("gap"),
            index.alias("cluster"),
        )

    return F.array_min(F.transform(centroids, distance_with_index))


def _squared_distance(vector_column: str, centroid: Column) -> Column:
    return F.aggregate(
        F.zip_with(vector_column, centroid, lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _nested_array_literal(values: list, depth: int) -> Column:
    """Encode nested lists as a single literal, so that every iteration reuses the same generated code."""
    return F.from_json(
        F.lit(json.dumps(values)), "array<" * depth + "double" + ">" * depth
    )
