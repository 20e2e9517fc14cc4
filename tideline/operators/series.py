"""Monthly time series statistics. Each series has one row per ``month_start``, so its size is bounded."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.dates import Period, month_index
from tideline.runtime import with_columns_evaluated_once

_CHUNK_PAIRS = 100_000
_NOISE_TOLERANCE = 1e-13
_VARIATION_TOLERANCE = 1e-9


def linear_trend(
    series: DataFrame, keys: Sequence[str], value_col: str, period: Period
) -> DataFrame:
    """Fit a least-squares trend to each series over ``period``.

    Returns ``n_months``, ``mean``, ``slope``, ``intercept`` and ``r2``. Time is measured in months since
    the start of the period, so missing months do not compress the time axis.
    """
    elapsed_months = period.elapsed()
    return (
        series.filter(period.holds() & F.col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("n_months"),
            F.avg(value_col).alias("mean"),
            F.regr_slope(value_col, elapsed_months).alias("slope"),
            F.regr_intercept(value_col, elapsed_months).alias("intercept"),
            F.pow(_pearson_correlation(F.col(value_col), elapsed_months), 2).alias(
                "r2"
            ),
        )
    )


def seasonal_anomalies(
    series: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``normal`` (calendar-month mean), ``anomaly``, ``z_score`` and ``rolling_12`` (trailing 12-month mean)."""
    season_window = Window.partitionBy(*keys, F.month("month_start"))
    rolling_window = (
        Window.partitionBy(*keys)
        .orderBy(month_index("month_start"))
        .rangeBetween(-11, 0)
    )
    stddev = F.when(
        _has_variation(
            F.min(value_col).over(season_window), F.max(value_col).over(season_window)
        ),
        F.stddev_samp(value_col).over(season_window),
    )
    return (
        series.withColumn("rolling_12", F.avg(value_col).over(rolling_window))
        .withColumns(
            {"normal": F.avg(value_col).over(season_window), "_deviation": stddev}
        )
        .withColumn("anomaly", F.col(value_col) - F.col("normal"))
        .withColumn("z_score", F.try_divide("anomaly", "_deviation"))
        .select(*series.columns, "normal", "anomaly", "z_score", "rolling_12")
    )


def collect_series_arrays(
    series: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Collect each series into one row with a ``readings`` array that :func:`to_matrix` can unpack."""
    reading = F.struct(
        month_index("month_start").alias("month"), F.col(value_col).alias("value")
    )
    return (
        with_columns_evaluated_once(series, reading=reading)
        .groupBy(*keys)
        .agg(F.collect_list("reading").alias("readings"))
    )


def to_matrix(readings: pa.Array, first_month: int, n_months: int) -> np.ndarray:
    """Convert a batch of ``readings`` to a series-by-month matrix, with NaN for missing months."""
    flattened = readings.flatten()
    matrix = np.full((len(readings), n_months), np.nan)
    indices = (
        readings.value_parent_indices().to_numpy(),
        flattened.field("month").to_numpy() - first_month,
    )
    matrix[indices] = flattened.field("value").to_numpy()
    return matrix


def seasonal_kendall(
    series: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the seasonal Kendall statistic and Sen's slope (Hirsch, Slack and Smith, 1982).

    Each month is compared with the same month of other years inside a UDF, which avoids exploding pairs into rows.
    """
    statistics = F.arrow_udf(
        _compute_kendall_stats, "n_pairs long, kendall_s long, sen_slope double"
    )("readings")
    return (
        with_columns_evaluated_once(
            collect_series_arrays(series, keys, value_col), statistics=statistics
        )
        .select(*keys, "statistics.*")
        .filter(F.col("n_pairs") > 0)
        .select(
            *keys,
            "n_pairs",
            "kendall_s",
            F.try_divide("kendall_s", "n_pairs").alias("tau"),
            "sen_slope",
        )
    )


def _compute_kendall_stats(readings: pa.Array) -> pa.Array:
    years = readings.flatten().field("month").to_numpy() // 12
    n_years = max(2, np.ptp(years) + 1)
    earlier, later = np.triu_indices(n_years, 1)
    values = to_matrix(readings, 12 * years.min(), 12 * n_years).reshape(
        -1, n_years, 12
    )
    results = []
    for chunk in np.array_split(values, 1 + len(values) * len(later) // _CHUNK_PAIRS):
        diffs = chunk[:, later] - chunk[:, earlier]
        diffs[np.abs(diffs) < _VARIATION_TOLERANCE] = 0.0
        slopes = np.sort(
            (diffs / (later - earlier)[:, None]).reshape(len(chunk), 12 * len(later))
        )
        n_pairs = np.isfinite(slopes).sum(axis=1)
        middle_slopes = np.take_along_axis(
            slopes, np.column_stack([(n_pairs - 1) // 2, n_pairs // 2]), axis=1
        )
        results.append(
            (
                n_pairs,
                (slopes > 0).sum(axis=1) - (slopes < 0).sum(axis=1),
                middle_slopes.mean(axis=1),
            )
        )
    return pa.StructArray.from_arrays(
        list(map(np.concatenate, zip(*results))), ["n_pairs", "kendall_s", "sen_slope"]
    )


def with_run_id(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``run`` ID shared by consecutive months of a series (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("month_start"))
    return series.withColumn("run", month_index("month_start") - row_number)


def run_span_aggregates() -> list[Column]:
    """Return aggregate expressions for a run's ``first_month``, ``last_month`` and ``n_months``."""
    return [
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
        F.count("*").cast("int").alias("n_months"),
    ]


def lagged_correlation(
    predictors: DataFrame,
    predictor_col: str,
    responses: DataFrame,
    response_col: str,
    keys: Sequence[str],
    max_lag: int,
) -> DataFrame:
    """Compute ``n_pairs`` and the predictor's ``correlation`` with the later response per series and ``lag_months``."""
    return (
        predictors.withColumn("lag_months", F.explode(F.lit(list(range(max_lag + 1)))))
        .withColumn("month_start", F.add_months("month_start", "lag_months"))
        .join(responses, [*keys, "month_start"])
        .filter(F.col(predictor_col).isNotNull() & F.col(response_col).isNotNull())
        .groupBy(*keys, "lag_months")
        .agg(
            F.count("*").cast("int").alias("n_pairs"),
            F.when(
                F.count("*") >= 3,
                _pearson_correlation(F.col(predictor_col), F.col(response_col)),
            ).alias("correlation"),
        )
    )


def _pearson_correlation(a: Column, b: Column) -> Column:
    """Return an aggregate expression for the Pearson correlation, which is null if either column is constant."""
    both_vary = _has_variation(F.min(a), F.max(a)) & _has_variation(F.min(b), F.max(b))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    )


def _has_variation(min_value: Column, max_value: Column) -> Column:
    """Check whether the range exceeds floating-point noise, since means of equal readings can differ slightly."""
    return max_value - min_value > _NOISE_TOLERANCE * F.abs(max_value)
