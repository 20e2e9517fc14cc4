"""Models fitted to the measurements: seasonal clustering, forecasting and oxygen regression."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.dates import Period
from tideline.operators import rasters, series
from tideline.operators.learning import fit_linear_regression, k_means
from tideline.plans.products import NUTRIENTS
from tideline.runtime import checkpoint

TRAINING_PERIOD = Period(date(2012, 1, 1), date(2020, 12, 1))

_HARMONICS = (1, 2)
_RIDGE_PENALTY = 0.5


def cluster_by_seasonality(tsm: DataFrame, k: int = 4) -> DataFrame:
    """Cluster zones with k-means on the seasonal profile of their monthly ``mean_tsm`` series.

    A zone's profile is its twelve calendar-month means divided by their average. Zones with a missing
    calendar month or a non-positive average are excluded.
    """
    month_aggs = [
        F.avg(F.when(F.month("month_start") == month, F.col("mean_tsm")))
        for month in range(1, 13)
    ]
    monthly_means = tsm.groupBy("zone_id").agg(F.array(*month_aggs).alias("normals"))
    profiles = (
        monthly_means.withColumn(
            "level", sum(F.col("normals")[month] for month in range(12)) / 12
        )
        .where(F.col("level") > 0)
        .select(
            "zone_id",
            F.array_position("normals", F.array_max("normals"))
            .cast("int")
            .alias("peak_month"),
            F.transform("normals", lambda x: x / F.col("level")).alias("profile"),
        )
    )
    return k_means(checkpoint(profiles), "zone_id", "profile", 12, k).drop("profile")


def forecast_next_year(
    tsm: DataFrame, training: Period = TRAINING_PERIOD, min_months: int = 36
) -> DataFrame:
    """Forecast each zone's ``mean_tsm`` for the twelve months after the training period.

    Fits a linear trend and seasonal harmonics per zone to arcsinh-transformed values. Like a log
    transform, arcsinh makes effects multiplicative and dampens storm outliers, but it is defined at zero.
    ``baseline`` is the training mean for the calendar month, and ``actual`` is the observed value.
    """
    first_month = training.first_number
    n_months = len(training)

    def forecast_batch(readings: pa.Array) -> pa.Array:
        values = series.to_matrix(readings, first_month, n_months + 12)
        return _forecast_year(values[:, :n_months], values[:, n_months:])

    zone_series = series.collect_series_arrays(
        tsm.where(training.elapsed().between(0, n_months + 11)), ["zone_id"], "mean_tsm"
    )
    schema = "array<struct<month:int,n_train:int,actual:double,baseline:double,forecast:double>>"
    month_start = F.add_months(F.lit(training.first), "month").alias("month_start")
    return (
        zone_series.select(
            "zone_id", F.inline(F.arrow_udf(forecast_batch, schema)("readings"))
        )
        .where(F.col("n_train") >= min_months)
        .select("zone_id", month_start, "n_train", "actual", "baseline", "forecast")
    )


def _forecast_year(history: np.ndarray, actual: np.ndarray) -> pa.Array:
    """Forecast twelve months for a batch of zones with vectorized ridge regression. Both inputs have one row per zone."""
    n_zones, n_months = history.shape
    months = np.arange(n_months + 12, dtype=np.int32)
    fourier_terms = [
        trig_fn(2 * np.pi * harmonic * months / 12)
        for harmonic in _HARMONICS
        for trig_fn in (np.sin, np.cos)
    ]
    x_train, x_forecast = np.split(
        np.column_stack(
            [np.ones(len(months)), 2 * months / n_months - 1, *fourier_terms]
        ),
        [n_months],
    )
    observed_mask = np.isfinite(history).astype(float)
    values = np.nan_to_num(history)
    penalty = np.diag([1e-9] + [_RIDGE_PENALTY] * (x_train.shape[1] - 1))
    gram = (
        np.einsum("zm,mi,mj->zij", observed_mask, x_train, x_train, optimize=True)
        + penalty
    )
    weights = np.linalg.solve(gram, (np.arcsinh(values) @ x_train)[..., None])[..., 0]
    same_calendar_month = (months[:n_months, None] - months[n_months:]) % 12 == 0
    n_train = observed_mask.sum(axis=1)
    n_per_month = observed_mask @ same_calendar_month
    overall_mean = values.sum(axis=1) / np.maximum(n_train, 1)
    columns = {
        "month": np.tile(months[n_months:], n_zones),
        "n_train": np.repeat(n_train, 12).astype(np.int32),
        "actual": pa.array(actual.ravel(), from_pandas=True),
        "baseline": np.where(
            n_per_month > 0,
            values @ same_calendar_month / np.maximum(n_per_month, 1),
            overall_mean[:, None],
        ).ravel(),
        "forecast": np.sinh(weights @ x_forecast.T).ravel(),
    }
    rows = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(12 * np.arange(n_zones + 1, dtype=np.int32), rows)


def estimate_oxygen_shortfall(
    deliveries: DataFrame, grids: DataFrame, first_test_month: date = date(2020, 1, 1)
) -> DataFrame:
    """Regress surface oxygen on nitrate, phosphate and latitude, and return predicted minus observed for the test months.

    Cold water holds more oxygen in both hemispheres, so absolute latitude is also a feature.
    """
    samples = rasters.georeference(
        rasters.compute_band_means(deliveries, NUTRIENTS), grids, "inner"
    ).dropna(subset=NUTRIENTS)
    is_test = F.col("month_start") >= first_test_month
    features = [F.col("no3"), F.col("po4"), F.col("lat"), F.abs("lat")]
    predicted = fit_linear_regression(samples.where(~is_test), features, F.col("o2"))
    return samples.where(is_test).select(
        *rasters.PIXEL_KEYS,
        "month_start",
        "o2",
        predicted.alias("predicted_o2"),
        (predicted - F.col("o2")).alias("shortfall"),
    )
