"""Global linear forecasters with one set of weights for the service: training, persistence, evaluation and reporting."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cartwheel.forecasting import adam
from cartwheel.forecasting.least_squares import (
    NUM_TERMS,
    Moments,
    cross_product_sums,
    naive_weights,
)
from cartwheel.forecasting.samples import (
    HORIZON,
    NUM_LAGS,
    ZONE_KEYS,
    build_gap_filled_samples,
    latest_inputs,
    build_samples_from_series,
)
from cartwheel.functions.columns import floor_div
from cartwheel.functions.times import slot_to_datetime
from cartwheel.operators.series import count_orders_per_slot
from cartwheel.reports.demand import publish_series
from cartwheel.session import resolve_job_folder, materialize
from cartwheel.sources.folders import Folder
from cartwheel.sources.sinks import overwrite_table
from cartwheel.sources.tables import (
    read_parquet_or_empty,
    read_table,
    create_small_dataframe,
)

MODEL_SCHEMA = "step int, term int, coefficient double, samples bigint"
REPORT_SCHEMA = (
    "last_time timestamp, samples bigint, input_window array<bigint>, last_actual array<bigint>, "
    "predicted array<double>, train_mse double"
)
HOLDOUT_SCHEMA = "step int, train_samples bigint, test_samples bigint, model_mse double, naive_mse double"
TRAIN_PERCENT = 80

# Maps each stored term to its row in the weight matrix: the intercept, then the inputs (most recent first).
_TERM_ROWS = (0, *range(NUM_LAGS, 0, -1))


def compute_moments(samples: DataFrame) -> Moments:
    return Moments(samples.agg(cross_product_sums()).first()[0])


def fit_and_save(moments: Moments, folder: Folder) -> DataFrame:
    """Fit ordinary least squares, then save and return one row per step and term (no rows if the fit is not unique)."""
    rows = []
    if moments.has_unique_fit():
        weights = moments.fit()
        rows = [
            (step + 1, term, weights[row_index, step], moments.count)
            for step in range(HORIZON)
            for term, row_index in enumerate(_TERM_ROWS)
        ]
    return overwrite_table(
        create_small_dataframe(folder.spark, rows, MODEL_SCHEMA).coalesce(1), folder
    )


def load_weights(folder: Folder) -> np.ndarray | None:
    """Load the weights saved by ``fit_and_save``, or return None if it found no unique fit."""
    rows = read_parquet_or_empty(folder, MODEL_SCHEMA).collect()
    weights = np.zeros((NUM_TERMS, HORIZON))
    for row in rows:
        weights[_TERM_ROWS[row.term], row.step - 1] = row.coefficient
    return weights if rows else None


def build_forecast_report(series: DataFrame) -> DataFrame:
    """Train on a stored series and report its last six windows with a forecast for the next three.

    The result is empty if the series has fewer than nine windows.
    """
    sums, last_slot, input_window = (
        build_samples_from_series(series)
        .agg(cross_product_sums(), F.max("slot"), latest_inputs())
        .first()
    )
    moments, rows = Moments(sums), []
    if moments.count:
        weights = moments.fit()
        forecast = np.array([1, *input_window]) @ weights
        train_mse = moments.errors(weights).mean()
        rows = [
            (
                slot_to_datetime(last_slot),
                moments.count,
                input_window,
                input_window[-HORIZON:],
                forecast.tolist(),
                train_mse,
            )
        ]
    return create_small_dataframe(series.sparkSession, rows, REPORT_SCHEMA)


def compute_holdout_errors(orders: DataFrame) -> DataFrame:
    """Compute the per-step test MSE of the linear model and the naive forecast on a chronological 80/20 split.

    Samples whose targets span the split point are excluded from both the training and test sets.
    """
    counts = materialize(count_orders_per_slot(orders))
    slot = col("slot")
    split_slot = counts.select(
        F.min(slot) + floor_div((F.max(slot) - F.min(slot) + 1) * TRAIN_PERCENT, 100)
    ).scalar()
    split_label = when(slot < split_slot, "train").when(
        slot - (HORIZON - 1) >= split_slot, "test"
    )
    sums_by_split = (
        build_gap_filled_samples(counts)
        .withColumn("role", split_label)
        .groupBy("role")
        .agg(cross_product_sums())
        .collect()
    )
    moments = {name: Moments(sums) for name, sums in sums_by_split}
    train = moments.get("train")
    test = moments.get("test")
    rows = []
    if train and test and train.has_unique_fit():
        errors = zip(test.errors(train.fit()), test.errors(naive_weights()))
        rows = [
            (step, train.count, test.count, *step_errors)
            for step, step_errors in enumerate(errors, 1)
        ]
    return create_small_dataframe(orders.sparkSession, rows, HOLDOUT_SCHEMA)


def compute_training_losses(orders: DataFrame, epochs: int = adam.EPOCHS) -> DataFrame:
    """Train one zero-initialized linear model on all zones and return the loss before each full-batch epoch.

    Every epoch's loss and gradient are computed exactly from the same moments, so training scans the orders only once.
    """
    moments, losses = (
        compute_moments(
            build_gap_filled_samples(
                count_orders_per_slot(orders, *ZONE_KEYS), ZONE_KEYS
            )
        ),
        [],
    )
    if moments.count:
        initial_weights = np.zeros((NUM_TERMS, HORIZON))
        _, losses = adam.minimize(
            lambda weights: (moments.errors(weights).mean(), moments.gradient(weights)),
            initial_weights,
            epochs,
        )
    rows = [(epoch, loss, moments.count) for epoch, loss in enumerate(losses)]
    return create_small_dataframe(
        orders.sparkSession, rows, "epoch int, loss double, samples bigint"
    )


def demand_forecast_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a forecaster on the stored order series and report the last 30 minutes with a forecast for the next 15."""
    orders = read_table(spark, data_dir, "accepted_orders")
    return build_forecast_report(
        publish_series(orders, resolve_job_folder(spark, out_dir, "order_series"))
    )


def lag_forecaster_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save linear models that predict each of the next three windows from the last six."""
    samples = build_gap_filled_samples(
        count_orders_per_slot(read_table(spark, data_dir, "accepted_orders"))
    )
    return fit_and_save(
        compute_moments(samples), resolve_job_folder(spark, out_dir, "lag_model")
    )


def lag_forecaster_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one forecaster on all zones' samples for 50 full-batch epochs and report the loss of each epoch."""
    return compute_training_losses(read_table(spark, data_dir, "accepted_orders"))


def forecast_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear forecaster's mean squared error with a naive baseline on the last 20% of the series."""
    return compute_holdout_errors(read_table(spark, data_dir, "accepted_orders"))
