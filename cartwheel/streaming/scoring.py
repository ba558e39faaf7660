"""Score the order stream with a saved linear forecasting model."""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode, lit, sequence

from cartwheel.forecasting.least_squares import predict_counts
from cartwheel.forecasting.samples import NUM_LAGS, build_gap_filled_samples
from cartwheel.forecasting.shared_models import (
    fit_and_save,
    load_weights,
    compute_moments,
)
from cartwheel.functions.times import (
    EPOCH,
    SLOT,
    latest,
    midnight,
    add_micros,
    slot_index,
    slot_start,
)
from cartwheel.operators.series import count_orders_per_slot
from cartwheel.session import resolve_job_folder
from cartwheel.sources.folders import Folder
from cartwheel.sources.tables import read_table, create_small_dataframe, stream_table
from cartwheel.streaming.runner import stream_into_keyed_table

FORECAST_SCHEMA = "time timestamp, input_window array<bigint>, predicted array<double>"
_MODEL_PREFIX = "trained-before-"


def forecast_windows(
    orders: DataFrame, weights: np.ndarray, since: datetime
) -> DataFrame:
    """Return the six trailing counts and the next three predictions for each non-empty window from ``since`` on.

    Each order contributes to six input windows, so a late order updates all six forecasts.
    """
    age, start = col("age"), lit(since)
    return (
        orders.filter(col("event_time") >= add_micros(start, -(NUM_LAGS - 1) * SLOT))
        .select("event_time", explode(sequence(lit(0), lit(NUM_LAGS - 1))).alias("age"))
        .groupBy(slot_start(slot_index("event_time") + age).alias("time"))
        .agg(
            array(*[count_if(age == lag) for lag in reversed(range(NUM_LAGS))]).alias(
                "input_window"
            )
        )
        .filter((col("time") >= start) & (col("input_window")[NUM_LAGS - 1] > 0))
        .withColumn(
            "predicted",
            predict_counts(array(*map(lit, weights.T.tolist())), col("input_window")),
        )
    )


def load_or_train_model(
    history: DataFrame, model_folder: Folder
) -> tuple[np.ndarray, datetime] | None:
    """Return the saved model's weights and training cutoff (a midnight), or None if there is no unique fit yet.

    The first run with a unique fit trains on all days before the date of the latest order. Later runs reuse that
    model, so a restarted stream keeps scoring with the same weights.
    """
    if not model_folder.names():
        cutoff = midnight(latest(history, "event_time") or EPOCH)
        moments = compute_moments(
            build_gap_filled_samples(count_orders_per_slot(history)).filter(
                slot_start("slot") < cutoff
            )
        )
        if not moments.has_unique_fit():
            return None
        with model_folder.staging() as staged:
            fit_and_save(moments, staged)
            staged.publish_as(model_folder / f"{_MODEL_PREFIX}{cutoff.date()}")
    cutoff_date = model_folder.suffixes(_MODEL_PREFIX)[-1]
    return load_weights(model_folder / f"{_MODEL_PREFIX}{cutoff_date}"), midnight(
        datetime.fromisoformat(cutoff_date)
    )


def forecast_scoring_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Score the order stream with a saved model, forecasting the 15 minutes after each window."""
    folder = resolve_job_folder(spark, out_dir, "live_forecasts")
    model = load_or_train_model(
        read_table(spark, data_dir, "accepted_orders"), folder / "models"
    )
    if model is None:
        return create_small_dataframe(spark, [], FORECAST_SCHEMA)
    forecasts = forecast_windows(
        stream_table(spark, data_dir, "accepted_orders"), *model
    )
    return stream_into_keyed_table(forecasts, ["time"], folder, live)
