"""Train service-level and per-zone LSTMs once, then score each new window with the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cartwheel.forecasting.recurrent import NETWORK, score_runs, train_networks
from cartwheel.forecasting.samples import NUM_LAGS, ZONE_KEYS
from cartwheel.functions.times import SLOTS_PER_DAY, slot_start
from cartwheel.operators.series import (
    truncate_series,
    build_sliding_windows,
    count_orders_per_slot,
)
from cartwheel.session import resolve_job_folder, materialize
from cartwheel.sources.folders import Folder
from cartwheel.sources.sinks import overwrite_table
from cartwheel.sources.tables import read_parquet_or_empty, read_table

# Saved networks are long-lived, and high-volume series need more epochs than usual to converge.
EPOCHS = 100

_MODEL_SCHEMA = f"city string, zone string, {NETWORK}"


def build_all_series(orders: DataFrame) -> DataFrame:
    """Return order counts per zone and slot, plus service-level counts with null city and zone."""
    return materialize(
        count_orders_per_slot(orders, *ZONE_KEYS).unionByName(
            count_orders_per_slot(orders), allowMissingColumns=True
        )
    )


def train_and_save(counts: DataFrame, model_folder: Folder) -> None:
    """Train and save a network per series with at least nine training windows, holding out the last 24 hours."""
    cutoff_slot = (counts.agg(F.max("slot")).first()[0] or 0) + 1 - SLOTS_PER_DAY
    overwrite_table(
        train_networks(
            truncate_series(counts, ZONE_KEYS, cutoff_slot), ZONE_KEYS, EPOCHS
        ),
        model_folder,
    )


def score_saved_networks(counts: DataFrame, model_folder: Folder) -> DataFrame:
    """Score every window after the training period with the saved networks."""
    networks = read_parquet_or_empty(model_folder, _MODEL_SCHEMA)
    trained_until = networks.agg(F.max("last_slot")).first()[0]
    windows = build_sliding_windows(
        counts, ZONE_KEYS, NUM_LAGS, shared_end=True
    ).filter(col("slot") > lit(trained_until))
    return score_runs(windows, networks, ZONE_KEYS).select(
        when(col("zone").isNull(), "service").otherwise("zone").alias("level"),
        *ZONE_KEYS,
        slot_start("slot").alias("time"),
        col("run").alias("input_window"),
        "predicted",
    )


def score(spark: SparkSession, data_dir: str, networks: str) -> DataFrame:
    """Score each new window with the LSTMs saved in ``networks``, without retraining or modifying them."""
    return score_saved_networks(
        build_all_series(read_table(spark, data_dir, "accepted_orders")),
        Folder(spark, networks),
    )


def recurrent_forecast_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast the 15 minutes after each new window with saved LSTMs, at service and zone level.

    Networks are trained only if none exist in ``out_dir``.
    """
    counts = build_all_series(read_table(spark, data_dir, "accepted_orders"))
    model_folder = resolve_job_folder(spark, out_dir, "scoring_networks")
    if read_parquet_or_empty(model_folder, _MODEL_SCHEMA).isEmpty():
        train_and_save(counts, model_folder)
    return score_saved_networks(counts, model_folder)
