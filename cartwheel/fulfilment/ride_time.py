"""Predict an order's ride time from features available at placement.

Log ride time is modelled as an intercept plus additive effects for hour, basket size and zone. The log transform
keeps rare multi-hour outliers from skewing the estimate.
"""

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    struct,
    zeroifnull,
)

from cartwheel.fulfilment.events import is_delivered, placed_orders, ride_minutes
from cartwheel.functions.times import EPOCH, latest, utc_hour
from cartwheel.operators.joins import lookup_join
from cartwheel.session import materialize
from cartwheel.sources.tables import read_table, create_small_dataframe

HOLDOUT_PERIOD = timedelta(hours=48)
HOURS_PER_DAY = 24

# Basket sizes use log2 buckets: up to 1 line, 2 to 3, 4 to 7 and so on; the last bucket is unbounded.
NUM_BASKET_BUCKETS = 6

# Regularization: shrink each effect towards 0 with a pseudo-count of this many average orders.
PRIOR_ORDERS = 2.0


def _basket_bucket() -> Column:
    return least(
        floor(log2(greatest("item_count", lit(1)) + 0.5)), lit(NUM_BASKET_BUCKETS - 1)
    ).cast("int")


def _zone_key() -> Column:
    return struct("city", "zone").alias("place")


@dataclass(frozen=True)
class RideTimeModel:
    """Log-linear ride time model.

    ``common`` is the log-scale estimate from hour and basket size. ``zone_effects`` holds an ``effect`` for each
    zone key (``place``) seen in training.
    """

    common: Column
    zone_effects: DataFrame

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_minutes`` to orders. Requires placed_time, city, zone and item_count."""
        with_zone = lookup_join(
            orders.select("*", _zone_key()), self.zone_effects, ["place"], "left"
        )
        return with_zone.select(
            *orders.columns,
            exp(self.common + zeroifnull("effect")).alias("predicted_minutes")
        )


def fit_ride_times(rides: DataFrame) -> RideTimeModel | None:
    """Fit the model to orders labelled with ``actual_minutes``, or return None if the input is empty.

    Hour and basket effects are fitted jointly by ridge regression on at most 144 group totals. Zones have unbounded
    cardinality, so their effects are then estimated as regularized mean residuals.
    """
    label = log("actual_minutes")
    group_totals = (
        rides.groupBy(utc_hour("placed_time"), _basket_bucket())
        .agg(count("*"), F.sum(label))
        .collect()
    )
    if not group_totals:
        return None
    hours, buckets, counts, sums = map(np.array, zip(*group_totals))
    intercept = sums.sum() / counts.sum()
    design = np.hstack(
        [np.eye(HOURS_PER_DAY)[hours], np.eye(NUM_BASKET_BUCKETS)[buckets]]
    )
    normal_matrix = design.T @ (design * counts[:, None]) + PRIOR_ORDERS * np.eye(
        HOURS_PER_DAY + NUM_BASKET_BUCKETS
    )
    effects = lit(
        np.linalg.solve(normal_matrix, design.T @ (sums - intercept * counts)).tolist()
    )
    baseline = (
        float(intercept)
        + effects[utc_hour("placed_time")]
        + effects[HOURS_PER_DAY + _basket_bucket()]
    )
    zone_effect = F.sum(label - baseline) / (count("*") + PRIOR_ORDERS)
    return RideTimeModel(
        baseline,
        materialize(rides.groupBy(_zone_key()).agg(zone_effect.alias("effect"))),
    )


def predict_holdout(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Hold out the last 48 hours of orders, train on the rest and predict ride times for delivered holdout orders."""
    labelled = placed_orders(
        orders, deliveries.filter(is_delivered()), actual_minutes=ride_minutes()
    )
    rides = materialize(labelled.filter(col("actual_minutes").isNotNull()))
    is_holdout = (
        col("placed_time") > (latest(orders, "event_time") or EPOCH) - HOLDOUT_PERIOD
    )
    model = fit_ride_times(rides.filter(~is_holdout))
    if model is None:
        return create_small_dataframe(
            orders.sparkSession,
            [],
            "order_id string, actual_minutes int, predicted_minutes double",
        )
    return model.predict(rides.filter(is_holdout)).select(
        "order_id", "actual_minutes", "predicted_minutes"
    )


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the ride time model and return its predictions on the holdout set."""
    orders = read_table(spark, data_dir, "accepted_orders")
    deliveries = read_table(spark, data_dir, "delivery_events")
    return predict_holdout(orders, deliveries)
