"""Linear forecasters fitted separately for each zone or city."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    transform,
)

from cartwheel.forecasting.least_squares import (
    fit_weights,
    predict_counts,
    cross_product_sums,
)
from cartwheel.forecasting.samples import (
    HORIZON,
    NUM_LAGS,
    SAMPLE_LENGTH,
    ZONE_KEYS,
    build_gap_filled_samples,
    inputs,
    latest_inputs,
)
from cartwheel.functions.columns import floor_div
from cartwheel.functions.times import SLOTS_PER_DAY, slot_start
from cartwheel.operators.series import build_sliding_windows, count_orders_per_slot
from cartwheel.session import materialize
from cartwheel.sources.tables import read_table

# L2 regularization gives every series a unique fit, even one that is nearly all zeros.
RIDGE_PENALTY = 1.0

# Bin edges, in slots, for the backtest's one-hour lookback. The six inputs are the bin means; recent bins are narrower.
HISTORY_EDGES = (0, 4, 7, 9, 10, 11, 12)
# Cauchy scale: a deviation of this many Poisson standard deviations gets half weight.
HALF_INFLUENCE = 8.0


def forecast_zones(counts: DataFrame) -> DataFrame:
    """Forecast the next three windows of every zone with at least one sample, using per-zone ridge regression."""
    zone_models = (
        build_gap_filled_samples(counts, ZONE_KEYS, shared_end=True)
        .groupBy(*ZONE_KEYS)
        .agg(
            cross_product_sums().alias("sums"),
            count("*").alias("samples"),
            F.max("slot").alias("last_slot"),
            latest_inputs().alias("window"),
        )
        .withColumn("weights", fit_weights(col("sums"), RIDGE_PENALTY))
    )
    step = col("index") + 1
    forecasts = predict_counts(col("weights"), col("window"))
    return zone_models.select(
        "*", posexplode(forecasts).alias("index", "predicted")
    ).select(
        *ZONE_KEYS,
        step.alias("step"),
        slot_start(col("last_slot") + step).alias("time"),
        "samples",
        "predicted"
    )


def backtest_cities(orders: DataFrame, num_days: int = 3) -> DataFrame:
    """Return predicted and actual counts per city for the last ``num_days`` days, retraining daily on earlier data.

    The model predicts deviations from the current level, so a fit on low-volume history still applies as a city's
    volume grows. A city without earlier samples falls back to the mean of its last six counts.
    """
    counts = materialize(count_orders_per_slot(orders, "city"))
    last_day = (counts.agg(F.max("slot")).first()[0] or 0) // SLOTS_PER_DAY
    backtest_days = list(range(last_day - num_days + 1, last_day + 1))
    samples = _build_centered_samples(counts)
    first_target_slot = col("slot") - (HORIZON - 1)
    models = (
        samples.withColumn("day", explode(lit(backtest_days)))
        .filter(col("slot") < col("day") * SLOTS_PER_DAY)
        .groupBy("city", "day")
        .agg(cross_product_sums("weight").alias("sums"))
        .select("city", "day", fit_weights(col("sums"), RIDGE_PENALTY).alias("weights"))
    )
    forecasts = transform(
        predict_counts(col("weights"), inputs()),
        lambda deviation: col("level") + deviation,
    )
    fallback_mean = (
        sum(col("counts")[HISTORY_EDGES[-1] - lag] for lag in range(1, NUM_LAGS + 1))
        / NUM_LAGS
    )
    return (
        samples.withColumn("day", floor_div(first_target_slot, SLOTS_PER_DAY))
        .filter(col("day") >= backtest_days[0])
        .join(models, ["city", "day"], "left")
        .select(
            "city",
            slot_start(first_target_slot).alias("time"),
            F.slice("counts", -HORIZON, HORIZON).alias("actual"),
            coalesce(forecasts, array_repeat(fallback_mean, HORIZON)).alias(
                "predicted"
            ),
        )
    )


def _build_centered_samples(counts: DataFrame) -> DataFrame:
    """Build per-city samples with the raw ``counts``, their ``level``, and level-centered inputs and targets as ``run``.

    The level is the median of the last three input counts, which tracks level shifts but ignores a single spike.
    Cauchy weights smoothly down-weight both individual inputs and whole samples as they deviate from the level.
    """
    lookback = HISTORY_EDGES[-1]
    level = col("level")
    deviations = [col("counts")[index] - level for index in range(lookback + HORIZON)]
    scale_squared = (level + 1) * HALF_INFLUENCE**2
    damped_inputs = [
        deviation / (1 + deviation**2 / scale_squared)
        for deviation in deviations[:lookback]
    ]
    pooled_inputs = [
        sum(damped_inputs[start:end]) / (end - start)
        for start, end in pairwise(HISTORY_EDGES)
    ]
    sample_weight = (
        1
        / (level + 1)
        / (1 + sum(deviation**2 for deviation in deviations[lookback:]) / scale_squared)
    )
    return (
        build_sliding_windows(
            counts, ["city"], lookback + HORIZON, padded=True, shared_end=True
        )
        .join(counts.groupBy("city").agg(F.min("slot").alias("first")), "city")
        .filter(col("slot") >= col("first") + (SAMPLE_LENGTH - 1))
        .withColumnRenamed("run", "counts")
        .withColumn(
            "level", sort_array(F.slice("counts", lookback - 2, 3))[1].cast("double")
        )
        .withColumns(
            {
                "run": array(*pooled_inputs, *deviations[lookback:]),
                "weight": sample_weight,
            }
        )
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forecaster for every zone and predict its orders for the next 15 minutes."""
    return forecast_zones(
        count_orders_per_slot(
            read_table(spark, data_dir, "accepted_orders"), *ZONE_KEYS
        )
    )


def forecast_daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last three days per city, retraining each day on earlier data."""
    return backtest_cities(read_table(spark, data_dir, "accepted_orders"))
