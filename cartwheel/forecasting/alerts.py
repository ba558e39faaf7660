"""Demand anomaly detection: 30-minute windows in which a city's orders deviate from the time-of-day baseline."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    sqrt,
)

from cartwheel.forecasting.samples import NUM_LAGS
from cartwheel.functions.columns import first_matching_label
from cartwheel.functions.times import SLOTS_PER_DAY, slot_start
from cartwheel.operators.series import (
    truncate_series,
    filter_as_of,
    get_current_slot,
    build_sliding_windows,
    count_orders_per_slot,
)
from cartwheel.sources.tables import read_table

# The baseline is the median count of the same half hour on preceding days. These bound the number of days used.
MIN_BASELINE_DAYS = 3
MAX_BASELINE_DAYS = 7

# A count is anomalous if its deviation from the baseline reaches both the ratio and the z-score threshold.
RATIO_THRESHOLD = 1.5
Z_SCORE_THRESHOLD = 4.0


def detect_demand_anomalies(
    orders: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each city's 30-minute windows, sliding by five minutes, that are flagged as a 'surge' or a 'drop'.

    The baseline uses only earlier days, so an alert does not change as later data arrives. The ratio threshold
    suppresses minor fluctuations in large cities, and the z-score threshold suppresses random noise in small ones.
    Only windows that are complete at ``as_of`` (default: the latest ingest time) are evaluated.
    """
    counts = truncate_series(
        count_orders_per_slot(filter_as_of(orders, as_of), "city"),
        ["city"],
        get_current_slot(orders, as_of),
    )
    count = col("order_count")
    baseline = col("usual_count")
    z_score = col("score")
    time_of_day_window = Window.partitionBy(
        "city", pmod("slot", lit(SLOTS_PER_DAY))
    ).orderBy("slot")
    anomaly_type = first_matching_label(
        surge=(count >= baseline * RATIO_THRESHOLD) & (z_score >= Z_SCORE_THRESHOLD),
        drop=(count * RATIO_THRESHOLD <= baseline) & (z_score <= -Z_SCORE_THRESHOLD),
    )
    return (
        build_sliding_windows(counts, ["city"], NUM_LAGS)
        .select(
            "city",
            "slot",
            sum(col("run")[index] for index in range(NUM_LAGS)).alias("order_count"),
        )
        .withColumn(
            "earlier",
            sort_array(
                collect_list(count).over(
                    time_of_day_window.rowsBetween(-MAX_BASELINE_DAYS, -1)
                )
            ),
        )
        .filter(F.size("earlier") >= MIN_BASELINE_DAYS)
        .withColumn("usual_count", _median(col("earlier")))
        .withColumn("score", _anscombe_transform(count) - _anscombe_transform(baseline))
        .select(
            "city",
            slot_start(col("slot") + 1).alias("window_end"),
            anomaly_type.alias("kind"),
            count,
            baseline,
            z_score,
        )
        .filter(col("kind").isNotNull())
    )


def _median(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform (1948), which gives a Poisson count a standard deviation of about 1."""
    return 2 * sqrt(count + 3 / 8)


def city_demand_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Flag the half hours in which a city's orders surged or dropped relative to the same time on earlier days."""
    return detect_demand_anomalies(
        read_table(spark, data_dir, "accepted_orders"), as_of
    )
