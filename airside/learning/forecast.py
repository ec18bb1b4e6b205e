"""Daily departure forecasts per airport."""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_diff,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
)

from airside.functions.clock import date_literal, extract_date
from airside.learning.features import DEFAULT_CUTOFF
from airside.reporting import log_metrics
from airside.scratch import stage
from airside.sources.dataset import read_table
from airside.views import distinct_flights

DAYS_PER_WEEK = 7
# Half-life of the exponential decay that weights each day in an airport's smoothed level.
HALF_LIFE_DAYS = 21


def forecast_departures(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    history_days: int = 45,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast daily departures per airport from the cutoff onwards, using only earlier data.

    The forecast is the airport's exponentially smoothed level times a day-of-week seasonal factor. The factors are
    estimated network-wide because most airports have too few flights to estimate their own seasonality.
    """
    if history_days < DAYS_PER_WEEK:
        raise ValueError("The history must cover every day of the week")
    day_offset, actual = col("day"), col("actual")
    counts_df = _count_daily_departures(read_table(spark, data_dir, "flights"), cutoff)
    daily_df = stage(
        counts_df.filter(day_offset.between(-history_days, horizon_days - 1))
    )

    history_df = daily_df.filter(day_offset < 0)
    history_offsets = range(-history_days, 0)
    weekday_factors = _compute_weekday_factors(history_df, history_offsets)
    # Days without departures have no row, so sum the weights over the full date range instead.
    exposure = sum(
        _recency_weight(offset) * weekday_factors[offset % DAYS_PER_WEEK]
        for offset in history_offsets
    )
    forecasts_df = (
        history_df.groupBy("airport")
        .agg(
            (F.sum(actual * _recency_weight(day_offset)) / exposure).alias("level"),
            (F.sum(actual) / history_days).alias("mean"),
        )
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .join(daily_df, ["airport", "day"], "left")
        .fillna(0, ["actual"])
        .withColumn("forecast_date", date_add(date_literal(cutoff), day_offset))
        .withColumn(
            "forecast", col("level") * lit(weekday_factors)[day_offset % DAYS_PER_WEEK]
        )
    )
    forecast_sse, baseline_sse = forecasts_df.agg(
        *(F.sum((col(name) - actual) ** 2) for name in ("forecast", "mean"))
    ).first()
    log_metrics(
        "departure forecast",
        squared_error=forecast_sse,
        squared_error_of_the_mean=baseline_sse,
    )
    return forecasts_df.select("airport", "forecast_date", "actual", "forecast")


def _count_daily_departures(flights_df: DataFrame, cutoff: str) -> DataFrame:
    """Count departures (``actual``) per airport and ``day``, the offset in days from the cutoff."""
    day_offset = date_diff(extract_date("departure_time"), date_literal(cutoff))
    departures_df = distinct_flights(
        flights_df, col("departure_airport").alias("airport"), day_offset.alias("day")
    )
    return (
        departures_df.filter(isnotnull("airport"))
        .groupBy("airport", "day")
        .agg(count("*").alias("actual"))
    )


def _recency_weight(day_offset: int | Column) -> float | Column:
    return 2.0 ** (day_offset / HALF_LIFE_DAYS)


def _compute_weekday_factors(
    history_df: DataFrame, history_offsets: range
) -> list[float]:
    """Compute mean network-wide departures for each day of the week, starting at the cutoff's weekday.

    Add-one smoothing keeps every factor positive.
    """
    weekday_totals = dict(
        history_df.groupBy(pmod("day", lit(DAYS_PER_WEEK))).sum("actual").collect()
    )
    weekday_counts = Counter(offset % DAYS_PER_WEEK for offset in history_offsets)
    return [
        (weekday_totals.get(weekday, 0) + 1) / weekday_counts[weekday]
        for weekday in range(DAYS_PER_WEEK)
    ]
