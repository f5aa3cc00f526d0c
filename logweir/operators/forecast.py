"""Forecast hourly request counts from daily and weekly seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    zeroifnull,
)

from logweir.functions.times import HOUR, time_slot_index, slot_start
from logweir.operators.rows import drop_nulls
from logweir.operators.sequences import fill_gaps
from logweir.sources.workspace import materialize

_HOURS_PER_WEEK = 7 * 24


def _with_seasonal_baseline(hourly: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``expected``: the weighted mean count for the hour of day, multiplied by a day-of-week factor."""
    weight = col("weight")
    requests = col("requests")
    daily = training.groupBy("hour_of_day").agg(
        try_divide(F.sum(weight * requests), F.sum(weight)).alias("usual")
    )
    weekly = (
        training.join(daily, "hour_of_day")
        .groupBy("day_of_week")
        .agg(
            try_divide(F.sum(weight * requests), F.sum(weight * col("usual"))).alias(
                "factor"
            )
        )
    )
    fitted = hourly.join(daily, "hour_of_day").join(weekly, "day_of_week")
    return fitted.withColumn("expected", zeroifnull(col("usual") * col("factor")))


def backtest_forecast(
    logs: DataFrame, holdout_hours: int = 72, half_life_weeks: float = 4
) -> DataFrame:
    """Forecast the last ``holdout_hours`` from earlier data, alongside the actual and previous-week counts.

    The forecast is the seasonal baseline plus the same hour's residual from the previous week, scaled by a
    fitted autoregressive coefficient. This captures weekly peaks while ignoring one-off spikes. Recent weeks
    have higher weights. Returns no rows if there is less than a full week of training data.
    """
    if not 0 < holdout_hours <= _HOURS_PER_WEEK:
        raise ValueError("between one hour and one week can be held out")
    counts = materialize(
        drop_nulls(logs, "time_local")
        .groupBy(time_slot_index("time_local", HOUR).alias("hour"))
        .count()
    )
    first_hour, last_hour = counts.agg(
        zeroifnull(F.min("hour")), zeroifnull(F.max("hour"))
    ).first()
    cutoff = last_hour + 1 - holdout_hours
    hour = col("hour")
    weight = col("weight")
    hourly = fill_gaps(counts, "hour").withColumns(
        {
            "requests": zeroifnull("count"),
            "hour_of_day": pmod(hour, lit(24)),
            "day_of_week": pmod(floor(hour / 24), lit(7)),
            "weight": F.pow(0.5, (cutoff - hour) / (half_life_weeks * _HOURS_PER_WEEK)),
        }
    )
    fitted = materialize(_with_seasonal_baseline(hourly, hourly.filter(hour < cutoff)))
    residual = col("requests") - col("expected")
    lagged_residual = col("earlier_surprise")
    previous_week = fitted.select(
        (hour + _HOURS_PER_WEEK).alias("hour"),
        col("requests").alias("baseline"),
        residual.alias("earlier_surprise"),
    )
    joined = fitted.join(previous_week, "hour")
    slope = try_divide(
        F.sum(weight * lagged_residual * residual),
        F.sum(weight * lagged_residual * lagged_residual),
    )
    ar_coefficient = (
        joined.filter(hour < cutoff)
        .agg(least(greatest(slope, lit(0)), lit(1)))
        .scalar()
    )
    return joined.filter(
        (hour >= cutoff) & (cutoff - first_hour >= _HOURS_PER_WEEK)
    ).select(
        slot_start(hour, HOUR).alias("hour_start"),
        col("requests").alias("actual_requests"),
        col("baseline").alias("baseline_requests"),
        greatest(col("expected") + ar_coefficient * lagged_residual, lit(0)).alias(
            "forecast_requests"
        ),
    )
