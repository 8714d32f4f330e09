"""Forecast cumulative totals with a damped trend and weekly seasonality.

Day-of-week reporting factors are estimated across all series, with more weight on recent weeks. The level and trend of
daily growth are then fitted per series, from its two most recent weeks with growth data. Both are based on medians, so
they are robust to restated or mistyped totals.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.scratch import pin

_AREA_KEY = ("country", "province")

# Fraction of the previous day's trend that carries over to the next day.
_DAMPING = 0.8

# The level is centred on the most recent week, this many days before the last observed day.
_LEVEL_AGE = 3


def forecast_totals(
    totals: DataFrame, last_day: date, horizon: int = 7, half_life_weeks: float = 8
) -> DataFrame:
    """Forecast ``type_count`` for the days after ``last_day``, for each area that has a total on that day.

    ``totals`` has one row per country, province and ``report_date``; rows after ``last_day`` are ignored. Returns the
    area key, ``forecast_date``, ``last_count`` and a non-decreasing ``forecast``. A week's weight in the seasonality
    estimate decays exponentially with a half-life of ``half_life_weeks``.
    """
    growth = pin(_daily_growth(totals, last_day))
    weekday_factors = _weekday_factors(growth, half_life_weeks)
    adjusted_growth = F.col("growth") / weekday_factors[F.weekday("report_date")]
    recency_window = Window.partitionBy(*_AREA_KEY).orderBy(
        F.isnull("growth"), "weeks_ago"
    )
    ranked = growth.withColumn("recency", F.dense_rank().over(recency_window))
    fitted = ranked.groupBy(*_AREA_KEY).agg(
        F.max(
            F.when(F.col("report_date") == F.lit(last_day), F.col("type_count"))
        ).alias("last_count"),
        F.median(F.when(F.col("recency") == 1, adjusted_growth)).alias("level"),
        F.median(F.when(F.col("recency") == 2, adjusted_growth)).alias("earlier_level"),
    )
    # Add-one smoothing stabilises the trend of low-count series. The weekly ratio is clamped to [0.5, 2].
    weekly_trend = F.coalesce(
        (F.col("level") + 1) / (F.col("earlier_level") + 1), F.lit(1.0)
    )
    daily_trend = F.pow(
        F.least(F.greatest(weekly_trend, F.lit(0.5)), F.lit(2.0)), 1 / 7
    )

    days = fitted.dropna(subset="last_count").withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    days = days.withColumn("forecast_date", F.date_add(F.lit(last_day), "ahead"))
    trend_days = (
        (1 - F.pow(_DAMPING, F.col("ahead") + _LEVEL_AGE)) * _DAMPING / (1 - _DAMPING)
    )
    weekday_factor = weekday_factors[F.weekday("forecast_date")]
    expected_growth = (
        F.coalesce("level", F.lit(0.0))
        * F.pow(daily_trend, trend_days)
        * weekday_factor
    )
    forecast = F.col("last_count") + F.sum(expected_growth).over(
        Window.partitionBy(*_AREA_KEY).orderBy("ahead")
    )
    return days.select(
        *_AREA_KEY, "forecast_date", "last_count", forecast.alias("forecast")
    )


def with_actuals(forecasts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the ``actual`` total for each forecast date, where available."""
    actuals = totals.select(
        F.struct(*_AREA_KEY, "report_date").alias("day"),
        F.col("type_count").alias("actual"),
    )
    keyed = forecasts.withColumn(
        "day", F.struct(*_AREA_KEY, F.col("forecast_date").alias("report_date"))
    )
    return keyed.join(actuals, "day", "left").select(
        *_AREA_KEY, "forecast_date", "last_count", "actual", "forecast"
    )


def _daily_growth(totals: DataFrame, last_day: date) -> DataFrame:
    """Return the training rows with their average daily ``growth`` since the previous total, floored at zero."""
    training = totals.filter(F.col("report_date") <= F.lit(last_day)).dropna(
        subset="type_count"
    )
    window = Window.partitionBy(*_AREA_KEY).orderBy("report_date")
    count = F.col("type_count").cast("double")
    growth = (count - F.lag(count).over(window)) / F.datediff(
        "report_date", F.lag("report_date").over(window)
    )
    return training.select(
        *_AREA_KEY,
        "report_date",
        "type_count",
        F.floor(F.datediff(F.lit(last_day), "report_date") / 7).alias("weeks_ago"),
        F.when(growth < 0, 0.0).otherwise(growth).alias("growth"),
    )


def _weekday_factors(growth: DataFrame, half_life_weeks: float) -> Column:
    """Estimate each weekday's growth relative to the weekly mean, as a seven-element array starting on Monday."""
    week_mean = F.avg("growth").over(Window.partitionBy(*_AREA_KEY, "weeks_ago"))
    shares = growth.withColumn("share", F.try_divide("growth", week_mean)).dropna(
        subset="share"
    )
    weight = F.pow(0.5, F.col("weeks_ago") / half_life_weeks)
    means = shares.groupBy(F.weekday("report_date")).agg(
        F.try_divide(F.sum(weight * F.col("share")), F.sum(weight))
    )
    factors = {weekday: mean for weekday, mean in means.collect() if mean is not None}
    return F.lit([max(factors.get(weekday, 1.0), 0.1) for weekday in range(7)])
