"""Forecast a day of hourly volumes from each symbol's daily rhythm.

A few days give only a few noisy values per hour of the day, so the rhythm is not taken hour by hour. It is the
sum of the slowest daily waves, each shrunk towards 0 by the share of its strength that noise would explain.
A symbol without a clear rhythm is thus forecast by its plain mean.
"""

from datetime import date, datetime, time
from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tickloom.functions.times import (
    DAY,
    HOUR,
    Span,
    timestamp_ntz_literal,
    interval_index,
)
from tickloom.operators.rhythm import HOURS_PER_DAY, hourly_volumes
from tickloom.operators.rollups import first_hour


def _harmonic_angle(wave: int) -> Column:
    return col("hour_of_day") * (2 * pi * wave / HOURS_PER_DAY)


def hourly_volume_forecast(trades: DataFrame, day: date, waves: int = 2) -> DataFrame:
    """Forecast ``ln(1 + volume)`` for each hour of ``day`` from the trades before it.

    Beside ``predicted`` stand the ``actual`` value and the ``baseline`` to beat, the symbol's mean so far.
    """
    midnight = datetime.combine(day, time())
    cutoff = interval_index(timestamp_ntz_literal(midnight), HOUR)
    value = log1p(greatest("volume", lit(0.0)))
    learned = col("hour") < cutoff
    # A symbol has one row per hour at most, so gathering them is safe and serves both groupings.
    by_hour_of_day = (
        hourly_volumes(
            trades.filter(Span(None, midnight + DAY).holds("currenttimestamp"))
        )
        .repartition("symbol")
        .groupBy(
            "symbol", (col("hour") % HOURS_PER_DAY).cast("int").alias("hour_of_day")
        )
        .agg(
            F.sum(when(learned, value)).alias("sum"),
            F.sum(when(learned, value * value)).alias("squares"),
            F.sum(when(~learned, value)).alias("actual"),
        )
        .withColumn("hours", cutoff - interval_index(first_hour(trades), HOUR))
    )

    days_seen = floor((col("hours") + col("hour_of_day")) / HOURS_PER_DAY)
    usual = try_divide("sum", days_seen)
    variance = F.sum(col("squares") - col("sum") * usual) / (
        col("hours") - HOURS_PER_DAY
    )
    amplitudes = [
        (F.sum(usual * shape(_harmonic_angle(wave))) * 2 / HOURS_PER_DAY).alias(
            f"{shape.__name__}{wave}"
        )
        for wave in range(1, waves + 1)
        for shape in (F.cos, F.sin)
    ]
    fitted = by_hour_of_day.groupBy("symbol", "hours").agg(
        try_divide(F.sum("sum"), "hours").alias("baseline"),
        when(col("hours") > HOURS_PER_DAY, 4 * variance / col("hours")).alias("noise"),
        map_from_entries(collect_list(struct("hour_of_day", "actual"))).alias(
            "actuals"
        ),
        *amplitudes,
    )

    def swing(wave: int) -> Column:
        cos = col(f"cos{wave}")
        sin = col(f"sin{wave}")
        trust = greatest(
            1 - try_divide(F.abs("noise"), cos * cos + sin * sin), lit(0.0)
        )
        return trust * (
            cos * F.cos(_harmonic_angle(wave)) + sin * F.sin(_harmonic_angle(wave))
        )

    predicted = sum(map(swing, range(1, waves + 1)), col("baseline"))
    return (
        fitted.filter(col("baseline").isNotNull())
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
        .select(
            "symbol",
            (timestamp_ntz_literal(midnight) + lit(HOUR) * col("hour_of_day")).alias(
                "hour_start"
            ),
            zeroifnull(try_element_at("actuals", "hour_of_day")).alias("actual"),
            "baseline",
            greatest(predicted, lit(0.0)).alias("predicted"),
        )
    )
