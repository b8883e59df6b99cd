"""Physical constraints on forecasts: capacity clipping for wind and night masking for solar."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.functions import clock
from heliovane.functions.numbers import limit
from heliovane.operators.joins import salted_join
from heliovane.operators.market import latest_capacity
from heliovane.operators.sites import deduplicate_sites
from heliovane.operators.sun import with_location, with_sun_times

# Upper bound on a fleet's forecast, as a fraction of installed capacity.
USABLE_CAPACITY_FRACTION = 0.98
# Fallback sunrise and sunset for provinces with no known location.
DEFAULT_SUNRISE = timedelta(hours=5, minutes=30)
DEFAULT_SUNSET = timedelta(hours=19, minutes=30)


def wind_fleet(monthly_capacity: DataFrame) -> DataFrame:
    """Return the ``fleet_capacity`` of each province with a known installed wind capacity."""
    wind_capacity = latest_capacity(monthly_capacity).filter(
        "technology = 'wind' AND capacity > 0"
    )
    return wind_capacity.selectExpr("province", "capacity AS fleet_capacity")


def clip_power(df: DataFrame, fleet: DataFrame, *columns: str) -> DataFrame:
    """Clip wind predictions between 0 and the fleet's usable capacity, preserving nulls."""
    return clip_to_capacity(salted_join(df, fleet, ["province"]), *columns).select(
        *df.columns
    )


def clip_to_capacity(df: DataFrame, *columns: str) -> DataFrame:
    """Clip as in :func:`clip_power`, for a DataFrame that already has a ``fleet_capacity`` column."""
    upper_bound = F.col("fleet_capacity") * USABLE_CAPACITY_FRACTION
    return df.withColumns(
        {name: limit(F.col(name), upper=upper_bound) for name in columns}
    )


def mask_solar_night(
    df: DataFrame, sites: DataFrame, column: str, *, keep_null: bool = False
) -> DataFrame:
    """Add a ``night`` flag, set nighttime solar predictions to 0 and clip negative daytime predictions to 0.

    Night includes the minutes of sunrise and sunset at the province's first site. Null predictions also become 0 at
    night. Set ``keep_null`` to preserve them when null means that a province has no solar plants.
    """
    locations = with_location(deduplicate_sites(sites, ("province",))).select(
        "province", "lat", "lon"
    )
    sun_times = with_sun_times(
        salted_join(df, locations, ["province"]), F.to_date("date_time")
    )
    minute_idx = clock.step_index("date_time", clock.MINUTE)
    midnight = minute_idx - F.pmod(minute_idx, F.lit(clock.DAY // clock.MINUTE))
    sunrise, sunset = (
        F.coalesce(
            clock.step_index(name, clock.MINUTE), midnight + default // clock.MINUTE
        )
        for name, default in (("sunrise", DEFAULT_SUNRISE), ("sunset", DEFAULT_SUNSET))
    )
    should_mask = F.col("night") & F.isnotnull(column) if keep_null else F.col("night")
    return (
        sun_times.withColumn("night", (minute_idx <= sunrise) | (minute_idx >= sunset))
        .withColumn(column, F.when(should_mask, 0.0).otherwise(limit(F.col(column))))
        .select(*df.columns, "night")
    )
