"""Sunrise and sunset times from the standard sunrise equation, accurate to about a minute outside polar regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# UTC offset of all timestamps in the tables.
UTC_OFFSET_HOURS = 8
# Elevation of the sun's centre at sunrise; below the horizon because of refraction and the sun's radius.
_HORIZON_DEGREES = -0.833

_NUMBER_PATTERN = r" *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+) *"
_COORDINATE_PATTERN = rf"^{_NUMBER_PATTERN},{_NUMBER_PATTERN}\z"


def with_location(df: DataFrame, coordinate_col: str = "coordinate") -> DataFrame:
    """Parse a ``"lat,lon"`` string into ``lat`` and ``lon``. Both are null if it is malformed or out of range."""
    coordinates = F.when(
        F.col(coordinate_col).rlike(_COORDINATE_PATTERN),
        F.split(coordinate_col, ",").cast("array<double>"),
    )
    in_range = "abs(_numbers[0]) <= 90 AND abs(_numbers[1]) <= 180"
    lat_lon_exprs = (
        f"IF({in_range}, _numbers[{index}], NULL) AS {name}"
        for index, name in enumerate(("lat", "lon"))
    )
    return (
        df.withColumn("_numbers", coordinates)
        .selectExpr("*", *lat_lon_exprs)
        .drop("_numbers")
    )


def with_sun_times(
    df: DataFrame, day: Column, utc_offset_hours: float = UTC_OFFSET_HOURS
) -> DataFrame:
    """Add ``sunrise`` and ``sunset`` around the solar noon of ``day`` at the row's ``lat`` and ``lon``.

    Both are null if the location is missing, and during polar day or polar night.
    """
    offset_days = utc_offset_hours / 24
    # Times are fractions of a day in local time; ``_age`` is days since noon UTC on 1 January 2000.
    formulas = {
        "_mean_noon": f"pmod(0.5D + {offset_days}D - lon / 360, 1D)",
        "_age": f"datediff(_day, DATE '2000-01-01') + _mean_noon - 0.5D - {offset_days}D",
        "_anomaly": "radians(357.5291D + 0.98560028D * _age)",
        "_ecliptic": "radians(280.4665D + 0.98564736D * _age + 1.9148D * sin(_anomaly) + 0.02D * sin(2 * _anomaly))",
        "_noon": "_mean_noon + 0.0053D * sin(_anomaly) - 0.0069D * sin(2 * _ecliptic)",
        "_tilt": "sin(_ecliptic) * sin(radians(23.4397D))",
        "_cosine": f"""try_divide(sin(radians({_HORIZON_DEGREES}D)) - sin(radians(lat)) * _tilt,
                                  cos(radians(lat)) * sqrt(1 - _tilt * _tilt))""",
        "_half_day": "IF(abs(_cosine) <= 1, acos(_cosine) / (2 * pi()), NULL)",
        "sunrise": "timestampadd(SECOND, bigint(rint((_noon - _half_day) * 86400)), CAST(_day AS TIMESTAMP_NTZ))",
        "sunset": "timestampadd(SECOND, bigint(rint((_noon + _half_day) * 86400)), CAST(_day AS TIMESTAMP_NTZ))",
    }
    result_df = df.withColumn("_day", day).selectExpr(
        "*", *(f"{formula} AS {name}" for name, formula in formulas.items())
    )
    return result_df.select(*df.columns, "sunrise", "sunset")
