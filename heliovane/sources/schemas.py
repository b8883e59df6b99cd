"""Declared schemas for all input tables. Timestamps are in local time with no time zone; power is in MW."""

STATION_MEASURES = (
    "temperature_2m",
    "apparent_temperature",
    "humidity",
    "pressure_surface",
    "precipitation_instant",
    "cloudcover",
    "windspeed_10m",
    "windspeed_100m",
    "windspeed_200m",
    "shortwave_radiation_instant",
)
# Measures that are also stored at province level and for pre-weighted areas.
AREA_MEASURES = tuple(name for name in STATION_MEASURES if name != "pressure_surface")
CUMULATIVE_MEASURES = ("total_precipitation", "shortwave_radiation")
EXTENDED_MEASURES = (
    "temperature_2m",
    "humidity",
    "cloudcover",
    "windspeed_100m",
    "windspeed_200m",
    "winddir_100m",
    "shortwave_radiation_instant",
)
# Measures common to all weather feeds, including CSV files.
CORE_MEASURES = (
    "temperature_2m",
    "cloudcover",
    "windspeed_100m",
    "windspeed_200m",
    "shortwave_radiation_instant",
)

WIND_SPEED = "windspeed_100m"
RADIATION = "shortwave_radiation_instant"

TECHNOLOGIES = ("wind", "solar")
# The measure that drives each technology's output.
DRIVING_MEASURE = {"wind": WIND_SPEED, "solar": RADIATION}
WIND_PREDICTION = "new_energy_wind_pred"
SOLAR_PREDICTION = "new_energy_solar_pred"
PREDICTIONS = (WIND_PREDICTION, SOLAR_PREDICTION)


def _double_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} DOUBLE" for name in names)


_ISSUE_DDL = "date_time TIMESTAMP_NTZ, version TIMESTAMP_NTZ, version_diff INT, update_time TIMESTAMP_NTZ"
_STATION_DDL = (
    f"ingest_id BIGINT, station_code STRING, {_ISSUE_DDL}, "
    "province STRING, city STRING, district STRING, coordinates STRING"
)

SCHEMAS = {
    "station_forecasts": f"{_STATION_DDL}, {_double_columns_ddl(STATION_MEASURES)}",
    "extended_forecasts": f"{_STATION_DDL}, {_double_columns_ddl(EXTENDED_MEASURES)}",
    "weighted_forecasts": (
        f"ingest_id BIGINT, province STRING, technology STRING, meteo_scope STRING, scope_name STRING, {_ISSUE_DDL}, "
        f"coordinate STRING, {_double_columns_ddl(AREA_MEASURES + CUMULATIVE_MEASURES)}"
    ),
    "offshore_wind": (
        "ingest_id BIGINT, key_id BIGINT, date_time TIMESTAMP_NTZ, windspeed_100 DOUBLE, update_time TIMESTAMP_NTZ"
    ),
    "market_rows": (
        "record_id BIGINT, province STRING, metric STRING, trade_type STRING, area STRING, "
        "info_date STRING, info_time STRING, value DECIMAL(12, 3), update_time TIMESTAMP_NTZ"
    ),
    "sites": (
        "site_id BIGINT, province STRING, city STRING, coordinate STRING, wind_zone STRING, paired_city STRING, "
        "wind_capacity INT, solar_capacity INT"
    ),
    "monthly_capacity": "province STRING, technology STRING, year INT, month INT, capacity DOUBLE",
    "holidays": "info_date DATE, day_off BOOLEAN, holiday_name STRING",
    "power_forecasts": (
        "province STRING, date_time TIMESTAMP_NTZ, version TIMESTAMP_NTZ, version_diff INT, meteo_source STRING, "
        f"{_double_columns_ddl(PREDICTIONS)}, update_time TIMESTAMP_NTZ"
    ),
    "forecast_changes": (
        "seq BIGINT, op STRING, province STRING, date_time TIMESTAMP_NTZ, version TIMESTAMP_NTZ, "
        f"{_double_columns_ddl(PREDICTIONS)}, change_time TIMESTAMP_NTZ"
    ),
    "bucket_objects": "object_key STRING, modified_time TIMESTAMP_NTZ, content STRING",
    "sequence_models": (
        "model_id BIGINT, province STRING, saved_time TIMESTAMP_NTZ, y_mean DOUBLE, y_std DOUBLE, features "
        "ARRAY<STRUCT<city: STRING, measure: STRING, x_mean: DOUBLE, x_std: DOUBLE, weights: ARRAY<DOUBLE>>>"
    ),
}
# Tables written by this library, which jobs read only when a source is configured.
OPTIONAL_SCHEMAS = {
    "station_coverage": (
        "province STRING, city STRING, station_code STRING, first_time TIMESTAMP_NTZ, last_time TIMESTAMP_NTZ"
    ),
}
