"""Load weather inputs for the daily models into a common structure, regardless of scope and weighting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.operators import features, stations, weather
from heliovane.operators.anomalies import as_driver
from heliovane.operators.features import (
    MEASURES,
    PROVINCE_TIME_KEY,
    SOLAR_MEASURES,
    WEATHER_FEATURES,
)
from heliovane.operators.joins import salted_join, join_series, union_batches
from heliovane.operators.sites import SITE_KEY, deduplicate_sites
from heliovane.operators.stations import STATION_KEY
from heliovane.operators.weather import PROVINCE_SERIES
from heliovane.periods import Period
from heliovane.plans import datasets
from heliovane.plans.datasets import SiteWeather
from heliovane.plans.stations import station_weather
from heliovane.session import run_concurrently, materialize
from heliovane.sources.inputs import Inputs
from heliovane.sources.schemas import AREA_MEASURES, DRIVING_MEASURE, WIND_SPEED

WEIGHTED_SCOPES = ("city", "province")
SCOPES = ("station", *WEIGHTED_SCOPES)
WEIGHTED_MEASURES = {"wind": (WIND_SPEED,), "solar": SOLAR_MEASURES}
# Areas with unknown capacity get a negligible weight, so they only matter when no other area has weather data.
_PLACEHOLDER_CAPACITY = 1e-6


@dataclass(frozen=True)
class FleetWeather:
    """Weather data for one technology at 15-minute resolution.

    ``nodes`` lists the source areas, and ``features`` has one row per area and timestamp. The rest are keyed by
    province and timestamp: ``pooled`` holds the means across areas, ``drivers`` holds the ``driver`` used to validate
    labels, and ``times`` holds the latest ``version`` for each timestamp that can be forecast.
    """

    nodes: DataFrame
    features: DataFrame
    pooled: DataFrame
    drivers: DataFrame
    times: DataFrame

    @cached_property
    def means(self) -> DataFrame:
        """Materialized unweighted means across areas for each timestamp in ``times``, with nulls imputed.

        Nulls are filled with the area's first non-null value, or 0 if there is none. On a time grid this is
        equivalent to a backward fill, because nulls only occur at the start of a series.
        """
        keys = SITE_KEY if "complete" in self.features.columns else ("province",)
        df = self.features.filter("complete") if keys == SITE_KEY else self.pooled
        value_cols = [
            name
            for name, dtype in self.pooled.dtypes
            if dtype == "double" and name != "driver"
        ]
        first_exprs = (
            F.expr(
                f"min_by({name}, IF({name} IS NULL, NULL, date_time)) AS {name}__first"
            )
            for name in value_cols
        )
        mean_exprs = (
            F.expr(f"avg(coalesce({name}, {name}__first, 0D)) AS {name}")
            for name in value_cols
        )
        return materialize(
            salted_join(df, df.groupBy(*keys).agg(*first_exprs), keys)
            .groupBy(*PROVINCE_TIME_KEY)
            .agg(*mean_exprs)
        )


@dataclass(frozen=True)
class WeatherFeed:
    """Weather source configuration: scope, station or pre-weighted data, and lead day (latest forecast by default)."""

    scope: str = "city"
    weighted: bool = False
    lead: int | None = None

    def __post_init__(self) -> None:
        if self.scope not in (
            valid_scopes := WEIGHTED_SCOPES if self.weighted else SCOPES
        ):
            kind = "pre-weighted weather" if self.weighted else "daily model"
            raise ValueError(
                f"There is no {kind} at {self.scope!r} scope; expected one of {valid_scopes}."
            )
        if self.lead is not None and (self.lead < 0 or not self.has_sites):
            raise ValueError(
                "A lead cannot be negative, and applies only to unweighted weather at city scope."
            )

    @property
    def has_sites(self) -> bool:
        """Whether the feed uses the configured sites, including their zones, pairs and graph."""
        return self.scope == "city" and not self.weighted

    @property
    def area(self) -> tuple[str, str]:
        """The key columns that identify a source area."""
        return STATION_KEY if self.scope == "station" else SITE_KEY

    def load(
        self,
        inputs: Inputs,
        technologies: Sequence[str],
        period: Period,
        dictionaries: Mapping[str, DataFrame],
    ) -> dict[str, FleetWeather]:
        """Load each technology's weather for ``period``, reading the raw feed only once.

        At station scope, ``dictionaries`` maps each technology to its station lookup table.
        """
        if self.scope == "station":
            measures = [
                name for technology in technologies for name in MEASURES[technology]
            ]
            station_df = materialize(
                station_weather(
                    inputs, measures, period, union_batches(dictionaries.values())
                )
            )
            build = partial(_build_station_weather, station_df, dictionaries, period)
        elif self.has_sites:
            build = partial(
                city_weather,
                SiteWeather.for_features(inputs, technologies, period, self.lead),
            )
        elif self.weighted:
            build = partial(
                _build_weighted_weather,
                inputs,
                _join_wind_solar_weather(inputs, self.scope, period),
                period,
            )
        else:
            means_df = datasets.read_province_means(inputs, period)
            grid_df = materialize(
                weather.weather_grid(means_df, AREA_MEASURES, PROVINCE_SERIES).filter(
                    period.covers()
                )
            )
            build = partial(
                _build_area_weather,
                means_df.selectExpr("province", "province AS city"),
                grid_df,
            )
        return dict(
            zip(
                technologies,
                run_concurrently(
                    inputs.spark, *(partial(build, name) for name in technologies)
                ),
            )
        )


def city_weather(site_weather: SiteWeather, technology: str) -> FleetWeather:
    """Build a technology's weather from city data. Incomplete timestamps are kept for training but not forecast."""
    # Zone and pair columns are retained for wind model explainability.
    link_cols = (
        ("wind_zone", "zone_size", "paired_city") if technology == "wind" else ()
    )
    metadata_cols = (
        *SITE_KEY,
        "date_time",
        "version",
        "complete",
        "capacity",
        "site_rank",
        "n_sites",
        *link_cols,
    )
    driver = as_driver(
        f"IF(site_id = {technology}_site, {DRIVING_MEASURE[technology]}, NULL)"
    )
    features_df = site_weather.features(technology, complete_only=False)
    if technology == "solar":
        # Solar models use the means across cities, so aggregate while building the grid and materialize only the means.
        features_df = features_df.withColumn("driver", driver)
        value_cols = ("driver", *WEATHER_FEATURES[technology])
        extra_aggs = [
            F.max(driver).alias("driver"),
            *(F.max(name).alias(name) for name in ("version", "complete")),
        ]
        pooled_df = materialize(site_weather.pooled(technology, extra_aggs))
        return FleetWeather(
            site_weather.nodes([technology]),
            features_df.select(*metadata_cols, *value_cols),
            pooled_df.select(*PROVINCE_TIME_KEY, *value_cols),
            pooled_df.select(*PROVINCE_TIME_KEY, "driver").dropna(),
            pooled_df.filter("complete").select(*PROVINCE_TIME_KEY, "version"),
        )
    features_df = materialize(
        features_df.select(*metadata_cols, driver, *WEATHER_FEATURES[technology])
    )
    return FleetWeather(
        site_weather.nodes([technology]),
        features_df,
        features.pool_by_capacity(
            features_df, ("driver", *WEATHER_FEATURES[technology])
        ),
        features_df.select(*PROVINCE_TIME_KEY, "driver").dropna(),
        features_df.filter("complete")
        .groupBy(*PROVINCE_TIME_KEY)
        .agg(F.max("version").alias("version")),
    )


def _build_station_weather(
    rows: DataFrame,
    dictionaries: Mapping[str, DataFrame],
    period: Period,
    technology: str,
) -> FleetWeather:
    """Build a technology's weather at its stations' common timestamps. ``driver`` comes from the first station."""
    lookup_df = dictionaries[technology]
    measures = MEASURES[technology]
    indexed_df = stations.join_station_slots(rows.filter(period.covers()), lookup_df)
    means_df = materialize(stations.aggregate_common_times(indexed_df, measures))
    add_terms = features.add_solar_terms if technology == "solar" else lambda df: df
    first_station_df = join_series(
        indexed_df.filter("slot = 0"), means_df, PROVINCE_TIME_KEY, "left_semi"
    )
    return FleetWeather(
        lookup_df.join(
            rows.select(*STATION_KEY, F.lit(True).alias("observed")).distinct(),
            list(STATION_KEY),
            "left",
        ),
        add_terms(stations.impute_with_station_mean(indexed_df, means_df, measures)),
        add_terms(means_df),
        first_station_df.select(
            *PROVINCE_TIME_KEY, as_driver(DRIVING_MEASURE[technology])
        ).dropna(),
        means_df.select(*PROVINCE_TIME_KEY, "version"),
    )


def _join_wind_solar_weather(inputs: Inputs, scope: str, period: Period) -> DataFrame:
    """Join the wind-weighted and solar-weighted weather for ``scope``, renaming the area column to ``city``."""
    joined_df = weather.join_weighted_sources(
        datasets.read_weighted_forecasts(inputs), (WIND_SPEED, *SOLAR_MEASURES)
    )
    with_boundaries_df = datasets.select_area_rows_with_anchors(
        inputs, joined_df, ("province", "meteo_scope", "scope_name"), period
    )
    return with_boundaries_df.filter(F.col("meteo_scope") == scope).withColumnRenamed(
        "scope_name", "city"
    )


def _build_weighted_weather(
    inputs: Inputs, pairs: DataFrame, period: Period, technology: str
) -> FleetWeather:
    measures = WEIGHTED_MEASURES[technology]
    capacity_df = deduplicate_sites(inputs.read("sites")).select(
        *SITE_KEY, f"{technology}_capacity"
    )
    capacity_expr = (
        f"greatest({technology}_capacity, {_PLACEHOLDER_CAPACITY}D) AS capacity"
    )
    measure_exprs = (f"{name}_{technology} AS {name}" for name in measures)
    areas_df = salted_join(pairs, capacity_df, SITE_KEY).selectExpr(
        *SITE_KEY, "date_time", capacity_expr, *measure_exprs
    )
    means_df = features.pool_by_capacity(
        weather.weather_grid(areas_df, measures).filter(period.covers()), measures
    )
    versions_df = weather.weather_grid(
        pairs.groupBy(*PROVINCE_TIME_KEY).agg(F.max("version").alias("version")),
        [],
        PROVINCE_SERIES,
    )
    pooled_df = materialize(
        join_series(
            versions_df.filter(period.covers()), means_df, PROVINCE_TIME_KEY, "left"
        )
    )
    return _build_area_weather(pairs, pooled_df, technology)


def _build_area_weather(
    areas: DataFrame, pooled: DataFrame, technology: str
) -> FleetWeather:
    nodes_df = areas.select(*SITE_KEY).distinct().withColumn("observed", F.lit(True))
    drivers_df = pooled.select(
        *PROVINCE_TIME_KEY, as_driver(DRIVING_MEASURE[technology])
    ).dropna()
    pooled = features.add_solar_terms(pooled) if technology == "solar" else pooled
    return FleetWeather(
        nodes_df,
        pooled,
        pooled,
        drivers_df,
        pooled.select(*PROVINCE_TIME_KEY, "version"),
    )
