"""Shared operator pipelines that build the input datasets for multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.operators import (
    anomalies,
    features,
    limits,
    market,
    sequences,
    training,
    versions,
    weather,
)
from heliovane.operators.anchors import CONTEXT_DAYS, read_with_boundary_values
from heliovane.operators.anomalies import (
    DEFAULT_RULES,
    FLEET_KEY,
    FLEET_SERIES,
    AnomalyRules,
)
from heliovane.operators.gaps import normalize_missing
from heliovane.operators.joins import salted_join, is_broadcastable, join_series
from heliovane.operators.layouts import unpivot_by_technology
from heliovane.operators.series import PartitionLayout, with_position
from heliovane.operators.sites import (
    SITE_KEY,
    unpivot_site_capacity,
    representative_sites,
    site_coverage,
)
from heliovane.periods import ALL_TIME, Period
from heliovane.session import run_concurrently, materialize
from heliovane.sources.inputs import Inputs
from heliovane.sources.schemas import (
    AREA_MEASURES,
    DRIVING_MEASURE,
    EXTENDED_MEASURES,
    PREDICTIONS,
    TECHNOLOGIES,
)

FORECAST_KEY = ("province", "date_time", "version")


def market_series(inputs: Inputs, period: Period = ALL_TIME) -> DataFrame:
    """Return the normalized, deduplicated provincial market series for the period."""
    # The period's first midnight is published as 24:00 of the previous day.
    raw_df = market.filter_market_window(
        inputs.read("market_rows"), period.widen(days_before=1)
    )
    return market.get_latest_values(market.normalize_market_rows(raw_df)).filter(
        period.covers()
    )


def labels(
    inputs: Inputs,
    technologies: Sequence[str] = TECHNOLOGIES,
    trade_type: str = "ahead",
    period: Period = ALL_TIME,
) -> DataFrame:
    """Return the ``power`` label for each province, technology and timestamp."""
    metrics = [market.POWER_METRIC[technology] for technology in technologies]
    series_df = market_series(inputs, period).filter(
        F.col("metric").isin(metrics) & (F.col("trade_type") == trade_type)
    )
    return market.rescale_by_capacity(
        series_df, inputs.read("monthly_capacity")
    ).select(*FLEET_KEY, "date_time", "power")


def get_fleet_capacity(inputs: Inputs) -> DataFrame:
    """Return the installed wind capacity of each province, where known."""
    return limits.wind_fleet(inputs.read("monthly_capacity"))


def apply_physical_limits(
    scored_df: DataFrame, technology: str, inputs: Inputs
) -> DataFrame:
    """Constrain ``predicted`` power: clip wind to its capacity limits and mask solar at night."""
    if technology == "wind":
        return limits.clip_power(scored_df, get_fleet_capacity(inputs), "predicted")
    return limits.mask_solar_night(scored_df, inputs.read("sites"), "predicted").drop(
        "night"
    )


def stored_forecasts(inputs: Inputs) -> DataFrame:
    """Read the forecast store, normalizing missing predictions to null."""
    return normalize_missing(inputs.read("power_forecasts"), PREDICTIONS)


def get_latest_forecasts(inputs: Inputs) -> DataFrame:
    """Return the latest stored forecast version for each province and timestamp."""
    return versions.latest_revision(
        stored_forecasts(inputs), features.PROVINCE_TIME_KEY, ["version"]
    )


def labelled(forecasts_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Join forecasts to labels, returning ``predicted`` and ``actual`` per forecast row and technology that has both."""
    predictions_df = unpivot_by_technology(forecasts_df).filter("predicted IS NOT NULL")
    return join_series(
        predictions_df, labels(inputs), [*FLEET_KEY, "date_time"]
    ).selectExpr(
        *FLEET_KEY,
        "date_time",
        "version",
        "predicted",
        "power AS actual",
        "predicted - power AS error",
    )


def forecast_pairs(inputs: Inputs) -> DataFrame:
    """Join the latest stored predictions to their labels."""
    return labelled(get_latest_forecasts(inputs), inputs)


def get_configured_station_forecasts(
    inputs: Inputs,
    measures: Sequence[str],
    period: Period = ALL_TIME,
    leads: tuple[int, int] | None = None,
) -> DataFrame:
    """Return the latest forecast per station and timestamp among the rows of configured cities.

    If ``leads`` is given, return the latest forecast for each lead day in that range.
    """
    return read_station_forecasts(inputs, measures, leads, period.covers(), None)


def read_station_forecasts(
    inputs: Inputs,
    measures: Sequence[str],
    leads: tuple[int, int] | None,
    time_filter: Column,
    locations_df: DataFrame | None,
) -> DataFrame:
    """Like :func:`get_configured_station_forecasts`, but filtered by a time predicate and optional location keys.

    If ``locations_df`` is given, ``time_filter`` must select all timestamps before a cutoff or all those after one.
    """
    df = inputs.read("station_forecasts").filter(time_filter)
    sites_df = inputs.read("sites").select(*SITE_KEY)
    keys = versions.STATION_TIME_KEY
    order_cols = ("version", *versions.REVISION_ORDER)
    if leads is not None:
        df = versions.filter_forecast_window(df, leads=leads)
        keys = (*keys, "version_diff")
        order_cols = versions.REVISION_ORDER
    if locations_df is not None:
        # A station can appear under several locations, and its latest forecast must be selected across all of them.
        coverage_df = (
            _read_station_coverage(inputs)
            .filter(time_filter)
            .select(*dict.fromkeys(["station_code", *locations_df.columns]))
            .distinct()
        )
        stations_df = materialize(
            coverage_df.join(locations_df, locations_df.columns, "left_semi").select(
                "station_code"
            )
        )
        df = (
            df.limit(0)
            if stations_df.isEmpty()
            else df.join(stations_df, "station_code", "left_semi")
        )
    if not is_broadcastable(sites_df):
        # The site filter needs a shuffle, so first deduplicate issues and revisions per location to reduce its input.
        df = versions.latest_revision(df, (*keys, *SITE_KEY), order_cols)
    latest_df = versions.latest_revision(
        versions.filter_forecast_window(df, sites=sites_df), keys, order_cols
    )
    return normalize_missing(_filter_by_keys(latest_df, locations_df), measures)


def _read_station_coverage(inputs: Inputs) -> DataFrame:
    """Read each station's first and last timestamp per location, or the full feed if there is no coverage table."""
    if "station_coverage" not in inputs.sources:
        return inputs.read("station_forecasts")
    return inputs.read("station_coverage").withColumn(
        "date_time", F.explode(F.array("first_time", "last_time"))
    )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    return (
        df
        if keys_df is None
        else salted_join(df, keys_df, keys_df.columns, "left_semi")
    )


def read_province_means(inputs: Inputs, period: Period) -> DataFrame:
    """Read each province's mean weather, including the boundary values needed to fill every gap in the period."""

    def read_means(time_filter: Column, provinces_df: DataFrame | None) -> DataFrame:
        forecasts_df = read_station_forecasts(
            inputs, AREA_MEASURES, None, time_filter, provinces_df
        )
        return weather.province_mean(forecasts_df, AREA_MEASURES).drop(
            "n_stations", "version_diff"
        )

    return read_with_boundary_values(
        read_means,
        inputs.read("sites").select("province").distinct(),
        AREA_MEASURES,
        period,
    )


def read_weighted_forecasts(inputs: Inputs, period: Period = ALL_TIME) -> DataFrame:
    """Read the latest pre-weighted forecast per technology, area and timestamp."""
    df = versions.filter_forecast_window(
        inputs.read("weighted_forecasts"), valid=period
    )
    latest_df = versions.latest_forecast(
        df, (*weather.WEIGHTED_SERIES.keys, "date_time")
    )
    return normalize_missing(latest_df, AREA_MEASURES)


def select_area_rows_with_anchors(
    inputs: Inputs, df: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Filter rows derived from the pre-weighted feed to the period plus the boundary values needed to fill its gaps."""
    measures = [name for name, dtype in df.dtypes if dtype == "double"]
    keys_df = inputs.read("weighted_forecasts").select(*keys).distinct()
    return read_with_boundary_values(
        lambda time_filter, areas_df: _filter_by_keys(df.filter(time_filter), areas_df),
        keys_df,
        measures,
        period,
    )


def read_morning_issues(inputs: Inputs, issue_period: Period = ALL_TIME) -> DataFrame:
    """Read each morning issue of the long-range forecast for stations in the configured cities."""
    df = versions.filter_forecast_window(
        inputs.read("extended_forecasts"),
        issued=issue_period,
        sites=inputs.read("sites"),
    )
    return normalize_missing(versions.forecast_by_issue(df), EXTENDED_MEASURES)


def _compute_site_means(
    inputs: Inputs,
    measures: Sequence[str],
    period: Period,
    leads: tuple[int, int] | None,
) -> DataFrame:
    keys_df = inputs.read("sites").select(*SITE_KEY)
    if leads is not None:
        keys_df = keys_df.withColumn(
            "version_diff", F.explode(F.sequence(*map(F.lit, leads)))
        )

    def read_means(time_filter: Column, locations_df: DataFrame | None) -> DataFrame:
        grouped = read_station_forecasts(
            inputs, measures, leads, time_filter, locations_df
        ).groupBy(*keys_df.columns, "date_time")
        means_df = grouped.agg(
            F.max("version").alias("version"), *map(weather.station_mean, measures)
        )
        # Sorting improves compression, both on disk and in downstream shuffles.
        return means_df.sortWithinPartitions(*keys_df.columns, "date_time")

    return read_with_boundary_values(read_means, keys_df, measures, period)


class SiteWeather:
    """City-level weather data for a single run.

    The raw feed, by far the largest table, is read once and aggregated to city means, which are materialized in the
    shared directory. All other datasets for the run are derived from these means. They use the latest forecasts or,
    if ``lead`` is given, those issued that many days ahead. Grids and features cover the dates of ``period`` and
    match the results of a full-history run for those dates.
    """

    def __init__(
        self,
        inputs: Inputs,
        means_df: DataFrame,
        measures: Sequence[str],
        period: Period,
    ) -> None:
        self.inputs = inputs
        self.means = means_df
        self.measures = measures
        self.period = period
        self._sites: DataFrame | None = None
        self._lock = Lock()

    @classmethod
    def read(
        cls,
        inputs: Inputs,
        measures: Sequence[str],
        period: Period = ALL_TIME,
        lead: int | None = None,
    ) -> SiteWeather:
        """Load city means for the given measures."""
        measures = list(dict.fromkeys(measures))
        means_df = _compute_site_means(
            inputs, measures, period, None if lead is None else (lead, lead)
        )
        return cls(inputs, means_df.drop("version_diff"), measures, period)

    @classmethod
    def by_lead(
        cls, inputs: Inputs, technology: str, period: Period, leads: tuple[int, int]
    ) -> dict[int, SiteWeather]:
        """Load a technology's feature measures for each lead day in a range, in a single pass over the feed."""
        measures = features.MEASURES[technology]
        means_df = _compute_site_means(inputs, measures, period, leads)
        lead_days = range(leads[0], leads[1] + 1)
        return {
            lead: cls(
                inputs, means_df.filter(f"version_diff = {lead}"), measures, period
            )
            for lead in lead_days
        }

    @classmethod
    def for_drivers(
        cls, inputs: Inputs, technologies: Sequence[str] = TECHNOLOGIES
    ) -> SiteWeather:
        """Load only the driving measure of each technology."""
        return cls.read(
            inputs, [DRIVING_MEASURE[technology] for technology in technologies]
        )

    @classmethod
    def for_features(
        cls,
        inputs: Inputs,
        technologies: Sequence[str],
        period: Period = ALL_TIME,
        lead: int | None = None,
    ) -> SiteWeather:
        """Load the measures required to build each technology's features."""
        measures = [
            name
            for technology in technologies
            for name in features.MEASURES[technology]
        ]
        return cls.read(inputs, measures, period, lead)

    def within(self, period: Period) -> SiteWeather:
        """Return a view of the same weather data restricted to a sub-period."""
        return SiteWeather(self.inputs, self.means, self.measures, period)

    @property
    def sites(self) -> DataFrame:
        """The configured sites with the time range of their weather data. Cached on first access; thread-safe."""
        with self._lock:
            if self._sites is None:
                self._sites = materialize(
                    site_coverage(self.inputs.read("sites"), self.means)
                )
            return self._sites

    def nodes(self, technologies: Sequence[str] = TECHNOLOGIES) -> DataFrame:
        """Return the site graph nodes: one row per site and installed technology."""
        return unpivot_site_capacity(self.sites).filter(
            F.col("technology").isin(*technologies)
        )

    @cached_property
    def by_province(self) -> PartitionLayout:
        """The partition layout that co-locates a province's cities per time block, sized by the grid's row count."""
        n_rows = self.sites.agg(
            F.expr("sum((last_time - first_time) div INTERVAL 15 MINUTES + 1)")
        ).first()[0]
        return PartitionLayout(("province",), n_rows or 0)

    def grid(
        self,
        measures: Sequence[str] | None = None,
        sites: DataFrame | None = None,
        *,
        context: bool = False,
        layout: PartitionLayout | None = None,
        margin: timedelta = timedelta(),
    ) -> DataFrame:
        """Resample to a 15-minute grid. If ``sites`` is given, keep only those sites and include their columns.

        ``context`` extends the period far enough to compute lags and differences. The site join and any ``layout``
        shuffle run on the hourly means, which have far fewer rows than the grid.
        """
        measures = self.measures if measures is None else measures
        means_df = self.means.select(*SITE_KEY, "date_time", "version", *measures)
        grid_df = weather.weather_grid(
            means_df, measures, per_series=sites, layout=layout, margin=margin
        )
        return grid_df.filter(
            (
                self.period.widen(CONTEXT_DAYS, CONTEXT_DAYS)
                if context
                else self.period
            ).covers()
        )

    def features(
        self, technology: str, *, complete_only: bool = True, own_terms: bool = False
    ) -> DataFrame:
        """Build a technology's features per city and timestamp; ``complete`` flags timestamps present for all cities.

        See :func:`heliovane.operators.features.solar_features` for ``own_terms``.
        """
        sites_df = self.sites
        build_features = features.wind_features
        margin = timedelta()
        if technology == "solar":
            sites_df = sites_df.filter("solar_capacity > 0")
            margin = features.SOLAR_MARGIN
            build_features = partial(features.solar_features, own_terms=own_terms)
        grid_df = self.grid(
            features.MEASURES[technology],
            sites_df,
            context=True,
            layout=self.by_province,
            margin=margin,
        )
        grid_df = grid_df.withColumn("complete", features.is_complete())
        return build_features(
            grid_df.filter("complete") if complete_only else grid_df
        ).filter(self.period.covers())

    def pooled(self, technology: str, extra_cols: Sequence[Column] = ()) -> DataFrame:
        """Return capacity-weighted features per province and timestamp, aggregated in the tasks that compute them."""
        city_df = self.features(technology, complete_only=False, own_terms=True)
        feature_names = features.WEATHER_FEATURES
        return features.pool_by_capacity(
            city_df, feature_names[technology], extra_cols, plain=features.SOLAR_TERMS
        )

    def node_values(
        self,
        technologies: Sequence[str] = TECHNOLOGIES,
        layout: PartitionLayout | None = None,
    ) -> DataFrame:
        """Return the time series of each graph node's driving measure as ``value``."""
        has_capacity = " OR ".join(
            f"{technology}_capacity > 0" for technology in technologies
        )
        measures = [DRIVING_MEASURE[technology] for technology in technologies]
        grid_df = self.grid(measures, self.sites.filter(has_capacity), layout=layout)
        stack_args = ", ".join(
            f"'{name}', IF({name}_capacity > 0, {DRIVING_MEASURE[name]}, NULL)"
            for name in technologies
        )
        return grid_df.selectExpr(
            "*", f"stack({len(technologies)}, {stack_args}) AS (technology, value)"
        )

    def drivers(self, technologies: Sequence[str] = TECHNOLOGIES) -> DataFrame:
        """Return each fleet's ``driver`` time series: wind speed or radiation at its representative city."""
        measures = [DRIVING_MEASURE[technology] for technology in technologies]
        sites_df = representative_sites(self.sites).filter(
            F.col("technology").isin(*technologies)
        )
        means_df = salted_join(self.means, sites_df, SITE_KEY, "inner").select(
            *FLEET_KEY, "date_time", *measures
        )
        when_clauses = " ".join(
            f"WHEN '{technology}' THEN {DRIVING_MEASURE[technology]}"
            for technology in technologies
        )
        grid_df = weather.weather_grid(means_df, measures, FLEET_SERIES)
        return grid_df.select(
            *FLEET_KEY,
            "date_time",
            anomalies.as_driver(f"CASE technology {when_clauses} END"),
        )

    def with_drivers(
        self, labels_df: DataFrame, technologies: Sequence[str] = TECHNOLOGIES
    ) -> DataFrame:
        """Join labels to their fleet's ``driver``, dropping rows where it is missing."""
        return join_series(
            labels_df, self.drivers(technologies), [*FLEET_KEY, "date_time"]
        ).filter("driver IS NOT NULL")


def load_weather_and_labels(
    inputs: Inputs,
    technologies: Sequence[str] = TECHNOLOGIES,
    *,
    with_features: bool = False,
) -> tuple[SiteWeather, DataFrame]:
    """Concurrently load city means from the station feed and day-ahead labels from the market feed."""
    load_weather = (
        SiteWeather.for_features if with_features else SiteWeather.for_drivers
    )
    site_weather, labels_df = run_concurrently(
        inputs.spark,
        lambda: load_weather(inputs, technologies),
        lambda: materialize(labels(inputs, technologies)),
    )
    return site_weather, labels_df


class LabelScreening:
    """Filtering and anomaly detection that prepare day-ahead labels for training."""

    def __init__(
        self,
        inputs: Inputs,
        technologies: Sequence[str] = TECHNOLOGIES,
        rules: AnomalyRules = DEFAULT_RULES,
        *,
        with_features: bool = False,
    ) -> None:
        self.inputs = inputs
        self.rules = rules
        self.technologies = technologies
        self.weather, self._power = load_weather_and_labels(
            inputs, technologies, with_features=with_features
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """The labels that meet the minimum power for training, joined to their ``driver`` and materialized."""
        eligible_df = anomalies.filter_training_rows(self._power, self.rules)
        return materialize(self.weather.with_drivers(eligible_df, self.technologies))

    def flagged(self) -> DataFrame:
        """Return the candidate labels with a flag for each anomaly rule."""
        return anomalies.detect_anomalies(
            self.candidates, get_fleet_capacity(self.inputs), self.rules
        )

    def wind_steps(self) -> DataFrame:
        """Join clean wind labels to the speeds of all wind cities in their province, at complete timestamps only."""
        clean_df = anomalies.drop_anomalies(self.flagged()).filter(
            "technology = 'wind'"
        )
        return join_series(
            sequences.wind_steps(self.weather.features("wind")),
            clean_df,
            features.PROVINCE_TIME_KEY,
        )


def index_clean_labels(flagged_df: DataFrame) -> DataFrame:
    """Drop anomalous labels and number the remaining rows of each series chronologically."""
    return with_position(
        materialize(anomalies.drop_anomalies(flagged_df)), FLEET_SERIES
    )


def build_training_set(flagged_df: DataFrame) -> DataFrame:
    """Drop anomalous labels, then apply a temporal split and recency weights."""
    return training.with_recency_weights(
        training.temporal_split(index_clean_labels(flagged_df))
    )
