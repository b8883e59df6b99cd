"""Model training and scoring steps shared by all daily jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from fractions import Fraction
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.functions.clock import QUARTER_HOUR
from heliovane.models import pooled, wind
from heliovane.models.epochs import EarlyStopping, train_in_epochs
from heliovane.models.estimators import CustomModel
from heliovane.models.pooled import Forecaster, PooledTrees
from heliovane.models.station_blend import STATION_BLEND
from heliovane.models.station_estimators import StationModel
from heliovane.models.store import FeatureMismatchError, Model, ModelStore, check_cutoff
from heliovane.operators import anomalies, gaps, market, training
from heliovane.operators.anchors import read_with_boundary_values
from heliovane.operators.anomalies import FLEET_KEY
from heliovane.operators.features import MEASURES, PROVINCE_TIME_KEY, TIME_FEATURES
from heliovane.operators.joins import salted_join, join_series, union_batches
from heliovane.operators.metrics import DEFAULT_LOSS
from heliovane.operators.resample import resample_grid
from heliovane.operators.sequences import WINDOW_STEPS
from heliovane.operators.series import PartitionLayout
from heliovane.operators.weather import PROVINCE_SERIES
from heliovane.periods import Period
from heliovane.plans import datasets, shared
from heliovane.plans.feeds import WEIGHTED_MEASURES, WeatherFeed, FleetWeather
from heliovane.plans.stations import (
    StationList,
    build_station_dictionary,
    read_station_availability,
)
from heliovane.session import run_concurrently, materialize
from heliovane.sources.inputs import Inputs
from heliovane.sources.schemas import AREA_MEASURES, TECHNOLOGIES

MODEL_TYPES = ("ridge", "trees")
DAY_AHEAD_SERIES = tuple(f"{metric}_ahead" for metric in market.METRICS)
_TRAINING_TABLES = (
    "station_forecasts",
    "weighted_forecasts",
    "sites",
    "market_rows",
    "monthly_capacity",
)


@dataclass(frozen=True)
class Target:
    """Configuration of a daily model: forecast target, model type, weather feed and market features.

    With ``for_all_leads``, the model is trained at the feed's lead time and used for all lead times up to it. A
    ``custom`` model overrides ``model_type``. ``stopping`` configures early stopping for models with a holdout set.
    """

    technology: str
    trade_type: str = "ahead"
    market_features: tuple[str, ...] = ()
    model_type: str = "ridge"
    feed: WeatherFeed = WeatherFeed()
    for_all_leads: bool = False
    custom: CustomModel | None = None
    stopping: EarlyStopping = EarlyStopping()

    def __post_init__(self) -> None:
        choices = {
            "technology": TECHNOLOGIES,
            "trade_type": market.TRADE_TYPES,
            "model_type": MODEL_TYPES,
        }
        for name, allowed_values in choices.items():
            if getattr(self, name) not in allowed_values:
                raise ValueError(
                    f"Unknown {name} {getattr(self, name)!r}; expected one of {allowed_values}."
                )
        # To prevent data leakage, only series published before the forecast target can be used as features.
        allowed_features = DAY_AHEAD_SERIES if self.trade_type == "realtime" else ()
        if invalid_features := [
            name for name in self.market_features if name not in allowed_features
        ]:
            raise ValueError(
                f"A {self.trade_type} forecast cannot use {invalid_features}; it may use {list(allowed_features)}."
            )
        if len(set(self.market_features)) < len(self.market_features):
            raise ValueError(f"A feature is repeated in {list(self.market_features)}.")
        if isinstance(self.custom, StationModel) and self.feed.scope != "station":
            raise ValueError(
                f"The model {self.custom.name} needs station scope, not {self.feed.scope} scope."
            )

    @property
    def model_name(self) -> str:
        """The name under which the model is saved."""
        feed_name = (
            f"weighted_{self.feed.scope}" if self.feed.weighted else self.feed.scope
        )
        task = "by_lead" if self.for_all_leads else "by_day"
        model_type = f"custom-{self.custom.name}" if self.custom else self.model_type
        return f"{market.POWER_METRIC[self.technology]}-{self.trade_type}-{task}-{feed_name}-{model_type}"

    @property
    def forecaster(self) -> Forecaster | None:
        """The forecaster, or None for the wind model, which also needs the site graph."""
        technology, feed = self.technology, self.feed
        if self.custom:
            return self.custom
        if feed.has_sites:
            ridge = None if technology == "wind" else pooled.CITY_RIDGE[technology]
            return (
                ridge
                if self.model_type == "ridge"
                else PooledTrees(pooled.tree_features(technology))
            )
        if feed.scope == "station":
            ridge = STATION_BLEND[technology]
            measures = MEASURES[technology]
        elif feed.weighted:
            ridge = pooled.WEIGHTED_RIDGE[technology]
            measures = WEIGHTED_MEASURES[technology]
        else:
            ridge = pooled.PROVINCE_RIDGE[technology]
            measures = AREA_MEASURES
        return (
            ridge
            if self.model_type == "ridge"
            else PooledTrees((*measures, *TIME_FEATURES[technology]))
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The model's feature names, in order."""
        return (
            *(self.forecaster.features if self.forecaster else wind.FEATURES),
            *self.market_features,
        )

    @property
    def is_backtested(self) -> bool:
        """Whether samples need a full day of history and the latest are held out. Other models train on all rows."""
        return (
            self.forecaster is None
            and self.trade_type == "ahead"
            and not self.for_all_leads
        )


DAY_AHEAD_WIND = Target("wind")


def _split_and_weight_samples(flagged_df: DataFrame, target: Target) -> DataFrame:
    """Assign a split and sample weight to non-anomalous rows. Both are null for warm-up rows used only as history."""
    warmup_steps, holdout_fraction = (
        (WINDOW_STEPS - 1, training.HOLDOUT_FRACTION)
        if target.is_backtested
        else (0, Fraction(0))
    )
    indexed_df = datasets.index_clean_labels(flagged_df)
    samples_df = indexed_df.withColumns(
        {name: F.col(name) - warmup_steps for name in ("position", "length")}
    )
    split_df = training.with_recency_weights(
        training.temporal_split(samples_df.filter("length > 0"), holdout_fraction)
    )
    is_sample = F.col("position") >= 0
    weight = F.col("weight") * DEFAULT_LOSS.power_weight("power")
    return split_df.withColumns(
        {
            "split": F.when(is_sample, F.col("split")),
            "weight": F.when(is_sample, weight),
        }
    )


def get_daily_model_store(inputs: Inputs, model_dir: str | None) -> ModelStore:
    """Return the store that holds the daily models."""
    return ModelStore.at(model_dir, inputs, _TRAINING_TABLES)


def resolve_station_indexes(
    targets: Sequence[Target],
    inputs: Inputs,
    station_lists: Mapping[str, StationList | None],
    saved_stations: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Per technology at station scope: the stations of its list, else its ``saved`` ones, else the regular ones."""
    get_availability = cache(lambda: read_station_availability(inputs))
    get_default_index = cache(
        lambda: build_station_dictionary(get_availability(), None)
    )

    def resolve_index(technology: str) -> DataFrame:
        if station_lists.get(technology) is not None:
            return build_station_dictionary(
                get_availability(), station_lists[technology]
            )
        return (
            saved_stations[technology]
            if technology in (saved_stations or {})
            else get_default_index()
        )

    return {
        target.technology: resolve_index(target.technology)
        for target in targets
        if target.feed.scope == "station"
    }


@dataclass(frozen=True)
class DailyModel:
    """Trains, loads and scores one target's model using a run's weather, labels and model store."""

    target: Target
    inputs: Inputs
    store: ModelStore
    weather: FleetWeather
    times: DataFrame
    labels: DataFrame
    _rows: dict[Period, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def prepare(
        cls,
        targets: Sequence[Target],
        inputs: Inputs,
        store: ModelStore,
        period: Period,
        stations: Mapping[str, DataFrame] | None = None,
    ) -> list[DailyModel]:
        """Build one instance per target, reading the data for ``period`` once. Targets may differ only in technology."""
        first_target = targets[0]
        technologies = [target.technology for target in targets]
        weather_by_technology, labels_df = run_concurrently(
            inputs.spark,
            partial(
                first_target.feed.load, inputs, technologies, period, stations or {}
            ),
            partial(
                shared.labels, inputs, technologies, first_target.trade_type, period
            ),
        )

        def build_daily_model(target: Target) -> DailyModel:
            weather = weather_by_technology[target.technology]
            times_df = _with_market(
                weather.times, inputs, target.market_features, period
            )
            return cls(
                target,
                inputs,
                store,
                weather,
                times_df,
                labels_df.filter(F.col("technology") == target.technology),
            )

        return [build_daily_model(target) for target in targets]

    def training_rows(self, period: Period) -> DataFrame:
        """Return the cleaned, materialized labels for ``period`` with ``split`` and ``weight`` columns.

        Only 'train' rows have a positive weight, based on recency and power. Rows with a null split are not samples.
        """
        if period not in self._rows:
            self._rows[period] = self._screen(period)
        return self._rows[period]

    def _screen(self, period: Period) -> DataFrame:
        target = self.target
        power_df = anomalies.filter_training_rows(self.labels.filter(period.covers()))
        needs_weather_driver = target.trade_type == "ahead" and target.feed.has_sites
        if target.for_all_leads or not needs_weather_driver:
            power_df = join_series(power_df, self.times, PROVINCE_TIME_KEY, "left_semi")
        candidates_df = materialize(
            join_series(
                power_df,
                self.weather.drivers,
                PROVINCE_TIME_KEY,
                "inner" if needs_weather_driver else "left",
            )
        )
        flagged_df = anomalies.detect_anomalies(
            candidates_df, datasets.get_fleet_capacity(self.inputs)
        )
        if needs_weather_driver:
            training_df = _split_and_weight_samples(flagged_df, target)
        else:
            # Keep anomalous rows with zero weight so that a province with no other rows still gets a model.
            flagged_df = materialize(
                flagged_df.select(*FLEET_KEY, "date_time", "power", "driver", "anomaly")
            )
            training_df = union_batches(
                [
                    _split_and_weight_samples(flagged_df, target),
                    flagged_df.filter("anomaly"),
                ]
            )
        training_df = (
            join_series(training_df, self.times, PROVINCE_TIME_KEY)
            if target.market_features
            else training_df
        )
        output_cols = (
            *FLEET_KEY,
            "date_time",
            "power",
            "driver",
            "split",
            "weight",
            *target.market_features,
        )
        return materialize(training_df.select(*output_cols).fillna(0.0, ["weight"]))

    def train(self, period: Period, training_df: DataFrame | None = None) -> DataFrame:
        """Fit the model on the period's training rows, and save it with its areas, metadata and label distribution.

        Returns the training rows with a ``predicted`` column from the fitted model, as it was before saving.
        """
        target = self.target
        forecaster = self.target.forecaster
        training_df = self.training_rows(period) if training_df is None else training_df
        if forecaster:
            fit = partial(
                forecaster.fit,
                training_df,
                getattr(self.weather, forecaster.reads).filter(period.covers()),
            )
        else:
            train_with_early_stopping = partial(
                train_in_epochs,
                stopping=target.stopping,
                fleet=datasets.get_fleet_capacity(self.inputs),
            )
            epoch_trainer = train_with_early_stopping if target.is_backtested else None
            city_features_df = self.weather.features.filter(period.covers())
            fit = partial(
                wind.fit,
                training_df,
                city_features_df,
                self.weather.nodes,
                in_epochs=epoch_trainer,
            )
        (fitted_model, in_sample_df), distribution_df = run_concurrently(
            self.inputs.spark,
            partial(fit, target.market_features),
            lambda: materialize(
                training.distribution_snapshot(
                    training_df.filter("split = 'train'"), FLEET_KEY
                )
            ),
        )
        artifacts = {
            **fitted_model,
            "distribution": distribution_df,
            "areas": self._areas(training_df),
        }
        if target.feed.scope == "station":
            artifacts["stations"] = self.weather.nodes.drop("observed")
        metadata = {
            "period": period,
            "feed": asdict(target.feed),
            "forecaster": forecaster and forecaster.describe(),
        }
        self.store.save(
            target.model_name,
            target.features,
            artifacts,
            trained_until=period.end,
            **metadata,
        )
        return datasets.apply_physical_limits(
            in_sample_df, target.technology, self.inputs
        )

    def load(self, cutoff: date | None, version: int | None = None) -> Model:
        """Load and validate the saved model.

        Raises if its features, weather feed or areas do not match, or if it was trained on labels after ``cutoff``.
        """
        name = self.target.model_name
        feed = asdict(self.target.feed)
        saved_model = self.store.load(name, self.target.features, version)
        if saved_model.details["feed"] != feed:
            raise FeatureMismatchError(
                f"The model {name} was trained on {saved_model.details['feed']}, not on {feed}."
            )
        check_cutoff(saved_model, cutoff)
        model = saved_model.parts()
        area_cols = self.target.feed.area
        combined_areas_df = model["areas"].unionByName(self._areas(model["areas"]))
        if (
            mismatched_areas := combined_areas_df.groupBy(*area_cols)
            .count()
            .filter("count = 1")
            .drop("count")
            .orderBy(*area_cols)
            .take(5)
        ):
            raise FeatureMismatchError(
                f"The areas with weather differ from those of the saved model {name}: {mismatched_areas}."
            )
        return model

    def score(self, model: Model, times_df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, clipped to physical limits, for every province the model was trained on."""
        if forecaster := self.target.forecaster:
            weather_df = getattr(self.weather, forecaster.reads)
            predictions_df = forecaster.predict(
                model, times_df, weather_df, self.target.market_features
            )
        else:
            predictions_df = wind.predict(
                model, times_df, self.weather.features, self.target.market_features
            )
        return datasets.apply_physical_limits(
            predictions_df, self.target.technology, self.inputs
        )

    def _areas(self, provinces_df: DataFrame) -> DataFrame:
        observed_areas_df = self.weather.nodes.filter("observed").select(
            *self.target.feed.area
        )
        return observed_areas_df.join(
            provinces_df.select("province").distinct(), "province", "left_semi"
        )


def _with_market(
    times_df: DataFrame, inputs: Inputs, feature_names: Sequence[str], period: Period
) -> DataFrame:
    """Join the given day-ahead market series to ``times_df``. Gap filling is independent of the date range read."""
    if not feature_names:
        return times_df
    keys = market.MARKET_SERIES.keys
    metrics = [name.removesuffix("_ahead") for name in feature_names]
    series_filter = (F.col("trade_type") == "ahead") & F.col("metric").isin(metrics)
    market_df = (
        datasets.market_series(inputs)
        .filter(series_filter & F.isnotnull("value"))
        .select(*market.MARKET_KEY, "value")
    )

    def read_market_rows(
        date_filter: Column, series_keys_df: DataFrame | None
    ) -> DataFrame:
        return (
            market_df.filter(date_filter)
            if series_keys_df is None
            else salted_join(
                market_df.filter(date_filter), series_keys_df, keys, "left_semi"
            )
        )

    with_boundaries_df = read_with_boundary_values(
        read_market_rows,
        inputs.read("market_rows").filter(series_filter).select(*keys).distinct(),
        ["value"],
        period,
    )
    # Partition by province so that its series are co-located and can be aligned before the next shuffle.
    layout = PartitionLayout(("province",), with_boundaries_df.count())
    grid_df = resample_grid(
        with_boundaries_df, market.MARKET_SERIES, QUARTER_HOUR, ["value"], layout=layout
    )
    aligned_df = market.align_market_series(grid_df, metrics, ["ahead"])
    joined_df = materialize(
        join_series(
            times_df.withColumn("_asked", F.lit(True)),
            aligned_df,
            PROVINCE_TIME_KEY,
            "full",
        )
    )
    return materialize(
        gaps.fill_edges(joined_df, PROVINCE_SERIES, feature_names, 0.0)
        .filter("_asked")
        .drop("_asked")
    )
