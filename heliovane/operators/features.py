"""Model features derived from the 15-minute weather grid.

Features stay in long format, one row per city and timestamp, because each province has different cities. The input
grid must include the site columns from :func:`heliovane.operators.sites.site_coverage`. A grid that is already
partitioned by province keeps its block column, in which case none of these operators shuffles it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from heliovane.functions import clock
from heliovane.functions.calendar import time_features
from heliovane.functions.columns import with_columns_no_pushdown
from heliovane.functions.numbers import limit
from heliovane.operators.joins import salted_join, join_series
from heliovane.operators.series import (
    BLOCK_COL,
    OWNED_COL,
    PartitionLayout,
    SeriesSpec,
    map_overlap,
    with_overlap,
)
from heliovane.operators.sites import SITE_KEY
from heliovane.operators.weather import SITE_GRID
from heliovane.session import estimate_sort_partitions
from heliovane.sources.schemas import RADIATION, WIND_SPEED

PROVINCE_TIME_KEY = ("province", "date_time")
WIND_ZONES = ("north", "south")

WIND_MEASURES = ("windspeed_100m", "windspeed_200m")
WIND_TERMS = ("pair_diff", "north_mean", "south_mean")
WIND_TIME_FEATURES = (
    "hour_sin",
    "hour_cos",
    "month_sin",
    "month_cos",
    "minute_sin",
    "minute_cos",
    "day_of_month",
    "time_idx",
)
# Lags of 1, 3, 6, 9, 12, 18 and 24 hours, as row offsets.
WIND_LAGS = (4, 12, 24, 36, 48, 72, 96)

SOLAR_MEASURES = (
    "temperature_2m",
    "apparent_temperature",
    "cloudcover",
    "humidity",
    RADIATION,
)
SOLAR_TERMS = (
    "cloudcover_x_shortwave",
    "temp_above_25",
    "rad_lag_1h",
    "rad_lag_3h",
    "rad_diff_1h",
    "rad_diff_3h",
)
SOLAR_TIME_FEATURES = ("hour_sin", "hour_cos", "day_of_month", "time_idx")
_RADIATION_LAGS = {"1h": 4, "3h": 12}
_MAX_SOLAR_LAG = max(_RADIATION_LAGS.values())
SOLAR_MARGIN = _MAX_SOLAR_LAG * clock.QUARTER_HOUR

MEASURES = {"wind": WIND_MEASURES, "solar": SOLAR_MEASURES}
WEATHER_FEATURES = {
    "wind": WIND_MEASURES + WIND_TERMS,
    "solar": SOLAR_MEASURES + SOLAR_TERMS,
}
TIME_FEATURES = {"wind": WIND_TIME_FEATURES, "solar": SOLAR_TIME_FEATURES}


def is_complete() -> Column:
    """Return whether every observed city in the province has weather data at the row's timestamp."""
    return F.expr("date_time BETWEEN complete_from AND complete_to")


def get_province_time_keys(df: DataFrame) -> tuple[str, ...]:
    """Return the province and time keys, including the block column if present so Spark can reuse the partitioning."""
    return (
        ("province", BLOCK_COL, "date_time")
        if BLOCK_COL in df.columns
        else PROVINCE_TIME_KEY
    )


def with_site_differences(grid: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Add each city's value minus the value of its ``paired_city`` at the same timestamp.

    Each row becomes a lookup row keyed by its paired city, and partner rows also emit a source row keyed by their own
    city. This acts as a self-join that scans the grid once and reuses any existing shuffle by province and time.
    """
    is_source = "is_partner" if "is_partner" in grid.columns else "true"
    exploded = grid.selectExpr(
        "*", f"explode(IF({is_source}, array(false, true), array(true))) AS _asks"
    )
    exploded = exploded.selectExpr("*", "IF(_asks, paired_city, city) AS _name")
    paired_value = F.expr(f"max(IF(_asks, NULL, `{measure}`))").over(
        Window.partitionBy(*get_province_time_keys(grid), "_name")
    )
    return (
        exploded.withColumn(output_col, F.col(measure) - paired_value)
        .filter("_asks")
        .drop("_name", "_asks")
    )


def with_zone_means(
    grid: DataFrame, measure: str, zones: Sequence[str] = WIND_ZONES
) -> DataFrame:
    """Add ``<zone>_mean``: the mean over the cities in that ``wind_zone`` per province and timestamp, ignoring nulls.

    ``zone_size`` is the number of non-null values in the city's own zone.
    """
    province_time_window = Window.partitionBy(*get_province_time_keys(grid))
    values = {
        zone: F.when(F.col("wind_zone") == zone, F.col(measure)) for zone in zones
    }
    means = {
        f"{zone}_mean": F.avg(value).over(province_time_window)
        for zone, value in values.items()
    }
    sizes = (
        F.when(F.col("wind_zone") == zone, F.count(value).over(province_time_window))
        for zone, value in values.items()
    )
    return grid.withColumns({**means, "zone_size": F.coalesce(*sizes)})


def wind_features(grid: DataFrame, n_rows: int = 0) -> DataFrame:
    """Build wind features for each city with wind capacity. Other cities still contribute to zones and pairs.

    ``n_rows`` is the grid's row count, if known. It is used to keep partitions small enough to sort in memory.
    """
    # Pairing can duplicate each row, so allow for sorting twice as many.
    partitioned = (
        grid
        if BLOCK_COL in grid.columns
        else grid.repartition(
            estimate_sort_partitions(grid.sparkSession, 2 * n_rows), *PROVINCE_TIME_KEY
        )
    )
    features = with_zone_means(
        with_site_differences(partitioned, WIND_SPEED, "pair_diff"), WIND_SPEED
    )
    return features.filter("wind_capacity > 0").withColumns(
        {**time_features(), "capacity": F.col("wind_capacity")}
    )


def add_solar_terms(grid: DataFrame) -> DataFrame:
    """Add the cloud-radiation interaction term and the degrees above 25 Celsius, where panels lose efficiency."""
    return grid.withColumns(
        {
            "cloudcover_x_shortwave": F.expr(f"cloudcover * {RADIATION}"),
            "temp_above_25": limit(F.expr("temperature_2m - 25")),
        }
    )


def with_radiation_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add 1-hour and 3-hour radiation lags and differences. Backfill leading nulls, defaulting to 0."""
    lag_cols = {}
    for label, lag in _RADIATION_LAGS.items():
        lag_cols[f"rad_lag_{label}"] = F.lag(RADIATION, lag).over(window)
        lag_cols[f"rad_diff_{label}"] = F.col(RADIATION) - lag_cols[f"rad_lag_{label}"]
    backfilled_cols = {
        name: F.coalesce(
            name, F.expr(f"lead({name}) IGNORE NULLS").over(window), F.lit(0.0)
        )
        for name in lag_cols
    }
    return df.withColumns(lag_cols).withColumns(backfilled_cols)


def solar_features(
    grid: DataFrame, n_rows: int = 0, *, own_terms: bool = False
) -> DataFrame:
    """Build solar features for each city with solar capacity, averaging their derived terms per province and timestamp.

    One partitioning by province and time block serves both the per-city lags and the cross-city means. A grid resampled
    with :data:`SOLAR_MARGIN` is already partitioned this way. See :func:`wind_features` for ``n_rows``. With
    ``own_terms``, each city keeps its own terms so :func:`pool_by_capacity` can average them without sorting the grid.
    """
    solar_grid = grid.filter("solar_capacity > 0")
    if OWNED_COL not in grid.columns:
        overlapped = with_overlap(
            solar_grid, SITE_GRID, before=_MAX_SOLAR_LAG, after=_MAX_SOLAR_LAG
        )
        solar_grid = PartitionLayout(("province",), n_rows).deal(overlapped)
    features = add_solar_terms(
        with_radiation_lags(solar_grid, SITE_GRID.within_block()).filter(OWNED_COL)
    )
    if not own_terms:
        province_time_window = Window.partitionBy("province", BLOCK_COL, "date_time")
        features = features.withColumns(
            {name: F.avg(name).over(province_time_window) for name in SOLAR_TERMS}
        )
    return features.drop(OWNED_COL).withColumns(
        {**time_features(), "capacity": F.col("solar_capacity")}
    )


def join_on_province_time(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join a lookup table that has one row per province and timestamp.

    At least one side must be aligned to 15-minute boundaries. The lookup is joined as one array per block, so a side
    that is already partitioned by province is not shuffled, and the result is also partitioned by block.
    """
    value_cols = lookup.drop(*PROVINCE_TIME_KEY, BLOCK_COL).columns
    left, right = (
        side if BLOCK_COL in side.columns else SITE_GRID.blocked(side)
        for side in (df, lookup)
    )
    slot = F.pmod(
        clock.step_index("date_time", SITE_GRID.step),
        F.lit(SITE_GRID.block // SITE_GRID.step),
    ).cast("int")
    entries = F.sort_array(
        F.collect_list(F.struct("date_time", slot.alias("_slot"), *value_cols))
    )
    # Map each 15-minute slot in the block to the index of the first entry at or after it.
    indices_sql = "flatten(transform(_entries, (e, i) -> array_repeat(i, e._slot - ifnull(get(_entries, i - 1)._slot, -1))))"
    packed = (
        right.groupBy("province", BLOCK_COL)
        .agg(entries.alias("_entries"))
        .selectExpr("*", f"{indices_sql} AS _places")
    )
    joined = join_series(left, packed, ["province", BLOCK_COL], "left")
    with_entry = joined.withColumn("_entry", F.get("_entries", F.get("_places", slot)))
    values = {
        name: F.expr(f"IF(_entry.date_time = date_time, _entry.`{name}`, NULL)")
        for name in value_cols
    }
    return (
        with_columns_no_pushdown(with_entry, values).select(*df.columns, *value_cols)
        if value_cols
        else df
    )


def select_features(
    features: DataFrame, technology: str, *extra_cols: str
) -> DataFrame:
    """Select the published columns of a technology's feature table, followed by ``extra_cols``."""
    feature_cols = (*WEATHER_FEATURES[technology], *TIME_FEATURES[technology])
    return features.select(
        *SITE_KEY, "date_time", "version", *feature_cols, *extra_cols
    )


def attach_labels(
    features: DataFrame, labels: DataFrame, label_col: str = "power"
) -> DataFrame:
    """Left join the ``power`` label on province and timestamp. Missing labels stay null and are never imputed."""
    power = labels.select(*PROVINCE_TIME_KEY, F.col("power").alias(label_col))
    joined = (
        join_on_province_time(features, power)
        if BLOCK_COL in features.columns
        else join_series(features, power, PROVINCE_TIME_KEY, "left")
    )
    return joined.select(*features.columns, label_col)


def weighted_mean(value: str, weight: str) -> Column:
    """Return the mean of a SQL expression weighted by the ``weight`` column, ignoring null values."""
    return F.expr(
        f"try_divide(sum(({value}) * `{weight}`), sum(IF(({value}) IS NULL, NULL, `{weight}`)))"
    )


def pool_by_capacity(
    features: DataFrame,
    columns: Sequence[str],
    extra_aggs: Sequence[Column] = (),
    *,
    plain: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by province and timestamp, computing each column's capacity-weighted mean plus ``extra_aggs``.

    Columns also listed in ``plain`` use an unweighted mean.
    """
    means = (
        (F.avg(name) if name in plain else weighted_mean(name, "capacity")).alias(name)
        for name in columns
    )
    return features.groupBy(*get_province_time_keys(features)).agg(*means, *extra_aggs)


def with_pooled_features(df: DataFrame, pooled: DataFrame) -> DataFrame:
    """Add the time features and any pooled columns missing from ``df``, which are null where there is no weather data."""
    new_features = pooled.drop(*set(df.columns) - set(get_province_time_keys(pooled)))
    joined = (
        join_on_province_time(df, new_features)
        if BLOCK_COL in new_features.columns
        else join_series(df, new_features, PROVINCE_TIME_KEY, "left")
    )
    return joined.withColumns(time_features())


def lag_features(
    grid: DataFrame,
    series: SeriesSpec,
    columns: Sequence[str],
    lags: Sequence[int] = WIND_LAGS,
) -> DataFrame:
    """Add ``<column>_lag_<n>`` features for prediction, and flag rows that needed no imputation as ``trainable``.

    A resampled grid only has nulls at the start of a series. Null lags are filled with the series' first non-null
    value, or with 0 if the series has too few non-null values for that lag. The input is scanned twice.
    """

    def add_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                f"{name}_lag_{n}": F.lag(name, n).over(window)
                for name in columns
                for n in lags
            }
        )

    first_value_sql = "min_by(`{0}`, IF(`{0}` IS NULL, NULL, `{1}`)) AS `{0}__first`"
    series_stats = grid.groupBy(*series.keys).agg(
        *(F.expr(first_value_sql.format(name, series.time)) for name in columns),
        *(F.count(name).alias(f"{name}__count") for name in columns),
    )
    raw_lags = map_overlap(grid, series, add_lags, before=max(lags))
    lagged = salted_join(raw_lags, series_stats, series.keys, spread_by=series.time)
    lag_specs = {f"{name}_lag_{n}": (name, n) for name in columns for n in lags}
    return lagged.selectExpr(
        *grid.columns,
        " AND ".join(f"`{name}` IS NOT NULL" for name in (*columns, *lag_specs))
        + " AS trainable",
        *(
            f"coalesce(`{lag_col}`, IF(`{name}__count` > {n}, `{name}__first`, 0D)) AS `{lag_col}`"
            for lag_col, (name, n) in lag_specs.items()
        ),
    )
