"""Configured cities per province and the time coverage of their weather data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.functions import clock
from heliovane.operators.versions import top_n_per_key

SITE_KEY = ("province", "city")


def deduplicate_sites(sites: DataFrame, keys: tuple[str, ...] = SITE_KEY) -> DataFrame:
    """Keep the first configured site per key. By default, deduplicate on province and city."""
    return top_n_per_key(sites, keys, ["site_id"], 1, "_rank").drop("_rank")


def site_coverage(sites: DataFrame, city_means: DataFrame) -> DataFrame:
    """Return every site with its coverage on the quarter-hour grid of ``city_means``.

    A city's grid has no gaps, so its start and end describe it fully and jobs need not build it to get its range:

    - ``observed``, ``first_time``, ``last_time``: whether the city has grid rows, and their time range.
    - ``complete_from``, ``complete_to``: the time range common to all observed cities in the province.
    - ``site_rank``, ``n_sites``: the site's zero-based rank in configuration order, and the province's site count.
    - ``is_partner``: whether the city is any site's ``paired_city``.
    - ``wind_site``, ``solar_site``: the id of the observed site whose weather represents the province's entire fleet.
      Wind uses the largest site, with ties broken by configuration order; solar uses the first configured site.
    """
    time_ranges = (
        city_means.groupBy(*SITE_KEY)
        .agg(
            clock.ceil_time(F.min("date_time"), clock.QUARTER_HOUR).alias("first_time"),
            clock.floor_time(F.max("date_time"), clock.QUARTER_HOUR).alias("last_time"),
        )
        .filter("first_time <= last_time")
    )
    site_window = "PARTITION BY province ORDER BY site_id"
    over_province = (
        f"OVER ({site_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return deduplicate_sites(
        sites.join(time_ranges, list(SITE_KEY), "left").repartition("province")
    ).selectExpr(
        "*",
        "first_time IS NOT NULL AS observed",
        f"max(first_time) {over_province} AS complete_from",
        f"min(last_time) {over_province} AS complete_to",
        f"row_number() OVER ({site_window}) - 1 AS site_rank",
        f"count(*) {over_province} AS n_sites",
        f"array_contains(collect_set(paired_city) {over_province}, city) AS is_partner",
        f"""min_by(site_id, IF(first_time IS NOT NULL AND wind_capacity > 0, struct(-wind_capacity, site_id), NULL))
            {over_province} AS wind_site""",
        f"min(IF(first_time IS NOT NULL AND solar_capacity > 0, site_id, NULL)) {over_province} AS solar_site",
    )


def unpivot_site_capacity(sites: DataFrame) -> DataFrame:
    """Unpivot to one row per site and installed ``technology``, with its ``capacity``."""
    unpivot_expr = "stack(2, 'wind', wind_capacity, 'solar', solar_capacity) AS (technology, capacity)"
    return sites.selectExpr("*", unpivot_expr).filter("capacity > 0")


def representative_sites(coverage: DataFrame) -> DataFrame:
    """Return the city whose weather represents the entire fleet for each province and technology."""
    selected_sites = unpivot_site_capacity(coverage).filter(
        "site_id = IF(technology = 'wind', wind_site, solar_site)"
    )
    return selected_sites.select(*SITE_KEY, "technology")


def as_coverage(forecasts: DataFrame) -> DataFrame:
    """Convert each station feed row to a single-row coverage record."""
    time_bounds = ("date_time AS first_time", "date_time AS last_time")
    return forecasts.selectExpr(
        *SITE_KEY,
        "station_code",
        *time_bounds,
        "version AS newest_version",
        "1L AS n_rows",
    )


def merge_coverage(partial_coverage: DataFrame) -> DataFrame:
    """Merge coverage from disjoint subsets of the feed, in any order, into one row per station and site."""
    return partial_coverage.groupBy(*SITE_KEY, "station_code").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.max("newest_version").alias("newest_version"),
        F.sum("n_rows").alias("n_rows"),
    )
