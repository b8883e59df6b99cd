"""The long-term forecaster: a province's baseline daily profile, scaled by a forecast issue's weather anomalies.

Each province has too few long-range issues to fit the weather effect on its own. Baseline power and weather are
therefore computed per province and time of day, while the effect of a weather anomaly, as a fraction of baseline power,
is fitted across all provinces.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.functions import clock
from heliovane.models.ridge import fit_ridge, score_ridge
from heliovane.operators.anomalies import FLEET_KEY
from heliovane.operators.features import weighted_mean
from heliovane.operators.joins import join_series
from heliovane.operators.resample import resample_grid
from heliovane.operators.series import SeriesSpec
from heliovane.operators.sites import SITE_KEY, deduplicate_sites, unpivot_site_capacity
from heliovane.session import materialize
from heliovane.sources.schemas import RADIATION

# Input weather measures, mapped to the technology that each affects.
MEASURES = {
    "windspeed_100m": "wind",
    "windspeed_200m": "wind",
    RADIATION: "solar",
    "cloudcover": "solar",
}
FEATURES = tuple(f"{name}_anomaly" for name in MEASURES)
PENALTY = 0.5

_POINT_KEY = [*FLEET_KEY, "version", "date_time"]


def build_issue_weather(profiles: DataFrame, sites: DataFrame) -> DataFrame:
    """Average the cities' coarse daily profiles, weighted by capacity, and interpolate cyclically to 96 points."""
    weighted = profiles.join(
        unpivot_site_capacity(deduplicate_sites(sites)).select(
            *SITE_KEY, "technology", "capacity"
        ),
        list(SITE_KEY),
    )
    fleet_weather = weighted.groupBy(*_POINT_KEY).agg(
        *(weighted_mean(name, "capacity").alias(name) for name in MEASURES)
    )
    # Pad with copies on the previous and next day so that interpolation wraps around midnight.
    padded = fleet_weather.selectExpr(
        "*", "to_date(date_time) AS _day", "explode(array(-1, 0, 1)) AS _shift"
    )
    padded = padded.withColumn(
        "date_time", F.expr("timestampadd(DAY, _shift, date_time)")
    )
    resampled = resample_grid(
        padded, SeriesSpec((*FLEET_KEY, "version")), clock.QUARTER_HOUR, list(MEASURES)
    )
    return resampled.filter("to_date(date_time) = _day").select(*_POINT_KEY, *MEASURES)


def _compute_baseline_power(labels: DataFrame) -> DataFrame:
    """Compute each fleet's mean power per time-of-day slot (``usual``) and across all slots (``level``)."""
    slot_means = labels.groupBy(
        *FLEET_KEY, clock.slot_of_day("date_time").alias("slot")
    ).agg(F.expr("avg(power) AS usual"), F.expr("count(*) AS n"))
    fleet_profiles = slot_means.groupBy(*FLEET_KEY).agg(
        weighted_mean("usual", "n").alias("level"),
        F.expr("map_from_entries(collect_list(struct(slot, usual))) AS _day"),
    )
    all_slots = fleet_profiles.selectExpr(
        "*", f"explode(sequence(0, {clock.SLOTS_PER_DAY - 1})) AS slot"
    )
    return all_slots.selectExpr(
        *FLEET_KEY, "slot", "level", "coalesce(_day[slot], level) AS usual"
    )


def _build_features(
    points: DataFrame, weather: DataFrame, baseline: DataFrame
) -> DataFrame:
    with_baseline = join_series(
        points.withColumn("slot", clock.slot_of_day("date_time")),
        baseline,
        [*FLEET_KEY, "slot"],
    )
    shape_factor = "try_divide(usual, level)"
    anomalies = {
        f"{name}_anomaly": F.expr(
            f"IF(technology = '{technology}', {shape_factor} * ({name} - {name}_usual), 0)"
        )
        for name, technology in MEASURES.items()
    }
    return (
        join_series(with_baseline, weather, _POINT_KEY, "left")
        .withColumns(anomalies)
        .fillna(0.0, list(FEATURES))
    )


def fit(
    labels: DataFrame, actuals: DataFrame, weather: DataFrame
) -> dict[str, DataFrame]:
    """Fit the model on training ``labels``, their per-issue means (``actuals``) and the ``weather`` of those issues.

    Returns the tables 'usual' (the baselines) and 'coefficients'.
    """
    slot = clock.slot_of_day("date_time").alias("slot")
    baseline_weather = weather.groupBy(*FLEET_KEY, slot).agg(
        *(F.avg(name).alias(f"{name}_usual") for name in MEASURES)
    )
    baseline = materialize(
        join_series(
            _compute_baseline_power(labels),
            baseline_weather,
            [*FLEET_KEY, "slot"],
            "left",
        )
    )
    samples = _build_features(actuals, weather, baseline).filter("level > 0")
    samples = samples.withColumn("surprise", F.expr("(actual - usual) / level"))
    chunk = F.col("province")
    coefficients = fit_ridge(
        samples,
        ["technology"],
        FEATURES,
        "surprise",
        "n_days",
        chunk=chunk,
        penalty=PENALTY,
    )
    return {"usual": baseline, "coefficients": materialize(coefficients)}


def predict(
    model: Mapping[str, DataFrame], points: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return the unclipped ``predicted`` power at ``points`` for every fleet seen in training."""
    samples = _build_features(points, weather, model["usual"])
    scored = score_ridge(
        samples, model["coefficients"], ["technology"], FEATURES, "surprise", how="left"
    )
    return scored.selectExpr(
        *_POINT_KEY,
        "IF(usual > 0, usual + level * coalesce(surprise, 0D), 0D) AS predicted",
    )
