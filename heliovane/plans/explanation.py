"""Batch scoring and feature importance jobs for saved sequence models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.models import sequence
from heliovane.models.scorers import LinearScorer, Scorer
from heliovane.operators import importance
from heliovane.operators.limits import clip_power
from heliovane.plans import datasets
from heliovane.plans.datasets import SiteWeather
from heliovane.runs import JobRun
from heliovane.session import run_concurrently, materialize
from heliovane.sources.inputs import Data, Inputs

LINEAR_SCORER = LinearScorer()


class _SavedModels:
    """Each province's latest sequence model, validated against the weather data, and its input vectors."""

    def __init__(self, inputs: Inputs, scorer: Scorer) -> None:
        self.inputs = inputs
        self.scorer = scorer
        models_df = inputs.read("sequence_models")
        site_weather = SiteWeather.read(
            inputs, sequence.get_required_measures(models_df)
        )
        validated_df = materialize(
            sequence.check_models(
                sequence.get_latest_models(models_df), site_weather.sites
            )
        )
        self.mismatches = validated_df.filter("problem IS NOT NULL").select(
            "province", "model_id", "problem"
        )
        self.models = sequence.filter_usable_models(validated_df)
        grid_df = site_weather.grid(
            sites=sequence.model_sites(self.models), layout=site_weather.by_province
        )
        self.vectors = sequence.build_input_vectors(grid_df, site_weather.measures)

    def labelled(self, metric: str = "mape") -> DataFrame:
        """Return the input vectors with the reference values that ``metric`` compares predictions against."""
        labels_df = (
            None if metric == "change" else datasets.labels(self.inputs, ["wind"])
        )
        return sequence.with_labels(
            self.vectors, labels_df, datasets.get_fleet_capacity(self.inputs)
        )

    def error_rises(
        self,
        substituted_df: DataFrame,
        score_indices: Mapping[str, Sequence[int]],
        metric: str = "mape",
    ) -> DataFrame:
        """Score labelled input vectors with their substitute values and compute the error increase per substitution."""
        scored_df = sequence.score_sequences(substituted_df, self.models, self.scorer)
        return sequence.error_rises(scored_df, self.models, score_indices, metric)


def sequence_scoring(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    scorer: Scorer = LINEAR_SCORER,
) -> DataFrame:
    """Write ``sequence_predictions``: the clipped prediction of each province's latest model at every timestamp.

    Models incompatible with their province's weather data produce no rows and are reported in ``mismatching_models``.
    """
    with JobRun(spark, "sequence_scoring", out_dir) as run:
        saved_models = _SavedModels(Inputs.of(spark, data), scorer)
        scored_df = sequence.score_sequences(
            saved_models.vectors, saved_models.models, scorer
        )
        scored_df = scored_df.select(
            "province", "date_time", "model_id", "padded", "predicted"
        )
        published_df, _ = run_concurrently(
            spark,
            lambda: run.publish(
                "sequence_predictions",
                clip_power(
                    scored_df,
                    datasets.get_fleet_capacity(saved_models.inputs),
                    "predicted",
                ),
            ),
            lambda: run.report_errors("mismatching_models", saved_models.mismatches),
        )
        return published_df


def ablation_importance(
    spark: SparkSession,
    data: Data,
    *,
    scorer: Scorer = LINEAR_SCORER,
    metric: str = "mape",
) -> DataFrame:
    """Compute each model's error increase when a feature is replaced with 0 or with its mean."""
    saved_models = _SavedModels(Inputs.of(spark, data), scorer)
    substituted_df = sequence.with_mean_substitute(
        sequence.with_zero_substitute(materialize(saved_models.labelled(metric)))
    )
    return saved_models.error_rises(
        substituted_df, {"importance_zero": [0], "importance_mean": [1]}, metric
    )


def feature_sensitivity(
    spark: SparkSession, data: Data, *, scorer: Scorer = LINEAR_SCORER
) -> DataFrame:
    """Compute each model's average prediction change, in MW, when a feature is replaced with 0 or with its mean.

    No labels are required, so this also works for future forecasts and provinces that publish no output.
    """
    sensitivity_df = ablation_importance(spark, data, scorer=scorer, metric="change")
    column_mapping = {
        "importance_zero": "change_at_zero",
        "importance_mean": "change_at_mean",
    }
    return sensitivity_df.drop("baseline_error").withColumnsRenamed(column_mapping)


def permutation_importance(
    spark: SparkSession,
    data: Data,
    *,
    scorer: Scorer = LINEAR_SCORER,
    metric: str = "mape",
    repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute each model's average error increase when a feature's values are permuted across timestamps."""
    saved_models = _SavedModels(Inputs.of(spark, data), scorer)
    substituted_df = sequence.with_shuffled_substitutes(
        materialize(saved_models.labelled(metric)), repeats, seed
    )
    return saved_models.error_rises(
        substituted_df, {"importance": range(repeats)}, metric
    )


def feature_importance_report(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    scorer: Scorer = LINEAR_SCORER,
    repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Rank each model's features by combined ablation and permutation importance, computing both in a single pass.

    Writes the CSV tables ``feature_ranking``, ``importance_by_measure`` and ``baseline_error``.
    """
    with JobRun(
        spark, "feature_importance_report", out_dir, repeats=repeats, seed=seed
    ) as run:
        saved_models = _SavedModels(Inputs.of(spark, data), scorer)
        substituted_df = sequence.with_shuffled_substitutes(
            sequence.with_zero_substitute(materialize(saved_models.labelled())),
            repeats,
            seed,
        )
        score_indices = {
            "abl_importance": [0],
            "perm_importance": range(1, repeats + 1),
        }
        importance_df = materialize(
            importance.combine_importance(
                saved_models.error_rises(substituted_df, score_indices),
                list(score_indices),
            )
        )

        ranking_df = importance_df.drop("baseline_error")
        baselines_df = importance_df.filter("feature_rank = 1").select(
            "province", "baseline_error"
        )
        by_measure_df = importance_df.groupBy("province", "measure").agg(
            F.expr("count(*) AS n_features"),
            *(F.avg(name).alias(name) for name in (*score_indices, "combined_score")),
        )
        run_concurrently(
            spark,
            lambda: run.publish(
                "feature_ranking", ranking_df.orderBy("province", "feature_rank"), "csv"
            ),
            lambda: run.publish("importance_by_measure", by_measure_df, "csv"),
            lambda: run.publish("baseline_error", baselines_df, "csv"),
            lambda: run.report_errors("mismatching_models", saved_models.mismatches),
        )
        return ranking_df


def importance_by_group(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    scorer: Scorer = LINEAR_SCORER,
) -> DataFrame:
    """Compute ablation importance per weather variable and per city, and write the full table to ``importance_matrix``."""
    with JobRun(spark, "importance_by_group", out_dir) as run:
        saved_models = _SavedModels(Inputs.of(spark, data), scorer)
        importance_df = materialize(
            saved_models.error_rises(
                sequence.with_zero_substitute(saved_models.labelled()),
                {"importance": [0]},
            )
        )
        run.publish(
            "importance_matrix",
            importance.importance_matrix(importance_df, "importance"),
        )
        return importance.importance_by_group(importance_df, "importance")


def lag_importance(
    spark: SparkSession, data: Data, *, scorer: Scorer = LINEAR_SCORER
) -> DataFrame:
    """Compute the importance of each of the 96 lag steps for each model."""
    saved_models = _SavedModels(Inputs.of(spark, data), scorer)
    return sequence.lag_importance(saved_models.vectors, saved_models.models, scorer)


def lag_weight_profile(
    spark: SparkSession, data: Data, *, scorer: Scorer = LINEAR_SCORER
) -> DataFrame:
    """Summarize whether each model's lag importance is concentrated in recent hours or spread over the full day."""
    return importance.lag_weight_profile(lag_importance(spark, data, scorer=scorer))
