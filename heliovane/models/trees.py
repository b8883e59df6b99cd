"""A global gradient-boosted tree model shared by all provinces.

Provinces are encoded by their mean training power. :mod:`heliovane.models.tree_passes` grows the trees from distributed
histograms; this module selects the tree count by early stopping and wraps the result as a ``pyspark.ml`` pipeline stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, replace
from itertools import islice
from threading import Lock

import numpy as np
from pyspark import RDD
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.functions.columns import quoted
from heliovane.models import tree_passes
from heliovane.models.estimators import (
    RELATIVE_POWER,
    SCALE_COLUMN,
    predict_global_model,
    prepare_global_trainer,
    apply_global_pipeline,
)
from heliovane.models.store import Model
from heliovane.operators.features import PROVINCE_TIME_KEY
from heliovane.operators.series import with_position
from heliovane.operators.weather import PROVINCE_SERIES
from heliovane.session import materialize

# The sentinel is far below any real feature value, so the trees can split off rows with missing values.
_MISSING_SENTINEL = -1e30
_SPLIT_VALUE = "split_value"


class BoostedTrees(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted ensemble that reads ``features`` and adds ``prediction``, or class ``probability`` for a classifier."""

    forest = Param(
        Params._dummy(),
        "forest",
        "The 'trees', their bins' 'edges', and whether they 'classify'.",
    )

    @classmethod
    def of(
        cls, trees: Sequence[tree_passes.Tree], edges: list[list[float]], classify: bool
    ) -> BoostedTrees:
        """Create a pipeline stage from fitted trees, stored as plain lists so they can be serialized to JSON."""
        tree_dicts = [
            {
                "splits": [split.tolist() for split in t["splits"]],
                "values": t["values"].tolist(),
            }
            for t in trees
        ]
        return cls()._set(
            forest={"trees": tree_dicts, "edges": edges, "classify": classify}
        )

    @property
    def trees(self) -> list[tree_passes.Tree]:
        """The trees in training order."""
        return self.getOrDefault(self.forest)["trees"]

    def _transform(self, df: DataFrame) -> DataFrame:
        forest = self.getOrDefault(self.forest)
        margin = tree_passes.margin(F.col("features"), forest["edges"], forest["trees"])
        if not forest["classify"]:
            return df.withColumn("prediction", margin)
        probability = (1 + F.tanh(margin)) / 2
        return df.withColumn(
            "probability", array_to_vector(F.array(1 - probability, probability))
        )


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters.

    Early stopping selects the tree count. The last ``check_share`` of each province's rows is held out for validation,
    and boosting continues until the validation loss increases, up to ``max_trees``. One noisy subsample could stop it
    prematurely, so the ``patience`` trees after the first are always evaluated, and the search range doubles as long as
    the last tree is the best. If this extended search changes the count, or ``refit`` is set, the model is refitted on
    all rows.
    """

    max_trees: int
    max_depth: int
    learning_rate: float
    row_share: float
    feature_share: float
    min_leaf_rows: int
    classify: bool = False
    patience: int = 20
    check_share: float = 0.2
    refit: bool = False
    seed: int = 42

    def check(self) -> None:
        """Raise ``ValueError`` if the settings are invalid."""
        rates = (self.learning_rate, self.row_share, self.feature_share)
        if (
            self.max_depth < 0
            or min(self.max_trees, self.min_leaf_rows) < 1
            or not all(0 < x <= 1 for x in rates)
        ):
            raise ValueError(f"No trees can be grown with {self}.")

    def boost(self, blocks: RDD, edges: np.ndarray, n_held_out: int) -> Transformer:
        """Fit boosted trees on binned samples, of which ``n_held_out`` are marked for validation."""
        history, best_count, early_stop_count = [], self.max_trees, 0
        if n_held_out:
            with closing(
                tree_passes.boost(blocks, len(edges), self, hold_out=True)
            ) as rounds:

                def get_losses(n_trees: int) -> list[float]:
                    history.extend(islice(rounds, max(n_trees - len(history), 0)))
                    return [loss for _, loss in history[:n_trees]]

                best_count, early_stop_count = self._choose_count(get_losses)
        if self.refit or best_count != early_stop_count:
            history = list(
                tree_passes.boost(
                    blocks,
                    len(edges),
                    replace(self, max_trees=best_count),
                    hold_out=False,
                )
            )
        return BoostedTrees.of(
            [tree for tree, _ in history[:best_count]], edges.tolist(), self.classify
        )

    def _choose_count(
        self, get_losses: Callable[[int], list[float]]
    ) -> tuple[int, int]:
        """Return the selected tree count and the best count before the validation loss first increases."""

        def find_best_count(n_trees: int) -> int:
            losses = get_losses(n_trees)
            return 1 + losses.index(min(losses))

        worsening_rounds = (
            n
            for n in range(2, self.max_trees + 1)
            if get_losses(n)[-1] > get_losses(n)[-2]
        )
        best_count = early_stop_count = find_best_count(
            next(worsening_rounds, self.max_trees)
        )
        search_limit = min(1 + self.patience, self.max_trees)
        while best_count < search_limit:
            best_count = find_best_count(search_limit)
            search_limit = (
                min(2 * best_count, self.max_trees)
                if best_count == search_limit
                else best_count
            )
        return best_count, early_stop_count


REGRESSION_DEFAULTS = TreeSettings(
    500, 10, learning_rate=0.02, row_share=0.6, feature_share=0.6, min_leaf_rows=20
)
CLASSIFICATION_DEFAULTS = TreeSettings(
    200,
    4,
    learning_rate=0.3,
    row_share=0.9,
    feature_share=0.9,
    min_leaf_rows=1,
    classify=True,
)


@contextmanager
def _bin_samples(
    samples: DataFrame, check_share: float
) -> Iterator[tuple[RDD, np.ndarray, int]]:
    """Yield the binned blocks, bin edges and validation row count for samples numbered in time order.

    The subsampling key is a hash of province and time, so row sampling is deterministic.
    """
    held_out = F.expr(f"position >= length - floor(length * {check_share})")
    flagged = samples.withColumns(
        {"held_out": held_out, "key": F.xxhash64(*PROVINCE_TIME_KEY)}
    )
    n_rows, n_held_out = flagged.agg(F.count("*"), F.count_if("held_out")).first()
    with tree_passes.binned(flagged, n_rows) as (blocks, edges):
        yield blocks, edges, n_held_out


@contextmanager
def tree_trainer(
    samples: DataFrame,
    features: Sequence[str],
    label: str = RELATIVE_POWER,
    *,
    prepared: bool = False,
) -> Iterator[Callable[[TreeSettings], Model]]:
    """Yield a thread-safe version of :func:`train_boosted_trees` that takes only the settings.

    The samples are numbered, shuffled, binned and cached once, then reused across settings. With ``prepared``, they are
    used as is: they must already be materialized, have their features cast by :func:`cast_features_to_float`, and
    include their ``position`` in time order and their province's ``length``.
    """
    if not prepared:
        samples = materialize(
            with_position(cast_features_to_float(samples, features), PROVINCE_SERIES)
        )
    global_trainer = prepare_global_trainer(samples, [*features, SCALE_COLUMN], label)
    binned_by_share = {}
    lock = Lock()

    def train(settings: TreeSettings) -> Model:
        def fit(assembled: DataFrame) -> Transformer:
            settings.check()
            with lock:
                if settings.check_share not in binned_by_share:
                    binned_by_share[settings.check_share] = stack.enter_context(
                        _bin_samples(assembled, settings.check_share)
                    )
            return settings.boost(*binned_by_share[settings.check_share])

        return global_trainer(fit)

    with ExitStack() as stack:
        yield train


def train_boosted_trees(
    samples: DataFrame,
    features: Sequence[str],
    settings: TreeSettings,
    label: str = RELATIVE_POWER,
    *,
    prepared: bool = False,
) -> Model:
    """Train one model for all provinces on ``power`` or the SQL expression ``label``. The input is read twice."""
    with tree_trainer(samples, features, label, prepared=prepared) as train:
        return train(settings)


def score_trees(df: DataFrame, model: Model, features: Sequence[str]) -> DataFrame:
    """Add a regressor's unclipped ``predicted`` power for provinces seen in training."""
    return predict_global_model(model, cast_features_to_float(df, features))


def classify(df: DataFrame, model: Model, features: Sequence[str]) -> DataFrame:
    """Add a classifier's positive-class ``probability`` for provinces seen in training."""
    if (
        scored := apply_global_pipeline(model, cast_features_to_float(df, features))
    ) is None:
        return df.limit(0).withColumn("probability", F.lit(0.0))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def tree_count(model: Model) -> int:
    """Return the number of trees in a model."""
    return len(model["pipeline"].stages[-1].trees) if "pipeline" in model else 0


def cast_features_to_float(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Round features and cast them to single precision, replacing nulls with a sentinel.

    This also removes floating-point noise caused by Spark's summation order. Converted columns are marked in the schema
    metadata and skipped on later calls.
    """
    already_cast = {field.name for field in df.schema if _SPLIT_VALUE in field.metadata}
    cast_template = f"float(ifnull(rint(`{{}}` * 1e9) / 1e9, {_MISSING_SENTINEL}D))"
    cast_columns = {
        x: F.expr(cast_template.format(x)).alias(x, metadata={_SPLIT_VALUE: True})
        for x in {*features} - already_cast
    }
    return df.select(
        *(cast_columns.get(name, F.col(quoted(name))) for name in df.columns)
    )
