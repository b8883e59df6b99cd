"""NumPy inference for a sequence model on one block of one province. Subclass :class:`Scorer` for a custom model."""

from __future__ import annotations

from typing import Any

import numpy as np

from heliovane.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A row of the saved models table, as nested dicts and lists.
Model = dict[str, Any]


class Scorer:
    """Base class for scoring windows of standardised inputs. Subclasses only need to implement :meth:`predict`.

    The other methods take ``z``, an array of shape (time, feature), and return a result for each full sliding window.
    """

    def predict(self, model: Model, windows: np.ndarray) -> np.ndarray:
        """Return standardised predictions for ``windows`` of shape (window, step, feature), oldest step first."""
        raise NotImplementedError

    def score(self, model: Model, z: np.ndarray, steps: int) -> np.ndarray:
        """Return the standardised prediction for each sliding window of ``z``."""
        return self.predict(model, _sliding_windows(z, steps))

    def score_substituted(
        self, model: Model, z: np.ndarray, substitute: np.ndarray, steps: int
    ) -> np.ndarray:
        """Return predictions of shape (window, feature), replacing one feature at a time from ``substitute``."""
        indices = np.arange(z.shape[1])
        return np.column_stack(
            [
                self.score(model, np.where(indices == i, substitute, z), steps)
                for i in indices
            ]
        )

    def step_effects(self, model: Model, z: np.ndarray, steps: int) -> np.ndarray:
        """Return the drop in the prediction when all inputs at one lag are set to 0, with shape (window, lag)."""
        windows = _sliding_windows(z, steps)
        lags = np.arange(steps)[::-1, None]
        ablated_scores = [
            self.predict(model, np.where(lags == lag, 0.0, windows))
            for lag in range(steps)
        ]
        return self.predict(model, windows)[:, None] - np.column_stack(ablated_scores)


class LinearScorer(Scorer):
    """Scores a linear model with one weight per feature and lag. Convolves each feature to avoid copying windows."""

    def predict(self, model: Model, windows: np.ndarray) -> np.ndarray:
        return np.einsum("wlf,fl->w", windows[:, ::-1], _weights(model))

    def score(self, model: Model, z: np.ndarray, steps: int) -> np.ndarray:
        return _parts(model, z).sum(axis=1)

    def score_substituted(
        self, model: Model, z: np.ndarray, substitute: np.ndarray, steps: int
    ) -> np.ndarray:
        return self.score(model, z, steps)[:, None] + _parts(model, substitute - z)

    def step_effects(self, model: Model, z: np.ndarray, steps: int) -> np.ndarray:
        lag_contributions = z @ _weights(model)
        return _sliding_windows(lag_contributions, steps)[:, ::-1].diagonal(
            axis1=1, axis2=2
        )


def _sliding_windows(z: np.ndarray, steps: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(z, steps, axis=0).transpose(0, 2, 1)


def _weights(model: Model) -> np.ndarray:
    return np.array([feature["weights"] for feature in model["features"]])


def _parts(model: Model, z: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.convolve(column, weights, "valid")
            for column, weights in zip(z.T, _weights(model))
        ]
    )
