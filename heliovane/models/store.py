"""Versioned model storage. A model is a set of artifacts that are committed atomically."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from enum import StrEnum
from functools import partial
from typing import Any, NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from heliovane.session import run_concurrently, get_shared_dir
from heliovane.sources.folders import RecordFolder, record_name
from heliovane.sources.inputs import Inputs

Model = Mapping[str, DataFrame | PipelineModel]


class FitResult(NamedTuple):
    """A fitted model's artifacts by name, and its training rows with the unclipped in-sample ``predicted`` power."""

    model: Model
    in_sample: DataFrame


class Mode(StrEnum):
    """The run mode of a forecasting job."""

    TRAIN = "train"
    """Fit and save a model, and return its predictions for the training period."""
    PREDICT = "predict"
    """Forecast with the saved model, which is trained first only if there is none."""
    REFRESH = "refresh"
    """Fit and save a model, then forecast with it."""


class FeatureMismatchError(ValueError):
    """Raised when the supplied features do not match those the model was trained on."""


def check_features(expected: Sequence[str], actual: Sequence[str]) -> None:
    """Raise unless both lists contain the same features in the same order."""
    if list(expected) != list(actual):
        raise FeatureMismatchError(
            f"The model was trained on {list(expected)}, but is given {list(actual)}."
        )


@dataclass(frozen=True)
class SavedModel:
    """One saved version of a model."""

    spark: SparkSession
    path: str
    version: int
    features: Sequence[str]
    schemas: Mapping[str, str]
    details: Mapping[str, Any]
    pipelines: Sequence[str] = ()

    def tables(self) -> dict[str, DataFrame]:
        """Load the table artifacts, keyed by name."""
        return {
            name: self.spark.read.schema(ddl).parquet(f"{self.path}/{name}")
            for name, ddl in self.schemas.items()
        }

    def parts(self) -> Model:
        """Load all artifacts (tables and fitted MLlib pipelines), keyed by name."""
        return self.tables() | {
            name: PipelineModel.load(f"{self.path}/{name}") for name in self.pipelines
        }


def check_cutoff(model: SavedModel, cutoff: date | None) -> None:
    """Guard against data leakage: raise if the model may have been trained on labels dated after ``cutoff``."""
    trained_until = model.details["trained_until"]
    if cutoff and (trained_until is None or date.fromisoformat(trained_until) > cutoff):
        raise ValueError(
            f"The model at {model.path} was trained until {trained_until}, past this run's {cutoff}."
        )


class ModelStore:
    """Stores versioned models by name under a root folder.

    Each save writes its artifacts to a new subfolder before committing the version record that points to them, so
    an interrupted run leaves the previous version current and never exposes a partially written model.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def at(
        cls, model_dir: str | None, inputs: Inputs, tables: Sequence[str]
    ) -> ModelStore:
        """Open the store at ``model_dir``, defaulting to a shared folder keyed by the input tables' fingerprint."""
        return cls(
            inputs.spark,
            model_dir
            or f"{get_shared_dir(inputs.spark)}/models/{inputs.fingerprint(*tables)}",
        )

    def _versions(self, name: str) -> RecordFolder:
        return RecordFolder(self.spark, f"{self.root}/{name}/_versions")

    def exists(self, name: str) -> bool:
        """Return whether a model with this name has been saved."""
        return self._versions(name).numbered_record() is not None

    def save(
        self, name: str, features: Sequence[str], artifacts: Model, **details: Any
    ) -> None:
        """Save tables and fitted pipelines as a new version, with the feature order and ``details`` as metadata."""
        folder = f"{name}/{uuid.uuid4().hex}"
        schemas = {
            key: table.schema.toDDL()
            for key, table in artifacts.items()
            if isinstance(table, DataFrame)
        }
        writers = {
            key: value.write.parquet if key in schemas else value.save
            for key, value in artifacts.items()
        }
        run_concurrently(
            self.spark,
            *(
                partial(write, f"{self.root}/{folder}/{key}")
                for key, write in writers.items()
            ),
        )
        record = {
            "folder": folder,
            "features": list(features),
            "schemas": schemas,
            "details": details,
        }
        record["pipelines"] = [key for key in artifacts if key not in schemas]
        versions = self._versions(name)
        # Optimistic concurrency: if another run commits this version number first, retry with the next one.
        while True:
            version = (versions.numbered_record() or {}).get("version", 0) + 1
            with suppress(FileExistsError):
                return versions.add_record(
                    record_name(version), {**record, "version": version}
                )

    def load(
        self, name: str, features: Sequence[str], version: int | None = None
    ) -> SavedModel:
        """Load the given model version, or the latest by default. Its training features must match ``features``."""
        record = self._versions(name).numbered_record(version)
        if record is None:
            raise FileNotFoundError(
                f"No {f'version {version} of ' if version else ''}model {name} is in {self.root}."
            )
        check_features(record["features"], features)
        return SavedModel(self.spark, f"{self.root}/{record.pop('folder')}", **record)
