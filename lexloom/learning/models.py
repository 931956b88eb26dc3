"""Versioned storage for trained models."""

import json
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from lexloom.sources import files
from lexloom.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)


class ModelStore(VersionedFolder):
    """Stores the versions of one model. Predictions use the latest complete version."""

    def save(self, model: PipelineModel) -> None:
        with self.new_version() as folder:
            model.write().session(self.spark).save(f"{folder}/model")

    def load(self) -> PipelineModel:
        return PipelineModel.read().session(self.spark).load(f"{self._current()}/model")

    def save_table(self, weights: DataFrame) -> None:
        """Save a model represented as a DataFrame, which can be arbitrarily large."""
        with self.new_version() as folder:
            weights.write.parquet(f"{folder}/model")

    def load_table(self) -> DataFrame:
        return self.spark.read.parquet(f"{self._current()}/model")

    def record_scores(self, scores: dict[str, float | None]) -> None:
        """Log the current model's held-out metrics and save them alongside the model."""
        files.write_text(
            self.spark, f"{self._current()}/scores.json", json.dumps(scores)
        )
        log.info("Held-out scores of the model in %s: %s", self.path, scores)

    def scores(self) -> dict[str, float | None]:
        return json.loads(files.read_text(self.spark, f"{self._current()}/scores.json"))

    def _current(self) -> str:
        if (location := self.location()) is None:
            raise FileNotFoundError(f"No model has been saved in {self.path}")
        return location
