"""Model registry with numbered versions and a run log. The latest version is the one served."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from leadsmith.models.lead_model import LeadModel
from leadsmith.runtime import create_small_dataframe
from leadsmith.schema import to_ddl
from leadsmith.sources.folders import VersionedFolder, read_json, write_json
from leadsmith.sources.stores import AppendOnlyTable

_RUN_COLUMN_TYPES = {
    "run_id": "string",
    "job": "string",
    "finished_at": "timestamp",
    "model_version": "int",
    "model_location": "string",
    "settings": "map<string,string>",
    "metrics": "map<string,double>",
}


class ModelRegistry:
    """A directory containing ``models/version=<n>`` and a ``runs`` table. Versions are visible only once fully written."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.models = VersionedFolder(spark, f"{location}/models")
        self.log = AppendOnlyTable(spark, f"{location}/runs", _RUN_COLUMN_TYPES)

    def register(
        self,
        model: LeadModel,
        job: str,
        metrics: Mapping[str, float | None],
        run_id: str | None = None,
    ) -> dict:
        """Save the model as the next version, log the run, and return the run record."""
        run = {
            "run_id": run_id or uuid.uuid4().hex,
            "job": job,
            "settings": asdict(model.trees.settings),
            "metrics": dict(metrics),
        }

        def write_artifacts(path: str) -> None:
            model.write_to(self.spark, path)
            write_json(self.spark, f"{path}/run.json", run)

        self.models.commit(write_artifacts, run["run_id"])
        return self.resume(run["run_id"])

    def resume(self, run_id: str | None) -> dict | None:
        """Return the run record, or None if the run has no registered model. Backfill its log entry if missing."""
        version = self.models.version_of(run_id)
        if version is None:
            return None
        location = self.models.path(version)
        run = read_json(self.spark, f"{location}/run.json")
        settings = {name: str(value) for name, value in run["settings"].items()}
        log_entry = (
            run_id,
            run["job"],
            datetime.now(timezone.utc),
            version,
            location,
            settings,
            run["metrics"],
        )
        self.log.append(
            create_small_dataframe(self.spark, [log_entry], to_ddl(_RUN_COLUMN_TYPES)),
            run_id,
        )
        return run | {"model_version": version, "model_location": location}

    def load(self, version: int | None = None) -> LeadModel:
        """Load the given model version, defaulting to the latest."""
        location = (
            self.models.latest("saved model")
            if version is None
            else self.models.path(version)
        )
        return LeadModel.read_from(self.spark, location)

    def runs(self) -> DataFrame:
        return self.log.read()
