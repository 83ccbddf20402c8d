"""Versioned model registry with training run metadata and mutable aliases."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tillhouse.storage.files import Journal, escape_glob_path
from tillhouse.storage.lakehouse import Lakehouse


class ModelStore:
    """Versioned storage for one model. A version is committed by its metadata record, written after the artifact."""

    def __init__(self, lake: Lakehouse, name: str, first_version: int = 1):
        self._spark = lake.spark
        self._files = lake.files
        self._root = f"{lake.root}/models/{name}"
        self._records = f"{self._root}/versions"
        self._first_version = first_version

    def versions(self) -> list[int]:
        """Return all version numbers in ascending order."""
        return sorted(
            int(name.removesuffix(".json"))
            for name in self._files.paths(self._records, "[0-9]*.json")
        )

    def save(self, model: PipelineModel, run_metadata: Mapping[str, Any]) -> int:
        """Save a model and its training run metadata as the next version, and return the version number."""
        artifact = f"artifacts/{uuid4().hex}"
        model.write().session(self._spark).save(f"{self._root}/{artifact}")
        version = max(self.versions(), default=self._first_version - 1) + 1
        self._files.write_record(
            f"{self._records}/{version}.json",
            {**run_metadata, "versao": version, "artifact": artifact},
        )
        return version

    def record(self, version: int) -> dict[str, Any]:
        """Return the parameters, features and metrics saved with a version."""
        return self._files.read_record(f"{self._records}/{version}.json")

    def records(self, schema: str) -> DataFrame:
        """Read the metadata records with the given schema, one row per version."""
        self._files.make_folder(self._records)
        return self._spark.read.schema(schema).json(escape_glob_path(self._records))

    def load(self, version: int) -> PipelineModel:
        return (
            PipelineModel.read()
            .session(self._spark)
            .load(f"{self._root}/{self.record(version)['artifact']}")
        )

    def resolve(self, alias: str) -> int | None:
        """Return the version an alias points to, or None if the alias is not set."""
        entry = self._alias(alias).latest()
        return entry["versao"] if entry else None

    def point(self, alias: str, version: int) -> None:
        """Set an alias to an existing version, to promote or roll back a model."""
        if version not in self.versions():
            raise LookupError(f"{self._root} has no version {version}")
        if self.resolve(alias) != version:
            self._alias(alias).append({"versao": version})

    def _alias(self, alias: str) -> Journal:
        return Journal(self._files, f"{self._root}/aliases/{alias}")
