"""Detector storage: a single model folder, or a versioned registry that deploys the latest one."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from flowguard.models.base import ModelError, ModelTooLarge
from flowguard.models.detectors import Detector, LinearDetector, NetworkDetector
from flowguard.models.wide import WideLinearDetector
from flowguard.sources.storage import (
    commit_folder,
    exists,
    partition_values,
    read_json,
    write_json,
)

log = logging.getLogger(__name__)

DETECTOR_KINDS = {kind.name: kind for kind in (NetworkDetector, LinearDetector)}


def load_detector(
    spark: SparkSession, folder: str, kind: str | None = None
) -> Detector:
    """Load the detector in `folder`, defaulting to the network if both kinds are present."""
    stored_kinds = (
        k for k in DETECTOR_KINDS.values() if exists(spark, f"{folder}/{k.table}")
    )
    detector_cls = DETECTOR_KINDS[kind] if kind else next(stored_kinds, None)
    if detector_cls is None:
        raise ModelError(f"{folder} holds no detector")
    try:
        return detector_cls.load(spark, folder)
    except ModelTooLarge:
        if detector_cls is not LinearDetector:
            raise
        return WideLinearDetector.load(spark, folder)


def resolve_model_folder(spark: SparkSession, path: str) -> str:
    """Return the deployed version's folder if `path` has versions, otherwise `path` itself."""
    registry = ModelRegistry(spark, path)
    versions = registry.versions()
    return registry.folder(versions[-1]) if versions else path


class ModelRegistry:
    """Stores immutable, atomically committed versions, so a running job can safely load them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._loaded: dict[int, Detector] = {}

    def versions(self) -> list[int]:
        return sorted(map(int, partition_values(self.spark, self.path, "version")))

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def deploy(self, detector: Detector, version: int | None = None, **metadata) -> int:
        """Save a detector with its provenance metadata, by default as the next version."""

        def write_version(staging_folder: str) -> bool:
            detector.save(self.spark, staging_folder)
            write_json(self.spark, f"{staging_folder}/notes.json", metadata)
            return True

        if version is None:
            version = max(self.versions(), default=-1) + 1
        commit_folder(self.spark, self.folder(version), write_version)
        return version

    def restore(self, version: int) -> int:
        """Roll back to an earlier version by redeploying it as the next version."""
        return self.deploy(self.load(version), restored_from=version)

    def load(self, version: int) -> Detector:
        if version not in self._loaded:
            self._loaded = {version: load_detector(self.spark, self.folder(version))}
        return self._loaded[version]

    def notes(self, version: int) -> dict:
        return read_json(self.spark, f"{self.folder(version)}/notes.json")

    def deployed(self) -> Detector:
        versions = self.versions()
        if not versions:
            raise ModelError(f"no detector is deployed in {self.path}")
        return self.load(versions[-1])


@dataclass(frozen=True)
class FitResult:
    """A fitted detector with its optimiser's iteration count and final objective value."""

    detector: Detector
    iterations: int
    objective: float

    def deploy(self, registry: ModelRegistry, **metadata) -> int:
        version = registry.deploy(
            self.detector,
            iterations=self.iterations,
            objective=self.objective,
            **metadata,
        )
        log.info(
            "deployed version %d (%s): objective %.6f after %d iterations",
            version,
            self.detector.name,
            self.objective,
            self.iterations,
        )
        return version
