"""Versioned model store: numbered JSON versions, each holding a complete set of models. Nothing is pickled."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillwright.errors import MissingModelError
from tillwright.models.fraud import FraudModel
from tillwright.models.revenue import RevenueModel, StoredForest, build_revenue_model
from tillwright.models.segments import SegmentModel
from tillwright.sources import files
from tillwright.sources.journal import VersionLog
from tillwright.sources.snapshots import Snapshot

MODEL_TYPES = {
    "sales_model": build_revenue_model,
    "kmeans_model": SegmentModel,
    "fraud_model": FraudModel,
}


@dataclass(frozen=True)
class Models:
    """Any subset of the three models. ``version`` is set once they are stored."""

    sales_model: RevenueModel | None = None
    kmeans_model: SegmentModel | None = None
    fraud_model: FraudModel | None = None
    version: int | None = None


def save_models(spark: SparkSession, folder: str, models: Models) -> int:
    """Atomically replace the given models, keep any other stored models, and return the new version."""
    return _write_version(VersionLog(spark, folder), models, awaits=None)


def publish_with_models(results: Snapshot, folder: str, models: Models) -> Snapshot:
    """Atomically publish a draft results snapshot and the models that produced it.

    The models are written first, but stay pending until published results reference them in the ``model_version`` mark.
    A marker file in the model folder then confirms them, so that serving does not depend on the results' location.
    """
    version_log = VersionLog(results.spark, folder)
    version = _write_version(
        version_log, models, awaits=[results.location, results.version + 1]
    )
    published = results.mark(model_version=version).publish()
    files.write_text_if_absent(
        results.spark, _confirmation_path(version_log, version), ""
    )
    return published


def load_models(
    spark: SparkSession, folder: str, *names: str, version: int | None = None
) -> Models:
    """Load the named models, or all three, from the current or a given version. Raise if any is missing."""
    version_log = VersionLog(spark, folder)
    version = _get_current_version(version_log) if version is None else version
    stored = version_log.read(version)
    names = names or tuple(MODEL_TYPES)
    if missing := [name for name in names if name not in stored]:
        raise MissingModelError(f"no {' and no '.join(missing)} in {folder}")
    return Models(
        **{name: MODEL_TYPES[name](**stored[name]) for name in names}, version=version
    )


def _write_version(version_log: VersionLog, models: Models, awaits: list | None) -> int:
    if isinstance(forest := models.sales_model, StoredForest):
        models = dataclasses.replace(
            models,
            sales_model=forest.copied_to(
                version_log.spark, f"{version_log.folder}/forests"
            ),
        )
    version = version_log.latest_version() + 1
    updates = {
        name: dataclasses.asdict(model)
        for name in MODEL_TYPES
        if (model := getattr(models, name))
    }
    version_log.write(
        version,
        version_log.read(_get_current_version(version_log))
        | updates
        | {"awaits": awaits},
    )
    return version


def _get_current_version(version_log: VersionLog) -> int:
    """Return the latest version that is not pending publication of its results."""
    version = version_log.latest_version()
    while not files.exists(
        version_log.spark, _confirmation_path(version_log, version)
    ) and _is_pending(version_log, version):
        version -= 1
    return version


def _is_pending(version_log: VersionLog, version: int) -> bool:
    if not (awaits := version_log.read(version).get("awaits")):
        return False
    location, results_version = awaits
    if Snapshot.open(version_log.spark, location).version < results_version:
        return True
    return (
        Snapshot.open(version_log.spark, location, results_version).marks.get(
            "model_version"
        )
        != version
    )


def _confirmation_path(version_log: VersionLog, version: int) -> str:
    return f"{version_log.folder}/confirmed/{version}"
