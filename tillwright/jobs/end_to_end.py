"""End-to-end pipeline: load raw exports into the warehouse, train models, publish results and refresh the dashboard."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.csv_fields import Dialect
from tillwright.jobs.dashboard import refresh_dashboard
from tillwright.jobs.load import stage_star_schema
from tillwright.jobs.training import train_and_score
from tillwright.sources.csv_exports import compute_export_fingerprint, require_exports
from tillwright.sources.snapshots import Snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The published dashboard panels and the steps that ran (any of 'load', 'train' and 'dashboard')."""

    panels: DataFrame
    steps_run: list[str]


def run_end_to_end(
    spark: SparkSession,
    sales_export: str,
    payments_export: str,
    root: str,
    seed: int = 42,
    dialect: Dialect = Dialect(),
) -> RefreshResult:
    """Refresh the ``warehouse``, ``models``, ``results`` and ``dashboard`` directories under ``root``.

    Each step publishes the fingerprint or version of its inputs with its output, and is skipped if they are unchanged.
    An interrupted run therefore resumes at the first incomplete step, and a change to the exports reruns every step.
    """
    warehouse = Snapshot.open(spark, f"{root}/warehouse")
    results = Snapshot.open(spark, f"{root}/results")
    dashboard = Snapshot.open(spark, f"{root}/dashboard")
    models_path = f"{root}/models"
    steps_run = []

    require_exports(spark, sales_export, payments_export)
    input_fingerprint = [
        compute_export_fingerprint(spark, sales_export, payments_export),
        json.dumps(asdict(dialect)),
    ]
    if warehouse.marks.get("loaded_from") != input_fingerprint:
        draft = stage_star_schema(warehouse, sales_export, payments_export, dialect)
        warehouse = draft.mark(loaded_from=input_fingerprint).publish()
        steps_run.append("load")

    if results.marks.get("trained_on") != [warehouse.version, seed]:
        results = train_and_score(
            spark, warehouse.location, models_path, results.location, seed
        )
        steps_run.append("train")

    input_versions = [warehouse.version, results.marks["model_version"]]
    if dashboard.marks.get("drawn_from") != input_versions:
        panels_df = refresh_dashboard(spark, warehouse.location, models_path)
        dashboard = (
            dashboard.stage(replace={"panels": panels_df})
            .mark(drawn_from=input_versions)
            .publish()
        )
        steps_run.append("dashboard")

    log.info("steps run: %s", ", ".join(steps_run) or "none")
    return RefreshResult(dashboard.read("panels"), steps_run)
