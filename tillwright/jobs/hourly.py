"""Hourly scheduled job: bootstrap the warehouse, append new checkouts, then run the model trials on the exports."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.csv_fields import Dialect
from tillwright.jobs import trials
from tillwright.jobs.bootstrap import SEED_KEYS, bootstrap_warehouse
from tillwright.jobs.checkouts import append_checkouts, read_feed
from tillwright.session import run_concurrently
from tillwright.sources.csv_exports import has_export
from tillwright.sources.snapshots import Snapshot

log = logging.getLogger(__name__)

Result = TypeVar("Result")

TASKS = ("bootstrap", "append", "revenue", "fraud", "segments", "similar")
FACTS = ("fact_sales", "fact_transactions")
MAX_ATTEMPTS = 2


class TaskReport(NamedTuple):
    """Result of one task. ``status`` is 'done', 'failed', 'skipped' (missing export) or 'blocked' (upstream failure)."""

    task: str
    status: str
    row_count: int | None = None
    outcome: float | None = None
    refused: int | None = None


def run_hourly_tasks(
    spark: SparkSession,
    warehouse: str,
    feed: str,
    sales_export: str,
    payments_export: str,
    seed: int = 42,
    dialect: Dialect = Dialect(),
) -> list[TaskReport]:
    """Run the six tasks, retrying each at most once, and return a report per task. Both write tasks are idempotent."""
    write_tasks = {
        "bootstrap": lambda: _row_count(
            bootstrap_warehouse(spark, warehouse), *SEED_KEYS
        ),
        "append": lambda: _row_count(
            append_checkouts(read_feed(spark, feed), warehouse), *FACTS
        ),
    }
    reports = {task: TaskReport(task, "blocked") for task in TASKS}
    for task, action in write_tasks.items():
        row_count = _run_with_retries(task, action)
        reports[task] = TaskReport(
            task, "failed" if row_count is None else "done", row_count
        )
        if row_count is None:
            return list(reports.values())

    sales_trials = {
        "revenue": partial(trials.revenue_trial, seed=seed),
        "segments": partial(trials.run_price_segments_trial, seed=seed),
        "similar": trials.run_similar_products_trial,
    }
    payment_trials = {"fraud": partial(trials.run_fraud_trial, seed=seed)}
    trial_reports = run_concurrently(
        spark,
        {
            "sales": lambda: _run_trials(
                spark, sales_export, dialect, trials.read_trial_sales, sales_trials
            ),
            "payments": lambda: _run_trials(
                spark,
                payments_export,
                dialect,
                trials.read_trial_payments,
                payment_trials,
            ),
        },
    )
    return list((reports | trial_reports["sales"] | trial_reports["payments"]).values())


def _run_trials(
    spark: SparkSession,
    export: str,
    dialect: Dialect,
    read: Callable[[SparkSession, str, Dialect], DataFrame],
    tasks: dict[str, Callable[[DataFrame], trials.TrialResult]],
) -> dict[str, TaskReport]:
    """Parse an export once and run its trials concurrently. A failed trial does not affect the others."""
    if not has_export(spark, export):
        log.warning("no export at %s; skipping %s", export, ", ".join(tasks))
        return {task: TaskReport(task, "skipped") for task in tasks}
    export_df = _run_with_retries(
        f"reading {export}", lambda: read(spark, export, dialect)
    )

    def run_trial(task: str) -> TaskReport:
        result = (
            None
            if export_df is None
            else _run_with_retries(task, lambda: tasks[task](export_df))
        )
        if result is None:
            return TaskReport(task, "failed")
        return TaskReport(
            task, "done", result.row_count, result.outcome, result.refused
        )

    return run_concurrently(spark, {task: partial(run_trial, task) for task in tasks})


def _run_with_retries(task: str, action: Callable[[], Result]) -> Result | None:
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            return action()
        except Exception:
            log.exception("%s failed on attempt %d of %d", task, attempt, MAX_ATTEMPTS)
    return None


def _row_count(warehouse: Snapshot, *tables: str) -> int:
    return sum(warehouse.row_counts(tables).values())
