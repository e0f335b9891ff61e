"""Command-line interface. Each subcommand runs one job and takes the job's input and output paths as options."""

import argparse
import importlib
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwright.errors import (
    ConcurrentWriteError,
    ConstraintError,
    MissingInputError,
    MissingModelError,
)
from tillwright.functions.csv_fields import Dialect
from tillwright.jobs import (
    bootstrap,
    checkouts,
    dashboard,
    drift,
    end_to_end,
    exchange,
    hourly,
    load,
    merge,
    migration,
    serving,
    sql,
    training,
)
from tillwright.operators.csv_lines import audit_files
from tillwright.schemas import SCORE_REQUESTS_SCHEMA
from tillwright.session import build_session
from tillwright.sources import csv_exports, database
from tillwright.sources.snapshots import Snapshot
from tillwright.sources.tables import read_parquet
from tillwright.streaming import ingest, live_reports, scoring
from tillwright.streaming.sinks import DEFAULT_TRIGGER_INTERVAL
from tillwright.streaming.sources import (
    read_checkout_stream,
    read_request_stream,
    read_sales_export_stream,
)

log = logging.getLogger(__name__)

Options = argparse.Namespace

# A command returns an exit code, a DataFrame to write or show, or the snapshot it published.
CommandResult = int | DataFrame | Snapshot


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"tillwright.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"tillwright.plans has no query {name}"
        ) from None


OPTIONS = {
    "sales": {"help": "CSV file or folder of the sales export"},
    "payments": {"help": "CSV file or folder of the payment export"},
    "exports": {"help": "folder of sales_*.csv and transactions_*.csv files"},
    "data-dir": {"help": "folder of Parquet tables named wh_sales.parquet and so on"},
    "feed": {"help": "Parquet file or folder of checkouts"},
    "requests": {"help": "Parquet file or folder of scoring requests"},
    "inbox": {"help": "folder in which the stream's files land"},
    "warehouse": {"help": "location of the warehouse"},
    "source": {"help": "location of a warehouse with integer keys"},
    "report": {"help": "location of the drift log"},
    "models": {"help": "location of the model store"},
    "results": {"help": "location of the published results"},
    "root": {
        "help": "location under which warehouse, models, results and dashboard are kept"
    },
    "output": {"help": "location to write to; without it, the first rows are shown"},
    "seed": {"help": "seed of the models' random choices", "type": int, "default": 42},
    "null-token": {
        "help": "text that stands for null; may be repeated",
        "action": "append",
        "default": [],
    },
    "date-format": {
        "help": "pattern of the days, as dd/MM/yyyy; may be repeated",
        "action": "append",
        "default": [],
    },
    "time-format": {
        "help": "pattern of the payment times; may be repeated",
        "action": "append",
        "default": [],
    },
    "whole-decimals": {"help": "read 30.0 as the integer 30", "action": "store_true"},
    "strict": {
        "help": "refuse the whole load over a single violation",
        "action": "store_true",
    },
    "name": {
        "help": "a query in tillwright.plans, such as reports.top_products",
        "type": _resolve_query,
    },
    "statement": {"help": "SQL text with :name markers"},
    "parameters": {"help": "the markers' values, as a JSON object", "type": json.loads},
    "table": {
        "help": "warehouse or result table",
        "choices": list(exchange.TABLE_KEYS),
    },
    "connection": {
        "help": 'local JSON file: {"url": ..., "properties": {...}}',
        "type": Path,
    },
    "interval": {"help": "time between batches", "default": DEFAULT_TRIGGER_INTERVAL},
    "once": {"help": "process what has arrived, then end", "action": "store_true"},
}

# Options shared by all commands that read CSV exports.
DIALECT_OPTIONS = "null-token date-format time-format whole-decimals"

# Stream name -> (source reader, function that starts the query, path options passed to that function).
STREAMS = {
    "checkouts": (read_checkout_stream, ingest.start_feed_ingest, "warehouse"),
    "scored-checkouts": (
        read_checkout_stream,
        scoring.start_scored_ingest,
        "warehouse models",
    ),
    "exports": (read_sales_export_stream, ingest.start_export_load, "warehouse"),
    "revenue-by-date": (
        read_checkout_stream,
        live_reports.start_revenue_by_date,
        "warehouse output",
    ),
    "fraud-by-date": (
        read_checkout_stream,
        live_reports.start_fraud_by_date,
        "warehouse output",
    ),
    "top-products": (
        read_checkout_stream,
        live_reports.start_top_products,
        "warehouse output",
    ),
    "segments": (
        read_checkout_stream,
        live_reports.start_customer_segments,
        "warehouse models output",
    ),
    "alerts": (read_checkout_stream, scoring.start_payment_alerts, "models output"),
    "requests": (read_request_stream, scoring.start_request_scoring, "models output"),
}


def _build_dialect(given: Options) -> Dialect:
    return Dialect(
        given.null_token, given.date_format, given.time_format, given.whole_decimals
    )


def _load_database_config(given: Options) -> database.Database:
    return database.Database(**json.loads(given.connection.read_text()))


def _load(spark: SparkSession, given: Options) -> CommandResult:
    if not given.strict:
        return load.load_star_schema(
            spark, given.sales, given.payments, given.warehouse, _build_dialect(given)
        )
    sales = csv_exports.read_sales_export(spark, given.sales, _build_dialect(given))
    payments = csv_exports.read_payments_export(
        spark, given.payments, _build_dialect(given)
    )
    return int(
        not load.load_star_schema_strict(sales, payments, given.warehouse).committed
    )


def _load_payments(spark: SparkSession, given: Options) -> CommandResult:
    return load.load_payments(
        spark, given.payments, given.warehouse, _build_dialect(given)
    )


def _merge_sales(spark: SparkSession, given: Options) -> CommandResult:
    sales = csv_exports.read_sales_export(spark, given.sales, _build_dialect(given))
    return merge.merge_sales(sales, given.warehouse)


def _merge_payments(spark: SparkSession, given: Options) -> CommandResult:
    payments = csv_exports.read_payments_export(
        spark, given.payments, _build_dialect(given)
    )
    return merge.merge_payments(payments, given.warehouse)


def _import(spark: SparkSession, given: Options) -> CommandResult:
    return load.import_tables(spark, given.data_dir, given.warehouse)


def _migrate(spark: SparkSession, given: Options) -> CommandResult:
    return migration.migrate_warehouse(spark, given.source, given.warehouse)


def _bootstrap(spark: SparkSession, given: Options) -> CommandResult:
    return bootstrap.bootstrap_warehouse(spark, given.warehouse)


def _append(spark: SparkSession, given: Options) -> CommandResult:
    return checkouts.append_feed_batches(spark, given.feed, given.warehouse)


def _audit(spark: SparkSession, given: Options) -> CommandResult:
    return audit_files(csv_exports.read_lines(spark, given.exports)).orderBy(
        "file_name"
    )


def _check(spark: SparkSession, given: Options) -> CommandResult:
    violations = load.check_warehouse(Snapshot.open(spark, given.warehouse))
    print(json.dumps(violations, indent=2))
    return int(any(violations.values()))


def _train(spark: SparkSession, given: Options) -> CommandResult:
    return training.train_and_score(
        spark, given.warehouse, given.models, given.results, given.seed
    )


def _train_database(spark: SparkSession, given: Options) -> CommandResult:
    return exchange.train_from_database(
        spark, _load_database_config(given), given.models, given.results, given.seed
    )


def _drift(spark: SparkSession, given: Options) -> CommandResult:
    return drift.report_drift(
        spark, given.warehouse, given.feed, given.models, given.report
    )


def _hourly(spark: SparkSession, given: Options) -> CommandResult:
    paths = given.warehouse, given.feed, given.sales, given.payments
    reports = hourly.run_hourly_tasks(spark, *paths, given.seed, _build_dialect(given))
    for report in reports:
        print(json.dumps(report._asdict()))
    return int(any(report.status == "failed" for report in reports))


def _dashboard(spark: SparkSession, given: Options) -> CommandResult:
    return dashboard.refresh_dashboard(spark, given.warehouse, given.models)


def _refresh(spark: SparkSession, given: Options) -> CommandResult:
    paths = given.sales, given.payments, given.root
    return end_to_end.run_end_to_end(
        spark, *paths, given.seed, _build_dialect(given)
    ).panels


def _score(spark: SparkSession, given: Options) -> CommandResult:
    return serving.score_requests(
        read_parquet(spark, given.requests, SCORE_REQUESTS_SCHEMA), given.models
    )


def _sql(spark: SparkSession, given: Options) -> CommandResult:
    return sql.run_sql(spark, given.warehouse, given.statement, given.parameters)


def _query(spark: SparkSession, given: Options) -> CommandResult:
    return given.name(spark, given.data_dir)


def _to_database(spark: SparkSession, given: Options) -> CommandResult:
    snapshot = Snapshot.open(spark, given.warehouse)
    log.info(
        "wrote %d rows",
        exchange.copy_to_database(snapshot, given.table, _load_database_config(given)),
    )
    return 0


def _stream(spark: SparkSession, given: Options) -> CommandResult:
    reader, start, path_options = STREAMS[given.command.removeprefix("stream-")]
    options = {"interval": None if given.once else given.interval}
    if reader is read_sales_export_stream:
        options["dialect"] = _build_dialect(given)
    query = start(
        reader(spark, given.inbox),
        *(getattr(given, name) for name in path_options.split()),
        **options,
    )
    query.awaitTermination()
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillwright", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        name: str, handler: Callable, summary: str, required: str, optional: str = ""
    ) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in (*required.split(), *optional.split()):
            subparser.add_argument(
                f"--{option}", required=option in required.split(), **OPTIONS[option]
            )

    add("audit", _audit, "check export files' headers and lines", "exports", "output")
    add(
        "load",
        _load,
        "replace the warehouse from both exports",
        "sales payments warehouse",
        f"strict {DIALECT_OPTIONS}",
    )
    add(
        "load-payments",
        _load_payments,
        "replace the payment fact",
        "payments warehouse",
        DIALECT_OPTIONS,
    )
    add(
        "merge-sales",
        _merge_sales,
        "add an export's new members and sales",
        "sales warehouse",
        DIALECT_OPTIONS,
    )
    add(
        "merge-payments",
        _merge_payments,
        "add an export's new payments",
        "payments warehouse",
        DIALECT_OPTIONS,
    )
    add(
        "import",
        _import,
        "replace the warehouse from Parquet tables",
        "data-dir warehouse",
    )
    add(
        "migrate",
        _migrate,
        "replace the warehouse from one with integer keys",
        "source warehouse",
    )
    add(
        "bootstrap", _bootstrap, "create absent tables and starter members", "warehouse"
    )
    add("append", _append, "append whole batches of checkouts", "feed warehouse")
    add("check", _check, "count what breaks the warehouse's constraints", "warehouse")
    add(
        "train",
        _train,
        "train all models and publish their results",
        "warehouse models results",
        "seed",
    )
    add(
        "train-database",
        _train_database,
        "train from and publish to a database",
        "connection models results",
        "seed",
    )
    add(
        "drift",
        _drift,
        "compare new checkouts with the facts and models",
        "warehouse feed models report",
        "output",
    )
    add(
        "hourly",
        _hourly,
        "bootstrap, append and run the trials",
        "warehouse feed sales payments",
        f"seed {DIALECT_OPTIONS}",
    )
    add(
        "dashboard",
        _dashboard,
        "compute the four dashboard panels",
        "warehouse models",
        "output",
    )
    add(
        "refresh",
        _refresh,
        "go from exports to dashboard, resumably",
        "sales payments root",
        f"seed output {DIALECT_OPTIONS}",
    )
    add("score", _score, "answer a table of requests", "requests models", "output")
    add(
        "sql",
        _sql,
        "run a statement over published tables",
        "warehouse statement",
        "parameters output",
    )
    add(
        "query",
        _query,
        "run a ready-made query on Parquet tables",
        "name data-dir",
        "output",
    )
    add(
        "to-database",
        _to_database,
        "replace a table in a relational database",
        "warehouse table connection",
    )
    for name, (reader, start, path_options) in STREAMS.items():
        summary = start.__doc__.split(".")[0].replace("`", "").lower()
        reader_options = DIALECT_OPTIONS if reader is read_sales_export_stream else ""
        add(
            f"stream-{name}",
            _stream,
            summary,
            f"inbox {path_options}",
            f"interval once {reader_options}",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwright").setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(f"tillwright {args.command}"), args)
    except (
        MissingInputError,
        MissingModelError,
        ConstraintError,
        ConcurrentWriteError,
    ) as error:
        log.error("%s", error)
        return 1
    if isinstance(result, int):
        return result
    if isinstance(result, Snapshot):
        log.info("%s is at version %d", result.location, result.version)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
    return 0
