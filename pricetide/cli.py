"""Command-line interface: ``python -m pricetide <command> --store <folder> ...``.

Each command maps to one library function, with options named after the function's parameters.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricetide import schemas
from pricetide.parameters import as_date
from pricetide.plans import (
    analyses,
    computation,
    curation,
    exports,
    imports,
    maintenance,
    reporting,
    verification,
)
from pricetide.session import build_session, limit_listing_parallelism
from pricetide.sources.bucket import Bucket
from pricetide.sources.feed import FileFeed
from pricetide.sources.store import Store
from pricetide.streaming import alerts, loading, summaries

logger = logging.getLogger(__name__)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_REQUIRED = inspect.Parameter.empty
_DATE_OPTION = {"type": as_date, "metavar": "YYYY-MM-DD"}

_OPTIONS: dict[str, dict[str, Any]] = {
    "store": {"metavar": "FOLDER", "help": "root of the store"},
    "bucket": {"metavar": "FOLDER", "help": "folder of delivered CSV files"},
    "cells": {"metavar": "PATH", "help": "Parquet table of delivered text cells"},
    "deliveries": {
        "metavar": "FOLDER",
        "help": "where Parquet files of price cells arrive",
    },
    "sightings": {
        "metavar": "FOLDER",
        "help": "where Parquet files of typed prices arrive",
    },
    "snapshot_date": {
        **_DATE_OPTION,
        "help": "date of the product list; today by default",
    },
    "base_date": {
        **_DATE_OPTION,
        "help": "by default the stored base, else the earliest snapshot",
    },
    "day": {**_DATE_OPTION, "help": "load only the files delivered for this day"},
    "key": {"help": "path of one file below the bucket"},
    "keys": {"nargs": "+", "help": "paths of loaded files below the bucket"},
    "days": {**_DATE_OPTION, "nargs": "+", "help": "days to compute"},
    "start_date": {**_DATE_OPTION, "help": "first day to include"},
    "end_date": {**_DATE_OPTION, "help": "last day to include"},
    "recompute": {"action": "store_true", "help": "discard all stored indices"},
    "hold_out": {
        "action": "store_true",
        "help": "forecast the last stored week, as a test",
    },
    "index_level": {"choices": (schemas.TOTAL_LEVEL, schemas.CATEGORY_LEVEL)},
    "index_type": {"choices": schemas.INDEX_TYPES},
    "index_types": {"choices": schemas.INDEX_TYPES, "nargs": "+"},
    "category_id": {"type": int},
    "top": {"type": int, "help": "how many places to keep"},
    "table_name": {"choices": [table.name for table in schemas.CORE_TABLES]},
    "folder": {"help": "folder in which to create the export"},
    "name": {"help": "name of the export; index_result_<timestamp> by default"},
    "path": {"help": "new folder to write"},
    "file_format": {"help": "only csv"},
    "text": {"help": "SQL over the core tables, with :name markers"},
    "parameters": {"type": _parse_key_value, "nargs": "+", "metavar": "NAME=VALUE"},
    "files_per_batch": {"type": int},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep watching, for example every '5 minutes'",
    },
}

_COMMANDS: dict[str, Callable[..., Any]] = {
    "create-tables": imports.create_tables,
    "list-files": reporting.list_price_files,
    "delivery-gaps": reporting.delivery_gaps,
    "audit-files": reporting.audit_bucket,
    "ingest-report": reporting.ingest_report,
    "import": imports.import_all,
    "import-categories": imports.import_categories,
    "import-products": imports.import_products,
    "import-prices": imports.import_prices,
    "import-price-file": imports.import_price_file,
    "append-delivery": imports.append_delivery,
    "quarantine": curation.quarantine_delivery,
    "merge-categories": curation.merge_category_edition,
    "retract": maintenance.retract_price_files,
    "compact": maintenance.compact_prices,
    "verify": verification.table_counts,
    "compute": computation.compute_all,
    "compute-days": computation.compute_days,
    "compute-latest": computation.compute_latest,
    "compute-stale": computation.compute_stale,
    "add-fisher": computation.add_fisher_rows,
    "daily-update": computation.daily_update,
    "run": computation.import_and_compute,
    "results": reporting.fetch_results,
    "preview": reporting.preview,
    "series": reporting.index_series,
    "summary": reporting.result_summary,
    "trend": reporting.trend,
    "list-categories": reporting.list_categories,
    "top-categories": reporting.top_categories,
    "export": exports.export_results,
    "export-table": exports.export_table,
    "export-matrix": exports.export_category_matrix,
    "sql": reporting.run_sql,
    "stream-import": loading.start_price_import,
    "stream-indices": loading.start_index_refresh,
    "stream-alerts": alerts.start_price_alerts,
    "stream-daily-prices": summaries.start_daily_prices,
    "stream-latest-prices": summaries.start_latest_prices,
    "stream-availability": summaries.start_availability_spells,
    "stream-load-monitor": summaries.start_load_monitor,
}


def _add_option(
    subparser: argparse.ArgumentParser, name: str, default: Any = _REQUIRED
) -> None:
    """Add an option for a parameter. If it is not in `_OPTIONS`, infer its type from the default."""
    if name in _OPTIONS:
        spec = _OPTIONS[name]
    else:
        spec = {"type": type(default), "help": f"{default} by default"}
    flag = f"--{name.replace('_', '-')}"
    subparser.add_argument(
        flag, required=default is _REQUIRED, default=argparse.SUPPRESS, **spec
    )


def _add_command(
    subparsers, name: str, job: Callable[..., Any]
) -> argparse.ArgumentParser:
    summary = inspect.getdoc(job).partition("\n")[0].replace("`", "")
    subparser = subparsers.add_parser(
        name, help=summary.replace("%", "%%"), description=summary
    )
    if inspect.signature(job).return_annotation is DataFrame:
        subparser.add_argument("--show", type=int, default=50, help="rows to print")
        subparser.add_argument(
            "--output", help="write all rows as Parquet to this new folder"
        )
    return subparser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricetide", description="Daily retail price indices."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in _COMMANDS.items():
        subparser = _add_command(subparsers, name, job)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is not parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter.name, parameter.default)

    analyse = subparsers.add_parser(
        "analyse", help="Run one of many analyses on the store."
    )
    analyse.set_defaults(job=analyses.run_analysis)
    analysis_subparsers = analyse.add_subparsers(
        dest="analysis", required=True, metavar="analysis"
    )
    for name, analysis in analyses.ANALYSES.items():
        subparser = _add_command(analysis_subparsers, name, analysis)
        _add_option(subparser, "store")
        for parameter in inspect.signature(analysis).parameters.values():
            if parameter.name == "base_date":
                _add_option(subparser, parameter.name, default=None)
            elif parameter.name not in ("store", *analyses.TABLE_PARAMETERS):
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _resolve_folder_options(
    spark: SparkSession, options: dict[str, Any]
) -> dict[str, Any]:
    """Convert path options to the objects that the jobs expect."""
    delivery_schema = schemas.to_ddl(schemas.RAW_PRICE_COLUMNS)
    price_schema = schemas.to_ddl(schemas.PRICES.visible_columns)
    factories = {
        "store": lambda folder: Store(spark, folder),
        "bucket": lambda folder: Bucket(spark, folder),
        "cells": spark.read.parquet,
        "deliveries": lambda folder: FileFeed(spark, folder, delivery_schema),
        "sightings": lambda folder: FileFeed(spark, folder, price_schema),
    }
    resolved = {
        name: factory(options[name])
        for name, factory in factories.items()
        if name in options
    }
    return options | resolved


def _run_job(
    job: Callable[..., Any], show: int = 0, output: str | None = None, **options: Any
) -> None:
    result = job(**options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, computation.ComputationSummary):
        reporting.preview_total_series(options["store"]).show(truncate=False)
    elif isinstance(result, DataFrame) and output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(show, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0 on success, 1 if any step fails."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        spark = build_session()
        with limit_listing_parallelism(spark):
            _run_job(**_resolve_folder_options(spark, options))
    except Exception:
        logger.exception("%s failed", command)
        return 1
    return 0
