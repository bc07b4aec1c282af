"""Run a batch or streaming job on a deployment, or a built-in query on an input directory."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet import plans
from thermofleet.deployment import Deployment
from thermofleet.jobs import (
    calibration,
    display,
    forecasting,
    health,
    installations,
    maintenance,
    readings,
    review,
    service,
    stations,
)
from thermofleet.session import tune
from thermofleet.settings import Settings
from thermofleet.sources import device_files, forecast_files
from thermofleet.sources.inputs import Inputs
from thermofleet.streaming.calibration import follow_bias, follow_errors
from thermofleet.streaming.readings import (
    follow_hourly_means,
    follow_latest_readings,
    follow_scores,
)
from thermofleet.streaming.runner import EVERY_FIVE_MINUTES, Pace
from thermofleet.streaming.service import catch_up_and_forecast, follow_payloads, serve
from thermofleet.streaming.stations import follow_station_feed

JOBS: dict[str, Callable[..., DataFrame]] = {
    "ingest": readings.ingest_payloads,
    "calibrate": calibration.calibrate,
    "forecast": forecasting.forecast,
    "refresh": service.refresh,
    "force-refresh": service.force_refresh,
    "replay": service.replay_payloads,
    "forecast-live": forecasting.forecast_from_live_tables,
    "catch-up": catch_up_and_forecast,
    "snapshot": forecasting.take_snapshot,
    "status": display.status_board,
    "sites": display.site_states,
    "curve": display.forecast_curve,
    "health": health.check_health,
    "review": review.review_accuracy,
    "past-predictions": review.past_predictions,
    "explain-bias": review.explain_bias,
    "merge-observations": stations.merge_observations,
    "update-directory": stations.update_directory,
    "pair-sites": stations.pair_sites,
    "backfill-errors": calibration.backfill_errors,
    "merge-csv-stores": readings.merge_csv_stores,
    "extend-csv-stores": installations.extend_csv_stores,
    "forecast-installations": installations.forecast_installations,
    "export-readings": readings.export_readings,
    "export-forecasts": forecasting.export_forecasts,
    "export-snapshots": forecasting.export_snapshots,
    "export-error-logs": installations.export_error_logs,
    "export-current-files": installations.export_current_files,
    "compact-store": readings.compact_store,
    "compact-tables": maintenance.compact_tables,
    "serve": serve,
    "follow-payloads": follow_payloads,
    "follow-station-feed": follow_station_feed,
    "follow-latest-readings": follow_latest_readings,
    "follow-hourly-means": follow_hourly_means,
    "follow-errors": follow_errors,
    "follow-bias": follow_bias,
    "follow-scores": follow_scores,
}

# Loaders for input tables that can be built from standalone installations' files.
GATHERERS = {
    "reading_files": device_files.gather,
    "bias_files": device_files.gather,
    "forecast_archive": forecast_files.gather_snapshots,
}

_PARSERS = {datetime: datetime.fromisoformat, int: int, float: float}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, and show its result or write it to `--output`."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"thermofleet {options.command}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    tune(spark)
    try:
        result = options.run(spark, options)
    except (FileNotFoundError, ValueError) as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )
    inputs = Inputs.in_folder(spark, options.data, **dict(options.input))
    inputs = inputs.until(
        **{column: datetime.fromisoformat(cutoff) for column, cutoff in options.until}
    )
    deployment = Deployment(inputs, options.state, settings, dict(options.table))
    if "as_of" in options:
        return options.function(deployment, options.as_of or _now(spark, settings))
    if "every" in options:
        trigger_interval = None if options.until_done else options.every
        return options.function(
            deployment, Pace(trigger_interval, options.max_bytes, options.retries)
        )
    return options.function(deployment)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    kwargs = {param.name: getattr(options, param.name) for param in options.keywords}
    return options.function(spark, options.data, **kwargs)


def _run_gather(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return GATHERERS[options.table](spark, options.pattern)


def _now(spark: SparkSession, settings: Settings) -> datetime:
    local_time = F.convert_timezone(None, F.lit(settings.time_zone), F.localtimestamp())
    return spark.range(1).select(local_time).first()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="thermofleet", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_job_options(_add_command(subparsers, name, job), job)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query; no table is changed."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="query", required=True, metavar="QUERY"
    )
    for name, function in plans.catalogue().items():
        command = _add_command(query_subparsers, name, function)
        params = inspect.signature(function).parameters.values()
        cli_params = [param for param in params if param.annotation in _PARSERS]
        command.set_defaults(run=_run_query, keywords=cli_params)
        for param in cli_params:
            _add_option(command, param.name, _PARSERS[param.annotation], param.default)

    gather_parser = subparsers.add_parser(
        "gather", help="Make an input table from installations' files."
    )
    gather_parser.set_defaults(run=_run_gather)
    gather_parser.add_argument("table", choices=GATHERERS)
    gather_parser.add_argument(
        "pattern", help="the files, each in a folder named after its sensor"
    )
    gather_parser.add_argument("--output", help="new folder for the table as Parquet")
    return parser


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(function=function)
    command.add_argument("--data", required=True, help="folder of the input tables")
    command.add_argument("--output", help="new folder for the result as Parquet")
    return command


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    command.set_defaults(run=_run_job)
    command.add_argument(
        "--state", required=True, help="folder of the maintained tables"
    )
    path_kwargs = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "PATH"),
    }
    command.add_argument(
        "--input", help="an input table that lies elsewhere", **path_kwargs
    )
    command.add_argument(
        "--table", help="a maintained table that lies elsewhere", **path_kwargs
    )
    cutoff_kwargs = path_kwargs | {"metavar": ("COLUMN", "TIME")}
    command.add_argument(
        "--until", help="hide input rows that are later in a column", **cutoff_kwargs
    )
    params = inspect.signature(job).parameters
    if "as_of" in params:
        command.add_argument(
            "--as-of", type=datetime.fromisoformat, help="default: now"
        )
    if "pace" in params:
        _add_option(command, "every", str, EVERY_FIVE_MINUTES.every)
        command.add_argument(
            "--until-done", action="store_true", help="stop when input runs out"
        )
        command.add_argument(
            "--max-bytes", type=int, help="most input to work on at once"
        )
        _add_option(command, "retries", int, EVERY_FIVE_MINUTES.retries)
    for field in fields(Settings):
        _add_option(command, field.name, field.type, field.default)


def _add_option(
    command: argparse.ArgumentParser, name: str, parse: Callable, default
) -> None:
    flag = "--" + name.replace("_", "-")
    command.add_argument(flag, type=parse, default=default, help=f"default: {default}")
