"""Command-line interface with one subcommand per job. Exits with 0 on success and 1 on failure."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from airshed.errors import AirshedError, NotFound
from airshed.jobs import (
    chain,
    dashboard,
    evaluation,
    exploration,
    features,
    history,
    ingest,
    serving,
    training,
)
from airshed.jobs.polls import ingest_new_files
from airshed.jobs.tables import OBSERVATIONS, observation_table
from airshed.models import forecast, learners
from airshed.models.bundle import SavedModels
from airshed.models.registry import ModelRegistry
from airshed.operators.features import design_matrix, build_forecast_seeds
from airshed.operators.observations import real_rows
from airshed.operators.series import Series
from airshed.plans.catalog import QUERIES
from airshed.session import build_session, materialize
from airshed.sources import feeds
from airshed.sources.csv_lines import read_lines
from airshed.sources.folders import get_current_revision
from airshed.sources.inputs import read_input
from airshed.sources.keyed_table import TableSpec
from airshed.streaming import polls, readings
from airshed.streaming.runner import read_stream
from airshed.workspace import Workspace

log = logging.getLogger(__name__)

Command = Callable[[Workspace, Namespace], DataFrame | None]

SHOWN_ROWS = 40


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_ARGUMENTS: dict[str, dict[str, Any]] = {
    "query": {"choices": QUERIES, "metavar": "NAME", "help": ", ".join(QUERIES)},
    "stream": {"choices": ["polls", "hourly-means", "alerts", "trends", "forecasts"]},
    "table": {"help": "name of a keyed table"},
    "folder": {"help": "folder of saved models"},
    "--data": {
        "required": True,
        "help": "folder of input tables, each named <table>.parquet",
    },
    "--csv": {
        "nargs": "+",
        "default": [],
        "help": "headed CSV files or folders to read instead",
    },
    "--days": {
        "type": int,
        "default": ingest.BACKFILL_DAYS,
        "help": "how far back to go",
    },
    "--months": {
        "type": int,
        "default": history.HISTORY_MONTHS,
        "help": "how far back to go, at 30 days each",
    },
    "--learners": {
        "nargs": "+",
        "choices": learners.LEARNERS,
        "default": learners.ENSEMBLES,
    },
    "--learner": {"choices": learners.LEARNERS, "default": "ridge"},
    "--cutoff": {
        "type": _parse_timestamp,
        "required": True,
        "help": "use the readings that had arrived by this time",
    },
    "--name": {"help": f"name in the model registry; by default {training.MODEL_NAME}"},
    "--model-version": {
        "type": int,
        "help": "registered version to use; by default the highest",
    },
    "--models": {"help": "folder of saved models to use instead of the registry"},
    "--model": {
        "help": "one model of that folder, or another candidate of the registered run"
    },
    "--table": {
        "help": f"name of the observation table; by default {OBSERVATIONS.name}"
    },
    "--report-date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the date that names the report",
    },
    "--version": {"type": int, "help": "version of the table; by default 1"},
    "--start": {"type": _parse_timestamp, "help": "first time to include"},
    "--end": {"type": _parse_timestamp, "help": "last time to include"},
    "--interval": {
        "help": "keep running with this trigger, such as '5 minutes'; by default catch up and stop"
    },
}

# Option groups for selecting the target table, the source observations and the model.
_TARGET_ARGS = ("--table", "--version")
_SOURCE_ARGS = ("--csv", *_TARGET_ARGS, "--start", "--end")
_MODEL_ARGS = ("--name", "--model-version", "--models", "--model")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_command("load", "--data", *_TARGET_ARGS)
def _load(workspace: Workspace, args: Namespace) -> None:
    """Upsert the raw readings log into the observation table."""
    ingest.load_readings(
        workspace, *_read_inputs(workspace, args, "readings"), _get_target_table(args)
    )


@_command("ingest", "--data", *_TARGET_ARGS)
def _ingest(workspace: Workspace, args: Namespace) -> None:
    """Upsert newly landed weather and pollution polls into the observation table."""
    ingest_new_files(workspace, args.data, _get_target_table(args))


@_command("backfill", "--data", "--days", *_TARGET_ARGS)
def _backfill(workspace: Workspace, args: Namespace) -> None:
    """Backfill the observation table with placeholder rows from archived weather."""
    input_dfs = _read_inputs(workspace, args, "weather_archives", "pollution_polls")
    ingest.backfill_weather(workspace, *input_dfs, args.days, _get_target_table(args))


@_command("quarantine", "--data")
def _quarantine(workspace: Workspace, args: Namespace) -> DataFrame:
    """Validate all four feeds and quarantine invalid responses."""
    parsed = {
        feed: parse(*_read_inputs(workspace, args, feed))
        for feed, parse in feeds.PARSERS.items()
    }
    return ingest.quarantine(workspace, parsed).read().groupBy("feed", "reason").count()


@_command("history", "--data", "--months")
def _history(workspace: Workspace, args: Namespace) -> None:
    """Build hourly history from station measurements."""
    history.build_history(
        workspace,
        *_read_inputs(workspace, args, "measurement_pages", "sites"),
        args.months,
    )


@_command("merge", "--csv")
def _merge(workspace: Workspace, args: Namespace) -> None:
    """Merge the history with the observation table."""
    paths = (
        args.csv or get_current_revision(workspace.output(history.HISTORY_EXPORT)).path
    )
    history_df = history.read_history_files(
        workspace, read_lines(workspace.spark, paths)
    )
    history.merge_history(workspace, history_df, history.live_observations(workspace))


@_command("features", "--data")
def _features(workspace: Workspace, args: Namespace) -> None:
    """Incrementally update the stored serving features from a batch of readings."""
    features.refresh_features(workspace, *_read_inputs(workspace, args, "readings"))


@_command("train", *_SOURCE_ARGS, "--learners", "--name")
def _train(workspace: Workspace, args: Namespace) -> DataFrame:
    """Train candidate models, save them and register the best."""
    df, data_source = _load_observations(workspace, args)
    return training.train_and_select(
        workspace, Series.of(df), data_source, args.learners, _get_model_name(args)
    ).comparison()


@_command("register", "folder", "--model", "--name")
def _register(workspace: Workspace, args: Namespace) -> None:
    """Copy an externally saved model into the registry as the next version. Defaults to the folder's best model."""
    saved_models = SavedModels.read(workspace.spark, args.folder)
    serving.register_models(
        workspace,
        saved_models,
        [args.model or saved_models.load().name],
        _get_model_name(args),
    )


@_command("train-cities", *_SOURCE_ARGS)
def _train_cities(workspace: Workspace, args: Namespace) -> DataFrame:
    """Fit, score and save a separate model for every city."""
    df, _ = _load_observations(workspace, args)
    return training.train_city_models(
        workspace, materialize(design_matrix(Series.of(df)))
    )


@_command("forecast-cities", *_SOURCE_ARGS)
def _forecast_cities(workspace: Workspace, args: Namespace) -> DataFrame:
    """Forecast every city's next 72 hours with its own saved model."""
    models = serving.load_city_models(workspace)
    return _publish_report(
        workspace,
        "city_forecasts",
        serving.city_forecasts(_load_seeds(workspace, args), models),
    )


@_command("validate", *_SOURCE_ARGS, "--learner")
def _validate(workspace: Workspace, args: Namespace) -> DataFrame:
    """Measure a learner's forecast skill 1 and 24 readings ahead against a persistence baseline."""
    df, _ = _load_observations(workspace, args)
    training.validate_ahead(workspace, Series.of(real_rows(df)), args.learner)
    return workspace.read_report(training.SKILL_REPORT)


@_command("retrain", "--data", "--cutoff", "--learner", "--name")
def _retrain(workspace: Workspace, args: Namespace) -> None:
    """Retrain on readings received by the cutoff, and promote the model only if it performs better."""
    result = training.retrain(
        workspace,
        *_read_inputs(workspace, args, "readings"),
        args.cutoff,
        args.learner,
        _get_model_name(args),
    )
    log.info("retrained: %s", result)


@_command("evaluate", *_SOURCE_ARGS, *_MODEL_ARGS)
def _evaluate(workspace: Workspace, args: Namespace) -> DataFrame:
    """Evaluate models on the holdout set and publish residuals, feature importances and attributions."""
    saved_models, (df, _) = _load_serving_models(workspace, args), _load_observations(
        workspace, args
    )
    return evaluation.evaluate_models(workspace, Series.of(df), saved_models)


@_command("explore", *_SOURCE_ARGS)
def _explore(workspace: Workspace, args: Namespace) -> DataFrame:
    """Profile the data with all cities pooled."""
    df, _ = _load_observations(workspace, args)
    return _publish_report(
        workspace, "exploration_report", exploration.explore(workspace, df)
    )


@_command("forecast", "--report-date", *_SOURCE_ARGS, *_MODEL_ARGS)
def _forecast(workspace: Workspace, args: Namespace) -> DataFrame:
    """Export every city's 72-hour forecast as a human-readable report."""
    model = _load_serving_models(workspace, args).load()
    steps_df = forecast.model_forecast(_load_seeds(workspace, args), [model])
    return dashboard.export_forecast(
        workspace, forecast.presented(steps_df), args.report_date
    )


@_command("dashboard", *_SOURCE_ARGS, *_MODEL_ARGS)
def _dashboard(workspace: Workspace, args: Namespace) -> DataFrame:
    """Refresh all dashboard tables. Forecasts use the diurnal baseline until a model is registered."""
    model_requested = any(
        option is not None
        for option in (args.name, args.model_version, args.models, args.model)
    )
    saved_models = (
        _load_serving_models(workspace, args)
        if model_requested or ModelRegistry(workspace).has(training.MODEL_NAME)
        else None
    )
    df, _ = _load_observations(workspace, args)
    return dashboard.refresh_dashboard(workspace, df, saved_models)


@_command("run-all", "--data", "--learners")
def _run_all(workspace: Workspace, args: Namespace) -> DataFrame:
    """Backfill, ingest, build history, merge, train and forecast."""
    return chain.feeds_to_forecast(workspace, args.data, args.learners)


@_command("stream", "stream", "--data", "--interval", *_TARGET_ARGS, *_MODEL_ARGS)
def _stream(workspace: Workspace, args: Namespace) -> None:
    """Stream new files from the input folders, resuming from the last checkpoint."""
    read_source = partial(read_stream, workspace.spark, args.data)
    if args.stream == "polls":
        job = partial(
            polls.ingest_polls,
            workspace,
            read_source("weather_polls"),
            read_source("pollution_polls"),
            _get_target_table(args),
        )
    elif args.stream == "forecasts":
        model = _load_serving_models(workspace, args).load()
        job = partial(
            readings.maintain_forecasts, workspace, read_source("readings"), model
        )
    else:
        stream_jobs = {
            "hourly-means": readings.maintain_hourly_means,
            "alerts": readings.maintain_alerts,
            "trends": readings.maintain_trends,
        }
        job = partial(stream_jobs[args.stream], workspace, read_source("readings"))
    job(interval=args.interval).awaitTermination()


@_command("query", "query", "--data")
def _query(workspace: Workspace, args: Namespace) -> DataFrame:
    """Run a named query and publish the result under the same name."""
    return _publish_report(
        workspace, args.query, QUERIES[args.query](workspace.spark, args.data)
    )


@_command("show", "table", "--version", "--start", "--end")
def _show(workspace: Workspace, args: Namespace) -> DataFrame:
    """Show rows of a keyed table, such as observations or model_registry."""
    return workspace.existing_table(args.table, _get_target_table(args).version).read(
        args.start, args.end
    )


@_command("superseded")
def _superseded(workspace: Workspace, args: Namespace) -> None:
    """List superseded workspace folders for a retention job to delete."""
    print(*workspace.superseded(), sep="\n")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    try:
        result = args.run(
            Workspace(build_session(), args.workspace, args.period_days), args
        )
        if result is not None:
            result.show(SHOWN_ROWS, truncate=False)
    except (AirshedError, PySparkException) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airshed", description="Air-quality analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--workspace",
            required=True,
            help="folder on shared storage for all that jobs write",
        )
        subparser.add_argument(
            "--period-days",
            type=int,
            default=Workspace.period_days,
            help="days per partition of new tables",
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _read_inputs(workspace: Workspace, args: Namespace, *names: str) -> list[DataFrame]:
    return [read_input(workspace.spark, args.data, name) for name in names]


def _publish_report(workspace: Workspace, name: str, df: DataFrame) -> DataFrame:
    workspace.write_reports({name: df})
    return workspace.read_report(name)


def _get_target_table(args: Namespace) -> TableSpec:
    version = OBSERVATIONS.version if args.version is None else args.version
    return observation_table(args.table or OBSERVATIONS.name, version)


def _load_observations(workspace: Workspace, args: Namespace) -> tuple[DataFrame, str]:
    table = (
        None if args.table is None and args.version is None else _get_target_table(args)
    )
    return history.load_observations(workspace, args.csv, table, args.start, args.end)


def _load_seeds(workspace: Workspace, args: Namespace) -> DataFrame:
    df, _ = _load_observations(workspace, args)
    return build_forecast_seeds(Series.of(real_rows(df)))


def _get_model_name(args: Namespace) -> str:
    return args.name or training.MODEL_NAME


def _load_serving_models(workspace: Workspace, args: Namespace) -> SavedModels:
    """Load a registered model, or the models in the ``--models`` folder. A missing model raises; there is no fallback."""
    if args.models:
        saved_models = SavedModels.read(workspace.spark, args.models)
        model_name = args.model
    else:
        registry = ModelRegistry(workspace)
        entry = registry.fetch(_get_model_name(args), args.model_version)
        saved_models = registry.files(entry)
        model_name = args.model or entry["model"]
    if (
        model_name is not None
        and (saved_models := saved_models.named(model_name)).bundles.isEmpty()
    ):
        raise NotFound(f"there is no saved model named {model_name!r}")
    return saved_models
