"""Command-line interface: ``python -m staytrail <command>``. Run a command with ``--help`` for its options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from staytrail.features.datasets import CONVERSION, label_room_choices, label_visitors
from staytrail.features.splits import ShuffledClasses
from staytrail.models import recipes
from staytrail.models.publishing import load_model, train_and_publish
from staytrail.models.saved import SavedModel
from staytrail.names import PURCHASE
from staytrail.plans import intake, scoring, warehouse
from staytrail.session import build_session
from staytrail.sources.database import Database
from staytrail.sources.folder import (
    read_aliases,
    read_events,
    read_hosts,
    stream_events,
)
from staytrail.sources.store import TableStore
from staytrail.streaming import bookings, visitors
from staytrail.streaming.sinks import AVAILABLE_NOW_TRIGGER
from staytrail.tables.users import user_table

_QUERY_PACKAGES = (
    "tables",
    "reports",
    "features",
    "models",
    "segments",
    "evaluation",
    "plans",
)
_RECIPES = {
    recipe.name: recipe
    for recipe in (*recipes.CONVERSION_MODELS, recipes.CART_COMPLETION)
}

# Stream name -> (start function, inputs it requires in addition to the events and its store).
_STREAMS = {
    "booking-facts": (bookings.append_booking_facts, ["hosts"]),
    "daily-funnel": (bookings.update_daily_funnel, []),
    "unmet-demand": (bookings.update_unmet_demand, ["hosts", "aliases"]),
    "users": (visitors.update_users, []),
    "scores": (visitors.update_scores, ["model"]),
    "touched-users": (visitors.append_touched_users, []),
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find every public function in a ``queries`` module that returns a DataFrame, keyed by name."""
    modules = [
        import_module(f"staytrail.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and member.__annotations__["return"] is DataFrame
        and not name.startswith("_")
    }


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query, and show or write its result."""
    query_fn = discover_queries()[args.name]
    parameters = inspect.signature(query_fn).parameters
    overrides = dict(override.split("=", 1) for override in args.set)
    if unknown := set(overrides) - set(list(parameters)[2:]):
        raise SystemExit(f"{args.name} has no parameter {', '.join(sorted(unknown))}.")
    kwargs = {
        name: _coerce_to_default_type(parameters[name].default, text)
        for name, text in overrides.items()
    }
    result = query_fn(spark, args.source, **kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the user and fact tables from the event log at the as-of date, replacing any existing ones."""
    events = _load_key_event_history(spark, args)
    hosts = read_hosts(spark, args.source)
    warehouse.initial_load(TableStore(spark, args.target), events, hosts, args.as_of)


def daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the initial load if no tables exist, then refresh them and, if a model is given, score all users."""
    _run_refresh_job(warehouse.load_then_refresh, spark, args)


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill all pending daily refreshes up to the as-of date."""
    _run_refresh_job(warehouse.catch_up, spark, args)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model, and publish it with its scores and test reports."""
    recipe = _RECIPES[args.recipe]
    events = _load_events(spark, args)
    if recipe is recipes.CART_COMPLETION:
        choices = label_room_choices(
            events, read_hosts(spark, args.source), read_aliases(spark, args.source)
        )
        dataset = ShuffledClasses.of(choices, PURCHASE)
    else:
        dataset = ShuffledClasses.of(label_visitors(events), CONVERSION)
    train_and_publish(TableStore(spark, args.target), dataset, recipe)


def prospects(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the visitors who have not converted, ranked by descending conversion probability."""
    ranked = scoring.ranked_prospects(
        _model(spark, args), user_table(_load_events(spark, args))
    )
    TableStore(spark, args.target).publish({scoring.PROSPECTS: ranked})


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export all published tables to a database, replacing the existing copies in one transaction."""
    _load_database(spark, args).publish(
        TableStore(spark, args.target).current().read_all()
    )


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of earlier and failed runs that can be deleted."""
    for folder in TableStore(spark, args.target).unused_folders(args.keep_versions):
        print(folder)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a table incrementally from the event files that arrive in a folder."""
    start_stream, input_names = _STREAMS[args.table]
    loaders = {
        "hosts": partial(read_hosts, spark, args.source),
        "aliases": partial(read_aliases, spark, args.source),
        "model": partial(_model, spark, args),
    }
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW_TRIGGER
    events = stream_events(spark, args.inbox, args.files_per_batch)
    start_stream(
        events,
        TableStore(spark, args.target),
        *[loaders[name]() for name in input_names],
        trigger,
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query_fn)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("staytrail").setLevel(logging.INFO)
    args.run(build_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "name": {
            "choices": list(discover_queries()),
            "metavar": "NAME",
            "help": "a query that `list` names",
        },
        "table": {"choices": list(_STREAMS)},
        "--source": {"required": True, "help": "folder of the input tables"},
        "--target": {"required": True, "help": "folder of the published tables"},
        "--model": {"help": "folder that `train` published to"},
        "--as-of": {
            "type": date.fromisoformat,
            "default": datetime.now(timezone.utc).date(),
            "help": "default: today",
        },
        "--landed": {
            "help": "read the events from this landed log instead of the source folder"
        },
        "--events-table": {
            "help": "read the events from this database table instead of the source folder"
        },
        "--database": {
            "type": Path,
            "help": "JSON file of JDBC options, such as url, user and password",
        },
        "--recipe": {"choices": list(_RECIPES), "default": recipes.PRODUCTION.name},
        "--set": {
            "action": "append",
            "default": [],
            "metavar": "PARAMETER=VALUE",
            "help": "such as year=2026",
        },
        "--output": {"help": "new folder to write the result to, as Parquet"},
        "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
        "--keep-versions": {
            "type": int,
            "default": 2,
            "help": "how many of the newest versions stay readable",
        },
        "--inbox": {"required": True, "help": "folder in which event files arrive"},
        "--files-per-batch": {"type": int},
        "--every": {
            "help": "keep running with this interval, such as '1 minute'; default: stop when caught up"
        },
    }
    common_options = [
        "--source",
        "--target",
        "--landed",
        "--events-table",
        "--database",
    ]
    commands = {
        query: ["name", "--source", "--set", "--output", "--rows"],
        load: [*common_options, "--as-of"],
        daily: [*common_options, "--as-of", "--model"],
        catch_up: [*common_options, "--as-of", "--model"],
        train: [*common_options, "--recipe"],
        prospects: [*common_options, "--model"],
        export: ["--target", "--database"],
        unused: ["--target", "--keep-versions"],
        stream: [
            "table",
            "--source",
            "--target",
            "--inbox",
            "--model",
            "--files-per-batch",
            "--every",
        ],
    }
    parser = argparse.ArgumentParser(prog="staytrail")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe the ready-made queries.")
    for handler, option_names in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in option_names:
            subparser.add_argument(name, **options[name])
    return parser


def _coerce_to_default_type(default: object, text: str) -> object:
    """Parse a command-line value according to the type of the parameter's default."""
    if isinstance(default, date):
        return date.fromisoformat(text)
    return text if default is None or isinstance(default, str) else json.loads(text)


def _load_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.events_table:
        return _load_database(spark, args).extract_events(args.events_table)
    if args.landed:
        return TableStore(spark, args.landed).read(intake.LANDED_EVENTS)
    return read_events(spark, args.source, verify=True)


def _load_key_event_history(
    spark: SparkSession, args: argparse.Namespace, since: date | None = None
) -> DataFrame:
    """Load the events of visitors with a key event on or after ``since``.

    The filter is pushed down to a database source. Other sources return all events.
    """
    if args.events_table:
        return _load_database(spark, args).extract_cohort(args.events_table, since)
    return _load_events(spark, args)


def _run_refresh_job(
    job: Callable, spark: SparkSession, args: argparse.Namespace
) -> None:
    store = TableStore(spark, args.target)
    yesterday = args.as_of - timedelta(days=1)
    published = store.current()
    since = (
        min(warehouse.get_last_run_date(published) or yesterday, yesterday)
        if "users" in published
        else None
    )
    model_loader = partial(_model, spark, args) if args.model else None
    job(
        store,
        _load_key_event_history(spark, args, since),
        read_hosts(spark, args.source),
        args.as_of,
        model_loader,
    )


def _model(spark: SparkSession, args: argparse.Namespace) -> SavedModel:
    if not args.model:
        raise SystemExit("This needs --model.")
    return load_model(TableStore(spark, args.model).current())


def _load_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    if not args.database:
        raise SystemExit("This needs --database.")
    return Database(spark, json.loads(args.database.read_text()))
