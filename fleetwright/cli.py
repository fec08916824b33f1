"""Command-line interface. Each job and report is a subcommand whose keyword-only parameters become options."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from types import UnionType
from typing import Union, get_args, get_origin

from pyspark.sql import DataFrame

from fleetwright import streaming
from fleetwright.plans import (
    cdn,
    cleanup,
    content,
    databases,
    diagnostics,
    files,
    fleet,
)
from fleetwright.plans.fleet.runner import any_site_failed
from fleetwright.session import build_session
from fleetwright.settings import Settings
from fleetwright.sources.workspace import Workspace

_log = logging.getLogger(__name__)

Command = Callable[..., DataFrame]

COMMANDS: dict[str, Command] = {
    name: getattr(package, name)
    for package in (
        databases,
        cleanup,
        fleet,
        files,
        cdn,
        diagnostics,
        content,
        streaming,
    )
    for name in package.__all__
}

# Help text for shared options. Command-specific options are documented in the command's description.
_OPTION_HELP = {
    "site": "work on this site only",
    "domain": "a domain; for CDN commands, the zone of this name or the first whose name contains it",
    "env": "prod, stage or local",
    "remote": "where to copy from: production or staging",
    "target": "where to copy to: production or staging",
    "dry_run": "show what would happen and change nothing",
    "only": "glob pattern for the registered sites to include",
    "exclude": "glob pattern for the registered sites to leave out",
    "exclude_lists": "Parquet folder with each site and its array of exclude patterns",
    "json": "give one JSON report per operator",
    "interval": 'keep running and look for new files this often, such as "1 minute"',
    "files_per_batch": "most files to take in at a time",
}

# These commands process every site, then exit with a non-zero status if any site failed.
_COMMANDS_REPORTING_SITE_FAILURES = (
    fleet.fleet_update,
    fleet.fleet_db_optimise,
    fleet.fleet_custom_operation,
)


def _get_command_options(command: Command) -> list[inspect.Parameter]:
    parameters = inspect.signature(command).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    is_union = get_origin(option.annotation) in (Union, UnionType)
    option_types = get_args(option.annotation) if is_union else (option.annotation,)
    help_parts = [_OPTION_HELP[option.name]] if option.name in _OPTION_HELP else []
    if bool in option_types:
        parser.add_argument(flag, action="store_true", help="; ".join(help_parts))
        return
    if option.default and not callable(option.default):
        help_parts.append("default: %(default)s")
    parser.add_argument(
        flag,
        type=next(
            (
                numeric_type
                for numeric_type in (int, float)
                if numeric_type in option_types
            ),
            str,
        ),
        nargs="*" if tuple in map(get_origin, option_types) else None,
        required=option.default is option.empty,
        default=option.default,
        help="; ".join(help_parts),
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    common_parser = argparse.ArgumentParser(add_help=False)
    group = common_parser.add_argument_group("workspace and output")
    group.add_argument(
        "--data-dir", required=True, help="folder with the snapshot's Parquet tables"
    )
    group.add_argument(
        "--work-dir",
        help="folder for what jobs write; default: a new one below spark.checkpoint.dir",
    )
    group.add_argument(
        "--settings", metavar="TOML", help="file that overrides the default settings"
    )
    group.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="moment of the snapshot in UTC; default: now",
    )
    group.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new folder, as Parquet",
    )
    group.add_argument(
        "--rows",
        type=int,
        default=40,
        help="rows to print without --output; default: %(default)s",
    )

    parser = argparse.ArgumentParser(
        prog="fleetwright", description="Spark jobs for a fleet of WordPress sites."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, command in COMMANDS.items():
        description = re.sub(r":\w+:|`", "", inspect.getdoc(command))
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        for option in _get_command_options(command):
            _add_option(subparser, option)
    return parser


def _load_settings(args: argparse.Namespace) -> Settings:
    settings = Settings.from_file(args.settings) if args.settings else Settings()
    return replace(settings, as_of=args.as_of) if args.as_of else settings


def _write_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    elif getattr(args, "json", False):
        for row in result.select("report").toLocalIterator():
            print(row.report)
    else:
        result.show(args.rows, truncate=100)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 1 if a fleet operation failed on any site, otherwise 0."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fleetwright").setLevel(logging.INFO)
    options = {
        option.name: getattr(args, option.name)
        for option in _get_command_options(args.command)
    }
    options = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in options.items()
    }
    try:
        workspace = Workspace(args.data_dir, args.work_dir, _load_settings(args))
        if args.work_dir:
            _log.info(
                "to resume after a stop, repeat this with --as-of %s",
                workspace.settings.as_of.isoformat(),
            )
        result = args.command(build_session(), workspace, **options)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))
    _write_result(result, args)
    return int(
        args.command in _COMMANDS_REPORTING_SITE_FAILURES and any_site_failed(result)
    )
