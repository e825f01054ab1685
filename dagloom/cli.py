"""Command-line interface: ``python -m dagloom COMMAND DATA_DIR [options]``.

Every public function in the query, job and streaming modules is exposed as a command, with its
keyword arguments as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from dagloom.errors import LineageError
from dagloom.jobs import incremental, schedules, workspace
from dagloom.plans import lineage, scripts, task_graph, workflows
from dagloom.scratch import scratch_scope
from dagloom.session import build_session
from dagloom.streaming import exports, links

_MODULES = (
    workspace,
    schedules,
    incremental,
    exports,
    links,
    scripts,
    lineage,
    task_graph,
    workflows,
)
_OPTION_TYPES = {"str": str, "int": int}


def discover_commands(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir, ...)`` functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "data_dir" in inspect.signature(function).parameters
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run the requested command from ``modules`` and print or save its result."""
    options = vars(_build_parser(modules).parse_args(argv))
    command = discover_commands(modules)[options.pop("command")]
    save_as = options.pop("save_as")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("dagloom").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        try:
            result_df = command(spark, **options)
        except LineageError as exc:
            raise SystemExit(f"dagloom: {exc}") from exc
        if save_as:
            result_df.write.parquet(save_as)
        else:
            result_df.show(num_rows, truncate=80)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dagloom", description="Runs one query or job over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in discover_commands(modules).items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save-as",
            metavar="FOLDER",
            help="write the result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="otherwise print this many rows",
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    type_name = parameter.annotation.removesuffix(" | None")
    if type_name == "bool":
        parser.add_argument(flag, action="store_true")
    elif type_name in _OPTION_TYPES:
        parser.add_argument(
            flag,
            type=_OPTION_TYPES[type_name],
            default=parameter.default,
            help="default: %(default)s",
        )
