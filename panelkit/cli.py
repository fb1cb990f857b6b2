"""The command line: list the jobs, or run one with settings given as options or in a saved JSON file."""

import argparse
import dataclasses
import importlib
import inspect
import json
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from panelkit import plans
from panelkit.runtime import build_session


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function in ``panelkit.plans`` that takes a session and a data folder, by name."""
    found = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            is_public = function.__module__ == module.name and not name.startswith("_")
            if is_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                found[name] = function
    return dict(sorted(found.items()))


def _apply_override(default: object, value: object) -> object:
    """A JSON value as a setting. An object changes only the fields that it names in a default dataclass."""
    if dataclasses.is_dataclass(default) and isinstance(value, dict):
        changes = {
            name: _apply_override(getattr(default, name), inner)
            for name, inner in value.items()
        }
        return dataclasses.replace(default, **changes)
    return tuple(value) if isinstance(value, list) else value


def build_job_kwargs(
    job: Callable, settings: Mapping[str, object]
) -> dict[str, object]:
    """The keyword arguments for a job from JSON settings."""
    parameters = inspect.signature(job).parameters
    known = [
        name
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
    if unknown := settings.keys() - known:
        raise ValueError(
            f"{job.__name__} has no setting {', '.join(sorted(unknown))}; it has: {', '.join(known)}"
        )

    def default(parameter: inspect.Parameter) -> object:
        optional = [
            kind
            for kind in typing.get_args(parameter.annotation)
            if dataclasses.is_dataclass(kind)
        ]
        return (
            optional[0]()
            if parameter.default is None and optional
            else parameter.default
        )

    return {
        name: _apply_override(default(parameters[name]), value)
        for name, value in settings.items()
    }


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelkit", description="Run a job; without one, list the jobs."
    )
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="folder of the input tables")
    parser.add_argument(
        "--output", help="the job's output folder; give it again to resume"
    )
    parser.add_argument("--config", type=Path, help="JSON file of settings")
    parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="one setting",
    )
    parser.add_argument(
        "--result",
        help="write the returned table to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    return parser


def main(
    argv: Sequence[str] | None = None,
    available: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the command line on the ``available`` jobs, by default those of ``panelkit.plans``."""
    parser, available = _build_parser(), available or discover_jobs()
    options = parser.parse_args(argv)
    if options.job is None:
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in available.items()
            )
        )
        return
    if options.job not in available or not options.data:
        parser.error(
            "give --data and one of the jobs that are listed when there are no arguments"
        )

    settings = json.loads(options.config.read_text()) if options.config else {}
    settings |= dict(options.set) | (
        {"output_dir": options.output} if options.output else {}
    )
    try:
        arguments = build_job_kwargs(available[options.job], settings)
    except (ValueError, AttributeError) as error:
        parser.error(str(error))
    result = available[options.job](
        build_session(options.master), options.data, **arguments
    )
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=40)
