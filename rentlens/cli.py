"""Command-line interface: each plan is a subcommand, and its parameters become that subcommand's options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from rentlens.plans import (
    accuracy,
    audits,
    explanation,
    features,
    listings,
    opportunities,
    residuals,
    retraining,
    search,
    serving,
    streams,
    training,
    validated_run,
)
from rentlens.session import AS_OF_SETTING, build_session

_DESCRIPTION = "Rent analytics for commercial property."
_PLAN_MODULES = (
    listings,
    audits,
    features,
    training,
    validated_run,
    explanation,
    serving,
    search,
    accuracy,
    residuals,
    opportunities,
    streams,
    retraining,
)


def discover_plans(
    modules: Sequence[ModuleType] = _PLAN_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that require only ``spark`` and ``data_dir`` and return a DataFrame, keyed by name."""
    members = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {
        name: function
        for name, function in members
        if not name.startswith("_") and _is_plan(function)
    }


def build_parser(
    modules: Sequence[ModuleType] = _PLAN_MODULES, about: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per plan."""
    parser = argparse.ArgumentParser(prog="rentlens", description=about)
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in discover_plans(modules).items():
        description = inspect.getdoc(plan)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(plan=plan)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--result",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            help="the day that ages are reckoned from",
        )
        for parameter in list(inspect.signature(plan).parameters.values())[2:]:
            option = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            subparser.add_argument(
                option,
                default=default,
                help="default: %(default)s",
                **_argument_options(default)
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _PLAN_MODULES,
    about: str = _DESCRIPTION,
) -> int:
    """Run the selected plan from ``modules``. Return exit code 1 if data leakage stopped a validated training run."""
    options = vars(build_parser(modules, about).parse_args(argv))
    plan = options.pop("plan")
    result_path = options.pop("result")
    as_of_date = options.pop("as_of")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rentlens").setLevel(logging.INFO)
    result_df = plan(
        build_session(
            settings={AS_OF_SETTING: as_of_date.isoformat()} if as_of_date else None
        ),
        **options
    )
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=False)
    return int(
        plan is validated_run.validated_training_run
        and not result_df.filter("status = 'stopped'").isEmpty()
    )


def _is_plan(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def _argument_options(default: object) -> dict:
    """Infer ``add_argument`` options from a default value. Dicts and dataclasses are parsed from JSON objects."""
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, tuple):
        return {"nargs": "+"}
    if isinstance(default, dict):
        return {"type": json.loads, "metavar": "JSON"}
    if is_dataclass(default):
        return {
            "type": lambda text: type(default)(**json.loads(text)),
            "metavar": "JSON",
        }
    return {"type": str if default is None else type(default)}
