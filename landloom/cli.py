"""CLI that exposes each query as a subcommand and its parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.values import with_expressions
from landloom.queries import (
    features,
    geography,
    loading,
    modelling,
    preparation,
    reports,
    sampling,
    streams,
)
from landloom.session import build_session
from landloom.storage import Folder, remove_intermediate_tables

_MODULES = (
    loading,
    geography,
    features,
    sampling,
    preparation,
    modelling,
    reports,
    streams,
)


def commands(modules: Sequence = _MODULES) -> dict[str, Callable]:
    """Map kebab-case command names to public functions that take (spark, sf_dir, ...)."""
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
    }


def _argument_options(parameter: inspect.Parameter) -> dict:
    """Infer `add_argument` options from a parameter's default value."""
    default = parameter.default
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction, "default": default}
    if isinstance(default, tuple):
        return {"nargs": "+", "default": default}
    if default is None:
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": type(default), "default": default}


def build_parser(modules: Sequence = _MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per query."""
    parser = argparse.ArgumentParser(
        prog="landloom", description="Run one job on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in commands(modules).items():
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.add_argument("inputs", help="folder with the input tables")
        command.add_argument(
            "output", help="folder for results, stored tables and fitted state"
        )
        command.add_argument(
            "--csv", action="store_true", help="also store the result as text"
        )
        _, _, *parameters = inspect.signature(function).parameters.values()
        for parameter in (
            parameter for parameter in parameters if parameter.name != "output"
        ):
            flag = f"--{parameter.name.replace('_', '-')}"
            command.add_argument(
                flag, help="default: %(default)s", **_argument_options(parameter)
            )
    return parser


def run(
    spark: SparkSession,
    command: str,
    inputs: str,
    output: str,
    csv: bool = False,
    modules: Sequence = _MODULES,
    **options,
) -> DataFrame:
    """Run a command, write its result to the `results/<command>` table and return it."""
    function = commands(modules)[command]
    if "output" in inspect.signature(function).parameters:
        options["output"] = output
    results_dir = Folder(spark, output) / "results"
    result = results_dir.write_table(command, function(spark, inputs, **options))
    if csv:
        json_exprs = {
            name: f"to_json({name})" for name, dtype in result.dtypes if "<" in dtype
        }
        writer = with_expressions(result, json_exprs).write.mode("overwrite")
        writer.csv(
            results_dir.path_to_replace(f"{command}.csv"), header=True, escape='"'
        )
    return result


def main(argv: Sequence[str] | None = None, modules: Sequence = _MODULES) -> None:
    """Parse the arguments, run the selected command and show the first rows of its result."""
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landloom").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    try:
        run(spark, modules=modules, **options).show()
    finally:
        remove_intermediate_tables(spark)
