"""Command-line interface: ``python -m twinfold JOB --option value ...``.

Each job's options are generated from its function signature, and its help text from its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import re
import typing
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from twinfold.functions.block_rules import BlockRule, KeyPart, conjunction
from twinfold.plans import (
    bibliography,
    blocking,
    clustering,
    csv_jobs,
    evaluation,
    feed,
    listings,
    matching,
    scripts,
    similarity,
    training,
    words,
)
from twinfold.plans.csv_jobs import CsvLayout
from twinfold.session import build_session
from twinfold.settings import FIELD_KINDS, Field, Settings, load_settings
from twinfold.streaming import jobs as streams

_JOB_MODULES = (
    csv_jobs,
    listings,
    scripts,
    feed,
    blocking,
    similarity,
    matching,
    training,
    clustering,
    evaluation,
    bibliography,
    words,
    streams,
)

_FIELD_PATTERN = re.compile(
    rf"(?:(\w+)=)?(.+?)(?::({'|'.join(FIELD_KINDS)}))?(:required)?"
)
_KEY_PART_PATTERN = re.compile(r"(\w+)\.(\w+)(?::([0-9]+))?")


def _field(declaration: str) -> Field:
    if not (match := _FIELD_PATTERN.fullmatch(declaration)):
        raise argparse.ArgumentTypeError("a field needs a header")
    name, header, kind, required = match.groups("")
    return Field(header, kind or "fuzzy", not required, name)


def _rule(declaration: str) -> BlockRule:
    parts = [_KEY_PART_PATTERN.fullmatch(part) for part in declaration.split("+")]
    if not all(parts):
        raise argparse.ArgumentTypeError("a rule's part is NAME.KIND[:SIZE]")
    return conjunction(
        *(KeyPart(part[1], part[2], part[3] and int(part[3])) for part in parts)
    )


class _StorePairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Mapping[str, str]: {"action": _StorePairs, "nargs": "+", "metavar": "NAME=VALUE"},
    Sequence[Field]: {
        "type": _field,
        "nargs": "+",
        "metavar": "FIELD",
        "help": "the columns to match on, each as [NAME=]HEADER[:fuzzy|:exact|:phone][:required]",
    },
    Sequence[BlockRule]: {
        "type": _rule,
        "nargs": "+",
        "metavar": "RULE",
        "help": "blocking rules on the fields' names, such as address.prefix:12+zip.whole",
    },
    Sequence[int]: {"type": int, "nargs": "+"},
    Settings: {
        "metavar": "DIR",
        "help": "saved settings to use instead of the ready-made ones",
    },
}


def find_jobs() -> dict[str, Callable[..., Any]]:
    """Return the job modules' public functions by name, excluding shared ``load_`` helpers."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "load_"))
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "twinfold", description="Record deduplication on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save-to", help="write the result to this new Parquet folder"
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable[..., Any]) -> None:
    """Add an option for each supported job parameter, expanding ``CsvLayout`` into its fields."""
    type_hints = typing.get_type_hints(target)
    for parameter in inspect.signature(target).parameters.values():
        if type_hints[parameter.name] is CsvLayout:
            _add_options(parser, CsvLayout)
        elif type_hints[parameter.name] in _ARGPARSE_KWARGS_BY_TYPE:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_ARGPARSE_KWARGS_BY_TYPE[type_hints[parameter.name]],
            )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_to")
    spark = spark or build_session()
    if "settings" in options:
        options["settings"] = load_settings(spark, options["settings"])
    if layout := {
        name: options.pop(name) for name in vars(CsvLayout()) if name in options
    }:
        options |= (
            {"layout": CsvLayout(**layout)}
            if "layout" in job.__annotations__
            else layout
        )
    result = job(spark, **options)
    if not isinstance(result, DataFrame):
        print(result)
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)
