"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from enum import Enum
from pathlib import Path
from types import NoneType
from typing import get_args, get_origin

from viewtally.functions.dates import DateRange, get_business_date
from viewtally.functions.rules import Rules
from viewtally.jobs import Job, discover_jobs
from viewtally.session import build_session

_METAVARS = {
    date: "DATE|today",
    datetime: "TIME|now",
    DateRange: "FIRST..LAST",
    Rules: "FILE",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, then print the first rows of its result or write it all to Parquet."""
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_to")
    num_rows = options.pop("show")
    try:
        result = job(build_session(), **options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(prog="viewtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-to", help="new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    inner_types = [
        arg_type
        for arg_type in get_args(parameter.annotation)
        if arg_type is not NoneType
    ]
    arg_type = inner_types[0] if inner_types else parameter.annotation
    default = parameter.default
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_get_argument_converter(arg_type),
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        default=default,
        metavar=(
            "|".join(arg_type.__members__).lower()
            if issubclass(arg_type, Enum)
            else _METAVARS.get(arg_type)
        ),
        help=f"default: {default.name.lower() if isinstance(default, Enum) else default}",
    )


def _get_argument_converter(arg_type: type) -> Callable[[str], object]:
    def parse_enum(text: str) -> Enum:
        if text.upper() not in arg_type.__members__:
            raise argparse.ArgumentTypeError(
                f"choose from {', '.join(arg_type.__members__).lower()}"
            )
        return arg_type[text.upper()]

    if issubclass(arg_type, Enum):
        return parse_enum
    return {date: day, datetime: instant, DateRange: day_range, Rules: rules_file}.get(
        arg_type, arg_type
    )


def day(text: str) -> date:
    """Parse an ISO date, or ``today`` in the business time zone."""
    return get_business_date() if text == "today" else date.fromisoformat(text)


def instant(text: str) -> datetime:
    """Parse an ISO timestamp, or ``now``."""
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


def day_range(text: str) -> DateRange:
    """Parse ``FIRST..LAST`` or a single date."""
    first, _, last = text.partition("..")
    return DateRange(day(first), day(last or first))


def rules_file(path: str) -> Rules:
    """Load labelling rules from a JSON file."""
    try:
        return Rules.from_settings(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
