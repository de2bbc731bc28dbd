"""Run a job with ``python -m tallyward JOB SOURCE [settings]``. Its keyword arguments become CLI options."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal, InvalidOperation
from typing import Any, get_type_hints

from tallyward.catalog import JOBS_BY_CATEGORY, Job
from tallyward.functions.numbers import Number
from tallyward.plans.monitoring.rule_files import read_rules
from tallyward.plans.monitoring.rules import Rule
from tallyward.session import get_session
from tallyward.staging import temporary_staging

Catalog = Mapping[str, Sequence[Job]]


def number(text: str) -> Decimal:
    """Parse an amount or ratio as an exact decimal."""
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error


_OPTIONS_BY_TYPE: dict[Any, dict[str, Any]] = {
    bool: dict(action=argparse.BooleanOptionalAction),
    int: dict(type=int),
    float: dict(type=float),
    Number: dict(type=number),
    str: dict(type=str),
    datetime: dict(type=datetime.fromisoformat, metavar="ISO_TIME"),
    Sequence[int]: dict(type=int, nargs="+"),
    Sequence[str]: dict(nargs="*"),
    Sequence[Rule]: dict(metavar="TOML_FILE"),
    Rule | str: dict(metavar="NAME_OR_TOML_FILE"),
}
_PYTHON_OBJECT_OPTIONS = dict(type=pkgutil.resolve_name, metavar="MODULE:NAME")


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _index_jobs_by_name(catalog: Catalog) -> dict[str, Job]:
    return {job.__name__: job for jobs in catalog.values() for job in jobs}


def _format_job_list(catalog: Catalog) -> str:
    return "\n\n".join(
        "\n".join(
            [
                f"{category}:",
                *[f"  {job.__name__:<30}{_get_job_summary(job)}" for job in jobs],
            ]
        )
        for category, jobs in catalog.items()
    )


def _get_argument_options(annotation: Any, default: Any) -> dict[str, Any]:
    """Return the ``add_argument`` options for a job parameter with the given type and default."""
    matches = (
        options
        for param_type, options in _OPTIONS_BY_TYPE.items()
        if annotation in (param_type, param_type | None)
    )
    options = next(matches, _PYTHON_OBJECT_OPTIONS)
    if default is inspect.Parameter.empty:
        return {**options, "required": True}
    is_printable = default is not None and options is not _PYTHON_OBJECT_OPTIONS
    return {
        **options,
        "default": default,
        "help": "default: %(default)s" if is_printable else None,
    }


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    _, source_param, *job_params = inspect.signature(job).parameters.values()
    parser.add_argument("source", metavar=source_param.name.upper())
    type_hints = get_type_hints(job)
    for param in job_params:
        parser.add_argument(
            "--" + param.name.replace("_", "-"),
            **_get_argument_options(type_hints[param.name], param.default),
        )
    result_group = parser.add_argument_group("result")
    result_group.add_argument(
        "--output", metavar="NEW_FOLDER", help="write the whole result there as Parquet"
    )
    result_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="print this many rows (default: 20)",
    )


def build_parser(
    catalog: Catalog = JOBS_BY_CATEGORY, program: str = __package__
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``catalog``, listed by category in the help text."""
    formatter = argparse.RawDescriptionHelpFormatter
    usage = f"Run one job: python -m {program} JOB SOURCE [settings]. JOB --help lists its settings."
    parser = argparse.ArgumentParser(
        program,
        description=usage,
        epilog=_format_job_list(catalog),
        formatter_class=formatter,
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in _index_jobs_by_name(catalog).items():
        _add_arguments(
            subparsers.add_parser(
                name, description=inspect.getdoc(job), formatter_class=formatter
            ),
            job,
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    catalog: Catalog = JOBS_BY_CATEGORY,
    program: str = __package__,
) -> None:
    """Run the job named in ``argv``. Exceptions propagate, so a scheduler sees a non-zero exit code and can retry."""
    args = vars(build_parser(catalog, program).parse_args(argv))
    job_name, source, output_path, rows_to_show = (
        args.pop(name) for name in ("job", "source", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = get_session()
    if args.get("rules"):
        # Rules contain Column expressions, which require an active SparkSession.
        args["rules"] = read_rules(args["rules"])
    with temporary_staging(spark):
        result_df = _index_jobs_by_name(catalog)[job_name](spark, source, **args)
        if output_path:
            result_df.write.parquet(output_path)
            result_df = spark.read.schema(result_df.schema).parquet(output_path)
        if rows_to_show:
            result_df.show(rows_to_show, truncate=60)
