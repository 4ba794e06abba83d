"""Command-line interface with one subcommand per job and options derived from each job's signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, fields, replace
from datetime import date, datetime

from lotcast.errors import LotcastError
from lotcast.jobs import JOBS
from lotcast.models.settings import ForestSettings
from lotcast.session import create_session_builder, temporary_staging
from lotcast.sources.table import Table

_OPTIONS = {
    "data_dir": {"help": "folder with the input tables"},
    "out_dir": {"help": "folder for the tables that the job keeps"},
    "model_dir": {"help": "folder with the saved models"},
    "landing_dir": {
        "help": "landing folder, if the data folder has no landed_files table"
    },
    "every": {"help": "keep running, at an interval such as '30 minutes'"},
    "as_of": {"help": "local time to forecast from", "type": datetime.fromisoformat},
    "first_run": {
        "help": "local time of the first scheduled run",
        "type": datetime.fromisoformat,
    },
    "last_run": {
        "help": "local time of the last scheduled run",
        "type": datetime.fromisoformat,
    },
    "step_hours": {"help": "hours from one replayed run to the next", "type": float},
    "depths": {"help": "tree depths to try", "type": int, "nargs": "+"},
    "folds": {"help": "time-ordered folds to test each depth on", "type": int},
    "max_bytes": {"help": "most bytes in one output file", "type": int},
    "max_loss": {
        "help": "share of a column's values that a load may lose and still be published",
        "type": float,
    },
    "site_id": {"help": "site to forecast", "type": int},
    "day": {
        "help": "date to forecast, or to take a snapshot for",
        "type": date.fromisoformat,
    },
    "fill_gaps": {
        "help": "also forecast the slots that have no outlook of their own",
        "action": "store_true",
    },
    "year": {"help": "year to reload", "type": int},
    "use_expected_bookings": {
        "help": "learn from expected instead of delivered bookings",
        "action": "store_true",
    },
}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="lotcast", description="Runs one job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job_name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.name == "settings":
                for setting, default in asdict(parameter.default).items():
                    numeric_kwargs = {
                        "type": type(default),
                        "help": f"default {default:.3g}",
                    }
                    subparser.add_argument(
                        _to_cli_flag(setting),
                        **(
                            {"action": "store_true"}
                            if default is False
                            else numeric_kwargs
                        ),
                    )
            else:
                is_required = parameter.default is inspect.Parameter.empty
                subparser.add_argument(
                    _to_cli_flag(parameter.name),
                    required=is_required,
                    **_OPTIONS[parameter.name],
                )
        subparser.add_argument(
            "--save-as", metavar="PATH", help="also publish the job's result as a table"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows of the result to print",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run a job, print the first rows of its result and return the exit code."""
    parsed_args = vars(build_parser(jobs).parse_args(argv))
    options = {name: value for name, value in parsed_args.items() if value is not None}
    job_name = options.pop("job")
    save_as = options.pop("save_as", None)
    preview_rows = options.pop("show")
    if forest_overrides := {
        field.name: options.pop(field.name)
        for field in fields(ForestSettings)
        if field.name in options
    }:
        options["settings"] = replace(
            inspect.signature(jobs[job_name]).parameters["settings"].default,
            **forest_overrides,
        )

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lotcast").setLevel(logging.INFO)
    spark = create_session_builder(f"lotcast {job_name}").getOrCreate()
    try:
        with temporary_staging(spark):
            result_df = jobs[job_name](spark, **options)
            if save_as:
                result_df = Table(spark, save_as).write(result_df)
            result_df.show(preview_rows, truncate=False)
    except LotcastError as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    return 0
