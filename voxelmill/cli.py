"""Command-line interface: ``python -m voxelmill <job> --data-dir <study> [--out-dir <outputs>] [options]``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from voxelmill.plans import (
    anatomy,
    design,
    events,
    images,
    intake,
    logs,
    models,
    motion,
    outliers,
    quality,
    raw_runs,
    stored_images,
    study,
)
from voxelmill.plans.scans import METRIC_MASKS
from voxelmill.session import session_builder
from voxelmill.sources.study import INPUT_SETTING
from voxelmill.streaming import evolving_log, folder_intake, image_intake, monitors

_MODULES = (
    *(study, raw_runs, stored_images, intake, logs, events, motion, outliers),
    *(
        images,
        anatomy,
        design,
        models,
        quality,
        folder_intake,
        monitors,
        evolving_log,
        image_intake,
    ),
)

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the functions in ``modules`` whose first parameters are (spark, data_dir), keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*_MODULES)


def _parse_threshold(text: str) -> float | None:
    return None if text == "box-plot" else float(text)


def _parse_slice_order(text: str) -> str | list[int]:
    return [int(number) for number in text.split(",")] if text[0].isdigit() else text


# argparse settings per job parameter. The type of any other parameter is inferred from its default.
_OPTIONS = {
    "subjects": {"type": int, "nargs": "+"},
    "stages": {"choices": study.STAGES, "nargs": "+"},
    "threshold": {
        "type": _parse_threshold,
        "help": "a number, or box-plot where the job flags outliers",
    },
    "n_components": {"type": int},
    "n_buckets": {"type": int},
    "files_per_batch": {"type": int},
    "slice_order": {"type": _parse_slice_order},
    "write_images": {"action": "store_true"},
    "write_intact": {"action": "store_true"},
    "mask": {"choices": METRIC_MASKS},
    "patterns": {"nargs": "+"},
    "eroded": {"action": "store_true"},
    "raw_files": {"action": "store_true"},
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="voxelmill", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            option = "--" + parameter.name.replace("_", "-")
            arg_type = (
                type(parameter.default)
                if isinstance(parameter.default, int | float)
                else str
            )
            subparser.add_argument(
                option, **kwargs, **_OPTIONS.get(parameter.name, {"type": arg_type})
            )
        subparser.add_argument(
            "--input",
            nargs=2,
            action="append",
            default=[],
            metavar=("TABLE", "OUTPUT"),
            help="read an input table from an earlier job's output, such as out/realigned/volumes",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the returned table to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default 20)",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job and print the first rows of the resulting DataFrame."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, inputs, save_path, n_preview_rows = (
        options.pop(key) for key in ("job", "input", "save", "show")
    )
    input_overrides = {f"{INPUT_SETTING}.{table}": path for table, path in inputs}
    spark = (
        session_builder(f"voxelmill {job_name}")
        .config(map=input_overrides)
        .getOrCreate()
    )
    result_df = jobs[job_name](spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    if n_preview_rows:
        result_df.show(n_preview_rows, truncate=40)
