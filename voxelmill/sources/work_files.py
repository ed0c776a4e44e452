"""Parsers for text files in session working directories: numeric series, motion estimates and event files."""

from pyspark.sql import DataFrame

from voxelmill.functions.columns import (
    derive_columns,
    derive_columns_once,
    literal,
    aliased_columns,
)
from voxelmill.functions.labels import RUN_LABEL_PATTERN
from voxelmill.functions.text import non_blank_lines, number, tokens
from voxelmill.protocol import MOTION_PARAMETERS, RUN_KEY, TASKS

# File name substrings that identify a task's text file as a regressor or outlier list rather than an event file.
NON_EVENT_SUFFIXES = ("csf", "SN", "wm", "regressors", "outliers")


def filter_run_files(files_df: DataFrame, suffix_pattern: str) -> DataFrame:
    """Filter to files named with a run label followed by ``suffix_pattern``, and extract ``run`` and ``suffix``."""
    pattern = literal(rf"(?s)\A({RUN_LABEL_PATTERN})({suffix_pattern})\z")
    return derive_columns(
        files_df.where(f"file_name RLIKE {pattern}"),
        run=f"regexp_extract(file_name, {pattern}, 1)",
        suffix=f"regexp_extract(file_name, {pattern}, 2)",
    )


def filter_noise_component_files(files_df: DataFrame) -> DataFrame:
    """Filter to the time-course files of out-of-body ICA noise components."""
    return filter_run_files(files_df, r"_OutOfBody\.ica/report/t[0-9]+\.txt")


def parse_noise_components(component_files_df: DataFrame) -> DataFrame:
    """Parse into one row per noise ``component`` and ``t``. Non-numeric tokens keep their index with a null ``value``."""
    tokens_df = component_files_df.selectExpr(
        *RUN_KEY,
        "regexp_extract(suffix, '[0-9]+', 0) AS component",
        f"posexplode({tokens('body')}) AS (t, token)",
    )
    return tokens_df.select(
        *RUN_KEY, "component", "t", *aliased_columns(value=number("token"))
    )


def parse_relative_movement(files_df: DataFrame) -> DataFrame:
    """Parse each run's volume-to-volume displacement into ``steps``, with any validation error in ``fault``."""
    series_df = derive_columns_once(
        filter_run_files(files_df, r"_rel\.rms"), steps=_parse_numbers_sql("body")
    )
    error_sql = """
        CASE WHEN steps IS NULL OR size(steps) = 0 THEN 'empty'
             WHEN exists(steps, step -> step IS NULL) THEN 'not_a_number' END"""
    return series_df.select(
        *RUN_KEY, "file_id", "file_name", "steps", *aliased_columns(fault=error_sql)
    )


def parse_motion_files(files_df: DataFrame) -> DataFrame:
    """Parse six-column motion files into ``points`` (one array per line), with any validation error in ``fault``."""
    points_sql = (
        f"transform({non_blank_lines('body')}, line -> {_parse_numbers_sql('line')})"
    )
    error_sql = f"""
        CASE WHEN points IS NULL OR size(points) = 0 THEN 'empty'
             WHEN exists(points, point -> size(point) != {len(MOTION_PARAMETERS)}) THEN 'not_six_columns'
             WHEN exists(flatten(points), value -> value IS NULL) THEN 'not_a_number' END"""
    parsed_df = derive_columns_once(
        filter_run_files(files_df, r"\.par"), points=points_sql
    )
    return parsed_df.select(
        *RUN_KEY, "file_id", "file_name", "points", *aliased_columns(fault=error_sql)
    )


def build_event_inventory(files_df: DataFrame) -> DataFrame:
    """List event files and markers for empty conditions and completed runs, with their ``task`` and ``file_role``."""
    pattern = literal(rf"\A({'|'.join(TASKS)})[^/]*\.txt\z")
    matched_df = files_df.where(
        f"file_name RLIKE {pattern} AND file_name NOT RLIKE {literal('|'.join(NON_EVENT_SUFFIXES))}"
    )
    role_sql = """
        CASE WHEN endswith(file_name, '-EMPTY.txt') THEN 'empty_marker'
             WHEN endswith(file_name, 'Onsets.txt') THEN 'done_marker'
             ELSE 'events' END"""
    return derive_columns(
        matched_df, task=f"regexp_extract(file_name, {pattern}, 1)", file_role=role_sql
    )


def parse_event_files(files_df: DataFrame) -> DataFrame:
    """Parse ``<run>_<ev_name>.txt`` event files into one row per non-blank line. A valid line has three numbers."""
    event_files_df = filter_run_files(
        build_event_inventory(files_df).where("file_role = 'events'"), r"_.+\.txt"
    )
    lines_df = event_files_df.selectExpr(
        *RUN_KEY, "suffix", f"posexplode({non_blank_lines('body')}) AS (place, line)"
    )
    lines_df = derive_columns_once(lines_df, cells=_parse_numbers_sql("line"))
    lines_df = derive_columns(
        lines_df, is_valid="size(cells) = 3 AND forall(cells, cell -> cell IS NOT NULL)"
    )
    columns = aliased_columns(
        ev_name="substr(suffix, 2, length(suffix) - length('_.txt'))",
        seq="place + 1",
        onset_s="if(is_valid, get(cells, 0), NULL)",
        duration_s="if(is_valid, get(cells, 1), NULL)",
        amplitude="if(is_valid, get(cells, 2), NULL)",
    )
    return lines_df.select(*RUN_KEY, *columns, "is_valid")


def _parse_numbers_sql(text_sql: str) -> str:
    return f"transform({tokens(text_sql)}, token -> {number('token')})"
