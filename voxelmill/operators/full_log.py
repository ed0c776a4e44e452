"""Build the clean log with all logged columns, including those not in the declared schema.

Task scripts change over time, so the *extra* columns and their types are inferred from the logs: a single pass over
all cells finds the narrowest type that fits each column. Only the column list is collected to the driver, where it
becomes the table schema. Column names come from the data, so they are never interpolated into SQL.
"""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    try_element_at,
)

from voxelmill.functions.arrays import collect_ordered
from voxelmill.functions.columns import (
    derive_columns,
    derive_columns_once,
    literal,
    literals,
    aliased_columns,
)
from voxelmill.functions.shuffles import merge_join
from voxelmill.functions.text import join_lines, number
from voxelmill.operators.trials import ID_COLUMNS, apply_corrections
from voxelmill.sources.folders import LOG_FOLDER
from voxelmill.sources.raw_logs import read_trials
from voxelmill.sources.schemas import LOG_COLUMNS

_DERIVED_COLUMNS = ("file_id", "gng_combined_acc", "gng_acc")
DECLARED_COLUMNS = (*ID_COLUMNS, *LOG_COLUMNS, *_DERIVED_COLUMNS)

# Ordered from narrowest to widest: each type can hold the values of the preceding ones.
_TYPES = ("bigint", "double", "string")
_INTEGER_PATTERN = literal(r"\A-?[0-9]{1,18}\z")
_EXTRA_NAMES = (
    "array_distinct(filter(names, (name, i) -> name != '' AND columns[i] IS NULL))"
)


class ExtraColumn(NamedTuple):
    """An undeclared column. ``stored_name`` equals ``clean_name`` if Spark can resolve that name unambiguously."""

    clean_name: str
    data_type: str
    stored_name: str


def infer_type_widths(logs: DataFrame) -> DataFrame:
    """Infer the type ``width`` per session and extra column ``name`` of validated logs; null if all cells are empty."""
    valid_lines_expr = "explode(filter(lines, (line, i) -> faults[i] IS NULL)) AS line"
    lines = _with_extra_indices(logs).selectExpr(
        "session_id", "extra", "places", valid_lines_expr
    )
    cells = derive_columns_once(lines, cells=r"split(line, '\t')").selectExpr(
        "*", "posexplode(places) AS (no, place)"
    )
    width_expr = f"""
        CASE WHEN cell = '' THEN NULL WHEN cell RLIKE {_INTEGER_PATTERN} THEN 0
             WHEN {number("cell")} IS NOT NULL THEN 1 ELSE 2 END"""
    by_column = derive_columns(cells, name="extra[no]", cell="cells[place]").groupBy(
        "session_id", "name"
    )
    return by_column.agg(*aliased_columns(width=f"max({width_expr})"))


def resolve_extra_columns(widths: DataFrame) -> list[ExtraColumn]:
    """Resolve ``infer_type_widths`` output to the widest type per column, sorted by name. Empty columns are strings.

    Spark column names are case-insensitive, so ``trial_ID`` after ``Trial_id`` is stored as ``trial_ID[2]``. Names that
    collide with declared columns are suffixed too. Clean names have no brackets, so suffixes cause no new collisions.
    """
    max_widths = widths.groupBy("name").agg(F.max("width"))
    # "batch" is reserved by the stores, and column references cannot contain backticks or asterisks.
    used_names = {_fold_case(name) for name in (*DECLARED_COLUMNS, "batch")}
    columns = []
    for name, width in sorted(max_widths.collect()):
        escaped_name = name.replace("`", "[grave]").replace("*", "[star]")
        candidates = (
            f"{escaped_name}[{suffix}]" if suffix > 1 else escaped_name
            for suffix in count(1)
        )
        stored_name = next(
            candidate
            for candidate in candidates
            if _fold_case(candidate) not in used_names
        )
        used_names.add(_fold_case(stored_name))
        columns.append(
            ExtraColumn(name, "string" if width is None else _TYPES[width], stored_name)
        )
    return columns


def columns_to_literal(columns: Sequence[ExtraColumn]) -> Column:
    """Convert the column definitions to a literal array of structs."""
    fields = ", ".join(f"{field}: string" for field in ExtraColumn._fields)
    return from_json(
        lit(json.dumps([column._asdict() for column in columns])),
        f"array<struct<{fields}>>",
    )


def full_trials(logs: DataFrame, columns: Sequence[ExtraColumn]) -> DataFrame:
    """Return the corrected trial rows of validated logs, with the extra ``columns`` appended.

    Empty cells and missing columns are null. If several headers share a clean name, the first is used.
    """
    logs_with_names = logs.withColumn("wanted", columns_to_literal(columns).clean_name)
    files = derive_columns_once(
        logs_with_names,
        places="transform(wanted, name -> int(array_position(names, name)) - 1)",
    )
    texts_expr = "inline(array(struct(transform(places, place -> nullif(get(cells, place), '')) AS texts)))"
    cast_exprs = (
        f"CAST(texts[{index}] AS {column.data_type})"
        for index, column in enumerate(columns)
    )
    trials = apply_corrections(read_trials(files, texts_expr)).selectExpr(
        *DECLARED_COLUMNS, *cast_exprs
    )
    return trials.toDF(*DECLARED_COLUMNS, *(column.stored_name for column in columns))


def untyped_trials(logs: DataFrame) -> DataFrame:
    """Return the corrected trial rows of validated logs, with ``extra_cells`` mapping clean names to non-empty text.

    The schema does not depend on the log contents, so sessions can be written incrementally.
    """
    cells_expr = "map_from_arrays(extra, transform(places, place -> get(cells, place)))"
    non_empty_expr = (
        f"map_filter({cells_expr}, (name, cell) -> cell != '') AS extra_cells"
    )
    return apply_corrections(
        read_trials(_with_extra_indices(logs), non_empty_expr)
    ).select(*DECLARED_COLUMNS, "extra_cells")


def typed_trials(untyped: DataFrame, columns: Sequence[ExtraColumn]) -> DataFrame:
    """Convert ``untyped_trials`` output to the ``full_trials`` schema."""
    cells = {
        column: try_element_at("extra_cells", lit(column.clean_name))
        for column in columns
    }
    typed_columns = (
        cell.cast(column.data_type).alias(column.stored_name)
        for column, cell in cells.items()
    )
    return untyped.select(*DECLARED_COLUMNS, *typed_columns)


def with_extra_names(logs: DataFrame) -> DataFrame:
    """Add ``extra``, the distinct clean names of the undeclared columns, to validated logs."""
    return derive_columns_once(logs, extra=_EXTRA_NAMES)


def file_layouts(logs: DataFrame, columns: Sequence[ExtraColumn]) -> DataFrame:
    """Return each log's ``extra`` clean names and the ``stored`` names of all its columns in file order."""
    logs_with_schema = logs.withColumn("known", columns_to_literal(columns))
    name_expr = "coalesce(columns[i], get(known, int(array_position(known.clean_name, name)) - 1).stored_name)"
    stored_expr = (
        f"array_distinct(array_compact(transform(names, (name, i) -> {name_expr})))"
    )
    return logs_with_schema.select(
        "session_id",
        "file_id",
        *aliased_columns(extra=_EXTRA_NAMES, stored=stored_expr),
    )


def describe_extra_columns(
    trials: DataFrame, layouts: DataFrame, columns: Sequence[ExtraColumn]
) -> DataFrame:
    """Profile each extra column per session: presence in the file, non-null and distinct counts, and value range."""

    def profile_columns(data_type: str) -> DataFrame:
        selected_columns = [
            column for column in columns if column.data_type == data_type
        ]
        values = array(*(column.stored_name for column in selected_columns)).cast(
            f"array<{data_type}>"
        )
        cells = trials.select(
            "session_id", posexplode(values).alias("no", "value")
        ).where("value IS NOT NULL")
        range_exprs = {}
        for agg_name in ("min", "max"):
            range_exprs[f"{agg_name}_number"] = (
                "double(NULL)"
                if data_type == "string"
                else f"double({agg_name}(value))"
            )
            range_exprs[f"{agg_name}_text"] = (
                f"{agg_name}(value)" if data_type == "string" else "string(NULL)"
            )
        aggregations = aliased_columns(
            n_filled="count(*)", n_distinct="count(DISTINCT value)", **range_exprs
        )
        stats = cells.groupBy("session_id", "no").agg(*aggregations)
        return stats.withColumn(
            "clean_name",
            get(columns_to_literal(selected_columns).clean_name, col("no")),
        )

    stats = reduce(lambda acc, df: acc.union(df), map(profile_columns, _TYPES))
    expected = layouts.select(
        "session_id", "extra", inline(columns_to_literal(columns))
    )
    expected = expected.select(
        "session_id",
        "clean_name",
        "data_type",
        *aliased_columns(in_file="array_contains(extra, clean_name)"),
    )
    profiles = expected.join(stats, ["session_id", "clean_name"], "left").fillna(
        0, ["n_filled", "n_distinct"]
    )
    range_columns = ("min_number", "max_number", "min_text", "max_text")
    return profiles.select(*expected.columns, "n_filled", "n_distinct", *range_columns)


def session_files(trials: DataFrame, layouts: DataFrame) -> DataFrame:
    """Format each session's ``full_trials`` rows as CSV, using the columns of its source file."""
    header_expr = f"concat(array({literals(ID_COLUMNS)}), stored, array({literals(_DERIVED_COLUMNS)}))"
    headers = derive_columns(layouts, header=header_expr).withColumn(
        "all_names", lit(trials.columns)
    )
    indices_expr = "transform(header, name -> int(array_position(all_names, name)) - 1)"
    headers = headers.select(
        "session_id", "header", *aliased_columns(places=indices_expr)
    )
    string_values = array(*(col(name).cast("string") for name in trials.columns))
    rows = merge_join(
        trials.select("session_id", "line_no", string_values.alias("texts")),
        headers,
        on=["session_id"],
    )
    lines = derive_columns(
        rows, line=_csv_line_sql("transform(places, place -> texts[place])")
    )
    sessions = lines.groupBy("session_id").agg(
        *aliased_columns(
            header="first(header)", lines=collect_ordered("line", "line_no")
        )
    )
    text_expr = join_lines(f"array_prepend(lines, {_csv_line_sql('header')})")
    return sessions.select(
        *aliased_columns(
            file_path=f"concat(session_id, '/{LOG_FOLDER}/clean_log.csv')",
            file_text=text_expr,
        )
    )


def _with_extra_indices(logs: DataFrame) -> DataFrame:
    return derive_columns_once(
        with_extra_names(logs),
        places="transform(extra, name -> int(array_position(names, name)) - 1)",
    )


def _csv_line_sql(cells_expr: str) -> str:
    quoted_expr = """concat('"', replace(cell, '"', '""'), '"')"""
    return rf"""array_join(transform({cells_expr}, cell -> if(cell RLIKE '[",\r\n]', {quoted_expr}, cell)), ',', '')"""


def _fold_case(name: str) -> str:
    """Normalise a name to match Spark's case-insensitive comparison, which folds a dotted capital I to a plain i."""
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")
