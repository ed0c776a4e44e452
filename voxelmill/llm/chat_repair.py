"""Detect faults in conversations and repair their structure with minimum-cost edits.

Spark SQL groups the turns, detects the faults and applies the edits. Python receives only each conversation's shape and
finds the edits by running the auction shortest-path algorithm on its lattice (see ``turn_lattice`` and ``auction``).

Long conversations are split into *parts* that are processed by separate tasks. Each part is reduced to its minimum-cost
state transitions. These form a coarser lattice, which is solved recursively with the same algorithm. The resulting path
fixes each part's start and end states, so the edits match those of solving the whole conversation at once.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    posexplode,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from voxelmill.functions.arrays import collect_ordered, total
from voxelmill.functions.columns import (
    derive_columns,
    derive_columns_once,
    literal,
    aliased_columns,
    struct,
)
from voxelmill.functions.kernels import reduce_groups
from voxelmill.functions.shuffles import repartition_across_cores
from voxelmill.llm.auction import Arc, Layer, collapse_layers, shortest_path
from voxelmill.llm.ranking import with_group_totals, with_prefix_sum
from voxelmill.llm.turn_lattice import END, MUST_GO, OUTSIDE, EditCosts, TurnLattice
from voxelmill.sinks.store import materialise

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = ".!?"
_PART_KEY = ["conversation", "part"]
_SORTED_TURNS_EXPR = "sort_array(collect_list(struct(turn, role, text, flaw, copies)))"
_TRANSITION_TYPE = "array<array<struct<head: int, cost: long, label: string>>>"
_BROADCAST_CONVERSATIONS = 100_000
# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_POSITION_BITS = 33


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = 64
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per ``conv_id`` and ``part``.

    Each turn gets the first matching fault: ``blank`` if it is only whitespace, ``duplicate`` if an earlier turn has
    the same role and text, ``truncated`` if it lacks sentence-ending punctuation. Blank and duplicate turns are
    deleted. Other turns are kept, reassigned the expected role or deleted, and empty turns are inserted, to minimise
    the total cost. Ties go to the lexicographically smallest ``audit``, a string of the initials of Keep, Rerole,
    Delete and Insert. Roles are identified by their first letter.

    ``edits`` holds each ``edit`` with the ``turn``, its resulting ``role``, its ``text`` and its ``fault``. The
    ``COUNT_COLUMNS`` are additive across a conversation's parts: skipped turn numbers, the three faults, illegal role
    transitions between adjacent turns, and the cost. A part has at most ``part_turns`` distinct rows.

    A null role or text is treated as empty. Null turn numbers sort first, and ties are ordered by role and text.
    Repeated rows count as duplicates. Rows with a null ``conv_id`` form one conversation. Long texts are not
    truncated. Empty input returns no rows, and other columns are ignored.
    """
    if part_turns < 2:
        raise ValueError("a part must have room for two turns")
    lattice = TurnLattice(costs)
    rows = _flag_row_flaws(turns)
    long_conversations = materialise(
        rows.groupBy("conversation").count().where(col("count") > part_turns)
    )
    if not (n_long := long_conversations.count()):
        return _apply_edits(_to_single_parts(rows), lattice)
    short_rows, long_rows = _split_by_length(rows, long_conversations, n_long)
    return _apply_edits(
        _to_single_parts(short_rows).unionByName(
            _split_into_parts(long_rows, lattice, part_turns)
        ),
        lattice,
    )


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode the output of ``repair_conversations`` back to one row per turn, with ``turn`` renumbered from 0.

    ``original_turn`` and ``edit`` record each turn's provenance. ``repairs`` is evaluated twice.
    """
    parts = repairs.selectExpr(
        "struct(conv_id) AS conversation",
        "part",
        "filter(edits, e -> e.edit != 'D') AS kept",
    )
    with_offsets = with_prefix_sum(
        parts,
        "before",
        size("kept"),
        "conversation",
        "part",
        cell=F.expr("part div 1024"),
    )
    turns = with_offsets.selectExpr(
        "conversation.conv_id", "before", "posexplode(kept) AS (place, e)"
    )
    provenance_cols = ("e.turn AS original_turn", "e.edit")
    return turns.selectExpr(
        "conv_id", "before + place AS turn", "e.role", "e.text", *provenance_cols
    )


def repair_report(repairs: DataFrame) -> DataFrame:
    """Summarise ``repair_conversations`` per conversation: ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256``.

    The digest covers the ``role:text`` lines. Computing it streams a conversation's parts through a single task, one
    at a time; if only the counts are needed, a sum is enough.
    """
    lines = r"array_join(transform(filter(edits, e -> e.edit != 'D'), e -> concat('\n', e.role, ':', e.text)), '')"
    parts = repairs.select(
        "conv_id", "part", *COUNT_COLUMNS, "audit", *aliased_columns(lines=lines)
    )
    output_schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            "audit string, repaired_sha256 string",
        ]
    )
    return reduce_groups(
        parts, ["conv_id"], _aggregate_parts, output_schema, order=["part"]
    )


def _aggregate_parts(parts: Iterator[dict]) -> dict:
    counts, audits, digest, has_lines = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        False,
    )
    for part in parts:
        counts = {name: counts[name] + part[name] for name in COUNT_COLUMNS}
        audits.append(part["audit"])
        digest.update(part["lines"].encode()[0 if has_lines else 1 :])
        has_lines = has_lines or bool(part["lines"])
    return counts | {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _flag_row_flaws(turns: DataFrame) -> DataFrame:
    """Return the turns with a non-null conversation key and a ``flaw`` column for row-level faults."""
    rows = turns.select(
        *aliased_columns(
            conversation="coalesce(string(bigint(conv_id)), '')", turn="bigint(turn)"
        ),
        *aliased_columns(
            **{
                name: f"coalesce(make_valid_utf8({name}), '')"
                for name in ("role", "text")
            }
        ),
    )
    trimmed = f"trim(TRAILING {literal(_WHITE_SPACE)} FROM text)"
    is_complete = " OR ".join(
        f"endswith({trimmed}, '{mark}')" for mark in _SENTENCE_ENDS
    )
    return derive_columns(
        rows,
        flaw=f"CASE WHEN {is_complete} THEN NULL WHEN {trimmed} = '' THEN 'blank' ELSE 'truncated' END",
    )


def _fault_expr(flaw: str, is_duplicate: str) -> str:
    return (
        f"if({is_duplicate} AND {flaw} IS DISTINCT FROM 'blank', 'duplicate', {flaw})"
    )


def _shape_expr(roles: str) -> str:
    """Build SQL that encodes a part's shape from ``roles``, ``faults`` and ``after`` (the next part's first turn)."""
    role_index = (
        "coalesce(nullif(array_position(array('s', 'u', 'a'), left(role, 1)), 0), 4)"
    )
    symbol = f"substr(if(fault <=> 'truncated', 'SUAO', 'suao'), int({role_index}), 1)"
    symbols = f"zip_with({roles}, faults, (role, fault) -> if(fault IN ('blank', 'duplicate'), '{MUST_GO}', {symbol}))"
    return f"concat(array_join({symbols}, ''), if(after IS NULL, '{END}', ''))"


def _split_by_length(
    rows: DataFrame, long_conversations: DataFrame, n_long: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into short and long conversations, broadcasting the longest ones' keys to avoid a skewed shuffle."""
    longest = broadcast(
        long_conversations.orderBy(desc("count"), "conversation").limit(
            _BROADCAST_CONVERSATIONS
        )
    )
    unmatched, matched = (
        rows.join(longest, "conversation", how) for how in ("anti", "semi")
    )
    if n_long <= _BROADCAST_CONVERSATIONS:
        return unmatched, matched
    return unmatched.join(long_conversations, "conversation", "anti"), matched.union(
        unmatched.join(long_conversations, "conversation", "semi")
    )


def _to_single_parts(rows: DataFrame) -> DataFrame:
    """Aggregate each short conversation into a single part."""
    grouped = (
        derive_columns(rows, copies="1L")
        .groupBy("conversation")
        .agg(*aliased_columns(rows=_SORTED_TURNS_EXPR))
    )
    with_dedup_keys = derive_columns_once(
        grouped, said="arrays_zip(rows.role, rows.text)"
    )
    faults = f"transform(rows, (row, i) -> {_fault_expr('row.flaw', 'array_position(said, said[i]) <= i')})"
    boundary_cols = aliased_columns(
        after="CAST(NULL AS struct<turn: long, role: string>)",
        start=str(OUTSIDE),
        goal=str(OUTSIDE),
    )
    return with_dedup_keys.select(
        "conversation",
        "rows",
        *aliased_columns(part="0L", faults=faults),
        *boundary_cols,
    )


def _split_into_parts(
    rows: DataFrame, lattice: TurnLattice, part_turns: int
) -> DataFrame:
    """Globally sort long conversations and split them into parts, collapsing identical rows into a ``copies`` count."""
    deduplicated = rows.groupBy(*rows.columns).agg(*aliased_columns(copies="count(*)"))
    sort_key = ("conversation", "turn", "role")
    sorted_rows = deduplicated.repartitionByRange(
        *sort_key, F.expr("left(text, 64)")
    ).sortWithinPartitions(*sort_key, "text")
    indexed = materialise(
        derive_columns(
            sorted_rows,
            place="monotonically_increasing_id()",
            digest="unhex(sha2(text, 256))",
        )
    )
    indexed = derive_columns(indexed, stretch=f"place div {part_turns}")
    chunk_key = ["conversation", "stretch"]

    dedup_key = ["conversation", "role", "digest"]
    min_position = (F.min, col("place"))
    with_first_seen = with_group_totals(
        indexed.drop("text"), dedup_key, xxhash64("place"), earliest=min_position
    )
    aggregations = aliased_columns(
        task=f"shiftright(min(place), {_POSITION_BITS})",
        roles=collect_ordered("role", "place"),
        faults=collect_ordered(_fault_expr("flaw", "place > earliest"), "place"),
        first="min(struct(turn, role))",
    )
    summaries = materialise(with_first_seen.groupBy(chunk_key).agg(*aggregations))
    numbered = materialise(
        with_prefix_sum(summaries, "part", lit(1), *chunk_key, cell=col("task"))
    )
    with_next = numbered.join(
        numbered.selectExpr("conversation", "part - 1 AS part", "first AS after"),
        _PART_KEY,
        "left",
    )

    transitions = _make_arrow_udf(lattice.crossing, _TRANSITION_TYPE, remember=True)(
        F.expr(_shape_expr("roles"))
    )
    n_parts = numbered.agg(F.max("part")).first()[0] + 1
    boundaries = _find_boundary_states(
        repartition_across_cores(with_next, *_PART_KEY).select(
            *_PART_KEY, transitions.alias("crossing")
        ),
        n_parts,
        part_turns,
    )
    part_metadata = with_next.join(boundaries, _PART_KEY).select(
        *chunk_key, "part", "faults", "after", "start", "goal"
    )
    return (
        indexed.groupBy(chunk_key)
        .agg(*aliased_columns(rows=_SORTED_TURNS_EXPR))
        .join(part_metadata.hint("merge"), chunk_key)
        .drop("stretch")
    )


def _find_boundary_states(crossings: DataFrame, n_parts: int, width: int) -> DataFrame:
    """Find each part's entry and exit states on the shortest path, recursing over groups of ``width`` parts."""
    members = crossings.selectExpr(
        "conversation", "part AS member", f"part div {width} AS part", "crossing"
    )
    groups = members.groupBy(_PART_KEY).agg(
        *aliased_columns(layers=collect_ordered("crossing", "member"))
    )
    if n_parts <= width:
        groups = derive_columns(groups, start=str(OUTSIDE), goal=str(OUTSIDE))
    else:
        groups = materialise(groups)
        group_transitions = groups.select(
            *_PART_KEY,
            _make_arrow_udf(_compose_transitions, _TRANSITION_TYPE)("layers").alias(
                "crossing"
            ),
        )
        groups = groups.join(
            _find_boundary_states(group_transitions, ceil(n_parts / width), width),
            _PART_KEY,
        )
    boundaries = _make_arrow_udf(
        _path_boundary_states, "array<struct<start: int, goal: int>>"
    )("layers", "start", "goal")
    exploded = groups.select(*_PART_KEY, posexplode(boundaries).alias("member", "ends"))
    return exploded.selectExpr(
        "conversation", f"part * {width} + member AS part", "ends.*"
    )


def _as_layers(crossings: list) -> list[Layer]:
    return [[[Arc(**arc) for arc in arcs] for arcs in layer] for layer in crossings]


def _compose_transitions(crossings: list) -> Layer:
    return collapse_layers(_as_layers(crossings))


def _path_boundary_states(
    crossings: list, start: int, goal: int
) -> list[tuple[int, int]]:
    return list(
        pairwise(
            [
                start,
                *(
                    arc.head
                    for arc in shortest_path(_as_layers(crossings), start, goal)
                ),
            ]
        )
    )


def _apply_edits(parts: DataFrame, lattice: TurnLattice) -> DataFrame:
    """Compute and apply each part's edits. Extra ``copies`` of a row are recorded as deletions right after it."""
    plan_type = "struct<cost: long, steps: array<struct<edit: string, place: int, role: string>>>"
    plan = _make_arrow_udf(lattice.edits, plan_type, remember=True)(
        F.expr(_shape_expr("rows.role")), "start", "goal"
    )
    turn_roles = "transform(rows, row -> struct(row.turn, row.role))"
    with_plan = derive_columns_once(
        parts.withColumn("plan", plan),
        next=f"array_append(slice({turn_roles}, 2, size(rows)), after)",
    )

    def sum_over_rows(expr: str) -> str:
        return total(f"transform(rows, (row, i) -> coalesce({expr}, 0))", "0L")

    edit = struct(
        edit="step.edit",
        turn="get(rows, step.place).turn",
        role="coalesce(step.role, get(rows, step.place).role)",
        text="coalesce(get(rows, step.place).text, '')",
        fault="get(faults, step.place)",
    )
    edit_codes = "concat(step.edit, repeat('D', int(coalesce(get(rows, step.place).copies, 1) - 1)))"
    output_cols = aliased_columns(
        gaps=sum_over_rows("greatest(try_subtract(next[i].turn, row.turn) - 1, 0)"),
        blank=sum_over_rows("if(faults[i] <=> 'blank', row.copies, 0)"),
        duplicate=sum_over_rows(
            "CASE faults[i] WHEN 'blank' THEN 0 WHEN 'duplicate' THEN row.copies ELSE row.copies - 1 END"
        ),
        truncated=sum_over_rows("int(faults[i] = 'truncated')"),
        illegal=sum_over_rows(
            "row.copies - 1 + int((concat(left(row.role, 1), left(next[i].role, 1)) IN ('su', 'ua', 'au')) IS FALSE)"
        ),
        cost=f"plan.cost + {lattice.costs.delete} * {sum_over_rows('row.copies - 1')}",
        audit=f"array_join(transform(plan.steps, step -> {edit_codes}), '')",
        edits=f"transform(plan.steps, step -> {edit})",
    )
    return with_plan.select(
        *aliased_columns(conv_id="try_cast(conversation AS long)"), "part", *output_cols
    )


def _make_arrow_udf(
    function: Callable, return_type: str, remember: bool = False
) -> Callable[..., Column]:
    """Wrap a row-wise function as an Arrow UDF. With ``remember``, results are memoised within each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def solve_lattices(*columns: pa.Array) -> pa.Array:
        solve = cache(function) if remember else function
        return pa.array(
            [solve(*row) for row in zip(*(column.to_pylist() for column in columns))],
            arrow_type,
        )

    return arrow_udf(solve_lattices, return_type)
