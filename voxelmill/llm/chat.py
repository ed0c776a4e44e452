"""Formatting conversations with any chat template, and finding each turn in the result.

The template is a black box. It renders the first turn, the first two turns and so on; what one output adds to the
one before is the new turn's span. Rendering the same prefix with two different stand-ins for the new turn's content
shows where in that span the content lies. If an output does not begin with the one before, the template has
*rewritten history*, as those do that drop the reasoning of earlier answers.
"""

from collections import deque
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxelmill.functions.shuffles import repartition_across_cores
from voxelmill.llm.batches import split_batches_by_bytes, sanitize_text
from voxelmill.llm.chat_templates import Message, Template, render_instructions
from voxelmill.llm.ranking import with_prefix_sum
from voxelmill.sinks.store import materialise

_SPAN_FIELDS = "role: string, start: long, end: long, content_start: long, content_end: long, in_loss: boolean"
_PART_SCHEMA = f"conv_id long, segment long, part long, text string, spans array<struct<{_SPAN_FIELDS}>>, rewrites_history boolean"
_MAX_LONG = 2**63 - 1
_NUMBERS_PER_CELL = 1024
_BATCH_BYTES = 4 << 20
_SPAN_BYTES = 256


def format_chats(
    turns: DataFrame,
    template: Template = render_instructions,
    loss_roles: Collection[str] = ("assistant",),
    window: int = 32,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, ``segment``, ``part``, ``text``, ``spans`` and ``rewrites_history``. ``spans`` gives, in
    code points of that row's text, where each turn and its content start and end, and whether the loss covers it.

    Every turn is rendered behind all turns before it, so a conversation is one task's work and usually one row. Where
    the template rewrites history, a new part begins: it has ``rewrites_history`` set and repeats the history as
    rewritten, with spans for its new turns only. Each turn is thus trained on once, in the context in which a model
    would have produced it.

    If the template declares that it ``looks_back`` only so far, as the default one does, a long conversation is cut
    into segments of ``window`` turns, which different tasks render. In the order of ``segment`` and ``part``, their
    texts join up to the whole. A template that is seen to break its promise raises a ``ValueError``.

    A null role or text is empty. Turns without a number come last, equal numbers are ordered by role and text, and
    repeated rows are all kept. Rows without ``conv_id`` form one conversation. Long texts are kept whole. An empty
    table gives no rows, and other columns are ignored.
    """
    rows = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        col("turn").cast("long").alias("turn"),
        sanitize_text(col("role")).alias("role"),
        sanitize_text(col("text")).alias("content"),
    )
    look_back = getattr(template, "look_back", None)
    if look_back is None:
        window = None
        both = rows.selectExpr("*", "0L AS segment", "false AS is_history")
    else:
        window = max(window, look_back)
        both = _assign_segments(rows, window, look_back)
    in_order = repartition_across_cores(
        both, "conv_id", "segment"
    ).sortWithinPartitions(
        "conv_id", "segment", asc_nulls_last("turn"), "role", "content"
    )
    schema = StructType.fromDDL(_PART_SCHEMA)
    render = partial(
        _render_segment, template, frozenset(loss_roles), window, look_back
    )
    return in_order.mapInArrow(
        partial(_render_batches, render=render, schema=to_arrow_schema(schema)), schema
    )


def locate_turns(
    template: Template,
    history: Sequence[Message],
    messages: Sequence[Message],
    loss_roles: Collection[str],
) -> Iterator[dict]:
    """Render ``messages`` one more at a time behind ``history``, and give the parts that ``format_chats`` describes."""
    said = list(history)
    previous = template(said) if said else ""
    origin, spans, rewritten = len(previous), [], False
    for message in messages:
        current = template([*said, message])
        start = len(previous)
        if not current.startswith(previous):
            if spans:
                yield {
                    "text": previous[origin:],
                    "spans": spans,
                    "rewrites_history": rewritten,
                }
            origin, spans, rewritten, start = (
                0,
                [],
                True,
                _common_prefix_length(previous, current),
            )
        content_start, content_end = _content_span(
            template, said, message["role"], len(current)
        )
        edges = {
            "start": start,
            "end": len(current),
            "content_start": content_start,
            "content_end": content_end,
        }
        span = {name: edge - origin for name, edge in edges.items()}
        spans.append(
            span | {"role": message["role"], "in_loss": message["role"] in loss_roles}
        )
        said.append(message)
        previous = current
    yield {"text": previous[origin:], "spans": spans, "rewrites_history": rewritten}


def _content_span(
    template: Template, said: list[Message], role: str, length: int
) -> tuple[int, int]:
    """What two renderings that differ in one letter of content share at either end is the template's own."""
    one, other = (
        template([*said, {"role": role, "content": letter}]) for letter in "ab"
    )
    head = _common_prefix_length(one, other)
    tail = _common_prefix_length(one[:head:-1], other[:head:-1])
    return min(head, length), max(length - tail, min(head, length))


def _common_prefix_length(one: str, other: str) -> int:
    """The length of the common prefix, by bisection, which leaves the comparing of characters to compiled code."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if one.startswith(other[low:middle], low)
            else (low, middle - 1)
        )
    return low


def _assign_segments(rows: DataFrame, window: int, look_back: int) -> DataFrame:
    """Cut by the position of a turn's number among the conversation's. A segment's last turns also go to the next."""
    key = expr(
        f"struct(struct(conv_id) AS conversation, coalesce(turn, {_MAX_LONG}) AS number)"
    )
    numbers = rows.select(key.alias("key")).select("key.*").distinct()
    cell = expr(f"number div {_NUMBERS_PER_CELL}")
    ranked = with_prefix_sum(
        numbers, "position", lit(1), "conversation", "number", cell=cell
    )
    # Few turns come this late. Written down, their number is known, and the texts need not move for the join.
    late = ranked.where(f"position >= {window - look_back}")
    late = materialise(
        late.selectExpr("struct(conversation, number) AS key", "position")
    )
    own, onward = (
        f"coalesce((position + {ahead}) div {window}, 0)" for ahead in (0, look_back)
    )
    placed = rows.join(late, key == col("key"), "left")
    segments = placed.selectExpr("*", f"explode(sequence({own}, {onward})) AS segment")
    return segments.selectExpr(
        *rows.columns, "segment", f"segment > {own} AS is_history"
    )


def _render_segment(
    template: Template,
    loss_roles: frozenset,
    window: int | None,
    look_back: int | None,
    rows: Iterator[dict],
) -> Iterator[dict]:
    history: deque[Message] = deque(maxlen=look_back)
    for is_history, stretch in groupby(rows, itemgetter("is_history")):
        messages = ({"role": row["role"], "content": row["content"]} for row in stretch)
        while taken := list(islice(messages, window)):
            if not is_history:
                if look_back and (history or len(taken) == window):
                    _validate_look_back(template, [*history, *taken], look_back)
                yield from locate_turns(template, history, taken, loss_roles)
            history.extend(taken)


def _validate_look_back(
    template: Template, said: list[Message], look_back: int
) -> None:
    """The text of these turns must be what each adds behind its ``look_back`` turns alone."""
    pieces = [template(said[:look_back])]
    for start in range(len(said) - look_back):
        before = said[start : start + look_back]
        pieces.append(
            template([*before, said[start + look_back]]).removeprefix(template(before))
        )
    if "".join(pieces) != template(said):
        raise ValueError(
            f"the template rewrites history or looks back further than its declared {look_back} turns"
        )


def _render_batches(
    batches: Iterator[pa.RecordBatch], render: Callable, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        batch.to_pylist()
        for batch in split_batches_by_bytes(batches, "content", _BATCH_BYTES)
    )
    pending, size = [], 0
    for (conv_id, segment), members in groupby(rows, itemgetter("conv_id", "segment")):
        for number, part in enumerate(render(members)):
            pending.append(
                part | {"conv_id": conv_id, "segment": segment, "part": number}
            )
            size += len(part["text"]) + _SPAN_BYTES * len(part["spans"])
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pending, schema)
                pending, size = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)
