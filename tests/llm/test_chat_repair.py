"""Tests for conversation repair against a reference search. All conversations are synthetic."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain_repair
from tests.llm.support import EDGE_CASE_TEXTS, table, collect_sorted_tuples
from tests.support.tables import setting
from voxelmill.llm import auction, chat_repair
from voxelmill.llm.auction import Arc
from voxelmill.llm.chat_repair import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from voxelmill.llm.turn_lattice import END, OUTSIDE, EditCosts, TurnLattice
from voxelmill.sinks.store import materialise

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

arcs = st.lists(
    st.builds(Arc, st.integers(0, 2), st.integers(0, 3), st.just("")),
    unique_by=lambda arc: arc.head,
)
lattices = st.lists(st.lists(arcs, min_size=3, max_size=3), min_size=1, max_size=6)


def all_paths(layers, state):
    """Enumerate all paths from ``state`` in tie-breaking order."""
    if not layers:
        return [[]]
    return [
        [arc, *rest]
        for arc in layers[0][state]
        for rest in all_paths(layers[1:], arc.head)
    ]


def random_turns(rng, conv_id, length):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", None]
    for _ in range(length):
        turn = rng.choice([*range(-3, 2 * length), None])
        content = (
            f"Said {rng.randrange(3 * length)}{rng.choice(['.', '?', '! ', '', ','])}"
        )
        text = rng.choice([content] * 9 + [" \n", None])
        yield from [(conv_id, turn, rng.choice(roles), text)] * rng.choice(
            [1] * 12 + [2, 5]
        )


@settings(deadline=None, database=None)
@given(lattices, st.integers(0, 2), st.integers(0, 2))
def test_auction_finds_first_shortest_path_and_prices_certify_optimality(
    layers, start, goal
):
    paths = [path for path in all_paths(layers, start) if path[-1].head == goal]
    best_path = min(paths, key=lambda path: sum(arc.cost for arc in path), default=None)
    assert auction.shortest_path(layers, start, goal) == best_path

    prices = auction.initial_prices(layers, goal)
    if auction.run_auction(layers, prices, start):
        assert prices[0][start] == sum(arc.cost for arc in best_path)
    for layer, tail_prices, head_prices in zip(layers, prices, prices[1:]):
        assert all(
            tail_prices[tail] <= arc.cost + head_prices[arc.head]
            for tail in range(3)
            for arc in layer[tail]
        )


@settings(deadline=None, database=None)
@given(lattices, lattices)
def test_nested_layer_collapse_preserves_costs_and_tie_breaking(first, second):
    assert auction.collapse_layers(
        [auction.collapse_layers(first), auction.collapse_layers(second)]
    ) == auction.collapse_layers(first + second)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=9, delete=9, insert=1, truncated=0)]
)
def test_lattice_edits_match_reference_for_all_short_shapes(costs):
    lattice = TurnLattice(costs)
    for shape in (
        shape for length in range(5) for shape in product("suaoUAx", repeat=length)
    ):
        texts = [
            "" if symbol == "x" else f"{index}{'.' * symbol.islower()}"
            for index, symbol in enumerate(shape)
        ]
        cost, steps = lattice.edits("".join(shape) + END, OUTSIDE, OUTSIDE)
        expected = plain_repair.find_min_cost_repair(
            [(symbol.lower(), text) for symbol, text in zip(shape, texts)], costs
        )
        assert (cost, "".join(edit for edit, *_ in steps)) == expected[:2]


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief, and"),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "How can I help?"),
        (5, "user", "Goodbye."),
        (6, "assistant", " \t"),
    ]
    repairs = repair_conversations(
        table(spark, [(1, *row) for row in turns], TURN_SCHEMA)
    )
    # The alternative edit sequences KKDRKDI and KKDIKIKDI cost 11 and 13, respectively.
    assert collect_sorted_tuples(repair_report(repairs).drop("repaired_sha256")) == [
        (1, 2, 1, 1, 1, 3, 11, "KKDIKRD")
    ]
    assert collect_sorted_tuples(repaired_turns(repairs).drop("conv_id")) == [
        (0, "system", "Be brief, and", 0, "K"),
        (1, "user", "Hello?", 1, "K"),
        (2, "assistant", "", None, "I"),
        (3, "user", "How can I help?", 2, "K"),
        (4, "assistant", "Goodbye.", 5, "R"),
    ]


@pytest.mark.parametrize(
    "part_turns, costs",
    [(1000, EditCosts()), (7, EditCosts()), (40, EditCosts(1, 1, 3, 2))],
)
def test_chunked_repair_matches_whole_conversation_repair(
    spark, monkeypatch, part_turns, costs
):
    monkeypatch.setattr(chat_repair, "_BROADCAST_CONVERSATIONS", 3)
    rng = random.Random(0)
    lengths = {
        None: 60,
        -1: 400,
        **{conv_id: rng.randint(1, 15) for conv_id in range(60)},
    }
    rows = [
        row
        for conv_id, length in lengths.items()
        for row in random_turns(rng, conv_id, length)
    ]
    rows += [(100, turn, "user", "") for turn in range(30)] + [
        (100, 30, "system", "Late."),
        (100, 31, "user", "Yes."),
    ]
    rows += [(101, 0, "user", "Again.")] * 300
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        repairs = materialise(
            repair_conversations(
                table(spark, rng.sample(rows, len(rows)), TURN_SCHEMA),
                costs,
                part_turns,
            )
        )
    assert collect_sorted_tuples(
        repair_report(repairs)
    ) == plain_repair.expected_repair_report(rows, costs)
    assert (
        repairs.selectExpr("max(size(filter(edits, e -> e.edit != 'I')))").first()[0]
        <= part_turns
    )

    expected = [
        (conv_id, turn, *message)
        for conv_id, turns in plain_repair.group_sorted_turns(rows).items()
        for turn, message in enumerate(
            plain_repair.find_min_cost_repair([row[1:] for row in turns], costs)[2]
        )
    ]
    assert collect_sorted_tuples(
        repaired_turns(repairs), "conv_id", "turn", "role", "text"
    ) == sorted(expected, key=repr)


def test_handles_edge_case_texts_and_roles(spark):
    roles = ["user", "assistant", "", "üser", "User", "sa"]
    rows = [
        (index % 2, index, roles[index % 6], text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, " ", "End.\x0b"])
    ]
    assert collect_sorted_tuples(
        repair_report(repair_conversations(table(spark, rows, TURN_SCHEMA)))
    ) == plain_repair.expected_repair_report(rows)


def test_empty_input_returns_no_rows(spark):
    repairs = repair_conversations(table(spark, [], TURN_SCHEMA))
    assert repair_report(repairs).isEmpty() and repaired_turns(repairs).isEmpty()
