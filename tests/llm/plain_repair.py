"""Reference conversation repair using best-first search over single edits, one whole conversation at a time."""

import hashlib
import heapq
from collections import defaultdict
from itertools import pairwise

from voxelmill.llm.turn_lattice import EditCosts

# Maps the previous role's initial to the initials of the roles allowed to follow it.
ROLE_TRANSITIONS = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}


def detect_faults(messages: list[tuple[str, str]]) -> list[str | None]:
    faults, seen = [], set()
    for role, text in messages:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        if not last_char:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if last_char in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    messages: list[tuple[str, str]], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and resulting turns of the minimum-cost repair."""
    faults = detect_faults(messages)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, position, repaired = heapq.heappop(queue)
        last_initial = repaired[-1][0][0] if repaired else ""
        if position == len(messages) and last_initial in ("", "a"):
            return cost, audit, repaired
        if (position, last_initial) in visited:
            continue
        visited.add((position, last_initial))
        next_role = "assistant" if last_initial == "u" else "user"
        heapq.heappush(
            queue,
            (cost + costs.insert, audit + "I", position, (*repaired, (next_role, ""))),
        )
        if position < len(messages):
            heapq.heappush(
                queue, (cost + costs.delete, audit + "D", position + 1, repaired)
            )
            if faults[position] in (None, "truncated"):
                (role, text), keep_cost = messages[position], cost + costs.truncated * (
                    faults[position] is not None
                )
                heapq.heappush(
                    queue,
                    (
                        keep_cost + costs.rerole,
                        audit + "R",
                        position + 1,
                        (*repaired, (next_role, text)),
                    ),
                )
                if role[:1] in ROLE_TRANSITIONS[last_initial]:
                    heapq.heappush(
                        queue,
                        (
                            keep_cost,
                            audit + "K",
                            position + 1,
                            (*repaired, (role, text)),
                        ),
                    )


def group_sorted_turns(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return conversations


def expected_repair_report(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> list[tuple]:
    """Return the expected ``repair_report`` output for ``(conv_id, turn, role, text)`` rows."""
    report_rows = []
    for conv_id, turns in group_sorted_turns(rows).items():
        messages, turn_numbers = [row[1:] for row in turns], {
            row[0] for row in turns
        } - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            detect_faults(messages).count(fault)
            for fault in ("blank", "duplicate", "truncated")
        ]
        invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(messages)
        )
        cost, audit, repaired = find_min_cost_repair(messages, costs)
        digest = hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest()
        report_rows.append(
            (conv_id, gaps, *fault_counts, invalid_transitions, cost, audit, digest)
        )
    return sorted(report_rows, key=repr)
