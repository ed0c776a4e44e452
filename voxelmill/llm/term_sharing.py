"""Build a graph of partial sums shared between queries, so that each is computed only once.

A query's score is the sum of its term scores. Each query's terms are sorted from most to least frequently used, so
that common terms are adjacent. Each round replaces the most frequent adjacent pairs with a single union node, as in
Re-Pair compression (Larsson and Moffat 1999). Later rounds merge unions in turn, producing a directed acyclic graph
from terms through shared term sets to queries.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from voxelmill.llm.batches import counts_to_indices
from voxelmill.llm.words import mix64


class Level(NamedTuple):
    """A segmented sum: accumulator ``sums[i]`` adds the segment of earlier ``parts`` that begins at ``starts[i]``."""

    sums: np.ndarray
    starts: np.ndarray
    parts: np.ndarray


@dataclass(frozen=True)
class SharingGraph:
    """A graph of score accumulators, indexed with queries first and shared term sets after them.

    ``terms[i]`` adds its postings to the accumulator ``term_sums[i]``. The ``levels`` then combine accumulators.
    """

    n_queries: int
    n_shared: int
    terms: np.ndarray
    term_sums: np.ndarray
    levels: tuple[Level, ...]

    @property
    def n_additions(self) -> int:
        """Number of vector additions per evaluation. Without sharing, there would be one per term of every query."""
        return len(self.terms) + sum(len(level.parts) for level in self.levels)

    def scores(
        self, bounds: np.ndarray, docs: np.ndarray, term_scores: np.ndarray, n_docs: int
    ) -> np.ndarray:
        """Return the query-by-document score matrix. The postings of term ``t`` span ``bounds[t]:bounds[t + 1]``."""
        sums = np.zeros((self.n_queries + self.n_shared, n_docs), np.int64)
        edge, offset = counts_to_indices(np.diff(bounds)[self.terms])
        posting = bounds[self.terms][edge] + offset
        np.add.at(
            sums.ravel(),
            (self.term_sums * n_docs)[edge] + docs[posting],
            term_scores[posting],
        )
        for level in self.levels:
            sums[level.sums] += np.add.reduceat(sums[level.parts], level.starts)
        return sums[: self.n_queries]


def mine_shared_sets(queries: np.ndarray, terms: np.ndarray) -> SharingGraph:
    """Build the graph from distinct (query, term) pairs. Query and term ids must each be contiguous from 0."""
    n_queries = queries.max() + 1
    n_terms = terms.max() + 1
    query_set_hashes = np.zeros(n_terms, np.uint64)
    np.add.at(query_set_hashes, terms, mix64(queries.astype(np.uint64) + 1))
    order = np.lexsort(
        (terms, query_set_hashes[terms], -np.bincount(terms)[terms], queries)
    )
    query_ids = queries[order]
    nodes = terms[order].astype(np.int64)

    # Node ids cover terms, then queries, then unions. Each round adds edges from its unions to their two children.
    n_nodes, rounds = n_terms + n_queries, []
    while len(starts := _select_merge_pairs(query_ids, nodes)):
        pairs, pair_ids = np.unique(
            np.column_stack([nodes[starts], nodes[starts + 1]]),
            axis=0,
            return_inverse=True,
        )
        rounds.append((np.repeat(n_nodes + np.arange(len(pairs)), 2), pairs.ravel()))
        nodes[starts] = n_nodes + pair_ids
        query_ids = np.delete(query_ids, starts + 1)
        nodes = np.delete(nodes, starts + 1)
        n_nodes = n_nodes + len(pairs)
    return _inline_unshared_unions(
        [*rounds, (n_terms + query_ids, nodes)], n_terms, n_queries, n_nodes
    )


def _select_merge_pairs(query_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return start indices of adjacent pairs that outrank their overlapping pairs by support in multiple queries."""
    starts = np.flatnonzero(query_ids[:-1] == query_ids[1:])
    _, pair_ids, support = np.unique(
        nodes[starts] << 32 | nodes[starts + 1], return_inverse=True, return_counts=True
    )
    # Break ties pseudo-randomly so that a long run shared by two queries merges at many positions per round.
    priority = np.zeros(len(nodes) + 1, np.int64)
    priority[starts] = (
        support * len(support) + np.random.default_rng(0).permutation(len(support))
    )[pair_ids]
    is_local_max = (priority[starts] > priority[starts - 1]) & (
        priority[starts] > priority[starts + 1]
    )
    return starts[
        is_local_max
        & (np.bincount(pair_ids[is_local_max], minlength=len(support))[pair_ids] > 1)
    ]


def _inline_unshared_unions(
    rounds: list[tuple], n_terms: int, n_queries: int, n_nodes: int
) -> SharingGraph:
    """Build the graph, inlining each single-parent union into its parent because it needs no accumulator."""
    parents, children = np.hstack(rounds)
    depth = np.zeros(n_nodes, np.int64)
    target = np.arange(n_nodes)
    for round_index, (round_parents, _) in enumerate(rounds):
        depth[round_parents] = round_index
    is_unshared = (children >= n_terms) & (np.bincount(children)[children] == 1)
    target[children[is_unshared]] = parents[is_unshared]
    accumulator = np.cumsum(target == np.arange(n_nodes)) - 1 - n_terms
    while (target[target] != target).any():
        target = target[target]
    parents, children = np.unique(
        [target[parents[~is_unshared]], children[~is_unshared]], axis=1
    )

    is_term, levels = children < n_terms, []
    for round_index in np.unique(depth[parents[~is_term]]):
        edges = ~is_term & (depth[parents] == round_index)
        levels.append(
            Level(
                *np.unique(accumulator[parents[edges]], return_index=True),
                accumulator[children[edges]],
            )
        )
    n_shared = int(accumulator[-1] + 1 - n_queries)
    return SharingGraph(
        int(n_queries),
        n_shared,
        children[is_term],
        accumulator[parents[is_term]],
        tuple(levels),
    )
