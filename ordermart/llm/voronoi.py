"""Voronoi partitioning of sets by Jaccard distance, within a single task.

A region has *home* members and *replicas*, and must find the links between its home members and
all its members. Splitting it around pivots assigns each home member to its nearest pivot. By the
triangle inequality, a set can have a match in another pivot's region only if that pivot is at most
twice the distance threshold further away than its own; within that window it is replicated to that
region. See Jacox and Samet, "Metric Space Similarity Joins" (2008), and Das Sarma et al.,
"ClusterJoin" (2014).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ordermart.llm.batches import flatten_lists, lengths_to_offsets, concat_ranges

NUM_PIVOTS = 8
# Widen the replication window by this margin so that rounding errors cannot drop a link.
WINDOW_MARGIN = 1e-9


@dataclass(frozen=True)
class LinkRule:
    """The minimum `similarity` for two sets to be linked.

    Unless `all_links` is set, links between already connected sets may be omitted.
    """

    similarity: Fraction
    all_links: bool


class VoronoiCell(NamedTuple):
    """A pivot's region. Its `settled` members are known to be in the same connected component."""

    members: np.ndarray
    home: np.ndarray
    settled: np.ndarray


class Links(NamedTuple):
    pivot: int
    partners: np.ndarray
    similarities: np.ndarray


class SetCollection:
    """A collection of non-empty sets of numbers, indexed by row."""

    def __init__(self, lists: pa.ChunkedArray):
        values, offsets = flatten_lists(lists)
        encoded = pa.array(values).dictionary_encode()
        self.sizes = np.diff(offsets)
        self._starts = offsets[:-1]
        self._elements = encoded.indices.to_numpy()
        self._marks = np.zeros(len(encoded.dictionary), np.int32)

    def overlaps(self, pivots: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pivot with each of the rows."""
        elements = self._elements[
            concat_ranges(self._starts[rows], self.sizes[rows])
        ].astype(np.intp)
        row_starts = lengths_to_offsets(self.sizes[rows])[:-1]
        intersection = np.zeros((len(pivots), len(rows)), np.int64)
        for counts, start, size in zip(
            intersection, self._starts[pivots], self.sizes[pivots]
        ):
            pivot_elements = self._elements[start : start + size]
            self._marks[pivot_elements] = 1
            counts[:] = np.add.reduceat(
                self._marks[elements], row_starts, dtype=np.int32
            )
            self._marks[pivot_elements] = 0
        return intersection


def split(
    sets: SetCollection,
    pivots: np.ndarray,
    members: np.ndarray,
    is_home: np.ndarray,
    rule: LinkRule,
) -> tuple[list[Links], list[VoronoiCell]]:
    """Return all links of the pivots and one cell per pivot. The cells exclude the pivots."""
    rows = np.concatenate([pivots, members])
    n_pivots = len(pivots)
    intersection = sets.overlaps(pivots, rows)
    union = sets.sizes[pivots, None] + sets.sizes[rows] - intersection
    is_linked = (
        intersection * rule.similarity.denominator >= union * rule.similarity.numerator
    )
    similarity = intersection / union
    upper_triangle = np.triu(is_linked, 1)
    links = [
        Links(pivots[i], rows[upper_triangle[i]], similarity[i, upper_triangle[i]])
        for i in range(n_pivots)
    ]

    distance = 1 - similarity[:, n_pivots:]
    nearest_pivot = distance.argmin(axis=0)
    window_width = 2 * float(1 - rule.similarity) + WINDOW_MARGIN
    in_window = distance <= distance.min(axis=0) + window_width
    cells = []
    for i in range(n_pivots):
        is_cell_home = is_home & (nearest_pivot == i)
        # Linked home members are in each other's windows, so only one needs to be replicated.
        in_cell = is_cell_home | (in_window[i] & (~is_home | (nearest_pivot > i)))
        is_connected = is_linked[is_linked[i, :n_pivots], n_pivots:].any(axis=0) & (
            not rule.all_links
        )
        cells.append(
            VoronoiCell(members[in_cell], is_cell_home[in_cell], is_connected[in_cell])
        )
    return links, cells


def self_join_region(
    sets: SetCollection, is_home: np.ndarray, rule: LinkRule
) -> list[Links]:
    """Find a region's links by splitting it repeatedly.

    Stops when every home member has been a pivot or has no remaining candidates.
    """
    results = []
    component_ids = np.arange(len(is_home))
    pending = [
        VoronoiCell(np.arange(len(is_home)), is_home, np.zeros(len(is_home), bool))
    ]
    while pending:
        members, is_home, is_connected = pending.pop()
        # Only links with an endpoint outside the known component can merge components.
        if (~is_connected).sum() < is_home.sum():
            is_home = ~is_connected
        if len(members) < 2 or not is_home.any():
            continue
        is_pivot = is_home & (
            np.cumsum(is_home) <= min(NUM_PIVOTS, math.isqrt(is_home.sum()))
        )
        links, cells = split(
            sets, members[is_pivot], members[~is_pivot], is_home[~is_pivot], rule
        )
        results += (
            links
            if rule.all_links
            else [
                _merge_components(pivot_links, component_ids) for pivot_links in links
            ]
        )
        pending += cells
    return results


def links_to_table(links: list[Links], ids: np.ndarray) -> pa.Table:
    """Convert links to an edge table (`a`, `b`, `similarity`), mapping row indices to set ids."""
    pivot_ids = [
        ids[pivot_links.pivot].repeat(len(pivot_links.partners))
        for pivot_links in links
    ]
    return pa.table(
        {
            "a": np.concatenate([ids[:0], *pivot_ids]),
            "b": np.concatenate(
                [ids[:0], *(ids[pivot_links.partners] for pivot_links in links)]
            ),
            "similarity": np.concatenate(
                [[], *(pivot_links.similarities for pivot_links in links)]
            ),
        }
    )


def _merge_components(links: Links, component_ids: np.ndarray) -> Links:
    """Merge linked components into the pivot's in place; return one link per merged component."""
    linked_components, first_indices = np.unique(
        component_ids[links.partners], return_index=True
    )
    first_indices = first_indices[linked_components != component_ids[links.pivot]]
    if len(first_indices):
        component_ids[np.isin(component_ids, linked_components)] = component_ids[
            links.pivot
        ]
    return Links(
        links.pivot, links.partners[first_indices], links.similarities[first_indices]
    )
