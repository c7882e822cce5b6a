"""Best-fit-decreasing bin packing for any number of items.

Items of equal size are interchangeable, as are bins with equal free space. The plan is therefore
computed from the size histogram, many bins at a time, and its cost depends only on the number of
distinct sizes. Spark then indexes the items by descending size and looks up their placements.
"""

import random
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import lengths_to_offsets
from starloom.llm.columns import with_struct_fields
from starloom.llm.positions import with_global_index
from starloom.sources.scratch import Scratch


class BinRun(NamedTuple):
    """Consecutive bins with the same remaining capacity."""

    room: int
    first: int
    bins: int


class BinFill(NamedTuple):
    """Consecutive bins assigned ``each`` equal-sized items per bin, starting at ``offset``."""

    size: int
    first: int
    bins: int
    each: int
    offset: int


@dataclass
class _Node:
    run: BinRun
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


def _split(node: _Node | None, key: tuple) -> tuple[_Node | None, _Node | None]:
    if node is None:
        return None, None
    if node.run < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge_treaps(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge_treaps(left.right, right)
        return left
    right.left = _merge_treaps(left, right.left)
    return right


class OpenBins:
    """Bin runs ordered by remaining capacity in a treap (randomized binary search tree)."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._priorities = random.Random(0)

    def add(self, run: BinRun) -> None:
        left, right = _split(self._root, run)
        self._root = _merge_treaps(
            _merge_treaps(left, _Node(run, self._priorities.random())), right
        )

    def take_tightest(self, size: int) -> BinRun | None:
        """Pop the run with the least free space that fits ``size``, or return None."""
        node, best = self._root, None
        while node:
            node, best = (
                (node.left, node.run) if node.run.room >= size else (node.right, best)
            )
        return best and self._remove(best)

    def take_roomiest(self) -> BinRun:
        node = self._root
        while node.right:
            node = node.right
        return self._remove(node.run)

    def _remove(self, run: BinRun) -> BinRun:
        left, right = _split(self._root, run)
        self._root = _merge_treaps(left, _split(right, (run.room, run.first + 1))[1])
        return run


def best_fit_decreasing(
    histogram: Mapping[int, int],
    capacity: int,
    first_bin: int = 0,
    max_bins: int | None = None,
) -> list[BinFill]:
    """Assign each item, largest first, to the bin with the least free space that fits it.

    An item that fits no open bin starts a new one, and gets a dedicated bin if over ``capacity``.
    Once ``max_bins`` are open, it overfills the bin with the most free space instead.
    """
    open_bins, fills = OpenBins(), []
    unopened_bins = max_bins or sum(histogram.values())
    for size, count in sorted(histogram.items(), reverse=True):
        while count:
            run = open_bins.take_tightest(size)
            if run is None and unopened_bins:
                required_bins = -(-count // _items_per_bin(size, count, capacity))
                run = BinRun(capacity, first_bin, min(required_bins, unopened_bins))
                first_bin = first_bin + run.bins
                unopened_bins = unopened_bins - run.bins
            run = run or open_bins.take_roomiest()
            items_per_bin = _items_per_bin(size, count, run.room)
            filled_bins = min(run.bins, count // items_per_bin)
            fills.append(
                BinFill(
                    size, run.first, filled_bins, items_per_bin, capacity - run.room
                )
            )
            open_bins.add(
                BinRun(run.room - items_per_bin * size, run.first, filled_bins)
            )
            if filled_bins < run.bins:
                open_bins.add(
                    BinRun(run.room, run.first + filled_bins, run.bins - filled_bins)
                )
            count -= items_per_bin * filled_bins
    return fills


def _items_per_bin(size: int, count: int, free_space: int) -> int:
    """Return how many of ``count`` equal items go into one bin before another is the best fit."""
    return min(count, max(1, free_space // size)) if size else count


def size_histogram(items: DataFrame) -> dict[int, int]:
    """Collect item counts by ``size``. The caller must bound the number of distinct sizes."""
    return dict(items.groupBy("size").count().collect())


def assign_bins(
    items: DataFrame, fills: list[BinFill], tiebreakers: list[str], scratch: Scratch
) -> DataFrame:
    """Add ``bin`` and ``offset`` to materialized ``items`` from the plan for their size histogram.

    Items of equal size are assigned in order of the ``tiebreakers`` columns.
    """
    fill_table = np.array(sorted(fills, key=lambda fill: -fill.size), np.int64).reshape(
        -1, 5
    )
    plan = items.sparkSession.sparkContext.broadcast(fill_table.T)

    @F.arrow_udf("bin long, offset long")
    def lookup_placements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        size, first_bin, num_bins, items_per_bin, offset = plan.value
        starts = lengths_to_offsets(num_bins * items_per_bin)
        for batch in batches:
            positions = batch.to_numpy()
            fill_idx = np.searchsorted(starts, positions, "right") - 1
            bin_idx, item_idx = np.divmod(
                positions - starts[fill_idx], items_per_bin[fill_idx]
            )
            placements = [
                first_bin[fill_idx] + bin_idx,
                offset[fill_idx] + item_idx * size[fill_idx],
            ]
            yield pa.StructArray.from_arrays(placements, ["bin", "offset"])

    indexed = with_global_index(
        items, [F.desc("size"), *tiebreakers], "position", scratch
    )
    return with_struct_fields(indexed, lookup_placements("position")).drop("position")
