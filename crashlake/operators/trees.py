"""A regression tree grown level-wise from histograms per node and value. Used by both forests and boosting."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

TREE_SCHEMA = (
    "slot array<int>, cut array<double>, `left` array<int>, value array<double>, `rows` array<int>, "
    "gain array<double>, listed array<long>"
)
# Categories are sorted by mean target, smoothed toward the node mean by this weight so rare ones sort in the middle.
_LEVEL_SMOOTHING = 10.0
_MIN_GAIN = 1e-7
# Approximate batch size, chosen so that intermediate arrays stay in the CPU cache.
_ROWS_AT_ONCE = 1 << 16
# A dense (node, value) lookup table replaces sorting and searching, unless it would be too large or too sparse.
_MAX_TABLE, _MAX_ENTRIES_PER_USE = 1 << 22, 64
_LEVELS_PER_BATCH = 4


class Tree(NamedTuple):
    """A tree stored as per-node arrays. Leaves have ``slot`` -1; other nodes have children ``left`` and ``left + 1``.

    Numeric values up to and including ``cut`` go left. A NaN ``cut`` marks a categorical split, whose left categories
    are encoded in ``listed`` as category * num_nodes + node. All other categories, including unseen ones, go to the
    right child, which is the larger one.
    """

    slot: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    rows: np.ndarray
    gain: np.ndarray
    listed: np.ndarray

    def goes_left(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return a mask of the values routed to the left child of their node."""
        thresholds = self.cut[nodes]
        is_left = values <= thresholds
        cat_idx = np.flatnonzero(np.isnan(thresholds))
        if len(cat_idx):
            keys = values[cat_idx].astype(np.int64) * len(self.slot) + nodes[cat_idx]
            is_left[cat_idx] = (
                self.listed.take(np.searchsorted(self.listed, keys), mode="clip")
                == keys
            )
        return is_left

    def predict(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        nodes = np.zeros(len(vectors), np.int64)
        active_rows = np.arange(len(vectors))
        while len(active_rows := active_rows[self.slot[nodes[active_rows]] >= 0]):
            current = nodes[active_rows]
            nodes[active_rows] = self.left[current] + ~self.goes_left(
                current, vectors[active_rows, self.slot[current]]
            )
        return self.value[nodes]


class TreeParams(NamedTuple):
    """Tree hyperparameters. ``ridge`` is the L2 penalty on node values.

    Each node's split candidates are the ``always_offered`` feature slots plus ``slots_per_split`` random ones.
    """

    max_depth: int
    min_leaf: int
    slots_per_split: int
    ridge: float = 1e-9
    always_offered: tuple[int, ...] = ()


def predict_ensemble(trees: Iterable[Tree], vectors: np.ndarray) -> np.ndarray:
    """Sum the trees' predictions for each row, in tree order."""
    binned = _BinnedFeatures(vectors)
    return sum(binned.predict(tree) for tree in trees)


class _BinnedFeatures:
    """Features with one bin per distinct value, ordered by slot and value. ``codes`` are bin offsets within a slot."""

    def __init__(self, vectors: np.ndarray):
        values = [np.unique(column) for column in vectors.T]
        self.vectors = vectors
        self.values = np.concatenate(values)
        self.sizes = np.array(list(map(len, values)))
        self.starts, self.slots = np.cumsum(self.sizes) - self.sizes, np.arange(
            len(values)
        ).repeat(self.sizes)
        # The extra column serves slot -1 (leaves). It is 0 in every row, so a leaf needs only one lookup table entry.
        self.codes = np.zeros(
            (len(vectors), len(values) + 1), np.min_scalar_type(self.sizes.max())
        )
        for slot, distinct in enumerate(values):
            self.codes[:, slot] = np.searchsorted(distinct, vectors[:, slot])

    def predict(self, tree: Tree) -> np.ndarray:
        """Predict like ``Tree.predict``, but evaluate each split once per distinct value instead of once per row."""
        num_rows = len(self.vectors)
        is_internal = tree.slot >= 0
        sizes = np.where(is_internal, self.sizes[tree.slot], 1)
        if sizes.sum() > min(_MAX_TABLE, _MAX_ENTRIES_PER_USE * num_rows):
            return tree.predict(self.vectors)
        node_offsets = np.cumsum(sizes) - sizes
        child_lookup = self._children(
            tree, sizes, node_offsets - is_internal * self.starts[tree.slot]
        )
        column = tree.slot.astype(np.int64) % self.codes.shape[1]
        depth = 0
        num_visited = 1
        cum_splits = np.cumsum(is_internal)
        while num_visited < len(is_internal):
            depth = depth + 1
            num_visited = 1 + 2 * cum_splits[num_visited - 1]

        leaves = np.empty(num_rows, np.int64)
        for start in range(0, num_rows, _ROWS_AT_ONCE):
            rows = np.arange(start, min(start + _ROWS_AT_ONCE, num_rows))
            nodes = np.zeros(1, np.int64)
            row_offsets = rows * self.codes.shape[1]
            for level in range(depth):
                if level > _LEVELS_PER_BATCH and level % _LEVELS_PER_BATCH == 0:
                    leaves[rows], active = nodes, np.flatnonzero(
                        is_internal.take(nodes)
                    )
                    rows = rows.take(active)
                    row_offsets = row_offsets.take(active)
                    nodes = nodes.take(active)
                nodes = child_lookup.take(
                    node_offsets.take(nodes)
                    + self.codes.take(column.take(nodes) + row_offsets)
                )
            leaves[rows] = nodes
        return tree.value.take(leaves)

    def _children(
        self, tree: Tree, sizes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Build a lookup table from ``offsets[node] + bin`` to the child node. Leaves map to themselves."""
        values = self.values.take(np.arange(sizes.sum()) - offsets.repeat(sizes))
        is_left = values <= np.where(tree.slot < 0, np.nan, tree.cut).repeat(sizes)
        category, node = np.divmod(tree.listed, len(sizes))
        # Complex numbers sort by real part first, so they act as composite (slot, value) keys.
        bin_keys = _pack_complex(self.slots, self.values)
        search_keys = _pack_complex(tree.slot[node], category)
        bin_idx = np.searchsorted(bin_keys, search_keys)
        is_left[
            (offsets[node] + bin_idx)[
                bin_keys.take(bin_idx, mode="clip") == search_keys
            ]
        ] = True
        return (
            np.where(tree.slot < 0, np.arange(len(sizes)), tree.left + 1).repeat(sizes)
            - is_left
        )


class _NodeBatch(NamedTuple):
    """Consecutive nodes of one tree level. ``rows`` is grouped by node, and ``counts`` holds each node's row count."""

    rows: np.ndarray
    counts: np.ndarray
    offered: np.ndarray

    def blocks(self) -> Iterator[_NodeBatch]:
        """Yield the nodes in batches of about ``_ROWS_AT_ONCE`` rows. A large node gets its own batch."""
        bounds = np.append(0, np.cumsum(self.counts))
        is_large = self.counts > _ROWS_AT_ONCE // 2
        starts = (
            np.flatnonzero(
                np.diff(bounds[:-1] // _ROWS_AT_ONCE) | is_large[1:] | is_large[:-1]
            )
            + 1
        )
        for start, end in pairwise([0, *starts.tolist(), len(is_large)]):
            yield _NodeBatch(
                self.rows[bounds[start] : bounds[end]],
                self.counts[start:end],
                self.offered[start:end],
            )


class TreeGrower:
    """Grows trees on ``vectors``, whose first ``categorical`` slots hold category indices.

    ``flags`` lists the binary slots. Each target total and its weight are packed into one complex number, so that a
    single pass sums both.
    """

    def __init__(self, vectors: np.ndarray, categorical: int):
        binned = _BinnedFeatures(vectors)
        self.slots = len(binned.sizes)
        self._categorical = categorical
        self.flags = tuple(np.flatnonzero(binned.sizes == 2).tolist())
        self._codes = binned.codes
        self._first_bin = binned.starts
        self._value_of_bin = binned.values
        self._slot_of_bin = binned.slots
        self._places = np.arange(len(vectors)) * self._codes.shape[1]
        self._sum_table = np.zeros(_MAX_TABLE, complex)
        self._count_table = np.zeros(_MAX_TABLE, np.int32)

    def grow(
        self,
        totals: np.ndarray,
        weights: np.ndarray,
        params: TreeParams,
        rng: np.random.Generator,
    ) -> tuple[Tree, np.ndarray]:
        """Fit ``totals / weights`` by weighted least squares. Return the tree and its predictions for weighted rows."""
        stats = _pack_complex(totals, weights)
        rows = np.flatnonzero(weights != 0)
        counts, fitted, levels, first_node = (
            np.array([len(rows)]),
            np.zeros(len(weights)),
            [],
            0,
        )
        while width := len(counts):
            if len(levels) == params.max_depth or counts.max() < 2 * params.min_leaf:
                sums = _sum_by_group(
                    np.arange(width).repeat(counts), stats.take(rows), width
                )
                zeros = np.zeros(width)
                value = sums.real / (sums.imag + params.ridge)
                fitted[rows] = value.repeat(counts)
                levels.append(
                    (
                        zeros - 1,
                        zeros,
                        zeros,
                        value,
                        counts,
                        zeros,
                        zeros[:0],
                        zeros[:0],
                    )
                )
                break
            level, carry = _NodeBatch(
                rows, counts, self._offer(width, params, rng)
            ), np.zeros(1, complex)
            splits = [
                self._split(batch, stats, params, carry, fitted)
                for batch in level.blocks()
            ]
            slot, cut, value, gain, cat_counts, left_cats, rows, child_counts = map(
                np.concatenate, zip(*splits, strict=True)
            )
            left = first_node + width + 2 * np.cumsum(slot >= 0) - 2
            levels.append(
                (
                    slot,
                    cut,
                    left,
                    value,
                    counts,
                    gain,
                    first_node + np.arange(width).repeat(cat_counts),
                    left_cats,
                )
            )
            counts, first_node = child_counts, first_node + width

        slot, cut, left, value, counts, gain, cat_nodes, level = map(
            np.concatenate, zip(*levels, strict=True)
        )
        slot, left, counts = (array.astype(np.int32) for array in (slot, left, counts))
        left_cats = np.sort((level * len(slot) + cat_nodes).astype(np.int64))
        return Tree(slot, cut, left, value, counts, gain, left_cats), fitted

    def _offer(
        self, width: int, params: TreeParams, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the candidate slots for each node. Slots shared by all nodes occupy the same columns."""
        num_fixed = len(params.always_offered)
        if num_fixed + params.slots_per_split >= self.slots:
            return np.broadcast_to(np.arange(self.slots), (width, self.slots))
        sort_keys = rng.random((width, self.slots))
        sort_keys[:, params.always_offered] = np.arange(-num_fixed, 0)
        return sort_keys.argsort(axis=1)[:, : num_fixed + params.slots_per_split]

    def _split(
        self,
        batch: _NodeBatch,
        stats: np.ndarray,
        params: TreeParams,
        carry: np.ndarray,
        fitted: np.ndarray,
    ) -> tuple:
        """Return each node's best split and its children's rows. Only non-empty (node, bin) cells are evaluated.

        ``carry`` holds the cumulative sum across a level's batches, so the tree does not depend on batch boundaries.
        Predictions for rows in nodes that remain leaves are written to ``fitted``.
        """
        rows, counts, candidates = batch
        num_bins = len(self._slot_of_bin)
        node_ids = np.arange(len(counts))
        stats = stats.take(rows)
        node_sums = _sum_by_group(node_ids.repeat(counts), stats, len(counts))
        codes = self._codes.take(rows, axis=0)
        cells, cell_sums, cell_counts = self._cell_sums(batch, codes, stats)
        cell_node = cells // num_bins
        cell_bin = cells - cell_node * num_bins
        slot = self._slot_of_bin.take(cell_bin)
        group = cell_node * self.slots + slot
        cat_idx = np.flatnonzero(slot < self._categorical)
        bounds = np.concatenate(
            ([0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(cells)])
        )
        group_start = bounds[:-1].repeat(bounds[1:] - bounds[:-1])
        node_start = bounds[: -1 : candidates.shape[1]]

        cat_sums = cell_sums.take(cat_idx)
        parent_sums = node_sums.take(cell_node.take(cat_idx))
        mean_residual = (
            cat_sums.real - cat_sums.imag * parent_sums.real / parent_sums.imag
        ) / (cat_sums.imag + _LEVEL_SMOOTHING)
        order = np.arange(len(cells))
        order[cat_idx] = cat_idx.take(
            _pack_complex(group.take(cat_idx), mean_residual).argsort(kind="stable")
        )
        cell_sums, cell_counts, cell_bin = (
            cell_sums.take(order),
            cell_counts.take(order),
            cell_bin.take(order),
        )

        cum_sums = np.concatenate((carry, cell_sums)).cumsum()[1:]
        cum_counts = cell_counts.cumsum()
        carry[0] = cum_sums[-1]
        rows_below = cum_counts - (cum_counts - cell_counts).take(group_start)
        valid_idx = np.flatnonzero(
            (rows_below >= params.min_leaf)
            & (rows_below <= (counts - params.min_leaf).take(cell_node))
        )
        start = group_start.take(valid_idx)
        node = cell_node.take(valid_idx)
        sums_below = cum_sums.take(valid_idx) - (
            cum_sums.take(start) - cell_sums.take(start)
        )
        split_sums = sums_below, node_sums.take(node) - sums_below, node_sums
        scores = [
            sums.real**2 / (np.abs(sums.imag) + params.ridge) for sums in split_sums
        ]
        gain = np.zeros(len(cells))
        gain[valid_idx] = scores[0] + scores[1] - scores[2].take(node)
        max_gain_idx = np.flatnonzero(
            gain == np.maximum.reduceat(gain, node_start).take(cell_node)
        )
        best = max_gain_idx[np.searchsorted(max_gain_idx, node_start)]

        slot = slot[best]
        gain = gain[best]
        rows_below = rows_below[best]
        is_split = gain > _MIN_GAIN
        is_categorical = slot < self._categorical
        swap_sides = is_categorical & (2 * rows_below > counts)
        left_start = np.where(swap_sides, best + 1, group_start[best])
        lengths = is_split * (
            np.where(
                swap_sides, bounds[np.searchsorted(bounds, best, "right")], best + 1
            )
            - left_start
        )
        left_bins = cell_bin.take(
            np.arange(lengths.sum())
            + (left_start + lengths - lengths.cumsum()).repeat(lengths)
        )
        lower, upper = (
            self._value_of_bin[cell_bin.take(idx, mode="clip")]
            for idx in (best, best + 1)
        )
        cut = np.where(is_categorical, np.nan, lower / 2 + upper / 2)
        cat_bins = left_bins[is_categorical.repeat(lengths)]

        value = node_sums.real / (node_sums.imag + params.ridge)
        left_cells = (node_ids * num_bins).repeat(lengths) + left_bins
        goes_left = _is_in(
            self._cells(codes, counts, slot), left_cells, len(counts) * num_bins
        )
        child = (2 * node_ids + 1).astype(np.min_scalar_type(2 * len(counts))).repeat(
            counts
        ) - goes_left
        if not is_split.all():
            is_active = is_split.repeat(counts)
            fitted[rows[~is_active]] = value.repeat(counts * ~is_split)
            rows, child = rows[is_active], child[is_active]
        rows_left = np.where(swap_sides, counts - rows_below, rows_below)
        children = (
            rows.take(child.argsort(kind="stable")),
            np.array([rows_left, counts - rows_left]).T[is_split].ravel(),
        )
        cat_splits = lengths * is_categorical, self._value_of_bin[cat_bins]
        return (
            np.where(is_split, slot, -1),
            cut,
            value,
            gain * is_split,
            *cat_splits,
            *children,
        )

    def _cells(
        self, codes: np.ndarray, counts: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Return each row's (node, bin) cell index, given one slot per node."""
        cell_offsets = np.arange(len(counts)) * len(
            self._slot_of_bin
        ) + self._first_bin.take(slots)
        return cell_offsets.repeat(counts) + codes.take(
            slots.repeat(counts) + self._places[: len(codes)]
        )

    def _cell_sums(
        self, batch: _NodeBatch, codes: np.ndarray, stats: np.ndarray
    ) -> tuple:
        """Return sorted non-empty cells with sums and row counts, using a dense histogram when cheaper than sorting."""
        _, counts, candidates = batch
        table_size = len(counts) * len(self._slot_of_bin)
        if table_size > min(
            _MAX_TABLE, _MAX_ENTRIES_PER_USE * len(codes) * candidates.shape[1]
        ):
            keys = np.concatenate(
                [self._cells(codes, counts, slots) for slots in candidates.T]
            )
            cells, inverse = np.unique(keys, return_inverse=True)
            return (
                cells,
                _sum_by_group(inverse, np.tile(stats, candidates.shape[1]), len(cells)),
                np.bincount(inverse),
            )
        offsets = np.arange(0, table_size, len(self._slot_of_bin))
        row_starts = counts.cumsum() - counts
        offset_per_row = offsets.repeat(counts)
        for slots, is_shared in zip(
            candidates.T, (candidates == candidates[0]).all(axis=0), strict=True
        ):
            first_bin = self._first_bin[slots[0]] if is_shared else 0
            keys = (
                offset_per_row + codes[:, slots[0]]
                if is_shared
                else self._cells(codes, counts, slots)
            )
            np.add.at(self._sum_table[first_bin:], keys, stats)
            if is_shared and slots[0] in self.flags:
                num_ones = np.add.reduceat(keys, row_starts) - offsets * counts
                (
                    self._count_table[offsets + first_bin],
                    self._count_table[offsets + first_bin + 1],
                ) = (counts - num_ones, num_ones)
            else:
                np.add.at(self._count_table[first_bin:], keys, np.int32(1))
        cells = np.flatnonzero(self._count_table[:table_size] != 0)
        sums, counts = self._sum_table.take(cells), self._count_table.take(cells)
        self._sum_table[cells], self._count_table[:table_size] = 0, 0
        return cells, sums, counts.astype(np.int64)


def _pack_complex(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    packed = np.empty(len(first), complex)
    packed.real, packed.imag = first, second
    return packed


def _sum_by_group(group: np.ndarray, stats: np.ndarray, num_groups: int) -> np.ndarray:
    sums = np.zeros(num_groups, complex)
    np.add.at(sums, group, stats)
    return sums


def _is_in(keys: np.ndarray, members: np.ndarray, table_size: int) -> np.ndarray:
    if table_size > _MAX_TABLE:
        return np.isin(keys, members)
    lookup = np.zeros(table_size, bool)
    lookup[members] = True
    return lookup.take(keys)
