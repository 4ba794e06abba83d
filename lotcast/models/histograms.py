"""Task-side code for :mod:`~lotcast.models.forest`: aggregate rows into histograms and use them to split nodes.

A *cell* is one bin of one column. A histogram has a row per cell and a column per node. Its entries are complex, so
a single addition updates both the row count (real part) and the label sum (imaginary part). Both are integers, so the
result doesn't depend on summation order.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lotcast.models.settings import ForestSettings

LEAF = -1

# A tree is an array of nodes in level order. A node's right child is at index ``left + 1``.
NODE_DTYPE = np.dtype(
    [
        ("size", "f8"),
        ("total", "f8"),
        ("gain", "f8"),
        ("cell", "i4"),
        ("left", "i4"),
        ("depth", "i4"),
    ]
)

# (tree number within its forest, forest number)
TreeKey = tuple[int, int]

# Map 16 random bits to a row's bootstrap weight, which is Poisson distributed with mean 1.
_POISSON_THRESHOLDS = np.cumsum(
    [2**16 / math.e / math.factorial(k) for k in range(12)]
).round()
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_THRESHOLDS, np.arange(2**16), side="right"
).astype(np.uint8)

# Minimum tree count, and minimum rows * trees, at which aggregating a node for several trees at once pays off.
MIN_SHARING_TREES = 6
MIN_SHARED_DRAWS = 120_000

# A task holds at most one byte per row and tree. Above this limit it processes the trees in batches.
MAX_HELD_DRAWS = 128 << 20

# Batch sizes chosen to fit in the CPU cache.
_DRAWS_AT_ONCE = 1_500_000
_ROWS_PER_BATCH = 1_000
_BITS_PER_BATCH = 130_000

# float32 represents every integer below this exactly.
_MAX_EXACT_FLOAT32_INT = 2**24


class Bins(NamedTuple):
    """Ascending bin ``bounds`` for each numeric column, and the number of binary ``flags`` that follow them.

    At most one flag is set per row, so all flags share the last column. Its last bin holds rows with no flag set.
    """

    bounds: list[np.ndarray]
    flags: int

    @property
    def widths(self) -> list[int]:
        """The number of bins in each column."""
        return [*(len(bounds) + 1 for bounds in self.bounds), self.flags + 1]

    @property
    def starts(self) -> np.ndarray:
        """The offset of each column's first cell, followed by the total cell count."""
        return np.cumsum([0, *self.widths])

    @property
    def inputs(self) -> np.ndarray:
        """The index of the feature tested by a split at each cell."""
        return np.repeat(
            np.arange(len(self.bounds) + self.flags + 1),
            [*self.widths[:-1], *[1] * (self.flags + 1)],
        )

    @property
    def thresholds(self) -> np.ndarray:
        """The split threshold of each cell: the largest feature value that goes to the left child."""
        return np.concatenate(
            [
                *(np.append(bounds, np.inf) for bounds in self.bounds),
                np.full(self.flags + 1, 0.5),
            ]
        )

    def of(self, columns: Sequence[int]) -> "Bins":
        """Return the bins restricted to the given numeric columns and the flags."""
        return Bins([self.bounds[column] for column in columns], self.flags)

    def cells_of(self, columns: Sequence[int]) -> np.ndarray:
        """Return the indices, among all cells, of those that :meth:`of` selects for these columns."""
        return np.concatenate(
            [
                np.arange(*self.starts[column : column + 2])
                for column in (*columns, len(self.bounds))
            ]
        )


class Block(NamedTuple):
    """A block of training rows: their ``labels`` and their bin indices (``codes``), stored by column."""

    number: int
    codes: np.ndarray
    labels: np.ndarray


def sample_bootstrap_weights(seed: int, tree_no: int, block: Block) -> np.ndarray:
    """Return how many times each row of the block appears in a tree's bootstrap sample."""
    return _to_poisson_counts(_generate_random_bits(seed, tree_no, block))


def build_level_histogram(
    tree: np.ndarray, tree_no: int, blocks: Iterable[Block], bins: Bins, seed: int
) -> np.ndarray:
    """Build the blocks' histogram for the root, or for the smaller node of each sibling pair on the last level."""
    return dict(build_tree_histograms({tree_no: tree}, list(blocks), bins, seed))[
        tree_no
    ]


def build_tree_histograms(
    trees: Mapping[int, np.ndarray], blocks: Sequence[Block], bins: Bins, seed: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's number and its :func:`build_level_histogram` result, or nothing if there are no blocks."""
    trees_by_key = {(tree_no, 0): tree for tree_no, tree in trees.items()}
    return (
        (tree_no, sums)
        for (tree_no, _), sums in build_forest_histograms(
            trees_by_key, blocks, bins, seed
        )
    )


def build_forest_histograms(
    trees: Mapping[TreeKey, np.ndarray], blocks: Sequence[Block], bins: Bins, seed: int
) -> Iterator[tuple[TreeKey, np.ndarray]]:
    """Like :func:`build_tree_histograms`, for the trees of several forests trained on the same rows.

    The longer the history, the more splits the trees have in common. Rows are routed to a shared node only once and,
    if there are enough of them, aggregated for all its trees at once. Trees with the same number use the same
    bootstrap sample, so their sums are identical in any node they share.
    """
    if not blocks:
        return
    codes = np.hstack([block.codes for block in blocks])
    labels = np.concatenate([block.labels for block in blocks])
    cell_count = bins.starts[-1]
    cells = np.add(
        codes.T, bins.starts[:-1].astype(np.min_scalar_type(cell_count)), order="C"
    )
    for tree_batch in batched(
        sorted({tree_no for tree_no, _ in trees}), max(MAX_HELD_DRAWS // len(labels), 1)
    ):
        batch_trees = {key: tree for key, tree in trees.items() if key[0] in tree_batch}
        # Each tree number's sums have one slot per node with rows in these blocks. Other nodes map to the empty slot 0.
        slots = {
            key: [0] * len(_get_smaller_siblings(tree))
            for key, tree in batch_trees.items()
        }
        shared_nodes, unshared_by_tree, shared_by_tree, last_slot = (
            [],
            defaultdict(list),
            defaultdict(list),
            dict.fromkeys(tree_batch, 0),
        )
        for rows, positions in _route_rows_to_nodes(batch_trees, codes, bins):
            new_slots = {tree_no: last_slot[tree_no] + 1 for tree_no, _ in positions}
            last_slot |= new_slots
            for key, position in positions.items():
                slots[key][position] = new_slots[key[0]]
            if (
                is_shared := len(new_slots) >= MIN_SHARING_TREES
                and len(rows) * len(new_slots) >= MIN_SHARED_DRAWS
            ):
                shared_nodes.append((rows.astype(np.intp), new_slots, {}))
            for tree_no, slot in new_slots.items():
                (shared_by_tree if is_shared else unshared_by_tree)[tree_no].append(
                    shared_nodes[-1] if is_shared else (slot, rows)
                )

        unshared_draws = {}
        shared_sums = defaultdict(list)
        for tree_no in {*unshared_by_tree, *shared_by_tree}:
            bits = np.concatenate(
                [_generate_random_bits(seed, tree_no, block) for block in blocks]
            )
            for rows, _, draws in shared_by_tree.pop(tree_no, ()):
                draws[tree_no] = _to_poisson_counts(
                    bits if len(rows) == len(bits) else bits.take(rows)
                )
            if tree_no in unshared_by_tree:
                unshared_draws[tree_no] = _to_poisson_counts(
                    bits.take(
                        np.concatenate([rows for _, rows in unshared_by_tree[tree_no]])
                    )
                )
        while shared_nodes:
            rows, new_slots, draws = shared_nodes.pop()
            node_sums = _count_together(rows, list(draws.values()), cells, labels, bins)
            for tree_no, tree_sums in zip(draws, node_sums.T, strict=True):
                shared_sums[tree_no].append((new_slots[tree_no], tree_sums))

        for tree_no in tree_batch:
            sums = np.zeros((last_slot[tree_no] + 1, cell_count), complex)
            for slot, tree_sums in shared_sums[tree_no]:
                sums[slot] = tree_sums
            if tree_no in unshared_by_tree:
                _accumulate_single_tree(
                    sums,
                    unshared_by_tree[tree_no],
                    unshared_draws[tree_no],
                    cells,
                    labels,
                )
            yield from (
                (key, sums.take(slots[key], axis=0).T)
                for key in batch_trees
                if key[0] == tree_no
            )


def split_level(
    tree: np.ndarray,
    tree_no: int,
    histogram: np.ndarray,
    parents: np.ndarray | None,
    bins: Bins,
    settings: ForestSettings,
    min_gain: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Split the last level to minimize squared error. Return the new tree and the histogram of the split nodes.

    ``histogram`` is :func:`build_level_histogram` summed over all rows. Each larger sibling's histogram is derived by
    subtracting the smaller sibling's from their parent's.
    """
    tree, starts, depth = tree.copy(), bins.starts, int(tree["depth"][-1])
    level = tree[np.searchsorted(tree["depth"], depth) :]
    smaller = _get_smaller_siblings(tree) - (len(tree) - len(level))
    sums = np.empty((starts[-1], len(level)), complex)
    sums[:, smaller] = histogram
    if parents is not None:
        sums[:, smaller ^ 1] = parents - histogram
    *numeric_sums, flag_sums = np.split(sums, starts[1:-1])
    totals = flag_sums.sum(axis=0)
    left = np.vstack(
        [*(column.cumsum(axis=0) for column in numeric_sums), totals - flag_sums[:-1]]
    )
    right = totals - left

    is_allowed = np.minimum(left.real, right.real) >= max(settings.min_leaf_rows, 1)
    feature_count = len(bins.bounds) + bins.flags
    feature_mask = np.tile(
        np.arange(feature_count)[:, None]
        < math.ceil(settings.input_share * feature_count),
        len(level),
    )
    rng = np.random.default_rng([tree_no, depth, settings.seed % 2**64])
    is_allowed &= rng.permuted(feature_mask, axis=0)[bins.inputs[:-1]]
    numerator = (left.imag * right.real - right.imag * left.real) ** 2
    gains = np.divide(
        numerator,
        left.real * right.real * totals.real**2,
        out=np.zeros(left.shape),
        where=is_allowed,
    )
    best_gains = gains.max(axis=0)
    nodes = np.flatnonzero((best_gains > 0) & (best_gains >= min_gain))
    cells = gains.argmax(axis=0)[nodes]

    level["size"], level["total"] = totals.real, totals.imag
    level["gain"][nodes], level["cell"][nodes] = best_gains[nodes], cells
    level["left"][nodes] = len(tree) + 2 * np.arange(len(nodes))
    children = create_leaves(
        np.column_stack([left[cells, nodes], right[cells, nodes]]).ravel(), depth + 1
    )
    return np.concatenate([tree, children]), sums[:, nodes]


def create_leaves(sums: np.ndarray, depth: int) -> np.ndarray:
    """Create a leaf node for each entry (row count and label sum) of ``sums``."""
    nodes = np.zeros(len(sums), NODE_DTYPE)
    nodes["size"], nodes["total"], nodes["depth"] = sums.real, sums.imag, depth
    nodes["cell"] = nodes["left"] = LEAF
    return nodes


def pack_histogram(histogram: np.ndarray) -> bytes:
    """Serialize and compress a histogram for the shuffle: a bitmap of the non-zero entries, then their values."""
    entries = histogram.T.ravel()
    is_nonzero = entries.real != 0
    nonzero_entries = entries.compress(is_nonzero)
    values64 = nonzero_entries.view(float)
    values32 = values64.astype(np.float32)
    payload = (
        np.packbits(is_nonzero).tobytes()
        + (values32 if np.array_equal(values32, values64) else values64).tobytes()
    )
    return len(payload).to_bytes(8, "little") + pa.compress(
        payload, "zstd", asbytes=True
    )


def sum_packed_histograms(
    payloads: Iterable[bytes], tree: np.ndarray, bins: Bins
) -> np.ndarray:
    """Unpack and sum :func:`pack_histogram` payloads for the root, or one node per sibling pair on the last level."""
    shape = (len(_get_smaller_siblings(tree)), int(bins.starts[-1]))
    sums = np.zeros(math.prod(shape), complex)
    for payload in payloads:
        decompressed = pa.decompress(
            payload[8:], int.from_bytes(payload[:8], "little"), "zstd"
        )
        bitmap, values = np.split(
            np.frombuffer(decompressed, np.uint8), [math.ceil(len(sums) / 8)]
        )
        indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
        nonzero_entries = values.copy().view(
            np.complex64 if len(values) == 8 * len(indices) else complex
        )
        np.add.at(sums, indices, nonzero_entries.astype(complex))
    return sums.reshape(shape).T


def _generate_random_bits(seed: int, tree_no: int, block: Block) -> np.ndarray:
    words = np.random.PCG64([seed % 2**64, tree_no, block.number]).random_raw(
        len(block.labels) // 4 + 1
    )
    return words.view(np.uint16)[: len(block.labels)]


def _to_poisson_counts(bits: np.ndarray) -> np.ndarray:
    """Convert random bits to Poisson counts. Comparisons are much faster, so only rare high counts use the lookup."""
    draws, (first, *middle, last) = np.empty(len(bits), np.uint8), _POISSON_THRESHOLDS[
        :5
    ].astype(np.uint16)
    for batch in _iter_slices(len(bits), _BITS_PER_BATCH):
        batch_bits = bits[batch]
        batch_draws = draws[batch]
        np.greater_equal(batch_bits, first, out=batch_draws.view(bool))
        for threshold in middle:
            batch_draws += (batch_bits >= threshold).view(np.uint8)
        tail_indices = np.flatnonzero(batch_bits >= last)
        batch_draws[tail_indices] = _POISSON_LOOKUP.take(batch_bits.take(tail_indices))
    return draws


def _get_smaller_siblings(tree: np.ndarray) -> np.ndarray:
    if len(tree) == 1:
        return np.zeros(1, np.intp)
    left = np.flatnonzero(tree["depth"] == tree["depth"][-1])[::2]
    return left + (tree["size"][left + 1] < tree["size"][left])


def _route_rows_to_nodes(
    trees: Mapping[TreeKey, np.ndarray], codes: np.ndarray, bins: Bins
) -> Iterator[tuple]:
    """For each distinct path to a histogram node, yield its rows and its histogram position in each tree sharing it."""
    cell_splits = [
        (column, split_bin)
        for column, width in enumerate(bins.widths)
        for split_bin in range(width)
    ]
    positions = {
        key: {node: i for i, node in enumerate(_get_smaller_siblings(tree).tolist())}
        for key, tree in trees.items()
    }
    cells, left_children = (
        {key: tree[field].tolist() for key, tree in trees.items()}
        for field in ("cell", "left")
    )

    stack = [
        (np.arange(codes.shape[1], dtype=np.uint32), None, dict.fromkeys(trees, 0))
    ]
    while stack:
        rows, row_mask, nodes = stack.pop()
        node_positions, splits = {}, defaultdict(dict)
        for key, node in nodes.items():
            if left_children[key][node] != LEAF:
                splits[cells[key][node]][key] = left_children[key][node]
            elif node in positions[key]:
                node_positions[key] = positions[key][node]
        if not (node_positions or splits) or not len(
            rows := rows if row_mask is None else rows.compress(row_mask)
        ):
            continue
        if node_positions:
            yield rows, node_positions
        for cell, children in splits.items():
            column, split_bin = cell_splits[cell]
            values = codes[column].take(rows)
            goes_right = (
                values == split_bin
                if column == len(bins.bounds)
                else values > split_bin
            )
            stack += [
                (rows, ~goes_right, children),
                (rows, goes_right, {key: left + 1 for key, left in children.items()}),
            ]


def _accumulate_single_tree(
    sums: np.ndarray,
    nodes: list,
    draws: np.ndarray,
    cells: np.ndarray,
    labels: np.ndarray,
) -> None:
    """Add the rows of each ``(slot, rows)`` pair in ``nodes``, weighted by ``draws``, to a tree's ``sums`` in place."""
    rows = np.concatenate([rows for _, rows in nodes])
    offsets = np.repeat(
        [slot * sums.shape[1] for slot, _ in nodes], [len(rows) for _, rows in nodes]
    )
    in_bag = np.flatnonzero(draws > 0)
    rows, offsets, increments = (
        rows.take(in_bag),
        offsets.take(in_bag),
        draws.take(in_bag).astype(complex),
    )
    increments.imag = increments.real * labels.take(rows)
    for batch in _iter_slices(len(rows), _ROWS_PER_BATCH):
        flat_indices = cells.take(rows[batch], axis=0) + offsets[batch, None]
        np.add.at(
            sums.ravel(), flat_indices.ravel(), increments[batch].repeat(cells.shape[1])
        )


def _count_together(
    rows: np.ndarray, draws: list, cells: np.ndarray, labels: np.ndarray, bins: Bins
) -> np.ndarray:
    """Aggregate a shared node's rows by cell and tree, using each tree's bootstrap weights in ``draws``."""
    sums = np.zeros((bins.starts[-1], 2, len(draws)))
    starts = bins.starts
    for batch in _iter_slices(len(rows), max(_DRAWS_AT_ONCE // len(draws), 1)):
        draws_by_row = np.array([tree_draws[batch] for tree_draws in draws]).T.copy()
        codes = (cells.take(rows[batch], axis=0) - starts[:-1].astype(cells.dtype)).T
        codes = codes.astype(np.min_scalar_type(max(bins.widths)), order="C")
        sums += _sum_by_cell(draws_by_row, codes, labels.take(rows[batch]), starts)
    return sums[:, 0] + 1j * sums[:, 1]


def _sum_by_cell(
    draws: np.ndarray, codes: np.ndarray, labels: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute row counts and label sums weighted by ``draws`` for all trees, with one matrix product per cell.

    float32 is faster, and is used when every partial sum is guaranteed to stay exact.
    """
    values = np.column_stack([np.ones(len(labels)), labels])
    fits_float32 = (np.abs(labels) + 1) @ draws.max(
        axis=1
    ) < _MAX_EXACT_FLOAT32_INT and np.array_equal(labels, labels.round())
    values = values.astype(np.float32 if fits_float32 else float)
    sums = np.zeros((starts[-1], 2, draws.shape[1]), values.dtype)
    totals = None
    for column, column_sums in zip(codes, np.split(sums, starts[1:-1]), strict=True):
        sizes = np.bincount(column)
        # The first column provides the totals, so the largest bin of every other column is derived by subtraction.
        order = column.argsort(kind="stable")
        if totals is not None:
            largest_bin = sizes.argmax()
            offset = sizes[:largest_bin].sum()
            order, sizes[largest_bin] = (
                np.concatenate([order[:offset], order[offset + sizes[largest_bin] :]]),
                0,
            )
        sorted_draws = draws.take(order, axis=0)
        sorted_values = values.take(order, axis=0)
        for code, (start, end) in enumerate(pairwise([0, *sizes.cumsum().tolist()])):
            if start < end:
                np.dot(
                    sorted_values[start:end].T,
                    sorted_draws[start:end].astype(values.dtype),
                    out=column_sums[code],
                )
        if totals is None:
            totals = column_sums.sum(axis=0)
        else:
            column_sums[largest_bin] = totals - column_sums.sum(axis=0)
    return sums


def _iter_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))
