"""A decision tree over binned features, with conversion to and from a node table.

Nodes use binary heap numbering: the root is 1 and the children of k are 2k and 2k + 1.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Container, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import numpy as np

from faresift.learners.bins import MISSING_BIN, Bins, BinnedColumns

ROOT = 1
NO_CHILD = -1
# Nodes with at least this row count and fraction of all rows use a boolean mask, not row indices.
MASKED_ROWS = 1 << 10
MASKED_SHARE = 1 / 8
# Up to this set size, comparing a long column with each member is faster than a per-row lookup.
SMALL_SET_SIZE = 12


def depth(node: int) -> int:
    return node.bit_length() - 1


def children(node: int) -> tuple[int, int]:
    return 2 * node, 2 * node + 1


def ancestors(node: int) -> Iterator[int]:
    return (node >> shift for shift in range(1, node.bit_length()))


class Split(NamedTuple):
    """A split rule: values up to `threshold` (non-missing bins up to `last_left`) go left.

    For a categorical split, the bins in the sorted `members` array go left instead.
    """

    feature: int
    missing_left: bool
    threshold: float | None = None
    last_left: int = 0
    members: np.ndarray | None = None

    @property
    def identity(self) -> tuple:
        """A hashable key that is equal only for splits that route the same rows left."""
        return self.feature, self.missing_left, self.threshold, id(self.members)

    def goes_left(self, bins: np.ndarray) -> np.ndarray:
        if self.members is not None:
            if (
                len(self.members) <= SMALL_SET_SIZE
                and len(bins) >= SMALL_SET_SIZE * MASKED_ROWS
            ):
                left_mask = np.zeros(len(bins), bool)
                for member in self.members.tolist():
                    left_mask |= bins == member
                return left_mask
            is_member = np.zeros(self.members[-1] + 2 if len(self.members) else 1, bool)
            is_member[self.members] = True
            return is_member.take(bins, mode="clip")
        left_mask = bins <= self.last_left
        return left_mask if self.missing_left else left_mask & (bins != MISSING_BIN)

    def route(
        self, columns: BinnedColumns, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of which `rows` (default: all) go left.

        Uses the raw feature values if available, otherwise the bins.
        """
        has_raw_values = self.feature in columns.values
        column = (columns.values if has_raw_values else columns.bins)[self.feature]
        selected = column if rows is None else column.take(rows)
        if not has_raw_values:
            return self.goes_left(selected)
        return (
            ~(selected > self.threshold)
            if self.missing_left
            else selected <= self.threshold
        )


def descend(
    splits: Mapping[int, Split],
    columns: BinnedColumns,
    rows: np.ndarray,
    wanted: Container[int] | None = None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Route sorted `rows` and yield (leaf, row indices) for each non-empty leaf, or `wanted` leaf.

    Large nodes store their rows as a boolean mask, which avoids copying nearly all row indices at
    every level of an unbalanced tree.
    """
    min_mask_rows = max(MASKED_ROWS, MASKED_SHARE * columns.n_rows)
    if ROOT in splits and len(rows) >= min_mask_rows:
        mask = np.zeros(columns.n_rows, bool)
        mask[rows if len(rows) < len(mask) else ...] = True
        rows = mask
    stack = [(ROOT, rows)]
    while stack:
        node, rows = stack.pop()
        split = splits.get(node)
        if rows.dtype == bool and (
            split is None or np.count_nonzero(rows) < min_mask_rows
        ):
            rows = np.flatnonzero(rows)
        if not len(rows):
            continue
        if split is None:
            yield node, rows
            continue
        is_mask = rows.dtype == bool
        left_mask = split.route(columns, None if is_mask else rows)
        for child, child_mask in zip(children(node), (left_mask, ~left_mask)):
            if wanted is None or child in splits or child in wanted:
                stack.append(
                    (child, rows & child_mask if is_mask else rows.compress(child_mask))
                )


@dataclass
class Tree:
    """A decision tree stored as dictionaries keyed by node number.

    `splits` and `gains` cover internal nodes; `values` and training `sums` cover all nodes.
    """

    splits: dict[int, Split] = field(default_factory=dict)
    gains: dict[int, Any] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {ROOT: 0.0})
    sums: dict[int, Any] = field(default_factory=dict)

    def nodes(self) -> list[int]:
        """Return all nodes in level order."""
        return sorted(
            [ROOT, *(child for node in self.splits for child in children(node))]
        )

    def leaves(self) -> list[int]:
        return [node for node in self.nodes() if node not in self.splits]

    def predict(self, columns: BinnedColumns) -> np.ndarray:
        """Return the leaf value for each row."""
        predictions = np.empty(columns.n_rows)
        for leaf, rows in descend(self.splits, columns, np.arange(len(predictions))):
            predictions[rows] = self.values[leaf]
        if columns.strays:
            rows, raw_columns = columns.strays
            predictions[rows] = self.predict(raw_columns)
        return predictions

    def bare(self) -> Tree:
        """Return a tree with only the data `predict` needs, for sending to executors."""
        return Tree(
            self.splits,
            values={leaf: float(self.values[leaf]) for leaf in self.leaves()},
        )

    def cut_back(self, should_keep: Callable[[int], bool]) -> Tree:
        """Return a tree in which every split that fails `should_keep` is collapsed into a leaf."""
        splits, stack = {}, [ROOT]
        while stack:
            node = stack.pop()
            if node in self.splits and should_keep(node):
                splits[node] = self.splits[node]
                stack += children(node)
        return Tree(splits, self.gains, self.values, self.sums)

    def pruned(self, leaf_cost: Any) -> Tree:
        """Apply cost-complexity pruning, keeping subtrees whose gain exceeds their leaf cost."""
        if not leaf_cost:
            return self
        net_gains: dict[int, Any] = {}
        for node in sorted(self.splits, reverse=True):
            children_gain = sum(net_gains.get(child, 0) for child in children(node))
            net_gains[node] = max(0, self.gains[node] - leaf_cost + children_gain)
        return self.cut_back(lambda node: net_gains[node] > 0)

    def best_first(self, n_splits: int) -> list[int]:
        """Return up to `n_splits` split nodes in best-first (highest gain) expansion order."""
        order: list[int] = []
        heap = [(-self.gains[ROOT], ROOT)] if ROOT in self.splits else []
        while heap and len(order) < n_splits:
            _, node = heapq.heappop(heap)
            order.append(node)
            for child in children(node):
                if child in self.splits:
                    heapq.heappush(heap, (-self.gains[child], child))
        return order

    def to_rows(self, tree_no: int, bins: Bins) -> Iterator[NodeRow]:
        """Yield the node table rows. Class counts are set only where `sums` is (rows, frauds)."""
        node_numbers = {node: node_no for node_no, node in enumerate(self.nodes())}
        for node, node_no in node_numbers.items():
            row = NodeRow(tree_no, node_no, node_value=float(self.values[node]))
            if len(self.sums.get(node, ())) == 2:
                n_rows, n_fraud = map(round, self.sums[node])
                row = row._replace(n_legit=n_rows - n_fraud, n_fraud=n_fraud)
            if split := self.splits.get(node):
                feature = bins.features[split.feature]
                row = row._replace(
                    feature=feature.name,
                    threshold=split.threshold,
                    missing_left=split.missing_left,
                    left_no=node_numbers[2 * node],
                    right_no=node_numbers[2 * node + 1],
                    gain=float(self.gains[node]),
                )
                if split.members is not None:
                    category_bins = split.members[split.members != MISSING_BIN].tolist()
                    row = row._replace(
                        left_values=list(map(feature.category_of, category_bins))
                    )
            yield row

    @classmethod
    def from_rows(cls, rows: Iterable[NodeRow], bins: Bins) -> Tree:
        """Build a tree from its node table. No threshold may fall inside one of `bins`."""
        rows_by_node_no = {row.node_no: row for row in rows}
        tree, stack = cls(), [(ROOT, 0)]
        while stack:
            node, node_no = stack.pop()
            row = rows_by_node_no.pop(node_no)
            tree.values[node] = row.node_value
            if row.n_fraud is not None:
                tree.sums[node] = (row.n_legit + row.n_fraud, row.n_fraud)
            if row.feature is not None:
                tree.splits[node], tree.gains[node] = (
                    _split_from_row(row, bins),
                    row.gain,
                )
                stack += zip(children(node), (row.left_no, row.right_no))
        return tree


class NodeRow(NamedTuple):
    """A row matching `schema.TREE_NODES_SCHEMA`; the defaults describe a leaf."""

    tree_no: int
    node_no: int
    feature: str | None = None
    threshold: float | None = None
    left_values: list[str] | None = None
    missing_left: bool = False
    left_no: int = NO_CHILD
    right_no: int = NO_CHILD
    gain: float = 0.0
    n_legit: int | None = None
    n_fraud: int | None = None
    node_value: float = 0.0


def _split_from_row(row: NodeRow, bins: Bins) -> Split:
    feature_index = bins.slots[row.feature]
    feature = bins.features[feature_index]
    if bins.layout.nominal[feature_index]:
        members = [
            feature.bin_of(value)
            for value in row.left_values or ()
            if value is not None
        ]
        members += [MISSING_BIN] * bool(row.missing_left)
        return Split(
            feature_index,
            row.missing_left,
            members=np.unique(np.array(members, np.intp)),
        )
    threshold = -np.inf if row.threshold is None else row.threshold
    last_left = int(feature.high.searchsorted(threshold, "right"))
    return Split(feature_index, row.missing_left, row.threshold, last_left)
