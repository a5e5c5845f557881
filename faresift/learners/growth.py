"""Level-wise training of multiple trees at once, with one pass over the blocks per level.

When bins contain multiple distinct values, a few extra passes per level refine the best thresholds.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from faresift.learners.bins import Bins, BinnedColumns, HistogramLayout
from faresift.learners.blocks import Block, Blocks
from faresift.learners.histograms import (
    Histogram,
    unpack_statistics,
    sum_packed_statistics,
    pack_statistics,
)
from faresift.learners.rules import GrowthRule
from faresift.learners.search import (
    CandidateRanges,
    SplitSearchResult,
    find_best_split,
    best_zoomed_split,
)
from faresift.learners.trees import ROOT, Split, Tree, ancestors, children, descend

CELL_BYTES = 48
# A level whose histograms could exceed this size in one task is split across several passes.
TASK_BYTES = 256 << 20
# Total size of the parent histograms cached for histogram subtraction at the next level.
KEPT_BYTES = 128 << 20
# Features with more than KEPT_CELLS cells are cached only for the few nodes with at least
# TRUNK_SHARE of the rows. For other nodes, aggregating them for both children is cheaper than
# collecting them to the driver and sending them back to the executors.
KEPT_CELLS = 1 << 14
TRUNK_SHARE = 1 / 3
MAX_NODES = 2_000_000
# When at least MANY_TREES_THRESHOLD trees read the same set of at most FEW_FEATURES features,
# rows are pre-aggregated by those features.
FEW_FEATURES = 2
MANY_TREES_THRESHOLD = 4
# A pass with more than MANY_JOBS jobs batches its blocks, since each job has a fixed cost per block.
MANY_JOBS = 1024
BLOCKS_PER_BATCH = 8
# That cost scales with the cell count, so this many all-feature histograms also trigger batching.
FULL_HISTOGRAM_JOBS_THRESHOLD = 3
STATISTICS_BATCH_SIZE = 1 << 14

# Returns per-row arrays for a block. The first holds the sample counts, with 0 for excluded rows.
SampleFn = Callable[[Block], Sequence[np.ndarray]]
# Computes the statistics for a subset of rows from their entries in those arrays.
StatisticsFn = Callable[..., np.ndarray]


def _identity_statistics(*arrays: np.ndarray) -> np.ndarray:
    return np.array(arrays, float)


@dataclass(frozen=True)
class TreePlan:
    """Training settings for one tree. Each node samples `n_tried` of `features` (default: all)."""

    rule: GrowthRule
    sample: SampleFn
    seed: tuple[int, ...] = ()
    features: frozenset[int] | None = None
    n_tried: int | None = None
    measure: StatisticsFn = _identity_statistics


# (growth rule, seed, candidate features or None for all)
_SearchSpec = tuple[GrowthRule, tuple[int, ...], tuple[int, ...] | None]


class _HistogramRequest(NamedTuple):
    """A request for a node's histogram. `searches` maps each split search to the trees sharing it."""

    tree_no: int
    node: int
    features: tuple[int, ...] | None
    searches: dict[_SearchSpec, list[int]]


class _HistogramJob(NamedTuple):
    """A histogram to build over features (None for all) or candidate ranges, and its finalizer.

    The features in `beside` are also aggregated for the sibling node, in cells after the node's own.
    """

    tree_no: int
    node: int
    subject: tuple[int, ...] | CandidateRanges | None
    finish: Callable[[Histogram], Any]
    beside: tuple[int, ...] = ()


class _CachedHistogram(NamedTuple):
    """A cached parent histogram. `lacks` lists the high-cardinality features excluded from it."""

    histogram: Histogram
    lacks: tuple[int, ...]


class _SiblingFeatures(tuple[int, ...]):
    """Features aggregated for a node as part of its sibling's job."""


class _TreeTaskSpec(NamedTuple):
    """A task's input for one tree: the splits leading to its target nodes, and their jobs.

    `subjects` maps each target node to (job key, features or candidate ranges) pairs.
    """

    splits: dict[int, Split]
    subjects: dict[int, list[tuple[int, Any]]]

    def features(self, layout: HistogramLayout) -> frozenset[int]:
        """Return the features needed to route rows to the target nodes and build their histograms."""
        all_features = range(len(layout.sizes))
        required = {split.feature for split in self.splits.values()}
        for _, target in chain.from_iterable(self.subjects.values()):
            required.update(
                [target.feature]
                if isinstance(target, CandidateRanges)
                else target or all_features
            )
        return frozenset(required)


class TreeGrower:
    """Grows trees on binned blocks. Rows stay on the executors; only aggregates are transferred."""

    def __init__(self, blocks: Blocks, bins: Bins, broadcast_bins: Broadcast) -> None:
        self.blocks = blocks
        self.bins = bins
        self._shared_bins = broadcast_bins

    @classmethod
    @contextmanager
    def on(
        cls,
        rows: DataFrame,
        n_rows: int,
        bins: Bins,
        pools: Sequence[str] = ("copies",),
        raw_value_features: Collection[int] | None = None,
        has_unseen_rows: bool = False,
    ) -> Iterator[TreeGrower]:
        """Bin the encoded `rows` and cache them for the duration of the context.

        Raw values are also cached for `raw_value_features`, by default those needed for exact splits.
        Set `has_unseen_rows` if the trees will also score rows that the bins were not fitted on.
        """
        broadcast_bins = rows.sparkSession.sparkContext.broadcast(bins)
        selected_df = rows.select("row_id", "fraud", *pools, *bins.slots)
        raw_features = bins.coarse if raw_value_features is None else raw_value_features

        def encode(table: pa.Table) -> BinnedColumns:
            columns = broadcast_bins.value.assign(table, raw_features).compact()
            return (
                columns._replace(strays=broadcast_bins.value.strays(table))
                if has_unseen_rows
                else columns
            )

        with Blocks.pack(selected_df, n_rows, pools, encode) as blocks:
            yield cls(blocks, bins, broadcast_bins)

    @contextmanager
    def branch(self) -> Iterator[TreeGrower]:
        """Yield a grower that shares the cached rows but has independent boosting state."""
        with self.blocks.branch() as blocks:
            yield TreeGrower(blocks, self.bins, self._shared_bins)

    def grow(self, plans: Sequence[TreePlan]) -> list[Tree]:
        """Grow all trees level by level.

        Trees with a leaf limit are grown best-first. To avoid one pass per leaf, each pass expands
        every leaf that the gains known so far would select, and splits superseded by better ones
        are pruned at the end. This gives the same result with one pass per level.
        """
        trees = [Tree() for _ in plans]
        visited: list[set[int]] = [set() for _ in plans]
        frontier = [(tree_idx, ROOT) for tree_idx in range(len(plans))]
        histogram_cache: dict[tuple[int, int], _CachedHistogram] = {}
        while frontier:
            requests = self._requests(frontier, plans, trees)
            searches = [
                (r.node, tree_indices)
                for r in requests
                for tree_indices in r.searches.values()
            ]
            node_keys = [(tree_indices[0], node) for node, tree_indices in searches]
            results = self._examine(requests, plans, trees, histogram_cache)
            results = self.settle(results, node_keys, plans, trees)
            for (node, tree_indices), result in zip(searches, results):
                for tree_idx in tree_indices if result else ():
                    _record_split(trees[tree_idx], node, result, plans[tree_idx].rule)
            for tree_idx, node in frontier:
                visited[tree_idx].add(node)
            if sum(map(len, visited)) > MAX_NODES:
                raise ValueError(
                    f"the trees exceed {MAX_NODES} nodes; make them stop earlier"
                )
            frontier = [
                (tree_idx, node)
                for tree_idx in sorted({tree_idx for tree_idx, _ in frontier})
                for node in _get_expandable_nodes(
                    trees[tree_idx], plans[tree_idx].rule, visited[tree_idx]
                )
            ]
        return [_prune_tree(tree, plan.rule) for tree, plan in zip(trees, plans)]

    def leaf_counts(
        self, trees: Sequence[Tree], pool: str
    ) -> list[dict[int, np.ndarray]]:
        """Return each tree's per-leaf (row, fraud) counts for `pool`, computed in a single pass."""
        tree_splits = [tree.splits for tree in trees]

        def count_by_leaf(block: Block) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
            weights = block.copies[pool]
            counts = np.array([weights, weights * block.label], np.int64)
            for tree_idx, splits in enumerate(tree_splits):
                for leaf, rows in descend(
                    splits, block.inputs, np.flatnonzero(weights)
                ):
                    yield (tree_idx, leaf), counts.take(rows, axis=1).sum(axis=1)

        n_leaves = sum(len(splits) + 1 for splits in tree_splits)
        totals = self.blocks.aggregate(
            count_by_leaf, sum, 256 * n_leaves * self.blocks.n_partitions
        )
        result: list[dict[int, np.ndarray]] = [{} for _ in trees]
        for (tree_idx, leaf), counts in totals.items():
            result[tree_idx][leaf] = counts
        return result

    def settle(
        self,
        results: Sequence[SplitSearchResult | None],
        node_keys: Sequence[tuple[int, int]],
        plans: Sequence[TreePlan],
        trees: Sequence[Tree],
    ) -> list[SplitSearchResult | None]:
        """Refine the result for each (tree, node) key until no candidate ranges are unresolved."""
        results = list(results)
        while pending := [
            (i, ranges)
            for i, r in enumerate(results)
            if r
            for ranges in r.open_doubts()
        ]:
            jobs = []
            for i, ranges in pending:
                search = partial(
                    best_zoomed_split, doubt=ranges, rule=plans[node_keys[i][0]].rule
                )
                jobs.append(_HistogramJob(*node_keys[i], ranges, search))
                results[i] = results[i]._replace(doubts=())
            for (i, _), refined in zip(pending, self._run(jobs, plans, trees)):
                results[i] = results[i].joined(refined)
        return results

    def _examine(
        self,
        requests: Sequence[_HistogramRequest],
        plans: Sequence[TreePlan],
        trees: Sequence[Tree],
        kept: dict[tuple[int, int], _CachedHistogram],
    ) -> list[SplitSearchResult | None]:
        """Return a split search result per request and search, or None for nodes with no rows.

        If the parent's histogram is cached in `kept`, only the smaller child's is built from rows.
        """
        by_source: dict[tuple[int, int], list[_HistogramRequest]] = defaultdict(list)
        for request in requests:
            tree_idx, node = request[:2]
            if (tree_idx, node // 2) in kept:
                node = min(
                    children(node // 2),
                    key=lambda child: trees[tree_idx].sums[child][0],
                )
            by_source[tree_idx, node].append(request)
        all_feature_keys = [
            request[:2] for request in requests if request.features is None
        ]
        cacheable = self._keepable(all_feature_keys, trees)
        jobs = []
        for (tree_idx, node), group in by_source.items():
            node_searches = {request.node: list(request.searches) for request in group}
            parent = kept.get((tree_idx, node // 2))
            features = group[0].features
            to_cache = {
                x: cacheable[tree_idx, x]
                for x in node_searches
                if (tree_idx, x) in cacheable
            }
            search = partial(
                _search_splits, self._shared_bins, node_searches, node, parent, to_cache
            )
            sibling_features = parent.lacks if node ^ 1 in node_searches else ()
            jobs.append(
                _HistogramJob(tree_idx, node, features, search, sibling_features)
            )
        # Safe to evict: a leaf not expanded at the next level never will be, since later gains can
        # only lower its rank.
        kept.clear()

        results_by_node = {}
        for job, job_results in zip(jobs, self._run(jobs, plans, trees)):
            for node, search_results, histogram in job_results or ():
                results_by_node[job.tree_no, node] = search_results
                if histogram:
                    kept[job.tree_no, node] = histogram
        return [
            result
            for r in requests
            for result in results_by_node.get(r[:2], [None] * len(r.searches))
        ]

    def _keepable(
        self, node_keys: Sequence[tuple[int, int]], trees: Sequence[Tree]
    ) -> dict[tuple[int, int], tuple[int, ...]]:
        """Map each (tree, node) key whose histogram fits in the cache to the features to exclude.

        The largest nodes take priority, since their histograms are the most expensive to rebuild.
        """
        sizes = self.bins.layout.sizes
        free_cells = KEPT_BYTES // CELL_BYTES
        cacheable = {}
        high_cardinality = tuple(
            feature for feature, size in enumerate(sizes) if size > KEPT_CELLS
        )
        row_fractions = {
            (tree_idx, node): (
                1
                if node == ROOT
                else trees[tree_idx].sums[node][0] / trees[tree_idx].sums[ROOT][0]
            )
            for tree_idx, node in node_keys
        }
        for key in sorted(row_fractions, key=row_fractions.get, reverse=True):
            excluded = (
                ()
                if row_fractions[key] >= TRUNK_SHARE and sum(sizes) <= free_cells
                else high_cardinality
            )
            free_cells -= sum(sizes) - sum(sizes[feature] for feature in excluded)
            if free_cells < 0:
                break
            cacheable[key] = excluded
        return cacheable

    def _run(
        self,
        jobs: Sequence[_HistogramJob],
        plans: Sequence[TreePlan],
        trees: Sequence[Tree],
    ) -> Iterator[Any]:
        """Yield the result of each job, batching jobs into as few passes as memory allows."""
        sizes = self.bins.layout.sizes
        n_partitions = self.blocks.n_partitions
        batch, task_bytes, total_bytes = [], 0, 0
        for job in jobs:
            tree_idx, node, target, _, sibling_features = job
            if isinstance(target, CandidateRanges):
                target_sizes = [target.n_cells]
            else:
                target_sizes = (
                    sizes if target is None else [sizes[feature] for feature in target]
                )
            sizes_by_node = (
                {node: target_sizes, node ^ 1: [sizes[x] for x in sibling_features]}
                if sibling_features
                else {node: target_sizes}
            )
            for node_id, cell_counts in sizes_by_node.items():
                n_rows = (
                    self.blocks.n_rows
                    if node_id == ROOT
                    else trees[tree_idx].sums[node_id][0]
                )
                task_bytes += CELL_BYTES * min(
                    sum(cell_counts), n_rows * len(cell_counts)
                )
                total_bytes += CELL_BYTES * min(
                    sum(cell_counts) * n_partitions, n_rows * len(cell_counts)
                )
            batch.append(job)
            if task_bytes > TASK_BYTES or job is jobs[-1]:
                yield from self._pass(batch, plans, trees, total_bytes)
                batch, task_bytes, total_bytes = [], 0, 0

    def _pass(
        self,
        jobs: Sequence[_HistogramJob],
        plans: Sequence[TreePlan],
        trees: Sequence[Tree],
        max_bytes: float,
    ) -> list[Any]:
        specs: dict[int, _TreeTaskSpec] = defaultdict(lambda: _TreeTaskSpec({}, {}))
        for key, (tree_idx, node, target, _, sibling_features) in enumerate(jobs):
            spec = specs[tree_idx]
            spec.subjects.setdefault(node, []).append((key, target))
            if sibling_features:
                spec.subjects.setdefault(node ^ 1, []).append(
                    (key, _SiblingFeatures(sibling_features))
                )
            spec.splits.update(
                (ancestor, trees[tree_idx].splits[ancestor])
                for ancestor in ancestors(node)
            )
        specs_by_sample = defaultdict(list)
        for tree_idx, spec in specs.items():
            specs_by_sample[plans[tree_idx].sample, plans[tree_idx].measure].append(
                spec
            )
        is_exact = any(plans[tree_idx].rule.is_exact for tree_idx in specs)
        min_max_features = self.bins.coarse if is_exact else ()
        n_full_histograms = sum(job.subject is None for job in jobs)
        results = self.blocks.aggregate(
            partial(
                _build_node_histograms,
                dict(specs_by_sample),
                self.bins.layout,
                min_max_features,
            ),
            Histogram.merge,
            max_bytes,
            partial(_finalize_histogram, [job.finish for job in jobs]),
            (
                BLOCKS_PER_BATCH
                if len(jobs) > MANY_JOBS
                or n_full_histograms >= FULL_HISTOGRAM_JOBS_THRESHOLD
                else 1
            ),
        )
        return [results.get(key) for key in range(len(jobs))]

    def _requests(
        self,
        nodes: Sequence[tuple[int, int]],
        plans: Sequence[TreePlan],
        trees: Sequence[Tree],
    ) -> list[_HistogramRequest]:
        """Build one request per distinct set of rows, covering the union of candidate features.

        Related trees often share their upper nodes and most of the candidate features there.
        """
        requests: dict[tuple, _HistogramRequest] = {}
        for tree_idx, node in nodes:
            plan, splits = plans[tree_idx], trees[tree_idx].splits
            features = _select_node_features(plan, node, len(self.bins.features))
            path = tuple(splits[ancestor].identity for ancestor in ancestors(node))
            key = plan.sample, node, path, features is None
            request = requests.setdefault(
                key, _HistogramRequest(tree_idx, node, features, {})
            )
            request.searches.setdefault((plan.rule, plan.seed, features), []).append(
                tree_idx
            )
            if features != request.features:
                union = tuple(sorted({*features, *request.features}))
                requests[key] = request._replace(features=union)
        # Sort by sample so that, if a level takes several passes, each draws only some of the samples.
        sample_order = {plan.sample: tree_idx for tree_idx, plan in enumerate(plans)}
        return sorted(
            requests.values(),
            key=lambda request: sample_order[plans[request.tree_no].sample],
        )


def _build_node_histograms(
    orders: Mapping[tuple[SampleFn, StatisticsFn], Sequence[_TreeTaskSpec]],
    layout: HistogramLayout,
    with_ends: Collection[int],
    blocks: Sequence[Block],
) -> Iterator[tuple[int, Histogram]]:
    columns = BinnedColumns.joined([block.inputs for block in blocks])
    tree_counts = Counter(
        spec.features(layout) for specs in orders.values() for spec in specs
    )
    distinct_by_features = {
        features: columns.distinct(features)
        for features, n_trees in tree_counts.items()
        if len(features) <= FEW_FEATURES and n_trees >= MANY_TREES_THRESHOLD
    }
    for (sample_fn, statistics_fn), specs in orders.items():
        block_samples = list(map(sample_fn, blocks))
        arrays = (
            [np.concatenate(parts) for parts in zip(*block_samples)]
            if block_samples[1:]
            else block_samples[0]
        )
        sampled = _SampledRows(
            columns, arrays, statistics_fn, np.flatnonzero(arrays[0] > 0)
        )
        for spec in specs:
            grouping = distinct_by_features.get(spec.features(layout))
            rows = (
                sampled.merged(*grouping)
                if grouping and len(sampled.places)
                else sampled
            )
            yield from rows.histograms(spec, layout, with_ends)


@dataclass(frozen=True)
class _SampledRows:
    """The rows of one sample. `places` holds their indices into `columns` and the `drawn` arrays."""

    columns: BinnedColumns
    drawn: Sequence[np.ndarray]
    measure: StatisticsFn
    places: np.ndarray

    @cached_property
    def _lanes(self) -> list[np.ndarray]:
        return pack_statistics(self._measured(self.places))

    def _measured(self, rows: np.ndarray) -> np.ndarray:
        if len(rows) <= STATISTICS_BATCH_SIZE:
            return self.measure(*(array.take(rows) for array in self.drawn))
        batches = np.array_split(rows, len(rows) // STATISTICS_BATCH_SIZE + 1)
        return np.concatenate(list(map(self._measured, batches)), axis=1)

    def merged(self, distinct: BinnedColumns, group_ids: np.ndarray) -> _SampledRows:
        """Aggregate to one row per group, summing the statistics of its members."""
        sampled_group_ids = group_ids.take(self.places).astype(np.intp)
        totals = np.array(
            unpack_statistics(
                sum_packed_statistics(sampled_group_ids, self._lanes, distinct.n_rows)
            )
        )
        return _SampledRows(
            distinct, totals, _identity_statistics, np.flatnonzero(totals[0] > 0)
        )

    def histograms(
        self, spec: _TreeTaskSpec, layout: HistogramLayout, with_ends: Collection[int]
    ) -> Iterator[tuple[int, Histogram]]:
        columns = self.columns
        all_features = range(len(layout.sizes))
        for node, rows in descend(
            spec.splits, columns, self.places, wanted=spec.subjects
        ):
            for key, target in spec.subjects.get(node, ()):
                statistics = self._measured(rows)
                if isinstance(target, CandidateRanges):
                    yield key, target.zoom(
                        columns.values[target.feature].take(rows), statistics
                    )
                    continue
                features = target or all_features
                histogram = Histogram.of(
                    columns, statistics, rows, features, layout, with_ends
                )
                yield key, (
                    histogram.shifted(layout.offsets[-1])
                    if isinstance(target, _SiblingFeatures)
                    else histogram
                )


def _finalize_histogram(
    steps: Sequence[Callable[[Histogram], Any]], key: int, histogram: Histogram
) -> Any:
    return steps[key](histogram)


def _search_splits(
    bins: Broadcast,
    wanted: Mapping[int, Sequence[_SearchSpec]],
    built: int,
    parent: _CachedHistogram | None,
    keep: Mapping[int, tuple[int, ...]],
    histogram: Histogram,
) -> list[tuple[int, list[SplitSearchResult], _CachedHistogram | None]]:
    """Find the best splits for the `built` node, its sibling or both.

    Histograms with per-cell min/max values (`ends`) cannot be subtracted, so they are not cached.
    """
    results, layout = [], bins.value.layout
    histogram, sibling_part = histogram.parted(layout.offsets[-1])
    for node, searches in wanted.items():
        node_hist = histogram
        if node != built:
            node_hist = parent.histogram.without(
                histogram.lacking(parent.lacks, layout)
            )
            node_hist = (
                Histogram.merge([node_hist, sibling_part])
                if parent.lacks
                else node_hist
            )
        search_results = []
        for rule, seed, features in searches:
            search_hist = (
                node_hist.only(features, layout)
                if features and searches[1:]
                else node_hist
            )
            search_results.append(
                find_best_split(search_hist, bins.value, rule, (*seed, node, 1))
            )
        has_splittable_child = any(
            rule.may_split(child, sums)
            for (rule, *_), result in zip(searches, search_results)
            for child, sums in zip(children(node), result.sides)
        )
        should_cache = node in keep and node_hist.ends is None and has_splittable_child
        cached = (
            _CachedHistogram(node_hist.lacking(keep[node], layout), keep[node])
            if should_cache
            else None
        )
        results.append((node, search_results, cached))
    return results


@lru_cache(maxsize=1 << 16)
def _shuffle_features(seed: tuple[int, ...], node: int, n_features: int) -> list[int]:
    return np.random.default_rng([*seed, node]).permutation(n_features).tolist()


def _select_node_features(
    plan: TreePlan, node: int, n_features: int
) -> tuple[int, ...] | None:
    """Return the candidate features for a node, or None for all.

    Takes the first allowed features from a random permutation of all features, so that trees that
    differ in one allowed feature sample subsets that are as similar as possible.
    """
    if plan.features is None and plan.n_tried in (None, n_features):
        return None
    shuffled = _shuffle_features(plan.seed, node, n_features)
    allowed = (
        shuffled
        if plan.features is None
        else [f for f in shuffled if f in plan.features]
    )
    return tuple(sorted(allowed[: plan.n_tried]))


def _record_split(
    tree: Tree, node: int, result: SplitSearchResult, rule: GrowthRule
) -> None:
    tree.sums[node], tree.values[node] = result.sums, rule.leaf_value(result.sums)
    if result.split is None or not rule.may_split(node, result.sums):
        return
    if rule.is_worthwhile(result.gain, tree.sums[ROOT][0]):
        tree.splits[node], tree.gains[node] = result.split, result.gain
        for child, sums in zip(children(node), result.sides):
            tree.sums[child], tree.values[child] = sums, rule.leaf_value(sums)


def _get_expandable_nodes(tree: Tree, rule: GrowthRule, visited: set[int]) -> list[int]:
    parents = (
        tree.splits if rule.max_leaves is None else tree.best_first(rule.max_leaves - 2)
    )
    return [
        child
        for parent in parents
        for child in children(parent)
        if child not in visited and rule.may_split(child, tree.sums[child])
    ]


def _prune_tree(tree: Tree, rule: GrowthRule) -> Tree:
    if rule.max_leaves is not None:
        tree = tree.cut_back(set(tree.best_first(rule.max_leaves - 1)).__contains__)
    return tree.pruned(rule.ccp_alpha * tree.sums[ROOT][0]) if tree.splits else tree
