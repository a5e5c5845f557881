"""Shared learner interfaces: training data, fit results and settings validation."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresift.learners.bins import BinningConfig, Bins
from faresift.learners.growth import TreeGrower
from faresift.learners.models import Model
from faresift.operators.encoding import CategoryDictionary
from faresift.operators.splitting import ClassSizes
from faresift.schema import FeatureSpec
from faresift.settings import Preparation, Settings
from faresift.sources.folders import Folder


@dataclass(frozen=True)
class TrainingSet:
    """Encoded, scaled rows with `subset_name` and `copies` columns, plus class counts per stage."""

    rows: DataFrame
    spec: FeatureSpec
    sizes: dict[str, ClassSizes]
    dictionary: CategoryDictionary
    shared: _GrowerPool | None = None

    def subset(self, *names: str) -> DataFrame:
        return self.rows.filter(F.col("subset_name").isin(*names))

    def with_held_out(self, *names: str) -> tuple[DataFrame, int]:
        """Return the training rows plus the named subsets (flagged `held_out`) and the row count."""
        held_out = (F.col("subset_name") != "train").cast("int")
        n_rows = sum(self.sizes[name].total for name in ("train", *names))
        return self.subset("train", *names).withColumn("held_out", held_out), n_rows

    def grower(self, binning: BinningConfig) -> AbstractContextManager[TreeGrower]:
        """Fit bins on the training rows and cache the binned rows until the context exits."""
        if self.shared:
            return self.shared.lend(binning)
        max_bins, max_values, nominal, is_exact, held_out = binning
        bins = Bins.fit(
            self.subset("train"), self.spec.features, nominal, max_bins, max_values
        )
        count_cols = ("copies", "held_out") if held_out else ("copies",)
        raw_features = bins.coarse if is_exact else ()
        return TreeGrower.on(
            *self.with_held_out(*held_out),
            bins,
            count_cols,
            raw_features,
            bool(held_out),
        )

    @contextmanager
    def sharing(self) -> Iterator[TrainingSet]:
        """Yield a copy of this set in which fits with the same binning share cached blocks."""
        grower_pool = _GrowerPool(self)
        try:
            yield replace(self, shared=grower_pool)
        finally:
            grower_pool.free_unused()


@dataclass
class _GrowerLease:
    grower: TreeGrower
    cache: ExitStack
    n_users: int = 0


class _GrowerPool:
    """Reference-counted growers, one per binning config. A cache miss evicts the idle ones."""

    def __init__(self, data: TrainingSet) -> None:
        self._data, self._lock = data, threading.RLock()
        self._loans: dict[BinningConfig, _GrowerLease] = {}

    @contextmanager
    def lend(self, binning: BinningConfig) -> Iterator[TreeGrower]:
        with self._lock:
            if binning not in self._loans:
                self.free_unused()
                with ExitStack() as stack:
                    grower = stack.enter_context(self._data.grower(binning))
                    grower.blocks.load()
                    self._loans[binning] = _GrowerLease(grower, stack.pop_all())
            lease = self._loans[binning]
            lease.n_users += 1
        try:
            with lease.grower.branch() as branched_grower:
                yield branched_grower
        finally:
            with self._lock:
                lease.n_users -= 1

    def free_unused(self) -> None:
        with self._lock:
            for binning in [
                key for key, lease in self._loans.items() if not lease.n_users
            ]:
                self._loans.pop(binning).cache.close()


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its training diagnostics tables."""

    model: Model
    tables: dict[str, DataFrame] = field(default_factory=dict)


@dataclass(frozen=True)
class Learner(Settings):
    """Hyperparameters for one model type. `preparation` holds its default preprocessing settings.

    `shares_passes` is true if fitting several learners together is cheaper than fitting each alone.
    """

    name: ClassVar[str]
    preparation: ClassVar[Preparation] = Preparation()
    shares_passes: ClassVar[bool] = False

    def fit(self, data: TrainingSet, checkpoint_dir: Folder) -> FitResult:
        """Fit on the training rows. Long-running fits save to and resume from `checkpoint_dir`."""
        raise NotImplementedError

    @classmethod
    def fit_together(
        cls, fits: Sequence[tuple[Self, Folder]], data: TrainingSet
    ) -> list[FitResult]:
        """Return the result of `fit` for each (learner, checkpoint directory) pair."""
        return [learner.fit(data, checkpoint_dir) for learner, checkpoint_dir in fits]


def resolve_count(setting: str | float | int | None, total: int) -> int:
    """Resolve a count, a fraction, "sqrt", "log2" or None (all) to a count out of `total`."""
    if setting is None:
        return total
    if isinstance(setting, str):
        return max(
            1, {"sqrt": math.isqrt(total), "log2": total.bit_length() - 1}[setting]
        )
    if isinstance(setting, int):
        return min(setting, total)
    return max(1, math.floor(round(setting * total, 6)))
