"""Loss history per boosting round or epoch, used for early stopping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from faresift.runtime import create_small_dataframe


def mean_loss(total: Sequence[float] | None) -> float | None:
    """Return the mean of a (loss sum, row count) pair, or None if there were no rows."""
    return None if total is None or not total[1] else total[0] / total[1]


@dataclass
class LossHistory:
    losses: list[tuple[float | None, float | None]] = field(default_factory=list)

    def __len__(self) -> int:
        return len(self.losses)

    def add(self, train_loss: float | None, val_loss: float | None) -> None:
        self.losses.append((train_loss, val_loss))

    @property
    def best_step(self) -> int:
        """The earliest step (1-based) with the lowest validation loss, or the last if none has one."""
        val_losses = [
            (loss, step)
            for step, (_, loss) in enumerate(self.losses, 1)
            if loss is not None
        ]
        return min(val_losses)[1] if val_losses else len(self)

    def is_stalled(self, patience: int | None) -> bool:
        return patience is not None and len(self) - self.best_step >= patience

    def to_frame(self, spark: SparkSession, step_col: str = "step_no") -> DataFrame:
        best_step = self.best_step
        rows = [
            (step, *losses, step == best_step)
            for step, losses in enumerate(self.losses, 1)
        ]
        schema = f"{step_col} int, train_loss double, val_loss double, is_best boolean"
        return create_small_dataframe(spark, rows, schema)

    @classmethod
    def from_frame(cls, df: DataFrame) -> LossHistory:
        return cls([(row.train_loss, row.val_loss) for row in sorted(df.collect())])
