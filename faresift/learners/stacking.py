"""A stacked ensemble of three boosted base models with a neural network meta-learner."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from operator import methodcaller
from typing import ClassVar

import numpy as np
from pyspark.sql import functions as F

from faresift.learners.base import FitResult, Learner, TrainingSet
from faresift.learners.boosting import (
    Booster,
    GradientBoosting,
    LeafwiseBoosting,
    NewtonBoosting,
)
from faresift.learners.models import (
    StackedModel,
    TreeModel,
    predict_base_models,
    forward_margin,
    sigmoid,
)
from faresift.learners.network import Network
from faresift.operators.votes import BASE_MODELS, VOTE_PATTERNS, VOTE_COLUMNS
from faresift.runtime import run_in_parallel
from faresift.settings import Preparation
from faresift.sources.folders import Folder
from faresift.sources.models import load_model


@dataclass(frozen=True)
class StackedEnsemble(Learner):
    """Fits base models on the training set and the meta-learner on their validation predictions."""

    name: ClassVar[str] = "stacked_ensemble"
    preparation: ClassVar[Preparation] = Preparation(
        scaling="maxabs",
        test_share=0.2,
        validation_share=0.1,
        round_per_class=True,
        fraud_ratio=0.389,
    )
    shares_passes: ClassVar[bool] = True

    leafwise: LeafwiseBoosting = LeafwiseBoosting()
    newton: NewtonBoosting = NewtonBoosting()
    gradient: GradientBoosting = GradientBoosting(
        n_estimators=1,
        learning_rate=0.01,
        max_depth=10,
        min_samples_split=300,
        min_samples_leaf=300,
        min_impurity_decrease=0.01,
        ccp_alpha=0.5,
    )
    combiner: Network = Network(
        units=(256, 128, 64, 32),
        dropout=0.1,
        first_dropout=0.0,
        batch_norm=True,
        optimizer="adadelta",
        learning_rate=0.1,
        epochs=5,
        patience=3,
        calibration_steps=10,
    )

    def fit(self, data: TrainingSet, checkpoint_dir: Folder) -> FitResult:
        return self.fit_together([(self, checkpoint_dir)], data)[0]

    @classmethod
    def fit_together(
        cls, fits: Sequence[tuple[StackedEnsemble, Folder]], data: TrainingSet
    ) -> list[FitResult]:
        """Fit several ensembles, sharing data passes between base models of the same type.

        Base models with identical settings are fitted only once.
        """
        if "validation" not in data.sizes:
            raise ValueError("stacking needs a validation share")
        spark = data.rows.sparkSession
        models_by_type = run_in_parallel(
            spark, [partial(_fit_base_models, name, fits, data) for name in BASE_MODELS]
        )
        combiner_tasks = [
            partial(
                ensemble._fit_combiner,
                dict(zip(BASE_MODELS, base_models)),
                data,
                checkpoint_dir,
            )
            for (ensemble, checkpoint_dir), base_models in zip(
                fits, zip(*models_by_type)
            )
        ]
        return run_in_parallel(spark, combiner_tasks)

    def _fit_combiner(
        self,
        base_models: dict[str, TreeModel],
        data: TrainingSet,
        checkpoint_dir: Folder,
    ) -> FitResult:
        votes_df = (checkpoint_dir / "votes").keep(
            lambda: predict_base_models(
                data.subset("validation"), base_models, ["row_id", "fraud"]
            )
        )
        architecture, parameters, history = self.combiner.train(
            votes_df.withColumn("copies", F.lit(1)),
            data.sizes["validation"].total,
            {},
            VOTE_COLUMNS,
            checkpoint_dir / "combiner",
        )
        margins = forward_margin(
            np.array(VOTE_PATTERNS),
            architecture.layers(parameters),
            architecture.activation,
        )
        model = StackedModel(base_models, sigmoid(margins).tolist())
        return FitResult(
            model, {"loss_history": history.to_frame(checkpoint_dir.spark, "epoch_no")}
        )


def _fit_base_models(
    name: str, fits: Sequence[tuple[StackedEnsemble, Folder]], data: TrainingSet
) -> list[TreeModel]:
    """Fit the named base model of each ensemble, reusing any saved by an interrupted run."""
    model_paths, pending = [], {}
    for ensemble, checkpoint_dir in fits:
        booster, model_path = getattr(ensemble, name), checkpoint_dir / f"{name}_model"
        # Compare settings by repr, because a count of 1 and a fraction of 1.0 compare equal.
        model_paths.append((repr(booster), model_path))
        if not model_path.exists():
            pending.setdefault(repr(booster), (booster, checkpoint_dir / name))
    fitted = dict(zip(pending, Booster.fit_together(list(pending.values()), data)))
    for settings_key, model_path in model_paths:
        if settings_key in fitted:
            model_path.publish(
                methodcaller(
                    "fill", fitted[settings_key].model.tables(model_path.spark)
                )
            )
    return [load_model(model_path) for _, model_path in model_paths]
