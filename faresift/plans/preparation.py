"""Split, rebalance, encode and scale raw tickets into a stored training set."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.functions.labels import is_labelled
from faresift.learners.base import TrainingSet
from faresift.operators.encoding import DICTIONARY_SCHEMA, CategoryDictionary
from faresift.operators.resampling import (
    balance_report,
    oversample_sets,
    oversampled_sizes,
)
from faresift.operators.scaling import STATISTICS_SCHEMA, Scaler
from faresift.operators.splitting import ClassSizes, split
from faresift.runtime import run_in_parallel, ensure_parallelism
from faresift.schema import TICKET_SPEC, FeatureSpec, require_columns
from faresift.settings import Preparation
from faresift.sources.folders import Folder
from faresift.sources.tables import TicketSource, read_tickets, stable_id


@dataclass(frozen=True)
class Encoders:
    """The fitted category dictionary and scaler that transform raw tickets into model features."""

    dictionary: CategoryDictionary
    scaler: Scaler
    scaling: str = "standard"

    @classmethod
    def fit(
        cls, df: DataFrame, spec: FeatureSpec, scaling: str = "standard"
    ) -> Encoders:
        fit_tasks = (
            partial(CategoryDictionary.fit, df, spec.categorical),
            partial(Scaler.fit, df, spec.scaled),
        )
        return cls(*run_in_parallel(df.sparkSession, fit_tasks), scaling)

    @classmethod
    def load(cls, encoders_dir: Folder, spec: FeatureSpec) -> Encoders:
        """Load encoders from a folder containing the saved output of `tables`."""
        (scaling,) = (encoders_dir / "scaler").names()
        scaler = Scaler.from_frame(
            (encoders_dir / "scaler" / scaling).read(STATISTICS_SCHEMA), spec.scaled
        )
        dictionary = CategoryDictionary(
            (encoders_dir / "dictionary").read(DICTIONARY_SCHEMA), spec.categorical
        )
        return cls(dictionary, scaler, scaling)

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        stats_df = self.scaler.to_frame(spark)
        return {
            "dictionary": self.dictionary.entries,
            f"scaler/{self.scaling}": stats_df,
        }

    def apply(self, df: DataFrame) -> DataFrame:
        require_columns(df, [*self.dictionary.features, *self.scaler.statistics])
        return self.scaler.scale(self.dictionary.encode(df), self.scaling)


@dataclass(frozen=True)
class PreparedDataset:
    """A stored training set with a deterministic ID derived from the input files and settings."""

    set_id: int
    folder: Folder
    settings: Preparation
    data: TrainingSet
    encoders: Encoders


def prepare(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings: Preparation = Preparation(),
    spec: FeatureSpec = TICKET_SPEC,
) -> PreparedDataset:
    """Write the training set under `output_path/prepared`, or reuse it if it already exists.

    The folder contains `rows` partitioned by subset, `dictionary`, `scaler`, `class_counts`,
    the `unlabelled` tickets and, for text input, the `rejected` lines.
    """
    source = read_tickets(spark, input_path, spec)
    set_id = stable_id(source.fingerprint(), settings)
    dataset_dir = Folder(spark, output_path) / "prepared" / set_id
    dataset_dir.publish(partial(_write_dataset, source, settings))

    encoders = Encoders.load(dataset_dir, spec)
    counts = {
        (r.stage, r.fraud): r.n_rows
        for r in (dataset_dir / "class_counts").read().collect()
    }
    stage_sizes = {
        stage: ClassSizes(counts[stage, 0], counts[stage, 1]) for stage, _ in counts
    }
    df = (dataset_dir / "rows").read(
        f"{spec.encoded_schema}, copies int, subset_name string"
    )
    df = df.select(*spec.columns, "subset_name", "copies")
    training_set = TrainingSet(df, spec, stage_sizes, encoders.dictionary)
    return PreparedDataset(set_id, dataset_dir, settings, training_set, encoders)


def _write_dataset(source: TicketSource, settings: Preparation, to: Folder) -> None:
    split_and_resample = partial(_split_and_resample, source.rows, settings)
    fit_encoders = partial(Encoders.fit, spec=source.spec, scaling=settings.scaling)
    if settings.fit_on == "all":
        (df, stage_sizes), encoders = run_in_parallel(
            to.spark, [split_and_resample, partial(fit_encoders, source.rows)]
        )
    else:
        df, stage_sizes = split_and_resample()
        encoders = fit_encoders(df.filter(F.col("subset_name") == "train"))
    tables = {
        "rows": encoders.apply(df),
        "class_counts": balance_report(to.spark, stage_sizes),
        **encoders.tables(to.spark),
        **source.set_aside(),
    }
    to.fill(tables, partition_by=["subset_name"])


def _split_and_resample(
    tickets: DataFrame, settings: Preparation
) -> tuple[DataFrame, dict[str, ClassSizes]]:
    """Return the labelled tickets with `subset_name` and `copies`, and class sizes per stage."""
    split_df, subsets = split(
        tickets.filter(is_labelled()),
        settings.test_share,
        settings.validation_share,
        settings.split_seed,
        settings.round_per_class,
    )
    train_sizes = subsets["train"]
    base_sizes = train_sizes._replace(legit=settings.legit_target or train_sizes.legit)
    target_sizes = oversampled_sizes(base_sizes, settings.fraud_ratio)
    target_sizes = target_sizes._replace(
        fraud=settings.fraud_target or target_sizes.fraud
    )
    sampling_specs = {
        "copies": (F.col("subset_name") == "train", train_sizes, target_sizes)
    }
    resampled_df = oversample_sets(
        ensure_parallelism(split_df, "row_id"), sampling_specs, settings.resample_seed
    )
    labelled_sizes = ClassSizes.combined(subsets.values())
    return resampled_df, {
        "labelled": labelled_sizes,
        **subsets,
        "resampled": target_sizes,
    }
