"""Feature specification for the ticket table and schemas for the related tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, NumericType, StringType


@dataclass(frozen=True)
class FeatureSpec:
    """The categorical and numeric features of a table keyed by `row_id` and labelled by `fraud`.

    `unscaled` lists the numeric features that are excluded from scaling during training.
    """

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    unscaled: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.features:
            raise ValueError("at least one feature is needed")
        if len(set(self.columns)) != len(self.columns):
            raise ValueError("every column must have exactly one role")
        if not set(self.unscaled) <= set(self.numeric):
            raise ValueError("only numeric features can be unscaled")

    def with_unscaled(self, names: Sequence[str]) -> FeatureSpec:
        return FeatureSpec(
            self.categorical, (*self.numeric, *names), (*self.unscaled, *names)
        )

    @property
    def scaled(self) -> tuple[str, ...]:
        return tuple(name for name in self.numeric if name not in self.unscaled)

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.categorical, *self.numeric)

    @property
    def columns(self) -> tuple[str, ...]:
        return ("row_id", *self.features, "fraud")

    @property
    def schema(self) -> str:
        return self._schema("string")

    @property
    def encoded_schema(self) -> str:
        return self._schema("int")

    @property
    def feed_schema(self) -> str:
        return f"{self.schema}, revision int, changed_at timestamp, sent_at timestamp"

    def _schema(self, category_type: str) -> str:
        categorical_fields = [f"`{name}` {category_type}" for name in self.categorical]
        numeric_fields = [f"`{name}` double" for name in self.numeric]
        return ", ".join(
            ["row_id bigint", *categorical_fields, *numeric_fields, "fraud int"]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the declared schema, raising on missing, undeclared or mistyped columns."""
        require_columns(df, self.columns)
        undeclared = [name for name in df.columns if name not in self.columns]
        if undeclared:
            raise ValueError(f"columns without a declared role: {undeclared}")
        expected_types = {"row_id": IntegralType, "fraud": IntegralType}
        expected_types |= dict.fromkeys(self.categorical, StringType)
        expected_types |= dict.fromkeys(self.numeric, NumericType)
        mistyped = [
            f.name
            for f in df.schema
            if not isinstance(f.dataType, expected_types[f.name])
        ]
        if mistyped:
            raise ValueError(f"columns whose type does not suit their role: {mistyped}")
        return df.selectExpr(
            "cast(row_id as bigint)",
            *(f"`{name}`" for name in self.categorical),
            *(f"cast(`{name}` as double)" for name in self.numeric),
            "cast(fraud as int)",
        )


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"missing columns: {missing}")


# The feature columns of a rail ticket, in table order.
TICKET_SPEC = FeatureSpec(
    categorical=(
        "origine",
        "destination",
        "voiture",
        "duplex",
        "place",
        "classe_voiture",
        "lib_article",
        "lib_canal_dist",
        "type_point_vente",
        "lib_canal_av",
        "lib_motif_av",
        "lib_nature_av",
        "cd_poste_av",
        "lib_transporteur",
        "list_type_paiement",
        "date_prestation_bin",
        "date_naissance_bin",
    ),
    numeric=(
        "montant",
        "montant_av",
        "delai_achat",
        "delai_av",
        "nb_voyageurs",
        "nb_operations_av",
        "distance_km",
        "frais_dossier",
    ),
)

EXPORT_LINES_SCHEMA = "file_name string, line_no bigint, line string"
SCORE_LOG_SCHEMA = "row_id bigint, scorer string, subset_name string, fraud int, score double, scored_at timestamp"
TRAIN_RUNS_SCHEMA = (
    "run_id bigint, sweep_id bigint, model_name string, status string, "
    "started_at timestamp, ended_at timestamp"
)
RUN_PARAMS_SCHEMA = "run_id bigint, param_name string, param_value string"
RUN_METRICS_SCHEMA = (
    "run_id bigint, entry_no int, metric_name string, epoch_no int, metric_value double, "
    "logged_at timestamp"
)
SAVED_MODELS_SCHEMA = (
    "model_id bigint, model_name string, version_no int, kind string, base_margin double, "
    "registered_at timestamp"
)
TREE_NODES_SCHEMA = (
    "tree_no int, node_no int, feature string, threshold double, left_values array<string>, "
    "missing_left boolean, left_no int, right_no int, gain double, n_legit bigint, "
    "n_fraud bigint, node_value double"
)
NET_EMBEDDINGS_SCHEMA = "feature string, category string, embedding array<double>"
NET_UNITS_SCHEMA = "layer_no int, unit_no int, bias double, weights array<double>"
