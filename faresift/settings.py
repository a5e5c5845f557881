"""Self-validating settings classes, including the training data preparation settings."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, fields, replace
from typing import Any, NamedTuple, Self


class Constraint(NamedTuple):
    wanted: str
    passes: Callable[[Any], bool]

    def __or__(self, other: Constraint) -> Constraint:
        return Constraint(
            f"{self.wanted} or {other.wanted}",
            lambda x: self.passes(x) or other.passes(x),
        )


def _is_number(value: Any) -> bool:
    return type(value) in (int, float) and math.isfinite(value)


def int_at_least(minimum: int) -> Constraint:
    return Constraint(
        f"a whole number from {minimum}", lambda x: type(x) is int and x >= minimum
    )


def one_of(*choices: Any) -> Constraint:
    return Constraint(f"one of {choices}", lambda x: x in choices)


BOOLEAN = Constraint("true or false", lambda x: type(x) is bool)
NONE = Constraint("None", lambda x: x is None)
NUMBER = Constraint("a number", _is_number)
POSITIVE = Constraint("a positive number", lambda x: _is_number(x) and x > 0)
NON_NEGATIVE = Constraint("a number from 0", lambda x: _is_number(x) and x >= 0)
POSITIVE_FRACTION = Constraint(
    "a share above 0 and up to 1", lambda x: _is_number(x) and 0 < x <= 1
)
FRACTION_BELOW_ONE = Constraint(
    "a share from 0 and below 1", lambda x: _is_number(x) and 0 <= x < 1
)
FRACTION_OR_COUNT = POSITIVE_FRACTION | int_at_least(1) | one_of("sqrt", "log2") | NONE


def validated_field(default: Any, constraint: Constraint) -> Any:
    """Declare a dataclass field that is validated against `constraint` on construction."""
    return field(default=default, metadata={"check": constraint})


@dataclass(frozen=True)
class Settings:
    """Base class for immutable settings that reject invalid values before any Spark job runs."""

    def __post_init__(self) -> None:
        for setting in fields(self):
            constraint = setting.metadata.get("check")
            value = getattr(self, setting.name)
            if constraint and not constraint.passes(value):
                raise ValueError(
                    f"{setting.name} must be {constraint.wanted}, not {value!r}"
                )

    def flat(self) -> dict[str, Any]:
        """Flatten the settings into a dict, using `outer.inner` keys for nested settings."""
        values = {}
        for setting in fields(self):
            value = getattr(self, setting.name)
            if isinstance(value, Settings):
                values |= {
                    f"{setting.name}.{name}": inner
                    for name, inner in value.flat().items()
                }
            else:
                values[setting.name] = value
        return values

    def changed(self, overrides: Mapping[str, Any]) -> Self:
        """Return a copy with `overrides` applied. Keys use the same format as `flat`."""
        unknown = sorted(set(overrides) - set(self.flat()))
        if unknown:
            raise ValueError(f"{type(self).__name__} has no settings {unknown}")
        values: dict[str, Any] = {}
        nested: dict[str, dict[str, Any]] = {}
        for name, value in overrides.items():
            outer, _, inner = name.partition(".")
            if inner:
                nested.setdefault(outer, {})[inner] = value
            else:
                values[name] = value
        values |= {
            outer: getattr(self, outer).changed(inner)
            for outer, inner in nested.items()
        }
        return replace(self, **values)


@dataclass(frozen=True)
class Preparation(Settings):
    """Settings for splitting, scaling and resampling tickets into a training set.

    `validation_share` is a fraction of the rows left after the test split; `round_per_class` rounds
    split sizes per class rather than overall. `fit_on="train"` excludes held-out rows when fitting
    the category dictionaries and the scaler. Training fraud rows are oversampled up to
    `fraud_ratio` of the non-fraud rows, unless `legit_target` or `fraud_target` set absolute class
    sizes.
    """

    scaling: str = validated_field("standard", one_of("standard", "maxabs"))
    fit_on: str = validated_field("all", one_of("all", "train"))
    test_share: float = validated_field(0.3, FRACTION_BELOW_ONE)
    validation_share: float = validated_field(0.0, FRACTION_BELOW_ONE)
    round_per_class: bool = validated_field(False, BOOLEAN)
    split_seed: int = validated_field(15, int_at_least(0))
    fraud_ratio: float = validated_field(0.4, NON_NEGATIVE)
    legit_target: int | None = validated_field(None, int_at_least(1) | NONE)
    fraud_target: int | None = validated_field(None, int_at_least(1) | NONE)
    resample_seed: int = validated_field(0, int_at_least(0))
