"""Builders for small test tables. All generated rows, including corrupt lines, are synthetic."""

from __future__ import annotations

import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from faresift.schema import TICKET_SPEC, FeatureSpec

NAN = float("nan")
EDGE_CASE_TEXTS = ["", "a", "A", "a ", "10", "2", 'x;"y"', None]
EDGE_CASE_TEXTS += ["\u00e9", "e\u0301", "\uffee", "\U0001f686"]
EDGE_CASE_NUMBERS = [0.0, -0.0, 1.5, -7.25, 3.0, 1e6, NAN, None]
START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

TOY_SPEC = FeatureSpec(("colour", "shape"), ("size", "weight", "flat"))


def sample_choices(rng: np.random.Generator, choices: list, size: int) -> list:
    return [choices[index] for index in rng.integers(len(choices), size=size)]


def read(folder: Path, name: str = "tickets") -> pd.DataFrame:
    return pd.read_parquet(folder / f"{name}.parquet")


def filter_labelled(tickets: pd.DataFrame) -> pd.DataFrame:
    return tickets[tickets.fraud.isin([0, 1])].astype({"fraud": int})


def write_toy_tickets(folder: Path, n_rows: int = 900, seed: int = 1) -> Path:
    """Write a tickets table matching `TOY_SPEC`, with labels generated by a noisy rule."""
    rng = np.random.default_rng(seed)
    colour = sample_choices(rng, [*"abcdefgh", None], n_rows)
    size = np.where(rng.random(n_rows) < 0.1, NAN, rng.normal(size=n_rows).round(2))
    fraud_prob = (
        0.05 + 0.5 * np.isin(colour, ["b", "g"]) * (size > 0) + 0.3 * np.isnan(size)
    )
    columns = {
        "row_id": np.arange(n_rows) * 3,
        "colour": pa.array(colour, pa.string()),
        "shape": pa.array(
            sample_choices(rng, ["round", "square"], n_rows), pa.string()
        ),
        "size": size,
        "weight": rng.integers(20, size=n_rows).astype(float),
        "flat": np.full(n_rows, 0.1),
        "fraud": (rng.random(n_rows) < fraud_prob).astype(np.int32),
    }
    folder.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), folder / "tickets.parquet")
    return folder


def make_export_line(row_id="7", text="x", number="1.5", fraud="0") -> str:
    return ";".join([row_id, text, *["07"] * 16, number, *["2"] * 7, fraud])


def export_lines() -> list[str]:
    header = ";".join(TICKET_SPEC.columns)
    texts = [
        '"a;b"',
        '"say ""no"""',
        '""',
        '"NA"',
        "N/A",
        " NULL",
        "na",
        '";"',
        "\u00e9\U0001f686",
    ]
    numbers = ["-.5", "5.", "+1E-3", "NaN", '"4"']
    numbers += ["1e999", "1,5", " 1", "1d", "Infinity", "0x1", "."]
    row_ids = ["", "-1", "1.0", "9" * 18, "9" * 19, "\u0663", "007"]
    labels = ["1", "", "NULL", "2", "1.0", "1\r", "1\r\r", '"1"']
    return [
        "\ufeff" + header,
        *(make_export_line(text=text) for text in texts),
        *(make_export_line(number=number) for number in numbers),
        *(make_export_line(row_id=row_id) for row_id in row_ids),
        *(make_export_line(fraud=fraud) for fraud in labels),
        make_export_line(row_id="x", number="y", fraud="z"),
        *[
            "",
            "\r",
            header,
            "1;2",
            make_export_line() + ";",
            make_export_line(),
            make_export_line(),
        ],
    ]


def write_edge_case_tables(template: Path, folder: Path) -> Path:
    """Write tables with the schemas in `template` and many nulls, ties, duplicates and hot keys."""
    rng = np.random.default_rng(0)

    def write_table(name: str, columns: dict, n_duplicates: int = 0) -> None:
        table = pa.table(columns, schema=pq.read_schema(template / f"{name}.parquet"))
        indices = np.r_[
            np.arange(len(table)), np.zeros(n_duplicates, int), np.arange(n_duplicates)
        ]
        pq.write_table(table.take(rng.permutation(indices)), folder / f"{name}.parquet")

    def sample_timestamps(size: int) -> list[datetime]:
        return [
            START_TIME + timedelta(hours=int(hour))
            for hour in rng.integers(-30, 60, size)
        ]

    def make_tickets(row_ids: list[int], texts: list, numbers: list) -> dict:
        n = len(row_ids)
        columns = {
            name: sample_choices(rng, texts, n) for name in TICKET_SPEC.categorical
        }
        columns |= {
            name: sample_choices(rng, numbers, n) for name in TICKET_SPEC.numeric
        }
        columns = {
            name: values[:1] * (n // 3) + values[n // 3 :]
            for name, values in columns.items()
        }
        return {
            "row_id": row_ids,
            **columns,
            "fraud": sample_choices(rng, [0] * 8 + [1, None, -1, 2], n),
        }

    constant_columns = {"duplex": ["x"] * 300, "place": [None] * 300}
    constant_columns |= {"delai_av": [None, NAN] * 150, "frais_dossier": [0.1] * 300}
    write_table(
        "tickets",
        make_tickets(list(range(300)), EDGE_CASE_TEXTS, EDGE_CASE_NUMBERS)
        | constant_columns,
    )
    feed = make_tickets(
        [280 + n // 3 for n in range(120)],
        [*EDGE_CASE_TEXTS, "new"],
        [*EDGE_CASE_NUMBERS, -2e6],
    )
    cdc_columns = {
        "revision": [1, 2, 5] * 40,
        "changed_at": sample_timestamps(120),
        "sent_at": sample_timestamps(120),
    }
    write_table("ticket_feed", feed | cdc_columns, n_duplicates=30)

    lines = export_lines()
    line_numbers = [*range(1, len(lines) + 1), 1]
    file_names = ["a/data.csv"] * len(lines) + ["b/data.csv"]
    write_table(
        "export_lines",
        {"file_name": file_names, "line_no": line_numbers, "line": [*lines, lines[0]]},
    )

    scorers = np.repeat(
        ["leafwise", "newton", "gradient", "Newton", "calm"], 200
    ).tolist()
    scores = [0.0, -0.0, 0.5, 1.0, -1.0, NAN, None, *rng.random(30).round(2)]
    score_log = {
        "row_id": list(range(150, 350)) * 5,
        "scorer": scorers,
        "subset_name": sample_choices(rng, ["train", "validation", "test"], 800)
        + ["validation"] * 200,
        "fraud": sample_choices(rng, [0, 0, 0, 0, 1, 1, None, 2], 800) + [0] * 200,
        "score": sample_choices(rng, scores, 1000),
        "scored_at": sample_timestamps(1000),
    }
    write_table("score_log", score_log, n_duplicates=100)

    runs = {
        "run_id": list(range(60)),
        "sweep_id": sample_choices(rng, [1, 1, 1, 2, 3, None], 59) + [4],
        "model_name": sample_choices(
            rng, ["decision_tree", "Tree", "adaboost", "stacked_ensemble"], 60
        ),
        "status": sample_choices(rng, ["FINISHED"] * 4 + ["finished", "FAILED"], 59)
        + ["KILLED"],
        "started_at": sample_timestamps(60),
        "ended_at": sample_choices(rng, [*sample_timestamps(5), None], 60),
    }
    write_table("train_runs", runs)
    param_variants = {
        "criterion": ["gini", "entropy", "gini", "Gini", None],
        "max_depth": ["50", "50.0", "1.5e2", "50.5", "3e9", " 50", "None"],
        "min_samples_split": ["10", "+10", "1000", "1e999"],
        "min_samples_leaf": ["20", "800.", "21"],
        "min_impurity_decrease": ["0.01", "1.0e-02", ".1", "1e-4", "NaN"],
    }
    params = {
        "run_id": list(range(2, 66)) * 5,
        "param_name": np.repeat(list(param_variants), 64).tolist(),
        "param_value": [
            x
            for choices in param_variants.values()
            for x in sample_choices(rng, choices, 64)
        ],
    }
    write_table("run_params", params, n_duplicates=20)
    metrics = {
        "run_id": [3] * 500 + rng.integers(65, size=1000).tolist(),
        "entry_no": list(range(1500)),
        "metric_name": sample_choices(
            rng, ["f1_score", "recall_score", "loss", *["val_loss"] * 4], 1500
        ),
        "epoch_no": sample_choices(rng, [*range(1, 30), *[None] * 9], 1500),
        "metric_value": sample_choices(
            rng, [0.0, 0.25, 0.5, 0.75, 2.0, 60.0, NAN, None], 1500
        ),
        "logged_at": sample_timestamps(1500),
    }
    write_table("run_metrics", metrics, n_duplicates=100)
    for name in ("saved_models", "tree_nodes", "net_embeddings", "net_units"):
        shutil.copyfile(template / f"{name}.parquet", folder / f"{name}.parquet")
    return folder
