"""Small test tables of edge-case rows. All data, including the malformed text, is synthetic.

Every table is skewed: one key or one repeated vector accounts for about a third of the rows.
"""

from datetime import datetime, timedelta
from itertools import pairwise
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.presets import SEARCH_GRID
from foldwise.sources.tables import ATTRIBUTES, FEATURES, OUTPUTS, SCHEMAS, TARGETS

START_TIME = datetime(2024, 3, 4, 23, 30)
USABLE_MODEL_IDS = list(range(100, 108))
NULL_AND_NON_FINITE_VALUES = (None, nan, inf, -inf)
INVALID_NUMBER_STRINGS = (
    "nan",
    "inf",
    "Infinity",
    "n/a",
    "1e999",
    "4.5f",
    "1d",
    "0x1A",
    "",
    "1 2",
    ".",
    "1e",
    "1_0",
)
INVALID_NUMBER_STRINGS += (
    "\N{MINUS SIGN}1",
    "\N{FULLWIDTH DIGIT ONE}",
    "1\x1c",
    "+-1",
    "1.2.3",
    "e5",
    "1e2.5",
    "-",
)
EDGE_CASE_NUMBER_STRINGS = (
    "+1.5",
    "-.5",
    "2.",
    "1E-2",
    "-0",
    "007",
    "\t3.25 ",
    "\x0b1\x0c",
    "1e-999",
)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(tables_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to Parquet. Tables missing from ``tables`` are written empty."""
    tables_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def make_regression_row(sample_id: int, features, targets=()) -> dict:
    return (
        {"id": sample_id}
        | dict(zip(FEATURES, map(float, features)))
        | dict(zip(TARGETS, map(float, targets)))
    )


def generate_edge_case_rows() -> dict[str, list[dict]]:
    rng = np.random.default_rng(7)
    train = _generate_regression_rows(rng, 150)
    blind = _generate_regression_rows(rng, 90)
    samples = _generate_class_samples(rng)
    blind += [
        make_regression_row(-1, [train[100][name] for name in FEATURES]),
        make_regression_row(-2, np.full(12, 1e4)),
    ]
    base_tables = {
        "reg_train": train,
        "reg_blind": blind,
        "reg_predictions": _generate_predictions(rng, [row["id"] for row in train]),
        "cls_samples": samples,
        "cls_scores": _generate_scores(rng, [row["row_id"] for row in samples]),
        "search_trials": _generate_trials(rng),
        "epoch_losses": _generate_losses(rng),
    }
    return {name: _add_duplicates(rng, rows) for name, rows in base_tables.items()} | {
        "reg_lines": _generate_regression_lines(rng, [row["id"] for row in train]),
        "reg_models": _generate_models(
            rng, 12, 4, lambda i: {"l2": [None, 1e-3, nan][i % 3]}
        ),
        "cls_lines": _generate_whitespace_lines(rng),
        "cls_csv_lines": _generate_label_first_lines(rng),
        "cls_models": _generate_models(
            rng, 6, 1, lambda i: {"dataset_id": [1, 1, 1, 2, 99][i % 5]}
        ),
        "embeddings": _generate_embeddings(rng),
    }


def _add_duplicates(rng, rows: list[dict]) -> list[dict]:
    rows = rows + rows[::9] + rows[-1:] * 20
    return [rows[i] for i in rng.permutation(len(rows))]


def _generate_features(rng, count: int) -> np.ndarray:
    correlated = rng.normal(size=(count, 3)) @ np.cos(np.arange(36).reshape(3, 12))
    features = correlated + rng.normal(size=(count, 12)) / 5
    features[::3] = 0.25
    return features * np.geomspace(0.05, 100, 12) + 2100 * (np.arange(12) == 7)


def _generate_regression_rows(rng, count: int) -> list[dict]:
    features = _generate_features(rng, count)
    targets = np.sin(features[:, 2:6]) + rng.normal(size=(count, 4)) / 10
    ids = [-(2**63), 2**63 - 1, 0, *(3 * 10**9 + 7 * i for i in range(count - 3))]
    rows = [make_regression_row(*values) for values in zip(ids, features, targets)]
    for row, invalid_value, column in zip(
        rows[10:],
        NULL_AND_NON_FINITE_VALUES * 2,
        ("x1", "x12", "y1", "y4", "y2", "x5", "x6", "x7"),
    ):
        row[column] = invalid_value
    rows[20] |= {"x2": nan, "x3": None}
    return rows


def _generate_regression_lines(rng, existing_ids: list[int]) -> list[dict]:
    rows = []
    for kind, width in (("train", 16), ("blind", 12), ("Train", 16)):
        values = np.column_stack(
            [_generate_features(rng, 70), rng.normal(size=(70, 4))]
        )[:, :width]
        fields = [[f"{value:.6f}" for value in row] for row in values]
        ids = [*existing_ids[5:25], *range(1, 31), *[30] * 20]
        rest = ",".join(fields[1][1:])
        lines = [",".join([str(key), *row]) for key, row in zip(ids, fields)]
        lines += [
            f"{100 + i},{field},{rest}"
            for i, field in enumerate(INVALID_NUMBER_STRINGS + EDGE_CASE_NUMBER_STRINGS)
        ]
        lines += [
            f"{key},0.5,{rest}"
            for key in ("+41", " -42 ", "4.0", "4e1", 2**63, "", "\u0664", "\ufeff9")
        ]
        lines += [
            f"50,1,{rest}\r",
            f"51,1,{rest},extra,,",
            f"52,1,{rest} # a, b",
            f"53,1,#{rest}",
            f"2,bad,{rest}",
        ]
        lines += [
            "",
            " \t\r",
            "#",
            "  # note",
            "#" + "x," * 9000,
            "\u00a0",
            ",",
            "1,2,3",
            f"54,{rest}",
            "id,x1,x2",
        ]
        lines.append(f"55,1,{rest}".replace(",", ";"))
        rows += [
            dict(file_name=f"{kind}-{i % 2}.csv", kind=kind, line=line)
            for i, line in enumerate(lines)
        ]
    return _assign_line_ids(rows)


def _assign_line_ids(rows: list[dict]) -> list[dict]:
    return [row | {"line_id": 2**33 + 3 * i} for i, row in enumerate(rows)]


def _generate_predictions(rng, ids: list[int]) -> list[dict]:
    pairs = [(1, key) for key in ids[:60]] + [(-3, key) for key in (*ids[40:90], 5, 6)]
    pairs += [(run_id, ids[30]) for run_id in range(10, 22)] + [(2**40, 5)]
    rows = [
        {
            "run_id": run_id,
            "id": key,
            "scored_at": START_TIME + timedelta(minutes=int(rng.integers(3000))),
        }
        | dict(zip(OUTPUTS, rng.normal(size=4).tolist()))
        for run_id, key in pairs
    ]
    for row, invalid_value in zip(rows[1:], NULL_AND_NON_FINITE_VALUES):
        row["o2"] = invalid_value
    rows[30] |= dict(zip(OUTPUTS, (0.0078125, 0.0234375, -1e-9, 1234.5)))
    rows[70] |= dict(zip(OUTPUTS, (3e38, -1e20, 123456789.0, -0.0078125)))
    return rows


def _generate_attributes_and_label(rng, row_index: int) -> tuple[list[int], int]:
    codes = (
        [1] * 6
        if row_index % 3 == 0
        else [int(rng.integers(1, levels + 1)) for levels in (4, 3, 2, 5, 3, 2)]
    )
    return codes, int((codes[0] == codes[1] or codes[4] == 1) != (rng.random() < 0.15))


# (train, test) row counts by dataset ID.
_DATASET_SIZES = {
    1: (130, 70),
    2: (60, 40),
    3: (45, 0),
    4: (0, 9),
    5: (1, 3),
    6: (2, 2),
    -7: (4, 6),
    2**40: (50, 50),
}


def _generate_dataset_rows():
    for dataset_id, sizes in _DATASET_SIZES.items():
        for split, size in zip(("train", "test"), sizes):
            yield from ({"dataset_id": dataset_id, "split": split} for _ in range(size))


def _generate_class_samples(rng) -> list[dict]:
    rows = []
    for i, row in enumerate(_generate_dataset_rows()):
        codes, label = _generate_attributes_and_label(rng, i)
        row |= {
            "row_id": 2**32 + i * 7919 % 1009,
            "label": label,
            "tag": "note",
            "recorded_at": START_TIME,
        }
        rows.append(
            row
            | dict(zip(ATTRIBUTES, codes))
            | {2: {"a3": 1}, 3: {"label": 1}}.get(row["dataset_id"], {})
        )
    overrides = [
        {"label": label} for label in (*NULL_AND_NON_FINITE_VALUES, -1, 2, 0.5)
    ]
    overrides += [{"split": name} for name in ("Train", "test ", "")]
    overrides += [
        {"a1": None},
        {"a6": None, "label": None},
        {"a2": -5},
        {"a4": 1000, "tag": None},
        {"a1": 12},
    ]
    for start in (1, 140):
        for row, override in zip(rows[start:], overrides):
            row |= override
    rows[290] |= {"a3": 2, "a5": 77}
    return rows


def _generate_scores(rng, row_ids: list[int]) -> list[dict]:
    edge_cases = (0.0, -0.0, 0.5, 1.0, 1.5, -0.25, *NULL_AND_NON_FINITE_VALUES)
    return [
        {
            "row_id": row_id,
            "model": model,
            "score": (
                edge_cases[rng.integers(len(edge_cases))]
                if rng.random() < 0.4
                else rng.random()
            ),
            "scored_at": START_TIME,
        }
        for row_id in (*row_ids[::2], 1, 2)
        for model in ("NN", "Linear", "SVM", "kNN", "knn", "SVM ")
        if rng.random() < 0.8
    ]


def _generate_whitespace_lines(rng) -> list[dict]:
    rows = []
    for i, row in enumerate(_generate_dataset_rows()):
        codes, label = _generate_attributes_and_label(rng, i)
        rows.append(
            row | {"line": f" {label} {' '.join(map(str, codes))} case_{i % 5}"}
        )
    lines = [
        "",
        " \t\r",
        "\u00a0",
        "1 1 1",
        "1 1 2 1 2 1",
        "1,1,1,1,1,1,1",
        "1\u00a01 1 1 1 1 1",
        "\x1c",
    ]
    lines += [
        f"{label} 1 2 1 2 1 2"
        for label in ("1.0", "0e5", "-0", "+1", "10e-1", "2", "0.5", "nan", "1f", "?")
    ]
    codes = (
        "+3",
        "-3",
        "003",
        "2.5",
        "2.0",
        "2.",
        "2e0",
        "+",
        "?",
        "\uff12",
        2**31,
        2**31 - 1,
        -(2**31),
    )
    lines += [f"1 {code} 2 1 2 1 2" for code in codes]
    lines += ["\t0\t1\x0b2  1\x0c2 1 2\r", "0 1 2 1 2 1 2 " + "long note " * 2000]
    rows += [
        {"dataset_id": 1, "split": split, "line": line}
        for line in lines
        for split in ("train", "Test")
    ]
    return _assign_line_ids(rows + [{"dataset_id": 8, "split": "train", "line": ""}])


def _generate_label_first_lines(rng) -> list[dict]:
    rows = [
        {"dataset_id": 1, "split": "train", "line": line}
        for line in ("label,x1,x2", "2,1,1", "1", "")
    ]
    rows.append({"dataset_id": 1, "split": "test", "line": "1,1"})
    for i, row in enumerate(_generate_dataset_rows()):
        values = rng.normal(size={1: 3, 2: 1, 3: 40}.get(row["dataset_id"], 5)).round(
            4
        ) * (i % 3 > 0)
        label = int(values[0] + rng.normal() / 4 > 0)
        rows.append(row | {"line": ", ".join(map(str, [label, *values.tolist(), 0.1]))})
    lines = [
        f"1,{field},1,1,0.1"
        for field in INVALID_NUMBER_STRINGS + EDGE_CASE_NUMBER_STRINGS
    ]
    lines += [
        "1.0,1,2,3,0.1\r",
        "0.5,1,2,3,0.1",
        "1,1,2,3",
        "1,1,2,3,0.1,",
        "1,1,2,3,0.1,5",
    ]
    lines += ["1;1;2;3;4", "1,1,2,3,4 # no", " "]
    rows += [
        {"dataset_id": 1, "split": split, "line": line}
        for line in lines
        for split in ("test", "spare")
    ]
    return _assign_line_ids(rows)


def _generate_models(rng, inputs: int, outputs: int, get_extra_columns) -> list[dict]:
    def make_model(family: str, *hidden_sizes: int, outputs: int = outputs) -> dict:
        layers = [
            {
                "kernel": (rng.normal(size=shape) / 3).tolist(),
                "bias": rng.normal(size=shape[1]).tolist(),
            }
            for shape in pairwise((inputs, *hidden_sizes, outputs))
        ]
        mean = rng.normal(size=inputs).tolist()
        scale = (rng.uniform(1, 3, inputs) * inputs**2 / 36).tolist()
        return {
            "model": family,
            "feature_mean": mean,
            "feature_scale": scale,
            "layers": layers,
        }

    zero_layers = [{"kernel": [[0.0] * outputs] * inputs, "bias": [0.0] * outputs}]
    valid = [
        make_model("Linear"),
        make_model("NN", 5),
        make_model("SVM"),
        make_model("NN", 6, 3),
        make_model("Linear"),
    ]
    valid += [
        make_model("SVM") | {"layers": zero_layers},
        make_model("Linear") | {"layers": zero_layers},
        make_model("nn", 2),
    ]
    overrides = [
        {"feature_mean": None},
        {"layers": None},
        {"layers": []},
        {"layers": [None]},
        {"layers": zero_layers * 2},
    ]
    overrides += [{"feature_scale": [value] * inputs} for value in (0.0, None, inf)] + [
        {"feature_mean": [0.0]}
    ]
    for layer in (
        {"bias": None},
        {"bias": [nan] * outputs},
        {"kernel": None},
        {"kernel": zero_layers[0]["kernel"][1:]},
    ):
        overrides.append({"layers": [zero_layers[0] | layer]})
    overrides += [
        {"layers": [zero_layers[0] | {"kernel": [row, *zero_layers[0]["kernel"][1:]]}]}
        for row in (None, [0.0] * 9)
    ]
    invalid = [make_model("Linear") | override for override in overrides] + [
        make_model("NN", 4, outputs=3)
    ]
    return [
        row | {"model_id": 100 + i} | get_extra_columns(i)
        for i, row in enumerate(valid + invalid)
    ]


def _generate_trials(rng) -> list[dict]:
    trials = [(1, config) for config in SEARCH_GRID + SEARCH_GRID[::4]] + [
        (3, SEARCH_GRID[0]),
        (3, SEARCH_GRID[150]),
    ]
    trials += [
        (search_id, config)
        for search_id in (2, -4, 2**40)
        for config in SEARCH_GRID[search_id % 3 :: 2]
    ]
    rows = []
    for trial_id, (search_id, config) in enumerate(trials):
        family = {"NN": "nn", "Linear": "lin", "kNN": "knn"}[config.model]
        failed = rng.random() < 0.15
        error = (
            None
            if search_id == 3
            else (
                NULL_AND_NON_FINITE_VALUES[trial_id % 4]
                if failed
                else round(rng.uniform(1, 1.3), 2)
            )
        )
        rows.append(
            {
                "trial_id": trial_id,
                "search_id": search_id,
                "config_no": config.config_no,
                "model": config.model,
            }
            | {
                family: vars(config),
                "mee_tr": error and error / 3,
                "mee_val": error,
                "finished_at": START_TIME,
            }
        )
    rows[1] |= {"config_no": 999, "model": ' odd,\n"family" ', "mee_val": 1e-300}
    rows[2] |= {"nn": None, "config_no": -1}
    rows[3] |= {
        "nn": {"hidden": [], "lr": None},
        "lin": {"lr": 0.5, "optimizer": "back\\slash"},
    }
    return rows


def _generate_losses(rng) -> list[dict]:
    curves = {
        1: np.abs(np.linspace(-2, 3, 200)) + rng.normal(size=200) / 20,
        2: np.linspace(5, 1, 60),
        3: np.concatenate([[2.0] * 25, [1.0] * 31, [0.5]]),
        4: [None] * 45,
        5: [nan, inf, 3.0, -inf, None, 2.0] + [nan] * 40,
        6: [1.0],
        7: np.concatenate([np.linspace(3, 1, 40), [1.0] * 30]),
    }
    return [
        {
            "trial_id": trial_id,
            "epoch": 1 + i * (trial_id % 3 * 700 + 1),
            "logged_at": START_TIME,
        }
        | {"loss": loss, "val_loss": loss and loss + i % 2 / 10}
        for trial_id, curve in curves.items()
        for i, loss in enumerate(curve)
    ]


def _generate_embeddings(rng) -> list[dict]:
    vectors = rng.normal(size=(45, 64))
    vectors[::3] = vectors[0]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *([value] + [1.0] * 63 for value in NULL_AND_NON_FINITE_VALUES),
    ]
    return [
        {"vec_id": 100 - i, "embedding": vector}
        for i, vector in enumerate(vectors.tolist() + invalid_vectors)
    ]
