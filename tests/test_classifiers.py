"""Tests for per-dataset classifier training."""

import json

import numpy as np
import pyarrow as pa
import pytest
from foldwise.plans import classifiers, ingestion_sql
from foldwise.sources import samples_sql
from tests import brute_force
from tests.brute_force import ATTRIBUTES, fit_linear_classifier, standardise

LINEAR_JOBS = pytest.mark.parametrize(
    ("job", "hinge"),
    [(classifiers.logistic_regression, False), (classifiers.linear_svm, True)],
)
IDENTITY_SCALER = {"feature_mean": 0, "feature_scale": 1}


def iter_datasets(rows, extract_features):
    """Yield the ID, scaled features, labels and training mask of each dataset that has training rows."""
    for dataset_id, group in rows.groupby("dataset_id"):
        features = extract_features(group)
        train_mask = (group["split"] == "train").values
        if train_mask.any():
            yield dataset_id, standardise(features, features[train_mask]), group[
                "label"
            ].values, train_mask


def load_categorical_datasets(tables_dir: str):
    return iter_datasets(
        brute_force.fetch_sorted_rows(tables_dir, samples_sql.CLASS_SAMPLES, "row_id"),
        lambda group: group[ATTRIBUTES].values,
    )


def load_numeric_datasets(tables_dir: str):
    rows = brute_force.fetch_sorted_rows(
        tables_dir, f"({ingestion_sql.LABEL_FIRST_LINES})", "line_id"
    )
    return iter_datasets(rows, lambda group: np.stack(group["features"]))


def compute_logistic_correct_mask(
    features: np.ndarray, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    weights, _ = fit_linear_classifier(features[train_mask], labels[train_mask])
    return (features @ weights[:-1] + weights[-1] > 0) == labels


def compute_loss(outputs: np.ndarray, labels: np.ndarray, hinge: bool) -> float:
    margins = outputs * (2 * labels - 1)
    return (np.maximum(0, 1 - margins) if hinge else np.logaddexp(0, -margins)).mean()


def assert_near_best_loss(models_df, tables_dir: str, hinge: bool):
    models = {row.dataset_id: row for row in models_df.collect()}
    datasets = list(load_categorical_datasets(tables_dir))
    assert len(models) == len(datasets)
    for dataset_id, features, labels, train_mask in datasets:
        _, n_train, bias, *weights, loss = models[dataset_id]
        assert n_train == train_mask.sum()
        assert loss == pytest.approx(
            compute_loss(
                features[train_mask] @ weights + bias, labels[train_mask], hinge
            ),
            abs=1e-9,
        )
        assert (
            loss
            <= fit_linear_classifier(features[train_mask], labels[train_mask], hinge)[1]
            + 0.002
        )


@LINEAR_JOBS
def test_linear_classifiers_on_edge_case_datasets(spark, awkward_tables, job, hinge):
    assert_near_best_loss(job(spark, awkward_tables), awkward_tables, hinge)


@pytest.mark.slow
@LINEAR_JOBS
def test_linear_classifiers_on_supplied_datasets(spark, learning_tables, job, hinge):
    assert_near_best_loss(job(spark, learning_tables), learning_tables, hinge)


@pytest.mark.slow
@LINEAR_JOBS
def test_adam_loss_is_close_to_solver_loss(spark, medium_tables, job, hinge):
    solver_rows, adam_rows = (
        sorted(job(spark, medium_tables, optimizer=name).collect())
        for name in (None, "Adam")
    )
    loss_gaps = [
        adam[-1] - solver[-1]
        for solver, adam in zip(solver_rows, adam_rows, strict=True)
        if solver.n_train >= 500
    ]
    assert -0.001 < min(loss_gaps) <= max(loss_gaps) < (0.05 if hinge else 0.02)


def test_saved_mlp_models_reproduce_probabilities(spark, awkward_tables, tmp_path):
    result = (
        classifiers.mlp_classifier(spark, awkward_tables, tmp_path)
        .toPandas()
        .sort_values("row_id")
    )
    models = {
        model["dataset_id"]: model
        for model in brute_force.read_records(tmp_path / "models")
    }
    rows = brute_force.fetch_sorted_rows(
        awkward_tables, f"{samples_sql.CLASS_SAMPLES} WHERE dataset_id <> 4", "row_id"
    )
    logits = [
        brute_force.forward(models[d], features)[0]
        for d, features in zip(rows["dataset_id"], rows[ATTRIBUTES].values)
    ]
    assert result["row_id"].tolist() == rows["row_id"].tolist()
    assert result["probability"].values == pytest.approx(
        np.exp(-np.logaddexp(0, -np.array(logits)))
    )
    assert result["prediction"].tolist() == (result["probability"] > 0.5).tolist()


def test_mlp_outperforms_logistic_regression_on_held_out_rows(spark, learning_tables):
    result = (
        classifiers.mlp_classifier(spark, learning_tables)
        .toPandas()
        .sort_values("row_id")
    )
    mlp_correct, logistic_correct = [], []
    for dataset_id, features, labels, train_mask in load_categorical_datasets(
        learning_tables
    ):
        if train_mask.sum() >= 200:
            mlp_correct += (
                result[result["dataset_id"] == dataset_id]["prediction"].values
                == labels
            )[~train_mask].tolist()
            logistic_correct += compute_logistic_correct_mask(
                features, labels, train_mask
            )[~train_mask].tolist()
    assert np.mean(mlp_correct) >= np.mean(logistic_correct) + 0.02


def test_comparison_covers_all_datasets_and_knn_matches_brute_force(
    spark, awkward_tables, tmp_path
):
    result = {
        row[:2]: row
        for row in classifiers.compare_classifiers(
            spark, awkward_tables, tmp_path
        ).collect()
    }
    datasets = list(load_numeric_datasets(awkward_tables))
    assert set(result) == {
        (dataset[0], model)
        for dataset in datasets
        for model in ("NN", "Linear", "SVM", "kNN")
    }
    for dataset_id, features, labels, train_mask in datasets:
        correct = (
            brute_force.predict_knn(
                features[train_mask], labels[train_mask], features, 5
            )
            >= 0.5
        ) == labels
        expected = (
            train_mask.sum(),
            correct[train_mask].mean(),
            None if train_mask.all() else correct[~train_mask].mean(),
        )
        assert result[dataset_id, "kNN"][2:] == pytest.approx(expected)
    assert (
        json.loads((tmp_path / "report.json").read_text())["malformed_lines"][
            "wrong width"
        ]
        == 3
    )


def test_compared_classifiers_are_competitive_with_logistic_baseline(
    spark, learning_tables
):
    result = (
        classifiers.compare_classifiers(spark, learning_tables)
        .where("n_train >= 200")
        .toPandas()
    )
    accuracy = result.groupby("model")["acc_train"].mean()
    large_datasets = [
        dataset[1:]
        for dataset in load_numeric_datasets(learning_tables)
        if dataset[3].sum() >= 200
    ]
    baseline = np.mean(
        [
            compute_logistic_correct_mask(x, y, train_mask)[train_mask].mean()
            for x, y, train_mask in large_datasets
        ]
    )
    assert accuracy.min() >= baseline - 0.05
    assert accuracy["NN"] >= baseline + 0.02
