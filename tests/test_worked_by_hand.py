"""Tests for relational jobs on small inputs, with expected results computed by hand independently of the SQL."""

import hashlib
import math

import pytest

from foldwise.plans import evaluation, knn_classification, search_logs
from foldwise.sources.tables import ATTRIBUTES, OUTPUTS
from tests.awkward import make_regression_row, write_tables

# Four collinear samples as id: (x1, y1), and their leave-one-out kNN errors for k = 1 and k = 2.
COLLINEAR_SAMPLES = {1: (0, 0), 2: (1, 10), 3: (3, 20), 4: (3, 40)}
LEAVE_ONE_OUT_ERRORS = {
    1: {1: 10, 2: 15},
    2: {1: 10, 2: 0},
    3: {1: 20, 2: 5},
    4: {1: 20, 2: 25},
}


def prediction(run_id: int, sample_id: int, *outputs: float) -> dict:
    return {"run_id": run_id, "id": sample_id} | dict(zip(OUTPUTS, outputs))


def sample(row_id: int, label: float) -> dict:
    return {
        "row_id": row_id,
        "dataset_id": 1,
        "split": "test",
        "label": label,
    } | dict.fromkeys(ATTRIBUTES, 1)


def make_trial_row(trial_id: int, config_no: int, mee_val: float | None) -> dict:
    return {
        "trial_id": trial_id,
        "search_id": 1,
        "config_no": config_no,
        "model": "NN",
        "mee_val": mee_val,
    }


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    model_scores = {
        "NN": (0.5, 0.25, 0.75),
        "SVM": (0.0, -3.0, 9.0),
        "kNN": (0.5, 0.5, 1.0),
    }
    rows_by_table = {
        "reg_train": [
            make_regression_row(sample_id, [0] * 12, [1, 1, 1, 1])
            for sample_id in (1, 2, 2)
        ],
        "reg_predictions": [
            *[prediction(7, 1, 4, 5, 1, 1)] * 2,
            prediction(7, 2, 1, 1, 1, 0),
            prediction(7, 3, 9, 9, 9, 9),
            prediction(8, 1, math.nan, 1, 1, 1),
        ],
        "cls_samples": [sample(1, 1), sample(2, 0), sample(2, 0), sample(3, 0.5)],
        "cls_scores": [
            {"row_id": row_id, "model": model, "score": score}
            for model, scores in model_scores.items()
            for row_id, score in enumerate(scores, 1)
        ],
        "search_trials": [
            make_trial_row(1, 1, 0.1),
            make_trial_row(2, 3, 0.5),
            make_trial_row(3, 2, 0.5),
            make_trial_row(4, 1, 0.9),
        ],
        "epoch_losses": [
            {"trial_id": 1, "epoch": epoch, "val_loss": loss}
            for epoch, loss in {1: 5.0, 2: 4.0, 4: 4.0, 5: math.nan, 6: 3.0}.items()
        ],
    }
    return write_tables(tmp_path_factory.mktemp("by-hand"), rows_by_table)


def test_regression_errors_compute_mee_and_mse(spark, tables):
    assert evaluation.regression_errors(spark, tables).collect() == [
        (7, 2, (5 + 1) / 2, (25 + 1) / 8)
    ]


def test_accuracy_uses_decision_threshold_per_model_family(spark, tables):
    accuracies = {
        row.model: row.accuracy
        for row in evaluation.classification_accuracy(spark, tables).collect()
    }
    assert accuracies == {"NN": 0.5, "SVM": 1.0, "kNN": 0.5}


def test_log_and_hinge_losses(spark, tables):
    [nn_row] = evaluation.log_loss(spark, tables).filter("model = 'NN'").collect()
    assert nn_row.log_loss == pytest.approx(-(math.log(0.5) + math.log(0.75)) / 2)
    assert evaluation.hinge_loss(spark, tables).collect() == [(1, "test", 2, 0.5)]


def test_leaderboard_uses_latest_trial_and_breaks_ties_by_lowest_config_no(
    spark, tables
):
    ranking = sorted(
        search_logs.leaderboard(spark, tables)
        .select("rank", "config_no", "mee_val")
        .collect()
    )
    assert ranking == [(1, 2, 0.5), (2, 3, 0.5), (3, 1, 0.9)]


def test_patience_counts_logged_epochs_without_strict_improvement(spark, tables):
    results = sorted(search_logs.early_stopping_replay(spark, tables, [2, 3]).collect())
    assert results == [(1, 2, 5, 2, 4.0, 1), (1, 3, None, 6, 3.0, 0)]


@pytest.fixture(scope="module")
def line_tables(spark, tmp_path_factory) -> str:
    labelled_rows = [
        make_regression_row(sample_id, [x, *[0] * 11], [y, 0, 0, 0])
        for sample_id, (x, y) in COLLINEAR_SAMPLES.items()
    ]
    blind_rows = [make_regression_row(9, [2.5, *[0] * 11], [])]
    return write_tables(
        tmp_path_factory.mktemp("on-a-line"),
        {"reg_train": labelled_rows, "reg_blind": blind_rows},
    )


def get_holdout_errors(seed: int) -> dict[int, int]:
    """Return the errors by k for the holdout sample, which is the last of the four in seeded hash order."""
    return LEAVE_ONE_OUT_ERRORS[
        max(
            COLLINEAR_SAMPLES,
            key=lambda sample_id: hashlib.md5(f"{seed}:{sample_id}".encode()).digest(),
        )
    ]


def test_one_hot_distance_counts_mismatches_and_ignores_code_magnitude(spark, tmp_path):
    train_rows = [
        sample(1, 0) | {"split": "train", "a1": 2, "a2": 2},
        sample(2, 1) | {"split": "train", "a1": 9},
    ]
    tables = write_tables(tmp_path, {"cls_samples": [*train_rows, sample(3, 1)]})
    accuracy_df = knn_classification.knn_encoding_comparison(spark, tables, k=1)
    assert sorted(accuracy_df.collect()) == [
        (1, "codes", 1, 0.0),
        (1, "one_hot", 1, 1.0),
    ]


def test_classifier_ranking_weights_datasets_equally_and_counts_ties_as_wins(
    spark, tmp_path
):
    model_scores = {"NN": (0.9, 0.1, 0.9), "SVM": (1.0, 1.0, 1.0), "kNN": (0.0,)}
    scores = [
        dict(row_id=row_id, model=model, score=score)
        for model in model_scores
        for row_id, score in enumerate(model_scores[model], 1)
    ]
    samples = [sample(1, 1), sample(2, 1), sample(3, 1) | {"dataset_id": 2}]
    tables = write_tables(tmp_path, {"cls_samples": samples, "cls_scores": scores})
    ranking = sorted(evaluation.classifier_ranking(spark, tables).collect())
    assert ranking == [("NN", 2, 0.75, 1), ("SVM", 2, 1.0, 2), ("kNN", 1, 0.0, 0)]


def test_failed_rerun_excludes_config_from_search_ranking(spark, tmp_path):
    first_search = [
        make_trial_row(1, 1, 0.1),
        make_trial_row(2, 2, 0.1),
        make_trial_row(3, 3, None),
    ]
    second_search = [
        row | {"search_id": 2}
        for row in (
            make_trial_row(4, 1, 0.2),
            make_trial_row(5, 2, 0.9),
            make_trial_row(6, 1, math.nan),
        )
    ]
    result_df = search_logs.config_track_record(
        spark, write_tables(tmp_path, {"search_trials": first_search + second_search})
    )
    assert sorted(result_df.collect()) == [
        (1, 2, 1, 1, 1, 1.0),
        (2, 2, 0, 1, 2, 1.5),
        (3, 1, 1, 0, 0, None),
    ]
