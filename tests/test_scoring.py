"""Tests for saved model validation and batch scoring."""

import numpy as np
import pytest

from foldwise.plans import scoring
from foldwise.sources import samples_sql
from tests import brute_force
from tests.awkward import USABLE_MODEL_IDS, generate_edge_case_rows, write_tables
from tests.brute_force import ATTRIBUTES, FEATURES, OUTPUTS, Regression


@pytest.fixture(params=["broadcast", "shuffled"])
def either_path(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")


def load_saved_models(tables_dir: str, table_name: str) -> dict[int, dict]:
    return {
        model["model_id"]: model
        for model in brute_force.read_records(f"{tables_dir}/{table_name}.parquet")
    }


def test_blind_rows_are_scored_by_usable_models_only(
    spark, awkward_tables, tmp_path, either_path
):
    models = load_saved_models(awkward_tables, "reg_models")
    blind_rows = brute_force.fetch_sorted_rows(awkward_tables, samples_sql.BLIND, "id")
    result = (
        scoring.batch_predict(spark, awkward_tables, tmp_path)
        .toPandas()
        .sort_values(["model_id", "id"])
    )
    expected = np.vstack(
        [
            brute_force.forward(models[model_id], blind_rows[FEATURES].values)
            for model_id in USABLE_MODEL_IDS
        ]
    )
    assert result["id"].tolist() == blind_rows["id"].tolist() * len(USABLE_MODEL_IDS)
    assert result[OUTPUTS].values == pytest.approx(expected, abs=1e-9)

    skipped = brute_force.read_records(tmp_path / "skipped_models")
    assert {row["model_id"] for row in skipped} == set(models) - set(USABLE_MODEL_IDS)
    assert {row["problem"] for row in skipped} == {
        "missing list",
        "non-finite entry",
        "zero scale",
        "wrong shape",
    }


def test_classifiers_score_only_test_rows_from_matching_dataset(
    spark, awkward_tables, either_path
):
    rows = brute_force.fetch_sorted_rows(
        awkward_tables,
        "(SELECT DISTINCT * FROM cls_samples WHERE split = 'test')",
        "row_id",
    )
    expected_scores, expected_classes = {}, {}
    for model_id, model in load_saved_models(awkward_tables, "cls_models").items():
        dataset_rows = rows[rows["dataset_id"] == model["dataset_id"]].dropna(
            subset=ATTRIBUTES
        )
        if model_id in USABLE_MODEL_IDS and model["model"] != "nn":
            for row_id, [output] in zip(
                dataset_rows["row_id"],
                brute_force.forward(model, dataset_rows[ATTRIBUTES].values),
            ):
                is_margin = model["model"] == "SVM"
                expected_scores[model_id, row_id] = (
                    output if is_margin else 1 / (1 + np.exp(-output))
                )
                expected_classes[model_id, row_id] = int(
                    output >= 0 if is_margin else output > 0
                )
    result = scoring.batch_classify(spark, awkward_tables).collect()
    assert len(result) == len(expected_scores)
    assert {row[:2]: row.score for row in result} == pytest.approx(expected_scores)
    assert {row[:2]: row.prediction for row in result} == expected_classes


def test_computes_error_per_model_and_split(spark, awkward_tables):
    data = Regression.load(awkward_tables)
    models = load_saved_models(awkward_tables, "reg_models")
    expected = [
        [model_id, *data.errors(brute_force.forward(models[model_id], data.features))]
        for model_id in USABLE_MODEL_IDS
    ]
    result = sorted(scoring.evaluate_by_split(spark, awkward_tables).collect())
    assert np.array(result) == pytest.approx(np.array(expected))


def test_models_have_null_errors_without_samples(spark, tmp_path):
    tables = write_tables(
        tmp_path, {"reg_models": generate_edge_case_rows()["reg_models"]}
    )
    result = sorted(scoring.evaluate_by_split(spark, tables).collect())
    assert result == [(model_id, None, None, None) for model_id in USABLE_MODEL_IDS]
