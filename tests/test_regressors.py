"""Tests for the jobs that train individual regression models."""

import numpy as np
import pytest

from foldwise.plans import regressors
from foldwise.presets import Schedule
from foldwise.sources import samples_sql
from tests import brute_force
from tests.awkward import USABLE_MODEL_IDS
from tests.brute_force import FEATURES, OUTPUTS, TARGETS, Regression


def test_least_squares_weights(spark, awkward_tables):
    data = Regression.load(awkward_tables)
    result = regressors.linear_regression(spark, awkward_tables).toPandas()
    weights = result.pivot(index="term", columns="target", values="weight")
    kernel = np.linalg.lstsq(
        brute_force.standardise(data.features, data.features), data.targets
    )[0]
    assert weights.loc[FEATURES, TARGETS].values == pytest.approx(kernel, abs=1e-9)
    assert weights.loc["intercept", TARGETS].values == pytest.approx(
        data.targets.mean(axis=0), abs=1e-12
    )


def test_full_batch_gradient_descent_loss_curves_and_final_weights(
    spark, awkward_tables, tmp_path
):
    data = Regression.load(awkward_tables)
    curves = (
        regressors.linear_regression_gd(spark, awkward_tables, tmp_path)
        .orderBy("epoch")
        .toPandas()
    )
    zero_layers = [{"kernel": np.zeros((12, 4)), "bias": np.zeros(4)}]
    initial_model = {
        "feature_mean": data.features.mean(0),
        "feature_scale": data.features.std(0) + 1e-8,
        "layers": zero_layers,
    }
    models = {
        model["optimizer"]: model
        for model in brute_force.read_records(tmp_path / "models")
    }
    # RMSprop normalises tiny gradients by their magnitude, which amplifies rounding error.
    for optimizer, tolerance in (("SGD", 1e-9), ("Adam", 1e-9), ("RMSprop", 5e-3)):
        losses = curves[curves["optimizer"] == optimizer]["loss"].tolist()
        expected = brute_force.run_gradient_descent(
            initial_model, data.features, data.targets, 0, optimizer, 0.01, 300
        )
        assert losses == pytest.approx(expected[1:], rel=tolerance)
        assert brute_force.compute_objective(
            models[optimizer], data.features, data.targets, 0
        ) == pytest.approx(losses[-1])


def test_training_resumes_from_saved_models(spark, awkward_tables, tmp_path):
    data = Regression.load(awkward_tables)
    curves = (
        regressors.continue_training(spark, awkward_tables, tmp_path)
        .orderBy("epoch")
        .toPandas()
    )
    initial_models = {
        model["model_id"]: model
        for model in brute_force.read_records(f"{awkward_tables}/reg_models.parquet")
    }
    updated_models = brute_force.read_records(tmp_path / "models")
    assert (
        sorted(model["model_id"] for model in updated_models)
        == sorted(set(curves["model_id"]))
        == USABLE_MODEL_IDS
    )
    for model in updated_models:
        initial_model = initial_models[model["model_id"]]
        l2 = np.nan_to_num(model["l2"] or 0)
        expected = brute_force.run_gradient_descent(
            initial_model, data.features, data.targets, l2, "Adam", 0.001, 30
        )
        assert curves[curves["model_id"] == model["model_id"]][
            "loss"
        ].tolist() == pytest.approx(expected, rel=1e-9)
        assert brute_force.compute_objective(
            model, data.features, data.targets, l2
        ) == pytest.approx(expected[-1], rel=1e-9)
        assert model["feature_scale"] == initial_model["feature_scale"]


def test_cross_validation_scales_within_each_fold(spark, awkward_tables):
    rows = brute_force.fetch_sorted_rows(
        awkward_tables, samples_sql.with_shuffle_position(samples_sql.LABELLED), "id"
    )
    features = rows[FEATURES].values
    targets = rows[TARGETS].values
    expected = {}
    for fold in range(1, 6):
        val_mask = (rows["position"].values - 1) % 5 == fold - 1
        scaled = brute_force.standardise(features, features[~val_mask])
        fold_data = scaled[~val_mask], targets[~val_mask], scaled[val_mask]
        predictions = {
            "Linear": brute_force.predict_least_squares(*fold_data),
            "kNN": brute_force.predict_knn(*fold_data, 5),
        }
        expected |= {
            (model, fold, val_mask.sum()): brute_force.mee(p, targets[val_mask])
            for model, p in predictions.items()
        }
    result = regressors.cross_validate_regressors(spark, awkward_tables).collect()
    assert {row[:3]: row.mee_val for row in result} == pytest.approx(expected, rel=1e-9)


def test_saved_mlp_reproduces_predictions(spark, awkward_tables, tmp_path):
    data = Regression.load(awkward_tables)
    result = (
        regressors.mlp_regressor(
            spark, awkward_tables, tmp_path, schedule=Schedule(9, 3)
        )
        .orderBy("id")
        .toPandas()
    )
    [model] = brute_force.read_records(tmp_path / "model")
    assert result["split"].tolist() == data.split.tolist()
    assert result[OUTPUTS].values == pytest.approx(
        brute_force.forward(model, data.features), abs=1e-9
    )
    assert model["feature_mean"] == pytest.approx(
        data.features[data.trains].mean(axis=0)
    )


@pytest.mark.parametrize(
    "schedule",
    [Schedule(500, 30), Schedule(150, 150)],
    ids=["stalls", "runs out of epochs"],
)
def test_early_stopping_saves_the_best_epoch(spark, awkward_tables, tmp_path, schedule):
    data = Regression.load(awkward_tables)
    history = regressors.fit_early_stopping(
        spark, awkward_tables, tmp_path, schedule=schedule
    ).toPandas()
    [model], [best] = (
        brute_force.read_records(tmp_path / "model"),
        history[history["is_best"]].itertuples(),
    )
    val_mask = data.split == "val"
    assert history["epoch"].tolist() == list(
        range(1, min(schedule.epochs, best.epoch + schedule.patience) + 1)
    )
    assert best.epoch < len(history)
    assert best.val_loss == history["val_loss"].min()
    assert best.val_loss == pytest.approx(
        brute_force.compute_objective(
            model, data.features[val_mask], data.targets[val_mask], 1e-4
        )
    )


def test_mlp_outperforms_least_squares(spark, learning_tables):
    data = Regression.load(learning_tables)
    predictions = (
        regressors.mlp_regressor(spark, learning_tables)
        .orderBy("id")
        .toPandas()[OUTPUTS]
        .values
    )
    assert (
        data.errors(predictions) <= 0.6 * data.errors(data.linear_predictions())
    ).all()


def test_best_validation_loss_is_well_below_least_squares_baseline(
    spark, learning_tables
):
    data = Regression.load(learning_tables)
    best = (
        regressors.fit_early_stopping(spark, learning_tables).where("is_best").first()
    )
    assert (
        best.val_loss
        <= 0.4
        * np.square(data.linear_predictions() - data.targets)[
            data.split == "val"
        ].mean()
    )
