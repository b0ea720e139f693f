"""Tests for ``pyspark.ml`` stages and column functions, using different vector dimensions from the stored tables."""

import math
from functools import partial

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from foldwise.estimators import (
    LeastSquaresRegressor,
    KNNClassifier,
    KNNRegressor,
    Standardizer,
    IterativeClassifier,
    MiniBatchRegressor,
    evaluate,
)
from foldwise.functions import losses
from foldwise.functions.vectors import assemble_vector
from foldwise.operators.splits import three_way_split
from foldwise.presets import SVM_CLASSIFIER, Config, Schedule
from foldwise.runtime.workspace import checkpoint_with_stats
from foldwise.sources.tables import FEATURES, read_table


def test_regressor_pipelines_are_evaluated_on_held_out_rows(spark):
    input_df = spark.range(900).selectExpr(
        "id", "100 * sin(id) AS a", "int(id % 7) AS b"
    )
    vectors_df = input_df.withColumns(
        {
            "features": assemble_vector(["a", "b"]),
            "targets": assemble_vector(["abs(a) / 20 + b"]),
        }
    )
    samples_df = three_way_split(checkpoint_with_stats(vectors_df))
    regressors = {
        "line": LeastSquaresRegressor(),
        "network": MiniBatchRegressor(Config("NN", (16,), lr=0.01), Schedule(100, 10)),
        "neighbours": KNNRegressor(ks=(300, 2)),
    }
    models = {
        name: Pipeline(stages=[Standardizer(), stage]).fit(samples_df)
        for name, stage in regressors.items()
    }
    errors = {row.name: row.mee_ts for row in evaluate(models, samples_df).collect()}
    assert max(errors["network"], errors["neighbours"]) < 0.2 * errors["line"]
    assert models["neighbours"].stages[-1].summary == 2


def test_errors_match_known_values_for_synthetic_embedding_targets(spark, small_tables):
    feature_exprs = [f"8 * double(embedding[{i}]) AS x{i + 1}" for i in range(15)]
    target_exprs = [
        "2*x1 - x2 + 0.5*x3 + 1",
        "x1*x2 + x4 + 0.1*x13",
        "abs(x5) - x6 + 0.1*x14",
        "x7*x7 + x8 + 0.1*x15",
    ]
    input_df = read_table(spark, small_tables, "embeddings").selectExpr(
        "vec_id AS id", *feature_exprs
    )
    vectors_df = input_df.select(
        "id",
        assemble_vector(FEATURES).alias("features"),
        assemble_vector(target_exprs).alias("targets"),
    )
    samples_df = three_way_split(checkpoint_with_stats(vectors_df))
    stages = {
        "line": LeastSquaresRegressor(),
        "neighbours": Pipeline(stages=[Standardizer(), KNNRegressor()]),
    }
    linear_row, knn_row = sorted(
        evaluate(
            {name: stage.fit(samples_df) for name, stage in stages.items()}, samples_df
        ).collect()
    )
    assert linear_row[1:] == pytest.approx((1.525888, 1.690739, 1.459860), abs=1e-6)
    assert knn_row[1:] == pytest.approx((1.605479, 2.058843, 1.843971), abs=1e-6)


@pytest.mark.parametrize(
    "make_stage",
    [
        IterativeClassifier,
        partial(IterativeClassifier, SVM_CLASSIFIER),
        partial(KNNClassifier, (3, 400)),
    ],
    ids=["network", "margin", "neighbours"],
)
def test_classifier_stages_classify_held_out_rows(spark, make_stage):
    input_df = spark.range(700).selectExpr(
        "id", "array(sin(id), cos(id * id)) AS features"
    )
    samples_df = three_way_split(
        checkpoint_with_stats(
            input_df.selectExpr("*", "double(features[0] > features[1] / 2) AS label")
        )
    )
    predictions_df = (
        make_stage().fit(samples_df).transform(samples_df.filter("split = 'test'"))
    )
    assert predictions_df.selectExpr("avg(int(prediction = label))").first()[0] > 0.95


@pytest.mark.parametrize("constants", [1, 300])
def test_scaler_uses_population_stddev_and_handles_constant_features(spark, constants):
    samples_df = spark.range(1, 4).selectExpr(
        f"array(double(id)) || array_repeat(0.1D, {constants}) AS features"
    )
    scaler = Standardizer().fit(samples_df)
    first_feature, *constant_features = scaler.transform(samples_df).first().features
    assert scaler.summary.scale == pytest.approx(
        [math.sqrt(2 / 3) + 1e-8] + [1e-8] * constants, rel=1e-12
    )
    assert (first_feature, constant_features) == (
        pytest.approx(-math.sqrt(3 / 2)),
        [0] * constants,
    )


@pytest.mark.parametrize(
    "faulty", ["array(1D)", "array(1D, NULL)", "array(1D, double('nan'))"]
)
def test_rejects_invalid_features(spark, faulty):
    with pytest.raises(ValueError, match="features"):
        Standardizer().fit(
            spark.range(3).selectExpr(
                f"if(id = 1, {faulty}, array(1D, 2D)) AS features"
            )
        )


def test_losses_match_hand_computed_values(spark):
    predictions_df = spark.sql(
        "SELECT explode(array(array(3D, 4D), array(0D, 0D))) AS outputs, array(0D, 0D) AS targets"
    )
    loss_exprs = [
        losses.euclidean_error("outputs", "targets"),
        losses.squared_error("outputs", "targets", width=2) / 2,
        losses.logit_log_loss("0D", "1"),
        losses.logit_log_loss("-1000D", "1"),
        losses.log_loss("0D", "1"),
        losses.hinge_loss("0D", "0"),
    ]
    expected = (2.5, 6.25, math.log(2), 1000, math.log(1e7), 1)
    assert predictions_df.select(*map(F.avg, loss_exprs)).first() == pytest.approx(
        expected
    )
