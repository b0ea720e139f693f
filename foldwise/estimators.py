"""``pyspark.ml`` stages that wrap the scaler and the models, for use on your own DataFrames or in a ``Pipeline``.

Input rows need a unique ``id``, a ``features`` vector of any size and either a ``targets`` vector or a ``label`` of 0
or 1. If a ``split`` column is present, stages are fitted on the 'train' rows and use the 'val' rows for early stopping.
A fitted regressor replaces ``features`` with ``outputs``, and a fitted classifier with ``score`` and ``prediction``.
The stages take plain constructor arguments and do not support ``pyspark.ml`` persistence.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.decisions import family_class, output_score
from foldwise.kernels.distances import Euclidean, Metric
from foldwise.kernels.network import Network
from foldwise.operators.classifiers import train_classifiers
from foldwise.operators.full_batch import compress, fit_least_squares
from foldwise.operators.knn import (
    get_best_k,
    classify,
    holdout_sweep,
    holdout_sweep_by_dataset,
    build_label_index,
    regress,
)
from foldwise.operators.metrics import mee_by_split
from foldwise.operators.models import predict
from foldwise.operators.neighbours import NeighbourIndex
from foldwise.operators.scaling import Scaler
from foldwise.operators.training import Trainer
from foldwise.presets import (
    CLASSIFIER_EPOCHS,
    COMPARISON_SCHEDULE,
    HOLDOUT_SHARE,
    NEIGHBOURS,
    NETWORK_REGRESSOR,
    NETWORK_CLASSIFIER,
    SEED,
    Config,
    Schedule,
)
from foldwise.runtime.workspace import checkpoint, checkpoint_with_stats

_NO_TRAINING_ROWS_MESSAGE = "there are no training rows to fit on"


class FittedStage(Model):
    """A fitted stage. ``summary`` holds the fit result: a scaler, a model, a training record or the selected k."""

    def __init__(self, transform_fn: Callable[[DataFrame], DataFrame], summary):
        super().__init__()
        self._apply, self.summary = transform_fn, summary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._apply(dataset)


class Standardizer(Estimator):
    """Feature scaler. Unlike MLlib's ``StandardScaler``, it divides by the population stddev plus an epsilon."""

    def _fit(self, dataset: DataFrame) -> FittedStage:
        scaler = Scaler.fit(_select_training_rows(dataset))
        return FittedStage(scaler.transform, scaler)


class LeastSquaresRegressor(Estimator):
    """Exact least-squares regression with an intercept, fitted for all targets in a single pass."""

    def _fit(self, dataset: DataFrame) -> FittedStage:
        [qr_summary] = compress(_select_training_rows(dataset)).values()
        model = fit_least_squares(qr_summary)
        return FittedStage(model.transform, model)


class MiniBatchRegressor(Estimator):
    """A neural network or linear regressor, trained on mini-batches with early stopping."""

    def __init__(
        self,
        config: Config = NETWORK_REGRESSOR,
        schedule: Schedule = COMPARISON_SCHEDULE,
        seed: int = SEED,
    ):
        super().__init__()
        self.config = config
        self.schedule = schedule
        self.seed = seed

    def _fit(self, dataset: DataFrame) -> FittedStage:
        samples = checkpoint(
            dataset
            if "split" in dataset.columns
            else dataset.withColumn("split", F.lit("train"))
        )
        fit_results = Trainer(samples, seed=self.seed).fit(
            [self.config], self.schedule, both_losses=True
        )
        if not fit_results:
            raise ValueError(_NO_TRAINING_ROWS_MESSAGE)
        return FittedStage(
            lambda df: predict(df, fit_results[0].network), fit_results[0]
        )


class KNNRegressor(Estimator):
    """k-NN regressor that averages neighbour targets. With several ``ks``, tunes k on a holdout set, then refits."""

    def __init__(
        self, ks: Sequence[int] = (NEIGHBOURS,), holdout_fraction: float = HOLDOUT_SHARE
    ):
        super().__init__()
        self.ks, self.share = ks, holdout_fraction

    def _fit(self, dataset: DataFrame) -> FittedStage:
        train_df, k = _select_training_rows(dataset), min(self.ks)
        if len(self.ks) > 1:
            k = (
                get_best_k(
                    holdout_sweep(checkpoint_with_stats(train_df), self.ks, self.share)
                )
                or k
            )
        index = NeighbourIndex(train_df, k)
        return FittedStage(lambda queries: regress(index, queries, k), k)


class IterativeClassifier(Estimator):
    """A neural network, logistic regression or linear SVM classifier, trained for a fixed number of epochs."""

    def __init__(
        self,
        config: Config = NETWORK_CLASSIFIER,
        epochs: int = CLASSIFIER_EPOCHS,
        seed: int = SEED,
    ):
        super().__init__()
        self.config = config
        self.epochs = epochs
        self.seed = seed

    def _fit(self, dataset: DataFrame) -> FittedStage:
        train_data = checkpoint_with_stats(_select_training_rows(dataset))
        family = self.config.model
        samples = _to_single_dataset(train_data.frame).withColumn(
            "n_train", F.lit(train_data.rows)
        )
        network = Network.of_layers(
            train_classifiers(samples, [self.config], self.epochs, self.seed)
            .first()
            .layers
        )

        def add_predictions(df: DataFrame) -> DataFrame:
            scored_df = predict(df, network).withColumn(
                "score", output_score("outputs[0]", repr(family))
            )
            return scored_df.withColumn(
                "prediction", family_class("score", family)
            ).drop("outputs")

        return FittedStage(add_predictions, network)


class KNNClassifier(Estimator):
    """Majority-vote k-NN classifier. With several ``ks``, tunes k on a holdout set, then refits."""

    def __init__(
        self,
        ks: Sequence[int] = (NEIGHBOURS,),
        metric: Metric = Euclidean,
        holdout_fraction: float = HOLDOUT_SHARE,
    ):
        super().__init__()
        self.ks = ks
        self.metric = metric
        self.share = holdout_fraction

    def _fit(self, dataset: DataFrame) -> FittedStage:
        train_df, k = _to_single_dataset(_select_training_rows(dataset)), min(self.ks)
        if len(self.ks) > 1:
            k = (
                get_best_k(
                    holdout_sweep_by_dataset(train_df, self.ks, self.metric, self.share)
                )
                or k
            )
        index = build_label_index(train_df, k, self.metric, by=None)
        return FittedStage(
            lambda queries: classify(index, queries, k).withColumnRenamed(
                "vote", "score"
            ),
            k,
        )


def evaluate(models: Mapping[str, Transformer], samples: DataFrame) -> DataFrame:
    """Return ``name, mee_tr, mee_val, mee_ts`` per model. Models must add ``outputs``; samples need a ``split``."""
    scored_dfs = (
        model.transform(samples).select(
            F.lit(name).alias("name"), "split", "outputs", "targets"
        )
        for name, model in models.items()
    )
    return mee_by_split(reduce(DataFrame.unionByName, scored_dfs), "name")


def _to_single_dataset(samples: DataFrame) -> DataFrame:
    return samples.selectExpr(
        "0L AS dataset_id", "id", "features", "int(label) AS label"
    )


def _select_training_rows(samples: DataFrame) -> DataFrame:
    train_df = (
        samples.filter("split = 'train'") if "split" in samples.columns else samples
    )
    if train_df.isEmpty():
        raise ValueError(_NO_TRAINING_ROWS_MESSAGE)
    return train_df
