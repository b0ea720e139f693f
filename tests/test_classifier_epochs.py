"""Tests for the classifier update rule, which is the same for every dataset size and shard placement."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foldwise.kernels.arrow import to_vector_array
from foldwise.kernels.averaging import block_momentum
from foldwise.runtime import session
from tests.test_classifiers import IDENTITY_SCALER

FEATURES = np.random.default_rng(0).normal(size=(12_000, 6))
LABELS = (
    FEATURES[:, 0] * FEATURES[:, 1]
    + FEATURES[:, 2]
    + np.random.default_rng(1).normal(size=12_000)
    > 0
) * 1


def make_samples_df(spark, sizes, features=FEATURES, labels=LABELS):
    """Build one dataset from the first ``n`` rows for each ``n`` in ``sizes``, using ``n`` as its ``dataset_id``."""
    table = pa.table(
        {
            "id": np.arange(len(labels)),
            "features": to_vector_array(features),
            "label": labels.astype(np.int32),
        }
    )
    exploded_df = spark.createDataFrame(table).withColumn(
        "n_train", F.explode(F.lit(np.array(sizes, np.int64)))
    )
    return exploded_df.filter("id < n_train").selectExpr("*", "n_train AS dataset_id")


def collect_models(models_df) -> dict:
    return {
        (model["dataset_id"], model["model"]): model | IDENTITY_SCALER
        for model in models_df.toArrow().to_pylist()
    }


def test_block_momentum_starts_at_zero_and_is_continuous():
    assert block_momentum(np.array([0.01, 1, 2, 64])) == pytest.approx(
        [0, 0, 1 / 2, 63 / 64]
    )
    assert np.abs(np.diff(block_momentum(np.arange(1, 50_000) / 512))).max() < 0.004
