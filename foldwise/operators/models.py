"""Validate, serialise and apply models that follow the ``MODEL_COLUMNS_DDL`` schema."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.validity import is_finite_sql
from foldwise.functions.vectors import affine_transform, standardise
from foldwise.kernels.arrow import (
    iter_key_groups,
    to_matrix,
    to_vector_array,
    with_columns,
)
from foldwise.kernels.network import Network
from foldwise.operators.lookup import Handler, lookup_join, map_with_context
from foldwise.runtime.session import repartition_if_small, get_parallelism
from foldwise.runtime.tasks import (
    Batches,
    add_by_key,
    map_batches,
    extend_schema,
    shared_weights,
    sum_partitions,
)
from foldwise.runtime.workspace import Measured, checkpoint_with_stats

# Target size of a model shard: roughly how many bytes of models one process holds at a time.
SHELF_BYTES = 8 * 2**20
# Linear models with up to this many weights are applied as a column expression, entirely in the JVM.
MAX_INLINE_WEIGHTS = 64


@dataclass(frozen=True)
class Model:
    """A network and its input scaler."""

    mean: Sequence[float]
    scale: Sequence[float]
    network: Network

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.network.predict((features - self.mean) / self.scale)

    def transform(self, samples: DataFrame) -> DataFrame:
        """Replace the unscaled ``features`` with the model's ``outputs``."""
        return predict(
            samples.withColumn(
                "features", standardise("features", self.mean, self.scale)
            ),
            self.network,
        )

    def record(self) -> dict:
        """Serialise the model to a dict matching ``MODEL_COLUMNS_DDL``."""
        layers = [
            {"kernel": layer[:-1].tolist(), "bias": layer[-1].tolist()}
            for layer in self.network.layers
        ]
        return {
            "feature_mean": list(self.mean),
            "feature_scale": list(self.scale),
            "layers": layers,
        }


def validate_models(models: DataFrame, inputs: int, outputs: int) -> DataFrame:
    """Add ``problem``: each model's validation error for the given input and output dimensions, or null if valid."""
    param_arrays = (
        "array(feature_mean, feature_scale) || layers.bias || flatten(layers.kernel)"
    )
    is_ragged = "exists(layers, layer -> exists(layer.kernel, weights -> size(weights) != size(layer.bias)))"
    expected_widths = (
        f"transform(layers, layer -> size(layer.kernel)) || array({outputs})"
    )
    actual_widths = f"array({inputs}) || transform(layers, layer -> size(layer.bias))"
    problem_sql = f"""
        CASE WHEN flatten({param_arrays}) IS NULL THEN 'missing list'
             WHEN exists(flatten({param_arrays}), value -> ({is_finite_sql('value')}) IS NOT TRUE) THEN 'non-finite entry'
             WHEN exists(feature_scale, value -> value = 0) THEN 'zero scale'
             WHEN size(feature_mean) != {inputs} OR size(feature_scale) != {inputs} OR size(layers) = 0
                  OR {is_ragged} OR ({expected_widths}) != ({actual_widths}) THEN 'wrong shape'
        END"""
    return models.withColumn("problem", F.expr(problem_sql))


def predict(samples: DataFrame, network: Network) -> DataFrame:
    """Replace the scaled ``features`` with the network's ``outputs``. Needs no shuffle and supports streaming."""
    if len(network.layers) == 1 and len(network.weights) <= MAX_INLINE_WEIGHTS:
        [layer] = network.layers
        return samples.withColumn(
            "outputs", affine_transform("features", layer[:-1], layer[-1])
        ).drop("features")

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            outputs = to_vector_array(network.predict(to_matrix(batch["features"])))
            yield with_columns(batch.drop_columns(["features"]), outputs=outputs)

    return map_batches(
        samples,
        score_batches,
        extend_schema(samples.drop("features"), "outputs array<double>"),
    )


def apply_models(
    samples: DataFrame,
    models: DataFrame,
    keep_cols: Sequence[str],
    by: str | None = None,
) -> DataFrame:
    """Return one row per sample and valid model, replacing ``features`` with the model's ``keep_cols`` and ``outputs``.

    With ``by``, a model applies only to the samples in its group. Weights are never joined to individual rows: each
    task receives them once and scores the samples in batches.
    """
    group_key = F.expr(f"string({by})" if by else "''")
    flat_models = checkpoint_with_stats(
        _flatten_models(models.withColumn("_shelf", group_key), ["_shelf", *keep_cols])
    )
    rows = samples.withColumn("_shelf", group_key)
    if not flat_models.fits_broadcast:
        rows, flat_models = _shard_models(rows, flat_models, keep_cols)

    def make_handler(shard: pa.Table | None) -> Handler:
        shard_models = [] if shard is None else list(_unflatten_models(shard))

        def score_batch(batch: pa.RecordBatch) -> Batches:
            features = to_matrix(batch["features"])
            passthrough = batch.drop_columns(["features", "_shelf"])
            for i, model in enumerate(shard_models):
                model_columns = {
                    name: pa.repeat(shard[name][i], batch.num_rows)
                    for name in keep_cols
                }
                yield with_columns(
                    passthrough,
                    **model_columns,
                    outputs=to_vector_array(model.predict(features)),
                )

        return score_batch

    added_fields = f"{models.select(*keep_cols).schema.toNullable().toDDL()}, outputs array<double>"
    return map_with_context(
        rows,
        flat_models,
        "_shelf",
        make_handler,
        extend_schema(samples.drop("features"), added_fields),
    )


def load_models(
    models: DataFrame, keep_cols: Sequence[str]
) -> Iterator[list[tuple[dict, Model]]]:
    """Collect valid models and their ``keep_cols`` to the driver, one shard at a time to bound memory use."""
    flat_models = checkpoint_with_stats(_flatten_models(models, keep_cols))
    num_shards = math.ceil(flat_models.bytes / SHELF_BYTES)
    for shard_id in range(num_shards):
        shard = flat_models.frame.filter(
            f"pmod(hash({', '.join(keep_cols)}), {num_shards}) = {shard_id}"
        ).toArrow()
        if shard.num_rows:
            yield list(
                zip(shard.select(keep_cols).to_pylist(), _unflatten_models(shard))
            )


def compute_errors_by_split(
    samples: DataFrame, networks: Mapping[int, Network], splits: Sequence[str]
) -> dict[int, dict[str, float]]:
    """Compute each network's mean Euclidean error on the non-empty ``splits``, in one pass over scaled samples."""
    spark = samples.sparkSession
    weight_bytes = sum(network.weights.nbytes for network in networks.values())

    def sum_errors(batches: Batches) -> dict[int, np.ndarray]:
        sums = {}
        for batch in batches:
            for split, rows in iter_key_groups(batch.sort_by("split"), "split"):
                features, targets = to_matrix(rows["features"]), to_matrix(
                    rows["targets"]
                )
                totals = [
                    np.linalg.norm(network.estimate(features) - targets, axis=1).sum()
                    for network in shared_networks.value
                ]
                sums = add_by_key(
                    sums, {splits.index(split): np.array([len(rows), *totals])}
                )
        return sums

    rows = repartition_if_small(
        samples.filter(F.col("split").isin(*splits)).select(
            "split", "features", "targets"
        )
    )
    with shared_weights(
        spark, list(networks.values()), weight_bytes
    ) as shared_networks:
        sums = sum_partitions(
            rows.coalesce(get_parallelism(spark)), sum_errors, get_parallelism(spark)
        )
    means = {splits[i]: (totals[1:] / totals[0]).tolist() for i, totals in sums.items()}
    return {
        network_id: {split: errors[i] for split, errors in means.items()}
        for i, network_id in enumerate(networks)
    }


def _flatten_models(models: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    return models.selectExpr(
        *keep_cols,
        "feature_mean",
        "feature_scale",
        "array(size(feature_mean)) || transform(layers, layer -> size(layer.bias)) AS widths",
        "flatten(transform(layers, layer -> flatten(layer.kernel) || layer.bias)) AS weights",
    )


def _unflatten_models(shard: pa.Table) -> Iterator[Model]:
    for row in zip(
        *shard.select(["feature_mean", "feature_scale", "widths", "weights"]).columns
    ):
        mean, scale, widths, weights = (np.asarray(field.values) for field in row)
        yield Model(mean, scale, Network(tuple(widths.tolist()), weights))


def _shard_models(
    rows: DataFrame, flat_models: Measured, keep_cols: Sequence[str]
) -> tuple[DataFrame, Measured]:
    """Shard each group's models by size and replicate the group's samples to each of its shards."""
    num_shards = F.expr(
        f"int(ceil(sum(8 * size(weights)) / {SHELF_BYTES})) AS _shelves"
    )
    shard_counts = checkpoint_with_stats(
        flat_models.frame.groupBy("_shelf").agg(num_shards)
    )
    shard_key = F.expr(
        f"concat(_shelf, '/', pmod(hash({', '.join(keep_cols)}), _shelves))"
    )
    exploded_shard_keys = F.expr(
        "explode(transform(sequence(0, _shelves - 1), number -> concat(_shelf, '/', number)))"
    )
    return (
        lookup_join(rows, shard_counts, "_shelf")
        .withColumn("_shelf", exploded_shard_keys)
        .select(*rows.columns),
        checkpoint_with_stats(
            lookup_join(flat_models.frame, shard_counts, "_shelf")
            .withColumn("_shelf", shard_key)
            .drop("_shelves")
        ),
    )
