"""Standardising the ``features`` vector by its mean and population deviation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.vectors import MAX_UNROLLED_TERMS, standardise
from foldwise.operators.lookup import lookup_join
from foldwise.presets import SCALE_FLOOR
from foldwise.runtime.workspace import Measured, checkpoint_with_stats


def compute_feature_moments(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``n, mean, scale`` per group and feature ``position``, from 0. Works on streams too."""
    values = samples.selectExpr(*by, "posexplode(features) AS (position, value)")
    return values.groupBy(*by, "position").agg(
        F.expr("count(value) AS n"),
        # A constant feature is divided by the floor alone, which would magnify any rounding in its average.
        F.expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
        # A variance that overflows comes out as NaN, which would spread to every row of the group.
        F.expr(f"nanvl(stddev_pop(value), double('inf')) + {SCALE_FLOOR}D AS scale"),
    )


@dataclass(frozen=True)
class Scaler:
    """One mean and scale per feature, fitted on ``rows`` samples."""

    rows: int
    mean: tuple[float, ...]
    scale: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "Scaler":
        moments = sorted(compute_feature_moments(samples).collect())
        rows = moments[0].n if moments else 0
        if any(
            moment.n != rows or moment.mean is None or not math.isfinite(moment.mean)
            for moment in moments
        ):
            raise ValueError(
                "features must be equally long and hold only finite numbers"
            )
        return cls(
            rows,
            tuple(moment.mean for moment in moments),
            tuple(moment.scale for moment in moments),
        )

    def transform(self, samples: DataFrame) -> DataFrame:
        """Standardise ``features``. A scaler that saw no rows can scale none."""
        if not self.rows:
            return samples.filter("false")
        return samples.withColumn(
            "features", standardise("features", self.mean, self.scale)
        )


def fit_group_scalers(samples: DataFrame, by: str) -> Measured:
    """One row per group: ``n_train``, its rows, and the vectors ``feature_mean`` and ``feature_scale``."""
    gathered = (
        compute_feature_moments(samples, [by])
        .groupBy(by)
        .agg(
            F.expr("max(n) AS n_train"),
            F.expr(
                "sort_array(collect_list(struct(position, mean, scale))) AS moments"
            ),
        )
    )
    return checkpoint_with_stats(
        gathered.selectExpr(
            by,
            "n_train",
            "moments.mean AS feature_mean",
            "moments.scale AS feature_scale",
        )
    )


def scale_by_group(
    samples: DataFrame, scalers: Measured, by: str, width: int | None = None
) -> DataFrame:
    """Standardise each sample by its group's scaler and add its ``n_train``. Groups without a scaler drop out.

    If all groups have one known ``width``, the work stays inside generated code.
    """
    if width is None or width > MAX_UNROLLED_TERMS:
        scaled = F.expr(
            "transform(features, (value, i) -> (value - feature_mean[i]) / feature_scale[i])"
        )
    else:
        scaled = F.array(
            *(
                F.expr(f"(features[{i}] - feature_mean[{i}]) / feature_scale[{i}]")
                for i in range(width)
            )
        )
    return (
        lookup_join(samples, scalers, by)
        .withColumn("features", scaled)
        .drop("feature_mean", "feature_scale")
    )
