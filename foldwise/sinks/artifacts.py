"""Readers and writers for job artifacts: scalers, models and summary reports."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.models import Model
from foldwise.operators.scaling import Scaler
from foldwise.presets import Config
from foldwise.runtime.files import write_folder_atomically, read_bytes, write_bytes
from foldwise.runtime.session import create_small_dataframe
from foldwise.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

_SCALER_COLUMNS = "feature string, mean double, scale double, position int, n bigint"


def saved_step(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, first computing and writing it atomically unless an earlier attempt already did."""
    write_folder_atomically(
        spark, path, lambda staging_path: compute().write.parquet(staging_path)
    )
    return spark.read.parquet(path)


def write_report(spark: SparkSession, folder: str, **fields) -> None:
    """Log ``fields`` and write them to ``report.json`` in ``folder``."""
    report_json = json.dumps(fields, indent=2)
    log.info("report of %s:\n%s", folder, report_json)
    write_bytes(spark, f"{folder}/report.json", f"{report_json}\n".encode())


def read_report(spark: SparkSession, folder: str) -> dict:
    return json.loads(read_bytes(spark, f"{folder}/report.json"))


def write_scaler(
    spark: SparkSession, scaler: Scaler, feature_names: Sequence[str], path: str
) -> None:
    """Write one row per feature with its name, ``mean``, ``scale``, ``position`` and sample count ``n``."""
    rows = [
        dict(feature=name, mean=mean, scale=scale, position=position, n=scaler.rows)
        for position, (name, mean, scale) in enumerate(
            zip(feature_names, scaler.mean, scaler.scale)
        )
    ]
    create_small_dataframe(spark, rows, _SCALER_COLUMNS).coalesce(1).write.parquet(path)


def read_scaler(spark: SparkSession, path: str) -> Scaler:
    rows = sorted(
        spark.read.schema(_SCALER_COLUMNS).parquet(path).collect(),
        key=lambda row: row.position,
    )
    return Scaler(
        rows[0].n if rows else 0,
        tuple(row.mean for row in rows),
        tuple(row.scale for row in rows),
    )


def write_regressors(
    spark: SparkSession, models: Mapping[Config, Model], path: str
) -> None:
    """Write models in the ``reg_models`` schema, for use by the scoring jobs."""
    rows = [
        dict(
            model_id=config.config_no,
            model=config.model,
            l2=config.l2 if config.hidden else None,
            **model.record(),
        )
        for config, model in models.items()
    ]
    create_small_dataframe(spark, rows, SCHEMAS["reg_models"]).write.parquet(path)


def write_classifiers(models: DataFrame, path: str) -> None:
    """Write classifiers and their scalers in the ``cls_models`` schema. Expects at most one per dataset and family."""
    models.selectExpr("xxhash64(dataset_id, model) AS model_id", "*").write.parquet(
        path
    )


def read_classifiers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["cls_models"]).parquet(path)
