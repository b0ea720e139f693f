"""kNN classification on categorical attributes, for all datasets at once.

One-hot vectors are never materialised because Hamming distance gives the same neighbour ranking. Distance ties are
common and are broken by the lower id. A tied vote predicts class 1.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.kernels.distances import CategoricalEuclideanDistance, Mismatches
from foldwise.operators.knn import (
    count_classification_errors,
    classify,
    holdout_sweep_by_dataset,
    build_label_index,
    explode_errors_by_k,
)
from foldwise.operators.lookup import lookup_join
from foldwise.operators.metrics import split_accuracies
from foldwise.presets import NEIGHBOURS, SWEEP_KS
from foldwise.runtime.tasks import run_in_parallel
from foldwise.runtime.workspace import (
    checkpoint,
    checkpoint_with_stats,
    resolve_output_folder,
)
from foldwise.sinks.artifacts import write_report
from foldwise.sources.lines import filter_accepted, count_rejected, parse_whitespace
from foldwise.sources.samples import SPLITS, read_classification_samples
from foldwise.sources.tables import ATTRIBUTES, read_table

ENCODINGS = {"codes": CategoricalEuclideanDistance, "one_hot": Mismatches}


def knn_classify(
    spark: SparkSession, tables_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Classify each test row by majority vote of the k nearest training rows in its dataset.

    Rows with identical attributes get the same prediction, so they are deduplicated before the neighbour search.
    """
    samples = checkpoint(read_classification_samples(spark, tables_dir))
    join_key_expr = "concat_ws(',', string(dataset_id), CAST(CAST(features AS array<int>) AS array<string>)) AS pattern"
    test_df = samples.filter("split = 'test'").selectExpr(
        "id", "dataset_id", "features", join_key_expr
    )
    deduplicated_df = test_df.groupBy("pattern", "dataset_id", "features").agg(
        F.expr("min(id) AS id")
    )
    predictions = checkpoint_with_stats(
        classify(
            build_label_index(samples.filter("split = 'train'"), k, Mismatches),
            deduplicated_df,
            k,
        ).drop("id")
    )
    return lookup_join(
        test_df.selectExpr("id AS row_id", "pattern"), predictions, "pattern"
    ).drop("pattern")


def knn_encoding_comparison(
    spark: SparkSession, tables_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Compare each dataset's test accuracy using one-hot encoding versus raw category codes treated as numbers."""
    samples = checkpoint(read_classification_samples(spark, tables_dir))

    def compute_accuracy(encoding: str) -> DataFrame:
        index = build_label_index(
            samples.filter("split = 'train'"), k, ENCODINGS[encoding]
        )
        return count_classification_errors(
            index, samples.filter("split = 'test'"), [k]
        ).selectExpr(
            "dataset_id",
            f"'{encoding}' AS encoding",
            "n AS n_test",
            "(n - errors[0]) / n AS acc_test",
        )

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(
            spark, *(partial(compute_accuracy, name) for name in ENCODINGS)
        ),
    )


def knn_k_sweep_classification(
    spark: SparkSession, tables_dir: str, ks: Sequence[int] = SWEEP_KS
) -> DataFrame:
    """Compute the holdout error rate for each dataset and k, and flag each dataset's best k."""
    return holdout_sweep_by_dataset(
        read_classification_samples(spark, tables_dir, ("train",)), ks, Mismatches
    )


def knn_classification_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    ks: Sequence[int] = SWEEP_KS,
) -> DataFrame:
    """Parse raw lines, select k per dataset on a holdout set, refit on all training rows and return accuracies.

    Writes ``holdout_errors`` for each dataset and k, and a report of malformed lines.
    """
    folder = resolve_output_folder(spark, output_dir, "knn-classification")
    parsed_df = checkpoint(
        parse_whitespace(
            read_table(spark, tables_dir, "cls_lines"), len(ATTRIBUTES)
        ).drop("line")
    )
    samples = (
        filter_accepted(parsed_df)
        .filter(f"split IN {SPLITS}")
        .selectExpr(
            "line_id AS id", "dataset_id", "split", "label", "codes AS features"
        )
    )
    train_df = samples.filter("split = 'train'")
    sweep_df = checkpoint(holdout_sweep_by_dataset(train_df, ks, Mismatches))
    best_k_df = sweep_df.filter("is_best").select("dataset_id", "k")

    def evaluate_best_ks() -> DataFrame:
        best_ks = (
            sorted(row.k for row in best_k_df.select("k").distinct().collect())
            or ks[:1]
        )
        index = build_label_index(train_df, max(best_ks), Mismatches)
        return explode_errors_by_k(
            count_classification_errors(index, samples, best_ks, ["split"]), best_ks
        )

    errors, *_ = run_in_parallel(
        spark,
        evaluate_best_ks,
        lambda: sweep_df.write.parquet(f"{folder}/holdout_errors"),
        lambda: write_report(spark, folder, malformed_lines=count_rejected(parsed_df)),
    )
    counts = errors.join(best_k_df, ["dataset_id", "k"]).selectExpr(
        "*", "n - error AS correct"
    )
    return counts.groupBy("dataset_id", F.expr("k AS best_k")).agg(*split_accuracies())
