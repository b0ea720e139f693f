"""Command-line interface: run a job on a directory of tables, or import those tables from raw text files."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from foldwise.plans import (
    classifier_selection,
    classifiers,
    evaluation,
    exports,
    ingestion,
    knn_classification,
    knn_regression,
    preparation,
    regressors,
    scoring,
    search_logs,
    studies,
    submissions,
)
from foldwise.presets import Layout
from foldwise.runtime.session import build_session
from foldwise.sources import files
from foldwise.streaming import metrics, predictions, refits, samples, searches

_ALL_JOBS = (
    ingestion.read_labeled_csv,
    ingestion.read_unlabeled_csv,
    ingestion.read_label_first_csv,
    ingestion.read_whitespace_table,
    ingestion.validate_samples,
    ingestion.upsert_labeled_samples,
    preparation.assemble_features,
    preparation.feature_stats,
    preparation.standardize,
    preparation.seeded_shuffle,
    preparation.train_val_test_split,
    preparation.holdout_split,
    preparation.prepare_regression_splits,
    preparation.prepare_classifier_inputs,
    preparation.one_hot_encode,
    knn_regression.knn_join,
    knn_regression.knn_join_approx,
    knn_regression.knn_join_wide,
    knn_regression.knn_regress,
    knn_regression.knn_regress_approx,
    knn_regression.pairwise_distance_profile,
    knn_regression.knn_mee_by_split,
    knn_regression.knn_k_sweep_regression,
    knn_regression.knn_k_sweep_approx,
    knn_regression.knn_leave_one_out,
    knn_regression.knn_repeated_holdout,
    knn_regression.knn_holdout_refit,
    knn_regression.knn_regression_job,
    knn_classification.knn_classify,
    knn_classification.knn_encoding_comparison,
    knn_classification.knn_k_sweep_classification,
    knn_classification.knn_classification_job,
    scoring.batch_predict,
    scoring.evaluate_by_split,
    scoring.batch_classify,
    evaluation.attach_predictions,
    evaluation.regression_errors,
    evaluation.error_quantiles_approx,
    evaluation.threshold_decision,
    evaluation.classification_accuracy,
    evaluation.log_loss,
    evaluation.hinge_loss,
    evaluation.classifier_ranking,
    exports.preview_predictions,
    exports.write_predictions,
    exports.write_search_results,
    search_logs.union_results,
    search_logs.leaderboard,
    search_logs.best_config,
    search_logs.pending_configs,
    search_logs.config_track_record,
    search_logs.early_stopping_replay,
    regressors.linear_regression,
    regressors.linear_regression_gd,
    regressors.mlp_regressor,
    regressors.fit_early_stopping,
    regressors.continue_training,
    regressors.cross_validate_regressors,
    classifiers.logistic_regression,
    classifiers.linear_svm,
    classifiers.mlp_classifier,
    classifiers.compare_classifiers,
    classifier_selection.select_classifiers,
    studies.compare_regressors,
    studies.mlp_grid_search,
    studies.linear_grid_search,
    studies.tune_regressors,
    studies.pruned_grid_search,
    studies.run_regression_study,
    studies.study_prepared_splits,
    studies.study_raw_files,
    submissions.refit_and_score,
    submissions.refit_and_score_network,
    submissions.refit_and_score_linear,
    submissions.refit_search_winner,
    submissions.regression_job_any_width,
    submissions.write_submission_file,
    samples.stream_ingest_lines,
    samples.stream_feature_stats,
    predictions.stream_predict,
    predictions.stream_knn_regress,
    metrics.stream_daily_errors,
    metrics.stream_accuracy,
    searches.stream_best_config,
    searches.stream_early_stopping,
    refits.stream_refit_linear,
)
JOBS = {job.__name__: job for job in _ALL_JOBS}


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable] = _ALL_JOBS
) -> None:
    arguments = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("foldwise").setLevel(logging.INFO)
    spark = build_session(arguments.pop("master"))
    action = arguments.pop("action")
    result_path = arguments.pop("result", None)
    result_df = action(spark, **arguments)
    if result_path:
        result_df.write.parquet(result_path)
    elif result_df is not None:
        result_df.show(truncate=False)


def _build_parser(jobs: Sequence[Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foldwise", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(action) -> argparse.ArgumentParser:
        doc = inspect.getdoc(action).replace("``", "")
        subparser = subparsers.add_parser(
            action.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("tables_dir", help="the folder that holds the tables")
        subparser.set_defaults(action=action)
        return subparser

    regression_parser = add_command(files.import_regression_files)
    regression_parser.add_argument(
        "train_path", help="the labelled file, folder or glob"
    )
    regression_parser.add_argument(
        "blind_path", help="the unlabelled file, folder or glob"
    )
    for action in (files.import_whitespace_files, files.import_label_first_files):
        add_command(action).add_argument(
            "--dataset",
            dest="pairs",
            nargs=2,
            action="append",
            required=True,
            metavar=("TRAIN", "TEST"),
        )
    for job in jobs:
        subparser = add_command(job)
        subparser.add_argument(
            "--result",
            help="write the result here as Parquet, instead of showing its first rows",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter that is a path, number, string, list of those, or one or more layouts."""
    if parameter.name == "layout":
        parser.add_argument(
            "--layout",
            type=Layout.parse,
            help="read these fields of the raw lines, as in 2-6:14,15",
        )
        return
    if parameter.name == "layouts":
        help_text = "named feature and target fields, as in small=2-6:14,15"
        parser.add_argument(
            "--layouts",
            nargs="+",
            action=_NamedLayouts,
            default=parameter.default,
            help=help_text,
        )
        return
    default = parameter.default
    is_list = isinstance(default, (tuple, range))
    arg_type = str if default is None else type(default[0] if is_list else default)
    if arg_type in (int, float, str):
        flag = f"--{parameter.name.replace('_', '-')}"
        nargs = "+" if is_list else None
        parser.add_argument(
            flag,
            type=arg_type,
            nargs=nargs,
            default=default,
            help="default: %(default)s",
        )


class _NamedLayouts(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        try:
            layouts = {
                name: Layout.parse(fields)
                for name, fields in (value.split("=") for value in values)
            }
        except ValueError:
            parser.error(
                f"{option_string} takes NAME=FEATURES:TARGETS, not {' '.join(values)}"
            )
        setattr(namespace, self.dest, layouts)
