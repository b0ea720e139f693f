"""Brute-force DuckDB SQL reference queries for the kNN classification jobs."""

from foldwise.plans.ingestion_sql import WHITESPACE_LINES
from foldwise.sources.samples_sql import (
    ATTRIBUTES,
    CLASS_SAMPLES,
    format_columns,
    with_shuffle_position,
)

_MISMATCHES = format_columns("(q.{c} <> t.{c})::INT", ATTRIBUTES, " + ")
_SQUARED_CODE_DISTANCE = format_columns(
    "(q.{c}::HUGEINT - t.{c}) * (q.{c}::HUGEINT - t.{c})", ATTRIBUTES, " + "
)
_SWEEP_KS = "[1, 3, 5, 7, 9, 11, 15, 30, 100, 500]"
_TRAIN = "(FROM samples WHERE split = 'train')"
_TEST = "(FROM samples WHERE split = 'test')"


def _knn_votes(
    query_table: str, train_table: str, ks: str, distance: str = _MISMATCHES
) -> str:
    return f"""(
        SELECT row_id, dataset_id, split, label, k, count(*)::INT AS effective_k,
               avg(voter) AS vote, (avg(voter) >= 0.5)::INT AS prediction
        FROM (SELECT q.row_id, dataset_id, q.split, q.label, t.label AS voter,
                     row_number() OVER (PARTITION BY q.row_id ORDER BY {distance}, t.row_id) AS rank
              FROM {query_table} q JOIN {train_table} t USING (dataset_id))
        JOIN (SELECT unnest({ks}) AS k) ON rank <= k GROUP BY ALL)"""


_SHUFFLED_TRAIN = with_shuffle_position(_TRAIN, "row_id", "dataset_id")
_HELD_OUT = f"(FROM {_SHUFFLED_TRAIN} WHERE position > n * 8 // 10)"
_TRAIN_SUBSET = f"(FROM {_SHUFFLED_TRAIN} WHERE position <= n * 8 // 10)"
_SWEEP = f"""(
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY error_rate, k) = 1 AS is_best FROM (
        SELECT dataset_id, k, effective_k, count(*) AS n_val, avg((prediction <> label)::INT) AS error_rate
        FROM {_knn_votes(_HELD_OUT, _TRAIN_SUBSET, _SWEEP_KS)} GROUP BY ALL))"""

TEST_VOTES = f"""
    WITH samples AS {CLASS_SAMPLES} SELECT row_id, dataset_id, vote, prediction FROM {_knn_votes(_TEST, _TRAIN, "[5]")}"""

ACCURACY_BY_ENCODING = f"WITH samples AS {CLASS_SAMPLES} " + " UNION ALL ".join(
    f"""SELECT dataset_id, '{encoding}' AS encoding, count(*) AS n_test, avg((prediction = label)::INT) AS acc_test
        FROM {_knn_votes(_TEST, _TRAIN, "[5]", distance)} GROUP BY ALL"""
    for encoding, distance in (
        ("codes", _SQUARED_CODE_DISTANCE),
        ("one_hot", _MISMATCHES),
    )
)

ERROR_RATES_BY_K = f"WITH samples AS {CLASS_SAMPLES} FROM {_SWEEP}"

ACCURACIES_FROM_LINES = f"""
    WITH samples AS (SELECT line_id AS row_id, * FROM ({WHITESPACE_LINES}) WHERE split IN ('train', 'test'))
    SELECT dataset_id, k AS best_k,
           avg((prediction = label)::INT) FILTER (split = 'train') AS acc_train,
           avg((prediction = label)::INT) FILTER (split = 'test') AS acc_test
    FROM {_knn_votes("samples", _TRAIN, _SWEEP_KS)} JOIN {_SWEEP} USING (dataset_id, k) WHERE is_best GROUP BY ALL"""
