"""Brute-force DuckDB SQL reference queries for the exact kNN regression jobs."""

from foldwise.plans.ingestion_sql import BLIND_LINES, LABELLED_LINES
from foldwise.sources.samples_sql import (
    FEATURES,
    OUTPUTS,
    SCALED_BLIND,
    SCALED_LABELLED,
    SCALED_SPLIT,
    SQUARED_ERROR,
    TARGETS,
    format_columns,
    scaled,
    with_shuffle_position,
)

_SEARCH_KS = "[1, 3, 5, 7, 9, 11, 15]"
_SWEEP_KS = "[1, 3, 5, 7, 9, 11, 15, 30, 100, 500]"
_DISTANCE = f"sqrt({format_columns('(q.{c} - t.{c}) ** 2', FEATURES, ' + ')})"


def _rank_neighbours(
    query_table: str, train_table: str, join_condition: str = "true"
) -> str:
    return f"""(
        SELECT q.id, t.id AS train_id, {_DISTANCE} AS distance, {format_columns("t.{c}", TARGETS)},
               row_number() OVER (PARTITION BY q.id ORDER BY {_DISTANCE}, t.id)::INT AS rank
        FROM {query_table} q JOIN {train_table} t ON {join_condition})"""


def _knn_predictions(
    query_table: str, train_table: str, ks: str, join_condition: str = "true"
) -> str:
    return f"""(
        SELECT id, k, count(*)::INT AS effective_k, {format_columns("avg({c} ORDER BY rank) AS o{n}", TARGETS)}
        FROM {_rank_neighbours(query_table, train_table, join_condition)} JOIN (SELECT unnest({ks}) AS k) ON rank <= k GROUP BY ALL)"""


def _errors(
    query_table: str, train_table: str, ks: str, join_condition: str = "true"
) -> str:
    return f"""(
        SELECT *, row_number() OVER (ORDER BY mee, k) = 1 AS is_best FROM (
            SELECT k, effective_k, count(*) AS n, avg(sqrt({SQUARED_ERROR}) ORDER BY id) AS mee
            FROM {_knn_predictions(query_table, train_table, ks, join_condition)} JOIN {query_table} USING (id) GROUP BY k, effective_k))"""


def _holdout_errors(table: str, seed: int = 42) -> str:
    shuffled_table = with_shuffle_position(table, seed=str(seed))
    holdout_table, train_table = (
        f"(FROM {shuffled_table} WHERE position {op} n * 8 // 10)" for op in (">", "<=")
    )
    return _errors(holdout_table, train_table, _SWEEP_KS)


def _split_errors(split: str, ks: str) -> str:
    return _errors(
        f"(FROM samples WHERE split = '{split}')",
        "(FROM samples WHERE split = 'train')",
        ks,
    )


def _latest(lines_query: str) -> str:
    return (
        f"(FROM ({lines_query}) QUALIFY line_id = max(line_id) OVER (PARTITION BY id))"
    )


NEAREST_LABELLED = f"""
    SELECT id, rank, train_id, distance, {format_columns("{c}", TARGETS)}
    FROM {_rank_neighbours(SCALED_BLIND, SCALED_LABELLED)} WHERE rank <= 5"""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64)
    SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbour_id)::INT AS rank,
           neighbour_id, distance
    FROM (SELECT q.vec_id, t.vec_id AS neighbour_id, list_distance(q.v, t.v) AS distance
          FROM vectors q JOIN vectors t ON q.vec_id <> t.vec_id)
    QUALIFY rank <= 5"""

BLIND_PREDICTIONS = f"SELECT id, {format_columns('{c}', OUTPUTS)} FROM {_knn_predictions(SCALED_BLIND, SCALED_LABELLED, '[5]')}"

DISTANCE_PROFILE = f"""
    SELECT q.id, count(*) AS n_train, min({_DISTANCE}) AS min_distance, avg({_DISTANCE}) AS mean_distance,
           max({_DISTANCE}) AS max_distance
    FROM {SCALED_BLIND} q, {SCALED_LABELLED} t GROUP BY q.id"""

ERRORS_BY_SPLIT = f"WITH samples AS {SCALED_SPLIT} " + " UNION ALL ".join(
    f"SELECT '{split}' AS split, n AS n_rows, mee FROM {_split_errors(split, '[5]')}"
    for split in ("train", "val", "test")
)

ERRORS_BY_K = f"""
    WITH samples AS {SCALED_SPLIT}
    SELECT k, v.effective_k, t.mee AS mee_tr, v.mee AS mee_val, v.is_best
    FROM {_split_errors("train", _SWEEP_KS)} t JOIN {_split_errors("val", _SWEEP_KS)} v USING (k)"""

LEAVE_ONE_OUT_ERRORS = f"""
    WITH samples AS {SCALED_LABELLED}
    SELECT k, n, mee FROM {_errors("samples", "samples", _SEARCH_KS, "q.id <> t.id")}"""

HOLDOUT_ERRORS_BY_SEED = f"WITH samples AS {SCALED_LABELLED} " + " UNION ALL ".join(
    f"SELECT {seed} AS seed, k, mee AS mee_val, is_best FROM {_holdout_errors('samples', seed)}"
    for seed in range(42, 47)
)

PREDICTIONS_WITH_BEST_K = f"""
    WITH samples AS {SCALED_LABELLED}, best AS (SELECT k FROM {_holdout_errors("samples")} WHERE is_best)
    SELECT id, {format_columns("{c}", OUTPUTS)}, k AS best_k FROM {_knn_predictions(SCALED_BLIND, "samples", "[(FROM best)]")}"""

PREDICTIONS_FROM_LINES = f"""
    WITH labelled AS {_latest(LABELLED_LINES)},
    samples AS {scaled("labelled", "labelled")},
    blind AS {scaled(_latest(BLIND_LINES), "labelled")},
    best AS (SELECT k FROM {_holdout_errors("samples")} WHERE is_best)
    SELECT id, {format_columns("{c}", OUTPUTS)}, k AS best_k, mee AS train_mee
    FROM {_knn_predictions("blind", "samples", "[(FROM best)]")}
    JOIN {_errors("samples", "samples", "[(FROM best)]")} USING (k)"""
