"""DuckDB reference queries for the export jobs."""

from foldwise.sources.samples_sql import (
    OUTPUTS,
    PREDICTIONS,
    RANKED_TRIALS,
    format_columns,
)

FIRST_PREDICTIONS = f"""
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY id)::INT AS rank, id,
           {format_columns("{c}::DOUBLE AS {c}", OUTPUTS)}
    FROM (SELECT DISTINCT * FROM reg_predictions) QUALIFY rank <= 5"""

PREDICTION_LINES = f"""
    SELECT run_id, 4 + row_number() OVER (PARTITION BY run_id ORDER BY id) AS line_no,
           printf('%d,%.6f,%.6f,%.6f,%.6f', id, o1, o2, o3, o4) AS line
    FROM {PREDICTIONS}"""

SEARCH_RANKINGS = f"""
    SELECT search_id, rank, model, nullif(array_to_string(nn.hidden, ','), '') AS hidden,
           coalesce(nn.lr, lin.lr) AS lr, nn.l2, nn.batch, mee_tr, mee_val,
           nullif(lin.optimizer, '') AS optimizer, knn.k
    FROM {RANKED_TRIALS}"""
