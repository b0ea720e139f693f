"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from foldwise.plans.evaluation_sql import ACCURACIES
from foldwise.plans.ingestion_sql import WHITESPACE_FIELDS, WHITESPACE_LINES
from foldwise.plans.preparation_sql import CLASS_TRAINING_ROWS
from foldwise.plans.search_logs_sql import stopping_points
from foldwise.sources.samples_sql import (
    ATTRIBUTES,
    LABELLED,
    PREDICTIONS,
    RANKED_TRIALS,
    SQUARED_ERROR,
    format_columns,
)

LINE_COUNTS = f"""
    SELECT l.dataset_id, l.split, count(label) AS n_accepted,
           count(*) FILTER (label IS NULL AND len(f) > 0) AS n_rejected, count(*) FILTER (len(f) = 0) AS n_blank,
           count(*) FILTER (label = 1) AS n_positive
    FROM {WHITESPACE_FIELDS} l LEFT JOIN ({WHITESPACE_LINES}) USING (line_id) GROUP BY ALL"""

DATASET_SCALERS = f"""
    SELECT dataset_id, attribute, count(*) AS n, avg(value) AS mean, stddev_pop(value) + 1e-8 AS scale
    FROM (UNPIVOT {CLASS_TRAINING_ROWS} ON {format_columns("{c}", ATTRIBUTES)} INTO NAME attribute VALUE value) GROUP BY ALL"""

DAILY_ERRORS = f"""
    SELECT run_id, scored_at::DATE AS day, count(*) AS n, avg(sqrt({SQUARED_ERROR})) AS mee
    FROM {PREDICTIONS} JOIN {LABELLED} USING (id) GROUP BY ALL"""

FINAL_ACCURACIES = f"SELECT * EXCLUDE (error_rate) FROM ({ACCURACIES})"

SEARCH_WINNERS = f"""
    SELECT search_id, n_configs, config_no, trial_id, model, mee_val
    FROM (SELECT search_id, count(DISTINCT config_no) AS n_configs FROM search_trials GROUP BY ALL)
    LEFT JOIN (FROM {RANKED_TRIALS} WHERE rank = 1 AND mee_val IS NOT NULL) USING (search_id)"""

STALLED_TRIALS = f"SELECT trial_id, stop_epoch, best_epoch, best_loss FROM ({stopping_points('loss', [30])})"
