"""DuckDB reference queries for the exact evaluation jobs."""

from foldwise.sources.samples_sql import (
    CLASS_SAMPLES,
    LABELLED,
    OUTPUTS,
    PREDICTIONS,
    SCORES,
    SQUARED_ERROR,
    TARGETS,
    format_columns,
)

_SCORED = f"{SCORES} JOIN {CLASS_SAMPLES} USING (row_id)"

PREDICTIONS_WITH_TARGETS = f"""
    SELECT run_id, id, {format_columns("{c}", OUTPUTS + TARGETS)}, sqrt({SQUARED_ERROR}) AS error
    FROM {PREDICTIONS} LEFT JOIN {LABELLED} USING (id)"""

ERRORS_BY_RUN = f"""
    SELECT run_id, count(*) AS n, avg(sqrt({SQUARED_ERROR})) AS mee, avg(({SQUARED_ERROR}) / 4) AS mse
    FROM {PREDICTIONS} JOIN {LABELLED} USING (id) GROUP BY ALL"""

PREDICTED_CLASSES = f"SELECT row_id, model, prediction, 2 * prediction - 1 AS signed_prediction FROM {SCORES}"

ACCURACIES = f"""
    SELECT dataset_id, model, split, count(*) AS n, count_if(prediction = label) / count(*) AS accuracy,
           count_if(prediction <> label) / count(*) AS error_rate
    FROM {_SCORED} GROUP BY ALL"""

LOG_LOSSES = f"""
    SELECT dataset_id, model, split, count(*) AS n, avg(-label * ln(p) - (1 - label) * ln(1 - p)) AS log_loss
    FROM (SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM {_SCORED} WHERE model IN ('NN', 'Linear'))
    GROUP BY ALL"""

HINGE_LOSSES = f"""
    SELECT dataset_id, split, count(*) AS n, avg(greatest(0, 1 - if(label = 1, score, -score))) AS hinge_loss
    FROM {_SCORED} WHERE model = 'SVM' GROUP BY ALL"""

FAMILY_RANKING = f"""
    SELECT model, count(*) AS n_datasets, avg(accuracy) AS mean_accuracy, count(*) FILTER (place = 1) AS wins
    FROM (SELECT *, rank() OVER (PARTITION BY dataset_id ORDER BY accuracy DESC) AS place
          FROM ({ACCURACIES}) WHERE split = 'test')
    GROUP BY model"""
