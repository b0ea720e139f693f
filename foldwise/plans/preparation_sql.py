"""DuckDB SQL reference queries for the preparation jobs."""

from foldwise.sources.samples_sql import (
    ATTRIBUTES,
    BLIND,
    CLASS_SAMPLES,
    FEATURES,
    LABELLED,
    SCALED_BLIND,
    SCALED_SPLIT,
    SPLIT,
    TARGETS,
    format_columns,
    with_shuffle_position,
)

SAMPLE_VECTORS = f"""
    SELECT 'train' AS source, id, [{format_columns("{c}", FEATURES)}] AS features, [{format_columns("{c}", TARGETS)}] AS targets
    FROM {LABELLED}
    UNION ALL SELECT 'blind', id, [{format_columns("{c}", FEATURES)}], NULL FROM {BLIND}"""

FEATURE_MOMENTS = f"""
    SELECT feature, count(*) AS n, avg(value) AS mean, stddev_pop(value) + 1e-8 AS scale
    FROM (UNPIVOT {LABELLED} ON {format_columns("{c}", FEATURES)} INTO NAME feature VALUE value) GROUP BY feature"""

STANDARDISED_BLIND = (
    f"SELECT id, {format_columns('{c} AS z{n}', FEATURES)} FROM {SCALED_BLIND}"
)

SHUFFLED_SAMPLES = f"SELECT id, position, {format_columns('{c}', FEATURES + TARGETS)} FROM {with_shuffle_position(LABELLED)}"

SPLIT_ASSIGNMENTS = f"SELECT id, split FROM {SPLIT}"

CLASS_TRAINING_ROWS = f"(FROM {CLASS_SAMPLES} WHERE split = 'train')"

HOLDOUT_ASSIGNMENTS = f"""
    SELECT row_id, dataset_id, if(position <= n * 8 // 10, 'train', 'val') AS subset
    FROM {with_shuffle_position(CLASS_TRAINING_ROWS, "row_id", "dataset_id")}"""

STANDARDISED_SPLITS = f"SELECT id, split, {format_columns('{c} AS z{n}', FEATURES)}, {format_columns('{c}', TARGETS)} FROM {SCALED_SPLIT}"

CLASSIFIER_INPUTS = f"""
    SELECT row_id, dataset_id, split, label, 2 * label - 1 AS signed_label,
           {format_columns("({c} - mean{n}) / scale{n} AS z{n}", ATTRIBUTES)}
    FROM {CLASS_SAMPLES} JOIN (
        SELECT dataset_id, {format_columns("avg({c}) AS mean{n}, stddev_pop({c}) + 1e-8 AS scale{n}", ATTRIBUTES)}
        FROM {CLASS_TRAINING_ROWS} GROUP BY ALL) USING (dataset_id)"""

ONE_HOT_VECTORS = f"""
    SELECT row_id, dataset_id, split, label,
           flatten([{format_columns("list_transform(levels{n}, lambda level: (level = {c})::INT)", ATTRIBUTES)}]) AS features
    FROM {CLASS_SAMPLES} JOIN (
        SELECT dataset_id, {format_columns("list_sort(list(DISTINCT {c})) AS levels{n}", ATTRIBUTES)}
        FROM {CLASS_SAMPLES} GROUP BY ALL) USING (dataset_id)"""
