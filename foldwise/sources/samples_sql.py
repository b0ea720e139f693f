"""DuckDB SQL for the cleaned tables, plus fragments shared by the jobs' ``*_sql`` modules.

These reference queries favour clarity over speed: they rank with plain window functions and compare all pairs.
"""

FEATURES = [f"x{i}" for i in range(1, 13)]
TARGETS = [f"y{i}" for i in range(1, 5)]
OUTPUTS = [f"o{i}" for i in range(1, 5)]
ATTRIBUTES = [f"a{i}" for i in range(1, 7)]


def format_columns(template: str, columns: list[str], separator: str = ", ") -> str:
    """Format the template per column and join the results. ``{c}`` is the name and ``{n}`` the 1-based index."""
    return separator.join(
        template.format(c=name, n=index) for index, name in enumerate(columns, 1)
    )


def _finite_rows(table: str, keys: str, columns: list[str]) -> str:
    projection = format_columns("{c}::DOUBLE AS {c}", columns)
    predicate = format_columns("isfinite({c})", columns, " AND ")
    return f"(SELECT DISTINCT {keys}, {projection} FROM {table} WHERE {predicate})"


LABELLED = _finite_rows("reg_train", "id", FEATURES + TARGETS)
BLIND = _finite_rows("reg_blind", "id", FEATURES)
PREDICTIONS = _finite_rows("reg_predictions", "run_id, id, scored_at", OUTPUTS)
SQUARED_ERROR = format_columns("(o{n} - y{n}) ** 2", TARGETS, " + ")

CLASS_SAMPLES = f"""(
    SELECT DISTINCT row_id, dataset_id, split, label::INT AS label, {format_columns("{c}", ATTRIBUTES)} FROM cls_samples
    WHERE split IN ('train', 'test') AND label IN (0, 1) AND {format_columns("{c} IS NOT NULL", ATTRIBUTES, " AND ")})"""

SCORES = """(
    SELECT DISTINCT row_id, model, score::DOUBLE AS score,
           (CASE model WHEN 'SVM' THEN score >= 0 WHEN 'kNN' THEN score >= 0.5 ELSE score > 0.5 END)::INT AS prediction
    FROM cls_scores WHERE isfinite(score) AND model IN ('NN', 'Linear', 'SVM', 'kNN'))"""

RANKED_TRIALS = """(
    SELECT * REPLACE (if(isfinite(mee_tr), mee_tr, NULL) AS mee_tr, if(isfinite(mee_val), mee_val, NULL) AS mee_val),
           t.mee_val IS NULL AS crashed,
           row_number() OVER (
               PARTITION BY search_id ORDER BY if(isfinite(t.mee_val), t.mee_val, NULL) NULLS LAST, config_no
           )::INT AS rank
    FROM (FROM search_trials
          QUALIFY row_number() OVER (PARTITION BY search_id, config_no ORDER BY trial_id DESC) = 1) t)"""


def with_shuffle_position(
    relation: str, key: str = "id", partition_by: str = "0", seed: str = "42"
) -> str:
    """Return SQL that adds each row's ``position`` in the shuffled order and its group size ``n``."""
    position = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY md5({seed} || ':' || {key}), {key})"
    return f"(SELECT *, {position} AS position, count(*) OVER (PARTITION BY {partition_by}) AS n FROM {relation})"


def scaled(relation: str, fit_relation: str) -> str:
    """Return SQL that standardises the features of ``relation`` using statistics from ``fit_relation``."""
    moments = format_columns(
        "avg({c}) AS mean{n}, stddev_pop({c}) + 1e-8 AS scale{n}", FEATURES
    )
    features = format_columns("({c} - mean{n}) / scale{n} AS {c}", FEATURES)
    return f"(SELECT r.* REPLACE ({features}) FROM {relation} r, (SELECT {moments} FROM {fit_relation} HAVING count(*) > 0))"


SPLIT = f"""(
    SELECT * EXCLUDE (position, n),
           CASE WHEN position <= n * 6 // 10 THEN 'train' WHEN position <= n * 6 // 10 + n * 2 // 10 THEN 'val'
                ELSE 'test' END AS split
    FROM {with_shuffle_position(LABELLED)})"""
SCALED_SPLIT = scaled(SPLIT, f"(FROM {SPLIT} WHERE split = 'train')")
SCALED_LABELLED = scaled(LABELLED, LABELLED)
SCALED_BLIND = scaled(BLIND, LABELLED)
