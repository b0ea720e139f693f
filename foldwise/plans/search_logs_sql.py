"""DuckDB SQL reference queries for the search log jobs."""

from foldwise.sources.samples_sql import RANKED_TRIALS

FLAT_TRIALS = """
    SELECT DISTINCT trial_id, search_id, config_no, model, nn.hidden, coalesce(nn.lr, lin.lr) AS lr, nn.l2, nn.batch,
           lin.optimizer, knn.k, mee_tr, mee_val
    FROM search_trials"""

TOP_TEN = f"SELECT search_id, rank, config_no, trial_id, model, mee_tr, mee_val FROM {RANKED_TRIALS} WHERE rank <= 10"

BEST_TRIALS_BY_FAMILY = f"""
    SELECT search_id, model, config_no, trial_id, mee_val, rank = 1 AS is_winner
    FROM {RANKED_TRIALS} WHERE mee_val IS NOT NULL QUALIFY rank = min(rank) OVER (PARTITION BY search_id, model)"""

PENDING_CONFIGS = f"""
    WITH grid AS (
        SELECT i + 1 AS config_no, 'NN' AS model, ['16', '32', '64', '64,32', '128,64'][i // 27 + 1] AS hidden,
               [1e-2, 1e-3, 1e-4][i // 9 % 3 + 1] AS lr, [0e0, 1e-4, 1e-3][i // 3 % 3 + 1] AS l2,
               [16, 32, 64][i % 3 + 1] AS batch
        FROM range(135) AS steps(i)
        UNION ALL BY NAME
        SELECT i + 136 AS config_no, 'Linear' AS model, [1e-1, 1e-2, 1e-3, 1e-4][i // 3 + 1] AS lr,
               ['SGD', 'Adam', 'RMSprop'][i % 3 + 1] AS optimizer
        FROM range(12) AS steps(i)
        UNION ALL BY NAME
        SELECT i + 148 AS config_no, 'kNN' AS model, [1, 3, 5, 7, 9, 11, 15][i + 1] AS k FROM range(7) AS steps(i))
    SELECT s.search_id, grid.* REPLACE (grid.config_no::INT AS config_no), if(crashed, 'crashed', 'missing') AS reason
    FROM (SELECT DISTINCT search_id FROM search_trials) s JOIN grid ON true
    LEFT JOIN {RANKED_TRIALS} t ON t.search_id = s.search_id AND t.config_no = grid.config_no
    WHERE crashed IS NOT false"""

CONFIG_PERFORMANCE = f"""
    SELECT config_no, count(*) AS n_searches, count(*) - count(place) AS n_failed, count(*) FILTER (place = 1) AS wins,
           count(*) FILTER (place <= 10) AS n_top_ten, avg(place) AS mean_rank
    FROM (SELECT config_no, if(mee_val IS NULL, NULL, rank) AS place FROM {RANKED_TRIALS}) GROUP BY config_no"""


def stopping_points(loss_column: str, patiences: list[int]) -> str:
    return f"""
        WITH epochs AS (
            SELECT *, row_number() OVER run AS place,
                   isfinite(value) AND value < coalesce(min(if(isfinite(value), value, NULL)) OVER (
                       run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf'::DOUBLE) AS improves
            FROM (SELECT DISTINCT trial_id, epoch, {loss_column} AS value FROM epoch_losses)
            WINDOW run AS (PARTITION BY trial_id ORDER BY epoch)),
        waits AS (
            SELECT *, place - max(if(improves, place, 0)) OVER (PARTITION BY trial_id ORDER BY epoch) AS waited
            FROM epochs),
        stops AS (
            SELECT *, min(if(waited = patience, epoch, NULL)) OVER (PARTITION BY trial_id, patience) AS stop_epoch
            FROM (SELECT *, unnest({patiences}) AS patience FROM waits))
        SELECT trial_id, patience, stop_epoch,
               max(epoch) FILTER (improves AND epoch <= coalesce(stop_epoch, epoch)) AS best_epoch,
               min(value) FILTER (improves AND epoch <= coalesce(stop_epoch, epoch)) AS best_{loss_column},
               count(*) FILTER (epoch > stop_epoch) AS epochs_saved
        FROM stops GROUP BY ALL"""


STOPPING_POINTS = stopping_points("val_loss", [20, 30])
